"""Annual-area panels: per-group headlines, series, sector views, lists and statistics.

Inputs are the warehouse tables (monthly, annual, analytic base, sector
panel) or the raw registry, credit and book tables. Per-taxpayer screens are
computed for every group at once, keyed by ``cnpj_raiz``; an optional key
filter narrows them and is pushed down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens.functions.columns import period, ratio
from taxlens.operators.facets import entity_history
from taxlens.operators.histogram import histogram
from taxlens.operators.ranking import top_k
from taxlens.operators.statistics import box_stats, correlation_matrix as _corr_matrix
from taxlens.operators.histogram import histogram_sql
from taxlens.plans.annual_rules import ALL_FLAGS_SQL as _FLAGS
from taxlens.plans.warehouse import ANNUAL_CREDITS_SQL as _CREDITS
from taxlens.plans.warehouse import ANNUAL_DECLARATIONS_SQL as _ANNUAL
from taxlens.plans.warehouse import MONTHLY_DECLARATIONS_SQL as _MONTHLY

REGISTRY_COLUMNS = ["ie", "cnpj", "cnpj_raiz", "razao_social", "nome_fantasia", "cnae", "cnae_desc",
                    "regime_tributacao", "enquadramento", "nome_ges", "municipio",
                    "ind_simples_nacional"]

# The 13 annual measures compared pairwise.
CORRELATION_MEASURES = ["faturamento_total", "bc_saidas_total", "bc_entradas_total", "debitos_total",
                        "creditos_total", "icms_recolher_total", "cred_dcip_total", "saidas_internas",
                        "saidas_interestaduais", "exportacao", "entradas_internas",
                        "entradas_interestaduais", "importacao"]


def _years(df: DataFrame, years, column: str = "ano") -> DataFrame:
    return df.where(F.col(column).isin(list(years))) if years else df


# --- per-group headlines and series ---------------------------------------------------------

def taxpayer_kpis(annual: DataFrame) -> DataFrame:
    """All-year revenue, tax due, credits and presumed credit; most establishments."""
    return annual.groupBy("cnpj_raiz").agg(
        F.sum("faturamento_total").alias("fat_total"), F.sum("icms_recolher_total").alias("icms_total"),
        F.sum("creditos_total").alias("creditos_total"), F.sum("cred_dcip_total").alias("dcip_total"),
        F.max("qtd_estabelecimentos").alias("max_estabelecimentos"))


MONTHLY_SERIES_MEASURES = ["vl_faturamento", "vl_tot_debitos", "vl_tot_creditos", "vl_deb_recolher",
                           "vl_saidas_internas", "vl_saidas_interestaduais", "vl_exportacao",
                           "vl_ent_internas", "vl_ent_interestaduais", "vl_importacao"]


def monthly_series(monthly: DataFrame, years=None) -> DataFrame:
    """Per group and ``yyyy-mm`` period: revenue, debits, credits, tax and splits."""
    return (_years(monthly, years).groupBy("cnpj_raiz", period("ano", "mes").alias("periodo"))
            .agg(*[F.sum(m).alias(m) for m in MONTHLY_SERIES_MEASURES]))


EFD_MEASURES = ["vl_tot_debitos", "vl_tot_creditos", "vl_icms_recolher", "vl_sld_credor_transportar",
                "vl_tot_aj_creditos", "vl_tot_aj_debitos"]


def efd_series(efd: DataFrame, years=None) -> DataFrame:
    """Per group and period: digital-book assessment sums (establishments add up)."""
    return (_years(efd, years).groupBy("cnpj_raiz", period("ano", "mes").alias("periodo"))
            .agg(*[F.sum(m).alias(m) for m in EFD_MEASURES]))


def credit_series(dcip: DataFrame) -> DataFrame:
    """Presumed credit per group, period and benefit type."""
    return (dcip.groupBy("cnpj_raiz", period("ano", "mes").alias("periodo"), "tipo_beneficio")
            .agg(F.sum("vl_credito_presumido").alias("vl_credito_presumido")))


def credit_kpis(credits: DataFrame, base: DataFrame) -> DataFrame:
    """Per group with credit records: total, types, late credit and share of base revenue.

    The numerator covers every benefit type while the revenue covers only
    the TTD47/TTD372 years of the base; a group without base rows gets null.
    """
    k = credits.groupBy("cnpj_raiz").agg(
        F.coalesce(F.sum("vl_cp_total"), F.lit(0)).cast("decimal(28,2)").alias("cp_total"),
        F.array_sort(F.collect_set("tipo_beneficio")).alias("tipos"),
        F.max("teve_extempraneo").cast("int").alias("teve_extempraneo"))
    revenue = base.groupBy("cnpj_raiz").agg(F.sum("faturamento_total").alias("_fat"))
    fat = F.col("_fat")
    share = (F.when(fat.isNull(), F.lit(None).cast("double"))
             .when(fat > 0, F.lit(100.0) * F.col("cp_total").cast("double") / fat.cast("double"))
             .otherwise(F.lit(0.0)))
    return k.join(revenue, "cnpj_raiz", "left").select(
        "cnpj_raiz", "cp_total", "tipos", "teve_extempraneo", share.alias("pct_cp_faturamento"))


def reconcile_declarations(annual: DataFrame, efd: DataFrame) -> DataFrame:
    """Declared debits, credits and tax against the digital books, full outer join."""
    books = efd.groupBy("cnpj_raiz", "ano").agg(
        F.sum("vl_tot_debitos").alias("efd_debitos"), F.sum("vl_tot_creditos").alias("efd_creditos"),
        F.sum("vl_icms_recolher").alias("efd_icms"))
    declared = annual.select("cnpj_raiz", "ano", "debitos_total", "creditos_total", "icms_recolher_total")
    j = declared.join(books, ["cnpj_raiz", "ano"], "full")
    return j.select("cnpj_raiz", "ano", "debitos_total", "creditos_total", "icms_recolher_total",
                    "efd_debitos", "efd_creditos", "efd_icms",
                    (F.col("debitos_total") - F.col("efd_debitos")).alias("dif_debitos"),
                    (F.col("creditos_total") - F.col("efd_creditos")).alias("dif_creditos"),
                    (F.col("icms_recolher_total") - F.col("efd_icms")).alias("dif_icms"))


def taxpayer_history(monthly: DataFrame, cnpj_raiz: str | None = None) -> DataFrame:
    """Clean monthly declarations in time order; one group when ``cnpj_raiz`` is given."""
    return entity_history(monthly, "cnpj_raiz", cnpj_raiz, ["ano", "mes", "cnpj"])


# --- registry views ------------------------------------------------------------------------------

def registry_listing(cadastro: DataFrame) -> DataFrame:
    """Distinct registry entries over the 12 attributes, by company name."""
    return cadastro.select(*REGISTRY_COLUMNS).distinct().orderBy(F.col("razao_social").asc_nulls_last())


def registry_distribution(cadastro: DataFrame, top_cnae: int = 15) -> DataFrame:
    """Row counts by activity code (top ``top_cnae``), by audit team and by regime."""
    n = F.count(F.lit(1)).alias("qtd")
    cnae = top_k(cadastro.groupBy("cnae", "cnae_desc").agg(n), top_cnae,
                 [F.col("qtd").desc(), "cnae", "cnae_desc"]).select(
        F.lit("cnae").alias("dimensao"), F.col("cnae").alias("valor"),
        F.col("cnae_desc").alias("descricao"), "qtd", F.lit(0).alias("_d"))
    ges = cadastro.groupBy("nome_ges").agg(n).select(
        F.lit("ges").alias("dimensao"), F.col("nome_ges").alias("valor"),
        F.lit(None).cast("string").alias("descricao"), "qtd", F.lit(1).alias("_d"))
    regime = cadastro.groupBy("regime_tributacao").agg(n).select(
        F.lit("regime").alias("dimensao"), F.col("regime_tributacao").alias("valor"),
        F.lit(None).cast("string").alias("descricao"), "qtd", F.lit(2).alias("_d"))
    return (cnae.unionByName(ges).unionByName(regime)
            .orderBy("_d", F.col("qtd").desc(), F.col("valor").asc_nulls_last(),
                     F.col("descricao").asc_nulls_last())
            .drop("_d"))


def search_taxpayers(cadastro: DataFrame, term: str, limit: int = 20) -> DataFrame:
    """Registry entries whose CNPJ, IE or name contains ``term`` (literal match)."""
    cleaned = (term or "").strip().replace(".", "").replace("/", "").replace("-", "")
    if len(cleaned) < 3:
        return cadastro.select(*REGISTRY_COLUMNS).limit(0)
    hit = (F.translate(F.col("cnpj"), "./-", "").contains(F.lit(cleaned))
           | F.translate(F.col("ie"), ".", "").contains(F.lit(cleaned))
           | F.upper(F.col("razao_social")).contains(F.lit(cleaned.upper())))
    order = [F.col(c).asc_nulls_last() for c in ["cnpj"] + [c for c in REGISTRY_COLUMNS if c != "cnpj"]]
    return (cadastro.where(hit).select(*REGISTRY_COLUMNS).distinct()
            .orderBy(*order).limit(int(limit)))


def lowest_ie_attributes(cadastro: DataFrame, columns: list[str]) -> DataFrame:
    """Per root, ``columns`` of the registry row with the lowest ``ie`` text."""
    keys = [F.col("ie").isNull(), F.col("ie")]
    for c in columns:
        keys += [F.col(c).isNull(), F.col(c)]
    chosen = F.min_by(F.struct(*columns), F.struct(*keys))
    return (cadastro.where(F.col("cnpj_raiz").isNotNull()).groupBy("cnpj_raiz")
            .agg(chosen.alias("r")).select("cnpj_raiz", *[F.col(f"r.{c}").alias(c) for c in columns]))


# --- lists ---------------------------------------------------------------------------------------

def top_revenue(annual: DataFrame, cadastro: DataFrame, year: int, k: int = 10) -> DataFrame:
    """The ``k`` registered groups with the highest revenue in ``year``."""
    attrs = lowest_ie_attributes(cadastro, ["razao_social", "cnae_desc", "nome_ges", "municipio"])
    rows = annual.where(F.col("ano") == year).join(attrs, "cnpj_raiz", "inner")
    return top_k(rows, k, [F.col("faturamento_total").desc_nulls_last(), "cnpj_raiz"]).select(
        "cnpj_raiz", "razao_social", "cnae_desc", "nome_ges", "municipio", "faturamento_total",
        "icms_recolher_total", "cred_dcip_total")


def top_credit(base: DataFrame, year: int, k: int = 10) -> DataFrame:
    """The ``k`` group-years of ``year`` with the largest positive TTD47+TTD372 credit."""
    rows = base.where((F.col("ano") == year) & (F.col("vl_cp_total") > 0))
    return top_k(rows, k, [F.col("vl_cp_total").desc(), "cnpj_raiz"]).select(
        "cnpj_raiz", "razao_social", "cnae_desc", "tipo_cp", "faturamento_total", "vl_cp_total",
        "icms_recolher_total")


# --- sector views --------------------------------------------------------------------------------

def sector_evolution(annual: DataFrame) -> DataFrame:
    """Per year: groups, twelve sector sums and mean revenue and tax per group."""
    sums = [("faturamento_setor", "faturamento_total"), ("receita_bruta_setor", "receita_bruta_total"),
            ("debitos_setor", "debitos_total"), ("creditos_setor", "creditos_total"),
            ("icms_setor", "icms_recolher_total"), ("dcip_setor", "cred_dcip_total"),
            ("saidas_internas_setor", "saidas_internas"), ("saidas_ie_setor", "saidas_interestaduais"),
            ("exportacao_setor", "exportacao"), ("entradas_internas_setor", "entradas_internas"),
            ("entradas_ie_setor", "entradas_interestaduais"), ("importacao_setor", "importacao")]
    return (annual.groupBy("ano")
            .agg(F.countDistinct("cnpj_raiz").alias("qtd_contribuintes"),
                 *[F.sum(c).alias(n) for n, c in sums],
                 F.avg("faturamento_total").cast("double").alias("faturamento_medio"),
                 F.avg("icms_recolher_total").cast("double").alias("icms_medio"))
            .orderBy("ano"))


def sector_kpis(panel: DataFrame, year: int | None = None) -> DataFrame:
    """Distinct groups and total revenue, tax due and presumed credit."""
    rows = panel if year is None else panel.where(F.col("ano") == year)
    return rows.agg(F.countDistinct("cnpj_raiz").alias("qtd_grupos"),
                    F.sum("faturamento_total").alias("fat_total"),
                    F.sum("icms_recolher_total").alias("icms_total"),
                    F.sum("cred_dcip_total").alias("dcip_total"))


def revenue_histogram(panel: DataFrame, year: int, n: int = 50) -> DataFrame:
    """Positive group revenue of ``year`` in ``n`` exact equal-width bins."""
    rows = panel.where((F.col("ano") == year) & (F.col("faturamento_total") > 0))
    return histogram(rows, "faturamento_total", n)


def tax_burden(panel: DataFrame) -> F.Column:
    return F.when(F.col("bc_saidas_total") > 0,
                  F.lit(100.0) * F.col("icms_recolher_total").cast("double")
                  / F.col("bc_saidas_total").cast("double")).otherwise(F.lit(0.0))


def tax_burden_distribution(panel: DataFrame, year: int, n: int = 50) -> DataFrame:
    """Effective tax rate of groups in ``year`` within 0..30 percent, in ``n`` bins."""
    rows = (panel.where(F.col("ano") == year).select(tax_burden(panel).alias("carga"))
            .where(F.col("carga").between(0, 30)))
    return histogram(rows, "carga", n)


def revenue_concentration(panel: DataFrame, year: int, k: int = 10) -> DataFrame:
    """Revenue of the ``k`` largest groups of ``year`` against all others.

    The top rows are added once under 'Top k' and subtracted from the total
    under 'Demais', so no join is needed.
    """
    rows = panel.where(F.col("ano") == year).select("cnpj_raiz", "faturamento_total")
    top = top_k(rows, k, [F.col("faturamento_total").desc_nulls_last(), "cnpj_raiz"])
    label = f"Top {int(k)}"
    zero = F.lit(0).cast("decimal(28,2)")
    parts = (top.select(F.lit(label).alias("grupo"), F.col("faturamento_total").alias("v"))
             .unionByName(rows.select(F.lit("Demais").alias("grupo"), F.col("faturamento_total").alias("v")))
             .unionByName(top.select(F.lit("Demais").alias("grupo"), (-F.col("faturamento_total")).alias("v")))
             .unionByName(rows.sparkSession.createDataFrame([(label,), ("Demais",)], "grupo string")
                          .select("grupo", zero.alias("v"))))
    return (parts.groupBy("grupo").agg(F.coalesce(F.sum("v"), zero).cast("decimal(38,2)").alias("faturamento"))
            .orderBy(F.col("grupo") == "Demais"))


def revenue_boxplot(panel: DataFrame, year: int, k: int = 10) -> DataFrame:
    """Box statistics of group revenue for the ``k`` audit teams with most revenue."""
    rows = panel.where((F.col("ano") == year) & F.col("nome_ges").isNotNull())
    teams = top_k(rows.groupBy("nome_ges").agg(F.sum("faturamento_total").alias("_t")), k,
                  [F.col("_t").desc_nulls_last(), "nome_ges"]).select("nome_ges")
    return box_stats(rows.join(teams, "nome_ges", "left_semi"), "nome_ges", "faturamento_total")


def correlation_matrix(panel: DataFrame, year: int) -> DataFrame:
    """Pearson correlation of every ordered pair of the 13 annual measures in ``year``."""
    return _corr_matrix(panel.where(F.col("ano") == year), CORRELATION_MEASURES)


def revenue_vs_tax_points(panel: DataFrame, year: int) -> DataFrame:
    """Revenue against tax per group in ``year``, sized by non-negative presumed credit."""
    zero = F.lit(0).cast("decimal(28,2)")
    return (panel.where((F.col("ano") == year) & (F.col("faturamento_total") > 0))
            .select("cnpj_raiz", "razao_social", "municipio", "faturamento_total", "icms_recolher_total",
                    F.greatest(F.col("cred_dcip_total"), zero).alias("dcip_positivo")))


# --- feature blocks ------------------------------------------------------------------------------

def revenue_growth(panel: DataFrame) -> DataFrame:
    """Revenue of each group's first and last year with revenue, and the change in %."""
    fat = F.col("faturamento_total")
    year_if_known = F.when(fat.isNotNull(), F.col("ano"))
    g = panel.groupBy("cnpj_raiz").agg(F.min_by(fat, year_if_known).alias("fat_primeiro_ano"),
                                       F.max_by(fat, year_if_known).alias("fat_ultimo_ano"))
    first, last = F.col("fat_primeiro_ano"), F.col("fat_ultimo_ano")
    change = F.when(first > 0, F.lit(100.0) * (last - first).cast("double") / first.cast("double")) \
        .otherwise(F.lit(0.0))
    return g.select("cnpj_raiz", "fat_primeiro_ano", "fat_ultimo_ano", change.alias("variacao_fat_pct"))


def credit_features(panel: DataFrame, credits: DataFrame) -> DataFrame:
    """Per panel group: total presumed credit, benefit types and any late credit (0 if none)."""
    k = credits.groupBy("cnpj_raiz").agg(
        F.sum("vl_cp_total").alias("cp_total_dcip"),
        F.countDistinct("tipo_beneficio").alias("qtd_tipos_ttd"),
        F.max("teve_extempraneo").alias("teve_extempraneo"))
    roots = panel.select("cnpj_raiz").distinct()
    return roots.join(k, "cnpj_raiz", "left").select(
        "cnpj_raiz",
        F.coalesce(F.col("cp_total_dcip"), F.lit(0)).cast("decimal(38,2)").alias("cp_total_dcip"),
        F.coalesce(F.col("qtd_tipos_ttd"), F.lit(0)).cast("bigint").alias("qtd_tipos_ttd"),
        F.coalesce(F.col("teve_extempraneo"), F.lit(0)).cast("int").alias("teve_extempraneo"))


def flag_features(panel: DataFrame, flags: DataFrame, names: list[str]) -> DataFrame:
    """Per panel group: distinct rules hit and one 0/1 column per rule in ``names``."""
    f = F.col("flag")
    per_root = flags.groupBy("cnpj_raiz").agg(
        F.countDistinct("flag").alias("qtd_flags"),
        *[F.max(F.when(f == n, 1).otherwise(0)).alias(n) for n in names])
    roots = panel.select("cnpj_raiz").distinct()
    return roots.join(per_root, "cnpj_raiz", "left").select(
        "cnpj_raiz", F.coalesce(F.col("qtd_flags"), F.lit(0)).cast("bigint").alias("qtd_flags"),
        *[F.coalesce(F.col(n), F.lit(0)).cast("int").alias(n) for n in names])


ANNUAL_FEATURE_SUMS = [
    ("fat_total", "faturamento_total"), ("receita_total", "receita_bruta_total"),
    ("bc_saidas_total", "bc_saidas_total"), ("bc_entradas_total", "bc_entradas_total"),
    ("debitos_total", "debitos_total"), ("creditos_total", "creditos_total"),
    ("icms_total", "icms_recolher_total"), ("dcip_total", "cred_dcip_total"),
    ("saidas_int", "saidas_internas"), ("saidas_ie", "saidas_interestaduais"),
    ("exportacao", "exportacao"), ("entradas_int", "entradas_internas"),
    ("entradas_ie", "entradas_interestaduais"), ("importacao", "importacao"),
]


def annual_features(panel: DataFrame, credits: DataFrame, flags: DataFrame, flag_names: list[str]) -> DataFrame:
    """One feature row per group: attributes, sums, means, volatility, ratios, growth, credit, flags.

    One aggregate over the panel computes the attributes, sums, moments and
    the first/last-year revenue; credit and rule features are aggregated per
    group on their own tables and joined to that one row per group.
    """
    fat = F.col("faturamento_total")
    year_if_known = F.when(fat.isNotNull(), F.col("ano"))
    g = panel.groupBy("cnpj_raiz").agg(
        F.max("razao_social").alias("razao_social"), F.max("cnae").alias("cnae"),
        F.max("cnae_desc").alias("cnae_desc"), F.max("regime_tributacao").alias("regime"),
        F.max("nome_ges").alias("nome_ges"), F.max("municipio").alias("municipio"),
        F.max("ind_simples_nacional").alias("ind_simples"),
        # The panel has one row per group and year, so counting years needs no distinct.
        F.count("ano").alias("qtd_anos"),
        F.max("qtd_estabelecimentos").alias("max_estabelecimentos"),
        *[F.sum(c).alias(n) for n, c in ANNUAL_FEATURE_SUMS],
        F.avg(fat).cast("double").alias("fat_medio"),
        F.avg("icms_recolher_total").cast("double").alias("icms_medio"),
        F.coalesce(F.stddev_samp(fat.cast("double")), F.lit(0.0)).alias("fat_std"),
        F.min_by(fat, year_if_known).alias("fat_primeiro_ano"),
        F.max_by(fat, year_if_known).alias("fat_ultimo_ano"))
    first, last = F.col("fat_primeiro_ano"), F.col("fat_ultimo_ano")
    g = g.withColumns({
        "total_saidas": (F.col("saidas_int") + F.col("saidas_ie") + F.col("exportacao")).cast("decimal(38,2)"),
        "total_entradas": (F.col("entradas_int") + F.col("entradas_ie") + F.col("importacao"))
        .cast("decimal(38,2)"),
        "variacao_fat_pct": F.when(first > 0, F.lit(100.0) * (last - first).cast("double") / first.cast("double"))
        .otherwise(F.lit(0.0)),
    })
    g = g.withColumns({
        "carga_tributaria": F.lit(100.0) * ratio("icms_total", "bc_saidas_total"),
        "pct_dcip_fat": F.lit(100.0) * ratio("dcip_total", "fat_total"),
        "pct_exportacao": F.lit(100.0) * ratio("exportacao", "total_saidas"),
        "pct_entradas_ie": F.lit(100.0) * ratio("entradas_ie", "total_entradas"),
        "razao_cred_deb": ratio("creditos_total", "debitos_total"),
        "coef_var_fat": F.lit(100.0) * ratio("fat_std", "fat_medio"),
    })
    k = credits.groupBy("cnpj_raiz").agg(
        F.sum("vl_cp_total").alias("cp_total_dcip"), F.countDistinct("tipo_beneficio").alias("qtd_tipos_ttd"),
        F.max("teve_extempraneo").alias("teve_extempraneo"))
    f = F.col("flag")
    hits = flags.groupBy("cnpj_raiz").agg(
        F.countDistinct("flag").alias("qtd_flags"),
        *[F.max(F.when(f == n, 1).otherwise(0)).alias(n) for n in flag_names])
    out = g.join(k, "cnpj_raiz", "left").join(hits, "cnpj_raiz", "left").withColumns({
        "cp_total_dcip": F.coalesce(F.col("cp_total_dcip"), F.lit(0)).cast("decimal(38,2)"),
        "qtd_tipos_ttd": F.coalesce(F.col("qtd_tipos_ttd"), F.lit(0)).cast("bigint"),
        "teve_extempraneo": F.coalesce(F.col("teve_extempraneo"), F.lit(0)).cast("int"),
        "qtd_flags": F.coalesce(F.col("qtd_flags"), F.lit(0)).cast("bigint"),
        **{n: F.coalesce(F.col(n), F.lit(0)).cast("int") for n in flag_names},
    })
    return out.select(*annual_feature_columns(flag_names))


def annual_feature_columns(flag_names: list[str]) -> list[str]:
    return (["cnpj_raiz", "razao_social", "cnae", "cnae_desc", "regime", "nome_ges", "municipio",
             "ind_simples", "qtd_anos", "max_estabelecimentos"]
            + [n for n, _ in ANNUAL_FEATURE_SUMS]
            + ["total_saidas", "total_entradas", "fat_medio", "icms_medio", "fat_std", "carga_tributaria",
               "pct_dcip_fat", "pct_exportacao", "pct_entradas_ie", "razao_cred_deb", "coef_var_fat",
               "fat_primeiro_ano", "fat_ultimo_ano", "variacao_fat_pct", "cp_total_dcip", "qtd_tipos_ttd",
               "teve_extempraneo", "qtd_flags"] + list(flag_names))


# Equivalent DuckDB SQL over views named like the raw tables, compared with the queries by the tests; year-scoped
# statements use the year 2024 and the default sizes.
_SUMS = ", ".join(f"SUM({m}) AS {m}" for m in MONTHLY_SERIES_MEASURES)

TAXPAYER_KPIS_SQL = f"""
SELECT cnpj_raiz, SUM(faturamento_total) AS fat_total, SUM(icms_recolher_total) AS icms_total,
       SUM(creditos_total) AS creditos_total, SUM(cred_dcip_total) AS dcip_total,
       MAX(qtd_estabelecimentos) AS max_estabelecimentos
FROM ({_ANNUAL}) GROUP BY cnpj_raiz
"""

MONTHLY_SERIES_SQL = f"""
SELECT cnpj_raiz, printf('%d-%02d', ano, mes) AS periodo, {_SUMS} FROM ({_MONTHLY}) GROUP BY 1, 2
"""

EFD_SERIES_SQL = f"""
SELECT cnpj_raiz, printf('%d-%02d', ano, mes) AS periodo, {", ".join(f"SUM({m}) AS {m}" for m in EFD_MEASURES)}
FROM efd_e110 GROUP BY 1, 2
"""

CREDIT_SERIES_SQL = """
SELECT cnpj_raiz, printf('%d-%02d', ano, mes) AS periodo, tipo_beneficio,
       SUM(vl_credito_presumido) AS vl_credito_presumido FROM dcip GROUP BY 1, 2, 3
"""

CREDIT_KPIS_SQL = f"""
WITH k AS (SELECT cnpj_raiz, COALESCE(SUM(vl_cp_total), 0) AS cp_total, list_sort(list(DISTINCT tipo_beneficio)) AS tipos,
                  MAX(teve_extempraneo) AS teve_extempraneo FROM ({_CREDITS}) GROUP BY cnpj_raiz),
     b AS (SELECT cnpj_raiz, SUM(faturamento_total) AS fat FROM analytic_base GROUP BY cnpj_raiz)
SELECT k.cnpj_raiz, k.cp_total, k.tipos, k.teve_extempraneo,
       CASE WHEN b.fat IS NULL THEN NULL WHEN b.fat > 0 THEN 100.0 * CAST(k.cp_total AS DOUBLE) / CAST(b.fat AS DOUBLE)
            ELSE 0.0 END AS pct_cp_faturamento
FROM k LEFT JOIN b ON k.cnpj_raiz = b.cnpj_raiz
"""

RECONCILE_DECLARATIONS_SQL = f"""
WITH e AS (SELECT cnpj_raiz, ano, SUM(vl_tot_debitos) AS efd_debitos, SUM(vl_tot_creditos) AS efd_creditos,
                  SUM(vl_icms_recolher) AS efd_icms FROM efd_e110 GROUP BY 1, 2)
SELECT COALESCE(a.cnpj_raiz, e.cnpj_raiz) AS cnpj_raiz, COALESCE(a.ano, e.ano) AS ano, a.debitos_total,
       a.creditos_total, a.icms_recolher_total, e.efd_debitos, e.efd_creditos, e.efd_icms,
       a.debitos_total - e.efd_debitos AS dif_debitos, a.creditos_total - e.efd_creditos AS dif_creditos,
       a.icms_recolher_total - e.efd_icms AS dif_icms
FROM ({_ANNUAL}) a FULL OUTER JOIN e ON a.cnpj_raiz = e.cnpj_raiz AND a.ano = e.ano
"""

TAXPAYER_HISTORY_SQL = _MONTHLY

REGISTRY_LISTING_SQL = f"SELECT DISTINCT {', '.join(REGISTRY_COLUMNS)} FROM cadastro"

REGISTRY_DISTRIBUTION_SQL = """
SELECT * FROM (SELECT 'cnae' AS dimensao, cnae AS valor, cnae_desc AS descricao, COUNT(*) AS qtd
               FROM cadastro GROUP BY cnae, cnae_desc
               ORDER BY qtd DESC, cnae NULLS LAST, cnae_desc NULLS LAST LIMIT 15)
UNION ALL SELECT 'ges', nome_ges, NULL, COUNT(*) FROM cadastro GROUP BY nome_ges
UNION ALL SELECT 'regime', regime_tributacao, NULL, COUNT(*) FROM cadastro GROUP BY regime_tributacao
"""

SEARCH_TAXPAYERS_SQL = f"""
SELECT DISTINCT {', '.join(REGISTRY_COLUMNS)} FROM cadastro
WHERE contains(translate(cnpj, './-', ''), 'malharia') OR contains(replace(ie, '.', ''), 'malharia')
   OR contains(upper(razao_social), 'MALHARIA')
ORDER BY {', '.join(c + ' NULLS LAST' for c in ['cnpj'] + [c for c in REGISTRY_COLUMNS if c != 'cnpj'])}
LIMIT 20
"""

TOP_REVENUE_SQL = f"""
WITH r AS (SELECT * FROM (SELECT cnpj_raiz, razao_social, cnae_desc, nome_ges, municipio,
             ROW_NUMBER() OVER (PARTITION BY cnpj_raiz ORDER BY ie NULLS LAST, razao_social NULLS LAST,
               cnae_desc NULLS LAST, nome_ges NULLS LAST, municipio NULLS LAST) AS rn
           FROM cadastro WHERE cnpj_raiz IS NOT NULL) WHERE rn = 1)
SELECT a.cnpj_raiz, r.razao_social, r.cnae_desc, r.nome_ges, r.municipio, a.faturamento_total,
       a.icms_recolher_total, a.cred_dcip_total
FROM ({_ANNUAL}) a JOIN r ON a.cnpj_raiz = r.cnpj_raiz WHERE a.ano = 2024
ORDER BY a.faturamento_total DESC NULLS LAST, a.cnpj_raiz LIMIT 10
"""

TOP_CREDIT_SQL = f"""
SELECT cnpj_raiz, razao_social, cnae_desc, tipo_cp, faturamento_total, vl_cp_total, icms_recolher_total
FROM analytic_base WHERE ano = 2024 AND vl_cp_total > 0 ORDER BY vl_cp_total DESC, cnpj_raiz LIMIT 10
"""

SECTOR_KPIS_SQL = f"""
SELECT COUNT(DISTINCT cnpj_raiz) AS qtd_grupos, SUM(faturamento_total) AS fat_total,
       SUM(icms_recolher_total) AS icms_total, SUM(cred_dcip_total) AS dcip_total FROM sector_panel
"""

REVENUE_HISTOGRAM_SQL = histogram_sql(
    "SELECT faturamento_total AS x FROM sector_panel WHERE ano = 2024 AND faturamento_total > 0", 50)

TAX_BURDEN_DISTRIBUTION_SQL = histogram_sql(f"""
SELECT x FROM (SELECT CASE WHEN bc_saidas_total > 0 THEN 100.0 * CAST(icms_recolher_total AS DOUBLE)
                            / CAST(bc_saidas_total AS DOUBLE) ELSE 0.0 END AS x
               FROM sector_panel WHERE ano = 2024) WHERE x BETWEEN 0 AND 30""", 50)

REVENUE_CONCENTRATION_SQL = f"""
WITH p AS (SELECT cnpj_raiz, faturamento_total FROM sector_panel WHERE ano = 2024),
     t AS (SELECT * FROM p ORDER BY faturamento_total DESC NULLS LAST, cnpj_raiz LIMIT 10)
SELECT 'Top 10' AS grupo, COALESCE((SELECT SUM(faturamento_total) FROM t), 0) AS faturamento
UNION ALL
SELECT 'Demais', COALESCE((SELECT SUM(faturamento_total) FROM p), 0) - COALESCE((SELECT SUM(faturamento_total) FROM t), 0)
"""

REVENUE_BOXPLOT_SQL = f"""
WITH p AS (SELECT nome_ges, CAST(faturamento_total AS DOUBLE) AS x FROM sector_panel
           WHERE ano = 2024 AND nome_ges IS NOT NULL),
     t AS (SELECT nome_ges FROM p GROUP BY nome_ges ORDER BY SUM(x) DESC NULLS LAST, nome_ges LIMIT 10),
     s AS (SELECT nome_ges, COUNT(x) AS n, MIN(x) AS minimo, quantile_cont(x, 0.25) AS q1,
                  quantile_cont(x, 0.5) AS mediana, quantile_cont(x, 0.75) AS q3, MAX(x) AS maximo
           FROM p WHERE nome_ges IN (SELECT nome_ges FROM t) AND x IS NOT NULL GROUP BY nome_ges)
SELECT s.*, (SELECT MIN(x) FROM p WHERE p.nome_ges = s.nome_ges AND x >= s.q1 - 1.5 * (s.q3 - s.q1)) AS whisker_lo,
       (SELECT MAX(x) FROM p WHERE p.nome_ges = s.nome_ges AND x <= s.q3 + 1.5 * (s.q3 - s.q1)) AS whisker_hi,
       (SELECT COUNT(*) FROM p WHERE p.nome_ges = s.nome_ges
          AND (x < s.q1 - 1.5 * (s.q3 - s.q1) OR x > s.q3 + 1.5 * (s.q3 - s.q1))) AS outliers
FROM s
"""

CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
  CASE WHEN stddev_pop(CAST({a} AS DOUBLE)) > 0 AND stddev_pop(CAST({b} AS DOUBLE)) > 0
       THEN GREATEST(-1.0, LEAST(1.0, covar_pop(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE))
            / (stddev_pop(CAST({a} AS DOUBLE)) * stddev_pop(CAST({b} AS DOUBLE))))) END AS corr
FROM sector_panel WHERE ano = 2024 AND {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a in CORRELATION_MEASURES for b in CORRELATION_MEASURES)

REVENUE_VS_TAX_POINTS_SQL = f"""
SELECT cnpj_raiz, razao_social, municipio, faturamento_total, icms_recolher_total,
       GREATEST(cred_dcip_total, 0) AS dcip_positivo
FROM sector_panel WHERE ano = 2024 AND faturamento_total > 0
"""

REVENUE_GROWTH_SQL = f"""
SELECT cnpj_raiz, f AS fat_primeiro_ano, l AS fat_ultimo_ano,
       CASE WHEN f > 0 THEN 100.0 * CAST(l - f AS DOUBLE) / CAST(f AS DOUBLE) ELSE 0.0 END AS variacao_fat_pct
FROM (SELECT cnpj_raiz, arg_min(faturamento_total, ano) FILTER (WHERE faturamento_total IS NOT NULL) AS f,
             arg_max(faturamento_total, ano) FILTER (WHERE faturamento_total IS NOT NULL) AS l
      FROM sector_panel GROUP BY cnpj_raiz)
"""

CREDIT_FEATURES_SQL = f"""
WITH k AS (SELECT cnpj_raiz, SUM(vl_cp_total) AS s, COUNT(DISTINCT tipo_beneficio) AS t, MAX(teve_extempraneo) AS e
           FROM ({_CREDITS}) GROUP BY cnpj_raiz)
SELECT p.cnpj_raiz, COALESCE(k.s, 0) AS cp_total_dcip, COALESCE(k.t, 0) AS qtd_tipos_ttd,
       COALESCE(k.e, 0) AS teve_extempraneo
FROM (SELECT DISTINCT cnpj_raiz FROM sector_panel) p LEFT JOIN k ON p.cnpj_raiz = k.cnpj_raiz
"""

_FLAG_NAMES = ["ICMS_BAIXO", "ENT_COMERCIAL", "CP_SEM_PROD", "CP_CUMULATIVO", "Q9070_Q14031"]

FLAG_FEATURES_SQL = f"""
WITH f AS ({_FLAGS}),
     g AS (SELECT cnpj_raiz, COUNT(DISTINCT flag) AS qtd_flags,
                  {", ".join(f"MAX(CASE WHEN flag = '{n}' THEN 1 ELSE 0 END) AS {n}" for n in _FLAG_NAMES)}
           FROM f GROUP BY cnpj_raiz)
SELECT p.cnpj_raiz, COALESCE(g.qtd_flags, 0) AS qtd_flags,
       {", ".join(f"COALESCE(g.{n}, 0) AS {n}" for n in _FLAG_NAMES)}
FROM (SELECT DISTINCT cnpj_raiz FROM sector_panel) p LEFT JOIN g ON p.cnpj_raiz = g.cnpj_raiz
"""

_RATIO = "CASE WHEN CAST({b} AS DOUBLE) > 0 THEN CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE) ELSE 0.0 END"

ANNUAL_FEATURES_SQL = f"""
WITH g AS (SELECT cnpj_raiz, MAX(razao_social) AS razao_social, MAX(cnae) AS cnae, MAX(cnae_desc) AS cnae_desc,
                  MAX(regime_tributacao) AS regime, MAX(nome_ges) AS nome_ges, MAX(municipio) AS municipio,
                  MAX(ind_simples_nacional) AS ind_simples, COUNT(DISTINCT ano) AS qtd_anos,
                  MAX(qtd_estabelecimentos) AS max_estabelecimentos,
                  {", ".join(f"SUM({c}) AS {n}" for n, c in ANNUAL_FEATURE_SUMS)},
                  AVG(faturamento_total) AS fat_medio, AVG(icms_recolher_total) AS icms_medio,
                  COALESCE(stddev_samp(CAST(faturamento_total AS DOUBLE)), 0.0) AS fat_std
           FROM sector_panel GROUP BY cnpj_raiz),
     h AS (SELECT *, saidas_int + saidas_ie + exportacao AS total_saidas,
                  entradas_int + entradas_ie + importacao AS total_entradas FROM g)
SELECT h.cnpj_raiz, razao_social, cnae, cnae_desc, regime, nome_ges, municipio, ind_simples, qtd_anos,
       max_estabelecimentos, {", ".join(n for n, _ in ANNUAL_FEATURE_SUMS)}, total_saidas, total_entradas,
       fat_medio, icms_medio, fat_std,
       100.0 * {_RATIO.format(a="icms_total", b="bc_saidas_total")} AS carga_tributaria,
       100.0 * {_RATIO.format(a="dcip_total", b="fat_total")} AS pct_dcip_fat,
       100.0 * {_RATIO.format(a="exportacao", b="total_saidas")} AS pct_exportacao,
       100.0 * {_RATIO.format(a="entradas_ie", b="total_entradas")} AS pct_entradas_ie,
       {_RATIO.format(a="creditos_total", b="debitos_total")} AS razao_cred_deb,
       100.0 * {_RATIO.format(a="fat_std", b="fat_medio")} AS coef_var_fat,
       r.fat_primeiro_ano, r.fat_ultimo_ano, r.variacao_fat_pct, c.cp_total_dcip, c.qtd_tipos_ttd, c.teve_extempraneo,
       f.qtd_flags, {", ".join("f." + n for n in _FLAG_NAMES)}
FROM h JOIN ({REVENUE_GROWTH_SQL}) r ON r.cnpj_raiz = h.cnpj_raiz
JOIN ({CREDIT_FEATURES_SQL}) c ON c.cnpj_raiz = h.cnpj_raiz
JOIN ({FLAG_FEATURES_SQL}) f ON f.cnpj_raiz = h.cnpj_raiz
"""
