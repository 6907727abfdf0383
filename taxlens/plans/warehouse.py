"""Annual declaration warehouse: monthly, annual and analytic-base tables.

The three tables form a chain. Raw monthly filings are cleaned and kept for
every establishment whose 8-digit group root is registered (branches that
are not registered themselves still count); they roll up to one row per
group and year; the analytic base adds one registry representative per group
and the presumed credit per benefit type for group-years that use TTD47 or
TTD372.

Scale notes: the registry side of the semi-join is reduced to distinct roots
(AQE broadcasts it when its measured size is under the threshold, otherwise a
shuffle join runs). The credit pivot is one conditional aggregate instead of
five joins. The representative is chosen with ``min_by`` in a hash
aggregate, so a group with very many registry rows is pre-aggregated on the
map side rather than sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens.sources.tables import RAW_DECLARATION_MEASURES

YEARS = (2020, 2024)

# Raw measure names that the monthly table renames; all others are kept.
MEASURE_RENAMES = {
    "vl_tot_cred": "vl_tot_creditos",
    "vl_tot_deb": "vl_tot_debitos",
    "vl_ent_int": "vl_ent_internas",
    "vl_ent_ies": "vl_ent_interestaduais",
    "vl_tot_ent_bc_imposto_retido": "vl_ent_bc_st",
    "vl_tot_ent_imposto_retido": "vl_ent_icms_st",
    "vl_tot_sai_bc_imposto_retido": "vl_sai_bc_st",
    "vl_tot_sai_imposto_retido": "vl_sai_icms_st",
}

# Annual total <- monthly measure.
ANNUAL_TOTALS = [
    ("faturamento_total", "vl_faturamento"),
    ("receita_bruta_total", "vl_receita_bruta"),
    ("bc_saidas_total", "vl_tot_sai_bc"),
    ("bc_entradas_total", "vl_tot_ent_bc"),
    ("debitos_total", "vl_tot_debitos"),
    ("creditos_total", "vl_tot_creditos"),
    ("icms_recolher_total", "vl_deb_recolher"),
    ("cred_dcip_total", "vl_cred_dcip"),
    ("saidas_internas", "vl_saidas_internas"),
    ("saidas_interestaduais", "vl_saidas_interestaduais"),
    ("exportacao", "vl_exportacao"),
    ("entradas_internas", "vl_ent_internas"),
    ("entradas_interestaduais", "vl_ent_interestaduais"),
    ("importacao", "vl_importacao"),
]
TOTAL_COLUMNS = [t for t, _ in ANNUAL_TOTALS]

REPRESENTATIVE_COLUMNS = ["ie", "cnpj", "razao_social", "cnae", "cnae_desc", "regime_tributacao"]

# Presumed-credit benefit types with a column of their own in the base.
BENEFITS = ["TTD47", "TTD372", "TTD409", "TTD410", "TTD411"]


def registered_roots(cadastro: DataFrame) -> DataFrame:
    """Distinct non-null group roots of the registry."""
    return cadastro.select("cnpj_raiz").where(F.col("cnpj_raiz").isNotNull()).distinct()


def monthly_declarations(raw: DataFrame, cadastro: DataFrame, years=YEARS) -> DataFrame:
    """Valid monthly filings of every establishment of a registered group.

    Keeps ``sn_cancelada = 0`` and reference years in ``years`` (inclusive);
    measures are renamed and null-filled with 0, ``qt_funcionarios`` stays
    nullable. Repeated filings are all kept.
    """
    lo, hi = years
    year = F.expr("try_cast(nu_ano_ref AS INT)")
    kept = (raw.where((F.col("sn_cancelada") == 0) & year.between(lo, hi))
            .withColumn("cnpj_raiz", F.substring("nu_cnpj", 1, 8)))
    kept = kept.join(registered_roots(cadastro), "cnpj_raiz", "left_semi")
    measures = [F.coalesce(F.col(m), F.lit(0).cast("decimal(18,2)")).alias(MEASURE_RENAMES.get(m, m))
                for m in RAW_DECLARATION_MEASURES]
    return kept.select(
        F.col("nu_ie").alias("ie"), F.col("nu_cnpj").alias("cnpj"), "cnpj_raiz",
        year.alias("ano"), F.col("nu_per_ref").alias("mes"), *measures, "qt_funcionarios")


def annual_declarations(monthly: DataFrame) -> DataFrame:
    """One row per group root and year: distinct establishments and 14 sums."""
    return (monthly.groupBy("cnpj_raiz", "ano")
            .agg(F.countDistinct("ie").alias("qtd_estabelecimentos"),
                 *[F.sum(m).alias(t) for t, m in ANNUAL_TOTALS]))


def group_representative(cadastro: DataFrame) -> DataFrame:
    """One registry row per group root: the one with the lowest ``ie`` text.

    A null ``ie`` sorts last. ``min_by`` over the ordering key keeps this a
    partial/final hash aggregate, safe for a group with a huge registry.
    """
    # Ties on ie are broken by the other copied columns so reruns agree.
    keys = []
    for c in REPRESENTATIVE_COLUMNS:
        keys += [F.col(c).isNull(), F.col(c)]
    order = F.struct(*keys)
    chosen = F.min_by(F.struct(*REPRESENTATIVE_COLUMNS), order)
    return (cadastro.where(F.col("cnpj_raiz").isNotNull())
            .groupBy("cnpj_raiz").agg(chosen.alias("r"))
            .select("cnpj_raiz", *[F.col(f"r.{c}").alias(c) for c in REPRESENTATIVE_COLUMNS]))


def annual_credits(dcip: DataFrame) -> DataFrame:
    """Presumed credit per group root, benefit type (exact text) and year."""
    return (dcip.groupBy("cnpj_raiz", "tipo_beneficio", "ano")
            .agg(F.sum("vl_credito_presumido").alias("vl_cp_total"),
                 F.count(F.lit(1)).alias("qtd_registros"),
                 F.max(F.when(F.col("extemporaneo") == 1, 1).otherwise(0)).cast("int")
                 .alias("teve_extempraneo")))


def credit_pivot(credits: DataFrame) -> DataFrame:
    """Credit and late flag per benefit type side by side, one row per group-year."""
    t = F.col("tipo_beneficio")
    aggs = [F.max(F.when(t == b, F.col("vl_cp_total"))).alias(f"vl_cp_{b.lower()}") for b in BENEFITS]
    aggs += [F.max(F.when(t == b, F.col("teve_extempraneo"))).alias(f"ext_{b.lower()}")
             for b in ("TTD47", "TTD372")]
    return (credits.where(t.isin(BENEFITS)).groupBy("cnpj_raiz", "ano").agg(*aggs))


def analytic_base(annual: DataFrame, cadastro: DataFrame, credits: DataFrame) -> DataFrame:
    """Registered group-years using TTD47 or TTD372, with representative and credits."""
    pivot = credit_pivot(credits).where(
        F.col("vl_cp_ttd47").isNotNull() | F.col("vl_cp_ttd372").isNotNull())
    rep = group_representative(cadastro)
    a47, a372 = F.col("vl_cp_ttd47"), F.col("vl_cp_ttd372")
    zero = F.lit(0).cast("decimal(28,2)")
    joined = (annual.join(registered_roots(cadastro), "cnpj_raiz", "left_semi")
              .join(pivot, ["cnpj_raiz", "ano"], "inner")
              .join(rep, "cnpj_raiz", "left"))
    return joined.select(
        "ie", "cnpj", "cnpj_raiz", "razao_social", "cnae", "cnae_desc", "regime_tributacao", "ano",
        *TOTAL_COLUMNS, "vl_cp_ttd47", "vl_cp_ttd372",
        (F.coalesce(a47, zero) + F.coalesce(a372, zero)).cast("decimal(28,2)").alias("vl_cp_total"),
        F.when(a47.isNotNull() & a372.isNotNull(), F.lit("TTD47+TTD372"))
        .when(a47.isNotNull(), F.lit("TTD47")).otherwise(F.lit("TTD372")).alias("tipo_cp"),
        "vl_cp_ttd409", "vl_cp_ttd410", "vl_cp_ttd411",
        F.coalesce(F.col("ext_ttd47"), F.lit(0)).cast("int").alias("extempraneo_47"),
        F.coalesce(F.col("ext_ttd372"), F.lit(0)).cast("int").alias("extempraneo_372"))


def registry_attributes(cadastro: DataFrame) -> DataFrame:
    """Per root, the byte-order maximum of seven attributes, each independently."""
    attrs = ["razao_social", "cnae", "cnae_desc", "regime_tributacao", "nome_ges", "municipio",
             "ind_simples_nacional"]
    return (cadastro.where(F.col("cnpj_raiz").isNotNull()).groupBy("cnpj_raiz")
            .agg(*[F.max(a).alias(a) for a in attrs]))


def sector_panel(annual: DataFrame, cadastro: DataFrame) -> DataFrame:
    """Annual totals of registered groups with their aggregated registry attributes."""
    return annual.join(registry_attributes(cadastro), "cnpj_raiz", "inner").select(
        "cnpj_raiz", "ano", "qtd_estabelecimentos", *TOTAL_COLUMNS, "razao_social", "cnae",
        "cnae_desc", "regime_tributacao", "nome_ges", "municipio", "ind_simples_nacional")


# Equivalent DuckDB SQL stating what each table holds (the tests compare the plans with it), over views
# named like the raw tables.
MONTHLY_DECLARATIONS_SQL = f"""
SELECT nu_ie AS ie, nu_cnpj AS cnpj, substr(nu_cnpj, 1, 8) AS cnpj_raiz,
       TRY_CAST(nu_ano_ref AS INTEGER) AS ano, nu_per_ref AS mes,
       {", ".join(f"COALESCE({m}, 0)::DECIMAL(18,2) AS {MEASURE_RENAMES.get(m, m)}" for m in RAW_DECLARATION_MEASURES)},
       qt_funcionarios
FROM dime_declaracoes
WHERE sn_cancelada = 0
  AND TRY_CAST(nu_ano_ref AS INTEGER) BETWEEN 2020 AND 2024
  AND substr(nu_cnpj, 1, 8) IN (SELECT cnpj_raiz FROM cadastro WHERE cnpj_raiz IS NOT NULL)
"""

ANNUAL_DECLARATIONS_SQL = f"""
SELECT cnpj_raiz, ano, COUNT(DISTINCT ie) AS qtd_estabelecimentos,
       {", ".join(f"SUM({m}) AS {t}" for t, m in ANNUAL_TOTALS)}
FROM ({MONTHLY_DECLARATIONS_SQL}) m
GROUP BY cnpj_raiz, ano
"""

GROUP_REPRESENTATIVE_SQL = """
SELECT cnpj_raiz, ie, cnpj, razao_social, cnae, cnae_desc, regime_tributacao FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY cnpj_raiz ORDER BY ie ASC NULLS LAST, cnpj ASC NULLS LAST,
    razao_social ASC NULLS LAST, cnae ASC NULLS LAST, cnae_desc ASC NULLS LAST,
    regime_tributacao ASC NULLS LAST) AS rn
  FROM cadastro WHERE cnpj_raiz IS NOT NULL) WHERE rn = 1
"""

ANNUAL_CREDITS_SQL = """
SELECT cnpj_raiz, tipo_beneficio, ano, SUM(vl_credito_presumido) AS vl_cp_total,
       COUNT(*) AS qtd_registros,
       MAX(CASE WHEN extemporaneo = 1 THEN 1 ELSE 0 END) AS teve_extempraneo
FROM dcip GROUP BY cnpj_raiz, tipo_beneficio, ano
"""
