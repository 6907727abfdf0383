"""The five annual audit rules, their union, severity grade and totals.

Each rule reads analytic-base rows (one per group and year) and yields at
most one row per group-year, so every rule is a filter or an equi-join on
(cnpj_raiz, ano) and never multiplies rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens.functions.columns import dec
from taxlens.plans.warehouse import registered_roots

# Rule tags, in the order the rules are listed.
ICMS_BAIXO = "ICMS_BAIXO"
ENT_COMERCIAL = "ENT_COMERCIAL"
CP_SEM_PROD = "CP_SEM_PROD"
CP_CUMULATIVO = "CP_CUMULATIVO"
Q9070_Q14031 = "Q9070_Q14031"
FLAGS = [ICMS_BAIXO, ENT_COMERCIAL, CP_SEM_PROD, CP_CUMULATIVO, Q9070_Q14031]

# Stored table name of each rule's hits.
RULE_TABLES = {
    ICMS_BAIXO: "flag_low_tax",
    ENT_COMERCIAL: "flag_resale_inflows",
    CP_SEM_PROD: "flag_credit_without_production",
    CP_CUMULATIVO: "flag_cumulative_credit",
    Q9070_Q14031: "flag_box_mismatch",
}

DEFAULT_SHARE = 0.5
DEFAULT_TOLERANCE = "0.01"


def _exact(value) -> F.Column:
    return dec(str(Decimal(str(value))))


def flag_low_tax(base: DataFrame, limit=0.02) -> DataFrame:
    """Tax due at most ``limit`` of a positive outflow tax base (exact decimals)."""
    icms, bc = F.col("icms_recolher_total"), F.col("bc_saidas_total")
    return (base.where((bc > 0) & (icms <= _exact(limit) * bc))
            .select("cnpj_raiz", "ano", "icms_recolher_total", "bc_saidas_total",
                    (F.lit(100.0) * icms.cast("double") / bc.cast("double")).alias("carga_tributaria")))


def flag_resale_inflows(base: DataFrame, cfop_summary: DataFrame, share) -> DataFrame:
    """Resale purchases above ``share`` (0..1) of all inflows; rows without a summary pass."""
    if share is None or not 0 <= float(share) <= 1:
        raise ValueError("share must be a fraction between 0 and 1")
    ent, com = F.col("vl_entradas"), F.col("vl_entradas_comerciais")
    summary = cfop_summary.select("cnpj_raiz", "ano", "vl_entradas", "vl_entradas_comerciais")
    return (base.select("cnpj_raiz", "ano").join(summary, ["cnpj_raiz", "ano"], "inner")
            .where((ent > 0) & (com > _exact(share) * ent))
            .select("cnpj_raiz", "ano", "vl_entradas", "vl_entradas_comerciais",
                    (F.lit(100.0) * com.cast("double") / ent.cast("double"))
                    .alias("pct_entradas_comerciais")))


def flag_credit_without_production(base: DataFrame, cfop_summary: DataFrame) -> DataFrame:
    """Presumed credit claimed in a year with no positive own production."""
    producing = (cfop_summary.where(F.col("vl_producao_propria") > 0)
                 .select("cnpj_raiz", "ano"))
    return (base.where(F.col("vl_cp_total") > 0)
            .join(producing, ["cnpj_raiz", "ano"], "left_anti")
            .select("cnpj_raiz", "ano", "vl_cp_total"))


def flag_cumulative_credit(base: DataFrame, cadastro: DataFrame) -> DataFrame:
    """TTD47/TTD372 credit while under the simplified regime or with late credit."""
    simples = (cadastro.where(F.col("cnpj_raiz").isNotNull()).groupBy("cnpj_raiz")
               .agg(F.max(F.when(F.col("ind_simples_nacional") == "S", 1).otherwise(0))
                    .cast("int").alias("simples")))
    late = F.when((F.col("extempraneo_47") == 1) | (F.col("extempraneo_372") == 1), 1).otherwise(0)
    return (base.join(simples, "cnpj_raiz", "left")
            .select("cnpj_raiz", "ano", F.coalesce(F.col("simples"), F.lit(0)).cast("int").alias("simples"),
                    late.cast("int").alias("extemporaneo"))
            .where((F.col("simples") == 1) | (F.col("extemporaneo") == 1)))


def flag_box_mismatch(base: DataFrame, boxes: DataFrame, tolerance=DEFAULT_TOLERANCE) -> DataFrame:
    """TTD47 group-years whose boxes break ``Q9070 + 3% x returns base = Q14031``."""
    zero = F.lit(0).cast("decimal(18,2)")
    filled = boxes.select("cnpj_raiz", "ano",
                          *[F.coalesce(F.col(c), zero).alias(c) for c in ("q9070", "bc_devolucoes", "q14031")])
    diff = (F.col("q9070") + dec("0.03") * F.col("bc_devolucoes") - F.col("q14031")).cast("decimal(22,4)")
    return (base.where(F.col("vl_cp_ttd47").isNotNull()).select("cnpj_raiz", "ano")
            .join(filled, ["cnpj_raiz", "ano"], "inner")
            .withColumn("diferenca", diff)
            .where(F.abs(F.col("diferenca")) > _exact(tolerance))
            .select("cnpj_raiz", "ano", "q9070", "bc_devolucoes", "q14031", "diferenca"))


def run_rules(base: DataFrame, cadastro: DataFrame, cfop_summary: DataFrame, boxes: DataFrame,
              share=DEFAULT_SHARE, tolerance=DEFAULT_TOLERANCE) -> dict[str, DataFrame]:
    """Hits of each rule, keyed by rule tag."""
    return {
        ICMS_BAIXO: flag_low_tax(base),
        ENT_COMERCIAL: flag_resale_inflows(base, cfop_summary, share),
        CP_SEM_PROD: flag_credit_without_production(base, cfop_summary),
        CP_CUMULATIVO: flag_cumulative_credit(base, cadastro),
        Q9070_Q14031: flag_box_mismatch(base, boxes, tolerance),
    }


def tag_union(hits: dict[str, DataFrame]) -> DataFrame:
    """Union of every rule's (cnpj_raiz, ano), tagged with the rule; nothing removed."""
    parts = [hits[f].select("cnpj_raiz", F.lit(f).alias("flag"), "ano") for f in FLAGS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flag_severity(flags: DataFrame, cadastro: DataFrame) -> DataFrame:
    """Per registered root: sorted distinct rules hit in any year, their count and grade."""
    per_root = flags.groupBy("cnpj_raiz").agg(F.array_sort(F.collect_set("flag")).alias("flags"))
    out = (registered_roots(cadastro).join(per_root, "cnpj_raiz", "left")
           .select("cnpj_raiz", F.coalesce(F.col("flags"), F.array().cast("array<string>")).alias("flags")))
    n = F.size("flags").cast("bigint")
    return out.select("cnpj_raiz", "flags", n.alias("qtd_flags"),
                      F.when(n == 0, "ok").when(n <= 2, "warn").otherwise("danger").alias("nivel"))


def flag_totals(flags: DataFrame) -> DataFrame:
    """Rows per rule, zeros included: exactly five rows."""
    spark = flags.sparkSession
    names = spark.createDataFrame([(f, i) for i, f in enumerate(FLAGS)], "flag string, pos int")
    counts = flags.groupBy("flag").agg(F.count(F.lit(1)).alias("total"))
    return (names.join(counts, "flag", "left").orderBy("pos")
            .select("flag", F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total")))


def _rules_sql(base_sql: str, share=DEFAULT_SHARE, tolerance=DEFAULT_TOLERANCE) -> dict[str, str]:
    return {
        ICMS_BAIXO: f"""SELECT cnpj_raiz, ano, icms_recolher_total, bc_saidas_total,
            100.0 * CAST(icms_recolher_total AS DOUBLE) / CAST(bc_saidas_total AS DOUBLE) AS carga_tributaria
            FROM ({base_sql}) b WHERE bc_saidas_total > 0 AND icms_recolher_total <= 0.02 * bc_saidas_total""",
        ENT_COMERCIAL: f"""SELECT b.cnpj_raiz, b.ano, c.vl_entradas, c.vl_entradas_comerciais,
            100.0 * CAST(c.vl_entradas_comerciais AS DOUBLE) / CAST(c.vl_entradas AS DOUBLE) AS pct_entradas_comerciais
            FROM ({base_sql}) b JOIN cfop_sumarizada c ON b.cnpj_raiz = c.cnpj_raiz AND b.ano = c.ano
            WHERE c.vl_entradas > 0 AND c.vl_entradas_comerciais > {share} * c.vl_entradas""",
        CP_SEM_PROD: f"""SELECT b.cnpj_raiz, b.ano, b.vl_cp_total FROM ({base_sql}) b
            WHERE b.vl_cp_total > 0 AND NOT EXISTS (SELECT 1 FROM cfop_sumarizada c
              WHERE c.cnpj_raiz = b.cnpj_raiz AND c.ano = b.ano AND c.vl_producao_propria > 0)""",
        CP_CUMULATIVO: f"""SELECT * FROM (SELECT b.cnpj_raiz, b.ano,
              CASE WHEN EXISTS (SELECT 1 FROM cadastro c WHERE c.cnpj_raiz = b.cnpj_raiz
                                AND c.ind_simples_nacional = 'S') THEN 1 ELSE 0 END AS simples,
              CASE WHEN b.extempraneo_47 = 1 OR b.extempraneo_372 = 1 THEN 1 ELSE 0 END AS extemporaneo
            FROM ({base_sql}) b) WHERE simples = 1 OR extemporaneo = 1""",
        Q9070_Q14031: f"""SELECT * FROM (SELECT b.cnpj_raiz, b.ano,
              COALESCE(q.q9070, 0) AS q9070, COALESCE(q.bc_devolucoes, 0) AS bc_devolucoes,
              COALESCE(q.q14031, 0) AS q14031,
              CAST(COALESCE(q.q9070, 0) + 0.03 * COALESCE(q.bc_devolucoes, 0) - COALESCE(q.q14031, 0)
                   AS DECIMAL(22,4)) AS diferenca
            FROM ({base_sql}) b JOIN dime_quadros q ON b.cnpj_raiz = q.cnpj_raiz AND b.ano = q.ano
            WHERE b.vl_cp_ttd47 IS NOT NULL) WHERE abs(diferenca) > {tolerance}""",
    }


def _all_flags_sql(base_sql: str) -> str:
    rules = _rules_sql(base_sql)
    return " UNION ALL ".join(f"SELECT cnpj_raiz, '{f}' AS flag, ano FROM ({rules[f]})" for f in FLAGS)


def _severity_sql(base_sql: str) -> str:
    return f"""
WITH f AS ({_all_flags_sql(base_sql)}),
     r AS (SELECT DISTINCT cnpj_raiz FROM cadastro WHERE cnpj_raiz IS NOT NULL),
     g AS (SELECT cnpj_raiz, list_sort(list(DISTINCT flag)) AS flags FROM f GROUP BY cnpj_raiz)
SELECT r.cnpj_raiz, COALESCE(g.flags, []::VARCHAR[]) AS flags,
       len(COALESCE(g.flags, []::VARCHAR[])) AS qtd_flags,
       CASE WHEN len(COALESCE(g.flags, []::VARCHAR[])) = 0 THEN 'ok'
            WHEN len(COALESCE(g.flags, []::VARCHAR[])) <= 2 THEN 'warn' ELSE 'danger' END AS nivel
FROM r LEFT JOIN g ON r.cnpj_raiz = g.cnpj_raiz
"""


def _totals_sql(base_sql: str) -> str:
    names = " UNION ALL ".join(f"SELECT '{f}' AS flag" for f in FLAGS)
    return f"""
WITH f AS ({_all_flags_sql(base_sql)}), n AS ({names})
SELECT n.flag, (SELECT COUNT(*) FROM f WHERE f.flag = n.flag) AS total FROM n
"""


# Equivalent DuckDB SQL of the rules with their default parameters, for the tests. The analytic base is a view.
_BASE = "SELECT * FROM analytic_base"
FLAG_LOW_TAX_SQL = _rules_sql(_BASE)[ICMS_BAIXO]
FLAG_RESALE_INFLOWS_SQL = _rules_sql(_BASE)[ENT_COMERCIAL]
FLAG_CREDIT_WITHOUT_PRODUCTION_SQL = _rules_sql(_BASE)[CP_SEM_PROD]
FLAG_CUMULATIVE_CREDIT_SQL = _rules_sql(_BASE)[CP_CUMULATIVO]
FLAG_BOX_MISMATCH_SQL = _rules_sql(_BASE)[Q9070_Q14031]
ALL_FLAGS_SQL = _all_flags_sql(_BASE)
FLAG_SEVERITY_SQL = _severity_sql(_BASE)
FLAG_TOTALS_SQL = _totals_sql(_BASE)
