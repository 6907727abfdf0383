"""Toll audit risk scoring of filings.

Eligible filings (two or more invoice lines) get a feature row, a rule
score with percentile thresholds, an isolation-forest anomaly score scaled
to 0..100, a blended final score with bands and rank, k-means profiles and
plain-language reasons. Everything runs on entity-sized frames; only
percentiles, extremes and model parameters reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens.functions.columns import round_half_away
from taxlens.operators.clustering import kmeans, project
from taxlens.operators.histogram import histogram_by
from taxlens.operators.isolation_forest import isolation_forest
from taxlens.operators.ranking import competition_rank, top_k
from taxlens.operators.scaling import standardize
from taxlens.operators.statistics import correlation_with, percentiles
from taxlens.plans.annual_scoring import TooFewEntities, band_of
from taxlens.plans.toll_overview import DECLARANT_OVERVIEW_SQL

KEY = "identificadorarquivo"

OVERVIEW_MEASURES = ["total_operacoes", "total_notas", "total_parceiros", "total_itens", "vl_remessas",
                     "vl_retornos", "vl_industrializacao", "total_icms", "meses_ativos"]
DERIVED = ["saldo_remessa_retorno", "pct_retorno", "valor_medio_operacao", "icms_por_operacao",
           "concentracao_parceiros"]
BALANCE_MEASURES = ["total_saldo_valor", "itens_pendentes", "itens_ok", "itens_excesso"]

# The sixteen model inputs.
MODEL_INPUTS = ["total_operacoes", "total_notas", "total_parceiros", "total_itens", "vl_remessas", "vl_retornos",
                "vl_industrializacao", "total_icms", "meses_ativos", "saldo_remessa_retorno", "pct_retorno",
                "valor_medio_operacao", "icms_por_operacao", "concentracao_parceiros", "total_saldo_valor",
                "itens_pendentes"]

MIN_FILINGS = 5

# Toll risk bands, closed on the right: (-1, 25], (25, 50], (50, 75], (75, 100].
BANDS = [(25, "Baixa"), (50, "Moderada"), (75, "Alta"), (100, "Crítica")]

PROFILE_METRICS = ["total_operacoes", "vl_remessas", "vl_retornos", "pct_retorno", "saldo_remessa_retorno",
                   "itens_pendentes", "concentracao_parceiros", "score_final"]

PEER_METRICS = ["total_operacoes", "vl_remessas", "vl_retornos", "pct_retorno", "total_icms", "total_parceiros"]


def _d(c: str):
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def toll_features(overview: DataFrame, balances: DataFrame) -> DataFrame:
    """One row per filing with two or more lines: overview measures, ratios, balance counts."""
    v = overview.where(F.col("total_operacoes") >= 2).select(KEY, *[_d(c).alias(c) for c in OVERVIEW_MEASURES])
    b = balances.select(KEY, *[_d(c).alias(c) for c in BALANCE_MEASURES])
    ops, rem, ret = F.col("total_operacoes"), F.col("vl_remessas"), F.col("vl_retornos")
    j = v.join(b, KEY, "left").select(
        KEY, *OVERVIEW_MEASURES,
        (rem - ret).alias("saldo_remessa_retorno"),
        F.when(rem > 0, F.lit(100.0) * ret / rem).otherwise(F.lit(0.0)).alias("pct_retorno"),
        F.when(ops > 0, (rem + ret) / ops).otherwise(F.lit(0.0)).alias("valor_medio_operacao"),
        F.when(ops > 0, F.col("total_icms") / ops).otherwise(F.lit(0.0)).alias("icms_por_operacao"),
        (ops / F.greatest(F.col("total_parceiros"), F.lit(1.0))).alias("concentracao_parceiros"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in BALANCE_MEASURES])
    return j


def rule_thresholds(features: DataFrame) -> dict[str, float | None]:
    return percentiles(features, {"saldo_p90": ("saldo_remessa_retorno", 0.9),
                                  "remessas_p80": ("vl_remessas", 0.8),
                                  "concentracao_p90": ("concentracao_parceiros", 0.9)})


def toll_rule_score(features: DataFrame) -> DataFrame:
    """Additive rule points (at most 125) and the score as % of the highest points."""
    p = rule_thresholds(features)
    saldo, rem, pct = F.col("saldo_remessa_retorno"), F.col("vl_remessas"), F.col("pct_retorno")
    terms = []
    if p["saldo_p90"] is not None and p["saldo_p90"] > 0:
        terms += [F.when(saldo > F.lit(p["saldo_p90"]), 25).otherwise(0),
                  F.when(saldo > F.lit(p["saldo_p90"] / 2), 10).otherwise(0)]
    terms += [F.when((rem > 0) & (pct < 50), 20).otherwise(0), F.when((rem > 0) & (pct < 20), 10).otherwise(0)]
    if p["remessas_p80"] is not None and p["remessas_p80"] > 0:
        terms.append(F.when(rem > F.lit(p["remessas_p80"]), 15).otherwise(0))
    if p["concentracao_p90"] is not None and p["concentracao_p90"] > 0:
        terms.append(F.when(F.col("concentracao_parceiros") > F.lit(p["concentracao_p90"]), 10).otherwise(0))
    pend = F.col("itens_pendentes")
    terms += [F.when(pend > 0, 15).otherwise(0), F.when(pend > 5, 10).otherwise(0)]
    vm = F.col("valor_medio_operacao")
    r = F.when(vm > 0, F.col("icms_por_operacao") / vm).otherwise(F.lit(0.0))
    terms.append(F.when(r < 0.01, 10).otherwise(0))
    points = terms[0]
    for t in terms[1:]:
        points = points + t
    pts = features.select(KEY, points.cast("double").alias("pontos"))
    top = pts.agg(F.max("pontos")).first()[0]
    score = (F.lit(100.0) * F.col("pontos") / F.lit(top)) if top and top > 0 else F.col("pontos")
    return pts.select(KEY, "pontos", score.alias("score_regras"))


def standardized(features: DataFrame) -> DataFrame:
    n = features.count()
    if n < MIN_FILINGS:
        raise TooFewEntities(f"toll scoring needs at least {MIN_FILINGS} eligible filings, got {n}")
    return standardize(features, KEY, MODEL_INPUTS)


def toll_isolation_forest(features: DataFrame, trees: int = 200, contamination: float = 0.15,
                          seed: int = 42) -> DataFrame:
    """Anomaly decision and outlier flag per eligible filing (contamination 5-40%)."""
    if not 0.05 <= contamination <= 0.40:
        raise ValueError("contamination must lie between 0.05 and 0.40")
    return isolation_forest(standardized(features), KEY, MODEL_INPUTS, trees, contamination, seed)


def anomaly_risk(forest: DataFrame) -> DataFrame:
    """``100 (max - decision) / (max - min)``: the most anomalous filing scores highest."""
    row = forest.agg(F.min("decision").alias("lo"), F.max("decision").alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    risk = (F.lit(0.0) if lo is None or hi == lo
            else F.lit(100.0) * (F.lit(hi) - F.col("decision")) / F.lit(hi - lo))
    return forest.select(KEY, "decision", risk.alias("risk_score"))


def blend_scores(risk: DataFrame, rules: DataFrame, ml_weight: float = 0.6) -> DataFrame:
    """``w risk + (1 - w) rules`` clamped to 0..100, with its band."""
    if not 0 <= ml_weight <= 1:
        raise ValueError("ml_weight must lie between 0 and 1")
    w = float(ml_weight)
    j = risk.select(KEY, "risk_score").join(rules.select(KEY, "score_regras"), KEY)
    final = F.least(F.greatest(F.lit(w) * F.col("risk_score") + F.lit(1.0 - w) * F.col("score_regras"),
                               F.lit(0.0)), F.lit(100.0))
    return j.select(KEY, "risk_score", "score_regras", final.alias("score_final")) \
        .withColumn("faixa", band_of("score_final", BANDS))


def toll_clusters(features: DataFrame, k: int = 4, restarts: int = 10, seed: int = 42) -> DataFrame:
    """K-means profiles (k 2..8) over the standardized inputs, with a 2-D projection."""
    if not 2 <= k <= 8:
        raise ValueError("k must lie between 2 and 8")
    std = standardized(features)
    labels = kmeans(std, KEY, MODEL_INPUTS, k, restarts, seed)
    coords, _ = project(std, KEY, MODEL_INPUTS, names=("pca_x", "pca_y"))
    return labels.join(coords, KEY).select(KEY, "cluster", "pca_x", "pca_y")


def toll_cluster_members(labels: DataFrame, overview: DataFrame) -> DataFrame:
    """Filings of each cluster with name and main figures, largest shippers first."""
    rem = F.col("vl_remessas").cast("double")
    share = F.when(rem > 0, F.lit(100.0) * F.col("vl_retornos").cast("double") / rem).otherwise(F.lit(0.0))
    return (labels.select(KEY, "cluster").join(overview, KEY)
            .select("cluster", KEY, "codigocnpj", "nomeempresarial", "total_operacoes", "vl_remessas", "vl_retornos",
                    share.alias("pct_retorno"), "total_icms", "total_parceiros")
            .orderBy("cluster", F.col("vl_remessas").desc(), KEY))


def toll_score_summary(blended: DataFrame) -> DataFrame:
    """Filings per priority band, highest band first; an empty band counts 0."""
    bands = [label for _, label in reversed(BANDS)]
    counts = blended.agg(*[F.count_if(F.col("faixa") == label).alias(label) for label in bands])
    return counts.select(F.inline(F.array(*[F.struct(F.lit(label).alias("faixa"), F.col(f"`{label}`").alias("qtd")) for label in bands])))


def toll_cluster_profiles(labels: DataFrame, features: DataFrame, blended: DataFrame) -> DataFrame:
    """Per cluster and metric: size, rounded mean and mean relative to the largest cluster mean."""
    j = labels.select(KEY, "cluster").join(features, KEY).join(blended.select(KEY, "score_final"), KEY)
    means = j.groupBy("cluster").agg(F.count(F.lit(1)).alias("qtd"),
                                     *[round_half_away(F.avg(m), 2).alias(m) for m in PROFILE_METRICS])
    long = means.select("cluster", "qtd", F.inline(F.array(
        *[F.struct(F.lit(m).alias("metrica"), F.col(m).alias("media")) for m in PROFILE_METRICS])))
    tops = long.groupBy("metrica").agg(F.max("media").alias("_top"))
    return (long.join(F.broadcast(tops), "metrica")
            .select("cluster", "metrica", "qtd", "media",
                    F.when(F.col("_top") > 0, F.col("media") / F.col("_top")).otherwise(F.lit(0.0))
                    .alias("relativo"))
            .orderBy("cluster", "metrica"))


def explain_risk(features: DataFrame, risk: DataFrame) -> DataFrame:
    """Ordered reasons why each filing looks risky; empty when none applies."""
    p90 = percentiles(features, {"c": ("concentracao_parceiros", 0.9)})["c"]
    conc = F.col("concentracao_parceiros") > F.lit(p90) if p90 is not None else F.lit(False)
    j = features.join(risk.select(KEY, "risk_score"), KEY, "left")
    reasons = F.array_compact(F.array(
        F.when((F.col("pct_retorno") < 50) & (F.col("vl_remessas") > 0), F.lit("RETORNO_BAIXO")),
        F.when(F.col("saldo_remessa_retorno") > 0, F.lit("SALDO_POSITIVO")),
        F.when(F.col("itens_pendentes") > 0, F.lit("ITENS_PENDENTES")),
        F.when(conc, F.lit("ALTA_CONCENTRACAO")),
        F.when(F.col("risk_score") > 75, F.lit("ANOMALIA_ML"))))
    return j.select(KEY, reasons.alias("reasons"))


def peer_comparison(features: DataFrame) -> DataFrame:
    """Six raw metrics of each filing beside their mean over all eligible filings."""
    row = features.agg(*[F.avg(m).alias(m) for m in PEER_METRICS]).first()
    return features.select(KEY, F.inline(F.array(*[
        F.struct(F.lit(m).alias("metrica"), F.col(m).alias("valor"), F.lit(row[m]).cast("double").alias("media"))
        for m in PEER_METRICS])))


def score_drivers(features: DataFrame, blended: DataFrame) -> DataFrame:
    """Absolute correlation of each model input with the final score, strongest first."""
    j = features.join(blended.select(KEY, "score_final"), KEY)
    c = correlation_with(j, MODEL_INPUTS, "score_final", "feature", "abs_corr")
    return c.select("feature", F.abs("abs_corr").alias("abs_corr")).orderBy(
        F.col("abs_corr").desc_nulls_last(), "feature")


def score_histogram_by_band(blended: DataFrame, n: int = 25) -> DataFrame:
    """Final scores in ``n`` equal-width bins, counted per band (non-empty cells only)."""
    return histogram_by(blended, "score_final", n, "faixa")


def scoring_table(features: DataFrame, overview: DataFrame, ml_weight: float = 0.6,
                  contamination: float = 0.15, k: int = 4, trees: int = 200, seed: int = 42,
                  restarts: int = 10) -> DataFrame:
    """Every eligible filing with registry data, scores, band, rank and cluster."""
    if not 0.05 <= contamination <= 0.40:
        raise ValueError("contamination must lie between 0.05 and 0.40")
    std = standardized(features)
    forest = isolation_forest(std, KEY, MODEL_INPUTS, trees, contamination, seed)
    blended = blend_scores(anomaly_risk(forest), toll_rule_score(features), ml_weight)
    ranked = competition_rank(blended, "score_final", "ranking")
    labels = kmeans(std, KEY, MODEL_INPUTS, k, restarts, seed)
    out = (ranked.join(forest.select(KEY, "is_anomalia"), KEY).join(labels, KEY)
           .join(overview.select(KEY, "codigocnpj", "nomeempresarial"), KEY, "left"))
    return out.select(KEY, "codigocnpj", "nomeempresarial", "score_regras", "is_anomalia", "risk_score",
                      "score_final", "faixa", "ranking", "cluster")


def top_scored(scoring: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` highest final scores, ties by ascending filing id."""
    return top_k(scoring, k, [F.col("score_final").desc_nulls_last(), KEY]).select(
        KEY, "codigocnpj", "nomeempresarial", "score_regras", "risk_score", "score_final", "faixa", "ranking")


# Equivalent DuckDB SQL of the deterministic parts of the scoring; the tests compare the queries with it.
def _features_sql() -> str:
    v = ", ".join(f"COALESCE(CAST(v.{c} AS DOUBLE), 0.0) AS {c}" for c in OVERVIEW_MEASURES)
    b = ", ".join(f"COALESCE(CAST(b.{c} AS DOUBLE), 0.0) AS {c}" for c in BALANCE_MEASURES)
    inner = f"""SELECT v.identificadorarquivo, {v}, {b}
        FROM ({DECLARANT_OVERVIEW_SQL}) v
        LEFT JOIN balance_by_declarant b ON b.identificadorarquivo = v.identificadorarquivo
        WHERE v.total_operacoes >= 2"""
    return f"""
SELECT identificadorarquivo, {", ".join(OVERVIEW_MEASURES)},
       vl_remessas - vl_retornos AS saldo_remessa_retorno,
       CASE WHEN vl_remessas > 0 THEN 100.0 * vl_retornos / vl_remessas ELSE 0.0 END AS pct_retorno,
       CASE WHEN total_operacoes > 0 THEN (vl_remessas + vl_retornos) / total_operacoes ELSE 0.0 END
         AS valor_medio_operacao,
       CASE WHEN total_operacoes > 0 THEN total_icms / total_operacoes ELSE 0.0 END AS icms_por_operacao,
       total_operacoes / GREATEST(total_parceiros, 1.0) AS concentracao_parceiros,
       {", ".join(BALANCE_MEASURES)}
FROM ({inner})
"""


TOLL_FEATURES_SQL = _features_sql()

TOLL_RULE_SCORE_SQL = f"""
WITH f AS ({TOLL_FEATURES_SQL}),
     p AS (SELECT quantile_cont(saldo_remessa_retorno, 0.9) AS s90, quantile_cont(vl_remessas, 0.8) AS r80,
                  quantile_cont(concentracao_parceiros, 0.9) AS c90 FROM f),
     pts AS (SELECT identificadorarquivo, CAST(
               (CASE WHEN p.s90 > 0 AND saldo_remessa_retorno > p.s90 THEN 25 ELSE 0 END)
             + (CASE WHEN p.s90 > 0 AND saldo_remessa_retorno > p.s90 / 2 THEN 10 ELSE 0 END)
             + (CASE WHEN vl_remessas > 0 AND pct_retorno < 50 THEN 20 ELSE 0 END)
             + (CASE WHEN vl_remessas > 0 AND pct_retorno < 20 THEN 10 ELSE 0 END)
             + (CASE WHEN p.r80 > 0 AND vl_remessas > p.r80 THEN 15 ELSE 0 END)
             + (CASE WHEN p.c90 > 0 AND concentracao_parceiros > p.c90 THEN 10 ELSE 0 END)
             + (CASE WHEN itens_pendentes > 0 THEN 15 ELSE 0 END)
             + (CASE WHEN itens_pendentes > 5 THEN 10 ELSE 0 END)
             + (CASE WHEN (CASE WHEN valor_medio_operacao > 0 THEN icms_por_operacao / valor_medio_operacao
                                ELSE 0.0 END) < 0.01 THEN 10 ELSE 0 END) AS DOUBLE) AS pontos
             FROM f, p)
SELECT identificadorarquivo, pontos,
       CASE WHEN (SELECT MAX(pontos) FROM pts) > 0 THEN 100.0 * pontos / (SELECT MAX(pontos) FROM pts)
            ELSE pontos END AS score_regras
FROM pts
"""

PEER_COMPARISON_SQL = f"""
WITH f AS ({TOLL_FEATURES_SQL})
{" UNION ALL ".join(f"SELECT identificadorarquivo, '{m}' AS metrica, {m} AS valor, (SELECT AVG({m}) FROM f) AS media FROM f" for m in PEER_METRICS)}
"""
