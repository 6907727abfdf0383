"""Annual audit risk scoring of company groups.

From one feature row per group: z-scored and min-max-scaled model inputs,
an isolation-forest anomaly flag, a weighted risk score on 0..100, risk
bands, competition rank, k-means profiles and a 2-D projection.

The feature table is entity-sized (one row per group); callers cut its
lineage once (checkpoint or stored table) before the several passes below.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens.operators.clustering import cluster_count, kmeans, project
from taxlens.operators.isolation_forest import isolation_forest
from taxlens.operators.ranking import competition_rank, top_k
from taxlens.operators.scaling import min_max_scale, standardize
from taxlens.functions.columns import round_half_away
from taxlens.plans.annual_panels import ANNUAL_FEATURES_SQL

KEY = "cnpj_raiz"

# The twenty model inputs, in model order.
MODEL_INPUTS = ["carga_tributaria", "pct_dcip_fat", "pct_exportacao", "pct_entradas_ie", "razao_cred_deb",
                "coef_var_fat", "fat_total", "fat_medio", "icms_total", "icms_medio", "dcip_total",
                "variacao_fat_pct", "cp_total_dcip", "qtd_tipos_ttd", "teve_extempraneo", "qtd_flags",
                "bc_saidas_total", "bc_entradas_total", "total_saidas", "total_entradas"]

MIN_GROUPS = 5

# Risk bands, closed on the right: (-1, 25], (25, 50], (50, 75], (75, 100].
BANDS = [(25, "Baixo"), (50, "Moderado"), (75, "Alto"), (100, "Crítico")]

PROFILE_INDICATORS = ["carga_tributaria", "pct_dcip_fat", "razao_cred_deb", "coef_var_fat", "pct_entradas_ie",
                      "pct_exportacao"]

PROFILE_METRICS = ["fat_total", "icms_total", "carga_tributaria", "pct_dcip_fat", "qtd_flags", "razao_cred_deb",
                   "variacao_fat_pct", "score_fiscal"]


class TooFewEntities(ValueError):
    """Scoring needs a minimum number of entities to scale and rank them."""


def require_rows(df: DataFrame, minimum: int = MIN_GROUPS, what: str = "groups") -> int:
    n = df.count()
    if n < minimum:
        raise TooFewEntities(f"risk scoring needs at least {minimum} {what}, got {n}")
    return n


def standardized_features(features: DataFrame) -> DataFrame:
    """Z-scores (population deviation) of the 20 model inputs; at least 5 groups."""
    require_rows(features)
    return standardize(features, KEY, MODEL_INPUTS)


def min_max_features(features: DataFrame) -> DataFrame:
    """Each model input scaled to 0..1 across groups (a constant column gives 0)."""
    return min_max_scale(features, KEY, MODEL_INPUTS)


def anomaly_flags(standardized: DataFrame, trees: int = 200, contamination: float = 0.15,
                  seed: int = 42) -> DataFrame:
    """Isolation-forest decision and outlier flag per group."""
    return isolation_forest(standardized, KEY, MODEL_INPUTS, trees, contamination, seed)


def risk_score(features: DataFrame, scaled: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Weighted score: six rule terms plus the anomaly flag, rescaled to 0..100, 2 places."""
    require_rows(features)
    n = {c: F.col(f"n.{c}") for c in MODEL_INPUTS}
    raw = (F.lit(20.0) * (F.lit(1.0) - n["carga_tributaria"]) + F.lit(15.0) * n["pct_dcip_fat"]
           + F.lit(25.0) * n["qtd_flags"] + F.lit(10.0) * F.col("f.teve_extempraneo").cast("double")
           + F.lit(10.0) * n["razao_cred_deb"] + F.lit(15.0) * F.col("a.is_anomalia").cast("double")
           + F.lit(5.0) * (F.lit(1.0) - n["variacao_fat_pct"]))
    joined = (features.select(KEY, "teve_extempraneo").alias("f")
              .join(scaled.alias("n"), KEY).join(anomalies.alias("a"), KEY)
              .select(F.col(KEY), F.col("a.is_anomalia").alias("is_anomalia"), raw.alias("_raw")))
    row = joined.agg(F.min("_raw").alias("lo"), F.max("_raw").alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None or hi == lo:
        score = F.lit(50.0)
    else:
        score = round_half_away(F.lit(100.0) * (F.col("_raw") - F.lit(lo)) / F.lit(hi - lo), 2)
    return joined.select(KEY, "is_anomalia", score.alias("score_fiscal"))


def band_of(score, bands=BANDS):
    s = F.col(score) if isinstance(score, str) else score
    expr = None
    lower = -1
    for upper, label in bands:
        cond = (s > lower) & (s <= upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        lower = upper
    return expr


def risk_bands(scored: DataFrame) -> DataFrame:
    return scored.select(KEY, "score_fiscal", band_of("score_fiscal").alias("faixa_risco"))


def risk_rank(scored: DataFrame) -> DataFrame:
    return competition_rank(scored.select(KEY, "score_fiscal"), "score_fiscal", "ranking")


def clusters(standardized: DataFrame, restarts: int = 10, seed: int = 42) -> DataFrame:
    """K-means with ``k = min(5, max(2, n // 10))`` over the standardized inputs."""
    n = standardized.count()
    return kmeans(standardized, KEY, MODEL_INPUTS, cluster_count(n), restarts, seed)


def _percent_1(share: float) -> float:
    """A share as a percentage rounded half up to one decimal place."""
    return float(Decimal(repr(float(share) * 100)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


def projection(standardized: DataFrame) -> DataFrame:
    """First two principal components and their variance shares in percent (1 place)."""
    coords, shares = project(standardized, KEY, MODEL_INPUTS)
    second = _percent_1(shares[1]) if len(shares) > 1 else 0.0
    return coords.select(KEY, "pc1", "pc2", F.lit(_percent_1(shares[0])).alias("var_pc1"),
                         F.lit(second).alias("var_pc2"))


def cluster_profiles(labels: DataFrame, features: DataFrame, scored: DataFrame) -> DataFrame:
    """Size and rounded means of eight metrics per cluster."""
    j = labels.join(features, KEY).join(scored.select(KEY, "score_fiscal"), KEY)
    return (j.groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("qtd"),
                 *[round_half_away(F.avg(F.col(m).cast("double")), 2).alias(m) for m in PROFILE_METRICS])
            .orderBy("cluster"))


def score_summary(scoring: DataFrame) -> DataFrame:
    """Groups, anomalies, mean score and groups per band (empty bands 0)."""
    band = F.col("faixa_risco")
    return scoring.agg(
        F.count(F.lit(1)).alias("grupos"), F.count_if(F.col("is_anomalia") == 1).alias("anomalias"),
        F.avg("score_fiscal").alias("score_medio"),
        *[F.count_if(band == label).alias(name)
          for name, label in zip(["baixo", "moderado", "alto", "critico"], [b[1] for b in BANDS])])


def risk_profile(features: DataFrame) -> DataFrame:
    """Six indicators of every group and their sector mean, both min-max scaled."""
    clean = features.select(KEY, *[F.col(c).cast("double").alias(c) for c in PROFILE_INDICATORS])
    aggs = []
    for i, c in enumerate(PROFILE_INDICATORS):
        aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"), F.avg(c).alias(f"m{i}")]
    st = clean.agg(*aggs).first()
    rows = []
    for i, c in enumerate(PROFILE_INDICATORS):
        lo, hi, m = st[f"lo{i}"], st[f"hi{i}"], st[f"m{i}"]
        if lo is None or hi == lo:
            valor, media = F.lit(0.0), F.lit(0.0)
        else:
            valor = (F.col(c) - F.lit(lo)) / F.lit(hi - lo)
            media = F.lit((m - lo) / (hi - lo))
        rows.append(F.struct(F.lit(c).alias("indicador"), valor.alias("valor"), media.alias("media")))
    return clean.select(KEY, F.inline(F.array(*rows)))


def audit_shortlist(scoring: DataFrame, features: DataFrame, teams=None,
                    bands=("Crítico", "Alto"), k: int = 30) -> DataFrame:
    """The ``k`` highest scores among the chosen teams and bands, ranks kept global."""
    rows = scoring.join(features.select(KEY, "razao_social", "nome_ges"), KEY)
    if teams:
        rows = rows.where(F.col("nome_ges").isin(list(teams)))
    if bands:
        rows = rows.where(F.col("faixa_risco").isin(list(bands)))
    return top_k(rows, k, [F.col("score_fiscal").desc_nulls_last(), KEY]).select(
        KEY, "razao_social", "nome_ges", "score_fiscal", "faixa_risco", "ranking")


def scoring_table(features: DataFrame, trees: int = 200, contamination: float = 0.15, seed: int = 42,
                  restarts: int = 10) -> DataFrame:
    """Every group with anomaly flag, decision, score, band, rank, cluster and projection."""
    std = standardized_features(features)
    anomalies = anomaly_flags(std, trees, contamination, seed)
    scored = risk_score(features, min_max_features(features), anomalies)
    ranked = competition_rank(scored, "score_fiscal", "ranking")
    out = (ranked.join(anomalies.select(KEY, "decision"), KEY)
           .join(clusters(std, restarts, seed), KEY)
           .join(projection(std).select(KEY, "pc1", "pc2"), KEY))
    return out.select(KEY, "is_anomalia", "decision", "score_fiscal",
                      band_of("score_fiscal").alias("faixa_risco"), "ranking", "cluster", "pc1", "pc2")


def _scaled_sql(kind: str) -> str:
    clean = ", ".join(
        f"CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) OR isinf(CAST({c} AS DOUBLE)) THEN 0.0 "
        f"ELSE CAST({c} AS DOUBLE) END AS {c}" for c in MODEL_INPUTS)
    if kind == "z":
        cols = ", ".join(f"CASE WHEN stddev_pop({c}) OVER () > 0 THEN ({c} - AVG({c}) OVER ()) / stddev_pop({c}) OVER () "
                         f"ELSE 0.0 END AS {c}" for c in MODEL_INPUTS)
    else:
        cols = ", ".join(f"CASE WHEN MAX({c}) OVER () > MIN({c}) OVER () THEN ({c} - MIN({c}) OVER ()) / "
                         f"(MAX({c}) OVER () - MIN({c}) OVER ()) ELSE 0.0 END AS {c}" for c in MODEL_INPUTS)
    return f"SELECT cnpj_raiz, {cols} FROM (SELECT cnpj_raiz, {clean} FROM ({ANNUAL_FEATURES_SQL}))"


def _risk_profile_sql() -> str:
    parts = []
    for c in PROFILE_INDICATORS:
        x = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT cnpj_raiz, '{c}' AS indicador, "
            f"CASE WHEN MAX({x}) OVER () > MIN({x}) OVER () THEN ({x} - MIN({x}) OVER ()) / (MAX({x}) OVER () - MIN({x}) OVER ()) ELSE 0.0 END AS valor, "
            f"CASE WHEN MAX({x}) OVER () > MIN({x}) OVER () THEN (AVG({x}) OVER () - MIN({x}) OVER ()) / (MAX({x}) OVER () - MIN({x}) OVER ()) ELSE 0.0 END AS media "
            f"FROM f")
    return f"WITH f AS ({ANNUAL_FEATURES_SQL}) " + " UNION ALL ".join(parts)


# Equivalent DuckDB SQL of the deterministic scaled views of the features, for the tests.
ANNUAL_STANDARDIZED_FEATURES_SQL = _scaled_sql("z")
ANNUAL_MIN_MAX_FEATURES_SQL = _scaled_sql("minmax")
RISK_PROFILE_SQL = _risk_profile_sql()
