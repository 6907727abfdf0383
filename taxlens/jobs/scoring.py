"""Risk-scoring queries of both areas over a folder of raw tables.

The feature tables are built from the raw tables, then checkpointed to the
shared checkpoint folder: every later pass (statistics, forest sampling,
scoring, k-means, projection) reads the small checkpointed table instead of
replaying the warehouse plan, and a lost executor does not replay it either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxlens.jobs.annual import AnnualInputs
from taxlens.jobs.toll import TollInputs
from taxlens.operators.histogram import histogram
from taxlens.plans import annual_scoring as A
from taxlens.plans import toll_balance as B
from taxlens.plans import toll_scoring as T
from taxlens.plans.annual_rules import DEFAULT_SHARE, DEFAULT_TOLERANCE
from taxlens.sources.sinks import Warehouse, cut_lineage


# --- annual ----------------------------------------------------------------------------------

def annual_feature_table(spark: SparkSession, root: str, share=DEFAULT_SHARE,
                         tolerance=DEFAULT_TOLERANCE) -> DataFrame:
    """The feature table written once to the shared checkpoint folder."""
    inputs = AnnualInputs(spark, root, staged=True)
    table = cut_lineage(inputs.features(share, tolerance))
    inputs.release()
    return table


def annual_standardized_features(spark: SparkSession, root: str) -> DataFrame:
    """Z-scores (population deviation) of the 20 model inputs; at least 5 groups."""
    return A.standardized_features(annual_feature_table(spark, root))


def annual_min_max_features(spark: SparkSession, root: str) -> DataFrame:
    """Each model input scaled to 0..1 across groups (a constant column gives 0)."""
    return A.min_max_features(annual_feature_table(spark, root))


def annual_isolation_forest(spark: SparkSession, root: str, trees: int = 200, contamination: float = 0.15,
                            seed: int = 42) -> DataFrame:
    """Isolation-forest decision and outlier flag per group."""
    std = cut_lineage(A.standardized_features(annual_feature_table(spark, root)))
    return A.anomaly_flags(std, trees, contamination, seed)


def _annual_scored(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    features = annual_feature_table(spark, root)
    std = cut_lineage(A.standardized_features(features))
    anomalies = cut_lineage(A.anomaly_flags(std))
    return features, A.risk_score(features, A.min_max_features(features), anomalies)


def annual_risk_score(spark: SparkSession, root: str) -> DataFrame:
    """Weighted annual risk score per group, 0 to 100, from rule terms and the anomaly flag."""
    return _annual_scored(spark, root)[1]


def risk_bands(spark: SparkSession, root: str) -> DataFrame:
    """Annual risk band of each scored group."""
    return A.risk_bands(_annual_scored(spark, root)[1])


def risk_rank(spark: SparkSession, root: str) -> DataFrame:
    """Competition rank of groups by annual risk score, highest first."""
    return A.risk_rank(_annual_scored(spark, root)[1])


def annual_score_histogram(spark: SparkSession, root: str, n: int = 40) -> DataFrame:
    """Annual risk scores of all groups in ``n`` equal-width bins."""
    return histogram(cut_lineage(annual_risk_score(spark, root)), "score_fiscal", n)


def annual_clusters(spark: SparkSession, root: str) -> DataFrame:
    """K-means with ``k = min(5, max(2, n // 10))`` over the standardized inputs."""
    return A.clusters(cut_lineage(A.standardized_features(annual_feature_table(spark, root))))


def annual_projection(spark: SparkSession, root: str) -> DataFrame:
    """First two principal components and their variance shares in percent (1 place)."""
    return A.projection(cut_lineage(A.standardized_features(annual_feature_table(spark, root))))


def annual_cluster_profiles(spark: SparkSession, root: str) -> DataFrame:
    """K-means with ``k = min(5, max(2, n // 10))`` over the standardized inputs."""
    features, scored = _annual_scored(spark, root)
    labels = A.clusters(cut_lineage(A.standardized_features(features)))
    return A.cluster_profiles(labels, features, scored)


def annual_scoring_table(spark: SparkSession, root: str, share=DEFAULT_SHARE,
                         tolerance=DEFAULT_TOLERANCE) -> tuple[DataFrame, DataFrame]:
    """Features and the whole scoring table, both cut from their lineage."""
    features = annual_feature_table(spark, root, share, tolerance)
    return features, cut_lineage(A.scoring_table(features))


def annual_risk_scoring(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Whole annual scoring of every group; the table is stored under ``warehouse``."""
    _, table = annual_scoring_table(spark, root)
    return Warehouse.of_session(spark, warehouse).replace(table, "annual_risk_scoring")


def score_summary(spark: SparkSession, root: str) -> DataFrame:
    """Groups, anomalies, mean score and groups per band (empty bands 0)."""
    return A.score_summary(annual_scoring_table(spark, root)[1])


def risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """Six indicators of every group and their sector mean, both min-max scaled."""
    return A.risk_profile(annual_feature_table(spark, root))


def audit_shortlist(spark: SparkSession, root: str, teams=None, bands=("Crítico", "Alto"), k: int = 30) -> DataFrame:
    """The ``k`` highest scores among the chosen teams and bands, ranks kept global."""
    features, table = annual_scoring_table(spark, root)
    return A.audit_shortlist(table, features, teams, bands, k)


# --- toll ------------------------------------------------------------------------------------

def toll_feature_table(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Eligible-filing features and the declarant overview, both checkpointed."""
    x = TollInputs(spark, root)
    overview = cut_lineage(x.overview())
    balances = B.balance_by_declarant(x.balance())
    return cut_lineage(T.toll_features(overview, balances)), overview


def toll_features(spark: SparkSession, root: str) -> DataFrame:
    """One feature row per toll filing with two or more lines."""
    return toll_feature_table(spark, root)[0]


def toll_rule_score(spark: SparkSession, root: str) -> DataFrame:
    """Additive rule points (at most 125) and the score as % of the highest points."""
    return T.toll_rule_score(toll_feature_table(spark, root)[0])


def toll_isolation_forest(spark: SparkSession, root: str, trees: int = 200, contamination: float = 0.15,
                          seed: int = 42) -> DataFrame:
    """Anomaly decision and outlier flag per eligible filing (contamination 5-40%)."""
    return T.toll_isolation_forest(toll_feature_table(spark, root)[0], trees, contamination, seed)


def _toll_risk(features: DataFrame, contamination: float = 0.15) -> DataFrame:
    return cut_lineage(T.anomaly_risk(T.toll_isolation_forest(features, contamination=contamination)))


def anomaly_risk(spark: SparkSession, root: str) -> DataFrame:
    """The toll anomaly decision as a 0-100 risk score, most anomalous highest."""
    return _toll_risk(toll_feature_table(spark, root)[0])


def _blended(spark: SparkSession, root: str, ml_weight: float = 0.6) -> tuple[DataFrame, DataFrame, DataFrame]:
    features, _ = toll_feature_table(spark, root)
    risk = _toll_risk(features)
    return features, risk, cut_lineage(T.blend_scores(risk, T.toll_rule_score(features), ml_weight))


def blend_scores(spark: SparkSession, root: str, ml_weight: float = 0.6) -> DataFrame:
    """Final toll score blending anomaly risk and rule score, with its band."""
    return _blended(spark, root, ml_weight)[2]


def toll_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """K-means profiles (k 2..8) over the standardized inputs, with a 2-D projection."""
    return T.toll_clusters(toll_feature_table(spark, root)[0], k)


def toll_cluster_profiles(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Per cluster and metric: size, rounded mean and mean relative to the largest cluster mean."""
    features, _, blended = _blended(spark, root)
    return T.toll_cluster_profiles(cut_lineage(T.toll_clusters(features, k)), features, blended)


def toll_cluster_members(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Filings of each cluster with name and main figures, largest shippers first."""
    features, overview = toll_feature_table(spark, root)
    return T.toll_cluster_members(cut_lineage(T.toll_clusters(features, k)), overview)


def toll_score_summary(spark: SparkSession, root: str, ml_weight: float = 0.6) -> DataFrame:
    """Headline of the toll scoring run: filings per priority band."""
    return T.toll_score_summary(_blended(spark, root, ml_weight)[2])


def explain_risk(spark: SparkSession, root: str) -> DataFrame:
    """Ordered reasons why each filing looks risky; empty when none applies."""
    features, risk, _ = _blended(spark, root)
    return T.explain_risk(features, risk)


def peer_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Six raw metrics of each filing beside their mean over all eligible filings."""
    return T.peer_comparison(toll_feature_table(spark, root)[0])


def score_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Absolute correlation of each model input with the final score, strongest first."""
    features, _, blended = _blended(spark, root)
    return T.score_drivers(features, blended)


def score_histogram_by_band(spark: SparkSession, root: str, n: int = 25) -> DataFrame:
    """Final scores in ``n`` equal-width bins, counted per band (non-empty cells only)."""
    return T.score_histogram_by_band(_blended(spark, root)[2], n)


def toll_scoring_table(spark: SparkSession, root: str, ml_weight: float = 0.6,
                       contamination: float = 0.15, k: int = 4) -> DataFrame:
    """Every eligible filing with registry data, scores, band, rank and cluster."""
    features, overview = toll_feature_table(spark, root)
    return cut_lineage(T.scoring_table(features, overview, ml_weight, contamination, k))


def toll_risk_scoring(spark: SparkSession, root: str, warehouse: str | None = None, ml_weight: float = 0.6,
                      contamination: float = 0.15, k: int = 4) -> DataFrame:
    """Whole toll scoring of eligible filings; the table is stored under ``warehouse``."""
    table = toll_scoring_table(spark, root, ml_weight, contamination, k)
    return Warehouse.of_session(spark, warehouse).replace(table, "toll_risk_scoring")
