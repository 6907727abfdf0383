"""Invariants that must hold on real tables, whatever the random parts of the models do."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from taxlens.jobs import annual, scoring, toll
from taxlens.plans import annual_scoring as A
from taxlens.plans import toll_scoring as T
from taxlens.plans.warehouse import ANNUAL_TOTALS


def test_annual_totals_add_up_to_monthly_measures(spark, sf001):
    monthly = annual.monthly_declarations(spark, sf001)
    yearly = annual.annual_declarations(spark, sf001)
    m = monthly.agg(*[F.sum(src).alias(dst) for dst, src in ANNUAL_TOTALS]).first()
    y = yearly.agg(*[F.sum(dst).alias(dst) for dst, _ in ANNUAL_TOTALS]).first()
    assert m.asDict() == y.asDict()


def test_analytic_base_is_unique_per_group_and_year(spark, sf001):
    base = annual.analytic_base(spark, sf001)
    assert base.count() == base.select("cnpj_raiz", "ano").distinct().count() > 0


def test_pending_quantity_equals_positive_balance(spark, sf001):
    pending = (toll.unreturned_shipments(spark, sf001)
               .groupBy("identificadorarquivo", "cod_part", "cod_item").agg(F.sum("qtd_pendente").alias("p")))
    balance = toll.shipment_balance(spark, sf001).where(F.col("saldo_qtd") > 0)
    joined = balance.join(pending, [balance[c].eqNullSafe(pending[c]) for c in
                                    ["identificadorarquivo", "cod_part", "cod_item"]], "full")
    bad = joined.where(F.coalesce(F.col("p"), F.lit(0)) != F.coalesce(F.col("saldo_qtd"), F.lit(0)))
    assert bad.count() == 0


def test_status_counts_add_up(spark, sf001):
    status = toll.balance_status(spark, sf001)
    counts = {r.status: r["count"] for r in status.groupBy("status").count().collect()}
    assert sum(counts.values()) == status.count()


def test_monthly_tax_equals_sum_over_classes(spark, sf001):
    ops = (toll.monthly_operations(spark, sf001).groupBy("mes_referencia")
           .agg(F.sum(F.coalesce("icms_total", F.lit(0))).alias("t")))
    tax = toll.monthly_tax(spark, sf001)
    assert tax.join(ops, "mes_referencia").where(F.col("t") != F.col("icms_total")).count() == 0


def test_annual_scores_and_bands(spark, sf001):
    features, table = scoring.annual_scoring_table(spark, sf001)
    s = table.agg(F.min("score_fiscal"), F.max("score_fiscal"), F.count(F.lit(1))).first()
    assert (s[0], s[1]) == (0.0, 100.0) and s[2] == features.count()
    summary = A.score_summary(table).first()
    assert summary.baixo + summary.moderado + summary.alto + summary.critico == summary.grupos
    flagged = table.where("is_anomalia = 1").count()
    assert abs(flagged - 0.15 * s[2]) <= 1.5
    labels = table.select("cluster").distinct().count()
    assert labels == min(5, max(2, s[2] // 10))


def test_scaled_inputs_laws(spark, sf001):
    features = scoring.annual_feature_table(spark, sf001)
    z = A.standardized_features(features).toPandas()
    m = A.min_max_features(features).toPandas()
    for c in A.MODEL_INPUTS:
        assert z[c].mean() == pytest.approx(0.0, abs=1e-9)
        assert z[c].std(ddof=0) == pytest.approx(1.0) or (z[c] == 0).all()
        assert m[c].between(0, 1).all() and (m[c].nunique() == 1 or (m[c].min() == 0 and m[c].max() == 1))


def test_contamination_does_not_change_toll_risk(spark, sf001):
    features = scoring.toll_features(spark, sf001)
    low = T.anomaly_risk(T.toll_isolation_forest(features, contamination=0.1)).toPandas().set_index(T.KEY)
    high = T.anomaly_risk(T.toll_isolation_forest(features, contamination=0.3)).toPandas().set_index(T.KEY)
    assert low.risk_score.sort_index().to_numpy() == pytest.approx(high.risk_score.sort_index().to_numpy())


def test_toll_scores_and_drivers(spark, sf001):
    blended = scoring.blend_scores(spark, sf001)
    s = blended.agg(F.min("score_final"), F.max("score_final")).first()
    assert 0 <= s[0] <= s[1] <= 100
    drivers = scoring.score_drivers(spark, sf001).collect()
    assert len(drivers) == 16 and all(r.abs_corr is None or 0 <= r.abs_corr <= 1 + 1e-12 for r in drivers)
    only_rules = T.blend_scores(T.anomaly_risk(T.toll_isolation_forest(scoring.toll_features(spark, sf001))),
                                T.toll_rule_score(scoring.toll_features(spark, sf001)), ml_weight=0.0)
    assert only_rules.where(F.abs(F.col("score_final") - F.col("score_regras")) > 1e-9).count() == 0


def test_cluster_profiles_cover_every_filing(spark, sf001):
    profiles = scoring.toll_cluster_profiles(spark, sf001)
    sizes = profiles.where("metrica = 'vl_remessas'").agg(F.sum("qtd")).first()[0]
    assert sizes == scoring.toll_features(spark, sf001).count()
