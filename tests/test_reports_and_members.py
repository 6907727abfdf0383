"""Short report texts, cluster members, score counts and histograms."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from taxlens.functions.formatting import count_abbreviated, quantity_text
from taxlens.jobs import annual, runs, scoring, toll


def test_short_counts_and_quantities(spark):
    counts = {0: "0", 999: "999", 1000: "1,0 mil", 12_345: "12,3 mil", 12_350: "12,4 mil", 999_950: "1.000,0 mil", 1_250_000: "1,3 Mi", None: "0"}
    df = spark.createDataFrame([(n,) for n in counts], "n long").select("n", count_abbreviated("n").alias("t"))
    assert {r.n: r.t for r in df.collect()} == counts
    quantities = {"1234.000": "1.234", "1234.565": "1.234,57", "0.001": "0,00", "-2.500": "-2,50", "0.000": "0"}
    df = spark.createDataFrame([(Decimal(q),) for q in quantities] + [(None,)], "q decimal(18,3)").select("q", quantity_text("q").alias("t"))
    assert {str(r.q) if r.q is not None else None: r.t for r in df.collect()} == quantities | {None: "0"}


def test_monthly_report_has_a_row_for_each_monthly_row(spark, sf001):
    key = ["mes_referencia", "tipo_operacao"]
    report, monthly = runs.formatted_monthly_report(spark, sf001), toll.monthly_operations(spark, sf001)
    assert report.count() == monthly.join(report, key).count() == monthly.count()


def test_cluster_members_and_score_counts_cover_every_eligible_filing(spark, sf001):
    members = scoring.toll_cluster_members(spark, sf001).collect()
    n = scoring.toll_features(spark, sf001).count()
    assert len({r.identificadorarquivo for r in members}) == len(members) == n
    assert {r.cluster for r in members} == {0, 1, 2, 3}
    order = [(r.cluster, -r.vl_remessas, r.identificadorarquivo) for r in members]
    assert order == sorted(order)
    counts = scoring.toll_score_summary(spark, sf001, ml_weight=0).collect()
    assert [r.faixa for r in counts] == ["Crítica", "Alta", "Moderada", "Baixa"] and sum(r.qtd for r in counts) == n
    high = scoring.toll_rule_score(spark, sf001).where(F.col("score_regras") > 75).count()
    assert counts[0].qtd == high


def test_annual_score_histogram(spark, sf001):
    bins = scoring.annual_score_histogram(spark, sf001).collect()
    assert [r.bin for r in bins] == list(range(1, 41)) and bins[0].qtd and bins[-1].qtd
    assert sum(r.qtd for r in bins) == annual.annual_features(spark, sf001).count()
