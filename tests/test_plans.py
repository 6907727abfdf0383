"""Physical plans: filters and projections reach the Parquet scan, no row-at-a-time Python."""

from __future__ import annotations

from taxlens.jobs import annual, toll


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_key_filter_reaches_the_scan(spark, sf001):
    plan = _plan(toll.resolve_filings(spark, sf001, cnpj="12.345.678/0001-90"))
    assert "PushedFilters: [IsNotNull(codigocnpj), EqualTo(codigocnpj,12345678000190)]" in plan


def test_filing_filter_pushed_below_the_aggregate(spark, sf001):
    lines = _plan(toll.filing_balance_totals(spark, sf001, filing=7100000000006)).splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan parquet" in line)
    assert "= 7100000000006)" in lines[scan - 1] and "Filter" in lines[scan - 1]


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(toll.monthly_tax(spark, sf001))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "ReadSchema: struct<mes_referencia:int,vl_icms:decimal(18,2)>" in scan


def test_no_python_in_relational_queries(spark, sf001):
    for df in [annual.analytic_base(spark, sf001), annual.annual_features(spark, sf001),
               toll.unreturned_shipments(spark, sf001), toll.party_kpis(spark, sf001),
               toll.declarant_overview(spark, sf001)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_distinct_counts_aggregate_map_side(spark, sf001):
    plan = _plan(toll.participant_overview(spark, sf001))
    assert "partial_count" in plan or "PartialMerge" in plan or "partial_" in plan


def test_group_history_prefix_reaches_the_scan(spark, sf001):
    plan = _plan(annual.taxpayer_history(spark, sf001, cnpj_raiz="03858741"))
    assert "StringStartsWith(nu_cnpj,03858741)" in plan


def test_group_history_equals_the_filtered_table(spark, sf001):
    one = annual.taxpayer_history(spark, sf001, cnpj_raiz="03858741")
    whole = annual.monthly_declarations(spark, sf001).where("cnpj_raiz = '03858741'")
    assert one.count() == whole.count() > 0
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, whole.collect()))


def test_party_flows_read_the_lines_once(spark, sf001):
    plan = _plan(toll.party_flows(spark, sf001))
    assert len([line for line in plan.splitlines() if "FileScan" in line and "fluxo_completo" in line]) == 1
