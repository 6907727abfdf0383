"""Stored tables and the spreadsheet CSV export."""

from __future__ import annotations

import glob
import os

from taxlens.jobs import runs
from taxlens.sources.sinks import Warehouse, export_csv, read_exported_csv, read_latest, replace_table
from taxlens.sources.tables import SchemaError, validate

import pytest


def test_csv_export_round_trip(spark, sf001, scratch):
    target = os.path.join(scratch, "report")
    written = runs.declarant_report_export(spark, sf001, path=target)
    back = read_exported_csv(spark, target, written.columns)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, back.collect()))
    text = open(glob.glob(os.path.join(target, "v=*", "part-*.csv"))[0], encoding="utf-8").read().splitlines()
    assert text[0].split(";")[:2] == ["identificadorarquivo", "codigocnpj"]
    row = written.first()
    assert "," in row.vl_remessas and "." not in row.vl_remessas
    assert len(row.primeira_operacao) == 10 and row.primeira_operacao[4] == "-"


def test_rebuild_replaces_tables(spark, sf001, scratch):
    a = runs.annual_warehouse_rebuild(spark, sf001, warehouse=scratch).count()
    b = runs.annual_warehouse_rebuild(spark, sf001, warehouse=scratch).count()
    assert a == b > 0
    wh = Warehouse(scratch)
    assert wh.read(spark, "analytic_base").count() == b
    monthly = wh.read(spark, "monthly_declarations").count()
    assert monthly == runs.AnnualInputs(spark, sf001).monthly().count()
    assert os.path.isdir(os.path.join(scratch, "analytic_base", "v=000002", "ano=2020"))


def test_catalog_reads_the_newest_run_only(spark, scratch):
    wh = Warehouse(scratch)
    for n in (3, 2):
        df = spark.range(n).selectExpr("id", "cast(id % 2 as int) AS ano", "'a;b' AS text")
        wh.replace(df, "numbers", ["ano"])
        back = wh.export(df, "numbers_csv")
        assert spark.table("numbers").dtypes == df.dtypes
        assert sorted(spark.table("numbers").collect()) == sorted(df.collect())
        assert sorted(spark.table("numbers_csv").collect()) == sorted(back.collect()) == [(str(i), str(i % 2), "a;b") for i in range(n)]
    with pytest.raises(ValueError):
        wh.export(spark.range(1), "numbers_csv")


def test_unfinished_version_is_ignored(spark, scratch):
    table = os.path.join(scratch, "t")
    replace_table(spark.createDataFrame([(1,)], "x int"), table)
    os.makedirs(os.path.join(table, "v=000002"))
    assert read_latest(spark, table).count() == 1
    replace_table(spark.createDataFrame([(1,), (2,)], "x int"), table)
    assert read_latest(spark, table).count() == 2


def test_missing_column_fails_before_writing(spark):
    df = spark.createDataFrame([(1,)], "identificadorarquivo bigint")
    with pytest.raises(SchemaError):
        validate(df, "fluxo_completo")


def test_texts_survive_the_export(spark, scratch):
    rows = [(1, ' blank "quoted" ', 0.0001), (2, "two\nlines; a separator", 1.5e12), (3, 'ends with "', -0.5), (4, "back\\slash", None)]
    df = spark.createDataFrame(rows, "id int, text string, value double")
    export_csv(df, os.path.join(scratch, "texts"))
    back = {r.id: (r.text, r.value) for r in read_exported_csv(spark, os.path.join(scratch, "texts"), df.columns).collect()}
    assert back == {"1": (rows[0][1], "0,0001"), "2": (rows[1][1], "1500000000000,0"), "3": (rows[2][1], "-0,5"), "4": (rows[3][1], None)}
