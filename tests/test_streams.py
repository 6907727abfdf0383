"""Incremental jobs: stream restarts, repeated micro-batches and batch-order independence."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import rows_of
from taxlens.plans.warehouse import monthly_declarations
from taxlens.streaming.declarations import maintain_monthly_declarations


def _land(df, folder, order_by, parts):
    """Split ``df`` into ``parts`` landing files in ``order_by`` order, as they would arrive."""
    ordered = df.withColumn("_n", F.ntile(parts).over(Window.orderBy(*order_by)))
    for i in range(1, parts + 1):
        ordered.where(F.col("_n") == i).drop("_n").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def test_declaration_stream_restarts_without_loss_or_duplicates(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    raw = spark.read.parquet(f"{root}/dime_declaracoes.parquet")
    cadastro = spark.read.parquet(f"{root}/cadastro.parquet")
    landing = os.path.join(scratch, "landing")
    first, later = raw.where(F.col("dt_recepcao") < "2023-01-01"), raw.where(F.col("dt_recepcao") >= "2023-01-01")
    first.write.parquet(os.path.join(landing, "a"))
    table, cp = os.path.join(scratch, "table"), os.path.join(scratch, "cp")
    src = os.path.join(landing, "*")
    maintain_monthly_declarations(spark, src, cadastro, table, cp, max_files_per_trigger=1)
    later.write.parquet(os.path.join(landing, "b"))
    maintain_monthly_declarations(spark, src, cadastro, table, cp, max_files_per_trigger=1)
    got = maintain_monthly_declarations(spark, src, cadastro, table, cp)
    want = monthly_declarations(raw, cadastro)
    assert rows_of(got.collect()) == rows_of(want.select(*got.columns).collect())
