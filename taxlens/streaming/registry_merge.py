"""Upsert of monthly taxpayer-registry batches into a newest-registration table.

The table holds one row per CNPJ: its newest registration (greatest month,
ties by name, state registration, town and trade name). Each merge unions the
stored rows with the batch and keeps the winner per CNPJ, so batches may come
in any order and merging a batch twice changes nothing.

Every merge writes a new numbered version folder and readers take the
highest complete one (the writer's ``_SUCCESS`` marker), so a stop during a
merge leaves the previous version readable and the merge can simply be rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from taxlens.sources.sinks import latest_path, next_path

COLUMNS = ["codigocnpj", "nomeempresarial", "inscricaoestadual", "cod_municipio", "nomefantasia", "mes_referencia"]


def read_registry(spark: SparkSession, table: str) -> DataFrame | None:
    """The current table, or None before the first merge."""
    latest = latest_path(spark, table)
    return spark.read.parquet(latest) if latest else None
