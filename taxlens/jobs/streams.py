"""Incremental jobs over a folder of raw tables: streams and registry merges.

Stream state (checkpoints, sink tables) lives in a folder named after the
source folder below ``spark.checkpoint.dir`` unless ``state`` is given, so a
rerun over the same source resumes its own progress and never mixes sources.
Reruns over unchanged sources find nothing new and return the same table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.session import checkpoint_dir
from taxlens.sources.tables import Tables
from taxlens.streaming.declarations import maintain_monthly_declarations
from taxlens.streaming.operations import maintain_monthly_operations
from taxlens.streaming.registry_merge import merge_registry_batch, read_registry


# Layout of the stream state folders; a new layout never resumes older state.
STATE_FORMAT = "format4"


def _state(spark: SparkSession, root: str, name: str, state: str | None) -> str:
    if state:
        return state.rstrip("/")
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark)}/taxlens_streams/{STATE_FORMAT}/{name}/{tag}"


def monthly_declarations_stream(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stream the raw declarations into the monthly table; return the table."""
    base = _state(spark, root, "monthly_declarations", state)
    return maintain_monthly_declarations(spark, f"{root.rstrip('/')}/dime_declaracoes.parquet",
                                         Tables(spark, root).cadastro, f"{base}/table", f"{base}/checkpoint")


def toll_operations_stream(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stream the invoice lines into the monthly operations summary; return the summary."""
    base = _state(spark, root, "monthly_operations", state)
    return maintain_monthly_operations(spark, f"{root.rstrip('/')}/fluxo_completo.parquet", f"{base}/table",
                                       f"{base}/checkpoint")


def latest_registration_merge(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the registry month by month (newest month first) into the newest-registration table."""
    target = _state(spark, root, "latest_registration", table)
    mapa = Tables(spark, root).mapa_contribuintes
    months = sorted((r[0] for r in mapa.select("mes_referencia").distinct().collect()), reverse=True)
    for month in months:
        merge_registry_batch(spark, target, mapa.where(F.col("mes_referencia") == month))
    current = read_registry(spark, target)
    return current if current is not None else spark.createDataFrame(
        [], "codigocnpj string, nomeempresarial string, inscricaoestadual string, cod_municipio string, "
            "nomefantasia string, mes_referencia int")
