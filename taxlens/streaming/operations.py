"""Monthly toll-operation summary kept current while invoice lines stream in.

Lines arrive in any order; each updates the row of its booked month and
operation class, however late. Sums add up across micro-batches. Filings and
invoices count once per row, so each of them passes a duplicate filter first.
Both the filter and the sums live in Spark's own keyed streaming state: a
batch touches only the keys it brings, and a restart resumes from the stream's
checkpoint without losing or repeating a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.functions.cfop import operation_class
from taxlens.sources.sinks import read_latest, replace_table, stream_source
from taxlens.sources.tables import validate

KEY = ["mes_referencia", "tipo_operacao"]


def monthly_summary(lines: DataFrame) -> DataFrame:
    """Per booked month and operation class of a stream of lines: line count, sums, filings and invoices."""
    lines = lines.withColumn("tipo_operacao", operation_class())
    parts = lines.select(*KEY, F.lit(1).alias("line"), "vl_item", "qtd", "vl_icms")
    for column in ("identificadorarquivo", "chv_nfe"):
        once = lines.where(F.col(column).isNotNull()).select(*KEY, column).dropDuplicates()
        parts = parts.unionByName(once, allowMissingColumns=True)
    return parts.groupBy(*KEY).agg(
        F.count("line").alias("qtd_operacoes"), F.sum("vl_item").alias("valor_total"), F.sum("qtd").alias("qtd_total"),
        F.sum("vl_icms").alias("icms_total"), F.count("identificadorarquivo").alias("contribuintes"), F.count("chv_nfe").alias("notas"))


def maintain_monthly_operations(spark: SparkSession, source: str, table: str, checkpoint: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every line file available under ``source``; return the summary stored at ``table``."""
    schema = spark.read.parquet(source).schema
    validate(spark.createDataFrame([], schema), "fluxo_completo",
             ["mes_referencia", "cfop", "identificadorarquivo", "chv_nfe", "vl_item", "qtd", "vl_icms"])
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))

    def store(summary: DataFrame, _: int) -> None:
        # A batch that runs again after a stop stores the same summary once more.
        replace_table(summary, table)

    query = (monthly_summary(reader.parquet(stream_source(spark, source))).writeStream.outputMode("complete")
             .foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_latest(spark, table)
