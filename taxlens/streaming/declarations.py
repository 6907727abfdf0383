"""Monthly declarations kept current while filings arrive as a stream.

Raw filings land as Parquet files in a folder (or one growing file path);
a Structured Streaming query applies the same cleaning and registry filter
as the batch table (a stream-static left-semi join with the registry's
group roots) and appends the kept rows to a Parquet table.

No watermark is used: a filing that arrives years after its period is still
kept, and the query holds no state, so nothing is dropped as late. The file
sink commits each micro-batch in its metadata log together with the
checkpointed source offsets, so a restart from the saved progress neither
loses nor repeats a row; readers of the table see committed batches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxlens.plans.warehouse import monthly_declarations
from taxlens.sources.sinks import stream_source
from taxlens.sources.tables import validate


def declaration_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw filings under ``source`` as an append-only stream with the raw schema."""
    schema = spark.read.parquet(source).schema
    validate(spark.createDataFrame([], schema), "dime_declaracoes")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_source(spark, source))


def maintain_monthly_declarations(spark: SparkSession, source: str, cadastro: DataFrame, table: str,
                                  checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every filing available under ``source`` into ``table``; return the table.

    Runs with an available-now trigger: all files present at start are
    processed in micro-batches, then the query stops. Call again when more
    files land; progress is resumed from ``checkpoint``.
    """
    kept = monthly_declarations(declaration_stream(spark, source, max_files_per_trigger), cadastro)
    query = (kept.writeStream.format("parquet").outputMode("append")
             .option("path", table).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(table)
