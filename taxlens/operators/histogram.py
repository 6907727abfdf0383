"""Exact equal-width histograms.

Only the minimum and maximum reach the driver; binning and counting run as
one aggregate on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_range(df: DataFrame, value: str) -> tuple[float | None, float | None]:
    row = df.agg(F.min(F.col(value).cast("double")).alias("lo"),
                 F.max(F.col(value).cast("double")).alias("hi")).first()
    return row["lo"], row["hi"]


def bin_of(value, lo: float, hi: float, n: int):
    """Bin number ``min(n, floor((x - lo) / width) + 1)`` of a double column."""
    width = (hi - lo) / n
    x = F.col(value).cast("double") if isinstance(value, str) else value
    return F.least(F.floor((x - F.lit(lo)) / F.lit(width)) + 1, F.lit(n)).cast("int")


def histogram(df: DataFrame, value: str, n: int) -> DataFrame:
    """``bin, bin_lo, bin_hi, qtd`` over the non-null values of ``value``.

    All ``n`` bins are listed, empty ones with 0. Equal values give one bin
    with ``bin_lo = bin_hi``; no values give no rows.
    """
    spark = df.sparkSession
    vals = df.select(F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull())
    lo, hi = value_range(vals, "x")
    schema = "bin int, bin_lo double, bin_hi double, qtd bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    if lo == hi:
        return vals.agg(F.lit(1).alias("bin"), F.lit(lo).alias("bin_lo"), F.lit(hi).alias("bin_hi"),
                        F.count(F.lit(1)).alias("qtd"))
    width = (hi - lo) / n
    counts = vals.groupBy(bin_of("x", lo, hi, n).alias("bin")).agg(F.count(F.lit(1)).alias("qtd"))
    bins = spark.range(1, n + 1).select(F.col("id").cast("int").alias("bin"))
    return (bins.join(counts, "bin", "left")
            .select("bin",
                    (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_lo"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_hi"),
                    F.coalesce(F.col("qtd"), F.lit(0)).cast("bigint").alias("qtd"))
            .orderBy("bin"))


def histogram_sql(values_sql: str, n: int) -> str:
    """DuckDB statement of :func:`histogram` over a query yielding column ``x``."""
    return f"""
WITH v AS (SELECT CAST(x AS DOUBLE) AS x FROM ({values_sql}) WHERE x IS NOT NULL),
     s AS (SELECT MIN(x) AS lo, MAX(x) AS hi, COUNT(*) AS c FROM v),
     b AS (SELECT CAST(LEAST(FLOOR((x - lo) / ((hi - lo) / {n})) + 1, {n}) AS INTEGER) AS bin
           FROM v, s WHERE hi > lo),
     g AS (SELECT bin, COUNT(*) AS qtd FROM b GROUP BY bin),
     r AS (SELECT CAST(range + 1 AS INTEGER) AS bin FROM range({n}))
SELECT r.bin, lo + (r.bin - 1) * ((hi - lo) / {n}) AS bin_lo, lo + r.bin * ((hi - lo) / {n}) AS bin_hi,
       COALESCE(g.qtd, 0) AS qtd
FROM r CROSS JOIN s LEFT JOIN g ON g.bin = r.bin WHERE s.hi > s.lo
UNION ALL
SELECT 1, lo, hi, c FROM s WHERE s.hi = s.lo
"""


def histogram_by(df: DataFrame, value: str, n: int, by: str) -> DataFrame:
    """``by, bin, bin_lo, bin_hi, qtd`` over bins spanning all non-null values; non-empty cells only.

    The bins are shared by every group (one global range), so groups can be
    compared bin by bin; equal values give one bin with ``bin_lo = bin_hi``.
    """
    vals = df.select(by, F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull())
    lo, hi = value_range(vals, "x")
    if lo is None:
        return df.sparkSession.createDataFrame(
            [], f"`{by}` {dict(df.dtypes)[by]}, bin int, bin_lo double, bin_hi double, qtd bigint")
    if lo == hi:
        return (vals.groupBy(by).agg(F.count(F.lit(1)).alias("qtd"))
                .select(by, F.lit(1).alias("bin"), F.lit(lo).alias("bin_lo"), F.lit(hi).alias("bin_hi"), "qtd"))
    width = (hi - lo) / n
    return (vals.groupBy(by, bin_of("x", lo, hi, n).alias("bin")).agg(F.count(F.lit(1)).alias("qtd"))
            .select(by, "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_lo"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_hi"), "qtd")
            .orderBy(by, "bin"))
