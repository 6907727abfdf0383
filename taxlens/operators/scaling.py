"""Column scaling across entities: z-scores and min-max.

One aggregate pass computes the statistics of every column; only those
numbers reach the driver, and the scaling itself is plain column arithmetic
on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens.functions.columns import finite_or_zero


def clean_numeric(df: DataFrame, key, columns: list[str]) -> DataFrame:
    """``key`` plus ``columns`` as doubles, with null, NaN and infinities as 0."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.select(*keys, *[finite_or_zero(c).alias(c) for c in columns])


def column_stats(df: DataFrame, columns: list[str]) -> dict[str, dict[str, float]]:
    """Mean, population deviation, minimum and maximum of each column, one pass.

    Columns are stacked into (column, value) rows and aggregated per column,
    which keeps the aggregate to four functions however many columns there
    are (a very wide aggregate compiles slowly and falls out of codegen).
    """
    items = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("v")) for c in columns])
    rows = (df.select(F.inline(items)).groupBy("c")
            .agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("std"), F.min("v").alias("min"),
                 F.max("v").alias("max")).collect())
    found = {r["c"]: {"mean": r["mean"], "std": r["std"], "min": r["min"], "max": r["max"]} for r in rows}
    empty = {"mean": None, "std": None, "min": None, "max": None}
    return {c: found.get(c, empty) for c in columns}


def standardize(df: DataFrame, key, columns: list[str], stats=None) -> DataFrame:
    """Z-scores with the population deviation; a constant column gives 0."""
    clean = clean_numeric(df, key, columns)
    stats = stats or column_stats(clean, columns)
    keys = [key] if isinstance(key, str) else list(key)
    out = []
    for c in columns:
        m, s = stats[c]["mean"], stats[c]["std"]
        if m is None or not s:
            out.append(F.lit(0.0).alias(c))
        else:
            out.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(c))
    return clean.select(*keys, *out)


def min_max_scale(df: DataFrame, key, columns: list[str], stats=None) -> DataFrame:
    """``(x - min) / (max - min)`` per column; a constant column gives 0."""
    clean = clean_numeric(df, key, columns)
    stats = stats or column_stats(clean, columns)
    keys = [key] if isinstance(key, str) else list(key)
    out = []
    for c in columns:
        lo, hi = stats[c]["min"], stats[c]["max"]
        if lo is None or hi == lo:
            out.append(F.lit(0.0).alias(c))
        else:
            out.append(((F.col(c) - F.lit(lo)) / F.lit(hi - lo)).alias(c))
    return clean.select(*keys, *out)
