"""Correlations, box statistics and exact percentiles as Spark aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxlens.functions.columns import all_equal
from taxlens.operators.running import in_slices, sum_before


def _corr_of(a: Column, b: Column) -> Column:
    """Pearson correlation aggregate of two double columns over rows where both
    are non-null; null when undefined (a constant column or under two rows)."""
    both = a.isNotNull() & b.isNotNull()
    ax, by = F.when(both, a), F.when(both, b)
    c = F.try_divide(F.covar_pop(ax, by), F.stddev_pop(ax) * F.stddev_pop(by))
    # greatest/least skip nulls, so clamp rounding noise only on defined values.
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(-1.0)), F.lit(1.0)))


def _pairs_long(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """One row per input row and pair, holding the pair's two values.

    Correlating in long form keeps the aggregate to three functions grouped
    by pair, instead of one very wide aggregate that defeats code generation.
    """
    items = F.array(*[F.struct(F.lit(i).alias("p"), F.col(a).cast("double").alias("a"),
                               F.col(b).cast("double").alias("b"))
                      for i, (a, b) in enumerate(pairs)])
    return df.select(F.inline(items))


def correlation_matrix(df: DataFrame, columns: list[str], left: str = "col_a",
                       right: str = "col_b", value: str = "corr") -> DataFrame:
    """Long matrix: one row per ordered pair of ``columns``, diagonal included."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    corr = (_pairs_long(df, pairs).groupBy("p").agg(_corr_of(F.col("a"), F.col("b")).alias(value)))
    spark = df.sparkSession
    names = spark.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(pairs)]
        + [(i, b, a) for i, (a, b) in enumerate(pairs) if a != b],
        f"p int, `{left}` string, `{right}` string")
    order = {c: i for i, c in enumerate(columns)}
    out = names.join(corr, "p", "left").select(left, right, value)
    key = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    return out.orderBy(key[F.col(left)], key[F.col(right)])


def correlation_with(df: DataFrame, columns: list[str], target: str,
                     name: str = "feature", value: str = "corr") -> DataFrame:
    """Correlation of each of ``columns`` with ``target``, one row per column."""
    pairs = [(c, target) for c in columns]
    corr = _pairs_long(df, pairs).groupBy("p").agg(_corr_of(F.col("a"), F.col("b")).alias(value))
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(columns)],
                                            f"p int, `{name}` string")
    return names.join(corr, "p", "left").select(name, value)


def quantiles(df: DataFrame, group: str, value: str, shares: list[float]) -> DataFrame:
    """``group``, ``n`` and ``q``: exact linear percentiles of the non-null values of each group.

    Values are ranked where they lie after a range partitioning, and each
    percentile takes the two values next to its place. No group is gathered.
    """
    values = df.select(F.col(group), F.col(value).cast("double").alias("_v"), F.lit(1).alias("_one")).where("_v is not null")
    sliced = in_slices(values, [group], ["_v"])
    sizes = sliced.groupBy(group).agg(F.count("*").alias("n")).withColumnRenamed(group, "_g")
    ranked = sum_before(sliced, [group], ["_v"], "_one", "_at").join(sizes, all_equal({group: "_g"}))
    places = [(F.col("n") - 1) * F.lit(float(p)) for p in shares]
    near = [F.max(F.when(F.col("_at") == side(place), F.col("_v"))).alias(f"_{name}{i}")
            for i, place in enumerate(places) for name, side in (("lo", F.floor), ("hi", F.ceil))]
    between = [F.when(F.floor(place) == place, F.col(f"_lo{i}")).otherwise(
        (F.ceil(place) - place) * F.col(f"_lo{i}") + (place - F.floor(place)) * F.col(f"_hi{i}")) for i, place in enumerate(places)]
    return ranked.groupBy(group, "n").agg(*near).select(group, "n", F.array(*between).alias("q"))


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: n, min, linear quartiles, max, 1.5 IQR whiskers and outlier count."""
    x = F.col(value).cast("double")
    stats = quantiles(df, group, value, [0, 0.25, 0.5, 0.75, 1]).select(
        group, "n", *[F.col("q")[i].alias(name) for i, name in enumerate(["minimo", "q1", "mediana", "q3", "maximo"])])
    iqr = F.col("q3") - F.col("q1")
    fences = stats.select(group, (F.col("q1") - 1.5 * iqr).alias("_lo"), (F.col("q3") + 1.5 * iqr).alias("_hi"))
    v = F.col("_v")
    whiskers = (df.select(group, x.alias("_v")).where(v.isNotNull()).join(fences, group)
                .groupBy(group)
                .agg(F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_lo"),
                     F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_hi"),
                     F.count(F.when((v < F.col("_lo")) | (v > F.col("_hi")), 1)).alias("outliers")))
    return stats.join(whiskers, group).select(
        group, "n", "minimo", "q1", "mediana", "q3", "maximo", "whisker_lo", "whisker_hi",
        F.col("outliers").cast("bigint").alias("outliers"))


def percentiles(df: DataFrame, specs: dict[str, tuple[str, float]]) -> dict[str, float | None]:
    """Exact linear percentiles, all in one pass: ``{name: (column, share)}``; None for a column without values.

    Returns plain numbers: these are statistics, a handful of doubles.
    """
    if not specs:
        return {}
    columns, shares = sorted({c for c, _ in specs.values()}), sorted({p for _, p in specs.values()})
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])))
    found = {r["column"]: dict(zip(shares, r["q"])) for r in quantiles(long, "column", "value", shares).collect()}
    return {name: found.get(c, {}).get(p) for name, (c, p) in specs.items()}
