"""Running values along an order, also where one group holds much of the table.

A window over a group runs in one task. Here the table is first cut into
slices along (group, order) and stored, so a long group spans several slices.
Each slice is reduced to one value per group, those few values are combined in
slice order, and every row then needs only its own slice and what the earlier
slices of its group came to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxlens.functions.columns import all_equal
from taxlens.sources.sinks import cut_lineage

SLICE = "_slice"


def in_slices(df: DataFrame, groups: list[str], order: list[Column | str], slices: int | None = None) -> DataFrame:
    """``df`` stored in slices along ``groups`` and ``order``, numbered upwards in ``_slice``.

    Spark chooses how many unless ``slices`` says so. Slice bounds are drawn
    from a sample; storing the slices keeps them when a lost task runs again.
    """
    return cut_lineage(df.repartitionByRange(*([slices] if slices else []), *groups, *order).withColumn(SLICE, F.spark_partition_id()))


def _with_earlier(sliced: DataFrame, groups: list[str], per_slice: DataFrame, across: dict[str, Column]) -> DataFrame:
    """Add what the earlier slices of a row's group came to; null in a group's first slice."""
    earlier = per_slice.select(*groups, SLICE, *[c.alias(name) for name, c in across.items()])
    # A slice continues at most one group of the slice before, so few rows are left to join.
    earlier = earlier.where(" or ".join(f"{name} is not null" for name in across))
    keys = [*groups, SLICE]
    return (sliced.join(earlier.withColumnsRenamed({k: f"_of_{k}" for k in keys}),
                        all_equal({k: f"_of_{k}" for k in keys}), "left").drop(*[f"_of_{k}" for k in keys]))


def sum_before(sliced: DataFrame, groups: list[str], order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the group before this one (0 for the first)."""
    slices_before = Window.partitionBy(*groups).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.groupBy(*groups, SLICE).agg(F.sum(value).alias("_total"))
    rows = _with_earlier(sliced, groups, totals, {"_earlier": F.sum("_total").over(slices_before)})
    rows_before = Window.partitionBy(*groups, SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn(name, F.coalesce("_earlier", F.lit(0)) + F.coalesce(F.sum(value).over(rows_before), F.lit(0))).drop("_earlier")


def last_known(sliced: DataFrame, groups: list[str], order: str, values: list[str]) -> DataFrame:
    """Replace each of ``values`` by its last non-null value up to this row of the group, by ascending ``order``."""
    slices_before = Window.partitionBy(*groups).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    ends = sliced.groupBy(*groups, SLICE).agg(
        *[F.max_by(v, F.when(F.col(v).isNotNull(), F.col(order))).alias(f"_{v}") for v in values])
    rows = _with_earlier(sliced, groups, ends, {f"_before_{v}": F.last(f"_{v}", ignorenulls=True).over(slices_before) for v in values})
    up_to_here = Window.partitionBy(*groups, SLICE).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumns({v: F.coalesce(F.last(v, ignorenulls=True).over(up_to_here), F.col(f"_before_{v}")) for v in values}).drop(
        *[f"_before_{v}" for v in values])
