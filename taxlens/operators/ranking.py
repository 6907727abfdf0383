"""Top-k lists and competition ranks.

Global top-k is ``orderBy().limit()``, planned as TakeOrderedAndProject: each
partition keeps its own k best rows and only those reach the final merge.
Per-group top-k filters ``row_number() <= k``; Spark turns that filter into a
WindowGroupLimit before the shuffle, so a group holding a third of all rows
still ships only k rows per map partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _orders(order) -> list[Column]:
    return [F.col(o).asc_nulls_last() if isinstance(o, str) else o for o in order]


def top_k(df: DataFrame, k: int, order) -> DataFrame:
    """The ``k`` first rows of ``df`` by ``order`` (columns or sort expressions)."""
    return df.orderBy(*_orders(order)).limit(int(k))


def top_k_per_group(df: DataFrame, groups: list[str], order, k: int,
                    position: str = "posicao") -> DataFrame:
    """The ``k`` first rows of each group, numbered 1..k in ``position``."""
    w = Window.partitionBy(*groups).orderBy(*_orders(order))
    return (df.withColumn(position, F.row_number().over(w))
            .where(F.col(position) <= int(k)))


def competition_rank(df: DataFrame, score: str, rank: str = "ranking") -> DataFrame:
    """Add ``rank`` = 1 + number of rows with a strictly higher ``score``.

    Ties share the lowest rank (90, 90, 80 rank 1, 1, 3); null scores rank
    after every scored row. The rank is a prefix sum of row counts over the
    distinct scores, highest first, computed without a single-partition
    window: the distinct scores are range-partitioned, each partition's total
    count is collected (one number per partition), and each partition adds
    the totals of the partitions before it to its own running sum.
    """
    spark = df.sparkSession
    counts = df.groupBy(score).agg(F.count(F.lit(1)).alias("_n"))
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (counts.repartitionByRange(parts, F.col(score).desc_nulls_last())
              .withColumn("_p", F.spark_partition_id()).persist())
    totals = sorted((r["_p"], r["t"]) for r in ranged.groupBy("_p").agg(F.sum("_n").alias("t")).collect())
    # Partition ids follow the range order: partition i holds higher scores than i + 1.
    offsets, running = [], 0
    for pid, total in totals:
        offsets.append((pid, running))
        running += total
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_p int, _off bigint")
    local = Window.partitionBy("_p").orderBy(F.col(score).desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = (ranged.withColumn("_before", F.coalesce(F.sum("_n").over(local), F.lit(0)))
              .join(F.broadcast(offset_df), "_p")
              .select(score, (F.lit(1) + F.col("_off") + F.col("_before")).cast("int").alias(rank)))
    return df.join(ranked, df[score].eqNullSafe(ranked[score]), "left").drop(ranked[score])
