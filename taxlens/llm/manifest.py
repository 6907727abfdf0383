"""Merkle tree over the rows of a dataset, with a proof for every row.

Rows are leaves, grouped (for example by language) and ordered by a key. Each
run of ``fan_out`` neighbouring nodes is hashed into a parent until one node
is left per group; the groups' nodes are joined into the root in the same way.

A group may be most of the dataset, so it is climbed in blocks of neighbouring
leaves. Within a block every level is one window: a node sits on its first
leaf's row, and lag and lead at the level's fixed offset give its siblings.
The blocks' own nodes, a few hundred times fewer, are the leaves of the next
climb. Siblings found there are handed down to the blocks by an ordinary join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxlens.functions.columns import all_equal
from taxlens.operators.running import SLICE, in_slices, sum_before
from taxlens.sources.sinks import cut_lineage

FAN_OUT = 2
# Leaves climbed together at most.
BLOCK_LEAVES = 256

_STEP = "struct<left: string, right: string>"


def leaf_digest(*fields: Column) -> Column:
    """Digest of one row: ``-`` for each null field, else its length in UTF-8 bytes, a colon and the value."""
    return F.sha2(F.concat(*[F.when(f.isNull(), "-").otherwise(F.concat(F.octet_length(f.cast("string")), F.lit(":"), f.cast("string")))
                             for f in fields]), 256)


def _climb(nodes: DataFrame, fan_out: int, levels: int) -> DataFrame:
    """Add each row's siblings on the way up (``_path``); ``_node`` becomes the block's node, on its first row."""
    nodes = nodes.withColumn("_block", F.floor(F.col("_at") / fan_out ** levels))
    w = Window.partitionBy("_group", "_block").orderBy("_at")
    for level in range(levels):
        step = fan_out ** level
        slot = F.floor(F.col("_at") / step) % fan_out
        several = (F.col("_at") % step == 0) & (F.col("_n") > step)  # a node is here, and the level has others
        left = [F.when(slot >= j, F.lag("_node", j * step).over(w)).otherwise("") for j in range(fan_out - 1, 0, -1)]
        right = [F.when(slot + j < fan_out, F.coalesce(F.lead("_node", j * step).over(w), F.lit(""))).otherwise("") for j in range(1, fan_out)]
        nodes = nodes.withColumn(f"_s{level}", F.when(several, F.struct(F.concat(*left).alias("left"), F.concat(*right).alias("right"))))
        parent = F.when(several, F.sha2(F.concat("_node", f"_s{level}.right"), 256)).otherwise(F.col("_node"))
        nodes = nodes.withColumn("_node", F.when(slot == 0, parent))
    # A node's siblings stand on its first row, the last one before its other rows.
    up_to_here = w.rowsBetween(Window.unboundedPreceding, 0)
    path = F.array_compact(F.array(*[F.last(f"_s{level}", ignorenulls=True).over(up_to_here) for level in range(levels)]))
    return nodes.withColumn("_path", path).drop(*[f"_s{level}" for level in range(levels)])


def _prove(nodes: DataFrame, largest: int, fan_out: int, above=None) -> DataFrame:
    """Add ``_path``, ``_top`` (the group's node) and ``_root`` to numbered nodes; ``above`` does so for groups' nodes."""
    if largest <= 1:
        tops = nodes.withColumn("_top", F.col("_node"))
        return above(tops) if above else tops.withColumns({"_path": F.array().cast(f"array<{_STEP}>"), "_root": F.col("_node")})
    levels = 1
    while fan_out ** levels < largest and fan_out ** (levels + 1) <= BLOCK_LEAVES:
        levels += 1
    size = fan_out ** levels
    climbed = _climb(nodes, fan_out, levels)
    firsts = climbed.where(F.col("_at") % size == 0).select("_group", F.col("_block").alias("_at"), F.ceil(F.col("_n") / size).alias("_n"), "_node")
    upper = _prove(cut_lineage(firsts), -(-largest // size), fan_out, above)
    upper = upper.select(F.col("_group").alias("_g"), F.col("_at").alias("_b"), F.col("_path").alias("_rest"), "_top", "_root")
    return (climbed.join(upper, all_equal({"_group": "_g", "_block": "_b"}))
            .withColumn("_path", F.concat("_path", "_rest")).drop("_g", "_b", "_block", "_rest", "_node"))


def _numbered(leaves: DataFrame, order: list[Column]) -> tuple[DataFrame, int]:
    """Leaves with their place in the group (``_at``) and the group's size (``_n``); also the largest size."""
    sliced = in_slices(leaves.withColumn("_one", F.lit(1)), ["_group"], order)
    sizes = cut_lineage(sliced.groupBy("_group").agg(F.count("*").alias("_n")).withColumnRenamed("_group", "_g"))
    placed = sum_before(sliced, ["_group"], order, "_one", "_at").join(sizes, all_equal({"_group": "_g"}))
    return placed.drop("_g", "_one", SLICE), sizes.agg(F.max("_n")).first()[0] or 0


def build(leaves: DataFrame, group: str, order: str, fan_out: int = FAN_OUT) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to every row of ``leaves`` (column ``leaf``: its digest).

    Groups come in ascending order, null first, and rows within them by
    ``order``, null first; rows that tie there by their digest. ``path`` lists
    the level-by-level siblings, joined as text to the left and right of the
    row's own node. A group of one leaf has that leaf as its subroot. Other
    columns are kept, except earlier ones of these three names; an empty table
    gives an empty one.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be 2 at least")

    def join_groups(tops: DataFrame) -> DataFrame:
        tops = cut_lineage(tops)
        named = tops.select(F.lit(0).alias("_group"), F.col("_group").alias("_name"), F.col("_top").alias("_node"))
        proved = _prove(*_numbered(named, [F.col("_name").asc_nulls_first()]), fan_out)
        return tops.join(proved.select("_name", "_path", "_root"), all_equal({"_group": "_name"})).drop("_name")

    kept = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    rows = leaves.select(F.col(group).alias("_group"), F.col(order).alias("_order"), F.col("leaf").alias("_node"), F.struct(*kept).alias("_row"))
    proved = _prove(*_numbered(rows, [F.col("_order").asc_nulls_first(), F.col("_node").asc()]), fan_out, join_groups)
    return proved.select("_row.*", F.col("_top").alias("subroot"), F.col("_root").alias("root"), F.col("_path").alias("path"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step.left, node, step.right), 256))


def proof_digest(path: Column) -> Column:
    """One digest of all siblings of ``path``, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step.left, step.right)), ""), 256)
