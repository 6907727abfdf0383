"""Isolation forest (Liu, Ting and Zhou, 2008) on Spark.

MLlib has no isolation forest, so it is built from Spark primitives:

1. Sampling. Each tree draws ``psi = min(256, n)`` rows: the rows with the
   smallest draws from a hash of (key, seed). They do not depend on
   partitioning, so the forest is the same for the same seed whatever the
   layout. Each task draws for all trees at once and passes on only the rows
   below a threshold, about ``2 psi`` a tree in all.
2. Growing. One tree per ``applyInPandas`` group: a random non-constant
   feature and a uniform split point per node, to depth ``ceil(log2 psi)``.
   Each tree is at most ``2 psi - 1`` nodes, so the forest collected to the
   driver is bounded by ``trees x 511`` rows whatever the data size.
3. Scoring. ``mapInPandas`` walks every tree for each Arrow batch with NumPy;
   ``s = 2 ** (-E[h] / c(psi))`` where a leaf holding ``m`` sample rows adds
   ``c(m)`` to the path length.
4. Decision. ``-s`` minus its exact ``contamination`` percentile over all
   rows; a row is an outlier when the decision is negative.
"""

from __future__ import annotations

import sys
import math

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens.operators.clustering import random_draws
from taxlens.operators.statistics import percentiles

# The task-side code of this module travels with each job, so executors
# need NumPy and pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = 0.5772156649015329


def average_path(m):
    """Mean path length of an unsuccessful search in a binary tree of ``m`` points."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    out[m == 2] = 1.0
    return out


NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, size int"


def _grow(tree: int, x: np.ndarray, seed: int, max_depth: int) -> list[tuple]:
    """Grow one isolation tree on sample ``x``; nodes as (tree, node, feature, threshold, left, right, size).

    Each split takes a feature uniformly among those not constant on the
    node (features are tried in a random order until one varies) and a split
    point uniformly between its minimum and maximum there.
    """
    rng = np.random.default_rng([seed, tree])
    nodes: list[list] = []
    n_features = x.shape[1]

    def build(rows: np.ndarray, depth: int) -> int:
        idx = len(nodes)
        nodes.append([tree, idx, -1, 0.0, -1, -1, int(len(rows))])
        if depth >= max_depth or len(rows) <= 1:
            return idx
        for f in rng.permutation(n_features):
            col = x[rows, f]
            lo, hi = col.min(), col.max()
            if hi > lo:
                break
        else:
            return idx
        t = float(rng.uniform(lo, hi))
        go_left = col < t
        left = build(rows[go_left], depth + 1)
        right = build(rows[~go_left], depth + 1)
        nodes[idx][2:6] = [int(f), t, left, right]
        return idx

    build(np.arange(len(x)), 0)
    return [tuple(n) for n in nodes]


def _path_lengths(x: np.ndarray, forest: dict[int, dict[str, np.ndarray]]) -> np.ndarray:
    total = np.zeros(len(x))
    rows = np.arange(len(x))
    for t in forest.values():
        node = np.zeros(len(x), dtype=int)
        depth = np.zeros(len(x))
        active = t["feature"][node] >= 0
        while active.any():
            a = np.flatnonzero(active)
            f = t["feature"][node[a]]
            go_left = x[rows[a], f] < t["threshold"][node[a]]
            node[a] = np.where(go_left, t["left"][node[a]], t["right"][node[a]])
            depth[a] += 1
            active = t["feature"][node] >= 0
        total += depth + average_path(t["size"][node])
    return total / len(forest)


def isolation_forest(df: DataFrame, key: str, columns: list[str], trees: int = 200,
                     contamination: float = 0.15, seed: int = 42, sample_size: int = 256) -> DataFrame:
    """``key, decision, is_anomalia`` for every row of ``df`` over ``columns``.

    ``columns`` must be numeric without nulls (scale them first).
    """
    if not 0 < contamination <= 0.5:
        raise ValueError("contamination must be in (0, 0.5]")
    spark = df.sparkSession
    data = df.select(key, *[F.col(c).cast("double").alias(c) for c in columns])
    n = data.count()
    if n == 0:
        return spark.createDataFrame([], f"{key} {dict(df.dtypes)[key]}, decision double, is_anomalia int")
    psi = min(sample_size, n)
    max_depth = max(1, math.ceil(math.log2(psi))) if psi > 1 else 0

    cols = list(columns)
    # A double holds 53 bits of the hash.
    hashed = data.withColumn("_hash", F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11).cast("double"))

    def grown(below: float) -> pd.DataFrame:
        """The forest's nodes, each tree from the ``psi`` smallest draws below a threshold."""
        def draw(batches):
            for pdf in batches:
                u = random_draws(pdf["_hash"].to_numpy(), trees, 0)
                tree, row = np.nonzero(u <= below)
                yield pdf[cols].iloc[row].assign(tree=tree.astype("int32"), _u=u[tree, row], _hash=pdf["_hash"].to_numpy()[row])

        def grow(pdf: pd.DataFrame) -> pd.DataFrame:
            # Rows that tie here are equal in all that counts.
            pdf = pdf.sort_values(["_u", "_hash", *cols]).head(psi)
            nodes = _grow(int(pdf["tree"].iloc[0]), pdf[cols].to_numpy(dtype=float), seed, max_depth)
            return pd.DataFrame(nodes, columns=["tree", "node", "feature", "threshold", "left", "right", "size"])

        sampled = ", ".join([*(f"`{c}` double" for c in cols), "tree int", "_u double", "_hash double"])
        return hashed.mapInPandas(draw, sampled).groupBy("tree").applyInPandas(grow, NODE_SCHEMA).toPandas()

    below = min(1.0, (2.0 * psi + 64.0) / n)
    nodes = grown(below)
    # A root's size is its tree's sample; draw again in the rare case that one fell short.
    while below < 1.0 and (nodes.loc[nodes["node"] == 0, "size"] == psi).sum() < trees:
        below = min(1.0, 4 * below)
        nodes = grown(below)
    forest = {}
    for t, g in nodes.groupby("tree"):
        g = g.sort_values("node")
        forest[int(t)] = {c: g[c].to_numpy() for c in ("feature", "threshold", "left", "right", "size")}
    bc = spark.sparkContext.broadcast(forest)
    c_psi = float(average_path([psi])[0]) or 1.0
    key_type = dict(df.dtypes)[key]

    def score(batches):
        f = bc.value
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            h = _path_lengths(x, f) if len(x) else np.zeros(0)
            yield pd.DataFrame({key: pdf[key], "_neg_s": -np.power(2.0, -h / c_psi)})

    # Kept for the two passes below (percentile, then decisions); entity-sized.
    scored = data.mapInPandas(score, f"{key} {key_type}, _neg_s double").persist()
    offset = percentiles(scored, {"offset": ("_neg_s", contamination)})["offset"]
    decision = F.col("_neg_s") - F.lit(offset)
    return scored.select(key, decision.alias("decision"),
                         F.when(decision < 0, 1).otherwise(0).cast("int").alias("is_anomalia"))
