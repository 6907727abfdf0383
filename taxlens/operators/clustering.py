"""K-means profiles and a two-component projection of scaled features.

Both are built from partial sums: each task reduces its Arrow batches with
NumPy to a few small arrays and adds them up, and the arrays of the tasks are
added up in a tree, so that the driver gets a few of them however many rows
there are. This is the same aggregate-then-combine pattern MLlib uses
internally, written so that:

* every k-means restart advances in the same pass over the data: one Spark
  job per Lloyd iteration for all restarts together, instead of one
  sequence of jobs per restart;
* the covariance of the model inputs costs one pass, however many columns.

Cluster labels are renumbered by the smallest key of each cluster, so they
do not depend on the random start. Principal components are signed so their
largest-magnitude loading is positive.
"""

from __future__ import annotations

import sys
import pickle
from itertools import count

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The task-side code of this module travels with each job, so executors
# need NumPy and pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTIAL_SCHEMA = "part binary"


def _reduced(df: DataFrame, columns: list[str], reduce, merge):
    """``reduce(matrix)`` of every Arrow batch, put together by ``merge``; None without rows."""
    cols = list(columns)

    def both(a, b):
        return b if a is None else a if b is None else merge(a, b)

    def run(batches):
        total = None
        for pdf in batches:
            if len(pdf):
                total = both(total, reduce(pdf[cols].to_numpy(dtype=float)))
        if total is not None:
            yield pd.DataFrame({"part": [pickle.dumps(total)]})

    parts = df.select(*cols).mapInPandas(run, PARTIAL_SCHEMA).rdd
    return parts.treeAggregate(None, lambda total, row: both(total, pickle.loads(row[0])), both)


def _add(a: tuple, b: tuple) -> tuple:
    return tuple(x + y for x, y in zip(a, b))


def _least(a: tuple, b: tuple) -> tuple:
    """Per restart, the smaller value and the row that has it."""
    less = b[0] < a[0]
    return np.where(less, b[0], a[0]), np.where(less[:, None], b[1], a[1])


# --- k-means -----------------------------------------------------------------------------------

def _assign(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest center (lowest index on ties) and squared distance, per restart."""
    d = ((x[None, :, None, :] - centers[:, None, :, :]) ** 2).sum(axis=3)  # restarts x rows x k
    label = d.argmin(axis=2)
    return label, np.take_along_axis(d, label[:, :, None], axis=2)[:, :, 0]


def random_draws(hashes: np.ndarray, restarts: int, step: int) -> np.ndarray:
    """A number above 0 and up to 1 for each restart and row, which depends on the row's hash only."""
    turn = np.arange(1, restarts + 1, dtype=np.uint64) + np.uint64(step * restarts)
    z = hashes.astype(np.uint64)[None, :] + (turn * np.uint64(0x9E3779B97F4A7C15))[:, None]
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (((z ^ (z >> np.uint64(31))) >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53


def _initial_centers(data: DataFrame, columns: list[str], k: int, restarts: int) -> np.ndarray:
    """k-means++ starts, one per restart, drawn from all rows.

    Every step is one pass for all restarts. The row with the smallest
    exponential draw, divided by its squared distance from the centers so far,
    is the next one: this picks rows in proportion to that distance.
    """
    centers = np.zeros((restarts, 0, len(columns)))
    for j in range(k):
        def pick(m, j=j, centers=centers):
            x = m[:, :-1]
            wait = -np.log(random_draws(m[:, -1], restarts, j))
            if j:
                far = _assign(x, centers)[1]
                wait = np.divide(wait, far, out=np.full_like(far, np.inf), where=far > 0)
            first = wait.argmin(axis=1)
            return wait[np.arange(restarts), first], x[first]

        centers = np.concatenate([centers, _reduced(data, [*columns, "_hash"], pick, _least)[1][:, None]], axis=1)
    return centers


def kmeans(df: DataFrame, key: str, columns: list[str], k: int, restarts: int = 10, seed: int = 42,
           max_iter: int | None = None, tol: float = 1e-9) -> DataFrame:
    """``key, cluster`` with clusters numbered 0..k-1 by their smallest key.

    Lloyd iterations from ``restarts`` random starts run together; the start
    with the lowest within-cluster sum of squares wins. They go on until no
    center moves, or for ``max_iter`` passes if given. A cluster left empty
    starts again at the row farthest from its center. With fewer distinct
    points than clusters, equal rows are split, so that every label is used.
    """
    # A double holds 53 bits of the hash.
    draw = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 11).cast("double").alias("_hash")
    data = df.select(key, *[F.col(c).cast("double").alias(c) for c in columns], draw).persist()
    n = data.count()
    if n == 0:
        data.unpersist()
        return df.sparkSession.createDataFrame([], f"{key} {dict(df.dtypes)[key]}, cluster int")
    if k > n:
        data.unpersist()
        raise ValueError(f"{k} clusters need as many rows, got {n}")
    centers = _initial_centers(data, columns, k, restarts)
    d = len(columns)
    # A restart whose centers stop moving stays fixed (Lloyd steps are
    # deterministic), so later passes compute only the restarts still moving.
    active = np.ones(restarts, dtype=bool)
    cost = np.full(restarts, np.inf)
    sizes = np.zeros((restarts, k))
    for _ in count() if max_iter is None else range(max_iter):
        idx = np.flatnonzero(active)
        c = centers[idx]

        def step(x, c=c):
            label, dist = _assign(x, c)
            sums = np.zeros((len(c), k, d))
            counts = np.zeros((len(c), k))
            for r in range(len(c)):
                np.add.at(sums[r], label[r], x)
                np.add.at(counts[r], label[r], 1)
            far = dist.argmax(axis=1)
            return (sums, counts, dist.sum(axis=1)), (-dist[np.arange(len(c)), far], x[far])

        (sums, counts, pass_cost), (far, row) = _reduced(data, columns, step, lambda a, b: (_add(a[0], b[0]), _least(a[1], b[1])))
        new = np.where(counts[:, :, None] > 0, sums / np.maximum(counts, 1)[:, :, None], c)
        for r in np.flatnonzero((counts == 0).any(axis=1) & (far < 0)):
            new[r, counts[r].argmin()] = row[r]
        moved = np.abs(new - c).reshape(len(c), -1).max(axis=1)
        centers[idx] = new
        # In a large cluster one row moves the center by less than ``tol``, but it changes the sizes.
        done = (moved <= tol) & ((counts == sizes[idx]).all(axis=1) | (pass_cost >= cost[idx]))
        # A converged restart's centers are the ones this pass measured.
        cost[idx], sizes[idx] = pass_cost, counts
        active[idx[done]] = False
        if not active.any():
            break
    if active.any():
        # Restarts stopped by the iteration cap: measure their final centers.
        idx = np.flatnonzero(active)
        cost[idx], = _reduced(data, columns, lambda x, c=centers[idx]: (_assign(x, c)[1].sum(axis=1),), _add)
    best = centers[int(np.argmin(cost))]
    cols = list(columns)
    key_type = dict(data.dtypes)[key]

    def label_rows(batches):
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            lab = _assign(x, best[None])[0][0] if len(x) else np.zeros(0, dtype=int)
            yield pd.DataFrame({key: pdf[key], "_c": lab.astype("int32")})

    labelled = data.mapInPandas(label_rows, f"{key} {key_type}, _c int")
    firsts = labelled.groupBy("_c").agg(F.min(key).alias("_first"))
    used = {r["_c"]: r["_first"] for r in firsts.collect()}
    if len(used) < k:
        # Every cluster then holds equal rows: those with the smallest keys, but for each cluster's first, get the spare labels.
        spare = [c for c in range(k) if c not in used]
        others = labelled.where(~F.col(key).isin(list(used.values()))).orderBy(key).limit(len(spare)).collect()
        moved = F.create_map(*[F.lit(x) for row, c in zip(others, spare) for x in (row[key], c)])
        labelled = labelled.withColumn("_c", F.coalesce(F.try_element_at(moved, F.col(key)), F.col("_c")))
        firsts = labelled.groupBy("_c").agg(F.min(key).alias("_first"))
    order = firsts.select("_c", (F.row_number().over(Window.orderBy("_first")) - 1).cast("int").alias("cluster"))
    # ``order`` has at most k rows.
    return labelled.join(F.broadcast(order), "_c").select(key, "cluster")


def cluster_count(n: int, lo: int = 2, hi: int = 5, per: int = 10) -> int:
    """``min(hi, max(lo, n // per))``: a few clusters, more as entities grow."""
    return min(hi, max(lo, n // per))


# --- principal components ----------------------------------------------------------------------

def covariance_matrix(df: DataFrame, columns: list[str]) -> np.ndarray:
    """Population covariance of ``columns`` from per-partition sums and cross-products."""
    total = _reduced(df, columns, lambda x: (len(x), x.sum(axis=0), x.T @ x), _add)
    d = len(columns)
    if total is None:
        return np.zeros((d, d))
    n, s, xtx = total
    mean = s / n
    return xtx / n - np.outer(mean, mean)


def principal_components(df: DataFrame, columns: list[str], n: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` leading unit eigenvectors (rows) and their share of total variance."""
    cov = covariance_matrix(df, columns)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:n]
    comps = vectors[:, order].T.copy()
    for c in comps:
        if c[np.argmax(np.abs(c))] < 0:
            c *= -1
    total = float(np.trace(cov))
    if total <= 1e-12:
        return np.zeros_like(comps), np.zeros(len(order))
    return comps, np.array([max(values[i], 0.0) / total for i in order])


def project(df: DataFrame, key: str, columns: list[str], names=("pc1", "pc2")) -> tuple[DataFrame, np.ndarray]:
    """Rows projected on the leading components (inputs already centred); also the variance shares."""
    comps, shares = principal_components(df, columns, len(names))
    exprs = []
    for name, comp in zip(names, comps):
        value = F.lit(0.0)
        for w, c in zip(comp, columns):
            if w != 0.0:
                value = value + F.lit(float(w)) * F.col(c).cast("double")
        exprs.append(value.alias(name))
    return df.select(key, *exprs), shares
