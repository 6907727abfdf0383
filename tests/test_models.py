"""Laws of the models: planted outliers and clusters, PCA against NumPy, scaling, ranks, bins."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxlens.operators.clustering import kmeans, principal_components, project
from taxlens.operators.histogram import histogram, histogram_by
from taxlens.operators.isolation_forest import _grow, _path_lengths, average_path, isolation_forest
from taxlens.operators.ranking import competition_rank
from taxlens.operators.scaling import min_max_scale, standardize
from taxlens.operators.statistics import correlation_matrix, percentiles, quantiles
from taxlens.plans import annual_scoring as A


def _points(spark, rng, blobs, n_each, d=3, spread=0.3):
    rows, key = [], 0
    for center in blobs:
        for p in rng.normal(center, spread, size=(n_each, d)):
            rows.append((f"k{key:05d}", *map(float, p)))
            key += 1
    cols = [f"x{i}" for i in range(d)]
    return spark.createDataFrame(rows, "k string, " + ", ".join(f"{c} double" for c in cols)), cols


def test_isolation_forest_flags_planted_outliers_and_ignores_layout(spark):
    rng = np.random.default_rng(7)
    df, cols = _points(spark, rng, [np.zeros(3)], 300)
    outliers = spark.createDataFrame([(f"z{i}", 12.0 + i, -12.0, 12.0) for i in range(6)],
                                     "k string, x0 double, x1 double, x2 double")
    data = df.unionByName(outliers)
    a = {r.k: (r.decision, r.is_anomalia) for r in isolation_forest(data, "k", cols, trees=100).collect()}
    b = {r.k: (r.decision, r.is_anomalia) for r in
         isolation_forest(data.repartition(7), "k", cols, trees=100).collect()}
    assert all(a[f"z{i}"][1] == 1 for i in range(6))
    flagged = sum(v[1] for v in a.values())
    assert abs(flagged - 0.15 * len(a)) <= 2
    assert all((v[0] < 0) == (v[1] == 1) for v in a.values())
    assert all(a[k][0] == pytest.approx(b[k][0]) for k in a)


def test_kmeans_finds_planted_clusters_with_stable_labels(spark):
    rng = np.random.default_rng(3)
    df, cols = _points(spark, rng, [np.zeros(3), np.full(3, 10.0), np.array([10.0, -10.0, 0.0])], 40)
    labels = {r.k: r.cluster for r in kmeans(df, "k", cols, 3).collect()}
    blobs = [{labels[f"k{i:05d}"] for i in range(j * 40, (j + 1) * 40)} for j in range(3)]
    assert all(len(b) == 1 for b in blobs) and len({next(iter(b)) for b in blobs}) == 3
    assert labels["k00000"] == 0 and labels["k00040"] == 1 and labels["k00080"] == 2
    again = {r.k: r.cluster for r in kmeans(df.repartition(5), "k", cols, 3).collect()}
    assert again == labels


def test_kmeans_rows_are_nearest_their_own_mean(spark):
    rng = np.random.default_rng(11)
    df, cols = _points(spark, rng, [np.zeros(3)], 120, spread=1.0)
    labelled = kmeans(df, "k", cols, 4).join(df, "k").toPandas()
    x = labelled[cols].to_numpy()
    means = np.stack([x[labelled.cluster == c].mean(axis=0) for c in range(4)])
    nearest = ((x[:, None, :] - means[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labelled.cluster.to_numpy()).mean() > 0.97
    assert set(labelled.cluster) == {0, 1, 2, 3}


def test_kmeans_starts_from_any_row_and_ends_when_no_center_moves(spark):
    # Five lone rows far away among 6,000, and two broad groups that take many passes to part.
    rng = np.random.default_rng(21)
    x = np.concatenate([rng.uniform(-1, 1, 6000), 1e4 * np.arange(1, 6)])
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(x)], "k long, x double")
    rows = kmeans(df, "k", ["x"], 7, restarts=3).toPandas().sort_values("k")
    label = rows.cluster.to_numpy()
    assert len(set(label[6000:])) == 5 and not set(label[6000:]) & set(label[:6000])
    means = np.array([x[label == c].mean() for c in range(7)])
    assert (np.abs(x[:, None] - means).argmin(axis=1) == label).all()


def test_principal_components_match_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 4)) @ np.array([[3, 0, 0, 0], [1, 1, 0, 0], [0, 0, 0.5, 0], [0, 0, 0, 0.1]])
    x -= x.mean(axis=0)
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)],
                               "k int, a double, b double, c double, d double")
    comps, shares = principal_components(df, ["a", "b", "c", "d"])
    vals, vecs = np.linalg.eigh(np.cov(x.T, bias=True))
    top = vecs[:, np.argsort(vals)[::-1][:2]].T
    for got, want in zip(comps, top):
        want = want if want[np.argmax(np.abs(want))] > 0 else -want
        assert np.allclose(got, want, atol=1e-8)
    assert shares[0] == pytest.approx(np.sort(vals)[::-1][0] / vals.sum())
    coords, _ = project(df, "k", ["a", "b", "c", "d"])
    first = coords.orderBy("k").first()
    assert first.pc1 == pytest.approx(float(x[0] @ comps[0]))


def test_scaling_laws_and_constant_columns(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0, None), (2, 3.0, 5.0, float("inf")), (3, 8.0, 5.0, 2.0)],
                               "k int, a double, c double, n double")
    z = standardize(df, "k", ["a", "c", "n"]).toPandas()
    assert z.a.mean() == pytest.approx(0.0) and z.a.std(ddof=0) == pytest.approx(1.0)
    assert (z.c == 0).all()
    m = min_max_scale(df, "k", ["a", "c", "n"]).orderBy("k").toPandas()
    assert list(m.a) == pytest.approx([0.0, 2 / 7, 1.0]) and (m.c == 0).all()
    assert list(m.n) == pytest.approx([0.0, 0.0, 1.0])


def test_competition_rank_ties_and_nulls(spark):
    df = spark.createDataFrame([("a", 90.0), ("b", 90.0), ("c", 80.0), ("d", None)], "k string, s double")
    ranks = {r.k: r.ranking for r in competition_rank(df, "s").collect()}
    assert ranks == {"a": 1, "b": 1, "c": 3, "d": 4}


def test_risk_bands_are_closed_on_the_right(spark):
    df = spark.createDataFrame([("a", 0.0), ("b", 25.0), ("c", 25.01), ("d", 75.0), ("e", 100.0), ("f", -1.0)],
                               "cnpj_raiz string, score_fiscal double")
    bands = {r.cnpj_raiz: r.faixa_risco for r in A.risk_bands(df).collect()}
    assert bands == {"a": "Baixo", "b": "Baixo", "c": "Moderado", "d": "Alto", "e": "Crítico", "f": None}


def test_risk_score_needs_five_groups_and_is_50_when_constant(spark):
    few = spark.createDataFrame([(str(i), 0) for i in range(4)], "cnpj_raiz string, teve_extempraneo int")
    with pytest.raises(A.TooFewEntities):
        A.risk_score(few, few, few)
    feats = spark.createDataFrame([(str(i), 0) for i in range(6)], "cnpj_raiz string, teve_extempraneo int")
    scaled = feats.select("cnpj_raiz", *[F.lit(0.0).alias(c) for c in A.MODEL_INPUTS])
    anomalies = feats.select("cnpj_raiz", F.lit(0).alias("is_anomalia"))
    assert {r.score_fiscal for r in A.risk_score(feats, scaled, anomalies).collect()} == {50.0}


def test_histogram_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 10]], "x double")
    h = histogram(df, "x", 5).collect()
    assert [r.qtd for r in h] == [2, 1, 0, 0, 1] and h[-1].bin_hi == pytest.approx(10.0)
    same = histogram(spark.createDataFrame([(3.0,), (3.0,)], "x double"), "x", 5).collect()
    assert [(r.bin, r.bin_lo, r.bin_hi, r.qtd) for r in same] == [(1, 3.0, 3.0, 2)]
    assert histogram(spark.createDataFrame([], "x double"), "x", 5).count() == 0


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 5.9, 5.0)], "a double, b double, c double")
    m = {(r.col_a, r.col_b): r.corr for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(m) == 9 and m[("a", "c")] is None and m[("c", "c")] is None
    assert m[("a", "b")] == pytest.approx(m[("b", "a")]) and m[("a", "a")] == pytest.approx(1.0)


def test_competition_rank_matches_brute_force_across_partitions(spark):
    rng = np.random.default_rng(9)
    scores = [float(v) for v in rng.integers(0, 300, size=2000)] + [None] * 3
    df = spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "k int, s double").repartition(5)
    got = {r.k: r.ranking for r in competition_rank(df, "s").collect()}
    scored = [s for s in scores if s is not None]
    for i, s in enumerate(scores):
        want = 1 + (sum(1 for t in scored if t > s) if s is not None else len(scored))
        assert got[i] == want


def test_histogram_by_group_shares_bins(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 10.0), ("b", 5.0), ("b", None)], "g string, x double")
    rows = [(r.g, r.bin, r.qtd) for r in histogram_by(df, "x", 2, "g").collect()]
    assert rows == [("a", 1, 1), ("a", 2, 1), ("b", 2, 1)]


def test_kmeans_iteration_cap_still_labels_every_row(spark):
    rng = np.random.default_rng(4)
    df, cols = _points(spark, rng, [np.zeros(3), np.full(3, 6.0)], 30, spread=2.0)
    labels = kmeans(df, "k", cols, 2, max_iter=1).collect()
    assert len(labels) == 60 and {r.cluster for r in labels} <= {0, 1}


def test_forest_path_lengths_match_a_recursive_walk():
    rng = np.random.default_rng(2)
    sample = rng.normal(size=(64, 4))
    trees = {}
    for t in range(5):
        nodes = _grow(t, sample, 42, 6)
        trees[t] = {name: np.array([n[i] for n in nodes]) for i, name in
                    enumerate(["tree", "node", "feature", "threshold", "left", "right", "size"])}
    points = rng.normal(size=(50, 4)) * 2

    def walk(tree, x, node=0, depth=0):
        if tree["feature"][node] < 0:
            return depth + float(average_path([tree["size"][node]])[0])
        go = tree["left"] if x[tree["feature"][node]] < tree["threshold"][node] else tree["right"]
        return walk(tree, x, int(go[node]), depth + 1)

    want = np.array([np.mean([walk(tr, x) for tr in trees.values()]) for x in points])
    assert np.allclose(_path_lengths(points, trees), want)
    assert all(len(tr["node"]) <= 2 * 64 - 1 for tr in trees.values())


def test_equal_rows_are_split_so_that_every_cluster_label_is_used(spark):
    rows = [(i, float(i % 3), 0.0) for i in range(12)]
    df = spark.createDataFrame(rows, "k long, x double, y double")
    label = {r.k: r.cluster for r in kmeans(df, "k", ["x", "y"], 4).collect()}
    assert set(label.values()) == {0, 1, 2, 3}
    assert all(len({i % 3 for i, c in label.items() if c == cluster}) == 1 for cluster in range(4))
    firsts = [min(i for i, c in label.items() if c == cluster) for cluster in range(4)]
    assert firsts == sorted(firsts)
    same = spark.createDataFrame([(i, 5.0) for i in range(6)], "k long, x double")
    assert sorted(r.cluster for r in kmeans(same, "k", ["x"], 6).collect()) == [0, 1, 2, 3, 4, 5]
    with pytest.raises(ValueError):
        kmeans(same, "k", ["x"], 7)


def test_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(8)
    groups = {"ties": rng.integers(0, 4, 301).astype(float), "one": np.array([7.0]), "two": np.array([1.0, 2.0]), "many": rng.normal(size=2000)}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("none", None), ("two", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    shares = [0, 0.1, 0.25, 0.5, 0.9, 1]
    found = {r.g: (r.n, list(r.q)) for r in quantiles(df, "g", "v", shares).collect()}
    assert found.keys() == groups.keys()
    for g, values in groups.items():
        assert found[g][0] == len(values) and found[g][1] == pytest.approx(np.quantile(values, shares).tolist(), abs=1e-12)
    assert percentiles(df.where("g = 'none'"), {"p": ("v", 0.5)}) == {"p": None}


def test_forest_is_the_same_under_any_partitioning(spark):
    rng = np.random.default_rng(4)
    df = spark.createDataFrame([(i, *map(float, rng.normal(size=2))) for i in range(3000)], "k long, a double, b double")
    first, second = (isolation_forest(df.repartition(n), "k", ["a", "b"], trees=20).orderBy("k").collect() for n in (1, 7))
    assert first == second and sum(r.is_anomalia for r in first) == pytest.approx(450, abs=3)
