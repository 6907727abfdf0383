"""Merkle manifests against a plain tree of lists."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from taxlens.llm import manifest


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves: list[str], fan_out: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Top node and each leaf's siblings, level by level."""
    paths, nodes, owners = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fan_out, len(nodes))) for i in range(0, len(nodes), fan_out)]
        for run in runs:
            for n in run:
                for leaf in owners[n]:
                    paths[leaf].append(("".join(nodes[i] for i in run if i < n), "".join(nodes[i] for i in run if i > n)))
        owners = [[leaf for n in run for leaf in owners[n]] for run in runs]
        nodes = [_hash(*(nodes[n] for n in run)) for run in runs]
    return nodes[0], paths


def _expected(rows: list[tuple], fan_out: int) -> list[tuple]:
    groups = {}
    for r in sorted(rows, key=lambda r: ((r[1] is not None, (r[1] or "").encode()), r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(r[1], []).append(r)
    made = [_tree([r[2] for r in members], fan_out) for members in groups.values()]
    root, upper = _tree([top for top, _ in made], fan_out)
    return sorted(((i, g, leaf, top, root, path + above) for (top, paths), above, members in zip(made, upper, groups.values())
                   for (i, g, leaf), path in zip(members, paths)), key=str)


@pytest.mark.parametrize("fan_out,block", [(2, 256), (2, 4), (3, 9), (5, 5)])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, fan_out, block):
    monkeypatch.setattr(manifest, "BLOCK_LEAVES", block)
    draw = random.Random(fan_out)
    sizes = {"en": 700, None: 1, "": 2, "é": 3, "z": 33, "Z": 64, "pt": 5}
    rows = [(i if draw.random() > 0.01 else None, lang, _hash(str(lang), str(i // 2))) for lang, n in sizes.items() for i in range(n)]
    rows += rows[:3]  # repeated rows are leaves of their own
    draw.shuffle(rows)
    leaves = spark.createDataFrame([(*r, "own", 1) for r in rows], "id int, lang string, leaf string, path string, _at int")
    found = manifest.build(leaves, "lang", "id", fan_out).withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).collect()
    assert sorted(((r.id, r.lang, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in found), key=str) == _expected(rows, fan_out)
    assert all(r.folded == r.root and r._at == 1 for r in found)


def test_leaf_states_lengths_and_nulls(spark):
    row = spark.createDataFrame([(7, None, "é\n", "")], "a long, b string, c string, d string")
    found = row.select(manifest.leaf_digest(*map(F.col, "abcd")), manifest.proof_digest(F.array().cast(f"array<{manifest._STEP}>"))).first()
    assert tuple(found) == (_hash("1:7", "-", "3:é\n", "0:"), _hash(""))


def test_small_manifests(spark):
    schema = "id int, lang string, leaf string"
    assert manifest.build(spark.createDataFrame([], schema), "lang", "id").count() == 0
    only = manifest.build(spark.createDataFrame([(1, None, "x")], schema), "lang", "id").first()
    assert (only.subroot, only.root, only.path) == ("x", "x", [])
