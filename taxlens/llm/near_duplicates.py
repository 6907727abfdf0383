"""Near-duplicate classes by ProbMinHash, banding and exact verification.

1. Every text becomes its five-word shingles, each weighted 1 + ln(count).
   Texts with the same words collapse into one representative.
2. A shingle of weight w sends arrivals of a Poisson process of rate w to
   random registers; a register keeps the shingle that arrives first. Later
   arrivals are not drawn once none can win any more. Two texts agree in a
   register with the probability Jaccard similarity of their shingles.
3. Texts that agree in all registers of a band share a bucket. First every
   member of a bucket is verified against one of them, which is all that a
   group of close copies needs, however large it is.
4. Buckets whose members are still in several classes are compared whole, in
   blocks of bounded size, on the exact shingles. A block returns only the
   links that join its members, never a list of pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from taxlens.llm.components import connected_components
from taxlens.llm.words import Words, mix, range_hashes, slices, words_of
from taxlens.sources.sinks import cut_lineage

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Texts at the threshold share a bucket with 99 % probability, those half alike with 9 %.
BANDS, BAND_REGISTERS = 25, 8
# Members of a bucket that one task compares with each other, or with as many others.
BLOCK_MEMBERS = 256

# Most bits of the filter that tells which texts share a bucket (128 MB).
FILTER_BITS = 1 << 30

_STEP = np.uint64(0xD1342543DE82EF95)


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of each text's distinct shingles; a shorter text is one shingle."""
    n = np.diff(words.first)
    each = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    text = np.repeat(np.arange(len(n)), each)
    starts = np.arange(len(text)) - (np.cumsum(each) - each)[text] + words.first[:-1][text]
    hashes = range_hashes(words.hashes, starts, np.minimum(starts + size, words.first[1:][text]))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))[:len(text)])
    return text[new], hashes[new], np.diff(np.append(new, len(text)))


def prob_min_hash(texts: int, text: np.ndarray, shingles: np.ndarray, weights: np.ndarray, registers: int) -> np.ndarray:
    """For each text the shingle that arrives first at each register (zeros for no shingles)."""
    first = np.zeros(texts * registers, np.uint64)
    when = np.full(texts * registers, np.inf)
    t, state = np.zeros(len(shingles)), mix(shingles + _STEP)
    while len(text):
        draw = mix(state)
        t = t - np.log1p((draw >> np.uint64(11)) * -2.0 ** -53) / weights
        register = (mix(draw ^ _STEP) % np.uint64(registers)).astype(np.int64) + text * registers
        early = np.flatnonzero(t < when[register])
        early = early[np.argsort(-t[early], kind="stable")]  # the earliest is written last
        when[register[early]], first[register[early]] = t[early], shingles[early]
        going = t < when.reshape(texts, registers).max(1)[text]
        text, shingles, weights, t, state = text[going], shingles[going], weights[going], t[going], state[going] + _STEP
    return first.reshape(texts, registers)


def signatures(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, a digest of all words and the bucket of each band."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            words = words_of(texts)
            text, items, counts = _shingles(words, shingle_words)
            held = prob_min_hash(len(texts), text, items, 1 + np.log(counts), BANDS * BAND_REGISTERS)
            starts = np.arange(0, held.size, BAND_REGISTERS)
            buckets = range_hashes(held.ravel(), starts, starts + BAND_REGISTERS) + np.tile(np.arange(BANDS, dtype=np.uint64), len(texts))
            digests = [hashlib.blake2b(words.hashes[a:b].tobytes(), digest_size=16).digest() for a, b in pairwise(words.first)]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * BANDS), pa.array(buckets.view(np.int64)))
            yield pa.record_batch([part.column(0), pa.array(digests, pa.binary()), lists], names=["doc_id", "digest", "buckets"])

    return documents.select(F.col("doc_id").cast("long"), F.lower(F.col("text").cast("string"))).mapInArrow(
        run, "doc_id long, digest binary, buckets array<long>")


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact similarity of two sets of (distinct shingles, weights)."""
    _, ia, ib = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(ia):
        return 0.0
    va, wb = a[1][ia], b[1][ib]
    rest_a, rest_b = a[1].sum() - va.sum(), b[1].sum() - wb.sum()
    pairs, n = np.unique(np.stack([va, wb]), axis=1, return_counts=True)
    v, w = pairs
    other = np.maximum(v[None, :] / v[:, None], w[None, :] / w[:, None]) @ n
    return float((n / (other + rest_a / v + rest_b / w)).sum())


def _marks(members: DataFrame) -> np.ndarray:
    """Bits set where an id of ``members`` hashes to, 8 to 16 for each of them up to ``FILTER_BITS``."""
    bits = min(FILTER_BITS, 1 << max(10, (8 * members.count()).bit_length()))
    slots = members.select(F.pmod(F.xxhash64("doc_id"), F.lit(bits)).alias("slot"))
    words = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits")).toPandas()
    marks = np.zeros(bits // 64, np.int64)
    marks[words["at"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return marks.view(np.uint64)


def _shingle_sets(documents: DataFrame, members: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and the distinct shingles (32 bits of each) with their counts, of all ``members`` and a few others.

    A filter of the members' ids goes to the texts, so no text is shuffled.
    """
    marks = documents.sparkSession.sparkContext.broadcast(_marks(members))

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column(2).to_numpy().astype(np.uint64) % np.uint64(64 * len(marks.value))
            found = marks.value[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1)
            yield batch.filter(pa.array(found.astype(bool)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(wanted(batches)):
            words = words_of(texts)
            text, items, counts = _shingles(words, shingle_words)
            packed = []
            for a, b in pairwise(np.searchsorted(text, np.arange(len(texts) + 1))):
                own, where = np.unique(items[a:b].astype("<u4"), return_index=True)
                packed.append(own.tobytes() + counts[a:b][where].astype("<u4").tobytes())
            yield pa.record_batch([part.column(0), pa.array(packed, pa.binary())], names=["doc_id", "shingles"])

    return documents.select(F.col("doc_id").cast("long"), F.lower(F.col("text").cast("string")), F.xxhash64("doc_id")).mapInArrow(
        run, "doc_id long, shingles binary")


def _weighted(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = len(packed) // 8
    return np.frombuffer(packed, "<u4", n), 1 + np.log(np.frombuffer(packed, "<u4", n, 4 * n))


@F.pandas_udf(DoubleType())
def _similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([probability_jaccard(_weighted(x), _weighted(y)) for x, y in zip(a, b)], dtype=float)


def similar(sets: list[tuple[np.ndarray, np.ndarray]], threshold: float) -> np.ndarray:
    """Which of several weighted sets are at least as similar as ``threshold``, as a square matrix."""
    shingles, place = np.unique(np.concatenate([items for items, _ in sets]), return_inverse=True)
    sizes = np.array([len(items) for items, _ in sets])
    shared = np.zeros((len(sets), len(sets)), np.float32)
    owner = np.repeat(np.arange(len(sets)), sizes)
    for first in range(0, len(shingles), 4096):
        there = (place >= first) & (place < first + 4096)
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[there], place[there] - first] = 1
        shared += held @ held.T
    # Without repeated shingles all weights are 1, and this is the exact similarity.
    found = shared >= threshold * (sizes[:, None] + sizes - shared)
    for i in np.flatnonzero([(weights > 1).any() for _, weights in sets]):
        # Sets with repeated shingles are compared one by one.
        for j in np.flatnonzero(shared[i] > 0):
            found[i, j] = found[j, i] = i == j or probability_jaccard(sets[i], sets[j]) >= threshold
    return found


def _joining_links(threshold: float):
    """Links that join the members of one block, or of two, in the classes they do not share yet."""
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        ids, classes = rows["doc_id"].to_pylist(), rows["class"].to_pylist()
        near = similar([_weighted(x) for x in rows["shingles"].to_pylist()], threshold)
        parent = {c: c for c in classes}

        def top(c: int) -> int:
            while parent[c] != c:
                parent[c] = c = parent[parent[c]]
            return c

        links = []
        for i, j in zip(*(x.tolist() for x in np.nonzero(np.triu(near, 1)))):
            a, b = top(classes[i]), top(classes[j])
            if a != b:
                parent[b] = a
                links.append((ids[i], ids[j]))
        return pa.table({"u": pa.array([u for u, _ in links], pa.int64()), "v": pa.array([v for _, v in links], pa.int64())})

    return run


def _in_blocks(members: DataFrame) -> DataFrame:
    """Members of each bucket dealt into blocks; every two blocks of a bucket meet in one group (``bucket``, ``one``, ``other``)."""
    sizes = members.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_MEMBERS).alias("blocks"))
    dealt = members.join(sizes, "bucket").withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks"))
    partner = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return dealt.withColumn("partner", partner).select(
        "bucket", F.least("own", "partner").alias("one"), F.greatest("own", "partner").alias("other"), "doc_id", "class")


def find_classes(documents: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: doc_id, class_id (smallest doc_id of its class) and whether it is the one that stays.

    Documents are in one class when a chain of texts, each at least
    ``threshold`` similar to the next, links them; a link is found with 99 %
    probability at the threshold and more above it. Case and white space do
    not count. Texts without words form one class. Rows with a null or
    repeated id are documents of their own: exactly one row of each class
    stays, one with an id if there is any.
    """
    rows = cut_lineage(documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text"))
    return classes_of_rows(rows, threshold, shingle_words)


def classes_of_rows(rows: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The result of :func:`find_classes` for a stored table of row, doc_id and text.

    ``row`` is a number (long) that no other row has. The table is read several times.
    """
    texts = rows.select(F.col("row").alias("doc_id"), "text")
    signed = cut_lineage(signatures(texts, shingle_words))
    copies = signed.groupBy("digest").agg(F.min_by(F.struct("doc_id", "buckets"), "doc_id").alias("t"))
    placed = copies.select("t.doc_id", F.explode("t.buckets").alias("bucket"))
    # Of buckets with the same members one is enough.
    who = F.struct(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("a"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("b"))
    shared = placed.groupBy("bucket").agg(who.alias("who")).where("who.n > 1").groupBy("who").agg(F.min("bucket").alias("bucket"))
    members = cut_lineage(placed.join(shared.select("bucket"), "bucket"))
    sets = cut_lineage(_shingle_sets(texts, members, shingle_words))

    hubs = members.groupBy("bucket").agg(F.min_by("doc_id", F.xxhash64("doc_id")).alias("u"))
    pairs = members.join(hubs, "bucket").where("doc_id != u").select("u", F.col("doc_id").alias("v")).distinct()
    links = cut_lineage(pairs.join(sets.toDF("u", "su"), "u").join(sets.toDF("v", "sv"), "v").where(_similarity("su", "sv") >= threshold).select("u", "v"))
    classes = connected_components(links)
    labelled = members.join(classes, F.col("doc_id") == F.col("node"), "left").select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("class"))
    several = labelled.groupBy("bucket").agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a != b").select("bucket")
    blocks = _in_blocks(cut_lineage(labelled.join(several, "bucket"))).join(sets, "doc_id")
    more = blocks.groupBy("bucket", "one", "other").applyInArrow(_joining_links(threshold), "u long, v long")
    classes = connected_components(links.unionByName(more))

    named = (signed.select("doc_id", "digest").join(copies.select("digest", F.col("t.doc_id").alias("text")), "digest")
             .join(classes, F.col("text") == F.col("node"), "left")
             .select(F.col("doc_id").alias("row"), F.coalesce("component", "text").alias("class")).join(rows.select("row", "doc_id"), "row"))
    first = named.groupBy("class").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first"))
    return named.join(first, "class").select("doc_id", F.col("first.doc_id").alias("class_id"), (F.col("row") == F.col("first.row")).alias("kept"))
