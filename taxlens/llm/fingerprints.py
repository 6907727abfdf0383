"""Near-duplicate components by SimHash, found through segment bit counts.

A text's fingerprint has a 1 wherever more than half of its shingles' hashes
have one. Links are all pairs of fingerprints that differ in few bits:

1. A fingerprint is cut into segments of two bits, and each segment gives the
   number of its set bits. The Manhattan distance of two such count vectors
   never exceeds the number of differing bits.
2. The counts span a grid. Within ``d`` steps at most ``d`` groups of
   coordinates change, so two vectors in range share a cell in one of the
   grids made of all but ``d`` groups. Only cell mates are compared.
3. Of those, pairs within ``d`` in Manhattan distance are verified bit by bit.

Texts with equal fingerprints are one node, so copies cost nothing here.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxlens.llm.components import connected_components
from taxlens.sources.sinks import cut_lineage

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Cells hold more rows as a corpus grows; each group more makes them about eight times smaller.
GROUPS = 7

# Hashes counted at a time, so that a very long text needs no more memory than others.
_AT_ONCE = 50_000
_ODD = 0x5555555555555555


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text in lower case; zero without words."""
    data = b" ".join(text.split())  # white space is blank, tab, CR, LF, VT and FF
    if not data:
        return 0
    blanks = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    starts, ends = np.append(0, blanks + 1), np.append(blanks, len(data))
    n, ones = max(len(starts) - shingle_words + 1, 1), np.zeros(64, np.int64)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    for at in range(0, n, _AT_ONCE):
        size = min(_AT_ONCE, n - at)
        hashes = np.fromiter((xxhash.xxh64_intdigest(data[a:b], SEED) for (a, b), _ in zip(spans, range(size))), "<u8", size)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(size, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a signed long) of every whole text; null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.cast(pc.ascii_lower(pc.fill_null(batch.column(1), "")), pa.binary())
            marks = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.record_batch([batch.column(0), pa.array(marks.view(np.int64))], names=["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fingerprint long")


def segment_counts(bits: Column) -> Column:
    """Set bits of each two-bit segment, written as 00, 01 or 11: the Manhattan distance is the number of differing digits."""
    even, odd = bits.bitwiseAND(F.lit(_ODD)), F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(_ODD))
    return even.bitwiseOR(odd).bitwiseOR(F.shiftleft(even.bitwiseAND(odd), 1))


def _grids(max_bits: int, groups: int) -> list[int]:
    """For every grid a mask of its coordinates: all but ``max_bits`` of the groups of segments."""
    edges = [2 * round(32 * g / groups) for g in range(groups + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(kept) for kept in combinations(parts, groups - max_bits)]
    return [m - (m >> 63 << 64) for m in masks]


def similar_pairs(marks: DataFrame, max_bits: int = MAX_BITS, groups: int = GROUPS) -> DataFrame:
    """Pairs u < v of the distinct longs in ``fingerprint`` that differ in at most ``max_bits`` bits, each once."""
    if not max_bits < groups <= 32:
        raise ValueError("groups must be more than max_bits and at most 32")
    grids = F.array(*map(F.lit, _grids(max_bits, groups)))
    cells = marks.withColumn("counts", segment_counts(F.col("fingerprint"))).select("fingerprint", "counts", F.posexplode(grids).alias("grid", "mask"))
    cells = cells.select("grid", F.col("counts").bitwiseAND(F.col("mask")).alias("cell"), "fingerprint", "counts")
    a, b = cells.toDF("grid", "cell", "u", "cu"), cells.toDF("grid", "cell", "v", "cv")
    in_range = F.bit_count(F.col("cu").bitwiseXOR(F.col("cv"))) <= max_bits
    alike = F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= max_bits
    return a.join(b, ["grid", "cell"]).where((F.col("u") < F.col("v")) & in_range & alike).select("u", "v").distinct()


def link(documents: DataFrame, max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS, groups: int = GROUPS) -> DataFrame:
    """One row per document: doc_id, fingerprint and component_id.

    Fingerprints that differ in at most ``max_bits`` bits are linked; a
    component is all that links reach, named by its smallest doc_id. Texts
    without words have fingerprint zero and are linked like any other. A row
    without an id belongs to a component but never names it; if no row of it
    has an id, component_id is null. Repeated rows each give a row.
    """
    marked = cut_lineage(fingerprints(documents, shingle_words))
    nodes = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    reached = connected_components(similar_pairs(nodes.select("fingerprint"), max_bits, groups))
    joined = nodes.join(reached, F.col("fingerprint") == F.col("node"), "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(names, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
