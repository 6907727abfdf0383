"""Exact deduplication with a cuckoo-filter index of live text digests.

Texts are equal when they are identical after lower-casing A-Z. Every task
owns a range of digests and keeps them in a cuckoo filter: a 16-bit
fingerprint in one of two buckets, next to the place of the stored digest. A
text whose fingerprint is absent is new without any comparison; a hit is
verified against the stored digest. Digests can be taken out again, and a
full filter is rebuilt at twice the size from the stored digests.

Equal texts are counted per batch before they are sent to the task that owns
them, so a text that fills a third of the corpus arrives as a few rows.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens.sources.sinks import cut_lineage

SLOTS = 4
MAX_MOVES = 200


class CuckooIndex:
    """Live digests with the largest id and the number of texts of each."""

    def __init__(self, buckets: int = 1024):
        self.digests: list[bytes | None] = []
        self.largest: list[int | None] = []
        self.sizes: list[int] = []
        self._free: list[int] = []
        self._reset(buckets)

    def _reset(self, buckets: int) -> None:
        self.buckets = buckets  # a power of two
        self._prints = array("H", bytes(2 * SLOTS * buckets))  # 0: the slot is free
        self._entries = array("q", bytes(8 * SLOTS * buckets))

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "big") or 1
        first = int.from_bytes(digest[-8:], "big") & (self.buckets - 1)
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & (self.buckets - 1))

    def find(self, digest: bytes) -> tuple[int, int] | None:
        """Slot and entry of a live digest, verified against the stored one."""
        mark, *buckets = self._places(digest)
        for bucket in buckets:
            for slot in range(SLOTS * bucket, SLOTS * bucket + SLOTS):
                if self._prints[slot] == mark and self.digests[self._entries[slot]] == digest:
                    return slot, self._entries[slot]
        return None

    def add(self, digest: bytes, doc_id: int | None, n: int = 1) -> None:
        found = self.find(digest)
        if found:
            entry = found[1]
            self.sizes[entry] += n
            if doc_id is not None and (self.largest[entry] is None or doc_id > self.largest[entry]):
                self.largest[entry] = doc_id
            return
        if self._free:
            entry = self._free.pop()
            self.digests[entry], self.largest[entry], self.sizes[entry] = digest, doc_id, n
        else:
            entry = len(self.digests)
            self.digests.append(digest)
            self.largest.append(doc_id)
            self.sizes.append(n)
        if not self._place(digest, entry):
            self._grow()

    def remove(self, digest: bytes) -> bool:
        """Take a digest out; False if it is not live."""
        found = self.find(digest)
        if not found:
            return False
        slot, entry = found
        self._prints[slot] = 0
        self.digests[entry] = None
        self._free.append(entry)
        return True

    def _place(self, digest: bytes, entry: int) -> bool:
        mark, bucket, other = self._places(digest)
        for moves in range(MAX_MOVES):
            for b in (bucket, other) if moves == 0 else (bucket,):
                for slot in range(SLOTS * b, SLOTS * b + SLOTS):
                    if not self._prints[slot]:
                        self._prints[slot], self._entries[slot] = mark, entry
                        return True
            slot = SLOTS * bucket + moves % SLOTS
            mark, self._prints[slot] = self._prints[slot], mark
            entry, self._entries[slot] = self._entries[slot], entry
            bucket = self._other(bucket, mark)
        return False

    def _grow(self) -> None:
        """Rebuild from the stored digests, with room for those that found no slot."""
        buckets, done = self.buckets, False
        while not done:
            buckets *= 2
            self._reset(buckets)
            done = all(self._place(digest, entry) for entry, digest in enumerate(self.digests) if digest is not None)

    def live(self) -> Iterator[tuple[bytes, int | None, int]]:
        return ((d, i, n) for d, i, n in zip(self.digests, self.largest, self.sizes) if d is not None)


_DIGESTS = pa.schema([("doc_id", pa.int64()), ("digest", pa.binary())])


def text_digests(documents: DataFrame) -> DataFrame:
    """doc_id and the SHA-256 digest of every whole text, A-Z lower-cased; null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = pc.cast(pc.ascii_lower(pc.fill_null(part.column(1), "")), pa.binary())
                digests = [hashlib.sha256(t.as_buffer()).digest() for t in texts]
                yield pa.record_batch([part.column(0), pa.array(digests, pa.binary())], schema=_DIGESTS)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, digest binary")


def _count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = pa.Table.from_batches([batch]).group_by("digest").aggregate([("doc_id", "max"), ([], "count_all")])
        yield from counts.select(["digest", "doc_id_max", "count_all"]).rename_columns(["digest", "doc_id", "n"]).to_batches()


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Live digests of one range; a row without a count withdraws its digest."""
    index, withdrawn = CuckooIndex(), set()
    for batch in batches:
        for digest, doc_id, n in zip(*(c.to_pylist() for c in batch.columns)):
            if n is None:
                withdrawn.add(digest)
            else:
                index.add(digest, doc_id, n)
    for digest in withdrawn:
        index.remove(digest)
    schema = pa.schema([("digest", pa.binary()), ("keep_id", pa.int64()), ("group_size", pa.int64())])
    rows = list(index.live())
    for at in range(0, len(rows), 10_000):
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows[at:at + 10_000]), schema)], schema=schema)


def find_copies(documents: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and digest.

    Of equal texts the row with the largest doc_id stays. Null texts equal
    empty ones. A row without an id never wins over one with an id; rows that
    repeat both id and text stay or go together. Texts in ``withdrawn``
    (column ``text``) leave the index: their documents get no keep_id, size 0
    and are not kept.
    """
    digests = cut_lineage(text_digests(documents))
    counted = digests.select("digest", "doc_id").mapInArrow(_count_per_batch, "digest binary, doc_id long, n long")
    if withdrawn is not None:
        gone = text_digests(withdrawn.select(F.lit(None).alias("doc_id"), "text")).select("digest").distinct()
        counted = counted.unionByName(gone, allowMissingColumns=True)
    live = counted.repartition("digest").mapInArrow(_index, "digest binary, keep_id long, group_size long")
    return digests.join(live, "digest", "left").select(
        "doc_id", "keep_id", F.coalesce("group_size", F.lit(0)).cast("long").alias("group_size"),
        (F.col("group_size").isNotNull() & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "digest")
