"""How the tokens of two vocabularies cover the same texts.

Both tokenizers of a text cut the same bytes, so tokens that overlap there
belong together. How many documents hold a pair of overlapping tokens is read
from an inverted index:

1. Documents are numbered within blocks. For every pair, a block keeps one
   compressed bitmap of documents per binary digit of the pair's multiplicity:
   a document with 5 links of the pair is in planes 0 and 2.
2. The planes' union counts the pair's documents; blocks add up.
3. Each pair's count goes back along its postings: every document gets the
   count as often as its planes say.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxlens.llm.vocabulary import SPLIT_PATTERN, parse_ranks, read_rank_file
from taxlens.llm.words import slices
from taxlens.sources.sinks import cut_lineage

FILE_B = "piece_bpe_32k.model"

# A block ends at this many documents, or earlier once it holds this much text.
BLOCK_DOCUMENTS, BLOCK_BYTES = 4096, 8_000_000
# Documents aligned together.
PART_DOCUMENTS = 512


# --- alignment ------------------------------------------------------------------------------------

class Alignment(NamedTuple):
    """Two token sequences over the same bytes."""

    a: np.ndarray       # for each link (overlapping pair), in order: which token of either sequence
    b: np.ndarray
    last_a: np.ndarray  # for each token: does it end where one of the other sequence ends, and with it a group
    last_b: np.ndarray


def align(sizes_a: np.ndarray, sizes_b: np.ndarray) -> Alignment:
    """Align two token sequences by their tokens' sizes in bytes.

    Between two neighbouring token ends, of whichever sequence, lie exactly
    one token of each: every such stretch is one link.
    """
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    is_a, is_b = np.zeros(ends_a[-1] + 1, bool), np.zeros(ends_a[-1] + 1, bool)
    is_a[ends_a] = is_b[ends_b] = True
    ends = np.flatnonzero(is_a | is_b)
    at_a, at_b = is_a[ends], is_b[ends]
    return Alignment(np.cumsum(at_a) - at_a, np.cumsum(at_b) - at_b, is_b[ends_a], is_a[ends_b])


def _by_group(x: Alignment, labels_a: np.ndarray, labels_b: np.ndarray) -> np.ndarray:
    """Labels of all tokens, group by group, those of the first sequence before those of the second."""
    before_a, before_b = (np.append(0, np.flatnonzero(last) + 1) for last in (x.last_a, x.last_b))
    out = np.empty(len(labels_a) + len(labels_b), np.int64)
    out[np.arange(len(labels_a)) + before_b[np.cumsum(x.last_a) - x.last_a]] = labels_a
    out[np.arange(len(labels_b)) + before_a[np.cumsum(x.last_b) - x.last_b + 1]] = labels_b
    return out


class Vocabularies:
    """Encodes texts in both vocabularies; every text is taken to follow a blank."""

    def __init__(self, ranks: bytes, model: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        tokens = parse_ranks(ranks)
        self._a = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})
        self._b = SentencePieceProcessor(model_proto=model)
        self._bytes_b = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
                         for i in range(self._b.get_piece_size()) for p in [self._b.id_to_piece(i)]]
        self.n_a, self.n_b = max(tokens.values()) + 1, len(self._bytes_b)
        self.sizes_a = np.zeros(self.n_a, np.int64)
        self.sizes_a[list(tokens.values())] = [*map(len, tokens)]
        self.sizes_b = np.array([*map(len, self._bytes_b)])
        # Ids as text: inside and at the end of a group's first half, then of its second half.
        self.texts = [f"{i}{end}" for n, ends in ((self.n_a, ",|"), (self.n_b, ",;")) for end in ends for i in range(n)]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both vocabularies; None for a text without tokens or not given back byte by byte."""
        if not text:
            return None
        ids_b = self._b.encode(text)
        if b"".join(map(self._bytes_b.__getitem__, ids_b)) != b" " + text.encode():
            return None
        return self._a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64), np.array(ids_b)


# --- compressed bitmaps of the documents of a block ----------------------------------------------

def bitmap(places: np.ndarray) -> bytes:
    """Set of ascending places below BLOCK_DOCUMENTS: a list of 16-bit numbers, or one bit for each place if that is shorter."""
    if 2 * len(places) < BLOCK_DOCUMENTS // 8:
        return places.astype("<u2").tobytes()
    bits = np.zeros(BLOCK_DOCUMENTS, np.uint8)
    bits[places] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def places_of(data: bytes) -> np.ndarray:
    if len(data) < BLOCK_DOCUMENTS // 8:
        return np.frombuffer(data, "<u2")
    return np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little"))


def planes(places: np.ndarray, times: np.ndarray) -> list[bytes]:
    """One bitmap for each binary digit of the multiplicities."""
    return [bitmap(places[times >> digit & 1 == 1]) for digit in range(int(times.max()).bit_length())]


def count_documents(bitmaps: list[bytes]) -> int:
    """Documents in the union of all planes."""
    if len(bitmaps) == 1 and len(bitmaps[0]) < BLOCK_DOCUMENTS // 8:
        return len(bitmaps[0]) // 2
    union = 0
    for data in bitmaps:
        if len(data) < BLOCK_DOCUMENTS // 8:
            bits = np.zeros(BLOCK_DOCUMENTS, np.uint8)
            bits[places_of(data)] = 1
            data = np.packbits(bits, bitorder="little").tobytes()
        union |= int.from_bytes(data, "little")
    return union.bit_count()


# --- the index ------------------------------------------------------------------------------------

_DOCUMENT = [("block", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
             ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string())]
_POSTING = [("block", pa.int64()), ("token_a", pa.int32()), ("token_b", pa.int32()), ("documents", pa.int64()), ("planes", pa.list_(pa.binary()))]
_INDEX = pa.schema([*_DOCUMENT, *_POSTING[1:]])


def _rows(columns: dict[str, pa.Array]) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    return pa.record_batch([columns.get(f.name, pa.nulls(n, f.type)).cast(f.type) for f in _INDEX], schema=_INDEX)


def _align_part(ids: pa.Array, texts: pa.Array, block: int, first: int, both: Vocabularies) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Rows of some documents of a block, and their links as distinct (pair, place) numbers with multiplicities."""
    encoded = [both.encode(t) for t in texts.to_pylist()]
    held = [x for x in encoded if x]
    sums, shas = np.zeros((4, len(encoded)), np.int64), [""] * len(encoded)
    keys = times = np.zeros(0, np.int64)
    if held:
        a, b = (np.concatenate(side) for side in zip(*held))
        x = align(both.sizes_a[a], both.sizes_b[b])
        where = np.array([i for i, e in enumerate(encoded) if e])
        sizes = np.array([[len(a), len(b)] for a, b in held]).T
        ends = np.cumsum(sizes, 1)
        links = np.searchsorted(x.a, ends[0])
        groups = np.append(0, np.cumsum(x.last_a))[ends[0]]
        sums[:, where] = [*sizes, np.diff(groups, prepend=0), np.diff(links, prepend=0)]
        ordered = _by_group(x, a + both.n_a * x.last_a, 2 * both.n_a + b + both.n_b * x.last_b)
        for i, (start, end) in zip(where.tolist(), pairwise([0, *ends.sum(0).tolist()])):
            text = "".join(map(both.texts.__getitem__, ordered[start:end].tolist()))
            shas[i] = hashlib.sha256(text[:-1].encode()).hexdigest()
        place = first + np.repeat(where, sums[3, where])
        keys, times = np.unique((a[x.a] * both.n_b + b[x.b]) * BLOCK_DOCUMENTS + place, return_counts=True)
    names = ("n_a", "n_b", "n_groups", "n_links")
    return _rows({"block": pa.array(np.full(len(ids), block)), "place": pa.array(first + np.arange(len(ids))), "doc_id": ids,
                  **{name: pa.array(n) for name, n in zip(names, sums)}, "groups_sha256": pa.array(shas)}), keys, times


def _postings(parts: list[tuple[np.ndarray, np.ndarray]], block: int, both: Vocabularies) -> Iterator[pa.RecordBatch]:
    """One row for each pair of tokens linked in a block."""
    keys, times = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys, kind="stable")
    times, (pairs, places) = times[order], np.divmod(keys[order], BLOCK_DOCUMENTS)
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    bitmaps = [planes(places[a:b], times[a:b]) for a, b in pairwise([*starts.tolist(), len(pairs)])]
    if bitmaps:
        token_a, token_b = np.divmod(pairs[starts], both.n_b)
        yield _rows({"block": pa.array(np.full(len(starts), block)), "token_a": pa.array(token_a), "token_b": pa.array(token_b),
                     "documents": pa.array([*map(count_documents, bitmaps)]), "planes": pa.array(bitmaps, pa.list_(pa.binary()))})


def _scores(key: tuple, postings: pa.Table) -> pa.Table:
    """Counts that come back to each document of a block along the postings of its pairs."""
    best, total = np.zeros(BLOCK_DOCUMENTS, np.int64), np.zeros(BLOCK_DOCUMENTS, np.int64)
    for batch in postings.select(["planes", "held", "is_best"]).to_batches():
        for bitmaps, held, is_best in zip(*(c.to_pylist() for c in batch.columns)):
            for digit, data in enumerate(bitmaps):
                places = places_of(data)
                total[places] += held << digit
                if is_best:
                    best[places] += 1 << digit
    hit = np.flatnonzero(total)
    return pa.table({"block": np.full(len(hit), key[0].as_py()), "place": hit.astype(np.int32), "n_best": best[hit], "count_sum": total[hit]})


def index(documents: DataFrame, tokenizer_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Aligned documents, and the postings (block, token_a, token_b, documents, planes) of all pairs linked in them."""
    contents = documents.sparkSession.sparkContext.broadcast((read_rank_file(tokenizer_dir), read_rank_file(tokenizer_dir, FILE_B)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, block, first, size, parts = Vocabularies(*contents.value), TaskContext.get().partitionId() << 32, 0, 0, []
        for part, texts in slices(batches):
            for at in range(0, len(texts), PART_DOCUMENTS):
                ids, some = part.column(0).slice(at, PART_DOCUMENTS), texts.slice(at, PART_DOCUMENTS)
                if parts and (first + len(ids) > BLOCK_DOCUMENTS or size >= BLOCK_BYTES):
                    yield from _postings(parts, block, both)
                    block, first, size, parts = block + 1, 0, 0, []
                rows, *links = _align_part(ids, some, block, first, both)
                yield rows
                parts.append(links)
                first, size = first + len(ids), size + some.nbytes
        if parts:
            yield from _postings(parts, block, both)

    stored = cut_lineage(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "block long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
             "token_a int, token_b int, documents long, planes array<binary>"))
    return (stored.where("token_a is null").select(*[name for name, _ in _DOCUMENT]),
            stored.where("token_a is not null").select(*[name for name, _ in _POSTING]))


def pair_counts(postings: DataFrame) -> DataFrame:
    """token_a, token_b, held (documents with both linked) and is_best: whether no pair of token_a is in more documents."""
    held = postings.groupBy("token_a", "token_b").agg(F.sum("documents").alias("held"))
    return held.withColumn("is_best", F.col("held") == F.max("held").over(Window.partitionBy("token_a")))


def align_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    ``count_sum`` adds up, over the document's links, in how many documents
    each link's pair occurs; ``n_best`` counts the links whose pair is the most
    frequent one of its first token. A text that is null, empty or not given
    back byte by byte by both tokenizers has no tokens: zeros and an empty
    digest. Rows with a repeated or null id are documents of their own.
    """
    aligned, postings = index(documents, tokenizer_dir)
    scores = (postings.join(pair_counts(postings), ["token_a", "token_b"]).select("block", "planes", "held", "is_best")
              .groupBy("block").applyInArrow(_scores, "block long, place int, n_best long, count_sum long"))
    zero = F.lit(0).cast("long")
    return aligned.join(scores, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")
