"""Stupid-backoff language-model scores of documents, from counts of the whole corpus.

A word is scored by its count after the word before it, divided by the count
of that word; if the pair occurs nowhere else, by its own share of the corpus
times 0.4. All of a document's own words are taken out of all counts first.

Pairs and words are known by 64-bit hashes, and texts are worked on in blocks:

1. A block keeps its words as numbers in a vocabulary of its own, which takes
   less room than the texts.
2. It sends each distinct pair and word once, with its count, in ascending
   order to the ranges of hashes that they fall in.
3. Each range adds up the counts of all blocks and answers with the totals in
   the order of the question, so that answers need no hashes.

Random hashes hardly compress, but in ascending order their differences do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens.llm.words import mix, slices, words_of
from taxlens.sources.sinks import cut_lineage

BACKOFF = 0.4

# Bytes of text in a block; larger blocks send fewer hashes.
BLOCK_BYTES = 8_000_000
# Words of the corpus for each range of hashes, which one task adds up in memory, and the fewest ranges.
RANGE_WORDS = 1 << 21
LEAST_RANGES = 256

_PAIR, _WORD = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)


def _occurrences(values: np.ndarray) -> np.ndarray:
    """How often each value occurs."""
    _, at, n = np.unique(values, return_inverse=True, return_counts=True)
    return n[at]


def _packed(values: np.ndarray) -> bytes:
    """64-bit integers, compressed with their bytes ordered by significance."""
    planes = values.view(np.uint8).reshape(values.size, 8).T
    return values.size.to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True) if values.size else b""


def _unpacked(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * size, "zstd", asbytes=True) if size else b"", np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view(np.int64).reshape(size)


def _pack_hashes(hashes: np.ndarray) -> bytes:
    return _packed(np.diff(hashes, prepend=np.uint64(0)))


def _unpack_hashes(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data).view(np.uint64), dtype=np.uint64)


def _blocks(documents: DataFrame) -> DataFrame:
    """Blocks of texts: their ids and lengths in words, the hashes of their vocabulary, and each word's number in it.

    Number 0 is the start of a text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, size=BLOCK_BYTES):
            words = words_of(texts)
            vocabulary, word, n = np.unique(words.hashes, return_inverse=True, return_counts=True)
            order = np.lexsort((vocabulary, -n))  # frequent words get small numbers
            numbers = np.empty(len(order), np.int64)
            numbers[order] = np.arange(1, len(order) + 1)
            doc_ids, lengths = (pa.ListArray.from_arrays([0, len(texts)], c) for c in (part.column(0), pa.array(np.diff(words.first))))
            yield pa.record_batch([doc_ids, lengths, pa.array([len(word)]),
                                   pa.array([_pack_hashes(np.append(np.uint64(0), vocabulary[order]))]), pa.array([_packed(numbers[word])], pa.binary())],
                                  names=["doc_ids", "lengths", "n_words", "vocabulary", "numbers"])

    return documents.select(F.col("doc_id").cast("long"), F.lower(F.col("text").cast("string"))).mapInArrow(
        run, "doc_ids array<long>, lengths array<long>, n_words long, vocabulary binary, numbers binary")


class _Block:
    """Words of a block with the words before them, and its distinct pairs and words in the order of their hashes."""

    def __init__(self, lengths: np.ndarray, vocabulary: bytes, numbers: bytes):
        hashes = _unpack_hashes(vocabulary)
        self.lengths, self.size = lengths, len(hashes)
        self.word = _unpacked(numbers)
        self.text = np.repeat(np.arange(len(lengths)), lengths)
        self.before = np.append(0, self.word[:-1])[:len(self.word)]
        self.before[(np.cumsum(lengths) - lengths)[lengths > 0]] = 0
        pairs, self.pair = np.unique(mix(mix(hashes + _PAIR)[self.before] ^ hashes[self.word]), return_inverse=True)
        self.pairs = len(pairs)
        keys = np.concatenate([pairs, mix(hashes + _WORD)])
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]

    def counts(self) -> np.ndarray:
        """For each hash how often the pair or word occurs, and how often the word stands before another."""
        found = np.zeros((2, len(self.keys)), np.int64)
        found[0, :self.pairs] = np.bincount(self.pair, minlength=self.pairs)
        found[0, self.pairs:] = np.bincount(self.word, minlength=self.size)
        found[1, self.pairs:] = np.bincount(self.before, minlength=self.size)
        return found[:, self.order]

    def scores(self, elsewhere: np.ndarray, total: int) -> np.ndarray:
        """Sum of the logarithmic scores of each text's words, from the counts in all other blocks."""
        counts = np.empty_like(elsewhere)
        counts[:, self.order] = elsewhere + self.counts()
        pair, (word, before) = counts[0, :self.pairs], counts[:, self.pairs:]
        others = pair[self.pair] - _occurrences(self.text * self.pairs + self.pair)
        after = before[self.before] - _occurrences(self.text * self.size + self.before)
        single = word[self.word] - _occurrences(self.text * self.size + self.word)
        seen = others > 0
        share = BACKOFF * np.maximum(single, 1) / np.maximum(total - self.lengths[self.text], 1)
        share[seen] = others[seen] / after[seen]
        return np.bincount(self.text, np.log(share), len(self.lengths)).astype(float)


def _questions(blocks: DataFrame, bits: int) -> DataFrame:
    """The hashes and counts of each block, cut into 2 ** ``bits`` ranges of hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, lengths, vocabulary, numbers in zip(*batch.columns):
                block = _Block(lengths.values.to_numpy(), vocabulary.as_py(), numbers.as_py())
                ranges, counts = (block.keys >> np.uint64(64 - bits)).astype(np.int32), block.counts()
                starts = np.flatnonzero(np.append(True, ranges[1:] != ranges[:-1]))
                cuts = [*zip(starts.tolist(), [*starts[1:].tolist(), len(ranges)])]
                yield pa.record_batch([pa.array(ranges[starts]), pa.array([number.as_py()] * len(cuts)),
                                       pa.array([_pack_hashes(block.keys[a:b]) for a, b in cuts]), pa.array([_packed(counts[:, a:b].ravel()) for a, b in cuts])],
                                      names=["range", "block", "keys", "counts"])

    return blocks.select("block", "lengths", "vocabulary", "numbers").mapInArrow(run, "range int, block long, keys binary, counts binary")


def _answers(rows: pa.Table) -> pa.Table:
    """For each question of one range the counts of its hashes in all other blocks."""
    keys = [_unpack_hashes(k.as_py()) for k in rows["keys"]]
    counts = np.concatenate([_unpacked(c.as_py()).reshape(2, -1) for c in rows["counts"]], axis=1)
    _, at = np.unique(np.concatenate(keys), return_inverse=True)
    elsewhere = np.stack([np.bincount(at, c).astype(np.int64)[at] - c for c in counts])
    ends = np.cumsum([len(k) for k in keys]).tolist()
    answers = [_packed(elsewhere[:, a:b].ravel()) for a, b in zip([0, *ends], ends)]
    return pa.table({"block": rows["block"], "range": rows["range"], "elsewhere": pa.array(answers, pa.binary())})


def score(documents: DataFrame) -> DataFrame:
    """doc_id, n_words and log_score (mean natural logarithm of the words' scores) of every document.

    A text without words, or null, has 0 words and a null score. Copies of a
    text count as other documents. Rows that share an id are scored together,
    each against all other rows.
    """
    blocks = cut_lineage(_blocks(documents).withColumn("block", F.monotonically_increasing_id()))
    total = blocks.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]
    bits = (max(LEAST_RANGES, total // RANGE_WORDS) - 1).bit_length()

    def scored(block: pa.Table, answers: pa.Table) -> pa.Table:
        doc_ids, lengths, vocabulary, numbers = (block[c][0] for c in ("doc_ids", "lengths", "vocabulary", "numbers"))
        lengths = lengths.values.to_numpy()
        parts = [_unpacked(x.as_py()).reshape(2, -1) for x in answers.sort_by("range")["elsewhere"]]
        sums = _Block(lengths, vocabulary.as_py(), numbers.as_py()).scores(np.concatenate(parts, axis=1), total)
        return pa.table({"doc_id": doc_ids.values, "n_words": lengths, "log_sum": sums})

    answers = _questions(blocks, bits).groupBy("range").applyInArrow(_answers, "block long, range int, elsewhere binary")
    rows = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(scored, "doc_id long, n_words long, log_sum double")
    # Without words the sum is 0 and the quotient null.
    each = rows.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.try_divide(F.sum("log_sum"), F.sum("n_words")).alias("log_score"))
    return documents.select(F.col("doc_id").cast("long")).join(each, "doc_id", "left").select(
        "doc_id", F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"), "log_score")
