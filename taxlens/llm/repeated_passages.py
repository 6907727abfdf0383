"""Removal of passages that repeat across or within documents.

A text is read as sentences; one of more than ten words counts as several, cut
where the words themselves say so, and thus alike wherever a passage stands.
From every sentence a run goes on until it has four sentences and fifteen
words. It is hashed and compared with all others. The first place of a run
(smallest doc_id, then position) stays; sentences covered by any later place
that does not overlap it are removed. A shared passage of more than fifty words
always holds a whole run.

Only hashes and positions are shuffled. A run that repeats very often is
counted before it is sent on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from taxlens.llm.words import Words, range_hashes, slices, words_of
from taxlens.sources.sinks import cut_lineage

RUN_SENTENCES = 4
RUN_WORDS = 15
SENTENCE_WORDS = 10
# One of so many consecutive words of a longer sentence begins a new one.
CUT_WORDS = 6

# Bits of a run's hash that are kept with its place if ids repeat.
_CHECK = 0xFFFFFFFF

_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?")] = True


def sentence_starts(words: Words) -> np.ndarray:
    """First word of each sentence: after . ! ? or a line end, in a new text, and where a long one is cut.

    A sentence of more than ``SENTENCE_WORDS`` is cut at each word that has the
    smallest hash of any ``CUT_WORDS`` consecutive words in it.
    """
    n = len(words.starts)
    new = np.zeros(n, bool)
    if not n:
        return np.zeros(0, np.int64)
    lines = np.concatenate([[0], np.cumsum(words.data == 10)])
    new[1:] = _STOPS[words.data[words.ends[:-1] - 1]] | (lines[words.starts[1:]] > lines[words.ends[:-1]])
    new[words.first[:-1][words.first[:-1] < n]] = True
    windows = n - CUT_WORDS + 1
    if windows > 0:
        sentence = np.cumsum(new) - 1
        inside = (np.bincount(sentence) > SENTENCE_WORDS)[sentence[:windows]] & (sentence[:windows] == sentence[CUT_WORDS - 1:])
        least = words.hashes[:windows].copy()
        for k in range(1, CUT_WORDS):
            np.minimum(least, words.hashes[k:k + windows], out=least)
        for k in range(CUT_WORDS):
            new[k:k + windows] |= inside & (words.hashes[k:k + windows] == least)
    return np.flatnonzero(new)


def run_ends(starts: np.ndarray, n_words: int) -> np.ndarray:
    """The sentence behind the run that begins with each sentence; more than there are if the words end before."""
    enough = np.searchsorted(np.append(starts, n_words), starts + RUN_WORDS)
    return np.maximum(enough, np.arange(len(starts)) + RUN_SENTENCES)


def _runs(documents: DataFrame) -> DataFrame:
    """run, doc_id, position (sentence number) and number of sentences of every run."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            words = words_of(texts)
            starts = sentence_starts(words)
            first = np.searchsorted(starts, words.first)
            text = np.repeat(np.arange(len(texts)), np.diff(first))
            last = run_ends(starts, len(words.starts))
            whole = np.flatnonzero(last <= first[1:][text])
            ends = np.append(starts, len(words.starts))[last[whole]]
            yield pa.record_batch([pa.array(range_hashes(words.hashes, starts[whole], ends).view(np.int64)),
                                   part.column(0).take(pa.array(text[whole])),
                                   pa.array((whole - first[:-1][text[whole]]).astype(np.int32)),
                                   pa.array((last[whole] - whole).astype(np.int32))], names=["run", "doc_id", "position", "sentences"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "run long, doc_id long, position int, sentences int")


@F.pandas_udf(StructType([StructField("text", StringType()), StructField("removed_words", LongType())]))
def _without(texts: pd.Series, repeated: pd.Series, kept_bits: pd.Series) -> pd.DataFrame:
    out = []
    for text, places, bits in zip(texts, repeated, kept_bits):
        words = words_of(pa.array([text]))
        starts = sentence_starts(words)
        last = run_ends(starts, len(words.starts))
        word, byte = np.append(starts, len(words.starts)), np.append(words.starts[starts], len(words.data))
        # Another text with the same id may have been meant: only a run that is really there goes.
        runs, check = places >> 32, places & bits
        there = runs < np.searchsorted(last, len(starts), "right")
        runs, check = runs[there], check[there]
        runs = runs[range_hashes(words.hashes, starts[runs], word[last[runs]]).view(np.int64) & bits == check]
        gone = np.unique(np.concatenate([np.zeros(0, np.int64), *(np.arange(r, last[r]) for r in runs)]))
        keep = np.ones(len(words.data), bool)
        for s in gone:
            keep[byte[s]:byte[s + 1]] = False
        out.append((words.data[keep].tobytes().decode(), int((word[gone + 1] - word[gone]).sum())))
    return pd.DataFrame(out, columns=["text", "removed_words"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """doc_id, text without repeated passages, and removed_words, for every document.

    A null text stays null. Rows without an id are returned as they are and
    take no part. Texts that share an id count as one document: a run at the
    same place in several of them is one place, and stays or goes in all. Text
    between the removed sentences is kept byte for byte.
    """
    runs = cut_lineage(_runs(documents.where("doc_id is not null")))
    first = (runs.groupBy("run").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "position", "sentences")).alias("first"))
             .where("n > 1").select("run", "first"))
    apart = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("position") >= F.col("first.position") + F.col("first.sentences"))
    repeats = documents.where("doc_id is not null").groupBy(F.col("doc_id").cast("long")).count().where("count > 1")
    bits = F.lit(0 if repeats.isEmpty() else _CHECK).cast("long")
    place = F.shiftleft(F.col("position").cast("long"), 32).bitwiseOR(F.col("run").bitwiseAND(bits))
    later = runs.select("run", "doc_id", "position").join(first, "run").where(apart).groupBy("doc_id").agg(F.collect_set(place).alias("repeated"))
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    joined = texts.join(cut_lineage(later), "doc_id", "left")
    clean = joined.where("repeated is null or text is null").select("doc_id", "text", F.lit(0).cast("long").alias("removed_words"))
    return clean.unionByName(joined.where("repeated is not null and text is not null").select("doc_id", _without("text", "repeated", bits).alias("x")).select("doc_id", "x.*"))
