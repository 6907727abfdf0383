"""Language identification with bit-sliced Bloom filters of byte n-grams.

One table of 64-bit masks holds a Bloom filter for each language, one bit per
language. A look-up of an n-gram ANDs two masks and so tells at once every
language that contains it. The hits of each language over a text, corrected
for the false positives its filter is expected to give, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxlens.llm.words import mix, slices

# Texts of each language that a fit reads, about, and the languages it can hold (8 MB for every 64).
TRAINING_TEXTS = 20_000
MOST_LANGUAGES = 1024
# An n-gram belongs to a language if it makes up this share of its n-grams
# (so a language has at most 50,000), and a tenth of its share in any other.
LEAST_SHARE, LEAST_RATIO = 2e-5, 0.1
SLOTS = 1 << 20
UNKNOWN = "und"


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Four-byte n-grams of all texts, each of four bytes or more, and where those of each text begin."""
    at = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[at[0]:at[-1]].astype(np.uint32)
    grams = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16) | data[3:] << np.uint32(24)
    # The last three bytes of a text begin no n-gram: it would reach into the next text.
    across = (at[1:-1, None] - at[0] - np.arange(1, 4)).ravel()
    return np.delete(grams, across), at[:-1] - at[0] - 3 * np.arange(len(texts))


def _slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    h = mix(grams.astype(np.uint64) + np.uint64(1))
    return (h & np.uint64(SLOTS - 1)).astype(np.int64), (h >> np.uint64(40) & np.uint64(SLOTS - 1)).astype(np.int64)


@dataclass(frozen=True)
class LanguageFilters:
    languages: list[str]
    masks: np.ndarray  # one row of SLOTS masks for every 64 languages

    def false_positives(self) -> np.ndarray:
        """Share of unknown n-grams that each language's filter lets pass."""
        return np.array([np.mean(self.masks[i // 64] >> np.uint64(i % 64) & np.uint64(1)) ** 2 for i in range(len(self.languages))])


def _padded(text: Column) -> Column:
    """Lower-cased text between blanks, so every text has n-grams and words have ends."""
    return F.concat(F.lit("  "), F.lower(F.coalesce(text.cast("string"), F.lit(""))), F.lit("  "))


def fit(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> LanguageFilters:
    """Filters of every language in ``lang``, from about ``texts`` texts of each (columns doc_id, text, lang).

    The sample is drawn by a hash of doc_id. Rows without id, text or
    language are not used; an empty table gives filters without a language.
    More than ``MOST_LANGUAGES`` languages are an error.
    """
    labelled = labelled.where("doc_id is not null and text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().limit(MOST_LANGUAGES + 1).collect()}
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"column lang has more than {MOST_LANGUAGES} languages")
    languages = sorted(sizes)
    if not languages:
        return LanguageFilters([], np.zeros((1, SLOTS), np.uint64))
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, texts / sizes[lang]))))
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.try_element_at(share, F.col("lang")) * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, padded in slices(batches):
            grams, first = _grams(padded)
            lang = np.repeat(part.column(0).to_numpy(zero_copy_only=False).astype(np.uint64), np.diff([*first, len(grams)]))
            keys, counts = np.unique(lang << np.uint64(32) | grams, return_counts=True)
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "n"])

    index = F.create_map(*(F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)))
    counts = (drawn.select(F.element_at(index, F.col("lang")).alias("lang"), _padded(F.col("text")))
              .mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
              .select(F.shiftright("key", 32).alias("lang"), F.col("key").bitwiseAND(0xFFFFFFFF).alias("gram"), "n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    usual = counts.join(F.broadcast(totals), "lang").withColumn("share", F.col("n") / F.col("total")).where(F.col("share") >= LEAST_SHARE)
    most = usual.groupBy("gram").agg(F.max("share").alias("most"))
    members = usual.join(most, "gram").where(F.col("share") >= LEAST_RATIO * F.col("most")).select("lang", "gram").toPandas()
    masks = np.zeros((-(-len(languages) // 64), SLOTS), np.uint64)
    lang = members["lang"].to_numpy(np.int64)
    for slot in _slots(members["gram"].to_numpy(np.uint64)):
        np.bitwise_or.at(masks, (lang // 64, slot), np.uint64(1) << (lang % 64).astype(np.uint64))
    return LanguageFilters(languages, masks)


def predict(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1: corrected share of n-grams the language contains).

    Only the text is looked at. A null text, or one without a letter, is
    ``und`` with score 0; ties go to the language first by name.
    """
    model = documents.sparkSession.sparkContext.broadcast((filters.languages, filters.masks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageFilters(*model.value)
        passing = known.false_positives()
        for part, padded in slices(batches):
            grams, first = _grams(padded)
            a, b = _slots(grams)
            n = np.diff([*first, len(grams)])
            hits = np.zeros((len(known.languages), len(padded)))
            for i in range(len(known.languages)):
                if i % 64 == 0:
                    found = known.masks[i // 64][a] & known.masks[i // 64][b]
                hits[i] = np.add.reduceat((found >> np.uint64(i % 64) & np.uint64(1)).astype(np.int64), first)
            shares = np.clip((hits / n - passing[:, None]) / (1 - passing[:, None]), 0, 1)
            letters = part.column(2).to_numpy(zero_copy_only=False)
            best = shares.argmax(0) if len(shares) else None
            names = [known.languages[best[j]] if letters[j] and best is not None else UNKNOWN for j in range(len(padded))]
            score = np.where(letters, shares.max(0, initial=0.0), 0.0)
            yield pa.record_batch([part.column(0), pa.array(names, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    letter = F.coalesce(F.col("text").cast("string").rlike("\\p{L}"), F.lit(False))
    return documents.select(F.col("doc_id").cast("long"), _padded(F.col("text")), letter).mapInArrow(
        run, "doc_id long, lang_pred string, score double")
