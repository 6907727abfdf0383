"""Quality rules, personal data, languages and scores against plain Python, and the whole pipeline."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from itertools import chain

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from taxlens.llm import backoff_scores, language, near_duplicates, personal_data, quality_rules
from taxlens.sources.sinks import cut_lineage


def _measures(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_quality_measures_and_verdicts(docs, texts):
    rows = quality_rules.assess(docs).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows} == {
        i: _measures(t) for i, t in texts.items()}
    assert not any(r.kept and r.base_failed for r in rows)
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in rows if r.kept} >= {1, 4, 12, 16}


# Made-up contact data.
PERSONAL = [
    "Write to a.b+c@mail.example.org, or x@y; not @z.com or a@@b.co.", "ip 10.0.0.255 and 1.2.3.4.5.6.7.8, not 256.1.1.1 or 1.2.3",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112, 12", "call +49 (30) 123-4567 89 or +1 2", "a@b.c@d.e +4111111111111111 007.1.1.1", "", None, "é🙂 x@é.com q@w.de",
]


def test_strict_spans_equal_plain_patterns():
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")

    def holds(kind: int, found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        checked = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return (True, all(int(p) <= 255 for p in found.split(".")) if kind == 1 else None,
                14 <= len(digits) <= 19 and checked % 10 == 0, 10 <= len(digits) <= 15)[kind]

    for text in PERSONAL:
        expected = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text or "") if holds(k, m[0]))
        assert personal_data.strict_spans(text or "") == expected


def test_personal_data_is_replaced(spark):
    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    accepted = personal_data.train(docs)
    clean = {r.doc_id: r.text for r in personal_data.redact(docs, accepted).collect()}
    assert clean[0].startswith("Write to [email], or x@y;") and clean[5] == "" and clean[6] is None and "[card]" in clean[2]
    assert personal_data.find_spans(docs, accepted).where("doc_id in (5, 6)").where("size(strict) + size(learned) = 0").count() == 2


def test_languages_of_held_out_texts(spark, sf001, docs):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    filters = language.fit(table.where(~held_out))
    found = language.predict(table.where(held_out), filters).join(table.select("doc_id", "lang", "text"), "doc_id")
    right = found.where("lang is not null and text rlike '\\\\p{L}'").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.9
    odd = {r.doc_id: r for r in language.predict(docs, filters).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (6, 7, 8, 15))
    assert all(0 <= r.score <= 1 for r in odd.values())


def test_a_language_score_depends_on_the_text_alone(spark):
    labelled = [(1, "der hund und die katze", "de"), (2, "the dog and the cat", "en")]
    filters = language.fit(spark.createDataFrame(labelled, "doc_id long, text string, lang string"))
    texts = ["der hund", "the", "zz", "", "der hund und the dog"]

    def scores(some: list[str]) -> list[tuple]:
        rows = spark.createDataFrame(list(enumerate(some)), "doc_id long, text string").coalesce(1)
        return [(r.lang_pred, r.score) for r in language.predict(rows, filters).orderBy("doc_id").collect()]

    alone = [scores([t])[0] for t in texts]
    assert scores(texts) == alone and scores(texts[::-1]) == alone[::-1]


def test_too_many_languages_are_an_error(spark, monkeypatch):
    monkeypatch.setattr(language, "MOST_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 languages"):
        language.fit(spark.createDataFrame([(1, "a", "de"), (2, "b", "en")], "doc_id long, text string, lang string"))


def test_scores_equal_plain_counts(spark):
    rows = {1: "a b a b c", 2: "A b", 3: "c c c d", 4: None, 5: " "}
    words = {i: (t or "").lower().split() for i, t in rows.items()}
    pairs = {i: Counter(zip(["", *w], w)) for i, w in words.items()}

    def score(i: int) -> float | None:
        others = sum((p for k, p in pairs.items() if k != i), Counter())
        out = 0.0
        for (before, word), n in pairs[i].items():
            after = sum(k for (b, _), k in others.items() if b == before)
            single = sum(k for (_, w), k in others.items() if w == word)
            both = others[before, word]
            out += n * math.log(both / after if both else backoff_scores.BACKOFF * max(single, 1) / others.total())
        return out / pairs[i].total() if pairs[i] else None

    found = backoff_scores.score(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_words for r in found} == {i: len(w) for i, w in words.items()}
    assert {r.doc_id: r.log_score for r in found} == {i: pytest.approx(score(i)) if p else None for i, p in pairs.items()}


def test_scores_of_several_blocks_need_less_room_than_the_texts(spark, monkeypatch):
    draw, sizes = random.Random(3), []  # made-up words
    words = [f"{draw.choice('abcdefgh')}word{i}" for i in range(500)]
    rows = [(i, " ".join(draw.choices(words, k=400))) for i in range(400)] + [(None, "aword0 x"), (7, "x aword0 x")]

    def stored(df):
        out = cut_lineage(df)
        sizes.append(sum(os.path.getsize(f.removeprefix("file://")) for f in out.inputFiles()))
        return out

    monkeypatch.setattr(backoff_scores, "cut_lineage", stored)
    found = {r.doc_id: r for r in backoff_scores.score(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()}
    assert sum(sizes) < sum(len(t) for _, t in rows)

    texts = [t.split() for _, t in rows]
    pairs, single = [Counter(zip(["", *w], w)) for w in texts], Counter(chain.from_iterable(texts))
    every, after = sum(pairs, Counter()), Counter(chain.from_iterable(["", *w[:-1]] for w in texts))

    def log_sum(w: list[str]) -> float:
        own, own_single, own_after = Counter(zip(["", *w], w)), Counter(w), Counter(["", *w[:-1]])
        return sum(math.log((every[p] - own[p]) / (after[p[0]] - own_after[p[0]]) if every[p] > own[p] else
                            backoff_scores.BACKOFF * max(single[p[1]] - own_single[p[1]], 1) / (single.total() - len(w))) for p in zip(["", *w], w))

    assert found[3].log_score == pytest.approx(log_sum(texts[3]) / 400)
    assert found[7].n_words == 403 and found[7].log_score == pytest.approx((log_sum(texts[7]) + log_sum(texts[-1])) / 403)
    assert found[None].n_words == 0 and found[None].log_score is None


def test_empty_tables(no_docs):
    assert quality_rules.assess(no_docs).count() == quality_rules.keep_good(no_docs).count() == 0
    assert personal_data.find_spans(no_docs, personal_data.train(no_docs)).count() == 0
    assert language.predict(no_docs, language.fit(no_docs)).count() == 0
    assert backoff_scores.score(no_docs).count() == 0


def test_near_duplicates_stage_stores_texts_once(docs, monkeypatch):
    stored = []

    def counted(df):
        stored.append("text" in df.columns)
        return cut_lineage(df)

    monkeypatch.setattr(corpus_pipeline, "cut_lineage", counted)
    monkeypatch.setattr(near_duplicates, "cut_lineage", counted)
    left = {r.doc_id for r in corpus_pipeline.dissimilar_texts(docs.sparkSession, docs, "").collect()}
    assert sum(stored) == 1
    assert {5, 11, 12, 13, 14, 15, 18} <= left and len(left & {1, 2, 3, 4}) == len(left & {16, 17}) == len(left & {6, 7, 8}) == 1


def test_pipeline_stages_keep_columns_and_clean_documents(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns
    packed = corpus_pipeline.run(spark, scratch)
    left = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert {5, 12} <= left and len(left & {1, 2, 3, 4}) == 1 and len(left & {16, 17}) == 1 and not left & {6, 7, 8, 9, 13, 15}
