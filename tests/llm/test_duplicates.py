"""Exact copies, near duplicates and repeated passages against plain comparisons."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from taxlens.llm import exact_duplicates, near_duplicates, repeated_passages
from taxlens.llm.components import connected_components


def _lower(text: str | None) -> bytes:
    return (text or "").encode().lower()  # bytes.lower changes A-Z only


def test_exact_copies(docs, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[_lower(text)].append(i)
    expected = {(i, max(g), len(g), i == max(g), hashlib.sha256(t).digest()) for t, g in groups.items() for i in g}
    rows = exact_duplicates.find_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "digest").collect()
    assert {(*r[:4], bytes(r.digest)) for r in rows} == expected and len(rows) == len(texts)


def test_withdrawn_texts_leave_the_index(docs, texts):
    gone = docs.where("doc_id = 3").select("text")
    rows = {r.doc_id: r for r in exact_duplicates.find_copies(docs, gone).collect()}
    assert all(rows[i].keep_id is None and rows[i].group_size == 0 and not rows[i].kept for i in (1, 2, 3))
    assert rows[4].kept and rows[10].group_size == 2


def _weights(text: str) -> dict[tuple, float]:
    words = text.lower().split()
    counts = Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))
    return {s: 1 + math.log(n) for s, n in counts.items()}


def _probability_jaccard(a: dict, b: dict) -> float:
    every = a.keys() | b.keys()
    return sum(1 / sum(max(a.get(y, 0) / a[x], b.get(y, 0) / b[x]) for y in every) for x in a.keys() & b.keys())


def test_near_duplicate_classes_equal_those_of_all_pairs(docs, texts):
    sets = {i: _weights(t or "") for i, t in texts.items() if i not in (12,)}
    label = {i: i for i in texts}
    for a, b in combinations(sets, 2):
        if sets[a] == sets[b] or _probability_jaccard(sets[a], sets[b]) >= near_duplicates.THRESHOLD:
            low, high = sorted((label[a], label[b]))
            label = {i: low if c == high else c for i, c in label.items()}
    rows = near_duplicates.find_classes(docs).collect()
    assert {r.doc_id: r.class_id for r in rows} == label and len(rows) == len(texts)
    assert label[4] == 1 and label[17] == 16 and label[5] == 5
    assert all(r.kept == (r.doc_id == r.class_id) for r in rows)


def test_rows_with_null_or_repeated_ids_keep_one_of_each_class(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(None, a), (None, a), (7, a + " end"), (7, b), (7, b), (None, c), (9, None), (None, "")]
    found = near_duplicates.find_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0, r.kept) for r in found) == [
        (0, 0, True), (0, 7, False), (0, 7, False), (0, 9, False), (7, 7, False), (7, 7, True), (7, 7, True), (9, 9, True)]


def test_blocks_find_the_links_of_all_pairs(monkeypatch):
    draw = random.Random(2)
    sets = []
    for _ in range(60):
        start = draw.randint(0, 40)
        items = np.array(sorted(draw.sample(range(start, start + 34), 30)), "<u4")
        sets.append((items, 1 + np.log(np.array([draw.choice([1, 1, 3]) if draw.random() < 0.05 else 1 for _ in items]))))
    expected = np.array([[near_duplicates.probability_jaccard(a, b) >= 0.8 for a in sets] for b in sets])
    assert (near_duplicates.similar(sets, 0.8) == expected).all() and 60 < expected.sum() < 3000


def test_components(spark):
    links = [(1, 2), (2, 1), (3, 2), (9, 3), (5, 5), (7, 8), (8, 6), *((20, i) for i in range(21, 60))]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 9: 1, 6: 6, 7: 6, 8: 6, **dict.fromkeys(range(20, 60), 20)}


def test_repeated_passage_stays_at_its_first_place_only(spark):
    passage = "Every part of this passage is shared. It has a few sentences. They are quite short ones. The last one ends here."
    rows = [(1, f"Own beginning of one. {passage} Own end of one."), (2, f"Another start,  kept as is. {passage} Another end."),
            (3, "Nothing here is found anywhere else. Not at all. Really not. These words are all its own, and stay."), (4, None), (5, ""), (None, passage)]
    found = {r.doc_id: r for r in repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[2].text == "Another start,  kept as is. Another end." and found[2].removed_words == len(passage.split())
    assert all(found[i].text == text and found[i].removed_words == 0 for i, text in rows if i != 2)


def test_texts_with_one_id_lose_only_what_repeats_in_them(spark):
    passage = "Every part of this passage is shared. It has a few sentences. They are quite short ones. The last one ends here."
    rows = [(1, passage), (2, "Short and clean."), (2, f"Own words come first here. {passage}"), (2, None),
            (2, "None of these words repeat. They are clean. So they stay. All of them, to the last one of this text. Every one. Yes.")]
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text or "") for r in found) == sorted(
        (i, "Own words come first here. " if t and t.startswith("Own") else t or "") for i, t in rows)


def test_no_long_shared_passage_stays_whatever_stands_before_it(spark):
    def some(name: object, n: int) -> list[str]:
        return [f"{name}w{i}" for i in range(n)]

    # Made-up passages of 51 words: one sentence without an end, short lines, and sentences of ten words with a long one behind.
    passages = [" ".join(some("a", 51)), "\n".join(some("b", 51)), " ".join(w + "." * (i in (9, 19, 29, 39)) for i, w in enumerate(some("c", 51)))]
    rows = [(1000 * p + n, " ".join([*some(f"{p}before{n}", n), passage, *some(f"{p}after{n}", 25 - n)]))
            for p, passage in enumerate(passages) for n in range(1, 25)]
    found = {r.doc_id: r for r in repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        shared = set(passages[i // 1000].split())
        assert [w for w in found[i].text.split() if w not in shared] == [w for w in text.split() if w not in shared]
        assert found[i].removed_words == len(text.split()) - len(found[i].text.split())
        assert found[i].removed_words == 0 if i % 1000 == 1 else found[i].removed_words >= repeated_passages.RUN_WORDS


def test_first_place_in_a_text_that_repeats_itself_stays_whole(spark):
    found = repeated_passages.remove_repeats(spark.createDataFrame([(1, "again " * 200)], "doc_id long, text string")).first()
    assert found.text.split() == ["again"] * repeated_passages.RUN_WORDS and found.removed_words == 200 - repeated_passages.RUN_WORDS


def test_empty_tables(no_docs):
    assert exact_duplicates.find_copies(no_docs).count() == 0
    assert near_duplicates.find_classes(no_docs).count() == 0
    assert repeated_passages.remove_repeats(no_docs).count() == 0
