"""SimHash components against all pairs of texts."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from taxlens.llm import fingerprints


def _plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _signed(value: int) -> int:
    return value - (value >> 63 << 64)


def _components(marks: list[int], bits: int) -> list[int]:
    label = list(range(len(marks)))
    for i, a in enumerate(marks):
        for j in range(i):
            if (a ^ marks[j]).bit_count() <= bits and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_fingerprints_and_components_equal_all_pairs(docs, texts):
    expected = [_plain_fingerprint(t) for t in texts.values()]
    ids = list(texts)
    label = _components(expected, fingerprints.MAX_BITS)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprints.link(docs).collect()}
    assert found == {i: (_signed(f), ids[c]) for i, f, c in zip(ids, expected, label)}
    assert found[6] == found[7] == found[8] == (0, 6) and found[2] == found[1]


def test_hashes_are_counted_in_parts(monkeypatch):
    text = " ".join(random.Random(1).choices("abcdefgh", k=1000))
    monkeypatch.setattr(fingerprints, "_AT_ONCE", 7)
    assert fingerprints.fingerprint(text.encode()) == _plain_fingerprint(text)


@pytest.mark.parametrize("bits,groups", [(4, 7), (4, 5), (2, 6), (0, 1)])
def test_no_pair_in_range_is_missed(spark, bits, groups):
    draw = random.Random(bits)
    marks = {0, 2 ** 64 - 1, 1 << 63, *(draw.getrandbits(64) for _ in range(40))}
    for _ in range(600):  # walk away from known fingerprints in few bits
        start = draw.choice(sorted(marks))
        marks.add(start ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 7))))
    expected = {tuple(sorted((_signed(a), _signed(b)))) for a in marks for b in marks if a != b and (a ^ b).bit_count() <= bits}
    rows = spark.createDataFrame([(_signed(m),) for m in marks], "fingerprint long")
    found = fingerprints.similar_pairs(rows, bits, groups).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_rows_without_ids_and_empty_tables(spark, no_docs):
    text = "some words that are here more than once"
    rows = spark.createDataFrame([(None, text), (9, text), (9, text), (None, "quite another text that nobody else has at all")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in fingerprints.link(rows).collect()) == [(0, 0), (0, 9), (9, 9), (9, 9)]
    assert fingerprints.link(no_docs).count() == 0
    with pytest.raises(ValueError):
        fingerprints.similar_pairs(rows, 4, 4)
