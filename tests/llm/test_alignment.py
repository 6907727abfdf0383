"""Token alignment of two vocabularies against a plain comparison of whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from taxlens.llm import token_alignment as T


def _spans(parts: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([len(p) for p in parts]).tolist()
    return list(zip([0, *ends], ends))


FILE_A = "byte_bpe_50k.json"


def _bytes_of(token: str) -> bytes:
    """Bytes that a token's characters stand for: printable ones for themselves, the others from 256 on, in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return bytes(ord(c) if ord(c) < 256 else others[ord(c) - 256] for c in token)


def _plain(texts: dict[int, str | None]) -> dict[int, tuple]:
    """Whole texts encoded at once, every token of one vocabulary compared with every token of the other."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, FILE_A))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, T.FILE_B))
    links, out, holding = {}, {}, Counter()
    for i, text in texts.items():
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        parts_a = [_bytes_of(a.id_to_token(x)) for x in ids_a]
        parts_b = [bytes([int(p[1:-1], 16)]) if b.is_byte(x) else p.replace("▁", " ").encode() for x in ids_b for p in [b.id_to_piece(x)]]
        if not b"".join(parts_a) == b"".join(parts_b) == (" " + (text or "")).encode():
            ids_a = ids_b = parts_a = parts_b = []
        at_a, at_b = _spans(parts_a), _spans(parts_b)
        links[i] = [(x, y) for x, (s, e) in zip(ids_a, at_a) for y, (t, f) in zip(ids_b, at_b) if s < f and t < e]
        holding.update(set(links[i]))
        groups = defaultdict(lambda: ([], []))
        ends = sorted({e for _, e in at_a} & {e for _, e in at_b})
        for side, ids, at in ((0, ids_a, at_a), (1, ids_b, at_b)):
            for x, (_, e) in zip(ids, at):
                groups[int(np.searchsorted(ends, e))][side].append(str(x))
        text_of = ";".join("|".join(",".join(side) for side in groups[g]) for g in sorted(groups))
        out[i] = len(ids_a), len(ids_b), len(groups), hashlib.sha256(text_of.encode()).hexdigest() if groups else ""
    best = {}
    for (x, _), n in holding.items():
        best[x] = max(n, best.get(x, 0))
    return {i: (*out[i][:3], len(links[i]), sum(holding[p] == best[p[0]] for p in links[i]), sum(holding[p] for p in links[i]), out[i][3]) for i in texts}


@pytest.fixture(scope="module")
def odd_texts(texts):
    more = ["  two  blanks ", " ", "a\tb \n c", "x <|endoftext|> y </s> <unk>", "has ▁ in it", "日本語 テキスト です", "naïve café́ 　 wide", "a\x1f b\x85 c",
            "no\xa0break", "\x00 zero", "don't they're it's", "the the the cat", "the cat", "émigré 🙂 🙂🙂", "a" * 700, "tail   x"]
    return {i: t for i, t in texts.items() if i != 12} | {100 + i: t for i, t in enumerate(more)} | {200 + i: "the cat sat here" for i in range(40)}


def test_alignment_equals_plain_comparison(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(T, "BLOCK_DOCUMENTS", 64)
    monkeypatch.setattr(T, "PART_DOCUMENTS", 7)
    rows = spark.createDataFrame([(i, t, 1, "x") for i, t in odd_texts.items()], "doc_id long, text string, pair int, block string").repartition(2)
    found = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in T.align_documents(rows).collect()}
    assert found == _plain(odd_texts)


def test_bitmaps_keep_places_and_multiplicities():
    draw = np.random.default_rng(1)
    for n in (1, 2, 200, 255, 256, 257, 3000, T.BLOCK_DOCUMENTS):
        places = np.sort(draw.choice(T.BLOCK_DOCUMENTS, n, replace=False))
        times = draw.integers(1, 9, n)
        held = T.planes(places, times)
        again = np.zeros(T.BLOCK_DOCUMENTS, int)
        for digit, data in enumerate(held):
            assert len(data) <= T.BLOCK_DOCUMENTS // 8
            again[T.places_of(data)] += 1 << digit
        assert (again[places] == times).all() and again.sum() == times.sum() and T.count_documents(held) == n


def test_no_documents(no_docs):
    assert T.align_documents(no_docs).count() == 0
