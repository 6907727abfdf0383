"""Packing, byte-pair coding and flat token files against the public tokenizer libraries and plain loops."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from taxlens.llm import byte_pairs, packing, token_files
from taxlens.llm.vocabulary import SPLIT_PATTERN, parse_ranks, read_rank_file


def test_pieces_hold_the_tokens_of_whole_texts(docs, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = defaultdict(list)
    for row in packing.tokenized_pieces(docs).orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length <= packing.CAPACITY and row.start == len(pieces[row.doc_id])
        assert row.piece == 0 or row.length == packing.CAPACITY
        pieces[row.doc_id] += ids
    assert pieces == {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}


def test_end_marks_inside_texts_are_single_tokens_unless_ordinary(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["one <|endoftext|> two", "<|endoftext|><|endoftext|>", "a <|endoftext| b"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.tokenized_pieces(rows).collect()}
    assert found == {i: [*library.encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    plain = {r.doc_id: np.frombuffer(r.ids, "<u2").tolist() for r in packing.tokenized_pieces(rows, special_tokens={}, token_bytes=2).collect()}
    assert 50256 in found[0] and not any(50256 in ids for ids in plain.values()) and plain[2] == found[2]


@pytest.mark.parametrize("lengths", [[10] * 7, [7, 3, 6, 4, 5, 5, 1, 9], [4] * 30 + [3] * 40 + [1] * 11, [1], []])
def test_packing_leaves_no_gap_and_no_spare_sequence(spark, lengths):
    rows = spark.createDataFrame([(i, n, None) for i, n in enumerate(lengths)], "doc_id int, length long, offset string")
    sequences = defaultdict(list)
    for row in packing.pack(rows, capacity=10).collect():
        sequences[row.sequence_id].append((row.offset, row.length))
    assert sorted(n for s in sequences.values() for _, n in s) == sorted(lengths)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 10
    assert len(sequences) <= -(-sum(lengths) // 10) * 11 / 9 + 1


def test_a_length_outside_the_capacity_is_an_error(spark):
    with pytest.raises(Exception):
        packing.pack(spark.createDataFrame([(11,)], "length long"), capacity=10).collect()


def test_encoding_equals_the_library_and_decodes_to_the_text(docs, texts):
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(read_rank_file()), special_tokens={})
    rows = byte_pairs.decode(byte_pairs.encode(docs)).collect()
    assert {r.doc_id: r.ids for r in rows} == {i: library.encode_ordinary(t or "") for i, t in texts.items()}
    assert {r.doc_id: bytes(r.decoded) for r in rows} == {i: (t or "").encode() for i, t in texts.items()}


def test_empty_tables(no_docs):
    assert packing.pack(packing.tokenized_pieces(no_docs)).count() == 0
    assert byte_pairs.decode(byte_pairs.encode(no_docs)).count() == 0


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_documents_of_flat_files(spark, block):
    files = {"a": [5, 6, 9, 9, 7, 7, 7, 7, 7, 9], "b": [9], "c": [1, 2, 3], "d": [], "e": [4, 9, 4, 4]}
    content = [(k, bytearray(np.array(v, "<u2").tobytes())) for k, v in files.items()]
    found = token_files.count_tokens(spark.createDataFrame([*content, ("f", None)], "path string, content binary"), 9, 2, block)
    expected = set()
    for name, ids in files.items():
        start = document = 0
        for at, token in enumerate([*ids, 9] if ids and ids[-1] != 9 else ids):
            if token == 9:
                expected.add((name, document, start, at - start))
                start, document = at + 1, document + 1
    assert {tuple(r) for r in found.select("file", "document", "start", "n_tokens").collect()} == expected


def test_a_file_that_ends_within_a_token_is_an_error(spark):
    with pytest.raises(Exception, match="ends within a token"):
        token_files.count_tokens(spark.createDataFrame([("a", bytearray(3))], "path string, content binary"), 9, 2).collect()
