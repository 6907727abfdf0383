"""Byte-level BPE by dynamic programming over prefixes, and its inverse.

A token sequence is what BPE merging produces exactly when each of its
neighbouring pairs is. So every byte prefix has one valid last token, found
from the last tokens of shorter prefixes; walking those back gives the ids.
The table of last tokens can be extended by appended bytes as it is, and after
an edit only the bytes near it are worked out again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens.llm.vocabulary import BATCH_TEXTS, SPLIT_PATTERN, ChunkedEncoder, parse_ranks, read_rank_file


class PairRules:
    """Vocabulary of a byte-level BPE and which tokens may stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._fits: dict[tuple[int, int], bool] = {}
        self._finder = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._finder.add_word(token.decode("latin-1"), (rank, len(token)))
        self._finder.make_automaton()

    def merge(self, data: bytes) -> list[int]:
        """Ids of a short byte string by merging its lowest-ranked neighbours until none is left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            best = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], len(self.ranks)))
            if parts[best] + parts[best + 1] not in self.ranks:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return [self.ranks[p] for p in parts]

    def fits(self, pair: tuple[int, int]) -> bool:
        """Whether merging the bytes of both tokens gives the two tokens again."""
        if len(self._fits) >= 1_000_000:
            self._fits.clear()
        self._fits[pair] = fits = self.merge(self.tokens[pair[0]] + self.tokens[pair[1]]) == [*pair]
        return fits

    def fill(self, data: str, last: list[int], stop: int) -> None:
        """Extend ``last``, the last token of each prefix of ``data``, up to the prefix of ``stop`` bytes."""
        begin, known = len(last), self._fits.get
        last += [-1] * (stop + 1 - begin)
        for end, (token, size) in self._finder.iter(data, max(0, begin - self.longest), stop):
            end += 1
            if end >= begin and last[end] < 0:
                if size == end:
                    last[end] = token
                else:
                    pair = last[end - size], token
                    fits = known(pair)
                    if fits or fits is None and self.fits(pair):
                        last[end] = token

    def encode(self, data: bytes) -> list[int]:
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        text, last = data.decode("latin-1"), [-1]
        self.fill(text, last, len(text))
        return self.ids(text, last)

    def ids(self, data: str, last: list[int]) -> list[int]:
        out, end = [], len(data)
        while end:
            out.append(last[end])
            end -= len(self.tokens[last[end]])
        return out[::-1]


class PrefixTable:
    """Last token of every prefix of a growing or edited byte string."""

    def __init__(self, rules: PairRules, data: bytes = b""):
        self._rules, self._data, self._last = rules, "", [-1]
        self.append(data)

    def append(self, data: bytes) -> None:
        self._data += data.decode("latin-1")
        self._rules.fill(self._data, self._last, len(self._data))

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of bytes ``start`` to ``stop``; returns how many prefixes were worked out again.

        Prefixes before the edit keep their tokens. Behind it, work stops once
        as many prefixes in a row as the longest token has bytes are as before.
        """
        old, shift, span = self._last, len(new) - (stop - start), self._rules.longest
        self._data = self._data[:start] + new.decode("latin-1") + self._data[stop:]
        self._last, done = old[:start + 1], start + len(new)
        while len(self._last) <= len(self._data):
            done = min(done + span, len(self._data))
            self._rules.fill(self._data, self._last, done)
            if done - span >= start + len(new) and self._last[done - span:] == old[done - span - shift:done - shift + 1]:
                self._last += old[done - shift + 1:]
                break
        return done - start

    def ids(self) -> list[int]:
        return self._rules.ids(self._data, self._last)


def encode(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every whole text: doc_id, ids (array of int). A null text counts as empty.

    Text is ordinary text throughout: no special tokens. Repeated rows give
    repeated results; columns other than doc_id and text are left behind.
    """
    content = documents.sparkSession.sparkContext.broadcast(read_rank_file(tokenizer_dir))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        ranks, split = parse_ranks(content.value), regex.compile(SPLIT_PATTERN).findall
        rules = PairRules(ranks)

        def ids_of(text: str) -> np.ndarray:
            matches = split(text)
            ids = {match: rules.encode(match.encode()) for match in set(matches)}
            return np.fromiter(chain.from_iterable(map(ids.__getitem__, matches)), "<i4")

        encoder = ChunkedEncoder(ranks, ids_of)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                ids = encoder(part.column(1).to_pylist())
                offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.record_batch([part.column(0), lists], names=["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``decoded`` (binary), the bytes that the ``ids`` of each row stand for; null ids count as none."""
    content = encoded.sparkSession.sparkContext.broadcast(read_rank_file(tokenizer_dir))

    @F.pandas_udf("binary")
    def joined(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = {rank: data for data, rank in parse_ranks(content.value).items()}.__getitem__
        for ids in parts:
            yield pd.Series([b"".join(map(token, x.tolist())) if x is not None else b"" for x in ids], dtype=object)

    return encoded.withColumn("decoded", joined("ids"))
