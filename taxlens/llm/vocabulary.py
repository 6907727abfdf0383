"""Byte-level BPE vocabularies and fast whole-text encoding inside Spark tasks.

A vocabulary is a rank file: one line per token, its bytes in base64 and its
id. The file is read on the Spark driver and broadcast (under 1 MB), so
executors need no access to its folder.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from itertools import pairwise

import numpy as np

RANK_FILE = "byte_bpe_50k.tiktoken"

# How texts are split before merging; each match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts a task encodes at a time.
BATCH_TEXTS = 500
# Entries a task keeps of chunks already encoded (about 100 MB), and the longest chunk kept.
CACHED_CHUNKS = 500_000
LONGEST_CACHED = 64

_SPACE_RUN = re.compile(r" (?:\s|\Z)")
_BEFORE_WORD = re.compile(r" (?=\S)")


def read_rank_file(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """Content of a rank file; ``folder`` defaults to the TOKENIZER_DIR environment variable."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class ChunkedEncoder:
    """Encodes lists of whole texts, each distinct chunk between spaces only once.

    A single space before a non-space character always starts a new match of
    :data:`SPLIT_PATTERN`, so a text can be cut there without changing its
    ids. New chunks are encoded together, each behind its space; a token that
    starts with a space then starts a chunk. ``encode`` gives the ids of any
    string as an array of 32-bit integers.
    """

    def __init__(self, ranks: dict[bytes, int], encode: Callable[[str], np.ndarray]):
        self._encode, self._seen = encode, {}
        self._starts = np.zeros(max(ranks.values()) + 1, bool)
        self._starts[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit bytes; null counts as empty."""
        cuts = [(_BEFORE_WORD.split(t) if _SPACE_RUN.search(t) else t.split(" ")) if t else [""] for t in texts]
        firsts = [self._encode(cut[0]).tobytes() if cut[0] else b"" for cut in cuts]
        for cut in cuts:
            del cut[0]
        passing = self._learn(set().union(*cuts))
        ids = [first + b"".join(map(self._seen.__getitem__, cut)) for first, cut in zip(firsts, cuts)]
        for chunk in passing:
            del self._seen[chunk]
        return ids

    def _learn(self, chunks: set[str]) -> list[str]:
        """Encode the chunks not seen yet; returns those too long to be kept."""
        new = chunks.difference(self._seen)
        if len(self._seen) + len(new) > CACHED_CHUNKS:
            self._seen.clear()
            new = chunks
        single = [c for c in new if len(c) > LONGEST_CACHED or " " in c]
        together = list(new.difference(single))
        if together:
            ids = self._encode(" " + " ".join(together))
            data, at = ids.tobytes(), [*(4 * np.flatnonzero(self._starts[ids])).tolist(), 4 * len(ids)]
            self._seen.update(zip(together, (data[a:b] for a, b in pairwise(at)), strict=True))
        self._seen.update((c, self._encode(" " + c).tobytes()) for c in single)
        return single
