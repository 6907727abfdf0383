"""Best-fit packing of tokenised documents into fixed-length training sequences.

Lengths are small integers, so the whole corpus is packed from its length
histogram (at most ``capacity`` rows, whatever the corpus size):

1. Pieces above a third of the capacity fit at most twice in a sequence.
   They are matched greedily: the longest with the longest partner that fits.
2. Shorter pieces, longest first, go where the smallest sufficient gap is
   left; a new sequence opens only when no gap is large enough.

The result is a short list of rules such as "pieces 0-999 of length 700 lie
at offset 1300 of sequences 50-1049". Spark numbers the pieces of each length
in parallel and every piece looks up its rule, so no text, id list or group
of equal lengths ever meets in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxlens.llm.vocabulary import BATCH_TEXTS, SPLIT_PATTERN, parse_ranks, read_rank_file
from taxlens.sources.sinks import cut_lineage

CAPACITY = 2048
# The pieces of one length are numbered in this many independent groups.
NUMBERING_GROUPS = 1024

# Texts that stand for one token of their own wherever they occur.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                     ("length", pa.int64()), ("ids", pa.binary())])
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def plan_packing(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Rules that place ``counts[length]`` pieces of every length, and the number of sequences.

    One rule per row: length, first piece, first sequence, pieces per sequence, offset.
    """
    left = dict(sorted(((s, n) for s, n in counts.items() if n > 0), reverse=True))
    done = dict.fromkeys(left, 0)
    rules: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> runs of sequences (first, how many)
    open_gaps = 0  # bit g is set while gaps[g] has a run
    sequences = 0

    def put(size: int, pieces: int, first: int, each: int, offset: int) -> None:
        rules.append((size, done[size], first, each, offset))
        done[size] += pieces
        left[size] -= pieces

    def leave(gap: int, first: int, n: int) -> None:
        nonlocal open_gaps
        if gap and n:
            gaps.setdefault(gap, []).append((first, n))
            open_gaps |= 1 << gap

    large = [s for s in left if 3 * s > capacity]
    for i, size in enumerate(large):
        partners = (s for s in large[i:] if s + size <= capacity)
        partner = next(partners, None)
        while left[size]:
            while partner is not None and left[partner] < 1 + (partner == size):
                partner = next(partners, None)
            if partner is None:
                n = left[size]
                put(size, n, sequences, 1, 0)
                leave(capacity - size, sequences, n)
            elif partner == size:
                n = left[size] // 2
                put(size, 2 * n, sequences, 2, 0)
                leave(capacity - 2 * size, sequences, n)
            else:
                n = min(left[size], left[partner])
                put(size, n, sequences, 1, 0)
                put(partner, n, sequences, 1, size)
                leave(capacity - size - partner, sequences, n)
            sequences += n

    for size in (s for s in left if 3 * s <= capacity):
        while left[size]:
            fitting = open_gaps >> size
            if not fitting:
                n = -(-left[size] // (capacity // size))
                leave(capacity, sequences, n)
                sequences += n
                continue
            gap = size + (fitting & -fitting).bit_length() - 1
            first, n = gaps[gap].pop()
            each = min(gap // size, left[size])
            filled = min(n, left[size] // each)
            put(size, filled * each, first, each, capacity - gap)
            if not gaps[gap]:
                open_gaps &= ~(1 << gap)
            leave(gap, first + filled, n - filled)
            leave(gap - each * size, first, filled)
    return np.array(sorted(rules), dtype=np.int64).reshape(-1, 5), sequences


def tokenized_pieces(documents: DataFrame, capacity: int = CAPACITY, end_id: int = 0,
                     tokenizer_dir: str | None = None, special_tokens: dict[str, int] = SPECIAL_TOKENS,
                     token_bytes: int = 4) -> DataFrame:
    """Token ids of every whole text plus ``end_id``, cut into pieces of at most ``capacity``.

    Returns doc_id, piece, start, length and ids (little-endian integers of
    ``token_bytes`` bytes, 2 or 4). Only the first piece may be shorter than
    ``capacity``. A null text counts as empty and gives one piece holding
    ``end_id``. ``special_tokens`` found in a text become their single id; with
    none given they are encoded as ordinary text.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_rank_file(tokenizer_dir))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        coder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(ranks.value),
                                  special_tokens=special_tokens)
        special, kind = set(special_tokens), f"<u{token_bytes}"
        end = end_id.to_bytes(token_bytes, "little")
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = coder.encode_to_numpy(text or "", allowed_special=special, disallowed_special=()).astype(kind).tobytes() + end
                    total, start, piece = len(ids) // token_bytes, 0, 0
                    while start < total:
                        stop = start + ((total - start - 1) % capacity + 1 if piece == 0 else capacity)
                        rows.append((doc_id, piece, start, stop - start, ids[token_bytes * start:token_bytes * stop]))
                        start, piece = stop, piece + 1
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES_SCHEMA)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with an integer ``length`` from 1 to ``capacity``.

    The pieces of a sequence lie without gaps from offset 0. Rows may repeat
    and any other column may be null; a length outside the range is an error.
    Columns already named ``sequence_id`` or ``offset`` are replaced. An empty
    table gives an empty result.
    """
    spark = pieces.sparkSession
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    stored = cut_lineage(pieces.select(*kept).withColumn("_row", F.monotonically_increasing_id()))
    size = F.col("length").cast("int")
    slim = stored.select("_row", size.alias("_size"), F.pmod(F.xxhash64("_row"), F.lit(NUMBERING_GROUPS)).alias("_group"))
    per_group = slim.groupBy("_size", "_group").agg(F.count("*").alias("_n"))
    counts = {r._size: r.n for r in per_group.groupBy("_size").agg(F.sum("_n").alias("n")).limit(capacity + 1).collect()}
    if any(s is None or not 0 < s <= capacity for s in counts):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    # A full piece is a sequence of its own and needs no number.
    rules, sequences = plan_packing({s: n for s, n in counts.items() if s < capacity}, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        size, number = size.to_numpy(np.int64), number.to_numpy(np.int64)
        rule = np.searchsorted(rules[:, 0] << 48 | rules[:, 1], size << 48 | number, "right") - 1
        _, begin, first, each, offset = rules[rule].T
        nth = number - begin
        return pd.DataFrame({"sequence_id": first + nth // each, "offset": offset + nth % each * size})

    before = per_group.select("_size", "_group", (F.sum("_n").over(
        Window.partitionBy("_size").orderBy("_group")) - F.col("_n")).alias("_before"))
    number = F.row_number().over(Window.partitionBy("_size", "_group").orderBy("_row")) - 1
    placed = (slim.where(F.col("_size") < capacity).withColumn("_nth", number)
              .join(before, ["_size", "_group"])
              .select("_row", place("_size", F.col("_nth") + F.col("_before")).alias("_at")))
    full = stored.where(size == capacity).select(
        *kept, (F.col("_row") + sequences).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return stored.where(size < capacity).join(placed, "_row").select(*kept, "_at.sequence_id", "_at.offset").unionByName(full)
