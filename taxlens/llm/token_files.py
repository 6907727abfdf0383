"""Documents and their lengths in flat token files that have no index.

A flat file is nothing but token ids, one document after the other, each
ended by a separator id. Every file is cut into blocks that are searched in
parallel; a block reports only its separators. A prefix scan over the blocks
of a file then numbers the documents and joins those that cross a boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 20


def count_tokens(files: DataFrame, separator: int, token_bytes: int = 4, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """file, document (from 0), start and n_tokens of every document in ``files`` (path, content).

    ``files`` is what Spark's ``binaryFile`` source reads; ids are unsigned
    little-endian integers of 2 or 4 bytes. Separators are not counted. Two in
    a row enclose an empty document; tokens behind the last one are a document
    too. Null or empty content has none. A file that ends within a token is an error.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                data = memoryview(content.as_buffer() or b"")
                if len(data) % token_bytes:
                    raise ValueError(f"{path.as_py()} ends within a token")
                tokens = np.frombuffer(data, f"<u{token_bytes}")
                for block, at in enumerate(range(0, len(tokens), block_tokens)):
                    part = tokens[at:at + block_tokens]
                    ends = np.flatnonzero(part == separator) + at
                    if at + len(part) == len(tokens) and part[-1] != separator:
                        ends = np.append(ends, len(tokens))
                    yield pa.record_batch([pa.array([path.as_py()]), pa.array([block], pa.int32()), pa.array([ends], pa.list_(pa.int64()))],
                                          names=["file", "block", "ends"])

    blocks = files.where("content is not null").select("path", "content").mapInArrow(search, "file string, block int, ends array<long>")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = F.when(F.size("ends") > 0, F.element_at("ends", -1))
    # Only the number of separators and the last one of each block take part in the scan.
    stitched = blocks.select("file", "ends", F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("before"),
                             (F.coalesce(F.last(last, True).over(earlier), F.lit(-1)) + 1).alias("open"))
    starts = F.concat(F.array("open"), F.transform("ends", lambda e: e + 1))
    each = stitched.select("file", "before", F.posexplode(F.arrays_zip(F.slice(starts, F.lit(1), F.size("ends")).alias("start"), F.col("ends").alias("end"))))
    return each.select("file", (F.col("before") + F.col("pos")).alias("document"), F.col("col.start").alias("start"),
                       (F.col("col.end") - F.col("col.start")).alias("n_tokens"))
