"""From raw documents to packed training sequences, one stage after the other.

Every stage takes (spark, documents, folder) and returns what it kept; all
but the last return the columns of ``documents``. Rows are dropped only by a
stage's own decision: those with a null id or text pass on as they are unless
a rule names them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.llm import exact_duplicates, near_duplicates, packing, personal_data, quality_rules
from taxlens.sources.sinks import cut_lineage


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.keep_good(docs)


def _one_of_each(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``find`` keeps. It sees a number for each row as its id, so null and repeated ids do no harm."""
    numbered = cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()))
    kept = find(numbered.select(F.col("_row").alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias("_row"))
    return numbered.join(kept, "_row", "left_semi").select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _one_of_each(docs, exact_duplicates.find_copies)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return _one_of_each(docs, lambda numbered: near_duplicates.classes_of_rows(numbered.withColumn("row", F.col("doc_id"))))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, personal data replaced by its kind; ``n_chars`` follows the new text."""
    clean = personal_data.redact(docs, personal_data.train(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences."""
    return packing.pack(packing.tokenized_pieces(docs))


STAGES = [
    ("quality rules", good_texts),
    ("exact duplicates", distinct_texts),
    ("near duplicates", dissimilar_texts),
    ("personal data", without_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored below ``spark.checkpoint.dir`` before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
