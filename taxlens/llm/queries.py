"""The operators of this subpackage over the ``documents`` table of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.llm import (backoff_scores, byte_pairs, exact_duplicates, fingerprints, language, near_duplicates, packing,
                         personal_data, quality_rules, repeated_passages, token_alignment)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2,048 tokens."""
    pieces = packing.tokenized_pieces(documents(spark, folder))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every text, with checksums of its ids and of the bytes they decode to."""
    decoded = byte_pairs.decode(byte_pairs.encode(documents(spark, folder)))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of the equal texts stays."""
    return exact_duplicates.find_copies(documents(spark, folder)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_rules.assess(documents(spark, folder))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.find_classes(documents(spark, folder))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out of the training."""
    docs = documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    filters = language.fit(docs.where(~held_out))
    return language.predict(docs, filters).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier place already has."""
    return repeated_passages.remove_repeats(documents(spark, folder))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, and all spans as kind:start:end."""
    docs = documents(spark, folder)
    kinds = F.array(*map(F.lit, personal_data.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s.kind], s.start, s.end)), ",")

    def count(kind: str) -> Column:
        at = personal_data.KINDS.index(kind)
        return F.size(F.filter("strict", lambda s: s.kind == at)).cast("long").alias(f"n_{kind}")

    return personal_data.find_spans(docs, personal_data.train(docs)).select(
        "doc_id", *map(count, personal_data.KINDS), F.sha2(listed(F.col("strict")), 256).alias("base_sha256"),
        listed(F.sort_array(F.concat("strict", "learned"))).alias("spans"))


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Stupid-backoff score of every document against all others."""
    return backoff_scores.score(documents(spark, folder))


def fingerprint_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the component of similar ones it belongs to."""
    return fingerprints.link(documents(spark, folder)).withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    return token_alignment.align_documents(documents(spark, folder))
