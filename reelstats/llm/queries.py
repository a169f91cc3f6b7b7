"""The corpus jobs, applied to the tables of a folder.

Each function takes a session and the folder that holds ``documents.parquet``,
``pages.parquet`` and the others, and returns the job's full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import (fingerprints, language, mixing, nearest, packing, quality, resemblance, secret_scan,
                           simhash, tokens, warc, whitening)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(count: int) -> Column:
    """Which of ``count`` folds a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it is in."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048."""
    return packing.pack(_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than one sequence."""
    return tokens.token_counts(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where passwords, keys and other random strings stand in every document."""
    docs = _table(spark, folder, "documents")
    return secret_scan.find_secrets(docs, secret_scan.train(docs))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    return language.predict_languages(_table(spark, folder, "documents"), _fold(3) == 1)


def document_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    return fingerprints.edited_fingerprints(_table(spark, folder, "documents"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back."""
    return warc.archive(_table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    held_out = _fold(5) == 0
    docs = _table(spark, folder, "documents")
    return quality.score_quality(docs, quality.learn_quality(docs, _table(spark, folder, "labels").where(~held_out)),
                                 held_out)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest binary codes of every twentieth vector among all vectors."""
    codes = nearest.checkpointed(nearest.sign_codes(_table(spark, folder, "embeddings")))
    return nearest.nearest(codes, codes.where("vec_id % 20 = 0"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at their target weights takes of every document."""
    return mixing.mix_sizes(_table(spark, folder, "documents"))


def resembling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word shingles, and the one of each to keep."""
    return resemblance.resembling(_table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every vector."""
    return whitening.whiten(_table(spark, folder, "embeddings"))
