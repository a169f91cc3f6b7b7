"""Reading the input tables of a folder, and dealing large ones out to tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# What one task sorts or hashes at a time: a few hundred MB of topic records or detail rows.
ROWS_PER_PART = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def dealt_out(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """``rows``, which are ``count``, dealt out by ``keys`` into parts of about ``ROWS_PER_PART`` rows at most.

    The number of parts follows the rows, not a setting, so that no part grows with
    them; there is at least one part for each core.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(cores, -(-count // ROWS_PER_PART)), *keys)
