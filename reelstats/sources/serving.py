"""Serving tables in Parquet, laid out by the time of their windows.

A folder holds the windows that end within one hour, sorted by window end.  Whoever adds or replaces windows rewrites their folders, so small
files of many micro-batches merge, and a table that a live job fills can be
repaired in place while the job stands, or goes on with later windows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.events import utc_date

# Folders of this width: a micro-batch writes its last one again, and a reader opens 24 a day.
PART_MICROS = 3_600_000_000


def _placed(rows: DataFrame) -> DataFrame:
    part = F.pmod(F.floor(F.unix_micros("window_end") / F.lit(PART_MICROS)), F.lit(86_400_000_000 // PART_MICROS))
    return rows.withColumns({"day": F.coalesce(utc_date(F.col("window_end")), F.lit("later")),
                             "part": F.lpad(part.cast("string"), 2, "0")})


def _stored(spark: SparkSession, path: str, rows: DataFrame, days: list[str]) -> DataFrame:
    """The table's rows of some days, whose folders are looked up by name."""
    folders = []
    for day in days:
        try:
            spark.read.schema(rows.schema).parquet(f"{path}/day={day}")
            folders.append(f"{path}/day={day}")
        except AnalysisException:  # nothing stored for that day
            pass
    if not folders:
        return spark.createDataFrame([], rows.schema)
    return spark.read.schema(rows.schema).option("basePath", path).parquet(*folders)


def _write(path: str, rows: DataFrame, stay: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Write ``rows`` and, of the folders they go to, the old rows that ``stay(old, rows)`` keeps."""
    rows = _placed(rows).checkpoint(eager=True)
    days = sorted(r[0] for r in rows.select("day").distinct().collect())
    if not days:
        return
    old = _stored(rows.sparkSession, path, rows, days).join(rows.select("day", "part").distinct(), ["day", "part"], "left_semi")
    merged = stay(old, rows).select(rows.columns).unionByName(rows)
    # Old files are read before the new ones take their place: a dynamic overwrite moves them in at its end.
    (merged.hint("rebalance", "day", "part").sortWithinPartitions("day", "part", "window_end")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "part").parquet(path))


def replace_rows(path: str, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Write ``rows`` into the table at ``path``, in place of those with equal ``keys``.

    ``keys`` starts with ``window_end``.  Only the folders of the new rows are
    written, and a rerun changes nothing.  Returns the table.
    """
    _write(path, rows, lambda old, new: old.join(new.select(*keys).distinct(), keys, "left_anti"))
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def replace_span(path: str, rows: DataFrame, after: int | None, upto: int) -> None:
    """Write all windows that end after second ``after`` and up to ``upto``, in place of any stored for that time."""
    end = F.unix_seconds("window_end")
    outside = end > F.lit(upto)
    if after is not None:
        outside |= end <= F.lit(after)
    _write(path, rows, lambda old, new: old.where(outside))
