"""The layered warehouse: four date-partitioned Parquet tables.

=========  ===============================  =================================
layer      folder                           columns (``event_date`` partition)
=========  ===============================  =================================
raw        ``ods_user_behavior``            ``raw_json``
detail     ``dwd_event_detail``             ``user_id, video_id, action,
                                            event_ts, event_time``
summary    ``dws_video_daily``              ``video_id, pv, uv, like_count,
                                            comment_count, share_count``
top        ``ads_hot_videos``               ``video_id, pv, rank``
=========  ===============================  =================================

``event_date`` is the run date, a ``yyyy-MM-dd`` string.  Reads always pass
the schema, so the partition column stays a string and a filter on it
prunes folders before any file is opened.

Writes replace whole date partitions: a static overwrite of one folder for
a single date, or a dynamic overwrite for many dates.  A date whose new
result is empty is cleared explicitly, because a dynamic overwrite only
touches dates present in the data.  Rerunning a date therefore leaves every
layer as one clean run would.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstats.sources.topic import parse_day

LAYER_TABLES = {
    "raw": "ods_user_behavior",
    "detail": "dwd_event_detail",
    "summary": "dws_video_daily",
    "top": "ads_hot_videos",
}

LAYER_SCHEMAS = {
    "raw": "raw_json STRING, event_date STRING",
    "detail": ("user_id INT, video_id STRING, action STRING, event_ts BIGINT, "
               "event_time TIMESTAMP, event_date STRING"),
    "summary": ("video_id STRING, pv BIGINT, uv BIGINT, like_count BIGINT, "
                "comment_count BIGINT, share_count BIGINT, event_date STRING"),
    "top": "video_id STRING, pv BIGINT, rank INT, event_date STRING",
}


class Warehouse:
    """The four layers below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str) -> str:
        return f"{self.root}/{LAYER_TABLES[layer]}"

    def schema(self, layer: str) -> StructType:
        return StructType.fromDDL(LAYER_SCHEMAS[layer])

    def exists(self, layer: str) -> bool:
        """Whether a layer's folder exists (a file listing, no Spark job)."""
        try:
            self.spark.read.schema(self.schema(layer)).parquet(self.path(layer))
        except AnalysisException:
            return False
        return True

    def create(self) -> Warehouse:
        """Create every layer that does not exist yet; existing data stays."""
        for layer in LAYER_TABLES:
            if not self.exists(layer):
                empty = self.spark.createDataFrame([], self.schema(layer))
                empty.write.mode("ignore").partitionBy("event_date").parquet(self.path(layer))
        return self

    def read(self, layer: str) -> DataFrame:
        """All rows of a layer; a layer not created yet reads as empty."""
        try:
            return self.spark.read.schema(self.schema(layer)).parquet(self.path(layer))
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema(layer))

    def read_dates(self, layer: str, dates: Iterable[str]) -> DataFrame:
        """Rows of the given run dates; the filter prunes partitions."""
        wanted = sorted({str(parse_day(d)) for d in dates})
        return self.read(layer).where(F.col("event_date").isin(wanted))

    def read_date(self, layer: str, day: str) -> DataFrame:
        """Rows of one run date; only that date's folder is listed."""
        day = str(parse_day(day))
        try:
            return (self.spark.read.schema(self.schema(layer)).option("basePath", self.path(layer))
                    .parquet(f"{self.path(layer)}/event_date={day}"))
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema(layer))

    def _columns(self, layer: str) -> list[str]:
        return [f.name for f in self.schema(layer).fields]

    def _by_date(self, layer: str, rows: DataFrame) -> DataFrame:
        """Rows gathered by date before a write, so that files follow the data's size; large dates are split."""
        return rows.select(*self._columns(layer)).hint("rebalance", "event_date")

    def append(self, layer: str, rows: DataFrame) -> None:
        """Append rows into their date partitions."""
        (self._by_date(layer, rows).write.mode("append")
         .partitionBy("event_date").parquet(self.path(layer)))

    def overwrite_date(self, layer: str, rows: DataFrame, day: str) -> None:
        """Replace one date partition with ``rows``, even when they are empty.

        ``rows`` carry every column but ``event_date``; the date is the
        folder.
        """
        day = str(parse_day(day))
        columns = [c for c in self._columns(layer) if c != "event_date"]
        rows.select(*columns).write.mode("overwrite").parquet(
            f"{self.path(layer)}/event_date={day}")

    def overwrite_dates(self, layer: str, rows: DataFrame, dates: Iterable[str]) -> None:
        """Replace the partitions of ``dates`` with ``rows``; other dates stay.

        Dates that hold data but get no row are cleared; a count of dates,
        which reads no other column of ``rows``, finds them.
        """
        dates = sorted({str(parse_day(d)) for d in dates})
        if not dates:
            return
        rows = rows.where(F.col("event_date").isin(dates))
        stored = [d for d in dates if self._stored(layer, d)]
        filled = {r[0] for r in rows.select("event_date").distinct().collect()} if stored else set()
        self.overwrite_present(layer, rows)
        empty = self.spark.createDataFrame([], self.schema(layer)).drop("event_date")
        for day in stored:
            if day not in filled:
                self.overwrite_date(layer, empty, day)

    def _stored(self, layer: str, day: str) -> bool:
        """Whether a date has a folder; nothing else of the layer is listed."""
        try:
            self.spark.read.schema(self.schema(layer)).parquet(f"{self.path(layer)}/event_date={day}")
        except AnalysisException:
            return False
        return True

    def overwrite_present(self, layer: str, rows: DataFrame) -> None:
        """Replace the partitions of the dates present in ``rows``; others stay."""
        (self._by_date(layer, rows).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date").parquet(self.path(layer)))

    def dates(self, layer: str) -> list[str]:
        """Run dates present in a layer (a short list: one entry per day)."""
        return sorted(r[0] for r in self.read(layer).select("event_date").distinct().collect())


class CatalogWarehouse(Warehouse):
    """The four layers as named tables of a database, partitioned by ``event_date``.

    The tables are managed by the session's catalog, so any SQL reader finds them,
    and a filter on the date reads only its partitions.  ``location`` says where a
    database that does not exist yet keeps its tables.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark, self.database, self.location = spark, database, location

    def table(self, layer: str) -> str:
        return f"`{self.database}`.`{LAYER_TABLES[layer]}`"

    def exists(self, layer: str) -> bool:
        return self.spark.catalog.tableExists(self.table(layer))

    def create(self) -> CatalogWarehouse:
        """Create the database and every table that does not exist yet; existing data stays."""
        place = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{place}")
        for layer in LAYER_TABLES:
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table(layer)} ({LAYER_SCHEMAS[layer]}) "
                           "USING parquet PARTITIONED BY (event_date)")
        return self

    def reset(self) -> CatalogWarehouse:
        """Drop the four tables with all their data and create them empty."""
        for layer in LAYER_TABLES:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.table(layer)}")
        return self.create()

    def read(self, layer: str) -> DataFrame:
        return self.spark.table(self.table(layer))

    def read_date(self, layer: str, day: str) -> DataFrame:
        return self.read_dates(layer, [day])

    def append(self, layer: str, rows: DataFrame) -> None:
        self._by_date(layer, rows).write.insertInto(self.table(layer))

    def overwrite_date(self, layer: str, rows: DataFrame, day: str) -> None:
        self.overwrite_dates(layer, rows.withColumn("event_date", F.lit(str(parse_day(day)))), [day])

    def overwrite_dates(self, layer: str, rows: DataFrame, dates: Iterable[str]) -> None:
        """Replace the partitions of ``dates`` with ``rows``; those that get no row are dropped, other dates stay."""
        dates = sorted({str(parse_day(d)) for d in dates})
        rows = rows.where(F.col("event_date").isin(dates))
        stored = {r[0].split("=")[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.table(layer)}").collect()} & set(dates)
        filled = {r[0] for r in rows.select("event_date").distinct().collect()} if stored else set()
        self.overwrite_present(layer, rows)
        for day in sorted(stored - filled):
            self.spark.sql(f"ALTER TABLE {self.table(layer)} DROP IF EXISTS PARTITION (event_date = '{day}')")

    def overwrite_present(self, layer: str, rows: DataFrame) -> None:
        mode = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(mode)
        self.spark.conf.set(mode, "dynamic")
        try:
            self._by_date(layer, rows).write.mode("overwrite").insertInto(self.table(layer))
        finally:
            self.spark.conf.set(mode, before)
