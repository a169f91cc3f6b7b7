"""The behaviour topic: batch reads of a consumer dump and streaming reads.

A record is identified by ``(topic_partition, msg_offset)``.  A dump may
hold a record more than once (consumer replays); such copies are equal in
every column, so keeping one row per identity is exact.  A producer retry
is a new record with a new offset and is kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.events import utc_date
from reelstats.sources.tables import dealt_out

TOPIC_SCHEMA = ("topic_partition INT, msg_offset BIGINT, msg_time TIMESTAMP, "
                "raw_json STRING")
RECORD_KEY = ["topic_partition", "msg_offset"]


def once_per_record(records: DataFrame, count: int | None = None) -> DataFrame:
    """One row per ``(topic_partition, msg_offset)``.

    Records are dealt out by their identity first and sorted only then, in
    parts of bounded size: a file may be one large split, which a single task
    would otherwise sort as a whole.  With their ``count`` the number of parts
    follows it; otherwise it is the session's.  Callers parse and project first
    so only narrow rows cross the shuffle.
    """
    dealt = records.repartition(*RECORD_KEY) if count is None else dealt_out(records, count, *RECORD_KEY)
    return dealt.dropDuplicates(RECORD_KEY)


def parse_day(day: str) -> dt.date:
    """Validate a run date given as ``yyyy-MM-dd``."""
    return dt.date.fromisoformat(day)


def day_bounds(day: str) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime.combine(parse_day(day), dt.time(), tzinfo=dt.timezone.utc)
    return start, start + dt.timedelta(days=1)


def day_extract(records: DataFrame, day: str) -> DataFrame:
    """Records whose ``msg_time`` lies in ``[day 00:00, day+1 00:00)`` UTC.

    The bounds are literals, so the range reaches the Parquet scan as a
    pushed filter.  Nothing is parsed or dropped; copies are removed.
    """
    start, end = day_bounds(day)
    picked = records.where((F.col("msg_time") >= F.lit(start)) & (F.col("msg_time") < F.lit(end)))
    return once_per_record(picked.select(*RECORD_KEY, "msg_time", "raw_json"))


def msg_date(records: DataFrame) -> Column:
    """UTC date of ``msg_time``, ``yyyy-MM-dd``: the run date of a record."""
    return utc_date(records["msg_time"])


def topic_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                      files: str | None = None) -> DataFrame:
    """Topic records arriving as Parquet files in ``path``, or in one file of that name.

    ``files`` narrows the names taken.  A path that does not exist is an
    error, not an empty stream.
    """
    spark.read.schema(TOPIC_SCHEMA).parquet(path)
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if files:
        reader = reader.option("pathGlobFilter", files)
    else:  # a stream takes a single file only by a pattern; this one matches the one name
        path = f"{path[:-1]}[{path[-1]}]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def topic_kafka_stream(spark: SparkSession, servers: str, topic: str = "user-behavior",
                       starting_offsets: str = "latest", **options: str) -> DataFrame:
    """The topic read from Kafka, shaped like the dump.

    Needs the Kafka connector on the classpath.  Values are decoded as UTF-8
    text; an empty record value stays null.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in options.items():
        reader = reader.option(key, value)
    return kafka_records(reader.load())


def topic_kafka_range(spark: SparkSession, servers: str, start: dt.datetime, end: dt.datetime,
                      topic: str = "user-behavior", **options: str) -> DataFrame:
    """The records of ``[start, end)`` by message time, read from Kafka as one batch.

    Kafka looks the two times up in each partition, so only the offsets between
    them are read.  A partition without a record since ``start`` gives none.
    Times need a time zone.  Needs the Kafka connector on the classpath.
    """
    if start.tzinfo is None or end.tzinfo is None:
        raise ValueError("start and end need a time zone")
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingTimestamp", str(round(start.timestamp() * 1000)))
              .option("startingOffsetsByTimestampStrategy", "latest")
              .option("endingTimestamp", str(round(end.timestamp() * 1000))))
    for key, value in options.items():
        reader = reader.option(key, value)
    return kafka_records(reader.load())


def kafka_records(frame: DataFrame) -> DataFrame:
    """Map Kafka's source columns onto the topic dump's columns."""
    return frame.select(
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("long").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("value").cast("string").alias("raw_json"),
    )
