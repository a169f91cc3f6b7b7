"""Streaming landing, cleaning and daily summary of topic records.

Every record counts once, however late it or a replayed copy arrives: replays
are recognised by partition and offset (:mod:`reelstats.streaming.seen`), and no
watermark drops anything.  Each micro-batch writes folders of its own, which a
repeated attempt replaces, so restarts neither lose nor repeat records.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats.functions.events import utc_date
from reelstats.operators.cleaning import clean, parse_events, to_detail
from reelstats.operators.lateness import judge_clicks, order_key
from reelstats.sources.topic import RECORD_KEY, msg_date
from reelstats.streaming.live import topic_stream
from reelstats.streaming.seen import SeenRecords
from reelstats.streaming.state import MergedRuns, SavedTable

RAW_SCHEMA = "topic_partition INT, msg_offset BIGINT, raw_json STRING, event_date STRING, batch_id BIGINT"
DETAIL_SCHEMA = ("topic_partition INT, msg_offset BIGINT, user_id INT, video_id STRING, action STRING, "
                 "event_ts BIGINT, event_time TIMESTAMP, event_date STRING, batch_id BIGINT")


def raw_lines(records: DataFrame) -> DataFrame:
    """Records as raw-layer rows under the UTC date of their message time."""
    return records.select(*RECORD_KEY, "raw_json", msg_date(records).alias("event_date"))


def detail_rows(records: DataFrame) -> DataFrame:
    """Records parsed and cleaned like the daily run, under their message date."""
    parsed = parse_events(records.withColumn("event_date", msg_date(records)), keep=(*RECORD_KEY, "event_date"))
    return to_detail(clean(parsed), keep=RECORD_KEY).select(
        *RECORD_KEY, "user_id", "video_id", "action", "event_ts", "event_time", "event_date")


def start_batches(records: DataFrame, step, seen: SeenRecords, checkpoint: str,
                  available_now: bool = False) -> StreamingQuery:
    """Call ``step(new records, batch id)`` for every micro-batch, each record in one of them only."""
    def run(batch: DataFrame, batch_id: int) -> None:
        step(seen.fresh(batch, batch_id), batch_id)
        seen.remember(batch, batch_id)

    writer = records.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _start_layer(records: DataFrame, rows_of, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def write(fresh: DataFrame, batch_id: int) -> None:
        (rows_of(fresh).write.mode("overwrite").partitionBy("event_date")
         .parquet(f"{path}/batch_id={int(batch_id)}"))

    return start_batches(records, write, SeenRecords(f"{path}/_seen"), checkpoint, available_now)


def start_raw_landing(records: DataFrame, path: str, checkpoint: str,
                      available_now: bool = False) -> StreamingQuery:
    """Land every record once into a raw layer partitioned by message date."""
    return _start_layer(records, raw_lines, path, checkpoint, available_now)


def start_clean_detail(records: DataFrame, path: str, checkpoint: str,
                       available_now: bool = False) -> StreamingQuery:
    """Clean every record once into a detail layer partitioned by message date."""
    return _start_layer(records, detail_rows, path, checkpoint, available_now)


ACTION_COUNTS = (("click", "pv"), ("like", "like_count"), ("comment", "comment_count"),
                 ("share", "share_count"))
USER_KEY = ["event_date", "video_id", "user_id"]
COUNTS = [*[name for _, name in ACTION_COUNTS], "late_rows"]
DAY_SECONDS = 86400


def timed_rows(records: DataFrame) -> DataFrame:
    """Cleaned records with an event time, under the event's own UTC day, with their place in the stream."""
    rows = to_detail(clean(parse_events(records, keep=(*RECORD_KEY, "msg_time"))), run_date="", keep=(*RECORD_KEY, "msg_time"))
    return rows.where("event_time is not null").select(
        utc_date(F.col("event_time")).alias("event_date"), "video_id", "user_id", "action",
        F.col("event_ts").alias("event_sec"), order_key(rows).alias("ord"))


class DailySummaryStream:
    """A per (day, video) summary kept current by a streaming query, open days included.

    Without ``delay_seconds``, every record counts under its run date, as in the daily
    warehouse.  With it, records count under the event's own UTC day, and those that
    arrive after an event of ``delay_seconds`` or more beyond the end of that day are
    late: they are only counted as ``late_rows``.

    Each micro-batch adds its counts per day and video and its distinct (day, video,
    user) keys; the summary sums the counts and counts the distinct keys.  Work per
    micro-batch follows the batch, not the day, and additions are merged as the
    stream goes on (:mod:`reelstats.streaming.state`).
    """

    def __init__(self, root: str, delay_seconds: int | None = None):
        self.root, self.delay_seconds = root.rstrip("/"), delay_seconds
        self.counts = MergedRuns(f"{self.root}/counts", "event_date STRING, video_id STRING, "
                                 + ", ".join(f"{name} BIGINT" for name in COUNTS))
        self.users = MergedRuns(f"{self.root}/users", "event_date STRING, video_id STRING, user_id INT")
        self.latest = SavedTable(f"{self.root}/latest", "max_sec BIGINT")

    @staticmethod
    def _summed(counts: DataFrame) -> DataFrame:
        return counts.groupBy("event_date", "video_id").agg(*[F.sum(name).cast("long").alias(name) for name in COUNTS])

    def _append(self, fresh: DataFrame, batch_id: int) -> None:
        spark, latest = fresh.sparkSession, None
        kept = detail_rows(fresh).select(*USER_KEY, "action") if self.delay_seconds is None else timed_rows(fresh)
        kept = kept.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if self.delay_seconds is None:
                judged = kept.withColumn("late", F.lit(False))
            else:
                prior = next((r[0] for r in self.latest.before(spark, batch_id).collect()), None)
                latest = kept.agg(F.greatest(F.max("event_sec"), F.lit(prior).cast("long"))).first()[0]
                judged = judge_clicks(kept, DAY_SECONDS, self.delay_seconds, prior)
            self.counts.add(judged.groupBy("event_date", "video_id").agg(
                *[F.count_if(~F.col("late") & (F.col("action") == F.lit(a))).alias(c) for a, c in ACTION_COUNTS],
                F.count_if("late").alias("late_rows")), batch_id)
            self.users.add(judged.where(~F.col("late")).select(*USER_KEY).distinct(), batch_id)
        finally:
            kept.unpersist()
        self.counts.merge(spark, batch_id, self._summed)
        self.users.merge(spark, batch_id, DataFrame.distinct)
        self.latest.save(spark.createDataFrame([(latest,)], self.latest.schema), batch_id)

    def start(self, records: DataFrame, checkpoint: str, available_now: bool = False) -> StreamingQuery:
        return start_batches(records, self._append, SeenRecords(f"{self.root}/seen"), checkpoint, available_now)

    def summary(self, spark: SparkSession) -> DataFrame:
        """``event_date, video_id, pv, like_count, comment_count, share_count, late_rows, uv`` as they stand now."""
        last = self.latest.newest(spark)
        counts, users = [spark.createDataFrame([], runs.schema) if last is None else runs.through(spark, last)
                         for runs in (self.counts, self.users)]
        users = users.distinct().groupBy("event_date", "video_id").agg(F.count(F.lit(1)).alias("uv"))
        return counts.unionByName(users, allowMissingColumns=True).groupBy("event_date", "video_id").agg(
            *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in (*COUNTS, "uv")])


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


# --- Queries over a folder of input tables ------------------------------------


def stream_raw_landing(spark: SparkSession, tables: str) -> DataFrame:
    """Topic records landed by a stream into the raw layer, once each."""
    from reelstats.session import new_run_dir
    run = new_run_dir(spark, "stream-raw")
    _finish(start_raw_landing(topic_stream(spark, tables), f"{run}/raw", f"{run}/checkpoint",
                              available_now=True))
    return spark.read.schema(RAW_SCHEMA).parquet(f"{run}/raw").select(
        "event_date", *RECORD_KEY, "raw_json")


def stream_clean_detail(spark: SparkSession, tables: str) -> DataFrame:
    """Topic records cleaned by a stream into the detail layer, once each."""
    from reelstats.session import new_run_dir
    run = new_run_dir(spark, "stream-detail")
    _finish(start_clean_detail(topic_stream(spark, tables), f"{run}/detail", f"{run}/checkpoint",
                               available_now=True))
    return spark.read.schema(DETAIL_SCHEMA).parquet(f"{run}/detail").select(
        *RECORD_KEY, "user_id", "video_id", "action", "event_ts", "event_time", "event_date")


def stream_daily_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Daily per-video summary kept current by a stream of topic records."""
    from reelstats.session import new_run_dir
    run = new_run_dir(spark, "stream-daily")
    summary = DailySummaryStream(f"{run}/summary")
    _finish(summary.start(topic_stream(spark, tables), f"{run}/checkpoint", available_now=True))
    return summary.summary(spark).select("event_date", "video_id", "pv", "uv", "like_count",
                                         "comment_count", "share_count")


def stream_daily_metrics_late(spark: SparkSession, tables: str) -> DataFrame:
    """Per-video summary by event day kept current by a stream, with what came too late counted apart."""
    from reelstats.session import new_run_dir
    run = new_run_dir(spark, "stream-daily-late")
    summary = DailySummaryStream(f"{run}/summary", delay_seconds=5)
    _finish(summary.start(topic_stream(spark, tables), f"{run}/checkpoint", available_now=True))
    return summary.summary(spark).select("event_date", "video_id", "pv", "uv", "like_count", "comment_count",
                                         "share_count", "late_rows")
