"""Live window jobs on Structured Streaming.

Each micro-batch of topic records goes through ``foreachBatch``:

1. records that an earlier micro-batch took are left out, by partition and
   offset (:mod:`reelstats.streaming.seen`);
2. the clicks are judged with the exact per-record lateness rule, using the
   latest click time of earlier micro-batches and the stream order inside
   the batch (:func:`reelstats.operators.lateness.judge_clicks`);
3. what the on-time clicks add to their windows is written to the job's state
   folder;
4. the additions of all windows that the new latest click time closes are
   merged and added to the serving table, once.

What a micro-batch writes follows its own size, not that of the open windows;
every few batches, their additions are merged without the closed windows
(:mod:`reelstats.streaming.state`).  When a failed batch is run again, it rewrites
exactly what the first attempt wrote, and the streaming checkpoint (offsets
and commits) guarantees each batch is committed once: restarts neither lose
nor repeat serving rows.

Spark's own micro-batch watermark would accept clicks that arrive in the
same micro-batch as the click that closes their window; judging each
batch in stream order keeps the result independent of how the stream is
cut into micro-batches.

Per window and video the state has one row per distinct user (exact distinct
counts), one row (top N), or a fixed-size HyperLogLog sketch (approximate distinct
counts), in each of a few folders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats.operators.lateness import judge_clicks
from reelstats.operators.ranking import top_n
from reelstats.plans.live import live_clicks
from reelstats.sources.serving import replace_span
from reelstats.sources.topic import RECORD_KEY, topic_file_stream
from reelstats.streaming.seen import SeenRecords
from reelstats.streaming.state import MergedRuns, SavedTable

PV_UV = "pv_uv"
TOP_N = "top_n"
UV_APPROX = "uv_approx"

_STATE_COLUMNS = {
    PV_UV: "window_end TIMESTAMP, video_id STRING, user_id INT, n BIGINT",
    TOP_N: "window_end TIMESTAMP, video_id STRING, n BIGINT",
    UV_APPROX: "window_end TIMESTAMP, video_id STRING, n BIGINT, users BINARY",
}


class ParquetServing:
    """Serving table in Parquet.

    Windows that close go to folders by their time (:mod:`reelstats.sources.serving`),
    other rows of micro-batch ``b`` to ``batch_id=b``.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, rows: DataFrame, batch_id: int, closed: tuple[int | None, int] | None = None) -> None:
        """``rows`` are those of a micro-batch; ``closed`` says after and up to which second their windows end."""
        if closed:
            replace_span(self.path, rows, *closed)
        else:
            rows.write.mode("overwrite").parquet(f"{self.path}/batch_id={int(batch_id)}")

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        try:
            return spark.read.schema(schema).parquet(self.path)
        except AnalysisException:
            return spark.createDataFrame([], schema)


class JdbcServing:
    """Serving table in an external database, reached over JDBC.

    ``url``, ``table`` and ``properties`` (user, password, driver, ...) come
    from the caller.  Spark creates the table on first write if it is
    absent; ``create_options`` is appended to its ``CREATE TABLE`` (for
    example an engine and sort key).  Appends are at-least-once: a batch
    that fails after its insert and is run again inserts its rows again,
    so key the table on the window columns and let the database fold
    repeats where it can.
    """

    def __init__(self, url: str, table: str, properties: dict[str, str] | None = None,
                 create_options: str | None = None, batch_size: int = 10_000):
        self.url, self.table = url, table
        self.properties = dict(properties or {})
        self.create_options = create_options
        self.batch_size = batch_size

    def write(self, rows: DataFrame, batch_id: int, closed: tuple[int | None, int] | None = None) -> None:
        writer = rows.write.mode("append").option("batchsize", self.batch_size)
        if self.create_options:
            writer = writer.option("createTableOptions", self.create_options)
        writer.jdbc(self.url, self.table, properties=self.properties)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        return spark.read.jdbc(self.url, self.table, properties=self.properties)


@dataclass
class LiveWindowJob:
    """The live window job's per-micro-batch step, for ``foreachBatch``.

    ``kind`` is ``"pv_uv"`` (clicks and exact distinct clickers),
    ``"top_n"`` (the ``n`` most-clicked videos per window; user not
    required) or ``"uv_approx"`` (clicks and a sketch-based distinct count).
    """

    state_dir: str
    serving: ParquetServing | JdbcServing
    kind: str = PV_UV
    width_seconds: int = 10
    delay_seconds: int = 5
    n: int = 5
    sketch_lg_k: int = 12
    @property
    def require_user(self) -> bool:
        return self.kind != TOP_N

    def _fresh_state(self, counted: DataFrame) -> DataFrame:
        if self.kind == PV_UV:
            records = counted.select("window_end", "video_id", "user_id", *RECORD_KEY).distinct()
            return records.groupBy("window_end", "video_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
        records = counted.select("window_end", "video_id", "user_id", *RECORD_KEY).dropDuplicates(
            ["window_end", "video_id", *RECORD_KEY])
        if self.kind == TOP_N:
            return records.groupBy("window_end", "video_id").agg(F.count(F.lit(1)).alias("n"))
        return records.groupBy("window_end", "video_id").agg(
            F.count(F.lit(1)).alias("n"),
            F.hll_sketch_agg("user_id", self.sketch_lg_k).alias("users"))

    def _merge(self, state: DataFrame) -> DataFrame:
        if self.kind == PV_UV:
            return state.groupBy("window_end", "video_id", "user_id").agg(F.sum("n").alias("n"))
        if self.kind == TOP_N:
            return state.groupBy("window_end", "video_id").agg(F.sum("n").alias("n"))
        return state.groupBy("window_end", "video_id").agg(
            F.sum("n").alias("n"), F.hll_union_agg("users", True).alias("users"))

    def _emit(self, closed: DataFrame) -> DataFrame:
        if self.kind == PV_UV:
            return closed.groupBy("window_end", "video_id").agg(
                F.sum("n").cast("long").alias("pv"), F.count(F.lit(1)).alias("uv"))
        if self.kind == TOP_N:
            return top_n(closed.select("window_end", "video_id", F.col("n").cast("long").alias("pv")),
                         "window_end", self.n)
        return closed.select("window_end", "video_id", F.col("n").cast("long").alias("pv"),
                             F.greatest(F.hll_sketch_estimate("users"), F.lit(1)).cast("long")
                             .alias("uv_approx"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, self.state_dir.rstrip("/")
        seen = SeenRecords(f"{folder}/seen")
        latest = SavedTable(f"{folder}/latest", "max_sec BIGINT")
        open_windows = MergedRuns(f"{folder}/open", _STATE_COLUMNS[self.kind])
        prior_max = next((r[0] for r in latest.before(spark, batch_id).collect()), None)
        clicks = live_clicks(seen.fresh(batch, batch_id), require_user=self.require_user)
        clicks = clicks.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            new_max = clicks.agg(F.greatest(F.max("event_sec"), F.lit(prior_max).cast("long"))).first()[0]
            judged = judge_clicks(clicks, self.width_seconds, self.delay_seconds, prior_max)
            open_windows.add(self._fresh_state(judged.where(~F.col("late"))), batch_id)
        finally:
            clicks.unpersist()

        def ended(second: int | None):
            """Whether a window was closed once the latest click came at ``second``."""
            return F.lit(False) if second is None else F.unix_seconds("window_end") <= F.lit(second - int(self.delay_seconds))

        if new_max != prior_max:
            closing = open_windows.through(spark, batch_id).where(ended(new_max) & ~ended(prior_max))
            span = (None if prior_max is None else prior_max - int(self.delay_seconds), new_max - int(self.delay_seconds))
            self.serving.write(self._emit(self._merge(closing)), batch_id, span)
        open_windows.merge(spark, batch_id, lambda rows: self._merge(rows.where(~ended(new_max))))
        seen.remember(batch, batch_id)
        latest.save(spark.createDataFrame([(new_max,)], latest.schema), batch_id)

    def start(self, records: DataFrame, checkpoint: str, available_now: bool = False,
              processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
        """Start the job on a stream of topic records."""
        writer = records.writeStream.foreachBatch(self).option("checkpointLocation", checkpoint)
        if name:
            writer = writer.queryName(name)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()


SERVING_SCHEMAS = {
    PV_UV: "window_end TIMESTAMP, video_id STRING, pv BIGINT, uv BIGINT",
    TOP_N: "window_end TIMESTAMP, rank INT, video_id STRING, pv BIGINT",
    UV_APPROX: "window_end TIMESTAMP, video_id STRING, pv BIGINT, uv_approx BIGINT",
}


def run_until_caught_up(job: LiveWindowJob, records: DataFrame, checkpoint: str) -> None:
    """Process everything the source holds now, then stop."""
    query = job.start(records, checkpoint, available_now=True)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


# --- Queries over a folder of input tables ------------------------------------


def topic_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                 files: str | None = None) -> DataFrame:
    """Records of the topic table in ``folder``, be it one file or a folder of part files.

    With ``files``, the records of all files of such names in ``folder`` itself.
    """
    path = folder if files else f"{folder.rstrip('/')}/behavior_topic.parquet"
    return topic_file_stream(spark, path, max_files_per_trigger, files)


def run_live_job(spark: SparkSession, folder: str, kind: str, width_seconds: int = 10,
                 run_dir: str | None = None) -> DataFrame:
    """Run a live window job over the topic files of ``folder`` until caught up.

    State, checkpoint and serving table go below ``run_dir`` (a new folder
    below the shared folder by default).  Returns the serving table.
    """
    from reelstats.session import new_run_dir
    run_dir = run_dir or new_run_dir(spark, f"live-{kind}")
    job = LiveWindowJob(state_dir=f"{run_dir}/state", serving=ParquetServing(f"{run_dir}/serving"),
                        kind=kind, width_seconds=width_seconds)
    run_until_caught_up(job, topic_stream(spark, folder), f"{run_dir}/checkpoint")
    return job.serving.read(spark, SERVING_SCHEMAS[kind]).select(
        *[f.split(" ")[0] for f in SERVING_SCHEMAS[kind].split(", ")])


def live_pv_uv(spark: SparkSession, tables: str) -> DataFrame:
    """Live 10-second clicks and distinct clickers, closed windows only."""
    return run_live_job(spark, tables, PV_UV)


def live_top_n(spark: SparkSession, tables: str) -> DataFrame:
    """Live top 5 videos of every closed 10-second window."""
    return run_live_job(spark, tables, TOP_N)


def live_daily_pv_uv(spark: SparkSession, tables: str) -> DataFrame:
    """Live clicks and distinct clickers per closed UTC day."""
    return run_live_job(spark, tables, PV_UV, width_seconds=86400)


def live_daily_top_n(spark: SparkSession, tables: str) -> DataFrame:
    """Live top 5 videos of every closed UTC day."""
    return run_live_job(spark, tables, TOP_N, width_seconds=86400)


def live_uv_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Live 10-second clicks with a sketch-based distinct-clicker estimate."""
    return run_live_job(spark, tables, UV_APPROX)


# --- Regrouping by processing time ----------------------------------------------


def _rank_by_firing(n: int, serving: ParquetServing | JdbcServing):
    """``foreachBatch`` step: rank the window counts a micro-batch emits.

    All rows of one micro-batch share its processing time, so grouping by
    window end within the batch is the one-second processing-time regroup:
    each firing ranks the counts that reached it.
    """
    def rank(batch: DataFrame, batch_id: int) -> None:
        fired = batch.withColumn("fired_at", F.date_trunc("second", F.current_timestamp()))
        ranked = top_n(fired.withColumn("group", F.struct("window_end", "fired_at")), "group", n)
        serving.write(ranked.select(F.col("group.window_end").alias("window_end"), "rank", "video_id", "pv",
                                    F.col("group.fired_at").alias("fired_at")), batch_id)
    return rank


def _once_while_open(clicks: DataFrame, width: str, delay: str) -> DataFrame:
    """Each click once, with its ``window`` under Spark's watermark; copies share the window, so ids expire with it."""
    timed = clicks.withColumn("event_time", F.timestamp_seconds("event_sec")).withWatermark("event_time", delay)
    return timed.withColumn("window", F.window("event_time", width)).dropDuplicates([*RECORD_KEY, "window"])


def start_top_n_processing_time(records: DataFrame, serving: ParquetServing | JdbcServing,
                                checkpoint: str, width: str = "10 seconds", delay: str = "5 seconds",
                                n: int = 5, available_now: bool = False) -> StreamingQuery:
    """The live top N with Spark's own watermark and a processing-time regroup.

    Clicks (any user) are counted per video in event-time windows by Spark's
    watermarked streaming aggregation; each window's counts are emitted
    once, in append mode, when the watermark (latest click time of earlier
    micro-batches minus ``delay``) passes its end.  Each micro-batch's
    emitted counts are then ranked per window and firing time.  Unlike
    :class:`LiveWindowJob`, lateness is judged per micro-batch, so a click
    that shares a micro-batch with the click closing its window still counts.
    Replayed clicks count once; Spark keeps click ids until their window closes,
    after which a replayed click is late.
    """
    clicks = _once_while_open(live_clicks(records, require_user=False), width, delay)
    counts = (clicks
              .groupBy("window", "video_id")
              .agg(F.count(F.lit(1)).alias("pv"))
              .select(F.col("window.end").alias("window_end"), "video_id", "pv"))
    writer = (counts.writeStream.outputMode("append").foreachBatch(_rank_by_firing(n, serving))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def live_top_n_processing_time(spark: SparkSession, tables: str) -> DataFrame:
    """Top 5 per 10-second window, regrouped per firing as the live job fires it."""
    from reelstats.session import new_run_dir
    run = new_run_dir(spark, "live-top-n-processing-time")
    serving = ParquetServing(f"{run}/serving")
    query = start_top_n_processing_time(topic_stream(spark, tables), serving, f"{run}/checkpoint",
                                        available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return serving.read(spark, "window_end TIMESTAMP, rank INT, video_id STRING, pv BIGINT, "
                               "fired_at TIMESTAMP").select("window_end", "rank", "video_id", "pv", "fired_at")


# --- Spark's own watermark ------------------------------------------------------


def start_pv_uv_watermarked(records: DataFrame, path: str, checkpoint: str, width: str = "10 seconds",
                            delay: str = "5 seconds", available_now: bool = False) -> StreamingQuery:
    """Live PV/UV with Spark's watermarked aggregation, into a Parquet table.

    The plain Structured Streaming form of the job: one aggregation keeps each
    click once until its window closes, so a hot video's clicks spread over the
    state store's partitions.  All clicks of a window leave it in one micro-batch,
    which counts them per (window, video, user), then per (window, video), and
    writes a folder of its own, the same one if it runs again.  The
    watermark advances once per micro-batch; clicks that share a
    micro-batch with the click closing their window are still counted.
    Use :class:`LiveWindowJob` where the one-click-at-a-time rule matters.
    Replayed clicks count once; after their window has closed they are late.
    """
    clicks = live_clicks(records, require_user=True).withColumn("event_time", F.timestamp_seconds("event_sec"))
    once = (clicks.withWatermark("event_time", delay)
            .groupBy(F.window("event_time", width), "video_id", "user_id", *RECORD_KEY)
            .agg(F.count(F.lit(1)).alias("copies"))
            .select(F.col("window.end").alias("window_end"), "video_id", "user_id", *RECORD_KEY))
    serving = ParquetServing(path)

    def count(closed: DataFrame, batch_id: int) -> None:
        per_user = closed.groupBy("window_end", "video_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
        serving.write(per_user.groupBy("window_end", "video_id").agg(
            F.sum("n").cast("long").alias("pv"), F.count(F.lit(1)).alias("uv")), batch_id)

    writer = (once.writeStream.outputMode("append").foreachBatch(count)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def live_pv_uv_watermarked(spark: SparkSession, tables: str) -> DataFrame:
    """Live 10-second PV/UV with Spark's per-micro-batch watermark, run until caught up."""
    from reelstats.session import new_run_dir
    run = new_run_dir(spark, "live-pv-uv-watermarked")
    query = start_pv_uv_watermarked(topic_stream(spark, tables), f"{run}/out", f"{run}/checkpoint",
                                    available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return ParquetServing(f"{run}/out").read(spark, SERVING_SCHEMAS[PV_UV]).select("window_end", "video_id", "pv", "uv")
