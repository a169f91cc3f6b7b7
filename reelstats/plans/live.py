"""Live PV/UV and top-N computed from the topic in batch.

The live jobs count clicks per video in event-time windows and drop clicks
that arrive after their window closed (see :mod:`reelstats.operators.lateness`).
The functions here evaluate the same rules over a whole topic dump at
once, which serves three purposes:

* *replay*: exactly the rows the live job appends, for audits and tests;
* *backfill*: every click counted however late, to refill serving tables;
* *reconcile*: the windows where the two differ.

The Structured Streaming jobs in :mod:`reelstats.streaming.live` apply the
same column rules micro-batch by micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.events import parse_json_events, utc_date
from reelstats.functions.events import window_end as window_end_of
from reelstats.operators.cleaning import live_reject_reason, parse_live
from reelstats.operators.lateness import join_checked, judge_clicks, order_key, prefix_max_event
from reelstats.operators.ranking import top_n
from reelstats.session import new_run_dir
from reelstats.sources.serving import replace_rows
from reelstats.sources.tables import read_table
from reelstats.sources.topic import RECORD_KEY, once_per_record

WIDTH_SECONDS = 10
DELAY_SECONDS = 5
TOP = 5
DAY_SECONDS = 86400


def live_clicks(records: DataFrame, require_user: bool = True) -> DataFrame:
    """Click events of the live parse, copies of a record included.

    Copies share a stream position and so get the same lateness verdict;
    they are folded by the aggregations that follow, which group by the
    record identity first.
    """
    parsed = parse_live(records, keep=(*RECORD_KEY, "msg_time"), require_user=require_user)
    clicks = parsed.where(F.col("action") == F.lit("click"))
    return clicks.select(*RECORD_KEY, "user_id", "video_id", "event_sec",
                         order_key(clicks).alias("ord"))


def count_clicks(clicks: DataFrame, with_users: bool = True) -> DataFrame:
    """Per window and video: ``pv`` distinct records, ``uv`` distinct users.

    Grouped in steps: first by window, video, user and record identity,
    which folds copies and spreads a hot video over many tasks; then per
    user; then per video, where only small partial counts cross the
    exchange.
    """
    per_user_keys = ["window_end", "video_id"] + (["user_id"] if with_users else [])
    records = clicks.select(*per_user_keys, *RECORD_KEY).distinct()
    per_user = records.groupBy(*per_user_keys).agg(F.count(F.lit(1)).alias("n"))
    aggs = [F.sum("n").cast("long").alias("pv")]
    if with_users:
        aggs.append(F.count(F.lit(1)).alias("uv"))
    return per_user.groupBy("window_end", "video_id").agg(*aggs)


def replay_counts(records: DataFrame, width_seconds: int = WIDTH_SECONDS,
                  delay_seconds: int = DELAY_SECONDS, require_user: bool = True,
                  with_users: bool = True) -> DataFrame:
    """The rows a live job appends over the whole stream: closed windows,
    on-time clicks only."""
    judged = judge_clicks(live_clicks(records, require_user), width_seconds, delay_seconds)
    counted = judged.where(F.col("closed") & ~F.col("late"))
    return count_clicks(counted, with_users)


def backfill_counts(records: DataFrame, width_seconds: int = WIDTH_SECONDS,
                    require_user: bool = True, with_users: bool = True,
                    windows: DataFrame | None = None) -> DataFrame:
    """Every click counted, every window present, closed or not; only those of ``windows``, if given."""
    return recounted(live_clicks(records, require_user), width_seconds, with_users, windows)


def recounted(clicks: DataFrame, width_seconds: int = WIDTH_SECONDS, with_users: bool = True,
              windows: DataFrame | None = None) -> DataFrame:
    """Counts of all ``clicks`` by the window they fall in."""
    clicks = clicks.withColumn("window_end", _window_of(width_seconds))
    if windows is not None:
        clicks = join_checked(clicks, windows, "window_end", "left_semi")
    return count_clicks(clicks, with_users)


def _window_of(width_seconds: int) -> Column:
    return window_end_of(F.timestamp_seconds(F.col("event_sec")), width_seconds)


def rank_windows(counts: DataFrame, n: int = TOP) -> DataFrame:
    return top_n(counts, "window_end", n)


def late_clicks(records: DataFrame, width_seconds: int = WIDTH_SECONDS,
                delay_seconds: int = DELAY_SECONDS, slices: int | None = None) -> DataFrame:
    """Every click the live PV/UV job drops as late, with the watermark it met."""
    clicks = live_clicks(records, require_user=True).checkpoint(eager=True)  # parsed once for all passes
    judged = judge_clicks(clicks, width_seconds, delay_seconds)
    slices = slices or int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    picked = judged.select(*RECORD_KEY, "video_id", "user_id", "event_sec", "window_end", "ord", "late")
    # Copies of a click share its place in the stream and so what came before it.
    out = once_per_record(prefix_max_event(picked, slices, picked="late"))
    return out.select(
        *RECORD_KEY, "video_id", "user_id",
        F.timestamp_seconds(F.col("event_sec")).alias("event_time"), "window_end",
        F.timestamp_seconds(F.col("before_max") - F.lit(int(delay_seconds))).alias("watermark"))


def differing_windows(judged: DataFrame) -> DataFrame:
    """Closed windows whose live PV/UV differs from a count of all their clicks, from judged clicks.

    One aggregation counts both, on-time clicks for the live side; a video whose
    clicks were all late counts 0 there.
    """
    clicks = judged.where("closed").select("window_end", "video_id", "user_id", *RECORD_KEY, "late").distinct()
    per_user = clicks.groupBy("window_end", "video_id", "user_id").agg(
        F.count_if(~F.col("late")).alias("live"), F.count(F.lit(1)).alias("all"))
    both = per_user.groupBy("window_end", "video_id").agg(
        F.sum("live").cast("long").alias("live_pv"), F.count_if(F.col("live") > 0).alias("live_uv"),
        F.sum("all").cast("long").alias("batch_pv"), F.count(F.lit(1)).alias("batch_uv"))
    return both.where("live_pv != batch_pv OR live_uv != batch_uv")


def lag_profile(records: DataFrame, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """Per UTC hour of message time: how far event time trails arrival.

    ``lag`` is message time minus event time, in seconds, for every record
    the live parse keeps (once per record).  Reports the count, the share of
    clicks, approximate median and 99th percentile (0.01 % rank error), the
    largest lag, and how many records trail by more than the watermark
    delay — the ones a live job risks dropping.  Tune the delay from it.
    """
    events = once_per_record(parse_live(records, keep=(*RECORD_KEY, "msg_time"), require_user=False))
    lag = (F.unix_micros(F.col("msg_time")) / F.lit(1_000_000) - F.col("event_sec")).alias("lag")
    rows = events.select(F.date_trunc("hour", F.col("msg_time")).alias("hour"), "action", lag)
    return rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("action") == F.lit("click")).alias("clicks"),
        F.percentile_approx("lag", 0.5, 10_000).alias("lag_p50"),
        F.percentile_approx("lag", 0.99, 10_000).alias("lag_p99"),
        F.max("lag").alias("lag_max"),
        F.count_if(F.col("lag") > F.lit(float(delay_seconds))).alias("beyond_delay"))


def refill_pv_uv(records: DataFrame, serving: str) -> DataFrame:
    """Upsert the recounted PV/UV of all windows into the serving table at ``serving``; returns the table."""
    rows = backfill_counts(records).select("window_end", "video_id", "pv", "uv")
    return replace_rows(serving, rows, ["window_end", "video_id"])


def refill_top_n(records: DataFrame, serving: str, n: int = TOP) -> DataFrame:
    """Replace the rankings of all recounted windows in the serving table at ``serving``; returns the table."""
    rows = rank_windows(backfill_counts(records, require_user=False, with_users=False), n)
    return replace_rows(serving, rows, ["window_end"])


def repair_serving(records: DataFrame, missed: DataFrame, pv_uv: str, rankings: str, n: int = TOP) -> tuple[
        DataFrame, DataFrame]:
    """Put both serving tables right after the live jobs missed some records.

    ``records`` is the whole topic, ``missed`` the part that the jobs never read;
    ``pv_uv`` and ``rankings`` are the paths of the tables.  Windows in which a
    missed click falls are counted again from the whole topic and replace all
    their rows; other windows keep theirs.  The tables are those that live jobs fill,
    which may go on afterwards; windows still open there are theirs to write, so
    repair those once they have closed.  Returns both tables.
    """
    # Both tables are recounted from one parse; the first takes clicks with a user only.
    touched = live_clicks(missed, require_user=False).select("user_id", _window_of(WIDTH_SECONDS).alias("window_end"))
    touched = touched.groupBy("window_end").agg(F.count("user_id").alias("with_user")).checkpoint(eager=True)
    clicks = live_clicks(records, require_user=False)
    clicks = join_checked(clicks.withColumn("window_end", _window_of(WIDTH_SECONDS)), touched, "window_end").where(
        "with_user is not null").checkpoint(eager=True)
    counts = count_clicks(clicks.where("with_user > 0 and user_id is not null")).select("window_end", "video_id", "pv", "uv")
    ranks = rank_windows(count_clicks(clicks, with_users=False), n)
    return replace_rows(pv_uv, counts, ["window_end"]), replace_rows(rankings, ranks, ["window_end"])


FATES = ("rejected", "other_actions", "late_clicks", "counted_clicks", "open_clicks")


def record_fates(records: DataFrame, width_seconds: int = WIDTH_SECONDS,
                 delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """What the live PV/UV job makes of each topic record, one row per record.

    ``fate`` is one of ``FATES``.  Rejected records carry their ``reason`` and
    ``raw_json``, clicks the end of their window.
    """
    parsed = parse_json_events(records, coerce=True, keep=[*RECORD_KEY, "msg_time"])
    reason = live_reject_reason(parsed)
    tagged = once_per_record(parsed.select(
        *RECORD_KEY, "msg_time", "user_id", "video_id", "action", F.col("timestamp").alias("event_sec"),
        reason.alias("reason"), F.when(reason.isNotNull(), F.col("_raw")).alias("raw_json"))).checkpoint(eager=True)
    is_click = F.col("reason").isNull() & (F.col("action") == F.lit("click"))
    clicks = tagged.where(is_click)
    judged = judge_clicks(clicks.withColumn("ord", order_key(clicks)), width_seconds, delay_seconds)
    fate = (F.when(F.col("late"), "late_clicks").when(F.col("closed"), "counted_clicks").otherwise("open_clicks"))
    rest = tagged.where(~F.coalesce(is_click, F.lit(False))).withColumn(
        "fate", F.when(F.col("reason").isNotNull(), "rejected").otherwise("other_actions"))
    return judged.withColumn("fate", fate).select(*rest.columns, "window_end").unionByName(
        rest, allowMissingColumns=True)


def account_records(records: DataFrame, fates: str, serving: str) -> DataFrame:
    """Per UTC date of message time: deliveries, distinct records, and records by fate.

    Every record is written to a new table at ``fates`` with a folder for each
    fate, so rejected records and late clicks can be read on their own; the closed
    windows go to a new serving table at ``serving``.
    """
    spark = records.sparkSession
    rows = record_fates(records)
    rows.write.partitionBy("fate").parquet(fates)
    rows = spark.read.schema(rows.schema).parquet(fates)
    count_clicks(rows.where(F.col("fate") == "counted_clicks")).write.parquet(serving)
    deliveries = records.groupBy(utc_date(F.col("msg_time")).alias("msg_date")).agg(
        F.count(F.lit(1)).alias("deliveries"))
    by_fate = rows.groupBy(utc_date(F.col("msg_time")).alias("msg_date")).agg(
        F.count(F.lit(1)).alias("records"), *[F.count_if(F.col("fate") == name).alias(name) for name in FATES])
    return deliveries.join(by_fate, "msg_date")


def _side_table(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows to a side table of their own and return it."""
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


# --- Queries over a folder of input tables ------------------------------------


def _topic(spark: SparkSession, tables: str) -> DataFrame:
    """Every record of the topic once; dealing them out by identity also spreads their parse over all tasks."""
    return once_per_record(read_table(spark, tables, "behavior_topic"))


def parse_events_coerced(spark: SparkSession, tables: str) -> DataFrame:
    """The live parse of every topic record it can use, once each."""
    parsed = parse_live(_topic(spark, tables), keep=RECORD_KEY, require_user=False)
    return once_per_record(parsed).select(*RECORD_KEY, "user_id", "video_id", "action", "event_time")


def live_parse_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Topic records the live PV/UV parse cannot use, with the first reason."""
    parsed = parse_json_events(_topic(spark, tables), coerce=True, keep=RECORD_KEY)
    tagged = parsed.select(*RECORD_KEY, live_reject_reason(parsed).alias("reason"),
                           F.col("_raw").alias("raw_json"))
    return _side_table(once_per_record(tagged.where(F.col("reason").isNotNull())), "rejected-records")


def replay_pv_uv(spark: SparkSession, tables: str) -> DataFrame:
    """Rows the live 10-second PV/UV job appends over the whole topic."""
    return replay_counts(_topic(spark, tables)).select("window_end", "video_id", "pv", "uv")


def replay_top_n(spark: SparkSession, tables: str) -> DataFrame:
    """Rankings the live 10-second top-5 job appends over the whole topic."""
    counts = replay_counts(_topic(spark, tables), require_user=False, with_users=False)
    return rank_windows(counts)


def replay_daily_pv_uv(spark: SparkSession, tables: str) -> DataFrame:
    """Rows the live daily PV/UV job appends: closed UTC days."""
    return replay_counts(_topic(spark, tables), width_seconds=DAY_SECONDS).select(
        "window_end", "video_id", "pv", "uv")


def replay_daily_top_n(spark: SparkSession, tables: str) -> DataFrame:
    """Rankings the live daily top-5 job appends: closed UTC days."""
    counts = replay_counts(_topic(spark, tables), width_seconds=DAY_SECONDS,
                           require_user=False, with_users=False)
    return rank_windows(counts)


def arrival_lag_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per hour of arrival: event-time lag percentiles and records beyond the delay."""
    return lag_profile(_topic(spark, tables))


def late_click_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Clicks the live PV/UV job drops as late, with the watermark they met."""
    return _side_table(late_clicks(_topic(spark, tables)), "late-clicks")


def live_backfill_pv_uv(spark: SparkSession, tables: str) -> DataFrame:
    """10-second PV/UV from the topic with every click counted."""
    return refill_pv_uv(_topic(spark, tables), new_run_dir(spark, "serving-pv-uv"))


def live_backfill_top_n(spark: SparkSession, tables: str) -> DataFrame:
    """10-second top 5 from the topic with every click counted."""
    return refill_top_n(_topic(spark, tables), new_run_dir(spark, "serving-top-n"))


def stream_batch_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Windows closed live whose live PV/UV differs from the full recount."""
    clicks = live_clicks(_topic(spark, tables)).checkpoint(eager=True)  # parsed once for all passes
    return differing_windows(judge_clicks(clicks, WIDTH_SECONDS, DELAY_SECONDS))


def live_record_accounting(spark: SparkSession, tables: str) -> DataFrame:
    """Per date: topic records rejected, not clicks, late, counted, or in a window still open."""
    run = new_run_dir(spark, "record-accounting")
    return account_records(read_table(spark, tables, "behavior_topic"), f"{run}/fates", f"{run}/serving")
