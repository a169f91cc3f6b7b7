"""Queries over landed raw lines and the detail layer.

Each function takes a Spark session and the folder holding the input
tables (``ods_behavior``, ``event_detail``, ``behavior_topic`` as Parquet)
and returns a DataFrame.  Where a report is a warehouse layer, it is
written partitioned by date into a new warehouse below the shared folder
and returned as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.events import parse_json_events, seconds_to_time, utc_date
from reelstats.operators.cleaning import DETAIL_COLUMNS, by_event_day, clean_lines, drop_reason, parse_events
from reelstats.operators.metrics import (by_event_time_day, daily_summary, daily_summary_approx,
                                         site_totals, window_actions, window_pv_uv)
from reelstats.operators.ranking import leaderboard_presence as presence, top_n
from reelstats.plans.daily import DEFAULT_TOP, _new_warehouse, summary_rows, top_rows
from reelstats.session import new_run_dir
from reelstats.sources.tables import read_table
from reelstats.sources.topic import RECORD_KEY, day_extract, once_per_record
from reelstats.sources.warehouse import Warehouse

SUMMARY_OUT = ["event_date", "video_id", "pv", "uv", "like_count", "comment_count", "share_count"]
WINDOW_SECONDS = 10
WINDOW_TOP = 5


def _ods(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "ods_behavior")


def _detail(spark: SparkSession, tables: str) -> DataFrame:
    # Typed columns and no parsing: aggregated as read, without spreading.
    return spark.read.parquet(f"{tables.rstrip('/')}/event_detail.parquet")


def _topic(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "behavior_topic")


def parse_landed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Typed parse of every landed raw line; bad input gives nulls."""
    return parse_events(_ods(spark, tables))


def clean_landed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Landed raw lines of every run date cleaned into a detail layer."""
    wh = _new_warehouse(spark)
    wh.overwrite_present("detail", clean_lines(_ods(spark, tables)))
    return wh.read("detail").select(*DETAIL_COLUMNS, "event_date")


def detail_by_event_date(spark: SparkSession, tables: str) -> DataFrame:
    """Landed raw lines cleaned into detail dated by each event's own UTC day.

    Written partitioned by that day (rows without an event day go to the
    null partition); the run date is kept as a column.
    """
    out = new_run_dir(spark, "detail_by_event_date")
    detail = by_event_day(clean_lines(_ods(spark, tables)))
    detail.write.partitionBy("event_date").parquet(out)
    schema = ("user_id INT, video_id STRING, action STRING, event_ts BIGINT, event_time TIMESTAMP, "
              "run_date STRING, event_date STRING")
    return spark.read.schema(schema).parquet(out).select(*DETAIL_COLUMNS, "event_date", "run_date")


def daily_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Per run date and video: clicks, likes, comments, shares and exact users.

    Written as the summary layer, partitioned by run date.
    """
    wh = _new_warehouse(spark)
    wh.overwrite_present("summary", summary_rows(_detail(spark, tables)))
    return wh.read("summary").select(*SUMMARY_OUT)


def daily_metrics_by_event_date(spark: SparkSession, tables: str) -> DataFrame:
    """Daily per-video metrics under the UTC day of each event's own time."""
    return daily_summary(by_event_time_day(_detail(spark, tables))).select(*SUMMARY_OUT)


def daily_top_n(spark: SparkSession, tables: str, n: int = DEFAULT_TOP) -> DataFrame:
    """The ``n`` most-clicked videos of every run date, written as the top layer."""
    wh = _new_warehouse(spark)
    wh.overwrite_present("top", top_rows(daily_summary(_detail(spark, tables)), n))
    return wh.read("top").select("event_date", "rank", "video_id", "pv")


def daily_leaderboard(detail: DataFrame, n: int = DEFAULT_TOP) -> DataFrame:
    return top_n(daily_summary(detail), "event_date", n)


def leaderboard_presence(spark: SparkSession, tables: str, n: int = DEFAULT_TOP) -> DataFrame:
    """Per video: days in the daily top ``n``, best rank, first date, clicks then."""
    return presence(daily_leaderboard(_detail(spark, tables), n))


def daily_uv_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Per run date and video: exact clicks and an approximate user count."""
    return daily_summary_approx(_detail(spark, tables)).select(
        "event_date", "video_id", "pv", "uv_approx")


def daily_site_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Whole-site totals per run date."""
    return site_totals(_detail(spark, tables))


def _timed_clicks(detail: DataFrame) -> DataFrame:
    return detail.where((F.col("action") == "click") & F.col("video_id").isNotNull()
                        & F.col("event_time").isNotNull()).select("video_id", "user_id", "event_time")


def detail_window_pv_uv(spark: SparkSession, tables: str, width_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Clicks and exact distinct clickers per video in tumbling event-time windows."""
    return window_pv_uv(_timed_clicks(_detail(spark, tables)), width_seconds).select(
        "window_end", "video_id", "pv", "uv")


def detail_window_top_n(spark: SparkSession, tables: str, width_seconds: int = WINDOW_SECONDS,
                        n: int = WINDOW_TOP) -> DataFrame:
    """The ``n`` most-clicked videos of every tumbling event-time window."""
    counts = window_pv_uv(_timed_clicks(_detail(spark, tables)), width_seconds)
    return top_n(counts, "window_end", n)


def window_action_counts(spark: SparkSession, tables: str, width_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per video and window: rows of each action and distinct acting users."""
    detail = _detail(spark, tables)
    rows = detail.where(F.col("video_id").isNotNull() & F.col("event_time").isNotNull())
    return window_actions(rows, width_seconds).select(
        "window_end", "video_id", "clicks", "likes", "comments", "shares", "users")


def hourly_pv_uv(spark: SparkSession, tables: str) -> DataFrame:
    """Clicks and exact distinct clickers per video and UTC hour of event time.

    The hourly view of the live dashboard, from the detail layer: every
    click with a video and an event time counts, however late it arrived.
    """
    return detail_window_pv_uv(spark, tables, width_seconds=3600).withColumnRenamed("window_end", "hour_end")


def engagement_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Per run date and video with clicks: likes, comments and shares per click.

    Computed from the daily summary in the same aggregation; videos without
    a click have no rate and no row.
    """
    summary = daily_summary(_detail(spark, tables)).where(F.col("pv") > 0)
    return summary.select(
        "event_date", "video_id", "pv", "uv",
        (F.col("like_count") / F.col("pv")).alias("like_rate"),
        (F.col("comment_count") / F.col("pv")).alias("comment_rate"),
        (F.col("share_count") / F.col("pv")).alias("share_rate"))


def user_daily_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Per run date and user: events, clicks and distinct videos touched.

    Surfaces very active accounts.  The distinct count is planned as an
    aggregation on ``(date, user, video)`` first, so one account with a
    large share of all events still spreads over many tasks.
    """
    detail = _detail(spark, tables)
    return detail.groupBy("event_date", "user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("action") == F.lit("click")).alias("clicks"),
        F.count_distinct("video_id").alias("videos"))


# --- Data quality -------------------------------------------------------------

QUALITY_COLUMNS = ["event_date", "raw_rows", "malformed", "no_user", "bad_action", "detail_rows",
                   "null_video", "null_time", "other_day", "repeated_lines"]


def quality_report(lines: DataFrame) -> DataFrame:
    """Per run date: how raw lines fare in cleaning, and what dirt survives.

    Every line falls in one class (malformed, no_user, bad_action, detail
    row).  ``repeated_lines`` is rows minus distinct texts of the date, a
    null text counting as one value.  Equal texts fare alike, so lines are first
    folded by date and digest, and no text crosses an exchange.
    """
    parsed = parse_json_events(lines, keep=["event_date"])
    tagged = parsed.select(
        "event_date", F.unhex(F.sha2(F.col("_raw"), 256)).alias("digest"), drop_reason(parsed).alias("reason"),
        F.col("video_id").isNull().alias("no_video"), seconds_to_time(F.col("timestamp")).alias("event_time"))
    texts = (tagged.withColumn("day", utc_date(F.col("event_time")))
             .withColumn("no_time", F.col("event_time").isNull())
             .groupBy("event_date", "digest", "reason", "no_video", "no_time", "day")
             .agg(F.count(F.lit(1)).alias("n")))
    kept = F.col("reason").isNull()

    def rows(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return texts.groupBy("event_date").agg(
        F.sum("n").alias("raw_rows"),
        rows(F.col("reason") == "malformed").alias("malformed"),
        rows(F.col("reason") == "no_user").alias("no_user"),
        rows(F.col("reason") == "bad_action").alias("bad_action"),
        rows(kept).alias("detail_rows"),
        rows(kept & F.col("no_video")).alias("null_video"),
        rows(kept & F.col("no_time")).alias("null_time"),
        rows(kept & (F.col("day") != F.col("event_date"))).alias("other_day"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_lines")).select(*QUALITY_COLUMNS)


def failed_checks(report: DataFrame, max_rejected_percent: int = 10, max_repeated_percent: int = 10) -> DataFrame:
    """Run dates of a quality report that fail a check: a row per date and check."""
    rejected = F.col("malformed") + F.col("no_user") + F.col("bad_action")
    checks = F.array_compact(F.array(
        F.when(rejected * 100 > F.col("raw_rows") * int(max_rejected_percent), F.lit("rejected_lines")),
        F.when(F.col("repeated_lines") * 100 > F.col("raw_rows") * int(max_repeated_percent),
               F.lit("repeated_lines"))))
    return report.select("event_date", F.explode(checks).alias("failed_check"))


def export_checked(lines: DataFrame, wh: Warehouse, held: str, max_rejected_percent: int = 10,
                   max_repeated_percent: int = 10) -> DataFrame:
    """Write the per-video summary of the run dates that pass the checks; returns it.

    The dates held back go to a new table at ``held``, each with the checks it
    fails.  What ``wh`` holds of them from an earlier export is cleared.
    """
    report = quality_report(lines).checkpoint(eager=True)
    failed = failed_checks(report, max_rejected_percent, max_repeated_percent)
    failed.write.parquet(held)
    dates = [r[0] for r in report.select("event_date").collect()]
    stopped = [r[0] for r in failed.select("event_date").distinct().collect()]
    passing = lines.where(~F.col("event_date").isin(stopped))
    wh.overwrite_dates("summary", summary_rows(clean_lines(passing)), dates)
    return wh.read_dates("summary", dates).select(*SUMMARY_OUT)


def daily_checked_export(spark: SparkSession, tables: str) -> DataFrame:
    """Per-video summary of the landed run dates with few rejected and few repeated lines."""
    return export_checked(_ods(spark, tables), _new_warehouse(spark), new_run_dir(spark, "held-dates"))


def daily_quality_check(spark: SparkSession, tables: str) -> DataFrame:
    """Quality report of every landed run date, written per run date."""
    out = new_run_dir(spark, "quality_report")
    quality_report(_ods(spark, tables)).write.partitionBy("event_date").parquet(out)
    schema = ", ".join(f"{c} BIGINT" for c in QUALITY_COLUMNS[1:]) + ", event_date STRING"
    return spark.read.schema(schema).parquet(out).select(*QUALITY_COLUMNS)


def rejected_records(records: DataFrame) -> DataFrame:
    """Topic records the daily cleaning drops, once each, with the reason."""
    parsed = parse_json_events(records, keep=RECORD_KEY)
    tagged = parsed.select(*RECORD_KEY, drop_reason(parsed).alias("reason"),
                           F.col("_raw").alias("raw_json"))
    return once_per_record(tagged.where(F.col("reason").isNotNull()))


def message_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected topic records with their reason, written to a quarantine table."""
    out = new_run_dir(spark, "quarantine")
    rejected_records(_topic(spark, tables)).write.partitionBy("reason").parquet(out)
    schema = "topic_partition INT, msg_offset BIGINT, raw_json STRING, reason STRING"
    return spark.read.schema(schema).parquet(out).select(*RECORD_KEY, "reason", "raw_json")


def topic_day_extract(spark: SparkSession, tables: str, day: str = "2024-03-09") -> DataFrame:
    """One day's topic records by message time, as stored, once each."""
    return day_extract(_topic(spark, tables), day)
