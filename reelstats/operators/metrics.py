"""Aggregations over detail rows and clicks.

Every metric set is one ``groupBy().agg()``: Spark aggregates partially
before the exchange, and a single exact ``count_distinct`` is rewritten to
group first by ``(keys, user_id)``.  That first exchange is keyed by the
user as well, so one very hot video is spread over many tasks instead of
landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.events import utc_date, window_end

SUMMARY_COLUMNS = ["pv", "uv", "like_count", "comment_count", "share_count"]


def _action_count(action: str):
    return F.count_if(F.col("action") == F.lit(action))


def daily_summary(detail: DataFrame, date_col: str = "event_date") -> DataFrame:
    """Per date and video: clicks (pv), distinct users over all actions (uv),
    likes, comments and shares.  A null video is a group of its own; counts
    are zero, never null."""
    return (detail.groupBy(F.col(date_col).alias("event_date"), "video_id")
            .agg(_action_count("click").alias("pv"),
                 F.count_distinct("user_id").alias("uv"),
                 _action_count("like").alias("like_count"),
                 _action_count("comment").alias("comment_count"),
                 _action_count("share").alias("share_count")))


def daily_summary_approx(detail: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Per date and video: exact clicks and a HyperLogLog++ distinct-user estimate.

    Only fixed-size sketches cross the exchange, so hot videos cost no more
    than cold ones.  ``relative_sd`` 0.02 keeps nearly every group within a
    few percent of the exact count.
    """
    return (detail.groupBy("event_date", "video_id")
            .agg(_action_count("click").alias("pv"),
                 F.greatest(F.approx_count_distinct("user_id", relative_sd), F.lit(1))
                 .cast("long").alias("uv_approx")))


def by_event_time_day(detail: DataFrame) -> DataFrame:
    """Detail rows re-dated by the UTC day of their event time.

    Rows with no event time, or one after 9999-12-31, have no such day and
    are left out.
    """
    day = utc_date(F.col("event_time"))
    return detail.select("user_id", "video_id", "action", day.alias("event_date")) \
        .where(F.col("event_date").isNotNull())


def with_window_end(rows: DataFrame, width_seconds: int = 10, time_col: str = "event_time") -> DataFrame:
    return rows.withColumn("window_end", window_end(F.col(time_col), width_seconds))


def window_pv_uv(clicks: DataFrame, width_seconds: int = 10) -> DataFrame:
    """Per tumbling window and video: clicks (pv) and distinct clickers (uv).

    ``clicks`` holds click rows with a video and an event time; every row
    counts, however late it was recorded.
    """
    return (with_window_end(clicks, width_seconds)
            .groupBy("window_end", "video_id")
            .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("uv")))


def window_actions(rows: DataFrame, width_seconds: int = 10) -> DataFrame:
    """Per tumbling window and video: rows of each action and distinct users."""
    return (with_window_end(rows, width_seconds)
            .groupBy("window_end", "video_id")
            .agg(_action_count("click").alias("clicks"), _action_count("like").alias("likes"),
                 _action_count("comment").alias("comments"), _action_count("share").alias("shares"),
                 F.count_distinct("user_id").alias("users")))


def site_totals(detail: DataFrame) -> DataFrame:
    """Whole-site totals per run date, including attribution gaps.

    ``other_day_rows`` counts rows whose event time falls on another UTC day
    than the run date.  Two distinct counts in one aggregate make Spark
    expand each row once per distinct column; the expansion is map-side and
    the groups are per date, so the exchange stays small.
    """
    own_day = utc_date(F.col("event_time"))
    return (detail.groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("events"),
                 _action_count("click").alias("pv"),
                 _action_count("like").alias("like_count"),
                 _action_count("comment").alias("comment_count"),
                 _action_count("share").alias("share_count"),
                 F.count_distinct("user_id").alias("users"),
                 F.count_distinct("video_id").alias("videos"),
                 F.count_if(F.col("video_id").isNull()).alias("null_video_rows"),
                 F.count_if(F.col("event_time").isNotNull()
                            & ~F.coalesce(own_day == F.col("event_date"), F.lit(False)))
                 .alias("other_day_rows")))
