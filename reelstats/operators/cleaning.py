"""Parsing raw lines into events and cleaning them into the detail layer.

All steps are narrow (map-only) column expressions, so they fuse into the
scan's whole-stage-codegen stage and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.events import (ACTIONS, parse_json_events, seconds_to_time, utc_date,
                                        valid_action)

DETAIL_COLUMNS = ["user_id", "video_id", "action", "event_ts", "event_time"]
DETAIL_SCHEMA = ("user_id INT, video_id STRING, action STRING, event_ts BIGINT, "
                 "event_time TIMESTAMP, event_date STRING")


def parse_events(lines: DataFrame, keep: list[str] | tuple[str, ...] = ("event_date",)) -> DataFrame:
    """Typed parse of ``raw_json`` into ``user_id, video_id, action, timestamp``.

    One row per input row; bad input gives nulls, never an error.  Columns
    named in ``keep`` are carried along after the four fields.
    """
    parsed = parse_json_events(lines, keep=keep)
    return parsed.select("user_id", "video_id", "action", "timestamp", *keep)


def clean(parsed: DataFrame, actions=ACTIONS) -> DataFrame:
    """Validity filter: a user and one of the actions, exact and case-sensitive.

    Null videos and null times stay; they are kept in the detail layer and
    show up in the quality report instead of disappearing.
    """
    return parsed.where(F.col("user_id").isNotNull() & valid_action(F.col("action"), actions))


def to_detail(events: DataFrame, run_date: Column | str | None = None,
              keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Detail rows: ``timestamp`` becomes ``event_ts`` and ``event_time``.

    ``run_date`` is the partition the rows count under (the run date, not
    the event's own day).  A literal string or a column may be given; by
    default the ``event_date`` column already on the rows is kept.
    """
    if run_date is None:
        date_col = F.col("event_date")
    elif isinstance(run_date, str):
        date_col = F.lit(run_date)
    else:
        date_col = run_date
    return events.select(
        F.col("user_id"), F.col("video_id"), F.col("action"),
        F.col("timestamp").alias("event_ts"),
        seconds_to_time(F.col("timestamp")).alias("event_time"),
        date_col.alias("event_date"), *keep)


def clean_lines(lines: DataFrame, run_date: Column | str | None = None,
                keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Raw ``raw_json`` lines to detail rows in one narrow pass."""
    carried = list(keep) + (["event_date"] if run_date is None else [])
    return to_detail(clean(parse_events(lines, keep=carried)), run_date, keep)


def by_event_day(detail: DataFrame) -> DataFrame:
    """Re-date detail rows by the event's own UTC day; the run date moves to ``run_date``."""
    return detail.select(*DETAIL_COLUMNS, utc_date(F.col("event_time")).alias("event_date"),
                         F.col("event_date").alias("run_date"))


# Reasons a raw line does not reach the detail layer, in the order checked.
DROP_REASONS = ("malformed", "no_user", "bad_action")


def drop_reason(parsed: DataFrame, actions=ACTIONS) -> Column:
    """First reason the daily cleaning drops a line, or null if it is kept.

    ``parsed`` comes from :func:`parse_json_events` (typed).
    """
    return (F.when(parsed["_parsed"].isNull(), F.lit("malformed"))
            .when(parsed["user_id"].isNull(), F.lit("no_user"))
            .when(~F.coalesce(valid_action(parsed["action"], actions), F.lit(False)),
                  F.lit("bad_action")))


# Reasons the live parse rejects a record, in the order checked.
LIVE_REJECT_REASONS = ("malformed", "bad_video", "bad_action", "bad_timestamp", "bad_user")


def live_reject_reason(parsed: DataFrame, require_user: bool = True) -> Column:
    """First reason the live parse cannot use a record, or null if it can.

    ``parsed`` comes from :func:`parse_json_events` with ``coerce=True``.
    """
    reason = (F.when(parsed["_parsed"].isNull(), F.lit("malformed"))
              .when(parsed["video_id"].isNull(), F.lit("bad_video"))
              .when(parsed["action"].isNull(), F.lit("bad_action"))
              .when(parsed["timestamp"].isNull(), F.lit("bad_timestamp")))
    if require_user:
        reason = reason.when(parsed["user_id"].isNull(), F.lit("bad_user"))
    return reason


def parse_live(records: DataFrame, keep: list[str] | tuple[str, ...] = (),
               require_user: bool = True) -> DataFrame:
    """Coercing parse of topic records; rows lacking required fields are dropped.

    Output: ``keep`` columns, then ``user_id, video_id, action, event_sec,
    event_time``.
    """
    parsed = parse_json_events(records, coerce=True, keep=keep)
    required = (F.col("video_id").isNotNull() & F.col("action").isNotNull()
                & F.col("timestamp").isNotNull())
    if require_user:
        required = required & F.col("user_id").isNotNull()
    return parsed.where(required).select(
        *keep, "user_id", "video_id", "action", F.col("timestamp").alias("event_sec"),
        F.timestamp_seconds(F.col("timestamp")).alias("event_time"))
