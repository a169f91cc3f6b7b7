"""The daily warehouse: land, clean, summarise and rank run dates.

A run date ``D`` flows through the four layers of :class:`Warehouse`:

1. *land*: the day's topic records (by message time), once per record,
   replace the raw partition ``D``;
2. *clean*: raw lines of ``D`` are parsed and filtered into detail ``D``;
   every event counts under ``D`` whatever its own time;
3. *summarise*: per video clicks, likes, comments, shares and exact
   distinct users into summary ``D``;
4. *rank*: the ten most-clicked videos into top ``D``.

Each layer is written, then read back by partition for the next step, so a
stop between steps leaves finished layers that a rerun simply replaces.
Many dates are processed set-wise, one Spark job per layer, never one job
per date.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.events import user_text
from reelstats.operators.cleaning import clean_lines
from reelstats.operators.metrics import daily_summary
from reelstats.operators.ranking import top_n
from reelstats.sources.publishing import PublishedWarehouse
from reelstats.sources.tables import dealt_out, read_table
from reelstats.sources.topic import RECORD_KEY, day_extract, msg_date, once_per_record
from reelstats.sources.warehouse import LAYER_TABLES, Warehouse

STAGES = ("land", "clean", "summarise", "rank")
DEFAULT_TOP = 10


def _stages_until(stop_after: str | None) -> tuple[str, ...]:
    if stop_after is None:
        return STAGES
    return STAGES[: STAGES.index(stop_after) + 1]


def summary_rows(detail: DataFrame) -> DataFrame:
    return daily_summary(detail).select("video_id", "pv", "uv", "like_count", "comment_count",
                                        "share_count", "event_date")


def summary_of_stored(detail: DataFrame) -> DataFrame:
    """:func:`summary_rows` of rows in a warehouse, in tasks of bounded size.

    A task that counted users while it reads would keep nearly all rows of its files
    in memory, as few repeat.  The files tell how many rows there are without being read.
    """
    return summary_rows(dealt_out(detail, detail.count(), "event_date", "video_id", "user_id"))


def top_rows(summary: DataFrame, n: int = DEFAULT_TOP) -> DataFrame:
    return top_n(summary, "event_date", n).select("video_id", "pv", "rank", "event_date")


def run_day(wh: Warehouse, records: DataFrame, day: str, n: int = DEFAULT_TOP,
            stop_after: str | None = None) -> DataFrame:
    """Run the warehouse for one date from topic records; returns top ``day``.

    ``records`` is the topic (``topic_partition, msg_offset, msg_time,
    raw_json``); only records with a message time on ``day`` are used.
    ``stop_after`` ends the run after the named stage.
    """
    stages = _stages_until(stop_after)
    if stop_after is not None:
        # A full run writes all four layers; a partial one still leaves them in place.
        wh.create()
    if "land" in stages:
        lines = day_extract(records, day).select("raw_json")
        wh.overwrite_date("raw", lines, day)
    if "clean" in stages:
        detail = clean_lines(wh.read_date("raw", day), run_date=day)
        wh.overwrite_date("detail", detail, day)
    if "summarise" in stages:
        wh.overwrite_date("summary", summary_of_stored(wh.read_date("detail", day)), day)
    if "rank" in stages:
        wh.overwrite_date("top", top_rows(wh.read_date("summary", day), n), day)
    return leaderboard(wh, [day])


def land_records(wh: Warehouse, records: DataFrame, dates: Iterable[str] | None = None) -> list[str]:
    """Replace the raw partitions of the records' message dates.

    Each record lands once, under the UTC date of its message time.  Returns
    the dates landed.
    """
    counts = {r[0]: r[1] for r in records.groupBy(msg_date(records)).count().collect()}
    lines = once_per_record(records.select(*RECORD_KEY, "msg_time", "raw_json"), sum(counts.values()))
    lines = lines.select("raw_json", msg_date(lines).alias("event_date"))
    dates = sorted(d for d in (counts if dates is None else dates) if d is not None)
    wh.overwrite_dates("raw", lines.where(F.col("event_date").isin(dates)), dates)
    return dates


def append_records(wh: Warehouse, records: DataFrame) -> None:
    """Append topic records to the raw layer, unparsed, once per record.

    Each record lands as its ``raw_json`` text (null included) under the UTC
    date of its message time.  Rows already in the raw layer stay as they
    are, repeats included.
    """
    lines = once_per_record(records.select(*RECORD_KEY, "msg_time", "raw_json"), records.count())
    wh.append("raw", lines.select("raw_json", msg_date(lines).alias("event_date")))


def replace_detail(wh: Warehouse, raw: DataFrame) -> list[str]:
    """Replace the detail partitions of every run date in ``raw``.

    ``raw`` holds re-landed lines (``raw_json, event_date``); their dates'
    detail is cleaned afresh, dates whose lines all fail cleaning are
    cleared, and every other date keeps its rows.  Returns the dates
    replaced.
    """
    dates = sorted(r[0] for r in raw.select("event_date").distinct().collect() if r[0] is not None)
    wh.overwrite_dates("detail", clean_lines(raw), dates)
    return dates


def rebuild_dates(wh: Warehouse, dates: Iterable[str], n: int = DEFAULT_TOP,
                  raw: DataFrame | None = None) -> None:
    """Recompute detail, summary and top layers of landed dates, set-wise.

    Raw lines come from the warehouse's raw layer unless ``raw`` (columns
    ``raw_json, event_date``) is given, for example a raw layer kept
    elsewhere.
    """
    dates = sorted(set(dates))
    lines = wh.read_dates("raw", dates) if raw is None else raw.where(F.col("event_date").isin(dates))
    wh.overwrite_dates("detail", clean_lines(lines), dates)
    wh.overwrite_dates("summary", summary_of_stored(wh.read_dates("detail", dates)), dates)
    wh.overwrite_dates("top", top_rows(wh.read_dates("summary", dates), n), dates)


def backfill(wh: Warehouse, records: DataFrame, n: int = DEFAULT_TOP) -> list[str]:
    """Run every message date of the topic through all layers."""
    dates = land_records(wh, records)
    rebuild_dates(wh, dates, n)
    return dates


def publish_day(published: PublishedWarehouse, records: DataFrame, day: str, n: int = DEFAULT_TOP) -> DataFrame:
    """:func:`run_day` whose four layers readers see at once, when all are done; returns top ``day``."""
    run = published.new_run()
    run_day(run, records, day, n)
    published.publish(run, [day])
    return leaderboard(published, [day])


def publish_rebuild(published: PublishedWarehouse, dates: Iterable[str], n: int = DEFAULT_TOP) -> None:
    """:func:`rebuild_dates` from the published raw lines, which stay; readers see the other layers at once."""
    dates, run = sorted(set(dates)), published.new_run()
    rebuild_dates(run, dates, n, raw=published.read_dates("raw", dates))
    published.publish(run, dates, layers=("detail", "summary", "top"))


def leaderboard(wh: Warehouse | PublishedWarehouse, dates: Iterable[str]) -> DataFrame:
    """Stored top rows of the given dates, in rank order."""
    return (wh.read_dates("top", dates)
            .select("event_date", "rank", "video_id", "pv")
            .orderBy("event_date", "rank"))


def stored_contents(wh: Warehouse) -> DataFrame:
    """``table_name, event_date, stored_rows, clicks`` of every partition; raw lines have no count of clicks."""
    found = []
    for layer, clicks in {"raw": F.lit(None), "detail": F.count_if(F.col("action") == F.lit("click")),
                          "summary": F.sum("pv"), "top": F.sum("pv")}.items():
        found.append(wh.read(layer).groupBy("event_date").agg(
            F.count(F.lit(1)).alias("stored_rows"), (F.max(clicks) if layer == "raw" else clicks).cast("long").alias("clicks"))
            .select(F.lit(LAYER_TABLES[layer]).alias("table_name"), "event_date", "stored_rows", "clicks"))
    return reduce(DataFrame.unionByName, found)


def erased_lines(users: Iterable[int]) -> Column:
    """Whether a raw line is a JSON object whose ``user_id`` is one of the users, as a number or its digits in quotes."""
    users = sorted(set(map(int, users)))
    text, is_number = user_text(F.col("raw_json"))
    same = text.isin([str(u) for u in users]) | (text.rlike("[.eE]") & text.try_cast("double").isin([float(u) for u in users]) & is_number)
    return F.coalesce(same, F.lit(False))


def erase_users(wh: Warehouse, users: Iterable[int], n: int = DEFAULT_TOP) -> DataFrame:
    """Erase users from all layers; returns what each partition held before and holds now.

    Raw lines and detail rows of the users go.  Summary and leaderboard follow from
    the remaining detail of those dates; raw lines are not cleaned again.  Only dates
    that hold one of the users are written, and erasing again changes nothing.
    Columns: ``table_name, event_date, rows_before, rows_after, clicks_after``.
    """
    users = sorted(set(map(int, users)))
    before = stored_contents(wh).withColumnRenamed("stored_rows", "rows_before").drop("clicks").checkpoint(eager=True)
    raw, detail = wh.read("raw"), wh.read("detail")
    gone = {"raw": erased_lines(users), "detail": F.col("user_id").isin(users)}
    for layer, rows in (("raw", raw), ("detail", detail)):
        dates = [r[0] for r in rows.where(gone[layer]).select("event_date").distinct().collect()]
        if dates:
            wh.overwrite_dates(layer, wh.read_dates(layer, dates).where(~gone[layer]), dates)
        if dates and layer == "detail":
            wh.overwrite_dates("summary", summary_of_stored(wh.read_dates("detail", dates)), dates)
            wh.overwrite_dates("top", top_rows(wh.read_dates("summary", dates), n), dates)
    after = stored_contents(wh).withColumnRenamed("stored_rows", "rows_after").withColumnRenamed("clicks", "clicks_after")
    left = F.when(F.col("table_name") != F.lit(LAYER_TABLES["raw"]), F.coalesce("clicks_after", F.lit(0)))
    return before.join(after, ["table_name", "event_date"], "left").select(
        "table_name", "event_date", "rows_before", F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
        left.cast("long").alias("clicks_after"))


# --- Queries over a folder of input tables ------------------------------------

DEFAULT_RUN_DATE = "2024-03-09"


def _topic(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "behavior_topic")


def _new_warehouse(spark: SparkSession) -> Warehouse:
    from reelstats.session import new_run_dir
    return Warehouse(spark, new_run_dir(spark, "warehouse"))


def daily_warehouse_run(spark: SparkSession, tables: str, day: str = DEFAULT_RUN_DATE) -> DataFrame:
    """One daily run for ``day`` from the topic; returns that day's top 10."""
    wh = _new_warehouse(spark)
    return run_day(wh, _topic(spark, tables), day)


def daily_warehouse_retry(spark: SparkSession, tables: str, day: str = DEFAULT_RUN_DATE) -> DataFrame:
    """A run for ``day`` that stops after cleaning, then two full reruns.

    Returns summary ``day`` afterwards, which equals that of one clean run
    because every stage replaces its partition.
    """
    wh = _new_warehouse(spark)
    topic = _topic(spark, tables)
    run_day(wh, topic, day, stop_after="clean")
    run_day(wh, topic, day)
    run_day(wh, topic, day)
    return wh.read_date("summary", day).select(
        "event_date", "video_id", "pv", "uv", "like_count", "comment_count", "share_count")


def daily_warehouse_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Every message date of the topic through all layers; returns the summary layer."""
    wh = _new_warehouse(spark)
    dates = backfill(wh, _topic(spark, tables))
    return wh.read_dates("summary", dates).select(
        "event_date", "video_id", "pv", "uv", "like_count", "comment_count", "share_count")


def daily_warehouse_published(spark: SparkSession, tables: str, day: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The top 10 of every message date as readers see it while a rerun of ``day`` is half done.

    All dates of the topic are run and published; then a run of ``day`` stops after
    cleaning, and readers keep the last complete one.
    """
    from reelstats.session import new_run_dir
    published, topic = PublishedWarehouse(spark, new_run_dir(spark, "published")), _topic(spark, tables)
    run = published.new_run()
    published.publish(run, backfill(run, topic))
    run_day(published.new_run(), topic, day, stop_after="clean")
    return published.read("top").select("event_date", "rank", "video_id", "pv")


def warehouse_rebuild_from_landing(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild detail, summary and top of every date in a landed raw layer.

    The landed raw layer is ``ods_behavior``; the rebuilt layers go to a new
    warehouse.  Returns the top-10 layer.
    """
    wh = _new_warehouse(spark)
    raw = read_table(spark, tables, "ods_behavior")
    dates = [r[0] for r in raw.select("event_date").distinct().collect()]
    rebuild_dates(wh, dates, raw=raw)
    return leaderboard(wh, dates)
