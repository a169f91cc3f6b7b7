"""How users behave over time: visits, return visits, and what follows a click.

All read the detail layer (``event_detail``).  None of them sorts or gathers the
raw events of one user or video: events are first folded to small rows, so an
account or video with a large share of all events is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions.events import utc_date, window_index
from reelstats.operators.ranking import top_n
from reelstats.sources.tables import read_table

SESSION_BREAK_SECONDS = 1800
# First second of the year 10000; later times come from timestamps in other units.
CALENDAR_END = 253402300800


def funnel(detail: DataFrame) -> DataFrame:
    """Per clicked video: distinct clickers, and those who then liked, commented or shared.

    An action counts at or after the user's own first click on the video.  Any
    such action exists exactly if the user's *last* one is late enough, so one
    row per video and user with four times decides it.  Rows without a video or
    an event time are left out.
    """
    def when(action: str):
        return F.when(F.col("action") == F.lit(action), F.col("event_time"))

    per_user = (detail.where(F.col("video_id").isNotNull() & F.col("event_time").isNotNull())
                .groupBy("video_id", "user_id")
                .agg(F.min(when("click")).alias("clicked"), F.max(when("like")).alias("liked"),
                     F.max(when("comment")).alias("commented"), F.max(when("share")).alias("shared"))
                .where(F.col("clicked").isNotNull()))
    after = {name: F.coalesce(F.col(name) >= F.col("clicked"), F.lit(False))
             for name in ("liked", "commented", "shared")}
    return per_user.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("clickers"),
        F.count_if(after["liked"]).alias("likers"),
        F.count_if(after["commented"]).alias("commenters"),
        F.count_if(after["shared"]).alias("sharers"),
        F.count_if(after["liked"] | after["commented"] | after["shared"]).alias("engaged"))


def retention(detail: DataFrame) -> DataFrame:
    """Per first active run date and days since: users of that cohort active then.

    A user has at most one row per run date once repeats are folded, so the
    window over a user stays small.
    """
    active = detail.select("user_id", "event_date").distinct()
    first = F.min("event_date").over(Window.partitionBy("user_id"))
    days = F.datediff(F.to_date("event_date"), F.to_date("cohort_date"))
    counts = (active.withColumn("cohort_date", first)
              .groupBy("cohort_date", days.alias("days_since")).agg(F.count(F.lit(1)).alias("users")))
    # Everyone of a cohort is active on day 0.
    everyone = F.max(F.when(F.col("days_since") == 0, F.col("users"))).over(Window.partitionBy("cohort_date"))
    return counts.withColumn("cohort_users", everyone)


def sessions(detail: DataFrame, break_seconds: int = SESSION_BREAK_SECONDS) -> DataFrame:
    """Visits of each user: events with no more than ``break_seconds`` between neighbours.

    Time is cut into slots as long as the break.  Events of a user within one
    slot always belong together, so only the first and last time of each slot
    need to be compared in order: at most 48 rows a day and user for 30 minutes.
    Events without a time, or with one after the year 9999, are left out.
    """
    slot = window_index(F.unix_seconds("event_time"), int(break_seconds))
    timed = detail.where(F.col("event_time") < F.timestamp_seconds(F.lit(CALENDAR_END)))
    parts = timed.groupBy("user_id", slot.alias("slot"), "video_id").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("action") == F.lit("click")).alias("clicks"))
    slots = parts.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    opens = F.when(F.coalesce(pause > F.lit(int(break_seconds) * 1_000_000), F.lit(True)), F.col("first"))
    slots = slots.withColumn("opens", opens).select(
        "user_id", "slot", F.last("opens", ignorenulls=True).over(order).alias("session_start"))
    return parts.join(slots, ["user_id", "slot"]).groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("events").alias("events"), F.sum("clicks").alias("clicks"),
        F.count_distinct("video_id").alias("videos"))


# --- Queries over a folder of input tables ------------------------------------


def engagement_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Per video: how many of its clickers went on to like, comment on or share it."""
    return funnel(read_table(spark, tables, "event_detail"))


def user_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Of the users first active on a date, how many are active again, by days since."""
    return retention(read_table(spark, tables, "event_detail"))


def user_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's visits, cut where more than 30 minutes pass without an event."""
    return sessions(read_table(spark, tables, "event_detail"))


def active_users(spark: SparkSession, tables: str) -> DataFrame:
    """Users active on each run date, in the 7 dates and in the 28 dates that end with it.

    A date's users are kept as bitmaps of 32,768 ids, which merge over dates by a
    bitwise or; no user is counted, sorted or sent for each date again.
    """
    detail = read_table(spark, tables, "event_detail")
    daily = detail.groupBy("event_date", F.bitmap_bucket_number("user_id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("users"))
    dates = detail.select("event_date").distinct().withColumnRenamed("event_date", "end")
    aged = daily.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(27)))).withColumn(
        "end", F.date_add(F.to_date("event_date"), F.col("age")).cast("string"))
    merged = (aged.join(F.broadcast(dates), "end").groupBy("end", "bucket")  # a row for each date
              .agg(*[F.bitmap_count(F.bitmap_or_agg(F.when(F.col("age") < F.lit(days), F.col("users")))).alias(name)
                     for name, days in (("daily_users", 1), ("weekly_users", 7), ("monthly_users", 28))]))
    return merged.groupBy(F.col("end").alias("event_date")).agg(
        *[F.sum(name).cast("long").alias(name) for name in ("daily_users", "weekly_users", "monthly_users")])


def trending_videos(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The videos of each run date whose clicks grew most over their daily average of the week before."""
    detail = read_table(spark, tables, "event_detail")
    day = F.unix_date(F.to_date("event_date"))
    first = detail.agg(F.min(day).alias("first"))
    clicks = (detail.where("action = 'click' AND video_id IS NOT NULL").groupBy("event_date", "video_id")
              .agg(F.count(F.lit(1)).alias("pv")).withColumn("day", day))
    week = Window.partitionBy("video_id").orderBy("day").rangeBetween(-7, -1)
    grown = clicks.withColumn("week_pv", F.coalesce(F.sum("pv").over(week), F.lit(0)))
    # Sevenfold gains are whole numbers, so equal ones tie.
    grown = (grown.join(F.broadcast(first), F.col("day") >= F.col("first") + 7)
             .withColumn("sevenfold", F.col("pv") * 7 - F.col("week_pv")).where("sevenfold > 0"))
    order = Window.partitionBy("event_date").orderBy(F.desc("sevenfold"), "video_id")
    return grown.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= F.lit(n)).select(
        "event_date", "rank", "video_id", "pv", "week_pv", (F.col("sevenfold") / F.lit(7.0)).alias("gain"))


def next_videos(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The videos that most users click right after each video.

    Clicks are put in order within each user's day; the first click of the user's next
    day follows the last one, so a very active user is spread over as many tasks as days.
    """
    detail = read_table(spark, tables, "event_detail")
    day = utc_date(F.col("event_time"))
    clicks = (detail.where("action = 'click' AND video_id IS NOT NULL").withColumn("day", day).where("day IS NOT NULL")
              .select("user_id", "day", "event_time", "video_id").distinct())
    heads = clicks.groupBy("user_id", "day").agg(F.min(F.struct("event_time", "video_id")).alias("head"))
    later = heads.select("user_id", "day", F.lead("head.video_id").over(
        Window.partitionBy("user_id").orderBy("day")).alias("next_day_video"))
    within = Window.partitionBy("user_id", "day").orderBy("event_time", "video_id")
    steps = (clicks.withColumn("next_video_id", F.lead("video_id").over(within)).join(later, ["user_id", "day"])
             .withColumn("next_video_id", F.coalesce("next_video_id", "next_day_video"))
             .where("next_video_id != video_id"))
    users = (steps.select("video_id", "next_video_id", "user_id").distinct().groupBy("video_id", "next_video_id")
             .agg(F.count(F.lit(1)).alias("users")))
    return top_n(users, "video_id", n, score="users", item="next_video_id")
