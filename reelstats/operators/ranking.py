"""Top-N rankings.

``row_number`` over a partition followed by a filter on the rank is
planned by Spark as a ``WindowGroupLimit`` on both sides of the exchange:
each task keeps only its local top N per group before shuffling, so the
exchange carries at most N rows per group and task however many videos a
day or window holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(rows: DataFrame, group: str, n: int, score: str = "pv", item: str = "video_id") -> DataFrame:
    """Up to ``n`` rows per ``group``, ranked 1.. by ``score`` descending.

    Ties go to ``item`` ascending by code point, a null item last, so every
    ranking is fully determined.
    """
    order = Window.partitionBy(group).orderBy(F.col(score).desc(), F.col(item).asc_nulls_last())
    return (rows.select(group, item, score, F.row_number().over(order).alias("rank"))
            .where(F.col("rank") <= int(n))
            .select(group, F.col("rank").cast("int").alias("rank"), item, score))


def leaderboard_presence(top: DataFrame) -> DataFrame:
    """Per video over many daily leaderboards: days present, best rank,
    first date and summed clicks on those days."""
    return (top.groupBy("video_id")
            .agg(F.count(F.lit(1)).alias("days_in_top"),
                 F.min("rank").cast("int").alias("best_rank"),
                 F.min("event_date").alias("first_date"),
                 F.sum("pv").cast("long").alias("top_pv")))
