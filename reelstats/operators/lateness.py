"""The live jobs' lateness rule, evaluated exactly on a batch of records.

The live jobs see records one at a time in stream order and keep a
watermark that trails the latest click's event time by ``delay``:

* a click is *late*, and dropped, if an earlier click had event time
  ``>= window_end + delay``;
* a window is *closed* once the latest click's event time is
  ``>= window_end + delay``.

Both questions reduce to one number per window: ``first(w)``, the stream
position of the first click with event time ``>= w + delay``.  A click of
window ``w`` is late iff it comes after ``first(w)``; ``w`` is closed iff
``first(w)`` exists.  Because window ends are multiples of the width,
``w + delay`` falls on the lattice ``k * width + delay``; so per shifted
bucket ``k`` (clicks with ``k * width + delay <= t < (k+1) * width +
delay``) take the earliest position, and ``first`` is the running minimum of
those over buckets in descending order.

The running minimum is computed in two levels, so no step holds more than
one day of buckets: within each day of buckets by a window function, and
across days over one row per day.  The bucket table has at most two rows
per window (one per shifted bucket, one per window holding clicks); it is
materialised, its size checked, and joined back by broadcast when small.

Exact prefix maxima (the watermark each late click met) are computed by a
range-partitioned sort: each task scans its slice of the stream order and
adds the largest event time of all earlier slices.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reelstats.functions.events import window_index

# The per-task scan below is shipped by value, so executors need only
# numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tables at most this long are broadcast; longer ones are shuffle-joined.
BROADCAST_ROWS = 2_000_000


def order_key(frame: DataFrame) -> Column:
    """Stream position of a record: message time, then partition, then offset."""
    return F.struct(frame["msg_time"], frame["topic_partition"], frame["msg_offset"])


def join_checked(big: DataFrame, small: DataFrame, on: str | list[str], how: str = "left",
                 max_rows: int | None = None) -> DataFrame:
    """Join, broadcasting ``small`` only after counting it.

    ``small`` is checkpointed first, so the join reads the counted rows
    without computing them again, and nothing stays cached.
    """
    small = small.checkpoint(eager=True)
    if small.count() <= (BROADCAST_ROWS if max_rows is None else max_rows):
        small = F.broadcast(small)
    return big.join(small, on, how)


def first_click_after(clicks: DataFrame, width_seconds: int, delay_seconds: int) -> DataFrame:
    """Per window index ``k``: ``first_after``, the earliest stream position of
    a click with event time ``>= (k + 1) * width + delay``, or null.

    ``clicks`` carries ``ord`` (stream position) and ``event_sec``.  Rows are
    produced for every window index that holds a click.
    """
    width, delay = int(width_seconds), int(delay_seconds)
    shifted = window_index(F.col("event_sec") - F.lit(delay), width)
    own = window_index(F.col("event_sec"), width)
    # Message time never falls within a partition, so the least time and the
    # least offset are those of one record: two plain minima, aggregated by
    # hash, leave a row per second and partition.
    seconds = clicks.groupBy("event_sec", "ord.topic_partition").agg(
        F.min("ord.msg_time").alias("msg_time"), F.min("ord.msg_offset").alias("msg_offset"))
    # One pass over the clicks serves both tables below.
    seconds = seconds.select("event_sec", F.struct("msg_time", "topic_partition", "msg_offset").alias("ord"))
    seconds = seconds.checkpoint(eager=True)
    firsts = seconds.groupBy(shifted.alias("k")).agg(F.min("ord").alias("first_ord"))
    # A window [k*w, (k+1)*w) asks for the bucket starting at (k+1)*w + delay;
    # such buckets may hold no click, so they are added as keys.
    asked = seconds.select((own + F.lit(1)).alias("k")).distinct()
    buckets = (firsts.unionByName(asked.withColumn("first_ord", F.lit(None).cast(firsts.schema["first_ord"].dataType)))
               .groupBy("k").agg(F.min("first_ord").alias("first_ord")))
    per_day = max(1, 86400 // width)
    buckets = buckets.withColumn("g", window_index(F.col("k"), per_day))
    within = Window.partitionBy("g").orderBy(F.col("k").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    buckets = buckets.withColumn("suffix", F.min("first_ord").over(within))
    days = buckets.groupBy("g").agg(F.min("first_ord").alias("day_min"))
    # One row per day that holds a click (a week of data: 7 rows); event
    # times are bounded to the calendar, so this ordered pass is too.
    later = Window.orderBy(F.col("g").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("g", F.min("day_min").over(later).alias("later_min"))
    joined = join_checked(buckets, days, "g")
    first = F.least(F.col("suffix"), F.col("later_min"))
    return joined.select((F.col("k") - F.lit(1)).alias("window_idx"), first.alias("first_after"))


def judge_clicks(clicks: DataFrame, width_seconds: int, delay_seconds: int,
                 prior_max: int | None = None) -> DataFrame:
    """Add ``window_idx``, ``window_end``, ``late`` and ``closed`` to each click.

    ``clicks`` carries ``ord`` and ``event_sec``; copies of a record get the
    same verdict, so they need not be removed first.  ``prior_max`` is the
    latest click time seen before these clicks (a stream's earlier
    micro-batches); it closes windows and makes clicks late like any
    earlier click.
    """
    width, delay = int(width_seconds), int(delay_seconds)
    first = first_click_after(clicks, width, delay)
    with_idx = clicks.withColumn("window_idx", window_index(F.col("event_sec"), width))
    judged = join_checked(with_idx, first, "window_idx")
    end_sec = (F.col("window_idx") + F.lit(1)) * F.lit(width)
    closed_before = (F.lit(int(prior_max)) >= end_sec + F.lit(delay)) if prior_max is not None \
        else F.lit(False)
    return judged.select(
        *clicks.columns, "window_idx",
        F.timestamp_seconds(end_sec).alias("window_end"),
        (closed_before | F.coalesce(F.col("ord") > F.col("first_after"), F.lit(False))).alias("late"),
        (closed_before | F.col("first_after").isNotNull()).alias("closed"))


def _prefix_in_slice(batches):
    """Per task: the picked rows with the largest earlier ``event_sec``, then one row with the task's largest."""
    import numpy as np
    import pandas as pd
    from pyspark import TaskContext

    slice_id, best = TaskContext.get().partitionId(), -1
    for pdf in batches:
        run = np.maximum.accumulate(np.append(best, pdf["event_sec"].to_numpy(dtype="int64")))
        best = int(run[-1])
        picked = pdf["picked"].to_numpy(dtype=bool)
        yield pdf[picked].assign(slice=slice_id, before=run[:-1][picked], slice_max=None)
    if best >= 0:
        yield pd.DataFrame({name: [None] for name in pdf.columns}).assign(
            picked=False, slice=slice_id, before=-1, slice_max=best)


def prefix_max_event(clicks: DataFrame, slices: int, picked: str | None = None) -> DataFrame:
    """``clicks`` with ``before_max``, the largest ``event_sec`` of all earlier clicks.

    ``clicks`` carries ``ord`` and ``event_sec``.  With ``picked``, a boolean
    column, only the rows where it holds are returned.  The stream order is
    cut into ``slices`` balanced ranges by a sampled range partitioning, so a
    burst of records at one instant is spread over several tasks.  Each task
    scans its range once in order and keeps the picked rows and its largest
    time; the latter (at most ``slices`` rows) are then combined across slices
    and broadcast back.
    """
    columns = [c for c in clicks.columns if c not in ("ord", picked)]
    flag = F.col(picked) if picked else F.lit(True)
    ordered = (clicks.select(*columns, flag.alias("picked"), "ord")
               .repartitionByRange(int(slices), "ord").sortWithinPartitions("ord").drop("ord"))
    schema = StructType([StructField(f.name, f.dataType) for f in ordered.schema]
                        + [StructField(name, LongType()) for name in ("slice", "before", "slice_max")])
    local = ordered.mapInPandas(_prefix_in_slice, schema).checkpoint(eager=True)
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    maxima = (local.where(F.col("slice_max").isNotNull())
              .select("slice", F.max("slice_max").over(earlier).alias("earlier_max")))
    out = local.where("picked").join(F.broadcast(maxima), "slice", "left")
    return out.select(*columns, F.greatest(F.expr("nullif(before, -1)"), F.col("earlier_max")).alias("before_max"))
