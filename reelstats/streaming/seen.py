"""Which topic records a streaming job has already taken.

Consumers replay stretches of the topic, at times days later.  A record is
known by its partition and offset, so a job remembers those, not for how long
but as ranges without gaps.  Ranges of different micro-batches merge, so there are
as many as the offsets have gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.sources.topic import RECORD_KEY, once_per_record
from reelstats.streaming.state import SavedTable

# Offsets in one block; ranges are cut at its borders for the time of a join.
BLOCK = 65_536


def _block(offset: str):
    return F.floor(F.col(offset) / F.lit(BLOCK))


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """``topic_partition, first, last`` with ranges joined that touch or overlap."""
    earlier = Window.partitionBy("topic_partition").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("topic_partition").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0)
    begins = F.coalesce(F.col("first") > F.max("last").over(earlier) + F.lit(1), F.lit(True))
    return (ranges.withColumn("begins", begins).withColumn("run", F.count_if("begins").over(upto))
            .groupBy("topic_partition", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run"))


class SeenRecords:
    """Ranges of taken offsets below ``path``, written anew by every micro-batch.

    A micro-batch that runs again sees what earlier ones took, not itself; so it
    decides the same way each time.
    """

    def __init__(self, path: str):
        self.ranges = SavedTable(path, "topic_partition INT, first BIGINT, last BIGINT")

    def fresh(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's records that no earlier batch took, each once."""
        once = once_per_record(batch)
        if batch_id == 0:
            return once
        extent = batch.groupBy("topic_partition").agg(F.min("msg_offset").alias("low"), F.max("msg_offset").alias("high"))
        # Only the part of the ranges that the batch's offsets span is cut into blocks: none, unless it holds a replay.
        seen = (self.ranges.before(batch.sparkSession, batch_id).join(F.broadcast(extent), "topic_partition")
                .withColumns({"first": F.greatest("first", "low"), "last": F.least("last", "high")}).where("first <= last")
                .withColumn("block", F.explode(F.sequence(_block("first"), _block("last")))).alias("seen"))
        own = once.withColumn("block", _block("msg_offset")).alias("own")
        same = ((F.col("own.topic_partition") == F.col("seen.topic_partition"))
                & (F.col("own.block") == F.col("seen.block"))
                & F.col("own.msg_offset").between(F.col("seen.first"), F.col("seen.last")))
        return own.join(seen, same, "left_anti").drop("block")

    def remember(self, batch: DataFrame, batch_id: int) -> None:
        """Note the batch's offsets; call it when the batch's other results are written."""
        ids = batch.select(*RECORD_KEY).distinct().withColumn("block", _block("msg_offset"))
        place = F.row_number().over(Window.partitionBy("topic_partition", "block").orderBy("msg_offset"))
        own = (ids.withColumn("run", F.col("msg_offset") - place).groupBy("topic_partition", "block", "run")
               .agg(F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last")))
        before = self.ranges.before(batch.sparkSession, batch_id)
        self.ranges.save(merged_ranges(own.select(before.columns).unionByName(before)), batch_id)
