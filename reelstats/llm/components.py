"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.common import checkpointed


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node but the roots; a root is the least node of its component.

    ``links`` has the columns ``a, b``.  Each round ties the larger neighbours
    of every node to its least one, then its smaller neighbours likewise, and
    ends when nothing moves; the number of rounds grows with the logarithm of
    a component's size.  Every round is checkpointed.
    """
    now = checkpointed(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .distinct())
    state = None
    while True:  # in every row of ``now``, a > b
        least = now.groupBy("a").agg(F.min("b").alias("least")).withColumnRenamed("a", "b")
        large = now.join(least, "b", "left").select("a", F.coalesce("least", "b").alias("b"))
        large = large.repartition("a").distinct()  # the next three steps need no further shuffle
        small = large.join(large.groupBy("a").agg(F.min("b").alias("least")), "a")
        small = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        now = checkpointed(small)
        last, state = state, now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == last:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
