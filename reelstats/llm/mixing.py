"""Mixing sources to target weights, exactly and alike in every run.

The documents of each source are ordered by a hash, and each takes its place
on the source's line of words: a distributed prefix sum of their sizes.  The
mix takes whole rounds of the source while its budget lasts and cuts the line
at the rest, so a source gives exactly its budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.common import checkpointed, map_rows, running_total, utf8

#: What separates words: space, tab, line breaks, vertical tab and form feed.
BLANKS = r"[ \t\n\x0B\f\r]"
WORD = r"[^ \t\n\x0B\f\r]+"
#: Sources whose cuts, one short row each, are sent to every task; those of more sources are joined by a shuffle.
BROADCAST_SOURCES = 100_000


def with_sizes(rows: DataFrame) -> DataFrame:
    """Replace the column ``body`` by ``size``, its number of words."""
    def make():
        def step(batch):
            return batch | {"size": [len(x.split()) for x in batch["body"].to_pylist()]}
        return step

    return map_rows(rows, make, rows.drop("body").schema.add("size", "long"))


def source_budgets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_id, source_size, target`` for every source.

    Sources in code point order, null last, weigh ``weights`` in turn and
    share ``share`` times all words.  A target ends at ``most`` times its
    source; what is over goes to the others by weight.  With the sources in
    order of the level at which they fill up, the level that the others reach
    is the highest that the words left give any of them.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.col("source_id"), F.lit(len(weights))) + 1).cast("int"))
    limits = (sources.withColumn("source_id", F.row_number().over(order).cast("long") - 1)
              .withColumn("_weight", weight).withColumn("_limit", F.col("source_size") * F.lit(float(most))))
    filling = Window.orderBy(F.col("_limit") / F.col("_weight"), "source_id")
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    full = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * F.lit(float(share))
              - F.coalesce(F.sum("_limit").over(full), F.lit(0.0))) / F.sum("_weight").over(rest))
    return (limits.withColumn("_level", level)
            .select("source", "source_id", "source_size",
                    F.least("_limit", F.col("_weight") * F.max("_level").over(everything)).alias("target")))


def in_line(sizes: DataFrame, order: list[str], weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
            most: float = 2.0) -> DataFrame:
    """Add ``source_size, target, rounds, cut, before`` to rows with ``source, size``.

    The mix takes all of a source ``rounds`` times and then its first ``cut``
    words; ``before`` is where on that line the row begins.  ``sizes`` should
    be checkpointed and narrow.
    """
    budgets = checkpointed(source_budgets(sizes, weights, share, most))
    joined = sizes.join(budgets.withColumnRenamed("source", "_source"),
                        F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    words = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    return (running_total(joined, "source_id", "size", order, "before", sizes.count())
            .withColumn("rounds", rounds).withColumn("cut", words - F.col("rounds") * F.col("source_size")))


def mix_sizes(docs: DataFrame, **options) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` of every document.

    ``taken`` counts the words that the mix takes of it, repeats included:
    whole rounds, then the words up to the cut.  A document without words
    gives none.
    """
    sizes = checkpointed(with_sizes(docs.select("doc_id", "source", utf8("text").alias("body"))))
    taken = F.col("rounds") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), F.col("cut") - F.col("before")))
    return (in_line(sizes, ["doc_id", "size"], **options).withColumn("taken", taken.cast("long"))
            .select("doc_id", "size", "source_size", "target", "taken"))


def cuts(docs: DataFrame, **options) -> DataFrame:
    """``source, rounds, cut_place, cut_words`` of each source with words.

    The mix takes all its documents ``rounds`` times, those before
    ``cut_place`` once more, and ``cut_words`` words of the one that is there.
    Copies of one document are in the same place and share the words left.
    """
    rows = docs.select("source", F.xxhash64("doc_id", "text").alias("digest"), utf8("text").alias("body"))
    lined = in_line(checkpointed(with_sizes(rows)), ["digest"], **options)
    return (lined.groupBy("source", "digest", "rounds", "cut")
            .agg(F.min("before").alias("before"), F.sum("size").alias("sum"), F.count("*").alias("copies"))
            .where("before <= cut and cut < before + sum")
            .select("source", "rounds", place(F.col("digest")).alias("cut_place"),
                    F.floor((F.col("cut") - F.col("before")) / F.col("copies")).cast("int").alias("cut_words")))


def place(digest: Column) -> Column:
    """A number that grows along a source's line, which running totals follow by unsigned hashes."""
    return F.xxhash64(digest).bitwiseXOR(F.lit(-1 << 63))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves, in the columns of ``docs``.

    A document that the mix takes more than once appears as often.  The one at
    the cut of its source ends after the words taken, with ``n_chars`` to
    match; if it has copies, each gives an equal number of these words, so up
    to a word for each copy is left out.  Documents without words, or beyond
    the cut, do not appear.  Only hashes and sizes are sorted; whole texts
    stay in the tasks that read them.
    """
    found = checkpointed(cuts(docs, **options).withColumnRenamed("source", "_source"))
    if found.count() <= BROADCAST_SOURCES:
        found = F.broadcast(found)
    rows = docs.where(F.col("text").rlike(WORD)).select(
        F.struct("*").alias("row"), F.col("source").alias("source"), place(F.xxhash64("doc_id", "text")).alias("place"))
    # Null stands for a whole text, a number for the words of one that is cut.
    whole = F.expr("array_repeat(cast(null as int), cast(rounds + if(place < cut_place, 1, 0) as int))")
    part = F.expr("if(place = cut_place and cut_words > 0, array(cut_words), cast(array() as array<int>))")
    copies = (rows.join(found, F.col("source").eqNullSafe(F.col("_source")))
              .select("row", F.explode(F.concat(whole, part)).alias("words")))
    begun = F.array_join(F.slice(F.regexp_extract_all("row.text", F.lit(f"({BLANKS}*{WORD})"), F.lit(1)),
                                 F.lit(1), F.col("words")), "")
    copies = copies.withColumn("text", F.when(F.col("words").isNull(), F.col("row.text")).otherwise(begun))
    new = {"text": F.col("text"), "n_chars": F.when(F.col("words").isNull(), F.col("row.n_chars"))
           .otherwise(F.length("text")) if "n_chars" in docs.columns else None}
    return copies.select(*[new[f.name].cast(f.dataType).alias(f.name) if f.name in new
                           else F.col("row").getField(f.name).alias(f.name) for f in docs.schema])
