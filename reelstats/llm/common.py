"""Helpers that several corpus jobs share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from reelstats.session import shared_dir

#: Rows that a Python worker turns into results together; bounds the copies it holds.
ROWS = 2048
#: Hash ranges that a running total splits each group into, at least, and rows that a range of the largest may hold.
RANGES, RANGE_ROWS = 4096, 1 << 14


def utf8(column: str) -> Column:
    """The column's UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def checkpointed(frame: DataFrame) -> DataFrame:
    """The frame, computed once and kept in the shared checkpoint folder."""
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(frame.sparkSession))
    return frame.checkpoint(eager=True)


#: What this Python worker keeps from task to task, and what its present task has asked for.
_HELD: dict[tuple, object] = {}
_ASKED: set[tuple] = set()


def held(kind: Callable, *args):
    """``kind(*args)``, made once in a worker and kept as long as its tasks ask for it."""
    key = (kind, *args)
    _ASKED.add(key)
    if key not in _HELD:
        _HELD[key] = kind(*args)
    return _HELD[key]


def _begun(make: Callable[[], Callable]) -> Callable:
    """``make()``, after which the worker keeps only what that has asked for; workers outlive their jobs."""
    _ASKED.clear()
    step = make()
    for key in _HELD.keys() - _ASKED:
        del _HELD[key]
    return step


def map_rows(frame: DataFrame, make: Callable[[], Callable], schema: str | StructType) -> DataFrame:
    """Arrow batches through ``make()(columns) -> columns``, once made per task.

    The function gets a dict of Python lists by column name and returns one,
    with as many rows as it likes.
    """
    schema = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = _begun(make)
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, whole.num_rows, ROWS)):
            out = step({name: batch.column(i) for i, name in enumerate(batch.schema.names)})
            yield pa.RecordBatch.from_arrays(
                [x.cast(f.type) if isinstance(x, pa.Array) else pa.array(x, f.type)
                 for f, x in ((f, out[f.name]) for f in arrow)], schema=arrow)

    return frame.mapInArrow(run, schema)


def sampled(docs: DataFrame, most: int) -> DataFrame:
    """At most ``most`` documents, those whose ids have the lowest hashes, the same in every run.

    Only ids are ranked; their texts are read in a second pass.
    """
    order = F.xxhash64("doc_id", F.lit("sample"))
    ids = docs.select("doc_id").where("doc_id is not null").distinct().orderBy(order, "doc_id").limit(most)
    return docs.join(F.broadcast(ids), "doc_id", "left_semi")


def running_total(frame: DataFrame, group: str, value: str, order: list[str], alias: str,
                  count: int) -> DataFrame:
    """Add ``alias``: the sum of ``value`` over the earlier rows of the same ``group``.

    Rows are ordered by a hash of ``order``, which deals them out at random
    but alike in every run.  The hash range is cut into slices, more of them for
    more rows, the slices are summed per group, and each slice starts at the sum
    of those before it; a group of any size is thus spread over many tasks.
    ``count`` is the number of rows.  ``group`` must not be null.
    """
    ranges = max(RANGES, 1 << (count // RANGE_ROWS).bit_length())

    def sliced(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("_hash", F.xxhash64(*order))
        return rows.withColumn("_slice", F.pmod(F.shiftright("_hash", 64 - ranges.bit_length() + 1), F.lit(ranges)))

    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced(frame)
              .groupBy(group, "_slice").agg(F.sum(value).alias("_sum"))
              .select(group, "_slice", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    within = (Window.partitionBy(group, "_slice").orderBy("_hash", *order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (sliced(frame).join(starts, [group, "_slice"])
            .withColumn(alias, F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("_hash", "_slice", "_start"))
