"""Run dates whose warehouse layers change together.

A run writes its dates into folders of its own.  A small record, written last
and as one file, then names the run that readers see for each date and layer.
Until it is there they see the last complete run, also when a run stops between
two layers.

=====================================  =======================================
``<layer>/run=<run>/event_date=<d>``   rows, in the folders of :class:`Warehouse`
``published``                          ``number, event_date, layer, run``
=====================================  =======================================

Runs that no date names any more stay in place for readers that began earlier;
a retention rule on the folders should expire them.  Publish from one run at a
time: of two records with the same number, the greater run name counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.sources.topic import parse_day
from reelstats.sources.warehouse import LAYER_TABLES, Warehouse

RECORD_SCHEMA = "number BIGINT, event_date STRING, layer STRING, run STRING"


class WarehouseRun(Warehouse):
    """What one run writes: the four layers, seen by nobody else before they are published."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        super().__init__(spark, root)
        self.name = name

    def path(self, layer: str) -> str:
        return f"{super().path(layer)}/run={self.name}"


class PublishedWarehouse:
    """The layers below one root folder as their readers see them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.layers = Warehouse(spark, root)
        self.record_path = f"{self.layers.root}/published"

    def new_run(self) -> WarehouseRun:
        return WarehouseRun(self.spark, self.layers.root, uuid.uuid4().hex)

    def _records(self) -> DataFrame:
        try:
            return self.spark.read.schema(RECORD_SCHEMA).parquet(self.record_path)
        except AnalysisException:
            return self.spark.createDataFrame([], RECORD_SCHEMA)

    def number(self) -> int:
        """How many times something was published; give it to the reads of several layers to match them."""
        return self._records().agg(F.max("number")).first()[0] or 0

    def publish(self, run: WarehouseRun, dates: Iterable[str], layers: Iterable[str] = tuple(LAYER_TABLES)) -> int:
        """Show readers what ``run`` holds for ``dates``, in all ``layers`` at once; returns the record's number.

        A layer in which the run has no row for a date reads as empty there.  Other
        dates and layers stay as they are.
        """
        dates = sorted({str(parse_day(d)) for d in dates})
        number = self.number() + 1
        rows = []
        for layer in layers:
            held = set(run.dates(layer))
            rows += [(number, day, layer, run.name if day in held else None) for day in dates]
        if rows:
            self.spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(self.record_path)
        return number

    def _runs(self, layer: str, number: int | None) -> dict[str, str]:
        """The run that each date is read from: one row per date reaches the driver."""
        records = self._records().where(F.col("layer") == F.lit(layer))
        if number is not None:
            records = records.where(F.col("number") <= F.lit(number))
        last = records.groupBy("event_date").agg(F.max(F.struct("number", "run"))["run"].alias("run"))
        return {r["event_date"]: r["run"] for r in last.where(F.col("run").isNotNull()).collect()}

    def read(self, layer: str, number: int | None = None) -> DataFrame:
        """All published rows of a layer, or those published up to ``number``."""
        return self._read(layer, self._runs(layer, number))

    def read_dates(self, layer: str, dates: Iterable[str], number: int | None = None) -> DataFrame:
        """Published rows of the given run dates; no other folder is listed."""
        wanted = {str(parse_day(d)) for d in dates}
        return self._read(layer, {d: run for d, run in self._runs(layer, number).items() if d in wanted})

    def _read(self, layer: str, runs: dict[str, str]) -> DataFrame:
        schema, folder = self.layers.schema(layer), self.layers.path(layer)
        if not runs:
            return self.spark.createDataFrame([], schema)
        paths = [f"{folder}/run={run}/event_date={day}" for day, run in sorted(runs.items())]
        return self.spark.read.schema(schema).option("basePath", folder).parquet(*paths).select(*schema.names)
