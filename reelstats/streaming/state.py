"""What a streaming job remembers between micro-batches, in a bounded number of folders.

Micro-batches are numbered without gaps.  One that fails is run again under its
number, reads what the batches before it left, and replaces what its first attempt
wrote.  Folders are used in turn, so neither their number nor the time to find
them grows with the stream's age.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class SavedTable:
    """A small table that every micro-batch writes anew; the versions of the last few batches are kept."""

    KEPT = 4

    def __init__(self, path: str, schema: str):
        self.path, self.schema = path.rstrip("/"), schema

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{batch_id % self.KEPT}"

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The table as the batch before ``batch_id`` left it; empty for the first."""
        if batch_id == 0:
            return spark.createDataFrame([], self.schema)
        saved = spark.read.schema(f"{self.schema}, _batch BIGINT").parquet(self._folder(batch_id - 1))
        return saved.where(F.col("_batch") == F.lit(int(batch_id) - 1)).drop("_batch")

    def newest(self, spark: SparkSession) -> int | None:
        """The last batch that saved a row."""
        try:
            saved = spark.read.schema("_batch BIGINT").option("recursiveFileLookup", "true").parquet(self.path)
        except AnalysisException:  # no batch yet
            return None
        return saved.agg(F.max("_batch")).first()[0]

    def save(self, rows: DataFrame, batch_id: int) -> None:
        (rows.withColumn("_batch", F.lit(int(batch_id)).cast("long")).coalesce(1)
         .write.mode("overwrite").parquet(self._folder(batch_id)))


class MergedRuns:
    """Rows that micro-batches add, merged now and then.

    ``FAN`` folders of one level become one of the next, so n batches lie in fewer
    than ``FAN`` folders for each power of ``FAN`` up to n, and a row is written
    again once a level.
    """

    FAN = 8

    def __init__(self, path: str, schema: str):
        self.path, self.schema = path.rstrip("/"), schema

    def _folder(self, level: int, number: int) -> str:
        # Twice as many as are merged at a time: a batch that runs again still finds the old ones.
        return f"{self.path}/{level}/{number % (2 * self.FAN)}"

    def folders(self, batches: int) -> list[str]:
        """Where the rows of the first ``batches`` micro-batches lie."""
        found, level = [], 0
        while batches:
            found += [self._folder(level, number) for number in range(batches - batches % self.FAN, batches)]
            batches, level = batches // self.FAN, level + 1
        return found

    def _read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*folders)

    def through(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows of all batches up to ``batch_id``, before :meth:`merge` or after."""
        return self._read(spark, [*self.folders(batch_id), self._folder(0, batch_id)])

    def add(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(self._folder(0, batch_id))

    def merge(self, spark: SparkSession, batch_id: int, fold: Callable[[DataFrame], DataFrame]) -> None:
        """Merge the folders that ``batch_id`` completes; ``fold`` sums their rows up and drops what is done with."""
        number, level = batch_id + 1, 0
        while number % self.FAN == 0:
            parts = [self._folder(level, n) for n in range(number - self.FAN, number)]
            number, level = number // self.FAN, level + 1
            fold(self._read(spark, parts)).write.mode("overwrite").parquet(self._folder(level, number - 1))
