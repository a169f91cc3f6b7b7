"""Row-set comparison of a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import collections
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

TABLES = ("behavior_topic", "ods_behavior", "event_detail")


def data_dir(scale: str) -> str:
    """Folder of one scale's tables, below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def spark_rows(frame: DataFrame) -> tuple[list[str], list[tuple]]:
    """Rows of a Spark result, timestamps as epoch microseconds."""
    cols = []
    for field in frame.schema.fields:
        if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
            cols.append(F.unix_micros(F.col(field.name).cast("timestamp")).alias(field.name))
        else:
            cols.append(F.col(field.name))
    out = frame.select(*cols)
    return out.columns, [tuple(r) for r in out.collect()]


def duckdb_rows(sql: str, folder: str, columns: list[str]) -> list[tuple]:
    """Rows of reference SQL over the tables in ``folder``, timestamps as epoch microseconds."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(f"DESCRIBE SELECT * FROM ({sql})").fetchall()
    types = {name: kind for name, kind, *_ in rel}
    picks = []
    for name in columns:
        kind = types[name].upper()
        picks.append(f'epoch_us("{name}")' if kind.startswith("TIMESTAMP") else f'"{name}"')
    return [tuple(r) for r in con.execute(f"SELECT {', '.join(picks)} FROM ({sql})").fetchall()]


def differences(frame: DataFrame, sql: str, folder: str, limit: int = 5) -> str:
    """Empty when both sides hold the same multiset of rows; else a short report."""
    columns, got = spark_rows(frame)
    want = duckdb_rows(sql, folder, columns)
    g, w = collections.Counter(got), collections.Counter(want)
    if g == w:
        return ""
    extra, missing = list((g - w).elements()), list((w - g).elements())
    return (f"{len(got)} rows vs {len(want)} expected; {len(extra)} unexpected, {len(missing)} missing\n"
            f"unexpected: {sorted(extra, key=repr)[:limit]}\nmissing: {sorted(missing, key=repr)[:limit]}")
