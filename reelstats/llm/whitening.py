"""Whitening of embedding vectors: uncorrelated components of equal variance.

Entries are first put on a lattice of whole numbers, so that sums and squares
over all vectors are exact.  Tasks add up the centred products of their own
vectors, and only the covariance itself, a square of the vector's length,
reaches Spark's driver.

Its eigenvectors are found in single precision, which is fast, and then mended
with a few matrix products in double precision: the deviation from being
orthogonal and from making the covariance diagonal gives a correction that
squares the error each time.  Where eigenvalues lie so close together that this
correction is not defined, their vectors are turned by an eigenproblem of their
own, as small as the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.common import map_rows

#: Corrections at most; three to four are enough from single precision.
ROUNDS = 12


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (columns) of a symmetric matrix."""
    size = np.abs(matrix).max(initial=0)
    if not size:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    scaled = matrix / size
    vectors = np.linalg.eigh(scaled.astype(np.float32))[1][:, ::-1].astype(np.float64)
    norm, one = np.linalg.norm(scaled, 2), np.eye(len(matrix))
    for _ in range(ROUNDS):
        slant = one - vectors.T @ vectors
        turned = vectors.T @ scaled @ vectors
        values = turned.diagonal() / (1 - slant.diagonal())
        close = 2 * (np.linalg.norm(turned - np.diag(values), 2) + norm * np.linalg.norm(slant, 2))
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > close
        change = np.where(apart, (turned + values * slant) / np.where(apart, gap, 1), slant / 2)
        vectors += vectors @ change
        order = np.argsort(-values, kind="stable")
        vectors, values = vectors[:, order], values[order]
        for own in np.split(np.arange(len(values)), np.flatnonzero(-np.diff(values) > close) + 1):
            if len(own) > 1:
                part = vectors[:, own]
                inner = part.T @ (scaled @ part - values[own].mean() * part)
                vectors[:, own] = part @ np.linalg.eigh((inner + inner.T) / 2)[1][:, ::-1]
        if np.abs(change).max() < 1e-14:
            break
    for _ in range(3):  # close to rounding, corrections between near values can leave a slant
        vectors += vectors @ (one - vectors.T @ vectors) / 2
    values = np.einsum("ij,ij->j", vectors, scaled @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order] * size, vectors[:, order]


def on_lattice(column: pa.Array, length: int, scale: int, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold ``length`` finite entries, and these as whole numbers ``floor(scale * entry) + shift``."""
    whole = pc.equal(pc.list_value_length(column), length).fill_null(False)
    entries = column.filter(whole).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    finite = np.isfinite(entries).all(axis=1)
    usable = whole.to_numpy(zero_copy_only=False).copy()
    usable[usable] = finite
    return usable, np.floor(scale * entries[finite]).astype(np.int64) + shift


def lattice_sums(vectors: DataFrame, scale: int, shift: int) -> tuple[int, np.ndarray]:
    """How many vectors there are of the greatest length, and the exact sum of each of their entries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for length in set(pc.list_value_length(batch.column(0)).to_pylist()) - {None, 0}:
                entries = on_lattice(batch.column(0), length, scale, shift)[1]
                if len(entries):
                    count, sums = found.get(length, (0, 0))
                    found[length] = count + len(entries), sums + entries.sum(axis=0)
        for length, (count, sums) in found.items():
            yield pa.RecordBatch.from_pydict({"length": np.full(length, length), "i": np.arange(length),
                                              "count": np.full(length, count), "sum": sums})

    sums = (vectors.mapInArrow(run, "length long, i long, count long, sum long").groupBy("length", "i")
            .agg(F.sum("count").alias("count"), F.sum("sum").alias("sum")))
    rows = sorted(tuple(r) for r in sums.collect())  # a row for each entry of a vector
    longest = [r for r in rows if r[0] == rows[-1][0]]
    return (longest[0][2], np.array([r[3] for r in longest])) if longest else (0, np.zeros(0, np.int64))


def product_sums(vectors: DataFrame, made, size: int) -> np.ndarray:
    """The sum over all rows of ``made(column)``'s outer products, a square of ``size``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = made(batch.column(0))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int64()), pa.array(list(total))], ["i", "row"])

    def add(part: pa.Table) -> pa.Table:
        rows = part.column("row").combine_chunks().flatten().to_numpy().reshape(-1, size)
        return pa.table({"i": part.column("i")[:1], "row": [rows.sum(axis=0)]})

    schema = "i long, row array<double>"
    rows = dict(map(tuple, vectors.mapInArrow(run, schema).groupBy("i").applyInArrow(add, schema).collect()))
    return np.array([rows[i] for i in range(size)]) if rows else np.zeros((size, size))


def whiten(rows: DataFrame, components: int = 8, scale: int = 1024, shift: int = 100_000) -> DataFrame:
    """The first ``components`` whitened components of every vector.

    ``rows`` has ``vec_id`` and ``embedding``.  Vectors that are null, shorter
    than the longest, or hold a null or non-finite entry are left out; repeated
    rows count each.  One row per vector and component:

    * ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (vectors in all);
    * ``deviation``: squared distance from the mean on the lattice, times ``n``
      squared, exact; null if it needs more than 64 bits;
    * ``whitened``: the centred vector along the component, over its standard
      deviation; null for a component without variance;
    * ``explained``: the component's share of the variance; null if there is none;
    * ``identity_error``: how far the covariance of all ``whitened`` values,
      measured over all vectors, is from the identity.
    """
    schema = (f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    vectors = rows.select("embedding")
    count, sums = lattice_sums(vectors, scale, shift)
    length = len(sums)
    if not count:
        return rows.sparkSession.createDataFrame([], schema)

    def centred(column: pa.Array) -> np.ndarray:
        return (on_lattice(column, length, scale, shift)[1] * count - sums) / count

    covariance = product_sums(vectors, centred, length) / count
    values, axes = refined_eigenvectors(covariance)
    values, axes, trace = values[:components], axes[:, :components], covariance.trace()
    varied = values > 1e-13 * trace
    spread = np.sqrt(np.where(varied, values, 1))
    measured = product_sums(vectors, lambda column: centred(column) @ axes[:, varied] / spread[varied], int(varied.sum()))
    error = float(np.abs(measured / count - np.eye(len(measured))).max(initial=0))

    def make():
        def step(batch):
            usable, entries = on_lattice(batch["embedding"], length, scale, shift)
            off = entries * count - sums
            size = (off.astype(np.float64) ** 2).sum(axis=1)  # whole numbers wrap around, so a sum that fits is exact
            deviation = pa.array((off * off).sum(axis=1), mask=size > 2.0 ** 63 * (1 - 1e-9))
            own = len(values)
            each = np.repeat(np.arange(len(off)), own)
            repeated = {name: np.tile(value, len(off)) for name, value in
                        {"component": np.arange(1, own + 1), "explained": values / (trace or 1)}.items()}
            return {"vec_id": batch["vec_id"].filter(pa.array(usable)).take(pa.array(each)),
                    "component": pa.array(repeated["component"]), "n": np.full(len(each), count),
                    "deviation": deviation.take(pa.array(each)),
                    "whitened": pa.array((off / count @ axes / spread).ravel(), mask=~np.tile(varied, len(off))),
                    "explained": pa.array(repeated["explained"], mask=np.full(len(each), not trace)),
                    "identity_error": np.full(len(each), error)}
        return step

    return map_rows(rows.select("vec_id", "embedding"), make, schema)
