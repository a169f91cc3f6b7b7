"""Exact nearest binary codes by multi-index hashing with growing radii.

A 64-bit code is cut into four segments, and an index files every code under
each segment.  Two codes that differ in d bits differ by at most d / 4 in some
segment.  So a query looks up its own segments, then those one bit away, then
two, and after radius r it has met every code up to 4 r + 3 bits away.  It is
done as soon as its k-th best distance lies within that bound.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.common import checkpointed, map_rows

BITS, SEGMENTS = 64, 4
WIDTH = BITS // SEGMENTS
#: Codes and queries that meet in one task, and pairs of them held at once.
CODES, QUERIES, PAIRS = 200_000, 1_000, 4_000_000
#: Tasks that the blocks are dealt to, at most.
TASKS = 20_000


def sign_codes(vectors: DataFrame, seed: int = 5) -> DataFrame:
    """``vec_id, code``: on which side of 64 random planes through the origin each vector lies.

    Rows without a vector are left out.  Missing or undefined values count as
    0, and vectors of any length are coded, each with the planes of its length.
    """
    def make():
        planes: dict[int, np.ndarray] = {}

        def step(batch):
            ids, codes = [], []
            for vec_id, vector in zip(batch["vec_id"].to_pylist(), batch["embedding"].to_pylist()):
                own = np.nan_to_num(np.array([0 if x is None else x for x in vector], np.float64))
                if len(own) not in planes:
                    planes[len(own)] = np.random.default_rng(seed).standard_normal((len(own), BITS))
                side = own @ planes[len(own)] > 0
                ids.append(vec_id)
                codes.append(int(np.packbits(side, bitorder="little").view(np.int64)[0]))
            return {"vec_id": ids, "code": codes}
        return step

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return map_rows(vectors.where("embedding is not null").select("vec_id", "embedding"), make,
                    f"vec_id {kind}, code long")


class SegmentIndex:
    """Codes filed under each of their segments."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes.view(np.uint64)
        parts = self.codes.view(np.uint16).reshape(-1, SEGMENTS)
        self.order = [np.argsort(parts[:, s], kind="stable") for s in range(SEGMENTS)]
        self.starts = [np.append(0, np.bincount(parts[:, s], minlength=1 << WIDTH).cumsum()) for s in range(SEGMENTS)]

    def at_radius(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, code and distance of all pairs whose nearest segments differ in ``radius`` bits.

        A pair that meets in several segments is taken from the first.
        """
        flips = np.array([sum(1 << b for b in bits) for bits in itertools.combinations(range(WIDTH), radius)], np.uint16)
        found = []
        for s in range(SEGMENTS):
            own = queries.view(np.uint16).reshape(-1, SEGMENTS)[:, s]
            values = (own[:, None] ^ flips).ravel().astype(np.int64)
            start, size = self.starts[s][values], np.diff(self.starts[s])[values]
            query = np.repeat(np.arange(len(values)) // len(flips), size)
            place = np.arange(len(query)) + np.repeat(start - (size.cumsum() - size), size)
            code = self.order[s][place]
            differ = np.bitwise_count((queries[query] ^ self.codes[code]).view(np.uint16).reshape(-1, SEGMENTS))
            new = differ.argmin(axis=1) == s
            found.append((query[new], code[new], differ[new].sum(axis=1, dtype=np.int64)))
        return tuple(map(np.concatenate, zip(*found)))


def first_of_each(query: np.ndarray, code: np.ndarray, far: np.ndarray, most: int) -> np.ndarray:
    """Places of each query's ``most`` nearest codes, ties by the codes' order."""
    order = np.lexsort((code, far, query))
    starts = np.flatnonzero(np.append(True, np.diff(query[order]) != 0)) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[rank < most]


def search(codes: np.ndarray, copies: np.ndarray, queries: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """Query, code and distance of the codes that hold each query's ``most`` nearest ids.

    The radius grows until the distance of the last of them is covered; once
    that takes more look-ups than there are codes, the queries still open are
    compared with all codes.
    """
    index, queries = SegmentIndex(codes), queries.view(np.uint64)
    left, held, done = np.arange(len(queries)), [np.empty(0, np.int64)] * 3, []
    for radius in range(WIDTH + 1):
        scan = SEGMENTS * math.comb(WIDTH, radius) > len(codes)
        news = []
        for part in np.array_split(left, 1 + len(left) * max(1, len(codes) // 16) // PAIRS):
            if scan:
                far = np.bitwise_count(queries[part][:, None] ^ index.codes).astype(np.int64)
                query, code = np.indices(far.shape).reshape(2, -1)
                far = far.ravel()
            else:
                query, code, far = index.at_radius(queries[part], radius)
            keep = first_of_each(query, code, far, most)
            news.append((part[query[keep]], code[keep], far[keep]))
        held = [np.concatenate(x) for x in zip(*([] if scan else [held]), *news)]
        held = [x[first_of_each(*held, most)] for x in held]
        query, code, far = held
        # Codes are in order of query and distance: the first ``most`` ids reach as far as ``reach``.
        total = copies[code].cumsum()
        starts = np.searchsorted(query, query)
        within = total - (total[starts] - copies[code[starts]])
        reach = np.full(len(queries), BITS + 1)
        np.minimum.at(reach, query[within >= most], far[within >= most])
        covered = (reach <= SEGMENTS * (radius + 1) - 1) | scan
        over = covered[query]
        done.append([x[over] for x in held])
        held = [x[~over] for x in held]
        left = left[~covered[left]]
        if not len(left):
            break
    return tuple(map(np.concatenate, zip(*done)))


def in_blocks(rows: DataFrame, size: int, name: str, column: Column) -> tuple[DataFrame, int]:
    """The rows' ``column`` values as arrays of about ``size``, dealt out by code."""
    blocks = 1 + rows.count() // size
    return (rows.groupBy(F.pmod(F.xxhash64("code"), F.lit(blocks)).alias(name))
            .agg(F.array_sort(F.collect_list(column)).alias(name + "_rows"))), blocks


def nearest(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` codes nearest to each query by Hamming distance, itself left out.

    Both tables have ``vec_id, code``.  Returns ``query_id, rank, vec_id,
    distance``; equal distances go to the least id.  A query gets fewer rows
    only if there are fewer other codes.  Equal codes are searched once,
    whatever their number.  Repeated rows count once; rows without an id or a
    code take no part.  Each block of queries meets each block of codes in a
    task of its own, which returns its nearest ones only.
    """
    codes = codes.where("vec_id is not null and code is not null").distinct()
    queries = queries.where("vec_id is not null and code is not null").distinct()
    # A query is its own neighbour at distance 0, so one more is searched for.
    # Of equal codes, only as many least ids can be anyone's neighbours.
    most = k + 1
    least = Window.partitionBy("code").orderBy("vec_id")
    groups = checkpointed(codes.withColumn("_n", F.row_number().over(least)).where(F.col("_n") <= most)
                          .groupBy("code").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    shards, parts = in_blocks(groups, CODES, "shard", F.struct(F.element_at("ids", 1).alias("first"), "code",
                                                            F.size("ids").cast("long").alias("copies")))
    asked, blocks = in_blocks(queries.select("code").distinct(), QUERIES, "block", F.col("code"))
    pairs = shards.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(asked, "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard = batch.column("shard_rows")[i].values
                own = [shard.field(name).to_numpy() for name in ("code", "copies")]
                query = batch.column("block_rows")[i].values.to_numpy()
                at, code, far = search(*own, query, most)
                yield pa.RecordBatch.from_pydict({"query": query[at], "code": own[0][code], "distance": far.astype(np.int32)})

    found = (pairs.select("shard_rows", "block_rows", F.xxhash64("shard", "block").alias("_task"))
             .repartition(min(parts * blocks, TASKS), "_task").drop("_task").mapInArrow(run, "query long, code long, distance int")
             .join(groups, "code"))
    order = Window.partitionBy("query").orderBy("distance", F.element_at("ids", 1))
    found = (found.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= most)
             .select("query", "distance", F.explode("ids").alias("vec_id")))
    order = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return (queries.select(F.col("vec_id").alias("query_id"), F.col("code").alias("query")).join(found, "query")
            .where("vec_id != query_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "distance"))
