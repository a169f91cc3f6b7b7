"""Links between 64-bit codes that differ in few bits, by a general pigeonhole rule.

The bits are dealt into parts, correlated bits together.  If the parts'
thresholds add up to ``distance - parts + 1`` (a part at -1 is not searched),
two codes within ``distance`` differ by no more than the threshold in some
part.  Skewed parts give many candidates, so thresholds are unequal: dynamic
programming picks those with the least work, by candidate counts that are
estimated from all codes.  Each code is then filed under its parts' values,
with as many bits masked as the threshold allows, and codes that share a file
are compared in full.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.common import checkpointed

BITS = 64
#: Codes of one file that a task compares with each other; larger files are cut into blocks.
BLOCK = 20_000
#: Files up to this size are compared pair by pair, larger ones by search.
SMALL = 16
#: Shifts at which the codes of a task are compared with each other to estimate distances.
SHIFTS = 64
#: Comparing two codes takes about this share of the work of filing one.
COMPARE = 0.02


def _bits(codes: np.ndarray) -> np.ndarray:
    return np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bit_correlations(codes: DataFrame) -> np.ndarray:
    """Correlation of each two bits over all codes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy()).astype(np.float32)
            bits = np.hstack([bits, np.ones((len(bits), 1), np.float32)])
            total += bits.T @ bits
        a, b = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_pydict({"a": a, "b": b, "n": total.ravel()})

    sums = np.zeros((BITS + 1, BITS + 1))
    for r in codes.mapInArrow(run, "a long, b long, n double").groupBy("a", "b").agg(F.sum("n")).collect():
        sums[r[0], r[1]] = r[2]
    count = max(sums[-1, -1], 1)
    mean = sums[-1, :-1] / count
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    return (sums[:-1, :-1] / count - np.outer(mean, mean)) / np.outer(spread, spread)


def correlated_parts(correlation: np.ndarray, parts: int) -> list[int]:
    """Masks of equally many bits, each begun with a free bit and grown by the bit most correlated with it."""
    free, masks, strength = set(range(BITS)), [], np.abs(correlation)
    for k in range(parts):
        own = [min(free)]
        free.remove(own[0])
        while len(own) < (BITS + k) // parts:
            own.append(max(sorted(free), key=lambda b: strength[b, own].sum()))
            free.remove(own[-1])
        masks.append(sum(1 << b for b in own))
    return masks


def near_shares(codes: DataFrame, splits: dict[int, list[int]], distance: int) -> dict[tuple[int, int, int], float]:
    """By number of parts, part and threshold: the share of pairs that come so near in that part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int, int], int] = {}
        pairs = 0
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for shift in range(1, min(SHIFTS, len(own) - 1) + 1):
                differ = own[shift:] ^ own[:-shift]
                pairs += len(differ)
                for n, masks in splits.items():
                    for part, mask in enumerate(masks):
                        by = np.bincount(np.bitwise_count(differ & np.uint64(mask)), minlength=distance + 1)
                        for t, near in enumerate(by[:distance + 1].cumsum().tolist()):
                            found[n, part, t] = found.get((n, part, t), 0) + near
        rows = [(*k, v) for k, v in found.items()] + [(0, 0, 0, pairs)]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], ["n", "part", "t", "near"])

    sums = {(r[0], r[1], r[2]): r[3] for r in codes.mapInArrow(run, "n long, part long, t long, near long")
            .groupBy("n", "part", "t").agg(F.sum("near")).collect()}
    pairs = sums.pop((0, 0, 0), 0)
    shares = {}
    for n, masks in splits.items():
        for part, mask in enumerate(masks):
            width = mask.bit_count()
            for t in range(distance + 1):  # never below what independent bits would give
                even = sum(math.comb(width, i) for i in range(t + 1)) / 2.0 ** width
                shares[n, part, t] = max(even, sums.get((n, part, t), 0) / max(pairs, 1))
    return shares


def thresholds(shares: dict, masks: list[int], distance: int, count: int) -> tuple[float, list[int]]:
    """The least work for each code, and the thresholds that reach it."""
    n = len(masks)
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}  # by the sum of (threshold + 1)
    for part, mask in enumerate(masks):
        after: dict[int, tuple[float, list[int]]] = {}
        for spent, (work, chosen) in best.items():
            for t in range(-1, distance - spent + 1):
                files = math.comb(mask.bit_count(), t) if t >= 0 else 0
                more = work + files + (COMPARE * count * shares[n, part, t] if t >= 0 else 0)
                if spent + t + 1 not in after or more < after[spent + t + 1][0]:
                    after[spent + t + 1] = (more, [*chosen, t])
        best = after
    return best[distance + 1]


def search_plan(codes: DataFrame, distance: int, count: int) -> list[tuple[int, int]]:
    """``part mask, threshold`` of the parts to search."""
    correlation = bit_correlations(codes)
    splits = {n: correlated_parts(correlation, n) for n in range(1, distance + 2)}
    shares = near_shares(codes, splits, distance)
    plans = [(*thresholds(shares, masks, distance, count), masks) for masks in splits.values()]
    _, chosen, masks = min(plans, key=lambda p: p[0])
    return [(mask, t) for mask, t in zip(masks, chosen) if t >= 0]


def kept_bits(plan: list[tuple[int, int]]) -> np.ndarray:
    """Each way to mask as many bits of a part as its threshold, as the bits that stay."""
    return np.array([mask & ~sum(1 << b for b in hidden) for mask, t in plan
                     for hidden in itertools.combinations([b for b in range(BITS) if mask >> b & 1], t)], np.uint64)


def linked(codes: np.ndarray, distance: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that join all codes of one file which belong together: a code found once is not compared again."""
    left, queue, a, b = codes[1:], [codes[0]], [], []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
            continue
        code = queue.pop()
        near = np.bitwise_count(left ^ code) <= distance
        if near.any():
            found = left[near]
            a.append(np.full(len(found), code))
            b.append(found)
            queue.extend(found)
            left = left[~near]
    return a, b


def file_links(keys: np.ndarray, codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal keys."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    a, b = [codes[:0]], [codes[:0]]
    large = np.repeat(sizes > SMALL, sizes)
    for shift in range(1, int(min(SMALL, sizes.max(initial=1)))):
        at = np.flatnonzero((keys[shift:] == keys[:-shift]) & ~large[shift:])
        at = at[np.bitwise_count(codes[at] ^ codes[at + shift]) <= distance]
        a.append(codes[at])
        b.append(codes[at + shift])
    for start, size in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
        more = linked(np.unique(codes[start:start + size]), distance)
        a += more[0]
        b += more[1]
    return np.concatenate(a), np.concatenate(b)


def near_links(codes: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` between the distinct values of ``code``.

    Every link is between codes at most ``distance`` bits apart, and any two
    such codes are joined by one link or by several in a row; so groups are
    whole, while a dense group of n codes gives about n links, not n squared.
    """
    count = codes.count()
    if count < 2:
        return codes.select(F.col("code").alias("a"), F.col("code").alias("b")).limit(0)
    keep = kept_bits(search_plan(codes, distance, count))
    odd = np.uint64(0x9E3779B97F4A7C15)
    salts = (np.arange(1, len(keep) + 1, dtype=np.uint64) * odd)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in np.array_split(batch.column(0).to_numpy().view(np.uint64), 1 + len(keep) // 64):
                mixed = ((own[:, None] & keep) ^ salts) * odd
                mixed = (mixed ^ mixed >> np.uint64(32)) * odd  # two files may share a key; codes are compared anyway
                yield pa.RecordBatch.from_arrays([pa.array(mixed.ravel().view(np.int64)),
                                                  pa.array(np.repeat(own, len(keep)).view(np.int64))], ["key", "code"])

    filed = codes.select("code").mapInArrow(file, "key long, code long")
    sizes = checkpointed(filed.groupBy("key").count().where(F.col("count") > BLOCK))
    if not sizes.isEmpty():
        # Block i of a large file meets block j in the task for (i, j).
        blocks = F.ceil(F.col("count") / BLOCK).cast("int")
        own = F.pmod(F.xxhash64("code"), F.col("_blocks")).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
        filed = (filed.join(sizes.select("key", blocks.alias("_blocks")), "key", "left")
                 .withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
                 .withColumn("_own", own).withColumn("_other", other)
                 .select(F.when(F.col("_blocks") == 1, F.col("key"))
                         .otherwise(F.xxhash64("key", F.least("_own", "_other"), F.greatest("_own", "_other")))
                         .alias("key"), "code"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = codes = np.empty(0, np.int64)
        for batch in itertools.chain(batches, [None]):
            if batch is None:
                end = len(keys)
            else:
                keys = np.concatenate([keys, batch.column(0).to_numpy()])
                codes = np.concatenate([codes, batch.column(1).to_numpy()])
                end = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last file may go on
            if end:
                a, b = file_links(keys[:end], codes[:end].view(np.uint64), distance)
                pair = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1), axis=0).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pair[:, 0]), pa.array(pair[:, 1])], ["a", "b"])
            keys, codes = keys[end:], codes[end:]

    return (filed.repartition("key").sortWithinPartitions("key", "code")
            .mapInArrow(link, "a long, b long").where("a != b").distinct())
