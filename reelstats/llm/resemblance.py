"""Near-duplicate documents by the share of word shingles they have in common.

Every document's distinct shingles are sampled by many hash functions, the least
hash under each (MinHash); two documents agree in as many samples, on average, as
their sets overlap.  Groups of samples serve as keys under which similar documents
are filed together.  All samples are also folded into a small bitmap, in which each
flips one bit (an odd sketch): what two documents share cancels out, so the bits
that differ between their bitmaps tell high similarities apart precisely, at the
cost of a few machine words.

Of a file's documents, only a least spanning tree by differing bits is kept, less
than one pair a document.  Were the bits exact, its pairs within the threshold would
join just what all links join.  So each document's nearest pair is confirmed on both
full sets, and where documents of a tree are still apart, the full sets of that tree
meet once: an index of their shingles counts what each document shares with all
others.  No link is lost that the files hold, and no task returns all pairs of a
group.  Documents with equal sets form one class from the start.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest, xxh128_digest

from reelstats.llm.common import checkpointed, map_rows, utf8
from reelstats.llm.components import components

#: Files for each document, and samples that make up a file's key.  Of two documents that share 85 % of their
#: shingles, one pair in two million shares no file.
BANDS, DEEP = 20, 4
#: Samples in all, and bits of the bitmap they are folded into.
SAMPLES, BITS = 128, 512
#: Standard deviations by which a bitmap may exceed the expected difference and still be looked at.
DOUBT = 5.5
#: Documents of one file in one task; larger files are cut into blocks.
BLOCK = 4_000
#: Shingles of one tree whose full sets meet in one task; larger trees are cut into blocks.
SHINGLES = 2_000_000
_DRAW = np.random.default_rng(20)
FLIP = _DRAW.integers(0, 2 ** 64, SAMPLES, np.uint64)
SPREAD = _DRAW.integers(0, 2 ** 63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * ODD
    return x ^ x >> np.uint64(29)


def shingle_set(text: bytes, known: dict[bytes, int], words: int = 3) -> np.ndarray:
    """Sorted hashes of the text's distinct shingles; ``known`` keeps the hashes of words."""
    found = text.lower().split()
    for word in set(found):
        if word not in known:
            known[word] = xxh64_intdigest(word)
    hashes = np.fromiter(map(known.__getitem__, found), np.uint64, len(found))
    wide = min(words, len(found))
    total = np.zeros(len(found) - wide + 1 if found else 0, np.uint64)
    for i in range(wide):
        total = mixed(total + hashes[i:i + len(total)] + np.uint64(wide))
    return np.unique(total)


def samples(shingles: np.ndarray) -> np.ndarray:
    """The least hash of the set under each function."""
    least = np.full(SAMPLES, 2 ** 64 - 1, np.uint64)
    for at in range(0, len(shingles), 512):
        np.minimum(least, ((shingles[at:at + 512, None] ^ FLIP) * SPREAD).min(axis=0), out=least)
    return least


def band_keys(sampled: np.ndarray) -> np.ndarray:
    """A key for each file of each document."""
    keys = np.zeros((len(sampled), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for i in range(DEEP):
        keys = mixed(keys + sampled[:, i:BANDS * DEEP:DEEP])
    return keys


def odd_sketches(sampled: np.ndarray) -> np.ndarray:
    """Each document's samples folded into a bitmap, as 64-bit words."""
    bit = (mixed(sampled + np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(BITS)).astype(np.int64)
    flips = np.bincount((bit + np.arange(len(bit))[:, None] * BITS).ravel(), minlength=len(bit) * BITS)
    return np.packbits((flips & 1).astype(np.uint8).reshape(-1, BITS), axis=1, bitorder="little").view(np.uint64)


def differing_bits(percent: int, doubt: float) -> float:
    """Bits in which the bitmaps of documents with so many percent in common differ, at most."""
    apart = 1 - percent / 100
    kept = math.exp(-4 * SAMPLES * apart / BITS)
    # The number of samples that differ varies, and so does the number of bits that cancel out by chance.
    spread = math.sqrt(4 * kept ** 2 * SAMPLES * apart * (1 - apart) + BITS / 4 * (1 - kept ** 2) * (1 - kept))
    return BITS / 2 * (1 - kept) + doubt * spread


def profiles(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, code, keys, sketch``; documents with equal ``code`` have equal sets, null if empty."""
    def make():
        known: dict[bytes, int] = {}

        def step(batch):
            if len(known) > 500_000:
                known.clear()
            sets = [shingle_set(x, known, words) for x in batch["body"].to_pylist()]
            sampled = np.array([samples(s) for s in sets]).reshape(-1, SAMPLES)
            return {"doc_id": batch["doc_id"], "n_shingles": list(map(len, sets)),
                    "code": [xxh128_digest(s.tobytes()) if len(s) else None for s in sets],
                    "keys": list(band_keys(sampled).view(np.int64)), "sketch": [s.tobytes() for s in odd_sketches(sampled)]}
        return step

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", utf8("text").alias("body")), make,
                    f"doc_id {kind}, n_shingles long, code binary, keys array<long>, sketch binary")


def spanning_tree(sketches: np.ndarray, sizes: np.ndarray, percent: int) -> Iterator[tuple[int, int, int]]:
    """Pairs of documents that may be linked, with their differing bits, the most alike first, just enough to join all that may be."""
    most = differing_bits(percent, DOUBT)

    def bits(one: int) -> np.ndarray:
        fits = 100 * np.minimum(sizes[left], sizes[one]) >= percent * np.maximum(sizes[left], sizes[one])
        return np.where(fits, np.bitwise_count(sketches[left] ^ sketches[one]).sum(axis=1, dtype=np.int64), BITS + 1)

    left = np.arange(1, len(sizes))
    near, nearest = bits(0), np.zeros(len(left), np.int64)
    while len(left):
        at = int(near.argmin())
        one = int(left[at])
        if near[at] <= most:
            yield int(nearest[at]), one, int(near[at])
        left, near, nearest = (np.delete(x, at) for x in (left, near, nearest))
        own = bits(one)
        nearest = np.where(own < near, one, nearest)
        near = np.minimum(own, near)


def by_file(search, columns: list[str], filed: DataFrame) -> DataFrame:
    """``search(rows)`` of each file of two or more rows, a table with equal ``columns``; yields two codes and a number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = None
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                own = pa.Table.from_batches([batch])
                rows = own if rows is None else pa.concat_tables([rows, own])
            if rows is None or not len(rows):
                continue
            keys = np.stack([rows.column(c).to_numpy() for c in columns], 1)
            starts = np.append(np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1))), len(rows))
            done = len(starts) - (1 if batch is None else 2)  # the last file may go on
            pairs = [pair for start, end in zip(starts[:done].tolist(), starts[1:].tolist()) if end - start > 1
                     for pair in search(rows.slice(start, end - start))]
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], kind) for i, kind in
                                              enumerate((pa.binary(), pa.binary(), pa.int64()))], ["a", "b", "bits"])
            rows = rows.slice(int(starts[done])).combine_chunks()

    pairs = filed.repartition(*columns).sortWithinPartitions(*columns, "code").mapInArrow(run, "a binary, b binary, bits long")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "bits").distinct()


def likely_pairs(classes: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of codes that span what each file may link.

    A file too large for one task is cut into blocks, and each is searched on its
    own.  What is then outside of the file's largest tree meets all the rest.
    """
    filed = classes.select("code", "size", "sketch", F.explode("keys").alias("key"))
    large = checkpointed(filed.groupBy("key").agg(F.count("*").alias("count")).where(F.col("count") > BLOCK))

    def search(rows: pa.Table) -> Iterator[tuple[bytes, bytes, int]]:
        codes = rows.column("code").to_pylist()
        trees = rows.column("tree").to_pylist() if "tree" in rows.column_names else codes
        sketches = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint64).reshape(len(rows), -1)
        for one, other, bits in spanning_tree(sketches, rows.column("size").to_numpy(), percent):
            if trees[one] != trees[other]:
                yield codes[one], codes[other], bits

    if large.isEmpty():
        return by_file(search, ["key", "block"], filed.withColumn("block", F.lit(0)))
    block = F.pmod(F.xxhash64("code"), F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)))
    pairs = checkpointed(by_file(search, ["key", "block"], filed.join(large, "key", "left").withColumn("block", block).drop("count")))
    trees = named_groups(classes.select("code"), pairs, "tree")
    apart = between_trees(filed.join(large.select("key"), "key", "left_semi").join(trees, "code"))
    return pairs.unionByName(by_file(search, ["key", "block"], apart))


def between_trees(filed: DataFrame) -> DataFrame:
    """Rows of files with several trees, copied to a ``block`` for every two parts of a file that may hold new pairs.

    The largest tree of a file and the documents outside of it are cut into parts of
    half a block.  Every part meets every other, but for two of the largest tree.
    """
    found = filed.groupBy("key", "tree").agg(F.count("*").alias("count"))
    found = (found.groupBy("key").agg(F.max_by("tree", F.struct("count", "tree")).alias("host"), F.max("count").alias("inside"),
                                      F.sum("count").alias("count")).where("count > inside")
             .select("key", "host", F.ceil(F.col("inside") * 2 / BLOCK).alias("inner"),
                     F.ceil((F.col("count") - F.col("inside")) * 2 / BLOCK).alias("outer")))
    inner, outer, inside = F.col("inner"), F.col("outer"), F.col("tree") == F.col("host")
    part = F.when(inside, outer + F.pmod(F.xxhash64("code"), inner)).otherwise(F.pmod(F.xxhash64("code"), outer))
    others = F.sequence(F.lit(0).cast("long"), F.when(inside, outer).otherwise(outer + inner) - 1)
    rows = filed.join(found, "key").withColumn("part", part).withColumn("other", F.explode(others)).where("part != other")
    return rows.withColumn("block", F.least("part", "other") * (inner + outer) + F.greatest("part", "other")).select(*filed.columns, "block")


def nearest_pairs(pairs: DataFrame) -> DataFrame:
    """Of each document's pairs, which differ from file to file, the one with the fewest differing bits."""
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "bits"))
    nearest = both.groupBy("a").agg(F.min(F.struct("bits", "b")).alias("nearest")).select("a", F.col("nearest.b").alias("b"))
    return nearest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def full_sets(codes: DataFrame, classes: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """``code, shingles`` of the classes with the given codes, from the texts of their first documents."""
    ids = classes.join(codes, "code", "left_semi").select(F.col("first").alias("_first")).distinct()
    rows = docs.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi")

    def make():
        def step(batch):
            sets = [shingle_set(x, {}, words).tobytes() for x in batch["body"].to_pylist()]
            return {"code": list(map(xxh128_digest, sets)), "shingles": sets}
        return step

    return map_rows(rows.select(utf8("text").alias("body")), make, "code binary, shingles binary").dropDuplicates(["code"])


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have so many percent in common."""
    def check():
        def step(batch):
            kept = []
            for one, other in zip(batch["one"].to_pylist(), batch["other"].to_pylist()):
                one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
                shared = len(np.intersect1d(one, other, assume_unique=True))
                kept.append(100 * shared >= percent * (len(one) + len(other) - shared))
            mask = pa.array(kept, pa.bool_())
            return {"a": batch["a"].filter(mask), "b": batch["b"].filter(mask)}
        return step

    both = (pairs.join(sets.select(F.col("code").alias("b"), F.col("shingles").alias("other")), "b")
            .join(sets.select(F.col("code").alias("a"), F.col("shingles").alias("one")), "a"))
    return checkpointed(map_rows(both.select("a", "b", "one", "other"), check, "a binary, b binary"))


def links_between(sets: list[np.ndarray], groups: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """For each document outside of the largest group, one link to every other group that it has links to."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)[np.argsort(shingle, kind="stable")]
    ends = np.bincount(shingle).cumsum()
    counts = np.diff(ends, prepend=0)
    own = np.split(shingle, sizes.cumsum()[:-1])
    for one in np.flatnonzero(groups != np.bincount(groups).argmax()):
        held = counts[own[one]]
        places = np.arange(held.sum()) + np.repeat(ends[own[one]] - held.cumsum(), held)
        shared = np.bincount(owner[places], minlength=len(sets))
        linked = (100 * shared >= percent * (sizes + sizes[one] - shared)) & (groups != groups[one])
        others = np.flatnonzero(linked)
        yield from ((one, other) for other in others[np.unique(groups[others], return_index=True)[1]])


def missed_links(trees: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the groups of each tree, from the full sets; ``trees`` has ``code, tree, group, size``.

    In a tree too large for one task, every block also gets all documents outside of the largest group.
    """
    found = trees.groupBy("tree", "group").agg(F.sum("size").alias("size"), F.count("*").alias("count"))
    found = found.groupBy("tree").agg(F.max_by("group", F.struct("count", "group")).alias("host"), F.count("*").alias("groups"),
                                      F.ceil(F.sum("size") / SHINGLES).cast("int").alias("blocks")).where("groups > 1")
    block = F.when(F.col("group") == F.col("host"), F.array(F.pmod(F.xxhash64("code"), F.col("blocks")).cast("int"))).otherwise(
        F.sequence(F.lit(0), F.col("blocks") - 1))
    # Numbers name trees well enough: two that share one are only compared in vain.
    rows = (trees.join(found, "tree").join(sets, "code")
            .select("code", "group", "shingles", F.xxhash64("tree").alias("key"), F.explode(block).alias("block")))

    def search(rows: pa.Table) -> Iterator[tuple[bytes, bytes, int]]:
        codes = rows.column("code").to_pylist()
        groups = np.unique(np.array(rows.column("group").to_pylist(), "O"), return_inverse=True)[1]
        own = [np.frombuffer(x, np.uint64) for x in rows.column("shingles").to_pylist()]
        for one, other in links_between(own, groups, percent):
            yield codes[one], codes[other], 0

    return checkpointed(by_file(search, ["key", "block"], rows).drop("bits"))


def named_groups(classes: DataFrame, links: DataFrame, name: str) -> DataFrame:
    """``classes`` with ``name``: the least code that links lead to."""
    roots = components(links)
    return (classes.join(roots, classes["code"] == roots["node"], "left")
            .withColumn(name, F.coalesce("root", "code")).drop("node", "root"))


def resembling(docs: DataFrame, percent: int = 85, words: int = 3) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Documents are linked if their sets of shingles (``words`` words in a row, A-Z in
    lower case) have at least ``percent`` percent of their union in common; a
    shorter text is one shingle.  ``component_id`` is the least ``doc_id`` that links
    lead to, the document itself included, and ``kept`` marks that document.  Null
    and empty texts have no shingles and no links.  Repeated rows are linked and
    stay; rows without an id join a group without naming it.
    """
    found = checkpointed(profiles(docs, words))
    classes = (found.where("code is not null").groupBy("code")
               .agg(F.min("doc_id").alias("first"), F.max("n_shingles").alias("size"), F.max_by("sketch", "n_shingles").alias("sketch"),
                    F.max_by("keys", "n_shingles").alias("keys")))
    classes = checkpointed(classes)
    pairs = checkpointed(likely_pairs(classes, percent))
    codes = pairs.select(F.col("a").alias("code")).unionByName(pairs.select(F.col("b").alias("code"))).distinct()
    sets = checkpointed(full_sets(codes, classes, docs, words))
    links = confirmed(nearest_pairs(pairs), sets, percent)
    grouped = named_groups(classes.select("code", "first", "size"), links, "group")
    more = missed_links(named_groups(grouped, pairs, "tree"), sets, percent)
    if not more.isEmpty():
        grouped = named_groups(classes.select("code", "first"), links.unionByName(more), "group")
    lowest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    named = grouped.select("code", "group").join(lowest, "group").select("code", "component_id")
    own = F.when(F.col("code").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.join(named, "code", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept"))
