"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from reelstats.llm.common import checkpointed, map_rows, utf8
from reelstats.llm.components import components
from reelstats.llm.hamming import near_links

#: Shingles whose bits are counted at once.
AT_ONCE = 1 << 16


def simhash(text: bytes, words: int = 3, seed: int = 42) -> int:
    """The text's fingerprint: bit i is set if it is set in over half the shingle hashes.

    Shingles are runs of ``words`` words, A-Z in lower case, one space between
    them.  A shorter text is one shingle; a text without words gives 0.
    """
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    sizes = np.fromiter(map(len, found), np.int64, len(found)) + 1
    ends = sizes.cumsum()
    starts, ends = (ends - sizes).tolist(), (ends - 1).tolist()[min(words, len(found)) - 1:]
    hashes = np.array([xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts, ends)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), AT_ONCE):
        part = hashes[at:at + AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id, code``: each document's fingerprint as a signed 64-bit number."""
    def make():
        def step(batch):
            codes = np.array([simhash(x, words) for x in batch["body"].to_pylist()], np.uint64)
            return {"doc_id": batch["doc_id"], "code": codes.view(np.int64)}
        return step

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", utf8("text").alias("body")), make, f"doc_id {kind}, code long")


def _grouped(docs: DataFrame, words: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id, code`` of every document; ``code, first, root`` of every fingerprint, its least id and its group."""
    coded = checkpointed(fingerprints(docs, words))
    codes = checkpointed(coded.groupBy("code").agg(F.min("doc_id").alias("first")))
    roots = components(near_links(codes.select("code"), distance))
    return coded, (codes.join(roots, codes["code"] == roots["node"], "left")
                   .select("code", "first", F.coalesce("root", "code").alias("root")))


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked, and ``component_id`` is the least ``doc_id`` that links lead to,
    the document itself included.  Null and empty texts share the fingerprint
    0.  Repeated rows stay; rows without an id join a group without naming it.
    """
    coded, rooted = _grouped(docs, words, distance)
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(lowest, "root").select("code", "component_id")
    return coded.join(named, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that with the least id.

    Of rows that share this id and their fingerprint, or have no id, the one
    with the least text stays.
    """
    coded, rooted = _grouped(docs, words, distance)
    least = F.min(F.struct(F.col("first").isNull(), F.col("first").alias("id"), "code"))
    kept = checkpointed(rooted.groupBy("root").agg(least.alias("least")).select("least.id", "least.code"))
    # An id that stands for one row decides by itself; rows of the others are told apart by fingerprint.
    shared = checkpointed(coded.groupBy(F.col("doc_id").alias("_id")).count().where("count > 1 or _id is null").select("_id"))
    alone = kept.join(shared, kept["id"].eqNullSafe(shared["_id"]), "left_anti")
    gone = coded.join(alone, coded["doc_id"] == alone["id"], "left_anti").select(F.col("doc_id").alias("_gone")).distinct()
    single = docs.where("doc_id is not null").join(gone, docs["doc_id"] == gone["_gone"], "left_anti")

    def make():
        return lambda batch: {"row": batch["row"], "_code": np.array(
            [simhash(x, words) for x in batch["body"].to_pylist()], np.uint64).view(np.int64)}

    rows = docs.join(shared, docs["doc_id"].eqNullSafe(shared["_id"]), "left_semi")
    rows = map_rows(rows.select(F.struct("*").alias("row"), utf8("text").alias("body")), make,
                    StructType().add("row", docs.schema).add("_code", "long"))
    rows = rows.join(kept, rows["row.doc_id"].eqNullSafe(kept["id"]) & (rows["_code"] == kept["code"]), "left_semi")
    picked = rows.groupBy("row.doc_id", "_code").agg(F.min_by("row", F.struct("row.text")).alias("row"))
    return single.unionByName(picked.select("row.*"))
