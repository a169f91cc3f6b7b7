"""Packing documents into training sequences of a fixed number of tokens.

Only how many pieces there are of each length decides how they fit together,
and there are at most as many lengths as a sequence has tokens.  So the plan
is made from that small table: for the longest piece left, a hash index of
lengths names one piece, a pair or a triple that fills the gap exactly; where
none does, the largest piece that fits goes in and the search repeats.  The
pieces themselves are numbered within their length on the cluster and look up
their place in the plan.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.common import checkpointed, held, map_rows, running_total, utf8
from reelstats.llm.tokens import RECENT, WordIds, tokenizer_file


def token_pieces(docs: DataFrame, path: str, size: int, end: int = 0, keep_ids: bool = False) -> DataFrame:
    """Each document's token ids and an end id, cut every ``size`` tokens."""
    def make():
        # Ids that are kept take memory in the worker too, so it remembers fewer words beside them.
        encode = held(WordIds, path, RECENT // 2 if keep_ids else RECENT)
        last = end.to_bytes(4, "little")

        def step(batch):
            out = {k: [] for k in ("doc_id", "piece", "start", "length", "ids_crc32", "ids")}
            for doc, body in zip(batch["doc_id"].to_pylist(), batch["body"].to_pylist()):
                ids = encode(body) + last
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    for name, value in zip(out, (doc, piece, at // 4, len(part) // 4, zlib.crc32(part),
                                                 part if keep_ids else None)):
                        out[name].append(value)
            return out
        return step

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = map_rows(docs.select("doc_id", utf8("text").alias("body")), make,
                     f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, ids binary")
    return found if keep_ids else found.drop("ids")


class Shelf:
    """The pieces still to place, by length, with an index of what two and three of them add up to.

    For each sum, the index holds the next longest piece to try.  Pieces only ever
    leave the shelf, so a combination that fails once fails for good and is
    passed over from then on.
    """

    def __init__(self, counts: dict[int, int], size: int):
        self.left = [counts.get(length, 0) for length in range(size + 1)]
        self.pairs = [total - 1 for total in range(size + 1)]
        self.triples = [total - 2 for total in range(size + 1)]

    def exactly(self, gap: int) -> list[int]:
        """One, two or three lengths on the shelf that fill the gap, longest first, or none."""
        if self.left[gap]:
            return [gap]
        if pair := self.pair(gap):
            return pair
        long = self.triples[gap]
        while long * 3 >= gap:
            if self.left[long] and (pair := self.pair(gap - long, beside=long)):
                self.triples[gap] = long
                return [long, *pair]
            long -= 1
        self.triples[gap] = long
        return []

    def pair(self, total: int, beside: int = 0) -> list[int]:
        """Two lengths that add up to ``total``, with a piece of length ``beside`` already taken."""
        at = self.pairs[total]
        while at * 2 >= total and not self.both(at, total - at):
            at -= 1
        self.pairs[total] = at
        while at * 2 >= total:
            if self.both(at, total - at, beside):
                return [at, total - at]
            at -= 1
        return []

    def both(self, one: int, other: int, beside: int = 0) -> bool:
        taken = (one, other, beside)
        return self.left[one] >= taken.count(one) and self.left[other] >= taken.count(other)


def packing_plan(counts: dict[int, int], size: int) -> np.ndarray:
    """Where the pieces of each length go.

    Rows ``length, first, in_each, sequence, offset``: of the pieces of a
    length, those numbered from ``first`` on fill ``sequence`` and the ones
    after it, ``in_each`` to a sequence, from ``offset`` on.
    """
    shelf = Shelf(counts, size)
    left, placed, rows, sequence = shelf.left, Counter(), [], 0
    for longest in range(size, 0, -1):
        while left[longest]:
            pattern, gap = [longest], size - longest
            left[longest] -= 1
            while gap:
                more = shelf.exactly(gap)
                if not more:
                    fitting = next((length for length in range(gap, 0, -1) if left[length]), None)
                    if fitting is None:
                        break
                    more = [fitting]
                for length in more:
                    left[length] -= 1
                pattern += more
                gap -= sum(more)
            each = Counter(pattern)
            times = 1 + min(left[length] // n for length, n in each.items())
            offset = 0
            for length, n in each.items():
                left[length] -= n * (times - 1)
                rows.append((length, placed[length], n, sequence, offset))
                placed[length] += n * times
                offset += n * length
            sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(docs: DataFrame, path: str | None = None, size: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Pack the documents' tokens into few sequences of at most ``size``.

    One row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``, with the token ids themselves (``ids``,
    little-endian 32-bit) if asked for.  A document's ids are followed by one
    id 0; only documents longer than a sequence are cut.  A null or empty
    text is the end id alone.  Repeated rows are packed each.
    """
    pieces = token_pieces(docs, tokenizer_file(path), size, keep_ids=keep_ids)
    pieces = checkpointed(pieces.withColumn("_one", F.lit(1)))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``size`` rows
    plan = docs.sparkSession.sparkContext.broadcast(packing_plan(counts, size))
    numbered = running_total(pieces, "length", "_one", ["doc_id", "piece", "start"], "_number",
                             sum(counts.values()))

    # Only the two numbers go through Python; the ids stay where they are.
    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        rows = plan.value
        length, number = length.to_numpy(), number.to_numpy()
        at = np.searchsorted(rows[:, 0] << 44 | rows[:, 1], length << 44 | number, side="right") - 1
        _, first, each, sequence, offset = rows[at].T
        later, turn = np.divmod(number - first, each)
        return pd.DataFrame({"sequence_id": sequence + later, "offset": offset + turn * length})

    return numbered.withColumn("_place", place("length", "_number")).select(
        *pieces.drop("_one").columns, "_place.sequence_id", "_place.offset")
