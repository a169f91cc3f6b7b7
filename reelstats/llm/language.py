"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A run of letters is bound into
one vector: each letter's vector is permuted by its place in the run, and they
are multiplied.  A text is the sum of its runs' vectors, a language the sum of
its texts'.  A text's language is the one whose vector has the largest cosine
with the text's own.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstats.llm.common import map_rows

DIMENSIONS = 512
RUN = 3
#: Bits that number a letter within a run, and runs that are bound at once.
BITS, BLOCK = 21, 2048
#: Runs of several texts that wait to be bound once for all of them.
TOGETHER = 1 << 20
UNKNOWN = "und"
EDGE = np.zeros(1, np.int64)


@cache
def _alphabet() -> np.ndarray:
    """The lower case of each code point; 0, which stands for all between words, if it is no letter."""
    own = np.zeros(sys.maxunicode + 1, np.int32)
    for point in range(len(own)):
        char = chr(point)
        if char.isalpha():
            own[point] = ord(char.lower()[0])
    return own


class Profiles:
    """Vectors of letter runs and of texts; the same in every process.

    A letter's vector is drawn when it is first met, with its code point as
    the seed.
    """

    def __init__(self, dimensions: int = DIMENSIONS, seed: int = 7):
        self.dimensions, self.seed = dimensions, seed
        self.alphabet = _alphabet()
        self.rows = np.full(len(self.alphabet), -1, np.int32)
        self.turned = [np.empty((0, dimensions), np.int8)] * RUN

    def runs(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The distinct runs of a text that hold a letter, and how often each occurs."""
        points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        symbols = self.alphabet[points]
        last = np.append(np.int32(0), symbols[:-1])
        symbols = np.concatenate([EDGE, symbols[(symbols > 0) | (last > 0)], EDGE])
        runs = (symbols[:-2] << 2 * BITS) + (symbols[1:-1] << BITS) + symbols[2:]
        return np.unique(runs[symbols[1:-1] > 0], return_counts=True)

    def meet(self, points: np.ndarray) -> None:
        """Draw the vectors of new letters and permute them for each place in a run."""
        new = np.unique(points[self.rows[points] < 0])
        if len(new):
            known = len(self.turned[0])
            self.rows[new] = np.arange(known, known + len(new))
            drawn = np.array([np.random.default_rng((self.seed, int(p))).integers(0, 2, self.dimensions) for p in new])
            self.turned = [np.concatenate([own, np.roll(drawn * 2 - 1, RUN - 1 - place, axis=1).astype(np.int8)])
                           for place, own in enumerate(self.turned)]

    def bundle(self, runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The sum of the runs' vectors, each as often as it occurs."""
        letters = [runs >> BITS * (RUN - 1 - place) & (1 << BITS) - 1 for place in range(RUN)]
        self.meet(np.concatenate(letters))
        total = np.zeros(self.dimensions)
        for at in range(0, len(runs), BLOCK):
            bound, *others = (own.take(self.rows[points[at:at + BLOCK]], axis=0)
                              for own, points in zip(self.turned, letters))
            for other in others:
                bound *= other
            total += counts[at:at + BLOCK].astype(np.float32) @ bound.astype(np.float32)
        return total


def learn_languages(docs: DataFrame) -> dict[str, np.ndarray]:
    """One vector for each value of ``lang``, from all rows that have one.

    Each text counts alike, however long it is.  Tasks send one vector per
    language; they are added up on the cluster, and the sums, one short vector
    per language, come to the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles, sums, waiting, size = Profiles(), {}, {}, 0

        def add_waiting():
            for lang, found in waiting.items():
                runs, shares = map(np.concatenate, zip(*found))
                distinct, which = np.unique(runs, return_inverse=True)
                sums[lang] = sums.get(lang, 0) + profiles.bundle(distinct, np.bincount(which, shares))
            waiting.clear()

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                runs, counts = profiles.runs(text)
                if len(runs):
                    waiting.setdefault(lang, []).append((runs, counts / counts.sum()))
                    size += len(runs)
                if size > TOGETHER:
                    add_waiting()
                    size = 0
        add_waiting()
        for lang, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * DIMENSIONS, "i": np.arange(DIMENSIONS), "x": total})

    rows = (docs.where("lang is not null and text is not null").select("lang", "text")
            .mapInArrow(run, "lang string, i long, x double").groupBy("lang", "i").agg(F.sum("x").alias("x")))
    vectors: dict[str, np.ndarray] = {}
    for lang, i, x in rows.collect():
        vectors.setdefault(lang, np.zeros(DIMENSIONS))[i] = x
    return vectors


def identify(docs: DataFrame, vectors: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine with that language's vector.

    A text that is null or has no letter gets ``und`` and score 0, and so do
    all if no language was learned.  Equal cosines go to the first language by
    name.  ``docs`` needs a column ``text``.
    """
    names = sorted(vectors)
    table = np.array([vectors[n] / max(np.linalg.norm(vectors[n]), 1e-9) for n in names], np.float32)

    def make():
        profiles = Profiles()

        def step(batch):
            found, scores = [], []
            for text in batch["text"].to_pylist():
                runs, counts = profiles.runs(text or "")
                if not len(runs) or not names:
                    found.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                vector = profiles.bundle(runs, counts)
                near = table @ (vector / max(np.linalg.norm(vector), 1e-9))
                found.append(names[int(near.argmax())])
                scores.append(float(np.clip(near.max(), 0, 1)))
            return batch | {"lang_pred": found, "score": scores}
        return step

    schema = StructType([*docs.schema.fields]).add("lang_pred", "string").add("score", "double")
    return map_rows(docs, make, schema)


def predict_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, lang_pred, score``, learned from the rows that are not held out."""
    vectors = learn_languages(docs.where(~held_out))
    found = identify(docs.select("doc_id", held_out.alias("held_out"), "text"), vectors)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def in_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without texts that are null or have no letter, ``lang`` being the language found.

    Languages are learned from the rows of ``docs`` that name theirs.  If none
    does, ``lang`` stays as it was.
    """
    row = docs.select(F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("row"), "text")
    learned = learn_languages(docs.where(F.col("lang") != UNKNOWN))
    # An empty profile takes every text with a letter.
    found = identify(row, learned or {"": np.zeros(DIMENSIONS)}).where(F.col("lang_pred") != UNKNOWN)
    own = {"text": F.col("text")} | ({"lang": F.col("lang_pred").alias("lang")} if learned else {})
    return found.select(*[own[f.name] if f.name in own else F.col("row").getField(f.name).alias(f.name) for f in docs.schema])
