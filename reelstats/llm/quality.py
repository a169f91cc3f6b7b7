"""Text quality from how well two zstandard dictionaries compress a text.

One dictionary is built from texts labelled good, one from texts labelled bad.
A text is compressed with both, block by block so that the dictionaries count
throughout.  The difference of the two sizes over their sum, together with the
plain compression ratio, becomes a probability by a logistic curve fitted on
labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.common import map_rows, utf8

#: Documents of each label to learn from.
SAMPLE_DOCS = 3_000
#: Bytes of a dictionary, and of what stands for a long text when one is built.
DICTIONARY, SUMMARY = 112_640, 8_192
#: The match offsets 1, 4 and 8, after which the content of a dictionary begins.
OFFSETS = np.array([1, 4, 8], "<u4").tobytes()
BLOCK = 1_024
LEVEL = 3
GOOD_FROM = 0.3


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    weights: np.ndarray

    def packers(self) -> list[zstandard.ZstdCompressor]:
        return [zstandard.ZstdCompressor(dict_data=_ready(d), write_content_size=False, write_dict_id=False)
                for d in (self.good, self.bad)]

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


def _ready(raw: bytes) -> zstandard.ZstdCompressionDict:
    made = zstandard.ZstdCompressionDict(raw)
    made.precompute_compress(level=LEVEL)
    return made


def summary(text: bytes) -> bytes:
    """The text; of one longer than ``SUMMARY``, the passages that stand for most of it.

    They are the content of a dictionary trained on all its blocks, or blocks
    spread evenly if nothing in the text repeats.
    """
    if len(text) <= SUMMARY:
        return text
    blocks = [text[at:at + BLOCK] for at in range(0, len(text), BLOCK)]
    try:
        made = zstandard.train_dictionary(SUMMARY, blocks, k=200, d=8, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks[len(blocks) * i * BLOCK // SUMMARY] for i in range(SUMMARY // BLOCK))
    return made[made.index(OFFSETS) + len(OFFSETS):]


def dictionary(texts: list[bytes]) -> bytes:
    """A zstandard dictionary of the texts; of the texts themselves if they are too few to train on."""
    texts = [t for t in texts if t]
    try:
        return zstandard.train_dictionary(DICTIONARY, texts, k=200, d=8, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[-DICTIONARY:]


def features(text: bytes, packers: list[zstandard.ZstdCompressor]) -> tuple[float, float, float]:
    """1, the normalised difference of the two compressed sizes, and their share of the text."""
    good = bad = 0
    for at in range(0, max(len(text), 1), BLOCK):
        block = text[at:at + BLOCK]
        good += len(packers[0].compress(block))
        bad += len(packers[1].compress(block))
    return 1.0, 10 * (bad - good) / (bad + good), (bad + good) / (2 * len(text) + 16)


def fitted(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic curve by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + ridge * w
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(bend, slope)
    return w


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``labels`` with ``doc_id, quality`` and their texts in ``docs``.

    Of each label the ``SAMPLE_DOCS`` documents with the lowest id hashes are
    read as a whole; two thirds build its dictionary and one third
    fits the curve, in which the labels weigh as often as they occur.  Summaries
    for the dictionaries and the features of whole texts come to the driver,
    whole texts do not.  With one label or none, the model gives all texts the
    share of good labels, or one half.
    """
    labels = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    counts = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    order = F.xxhash64("doc_id", F.lit("quality"))
    ids = [labels.where(F.col("quality") == q).orderBy(order, "doc_id").limit(SAMPLE_DOCS) for q in (0, 1)]
    chosen = F.broadcast(ids[0].unionByName(ids[1]))
    kind = docs.schema["doc_id"].dataType.simpleString()
    bodies = docs.select("doc_id", utf8("text").alias("body"))

    def make_summaries():
        return lambda batch: batch | {"body": [summary(t) for t in batch["body"].to_pylist()]}

    rows = (map_rows(bodies.join(chosen, "doc_id"), make_summaries, f"doc_id {kind}, quality int, body binary")
            .orderBy(order, "doc_id", "body").collect())
    texts: dict[int, dict[object, list[bytes]]] = {0: {}, 1: {}}
    for doc, label, body in rows:
        texts[label].setdefault(doc, []).append(bytes(body))
    if not (texts[0] and texts[1]):
        good = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
        return QualityModel(b"", b"", np.array([np.log(good / (1 - good)), 0, 0]))
    begun = {q: max(1, len(t) * 2 // 3) for q, t in texts.items()}
    bad, good = (dictionary([x for same in list(texts[q].values())[:begun[q]] for x in same]) for q in (0, 1))
    model = QualityModel(good, bad, np.zeros(3))

    def make_features():
        packers = model.packers()

        def step(batch):
            found = [features(t, packers) for t in batch["body"].to_pylist()]
            return {"quality": batch["quality"], "x": found}
        return step

    rest = [(doc, q) for q in (0, 1) for doc in list(texts[q])[begun[q]:] or texts[q]]
    fitting = F.broadcast(docs.sparkSession.createDataFrame(rest, f"doc_id {kind}, quality int"))
    found = sorted(map(tuple, map_rows(bodies.join(fitting, "doc_id"), make_features, "quality int, x array<double>").collect()))
    y, x = (np.array(v, float) for v in zip(*found))
    weight = np.where(y == 1, counts[1] / max(1, (y == 1).sum()), counts[0] / max(1, (y == 0).sum()))
    model.weights = fitted(x, y, weight * len(y) / weight.sum())
    return model


def score_quality(docs: DataFrame, model: QualityModel, held_out: Column) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document.

    ``score`` is the probability of a good label, for null and empty texts
    too; ``predicted`` is 1 from ``GOOD_FROM`` on.  Repeated rows are scored
    each.
    """
    def make():
        packers = model.packers()

        def step(batch):
            scores = model.score(np.array([features(t, packers) for t in batch["body"].to_pylist()]).reshape(-1, 3))
            return {"doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": scores,
                    "predicted": (scores >= GOOD_FROM).astype(np.int32)}
        return step

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", held_out.alias("held_out"), utf8("text").alias("body")), make,
                    f"doc_id {kind}, held_out boolean, score double, predicted int")
