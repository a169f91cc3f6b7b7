"""Likeness from peeled tables against sets of paragraphs."""

import hashlib
import re
import time

from reelstats.llm.fingerprints import edited_fingerprints


def paragraphs(text):
    return set(re.findall(r"[^\n]{1,128}", text))


def likeness(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def test_odd_documents(odd_docs, no_docs):
    rows = sorted(edited_fingerprints(odd_docs).collect())
    docs = sorted((r["doc_id"], r["text"] or "") for r in odd_docs.collect())
    assert [r["doc_id"] for r in rows] == [i for i, _ in docs]
    for row, (_, text), (_, after) in zip(rows, docs, docs[1:] + docs[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert abs(row["near_edited"] - likeness(paragraphs(text), paragraphs(edited))) < 1e-9
        assert abs(row["near_next"] - likeness(paragraphs(text), paragraphs(after))) < 1e-9
        assert (row["fingerprint"] == row["edited_fingerprint"]) == (paragraphs(text) == paragraphs(edited))
    assert edited_fingerprints(no_docs).count() == 0


def test_successors_across_id_ranges(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in (-5, 3, 700, 701, 99_999)], "doc_id long, text string")
    rows = sorted(edited_fingerprints(docs).collect())
    texts = ["text -5", "text 3", "text 700", "text 701", "text 99999"]
    want = [a[:len(a) - len(a) // 2] + b[:len(a) // 2] for a, b in zip(texts, texts[1:] + texts[:1])]
    assert [r["edited_sha256"] for r in rows] == [hashlib.sha256(t.encode()).hexdigest() for t in want]


def test_very_long_texts_take_seconds(spark):
    # Made-up texts of more than a megabyte that share every other line.
    texts = ["\n".join(f"line {i if i % 2 else -i - own} of a long text" for i in range(40_000)) for own in (0, 10 ** 7)]
    start = time.monotonic()
    rows = sorted(edited_fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())
    assert time.monotonic() - start < 120
    assert abs(rows[0]["near_next"] - likeness(*map(paragraphs, texts))) < 1e-9
