"""Repeated passages against a search of every place and period."""

import random
import time

import numpy as np
import pytest

from reelstats.llm.repeats import numbered, repeated_passages, runs_of


def every_run(words, least=24, turns=3):
    found = []
    for period in range(1, len(words) // turns + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(least, turns * period):
                part = words[at:end + period]
                if not any(part[q:] == part[:-q] for q in range(1, period)):
                    found.append((at, end + period - at, period))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def text_with_runs(rng):
    """Made-up words over a small alphabet with stretches repeated, cut off and nested."""
    words = []
    while len(words) < rng.choice([30, 200, 700]):
        turn = rng.choices("abcdefgh"[:rng.choice([1, 2, 8])], k=rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33, 64, 65]))
        if rng.random() < 0.3:
            turn = turn * rng.randint(2, 9) + ["x"]
        words += (turn * rng.randint(1, 9))[:rng.randint(1, 400)]
        words += rng.choices("abcdefghijklmnop", k=rng.choice([0, 1, 20]))
    return words


@pytest.mark.parametrize("seed", range(150))
def test_runs_equal_a_search_of_every_place_and_period(seed):
    words = text_with_runs(random.Random(seed))
    assert runs_of(numbered(words)) == every_run(words)


def test_a_very_long_text_takes_seconds():
    rng = np.random.default_rng(1)
    numbers = np.concatenate([rng.integers(0, 5000, 400_000), np.tile(rng.integers(0, 99, 50_000), 4), np.zeros(600_000, int)])
    start = time.monotonic()
    assert {(400_000, 200_000, 50_000), (600_000, 600_000, 1)} <= {(s - s % 10, n - n % 10, p) for s, n, p in runs_of(numbers)}
    assert time.monotonic() - start < 30


def test_passages_of_odd_documents(spark, odd_docs, no_docs):
    chant = "once upon a time there was "
    extra = spark.createDataFrame([(900, "Well: " + chant * 5 + "a king"), (None, "na " * 24), (901, "na " * 23)], "doc_id long, text string")
    rows = repeated_passages(odd_docs.select("doc_id", "text").unionByName(extra)).collect()
    assert len(rows) == odd_docs.count() + 3
    found = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in rows}
    assert found[900] == ([(1, 30, 6)], "Well: " + chant + "a king")
    assert found[None] == ([(0, 24, 1)], "na")
    assert found[901] == ([], "na " * 22 + "na")
    for r in odd_docs.collect():
        words = (r["text"] or "").split()
        runs, collapsed = found[r["doc_id"]]
        assert runs == every_run(words)
        assert runs or collapsed == " ".join(words)
    assert repeated_passages(no_docs).count() == 0
