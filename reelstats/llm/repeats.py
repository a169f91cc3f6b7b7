"""Passages that repeat over and over, found in every text and cut to one turn.

A run is a stretch of words with a smallest period: words one period apart are
equal, and no neighbouring word goes on that way.  Comparing every place with
every period would be quadratic, so periods are proposed by a dictionary of
factors: stretches of 1, 2, 4, 8, ... words are numbered so that equal ones share
a number, each from the numbers of its two halves.  Inside a run, a stretch at
least as long as the period occurs again exactly one period later.  Places whose
next occurrence is equally far away follow each other there, and each such
progression is extended by comparing words and kept once.  Stretches that occur
only once in a text leave the dictionary, so ordinary prose is done after a few
lengths.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame

from reelstats.llm.common import map_rows, utf8

#: A run has at least so many words, and at least so many turns.
WORDS, TURNS = 24, 3
#: The shortest factors that propose periods; with a period up to this, they fit into every run twice.
FIRST = 16

Run = tuple[int, int, int]  # start, length, period


def progressions(numbers: np.ndarray) -> list[Run]:
    """``first place, last place + factor, period`` of places whose factor occurs again one period later."""
    found, size, count = [], 1, len(numbers)
    name = numbers.astype(np.int64)
    at = np.arange(count)
    while size * 2 <= count:
        at = at[at + 2 * size <= count]
        at = at[(name[at] >= 0) & (name[at + size] >= 0)]
        if not len(at):
            break
        pair = name[at] * count + name[at + size]
        order = np.argsort(pair, kind="stable")
        at, pair, size = at[order], pair[order], size * 2
        same = np.append(pair[1:] == pair[:-1], False)
        if size >= FIRST:
            gap = np.append(np.diff(at), 0)
            near = np.flatnonzero(same & (gap <= size) & ((gap > size // 2) | (size == FIRST)))
            place, gap = at[near], gap[near]
            by = np.lexsort((place, gap))
            place, gap = place[by], gap[by]
            cuts = np.flatnonzero((np.diff(place) != 1) | (np.diff(gap) != 0)) + 1
            if len(place):
                found += zip(place[np.append(0, cuts)].tolist(), (place[np.append(cuts, len(place)) - 1] + size).tolist(),
                             gap[np.append(0, cuts)].tolist())
        again = same | np.append(False, same[:-1])
        name = np.full(count, -1)
        number = np.cumsum(np.append(True, ~same[:-1]))
        at = at[again]
        name[at] = number[again]
    return found


def agreeing(numbers: np.ndarray, period: int, start: int, step: int) -> int:
    """How many words from ``start`` on, going by ``step`` 1 or -1, equal the word one period before or after."""
    done, block = 0, 64
    while True:
        at = start + step * np.arange(done, done + block)
        at = at[(at >= 0) & (at < len(numbers))]
        differ = numbers[at] != numbers[at - step * period]
        if differ.any():
            return done + int(differ.argmax())
        if len(at) < block:
            return done + len(at)
        done, block = done + block, block * 2


def runs_of(numbers: np.ndarray) -> list[Run]:
    """All runs of a text whose equal words have equal numbers below its length, by start and then period."""
    found = set()
    if len(numbers) >= WORDS:
        for start, end, period in progressions(numbers):
            start -= agreeing(numbers, period, start - 1, -1)
            end += period
            end += agreeing(numbers, period, end, 1)
            if end - start >= max(WORDS, TURNS * period):
                found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def numbered(words: list[bytes]) -> np.ndarray:
    """For each word, the place where it first occurs."""
    return np.fromiter(map({}.setdefault, words, itertools.count()), np.int64, len(words))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` of every document.

    ``runs`` lists ``start, length, period`` in words, by start and then period, of
    every stretch of at least 24 words and three turns.  ``collapsed`` is the text's
    words with one space between them, without those that a run holds beyond its
    first turn.  Words lie between white space.  Null and empty texts have no runs
    and collapse to an empty text; repeated rows are searched each.
    """
    def make():
        def step(batch):
            runs, collapsed = [], []
            for text in batch["body"].to_pylist():
                words = text.split()
                own = runs_of(numbered(words))
                if own:
                    keep = np.ones(len(words), bool)
                    for start, length, period in own:
                        keep[start + period:start + length] = False
                    words = itertools.compress(words, keep)
                runs.append([dict(zip(("start", "length", "period"), run)) for run in own])
                collapsed.append(b" ".join(words).decode("utf-8", "replace"))
            return {"doc_id": batch["doc_id"], "runs": runs, "collapsed": collapsed}
        return step

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", utf8("text").alias("body")), make,
                    f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
