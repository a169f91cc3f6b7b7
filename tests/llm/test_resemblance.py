"""Near-duplicates by shared shingles against a comparison of all pairs."""

import random

import numpy as np
import pytest

from reelstats.llm import resemblance
from reelstats.llm.components import components
from reelstats.llm.resemblance import DOUBT, differing_bits, likely_pairs, odd_sketches, resembling, samples


def all_pairs(rows, percent=85, words=3):
    """``doc_id, set size, least linked id`` by comparing every two documents."""
    sets = []
    for _, text in rows:
        found = (text or "").encode().lower().split()
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            shared = len(one & sets[j])
            if shared and 100 * shared >= percent * (len(one) + len(sets[j]) - shared):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[find(i)] = min(doc, least.get(find(i), doc))
    return sorted(((doc, len(s), least.get(find(i))) for i, ((doc, _), s) in enumerate(zip(rows, sets))), key=str)


def edited(rng, words, share):
    """The text with so large a share of its words replaced by made-up ones."""
    return [f"new{rng.random()}" if rng.random() < share else w for w in words]


def made_up_texts(seed):
    """Chains and clusters of texts around the threshold, beside unrelated ones."""
    rng = random.Random(seed)
    rows = []
    for _ in range(25):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([2, 5, 12, 40, 150, 600]))]
        for _ in range(rng.choice([1, 1, 3, 14])):
            rows.append(edited(rng, base, rng.choice([0, 0.01, 0.02, 0.03, 0.05])))
            if rng.random() < 0.3:
                base = edited(rng, base, 0.03)
    rng.shuffle(rows)
    return [(i, " ".join(words)) for i, words in enumerate(rows)]


@pytest.mark.parametrize("block, shingles", [(4000, 2_000_000), (6, 900)])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, block, shingles):
    monkeypatch.setattr(resemblance, "BLOCK", block)
    monkeypatch.setattr(resemblance, "SHINGLES", shingles)
    rows = [row for seed in range(3) for row in made_up_texts(seed)]
    rows = [(i, text) for i, (_, text) in enumerate(rows)]
    got = resembling(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert sorted((tuple(r)[:3] for r in got), key=str) == all_pairs(rows)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


@pytest.mark.parametrize("block", [4000, 8])
def test_a_file_of_any_size_joins_all_that_may_be_linked(spark, monkeypatch, block):
    monkeypatch.setattr(resemblance, "BLOCK", block)
    rng = random.Random(7)
    rows, groups = [], []
    for size in [30, *[2] * 20, *[1] * 10]:  # made-up bitmaps: alike within a group, unrelated between groups
        sketch = rng.randbytes(64)
        groups.append(sorted(rng.randbytes(16) for _ in range(size)))
        rows += [(bytearray(code), 100, bytearray(sketch), [1]) for code in groups[-1]]
    rng.shuffle(rows)
    classes = spark.createDataFrame(rows, "code binary, size long, sketch binary, keys array<long>")
    roots = {bytes(r["node"]): bytes(r["root"]) for r in components(likely_pairs(classes, 85)).collect()}
    assert roots == {code: group[0] for group in groups for code in group[1:]}


def test_groups_of_odd_documents(spark, odd_docs, no_docs):
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()] + [(None, odd_docs.collect()[5]["text"]), (None, "Nobody else")]
    extra = spark.createDataFrame(rows[-2:], "doc_id long, text string")
    got = resembling(odd_docs.select("doc_id", "text").unionByName(extra)).collect()
    assert sorted((tuple(r)[:3] for r in got), key=str) == all_pairs(rows)
    assert resembling(odd_docs).count() == odd_docs.count()
    assert resembling(no_docs).count() == 0


def test_bitmaps_keep_links_and_tell_others_apart():
    rng = np.random.default_rng(5)

    def bits(shared, own):
        both = rng.integers(0, 2 ** 63, shared).astype(np.uint64)
        pair = [np.concatenate([both, rng.integers(0, 2 ** 63, own).astype(np.uint64)]) for _ in range(2)]
        one, other = odd_sketches(np.array([samples(s) for s in pair]))
        return int(np.bitwise_count(one ^ other).sum())

    assert max(bits(850, 75) for _ in range(1500)) <= differing_bits(85, DOUBT)
    assert min(bits(300, 350) for _ in range(300)) > differing_bits(85, DOUBT)
