"""Fingerprints by their definition, and groups of near-duplicates against all pairs."""

import random

import numpy as np
from xxhash import xxh64_intdigest

from reelstats.llm.components import components
from reelstats.llm.hamming import linked, near_links
from reelstats.llm.simhash import near_duplicates, simhash, without_near_duplicates


def by_definition(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text).replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(codes, distance=3):
    """Least index that links lead to, by comparing all pairs."""
    root = list(range(len(codes)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(codes):
            for j, b in enumerate(codes):
                if (a ^ b).bit_count() <= distance and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_odd_documents(odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    assert len(rows) == odd_docs.count()
    ids = sorted(texts)
    codes = [by_definition(texts[i] or "") for i in ids]
    want = {i: (f"{c:016x}", ids[r]) for i, c, r in zip(ids, codes, groups(codes))}
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == want
    assert near_duplicates(no_docs).count() == 0
    kept = without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {g for _, g in want.values()}


def test_one_row_of_each_group_is_kept(spark, odd_docs):
    assert without_near_duplicates(odd_docs).count() == near_duplicates(odd_docs).select("component_id").distinct().count()
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in ("stone", "river", "bread"))
    rows = [(1, one), (1, one), (2, one), (None, one), (None, two), (None, two), (5, three), (5, one), (6, three)]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, one), (5, three), (None, two)]


def test_long_text_in_parts():
    text = " ".join(str(i * i) for i in range(70_000))
    assert simhash(text.encode()) == by_definition(text)


def test_links_join_the_same_groups_as_all_pairs(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    codes = {rng.getrandbits(64) for _ in range(300)} | {0, 7, 2 ** 64 - 1}
    for _ in range(200):  # a dense group, and chains that only single steps join
        codes.add(centre ^ sum(1 << b for b in rng.sample(range(12), rng.randint(0, 6))))
        codes.add(rng.choice(sorted(codes)) ^ 1 << rng.randrange(64))
    codes = sorted(codes, key=lambda c: c - 2 ** 64 if c >> 63 else c)
    signed = [c - 2 ** 64 if c >> 63 else c for c in codes]
    links = near_links(spark.createDataFrame([(c,) for c in signed], "code long"), 3)
    root = {r["node"]: r["root"] for r in components(links).collect()}
    assert [root.get(c, c) for c in signed] == [signed[r] for r in groups(codes)]


def test_a_dense_file_gives_few_links():
    codes = np.unique(np.random.default_rng(1).integers(0, 2 ** 10, 900).astype(np.uint64))
    a, b = linked(codes, 3)
    assert sum(map(len, a)) == sum(map(len, b)) == len(codes) - 1
