"""Nearest codes against a full scan; mixes against a water-filling loop."""

import random

import numpy as np

from reelstats.llm.mixing import mix, mix_sizes
from reelstats.llm.nearest import nearest, search, sign_codes


def test_nearest_against_a_full_scan(spark):
    rng = random.Random(2)
    codes = [rng.getrandbits(63) for _ in range(300)] + [5] * 40
    codes += [c ^ 1 << rng.randrange(62) for c in codes[:100]]
    rows = list(enumerate(codes))
    frame = spark.createDataFrame([*rows, rows[0], (None, 5), (999, None)], "vec_id long, code long")
    got = sorted(map(tuple, nearest(frame, frame.where("vec_id % 20 = 0"), k=5).collect()))
    want = []
    for i in range(0, len(codes), 20):
        near = sorted(((codes[i] ^ c).bit_count(), j) for j, c in rows if j != i)[:5]
        want += [(i, n, j, d) for n, (d, j) in enumerate(near, 1)]
    assert got == want
    assert nearest(frame.limit(0), frame.limit(0)).count() == 0


def test_search_grows_until_it_is_sure():
    rng = np.random.default_rng(4)
    codes = np.unique(rng.integers(0, 2 ** 62, 5000))
    queries = np.append(codes[:20] ^ 3, rng.integers(0, 2 ** 62, 20))
    query, code, far = search(codes, np.ones(len(codes), np.int64), queries, 4)
    for i, own in enumerate(queries):
        every = np.bitwise_count(codes ^ own).astype(int)
        order = np.lexsort((np.arange(len(codes)), every))[:4]
        mine = np.flatnonzero(query == i)
        assert sorted(zip(far[mine], code[mine])) == sorted(zip(every[order], order))


def test_vectors_with_gaps(spark):
    rows = [(1, [1.0, None, 2.0]), (2, [float("nan"), 0.0, 0.0]), (3, None), (4, []), (5, [1.0, 0.0, 2.0])]
    got = {r["vec_id"]: r["code"] for r in sign_codes(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert got.keys() == {1, 2, 4, 5}
    assert got[1] == got[5] and got[2] == got[4] == 0


def budgets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Targets by sharing what is left again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weigh = {s: weights[i % 3] for i, s in enumerate(names)}
    full, rest = {}, share * sum(sizes.values())
    while True:
        free = [s for s in names if s not in full]
        level = {s: rest * weigh[s] / sum(weigh[f] for f in free) for s in free}
        over = [s for s in free if level[s] > most * sizes[s]]
        if not over:
            return full | level
        for s in over:
            full[s] = most * sizes[s]
            rest -= full[s]


def test_mix_meets_every_budget(odd_docs, no_docs):
    docs = odd_docs.collect()
    rows = mix_sizes(odd_docs).collect()
    assert sorted((r["doc_id"], r["size"]) for r in rows) == sorted((d["doc_id"], len((d["text"] or "").split())) for d in docs)
    source = {d["doc_id"]: d["source"] for d in docs}
    sizes, taken, targets = {}, {}, {}
    for r in rows:
        name = source[r["doc_id"]]
        sizes[name] = sizes.get(name, 0) + r["size"]
        taken[name] = taken.get(name, 0) + r["taken"]
        targets[name] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    want = budgets(sizes)
    for name in sizes:
        assert abs(targets[name] - want[name]) < 1e-6 and abs(taken[name] - want[name]) <= 0.5
    mixed = mix(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert sum(len(r["text"].split()) for r in mixed.collect()) == sum(taken.values())
    assert mix_sizes(no_docs).count() == mix(no_docs).count() == 0


def test_mix_repeats_whole_documents_and_cuts_one_of_each_source(spark):
    rows = [(i, "".join(f"w{i}.{j} \n" for j in range(i % 13)), "abc"[i % 7 % 3], 1) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")
    times, begun = {}, {}
    for r in mix(docs).collect():
        whole = rows[r["doc_id"]][1]
        if r["text"] == whole:
            times.setdefault(r["source"], {}).setdefault(r["doc_id"], []).append(1)
        else:
            assert whole.startswith(r["text"]) and r["n_chars"] == len(r["text"])
            begun[r["source"]] = begun.get(r["source"], 0) + 1
    sizes = {s: sum(i % 13 for i, _, of, _ in rows if of == s) for s in "abc"}
    for source, target in budgets(sizes).items():
        often = int(round(target) // sizes[source])
        mine = [len(times.get(source, {}).get(i, [])) for i, _, of, _ in rows if of == source and i % 13]
        assert set(mine) <= {often, often + 1} and begun.get(source, 0) <= 1
