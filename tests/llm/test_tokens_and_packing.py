"""Token counts and ids against the tokenizers library; packing plans against their rules."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelstats.llm.packing import pack, packing_plan
from reelstats.llm.tokens import WordCounts, WordIds, token_counts, tokenizer_file

ODD = ["", "a", "<|endoftext|>x<|startoftext|> y<|endof", "aaaaaaaaaaaa aaaa'sss don't I'LL've", "İstanbul ΣΑΣ Σ ﬁ",
       "日本語 テキスト 한국어 ́a é", "x\x1cy\x85z\xa0w v", "²³¼ 12345 ١٢٣", "👩‍👩‍👧 🎉!!" * 3, "a" * 5000, "ÀÉÎ ß ẞ Ⱥ ƛ ǅ", " \n\t ",
       "'s's't 'S '", "x" * 300 + "y" * 300]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file())


def test_odd_texts_as_the_library_has_them(library):
    want = [library.encode(t, add_special_tokens=False).ids for t in ODD]
    assert WordCounts(tokenizer_file())([t.encode() for t in ODD]) == list(map(len, want))
    assert [np.frombuffer(WordIds(tokenizer_file())(t.encode()), "<u4").tolist() for t in ODD] == want


def test_every_latin_letter_as_the_library_has_it(library):
    texts = [form.format(chr(c)) for c in range(0x21, 0x250) for form in ("{}", "a{}b", "{0}{0} x{0}")]
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    count, ids = WordCounts(tokenizer_file()), WordIds(tokenizer_file())
    assert count([t.encode() for t in texts]) == list(map(len, want))
    assert [np.frombuffer(ids(t.encode()), "<u4").tolist() for t in texts] == want


def test_words_that_differ_in_case_are_merged_once():
    ids = WordIds(tokenizer_file())
    assert ids(b"River") == ids(b"river") == ids(b"RIVER")
    assert list(ids.pieces) == ["river"]


def test_counts_of_documents(odd_docs, no_docs, library):
    got = sorted(map(tuple, token_counts(odd_docs, limit=100).collect()))
    rows = [(r["doc_id"], r["text"] or "") for r in odd_docs.collect()]
    sizes = [(i, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in rows]
    assert got == sorted((*s, s[2] > 100) for s in sizes)
    assert token_counts(no_docs).count() == 0


def test_pieces_fill_sequences_without_gaps(odd_docs, no_docs, library):
    size = 128
    rows = pack(odd_docs, size=size, keep_ids=True).collect()
    places, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append(r)
        assert zlib.crc32(r["ids"]) == r["ids_crc32"]
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= size
    for doc in {r["doc_id"]: r for r in odd_docs.collect()}.values():
        ids = [*library.encode(doc["text"] or "", add_special_tokens=False).ids, 0]
        own = {(r["piece"], r["start"], bytes(r["ids"])) for r in pieces[doc["doc_id"]]}
        assert own == {(i, at, np.array(ids[at:at + size], "<u4").tobytes()) for i, at in enumerate(range(0, len(ids), size))}
    assert len(places) <= -(-sum(r["length"] for r in rows) // size) + 1
    assert pack(no_docs).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_plan_places_every_piece_once(seed):
    lengths = np.minimum(np.random.default_rng(seed).lognormal(4, 1, 3000).astype(int) + 1, 500)
    counts = Counter(lengths.tolist())
    filled, placed = Counter(), Counter()
    rows = packing_plan(counts, 500)
    for i, (length, first, each, sequence, _) in enumerate(rows):
        last = rows[i + 1][1] if i + 1 < len(rows) and rows[i + 1][0] == length else counts[length]
        for number in range(last - first):
            filled[sequence + number // each] += length
            placed[length] += 1
    assert placed == counts
    assert max(filled.values()) <= 500
    assert len(filled) <= -(-int(lengths.sum()) // 500) + 1
