"""Token ids and token counts of whole texts under a published tokenizer file.

``token_counts`` merges symbols itself: the pre-tokens of a batch lie end to
end in numpy arrays, and each pass applies the lowest-ranked pair of every
pre-token at once, until no pair is left.  What remains are its tokens.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Hashable

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reelstats.llm.common import held, map_rows, utf8

#: The usual tokenizer file, below the folder that TOKENIZER_DIR names.
WORD_BPE = "word_bpe_49k.json"
#: Entries that each cache of a Python worker may hold before it starts anew.
CACHE = 700_000
#: Words whose token ids a Python worker keeps, beside up to as many that it met before them.
RECENT = 200000
#: Words longer than this many bytes are not cached.
LONG = 200
#: Bytes of text whose new words are merged together.
GROUP = 4_000_000
#: Pre-tokens merged together; so many stay in the processor's cache.
AT_ONCE = 8192
NONE = np.iinfo(np.int32).max


def tokenizer_file(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE)


class WordSplitter:
    """Cuts text into the pre-tokens that the tokenizer file asks for.

    For tokenizers that drop white space, so that the words between it can
    be treated one by one.  Words of common Latin characters are cut with the
    file's own pattern; all others are left to the tokenizers library.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as handle:
            self.config = json.load(handle)
        pair = self.tokenizer.encode("a b", add_special_tokens=False).ids
        apart = [self.tokenizer.encode(x, add_special_tokens=False).ids for x in "ab"]
        if pair != apart[0] + apart[1]:
            raise ValueError(f"{path}: white space takes part in its tokens")
        self.special = [t["content"] for t in self.config["added_tokens"]]
        self.special_at = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.pattern = self._pattern()
        # Without capitals like U+018F, whose lower case leaves the range.
        plain = "".join(re.escape(c) for c in map(chr, (*range(0x21, 0x7F), *range(0xA1, 0x200)))
                        if max(c.lower()) < "\u0200")
        self.common = re.compile(f"[{plain}]+").fullmatch
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.bytes_as_text = {c: level.pre_tokenize_str(chr(c))[0][0] for c in range(0xA1, 0x200)}

    def _pattern(self) -> re.Pattern | None:
        """The file's split pattern with its letter and number classes written out for plain words."""
        steps = [n["type"] for n in (self.config["normalizer"] or {}).get("normalizers", [])]
        splits = (self.config["pre_tokenizer"] or {}).get("pretokenizers", [])
        if steps != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in splits] != ["Split", "ByteLevel"]:
            return None
        found = splits[0]["pattern"].get("Regex", "")
        for kind in "LN":
            own = "".join(re.escape(chr(c)) for c in range(0x200) if unicodedata.category(chr(c))[0] == kind)
            found = found.replace(rf"\p{{{kind}}}", own)
        return re.compile(found)

    def is_plain(self, word: str) -> bool:
        """Whether a word has common Latin characters only."""
        return word.isascii() and word.isprintable() and " " not in word or self.common(word) is not None

    def plain(self, word: str) -> list[str]:
        """The pre-tokens of a plain word, cut with the file's own pattern."""
        parts = self.pattern.findall(word.lower())
        return parts if word.isascii() else [p.translate(self.bytes_as_text) for p in parts]

    def __call__(self, word: str) -> list[str]:
        """The pre-tokens of one word without special tokens, bytes written as the vocabulary writes them."""
        if self.pattern is not None and self.is_plain(word):
            return self.plain(word)
        normalizer, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        return [p for p, _ in cut.pre_tokenize_str(normalizer.normalize_str(word) if normalizer else word)]


class MergeTable:
    """Byte-pair merges as sorted arrays, applied to many pre-tokens at once."""

    def __init__(self, config: dict):
        model = config["model"]
        self.vocab, self.suffix = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        suffix = self.suffix
        keys = np.array([self.vocab[a] << 32 | self.vocab[b] for a, b in pairs], np.int64)
        made = np.array([self.vocab[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int32), made
        self.last = {c: self.vocab[c + suffix] for c in self.vocab if len(c) == 1 and c + suffix in self.vocab}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NONE)

    def count(self, pieces: list[str]) -> np.ndarray:
        """How many symbols of each non-empty pre-token survive all merges."""
        vocab, last = self.vocab, self.last
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        symbol = np.fromiter((s for p in pieces for s in (*map(vocab.__getitem__, p[:-1]), last[p[-1]])),
                             np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(pieces)), sizes)
        counts = np.zeros(len(pieces), np.int64)
        follows = np.append(owner[1:] == owner[:-1], False)
        ranks = np.full(len(symbol), NONE, np.int32)
        at = np.flatnonzero(follows)
        ranks[at] = self.rank(symbol[at], symbol[at + 1])
        while len(symbol):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.minimum.reduceat(ranks, starts)
            lengths = np.diff(np.append(starts, len(symbol)))
            counts[owner[starts]] = lengths
            live = np.repeat(lowest < NONE, lengths)
            lowest = np.repeat(lowest, lengths)
            if not live.all():  # finished pre-tokens leave the arrays
                symbol, owner, ranks, lowest = symbol[live], owner[live], ranks[live], lowest[live]
                if not len(symbol):
                    break
            hit = np.flatnonzero(ranks == lowest)
            # In a run like "aaa" the pairs overlap; every second one, from the left, is merged.
            run = np.maximum.accumulate(np.where(np.append(True, np.diff(hit) != 1), np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
            symbol[hit] = self.made[ranks[hit]]
            keep = np.ones(len(symbol), bool)
            keep[hit + 1] = False
            moved = hit - np.arange(len(hit))  # where the merged symbols lie afterwards
            symbol, owner, ranks = symbol[keep], owner[keep], ranks[keep]
            ranks[moved] = NONE
            touched = np.concatenate([moved, moved[moved > 0] - 1])
            touched = touched[touched < len(symbol) - 1]
            touched = touched[owner[touched] == owner[touched + 1]]
            ranks[touched] = self.rank(symbol[touched], symbol[touched + 1])
        return counts


class WordCounts:
    """Token counts of words; a worker keeps those it has met."""

    def __init__(self, path: str):
        self.split = WordSplitter(path)
        self.merges = MergeTable(self.split.config)
        self.words: dict[bytes, int] = {}
        self.pieces: dict[str, int] = {}

    def learn(self, words: set[bytes]) -> dict[bytes, int]:
        """The counts of new words, merging each new pre-token once."""
        cut: dict[bytes, list[str]] = {}
        extra: dict[bytes, int] = {}
        for word in words:
            text, parts = word.decode("utf-8", "replace"), []
            if "<" in text or self.split.pattern is None:
                plain = self.split.special_at.split(text)
                extra[word] = len(plain) - 1  # each special token is one token
                parts = [p for x in plain if x for p in self.split(x)]
            else:
                parts = self.split(text)
            cut[word] = parts
        new = list({p for parts in cut.values() for p in parts} - self.pieces.keys())
        known = {}
        for i in range(0, len(new), AT_ONCE):
            known.update(zip(new[i:i + AT_ONCE], self.merges.count(new[i:i + AT_ONCE]).tolist()))
        if len(self.pieces) > CACHE:
            known |= {p: self.pieces[p] for parts in cut.values() for p in parts if p not in known}
            self.pieces = {}
        self.pieces.update(known)
        of = self.pieces.__getitem__
        found = {w: sum(map(of, parts)) + extra.get(w, 0) for w, parts in cut.items()}
        for p in new:
            if len(p) > LONG:
                self.pieces.pop(p, None)
        return found

    def __call__(self, texts: list[bytes]) -> list[int]:
        out: list[int] = []
        group: list[list[bytes]] = []
        held = 0
        for i, text in enumerate(texts):
            group.append(text.split())
            held += len(text)
            if held < GROUP and i < len(texts) - 1:
                continue
            if len(self.words) > CACHE:
                self.words = {}
            known = self.words
            known.update(self.learn({w for words in group for w in words if w not in known}))
            out += [sum(map(known.__getitem__, words)) for words in group]
            for word in {w for words in group for w in words if len(w) > LONG}:
                del known[word]
            group, held = [], 0
        return out


class Recent(dict):
    """Results of ``make`` by key; those not asked for lately are dropped.

    Once ``most`` entries are in, they become the older half, and the half before
    them goes.  An entry found there moves back, so frequent keys stay.
    """

    def __init__(self, make: Callable[[Hashable], bytes], most: int):
        super().__init__()
        self.make, self.most, self.older = make, most, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
            if len(key) > LONG:
                return value
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class WordIds:
    """Token ids of texts as little-endian 32-bit bytes, word by word from the tokenizers library.

    Words that differ in case or punctuation share their pre-tokens, so those are kept as well.
    """

    def __init__(self, path: str, recent: int = RECENT):
        self.split = WordSplitter(path)
        self.split.config = None  # the library holds the merges itself
        self.tokenize = self.split.tokenizer.model.tokenize
        ids = 1 + max(self.split.tokenizer.get_vocab().values())
        self.id_bytes = [i.to_bytes(4, "little") for i in range(ids)]
        self.words, self.pieces = Recent(self.word, recent), Recent(self.piece, recent // 2)

    def piece(self, piece: str) -> bytes:
        found = self.tokenize(piece)
        return self.id_bytes[found[0].id] if len(found) == 1 else b"".join([self.id_bytes[t.id] for t in found])

    def word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if self.split.pattern is None or "<" in text or not self.split.is_plain(text):
            ids = self.split.tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, "<u4").tobytes()
        parts = self.split.plain(text)
        return self.pieces[parts[0]] if len(parts) == 1 else b"".join(map(self.pieces.__getitem__, parts))

    def __call__(self, text: bytes) -> bytes:
        return b"".join(map(self.words.__getitem__, text.split()))


def token_counts(docs: DataFrame, path: str | None = None, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row of ``docs``.

    Counts are those of the tokenizers library without begin and end tokens;
    a special token's string inside a text counts as that one token.  Null
    and empty texts have no tokens; repeated rows are counted each.
    """
    path = tokenizer_file(path)

    def make():
        count = held(WordCounts, path)

        def step(batch):
            texts = batch["body"].to_pylist()
            tokens = count(texts)
            return {"doc_id": batch["doc_id"], "n_bytes": list(map(len, texts)), "n_tokens": tokens,
                    "over_limit": [n > limit for n in tokens]}
        return step

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", utf8("text").alias("body")), make,
                    f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
