"""Finding secrets in text: known shapes, and strings that look random.

Strings of the known shapes (assigned passwords and tokens, access keys, long
hex numbers) are found by pattern.  For the rest, two Markov models of
characters, one of random strings and one of ordinary identifiers, say how
much likelier a string is as the one than as the other.  The first is trained
on drawn strings, the second on names made of common words and on words of the
same corpus that no pattern touches.  Drawn strings that the models have not
seen set the ratio from which a string counts as random.  Of names made of
common words and numbers, fewer than 1 in 200 pass for random; of long numbers
behind a word, such as ``ISBN9783161484100``, about 1 in 30.
"""

from __future__ import annotations

import hashlib
import re
import string

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstats.llm.common import map_rows, sampled

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
#: Each assignment holds one of these, so texts without them need no search.
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")
#: Strings that the models judge: long, with letters and digits.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
HAS_BOTH = re.compile(r"(?=[^0-9]*[0-9])[^A-Za-z]*[A-Za-z]")
WORD = re.compile(r"[A-Za-z][A-Za-z0-9_]{5,}")
#: Alphabets of keys: hex, base 32 with all digits, base 62 and base 64.
ALPHABETS = ("0123456789abcdef", string.ascii_uppercase + string.digits, string.ascii_letters + string.digits,
             string.ascii_letters + string.digits + "+/")
#: Strings of each label that the models learn from, and documents that words are taken from.
SAMPLES, SAMPLE_DOCS = 20_000, 2_000
#: Share of each alphabet's shortest random strings that must be found; of longer ones more are.
RECALL = 0.99
#: Words that names in code, addresses and files are made of.
NAME_WORDS = """
    access account action active address admin album amount answer api app archive article asset audio author average
    backup balance bank base batch blog board body book border bottom box branch browser buffer build button cache
    calendar call camera cancel card cart case category center change channel chapter chart check child city class
    client close cloud code collection color column comment common community company compare config connection contact
    content context control copy cost count country course cover create credit current customer daily data database
    date day debug default delete delivery department description design detail device dialog digital directory
    discount display document domain download draft driver edit editor education element email employee enable end
    energy engine english entry error event example exchange export factory family feature field file filter final
    finance find first folder font footer form format forum frame friend front full function gallery game garden get
    global grade graph green group guide handle hash head health height help hidden history home hotel house html icon
    image import index info input insert install international invoice item january job journal json june key kitchen
    label language large last layer layout left length level library license light limit line link list load local
    location log login logo machine mail main manager map market master match maximum media member memory menu message
    method minimum mobile mode model module month movie music name national network new news next node note number
    object october offer office old online open option order original output overview owner package page parent part
    party password path payment people phone photo picture place plan platform player plugin point policy popular port
    position post power preview previous price print private process product profile program project property public
    publish quality quantity query question queue quick random range rate read record red region register release
    remote remove report request research reset resource response result return review right role room root row rule
    sale sample save scale school science screen script search season second section security select send september
    series server service session set shape share shipping shop show side sign simple site size small social software
    song sort sound source space special sport staff standard start state station status stock storage store story
    stream street string student study style subject submit summary summer support switch system table tag target task
    team template test text theme thread thumb ticket time title today tool top topic total track traffic training
    transaction travel tree trip type undo union unit university update upload url user valid value vendor version
    video view visit volume wait water weather web week weight white width window winter wood word work world write
    year yellow young zone""".split()

Span = tuple[int, int, int]  # start, place in KINDS, end


def known_spans(text: str) -> list[Span]:
    """Spans of the known shapes by start, leftmost first and without overlap within a kind."""
    found: list[Span] = []
    low = text.lower()
    if any(w in low for w in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def blocks(spans: list[Span]) -> list[tuple[int, int]]:
    """The places that sorted spans cover, without overlap."""
    found: list[tuple[int, int]] = []
    for start, _, end in spans:
        if found and start < found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((start, end))
    return found


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


class MarkovPair:
    """Log-likelihood ratios of character pairs: random strings against ordinary identifiers."""

    def __init__(self, random: list[str], ordinary: list[str]):
        tables = []
        for samples in (random, ordinary):
            codes = self.codes("\n".join(samples))
            pairs = np.bincount(codes[:-1] * 128 + codes[1:], minlength=128 * 128).reshape(128, 128) + 0.5
            tables.append(np.log(pairs / pairs.sum(axis=1, keepdims=True)))
        self.ratio = tables[0] - tables[1]
        unseen = random_strings(SAMPLES // 4, seed=13, longest=16)
        self.threshold = min(float(np.quantile([*map(self.score, unseen[i::len(ALPHABETS)])], 1 - RECALL))
                             for i in range(len(ALPHABETS)))

    @staticmethod
    def codes(text: str) -> np.ndarray:
        return np.frombuffer(b"\n" + text.encode("ascii") + b"\n", np.uint8).astype(np.int64)

    def score(self, text: str) -> float:
        """Mean ratio for each character; above 0 a random string is likelier."""
        codes = self.codes(text)
        return float(self.ratio[codes[:-1], codes[1:]].mean())


def random_strings(count: int, seed: int = 11, longest: int = 64) -> list[str]:
    """Strings of 16 to ``longest`` characters, drawn evenly from the alphabets of keys."""
    draw = np.random.default_rng(seed)
    tables = [np.array(list(a)) for a in ALPHABETS]
    return ["".join(draw.choice(tables[i % len(tables)], draw.integers(16, longest + 1))) for i in range(count)]


def ordinary_names(count: int, seed: int = 12) -> list[str]:
    """Names of two to five common words, most with a number, as code, addresses and files have them."""
    draw = np.random.default_rng(seed)
    words, names = np.array(NAME_WORDS), []
    for i in range(count):
        parts = draw.choice(words, draw.integers(2, 6)).tolist()
        if i % 4:
            number = str(draw.integers(1900, 2100) if i % 2 else draw.integers(10 ** draw.integers(1, 7)))
            parts.insert(draw.integers(1, len(parts) + 1), number)
        style = draw.integers(6)
        if style == 0:
            parts = [parts[0], *map(str.capitalize, parts[1:])]
        elif style == 1:
            parts = [*map(str.capitalize, parts)]
        elif style == 2:
            parts = [*map(str.upper, parts)]
        names.append(("", "", "_", "_", "-", "/")[style].join(parts))
    return names


def ordinary_words(docs: DataFrame, count: int) -> list[str]:
    """At most ``count`` distinct words of a bounded sample of the documents, without the known secrets."""
    def make():
        def step(batch):
            words: set[str] = set()
            for text in batch["text"].to_pylist():
                done = 0
                for start, end in [*blocks(known_spans(text)), (len(text), len(text))]:
                    words.update(WORD.findall(text[done:start]))
                    done = end
            return {"word": sorted(words)}
        return step

    words = map_rows(sampled(docs, SAMPLE_DOCS).where("text is not null").select("text"), make, "word string")
    return [r[0] for r in words.distinct().orderBy(F.xxhash64("word"), "word").limit(count).collect()]


def train(docs: DataFrame) -> MarkovPair:
    return MarkovPair(random_strings(SAMPLES // 4), ordinary_names(SAMPLES // 4) + ordinary_words(docs, SAMPLES))


def all_spans(text: str, models: MarkovPair) -> tuple[list[Span], list[Span]]:
    """Spans of the known shapes; the same with the random strings outside of them."""
    known, more = known_spans(text), []
    taken = iter([*blocks(known), (len(text), len(text) + 1)])
    start, end = next(taken)
    for found in CANDIDATE.finditer(text):  # both go from left to right
        while end <= found.start():
            start, end = next(taken)
        if found.end() <= start and HAS_BOTH.match(found[0]) and models.score(found[0]) >= models.threshold:
            more.append((found.start(), 3, found.end()))
    return known, sorted(known + more) if more else known


def find_secrets(docs: DataFrame, models: MarkovPair) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans`` of every document.

    Spans are written ``kind:start:end`` in code points, end exclusive, by
    start and then kind.  ``base_sha256`` is the digest of those of the known
    shapes.  Null and empty texts have none; repeated rows are searched each.
    """
    def make():
        def step(batch):
            out = {k: [] for k in ("n_assign", "n_access", "n_hex", "base_sha256", "spans")}
            for text in batch["text"].to_pylist():
                known, spans = all_spans(text or "", models)
                kinds = [kind for _, kind, _ in known]
                for name, value in zip(out, (kinds.count(0), kinds.count(1), kinds.count(2),
                                             hashlib.sha256(written(known).encode()).hexdigest(), written(spans))):
                    out[name].append(value)
            return {"doc_id": batch["doc_id"]} | out
        return step

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), make,
                    f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each secret replaced by its kind in brackets; overlapping ones are replaced as one."""
    parts, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def without_secrets(docs: DataFrame) -> DataFrame:
    """All of ``docs``, their secrets replaced in ``text``, and ``n_chars`` to match."""
    models = train(docs)

    def make():
        def step(batch):
            texts = [t and redacted(t, all_spans(t, models)[1]) for t in batch["text"].to_pylist()]
            out = dict(batch)
            if "n_chars" in out:
                old = zip(out["n_chars"].to_pylist(), batch["text"].to_pylist(), texts)
                out["n_chars"] = [n if a == b else len(b) for n, a, b in old]
            return out | {"text": texts}
        return step

    return map_rows(docs, make, docs.schema)
