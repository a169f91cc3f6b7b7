"""Fingerprints that tell how much of a text has changed.

A text is a set of paragraph digests, and its fingerprint an invertible Bloom
lookup table of them: each digest is added into one cell of each of three
rows, where a cell keeps a count, the XOR of its digests and the XOR of their
checks.  Subtracting two tables leaves only what differs.  A cell with a single
digest gives it away; taking it out of its other cells uncovers more, until
the table is empty and all differing digests are known.  If a table is too
small for that, the digests are dealt into groups with a table each, and a
group that still fails is tried again with larger tables.

All steps are SQL expressions on one row, so a document never leaves its task
but to meet the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A paragraph is a line; longer lines are cut every so many characters.
PARAGRAPH = 128
#: Cells in each of the three rows of a fingerprint, and of the tables tried after it.
CELLS = 8
LARGER = (8, 16, 32, 64, 128)
#: Digests of both texts for each group of the larger tables, on average.
GROUP = 8
#: Rounds of peeling; a table that is not empty by then counts as failed.
ROUNDS = 12
#: Width of the id ranges in which a document looks for its successor.
RANGE = 512

EMPTY = "named_struct('n', 0, 'x', 0L, 'h', 0L)"


def digests(text: str) -> str:
    """The distinct digests of a text's paragraphs."""
    return f"array_distinct(transform(regexp_extract_all({text}, '[^\\n]{{1,{PARAGRAPH}}}', 0), p -> xxhash64(p)))"


def in_cell(digest: str, cell: str, cells: str) -> str:
    """Whether a digest belongs in a cell; each row of cells goes by other bits."""
    return f"pmod(shiftrightunsigned({digest}, 16 + 12 * ({cell} div {cells})), {cells}) = {cell} % {cells}"


def check(digest: str) -> str:
    return f"(hash({digest}) & 4294967295L)"


def table(keys: str, cells: str) -> str:
    """The cells of a set of digests: three rows, one after another."""
    return f"""transform(sequence(0, 3 * {cells} - 1), c ->
        aggregate(filter({keys}, k -> {in_cell('k', 'c', cells)}), {EMPTY},
                  (a, k) -> named_struct('n', a.n + 1, 'x', a.x ^ k, 'h', a.h ^ {check('k')})))"""


def peeled(one: str, other: str, cells: str) -> str:
    """How many digests two tables differ in; null if the difference can't be peeled."""
    taken_out = f"""transform(s.cells, (c, i) ->
        aggregate(filter(pure, p -> {in_cell('p.x', 'i', cells)}), c,
                  (a, p) -> named_struct('n', a.n - p.n, 'x', a.x ^ p.x, 'h', a.h ^ p.h)))"""
    pure = f"array_distinct(filter(s.cells, c -> abs(c.n) = 1 AND c.h = {check('c.x')}))"
    start = f"""named_struct('cells', zip_with({one}, {other}, (a, b) ->
        named_struct('n', a.n - b.n, 'x', a.x ^ b.x, 'h', a.h ^ b.h)), 'found', 0, 'more', true)"""
    step = f"""IF(s.more, element_at(transform(array({pure}), pure ->
        IF(size(pure) = 0, named_struct('cells', s.cells, 'found', s.found, 'more', false),
           named_struct('cells', {taken_out}, 'found', s.found + size(pure), 'more', true))), 1), s)"""
    return f"""aggregate(sequence(1, {ROUNDS}), {start}, (s, r) -> {step},
        s -> IF(forall(s.cells, c -> c.n = 0 AND c.x = 0 AND c.h = 0), s.found, CAST(NULL AS INT)))"""


def grouped(one: str, other: str) -> str:
    """How many digests two sets differ in, by groups with tables as large as they need.

    Each part looks through all digests that it is dealt from, so those of long texts
    are dealt out in three steps, about the cube root of the number of groups each time.
    """
    tries = f"""aggregate(array({', '.join(map(str, LARGER))}), CAST(NULL AS INT),
        (done, m) -> coalesce(done, {peeled(table('g.a', 'm'), table('g.b', 'm'), 'm')}))"""
    # Beyond the largest table, the digests themselves are compared.
    plain = "size(array_except(g.a, g.b)) + size(array_except(g.b, g.a))"

    def dealt(a: str, b: str, by: str, parts: str) -> str:
        return f"""transform(sequence(0, {parts} - 1), i -> named_struct(
            'a', filter({a}, k -> pmod({by}, {parts}) = i), 'b', filter({b}, k -> pmod({by}, {parts}) = i)))"""

    groups = f"CAST((size({one}) + size({other})) / {GROUP} AS INT) + 1"
    counted = f"""aggregate({dealt(one, other, 'k', 'w.n')}, 0, (sum, e) -> sum +
        aggregate({dealt('e.a', 'e.b', 'k div w.n', 'w.n')}, 0, (part, f) -> part +
        aggregate({dealt('f.a', 'f.b', 'k div w.n div w.n', 'w.last')}, 0, (least, g) -> least + coalesce({tries}, {plain}))))"""
    widths = f"""transform(transform(array({groups}), g -> named_struct('g', g, 'n', greatest(1, CAST(0.8D * cbrt(g) AS INT)))),
        w -> named_struct('n', w.n, 'last', CAST(ceil(w.g / (w.n * w.n)) AS INT)))"""
    return f"element_at(transform({widths}, w -> {counted}), 1)"


def likeness(one: str, other: str) -> str:
    """Shared digests over all digests of two texts, from columns ``<name>_keys`` and ``<name>_table``."""
    differ = (f"coalesce({peeled(f'{one}_table', f'{other}_table', str(CELLS))}, "
              f"{grouped(f'{one}_keys', f'{other}_keys')})")
    return f"""element_at(transform(array({differ}), d -> IF(size({one}_keys) + size({other}_keys) = 0, 1D,
        (size({one}_keys) + size({other}_keys) - d) / (size({one}_keys) + size({other}_keys) + d))), 1)"""


def as_text(cells: str) -> str:
    return f"""array_join(transform({cells}, c ->
        concat(lpad(hex(c.n), 4, '0'), lpad(hex(c.x), 16, '0'), lpad(hex(c.h), 8, '0'))), '')"""


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id, text, next_text`` with the text of the next id, after the last that of the first.

    Ids are cut into ranges of ``RANGE``, each of which also gets the first
    document of the range after it.  Rows with an equal id follow each other
    by text; a null id comes first.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place.alias("_at"),
                       F.floor(place / RANGE).alias("_range"))
    by_range = Window.orderBy("_range")  # one row for each range
    heads = (rows.groupBy("_range").agg(F.min("_at").alias("_head"))
             .select("_head", F.coalesce(F.lag("_range").over(by_range), F.max("_range").over(Window.partitionBy()))
                     .alias("_before")))
    first = (rows.join(heads, F.col("_at") == F.col("_head")).groupBy("_before").agg(F.min("text").alias("text"))
             .select(F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"), "text",
                     F.lit(None).cast("long").alias("_at"), F.col("_before").alias("_range")))
    order = Window.partitionBy("_range").orderBy(F.col("_at").asc_nulls_last(), "text")
    return (rows.unionByName(first).withColumn("next_text", F.lead("text").over(order))
            .where("_at is not null").select("doc_id", "text", "next_text"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, an edited version of it, and compare it with that and the next document.

    The edited text has the last half of its characters replaced by the first
    as many of the next document.  Returns ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``; the last two are
    the share of paragraphs in common, 1 for two empty texts.  Null texts
    count as empty.
    """
    half = "CAST(n_chars DIV 2 AS INT)"
    rows = (with_next(docs).withColumn("n_chars", F.length("text").cast("long"))
            .withColumn("edited", F.expr(f"concat(left(text, CAST(n_chars AS INT) - {half}), left(next_text, {half}))")))
    keys = rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       *[F.expr(digests(text)).alias(f"{name}_keys")
                         for name, text in (("own", "text"), ("edited", "edited"), ("next", "next_text"))])
    tables = keys.select("*", *[F.expr(table(f"{name}_keys", str(CELLS))).alias(f"{name}_table")
                                for name in ("own", "edited", "next")])
    return tables.select("doc_id", "n_chars", "edited_sha256", F.expr(as_text("own_table")).alias("fingerprint"),
                         F.expr(as_text("edited_table")).alias("edited_fingerprint"),
                         F.expr(likeness("own", "edited")).alias("near_edited"),
                         F.expr(likeness("own", "next")).alias("near_next"))
