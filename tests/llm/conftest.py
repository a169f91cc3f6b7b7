import pytest
from pyspark.sql import functions as F

WORDS = "the river runs past old stone houses where people meet to talk about bread rain and music every day".split()


def prose(seed: int, count: int) -> str:
    """Made-up text of so many words, different for each seed."""
    return " ".join(WORDS[(seed * 7 + i * i * (seed + 3)) % len(WORDS)] + "s" * (i * seed % 3) for i in range(count))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, empty and long texts, copies, a repeated row and columns with names of our own."""
    texts = [None, "", " \n\t", "One", "one  ", prose(1, 60), prose(1, 60), prose(2, 3000), "é ß " + prose(3, 40),
             "\n".join(prose(i, 12) for i in range(30)), prose(4, 200), prose(4, 199) + " end"]
    sources = ["b", None, "a", "b", None, "b", "b", "c", "c", "b", "a", "a"]
    rows = [(i * 3, t, "en", s, len(t or "")) for i, (t, s) in enumerate(zip(texts, sources))]
    frame = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, lang string, source string, n_chars int")
    return frame.withColumns({name: F.lit("x") for name in ("size", "code", "length", "row", "score", "_hash", "query")})


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
