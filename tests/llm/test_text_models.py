"""Secrets, languages and quality: exact spans, and accuracy on held-out texts."""

import hashlib
import random
import time

from pyspark.sql import functions as F

from reelstats.llm.language import in_known_language, predict_languages
from reelstats.llm.quality import learn_quality, score_quality
from reelstats.llm.secret_scan import (ALPHABETS, CANDIDATE, HAS_BOTH, MarkovPair, all_spans, find_secrets, known_spans,
                                       ordinary_names, random_strings, redacted, train, without_secrets)

#: Made-up languages, two of which share a script that is not Latin.
SYLLABLES = {"aa": "ka lo mi tu re sa no".split(), "bb": "sch wer ung ein mit ter zu".split(),
             "cc": "по ла ни го ре во да".split(), "dd": "ій ще ла ні гу ює да".split()}


def text_of(rng, lang, count):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(count))


def test_known_spans():
    # Made-up credentials.
    text = 'é Token = "abc" PASSWORD:hunter22 api_key=x1y2z3 AKIA' + "Z9" * 8 + " AKIAX " + "0f" * 12 + " ſecret=abcdefg"
    spans = [(text[s:e], k) for s, k, e in known_spans(text)]
    assert spans == [("PASSWORD:hunter22", 0), ("api_key=x1y2z3", 0), ("AKIA" + "Z9" * 8, 1), ("0f" * 12, 2)]
    assert redacted(text, known_spans(text)).startswith('é Token = "abc" [assign] [assign] [access] AKIAX [hex]')


def test_models_tell_random_strings_from_names():
    models = MarkovPair(random_strings(2000), ["customer_address_line", "updated", "getUserName", "invoiceTotal2"] * 50)
    # Made-up keys and names.
    assert min(map(models.score, ["Xk9vQ2mZp0LwTr7B", "b7db7aa4a5fcc78305"])) > 0 > models.score("customer_address_line_2")


def test_random_keys_of_each_alphabet_are_found(spark, odd_docs):
    # Made-up keys, drawn at random, between made-up names.
    around = "Ключ {} лежит в customer_address_line_2 или /images/2021/05/summer-holiday-12 и getUserName2FromCache"
    rng = random.Random(21)
    keys = [(n, "".join(rng.choices(letters, k=rng.randint(16, 23)))) for n, letters in enumerate(ALPHABETS) for _ in range(100)]
    keys = [(n, key) for n, key in keys if HAS_BOTH.match(key)]
    texts = spark.createDataFrame([(i, around.format(key)) for i, (_, key) in enumerate(keys)], "doc_id long, text string")
    plain = spark.createDataFrame([(1, "Ключ лежит в другом месте"), (2, "钥匙在别处")], "doc_id long, text string")
    for corpus in (plain, odd_docs):
        spans = {r["doc_id"]: r["spans"] for r in find_secrets(texts, train(corpus)).collect()}
        assert set(spans.values()) <= {"", *(f"random:5:{5 + len(key)}" for _, key in keys)}
        for n in range(len(ALPHABETS)):
            found = [spans[i] == f"random:5:{5 + len(key)}" for i, (of, key) in enumerate(keys) if of == n]
            assert sum(found) >= 0.95 * len(found)


def test_secrets_of_odd_documents(odd_docs, no_docs):
    models = train(odd_docs)
    rows = find_secrets(odd_docs, models).collect()
    assert len(rows) == odd_docs.count()
    assert {(r["n_assign"], r["spans"], r["base_sha256"]) for r in rows} == {(0, "", hashlib.sha256(b"").hexdigest())}
    assert sorted(map(str, without_secrets(odd_docs).collect())) == sorted(map(str, odd_docs.collect()))
    assert find_secrets(no_docs, train(no_docs)).count() == 0


def test_languages_on_held_out_texts(spark, odd_docs, no_docs):
    rng = random.Random(5)
    rows = [(i, text_of(rng, lang, 30), lang) for i in range(200) for lang in SYLLABLES]
    rows = [(i, text, lang) for i, (_, text, lang) in enumerate(rows)]
    docs = spark.createDataFrame([*rows, (9000, None, "aa"), (9001, "12 !?", None)], "doc_id long, text string, lang string")
    got = predict_languages(docs, F.col("doc_id") % 5 == 1).collect()
    right = {(i, lang) for i, _, lang in rows}
    held = [r for r in got if r["held_out"] and r["doc_id"] < 9000]
    assert sum((r["doc_id"], r["lang_pred"]) in right for r in held) >= 0.95 * len(held)
    assert {(r["lang_pred"], r["score"]) for r in got if r["doc_id"] >= 9000} == {("und", 0.0)}
    kept = in_known_language(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r["doc_id"] for r in odd_docs.collect()} - {r["doc_id"] for r in kept.collect()} == {0, 3, 6}
    assert predict_languages(no_docs, F.lit(False)).count() == 0


def test_letters_beyond_the_basic_plane_have_a_language(spark):
    # Made-up words in Adlam and in rarer Chinese characters.
    texts = {"ff": "".join(map(chr, range(0x1E922, 0x1E930))), "zh": "".join(map(chr, range(0x20000, 0x2000D, 3)))}
    docs = spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate([*texts.items()] * 2)],
                                 "doc_id long, text string, lang string")
    got = predict_languages(docs, F.col("doc_id") > 1).collect()
    assert {(r["doc_id"], r["lang_pred"], r["score"] > 0.9) for r in got} == {(i, ("ff", "zh")[i % 2], True) for i in range(4)}


def test_documents_without_named_languages_are_kept(odd_docs):
    for lang in (None, "und"):
        docs = odd_docs.withColumn("lang", F.lit(lang).cast("string"))
        want = docs.where("doc_id not in (0, 3, 6)").collect()
        assert sorted(map(str, in_known_language(docs).collect())) == sorted(map(str, want))


def test_quality_on_held_out_texts(spark, odd_docs, no_docs):
    rng = random.Random(9)
    docs, labels = [], []
    for i in range(400):
        good = i % 4 != 0
        text = text_of(rng, "aa", 60)
        docs.append((i, text if good else text.upper().replace(" ", "!! ")))
        labels.append((i, int(good)))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    held = F.col("doc_id") % 5 == 0
    got = score_quality(docs, learn_quality(docs, labels.where(~held)), held).where("held_out").collect()
    assert sum(r["predicted"] == (r["doc_id"] % 4 != 0) for r in got) >= 0.95 * len(got)
    unlabelled = learn_quality(odd_docs, labels.limit(0))
    assert {r["score"] for r in score_quality(odd_docs, unlabelled, F.lit(False)).collect()} == {0.5}
    assert score_quality(no_docs, unlabelled, F.lit(False)).count() == 0


def test_quality_of_long_texts_with_like_beginnings(spark):
    rng = random.Random(4)
    front = text_of(rng, "bb", 2000)[:9000]
    docs = []
    for i in range(90):
        body = " ".join([text_of(rng, "aa", 200)] * 80)
        docs.append((i, front + (body if i % 3 else body.upper().replace(" ", "!! "))))
    assert min(len(t) for _, t in docs) > 1 << 16
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in docs], "doc_id long, quality int")
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    held = F.col("doc_id") % 5 == 0
    got = score_quality(docs, learn_quality(docs, labels.where(~held)), held).where("held_out").collect()
    assert [r["doc_id"] for r in got if r["predicted"] != (r["doc_id"] % 3 > 0)] == []


def test_secrets_of_a_very_long_text():
    models = MarkovPair(random_strings(2000), ["customer_address_line", "getUserName", "invoiceTotal2"] * 50)
    # Made-up digests and keys, one on each line, some within an assignment.
    lines = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(60_000)]
    lines = [f"token={x}" if i % 3 == 0 else x.upper()[:40] if i % 3 == 1 else x for i, x in enumerate(lines)]
    start = time.monotonic()
    known, spans = all_spans("\n".join(lines), models)
    assert time.monotonic() - start < 30
    few = "\n".join(lines[:200])
    outside = [(m.start(), 3, m.end()) for m in CANDIDATE.finditer(few) if HAS_BOTH.match(m[0])
               and models.score(m[0]) >= models.threshold and not any(s < m.end() and m.start() < e for s, _, e in known_spans(few))]
    assert all_spans(few, models) == (known_spans(few), sorted(known_spans(few) + outside)) and outside
    assert len(known) >= 60_000 and len(spans) > len(known)


def test_false_alarms_on_ordinary_names():
    models = MarkovPair(random_strings(5000), ordinary_names(5000))
    # Made-up names that the models have not seen, and numbers as shops, logs and addresses write them.
    rng = random.Random(3)
    names = [n for n in ordinary_names(4000, seed=99) if CANDIDATE.fullmatch(n) and HAS_BOTH.match(n)]
    numbers = [f"{front}{rng.randrange(10 ** 12, 10 ** 13)}" for front in ("ISBN", "EAN-", "order_", "invoice-") for _ in range(200)]
    flagged = [[models.score(n) >= models.threshold for n in group] for group in (names, numbers)]
    assert len(names) > 1000 and sum(flagged[0]) <= 0.005 * len(names)
    assert sum(flagged[1]) <= 0.05 * len(numbers)
