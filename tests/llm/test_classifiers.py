"""The language and quality models on held-out texts that the tests make up, and on odd rows."""

import random

import numpy as np

from martloom.llm.language_id import identify_language, train_language_model
from martloom.llm.quality import index_vectors, score_quality, train_quality_model

ALPHABETS = {"en": "the of and ing er th wh", "de": "der ung sch ein ich keit ß", "fr": "le eau que ment é oi", "es": "el ción que ado ll ñ", "xx": "zz qk xj vv kq"}


def text(pick, parts, n=60):
    return " ".join("".join(pick.choices(parts, k=pick.randint(1, 3))) for _ in range(n))


def test_languages_on_held_out_texts(spark):
    """Made-up words built from each language's typical letter groups."""
    pick = random.Random(2)
    rows = [(i, text(pick, ALPHABETS[lang].split()), lang) for i, lang in enumerate(list(ALPHABETS) * 60)]
    model = train_language_model(spark.createDataFrame([*rows[:200], (900, None, "en"), (901, "12 34", "de"), (902, "abc", None)], "doc_id long, text string, lang string"))
    odd = [(901, None, "en"), (902, "", "en"), (903, "123 !?", "en"), (904, rows[0][1] * 300, "de")]
    docs = spark.createDataFrame([(*r, "old") for r in rows[200:] + odd], "doc_id long, text string, lang string, lang_pred string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(docs, model).collect()}
    assert sum(got[i][0] == lang for i, _, lang in rows[200:]) >= 97
    assert [got[i] for i in (901, 902, 903)] == [("und", 0.0)] * 3 and got[904][0] == "en"
    assert all(0 <= score <= 1 for _, score in got.values())


def test_quality_on_held_out_texts(spark):
    """Good rows are made-up prose; bad ones repeat a word or shout."""
    pick, rows = random.Random(3), []
    for i in range(400):
        prose = text(pick, ALPHABETS["en"].split())
        bad = prose.upper().replace(" ", "!! ") if i % 4 == 0 else " ".join([prose.split()[0]] * 50)
        rows.append((i, bad if i % 2 == 0 else prose, i % 2))
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(900, None, 0.5), (901, "", 0.5)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows[:300]] + [(5000, 1), (3, None)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in score_quality(docs, train_quality_model(docs, labels)).collect()}
    assert sum((got[i] >= 0.5) == (q == 1) for i, _, q in rows[300:]) >= 90
    assert got[900] == got[901] and all(0 <= s <= 1 for s in got.values())


def test_word_vectors_come_from_all_documents(spark):
    """The word is common only in documents without a label; its vector adds up what stands around it."""
    rows = [(i, "some plain words" if i < 20 else "left zebra right") for i in range(60)]
    docs = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string").repartition(3)
    model = train_quality_model(docs, spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int"))
    places = model.places.of(["left", "zebra", "right"])[0]
    wanted = index_vectors(places).astype(int) * np.array([[40], [1], [40]])
    got = model.vectors[places[1]].astype(int)
    assert np.abs(got - wanted.sum(axis=0) * 127 / np.abs(wanted.sum(axis=0)).max()).max() <= 0.5


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, quality int")
    some = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert [r.score for r in score_quality(some, train_quality_model(some, empty)).collect()] == [0.5, 0.5]
    assert score_quality(empty, train_quality_model(empty, empty)).collect() == []
    found = identify_language(some.union(spark.createDataFrame([(3, "12")], "doc_id long, text string")), train_language_model(empty))
    assert [tuple(r)[2:] for r in found.orderBy("doc_id").collect()] == [(None, 0.0), ("und", 0.0), ("und", 0.0)]
    assert identify_language(empty, train_language_model(empty)).collect() == []
