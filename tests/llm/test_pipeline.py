"""Every stage drops what it should and passes on whole documents."""

import random

import corpus_pipeline


def test_stages(spark, scratch):
    """Made-up prose, with repeated, empty, shouting and id-less rows among it."""
    pick = random.Random(8)
    parts = {"en": "the of and ing er th".split(), "fr": "le eau que ment oi ez".split()}
    rows = [(i, " ".join("".join(pick.choices(parts[lang], k=3)) for _ in range(80)), lang, "s", 1) for i, lang in enumerate(["en", "fr"] * 60)]
    bad = [(200 + i, t.upper().replace(" ", "!! "), lang, None, None) for i, (_, t, lang, *_) in enumerate(rows[:40])]
    odd = [(300, rows[50][1].upper(), "en", "s", 1), (301, None, "en", "s", 1), (302, "12", "en", "s", 1), (None, rows[51][1], "fr", "s", 1), rows[60]]
    spark.createDataFrame(rows + bad + odd, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    labels = [(r[0], int(r[0] < 200)) for r in rows + bad]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.saved(stage(spark, docs, scratch), "stage")
        assert docs.columns == columns
        kept[name] = [r.doc_id for r in docs.collect()]
    assert not {301, 302} & set(kept["language identification"]) and len(kept["language identification"]) == 163
    good = kept["quality classifier"]
    assert sum(i is not None and 200 <= i < 300 for i in good) <= 4 and len([i for i in good if i is not None and i < 200]) >= 115
    exact = kept["exact deduplication"]
    assert exact.count(60) == 1 and None not in exact and (50 in exact) != (300 in exact)
    assert set(kept["near deduplication"]) <= set(exact)
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == set(kept["near deduplication"])
