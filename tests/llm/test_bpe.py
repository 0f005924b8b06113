"""Encoding by distinct words and decoding against the tokenizer itself."""

import os

from martloom.llm import bpe
from martloom.llm.token_ids import load_tokenizer

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TEXTS = [None, "", " \n ", "One two, ONE two!", "it's <|endoftext|> a\x1cb", "é é ß　x", "long " * 5000, "One two, ONE two!"]


def test_round_trip_equals_the_tokenizer(spark, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_DOCUMENTS", 3)
    tokenizer = load_tokenizer(open(FILE, encoding="utf-8").read())
    docs = spark.createDataFrame([(i, t, [0]) for i, t in enumerate(TEXTS)] + [(None, "null id", [0])], "doc_id long, text string, token_ids array<int>")
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(docs.repartition(2), FILE), FILE).collect()}
    assert len(got) == len(TEXTS) + 1
    for i, text in [*enumerate(TEXTS), (None, "null id")]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert got[i].token_ids == ids and got[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_empty_table(spark):
    assert bpe.encode(spark.createDataFrame([], "doc_id long, text string"), FILE).collect() == []
