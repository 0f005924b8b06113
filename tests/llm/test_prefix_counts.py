"""Stored prefix counts against encoding every prefix anew."""

import os

import numpy as np
from pyspark.sql import functions as F

from martloom.llm.prefix_counts import longest_prefix, prefix_token_counts, tokens_in_prefix
from martloom.llm.token_ids import load_tokenizer

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TEXTS = [
    None, "", " \n", "They're HERE, aren't they?!", "internationalisation 12345 naïve café Œuvre", "x'd' 're !!<|endoftext|>'s a",
    "it<|startoftext|><|endoftext|>.<|endoftext|>", "<|endoftext|>", "tabs\tand\x0bbreaks\u2003wide", "a\x1cb", "日本語テキスト 👍🏽 e\u0301", "z" * 300, "the " * 400,
]


def test_every_prefix(spark):
    tokenizer = load_tokenizer(open(FILE, encoding="utf-8").read())
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: r for r in prefix_token_counts(docs, FILE).collect()}
    for i, text in enumerate(TEXTS):
        count = lambda t: len(tokenizer.encode(t, add_special_tokens=False).ids)
        normal = tokenizer.normalizer.normalize_str(text or "").strip(" ")
        steps = np.frombuffer(got[i].steps, dtype=np.int8).cumsum(dtype=int).tolist()
        assert steps == [count(normal[: n + 1]) for n in range(len(normal))], text
        assert (got[i].n_tokens, got[i].n_bytes) == (count(text or ""), len((text or "").encode()))


def test_long_text_without_white_space(spark):
    """Its cost grows with its length, although it holds an added token."""
    text = "abc,de" * 50_000 + "<|endoftext|>" + "x1" * 50_000
    tokenizer = load_tokenizer(open(FILE, encoding="utf-8").read())
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert prefix_token_counts(docs, FILE).first().n_tokens == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_budget_questions(spark):
    docs = spark.createDataFrame([(1, "one two three four"), (2, None)], "doc_id long, text string")
    counts = prefix_token_counts(docs, FILE)
    rows = counts.select(
        "doc_id", tokens_in_prefix(F.col("steps"), F.lit(7)).alias("first"),
        longest_prefix(F.col("steps"), F.lit(2)).alias("cut"), longest_prefix(F.col("steps"), F.lit(99)).alias("all"),
    ).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(1, 2, len("one two "), 18), (2, 0, 0, 0)]


def test_empty_table(spark):
    assert prefix_token_counts(spark.createDataFrame([], "doc_id long, text string"), FILE).collect() == []
