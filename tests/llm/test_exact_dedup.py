"""Exact duplicate groups against a brute-force grouping of the normalised texts."""

import hashlib
import string

import pytest
from pyspark.sql import functions as F

from martloom.llm.exact_dedup import block_digest, exact_duplicates

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
LONG = "".join(f"word{i} " for i in range(400))
ROWS = [
    (1, "Some Text", "x"), (2, "some text", "y"), (3, "SOME text ", None), (4, None, "x"), (5, "", "x"),
    (6, LONG, "x"), (7, LONG.upper(), "x"), (8, LONG + "!", "x"), (9, LONG[:-1] + "\n", "x"), (10, "Ärger", "x"),
    (11, "ärger", "x"), (12, LONG[:64], "x"), (13, LONG[:128], "x"), (14, LONG[:64] * 2, "x"), (15, LONG[:128], "x"),
    *((i, "copied Often", "hot") for i in range(100, 400)),
]


def expected(rows):
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(doc_id)
    return {
        i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    }


@pytest.mark.parametrize("block_bytes,digest", [(16, block_digest), (16_384, block_digest), (64, lambda b: F.octet_length(b))])
def test_groups_match_brute_force(spark, block_bytes, digest):
    """The last case gives many blocks one digest, so that names must come from the blocks."""
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, keep_id string").repartition(5)
    got = exact_duplicates(docs, block_bytes=block_bytes, digest=digest).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == expected(ROWS)
    assert len(got) == len(ROWS)


def test_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "A"), (None, "b")], "doc_id long, text string")
    got = exact_duplicates(docs).collect()
    assert sorted((r.doc_id is None, r.keep_id, r.group_size, r.kept) for r in got if r.keep_id) == [
        (False, 1, 3, False), (False, 1, 3, True), (True, 1, 3, False),
    ]
    assert [(r.group_size, r.kept) for r in got if not r.keep_id] == [(1, True)]


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
