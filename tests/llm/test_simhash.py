"""Fingerprints and near-duplicate components against brute-force versions."""

import random
import re

import pytest
import xxhash

from martloom.llm import simhash


def slow_fingerprint(text, shingle):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if ((prints[i] ^ prints[j]) % 2**64).bit_count() <= 2 and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one two", "A b c d a b c", "É x y\x1cz w", "again " * 50, "ß" * 9])
def test_fingerprint(text):
    assert simhash.fingerprint(text, 3) % 2**64 == slow_fingerprint(text, 3)


def test_spark_hashes_a_shingle_alike(spark):
    value = spark.sql("select xxhash64('one two three') h").first().h
    assert value == simhash.fingerprint("one TWO three", 3)


@pytest.mark.parametrize("pair_limit", [2, 64])
def test_components_match_all_pairs(spark, pair_limit):
    """Groups of prints a few bits apart; a low pair limit sends them all through shared points."""
    pick = random.Random(1)
    prints = []
    for _ in range(12):
        base = pick.getrandbits(64)
        prints += [base] + [base ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64)) for _ in range(8)]
        prints += [base ^ 7 ^ (1 << pick.randrange(60)), base ^ 15]
    prints = sorted({p - 2**64 if p >= 2**63 else p for p in prints})
    links = simhash.similar_fingerprints(spark.createDataFrame([(p,) for p in prints], "bits long"), 2, 8, pair_limit)
    found = simhash.connected_components(links, "a", "b")
    got = dict.fromkeys(prints) | {r.node: r.component for r in found.collect()}
    want = brute_components({p: p for p in prints})
    assert {p: c if c is not None else p for p, c in got.items()} == want


def test_documents(spark):
    body = " ".join(f"w{i % 97}x{i}" for i in range(600))
    rows = [(5, body), (3, body + " end"), (9, body.upper()), (4, None), (8, " "), (7, "short"), (None, "short")]
    docs = spark.createDataFrame([(a, b, "z") for a, b in rows], "doc_id long, text string, component_id string")
    got = simhash.near_duplicates(docs).collect()
    want = brute_components({i: slow_fingerprint(t, 3) for i, t in rows if i})
    assert {r.doc_id: r.component_id for r in got} == want | {None: 7}
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == {i: slow_fingerprint(t, 3) for i, t in rows}
    assert want[5] == want[3] == want[9] == 3 and want[8] == 4


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
