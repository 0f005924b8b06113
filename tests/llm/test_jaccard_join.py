"""Shingle sets, tiles and components against brute-force versions."""

import random
import re

import numpy as np
import pytest

from martloom.llm import jaccard_join


def slow_set(text, shingle=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set()


def brute_components(sets, percent):
    """Least id reachable for every (id, set)."""
    group = dict(enumerate(i for i, _ in sets))
    changed = True
    while changed:
        changed = False
        for i, (_, a) in enumerate(sets):
            for j, (_, b) in enumerate(sets):
                linked = i != j and a and b and 100 * len(a & b) >= percent * len(a | b)
                if linked and group[j] is not None and (group[i] is None or group[j] < group[i]):
                    group[i], changed = group[j], True
    return list(group.values())


@pytest.mark.parametrize("percent", [70, 90, 100])
def test_similar_sets_share_a_tile(percent):
    pick = random.Random(1)
    met = 0
    for _ in range(2_000):
        size = pick.choice([1, 9, 10, 13, 40, 300])
        base = [pick.getrandbits(64) for _ in range(size)]
        spare = size * (100 - percent) // 80
        other = base[pick.randint(0, spare) :] + [pick.getrandbits(64) for _ in range(pick.randint(0, spare))]
        a, b = (np.unique(np.array(x, dtype=np.uint64)) for x in (base, other))
        common = len(np.intersect1d(a, b))
        union = len(a) + len(b) - common
        if common < union and 100 * common >= percent * union:
            met += 1
            assert np.intersect1d(jaccard_join.tile_keys(a, percent), jaccard_join.tile_keys(b, percent)).size
    assert met or percent == 100


@pytest.mark.parametrize(("block", "centres"), [(512, 4), (3, 1)])
def test_components_match_all_pairs(spark, monkeypatch, block, centres):
    """Families of edited copies, chains of edits and odd rows; small blocks send crowded tiles through many pairs."""
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    monkeypatch.setattr(jaccard_join, "CENTRES", centres)
    pick = random.Random(3)
    rows = [(900, None), (901, ""), (902, " \n"), (903, "Two words"), (904, "two  WORDS"), (905, "one"), (None, "two words"), (905, "one"), (None, None)]
    number = 0
    for size in (12, 60, 60, 250):
        words = [f"w{pick.randrange(10_000)}" for _ in range(size)]
        for _ in range(25):
            words = list(words)
            words[pick.randrange(size)] = f"x{pick.randrange(10_000)}"
            number += 1
            rows.append((number, " ".join(words)))
    pick.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "made up") for i, t in rows], "doc_id long, text string, component_id string")
    got = [tuple(r) for r in jaccard_join.similar_documents(docs).collect()]
    sets = [(i, slow_set(t)) for i, t in rows]
    want = [(i, len(s), c) for (i, s), c in zip(sets, brute_components(sets, 90), strict=True)]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert len({c for _, _, c in want}) < len(rows) - 20


def test_empty_table(spark):
    assert jaccard_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
