"""N-gram buckets, weights and the draw against a word-by-word version."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa

from martloom.llm import importance


def slow_features(text, buckets=10_000):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    return len(words), [zlib.crc32(b" ".join(words[i : i + n])) % buckets for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_buckets():
    pick = random.Random(2)
    texts = ["".join(pick.choice("ab AZ.,é9\n_\x00ß`{ ") for _ in range(pick.choice([0, 1, 5, 80]))) for _ in range(300)]
    texts += ["", "x" * 3_000 + " y", " "]
    found = importance.features([t.encode() for t in texts], 3, 10_000)
    for i, text in enumerate(texts):
        words, buckets = slow_features(text)
        assert found.words[i] == words
        assert sorted(found.bucket[found.text == i].tolist()) == sorted(buckets)


def slow_resample(docs, target, percent):
    own, other = (Counter(b for _, text in side for b in slow_features(text)[1]) for side in (docs, target))
    gain = {
        b: math.floor(1000 * math.log((other[b] + 1) * (own.total() + 10_000) / ((own[b] + 1) * (other.total() + 10_000))))
        for b in range(10_000)
    }
    rows = []
    for doc_id, text in docs:
        words, found = slow_features(text)
        noise = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 4294967296)))
        rows.append([doc_id, len(found), weight, score, None, words])
    fit = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    for rank, row in enumerate(fit[: len(fit) * percent // 100], 1):
        row[4] = rank
    return [tuple(r[:5]) for r in rows]


def test_chunks(monkeypatch):
    monkeypatch.setattr(importance, "CHUNK_BYTES", 5)
    found = list(importance._chunks(pa.array(["ab", None, "cdé", "x" * 9, "", "y"])))
    assert found == [[b"ab", b""], ["cdé".encode()], [b"x" * 9], [b"", b"y"]]


def test_draw(spark):
    """Repeated rows, NULL ids and texts, short texts and a clashing column."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    docs = [(i, " ".join(pick.choices(words[i % 30 :], k=pick.choice([5, 19, 20, 60])))) for i in range(300)]
    docs += [docs[7], docs[7], (None, docs[3][1]), (None, " ".join(words)), (400, None), (401, ""), (402, "a" * 2_000)]
    target = [(0, " ".join(words[:25])), (1, None), (2, " ".join(words[5:30]))]
    table = spark.createDataFrame([(i, t, "made up") for i, t in docs], "doc_id long, text string, score string")
    aims = spark.createDataFrame(target, "item_id long, text string")
    got = [tuple(r) for r in importance.resample(table, aims, percent=30).collect()]
    assert sorted(got, key=str) == sorted(slow_resample(docs, target, 30), key=str)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b c " * 10)], "doc_id long, text string")
    assert importance.resample(nothing, some).collect() == []
    assert importance.resample(some, nothing, percent=100).collect()[0]["rank"] == 1
