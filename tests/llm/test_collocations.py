"""Phrase counts and scores against a plain dictionary of tuples."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import zstandard

from martloom.llm import collocations


def slow_collocations(rows, least=10, cover=50, top=2_000):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            found = re.findall(rb"[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts[lang].update(tuple(found[i : i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1))
    out = []
    for lang, f in counts.items():
        long = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {q for p, a in long.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= cover * f[q]}
        scored = []
        for p, a in long.items():
            if p not in inner:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, b" ".join(p), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def test_trie_spills_whole_counts(monkeypatch):
    """Low limits make containers burst and the trie spill many times; the runs still add up."""
    for name, value in {"PENDING": 100, "BURST": 20}.items():
        monkeypatch.setattr(collocations, name, value)
    pick, trie, runs, want = random.Random(6), collocations.PhraseTrie(), [], Counter()
    for _ in range(300):
        words = [pick.choice([b"a", b"b", b"c%d" % pick.randrange(50)]) for _ in range(pick.randrange(20))]
        want.update(b" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
        if len(words) > 10:
            trie.add_part(words[:9], 7)
            words = words[7:]
        trie.add(words)
        if trie.size > 300:
            runs += trie.spill(7)
    runs += trie.spill(7)
    got, places = Counter(), defaultdict(set)
    unpack = zstandard.ZstdDecompressor().decompress
    for part, phrases, counts in runs:
        names = unpack(phrases).split(b"\n")
        assert names == sorted(names, key=lambda p: (p.count(b" "), p.split(b" ")))
        for name, n in zip(names, np.frombuffer(unpack(counts), dtype=np.int64).tolist(), strict=True):
            got[name] += n
            places[name].add(part)
    assert got == want and len(runs) > 20
    assert all(len(parts) == 1 for parts in places.values())


def test_phrases(spark):
    """Frequent pairs, repeated words, odd white space and languages."""
    pick = random.Random(4)
    words = ["new", "York", "the", "of", "straße", "x\x1cy", " ", "Ä", "deep", "blue", "sea", *(f"w{i}" for i in range(9))]
    rows = []
    for i in range(400):
        text = "".join(pick.choice(words) + pick.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", "\r\n"]) for _ in range(pick.randrange(60)))
        rows.append((text + "deep Blue sea " * (i % 3), pick.choice(["en", "en", "de", None])))
    rows += [rows[0]] * 3 + [(None, "en"), ("", None), ("z" * 5_000, "fr"), ("a long piece without a stop " * 20_000, "es")]
    docs = spark.createDataFrame([(t, lang, 1) for t, lang in rows], "text string, lang string, rank int").repartition(3)
    got = sorted(tuple(r) for r in collocations.collocations(docs).collect())
    assert got == slow_collocations(rows) and len(got) > 30
    short = sorted(tuple(r) for r in collocations.collocations(docs, top=5).collect())
    assert short == slow_collocations(rows, top=5)


def test_scores_beyond_64_bits(spark):
    n = 3_000_000_000
    row = spark.createDataFrame([(n, n + 1, n + 7)], "a long, l long, r long").select(collocations._score().alias("score")).first()
    assert row.score == 10**6 * n * n // ((n + 1) * (n + 7))


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
