"""Packing: every token once, in order, gapless, and close to the least number of sequences."""

import os
import random
from collections import Counter

import numpy as np

from martloom.llm.packing import best_fit, cost, evolve, pack_documents
from martloom.llm.token_ids import TextEncoder, encoded, load_tokenizer, spaced_words, text_encoder

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_ids_word_by_word_are_those_of_the_whole_text():
    texts = ["a   b \n\n c\n d\t\te  ", "\x1c .\x1cb\x1c", " <|endoftext|> a<|endoftext|>", "", "  ", "\u3000x\u3000 y\xa0\xa0z  'll it's 's", "one " * 99]
    vocabulary = open(FILE, encoding="utf-8").read()
    assert text_encoder(vocabulary).encode(texts) == encoded(load_tokenizer(vocabulary), texts)
    assert ["".join(spaced_words(t)) for t in texts] == texts


def test_ids_around_added_tokens_and_marks():
    """Texts put together at random from what tokenizers treat in a special way."""
    pick, vocabulary = random.Random(7), open(FILE, encoding="utf-8").read()
    parts = ["<|endoftext|>", "<|endof", "text|>", "\n", " ", "\t", "\xa0", "a", "Ab", "é", "²", "_", "'s", "'", ".", ",&", "12", "e\u0301", "字", "\x1f"]
    texts = ["a\n\n<|endoftext|>"] + ["".join(pick.choices(parts, k=pick.randrange(12))) for _ in range(20_000)]
    assert text_encoder(vocabulary).encode(texts) == encoded(load_tokenizer(vocabulary), texts)


def test_encoder_forgets_words_before_they_fill_the_memory():
    """An encoder lives as long as its worker, beside whatever the worker does next."""
    encoder = TextEncoder(open(FILE, encoding="utf-8").read())
    for start in range(0, 600_000, 100_000):
        encoder.encode([" ".join(f"w{i}" for i in range(start, start + 100_000))])
    assert len(encoder.known) < 400_000


def test_every_piece_has_its_place(spark):
    pick = random.Random(4)
    texts = {i: " ".join(f"word{pick.randrange(50)}" for _ in range(pick.randrange(200))) for i in range(300)}
    texts |= {500: None, 501: "", 502: "long " * 1000}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(1, texts[1], "x")], "doc_id long, text string, offset string")
    rows = pack_documents(docs.repartition(6), FILE, capacity=128, with_ids=True).collect()
    bins = {}
    for r in rows:
        assert len(r.ids) == 4 * r.length and 1 <= r.length <= 128 and (r.piece == 0 or r.length == 128)
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in bins.values():
        ends = [0] + [offset + length for offset, length in sorted(held)]
        assert [offset for offset, _ in sorted(held)] == ends[:-1] and ends[-1] <= 128
    tokenizer = load_tokenizer(open(FILE, encoding="utf-8").read())
    for i, text in texts.items():
        own = sorted({(r.piece, r.start, r.ids) for r in rows if r.doc_id == i})
        assert b"".join(ids for *_, ids in own) == encoded(tokenizer, [text or ""])[0] + np.uint32(2).tobytes()
        assert [start for _, start, _ in own] == [sum(len(x[2]) // 4 for x in own[:n]) for n in range(len(own))]
    assert len(bins) <= -(-sum(r.length for r in rows) // 128) * 1.02 + 1
    assert len([r for r in rows if r.doc_id == 1]) == 2 * len({r.piece for r in rows if r.doc_id == 1})


def test_evolution_keeps_all_pieces_and_never_gets_worse():
    pick = random.Random(9)
    lengths = Counter(pick.choice([35, 36, 41, 50, 26, 27, 29]) for _ in range(500))
    start = [best_fit({}, lengths, 100, pick) for _ in range(6)]
    best = evolve(start, lengths, 100, 12, pick)[0]
    assert Counter({n: sum(c * bin_.count(n) for bin_, c in best.items()) for n in lengths}) == lengths
    assert cost(best, 100) <= min(cost(p, 100) for p in start) and all(sum(bin_) <= 100 for bin_ in best)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), FILE).collect() == []
