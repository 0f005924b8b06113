"""Exact token counts at every prefix of a text, by dynamic programming.

The last token of a prefix's encoding is the one that is compatible with the last token
of what stands before it, so the count at a prefix is one more than the count where its
last token starts. Going through a word once this way gives the count at each of its
prefixes; going through a text word by word adds the counts of the words before. Stored
with the text, the counts answer how many tokens a truncated text has, and where to cut
for a token budget, without encoding anything again.

Counts are stored as steps: one signed byte for each character of the normalised text
(as the tokenizer normalises it, its words joined by single spaces), which says by how
much the count changes when that character is appended.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import models

from martloom.llm.token_ids import added_tokens, cut_at, load_tokenizer, words

#: Words between white space, and pieces of them, whose steps a Python worker keeps; it starts afresh beyond them.
WORDS_KEPT = 400_000
PIECES_KEPT = 1_000_000
#: Token pairs whose compatibility a worker keeps.
PAIRS_KEPT = 1_000_000
#: Where in a word a token can follow another.
INSIDE, CLOSING = 1, 2


class PrefixCounter:
    """Prefix token counts for a ``tokenizers`` file with a BPE model that drops white space."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        if model["type"] != "BPE":
            raise ValueError("prefix counts need a BPE model")
        self.tokenizer = load_tokenizer(tokenizer_json)
        self.added = added_tokens(tokenizer_json)
        self.ending = model["end_of_word_suffix"] or ""
        vocabulary, merges = model["vocab"], [tuple(x.split(" ") if isinstance(x, str) else x) for x in model["merges"]]
        self.inner = models.BPE(vocabulary, merges)
        self.last = models.BPE(vocabulary, merges, end_of_word_suffix=self.ending) if self.ending else self.inner
        self.tokens = {token.removesuffix(self.ending) for token in vocabulary}
        self.longest = max(map(len, self.tokens), default=1)
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.followers: dict[str, dict] = {}
        self.pairs = 0
        self.latest = ("", [0], [0], [self._after("")])

    def steps(self, texts: list[str]) -> list[bytes]:
        """For every text, one signed byte for each character of its normalised form."""
        if len(self.words) > WORDS_KEPT:
            self.words.clear()
        if len(self.pieces) > PIECES_KEPT:
            self.pieces.clear()
        if self.pairs > PAIRS_KEPT:
            self.followers.clear()
            self.pairs = 0
            self.latest = ("", [0], [0], [self._after("")])
        split = [words(text) for text in texts]
        self._learn({word for parts in split for word in parts if word not in self.words})
        known = self.words.__getitem__
        return [b"\0".join(map(known, parts)) for parts in split]

    def _learn(self, new: set[str]) -> None:
        plain, cut = set(), {}
        for word in new:
            parts = cut_at(self.added, word)
            if len(parts) > 1:
                cut[word] = parts
                plain.update(parts[::2], map(_begun, parts[::2], parts[1::2]))
            else:
                plain.add(word)
        self.words[""] = b""
        listed = sorted(word for word in plain if word not in self.words)  # neighbours share their beginnings
        for i in range(0, len(listed), 500):
            self._learn_plain(listed[i : i + 500])
        for word, parts in cut.items():
            self.words[word] = b"".join(map(self._with_token, parts[::2], parts[1::2])) + self.words[parts[-1]]

    def _with_token(self, text: str, token: str) -> bytes:
        """The steps of text and an added token after it, which is ordinary text up to its last character."""
        begun = self.words[_begun(text, token)]
        return begun + bytes([(_total(self.words[text]) + 1 - _total(begun)) & 255])

    def _learn_plain(self, new: list[str]) -> None:
        """Split many words at once; white space between them keeps them apart."""
        joined = " ".join(new)
        text = self.tokenizer.normalizer.normalize_str(joined) if self.tokenizer.normalizer else joined
        pieces = iter(self.tokenizer.pre_tokenizer.pre_tokenize_str(text))
        piece, (start, end) = next(pieces, ("", (len(text) + 1, 0)))
        at = 0
        for word, normal in zip(new, text.split(" "), strict=True):
            steps, at = [], at + len(normal) + 1
            while start < at:
                if (known := self.pieces.get(piece)) is None:
                    known = self.pieces[piece] = self._piece(piece, text[start:end])
                steps.append(known)
                piece, (start, end) = next(pieces, ("", (len(text) + 1, 0)))
            self.words[word] = b"".join(steps)

    def _encoded_prefixes(self, text: str) -> bytes:
        """The steps of a text whose prefixes are split otherwise than the text itself."""
        prefixes = [text[:i] for i in range(1, len(text) + 1)]
        return _differences([0] + [len(x.ids) for x in self.tokenizer.encode_batch(prefixes, add_special_tokens=False)])

    def _piece(self, piece: str, text: str) -> bytes:
        """The steps of one pre-tokenized piece, in the model's own alphabet and as text."""
        if text[0] == "'" and text[1:2].isalpha():  # a contraction; its beginning is not one
            return self._encoded_prefixes(text)
        previous, count, closed, followers = self.latest
        shared = 0
        for a, b in zip(previous, piece, strict=False):  # what two pieces begin with has the same counts
            if a != b:
                break
            shared += 1
        del count[shared + 1 :], closed[shared + 1 :], followers[shared + 1 :]
        self.latest = piece, count, closed, followers
        tokens, longest = self.tokens, self.longest
        for end in range(shared + 1, len(piece) + 1):
            n = m = 0
            for start in range(end - longest if end > longest else 0, end):
                token = piece[start:end]
                if token in tokens:
                    if (fits := followers[start].get(token)) is None:
                        fits = self._fits(followers[start], token)
                    if fits & INSIDE and not n:
                        n, last = count[start] + 1, token
                    if fits & CLOSING and not m:
                        m = count[start] + 1
                    if n and m:
                        break
            count.append(n)
            closed.append(m)
            followers.append(self._after(last))
        if len(piece) > len(text):  # characters of several bytes
            ends = [0]
            for character in text:
                ends.append(ends[-1] + len(character.encode()))
            closed = [closed[i] for i in ends]
        return _differences(closed)

    def _after(self, token: str) -> dict[str, int]:
        """What is known of the tokens that can follow token; the empty key holds token itself."""
        if (found := self.followers.get(token)) is None:
            found = self.followers[token] = {"": token}
        return found

    def _fits(self, followers: dict, token: str) -> int:
        """Whether token can follow, inside a word and as its end: whether the two encode as themselves."""
        before, self.pairs = followers[""], self.pairs + 1
        fits = 0
        for kind, model, ending in ((INSIDE, self.inner, ""), (CLOSING, self.last, self.ending)):
            wanted = [before, token + ending] if before else [token + ending]
            fits |= kind * ([x.value for x in model.tokenize(before + token)] == wanted)
        followers[token] = fits
        return fits


def _begun(text: str, token: str) -> str:
    return text + token[:-1]


def _total(steps: bytes) -> int:
    return int(np.frombuffer(steps, dtype=np.int8).sum(dtype=np.int64))


def _differences(counts: list[int]) -> bytes:
    return bytes([(b - a) & 255 for a, b in pairwise(counts)])


@lru_cache(maxsize=2)
def _counter(tokenizer_json: str) -> PrefixCounter:
    return PrefixCounter(tokenizer_json)


def prefix_token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_bytes, n_tokens, steps) for every row of docs, over its whole text.

    n_bytes is the length of the text in UTF-8, n_tokens its exact number of tokens
    without added special tokens, steps the changes of the count by character. NULL and
    empty texts have no tokens. Repeated rows are counted each; NULL ids stay NULL.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_json)
        for batch in batches:
            for part in (batch.slice(i, 400) for i in range(0, batch.num_rows, 400)):
                steps = counter.steps([text or "" for text in part.column(2).to_pylist()])
                totals = [_total(x) for x in steps]
                columns = [part.column(0), part.column(1), pa.array(totals, pa.int64()), pa.array(steps, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, [id_col, "n_bytes", "n_tokens", "steps"])

    kind = docs.schema[id_col].dataType.simpleString()
    size = F.octet_length(F.coalesce(F.col(text_col), F.lit(""))).cast("bigint").alias("n_bytes")
    return docs.select(id_col, size, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, n_bytes bigint, n_tokens bigint, steps binary"
    )


def _from_steps(steps: Column, amount: Column, answer) -> Column:
    @F.pandas_udf("bigint")
    def run(steps_, amounts):
        return steps_.combine(amounts, lambda s, n: answer(np.cumsum(np.frombuffer(s, dtype=np.int8), dtype=np.int64), n))

    return run(steps, amount)


def tokens_in_prefix(steps: Column, characters: Column) -> Column:
    """How many tokens the first so many characters of the normalised text have."""
    return _from_steps(steps, characters, lambda at, n: at[min(n, len(at)) - 1] if n > 0 and len(at) else 0)


def longest_prefix(steps: Column, budget: Column) -> Column:
    """The number of characters of the longest prefix of the normalised text with at most budget tokens."""
    return _from_steps(steps, budget, lambda at, n: max(np.flatnonzero(at <= n), default=-1) + 1)
