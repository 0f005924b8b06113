"""Token ids of whole texts, word by word.

Tokenizers that split at white space give a word the same ids wherever it stands, so
each worker encodes a word once and looks it up afterwards. Texts are first cut at added
tokens such as <|endoftext|>, as tokenizers do, because white space before them ends a text.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise

import numpy as np
from tokenizers import Tokenizer

#: Characters that Python takes for white space and tokenizers don't.
SEPARATORS = "\x1c\x1d\x1e\x1f"
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the white-space character before it, or the rest of a run of white space.
SPACED = re.compile(r"\s+(?!\S)|\s?\S+")
SPACED_EXACT = re.compile(f"[{WHITE}]+(?![^{WHITE}])|[{WHITE}]?[^{WHITE}]+")
WORD_EXACT = re.compile(f"[^{WHITE}]+")
#: Marks that byte-level tokenizers always cut off a letter or digit before them.
MARKS = string.punctuation


def words(text: str) -> list[str]:
    """The parts of text between white space."""
    return WORD_EXACT.findall(text) if any(c in text for c in SEPARATORS) else text.split()


def spaced_words(text: str) -> list[str]:
    """Parts that together are the text, each a word with at most one white-space character before it."""
    return (SPACED_EXACT if any(c in text for c in SEPARATORS) else SPACED).findall(text)


@lru_cache(maxsize=4)
def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """A tokenizer without truncation and padding, kept for the life of the worker."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encoded(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    """Each text's ids as little-endian unsigned 32-bit numbers, without added special tokens."""
    return [np.array(x.ids, dtype="<u4").tobytes() for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def added_tokens(tokenizer_json: str) -> dict[str, int]:
    """The tokens that are found in texts before anything else, longest first, and their ids."""
    tokens = {x["content"]: x["id"] for x in json.loads(tokenizer_json)["added_tokens"]}
    return dict(sorted(tokens.items(), key=lambda x: -len(x[0])))


def cut_at(tokens: Iterable[str], text: str) -> list[str]:
    """Texts between the given tokens and, at odd places, the tokens themselves."""
    found = [token for token in tokens if token in text]
    return re.split(f"({'|'.join(map(re.escape, found))})", text) if found else [text]


class TextEncoder:
    """Encodes texts with a byte-level tokenizer through a table of the words seen so far, of a bounded size.

    A new word is looked up without the marks at its end first, so "word", "word," and
    "word." cost one encoding. Added tokens must not take white space around them along.
    """

    def __init__(self, tokenizer_json: str, words_kept: int = 250_000):
        self.tokenizer, self.words_kept = load_tokenizer(tokenizer_json), words_kept
        self.added = {token: np.uint32(id_).tobytes() for token, id_ in added_tokens(tokenizer_json).items()}
        self.known = dict(self.added)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        if len(self.known) > self.words_kept:
            self.known = dict(self.added)
        split = [self._split(text) for text in texts]
        self._learn({word for parts in split for word in parts if word not in self.known})
        return [b"".join(map(self.known.__getitem__, parts)) for parts in split]

    def _split(self, text: str) -> list[str]:
        parts = cut_at(self.added, text)
        if len(parts) == 1:
            return spaced_words(text)
        return [word for i, part in enumerate(parts) for word in ([part] if i % 2 else spaced_words(part))]

    def _learn(self, new: set[str]) -> None:
        whole, marked = set(), []
        for word in new:
            stem = word.rstrip(MARKS)
            if len(stem) < len(word) and stem[-1:].isalnum():
                marked.append((word, stem, word[len(stem) :]))
                whole.update(marked[-1][1:])
            else:
                whole.add(word)
        listed = [word for word in whole if word not in self.known]
        for i in range(0, len(listed), 5000):
            self.known.update(zip(listed[i : i + 5000], self._encoded(listed[i : i + 5000]), strict=True))
        self.known.update((word, self.known[stem] + self.known[marks]) for word, stem, marks in marked)

    def _encoded(self, words_: list[str]) -> list[bytes]:
        """The words' ids. An added token between them keeps them apart, which is faster than many short texts."""
        if not self.added:
            return encoded(self.tokenizer, words_)
        between, id_ = next(iter(self.added.items()))
        ids = encoded(self.tokenizer, [between.join(words_)])[0]
        ends = 4 * np.flatnonzero(np.frombuffer(ids, dtype="<u4") == np.frombuffer(id_, dtype="<u4"))
        return [ids[a + 4 : b] for a, b in pairwise([-4, *ends.tolist(), len(ids)])]


@lru_cache(maxsize=2)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The worker's own encoder for this tokenizer."""
    return TextEncoder(tokenizer_json)
