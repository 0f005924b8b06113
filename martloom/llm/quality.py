"""Document quality from random-indexing word vectors and a two-layer network.

Words are hashed to the rows of a table of fixed size. A row's vector adds up the sparse
random index vectors of the rows found around its words, over all documents, so that the
table never grows with the vocabulary and every word counts. A document is pooled three
times: over all its words, over its distinct words, which shows repetition, and over the
index vectors of its words' shapes (letter case, digits and punctuation). A two-layer
network turns the pools into the probability that the document is good, with a
temperature set on held-out rows. It is trained with numpy on a bounded sample of labelled
rows. Every row's whole text is scored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache, cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from martloom.llm.linear import fit_temperature, sigmoid

SHAPES = re.compile(r"(?P<A>[A-Z]+)|(?P<a>[^\W\d_A-Z]+)|(?P<n>\d+)")
#: Words whose rows a worker keeps at hand.
WORDS_KEPT = 200_000
#: Rows of the vector table.
ROWS = 1 << 16
#: The length of word vectors, and how many of an index vector's numbers are 1 or -1 at most.
SIZE, NONZERO = 64, 6
#: Vectors that are added up together.
BUCKET = 4096
#: Words of text whose surroundings a task adds up at once.
WORDS_AT_ONCE = 2_000_000


def shape(word: str) -> str:
    """word with runs of capitals, other letters and digits as one character each, at most 12 characters."""
    if word.isalpha() and word.islower():
        return "\0a"
    return "\0" + SHAPES.sub(lambda m: m.lastgroup, word)[:12]


def word_rows(words: list[str]) -> np.ndarray:
    """The row that each word hashes to, the same in every process."""
    return np.fromiter(map(xxh32_intdigest, words), dtype=np.int64, count=len(words)) % ROWS


class Places(dict):
    """The rows of words and, where they are wanted, of their shapes, computed once for each word."""

    def __init__(self, shapes: bool = True):
        super().__init__()
        self.shapes = shapes

    def of(self, words: list[str]) -> np.ndarray:
        """One line for each word: its row and its shape's."""
        if len(self) > WORDS_KEPT:
            self.clear()
        if new := [w for w in set(words) if w not in self]:
            both = word_rows(new) * ROWS
            if self.shapes:
                both += word_rows([shape(w) for w in new])
            self.update(zip(new, both.tolist(), strict=True))
        both = np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))
        return np.stack([both // ROWS, both % ROWS])

    def __reduce__(self):
        return Places, (self.shapes,)


@dataclass
class QualityModel:
    #: One vector for each row. Only their direction counts.
    vectors: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0
    places: Places = field(default_factory=Places)

    @cached_property
    def units(self) -> np.ndarray:
        """The vectors at length 1."""
        found = self.vectors.astype(np.float32)
        return found / (np.linalg.norm(found, axis=1, keepdims=True) + 1e-9)

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if name != "units"}

    def pooled(self, text: str) -> np.ndarray:
        words = text.split()
        if not words:
            return np.zeros(3 * SIZE, dtype=np.float32)
        own, shapes = self.places.of(words)
        seen, counts = np.unique(own, return_counts=True)
        around = self.units[seen]
        kinds, times = np.unique(shapes, return_counts=True)
        pools = [counts.astype(np.float32) @ around, len(words) * around.mean(axis=0), times.astype(np.float32) @ index_vectors(kinds).astype(np.float32)]
        return np.concatenate(pools) / len(words)

    def logits(self, pools: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.layers
        return (np.maximum(0, pools @ first + first_bias) @ second + second_bias)[:, 0]

    def scores(self, texts: list[str]) -> np.ndarray:
        return sigmoid(self.logits(np.stack([self.pooled(t) for t in texts])) * self.temperature)


def index_vectors(rows: np.ndarray) -> np.ndarray:
    """The sparse random vector of each row, always the same."""
    return _index_table()[rows]


@cache
def _index_table() -> np.ndarray:
    draw = np.random.default_rng(11)
    found = np.zeros((ROWS, SIZE), dtype=np.int8)
    for _ in range(NONZERO):
        found[np.arange(ROWS), draw.integers(SIZE, size=ROWS)] = draw.choice([-1, 1], size=ROWS)
    return found


def surroundings(at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows found in at, and for each the sum of the index vectors beside it; -1 parts texts."""
    rows, local = np.unique(at, return_inverse=True)
    index = index_vectors(rows)
    index[rows < 0] = 0
    total = np.zeros((len(rows), SIZE), dtype=np.int32)
    order = np.argsort(local, kind="stable")
    order = order[at[order] >= 0]
    for first in range(0, len(order), 100_000):
        own = order[first : first + 100_000]
        beside = np.zeros((len(own), SIZE), dtype=np.int8)
        for step in range(1, window + 1):
            beside += index[local[own - step]]
            beside += index[local[own + step]]
        starts = np.flatnonzero(np.diff(local[own], prepend=-1))
        total[local[own[starts]]] += np.add.reduceat(beside, starts, axis=0, dtype=np.int32)
    return rows[rows >= 0], total[rows >= 0]


def word_vectors(docs: DataFrame, text_col: str = "text", window: int = 2) -> np.ndarray:
    """The vector of every row, from all of docs; a row without words keeps its index vector."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, apart = Places(shapes=False), np.full(window, -1, dtype=np.int32)

        def added(parts: list[np.ndarray]) -> pa.RecordBatch:
            rows, total = surroundings(np.concatenate([apart, *parts]), window)
            cuts = np.flatnonzero(np.diff(rows // BUCKET)) + 1
            pieces = list(zip(np.split(rows, cuts), np.split(total, cuts), strict=True))
            columns = [
                pa.array([int(own[0]) // BUCKET for own, _ in pieces], pa.int32()),
                pa.array([own.astype("<i4").tobytes() for own, _ in pieces], pa.binary()),
                pa.array([zstandard.compress(sums.astype("<i4").tobytes(), 3) for _, sums in pieces], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, ["bucket", "rows", "sums"])

        parts, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                if words := (text.as_py() or "").split():
                    parts += [places.of(words)[0].astype(np.int32), apart]
                    size += len(words)
                if size >= WORDS_AT_ONCE:
                    yield added(parts)
                    parts, size = [], 0
        if parts:
            yield added(parts)

    def join(parts: pa.Table) -> pa.Table:
        bucket = parts.column("bucket")[0].as_py()
        total = index_vectors(np.arange(bucket * BUCKET, (bucket + 1) * BUCKET)).astype(np.int64)
        for rows, sums in zip(parts.column("rows"), parts.column("sums"), strict=True):
            at = np.frombuffer(rows.as_py(), dtype="<i4") - bucket * BUCKET
            total[at] += np.frombuffer(zstandard.decompress(sums.as_py()), dtype="<i4").reshape(-1, SIZE)
        scaled = np.rint(total * (127 / np.maximum(1, np.abs(total).max(axis=1, keepdims=True)))).astype(np.int8)
        return pa.table({"bucket": pa.array([bucket], pa.int32()), "vectors": pa.array([scaled.tobytes()], pa.binary())})

    sums = docs.select(text_col).mapInArrow(add_up, "bucket int, rows binary, sums binary")
    found = sums.groupBy("bucket").applyInArrow(join, "bucket int, vectors binary").toArrow()
    vectors = index_vectors(np.arange(ROWS))
    for bucket, data in zip(found.column("bucket").to_pylist(), found.column("vectors"), strict=True):
        vectors[bucket * BUCKET : (bucket + 1) * BUCKET] = np.frombuffer(data.as_py(), dtype=np.int8).reshape(-1, SIZE)
    return vectors


def train(texts: list[str], labels: np.ndarray, vectors: np.ndarray, hidden: int = 32, steps: int = 400, seed: int = 7) -> QualityModel:
    """Train the network on the texts, given the vectors of words; a fifth of the texts only sets the temperature."""
    rng = np.random.default_rng(seed)
    model = QualityModel(vectors, layers=[])
    pools, wanted = np.stack([model.pooled(t) for t in texts]).astype(np.float64), np.asarray(labels, dtype=np.float64)
    mean, spread = pools.mean(axis=0), pools.std(axis=0) + 1e-3
    held = np.arange(len(texts)) % 5 == 4
    x, y = ((pools - mean) / spread)[~held], wanted[~held, None]
    layers = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.1, (hidden, 1)), np.zeros(1)]
    means, squares = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for t in range(1, steps + 1):
        inner = np.maximum(0, x @ layers[0] + layers[1])
        error = (sigmoid(inner @ layers[2] + layers[3]) - y) / len(x)
        back = (error @ layers[2].T) * (inner > 0)
        slopes = [x.T @ back + 1e-4 * layers[0], back.sum(axis=0), inner.T @ error + 1e-4 * layers[2], error.sum(axis=0)]
        for i, slope in enumerate(slopes):
            means[i], squares[i] = 0.9 * means[i] + 0.1 * slope, 0.99 * squares[i] + 0.01 * slope**2
            layers[i] = layers[i] - 0.01 * (means[i] / (1 - 0.9**t)) / (np.sqrt(squares[i] / (1 - 0.99**t)) + 1e-8)
    first = layers[0] / spread[:, None]
    model.layers = [first, layers[1] - mean @ first, layers[2], layers[3]]
    logits = model.logits(pools[held])
    model.temperature = fit_temperature(np.stack([np.zeros_like(logits), logits], axis=1), wanted[held].astype(int))
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample_rows: int = 4000) -> QualityModel:
    """Word vectors from all of docs; the network learns from at most sample_rows labelled ones, chosen by a hash of their id.

    Labels that are NULL or have no document teach nothing; a NULL text counts as empty.
    When nothing is labelled, every text scores 0.5.
    """
    labelled = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("_label"))
    chosen = labelled.orderBy(F.xxhash64(id_col), id_col).limit(sample_rows)
    # the sample is bounded by sample_rows, so it can be broadcast
    found = docs.select(id_col, F.coalesce(text_col, F.lit("")).alias("_text")).join(F.broadcast(chosen), id_col)
    rows = sorted(found.collect(), key=lambda r: (str(r[0])[::-1], r._text))
    if not rows:
        return QualityModel(index_vectors(np.arange(ROWS)), [np.zeros(n) for n in ((3 * SIZE, 1), 1, (1, 1), 1)])
    return train([r._text for r in rows], np.array([r._label for r in rows]), word_vectors(docs, text_col))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_name: str = "score") -> DataFrame:
    """docs with the probability that each row's whole text is good, replacing a column of that name.

    NULL and empty texts get the score of a document without words.
    """
    kept = [c for c in docs.columns if c != score_name]

    @F.pandas_udf("double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [model.scores([t or "" for t in texts[i : i + 500]]) for i in range(0, len(texts), 500)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return docs.select(*kept, predict(text_col).alias(score_name))
