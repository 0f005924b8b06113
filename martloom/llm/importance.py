"""Importance resampling towards a target text collection, by hashed word n-grams.

A document weighs more the more its n-grams are typical of the target texts rather than
of the documents as a whole. Every n-gram falls into one of a fixed number of buckets by
its CRC-32, so all that leaves a task is a count for each bucket. The checksums are
computed for many n-grams at once: the distinct ones of a chunk of text are grouped by
their length in bytes into two-dimensional arrays, all checksums of an array advance
column by column, and the buckets are scattered back to the places the n-grams came from.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.llm.tables import saved
from martloom.operators.ids import assign_ids

SPACE = 0x20
#: Bytes of text that are worked on at once; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20
#: N-grams of more bytes than this are rare and get their checksum one at a time.
LONGEST_COLUMN_RUN = 512

# Every byte as words see it: A-Z in lower case; ASCII bytes that are no letter or digit part words.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[0x41:0x5B] += 0x20
_FOLDED[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = SPACE

# What one byte does to a CRC-32.
_CRC_STEP = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC_STEP = np.where(_CRC_STEP & 1, (_CRC_STEP >> 1) ^ np.uint32(0xEDB88320), _CRC_STEP >> 1)


@dataclass
class Features:
    """The n-grams of a chunk of texts: the text each belongs to and its bucket; and every text's number of words."""

    text: np.ndarray
    bucket: np.ndarray
    words: np.ndarray


def checksums(buffer: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The CRC-32 of every slice of buffer, slices of equal length together."""
    found = np.empty(len(start), dtype=np.uint32)
    order = np.argsort(length, kind="stable")
    sizes, firsts = np.unique(length[order], return_index=True)
    for size, rows in zip(sizes.tolist(), np.split(order, firsts[1:]), strict=False):
        if size > LONGEST_COLUMN_RUN:
            found[rows] = [zlib.crc32(buffer[at : at + size]) for at in start[rows].tolist()]
            continue
        table = np.lib.stride_tricks.sliding_window_view(buffer, size)[start[rows]]
        crc = np.full(len(rows), 0xFFFFFFFF, dtype=np.uint32)
        for column in table.T:
            crc = _CRC_STEP[(crc ^ column) & 0xFF] ^ (crc >> 8)
        found[rows] = ~crc
    return found


def features(texts: list[bytes], longest: int, buckets: int) -> Features:
    """All runs of 1 to longest words of every text, repeats included."""
    joined = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    folded = _FOLDED[joined]
    inside = folded != SPACE
    first = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    text = np.searchsorted(ends, first, side="right")
    # one space between words, so that every n-gram is a slice of the buffer
    kept = inside.copy()
    kept[1:] |= inside[:-1]
    buffer = folded[kept]
    start = (np.cumsum(kept) - 1)[first]
    stop = np.append(start[1:], len(buffer)) - 1
    words = np.bincount(text, minlength=len(texts))
    if not len(first):
        return Features(text, np.empty(0, dtype=np.int64), words)

    offsets = pa.array(np.append(start, len(buffer)), pa.int64())
    spaced = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [None, offsets.buffers()[1], pa.py_buffer(buffer)])
    word = spaced.dictionary_encode()
    kinds = len(word.dictionary)
    word = word.indices.to_numpy().astype(np.int64)
    name, owners, found = word, [], []
    for n in range(1, longest + 1):
        if kinds**n >= 1 << 63:
            name = np.unique(name, return_inverse=True)[1]
        if n > 1:
            name = name[:-1] * kinds + word[n - 1 :]
        begin = np.flatnonzero(text[: len(name)] == text[n - 1 :])
        _, at, which = np.unique(name[begin], return_index=True, return_inverse=True)
        at = begin[at]
        bucket = checksums(buffer, start[at], stop[at + n - 1] - start[at]).astype(np.int64) % buckets
        owners.append(text[begin])
        found.append(bucket[which])
    return Features(np.concatenate(owners), np.concatenate(found), words)


def _chunks(column: pa.Array) -> Iterator[list[bytes]]:
    """The texts in chunks of at most CHUNK_BYTES, but for longer texts; NULL is an empty text."""
    size, texts = 0, []
    for value in column:
        text = (value.as_py() or "").encode("utf-8", "surrogatepass")
        if texts and size + len(text) > CHUNK_BYTES:
            yield texts
            size, texts = 0, []
        texts.append(text)
        size += len(text)
    if texts:
        yield texts


def bucket_counts(docs: DataFrame, text_col: str = "text", longest: int = 3, buckets: int = 10_000) -> DataFrame:
    """(bucket, n): how many n-grams of all texts fall into each bucket that has any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for texts in _chunks(batch.column(0)):
                total += np.bincount(features(texts, longest, buckets).bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return docs.select(text_col).mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, text_col: str = "text", longest: int = 3, buckets: int = 10_000) -> np.ndarray:
    """How much more likely an n-gram of each bucket is in target than in docs, in thousandths of a nat.

    Both shares are smoothed by one n-gram a bucket. Only the fixed number of buckets reaches the driver.
    """
    own, other = np.zeros(buckets), np.zeros(buckets)
    for side, counts in ((docs, own), (target, other)):
        for bucket, n in bucket_counts(side, text_col, longest, buckets).collect():
            counts[bucket] = n
    ratio = (other + 1) * (own.sum() + buckets) / ((own + 1) * (other.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighed(
    docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text", longest: int = 3
) -> DataFrame:
    """(id_col, n_words, n_features, weight): the sum of the gains of every text's n-grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for texts in _chunks(batch.column(1)):
                found = features(texts, longest, len(gains))
                order = np.argsort(found.text, kind="stable")
                counts = np.bincount(found.text, minlength=len(texts))
                running = np.concatenate(([0], np.cumsum(gains[found.bucket[order]])))
                ends = np.cumsum(counts)
                parts.append((found.words, counts, running[ends] - running[ends - counts]))
            columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts, strict=True)]
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_col, "n_words", "n_features", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, n_words bigint, n_features bigint, weight bigint")


def gumbel(id_col: str, seed: int) -> Column:
    """Random noise in thousandths, always the same for an id: adding it turns the best scores into a weighted draw."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296.0))).cast("bigint")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    longest: int = 3,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Draw percent of the documents of at least least_words words, likelier those that resemble target.

    Returns one row per row of docs: id_col, n_features, weight, score and rank (1 for the
    best drawn, NULL for rows not drawn). Equal scores go to the smaller id, a NULL id
    first; repeated rows have equal scores and are drawn one by one. NULL texts are empty and weigh 0. An empty table
    of docs gives an empty result; an empty target prefers rare n-grams.
    """
    gains = bucket_gains(docs, target, text_col, longest, buckets)
    scored = weighed(docs, gains, id_col, text_col, longest).withColumn("score", F.col("weight") + gumbel(id_col, seed))
    scored = saved(scored, "scores")
    fits = F.col("n_words") >= least_words
    drawn = scored.where(fits).count() * percent // 100
    ranked = assign_ids(scored.where(fits).withColumn("_order", -F.col("score")), ["_order", id_col], "rank", 0)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    columns = [id_col, "n_features", "weight", "score", "rank"]
    rest = scored.where(~fits).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.select(*columns).unionByName(rest.select(*columns))
