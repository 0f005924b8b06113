"""BPE encoding through a table of distinct words, and decoding through the vocabulary.

Texts are split into words block by block: a block of documents becomes a list of its
distinct words and, for every word of every document, that word's place in the list. The
lists are dealt out by word, so each distinct word of the corpus is encoded once, and the
ids return to their places in each block. Only word lists and their ids are shuffled, both
compressed; places are written once, dealt by block, and texts never. Decoding looks every
id up in the vocabulary.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from martloom.llm.tables import saved_by
from martloom.llm.token_ids import encoded, load_tokenizer, words

#: The bucket of the row that holds a block's documents; word lists have theirs from 0.
DOCUMENTS = -1
BLOCK_CHARACTERS = 32_000_000
BLOCK_DOCUMENTS = 50_000
WORDS_KEPT = 300_000
#: The compression level of what is written and shuffled.
LEVEL = 9


def _packed(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers, compressed with their low bytes first: like bytes together pack better."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), LEVEL)


def _numbers(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _split(docs: DataFrame, id_type: T.DataType, buckets: int) -> DataFrame:
    """(block, bucket, ids, sizes, buckets, data): word lists by bucket, and a row for the documents.

    That row has the documents' ids and numbers of words, the bucket of each distinct word in
    order of appearance, and for every word 0 if it is new, else 1 more than its place there.
    """

    def rows(block: str, ids: list, sizes: list[int], places: np.ndarray, known: dict[str, int]) -> pa.RecordBatch:
        listed = list(known)
        bucket = np.fromiter((crc32(w.encode("utf-8", "surrogatepass")) % buckets for w in listed), dtype=np.int64, count=len(listed))
        order = np.argsort(bucket, kind="stable")
        found = [
            (int(bucket[part[0]]), zstandard.compress(" ".join([listed[i] for i in part]).encode("utf-8", "surrogatepass"), LEVEL))
            for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(part)
        ]
        new = np.zeros(len(places), dtype=bool)
        new[np.unique(places, return_index=True)[1]] = True
        documents = [ids], [_packed(np.array(sizes))], [_packed(bucket)], [_packed(np.where(new, 0, places + 1))]
        columns = [
            pa.array([block] * (len(found) + 1)), pa.array([b for b, _ in found] + [DOCUMENTS], pa.int32()),
            *(pa.array([None] * len(found) + x, kind) for x, kind in zip(documents[:3], (pa.list_(ids_type), pa.binary(), pa.binary()), strict=True)),
            pa.array([x for _, x in found] + documents[3], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["block", "bucket", "ids", "sizes", "buckets", "data"])

    ids_type = to_arrow_type(id_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, block = TaskContext.get().partitionId(), 0
        known, places, ids, sizes, characters = {}, [], [], [], 0
        for batch in batches:
            for id_, text in zip(batch.column(0), batch.column(1), strict=True):
                text = text.as_py() or ""
                parts = words(text)
                for word in parts:
                    if word not in known:
                        known[word] = len(known)
                places.append(np.fromiter(map(known.__getitem__, parts), dtype="<u4", count=len(parts)))
                ids.append(id_.as_py())
                sizes.append(len(parts))
                characters += len(text)
                if characters >= BLOCK_CHARACTERS or len(ids) >= BLOCK_DOCUMENTS:
                    yield rows(f"{task}-{block}", ids, sizes, np.concatenate(places), known)
                    known, places, ids, sizes, characters, block = {}, [], [], [], 0, block + 1
        if ids:
            yield rows(f"{task}-{block}", ids, sizes, np.concatenate(places), known)

    return docs.mapInArrow(run, f"block string, bucket int, ids array<{id_type.simpleString()}>, sizes binary, buckets binary, data binary")


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", buckets: int = 64) -> DataFrame:
    """(id_col, token_ids): the ids of every row's whole text, without added special tokens.

    The tokenizer must be one that drops white space, so that a word's ids don't depend on
    its neighbours. token_ids is an array of int, empty for NULL, empty and blank texts.
    Repeated rows are encoded each. Other columns of docs are not read.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = docs.schema[id_col].dataType
    blocks = saved_by(_split(docs.select(id_col, text_col), id_type, buckets), "block", "word_blocks")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = load_tokenizer(tokenizer_json), {}
        for batch in batches:
            results = []
            for data in batch.column(2):
                listed = zstandard.decompress(data.as_py()).decode("utf-8", "surrogatepass").split(" ")
                if len(known) > WORDS_KEPT:
                    known = {}
                new = [w for w in listed if w not in known]
                for i in range(0, len(new), 5000):
                    known.update(zip(new[i : i + 5000], encoded(tokenizer, new[i : i + 5000]), strict=True))
                ids = [known[w] for w in listed]
                lengths = np.fromiter(map(len, ids), dtype="<u4", count=len(ids)) // 4
                results.append((_packed(lengths), _packed(np.frombuffer(b"".join(ids), dtype="<u4"))))
            columns = [pa.array([r[i] for r in results], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["block", "bucket", "sizes", "data"])

    lists = blocks.where(F.col("bucket") != DOCUMENTS).select("block", "bucket", "data")
    found = lists.repartition("bucket").mapInArrow(look_up, "block string, bucket int, sizes binary, data binary")

    def put_back(block: pa.Table, found: pa.Table) -> pa.Table:
        ids, sizes, bucket, data = (block.column(name)[0] for name in ("ids", "sizes", "buckets", "data"))
        found = found.sort_by("bucket")
        lengths = [_numbers(x.as_py()) for x in found.column("sizes")]
        tokens = [_numbers(x.as_py()) for x in found.column("data")]
        order = np.argsort(_numbers(bucket.as_py()), kind="stable")  # of the words in the lists
        counts, starts = np.zeros((2, len(order)), dtype=np.int64)
        counts[order] = np.concatenate([*lengths, np.zeros(0, "<u4")])
        starts[order] = np.cumsum(counts[order]) - counts[order]
        table = np.concatenate([*tokens, np.zeros(0, "<u4")]).astype(np.int32)
        places = _numbers(data.as_py()).astype(np.int64) - 1
        places[places < 0] = np.arange(len(order))
        ends = np.cumsum(_numbers(sizes.as_py()), dtype=np.int64)
        batches = []
        for first in range(0, len(ends), 500):
            own_ends = ends[first : first + 500]
            begin = ends[first - 1] if first else 0
            own = places[begin : own_ends[-1]]
            n = counts[own]
            after = np.concatenate([[0], np.cumsum(n)])
            at = np.repeat(starts[own] - after[:-1], n) + np.arange(after[-1])
            offsets = np.concatenate([[0], after[own_ends - begin]]).astype(np.int32)
            batches.append(pa.RecordBatch.from_arrays(
                [ids.values.slice(first, len(own_ends)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(table[at]))], [id_col, "token_ids"]
            ))
        return pa.Table.from_batches(batches)

    documents = blocks.where(F.col("bucket") == DOCUMENTS)
    return documents.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        put_back, f"`{id_col}` {id_type.simpleString()}, token_ids array<int>"
    )


def decode(tokens: DataFrame, tokenizer_file: str, ids_col: str = "token_ids", name: str = "decoded") -> DataFrame:
    """tokens with the text of its ids in a column of that name; NULL ids give NULL.

    Every id is looked up in the vocabulary, special tokens included. A tokenizer with a
    decoder of its own puts the pieces together itself.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = load_tokenizer(tokenizer_json)
    if tokenizer.decoder is None:
        pieces = [tokenizer.id_to_token(i) for i in range(max(tokenizer.get_vocab(with_added_tokens=True).values()) + 1)]
        vocabulary = F.from_json(F.lit(json.dumps(pieces)), "array<string>")  # folded to a constant table
        return tokens.withColumn(name, F.array_join(F.transform(ids_col, lambda i: F.get(vocabulary, i)), " "))

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = load_tokenizer(tokenizer_json)
        for ids in batches:
            yield ids.map(lambda x: None if x is None else own.decode(x.tolist(), skip_special_tokens=False))

    return tokens.withColumn(name, run(ids_col))
