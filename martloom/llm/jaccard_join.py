"""Near duplicates by the Jaccard similarity of their word shingles, exactly.

Documents of similar size meet in a tile: a band of set sizes and one of the buckets that
band deals shingles to. Two sets that are similar enough differ in so few shingles that
some buckets hold the same shingles in both, so equal bucket contents are the tile's key.
Pairs that share one are first bounded by hashed bitmaps: a shingle flips one bit, so the
bits in which two bitmaps differ are at most the shingles in which the sets do, which
bounds the overlap from above. What is left is decided by intersecting the sorted arrays
of shingle hashes.

Equal sets are merged first, so copies cost one row. A key shared by many sets is not
paired out: its members are compared with a few centres, and only sets that no chain of
links has joined yet are compared with each other, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from martloom.llm.tables import saved, saved_by
from martloom.operators.components import connected_components

SEED = 42
BITMAP_WORDS = 16
BAND_GROWTH = 1.4
#: Buckets beyond those that two similar sets can differ in, so that a few nearly empty ones need no row.
SPARE_BUCKETS = 2
CENTRES = 4
BLOCK = 512


def shingle_set(text: str | None, shingle: int) -> np.ndarray:
    """The sorted 64-bit hashes of text's distinct shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text of
    fewer words than a shingle has all of them as its only one; without words there is none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    if len(words) < shingle:
        grams = [b" ".join(words)]
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    return np.unique(np.fromiter(map(xxh64_intdigest, grams, repeat(SEED)), dtype=np.uint64))


def most_differences(larger: int, percent: int) -> int:
    """In how many shingles two linked sets of at most this size can differ."""
    return (100 - percent) * 2 * larger // (100 + percent)


def size_bands(size: int, percent: int) -> Iterator[tuple[int, int]]:
    """(band, its largest size) of the set's own band and of those whose sets can be similar but larger."""
    band, first = 0, 1
    while 100 * size >= percent * first:
        last = int(first * BAND_GROWTH)
        if size <= last:
            yield band, last
        band, first = band + 1, last + 1


def tile_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """One 64-bit key for every tile of the set; two similar, unequal sets share at least one."""
    keys = [np.empty(0, dtype=np.uint64)]
    for band, last in size_bands(len(hashes), percent):
        differences = most_differences(last, percent)
        if not differences:
            continue  # similar sets of this size are equal
        buckets = np.uint64(differences + 1 + SPARE_BUCKETS)
        place = (hashes % buckets).astype(np.int64)
        members = np.bincount(place, minlength=int(buckets))
        order = np.argsort(place, kind="stable")
        filled = np.flatnonzero(members)
        content = np.zeros(int(buckets), dtype=np.uint64)
        starts = np.concatenate(([0], np.cumsum(members[filled])[:-1]))
        content[filled] = np.add.reduceat(hashes[order], starts)
        numbers = np.arange(int(buckets), dtype=np.uint64) + np.uint64(band << 40)
        mixed = (content ^ (content >> np.uint64(29))) + (numbers + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        telling = members > 1
        keys.append(mixed[telling] if (~telling).sum() <= SPARE_BUCKETS else mixed)
    return np.concatenate(keys)


def parity_bitmap(hashes: np.ndarray) -> np.ndarray:
    """A bitmap in which every shingle flips one bit."""
    flips = np.bincount((hashes >> np.uint64(40)).astype(np.int64) % (64 * BITMAP_WORDS), minlength=64 * BITMAP_WORDS) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").view("<i8")


def _described(docs: DataFrame, id_col: str, text_col: str, shingle: int, percent: int) -> DataFrame:
    """Every row with its set's size, digest, bitmap and tile keys; the text stays for the exact check."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(x.as_py(), shingle) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(map(len, sets), pa.int64()),
                    pa.array([md5(s.tobytes()).digest() for s in sets], pa.binary()),
                    pa.array([parity_bitmap(s) for s in sets], pa.list_(pa.int64())),
                    pa.array([tile_keys(s, percent).view(np.int64) for s in sets], pa.list_(pa.int64())),
                ],
                ["id", "text", "n_shingles", "digest", "bitmap", "keys"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, text string, n_shingles bigint, digest binary, bitmap array<bigint>, keys array<bigint>"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    percent: int = 90,
) -> DataFrame:
    """Connect documents whose distinct shingles overlap in at least percent of their union.

    Returns one row per row of docs: id_col, n_shingles and component_id (the smallest id
    reachable over any number of links, itself included, NULL ids aside). NULL, empty and
    blank texts have no shingles and are linked with nothing. Rows with equal texts are
    linked, repeated ids and rows included; an empty table gives an empty result. Sets are
    compared by 64-bit hashes of their shingles.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    rows = _described(docs, id_col, text_col, shingle, percent).withColumn("row", F.monotonically_increasing_id())
    rows = saved(rows, "shingle-sets")
    filled = rows.where("n_shingles > 0")
    firsts = saved(filled.groupBy("digest").agg(F.min("row").alias("node"), F.min("id").alias("first_id")), "distinct-sets")
    keys = filled.select("row", "keys").join(firsts.select(F.col("node").alias("row")), "row", "left_semi")

    links = _links(filled, keys, shingle, percent)
    found = connected_components(links, "a", "b")
    known = firsts.join(found, "node", "left").select("digest", "first_id", F.coalesce("component", "node").alias("component"))
    known = saved(known, "set-components")
    groups = known.join(known.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
    linked = filled.select("id", "n_shingles", "digest").join(groups.select("digest", "component_id"), "digest")
    alone = rows.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return linked.select("id", "n_shingles", "component_id").unionByName(alone).withColumnRenamed("id", id_col)


def _links(sets: DataFrame, keys: DataFrame, shingle: int, percent: int) -> DataFrame:
    """(a, b) links between similar rows of keys that connect exactly what all such links connect."""
    keyed = saved_by(keys.select("row", F.explode("keys").alias("key")), "key", "tile_keys")
    ranks = F.xxhash64(F.col("row"), F.pmod("key", F.lit(CENTRES)))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.min_by("row", ranks).alias("centre"))
    members = saved(keyed.join(shared.where("members > 1"), "key"), "tile-members")

    near = members.where("row <> centre").select(F.least("row", "centre").alias("a"), F.greatest("row", "centre").alias("b"))
    links = saved(_confirmed(sets, near.distinct(), shingle, percent), "links")
    found = connected_components(links, "a", "b").withColumnRenamed("node", "row")

    crowded = members.where("members > 2").join(found, "row", "left").withColumn("component", F.coalesce("component", "row"))
    crowded = saved(crowded.select("key", "members", "row", "component"), "crowded-tiles")
    apart = crowded.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rest = _pairs_in_blocks(crowded.join(apart.select("key"), "key", "left_semi"), sets, percent)
    return links.unionByName(_confirmed(sets, rest, shingle, percent))


def _confirmed(sets: DataFrame, pairs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets really overlap enough; the bitmaps rule out most others."""
    small = sets.select("row", "n_shingles", "bitmap")
    a, b = (small.select(F.col("row").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("bitmap").alias(f"bits_{x}")) for x in "ab")
    differing = F.aggregate(
        F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n
    )
    total = F.col("n_a") + F.col("n_b")
    possible = pairs.join(a, "a").join(b, "b").where(100 * (total - differing) >= percent * (total + differing))
    possible = saved(possible.select("a", "b"), "possible-pairs")

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(x.as_py(), shingle).tobytes() for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["row", "hashes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = ([np.frombuffer(x.as_py(), dtype=np.uint64) for x in batch.column(i)] for i in (2, 3))
            common = np.array([np.intersect1d(x, y, assume_unique=True).size for x, y in zip(left, right, strict=True)], dtype=np.int64)
            union = np.array([len(x) + len(y) for x, y in zip(left, right, strict=True)], dtype=np.int64) - common
            yield batch.select(["a", "b"]).filter(pa.array(100 * common >= percent * union))

    # saved, so that Spark knows its size and moves the texts only if it is too large to send to every task
    needed = saved(possible.select(F.explode(F.array("a", "b")).alias("row")).distinct(), "compared-rows")
    whole = saved(sets.select("row", "text").join(needed, "row", "left_semi").mapInArrow(hashes, "row bigint, hashes binary"), "hashes")
    x, y = (whole.select(F.col("row").alias(k), F.col("hashes").alias(f"hashes_{k}")) for k in "ab")
    return possible.join(x, "a").join(y, "b").select("a", "b", "hashes_a", "hashes_b").mapInArrow(compare, "a bigint, b bigint")


def _pairs_in_blocks(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of a key's members in different components that their bitmaps don't rule out.

    A key with many members is dealt to blocks, and every two blocks make a tile of their own.
    """
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("row"), blocks).cast("int")
    tiles = (
        members.withColumn("blocks", blocks).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", "row", "component", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .join(sets.select("row", "n_shingles", "bitmap"), "row")
    )

    def compare(tile: pa.Table) -> pa.Table:
        row, part, own_block, size = (tile.column(c).to_numpy() for c in ("row", "component", "own", "n_shingles"))
        bits = tile.column("bitmap").combine_chunks().flatten().to_numpy().reshape(len(row), BITMAP_WORDS)
        one_block = tile.column("i")[0] == tile.column("j")[0]
        a, b = [], []
        for at in range(len(row)):
            differing = np.bitwise_count(bits ^ bits[at]).sum(axis=1, dtype=np.int64)
            total = size + size[at]
            fits = (100 * (total - differing) >= percent * (total + differing)) & (part != part[at]) & (row > row[at])
            if not one_block:
                fits &= own_block != own_block[at]
            b.append(row[fits])
            a.append(np.full(len(b[-1]), row[at]))
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return tiles.groupBy("key", "i", "j").applyInArrow(compare, "a bigint, b bigint").distinct()
