"""Near duplicates by SimHash fingerprints, with candidates pruned by pigeonring chains.

A fingerprint has 64 bits; two documents are linked when theirs differ in at most
``max_bits``. Put the fingerprint's segments on a ring: if the whole ring holds no more
than k differing bits over m segments, then from some segment on, every chain of l
consecutive segments differs in at most l*k/m bits. Chains whose budget rounds down to
zero must be equal, which makes them a join key; the longer chains prune the pairs that
share the key before all 64 bits are compared.

Exact copies of a fingerprint are merged first, so groups of copies cost one row. A key
shared by many different fingerprints is not paired out: its members are linked through
the points half the distance away from them, at a fixed cost for each fingerprint,
which joins exactly the same documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from martloom.llm.tables import saved
from martloom.operators.components import connected_components

SEED = 42
BITS = 64


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of text as a signed 64-bit number; 0 when it has no words.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Every
    shingle of consecutive words votes with its XXH64 hash; a bit is set when more than
    half of the votes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        grams = [b" ".join(words)]
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    votes = np.fromiter(map(xxh64_intdigest, grams, repeat(SEED)), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for part in np.array_split(votes, len(votes) // 65_536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(votes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(id_col, bits): the fingerprint of every row's whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = pa.array([fingerprint(x.as_py(), shingle) for x in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), bits], [id_col, "bits"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, bits bigint")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    max_bits: int = 2,
    segments: int = 8,
    pair_limit: int = 64,
) -> DataFrame:
    """Connect documents whose fingerprints differ in at most max_bits; one row per row of docs.

    Columns: id_col, fingerprint (16 hexadecimal digits), component_id (the smallest id
    reachable over any number of links, NULL ids aside). NULL, empty and blank texts have
    the fingerprint zero and are linked like any other. max_bits must be even and below
    segments, which must divide 64. Keys shared by more than pair_limit fingerprints take
    the linear way; the result does not depend on it. An empty table gives an empty result.
    """
    if max_bits % 2 or not 0 <= max_bits < segments or BITS % segments:
        raise ValueError("max_bits must be even and below segments, and segments must divide 64")
    prints = saved(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    points = saved(prints.groupBy("bits").agg(F.min(id_col).alias("first_id")), "points")
    found = connected_components(similar_fingerprints(points.select("bits"), max_bits, segments, pair_limit), "a", "b")
    known = points.join(found, points.bits == found.node, "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component")
    )
    known = saved(known, "components")
    firsts = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = known.join(firsts, "component").select("bits", "component_id")
    return prints.join(groups, "bits").select(
        id_col, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def similar_fingerprints(points: DataFrame, max_bits: int, segments: int, pair_limit: int) -> DataFrame:
    """(a, b) links that connect exactly the distinct fingerprints bits of points within max_bits.

    Every link holds two fingerprints at most max_bits apart, and any two such
    fingerprints are connected by links of this kind.
    """
    width = BITS // segments
    budgets = {length: length * max_bits // segments for length in range(1, segments + 1)}
    fixed = max((length for length, budget in budgets.items() if budget == 0), default=0)
    rings = F.array(*[
        F.struct(F.lit(i).alias("start"), _rotated("bits", i * width).alias("ring")) for i in range(segments)
    ])
    keyed = points.select("bits", F.explode(rings).alias("at")).select(
        "bits", "at.start", "at.ring", F.shiftright("at.ring", BITS - fixed * width).alias("chain")
    )
    keyed = saved(keyed, "chains")
    shared = keyed.groupBy("start", "chain").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = saved(keyed.join(shared, ["start", "chain"]), "candidates")

    few = members.where(F.col("members") <= pair_limit)
    a, b = (few.select("start", "chain", F.col("bits").alias(x), F.col("ring").alias(f"ring_{x}")) for x in "ab")
    apart = F.col("ring_a").bitwiseXOR(F.col("ring_b"))
    chains = F.lit(True)
    for length in range(fixed + 1, segments):
        chains &= F.bit_count(F.shiftrightunsigned(apart, BITS - length * width)) <= budgets[length]
    pairs = a.join(b, ["start", "chain"]).where((F.col("a") < F.col("b")) & chains & (F.bit_count(apart) <= max_bits))

    crowded = members.where(F.col("members") > pair_limit).select("bits").distinct()
    return pairs.select("a", "b").distinct().unionByName(_links_through_points(crowded, max_bits // 2))


def _rotated(column: str, by: int) -> F.Column:
    bits = F.col(column)
    return bits if by == 0 else F.shiftleft(bits, by).bitwiseOR(F.shiftrightunsigned(bits, BITS - by))


def _links_through_points(prints: DataFrame, radius: int) -> DataFrame:
    """Links between fingerprints at most twice the radius apart: they share a point within it."""
    flips = [0]
    for n in range(1, radius + 1):
        flips += [sum(1 << bit for bit in bits) for bits in combinations(range(BITS), n)]
    signed = np.array(flips, dtype=np.uint64).astype(np.int64).tolist()
    near = prints.select("bits", F.explode(F.array(*map(F.lit, signed))).alias("flip"))
    near = near.select("bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("point"))
    return (
        near.groupBy("point").agg(F.min("bits").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
        .join(near, "point").where(F.col("a") != F.col("bits")).select("a", F.col("bits").alias("b")).distinct()
    )
