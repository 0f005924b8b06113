"""Exact duplicates by deterministic block naming.

A text is cut into fixed-size blocks. The distinct blocks are sorted and numbered, so a
block's integer name stands for its whole content. Adjacent pairs of names are then
named the same way, level by level, until one name is left for each document: equal
names mean equal texts, byte for byte, with no reliance on a hash.

Only built-in expressions run. Distinct blocks are merged in each map task before they
are shuffled, so thousands of copies cost one row per task. A 128-bit digest carries a
name back to the documents; it is used only after a check that no two different blocks
share a digest, and otherwise the blocks themselves are the join key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.llm.tables import ascii_lower, saved

BLOCK_BYTES = 16_384


def block_digest(block: Column) -> Column:
    return F.struct(F.xxhash64(block).alias("a"), F.xxhash64(F.lit(1), block).alias("b"))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
    digest: Callable[[Column], Column] = block_digest,
) -> DataFrame:
    """Group documents whose texts are equal once A-Z are lower-cased; one row per row of docs.

    Columns: id_col, keep_id (the largest id of the group), group_size, kept, text_sha256
    (of the lower-cased text). A NULL text counts as empty, so NULL and empty texts are
    one group. A NULL id is the smallest id. Of rows repeated with the same id and text,
    exactly one is kept. Other columns of docs are not read. An empty table gives an
    empty result.
    """
    text = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        ascii_lower(F.coalesce(F.col(text_col), F.lit(""))).cast("binary").alias("text"),
    )
    starts = F.sequence(F.lit(0), F.floor(F.greatest(F.octet_length("text") - 1, F.lit(0)) / block_bytes).cast("int"))
    blocks = F.transform(starts, lambda i: F.substring(F.col("text"), i * block_bytes + 1, F.lit(block_bytes)))

    def cut(key: Callable[[Column], Column]) -> DataFrame:
        keys = text.withColumn("blocks", blocks).select(
            "row", "id", F.sha2("text", 256).alias("text_sha256"), F.transform("blocks", key).alias("keys")
        )
        return saved(keys, "block-keys")

    contents = text.select(F.explode(blocks).alias("block")).select(digest(F.col("block")).alias("key"), "block")
    rows, names = cut(digest), _numbered(contents, "key", "block")
    if not names.groupBy("key").count().where("count > 1").isEmpty():
        rows = cut(lambda block: block)
        names = _numbered(contents.select(F.col("block").alias("key")), "key")

    level = (
        rows.select("row", F.size("keys").alias("parts"), F.posexplode("keys").alias("pos", "key"))
        .join(names.select("key", "name"), "key")
        .select("row", "parts", "pos", "name")
    )
    identity = _identities(level, rows)
    groups = identity.groupBy("levels", "name").agg(
        F.max(F.struct("id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")
    )
    return identity.join(groups, ["levels", "name"]).select(
        F.col("id").alias(id_col),
        F.col("keep.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )


def _numbered(values: DataFrame, *keys: str) -> DataFrame:
    """The distinct keys, sorted and numbered; all but the first key are dropped after the sort."""
    ordered = values.select(*keys).distinct().sortWithinPartitions(*keys)
    return saved(ordered.select(keys[0], F.monotonically_increasing_id().alias("name")), "names")


def _identities(level: DataFrame, rows: DataFrame) -> DataFrame:
    """rows with (levels, name): the name left after so many rounds of naming adjacent pairs."""
    longest = rows.agg(F.max(F.size("keys"))).first()[0] or 0
    if longest > 1:
        level = saved(level, "level")
    done, levels = [level.where("parts = 1").select("row", F.lit(0).alias("levels"), "name")], 0
    while longest > 1:
        levels, longest = levels + 1, (longest + 1) // 2
        left, right = (F.max(F.when(F.col("pos") % 2 == side, F.col("name"))) for side in (0, 1))
        pairs = (
            level.where("parts > 1")
            .groupBy("row", ((F.col("parts") + 1) / 2).cast("int").alias("parts"), F.floor(F.col("pos") / 2).alias("pos"))
            .agg(F.struct(left.alias("left"), F.coalesce(right, F.lit(-1)).alias("right")).alias("key"))
        )
        level = saved(pairs.join(_numbered(pairs, "key"), "key").select("row", "parts", "pos", "name"), "level")
        done.append(level.where("parts = 1").select("row", F.lit(levels).alias("levels"), "name"))
    named = done[0]
    for more in done[1:]:
        named = named.unionByName(more)
    return rows.select("row", "id", "text_sha256").join(named, "row")
