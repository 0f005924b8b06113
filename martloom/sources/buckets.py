"""Tables kept as buckets of rows, so that a write replaces only the buckets that change.

A row's bucket follows from a hash of its key. Each published state has a map from bucket
to the folder that last wrote it; a new state writes the buckets it changes and points to
the old folders for all others, which are neither read nor copied. The number of buckets
follows from the number of rows: a table that has outgrown its buckets is dealt anew once.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_BUCKET = 500_000
#: A table is dealt anew when its buckets hold this many times the rows they should.
OUTGROWN = 4

BUCKET_MAP = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("buckets", T.IntegerType()),
        T.StructField("bucket", T.IntegerType()),
        T.StructField("holder", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Buckets:
    """How many buckets a table's keys are dealt to, and which holder's folder has each that is not empty."""

    count: int = 0
    holders: dict[int, str] = field(default_factory=dict)

    def rows(self, table: str) -> list[tuple[str, int, int, str]]:
        return [(table, self.count, bucket, holder) for bucket, holder in sorted(self.holders.items())]


def bucket_maps(rows: list) -> dict[str, Buckets]:
    """The Buckets of every table in the rows of a BUCKET_MAP table."""
    found: dict[str, Buckets] = {}
    for row in rows:
        found.setdefault(row.table_name, Buckets(row.buckets)).holders[row.bucket] = row.holder
    return found


def bucket_of(key_cols, count: int) -> Column:
    return F.pmod(F.xxhash64(*key_cols), F.lit(count)).cast("int")


def fitting(current: Buckets, rows: int, rows_per_bucket: int) -> int:
    """The number of buckets for a table of so many rows: the current one until they are outgrown."""
    if current.count and rows <= OUTGROWN * current.count * rows_per_bucket:
        return current.count
    return max(1, -(-rows // rows_per_bucket))


def read_buckets(spark: SparkSession, schema: T.StructType, paths: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_buckets(rows: DataFrame, path: str, key_cols, count: int) -> list[int]:
    """Write rows to a folder for each bucket under path; returns the buckets that have rows."""
    if count == 1:
        rows.write.mode("errorifexists").parquet(f"{path}/bucket=0")
    else:
        dealt = rows.withColumn("bucket", bucket_of(key_cols, count)).hint("rebalance", "bucket")
        dealt.write.mode("errorifexists").partitionBy("bucket").parquet(path)
    files = rows.sparkSession.read.schema(rows.schema).parquet(path).inputFiles()
    return sorted({int(found[1]) for file in files if (found := re.search(r"/bucket=(\d+)/[^/]*$", file))})


def replace_buckets(
    spark: SparkSession,
    current: Buckets,
    changed: list[int],
    count: int,
    holder: str,
    path_of: Callable[[str], str],
    schema: T.StructType,
    key_cols,
    merged: Callable[[DataFrame], DataFrame],
) -> Buckets:
    """The Buckets after writing merged(old rows) for the changed buckets, or for all if count is a new one.

    path_of gives the table's folder of a holder. merged gets the old rows of the buckets
    to be written and must return rows of these buckets only.
    """
    if count != current.count:
        changed = list(current.holders)
    old = [f"{path_of(current.holders[b])}/bucket={b}" for b in sorted(changed) if b in current.holders]
    written = write_buckets(merged(read_buckets(spark, schema, old)).select(*schema.fieldNames()), path_of(holder), key_cols, count)
    kept = {} if count != current.count else {b: h for b, h in current.holders.items() if b not in changed}
    return Buckets(count, kept | dict.fromkeys(written, holder))
