"""Stable 64-bit warehouse ids for new keys.

A new key's id is ``start + its 1-based rank among the new keys in key order``. That
equals ``row_number() OVER (ORDER BY key) + start`` in SQL, yet never gathers the rows
in one partition: the keys are range-partitioned and sorted, the layout is fixed by a
reliable checkpoint (range bounds are sampled, so two evaluations could differ), and
each partition adds the row counts of the partitions before it. Only one count per
partition reaches the driver. The ids depend on the keys alone, never on how many
partitions or tasks run.
"""

from __future__ import annotations

import itertools
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, from ``spark.checkpoint.dir``.

    The setting is read from the session. Only a local session without one gets a
    fresh private folder; a cluster must name a folder every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="martloom-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def assign_ids(rows: DataFrame, key_cols: list[str] | tuple[str, ...], id_col: str, start: int) -> DataFrame:
    """Add id_col = start + rank of each row's key among rows, ordered by key_cols.

    key_cols must be unique and non-NULL within rows.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    ordered = rows.orderBy(*key_cols).checkpoint(eager=True)
    counts = dict(
        ordered.groupBy(F.spark_partition_id().alias("pid")).count().collect()
    )
    n_parts = max(counts) + 1 if counts else 0
    offsets = list(itertools.accumulate((counts.get(p, 0) for p in range(n_parts)), initial=0))[:n_parts]
    if not offsets:
        return ordered.withColumn(id_col, F.lit(None).cast("bigint"))
    pid = F.spark_partition_id()
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), pid + 1)
    row_in_partition = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    return ordered.withColumn(id_col, F.lit(int(start)) + offset + row_in_partition + 1)


def max_id(df: DataFrame, id_col: str) -> int:
    """The largest id already issued in df, or 0."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0
