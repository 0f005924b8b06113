"""How many rows have a lower value, exactly and without one task that sees them all."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martloom.operators.ids import shared_dir


def rows_below(rows: DataFrame, value_col: str) -> DataFrame:
    """(value_col, n_below) for each distinct non-NULL value: the number of rows with a lower one.

    Values are counted, range-partitioned and summed up within each partition; only one
    total for each partition reaches the driver. Equal values have one row and one answer.
    """
    shared_dir(rows.sparkSession)
    counts = rows.where(F.col(value_col).isNotNull()).groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    # range bounds are sampled, so the layout is fixed before partitions are numbered
    part = F.spark_partition_id()
    ordered = counts.orderBy(value_col).checkpoint(eager=True).withColumn("_part", part)
    totals = dict(ordered.groupBy("_part").agg(F.sum("_n")).collect())
    if not totals:
        return ordered.select(value_col, F.lit(0).cast("bigint").alias("n_below"))
    before = list(itertools.accumulate((totals.get(p, 0) for p in range(max(totals))), initial=0))
    running = F.sum("_n").over(Window.partitionBy("_part").orderBy(value_col)) - F.col("_n")
    offset = F.element_at(F.array(*[F.lit(int(n)).cast("bigint") for n in before]), F.col("_part") + 1)
    return ordered.select(value_col, (running + offset).alias("n_below"))
