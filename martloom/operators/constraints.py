"""NOT NULL and key checks run before a table is written.

Parquet accepts NOT NULL without enforcing it and has no primary keys, so the checks
run as Spark aggregations: one pass counts the NULLs of every column, and each key
counts the rows beyond the first per repeated value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULE_NOT_NULL = "not_null"
RULE_UNIQUE = "unique"


class ConstraintViolation(RuntimeError):
    """A table failed its checks; nothing was written."""


def constraint_violations(df: DataFrame, not_null, unique_keys) -> DataFrame:
    """One row per rule: (rule, column_name, violations), zero counts included."""
    not_null = list(not_null)
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null])
    parts = [
        nulls.unpivot([], not_null, "column_name", "violations").select(
            F.lit(RULE_NOT_NULL).alias("rule"), "column_name", F.col("violations").cast("bigint")
        )
    ]
    for key in unique_keys:
        key = list(key)
        repeats = (
            df.groupBy(*key)
            .count()
            .where(F.col("count") > 1)
            .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("violations"))
        )
        parts.append(
            repeats.select(F.lit(RULE_UNIQUE).alias("rule"), F.lit(",".join(key)).alias("column_name"), "violations")
        )
    return reduce(DataFrame.unionByName, parts)


def require_valid(df: DataFrame, not_null, unique_keys, what: str) -> None:
    """Raise ConstraintViolation if any rule is broken."""
    broken = [
        (r.rule, r.column_name, r.violations)
        for r in constraint_violations(df, not_null, unique_keys).where(F.col("violations") > 0).collect()
    ]
    if broken:
        details = ", ".join(f"{rule}({col})={n}" for rule, col, n in broken)
        raise ConstraintViolation(f"{what} not written: {details}")
