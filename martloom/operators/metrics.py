"""Monthly measures and favourites over star-joined order rows.

Every measure is a built-in aggregate that Spark pre-aggregates on the map side, so
a customer holding a third of all orders never lands in one task: the exact median
keeps one counter per distinct day value, and favourites are a count followed by a
min over (−count, value) instead of a window over a customer's rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martloom.functions import (
    DEFAULT_FEE_RATE,
    STATUS_CREATED,
    STATUS_DELIVERY,
    STATUS_DONE,
    STATUS_IN_PROGRESS,
    count_not_done,
    count_status,
    fee,
    half_up_mean,
    median_days,
)


def money_measures(price: str = "product_price", paid_name: str = "customer_paid_money") -> list[Column]:
    """Aggregates for spend, order count and price count (finished by ``finish_money``)."""
    return [
        F.sum(price).alias(paid_name),
        F.count(F.lit(1)).alias("count_order"),
        F.count(price).alias("_n_price"),
    ]


def finish_money(df: DataFrame, paid_name: str = "customer_paid_money", fee_rate: Decimal = DEFAULT_FEE_RATE) -> DataFrame:
    """Cast spend to BIGINT and derive the exact fee and the half-up average price."""
    return (
        df.withColumn("platform_received_money", fee(paid_name, fee_rate))
        .withColumn("avg_price_order", half_up_mean(paid_name, "_n_price"))
        .withColumn(paid_name, F.col(paid_name).cast(T.LongType()))
        .drop("_n_price")
    )


def status_measures(status: str = "order_status") -> list[Column]:
    return [
        count_status(status, STATUS_CREATED).alias("count_order_created"),
        count_status(status, STATUS_IN_PROGRESS).alias("count_order_in_progress"),
        count_status(status, STATUS_DELIVERY).alias("count_order_delivery"),
        count_status(status, STATUS_DONE).alias("count_order_done"),
        count_not_done(status).alias("count_order_not_done"),
    ]


def median_measure(days: str = "diff_order_date") -> Column:
    return median_days(days).alias("median_time_order_completed")


def favourite(rows: DataFrame, group_cols: list[str], value_col: str, out_col: str, count_col: str = "n_orders") -> DataFrame:
    """The most frequent value_col per group, with its count.

    Ties go to the lowest value, and a NULL value competes like any other but loses
    ties to non-NULL ones. Both steps are plain aggregations.
    """
    counts = rows.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(*group_cols).agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col(value_col).isNull().alias("null_last"), F.col(value_col).alias("v"))).alias("_best")
    )
    return best.select(
        *group_cols,
        F.col("_best.v").alias(out_col),
        (-F.col("_best.neg")).alias(count_col),
    )
