"""Approximate measures from bounded-memory, mergeable sketches.

All are Spark aggregate functions with partial aggregation: each map task builds a
sketch per group and the sketches are merged after the shuffle, so a hot group's
memory stays bounded by the sketch size, not by its row count.

- quantiles: ``percentile_approx`` (a Greenwald-Khanna summary) with accuracy A has
  a rank error of at most n / A; it always returns one of the group's values.
- distinct counts: HyperLogLog sketches (``hll_sketch_agg``), kept as binary columns
  so that sketches of months or data blocks can be unioned later (``hll_union_agg``).
- heavy hitters: ``approx_top_k``, a frequent-items sketch whose count error is at most
  about 3.5·n / max_items_tracked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rank error of the quantile sketches is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# log2 of the HyperLogLog register count: 2^14 registers, about 0.8% standard error.
HLL_LG_K = 14
# Items the frequent-items sketch tracks per group.
TOP_ITEMS_TRACKED = 4_096


def approx_quantile(col: str, q, accuracy: int = QUANTILE_ACCURACY) -> Column:
    return F.percentile_approx(F.col(col), q, accuracy)


def approx_monthly_median_days(orders: DataFrame) -> DataFrame:
    """Approximate median days to completion per customer_id and month, with the exact count."""
    rows = orders.where(F.col("diff_order_date").isNotNull())
    return rows.groupBy("customer_id", "report_period").agg(
        F.count(F.lit(1)).alias("n_completed"),
        approx_quantile("diff_order_date", 0.5).cast("double").alias("approx_median_days"),
    )


def monthly_customer_sketches(detail: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One HyperLogLog sketch of the active customers per month (mergeable binary)."""
    return detail.groupBy("report_period").agg(F.hll_sketch_agg(F.col("customer_id"), lg_k).alias("customers_sketch"))


def estimate_union(sketches: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Distinct-count estimate of the union of sketches, per group or overall."""
    merged = sketches.groupBy(*(group_cols or [])).agg(F.hll_union_agg("customers_sketch", True).alias("_u"))
    return merged.select(*(group_cols or []), F.hll_sketch_estimate("_u").cast("double").alias("approx_customers"))


def approx_distinct_customers_per_month(detail: DataFrame) -> DataFrame:
    return estimate_union(monthly_customer_sketches(detail), ["report_period"])


def approx_top_categories(detail: DataFrame, share: float = 0.05, slack: float = 0.005) -> DataFrame:
    """Categories holding at least ``share`` of a month's orders, with estimated counts.

    Items are kept when their estimate reaches share − slack of the month's orders:
    the sketch error is far below the slack, so every category at or above share is
    kept and none below share − 2·slack is.
    """
    k = int(1 / max(share - slack, 1e-9)) + 1
    top = detail.groupBy("report_period").agg(
        F.count(F.lit(1)).alias("_n"),
        F.call_function("approx_top_k", F.col("product_type"), F.lit(k), F.lit(TOP_ITEMS_TRACKED)).alias("_top"),
    )
    items = top.select("report_period", "_n", F.explode("_top").alias("_item"))
    return items.where(F.col("_item.count") >= F.lit(share - slack) * F.col("_n")).select(
        "report_period",
        F.col("_item.item").alias("product_type"),
        F.col("_item.count").cast("double").alias("approx_orders"),
    )


def approx_customer_spend_quantiles(monthly_spend: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of customer spend per month."""
    agg = monthly_spend.groupBy("report_period").agg(
        F.count(F.lit(1)).alias("n_customers"),
        approx_quantile("customer_paid_money", [0.5, 0.9, 0.99]).alias("_q"),
    )
    return agg.select(
        "report_period",
        "n_customers",
        F.col("_q")[0].cast("bigint").alias("spend_p50"),
        F.col("_q")[1].cast("bigint").alias("spend_p90"),
        F.col("_q")[2].cast("bigint").alias("spend_p99"),
    )
