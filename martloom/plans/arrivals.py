"""How long orders take to reach the warehouse, from the feeds' arrival logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martloom.functions import report_period

#: Each feed's order table and arrival log.
ARRIVAL_LOGS = {
    "wide": ("craft_market_wide", "arrivals_wide"),
    "two_table": ("craft_market_orders_customers", "arrivals_two_table"),
    "three_table": ("craft_market_orders", "arrivals_three_table"),
    "external": ("craft_products_orders", "arrivals_external"),
}


def arrival_lags(orders: DataFrame, arrivals: DataFrame) -> DataFrame:
    """(report_period, lag_days) of each distinct order: days from its created date to its first arrival, NULL without one."""
    first = arrivals.groupBy("order_id").agg(F.min("arrived_at").alias("arrived_at"))
    return (
        orders.select("order_id", "order_created_date").distinct().join(first, "order_id", "left")
        .select(report_period("order_created_date").alias("report_period"), F.datediff("arrived_at", "order_created_date").alias("lag_days"))
    )


def feed_arrival_lag(lags_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Orders, arrivals and the median, 95th percentile and largest lag for each feed and creation month.

    The percentiles are exact. Orders are counted by their lag first, so that a month is a
    few rows, one for each number of days, however many orders it has.
    """
    lags = reduce(DataFrame.unionByName, [df.withColumn("feed", F.lit(feed)) for feed, df in lags_by_feed.items()])
    month = ["feed", "report_period"]
    counts = lags.groupBy(*month, "lag_days").agg(F.count(F.lit(1)).alias("n"))
    arrived = F.when(F.col("lag_days").isNotNull(), F.col("n")).otherwise(0)
    upwards = Window.partitionBy(*month).orderBy(F.col("lag_days").asc_nulls_first())
    counts = counts.withColumn("up_to", F.sum(arrived).over(upwards)).withColumn("all", F.sum(arrived).over(Window.partitionBy(*month)))

    def least(condition: str) -> F.Column:
        return F.min(F.when(F.expr(condition), F.col("lag_days")))

    return (
        counts.groupBy(*month)
        .agg(
            F.sum("n").alias("n_orders"),
            F.max("all").alias("n_arrived"),
            (least("2 * up_to >= all") + least("2 * up_to > all")).alias("middle"),
            least("100 * up_to >= 95 * all").alias("p95_lag_days"),
            F.max("lag_days").alias("max_lag_days"),
        )
        .select(
            *month, "n_orders", "n_arrived", F.expr("cast(middle * 0.5bd as decimal(10, 1))").alias("median_lag_days"), "p95_lag_days", "max_lag_days"
        )
    )
