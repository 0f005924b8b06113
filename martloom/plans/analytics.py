"""Reports over the star schema beyond the customer mart.

Each function takes order rows (``report_input``) or the monthly per-customer measures,
and returns one DataFrame. Names come from a dimension after the aggregation, so raw orders
are never shuffled on a customer or craftsman who may hold a large share of them.
All are aggregations and windows over bounded groups: a per-month window holds one
row per customer or craftsman active in that month, never the raw orders.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martloom.functions import (
    DEFAULT_FEE_RATE,
    OPEN_STATUSES,
    STATUS_DELIVERY,
    STATUS_DONE,
    count_status,
    fee,
    median_days,
    months_between_periods,
)
from martloom.operators.metrics import favourite, finish_money, median_measure, money_measures, status_measures

CUSTOMER_KEY = ["customer_name", "customer_email"]
CRAFTSMAN_KEY = ["craftsman_name", "craftsman_email"]


def named(df: DataFrame, dimension: DataFrame, id_col: str, key: list[str]) -> DataFrame:
    """df with the dimension's natural key, in front, in place of its id."""
    return df.join(dimension.select(id_col, *key), id_col).select(*key, *[c for c in df.columns if c != id_col])


def monthly_spend(rows: DataFrame, customers: DataFrame, fee_rate: Decimal = DEFAULT_FEE_RATE) -> DataFrame:
    """Spend, fee, order count and half-up average price per customer and month."""
    agg = rows.groupBy("customer_id", "report_period").agg(*money_measures())
    return named(finish_money(agg, fee_rate=fee_rate), customers, "customer_id", CUSTOMER_KEY).select(
        *CUSTOMER_KEY,
        "report_period",
        "customer_paid_money",
        "platform_received_money",
        "count_order",
        "avg_price_order",
    )


def monthly_median_days(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Exact interpolated median days to completion per customer and month."""
    return named(rows.groupBy("customer_id", "report_period").agg(median_measure()), customers, "customer_id", CUSTOMER_KEY)


def monthly_status_counts(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders per customer and month in each status, matched exactly."""
    return named(rows.groupBy("customer_id", "report_period").agg(*status_measures()), customers, "customer_id", CUSTOMER_KEY)


def top_category(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Each customer's most frequent category over all months, with its count."""
    best = favourite(rows, ["customer_id"], "product_type", "top_product_category")
    return named(best, customers, "customer_id", CUSTOMER_KEY)


def top_category_monthly(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Each customer's most frequent category within each month, with its count."""
    best = favourite(rows, ["customer_id", "report_period"], "product_type", "top_product_category")
    return named(best, customers, "customer_id", CUSTOMER_KEY)


def top_craftsman(rows: DataFrame, customers: DataFrame, craftsmen: DataFrame) -> DataFrame:
    """Each customer's most used craftsman over all months, with the craftsman's key."""
    best = favourite(rows, ["customer_id"], "craftsman_id", "craftsman_id")
    keys = craftsmen.select("craftsman_id", *CRAFTSMAN_KEY)
    return named(best, customers, "customer_id", CUSTOMER_KEY).join(keys, "craftsman_id").select(
        *CUSTOMER_KEY, F.col("craftsman_id").alias("top_craftsman_id"), *CRAFTSMAN_KEY, "n_orders"
    )


def craftsman_monthly_report(rows: DataFrame, craftsmen: DataFrame, fee_rate: Decimal = DEFAULT_FEE_RATE) -> DataFrame:
    """The report's money, count, median and status measures per craftsman and month."""
    agg = rows.groupBy("craftsman_id", "report_period").agg(
        *money_measures(paid_name="sold_money"),
        median_measure(),
        count_status("order_status", STATUS_DONE).alias("count_order_done"),
        F.count_if(F.col("order_status") != F.lit(STATUS_DONE)).alias("count_order_not_done"),
        F.count_distinct("customer_id").alias("n_customers"),
    )
    return named(finish_money(agg, paid_name="sold_money", fee_rate=fee_rate), craftsmen, "craftsman_id", CRAFTSMAN_KEY).select(
        *CRAFTSMAN_KEY,
        "report_period",
        "sold_money",
        "platform_received_money",
        "count_order",
        "avg_price_order",
        "median_time_order_completed",
        "count_order_done",
        "count_order_not_done",
        "n_customers",
    )


def category_monthly_revenue(rows: DataFrame, fee_rate: Decimal = DEFAULT_FEE_RATE) -> DataFrame:
    """Revenue, fee, orders and distinct customers per exact category and month."""
    agg = rows.groupBy("product_type", "report_period").agg(
        F.sum("product_price").alias("revenue"),
        F.count(F.lit(1)).alias("count_order"),
        F.count_distinct("customer_id").alias("n_customers"),
    )
    return agg.select(
        "product_type",
        "report_period",
        F.col("revenue").cast(T.LongType()).alias("revenue"),
        fee("revenue", fee_rate).alias("platform_received_money"),
        "count_order",
        "n_customers",
    )


def platform_monthly_totals(rows: DataFrame, fee_rate: Decimal = DEFAULT_FEE_RATE) -> DataFrame:
    """Totals per month plus a grand-total row whose report_period is NULL.

    ``rollup`` computes both levels in one aggregation; distinct customers in the
    total row are counted over all months, not summed.
    """
    agg = rows.rollup("report_period").agg(
        F.sum("product_price").alias("spend"),
        F.count(F.lit(1)).alias("count_order"),
        F.count_distinct("customer_id").alias("n_customers"),
        count_status("order_status", STATUS_DONE).alias("count_order_done"),
        F.grouping("report_period").alias("_total"),
    )
    return agg.select(
        F.when(F.col("_total") == 1, F.lit(None).cast("string")).otherwise(F.col("report_period")).alias("report_period"),
        F.col("spend").cast(T.LongType()).alias("spend"),
        fee("spend", fee_rate).alias("platform_received_money"),
        "count_order",
        "n_customers",
        "count_order_done",
    )


def customer_lifetime_summary(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per customer: lifetime spend and orders, first and last month, active months."""
    summary = rows.groupBy("customer_id").agg(
        F.sum("product_price").cast(T.LongType()).alias("lifetime_spend"),
        F.count(F.lit(1)).alias("lifetime_orders"),
        F.min("report_period").alias("first_period"),
        F.max("report_period").alias("last_period"),
        F.count_distinct("report_period").alias("active_months"),
    )
    return named(summary, customers, "customer_id", CUSTOMER_KEY)


def _customer_months(rows: DataFrame) -> DataFrame:
    """Distinct (customer, month) pairs with the customer's first month."""
    months = rows.select("customer_id", "report_period").distinct()
    first = months.groupBy("customer_id").agg(F.min("report_period").alias("first_period"))
    return months.join(first, "customer_id")


def customer_cohort_retention(rows: DataFrame) -> DataFrame:
    """Of the customers first active in month M, how many are active in each later month."""
    cm = _customer_months(rows)
    sizes = cm.select("customer_id", "first_period").distinct().groupBy("first_period").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    active = cm.groupBy("first_period", "report_period").agg(F.count(F.lit(1)).alias("n_active"))
    return active.join(sizes, "first_period").select(
        F.col("first_period").alias("cohort_period"),
        "report_period",
        months_between_periods("report_period", "first_period").cast("int").alias("months_since"),
        "cohort_size",
        "n_active",
    )


def monthly_new_vs_returning(rows: DataFrame) -> DataFrame:
    """Active customers per month split into first-time and returning."""
    cm = _customer_months(rows)
    return cm.groupBy("report_period").agg(
        F.count_if(F.col("report_period") == F.col("first_period")).alias("n_new"),
        F.count_if(F.col("report_period") > F.col("first_period")).alias("n_returning"),
    )


def top_customers_per_month(spend: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-spending customers of each month, ties at the cut included.

    spend_rank is 1 plus the number of customers with strictly greater spend, which
    is ``rank()``. The window holds one row per customer active in the month.
    """
    w = Window.partitionBy("report_period").orderBy(F.col("customer_paid_money").desc())
    return (
        spend.select("report_period", *CUSTOMER_KEY, "customer_paid_money")
        .withColumn("spend_rank", F.rank().over(w).cast("int"))
        .where(F.col("spend_rank") <= k)
    )


def craftsman_top_ten_monthly(craftsman_report: DataFrame, k: int = 10) -> DataFrame:
    """The k craftsmen with the highest sales in each month, ties at the cut included."""
    w = Window.partitionBy("report_period").orderBy(F.col("sold_money").desc())
    return (
        craftsman_report.select("report_period", *CRAFTSMAN_KEY, "sold_money")
        .withColumn("sales_rank", F.rank().over(w).cast("int"))
        .where(F.col("sales_rank") <= k)
    )


def open_orders_by_month(rows: DataFrame) -> DataFrame:
    """Unfinished orders per creation month: counts and value."""
    open_rows = rows.where(F.col("order_status").isin(list(OPEN_STATUSES)))
    return open_rows.groupBy("report_period").agg(
        F.count(F.lit(1)).alias("n_open"),
        count_status("order_status", STATUS_DELIVERY).alias("n_delivery"),
        F.sum("product_price").cast(T.LongType()).alias("open_value"),
    )


def monthly_spend_change(spend: DataFrame) -> DataFrame:
    """Each customer's spend against their previous active month; gaps are not filled."""
    w = Window.partitionBy(*CUSTOMER_KEY).orderBy("report_period")
    return (
        spend.select(*CUSTOMER_KEY, "report_period", "customer_paid_money")
        .withColumn("prev_period", F.lag("report_period").over(w))
        .withColumn("prev_spend", F.lag("customer_paid_money").over(w))
        .withColumn("spend_change", F.col("customer_paid_money") - F.col("prev_spend"))
    )


def completion_days_by_category(rows: DataFrame) -> DataFrame:
    """Median days to completion per exact category and month."""
    return rows.groupBy("product_type", "report_period").agg(
        F.count("diff_order_date").alias("n_completed"),
        median_days("diff_order_date").alias("median_days"),
    )


def craftsman_repeat_customers(rows: DataFrame, craftsmen: DataFrame) -> DataFrame:
    """Per craftsman: distinct customers, and those who came back in another month."""
    pairs = rows.groupBy("craftsman_id", "customer_id").agg(
        F.count_distinct("report_period").alias("_months")
    )
    counts = pairs.groupBy("craftsman_id").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count_if(F.col("_months") >= 2).alias("n_repeat_customers"),
    )
    return named(counts, craftsmen, "craftsman_id", CRAFTSMAN_KEY)


def product_price_versions(d_product: DataFrame, f_order: DataFrame) -> DataFrame:
    """Products sold under several prices, which the warehouse holds as separate products."""
    versions = d_product.groupBy("product_name", "product_description").agg(
        F.count_distinct("product_price").alias("n_prices"),
        F.min("product_price").alias("min_price"),
        F.max("product_price").alias("max_price"),
    ).where(F.col("n_prices") >= 2)
    orders = (
        f_order.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
        .join(d_product.select("product_id", "product_name", "product_description"), "product_id")
        .groupBy("product_name", "product_description")
        .agg(F.sum("_n").alias("n_orders"))
    )
    return versions.join(orders, ["product_name", "product_description"], "left").select(
        "product_name",
        "product_description",
        "n_prices",
        "min_price",
        "max_price",
        F.coalesce(F.col("n_orders"), F.lit(0)).cast("bigint").alias("n_orders"),
    )


def report_totals_reconciliation(rows: DataFrame, mart: DataFrame) -> DataFrame:
    """Per month: fact order count and spend against the mart's sums; equal when correct."""
    fact = rows.groupBy("report_period").agg(
        F.count(F.lit(1)).alias("fact_orders"), F.sum("product_price").cast("bigint").alias("fact_spend")
    )
    m = mart.groupBy("report_period").agg(
        F.sum("count_order").cast("bigint").alias("mart_orders"),
        F.sum("customer_paid_money").cast("bigint").alias("mart_spend"),
    )
    joined = fact.join(m, "report_period", "full_outer")
    return joined.select(
        "report_period",
        F.coalesce("fact_orders", F.lit(0)).cast("bigint").alias("fact_orders"),
        F.coalesce("mart_orders", F.lit(0)).cast("bigint").alias("mart_orders"),
        F.coalesce("fact_spend", F.lit(0)).cast("bigint").alias("fact_spend"),
        F.coalesce("mart_spend", F.lit(0)).cast("bigint").alias("mart_spend"),
    )


def mart_rebuild_diff(mart: DataFrame, rebuild: DataFrame) -> DataFrame:
    """Keys whose rows differ between the mart and a full rebuild, or exist on one side.

    Matched on (customer_name, customer_email, report_period), comparing every column
    but id and the two favourites (whose ties are open), NULLs equal.
    """
    key = [*CUSTOMER_KEY, "report_period"]
    skip = {"id", "top_product_category", "top_craftsman_id", *key}
    compared = [c for c in rebuild.columns if c not in skip]
    m = mart.select(*key, *[F.col(c).alias(f"m_{c}") for c in compared]).withColumn("_m", F.lit(True))
    r = rebuild.select(*key, *[F.col(c).alias(f"r_{c}") for c in compared]).withColumn("_r", F.lit(True))
    joined = m.join(r, key, "full_outer")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"m_{c}").eqNullSafe(F.col(f"r_{c}"))
    side = (
        F.when(F.col("_r").isNull(), F.lit("mart_only"))
        .when(F.col("_m").isNull(), F.lit("rebuild_only"))
        .when(~same, F.lit("different"))
    )
    return joined.select(*key, side.alias("side")).where(F.col("side").isNotNull())


def overwritten_values(before: DataFrame, after: DataFrame, key, attrs) -> DataFrame:
    """Keys present before whose attributes differ after (NULL-safe).

    The warehouse keeps no history, so comparing two published states is how
    overwritten values are found. Output: the key, then old_<attr> and new_<attr>.
    """
    key, attrs = list(key), list(attrs)
    b = before.select(*key, *[F.col(a).alias(f"old_{a}") for a in attrs])
    a_ = after.select(*key, *[F.col(a).alias(f"new_{a}") for a in attrs])
    differs = F.lit(False)
    for a in attrs:
        differs = differs | ~F.col(f"old_{a}").eqNullSafe(F.col(f"new_{a}"))
    return b.join(a_, key, "inner").where(differs)
