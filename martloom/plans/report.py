"""The monthly customer report over the star schema.

One row per customer and month (``report_period``, the created date as yyyy-MM) with
orders of every status: spend, the platform's fee, order count, average price, median
days to completion, status counts, and the customer's favourite category and
craftsman. Favourites are taken over the customer's whole history by default; with
``category_scope="month"`` the category is taken within each month.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.functions import DEFAULT_FEE_RATE, days_to_complete, report_period
from martloom.operators.lookups import sent_if_few
from martloom.operators.metrics import (
    favourite,
    finish_money,
    median_measure,
    money_measures,
    status_measures,
)
from martloom.schemas import CUSTOMER, REPORT_COLUMNS
from martloom.sources.tables import WarehouseState

SCOPE_CUSTOMER = "customer"
SCOPE_MONTH = "month"

ORDER_DETAIL_COLUMNS = [
    "product_name",
    "product_description",
    "product_price",
    "craftsman_name",
    "craftsman_email",
    "customer_name",
    "customer_email",
    "order_created_date",
    "customer_id",
    "craftsman_id",
    "product_id",
    "product_type",
    "order_status",
    "diff_order_date",
    "report_period",
]


def star(state: WarehouseState, fact: DataFrame | None = None) -> DataFrame:
    """Fact rows inner-joined to all three dimensions, with days and report month.

    Each table's load_dttm is kept under its own name for change detection. The order
    of the joins keeps long texts still: the narrow fact rows move to their customers
    first, then to their products with long descriptions, and the few craftsmen come to
    the rows.
    """
    f = (fact if fact is not None else state.f_order).select(
        "product_id",
        "craftsman_id",
        "customer_id",
        "order_created_date",
        "order_completion_date",
        "order_status",
        F.col("load_dttm").alias("fact_load_dttm"),
    )
    p = state.d_product.withColumnRenamed("load_dttm", "product_load_dttm")
    k = state.d_craftsman.withColumnRenamed("load_dttm", "craftsman_load_dttm")
    c = state.d_customer.withColumnRenamed("load_dttm", "customer_load_dttm")
    return (
        f.join(c, "customer_id", "inner")
        .join(p, "product_id", "inner")
        .join(sent_if_few(k), "craftsman_id", "inner")
        .withColumn("diff_order_date", days_to_complete())
        .withColumn("report_period", report_period())
    )


def order_detail(state: WarehouseState, fact: DataFrame | None = None) -> DataFrame:
    """The star join with the fact key's natural keys, ids, days and report month."""
    return star(state, fact).select(*ORDER_DETAIL_COLUMNS)


def report_input(state: WarehouseState, fact: DataFrame | None = None) -> DataFrame:
    """Fact rows with product price and type, kept only where product and craftsman exist.

    The customer is joined after aggregation, on one row per customer and month
    instead of one per order: every measure is keyed by customer, so the inner join
    there drops exactly the rows a join here would, without shuffling the fact on the
    (possibly very skewed) customer key.
    """
    f = fact if fact is not None else state.f_order
    return (
        f.select("product_id", "craftsman_id", "customer_id", "order_created_date", "order_completion_date", "order_status")
        .join(state.d_product.select("product_id", "product_price", "product_type"), "product_id", "inner")
        .join(state.d_craftsman.select("craftsman_id"), "craftsman_id", "left_semi")
        .withColumn("diff_order_date", days_to_complete())
        .withColumn("report_period", report_period())
    )


def monthly_measures(rows: DataFrame, group_cols: list[str], fee_rate: Decimal = DEFAULT_FEE_RATE) -> DataFrame:
    """Spend, fee, count, average, median and status counts per group, in one aggregate."""
    agg = rows.groupBy(*group_cols).agg(*money_measures(), median_measure(), *status_measures())
    return finish_money(agg, fee_rate=fee_rate)


def build_report(
    state: WarehouseState,
    fact: DataFrame | None = None,
    category_scope: str = SCOPE_CUSTOMER,
    fee_rate: Decimal = DEFAULT_FEE_RATE,
) -> DataFrame:
    """The report rows for the customers in fact (all of them by default).

    fact must hold each included customer's complete history, since medians and
    favourites cannot be combined from partial results.
    """
    rows = report_input(state, fact)
    monthly = monthly_measures(rows, ["customer_id", "report_period"], fee_rate)
    if category_scope == SCOPE_CUSTOMER:
        category = favourite(rows, ["customer_id"], "product_type", "top_product_category").drop("n_orders")
        category_keys = ["customer_id"]
    elif category_scope == SCOPE_MONTH:
        category = favourite(rows, ["customer_id", "report_period"], "product_type", "top_product_category").drop("n_orders")
        category_keys = ["customer_id", "report_period"]
    else:
        raise ValueError(f"unknown category scope {category_scope!r}")
    craftsman = favourite(rows, ["customer_id"], "craftsman_id", "top_craftsman_id").drop("n_orders")
    customers = state.d_customer.select(*CUSTOMER.columns[:-1])
    return (
        monthly.join(customers, "customer_id", "inner")
        .join(category, category_keys, "inner")
        .join(craftsman, "customer_id", "inner")
        .select(*REPORT_COLUMNS)
    )
