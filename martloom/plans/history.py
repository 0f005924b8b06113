"""The customer report over a customer dimension that keeps history.

The warehouse's own customer dimension holds each customer's latest address and birthday.
Here every profile a customer saved becomes a version with the dates it was valid, and an
order counts for the version of its own date.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martloom.functions import DEFAULT_FEE_RATE
from martloom.operators.ids import assign_ids
from martloom.operators.metrics import favourite
from martloom.plans.report import monthly_measures, report_input
from martloom.schemas import CUSTOMER, CUSTOMER_HISTORY, REPORT_COLUMNS
from martloom.sources.tables import WarehouseState

FIRST_DAY = dt.date(1900, 1, 1)
HISTORY_REPORT_COLUMNS = [
    "customer_id", "customer_name", "customer_email", "valid_from", "valid_to", "customer_address", "customer_birthday",
    *[c for c in REPORT_COLUMNS if not c.startswith("customer_") or c == "customer_paid_money"],
]


def customer_versions(d_customer: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per customer and distinct successive profile, with its own id and dates.

    profiles holds whole profiles by exact name and e-mail, valid from ``changed_date``;
    of several on one date the highest ``change_id`` holds, and profiles that change
    nothing start no version. The first version also covers all earlier dates. valid_to is
    the first day of the next version, NULL for the last. Customers without profiles have
    one version with the dimension's own values; profiles of unknown customers are left out.
    """
    keys, values = list(CUSTOMER.key_cols), list(CUSTOMER.attr_cols)
    by_date = profiles.groupBy(*keys, "changed_date").agg(F.max_by(F.struct(*values), "change_id").alias("profile"))
    # at most one row a day for a customer, however often profiles are sent
    in_order = Window.partitionBy(*keys).orderBy("changed_date")
    starts = by_date.withColumn("number", F.row_number().over(in_order)).withColumn(
        "same", F.lag("profile").over(in_order).eqNullSafe(F.col("profile"))
    )
    versions = (
        starts.where("number = 1 or not same")
        .withColumn("valid_to", F.lead("changed_date").over(in_order))
        .withColumn("valid_from", F.when(F.col("number") == 1, F.lit(FIRST_DAY)).otherwise(F.col("changed_date")))
        .select(*keys, "valid_from", "valid_to", "profile")
    )
    own = F.struct(*values)
    rows = (
        d_customer.select(CUSTOMER.id_col, *keys, own.alias("own"))
        .join(versions, keys, "left")
        .withColumn("valid_from", F.coalesce("valid_from", F.lit(FIRST_DAY)))
        .withColumn("held", F.coalesce("profile", "own"))
        .select(CUSTOMER.id_col, *keys, *[F.col(f"held.{v}").alias(v) for v in values], "valid_from", "valid_to")
    )
    return assign_ids(rows, (CUSTOMER.id_col, "valid_from"), "customer_version_id", 0).select(*CUSTOMER_HISTORY.fieldNames())


def write_customer_history(d_customer: DataFrame, profiles: DataFrame, path: str) -> DataFrame:
    """Write the history dimension as Parquet to a new folder and return it read back."""
    customer_versions(d_customer, profiles).write.mode("errorifexists").parquet(path)
    return d_customer.sparkSession.read.schema(CUSTOMER_HISTORY).parquet(path)


def customer_report_history(state: WarehouseState, history: DataFrame, fee_rate: Decimal = DEFAULT_FEE_RATE) -> DataFrame:
    """The monthly report with one row per customer version and month that has orders.

    Measures cover the version's own orders of the month, so that per customer and month
    they add up to the customer report's; favourites span the customer's whole history.
    """
    rows = report_input(state)
    valid = history.select("customer_id", "customer_version_id", "valid_from", "valid_to")
    dated = rows.join(valid, "customer_id").where(
        (F.col("order_created_date") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("order_created_date") < F.col("valid_to")))
    )
    monthly = monthly_measures(dated, ["customer_version_id", "report_period"], fee_rate)
    favourites = [
        favourite(rows, ["customer_id"], value, name).drop("n_orders")
        for value, name in (("product_type", "top_product_category"), ("craftsman_id", "top_craftsman_id"))
    ]
    named = monthly.join(history, "customer_version_id")
    return reduce(lambda left, right: left.join(right, "customer_id"), favourites, named).select(*HISTORY_REPORT_COLUMNS)
