"""Erase the personal data of customers who stopped ordering; their orders stay, under the same id."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.functions import DEFAULT_FEE_RATE, ts_literal
from martloom.plans.refresh import refresh_report
from martloom.plans.report import SCOPE_CUSTOMER
from martloom.schemas import CUSTOMER
from martloom.sources.tables import MartStore, WarehouseState, WarehouseStore

ERASED = "erased"
ERASED_BIRTHDAY = dt.date(1900, 1, 1)


def erased_email() -> Column:
    """What stands for an erased e-mail: unique, since the warehouse id is, and known to nobody outside."""
    return F.concat(F.lit(f"{ERASED}-"), F.col("customer_id").cast("string"))


def is_erased() -> Column:
    return (F.col("customer_name") == ERASED) & (F.col("customer_email") == erased_email())


def inactive_customers(state: WarehouseState, since: dt.date) -> DataFrame:
    """(customer_id) of customers without an order created on or after since, of any status, who are not erased yet."""
    active = state.f_order.where(F.col("order_created_date") >= F.lit(since)).select("customer_id").distinct()
    return state.d_customer.where(~is_erased()).select("customer_id").join(active, "customer_id", "left_anti")


@dataclass
class ErasureResult:
    """The warehouse and mart after an erasure.

    leftover lists folders that still hold old data because another process wrote them;
    the erasure is complete once the storage's own clean-up has deleted these.
    """

    state: WarehouseState
    mart: DataFrame
    leftover: list[str]


def erase_inactive_customers(
    warehouse: WarehouseStore,
    mart: MartStore,
    since: dt.date,
    load_ts: dt.datetime,
    category_scope: str = SCOPE_CUSTOMER,
    fee_rate: Decimal = DEFAULT_FEE_RATE,
) -> ErasureResult:
    """Overwrite name, address, birthday and e-mail of every customer without an order since a date.

    Only the dimension buckets with such customers are written. The report refresh then
    takes their new details into the mart, where ids, counts and money stay as they are
    (category_scope and fee_rate must be those of earlier refreshes). All earlier states
    of both stores expire, with their staged records and rejects, so that no copy is left.
    Each step is repeated by the next call if a run stops before it; a call with nothing
    to erase writes nothing. Sources must stop sending erased customers' orders: a later
    load would take them for orders of new customers.
    """
    previous, state = warehouse.latest(), warehouse.read()
    if previous is None or load_ts <= previous.load_dttm:
        raise ValueError("an erasure needs a published state older than its load time")
    found = inactive_customers(state, since).checkpoint()
    if not found.isEmpty():
        run = warehouse.new_run()
        rows = found.select(
            "customer_id", F.lit(ERASED).alias("customer_name"), F.lit(ERASED).alias("customer_address"),
            F.lit(ERASED_BIRTHDAY).alias("customer_birthday"), erased_email().alias("customer_email"), ts_literal(load_ts).alias("load_dttm"),
        ).select(*CUSTOMER.columns)
        maps = warehouse.dimension_buckets(previous.run)
        maps[CUSTOMER.table] = warehouse.replace_in_dimension(run, CUSTOMER, maps[CUSTOMER.table], rows)
        warehouse.write_fact(run, state.f_order, [])
        warehouse.write_dimension_buckets(run, maps)
        warehouse.publish(run, load_ts)
        state = warehouse.read()
    if warehouse.latest().load_dttm > mart.watermark():
        refresh_report(state, mart, category_scope, fee_rate)
    return ErasureResult(state, mart.read(), warehouse.expire(1) + mart.expire(1))


def customer_totals(state: WarehouseState) -> DataFrame:
    """Every customer's details, whether they are erased, and the number and price of their orders."""
    prices = state.d_product.select("product_id", "product_price")
    totals = state.f_order.join(prices, "product_id").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("count_order"), F.sum("product_price").alias("customer_paid_money")
    )
    return state.d_customer.join(totals, "customer_id", "left").select(
        "customer_id", "customer_name", "customer_email", "customer_address", "customer_birthday", is_erased().alias("is_erased"),
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ("count_order", "customer_paid_money")],
    )
