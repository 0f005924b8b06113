"""Keep the customer report mart up to date from a load-time watermark.

A refresh reads the watermark W (the greatest recorded load time, or 1900-01-01 before
the first refresh) and finds the customers touched since: those with a fact row, or a
dimension row joined to one, whose load_dttm is strictly after W. Each touched
customer is recomputed over their full history, because medians and favourites
cannot be combined from deltas. Their (customer, month) rows are updated in place,
keeping their ids, or inserted with new ids; untouched customers' rows are kept as
they are. So a refresh always equals a full rebuild, apart from ids.

Change detection never evaluates an OR across four joined tables (which reaches no
scan). Each table is filtered on its own load_dttm, where the filter is pushed to
the Parquet scan, and the changed dimension ids are semi-joined to the fact. This
relies on the warehouse's referential integrity: every fact row references existing
dimension rows, as the load guarantees, and nothing is ever deleted.

The new mart is validated before it is written, written to a new version, committed,
and only then is its watermark appended to the load log. A refresh stopped before the
log append leaves the previous mart current, and its rerun starts from the same
watermark, so nothing is counted twice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.functions import DEFAULT_FEE_RATE, FLOOR_TS, ts_literal
from martloom.operators.constraints import require_valid
from martloom.operators.ids import assign_ids, max_id, shared_dir
from martloom.plans.concurrent import run_all
from martloom.plans.report import SCOPE_CUSTOMER, build_report, star
from martloom.schemas import CUSTOMER, MART_COLUMNS, MART_KEY, MART_NOT_NULL, REPORT_COLUMNS
from martloom.sources.tables import MartStore, WarehouseState

LOAD_SUCCESS = "incremental load success"


def watermark_frame(log: DataFrame) -> DataFrame:
    """One row, max_load_dttm: the latest recorded load time, or the floor."""
    return log.agg(F.coalesce(F.max("load_dttm"), ts_literal(FLOOR_TS)).alias("max_load_dttm"))


def changed_orders(state: WarehouseState, watermark: dt.datetime) -> DataFrame:
    """Star rows where the fact or any of its three dimension rows was loaded after W."""
    w = ts_literal(watermark)
    s = star(state)
    return s.where(
        (F.col("fact_load_dttm") > w)
        | (F.col("craftsman_load_dttm") > w)
        | (F.col("customer_load_dttm") > w)
        | (F.col("product_load_dttm") > w)
    )


def touched_customers(state: WarehouseState, watermark: dt.datetime) -> DataFrame:
    """Distinct customer_id of every customer with a changed fact or dimension row."""
    w = ts_literal(watermark)
    f = state.f_order
    by_fact = f.where(F.col("load_dttm") > w).select("customer_id")
    by_product = f.join(
        state.d_product.where(F.col("load_dttm") > w).select("product_id"), "product_id", "left_semi"
    ).select("customer_id")
    by_craftsman = f.join(
        state.d_craftsman.where(F.col("load_dttm") > w).select("craftsman_id"), "craftsman_id", "left_semi"
    ).select("customer_id")
    # the fact side is reduced to distinct ids map-side, so a hot customer never
    # reaches one task of this semi join
    by_customer = (
        state.d_customer.where(F.col("load_dttm") > w)
        .select("customer_id")
        .join(f.select("customer_id").distinct(), "customer_id", "left_semi")
    )
    return reduce(DataFrame.unionByName, [by_fact, by_product, by_craftsman, by_customer]).distinct()


def next_watermark(state: WarehouseState, watermark: dt.datetime) -> dt.datetime:
    """The greatest load_dttm among the changed rows' four tables, or W if none changed."""
    w = ts_literal(watermark)
    f = state.f_order
    parts = [f.where(F.col("load_dttm") > w).select("load_dttm")]
    for dim, id_col in (
        (state.d_product, "product_id"),
        (state.d_craftsman, "craftsman_id"),
        (state.d_customer, "customer_id"),
    ):
        parts.append(
            dim.where(F.col("load_dttm") > w)
            .select(id_col, "load_dttm")
            .join(f.select(id_col).distinct(), id_col, "left_semi")
            .select("load_dttm")
        )
    value = reduce(DataFrame.unionByName, parts).agg(F.max("load_dttm")).first()[0]
    return value if value is not None else watermark


def matched_months(mart: DataFrame, report: DataFrame, touched: DataFrame) -> DataFrame:
    """The touched customers' mart rows beside their recomputed ones: id, the report's columns, changed and gone.

    Both sides already lie with their customer, who has few months. An equation of months
    would make Spark shuffle all these wide rows again, by customer and month; a range of
    one month does not.
    """
    old = mart.join(touched, "customer_id", "left_semi").select(
        "id", F.col("customer_id").alias("_old_customer"), F.struct(*REPORT_COLUMNS).alias("_old")
    )
    new = report.select(F.col("customer_id").alias("_new_customer"), F.struct(*REPORT_COLUMNS).alias("_new"))
    same_month = F.col("_old.report_period").between(F.col("_new.report_period"), F.col("_new.report_period"))
    return (
        old.join(new, (F.col("_old_customer") == F.col("_new_customer")) & same_month, "full_outer")
        .withColumn("changed", ~F.col("_old").eqNullSafe(F.col("_new")))
        .withColumn("gone", F.col("_new").isNull())
        .select("id", *[F.coalesce("_new", "_old")[c].alias(c) for c in REPORT_COLUMNS], "changed", "gone")
    )


def compare_mart(mart: DataFrame, report: DataFrame, touched: DataFrame, mart_is_empty: bool = False) -> DataFrame:
    """The touched customers' mart rows as they should be, with ids, and how they differ from mart.

    A recomputed (customer, month) that the mart already holds keeps its id; a new one
    gets an id above every id in the mart. ``changed`` marks new rows, rows with another
    value, and rows that must go, which are also marked ``gone``. For an empty mart every
    row is new, and the rows go straight to id assignment.
    """
    marked = [*MART_COLUMNS, "changed", "gone"]
    if mart_is_empty:
        fresh = assign_ids(report, list(MART_KEY), "id", 0)
        return fresh.withColumn("changed", F.lit(True)).withColumn("gone", F.lit(False)).select(*marked)
    compared = matched_months(mart, report, touched).select(*marked).checkpoint(eager=True)
    fresh = assign_ids(compared.where(F.col("id").isNull()).drop("id"), list(MART_KEY), "id", max_id(mart, "id"))
    return compared.where(F.col("id").isNotNull()).unionByName(fresh.select(*marked))


@dataclass
class RefreshResult:
    status: str
    watermark: dt.datetime
    previous_watermark: dt.datetime
    log_id: int | None
    mart: DataFrame
    touched: DataFrame


def plan_refresh(
    state: WarehouseState,
    mart: DataFrame,
    watermark: dt.datetime,
    category_scope: str = SCOPE_CUSTOMER,
    fee_rate: Decimal = DEFAULT_FEE_RATE,
    mart_is_empty: bool = False,
    merged: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(recomputed rows compared with the mart, touched customers) for a refresh from watermark.

    Rebuilding an empty mart from the floor watermark touches every customer with a
    fact row (every row was loaded after the floor), so the history is the whole fact.
    """
    touched = touched_customers(state, watermark)
    if merged is not None:
        gone = merged.where(F.col("entity") == CUSTOMER.entity).select(F.col("old_id").alias(CUSTOMER.id_col))
        touched = touched.unionByName(gone).distinct()
    if mart_is_empty and watermark <= FLOOR_TS:
        history = state.f_order
    else:
        touched = touched.checkpoint(eager=True)
        history = state.f_order.join(touched, "customer_id", "left_semi")
    report = build_report(state, history, category_scope, fee_rate).select(*REPORT_COLUMNS)
    return compare_mart(mart, report, touched, mart_is_empty), touched


def refresh_report(
    state: WarehouseState,
    store: MartStore,
    category_scope: str = SCOPE_CUSTOMER,
    fee_rate: Decimal = DEFAULT_FEE_RATE,
    record: bool = True,
    merged: DataFrame | None = None,
) -> RefreshResult:
    """Refresh the mart in store from the warehouse state.

    Validates the recomputed rows (NOT NULL columns, unique id and (customer, month))
    before anything is written; a violation raises and leaves the mart as it was. Only
    buckets of the mart with a changed row are written, none if nothing changed.
    merged is the id map of a merge of duplicate people since the last refresh: the months
    of the customers merged away leave the mart. With record=False the new version is written but not committed, as a refresh
    stopped before its log append would leave it.
    """
    shared_dir(state.f_order.sparkSession)
    watermark = store.watermark()
    mart = store.read()
    empty = store.latest_log() is None
    recomputed, touched = plan_refresh(state, mart, watermark, category_scope, fee_rate, empty, merged)
    _, new_wm = run_all(
        lambda: require_valid(recomputed.where("not gone"), MART_NOT_NULL, [("id",), MART_KEY], "customer report mart"),
        lambda: next_watermark(state, watermark),
    )
    version = store.write_version(recomputed, touched)
    log_id = store.record(version, new_wm) if record else None
    return RefreshResult(LOAD_SUCCESS, new_wm, watermark, log_id, store.version(version), touched)


def refresh_status(spark) -> DataFrame:
    """The refresh's status row."""
    return spark.range(1).select(F.lit(LOAD_SUCCESS).alias("load_status"))
