"""Runnable jobs: each reads the eight feed tables from a folder and returns a DataFrame.

``run_monthly_report`` is the production entry point: raw feeds to the published
warehouse, the customer report mart and its load log in one run. The other jobs
answer one question each over the same data. Jobs that need the warehouse load the
feeds once per process into a scratch warehouse under the session's shared folder
(``spark.checkpoint.dir``) and reuse that published state while the feed files are
unchanged; reports read a published state, exactly as they would in production.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions import DEFAULT_FEE_RATE, FLOOR_TS
from martloom.operators import sketches
from martloom.operators.constraints import constraint_violations as check_constraints
from martloom.operators.ids import shared_dir
from martloom.plans import analytics, audits
from martloom.plans.arrivals import ARRIVAL_LOGS, arrival_lags, feed_arrival_lag as lag_by_month
from martloom.plans.erasure import customer_totals, erase_inactive_customers
from martloom.plans.forecast import category_revenue_forecast as forecast_revenue
from martloom.plans.history import customer_report_history as report_by_version, write_customer_history
from martloom.plans.lineage import double_counted_orders as orders_counted_twice, report_order_trace as trace_orders
from martloom.plans.model import backlog_forecast
from martloom.plans.people import fact_by_person, merge_duplicate_people as merge_people
from martloom.plans.refresh import RefreshResult, plan_refresh, refresh_report
from martloom.plans.report import SCOPE_CUSTOMER, SCOPE_MONTH, build_report, order_detail as star_detail, report_input, star
from martloom.plans.segments import customer_rfm_segments as score_customers
from martloom.plans.warehouse import LoadResult, fact_with_natural_keys, load_warehouse
from martloom.schemas import FEED_TABLES, MART, MART_KEY, MART_NOT_NULL
from martloom.sources import feeds as feed_sources
from martloom.sources.tables import MartStore, WarehouseStore
from martloom.streaming.feeds import maintain_warehouse, stage_stream


def scratch_root(spark: SparkSession, name: str) -> str:
    """A new folder for one run, under the session's shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/martloom-{name}-{uuid.uuid4().hex[:12]}"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


@dataclass
class MonthlyReportRun:
    """What one end-to-end run leaves behind."""

    load: LoadResult
    refresh: RefreshResult
    warehouse: WarehouseStore
    mart_store: MartStore

    @property
    def mart(self) -> DataFrame:
        return self.refresh.mart

    @property
    def rejects(self) -> DataFrame:
        return self.load.rejects

    @property
    def status(self) -> str:
        return self.refresh.status


def run_monthly_report(
    spark: SparkSession,
    feed_dir: str,
    work_dir: str,
    load_ts: dt.datetime | None = None,
    category_scope: str = SCOPE_CUSTOMER,
    fee_rate: Decimal = DEFAULT_FEE_RATE,
) -> MonthlyReportRun:
    """Load the feeds in feed_dir into the warehouse under work_dir and refresh the mart.

    Warehouse tables go to ``<work_dir>/warehouse`` and the mart and its load log to
    ``<work_dir>/mart``. Running it again on the same folder loads the feeds as a new
    batch and refreshes only the customers it touched.
    """
    load_ts = load_ts or _now()
    feeds = feed_sources.read_feeds(spark, feed_dir)
    warehouse = WarehouseStore(spark, f"{work_dir.rstrip('/')}/warehouse")
    mart_store = MartStore(spark, f"{work_dir.rstrip('/')}/mart")
    load = load_warehouse(warehouse, feeds, load_ts)
    refresh = refresh_report(load.state, mart_store, category_scope, fee_rate)
    return MonthlyReportRun(load, refresh, warehouse, mart_store)


# Published scratch warehouses of this process, keyed by feed folder and file state.
_LOADED: dict[tuple, LoadResult] = {}


def _feed_signature(spark: SparkSession, feed_dir: str) -> tuple:
    """Number, total size, latest change and a checksum of the feed files, in any storage Spark reads."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [f"{feed_dir.rstrip('/')}/{table}.parquet" for table in FEED_TABLES]
    )
    return tuple(
        files.agg(
            F.count(F.lit(1)), F.sum("length"), F.max("modificationTime"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()
    )


def loaded_warehouse(spark: SparkSession, feed_dir: str) -> LoadResult:
    """The feeds in feed_dir loaded into a published scratch warehouse.

    The load is reused while the feed files are unchanged within this process.
    """
    key = (id(spark), spark.sparkContext.applicationId, feed_dir, _feed_signature(spark, feed_dir))
    if key not in _LOADED:
        store = WarehouseStore(spark, scratch_root(spark, "warehouse"))
        _LOADED[key] = load_warehouse(store, feed_sources.read_feeds(spark, feed_dir), _now())
    return _LOADED[key]


def star_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every fact row of the loaded warehouse, star-joined, with price, days and month."""
    return star(loaded_warehouse(spark, feed_dir).state)


# Feed conforming -------------------------------------------------------------------


def source_wide(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The wide feed conformed to the 19 canonical columns, repeats kept."""
    return feed_sources.conform_wide(feed_sources.read_feed_table(spark, feed_dir, "craft_market_wide"))


def source_two_table(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Feed 2: its orders joined to its craftsman-product catalogue."""
    tables = ("craft_market_masters_products", "craft_market_orders_customers")
    return feed_sources.conform_two_table(*(feed_sources.read_feed_table(spark, feed_dir, t) for t in tables))


def source_three_table(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Feed 3: its orders joined to its craftsman and customer tables."""
    tables = ("craft_market_orders", "craft_market_craftsmans", "craft_market_customers")
    return feed_sources.conform_three_table(*(feed_sources.read_feed_table(spark, feed_dir, t) for t in tables))


def source_external(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The external feed: its orders joined to its customer table."""
    tables = ("craft_products_orders", "external_customers")
    return feed_sources.conform_external(*(feed_sources.read_feed_table(spark, feed_dir, t) for t in tables))


def sources_union(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The distinct staged order records of all four feeds."""
    return feed_sources.stage_orders(feed_sources.read_feeds(spark, feed_dir))


# Warehouse -------------------------------------------------------------------------


def fact_key_lookup(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Staged records with natural keys resolved against the dimensions just loaded."""
    return loaded_warehouse(spark, feed_dir).keyed


def warehouse_rejects(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Staged records the load kept out of the warehouse, with the reason."""
    return loaded_warehouse(spark, feed_dir).rejects


def order_detail(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every fact row star-joined to its dimensions, with days and report month."""
    return star_detail(loaded_warehouse(spark, feed_dir).state)


def merge_duplicate_people(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The fact rows left after customers and craftsmen with several spellings became one row each."""
    store = WarehouseStore(spark, scratch_root(spark, "merged-warehouse"))
    load = load_warehouse(store, feed_sources.read_feeds(spark, feed_dir), _now())
    return fact_by_person(merge_people(store, load.commit.load_dttm + dt.timedelta(seconds=1)).state)


def inactive_customer_erasure(spark: SparkSession, feed_dir: str, since: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Every customer after those without an order since a date were erased from warehouse and mart."""
    run = run_monthly_report(spark, feed_dir, scratch_root(spark, "erasure"))
    erased = erase_inactive_customers(run.warehouse, run.mart_store, since, run.load.commit.load_dttm + dt.timedelta(seconds=1))
    return customer_totals(erased.state)


def product_price_versions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Products sold under several prices (held as separate products)."""
    s = loaded_warehouse(spark, feed_dir).state
    return analytics.product_price_versions(s.d_product, s.f_order)


# Customer report -------------------------------------------------------------------


def customer_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The monthly customer report, favourites over the customer's whole history."""
    return build_report(loaded_warehouse(spark, feed_dir).state, category_scope=SCOPE_CUSTOMER)


def customer_report_monthly_category(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The monthly customer report with the favourite category taken per month."""
    return build_report(loaded_warehouse(spark, feed_dir).state, category_scope=SCOPE_MONTH)


def monthly_spend(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = loaded_warehouse(spark, feed_dir).state
    return analytics.monthly_spend(report_input(s), s.d_customer)


def monthly_median_days(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = loaded_warehouse(spark, feed_dir).state
    return analytics.monthly_median_days(report_input(s), s.d_customer)


def monthly_status_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = loaded_warehouse(spark, feed_dir).state
    return analytics.monthly_status_counts(report_input(s), s.d_customer)


def top_category(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = loaded_warehouse(spark, feed_dir).state
    return analytics.top_category(report_input(s), s.d_customer)


def top_category_monthly(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = loaded_warehouse(spark, feed_dir).state
    return analytics.top_category_monthly(report_input(s), s.d_customer)


def top_craftsman(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = loaded_warehouse(spark, feed_dir).state
    return analytics.top_craftsman(report_input(s), s.d_customer, s.d_craftsman)


def constraint_violations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The mart's NOT NULL and key rules with their violation counts, before any write."""
    load = loaded_warehouse(spark, feed_dir)
    empty = spark.createDataFrame([], MART)
    rows, _ = plan_refresh(load.state, empty, FLOOR_TS, mart_is_empty=True)
    return check_constraints(rows, MART_NOT_NULL, [("id",), MART_KEY])


def report_totals_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per month, the fact's order count and spend against the first-load mart's sums."""
    load = loaded_warehouse(spark, feed_dir)
    store = MartStore(spark, scratch_root(spark, "mart"))
    mart = refresh_report(load.state, store).mart
    return analytics.report_totals_reconciliation(report_input(load.state), mart)


def customer_report_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The monthly report by customer version: each order under the address and birthday valid on its date."""
    s = loaded_warehouse(spark, feed_dir).state
    profiles = feed_sources.read_feed_table(spark, feed_dir, "customer_profile_changes")
    history = write_customer_history(s.d_customer, profiles, scratch_root(spark, "customer-history"))
    return report_by_version(s, history)


def report_order_trace(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every fact row's source orders, with the feeds that delivered them."""
    return trace_orders(loaded_warehouse(spark, feed_dir).state, feed_sources.read_feeds(spark, feed_dir))


def double_counted_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Source orders that stand behind several fact rows, and the money this adds."""
    return orders_counted_twice(report_order_trace(spark, feed_dir))


# Other reports ---------------------------------------------------------------------


def craftsman_monthly_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = loaded_warehouse(spark, feed_dir).state
    return analytics.craftsman_monthly_report(report_input(s), s.d_craftsman)


def category_monthly_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    return analytics.category_monthly_revenue(report_input(loaded_warehouse(spark, feed_dir).state))


def platform_monthly_totals(spark: SparkSession, feed_dir: str) -> DataFrame:
    return analytics.platform_monthly_totals(report_input(loaded_warehouse(spark, feed_dir).state))


def customer_lifetime_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = loaded_warehouse(spark, feed_dir).state
    return analytics.customer_lifetime_summary(report_input(s), s.d_customer)


def customer_cohort_retention(spark: SparkSession, feed_dir: str) -> DataFrame:
    return analytics.customer_cohort_retention(report_input(loaded_warehouse(spark, feed_dir).state))


def monthly_new_vs_returning(spark: SparkSession, feed_dir: str) -> DataFrame:
    return analytics.monthly_new_vs_returning(report_input(loaded_warehouse(spark, feed_dir).state))


def top_customers_per_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = loaded_warehouse(spark, feed_dir).state
    return analytics.top_customers_per_month(analytics.monthly_spend(report_input(s), s.d_customer))


def craftsman_top_ten_monthly(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = loaded_warehouse(spark, feed_dir).state
    return analytics.craftsman_top_ten_monthly(analytics.craftsman_monthly_report(report_input(s), s.d_craftsman))


def open_orders_by_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    return analytics.open_orders_by_month(report_input(loaded_warehouse(spark, feed_dir).state))


def monthly_spend_change(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = loaded_warehouse(spark, feed_dir).state
    return analytics.monthly_spend_change(analytics.monthly_spend(report_input(s), s.d_customer))


def completion_days_by_category(spark: SparkSession, feed_dir: str) -> DataFrame:
    return analytics.completion_days_by_category(report_input(loaded_warehouse(spark, feed_dir).state))


def craftsman_repeat_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = loaded_warehouse(spark, feed_dir).state
    return analytics.craftsman_repeat_customers(report_input(s), s.d_craftsman)


def customer_rfm_segments(spark: SparkSession, feed_dir: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Every customer's recency, frequency and spend up to a date, each scored from 1 to 5."""
    s = loaded_warehouse(spark, feed_dir).state
    return score_customers(report_input(s), s.d_customer, as_of)


# Feed and warehouse audits ---------------------------------------------------------


def natural_key_null_rejects(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audits.natural_key_null_rejects(sources_union(spark, feed_dir))


def natural_key_conflicts(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audits.natural_key_conflicts(sources_union(spark, feed_dir))


def fact_key_conflicts(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audits.fact_key_conflicts(sources_union(spark, feed_dir))


def feed_overlap_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audits.feed_overlap_summary(feed_sources.read_feeds(spark, feed_dir))


def orphan_feed_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audits.orphan_feed_orders(feed_sources.read_feeds(spark, feed_dir))


def feed_quality_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audits.feed_quality_audit(feed_sources.read_feeds(spark, feed_dir))


def feed_arrival_lag(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per feed and creation month, how many days after their creation orders reach the warehouse."""
    def read(table: str) -> DataFrame:
        return feed_sources.read_feed_table(spark, feed_dir, table)

    return lag_by_month({feed: arrival_lags(read(orders), read(log)) for feed, (orders, log) in ARRIVAL_LOGS.items()})


def duplicate_person_candidates(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = loaded_warehouse(spark, feed_dir).state
    return audits.duplicate_person_candidates(s.d_customer, s.d_craftsman)


# Streaming -------------------------------------------------------------------------


def streaming_feed_dedup(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The distinct staged records, produced by the streaming stage with dedup state."""
    return stage_stream(spark, feed_dir, scratch_root(spark, "stream-staging"))


def _streamed_warehouse(spark: SparkSession, feed_dir: str):
    return maintain_warehouse(spark, feed_dir, scratch_root(spark, "stream-warehouse"))


def streaming_fact_upsert(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The fact maintained micro-batch by micro-batch, with its natural keys."""
    run = _streamed_warehouse(spark, feed_dir)
    return fact_with_natural_keys(run.warehouse.read()).drop("load_dttm")


def streaming_report_refresh(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The mart kept current by refreshing touched customers after each micro-batch."""
    run = _streamed_warehouse(spark, feed_dir)
    return run.mart.read().drop("id")


def streaming_monthly_status_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per customer and month status counts, as the streamed mart maintains them."""
    run = _streamed_warehouse(spark, feed_dir)
    return run.mart.read().select(
        "customer_name",
        "customer_email",
        "report_period",
        "count_order_created",
        "count_order_in_progress",
        "count_order_delivery",
        "count_order_done",
        "count_order_not_done",
    )


# Sketches, identity, the completion model and the forecast --------------------------


def approx_monthly_median_days(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = loaded_warehouse(spark, feed_dir).state
    return analytics.named(sketches.approx_monthly_median_days(report_input(s)), s.d_customer, "customer_id", analytics.CUSTOMER_KEY)


def approx_distinct_customers_per_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    return sketches.approx_distinct_customers_per_month(report_input(loaded_warehouse(spark, feed_dir).state))


def approx_top_categories(spark: SparkSession, feed_dir: str) -> DataFrame:
    return sketches.approx_top_categories(report_input(loaded_warehouse(spark, feed_dir).state))


def approx_customer_spend_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    s = loaded_warehouse(spark, feed_dir).state
    return sketches.approx_customer_spend_quantiles(analytics.monthly_spend(report_input(s), s.d_customer))


def customer_identity_clusters(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audits.customer_identity_clusters(feed_sources.read_feeds(spark, feed_dir))


def completion_time_model(spark: SparkSession, feed_dir: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Orders still open on a date, with their chance of completion and its expected date."""
    return backlog_forecast(star_rows(spark, feed_dir), as_of)


def category_revenue_forecast(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each category's revenue and platform fee for the three months after the latest order."""
    return forecast_revenue(report_input(loaded_warehouse(spark, feed_dir).state))
