"""The hand-computed two-batch case: first load, then an incremental refresh."""

import datetime as dt
from decimal import Decimal

import pytest

from martloom.plans.refresh import refresh_report
from martloom.plans.report import SCOPE_MONTH, build_report
from martloom.plans.warehouse import load_warehouse
from martloom.sources.tables import MartStore, WarehouseStore
from tests.compare import same_rows, spark_rows
from tests.feeds_builder import BATCH1, BATCH2, feeds_from

L1 = dt.datetime(2024, 1, 1)
L2 = dt.datetime(2024, 2, 1)

COLS = [
    "customer_name", "report_period", "customer_paid_money", "platform_received_money", "count_order",
    "avg_price_order", "median_time_order_completed", "top_product_category", "count_order_created",
    "count_order_in_progress", "count_order_delivery", "count_order_done", "count_order_not_done",
]


def rows(mart, state):
    craftsmen = {r.craftsman_id: r.craftsman_name for r in state.d_craftsman.collect()}
    out = {}
    for r in mart.collect():
        d = r.asDict()
        out[(d["customer_name"], d["report_period"])] = tuple(d[c] for c in COLS) + (craftsmen[d["top_craftsman_id"]],)
    return out


def expected_row(name, period, spend, fee, n, avg, median, cat, counts, craftsman):
    return (name, period, spend, Decimal(fee), n, Decimal(avg), None if median is None else Decimal(median), cat, *counts, craftsman)


@pytest.fixture()
def two_batches(spark, scratch):
    wh = WarehouseStore(spark, f"{scratch}/wh")
    mart = MartStore(spark, f"{scratch}/mart")
    s1 = load_warehouse(wh, feeds_from(spark, BATCH1), L1).state
    r1 = refresh_report(s1, mart)
    first = {"mart": rows(r1.mart, s1), "ids": {(r.customer_id, r.report_period): r.id for r in r1.mart.collect()}}
    s2 = load_warehouse(wh, feeds_from(spark, BATCH2), L2).state
    r2 = refresh_report(s2, mart)
    return first, r2, s2, mart


def test_first_batch_matches_hand_computed(two_batches):
    first, _, _, _ = two_batches
    assert first["mart"] == {
        ("C1", "2024-01"): expected_row("C1", "2024-01", 505, "50.50", 4, "126.25", "4.5", "toys", (0, 1, 1, 2, 2), "K1"),
        ("C1", "2024-02"): expected_row("C1", "2024-02", 250, "25.00", 1, "250.00", None, "toys", (1, 0, 0, 0, 1), "K1"),
        ("C2", "2024-01"): expected_row("C2", "2024-01", 250, "25.00", 1, "250.00", None, "clothes", (0, 0, 0, 0, 0), "K2"),
    }


def test_second_batch_updates_inserts_and_keeps_ids(two_batches):
    first, r2, s2, mart = two_batches
    assert rows(r2.mart, s2) == {
        ("C1", "2024-01"): expected_row("C1", "2024-01", 505, "50.50", 4, "126.25", "6.0", "toys", (0, 1, 0, 3, 1), "K1"),
        ("C1", "2024-02"): expected_row("C1", "2024-02", 250, "25.00", 1, "250.00", None, "toys", (1, 0, 0, 0, 1), "K1"),
        ("C1", "2024-03"): expected_row("C1", "2024-03", 55, "5.50", 1, "55.00", None, "toys", (1, 0, 0, 0, 1), "K1"),
        ("C2", "2024-01"): expected_row("C2", "2024-01", 250, "25.00", 1, "250.00", None, "clothes", (0, 0, 0, 0, 0), "K2"),
    }
    ids = {(r.customer_id, r.report_period): r.id for r in r2.mart.collect()}
    for key, old_id in first["ids"].items():
        assert ids[key] == old_id
    assert len(set(ids.values())) == len(ids)
    assert [r.load_dttm for r in mart.load_log().orderBy("id").collect()] == [L1, L2]


def test_incremental_equals_rebuild(two_batches):
    _, r2, s2, _ = two_batches
    rebuild = build_report(s2)
    assert same_rows(r2.mart.drop("id"), rebuild)


def test_monthly_category_scope(spark, scratch):
    wh = WarehouseStore(spark, f"{scratch}/wh")
    state = load_warehouse(wh, feeds_from(spark, BATCH1), L1).state
    report = {(r.customer_name, r.report_period): r.top_product_category
              for r in build_report(state, category_scope=SCOPE_MONTH).collect()}
    assert report[("C1", "2024-02")] == "clothes"
    assert report[("C1", "2024-01")] == "toys"


def test_refresh_without_changes_keeps_mart_and_repeats_watermark(spark, scratch):
    wh = WarehouseStore(spark, f"{scratch}/wh")
    mart = MartStore(spark, f"{scratch}/mart")
    state = load_warehouse(wh, feeds_from(spark, BATCH1), L1).state
    before = spark_rows(refresh_report(state, mart).mart)
    again = refresh_report(state, mart)
    assert spark_rows(again.mart) == before
    assert again.touched.count() == 0
    assert [r.load_dttm for r in mart.load_log().orderBy("id").collect()] == [L1, L1]


def test_restart_after_stop_before_log_append(spark, scratch):
    wh = WarehouseStore(spark, f"{scratch}/wh")
    mart = MartStore(spark, f"{scratch}/mart")
    s1 = load_warehouse(wh, feeds_from(spark, BATCH1), L1).state
    refresh_report(s1, mart)
    s2 = load_warehouse(wh, feeds_from(spark, BATCH2), L2).state
    refresh_report(s2, mart, record=False)
    # the stopped refresh left the previous mart readable
    assert mart.read().count() == 3
    rerun = refresh_report(s2, mart)
    assert rerun.mart.count() == 4
    assert same_rows(rerun.mart.drop("id"), build_report(s2))
    assert [r.load_dttm for r in mart.load_log().orderBy("id").collect()] == [L1, L2]


def test_reset_rebuilds_everything(spark, scratch):
    wh = WarehouseStore(spark, f"{scratch}/wh")
    mart = MartStore(spark, f"{scratch}/mart")
    state = load_warehouse(wh, feeds_from(spark, BATCH1), L1).state
    first = refresh_report(state, mart).mart.drop("id")
    mart.reset()
    assert mart.read().count() == 0 and mart.load_log().count() == 0
    rebuilt = refresh_report(state, mart)
    assert same_rows(rebuilt.mart.drop("id"), first)
    assert mart.load_log().count() == 1
