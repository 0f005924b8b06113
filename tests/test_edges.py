"""Edge cases of the load and the refresh, on small hand-built feeds (all values made up)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martloom.operators.constraints import ConstraintViolation
from martloom.operators.upsert import TOUCH_CHANGED
from martloom.plans import warehouse
from martloom.plans.refresh import refresh_report, touched_customers
from martloom.plans.report import build_report
from martloom.plans.warehouse import load_warehouse
from martloom.sources.feeds import stage_orders
from martloom.sources.tables import MartStore, WarehouseStore
from tests.feeds_builder import D, feeds_from, wide_row

L1 = dt.datetime(2024, 1, 1)
L2 = dt.datetime(2024, 2, 1)


def load(spark, scratch, *batches, touch="always"):
    store = WarehouseStore(spark, f"{scratch}/wh")
    states = []
    for i, rows in enumerate(batches):
        states.append(load_warehouse(store, feeds_from(spark, rows), [L1, L2][i], touch=touch))
    return store, states


def test_identical_records_from_two_feeds_stage_once(spark):
    row = wide_row(1, "C1", "K1", "P1", D(2024, 1, 5), None, "created")
    # the same record delivered again by the external feed, with its own customer table
    external_order = {k: v for k, v in row.items() if not k.startswith("customer_") or k == "customer_id"}
    external_customer = {k: v for k, v in row.items() if k.startswith("customer_")}
    feeds = feeds_from(spark, [row, row], products_orders=[external_order], external_customers=[external_customer])
    assert stage_orders(feeds).count() == 1


def test_same_person_under_two_source_ids_is_one_dimension_row(spark, scratch):
    rows = [
        wide_row(1, "C1", "K1", "P1", D(2024, 1, 5), None, "created"),
        wide_row(2, "C1", "K1", "P1", D(2024, 1, 6), None, "created", customer_id=999),
    ]
    _, (first,) = load(spark, scratch, rows)
    assert first.state.d_customer.count() == 1


def test_one_source_id_for_two_people_gives_two_rows(spark, scratch):
    rows = [
        wide_row(1, "C1", "K1", "P1", D(2024, 1, 5), None, "created"),
        wide_row(2, "C2", "K1", "P1", D(2024, 1, 6), None, "created", customer_id=31),
    ]
    _, (first,) = load(spark, scratch, rows)
    assert first.state.d_customer.count() == 2


def test_orphan_order_is_dropped_when_conforming(spark):
    order = {"order_id": 1, "order_created_date": D(2024, 1, 1), "product_id": 5, "craftsman_id": 6,
             "customer_id": 7, "customer_name": "C9", "customer_address": "a", "customer_birthday": D(1990, 1, 1)}
    feeds = feeds_from(spark, orders_customers=[order])
    assert stage_orders(feeds).count() == 0


def test_null_email_is_rejected_and_nothing_inserted(spark, scratch):
    rows = [wide_row(1, "C1", "K1", "P1", D(2024, 1, 5), None, "created", customer_email=None)]
    _, (first,) = load(spark, scratch, rows)
    assert first.state.d_customer.count() == 0
    assert first.state.f_order.count() == 0
    assert [r.reject_reason for r in first.rejects.collect()] == ["customer"]


def test_greatest_attributes_win_and_conflicting_orders_keep_one(spark, scratch):
    rows = [
        wide_row(1, "C1", "K1", "P1", D(2024, 1, 5), None, "created", customer_address="A street"),
        wide_row(2, "C1", "K1", "P1", D(2024, 1, 5), D(2024, 1, 9), "done", customer_address="B street"),
    ]
    _, (first,) = load(spark, scratch, rows)
    assert [r.customer_address for r in first.state.d_customer.collect()] == ["B street"]
    fact = first.state.f_order.collect()
    assert len(fact) == 1 and fact[0].order_status == "done"
    assert first.rejects.where(F.col("reject_reason") == "fact key conflict").count() == 1


def test_resent_order_with_null_completion_overwrites_and_missing_orders_stay(spark, scratch):
    first_rows = [
        wide_row(1, "C1", "K1", "P1", D(2024, 1, 5), D(2024, 1, 9), "done"),
        wide_row(2, "C1", "K1", "P3", D(2024, 1, 6), None, "created"),
    ]
    second_rows = [wide_row(1, "C1", "K1", "P1", D(2024, 1, 5), None, "delivery")]
    _, (_, second) = load(spark, scratch, first_rows, second_rows)
    fact = {r.order_created_date: (r.order_completion_date, r.order_status, r.load_dttm) for r in second.state.f_order.collect()}
    assert fact[D(2024, 1, 5)] == (None, "delivery", L2)
    assert fact[D(2024, 1, 6)] == (None, "created", L1)


def test_new_price_makes_a_new_product_and_order(spark, scratch):
    rows = [
        wide_row(1, "C1", "K1", "P1", D(2024, 1, 5), None, "created"),
        wide_row(2, "C1", "K1", "P1", D(2024, 1, 5), None, "created", product_price=120),
    ]
    _, (first,) = load(spark, scratch, rows)
    assert first.state.d_product.count() == 2
    assert first.state.f_order.count() == 2


def test_touch_changed_keeps_load_time_of_unchanged_rows(spark, scratch):
    rows = [wide_row(1, "C1", "K1", "P1", D(2024, 1, 5), None, "created")]
    changed = [wide_row(2, "C1", "K1", "P1", D(2024, 1, 7), None, "created", customer_address="new street")]
    _, (_, always) = load(spark, f"{scratch}/a", rows, rows)
    _, (_, only) = load(spark, f"{scratch}/b", rows, rows, touch=TOUCH_CHANGED)
    assert [r.load_dttm for r in always.state.d_customer.collect()] == [L2]
    assert [r.load_dttm for r in only.state.d_customer.collect()] == [L1]
    _, (_, moved) = load(spark, f"{scratch}/c", rows, changed, touch=TOUCH_CHANGED)
    assert [(r.customer_address, r.load_dttm) for r in moved.state.d_customer.collect()] == [("new street", L2)]


def test_product_type_change_touches_every_buyer(spark, scratch):
    rows = [
        wide_row(1, "C1", "K1", "P1", D(2024, 1, 5), None, "created"),
        wide_row(2, "C2", "K2", "P1", D(2024, 1, 6), None, "created"),
        wide_row(3, "C2", "K2", "P2", D(2024, 1, 7), None, "created"),
    ]
    retyped = [wide_row(4, "C2", "K2", "P1", D(2024, 1, 6), None, "created", product_type="home decor")]
    store, (_, second) = load(spark, scratch, rows, retyped, touch=TOUCH_CHANGED)
    touched = {r.customer_id for r in touched_customers(second.state, L1).collect()}
    names = {r.customer_id: r.customer_name for r in second.state.d_customer.collect()}
    assert {names[c] for c in touched} == {"C1", "C2"}


def test_load_time_equal_to_watermark_is_not_changed(spark, scratch):
    rows = [wide_row(1, "C1", "K1", "P1", D(2024, 1, 5), None, "created")]
    _, (first,) = load(spark, scratch, rows)
    assert touched_customers(first.state, L1).count() == 0
    assert touched_customers(first.state, L1 - dt.timedelta(microseconds=1)).count() == 1


def test_fact_only_change_refreshed_twice_holds_watermark(spark, scratch):
    rows = [wide_row(1, "C1", "K1", "P1", D(2024, 1, 5), None, "created")]
    later = [wide_row(1, "C1", "K1", "P1", D(2024, 1, 5), D(2024, 1, 8), "done")]
    store = WarehouseStore(spark, f"{scratch}/wh")
    mart = MartStore(spark, f"{scratch}/mart")
    refresh_report(load_warehouse(store, feeds_from(spark, rows), L1).state, mart)
    state = load_warehouse(store, feeds_from(spark, later), L2, touch=TOUCH_CHANGED).state
    first = refresh_report(state, mart)
    second = refresh_report(state, mart)
    assert first.touched.count() == 1 and second.touched.count() == 0
    assert first.watermark == L2 and second.watermark == L2


def test_ties_go_to_the_lowest_value(spark, scratch):
    rows = [
        wide_row(1, "C1", "K2", "P2", D(2024, 1, 5), None, "created"),
        wide_row(2, "C1", "K1", "P1", D(2024, 1, 6), None, "created"),
    ]
    _, (first,) = load(spark, scratch, rows)
    report = build_report(first.state).collect()
    ids = {r.craftsman_name: r.craftsman_id for r in first.state.d_craftsman.collect()}
    assert report[0].top_product_category == "clothes"
    assert report[0].top_craftsman_id == ids["K1"]


def test_cancelled_counts_as_not_done_and_null_status_nowhere(spark, scratch):
    rows = [
        wide_row(1, "C1", "K1", "P1", D(2024, 1, 5), None, "cancelled"),
        wide_row(2, "C1", "K1", "P3", D(2024, 1, 6), None, None),
        wide_row(3, "C1", "K1", "P2", D(2024, 1, 7), None, "Done"),
    ]
    _, (first,) = load(spark, scratch, rows)
    (r,) = build_report(first.state).collect()
    assert (r.count_order, r.customer_paid_money) == (3, 405)
    assert (r.count_order_done, r.count_order_not_done) == (0, 2)


def test_average_rounds_half_up(spark, scratch):
    rows = [wide_row(i, "C1", "K1", "P1", D(2024, 1, i), None, "created", product_price=1, product_name=f"Q{i}")
            for i in range(1, 8)]
    rows.append(wide_row(8, "C1", "K1", "P1", D(2024, 1, 8), None, "created", product_price=2, product_name="Q8"))
    _, (first,) = load(spark, scratch, rows)
    (r,) = build_report(first.state).collect()
    assert r.avg_price_order == Decimal("1.13")
    assert r.platform_received_money == Decimal("0.90")


def test_average_overflow_fails(spark, scratch):
    rows = [wide_row(1, "C1", "K1", "P1", D(2024, 1, 5), None, "created", product_price=100_000_000)]
    _, (first,) = load(spark, scratch, rows)
    with pytest.raises(Exception):
        build_report(first.state).collect()


def test_null_customer_address_aborts_refresh_and_keeps_previous_mart(spark, scratch):
    good = [wide_row(1, "C1", "K1", "P1", D(2024, 1, 5), None, "created")]
    bad = [wide_row(2, "C2", "K1", "P1", D(2024, 1, 6), None, "created", customer_address=None)]
    store = WarehouseStore(spark, f"{scratch}/wh")
    mart = MartStore(spark, f"{scratch}/mart")
    refresh_report(load_warehouse(store, feeds_from(spark, good), L1).state, mart)
    state = load_warehouse(store, feeds_from(spark, bad), L2).state
    with pytest.raises(ConstraintViolation, match="customer_address"):
        refresh_report(state, mart)
    assert mart.read().count() == 1
    assert mart.load_log().count() == 1


def test_ids_do_not_depend_on_partitioning(spark, data_dir, scratch):
    feeds_dir = f"{data_dir}/sf0.001"
    from martloom.sources.feeds import read_feeds

    def ids(partitions):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        try:
            store = WarehouseStore(spark, f"{scratch}/p{partitions}")
            state = load_warehouse(store, read_feeds(spark, feeds_dir), L1).state
            return {(r.customer_name, r.customer_email): r.customer_id for r in state.d_customer.collect()}
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    one, many = ids(1), ids(13)
    assert one == many
    assert sorted(one.values()) == list(range(1, len(one) + 1))


def test_conflicts_fail_the_load_on_request(spark, scratch):
    from martloom.plans.warehouse import KeyConflict

    rows = [
        wide_row(1, "C1", "K1", "P1", D(2024, 1, 5), None, "created", customer_address="A street"),
        wide_row(2, "C1", "K1", "P1", D(2024, 1, 5), D(2024, 1, 9), "done", customer_address="B street"),
    ]
    store = WarehouseStore(spark, f"{scratch}/wh")
    with pytest.raises(KeyConflict, match="customer=1"):
        load_warehouse(store, feeds_from(spark, rows), L1, on_conflict="error")
    assert store.latest() is None


def test_stopped_load_leaves_previous_state_and_rerun_matches_clean_load(spark, scratch):
    first_rows = [wide_row(1, "C1", "K1", "P1", D(2024, 1, 5), None, "created")]
    second_rows = [wide_row(2, "C2", "K2", "P2", D(2024, 1, 6), None, "created")]
    store = WarehouseStore(spark, f"{scratch}/wh")
    load_warehouse(store, feeds_from(spark, first_rows), L1)
    load_warehouse(store, feeds_from(spark, second_rows), L2, publish=False)
    reader = WarehouseStore(spark, f"{scratch}/wh")
    assert reader.latest().load_dttm == L1
    assert reader.read().f_order.count() == 1
    rerun = load_warehouse(store, feeds_from(spark, second_rows), L2 + dt.timedelta(hours=1)).state
    assert rerun.f_order.count() == 2
    ids = [r.customer_id for r in rerun.d_customer.collect()]
    assert sorted(ids) == [1, 2]


def test_a_load_writes_only_the_months_of_its_batch(spark, scratch):
    import os

    first_rows = [
        wide_row(1, "C1", "K1", "P1", D(2024, 1, 5), None, "created"),
        wide_row(2, "C1", "K1", "P1", D(2024, 2, 5), None, "created"),
    ]
    second_rows = [wide_row(3, "C2", "K2", "P2", D(2024, 3, 6), None, "created")]
    store = WarehouseStore(spark, f"{scratch}/wh")
    load_warehouse(store, feeds_from(spark, first_rows), L1)
    second = load_warehouse(store, feeds_from(spark, second_rows), L2)
    written = sorted(d for d in os.listdir(f"{scratch}/wh/runs/{second.run}/f_order") if d.startswith("order_month="))
    assert written == ["order_month=2024-03"]
    months = sorted(r.order_month for r in store.read().f_order.select("order_month").distinct().collect())
    assert months == ["2024-01", "2024-02", "2024-03"]
    assert store.read().f_order.count() == 3


def test_repeated_records_are_rejected_and_looked_up_once(spark, scratch):
    lost = wide_row(1, "C1", "K1", "P1", D(2024, 1, 5), None, "created")
    nameless = wide_row(3, "C2", "K1", "P1", D(2024, 1, 6), None, "created", customer_email=None)
    kept = wide_row(2, "C1", "K1", "P1", D(2024, 1, 5), D(2024, 1, 9), "done")
    _, (first,) = load(spark, scratch, [lost, lost, kept, kept, nameless, nameless])
    assert sorted((r.order_id, r.reject_reason) for r in first.rejects.collect()) == [(1, "fact key conflict"), (3, "customer")]
    assert sorted(r.order_status for r in first.keyed.collect()) == ["created", "done"]


def test_rejected_records_that_differ_in_their_texts_all_stay(spark, scratch, monkeypatch):
    order = ("C1", "K1", "P1", D(2024, 1, 5), None, "created")
    lost = [
        wide_row(1, *order, craftsman_address="same", customer_address=None),
        wide_row(1, *order, craftsman_address=None, customer_address="same"),
    ]
    kept = [wide_row(n, "C1", "K1", "P1", D(2024, 1, 5), D(2024, 1, 9), "done") for n in (2, 3)]
    monkeypatch.setattr(warehouse, "MOST_BROADCAST_KEYS", 0)
    _, (first,) = load(spark, scratch, [*lost, *lost, *kept])
    found = sorted((r.order_id, str(r.craftsman_address), str(r.customer_address)) for r in first.rejects.collect())
    assert found == [(1, "None", "same"), (1, "same", "None"), (2, "K1 addr", "C1 addr")]


def test_keys_with_equal_hashes_keep_their_own_orders(spark, scratch, monkeypatch):
    rows = [
        wide_row(1, "C1", "K1", "P1", D(2024, 1, 5), None, "created"),
        wide_row(2, "C2", "K2", "P2", D(2024, 1, 5), None, "delivery"),
    ]
    monkeypatch.setattr(warehouse, "key_hash", lambda spec: F.lit(7).cast("bigint"))
    _, (first,) = load(spark, scratch, rows)
    orders = warehouse.fact_with_natural_keys(first.state).collect()
    expected = [("C1", "K1", "P1", "created"), ("C2", "K2", "P2", "delivery")]
    assert sorted((r.customer_name, r.craftsman_name, r.product_name, r.order_status) for r in orders) == expected
    assert sorted((r.customer_name, r.craftsman_name, r.product_name, r.order_status) for r in first.keyed.collect()) == expected
