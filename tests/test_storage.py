"""What loads, refreshes, merges and expiry write and leave behind."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from martloom.plans.erasure import erase_inactive_customers
from martloom.plans.people import merge_duplicate_people
from martloom.plans.refresh import refresh_report
from martloom.plans.report import build_report
from martloom.plans.retention import expire_states
from martloom.plans.warehouse import load_warehouse
from martloom.sources.tables import MartStore, WarehouseStore
from tests.compare import same_rows, spark_rows
from tests.feeds_builder import BATCH1, BATCH2, D, feeds_from, wide_row

L1, L2, L3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)


def folders(root, *parts):
    """Bucket and month folders under a path of root."""
    return sorted(os.path.relpath(at, root) for at, _, _ in os.walk(os.path.join(root, *parts)) if "=" in os.path.basename(at))


@pytest.fixture()
def stores(spark, scratch):
    return WarehouseStore(spark, f"{scratch}/wh", rows_per_bucket=3), MartStore(spark, f"{scratch}/mart", rows_per_bucket=5)


def many_customers(n, **changes):
    """Made-up orders of n customers in one month."""
    return [
        wide_row(i, "C1", "K1", "P1", D(2024, 1, 5), None, "created", customer_name=f"N{i}", customer_email=f"n{i}@buyers.example", **changes)
        for i in range(n)
    ]


def test_one_changed_customer_rewrites_one_bucket(spark, stores, scratch):
    wh, mart = stores
    rows = many_customers(30)
    refresh_report(load_warehouse(wh, feeds_from(spark, rows), L1).state, mart)
    before = {r.customer_email: r.customer_id for r in wh.read().d_customer.collect()}
    assert wh.dimension_buckets(wh.latest().run)["d_customer"].count == 10
    rows[7]["customer_address"] = "moved"
    load = load_warehouse(wh, feeds_from(spark, rows), L2, touch="changed")
    assert len(folders(f"{scratch}/wh", "runs", load.run)) == 1  # no product, craftsman or fact row changed
    result = refresh_report(load.state, mart)
    new = mart.current_version()
    assert result.touched.count() == 1
    assert len(folders(f"{scratch}/mart", mart.generation(), "versions", new)) == 1
    after = {r.customer_email: (r.customer_id, r.customer_address) for r in wh.read().d_customer.collect()}
    assert {k: v[0] for k, v in after.items()} == before
    assert [k for k, v in after.items() if v[1] == "moved"] == ["n7@buyers.example"]
    assert same_rows(result.mart.drop("id"), build_report(load.state))
    # readers that open the stores anew see the same state
    assert same_rows(WarehouseStore(spark, f"{scratch}/wh").read().d_customer, load.state.d_customer)
    assert same_rows(MartStore(spark, f"{scratch}/mart").read(), result.mart)


def test_refresh_without_changes_writes_only_control_rows(spark, stores, scratch):
    wh, mart = stores
    state = load_warehouse(wh, feeds_from(spark, BATCH1), L1).state
    refresh_report(state, mart)
    before = folders(f"{scratch}/mart")
    version = mart.current_version()
    refresh_report(state, mart)
    # a re-sent batch touches every customer but changes no figure
    refresh_report(load_warehouse(wh, feeds_from(spark, BATCH1), L2).state, mart)
    assert folders(f"{scratch}/mart") == before and mart.current_version() == version
    assert [r.load_dttm for r in mart.load_log().orderBy("id").collect()] == [L1, L1, L2]


def test_outgrown_tables_are_dealt_anew(spark, stores):
    wh, _ = stores
    load_warehouse(wh, feeds_from(spark, many_customers(3)), L1)
    assert wh.dimension_buckets(wh.latest().run)["d_customer"].count == 1
    state = load_warehouse(wh, feeds_from(spark, many_customers(40)), L2).state
    assert wh.dimension_buckets(wh.latest().run)["d_customer"].count == 14
    assert sorted(r.customer_id for r in state.d_customer.collect()) == list(range(1, 41))


def test_expiry_deletes_only_what_no_kept_state_reads(spark, stores, scratch):
    wh, mart = stores
    for rows, load_ts in ((BATCH1, L1), (BATCH2, L2), (BATCH2, L3)):
        refresh_report(load_warehouse(wh, feeds_from(spark, rows), load_ts).state, mart)
    kept = {s.load_dttm: spark_rows(wh.read_run(s.run).f_order) for s in wh.states()[1:]}
    people = spark_rows(wh.read().d_customer)
    report = spark_rows(mart.read())
    files = len(folders(scratch))
    left = expire_states(wh, mart, 2)
    assert sorted({r.state_load_dttm for r in left.collect()}) == [L2, L3] and left.count() == 10
    assert len(folders(scratch)) < files
    assert {s.load_dttm: spark_rows(wh.read_run(s.run).f_order) for s in wh.states()} == kept
    assert spark_rows(mart.read()) == report and spark_rows(wh.read().d_customer) == people
    assert mart.load_log().count() == 3
    files = folders(scratch)
    expire_states(wh, mart, 2)
    assert folders(scratch) == files
    with pytest.raises(ValueError):
        wh.expire(0)


def test_expiry_deletes_what_earlier_expiries_had_to_keep(spark, stores, scratch):
    """The second state still reads buckets of the first, which expired before it."""
    wh, _ = stores
    rows = many_customers(30)
    load_warehouse(wh, feeds_from(spark, rows), L1)
    rows[7]["customer_address"] = "moved"
    load_warehouse(wh, feeds_from(spark, rows), L2, touch="changed")
    wh.expire(1)
    load = load_warehouse(wh, feeds_from(spark, rows), L3)  # writes every bucket and month anew
    wh.expire(1)
    assert {path.split("/")[2] for path in folders(scratch)} == {load.run}


def test_erased_customers_leave_no_copy(spark, stores, scratch):
    """C2 ordered last in January; every file of both stores is searched for what is known of them."""
    wh, mart = stores
    rows = many_customers(20) + [*BATCH1, wide_row(9, "C2", "K1", "P1", D(2024, 1, 9), None, "created", order_created_date=None)]
    refresh_report(load_warehouse(wh, feeds_from(spark, many_customers(20)), L1).state, mart)
    before = refresh_report(load_warehouse(wh, feeds_from(spark, rows), L2).state, mart).mart
    months = lambda df: spark_rows(df.groupBy("report_period").agg({"count_order": "sum", "customer_paid_money": "sum"}))
    totals, ids = months(before), spark_rows(before.select("id", "customer_id", "report_period", "count_order"))
    people = {r.customer_email: r for r in wh.read().d_customer.collect()}
    result = erase_inactive_customers(wh, mart, D(2024, 2, 1), L3)
    after = {r.customer_id: r for r in result.state.d_customer.collect()}
    assert len(after) == len(people) == 22 and after[people["c1@buyers.example"].customer_id] == people["c1@buyers.example"]
    gone = after[people["c2@buyers.example"].customer_id]
    assert (gone.customer_name, gone.customer_address, gone.customer_birthday) == ("erased", "erased", D(1900, 1, 1))
    assert months(result.mart) == totals and spark_rows(result.mart.select("id", "customer_id", "report_period", "count_order")) == ids
    assert same_rows(result.mart.drop("id"), build_report(result.state)) and result.leftover == []
    held = [os.path.join(at, name) for at, _, names in os.walk(scratch) for name in names if name.endswith(".parquet")]
    texts = [str(pq.read_table(path, partitioning=None).to_pylist()) for path in held]
    assert any("c1@buyers" in t for t in texts) and not any("c2@buyers" in t or "C2 addr" in t or "n3@buyers" in t for t in texts)
    files = folders(scratch)
    again = erase_inactive_customers(wh, mart, D(2024, 2, 1), dt.datetime(2024, 4, 1))
    assert folders(scratch) == files and same_rows(again.mart, result.mart) and wh.latest().load_dttm == L3


def test_expiry_leaves_runs_of_other_processes_to_the_storage(spark, stores, scratch):
    wh, _ = stores
    for load_ts in (L1, L2):
        load_warehouse(wh, feeds_from(spark, BATCH1), load_ts)
    files = folders(scratch)
    left = WarehouseStore(spark, f"{scratch}/wh").expire(1)
    assert left and folders(scratch) == files


def test_merged_people_count_once(spark, stores):
    """Made-up spellings of one customer and one craftsman; two orders then share the fact key."""
    wh, mart = stores
    rows = BATCH1 + [
        wide_row(20, "C1", "K1", "P1", D(2024, 1, 5), D(2024, 1, 9), "done", customer_name=" C1 ", customer_email="C1@Buyers.example"),
        wide_row(21, "C2", "K2", "P2", D(2024, 5, 7), None, "created", craftsman_name="K2  "),
    ]
    refresh_report(load_warehouse(wh, feeds_from(spark, rows), L1).state, mart)
    merged = merge_duplicate_people(wh, L2)
    state = merged.state
    assert (state.d_customer.count(), state.d_craftsman.count(), state.f_order.count()) == (2, 2, 7)
    first = state.f_order.where("order_created_date = date'2024-01-05'").first()
    assert first.order_completion_date == D(2024, 1, 9) and first.order_id == 20
    for table, key in ((state.d_customer, "customer_id"), (state.d_craftsman, "craftsman_id")):
        assert state.f_order.join(table, key, "left_anti").isEmpty()
    assert {r.entity for r in merged.id_map.collect()} == {"customer", "craftsman"}
    assert same_rows(refresh_report(state, mart, merged=merged.id_map).mart.drop("id"), build_report(state))
    again = merge_duplicate_people(wh, L3)
    assert not again.changed and same_rows(again.state.f_order, state.f_order) and wh.latest().load_dttm == L2
