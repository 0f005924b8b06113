"""The end-to-end job: feeds to published warehouse, mart and load log."""

import datetime as dt

from martloom.__main__ import main
from martloom.plans.jobs import run_monthly_report
from martloom.plans.report import build_report
from martloom.sources.tables import MartStore, WarehouseStore
from tests.compare import same_rows, spark_rows


def test_rerun_without_feed_changes_keeps_the_mart(spark, data_dir, scratch):
    feed_dir = f"{data_dir}/sf0.001"
    first = run_monthly_report(spark, feed_dir, scratch, dt.datetime(2025, 1, 1))
    before = spark_rows(first.mart)
    assert first.status == "incremental load success"
    second = run_monthly_report(spark, feed_dir, scratch, dt.datetime(2025, 1, 2))
    assert spark_rows(second.mart) == before
    state = WarehouseStore(spark, f"{scratch}/warehouse").read()
    assert same_rows(second.mart.drop("id"), build_report(state))
    spend = second.mart.agg({"customer_paid_money": "sum"}).first()[0]
    fact_total = state.f_order.join(state.d_product, "product_id").agg({"product_price": "sum"}).first()[0]
    assert spend == fact_total
    log = [r.load_dttm for r in MartStore(spark, f"{scratch}/mart").load_log().orderBy("id").collect()]
    assert log == [dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)]


def test_views_for_sql_users(spark, data_dir, scratch):
    run = run_monthly_report(spark, f"{data_dir}/sf0.001", scratch, dt.datetime(2025, 1, 1))
    run.warehouse.read().register_views(prefix="wh_")
    n = spark.sql("SELECT count(*) FROM wh_f_order f JOIN wh_d_customer c USING (customer_id)").first()[0]
    assert n == run.mart.agg({"count_order": "sum"}).first()[0]


def test_command_line(data_dir, scratch, capsys):
    main([f"{data_dir}/sf0.001", scratch, "--load-ts", "2025-01-01T00:00:00"])
    out = capsys.readouterr().out
    assert "status: incremental load success" in out
    assert "watermark: 2025-01-01 00:00:00" in out
