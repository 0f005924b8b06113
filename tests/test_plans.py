"""Physical plans keep the properties the jobs rely on at scale."""

import datetime as dt

import pytest

from martloom.plans import analytics, jobs
from martloom.plans.refresh import matched_months, touched_customers
from martloom.plans.report import build_report, order_detail, report_input
from martloom.plans.warehouse import fact_conflict_rejects, fact_records, fact_rows, fact_with_natural_keys, upsert_fact_months
from martloom.schemas import MART
from martloom.sources.feeds import conform_three_table, read_feeds


def plan_text(df, capsys, mode="formatted") -> str:
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def loaded(spark, data_dir):
    return jobs.loaded_warehouse(spark, f"{data_dir}/sf0.001")


def test_change_detection_filters_reach_the_scans(loaded, capsys):
    plan = plan_text(touched_customers(loaded.state, dt.datetime(2025, 1, 1)), capsys)
    assert plan.count("GreaterThan(load_dttm,") == 4


def test_report_scans_read_only_needed_columns(loaded, capsys):
    plan = plan_text(build_report(loaded.state), capsys)
    for line in plan.splitlines():
        if line.startswith("ReadSchema:") and "order_status" in line:
            assert "load_dttm" not in line and "order_month" not in line
    logical = plan_text(build_report(loaded.state), capsys, mode="extended")
    assert "ResolvedHint" not in logical and "UnresolvedHint" not in logical


def test_top_ten_windows_limit_before_the_shuffle(loaded, capsys):
    spend = analytics.monthly_spend(report_input(loaded.state), loaded.state.d_customer)
    plan = plan_text(analytics.top_customers_per_month(spend), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_raw_orders_are_never_joined_on_the_customer(loaded, capsys):
    """A customer with a third of all orders must be reduced before a join gathers their rows."""
    rows, customers, craftsmen = report_input(loaded.state), loaded.state.d_customer, loaded.state.d_craftsman
    reports = [
        analytics.monthly_spend(rows, customers), analytics.monthly_median_days(rows, customers),
        analytics.monthly_status_counts(rows, customers), analytics.top_category(rows, customers),
        analytics.top_category_monthly(rows, customers), analytics.top_craftsman(rows, customers, craftsmen),
        analytics.customer_lifetime_summary(rows, customers), analytics.customer_cohort_retention(rows),
        analytics.monthly_new_vs_returning(rows), analytics.category_monthly_revenue(rows),
        analytics.craftsman_monthly_report(rows, craftsmen), analytics.craftsman_repeat_customers(rows, craftsmen),
    ]
    for report in reports:
        lines = plan_text(report, capsys, "simple").splitlines()
        for at, line in enumerate(lines):
            if "Join" in line and "[customer_id#" in line:
                below = [x for x in lines[at + 1 :] if len(x) - len(x.lstrip(" :+-")) > len(line) - len(line.lstrip(" :+-"))]
                assert any("HashAggregate" in x or "ObjectHashAggregate" in x or "SortAggregate" in x for x in below), line


def test_fact_rows_shuffle_no_natural_keys(loaded, capsys):
    """Names, e-mails and descriptions are most of a record; a load must not shuffle them for every order."""
    s = loaded.state
    plan = plan_text(fact_rows(loaded.staged, s.d_craftsman, s.d_product, s.d_customer), capsys, "simple")
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "order_created_date" in line]
    assert shuffles and not any("product_description" in line or "customer_email" in line for line in shuffles)


@pytest.fixture
def no_small_joins(spark):
    """Joins shuffle both sides unless told otherwise, as on tables too large for anything else."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_fact_upsert_shuffles_each_record_once(loaded, no_small_joins, capsys):
    s = loaded.state
    records = fact_records(loaded.staged, s.d_craftsman, s.d_product, s.d_customer)
    months = upsert_fact_months(s.f_order, records, dt.datetime(2100, 1, 1), {"2024-05": 1})
    # one for the upsert, and one that keeps equal staged records once
    assert plan_text(months, capsys, "simple").count("Exchange hashpartitioning(") == 2


def test_orders_with_descriptions_move_once_to_their_people(spark, data_dir, no_small_joins, capsys):
    feeds = read_feeds(spark, f"{data_dir}/sf0.001")
    plan = plan_text(conform_three_table(feeds.orders, feeds.craftsmans, feeds.customers), capsys, "simple")
    assert plan.count("Exchange hashpartitioning(") == 2 and "hashpartitioning(craftsman_id" not in plan


def test_refreshed_months_stay_with_their_customer(spark, loaded, no_small_joins, capsys):
    """Mart rows hold names and addresses; comparing them must not shuffle them by customer and month."""
    report, customers = build_report(loaded.state), loaded.state.d_customer.select("customer_id")
    mart = spark.createDataFrame([], MART)
    by_month = [
        sum("hashpartitioning(customer_id" in line and "report_period" in line for line in plan_text(df, capsys, "simple").splitlines())
        for df in (matched_months(mart, report, customers), report)
    ]
    assert by_month[0] == by_month[1]


@pytest.mark.parametrize("rows_of", [fact_with_natural_keys, order_detail])
def test_descriptions_are_looked_up_in_the_last_shuffle(loaded, no_small_joins, capsys, rows_of):
    lines = plan_text(rows_of(loaded.state), capsys, "simple").splitlines()
    joins = [line for line in lines if "Join" in line]
    assert ["craftsman_id#" in joins[0], "product_id#" in joins[1], "customer_id#" in joins[2]] == [True] * 3
    assert "BroadcastHashJoin" in joins[0] and len(joins) == 3


def test_keyed_records_are_told_apart_without_their_texts(loaded, no_small_joins, capsys):
    plan = plan_text(loaded.keyed, capsys, "simple")
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert shuffles and not any("craftsman_address" in line or "customer_address" in line for line in shuffles)


def test_records_that_lost_a_conflict_are_found_without_moving_their_texts(loaded, no_small_joins, capsys):
    """When most orders come again under new order ids, nearly every record of a batch is rejected."""
    plan = plan_text(fact_conflict_rejects(loaded.records), capsys, "simple")
    assert "customer_address" in plan and "Exchange hashpartitioning(" not in plan
