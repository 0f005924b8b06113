"""Sketch-based queries checked against exact answers and their stated error bounds."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from martloom.plans import analytics, jobs
from martloom.operators import sketches


@pytest.fixture(scope="module")
def detail(spark, data_dir):
    return jobs.star_rows(spark, f"{data_dir}/sf0.01")


def test_approx_median_within_rank_error(detail):
    exact = defaultdict(list)
    for r in detail.where(F.col("diff_order_date").isNotNull()).select("customer_id", "report_period", "diff_order_date").collect():
        exact[(r.customer_id, r.report_period)].append(r.diff_order_date)
    got = sketches.approx_monthly_median_days(detail)
    result = got.collect()
    assert len(result) == len(exact)
    for r in result:
        values = sorted(exact[(r.customer_id, r.report_period)])
        n = len(values)
        assert r.n_completed == n
        v = r.approx_median_days
        assert v in values
        if n <= 3:
            assert values[(n - 1) // 2] <= v <= values[n // 2]
        else:
            below = sum(1 for x in values if x < v)
            above = sum(1 for x in values if x > v)
            assert below <= n / 2 + 0.01 * n + 1 and above <= n / 2 + 0.01 * n + 1


def test_distinct_customers_within_five_percent(detail):
    exact = {r.report_period: r.n for r in detail.groupBy("report_period").agg(F.count_distinct("customer_id").alias("n")).collect()}
    got = {r.report_period: r.approx_customers for r in sketches.approx_distinct_customers_per_month(detail).collect()}
    assert set(got) == set(exact)
    for period, n in exact.items():
        assert abs(got[period] - n) <= 0.05 * n
    union = sketches.estimate_union(sketches.monthly_customer_sketches(detail)).first().approx_customers
    total = detail.select("customer_id").distinct().count()
    assert abs(union - total) <= 0.05 * total


def test_heavy_hitter_categories(detail):
    counts = defaultdict(dict)
    for r in detail.groupBy("report_period", "product_type").count().collect():
        counts[r.report_period][r.product_type] = r["count"]
    got = defaultdict(dict)
    for r in sketches.approx_top_categories(detail).collect():
        got[r.report_period][r.product_type] = r.approx_orders
    for period, by_type in counts.items():
        n = sum(by_type.values())
        for t, c in by_type.items():
            if c >= 0.05 * n:
                assert t in got[period]
            if c < 0.04 * n:
                assert t not in got[period]
            if t in got[period]:
                assert abs(got[period][t] - c) <= 0.01 * n


def test_spend_quantiles_within_rank_error(detail):
    spend = analytics.monthly_spend(detail.drop("customer_name", "customer_email"), detail.select("customer_id", "customer_name", "customer_email").distinct())
    values = defaultdict(list)
    for r in spend.select("report_period", "customer_paid_money").collect():
        values[r.report_period].append(r.customer_paid_money)
    for r in sketches.approx_customer_spend_quantiles(spend).collect():
        v = sorted(values[r.report_period])
        n = len(v)
        assert r.n_customers == n
        for q, got in ((0.5, r.spend_p50), (0.9, r.spend_p90), (0.99, r.spend_p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
