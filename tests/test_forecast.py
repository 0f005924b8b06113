"""Revenue forecasts on series with a known future, and against repeating last year."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from martloom.plans import jobs
from martloom.plans.forecast import category_revenue_forecast, forecast_series, rolling_forecasts

SCHEMA = "product_type string, product_price long, order_created_date date"


def orders(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumn("report_period", F.date_format("order_created_date", "yyyy-MM"))


def test_seasonal_growth_is_followed():
    months = np.arange(75)
    values = (1000 + 40 * months) * (1 + 0.4 * np.sin(months * np.pi / 6))
    ahead, _, held, last_year = forecast_series(values[:72], 3)
    assert np.abs(ahead / values[72:] - 1).max() < 0.1
    assert held < last_year / 2


def test_origins_see_only_their_past():
    values = np.random.default_rng(5).uniform(0, 100, 40)
    changed = np.concatenate([values[:25], values[25:] * 9])
    assert (rolling_forecasts(values, 3)[:25] == rolling_forecasts(changed, 3)[:25]).all()


def test_odd_series(spark):
    day = dt.date
    rows = [("steady", 500, day(2023, 1 + m, 3)) for m in range(12)] + [(None, 70, day(2023, 12, 1)), ("free", None, day(2023, 5, 1)), ("later", 9, day(2024, 1, 1))]
    got = {(r.product_type, r.report_period): r for r in category_revenue_forecast(orders(spark, rows), "2024-01").collect()}
    assert {k[0] for k in got} == {"steady", None, "free"} and len(got) == 9
    assert all(got["steady", f"2024-0{m}"].revenue == 500 for m in (1, 2, 3))
    assert float(got["steady", "2024-01"].platform_received_money) == 50.0
    assert got[None, "2024-01"].revenue == 70 and got[None, "2024-01"].revenue_low is None
    assert got["free", "2024-02"].revenue == 0
    assert {r.report_period for r in category_revenue_forecast(orders(spark, rows)).collect()} == {"2024-02", "2024-03", "2024-04"}
    assert category_revenue_forecast(orders(spark, [])).collect() == []


def test_beats_repeating_last_year(spark, data_dir):
    rows = jobs.category_revenue_forecast(spark, f"{data_dir}/sf0.01").collect()
    errors = {r.product_type: (r.backtest_error, r.last_year_error) for r in rows if r.backtest_error is not None}
    assert sum(e for e, _ in errors.values()) < sum(e for _, e in errors.values())
