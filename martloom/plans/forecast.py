"""Each category's revenue and platform fee for the coming months.

A category's months are smoothed into a level, a trend and a factor for each calendar
month. How fast these follow the data is chosen by rolling back-tests: the forecast that
could have been made after each past month is compared with what came.
"""

from __future__ import annotations

from decimal import Decimal
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.functions import DEFAULT_FEE_RATE
from martloom.functions.columns import fee

#: Shares by which a new month moves level, trend and calendar month, and how much of the trend lives on each month.
RATES = np.array(list(product((0.1, 0.2, 0.35, 0.5, 0.8), (0.0, 0.05, 0.15, 0.3), (0.0, 0.1, 0.3), (0.9, 1.0)))).T
#: Months at the end of the history on which the reported errors are measured.
HELD_OUT = 12
#: The share of past errors that the reported range covers.
COVERED = 0.8
RESULT = "product_type string, report_period string, revenue bigint, revenue_low bigint, revenue_high bigint, backtest_error double, last_year_error double"


def month_index(period: pd.Series | str) -> pd.Series | int:
    """Months since year 0 of yyyy-MM periods."""
    if isinstance(period, str):
        return int(period[:4]) * 12 + int(period[5:7]) - 1
    return period.str[:4].astype(int) * 12 + period.str[5:7].astype(int) - 1


def rolling_forecasts(history: np.ndarray, months: int) -> np.ndarray:
    """Forecasts by origin, months ahead and choice of RATES; origin t has seen history[: t + 1] only."""
    level_rate, trend_rate, season_rate, damping = RATES
    level, trend = np.full(RATES.shape[1], float(history[0])), np.zeros(RATES.shape[1])
    season = np.ones((12, RATES.shape[1]))
    kept = np.cumsum([damping**h for h in range(1, months + 1)], axis=0)
    forecasts = np.empty((len(history), months, RATES.shape[1]))
    for t, value in enumerate(history):
        factor, before = season[t % 12].copy(), level
        level = level_rate * value / factor + (1 - level_rate) * (level + damping * trend)
        level = np.maximum(level, 0.0)
        trend = trend_rate * (level - before) + (1 - trend_rate) * damping * trend
        seen = np.divide(value, level, out=np.ones_like(level), where=level > 0)
        season[t % 12] = np.clip(season_rate * seen + (1 - season_rate) * factor, 0.1, 10.0)
        ahead = season[(t + 1 + np.arange(months)) % 12]
        forecasts[t] = np.maximum((level + kept * trend) * ahead, 0.0)
    return forecasts


def back_test(history: np.ndarray, forecasts: np.ndarray) -> np.ndarray:
    """Absolute errors by target month, months ahead and choice of rates; NaN where no forecast was possible."""
    errors = np.full(forecasts.shape, np.nan)
    for ahead in range(1, forecasts.shape[1] + 1):
        errors[ahead:, ahead - 1] = np.abs(forecasts[:-ahead, ahead - 1] - history[ahead:, None])
    return errors


def best_rates(errors: np.ndarray) -> int:
    """The choice with the lowest mean error over these target months; the first one if there are none."""
    known = errors[~np.isnan(errors).any(axis=(1, 2))]
    return int(known.mean(axis=(0, 1)).argmin()) if len(known) else 0


def forecast_series(history: np.ndarray, months: int) -> tuple[np.ndarray, np.ndarray, float | None, float | None]:
    """(forecast, usual error by months ahead, error on held-out months, error of repeating last year).

    The rates behind the held-out error are chosen without the held-out months; those
    behind the forecast from all months. Both errors are None for less than two years.
    """
    forecasts = rolling_forecasts(history, months)
    errors = back_test(history, forecasts)
    chosen = best_rates(errors)
    known = errors[months:, :, chosen]
    usual = np.quantile(known, COVERED, axis=0) if len(known) else np.full(months, np.nan)
    held = last_year = None
    if len(history) >= 2 * HELD_OUT:
        held = float(errors[-HELD_OUT:, :, best_rates(errors[:-HELD_OUT])].mean())
        last_year = float(np.abs(history[-HELD_OUT:] - history[-2 * HELD_OUT : -HELD_OUT]).mean())
    return forecasts[-1, :, chosen], usual, held, last_year


def category_revenue_forecast(rows: DataFrame, first_month: str | None = None, months: int = 3, fee_rate: Decimal = DEFAULT_FEE_RATE) -> DataFrame:
    """One row per category and month from first_month (yyyy-MM) on, months of them.

    rows holds one row per order with its price. Only months before first_month are
    learned from; without it, the forecast starts after the month of the latest order, so
    name the running month if it isn't over. A month without orders counts as zero.
    revenue_low and revenue_high hold four fifths of past errors; they are NULL for a
    category with too few months. backtest_error and last_year_error are mean absolute
    errors over the last year, of this method and of repeating the year before.
    """
    if first_month is None:
        latest = rows.agg(F.date_format(F.add_months(F.max("order_created_date"), 1), "yyyy-MM")).first()[0]
        first_month = latest or "1970-01"
    start = month_index(first_month)

    def forecast(group: pd.DataFrame) -> pd.DataFrame:
        at = month_index(group["report_period"])
        history = np.zeros(start - at.min())
        history[at - at.min()] = group["revenue"].astype(float)
        ahead, usual, held, last_year = forecast_series(history, months)
        periods = [f"{m // 12:04d}-{m % 12 + 1:02d}" for m in range(start, start + months)]
        return pd.DataFrame(
            {
                "product_type": group["product_type"].iloc[0],
                "report_period": periods,
                "revenue": np.rint(ahead).astype("int64"),
                "revenue_low": pd.array(np.rint(np.maximum(ahead - usual, 0)), dtype="Int64"),
                "revenue_high": pd.array(np.rint(ahead + usual), dtype="Int64"),
                "backtest_error": held,
                "last_year_error": last_year,
            }
        )

    monthly = (
        rows.where(F.col("report_period") < first_month)
        .groupBy("product_type", "report_period")
        .agg(F.coalesce(F.sum("product_price"), F.lit(0)).cast("bigint").alias("revenue"))
    )
    forecasts = monthly.groupBy("product_type").applyInPandas(forecast, RESULT)
    return forecasts.withColumn("platform_received_money", fee("revenue", fee_rate))
