"""Scalar column expressions used across the library."""

from martloom.functions.columns import (
    DEFAULT_FEE_RATE,
    FLOOR_TS,
    KNOWN_STATUSES,
    OPEN_STATUSES,
    STATUS_CREATED,
    STATUS_DELIVERY,
    STATUS_DONE,
    STATUS_IN_PROGRESS,
    count_not_done,
    count_status,
    days_to_complete,
    fee,
    greatest_tuple,
    half_up_mean,
    median_days,
    months_between_periods,
    normalised_email,
    normalised_name,
    report_period,
    ts_literal,
)
