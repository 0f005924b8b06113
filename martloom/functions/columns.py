"""Column expressions shared by the load and the report.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Watermark before the first refresh.
FLOOR_TS = dt.datetime(1900, 1, 1)

# Order statuses that the report counts by name; any other value counts as not done.
STATUS_CREATED = "created"
STATUS_IN_PROGRESS = "in progress"
STATUS_DELIVERY = "delivery"
STATUS_DONE = "done"
OPEN_STATUSES = (STATUS_CREATED, STATUS_IN_PROGRESS, STATUS_DELIVERY)
KNOWN_STATUSES = (STATUS_CREATED, STATUS_IN_PROGRESS, STATUS_DELIVERY, STATUS_DONE)

# Share of customer spend the platform keeps.
DEFAULT_FEE_RATE = Decimal("0.10")


def ts_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal that does not shift with the session time zone."""
    return F.to_timestamp_ntz(F.lit(value.replace(tzinfo=None).isoformat(sep=" ")))


def report_period(created: str | Column = "order_created_date") -> Column:
    """The report month, such as 2024-03 (month of year, zero padded)."""
    return F.date_format(_col(created), "yyyy-MM")


def days_to_complete(
    completed: str | Column = "order_completion_date",
    created: str | Column = "order_created_date",
) -> Column:
    """Whole days from creation to completion; negative if completion comes first."""
    return F.datediff(_col(completed), _col(created))


def fee(total: str | Column, rate: Decimal = DEFAULT_FEE_RATE) -> Column:
    """The platform's share of an integer total, exact, as DECIMAL(15,2).

    The multiplication is done in decimals; the cast rounds half away from zero
    and fails on overflow under ANSI mode.
    """
    rate = Decimal(rate)
    return (_col(total).cast(T.DecimalType(38, 0)) * F.lit(rate)).cast(T.DecimalType(15, 2))


def half_up_mean(total: str | Column, count: str | Column) -> Column:
    """total / count rounded half away from zero to 2 places, as DECIMAL(10,2).

    The remainder is taken off before the division, which is then exact: a decimal
    quotient is itself rounded, and would tip large groups over to the next cent.
    """
    s = _col(total).cast(T.DecimalType(38, 0))
    n = _col(count).cast(T.DecimalType(38, 0))
    halves, parts = F.abs(s) * 200 + n, n * 2
    magnitude = F.floor((halves - halves % parts) / parts)
    cents = F.when(s < 0, -magnitude).otherwise(magnitude)
    return F.when(n > 0, (cents.cast(T.DecimalType(38, 0)) * F.lit(Decimal("0.01"))).cast(T.DecimalType(10, 2)))


def median_days(days: str | Column) -> Column:
    """Exact interpolated median, NULLs skipped, given to one decimal."""
    return F.median(_col(days)).cast(T.DecimalType(10, 1))


def count_status(status: str | Column, value: str) -> Column:
    """Rows whose status equals value exactly (case and spaces matter)."""
    return F.count_if(_col(status) == F.lit(value))


def count_not_done(status: str | Column) -> Column:
    """Rows with a non-NULL status other than done, unknown statuses included."""
    return F.count_if(_col(status) != F.lit(STATUS_DONE))


def greatest_tuple(*cols: str) -> Column:
    """The greatest tuple of cols in a group, NULL lowest, strings in code-point order.

    A max over a struct compares field by field and is partially aggregated before
    the shuffle, so a hot key never gathers its rows in one task.
    """
    return F.max(F.struct(*[F.col(c) for c in cols]))


def normalised_email(email: str | Column) -> Column:
    """Trimmed and lower-cased with full Unicode case mapping."""
    return F.lower(F.regexp_replace(_col(email), r"(?U)^\s+|\s+$", ""))


def normalised_name(name: str | Column) -> Column:
    """Trimmed at both ends, with inner runs of white space collapsed to one space."""
    trimmed = F.regexp_replace(_col(name), r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"(?U)\s+", " ")


def months_between_periods(later: str | Column, earlier: str | Column) -> Column:
    """Calendar months from one yyyy-MM period to another."""
    def as_index(p: Column) -> Column:
        return F.substring(p, 1, 4).cast("int") * 12 + F.substring(p, 6, 2).cast("int")

    return as_index(_col(later)) - as_index(_col(earlier))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
