"""Joins of many rows with small tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to so many people, with their names and addresses, are sent to every task.
MOST_SENT = 1_000_000


def sent_if_few(rows: DataFrame, most: int = MOST_SENT) -> DataFrame:
    """rows, marked to be sent to every task if there are at most so many, so that what they are joined to stays in place."""
    return F.broadcast(rows) if rows.count() <= most else rows
