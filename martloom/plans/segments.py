"""Customers scored by how recently, how often and for how much they order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.operators.ranks import rows_below
from martloom.schemas import CUSTOMER

SCORES = 5


def customer_rfm_segments(orders: DataFrame, d_customer: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per customer with orders up to as_of, with scores from 1 to 5 for each measure.

    orders holds one row per order with its price. A score is the share of all scored
    customers that are strictly worse, in fifths: equal values get equal scores, and the
    best fifth scores 5. A customer's orders are added up before they are shuffled.
    """
    scored = (
        orders.where(F.col("order_created_date") <= F.lit(as_of))
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_created_date")).alias("recency_days"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("product_price").alias("monetary"),
        )
        .join(d_customer.select(CUSTOMER.id_col, *CUSTOMER.key_cols), CUSTOMER.id_col)
        .withColumn("_recent", -F.col("recency_days"))
        .checkpoint(eager=True)
    )
    customers = scored.count()
    for value, score in (("_recent", "r_score"), ("frequency", "f_score"), ("monetary", "m_score")):
        below = rows_below(scored, value)
        fifth = F.expr(f"1 + ({SCORES} * n_below) div {max(customers, 1)}").cast("int")
        scored = scored.join(below, value).withColumn(score, fifth).drop("n_below")
    return scored.select(*CUSTOMER.key_cols, "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")
