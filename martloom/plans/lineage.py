"""From each fact row back to the source orders behind it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.functions import report_period
from martloom.operators.upsert import complete_keys
from martloom.plans.warehouse import fact_with_natural_keys
from martloom.schemas import FACT_NATURAL_KEY
from martloom.sources.feeds import Feeds, conformed_feeds
from martloom.sources.tables import WarehouseState

#: What a fact row shows of its order.
STATE = ("order_completion_date", "order_status")
#: The system that gave out a feed's order ids.
ORDER_SYSTEMS = {"wide": "market", "two_table": "market", "three_table": "three_table", "external": "external"}


def report_order_trace(state: WarehouseState, feeds: Feeds) -> DataFrame:
    """One row per fact row, feed and source order among the records that share its fact key.

    ``in_report`` tells whether the order arrived with the completion date and status that
    the fact row shows. Repeated records change nothing; an order that came under several
    fact keys, such as two prices, has a row for each.
    """
    key = list(FACT_NATURAL_KEY)
    records = reduce(
        DataFrame.unionByName,
        [df.select(F.lit(feed).alias("feed"), "order_id", *key, *STATE) for feed, df in conformed_feeds(feeds).items()],
    ).where(complete_keys(key))
    facts = fact_with_natural_keys(state).select(*key, F.struct(*STATE).alias("_shown"))
    return (
        records.distinct()
        .join(facts, key)
        .groupBy(*key, "feed", "order_id")
        .agg(F.max(F.struct(*STATE).eqNullSafe(F.col("_shown"))).alias("in_report"))
        .select(*key, report_period("order_created_date").alias("report_period"), "feed", "order_id", "in_report")
    )


def double_counted_orders(trace: DataFrame) -> DataFrame:
    """Source orders behind several fact rows, the money those count and how much of it is too much.

    Feeds of one system share their order ids. Of an order's prices only the highest is
    taken for its own; the rest is excess.
    """
    systems = F.create_map(*[F.lit(x) for feed, system in ORDER_SYSTEMS.items() for x in (feed, system)])
    counted = (
        trace.where("in_report")
        .select(systems[F.col("feed")].alias("order_system"), "order_id", *FACT_NATURAL_KEY)
        .distinct()
        .groupBy("order_system", "order_id")
        .agg(
            F.count(F.lit(1)).alias("n_fact_rows"),
            F.sum("product_price").alias("counted_money"),
            (F.sum("product_price") - F.max("product_price")).alias("excess_money"),
        )
    )
    return counted.where("n_fact_rows > 1")
