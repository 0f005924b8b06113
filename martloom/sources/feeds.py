"""Read the four order feeds and conform them to the canonical 19-column record.

Feed 1 is one wide table. Feed 2 joins a craftsman-product catalogue to its orders,
feed 3 joins orders to craftsman and customer tables, and the external feed joins
orders to a customer table. Source ids only join tables of one feed; across feeds a
person or product is recognised by its natural key alone (see the warehouse load).

Every join here is an inner equi-join left to Catalyst and AQE: the lookup tables grow
with the data, so none is broadcast by hint, except craftsmen up to a fixed number. AQE broadcasts a side only when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and splits skewed
partitions (a wholesale customer) when ``spark.sql.adaptive.skewJoin.enabled`` is on.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.schemas import ORDER19_COLUMNS, TABLE_SCHEMAS

# Feed names in their fixed reporting order.
FEED_NAMES = ("wide", "two_table", "three_table", "external")

#: Up to so many craftsmen, with their names and addresses, are sent to every task.
MOST_BROADCAST_CRAFTSMEN = 500_000


class SchemaMismatch(ValueError):
    """A feed table lacks a declared column or stores it with another type."""


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one feed table with its declared schema, rejecting a mismatching file.

    The file's own schema comes from the Parquet footers only. Extra columns are
    allowed and pruned; a missing column or another type raises SchemaMismatch, so
    nothing is ever read by guess.
    """
    declared = TABLE_SCHEMAS[table]
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table} at {path}: " + "; ".join(problems))
    return spark.read.schema(declared).parquet(path)


@dataclass(frozen=True)
class Feeds:
    """The eight raw feed tables as DataFrames."""

    wide: DataFrame
    masters_products: DataFrame
    orders_customers: DataFrame
    orders: DataFrame
    craftsmans: DataFrame
    customers: DataFrame
    products_orders: DataFrame
    external_customers: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "craft_market_wide": self.wide,
            "craft_market_masters_products": self.masters_products,
            "craft_market_orders_customers": self.orders_customers,
            "craft_market_orders": self.orders,
            "craft_market_craftsmans": self.craftsmans,
            "craft_market_customers": self.customers,
            "craft_products_orders": self.products_orders,
            "external_customers": self.external_customers,
        }


def read_feed_table(spark: SparkSession, feed_dir: str, table: str) -> DataFrame:
    """Read the one feed table stored as ``<feed_dir>/<table>.parquet``."""
    return read_table(spark, f"{feed_dir.rstrip('/')}/{table}.parquet", table)


def read_feeds(spark: SparkSession, feed_dir: str) -> Feeds:
    """Read the eight feed tables stored as ``<feed_dir>/<table>.parquet``."""
    def load(table: str) -> DataFrame:
        return read_feed_table(spark, feed_dir, table)

    return Feeds(
        wide=load("craft_market_wide"),
        masters_products=load("craft_market_masters_products"),
        orders_customers=load("craft_market_orders_customers"),
        orders=load("craft_market_orders"),
        craftsmans=load("craft_market_craftsmans"),
        customers=load("craft_market_customers"),
        products_orders=load("craft_products_orders"),
        external_customers=load("external_customers"),
    )


def conform_wide(wide: DataFrame) -> DataFrame:
    """Feed 1: already denormalised; project the canonical columns in order."""
    return wide.select(*ORDER19_COLUMNS)


def conform_two_table(masters_products: DataFrame, orders_customers: DataFrame) -> DataFrame:
    """Feed 2: orders joined to the catalogue on (product_id, craftsman_id).

    Order and customer fields come from the orders, craftsman and product fields from
    the catalogue. Repeated rows on either side repeat the output, as a join does.
    """
    return orders_customers.join(masters_products, ["product_id", "craftsman_id"], "inner").select(
        *ORDER19_COLUMNS
    )


def conform_three_table(orders: DataFrame, craftsmans: DataFrame, customers: DataFrame) -> DataFrame:
    """Feed 3: orders joined to their craftsman and customer tables.

    Orders hold long descriptions. There are few craftsmen for many orders, so they are
    sent to the orders, which then move only once, to their customers.
    """
    if not craftsmans.isStreaming and craftsmans.count() <= MOST_BROADCAST_CRAFTSMEN:
        craftsmans = F.broadcast(craftsmans)
    return (
        orders.join(customers, "customer_id", "inner")
        .join(craftsmans, "craftsman_id", "inner")
        .select(*ORDER19_COLUMNS)
    )


def conform_external(products_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """External feed: orders joined to their customer table."""
    return products_orders.join(customers, "customer_id", "inner").select(*ORDER19_COLUMNS)


def conformed_feeds(feeds: Feeds) -> dict[str, DataFrame]:
    """Each feed conformed to the canonical record, keyed by feed name."""
    return {
        "wide": conform_wide(feeds.wide),
        "two_table": conform_two_table(feeds.masters_products, feeds.orders_customers),
        "three_table": conform_three_table(feeds.orders, feeds.craftsmans, feeds.customers),
        "external": conform_external(feeds.products_orders, feeds.external_customers),
    }


def conformed_orders(feeds: Feeds) -> DataFrame:
    """The records of all four conformed feeds, repeats included."""
    return reduce(DataFrame.unionByName, conformed_feeds(feeds).values())


def stage_orders(feeds: Feeds) -> DataFrame:
    """The union of the four conformed feeds with rows equal in all 19 columns kept once.

    ``distinct`` treats NULLs as equal and compares text exactly. It aggregates
    partially before its shuffle, so massively repeated records collapse map-side.
    """
    return conformed_orders(feeds).distinct()
