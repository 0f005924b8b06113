"""Declared schemas of every table the library reads or writes.

Feeds are read with these schemas and nothing is inferred. The warehouse and mart
schemas are what the load, the report and their readers agree on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

BIGINT = T.LongType()
DATE = T.DateType()
STRING = T.StringType()
TS = T.TimestampNTZType()

ORDER_FIELDS = [
    ("order_id", BIGINT),
    ("order_created_date", DATE),
    ("order_completion_date", DATE),
    ("order_status", STRING),
]
CRAFTSMAN_FIELDS = [
    ("craftsman_id", BIGINT),
    ("craftsman_name", STRING),
    ("craftsman_address", STRING),
    ("craftsman_birthday", DATE),
    ("craftsman_email", STRING),
]
PRODUCT_FIELDS = [
    ("product_id", BIGINT),
    ("product_name", STRING),
    ("product_description", STRING),
    ("product_type", STRING),
    ("product_price", BIGINT),
]
CUSTOMER_FIELDS = [
    ("customer_id", BIGINT),
    ("customer_name", STRING),
    ("customer_address", STRING),
    ("customer_birthday", DATE),
    ("customer_email", STRING),
]


def struct(fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The canonical 19-column order record every feed is conformed to.
ORDER19 = struct(ORDER_FIELDS + CRAFTSMAN_FIELDS + PRODUCT_FIELDS + CUSTOMER_FIELDS)
ORDER19_COLUMNS = ORDER19.fieldNames()

# The eight raw feed tables and the columns this library reads from each.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "craft_market_wide": ORDER19,
    "craft_market_masters_products": struct(CRAFTSMAN_FIELDS + PRODUCT_FIELDS),
    "craft_market_orders_customers": struct(
        ORDER_FIELDS + CUSTOMER_FIELDS + [("product_id", BIGINT), ("craftsman_id", BIGINT)]
    ),
    "craft_market_orders": struct(
        ORDER_FIELDS + PRODUCT_FIELDS + [("craftsman_id", BIGINT), ("customer_id", BIGINT)]
    ),
    "craft_market_craftsmans": struct(CRAFTSMAN_FIELDS),
    "craft_market_customers": struct(CUSTOMER_FIELDS),
    "craft_products_orders": struct(
        ORDER_FIELDS + CRAFTSMAN_FIELDS + PRODUCT_FIELDS + [("customer_id", BIGINT)]
    ),
    "external_customers": struct(CUSTOMER_FIELDS),
}
FEED_TABLES = list(FEED_SCHEMAS)
# Tables that come beside the order feeds.
PROFILE_CHANGES = struct(
    [
        ("change_id", BIGINT),
        ("customer_name", STRING),
        ("customer_email", STRING),
        ("customer_address", STRING),
        ("customer_birthday", DATE),
        ("changed_date", DATE),
    ]
)
ARRIVALS = struct([("order_id", BIGINT), ("arrived_at", TS)])
TABLE_SCHEMAS = FEED_SCHEMAS | {
    "customer_profile_changes": PROFILE_CHANGES,
    "arrivals_wide": ARRIVALS,
    "arrivals_two_table": ARRIVALS,
    "arrivals_three_table": ARRIVALS,
    "arrivals_external": ARRIVALS,
}

LOAD_DTTM = ("load_dttm", TS)


@dataclass(frozen=True)
class DimensionSpec:
    """A type-1 dimension: one row per natural key, attributes overwritten in place."""

    entity: str
    table: str
    id_col: str
    key_cols: tuple[str, ...]
    attr_cols: tuple[str, ...]
    fields: tuple

    @property
    def schema(self) -> T.StructType:
        return struct(list(self.fields) + [LOAD_DTTM])

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


CRAFTSMAN = DimensionSpec(
    entity="craftsman",
    table="d_craftsman",
    id_col="craftsman_id",
    key_cols=("craftsman_name", "craftsman_email"),
    attr_cols=("craftsman_address", "craftsman_birthday"),
    fields=tuple(CRAFTSMAN_FIELDS),
)
PRODUCT = DimensionSpec(
    entity="product",
    table="d_product",
    id_col="product_id",
    key_cols=("product_name", "product_description", "product_price"),
    attr_cols=("product_type",),
    fields=tuple(PRODUCT_FIELDS),
)
CUSTOMER = DimensionSpec(
    entity="customer",
    table="d_customer",
    id_col="customer_id",
    key_cols=("customer_name", "customer_email"),
    attr_cols=("customer_address", "customer_birthday"),
    fields=tuple(CUSTOMER_FIELDS),
)
# Order matters: rejects name entities in this order.
DIMENSIONS = (CRAFTSMAN, PRODUCT, CUSTOMER)

# The customer dimension with history: one row per version, valid from a date to before another.
CUSTOMER_HISTORY = struct([("customer_version_id", BIGINT), *CUSTOMER_FIELDS, ("valid_from", DATE), ("valid_to", DATE)])

# Which id each merged dimension row became.
ID_MAP = struct([("entity", STRING), ("old_id", BIGINT), ("kept_id", BIGINT)])

# The order fact: one row per (product, craftsman, customer, created date).
FACT_KEY = ("product_id", "craftsman_id", "customer_id", "order_created_date")
# The order id is the source's own, of the order whose state the row shows.
FACT_ATTRS = ("order_completion_date", "order_status", "order_id")
F_ORDER = struct(
    [
        ("product_id", BIGINT),
        ("craftsman_id", BIGINT),
        ("customer_id", BIGINT),
        ("order_created_date", DATE),
        ("order_completion_date", DATE),
        ("order_status", STRING),
        ("order_id", BIGINT),
        LOAD_DTTM,
        ("order_month", STRING),
    ]
)
FACT_PARTITION = "order_month"

# Natural keys of a fact row, as readers outside the warehouse see them.
FACT_NATURAL_KEY = (
    "product_name",
    "product_description",
    "product_price",
    "craftsman_name",
    "craftsman_email",
    "customer_name",
    "customer_email",
    "order_created_date",
)

REPORT_FIELDS = [
    ("customer_id", BIGINT),
    ("customer_name", STRING),
    ("customer_address", STRING),
    ("customer_birthday", DATE),
    ("customer_email", STRING),
    ("customer_paid_money", BIGINT),
    ("platform_received_money", T.DecimalType(15, 2)),
    ("count_order", BIGINT),
    ("avg_price_order", T.DecimalType(10, 2)),
    ("median_time_order_completed", T.DecimalType(10, 1)),
    ("top_product_category", STRING),
    ("top_craftsman_id", BIGINT),
    ("count_order_created", BIGINT),
    ("count_order_in_progress", BIGINT),
    ("count_order_delivery", BIGINT),
    ("count_order_done", BIGINT),
    ("count_order_not_done", BIGINT),
    ("report_period", STRING),
]
# One report row per customer and month, without the mart's id.
REPORT = struct(REPORT_FIELDS)
REPORT_COLUMNS = REPORT.fieldNames()
# The mart: the report plus a stable row id.
MART = struct([("id", BIGINT)] + REPORT_FIELDS)
MART_COLUMNS = MART.fieldNames()
MART_KEY = ("customer_id", "report_period")
# Every mart column is NOT NULL except the median.
MART_NOT_NULL = tuple(c for c in MART_COLUMNS if c != "median_time_order_completed")

LOAD_LOG = struct([("id", BIGINT), LOAD_DTTM])
