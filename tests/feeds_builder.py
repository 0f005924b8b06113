"""Small hand-built feeds for tests. All names, e-mails and addresses are made up."""

from __future__ import annotations

import datetime as dt

from martloom.schemas import FEED_SCHEMAS
from martloom.sources.feeds import Feeds

D = dt.date

PRODUCTS = {
    # name: (source id, description, type, price)
    "P1": (11, "P1 desc", "toys", 100),
    "P2": (12, "P2 desc", "clothes", 250),
    "P3": (13, "P3 desc", "toys", 55),
}
CRAFTSMEN = {"K1": (21, "K1 addr", D(1970, 1, 1), "k1@crafts.example"), "K2": (22, "K2 addr", D(1971, 1, 1), "k2@crafts.example")}
CUSTOMERS = {"C1": (31, "C1 addr", D(1990, 1, 1), "c1@buyers.example"), "C2": (32, "C2 addr", D(1991, 1, 1), "c2@buyers.example")}


def wide_row(order_id, customer, craftsman, product, created, completed, status, **overrides):
    pid, pdesc, ptype, price = PRODUCTS[product]
    kid, kaddr, kbirth, kemail = CRAFTSMEN[craftsman]
    cid, caddr, cbirth, cemail = CUSTOMERS[customer]
    row = dict(
        order_id=order_id, order_created_date=created, order_completion_date=completed, order_status=status,
        craftsman_id=kid, craftsman_name=craftsman, craftsman_address=kaddr, craftsman_birthday=kbirth, craftsman_email=kemail,
        product_id=pid, product_name=product, product_description=pdesc, product_type=ptype, product_price=price,
        customer_id=cid, customer_name=customer, customer_address=caddr, customer_birthday=cbirth, customer_email=cemail,
    )
    row.update(overrides)
    return row


def feeds_from(spark, wide_rows=(), **tables) -> Feeds:
    """Feeds whose wide table holds wide_rows; other tables default to empty."""
    def frame(name, rows):
        schema = FEED_SCHEMAS[name]
        return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)

    return Feeds(
        wide=frame("craft_market_wide", wide_rows),
        masters_products=frame("craft_market_masters_products", tables.get("masters_products", [])),
        orders_customers=frame("craft_market_orders_customers", tables.get("orders_customers", [])),
        orders=frame("craft_market_orders", tables.get("orders", [])),
        craftsmans=frame("craft_market_craftsmans", tables.get("craftsmans", [])),
        customers=frame("craft_market_customers", tables.get("customers", [])),
        products_orders=frame("craft_products_orders", tables.get("products_orders", [])),
        external_customers=frame("external_customers", tables.get("external_customers", [])),
    )


BATCH1 = [
    wide_row(1, "C1", "K1", "P1", D(2024, 1, 5), D(2024, 1, 8), "done"),
    wide_row(2, "C1", "K1", "P3", D(2024, 1, 10), D(2024, 1, 16), "done"),
    wide_row(3, "C1", "K2", "P2", D(2024, 1, 20), None, "delivery"),
    wide_row(4, "C1", "K1", "P1", D(2024, 1, 25), None, "in progress"),
    wide_row(5, "C1", "K2", "P2", D(2024, 2, 2), None, "created"),
    wide_row(6, "C2", "K2", "P2", D(2024, 1, 7), None, None),
]
BATCH2 = [
    wide_row(3, "C1", "K2", "P2", D(2024, 1, 20), D(2024, 1, 30), "done"),
    wide_row(7, "C1", "K1", "P3", D(2024, 3, 1), None, "created"),
]
