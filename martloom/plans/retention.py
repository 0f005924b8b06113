"""Expire old states of warehouse and report mart together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.functions import ts_literal
from martloom.schemas import DIMENSIONS
from martloom.sources.tables import MartStore, WarehouseStore


def state_sizes(warehouse: WarehouseStore, mart: MartStore) -> DataFrame:
    """(state_load_dttm, table_name, n_rows) of every table of every state that has not expired.

    A mart belongs to the warehouse state with its watermark as load time.
    """
    tables = []
    for state in warehouse.states():
        read = warehouse.read_run(state.run)
        tables += [(state.load_dttm, name, read.dimension(name)) for name in (*[d.table for d in DIMENSIONS], "f_order")]
    tables += [(watermark, "customer_report_datamart", mart.version(version)) for _, watermark, version in mart.states()]
    counts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(ts_literal(load).alias("state_load_dttm"), F.lit(name).alias("table_name"), "n_rows")
        for load, name, df in tables
    ]
    return reduce(DataFrame.unionByName, counts)


def expire_states(warehouse: WarehouseStore, mart: MartStore, keep: int) -> DataFrame:
    """Keep the latest keep states of both stores, delete what only older ones used, and list what is left."""
    warehouse.expire(keep)
    mart.expire(keep)
    return state_sizes(warehouse, mart)
