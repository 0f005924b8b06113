"""Reading feeds with declared schemas. The customers below are made up for the tests."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martloom.sources.feeds import SchemaMismatch, read_table


def write(path, table):
    pq.write_table(table, path)
    return str(path)


def test_wrong_type_is_rejected(spark, scratch):
    path = write(
        f"{scratch}/external_customers.parquet",
        pa.table({
            "customer_id": pa.array(["1"]),  # a string id, not a bigint
            "customer_name": ["A"], "customer_address": ["x"],
            "customer_birthday": pa.array([dt.date(1990, 1, 1)]), "customer_email": ["a@b.example"],
        }),
    )
    with pytest.raises(SchemaMismatch, match="customer_id"):
        read_table(spark, path, "external_customers")


def test_missing_column_is_rejected(spark, scratch):
    path = write(
        f"{scratch}/craft_market_craftsmans.parquet",
        pa.table({"craftsman_id": pa.array([1], pa.int64()), "craftsman_name": ["K"]}),
    )
    with pytest.raises(SchemaMismatch, match="missing column craftsman_email"):
        read_table(spark, path, "craft_market_craftsmans")


def test_extra_columns_are_pruned(spark, scratch):
    path = write(
        f"{scratch}/external_customers.parquet",
        pa.table({
            "customer_id": pa.array([1], pa.int64()), "customer_name": ["A"], "customer_address": ["x"],
            "customer_birthday": pa.array([dt.date(1990, 1, 1)]), "customer_email": ["a@b.example"],
            "loyalty_tier": ["gold"],
        }),
    )
    df = read_table(spark, path, "external_customers")
    assert df.columns == ["customer_id", "customer_name", "customer_address", "customer_birthday", "customer_email"]
    assert df.count() == 1
