"""Merge customers and craftsmen that the warehouse holds under several spellings."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.functions import greatest_tuple, normalised_email, normalised_name, report_period, ts_literal
from martloom.plans.concurrent import run_all
from martloom.schemas import CRAFTSMAN, CUSTOMER, F_ORDER, FACT_ATTRS, FACT_KEY, FACT_PARTITION, ID_MAP, PRODUCT, DimensionSpec
from martloom.sources.tables import WarehouseState, WarehouseStore

PEOPLE = (CUSTOMER, CRAFTSMAN)


def normalised_key(spec: DimensionSpec) -> list[F.Column]:
    """A person's name without stray white space and e-mail without case, as norm_name and norm_email."""
    name, email = spec.key_cols
    return [normalised_name(name).alias("norm_name"), normalised_email(email).alias("norm_email")]


def merged_ids(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """(entity, old_id, kept_id) of every row whose person another row stands for.

    The highest id stays, so that the next load's new ids are still above every id ever issued.
    """
    people = dimension.select(spec.id_col, *normalised_key(spec))
    kept = people.groupBy("norm_name", "norm_email").agg(F.max(spec.id_col).alias("kept_id"), F.count(F.lit(1)).alias("n"))
    return (
        people.join(kept.where("n > 1"), ["norm_name", "norm_email"])
        .where(F.col(spec.id_col) != F.col("kept_id"))
        .select(F.lit(spec.entity).alias("entity"), F.col(spec.id_col).alias("old_id"), "kept_id")
    )


@dataclass
class MergeResult:
    """The warehouse after a merge; id_map says which id each merged one became."""

    state: WarehouseState
    id_map: DataFrame
    changed: bool


def merge_duplicate_people(store: WarehouseStore, load_ts: dt.datetime) -> MergeResult:
    """Keep one dimension row for each person and point all their orders to it.

    Fact rows that then share the fact key become one, with the greatest (completion date,
    status). Dimensions, fact and id map are written to a new run and published together;
    only the dimension buckets and fact months that hold a merged person are written. When
    nobody is stored twice, nothing is written or published. The changed fact rows are
    stamped with load_ts, so the next report refresh recomputes the customers kept; pass
    it ``id_map`` to drop the merged ones' months.
    """
    previous, state = store.latest(), store.read()
    if previous is None or load_ts <= previous.load_dttm:
        raise ValueError("a merge needs a published state older than its load time")
    run = store.new_run()
    found = merged_ids(state.d_customer, CUSTOMER).unionByName(merged_ids(state.d_craftsman, CRAFTSMAN))
    id_map = store.write_table(run, "id_map", found, ID_MAP)
    if id_map.isEmpty():
        return MergeResult(state, id_map, False)

    fact = state.f_order
    for spec in PEOPLE:
        new = id_map.where(F.col("entity") == spec.entity).select(F.col("old_id").alias(spec.id_col), F.col("kept_id").alias(f"_{spec.entity}"))
        fact = fact.join(new, spec.id_col, "left")
    moved = F.coalesce(*[F.col(f"_{spec.entity}") for spec in PEOPLE]).isNotNull()
    months = [r[0] for r in fact.where(moved).select(FACT_PARTITION).distinct().collect()]
    pointed = fact.where(F.col(FACT_PARTITION).isin(months)).withColumn("_moved", moved)
    for spec in PEOPLE:
        pointed = pointed.withColumn(spec.id_col, F.coalesce(f"_{spec.entity}", spec.id_col))
    new_months = (
        pointed.groupBy(*FACT_KEY)
        .agg(greatest_tuple(*FACT_ATTRS).alias("_w"), F.max("load_dttm").alias("_loaded"), F.max("_moved").alias("_moved"))
        .select(
            *FACT_KEY,
            *[F.col(f"_w.{a}").alias(a) for a in FACT_ATTRS],
            F.when(F.col("_moved"), ts_literal(load_ts)).otherwise(F.col("_loaded")).alias("load_dttm"),
            report_period("order_created_date").alias(FACT_PARTITION),
        )
        .select(*F_ORDER.fieldNames())
    )
    maps = store.dimension_buckets(previous.run)

    def without_merged(spec: DimensionSpec) -> None:
        gone = id_map.where(F.col("entity") == spec.entity).select(F.col("old_id").alias(spec.id_col))
        maps[spec.table] = store.remove_from_dimension(run, spec, maps[spec.table], gone)

    run_all(lambda: store.write_fact(run, new_months, months), *[lambda spec=spec: without_merged(spec) for spec in PEOPLE])
    store.write_dimension_buckets(run, maps)
    store.publish(run, load_ts)
    return MergeResult(store.read(), id_map, True)


def fact_by_person(state: WarehouseState) -> DataFrame:
    """Fact rows with their products as stored and their people by normalised name and e-mail."""
    rows = state.f_order.join(state.d_product.select(PRODUCT.id_col, *PRODUCT.key_cols), PRODUCT.id_col)
    for spec in (CRAFTSMAN, CUSTOMER):
        names = [c.alias(f"{spec.entity}_{part}") for c, part in zip(normalised_key(spec), ("norm_name", "norm_email"))]
        rows = rows.join(state.dimension(spec.table).select(spec.id_col, *names), spec.id_col)
    return rows.select(
        *PRODUCT.key_cols, "craftsman_norm_name", "craftsman_norm_email", "customer_norm_name", "customer_norm_email",
        "order_created_date", "order_completion_date", "order_status",
    )
