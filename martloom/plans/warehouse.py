"""Load staged order records into the star schema.

Steps, in order: write the conformed records of the four feeds; upsert the craftsman,
product and customer dimensions on their natural keys; replace the records' natural keys
with the ids of the dimensions as just written; upsert the fact with one record per fact
key; write the rejects; publish all four tables together.

A natural key compares exactly (case, spaces and Unicode matter). A record with a
NULL key part is rejected and never reaches a dimension or the fact. When a key
arrives with several attribute sets, the greatest tuple wins (NULL lowest, strings in
code-point order), so the result never depends on the order of the input.

A record is mostly text, so records are not shuffled as they are: each step shuffles the
columns it needs, and long natural keys travel as 64-bit hashes wherever these are known
to tell all keys apart.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.functions import report_period, ts_literal
from martloom.operators.ids import shared_dir
from martloom.operators.lookups import sent_if_few
from martloom.operators.places import PLACE, rows_at, with_places
from martloom.plans.concurrent import run_all
from martloom.operators.upsert import (
    MERGE_REPLACE,
    TOUCH_ALWAYS,
    TOUCH_CHANGED,
    complete_keys,
    identified_changes,
    upsert_records,
    winners,
)
from martloom.schemas import (
    CRAFTSMAN,
    CUSTOMER,
    DIMENSIONS,
    F_ORDER,
    FACT_ATTRS,
    FACT_KEY,
    FACT_NATURAL_KEY,
    FACT_PARTITION,
    ORDER19,
    ORDER19_COLUMNS,
    PRODUCT,
    DimensionSpec,
)
from martloom.sources.feeds import Feeds, conformed_orders
from martloom.sources.buckets import Buckets
from martloom.sources.tables import WarehouseCommit, WarehouseState, WarehouseStore

REJECT_NULL_KEY = "null natural key"
REJECT_FACT_CONFLICT = "fact key conflict"

# What a load does with records that collide on a natural or fact key.
ON_CONFLICT_KEEP_ONE = "keep_one"  # keep the greatest tuple, return the others as rejects
ON_CONFLICT_ERROR = "error"  # fail before anything is written

#: Up to so many contested fact keys (8 bytes each) are sent to every task.
MOST_BROADCAST_KEYS = 1_000_000
#: A dimension with up to so many rows sends their hashes and ids (16 bytes a row) to every task.
MOST_BROADCAST_IDS = 3_000_000
#: Fact rows of one month that one task upserts and writes.
ROWS_PER_SLICE = 500_000


class KeyConflict(RuntimeError):
    """A batch holds records that collide on a natural or fact key; nothing was published."""

# Columns of a staged record after its natural keys are replaced by warehouse ids.
KEYED_COLUMNS = [
    "product_name",
    "product_description",
    "product_price",
    "craftsman_name",
    "craftsman_email",
    "customer_name",
    "customer_email",
    "order_created_date",
    "product_id",
    "craftsman_id",
    "customer_id",
    "order_completion_date",
    "order_status",
]


def dimension_source(staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per complete natural key with its winning attributes."""
    return winners(staged, spec.key_cols, spec.attr_cols)


def dimension_changes(
    target: DataFrame,
    staged: DataFrame,
    spec: DimensionSpec,
    load_ts: dt.datetime,
    touch: str = TOUCH_ALWAYS,
    merge: str = MERGE_REPLACE,
) -> DataFrame:
    """The dimension's rows that the staged records add or change."""
    source = dimension_source(staged, spec)
    changes = identified_changes(target, source, spec.key_cols, spec.attr_cols, load_ts, spec.id_col, touch, merge)
    return changes.select(*spec.columns)


def null_key_reason() -> F.Column:
    """The entities with a NULL natural-key column, as 'craftsman,product,customer'."""
    return F.concat_ws(
        ",", *[F.when(~complete_keys(spec.key_cols), F.lit(spec.entity)) for spec in DIMENSIONS]
    )


def null_key_rejects(staged: DataFrame) -> DataFrame:
    """Staged records with a NULL in any natural-key column, and which entities lack one."""
    return staged.where(~all_complete()).select(*ORDER19_COLUMNS, null_key_reason().alias("reject_reason"))


def all_complete() -> F.Column:
    """True when no natural key of the record has a NULL part."""
    return reduce(lambda a, b: a & b, [complete_keys(spec.key_cols) for spec in DIMENSIONS])


def key_hash(spec: DimensionSpec) -> F.Column:
    return F.xxhash64(*spec.key_cols)


def hashes_tell_apart(dimension: DataFrame, spec: DimensionSpec) -> bool:
    """True when no two natural keys of the dimension have the same hash."""
    return dimension.groupBy(key_hash(spec).alias("_key")).count().where("count > 1").isEmpty()


def lookup_columns(dims: dict[str, DataFrame]) -> dict[str, dict[str, F.Column]]:
    """For each dimension table, the named columns that find its rows from a staged record.

    The dimensions must hold every complete natural key of the records. So a hash that
    tells a dimension's keys apart stands for the key itself; only a dimension with two
    keys of one hash is looked up by the key's own columns.
    """
    apart = run_all(*[partial(hashes_tell_apart, dims[spec.table], spec) for spec in DIMENSIONS])
    return {
        spec.table: {f"_{spec.entity}": key_hash(spec)} if hashed else {c: F.col(c) for c in spec.key_cols}
        for spec, hashed in zip(DIMENSIONS, apart)
    }


def named(columns: dict[str, F.Column]) -> list[F.Column]:
    return [column.alias(name) for name, column in columns.items()]


def key_orders(staged: DataFrame, d_craftsman: DataFrame, d_product: DataFrame, d_customer: DataFrame) -> DataFrame:
    """Staged records with their natural keys resolved to warehouse ids.

    The dimensions are those that the records were loaded into. A record with a NULL key
    part drops out. Equal records count once; those colliding on the fact key all stay here.
    """
    dims = {"d_craftsman": d_craftsman, "d_product": d_product, "d_customer": d_customer}
    lookup = lookup_columns(dims)
    keys = [column for columns in lookup.values() for column in named(columns)]
    own = ["order_id", "order_created_date", "order_completion_date", "order_status"]
    # what else tells two records of one order apart is mostly text, so it is compared by a hash
    others = [c for c in ORDER19_COLUMNS if c not in {*own, *(k for spec in DIMENSIONS for k in spec.key_cols)}]
    records = staged.where(all_complete()).select(*keys, *own, F.xxhash64(*others).alias("_others")).distinct().drop("order_id", "_others")
    # as in with_natural_keys, long texts move as little as possible
    for spec in (CUSTOMER, PRODUCT, CRAFTSMAN):
        columns = lookup[spec.table]
        texts = [c for c in spec.key_cols if c not in columns]
        found = dims[spec.table].select(spec.id_col, *texts, *named(columns))
        records = records.join(sent_if_few(found) if spec is CRAFTSMAN else found, list(columns), "inner")
    return records.select(*KEYED_COLUMNS)


def contested_keys(records: DataFrame) -> DataFrame:
    """The _key hashes of the fact keys that arrive with more than one value set.

    Two keys with the same hash count as one, so a few others may be among them.
    """
    values = records.select("_key", F.struct(*FACT_ATTRS).alias("_values"))
    spans = values.groupBy("_key").agg(F.min("_values").alias("_least"), F.max("_values").alias("_most"))
    return spans.where(~F.col("_least").eqNullSafe(F.col("_most"))).select("_key")


def fact_conflict_rejects(staged: DataFrame, lookup: dict[str, dict[str, F.Column]] | None = None) -> DataFrame:
    """Distinct staged records that lost to another record with the same fact key.

    staged is the table as read from its files. A complete natural key maps to exactly one
    warehouse id, so conflicts are found on the natural fact key, or on the columns of
    ``lookup_columns`` that stand for it. A batch may send most orders again under new
    order ids; so only keys, values and places are shuffled, and whole records never are.
    """
    shared_dir(staged.sparkSession)
    columns = lookup or {spec.table: {c: F.col(c) for c in spec.key_cols} for spec in DIMENSIONS}
    key = [*[name for found in columns.values() for name in found], "order_created_date"]
    # what else tells two records apart is mostly text, so it is compared by a hash
    others = [c for c in ORDER19_COLUMNS if c not in {*FACT_NATURAL_KEY, *FACT_ATTRS}]
    other = F.xxhash64(*others, *[F.col(c).isNull() for c in others]).alias("_others")
    records = with_places(staged).where(all_complete()).select(
        *[column for found in columns.values() for column in named(found)], "order_created_date", *FACT_ATTRS, other, *PLACE
    )
    keyed = records.withColumn("_key", F.xxhash64(*key))
    contested = contested_keys(keyed).checkpoint(eager=True)
    if contested.count() <= MOST_BROADCAST_KEYS:
        records = keyed.join(F.broadcast(contested), "_key", "left_semi").drop("_key")
    kept = winners(records, key, FACT_ATTRS).select(*key, *[F.col(a).alias(f"_kept_{a}") for a in FACT_ATTRS])
    same = reduce(lambda a, b: a & b, [F.col(a).eqNullSafe(F.col(f"_kept_{a}")) for a in FACT_ATTRS])
    lost = records.join(kept, key, "inner").where(~same)
    # of equal records, one place stands for all
    places = lost.groupBy(*key, *FACT_ATTRS, "_others").agg(F.min(F.struct(*PLACE)).alias("_place")).select("_place.*")
    return rows_at(staged, places).select(*ORDER19_COLUMNS, F.lit(REJECT_FACT_CONFLICT).alias("reject_reason"))


def fact_records(
    staged: DataFrame,
    d_craftsman: DataFrame,
    d_product: DataFrame,
    d_customer: DataFrame,
    winners_only: bool = False,
    lookup: dict[str, dict[str, F.Column]] | None = None,
) -> DataFrame:
    """The fact key, in warehouse ids, and attributes of every staged record whose natural keys are complete.

    The dimensions are those that the records were loaded into. Where these are small
    enough, their ids are sent to the records, which then stay where they are. With
    winners_only, one record per fact key is picked first, and only it is looked up.
    lookup is what ``lookup_columns`` returns for the dimensions, if it is known already.
    """
    dims = {"d_craftsman": d_craftsman, "d_product": d_product, "d_customer": d_customer}
    lookup = lookup or lookup_columns(dims)
    keys = [column for columns in lookup.values() for column in named(columns)]
    records = staged.where(all_complete()).select(*keys, "order_created_date", *FACT_ATTRS)
    if winners_only:
        names = [name for columns in lookup.values() for name in columns]
        records = winners(records, [*names, "order_created_date"], FACT_ATTRS)
    for spec in sorted(DIMENSIONS, key=lambda spec: spec is CUSTOMER):
        columns = lookup[spec.table]
        ids = dims[spec.table].select(spec.id_col, *named(columns))
        if len(columns) == 1 and ids.count() <= MOST_BROADCAST_IDS:
            ids = F.broadcast(ids)
        records = records.join(ids, list(columns), "inner")
    return records.select(*FACT_KEY, *FACT_ATTRS)


def fact_rows(staged: DataFrame, d_craftsman: DataFrame, d_product: DataFrame, d_customer: DataFrame) -> DataFrame:
    """One row per fact key of the staged records, with the winning attributes, as a load into an empty fact keeps it."""
    return fact_records(staged, d_craftsman, d_product, d_customer, winners_only=True)


def require_no_conflicts(staged: DataFrame) -> None:
    """Raise KeyConflict if any natural or fact key arrives with two value sets."""
    counts = []
    for spec in DIMENSIONS:
        variants = staged.where(complete_keys(spec.key_cols)).groupBy(*spec.key_cols).agg(
            F.count_distinct(F.struct(*[F.col(a) for a in spec.attr_cols])).alias("n")
        )
        counts.append(variants.where(F.col("n") > 1).select(F.lit(spec.entity).alias("what")))
    counts.append(fact_conflict_rejects(staged).select(F.lit("fact").alias("what")))
    found = reduce(DataFrame.unionByName, counts).groupBy("what").count().collect()
    if found:
        raise KeyConflict("key conflicts: " + ", ".join(f"{r.what}={r['count']}" for r in found))


def upsert_fact_months(
    f_order: DataFrame,
    records: DataFrame,
    load_ts: dt.datetime,
    months: dict[str, int],
    merge: str = MERGE_REPLACE,
    touch: str = TOUCH_ALWAYS,
) -> DataFrame:
    """The fact rows of the given months after upserting records into them.

    The created date is part of the fact key, so a row never changes month: only the
    months present in the batch take part (the filter prunes the fact's month partitions),
    and every other month is unchanged. months gives the number of rows and records of
    each; a month is dealt to as many tasks as the largest one needs.
    """
    slices = -(-max(months.values(), default=1) // ROWS_PER_SLICE)
    groups = {FACT_PARTITION: report_period("order_created_date"), "_slice": F.pmod(F.xxhash64(*FACT_KEY), F.lit(slices))}
    target = f_order.where(F.col(FACT_PARTITION).isin(list(months)))
    merged = upsert_records(
        target.withColumns(groups), records.withColumns(groups), FACT_KEY, FACT_ATTRS, load_ts, list(groups), touch, merge
    )
    return merged.select(*F_ORDER.fieldNames())


@dataclass
class LoadResult:
    """What a warehouse load leaves behind."""

    state: WarehouseState
    rejects: DataFrame
    records: DataFrame  # as staged, repeats included
    run: str
    commit: WarehouseCommit | None

    @property
    def staged(self) -> DataFrame:
        """The distinct staged records."""
        return self.records.distinct()

    @property
    def keyed(self) -> DataFrame:
        """The distinct staged records with the ids of the dimensions as this load left them."""
        return key_orders(self.records, self.state.d_craftsman, self.state.d_product, self.state.d_customer)


def load_warehouse(
    store: WarehouseStore,
    feeds: Feeds | None,
    load_ts: dt.datetime,
    touch: str = TOUCH_ALWAYS,
    staged: DataFrame | None = None,
    publish: bool = True,
    merge: str = MERGE_REPLACE,
    on_conflict: str = ON_CONFLICT_KEEP_ONE,
) -> LoadResult:
    """Load one batch of feeds onto the latest published warehouse state.

    The conformed records (repeats included), the dimensions' changed buckets, the batch's fact months and the
    rejects are written to a new run folder; the run is published only after all of them are
    written. With publish=False the run is left
    unpublished, as a stopped load would leave it. load_ts must be later than the load
    time of the latest published state. touch="changed" gives only new and really changed
    rows a new load time and writes only what holds them. merge="greatest" keeps, per key, the greatest
    tuple seen over all loads instead of the latest batch's (for streamed batches that
    may arrive in any order). on_conflict="error" fails before any warehouse table is
    written (and publishes nothing) when two staged records share a natural key with different attributes, or a fact
    key with a different completion date or status.
    """
    previous = store.latest()
    if previous is not None and load_ts <= previous.load_dttm:
        raise ValueError(f"load time {load_ts} is not after the published {previous.load_dttm}")
    state = store.read()
    run = store.new_run()
    if staged is None:
        staged = conformed_orders(feeds)
    staged = store.write_table(run, "staged", staged.select(*ORDER19_COLUMNS), ORDER19)
    if on_conflict == ON_CONFLICT_ERROR:
        require_no_conflicts(staged)
    elif on_conflict != ON_CONFLICT_KEEP_ONE:
        raise ValueError(f"unknown on_conflict {on_conflict!r}")

    maps = store.dimension_buckets(previous.run if previous else None)

    def write_dimension(spec: DimensionSpec) -> Buckets:
        changes = dimension_changes(state.dimension(spec.table), staged, spec, load_ts, touch, merge)
        return store.write_dimension(run, spec, maps.get(spec.table, Buckets()), changes)

    def batch_months() -> dict[str, int]:
        """The months of the batch, with the number of its records and of stored rows in them."""
        stored = dict(state.f_order.groupBy(FACT_PARTITION).count().collect())
        batch = dict(staged.groupBy(report_period("order_created_date")).count().collect())
        return {month: n + stored.get(month, 0) for month, n in batch.items() if month is not None}

    *written, months = run_all(*[partial(write_dimension, spec) for spec in DIMENSIONS], batch_months)
    new_maps = {spec.table: buckets for spec, buckets in zip(DIMENSIONS, written)}
    dims = {spec.table: store.read_dimension(spec, new_maps[spec.table]) for spec in DIMENSIONS}

    lookup = lookup_columns(dims)
    records = fact_records(staged, dims["d_craftsman"], dims["d_product"], dims["d_customer"], lookup=lookup)
    new_months = upsert_fact_months(state.f_order, records, load_ts, months, merge, touch)
    if touch == TOUCH_CHANGED:
        changed = new_months.where(F.col("load_dttm") == ts_literal(load_ts)).select(FACT_PARTITION).distinct().collect()
        months = [r[0] for r in changed]
        new_months = new_months.where(F.col(FACT_PARTITION).isin(months))

    def write_rejects() -> DataFrame:
        rejects = null_key_rejects(staged.distinct()).unionByName(fact_conflict_rejects(staged, lookup))
        return store.write_table(run, "rejects", rejects, None)

    _, rejects, _ = run_all(
        lambda: store.write_fact(run, new_months, list(months), by_month=True),
        write_rejects,
        lambda: store.write_dimension_buckets(run, new_maps),
    )
    fact = store.read_fact(run)

    new_state = WarehouseState(dims["d_craftsman"], dims["d_product"], dims["d_customer"], fact)
    commit = store.publish(run, load_ts) if publish else None
    return LoadResult(new_state, rejects, staged, run, commit)


def with_natural_keys(state: WarehouseState, rows: DataFrame) -> DataFrame:
    """rows, which hold the ids of all three dimensions, with the dimensions' natural keys.

    Texts are longer than ids: rows move to their customers first, then to their products,
    and the few craftsmen come to the rows.
    """
    craftsmen, products, customers = (state.dimension(spec.table).select(spec.id_col, *spec.key_cols) for spec in DIMENSIONS)
    return (
        rows.join(customers, CUSTOMER.id_col, "inner")
        .join(products, PRODUCT.id_col, "inner")
        .join(sent_if_few(craftsmen), CRAFTSMAN.id_col, "inner")
    )


def fact_with_natural_keys(state: WarehouseState) -> DataFrame:
    """The fact rows with their dimensions' natural keys, as readers outside see them."""
    return with_natural_keys(state, state.f_order).select(
        "product_name",
        "product_description",
        "product_price",
        "craftsman_name",
        "craftsman_email",
        "customer_name",
        "customer_email",
        "order_created_date",
        "order_completion_date",
        "order_status",
        "load_dttm",
    )
