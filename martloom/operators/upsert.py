"""The generic upsert behind every dimension and the order fact.

``upsert`` is a full outer join of the target and the source on the natural key:
matched rows keep their id and take the source's attributes (a source NULL overwrites
the old value, so values are chosen by a presence flag, never by ``coalesce``),
source-only rows get new ids, and target-only rows pass through. Nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.functions import greatest_tuple, ts_literal
from martloom.operators.ids import assign_ids, max_id, shared_dir

TOUCH_ALWAYS = "always"
TOUCH_CHANGED = "changed"
MERGE_REPLACE = "replace"
MERGE_GREATEST = "greatest"


def complete_keys(key_cols) -> Column:
    """True when no key column is NULL."""
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key_cols])


def winners(rows: DataFrame, key_cols, attr_cols) -> DataFrame:
    """One row per complete key with the greatest attribute tuple.

    NULL sorts lowest and strings compare in code-point order. Rows with a NULL key
    part are left out. The max is partially aggregated, so a hot key is pre-reduced
    on every map task before the shuffle.
    """
    key_cols, attr_cols = list(key_cols), list(attr_cols)
    return (
        rows.where(complete_keys(key_cols))
        .groupBy(*key_cols)
        .agg(greatest_tuple(*attr_cols).alias("_w"))
        .select(*key_cols, *[F.col(f"_w.{a}").alias(a) for a in attr_cols])
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    key_cols,
    attr_cols,
    load_ts: dt.datetime,
    touch: str = TOUCH_ALWAYS,
    merge: str = MERGE_REPLACE,
    load_col: str = "load_dttm",
    id_col: str | None = None,
    changes_only: bool = False,
) -> DataFrame:
    """Upsert source rows (one per key) into target on key_cols.

    touch: ``always`` re-stamps every matched row with load_ts; ``changed`` only the
    rows whose attributes really change (NULL-safe), so an unchanged re-sent row keeps
    its old load time. merge: ``replace`` takes the source's attributes; ``greatest``
    keeps the greater of the stored and the new attribute tuple, so the result does
    not depend on the order in which batches arrive. With changes_only, only new and
    re-stamped rows are returned. An id_col keeps its value and is NULL for new keys.
    """
    key_cols, attr_cols = list(key_cols), list(attr_cols)
    id_cols = [id_col] if id_col else []
    tgt = target.select(*id_cols, *key_cols, F.struct(*attr_cols).alias("_old"), load_col)
    src = source.select(*key_cols, F.struct(*attr_cols).alias("_new"))
    joined = tgt.join(src, key_cols, "right" if changes_only else "full_outer")
    return settled(joined, [*id_cols, *key_cols], attr_cols, load_ts, touch, merge, load_col, changes_only)


def upsert_records(
    target: DataFrame,
    records: DataFrame,
    key_cols,
    attr_cols,
    load_ts: dt.datetime,
    group_cols=(),
    touch: str = TOUCH_ALWAYS,
    merge: str = MERGE_REPLACE,
    load_col: str = "load_dttm",
) -> DataFrame:
    """Upsert records, of which several may share a key, into target: the greatest tuple of a key counts.

    All rows are shuffled once, and only by group_cols (columns of both inputs that follow
    from the key), so that the result can be written by them without another shuffle.
    target's load times must not be NULL. Records with a NULL key part are left out.
    """
    key_cols, attr_cols, group_cols = list(key_cols), list(attr_cols), list(group_cols)
    columns = [*group_cols, *key_cols, *attr_cols]
    stored = F.col(load_col).isNotNull()
    load_type = target.schema[load_col].dataType
    rows = target.select(*columns, load_col).unionByName(
        records.where(complete_keys(key_cols)).select(*columns, F.lit(None).cast(load_type).alias(load_col))
    )
    values = F.struct(*attr_cols)
    found = (
        rows.repartition(*(group_cols or key_cols))
        .groupBy(*group_cols, *key_cols)
        .agg(F.max(F.when(stored, values)).alias("_old"), F.max(F.when(~stored, values)).alias("_new"), F.max(load_col).alias(load_col))
    )
    return settled(found, [*group_cols, *key_cols], attr_cols, load_ts, touch, merge, load_col)


def settled(
    rows: DataFrame, kept_cols, attr_cols, load_ts: dt.datetime, touch: str, merge: str, load_col: str, changes_only: bool = False
) -> DataFrame:
    """The upserted rows, given each key's stored and new attributes as _old and _new, NULL where there are none."""
    in_t, in_s = F.col("_old").isNotNull(), F.col("_new").isNotNull()
    if merge == MERGE_GREATEST:
        chosen = F.greatest("_old", "_new")
    elif merge == MERGE_REPLACE:
        chosen = F.coalesce("_new", "_old")
    else:
        raise ValueError(f"unknown merge mode {merge!r}")
    changed = ~reduce(lambda a, b: a & b, [F.col(f"_old.{a}").eqNullSafe(F.col(f"_chosen.{a}")) for a in attr_cols])
    if touch == TOUCH_ALWAYS:
        stamp = in_s
    elif touch == TOUCH_CHANGED:
        stamp = in_s & (~in_t | changed)
    else:
        raise ValueError(f"unknown touch mode {touch!r}")
    rows = rows.withColumn("_chosen", chosen)
    if changes_only:
        rows = rows.where(stamp)
    return rows.select(
        *kept_cols,
        *[F.col(f"_chosen.{a}").alias(a) for a in attr_cols],
        F.when(stamp, ts_literal(load_ts)).otherwise(F.col(load_col)).alias(load_col),
    )


def identified_changes(
    target: DataFrame,
    source: DataFrame,
    key_cols,
    attr_cols,
    load_ts: dt.datetime,
    id_col: str,
    touch: str = TOUCH_ALWAYS,
    merge: str = MERGE_REPLACE,
) -> DataFrame:
    """The rows that an upsert of source adds to target or changes there, with their ids.

    Existing keys keep their id; new ones get ids above every id in target (see
    ``assign_ids``). The join runs once: its result is never larger than source and is cut
    from its lineage.
    """
    shared_dir(target.sparkSession)
    changes = upsert(target, source, key_cols, attr_cols, load_ts, touch, merge, id_col=id_col, changes_only=True)
    changes = changes.checkpoint(eager=True)
    fresh = assign_ids(changes.where(F.col(id_col).isNull()).drop(id_col), list(key_cols), id_col, max_id(target, id_col))
    return changes.where(F.col(id_col).isNotNull()).unionByName(fresh)
