"""Data-quality audits of the raw feeds, the staged records and the dimensions.

Each audit is a handful of aggregations over the full tables; none collects rows to
the driver. They explain what the load rejects or merges and why.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.functions import KNOWN_STATUSES, STATUS_DONE, normalised_email, normalised_name
from martloom.operators.components import min_label_components
from martloom.operators.upsert import complete_keys
from martloom.plans.warehouse import null_key_rejects
from martloom.schemas import DIMENSIONS, FACT_NATURAL_KEY, ORDER19_COLUMNS
from martloom.sources.feeds import FEED_NAMES, Feeds, conformed_feeds


def all_keys_complete() -> F.Column:
    return reduce(lambda a, b: a & b, [complete_keys(s.key_cols) for s in DIMENSIONS])


def natural_key_null_rejects(staged: DataFrame) -> DataFrame:
    """Staged records with a NULL natural-key column, and the entities lacking one."""
    return null_key_rejects(staged)


def natural_key_conflicts(staged: DataFrame) -> DataFrame:
    """Dimension keys that arrive with two or more distinct attribute tuples."""
    complete = staged.where(all_keys_complete())
    parts = []
    for spec in DIMENSIONS:
        name_col, detail_col = spec.key_cols[0], spec.key_cols[1]
        price = F.col(spec.key_cols[2]) if len(spec.key_cols) > 2 else F.lit(None).cast("bigint")
        grouped = complete.groupBy(*spec.key_cols).agg(
            F.count_distinct(F.struct(*[F.col(a) for a in spec.attr_cols])).alias("n_variants")
        )
        parts.append(
            grouped.where(F.col("n_variants") >= 2).select(
                F.lit(spec.entity).alias("entity"),
                F.col(name_col).alias("key_name"),
                F.col(detail_col).alias("key_detail"),
                price.alias("key_price"),
                "n_variants",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def fact_key_conflicts(staged: DataFrame) -> DataFrame:
    """Fact keys shared by two or more distinct staged records, with the record kept."""
    complete = staged.where(all_keys_complete())
    grouped = complete.groupBy(*FACT_NATURAL_KEY).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.max(F.struct("order_completion_date", "order_status")).alias("_kept"),
    )
    return grouped.where(F.col("n_records") >= 2).select(
        *FACT_NATURAL_KEY,
        "n_records",
        F.col("_kept.order_status").alias("kept_status"),
        F.col("_kept.order_completion_date").alias("kept_completion_date"),
    )


def feed_overlap_summary(feeds: Feeds) -> DataFrame:
    """How many distinct staged records each combination of feeds delivers.

    Each record gets a bit per feed (bit_or, aggregated map-side); the bit set is then
    named in the fixed feed order, such as 'wide+two_table'.
    """
    conformed = conformed_feeds(feeds)
    tagged = reduce(
        DataFrame.unionByName,
        [df.withColumn("_bit", F.lit(1 << i)) for i, df in enumerate(conformed[n] for n in FEED_NAMES)],
    )
    masks = tagged.groupBy(*ORDER19_COLUMNS).agg(F.bit_or("_bit").alias("_mask"))
    counts = masks.groupBy("_mask").agg(F.count(F.lit(1)).alias("n_records"))
    names = F.concat_ws(
        "+", *[F.when((F.col("_mask").bitwiseAND(F.lit(1 << i))) != 0, F.lit(n)) for i, n in enumerate(FEED_NAMES)]
    )
    return counts.select(names.alias("feeds"), "n_records")


def _orphans(feeds: Feeds) -> list[tuple[str, str, DataFrame, DataFrame, list[str]]]:
    """(feed, missing, order rows, matched reference flag) for every lookup of every feed."""
    catalogue = feeds.masters_products.select("product_id", "craftsman_id").distinct().withColumn("_hit", F.lit(True))
    craftsmen = feeds.craftsmans.select("craftsman_id").distinct().withColumn("_hit", F.lit(True))
    customers3 = feeds.customers.select("customer_id").distinct().withColumn("_hit", F.lit(True))
    customers_ext = feeds.external_customers.select("customer_id").distinct().withColumn("_hit", F.lit(True))
    return [
        ("two_table", "catalogue", feeds.orders_customers, catalogue, ["product_id", "craftsman_id"]),
        ("three_table", "craftsman", feeds.orders, craftsmen, ["craftsman_id"]),
        ("three_table", "customer", feeds.orders, customers3, ["customer_id"]),
        ("external", "customer", feeds.products_orders, customers_ext, ["customer_id"]),
    ]


def orphan_feed_orders(feeds: Feeds) -> DataFrame:
    """Order rows whose reference matches no lookup row of the same feed, repeats kept.

    An anti join keeps rows whose reference is NULL, since NULL matches nothing.
    """
    parts = []
    for feed, missing, orders, lookup, keys in _orphans(feeds):
        parts.append(
            orders.join(lookup.drop("_hit"), keys, "left_anti").select(
                F.lit(feed).alias("feed"), "order_id", F.lit(missing).alias("missing")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _orphan_row_counts(feeds: Feeds) -> dict[str, DataFrame]:
    """Per order table: rows with at least one unresolvable reference, each row once."""
    by_table: dict[str, tuple[DataFrame, list]] = {}
    names = {"two_table": "craft_market_orders_customers", "three_table": "craft_market_orders", "external": "craft_products_orders"}
    for feed, missing, orders, lookup, keys in _orphans(feeds):
        table = names[feed]
        base, flags = by_table.get(table, (orders, []))
        flag = f"_hit_{missing}"
        base = base.join(lookup.withColumnRenamed("_hit", flag), keys, "left")
        by_table[table] = (base, flags + [flag])
    out = {}
    for table, (df, flags) in by_table.items():
        orphan = reduce(lambda a, b: a | b, [F.col(f).isNull() for f in flags])
        out[table] = df.agg(F.count_if(orphan).alias("n_rows"))
    return out


def feed_quality_audit(feeds: Feeds) -> DataFrame:
    """Per feed table and check, the number of offending stored rows (zeros included)."""
    orphan_counts = _orphan_row_counts(feeds)
    parts = []
    for table, df in feeds.tables().items():
        cols = set(df.columns)
        checks: dict[str, F.Column] = {}
        emails = [c for c in ("craftsman_email", "customer_email") if c in cols]
        if emails:
            checks["null_email"] = F.count_if(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in emails]))
        if "product_price" in cols:
            checks["null_price"] = F.count_if(F.col("product_price").isNull())
        if "order_status" in cols:
            status = F.col("order_status")
            checks["null_status"] = F.count_if(status.isNull())
            checks["unknown_status"] = F.count_if(status.isNotNull() & ~status.isin(list(KNOWN_STATUSES)))
        if {"order_completion_date", "order_created_date"} <= cols:
            checks["completion_before_created"] = F.count_if(
                F.col("order_completion_date") < F.col("order_created_date")
            )
        if {"order_completion_date", "order_status"} <= cols:
            checks["completion_not_done"] = F.count_if(
                F.col("order_completion_date").isNotNull() & ~F.col("order_status").eqNullSafe(F.lit(STATUS_DONE))
            )
        repeated = (
            df.groupBy(*df.columns)
            .count()
            .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("n_rows"))
            .select(F.lit("repeated_rows").alias("check_name"), "n_rows")
        )
        table_parts = [repeated]
        if checks:
            counts = df.agg(*[v.cast("bigint").alias(k) for k, v in checks.items()])
            table_parts.append(counts.unpivot([], list(checks), "check_name", "n_rows"))
        if table in orphan_counts:
            table_parts.append(
                orphan_counts[table].select(F.lit("orphan_reference").alias("check_name"), F.col("n_rows").cast("bigint"))
            )
        parts.extend(
            p.select(F.lit(table).alias("table_name"), "check_name", F.col("n_rows").cast("bigint")) for p in table_parts
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_person_candidates(d_customer: DataFrame, d_craftsman: DataFrame) -> DataFrame:
    """Dimension rows that are probably one person spelled differently.

    Names are trimmed with inner white space collapsed, e-mails trimmed and
    lower-cased; a normalised (name, email) covering two or more rows is a candidate.
    """
    parts = []
    for entity, dim, name, email in (
        ("customer", d_customer, "customer_name", "customer_email"),
        ("craftsman", d_craftsman, "craftsman_name", "craftsman_email"),
    ):
        parts.append(
            dim.select(normalised_name(name).alias("norm_name"), normalised_email(email).alias("norm_email"))
            .groupBy("norm_name", "norm_email")
            .agg(F.count(F.lit(1)).alias("n_variants"))
            .where(F.col("n_variants") >= 2)
            .select(F.lit(entity).alias("entity"), "norm_name", "norm_email", "n_variants")
        )
    return reduce(DataFrame.unionByName, parts)


# Source systems of the feeds: feeds 1 and 2 share one id space.
FEED_SYSTEMS = {"wide": "market", "two_table": "market", "three_table": "regional", "external": "external"}


def customer_identity_clusters(feeds: Feeds) -> DataFrame:
    """Customer records of all feeds linked into people by normalised e-mail.

    Nodes are (system, source customer_id); two nodes are one person when their
    records share a trimmed, lower-cased e-mail, transitively. cluster_email is the
    least normalised e-mail of the cluster (NULL for a node without any), and
    cluster_size counts its nodes.
    """
    conformed = conformed_feeds(feeds)
    records = reduce(
        DataFrame.unionByName,
        [
            conformed[name].select(
                F.lit(system).alias("system"), "customer_id", normalised_email("customer_email").alias("email")
            )
            for name, system in FEED_SYSTEMS.items()
        ],
    )
    nodes = records.select("system", "customer_id").distinct()
    components = min_label_components(records.where(F.col("email").isNotNull()), ["system", "customer_id"], "email")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        nodes.join(components, ["system", "customer_id"], "left")
        .join(sizes, "component", "left")
        .select(
            "system",
            "customer_id",
            F.col("component").alias("cluster_email"),
            F.coalesce(F.col("cluster_size"), F.lit(1)).cast("bigint").alias("cluster_size"),
        )
    )
