"""Identity clusters against a brute-force union-find, and the completion model on later orders."""

import datetime as dt

from pyspark.sql import functions as F

from martloom.plans import audits, jobs
from martloom.plans.model import backlog_forecast, settled_rows, train_completion_model
from martloom.sources.feeds import conformed_feeds, read_feeds


def brute_force_clusters(records):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for node, email in records:
        find(("n",) + node)
        if email is not None:
            a, b = find(("n",) + node), find(("e", email))
            if a != b:
                parent[a] = b
    members = {}
    for node, _ in records:
        members.setdefault(find(("n",) + node), set()).add(node)
    emails = {}
    for node, email in records:
        if email is not None:
            root = find(("n",) + node)
            emails[root] = min(emails.get(root, email), email)
    out = {}
    for root, nodes in members.items():
        for node in nodes:
            out[node] = (emails.get(root), len(nodes))
    return out


def test_identity_clusters_match_union_find(spark, data_dir):
    feeds = read_feeds(spark, f"{data_dir}/odd")
    conformed = conformed_feeds(feeds)
    records = []
    for name, system in audits.FEED_SYSTEMS.items():
        for r in conformed[name].select("customer_id", "customer_email").collect():
            email = None if r.customer_email is None else r.customer_email.strip().lower()
            records.append(((system, r.customer_id), email or (None if email is None else email)))
    expected = brute_force_clusters(records)
    got = {(r.system, r.customer_id): (r.cluster_email, r.cluster_size) for r in audits.customer_identity_clusters(feeds).collect()}
    assert got == expected


def test_completion_model_on_later_months(spark, data_dir):
    """Learned up to 2024, the days of later orders are predicted no worse than by their earlier median."""
    rows, as_of = jobs.star_rows(spark, f"{data_dir}/sf0.01"), dt.date(2024, 1, 1)
    model = train_completion_model(rows, as_of)
    constant = settled_rows(rows, as_of).agg(F.median("days")).first()[0]
    later = settled_rows(rows, dt.date(2025, 1, 1)).where((F.col("order_created_date") >= F.lit(as_of)) & F.col("days").isNotNull())
    ours, simple = model.predict(later, F.lit(0)).agg(
        F.avg(F.abs(F.floor("predicted_days") - F.col("days"))), F.avg(F.abs(F.lit(constant) - F.col("days")))
    ).first()
    assert ours <= simple * 1.05


def test_backlog_dates_and_chances(spark):
    """Made-up orders: toys take 3 days, furniture 30, and every fourth order is never completed."""
    as_of, start, rows = dt.date(2024, 12, 1), dt.date(2024, 1, 1), []
    for i in range(600):
        kind, days = ("toys", 2 + i % 3) if i % 2 else ("furniture", 27 + i % 7)
        status = "created" if i % 8 in (2, 5) else "done"
        rows.append((i % 5, kind, 100, start + dt.timedelta(days=i % 200), status, days if status == "done" else None))
    rows += [(1, "toys", None, as_of, "created", None), (9, "furniture", 100, as_of, "delivery", None), (9, None, 100, as_of, "in progress", None)]
    schema = "craftsman_id long, product_type string, product_price long, order_created_date date, order_status string, diff_order_date int"
    names = ["product_name", "product_description", "craftsman_name", "craftsman_email", "customer_name", "customer_email"]
    star = spark.createDataFrame(rows, schema).withColumns({n: F.coalesce("product_type", F.lit("none")) for n in names})
    got = backlog_forecast(star, as_of).collect()
    assert len(got) == 153
    assert all(r.expected_completion_date >= as_of for r in got)
    new = {r.product_name: r for r in got if r.order_created_date == as_of}
    assert 1 <= new["toys"].predicted_days <= 6 and 24 <= new["furniture"].predicted_days <= 36
    assert all(0.6 < r.completion_chance < 0.9 for r in new.values())
    assert all(r.completion_chance < 0.01 for r in got if r.order_created_date < as_of)
    nothing = backlog_forecast(star.where("order_status != 'done'"), as_of).collect()
    assert len(nothing) == 153 and {r.expected_completion_date for r in nothing} == {None}
    assert backlog_forecast(star.limit(0), as_of).collect() == []
