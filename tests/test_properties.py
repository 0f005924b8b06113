"""Property tests of the core column functions and operators against brute force in Python."""

import datetime as dt
import decimal
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from martloom.functions import fee, half_up_mean
from martloom.operators.ids import assign_ids
from martloom.operators.metrics import favourite
from martloom.operators.upsert import upsert, upsert_records, winners

# Text without lone surrogates, which cannot be stored as UTF-8.
TEXT = st.characters(blacklist_categories=("Cs",))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
decimal.getcontext().prec = 60


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(1, 10**10)), min_size=1, max_size=40))
@example([(5_335_016, 1_000_003), (-5_335_016, 1_000_003), (5_334_999_999, 10**9), (0, 7)])
def test_half_up_mean_matches_decimal_rounding(spark, pairs):
    pairs = [(s, n) for s, n in pairs if abs(Decimal(s) / n) < Decimal("99999999.995")]
    if not pairs:
        return
    df = spark.createDataFrame(pairs, "total long, n long")
    got = [r[0] for r in df.select(half_up_mean("total", "n")).collect()]
    for (s, n), g in zip(pairs, got):
        exact = Decimal(s) / Decimal(n)
        expected = exact.copy_abs().quantize(Decimal("0.01"), rounding=ROUND_HALF_UP).copy_sign(exact)
        assert g == expected, (s, n)


@SETTINGS
@given(st.lists(st.integers(-10**12, 10**12), min_size=1, max_size=40), st.sampled_from(["0.10", "0.125", "0.07"]))
def test_fee_is_exact_and_rounds_half_up(spark, totals, rate):
    df = spark.createDataFrame([(t,) for t in totals], "total long")
    got = [r[0] for r in df.select(fee("total", Decimal(rate))).collect()]
    for t, g in zip(totals, got):
        exact = Decimal(t) * Decimal(rate)
        assert g == exact.copy_abs().quantize(Decimal("0.01"), rounding=ROUND_HALF_UP).copy_sign(exact)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.sampled_from(["a", "b", "Jewelry", "jewelry", "é"]))),
                min_size=1, max_size=60))
def test_favourite_is_most_frequent_with_lowest_tie_and_null_last(spark, rows):
    df = spark.createDataFrame(rows, "g int, v string")
    got = {r.g: (r.top, r.n_orders) for r in favourite(df, ["g"], "v", "top").collect()}
    for g in {r[0] for r in rows}:
        counts = Counter(v for k, v in rows if k == g)
        best = max(counts.values())
        tied = [v for v, c in counts.items() if c == best]
        non_null = sorted((v for v in tied if v is not None), key=lambda s: s.encode())
        expected = non_null[0] if non_null else None
        assert got[g] == (expected, best)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.one_of(st.none(), st.text(TEXT, max_size=3)),
                          st.one_of(st.none(), st.integers(0, 5))), min_size=1, max_size=40))
def test_winner_is_greatest_tuple_with_null_lowest(spark, rows):
    df = spark.createDataFrame(rows, "k string, a string, b int")
    got = {r.k: (r.a, r.b) for r in winners(df, ["k"], ["a", "b"]).collect()}

    def order(t):
        a, b = t
        return (a is not None, (a or "").encode(), b is not None, b or 0)

    for k in {r[0] for r in rows}:
        expected = max(((a, b) for kk, a, b in rows if kk == k), key=order)
        assert got[k] == expected


@SETTINGS
@given(st.sets(st.text(TEXT, min_size=1, max_size=6), min_size=1, max_size=60), st.integers(1, 9), st.integers(0, 1000))
def test_ids_are_ranks_whatever_the_partitioning(spark, keys, partitions, start):
    keys = [k for k in keys if "\x00" not in k]
    if not keys:
        return
    df = spark.createDataFrame([(k,) for k in keys], T.StructType([T.StructField("k", T.StringType())]))
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = {r.k: r.id for r in assign_ids(df.repartition(partitions), ["k"], "id", start).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    ranked = sorted(keys, key=lambda s: s.encode())
    assert got == {k: start + i + 1 for i, k in enumerate(ranked)}


def test_upsert_of_repeated_keys_equals_upsert_of_their_winners(spark):
    schema = "k int, month int, day date, status string"
    day = dt.date(2024, 5, 1)
    stored = [(1, 1, day, "done"), (2, 0, None, "created"), (3, 1, None, None)]
    records = [(1, 1, day, "done"), (2, 0, day, None), (2, 0, None, "sent"), (4, 0, None, None), (4, 0, None, "a"), (5, 1, None, None), (None, 1, day, "x")]
    target = spark.createDataFrame([(*row, dt.datetime(2024, 1, 1)) for row in stored], schema + ", load_dttm timestamp_ntz")
    source, now = spark.createDataFrame(records, schema), dt.datetime(2025, 1, 1)
    for touch in ("always", "changed"):
        for merge in ("replace", "greatest"):
            wanted = upsert(target, winners(source, ["k"], ["day", "status"]), ["k"], ["day", "status"], now, touch, merge)
            found = upsert_records(target, source, ["k"], ["day", "status"], now, ["month"], touch, merge)
            assert Counter(found.drop("month").collect()) == Counter(wanted.collect())
