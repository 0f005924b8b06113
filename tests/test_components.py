"""Connected components against known answers: long chains, stars, odd edges."""

import random

import martloom.operators.components as components


def as_dict(df):
    return {r.node: r.component for r in df.collect()}


def test_long_shuffled_chain_is_one_component_in_few_rounds(spark, monkeypatch):
    names = list(range(1000))
    random.Random(3).shuffle(names)
    edges = spark.createDataFrame([(a, b) for a, b in zip(names, names[1:])], "a long, b long")
    rounds = []
    step = components._large_star
    monkeypatch.setattr(components, "_large_star", lambda links: rounds.append(1) or step(links))
    assert as_dict(components.connected_components(edges, "a", "b")) == dict.fromkeys(range(1000), 0)
    assert len(rounds) <= 20


def test_ordered_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)], "a long, b long")
    assert set(as_dict(components.connected_components(edges, "a", "b")).values()) == {0}


def test_random_graph_matches_union_find(spark):
    pick = random.Random(5)
    pairs = [(pick.randrange(400), pick.randrange(400)) for _ in range(260)] + [(7, 7), (None, 3)]
    parent = list(range(400))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        if a is not None and find(a) != find(b):
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    linked = {x for a, b in pairs if a is not None and a != b for x in (a, b)}
    edges = spark.createDataFrame(pairs, "a long, b long")
    assert as_dict(components.connected_components(edges, "a", "b")) == {x: find(x) for x in linked}


def test_no_edges(spark):
    assert as_dict(components.connected_components(spark.createDataFrame([], "a string, b string"), "a", "b")) == {}


def test_nodes_linked_through_shared_labels(spark):
    edges = spark.createDataFrame([(i, f"m{i + d:04d}") for i in range(80) for d in (0, 1)] + [(900, "z")], "id long, mail string")
    got = {r.id: r.component for r in components.min_label_components(edges, ["id"], "mail").collect()}
    assert got == dict.fromkeys(range(80), "m0000") | {900: "z"}
