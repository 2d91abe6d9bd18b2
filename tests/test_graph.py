"""Connected components on built links."""

from __future__ import annotations

import random

from shoplytics.operators.graph import account_components, linked_components


def brute_force(edges):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root}


def test_components_of_random_links(spark):
    draw = random.Random(3)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(160)] + [(500, 500), (7, 7)]
    got = {r.node: r.component for r in linked_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == brute_force(edges)


def test_long_chain_and_no_links(spark):
    order = list(range(400))
    random.Random(1).shuffle(order)
    chain = list(zip(order, order[1:]))
    got = linked_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert len(got) == 400 and {r.component for r in got} == {0}
    assert linked_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_chain_of_accounts(spark):
    links = [(f"u{i:03d}", f"m{i + d}") for i in range(300) for d in (0, 1)] + [("x", "alone")]
    rows = account_components(spark.createDataFrame(links, "uid string, mid string")).collect()
    assert len(rows) == 301
    assert {(r.component, r.accounts, r.devices) for r in rows} == {("u000", 300, 301), ("x", 1, 1)}
