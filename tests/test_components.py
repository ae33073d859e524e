"""Connected components against a plain union-find, and on a long shuffled chain."""

from __future__ import annotations

import random

from lossledger.operators.components import connected_components


def _by_hand(pairs):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in pairs:
        if a is not None and b is not None and a != b:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {x: find(x) for x in list(root)}


def _roots(spark, pairs, kind="long"):
    found = connected_components(spark.createDataFrame(pairs, f"x {kind}, y {kind}"), "x", "y").collect()
    assert len({r.node for r in found}) == len(found)
    return {r.node: r.root for r in found}


def test_random_graph_with_odd_links(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    pairs += [(7, 7), (None, 3), (3, None), pairs[0], pairs[0][::-1]]
    assert _roots(spark, pairs) == _by_hand(pairs)


def test_long_shuffled_chain_settles(spark):
    names = [f"n{i:05d}" for i in range(5000)]
    random.Random(1).shuffle(names)
    found = _roots(spark, list(zip(names, names[1:])), "string")
    assert len(found) == 5000 and set(found.values()) == {"n00000"}


def test_no_links(spark):
    assert _roots(spark, []) == {}
