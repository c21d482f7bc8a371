"""Connected components on made-up graphs."""

import random

from ordermill.operators.graph import connected_components


def test_chains_hubs_and_single_nodes(spark):
    chain = [("k", i, i + 1) for i in range(1000, 1300)]
    hub = [("k", 7, n) for n in range(2000, 2050)] + [("other", 2000, 2001), ("k", None, 7), ("k", 7, 7)]
    edges = chain + hub
    random.Random(1).shuffle(edges)
    nodes = [(k, n) for k, a, b in edges for n in (a, b) if n is not None] + [("k", 1)]
    got = connected_components(
        spark.createDataFrame(nodes, "key string, node long"), spark.createDataFrame(edges, "key string, src long, dst long"), ["key"]).collect()
    want = {("k", n): 1000 if n < 2000 else 7 for n in [*range(1000, 1301), *range(2000, 2050)]} | {("k", 7): 7, ("k", 1): 1, ("other", 2000): 2000, ("other", 2001): 2000}
    assert {(r.key, r.node): r.label for r in got} == want and len(got) == len(want)
