"""The conversation trie against a plain Python version, on turns made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from ordermill.llm import prefix_trie


def plain(turns, silent):
    """All nodes by walking every conversation."""
    paths = defaultdict(list) | {c: [] for c in silent}
    for conv, turn, role, text in sorted(turns, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0)):
        if conv is not None:
            paths[conv].append((role or "", text or ""))
    members, below = defaultdict(list), defaultdict(set)
    for conv in sorted(paths):
        for k in range(len(paths[conv]) + 1):
            members[tuple(paths[conv][:k])].append(conv)
    for node in members:
        for k in range(len(node) + 1):
            below[node[:k]].add(node)
    out = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(paths[c]) == len(node))
        out.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below[node]),
                    sum(len(below[n]) == 1 for n in below[node]), sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below[node] if n),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(map(str, out))


@pytest.mark.parametrize("cells", [1 << 18, 64])  # the small sketch proves nearly nothing, with equal results
def test_nodes_equal_plain_ones(spark, monkeypatch, cells):
    monkeypatch.setattr(prefix_trie, "PIECE", 4 * cells)
    monkeypatch.setattr(prefix_trie, "MOST_CELLS", cells)
    rng = random.Random(5)
    turns = [(c, t, ("user", "assistant")[t % 2], rng.choice(["hi", "é", "", "more"])) for c in range(1, 90) for t in range(rng.choice([1, 3, 6]))]
    turns += [(c, t, "user", f"copy {t}") for c in range(2000, 2300, 7) for t in range(4)]
    turns += [(5000, t, "user", f"long {t}") for t in range(1500)] + [(5001, t, "user", f"long {t}") for t in range(1200)]
    turns += [(6000, None, None, None), (6000, 1, "user", "hi"), (6000, 1, "user", "hi"), (None, 0, "user", "hi")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").selectExpr("*", "1 AS conv", "2 AS part").repartition(5)
    silent = spark.createDataFrame([(7000,), (6999,), (1,)], "conv_id long")
    got = sorted(str(tuple(r)) for r in prefix_trie.prefix_trie(table, silent).collect())
    assert len(got) == len(set(got))
    assert got == plain(turns, [7000, 6999])


def test_conversations_without_turns(spark):
    table = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    root = prefix_trie.prefix_trie(table, spark.createDataFrame([(3,), (2,)], "conv_id long")).first()
    assert tuple(root) == (2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,3").hexdigest())
