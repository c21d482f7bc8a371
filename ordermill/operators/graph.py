"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.session import checkpoint_dir


def _both_ways(edges: DataFrame, keys: list[str]) -> DataFrame:
    return edges.unionByName(edges.select(*keys, F.col("dst").alias("src"), F.col("src").alias("dst")))


def _state(edges: DataFrame) -> tuple:
    """Number of edges and an order-free digest of them."""
    code = F.xxhash64(*edges.columns)
    return tuple(edges.agg(F.count("*"), F.bit_xor(code), F.sum(code.cast("decimal(38,0)"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame, keys: list[str]) -> DataFrame:
    """Label every node with the least node of its component.

    ``nodes`` has ``*keys, node``; ``edges`` has ``*keys, src, dst`` (treated as
    undirected).  Edges with a null end are ignored.

    Each round hangs every node's greater neighbours, then its lesser ones, on
    the least node in sight.  A chain halves per round, so the number of rounds
    grows with the logarithm of a component's diameter; rounds end when the edges
    stay the same, which is when every component is a star around its least node.
    A node's neighbours are only aggregated and joined, never gathered in one row,
    so a hub with many neighbours is split like any skewed join key.
    """
    checkpoint_dir(nodes.sparkSession)
    src, dst = F.col("src"), F.col("dst")
    stars = (
        edges.select(*keys, F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .filter(edges["src"].isNotNull() & edges["dst"].isNotNull() & (src != dst)).distinct().checkpoint()
    )
    state = _state(stars)
    while state[0]:
        around = _both_ways(stars, keys)
        least = around.groupBy(*keys, "src").agg(F.least(src, F.min("dst")).alias("least"))
        stars = around.filter(dst > src).join(least, [*keys, "src"]).select(
            *keys, dst.alias("src"), F.col("least").alias("dst")).distinct()
        least = stars.groupBy(*keys, "src").agg(F.min("dst").alias("least"))
        stars = (
            stars.join(least, [*keys, "src"]).filter(dst != F.col("least"))
            .select(*keys, dst.alias("src"), F.col("least").alias("dst"))
            .unionByName(least.select(*keys, "src", F.col("least").alias("dst"))).distinct().checkpoint()
        )
        before, state = state, _state(stars)
        if state == before:
            break
    return nodes.distinct().join(stars.withColumnsRenamed({"src": "node", "dst": "label"}), [*keys, "node"], "left").withColumn(
        "label", F.coalesce("label", "node"))
