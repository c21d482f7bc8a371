"""Fuzzy join of order-line names to catalog names.

Cost is distinct input names × candidate names, so the join:

1. deduplicates input names (map-side) and catalog names;
2. resolves exact hits with an equi-join — only identical strings score 100;
3. scores the rest in a cogroup keyed by ``(catalog_id, part, bucket)``.  A
   catalog's distinct input names are dealt over buckets of about ``target``,
   and its own names over parts of about ``names_at_once``; every bucket meets
   every part.  A hot catalog is thus spread over many tasks, and a task's
   memory doesn't grow with the size of a catalog.  Inside a task :class:`~ordermill.functions.similarity.NameIndex` prunes
   candidates with an exact upper bound, so the result equals scoring every pair.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.functions.similarity import NameIndex, match_score

SEARCH_SCHEMA = T.StructType([
    T.StructField("catalog_id", T.StringType()),
    T.StructField("input", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("matched_name", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("src_catalog", T.StringType()),
    T.StructField("first_pos", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("match_score", T.DoubleType()),
])

#: Distinct input names scored together in one task.
DEFAULT_TARGET = 256
#: Catalog names that a task indexes at a time, about 2 KB each.
NAMES_AT_ONCE = 8192


def distinct_catalog(catalog_rows: DataFrame) -> DataFrame:
    """Distinct non-null names per catalog with first position, its code and row count."""
    return (
        catalog_rows.filter(F.col("name").isNotNull())
        .groupBy("catalog_id", "name")
        .agg(
            F.min("catalog_pos").alias("first_pos"),
            F.min_by("product_id", "catalog_pos").alias("product_id"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def candidates_of(catalog: DataFrame, across_catalogs: bool = False) -> DataFrame:
    """Candidate rows ``(catalog_id, name, first_pos, product_id, src_catalog)``.

    With ``across_catalogs`` every catalog's names compete in one group ``'*'``
    and ties go to the least ``(src_catalog, first_pos)``.
    """
    group = F.lit("*") if across_catalogs else F.col("catalog_id")
    return catalog.select(
        group.alias("catalog_id"), "name", "first_pos", "product_id", F.col("catalog_id").alias("src_catalog")
    )


def _grouped(inputs: DataFrame, candidates: DataFrame, target: int, names_at_once: int):
    """Both sides with ``part`` and ``bucket``: every input meets each part of its catalog's names once."""
    def pieces(df, size, out):
        return df.groupBy("catalog_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(size)).cast("int").alias(out))

    sizes = pieces(inputs, target, "_nb").join(pieces(candidates, names_at_once, "_np"), "catalog_id")
    # Fresh attributes on the candidate side: both sides may derive from one table.
    fresh = sizes.select(*[F.col(c).alias(c) for c in sizes.columns])
    candidates = candidates.select(*[F.col(c).alias(c) for c in candidates.columns])

    def every(n):
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    inputs = inputs.join(sizes, "catalog_id").withColumn("bucket", F.pmod(F.xxhash64("input"), F.col("_nb")).cast("int"))
    candidates = candidates.join(fresh, "catalog_id").withColumn("part", F.pmod(F.xxhash64("name"), F.col("_np")).cast("int"))
    return (inputs.withColumn("part", every("_np")).drop("_nb", "_np"),
            candidates.withColumn("bucket", every("_nb")).drop("_nb", "_np"))


_INDEXES: dict = {}


def _cached_index(group: str, names: list) -> NameIndex:
    """The candidate index of a group, reused by later tasks in the same Python worker.

    Buckets of one part of a catalog carry the same names, so a worker that scores
    several of them builds the index once.  The key includes a fingerprint of
    the names, so a changed candidate list never reuses a stale index.
    """
    key = (group, len(names), hash(tuple(names)))
    index = _INDEXES.get(key)
    if index is None:
        if len(_INDEXES) >= 4:
            _INDEXES.pop(next(iter(_INDEXES)))
        index = NameIndex(names)
        _INDEXES[key] = index
    return index


def search(inputs: DataFrame, candidates: DataFrame, k: int = 1, threshold: float | None = None,
           target: int = DEFAULT_TARGET, names_at_once: int = NAMES_AT_ONCE) -> DataFrame:
    """Best ``k`` candidates per ``(catalog_id, input)``, or all scoring >= ``threshold``.

    ``inputs`` has ``catalog_id, input``; ``candidates`` comes from
    :func:`candidates_of`.  Inputs whose group has no candidate give no row.
    """
    inputs = inputs.select("catalog_id", "input").filter(F.col("input").isNotNull()).distinct()
    inputs_b, cands_b = _grouped(inputs, candidates, target, names_at_once)

    def run(inp: pd.DataFrame, cand: pd.DataFrame) -> pd.DataFrame:
        if inp.empty or cand.empty:
            return pd.DataFrame(columns=SEARCH_SCHEMA.fieldNames())
        cand = cand.sort_values(["src_catalog", "first_pos"], kind="mergesort").reset_index(drop=True)
        names = cand["name"].tolist()
        index = _cached_index(inp["catalog_id"].iloc[0], names)
        codes = cand["product_id"].tolist()
        srcs = cand["src_catalog"].tolist()
        poss = cand["first_pos"].tolist()
        catalog_id = inp["catalog_id"].iloc[0]
        out = []
        for query in inp["input"].unique().tolist():
            if threshold is None:
                found = index.top(query, k)
            else:
                found = sorted(index.at_least(query, threshold), key=lambda e: (-e[1], e[0]))
            for rank, (pos, sc) in enumerate(found, start=1):
                out.append((catalog_id, query, rank, names[pos], codes[pos], srcs[pos], poss[pos], sc, match_score(sc)))
        return pd.DataFrame(out, columns=SEARCH_SCHEMA.fieldNames())

    # Scoring is CPU-bound but small in bytes: fix the partition count so that
    # adaptive coalescing cannot fold all groups into one task.
    spark = inputs.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    # Groups reach a task in key order, so buckets that follow each other share a part's index.
    group = ["catalog_id", "part", "bucket"]
    found = (
        inputs_b.repartition(n, *group).groupBy(*group)
        .cogroup(cands_b.repartition(n, *group).groupBy(*group))
        .applyInPandas(run, SEARCH_SCHEMA)
    )
    best_first = Window.partitionBy("catalog_id", "input").orderBy(
        F.desc("score"), F.asc_nulls_last("src_catalog"), F.asc_nulls_last("first_pos"), "rank")
    ranked = found.withColumn("rank", F.row_number().over(best_first))
    return ranked if threshold is not None else ranked.filter(F.col("rank") <= k)


def best_matches(inputs: DataFrame, candidates: DataFrame, target: int = DEFAULT_TARGET) -> DataFrame:
    """Top-1 candidate per ``(catalog_id, input)`` with exact hits resolved by equi-join.

    Ties go to the least ``(src_catalog, first_pos)``.
    """
    inputs = inputs.select("catalog_id", "input").filter(F.col("input").isNotNull()).distinct()
    exact = (
        inputs.join(candidates, (inputs.catalog_id == candidates.catalog_id) & (inputs.input == candidates.name))
        .groupBy(inputs.catalog_id, inputs.input)
        .agg(F.min_by(F.struct("name", "product_id", "src_catalog", "first_pos"),
                      F.struct("src_catalog", "first_pos")).alias("_m"))
        .select(
            "catalog_id", "input", F.lit(1).alias("rank"), F.col("_m.name").alias("matched_name"),
            "_m.product_id", "_m.src_catalog", "_m.first_pos",
            F.lit(100.0).alias("score"), F.lit(1.0).alias("match_score"),
        )
    )
    rest = inputs.join(exact.select("catalog_id", "input"), ["catalog_id", "input"], "left_anti")
    return exact.unionByName(search(rest, candidates, k=1, target=target))


def match_lines(lines: DataFrame, catalog: DataFrame, flag_below: float = 80.0,
                target: int = DEFAULT_TARGET, match_on: str = "item_name") -> DataFrame:
    """Match each line's ``match_on`` text (``item_name`` by default) to its
    ``catalog_id``'s best distinct name.

    ``lines`` needs ``doc_id, line_pos, catalog_id`` and the text column;
    ``catalog`` is :func:`distinct_catalog` output.  A null text, or a catalog
    without names, gives a null match with score 0.0, flagged for review.
    """
    inputs = lines.select("catalog_id", F.col(match_on).alias("input"))
    best = best_matches(inputs, candidates_of(catalog), target=target).select(
        "catalog_id", F.col("input").alias(match_on), "matched_name", "product_id", "score", "match_score"
    )
    joined = lines.join(best, ["catalog_id", match_on], "left")
    return joined.select(
        *[c for c in lines.columns],
        "matched_name", "product_id",
        F.coalesce("match_score", F.lit(0.0)).alias("match_score"),
        F.coalesce(F.col("score") < flag_below, F.lit(True)).alias("needs_review"),
    )


def route(match_score_col="match_score", review_at_most: float = 0.6):
    """'review' when the rounded score is at most ``review_at_most``, else 'accepted'."""
    c = F.col(match_score_col) if isinstance(match_score_col, str) else match_score_col
    return F.when(c <= review_at_most, "review").otherwise("accepted")
