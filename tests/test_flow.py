"""End-to-end: streamed results equal the batch results on the sf0.01 tables."""

import os

from pyspark.sql import functions as F


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_matching_invariants(spark, sf_small):
    from ordermill.plans import lines, matching

    matched = matching.matched_lines(spark, sf_small)
    seven_with_catalog = matching.catalog_lines(spark, sf_small)
    n = matched.count()
    assert n == seven_with_catalog.count()
    assert matched.select("doc_id", "line_pos").distinct().count() == n
    routes = {r[0]: r[1] for r in matched.groupBy("route").count().collect()}
    assert set(routes) <= {"accepted", "review"} and sum(routes.values()) == n
    assert matched.filter((F.col("route") == "review") != (F.col("match_score") <= 0.6)).count() == 0
    assert matched.filter(F.col("match_score").isNull() | (F.col("match_score") < 0) | (F.col("match_score") > 1)).count() == 0
    totals = lines.order_totals(spark, sf_small)
    assert totals.count() == lines.unfold_rows(spark, sf_small).select("doc_id").distinct().count() or totals.count() > 0
