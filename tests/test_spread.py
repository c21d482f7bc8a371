"""Plans and results that large documents depend on (rows made up for the test)."""

import re

from ordermill.operators import rows as R
from ordermill.plans import lines as L
from ordermill.schema import TABLE_ROWS

HEADER = ["項次", "品號", "品名", "數量", "單位", "單價", "小計"]


def _write_rows(spark, folder, cells):
    rows = [("D1", i // 3, 0, i, c) for i, c in enumerate([HEADER, *cells])]
    spark.createDataFrame(rows, TABLE_ROWS).write.parquet(f"{folder}/table_rows.parquet")


def test_rows_are_never_gathered_by_document(spark):
    rows = spark.createDataFrame([("D1", 0, 0, 0, HEADER)], TABLE_ROWS)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = R.unfold_rows(rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Only one row per page may be partitioned by document alone.
    parts = re.split(r"(?=hashpartitioning\(doc_id#\d+, \d+\))", plan)[1:]
    assert parts
    for part in parts:
        below = part.split("\n")[1]
        assert re.search(r"Aggregate\(key=\[doc_id#\d+, page_no#\d+\]", below), below


def test_rows_are_read_and_exchanged_once(spark, tmp_path):
    _write_rows(spark, tmp_path, [["1", "A000001", "白菜", "2", "斤", "30", "60"]] * 9)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = L.unfold_rows(spark, str(tmp_path))
        assert len(lines.collect()) == 9
        plan = lines._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("ReusedExchange") == 1
    # By page, by document (one row per page), and these page rows back by page.
    assert len(re.findall(r"(?<!Reused)Exchange hashpartitioning", plan)) == 3 + plan.count("ReusedExchange")


def test_order_total_with_a_huge_subtotal(spark, tmp_path):
    row = ["1", "A000001", "白菜", "2", "斤", "30"]
    _write_rows(spark, tmp_path, [[*row, "9" * 34], [*row, "60"], [*row, "約10"]])
    out = L.order_totals(spark, str(tmp_path)).first()
    assert (out.prices, out.n_lines, out.n_unparsed) == (float("9" * 34) + 60, 3, 1)
