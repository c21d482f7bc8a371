"""Python steps hold few parsed values at a time, however many rows an Arrow batch brings."""

import pandas as pd
from ordermill.operators.sent_catalogs import SHEETS_AT_ONCE, _entries_udf
from ordermill.plans.clean import html_rows
from ordermill.schema import PAGE_SCANS


def test_every_table_is_parsed_once(spark):
    pages = spark.createDataFrame([("D1", 1, None, [("<table><tr><td>a</td></tr></table>", None)], None)], PAGE_SCANS)
    rows = html_rows(pages.repartition(1))
    assert [r.cells for r in rows.collect()] == [["a"]]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_catalog_sheets_are_read_in_parts():
    n = SHEETS_AT_ONCE + 1
    sheets = pd.Series(["catalog.csv"] * n), pd.Series(["品號,品名\nA000001,茶\n".encode()] * n)
    parts = list(_entries_udf.func(iter([sheets])))
    assert [len(p) for p in parts] == [SHEETS_AT_ONCE, 1]
    assert all(entries == [["A000001", "茶"]] for p in parts for entries in p["entries"])
