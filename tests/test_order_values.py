"""Cleaning, matching and assembling one order whose rows show every kind of fault (made up for the test)."""

import datetime as dt
import json

import pytest

from ordermill import schema as S
from ordermill.plans import clean, lines, matching

HEADER = ["項次", "品號", "品名", "數量", "單位", "單價", "小計"]
ROWS = [
    HEADER,
    ["1", "A000001", "白菜", "2", "斤", "30", "60"],
    ["2", "豆干", "A000002", "5", "包", "10", "50"],  # code and name swapped
    ["3", "A000001", "白菜", "4", "斤", "25", None],
    ["4", "A000002", None, "1", "包", "10", "10"],
    ["5", "A000001", "白菜", "1", "斤", "30"],  # too narrow
    ["6", "A000001A000002", "白菜 豆干", "1 2", "斤 包", "30 10", "30 20"],  # two lines in one
    ["7", "A000001", "白菜", "約十", "斤", "30", "60"],
    ["8", "A000001", "白菜", None, "斤", "0", "60"],
]


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    upload = (1, "D1", "C1", "/in/D1.pdf", "application/pdf", 6, dt.datetime(2025, 1, 2), b"%PDF-1")
    content = {
        "table_rows": [("D1", i // 4, 0, i, cells) for i, cells in enumerate(ROWS)],
        "po_files": [upload],
        "catalog_rows": [("C1", 0, "A000001", "白菜"), ("C1", 1, "A000002", "豆干"), ("C2", 0, "A000002", "蔥")],
        "doc_headers": [("D1", 0, [("客戶名稱", "王記")])],
    }
    for name, rows in content.items():
        spark.createDataFrame(rows, S.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_clean_lines_hold_repaired_values(spark, landing):
    got = clean.clean_table_lines(spark, landing).orderBy("line_pos").collect()
    columns = ["line_pos", "row_class", "item_code", "item_name", "quantity", "unit", "unit_price", "price",
               "quantity_parsed", "price_parsed", "repair_status"]
    assert [tuple(r[c] for c in columns) for r in got] == [
        (0, "valid", "A000001", "白菜", 2.0, "斤", 30.0, 60.0, True, True, None),
        (1, "misaligned", "A000002", "豆干", 5.0, "包", 10.0, 50.0, True, True, "realigned"),
        (2, "missing", "A000001", "白菜", 4.0, "斤", 25.0, 100.0, True, True, "filled"),
        (3, "missing", "A000002", "豆干", 1.0, "包", 10.0, 10.0, True, True, "filled"),
        (5, "misaligned", "A000001", "白菜", 1.0, "斤", 30.0, 30.0, True, True, "kept"),
        (6, "misaligned", "A000002", "豆干", 2.0, "包", 10.0, 20.0, True, True, "kept"),
        (7, "misaligned", "A000001", "白菜", 2.0, "斤", 30.0, 60.0, True, True, "filled"),
        (8, "missing", "A000001", "白菜", 0.0, "斤", 0.0, 60.0, False, True, None),
    ]


def test_filled_columns_are_named(spark, landing):
    got = {r.line_pos: r.filled_columns for r in clean.fill_missing(spark, landing).collect()}
    assert got == {1: [], 2: ["price"], 3: ["item_name"], 5: [], 6: [], 7: ["quantity"], 8: []}


def test_missing_cells_count_in_narrow_rows_too(spark, landing):
    got = {r.row_no for r in lines.row_has_missing(spark, landing).collect() if r.has_missing}
    assert got == {3, 4, 8}


def test_amounts_default_to_zero_with_flags(spark, landing):
    got = {r.line_pos: tuple(r)[2:] for r in lines.coerce_cells(spark, landing).collect()}
    assert got[0] == (2.0, 30.0, 60.0, True, True)
    assert got[2] == (4.0, 25.0, 0.0, True, False)
    assert got[7] == (0.0, 30.0, 60.0, False, True)


ITEMS = [  # route, product_id, matched_name, original_input, quantity, match_score
    ("accepted", "A000001", "白菜", "白菜", 2.0, 1.0), ("review", "A000001", "白菜", "A000002", 5.0, 0.0),
    ("accepted", "A000001", "白菜", "白菜", 4.0, 1.0), ("review", None, None, None, 1.0, 0.0),
    ("accepted", "A000001", "白菜", "白菜", 1.0, 1.0), ("accepted", "A000002", "豆干", "豆干", 2.0, 1.0),
    ("accepted", "A000001", "白菜", "白菜", 0.0, 1.0), ("accepted", "A000001", "白菜", "白菜", 0.0, 1.0),
]


def test_items_have_a_route_and_their_line_number(spark, landing):
    got = matching.explode_items(spark, landing).orderBy("idx").collect()
    assert [r.idx for r in got] == [0, 1, 2, 3, 5, 6, 7, 8]
    assert [tuple(r)[2:] for r in got] == ITEMS
    assert [tuple(r)[:1] + (r.review_status,) for r in matching.order_review_status(spark, landing).collect()] == [("D1", "partial")]
