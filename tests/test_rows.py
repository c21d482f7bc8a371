"""Row classes, splitting and numbering on hand-made rows (made up for the test)."""

from pyspark.sql import functions as F

from ordermill.operators import rows as R
from ordermill.schema import TABLE_ROWS

HEADER = ["項次", "品號", "品名", "數量", "單位", "單價", "小計"]


def _lines(spark, cells_list, doc="D1"):
    data = [(doc, 0, 0, i, c) for i, c in enumerate([HEADER] + cells_list)]
    rows = spark.createDataFrame(data, TABLE_ROWS)
    return R.classify_rows(R.unfold_rows(rows))


def test_row_classes(spark):
    cases = [
        (["1", "A000001", "白菜", "2", "斤", "30", "60"], "valid"),
        (["1", "A000001", "白菜", "2", "", "30", "60"], "valid"),
        (["1", "A000001", "白菜", None, "斤", "30", "60"], "missing"),
        (["1", "A000001", "白菜", "", "斤", "30", "60"], "misaligned"),
        (["1", "白菜", "A000001", "2", "斤", "30", "60"], "misaligned"),
        (["1", "A000001", "cabbage", "2", "kg", "30", "60"], "misaligned"),
        (["1", "A000001", "白菜", "2", "斤", "30"], "rejected"),
        (["1", "A000001", "白菜", "2", "斤", "30", "60", "x"], "rejected"),
    ]
    out = _lines(spark, [c for c, _ in cases]).orderBy("line_pos").select("row_class").collect()
    assert [r[0] for r in out] == [want for _, want in cases]


def test_merged_row_is_split_and_numbered(spark):
    cells = [
        ["3", "A000001B000002", "白菜 豆干", "2 5", "斤", "30 10", "60 50"],
        ["4", "A000001", "白菜 大", "2", "斤", "30", "60"],
        [None] * 7,
    ]
    out = _lines(spark, cells).orderBy("line_pos").collect()
    assert [(r.line_pos, r.item_no, r.item_code, r.unit) for r in out] == [
        (0, "3-1", "A000001", "斤"), (1, "3-2", "B000002", ""), (2, "4", "A000001", "斤"),
    ]
    assert out[2].item_name == "白菜 大"


def test_repeated_first_row_drops_one_copy(spark):
    data = [("D", 0, 0, 0, HEADER), ("D", 0, 0, 0, HEADER), ("D", 0, 0, 1, ["1", "A000001", "白菜", "2", "斤", "30", "60"])]
    rows = spark.createDataFrame(data, TABLE_ROWS)
    assert R.standardize_header(rows).count() == 2


def test_numbering_spans_pages(spark):
    data = [("D", p, 0, r, ["1", "A000001", "白菜", "2", "斤", "30", "60"]) for p in (2, 0, 1) for r in range(3)]
    lines = R.unfold_rows(spark.createDataFrame(data, TABLE_ROWS))
    got = [(r.page_no, r.row_no, r.line_pos) for r in lines.orderBy("line_pos").collect()]
    assert [g[2] for g in got] == list(range(8))
    assert got[0][:2] == (0, 1) and got[-1][:2] == (2, 2)


def test_narrow_document_keeps_first_row(spark):
    data = [("N", 0, 0, 0, ["a", "b"]), ("N", 0, 0, 1, ["c", "d"])]
    rows = spark.createDataFrame(data, TABLE_ROWS)
    out = R.standardize_header(rows)
    assert out.count() == 2 and out.filter(F.col("width") == 2).count() == 2
