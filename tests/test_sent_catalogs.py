"""Catalog sheets sent with orders (sheets and documents made up for the test)."""

import datetime as dt
import io
import zipfile

from ordermill.operators import sent_catalogs as SC
from ordermill.schema import CATALOG_FILES, CATALOG_ROWS

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _workbook(tabs):
    """A workbook whose tabs are stored in reverse: sheet1.xml holds the last one."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        names = [f"worksheets/sheet{len(tabs) - i}.xml" for i in range(len(tabs))]
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets>' + "".join(
            f'<sheet name="t{i}" sheetId="{i + 1}" r:id="rId{i}"/>' for i in range(len(tabs))) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", "<Relationships>" + "".join(
            f'<Relationship Id="rId{i}" Target="{n}"/>' for i, n in enumerate(names)) + "</Relationships>")
        for name, rows in zip(names, tabs):
            body = "".join(f'<row r="{r}">' + "".join(
                f'<c r="{chr(65 + c)}{r}"><v>{v}</v></c>' if isinstance(v, int) else
                f'<c r="{chr(65 + c)}{r}" t="inlineStr"><is><r><t>{v}</t></r><rPh><t>x</t></rPh></is></c>'
                for c, v in enumerate(row) if v is not None) + "</row>" for r, row in enumerate(rows, start=1))
            z.writestr(f"xl/{name}", f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')
    return out.getvalue()


BOOK = _workbook([[["單位", "品名", "品號"], ["斤", " 白菜", "A000001"], ["斤", 123], ["斤", None, "A000003"]],
                  [["品號", "品名"], ["Z000001", "舊品"]]])
FILES = [
    (1, "D1", "a.XLSX", 1, BOOK),
    (2, "D1", "cut.xlsx", 5, BOOK[:200]),
    (3, "D2", "old.csv", 1, "品號,品名\nB000001,豆干\n".encode()),
    (4, "D2", "new.CSV", 2, '品名,品號\r\n"豆干, 大",B000002\r\n,\r\n'.encode("utf-8-sig")),
    (5, "D2", "unnamed.csv", 3, "品號,單位\nB000001,斤\n".encode()),
    (6, "D3", "list.txt", 3, b"x"),
    (7, "D3", None, 3, None),
    (8, "D3", "empty.csv", None, b""),
    (9, "D3", "latin.csv", 3, "品號,品名\n".encode("big5")),
]


def _sheets(spark, files=FILES):
    rows = [(i, d, n, t and dt.datetime(2025, 1, t), c) for i, d, n, t, c in files]
    return SC.read_sheets(spark.createDataFrame(rows, CATALOG_FILES))


def test_sheets_are_read_by_their_labels(spark):
    got = {r.file_id: r for r in _sheets(spark).collect()}
    assert [i for i, r in sorted(got.items()) if r.fault is None] == [1, 3, 4]
    assert all((r.entries is None) == (r.fault is not None) for r in got.values())
    assert got[1].entries == [["A000001", " 白菜"], [None, "123"], ["A000003", None]]
    assert got[4].entries == [["B000002", "豆干, 大"], [None, None]]


def test_the_latest_usable_sheet_is_the_only_catalog(spark):
    docs = spark.createDataFrame([("D1", "C1"), ("D2", None), ("D3", "C1"), ("D4", None)], "doc_id string, catalog_id string")
    stored = spark.createDataFrame([("C1", 0, "C000001", "蔥")], CATALOG_ROWS)
    catalogued, rows = SC.use_sent_catalogs(docs, stored, _sheets(spark, FILES + FILES[3:4]))
    used = {r.doc_id: (r.catalog_id, r.catalog_file) for r in catalogued.collect()}
    assert {d: f for d, (_, f) in used.items()} == {"D1": 1, "D2": 4, "D3": None, "D4": None}
    names = {d: sorted({(r.catalog_pos, r.product_id, r.name) for r in rows.collect() if r.catalog_id == c}) for d, (c, _) in used.items()}
    assert names["D1"] == [(0, "A000001", " 白菜"), (1, None, "123"), (2, "A000003", None)]
    assert names["D2"] == [(0, "B000002", "豆干, 大"), (1, None, None)]
    assert names["D3"] == [(0, "C000001", "蔥")] and names["D4"] == []
