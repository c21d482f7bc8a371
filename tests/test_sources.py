"""Raw-file sources on files written by the test (contents made up for the test)."""

import os
import tempfile
import zipfile

from ordermill.sources.files import read_catalogs, scan_documents, sheet_rows


def _xlsx(path, rows):
    shared = sorted({c for r in rows for c in r if c is not None})
    idx = {s: i for i, s in enumerate(shared)}
    cells = []
    for r, row in enumerate(rows, start=1):
        cs = "".join(
            f'<c r="{chr(65 + c)}{r}" t="s"><v>{idx[v]}</v></c>' for c, v in enumerate(row) if v is not None
        )
        cells.append(f'<row r="{r}">{cs}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>" + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{''.join(cells)}</sheetData></worksheet>")


def test_catalog_sheets_keep_row_order(spark):
    folder = tempfile.mkdtemp(prefix="catalogs-")
    with open(os.path.join(folder, "CAT-A.csv"), "w", encoding="utf-8-sig") as f:
        f.write("品號,品名\nA000001,白菜\nA000002,\"豆干, 大\"\n,123\nA000004,\n")
    _xlsx(os.path.join(folder, "CAT-B.xlsx"), [["品名", "品號"], ["紅蘿蔔", "B000001"], ["白菜", None]])
    rows = sorted(tuple(r) for r in read_catalogs(spark, folder).collect())
    assert rows == [
        ("CAT-A", 0, "A000001", "白菜"), ("CAT-A", 1, "A000002", "豆干, 大"), ("CAT-A", 2, None, "123"),
        ("CAT-A", 3, "A000004", None), ("CAT-B", 0, "B000001", "紅蘿蔔"), ("CAT-B", 1, None, "白菜"),
    ]
    assert sheet_rows("a,b\n1,\n".encode(), "csv") == [["a", "b"], ["1", None]]


def test_scan_documents_builds_upload_rows(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(os.path.join(folder, "2025", "01"))
    for name, body in [("PO-1.v2.pdf", b"%PDF-1.4 x"), ("po_2.JPG", b"\xff\xd8\xff x"), ("notes.docx", b"x")]:
        with open(os.path.join(folder, "2025", "01", name), "wb") as f:
            f.write(body)
    rows = {r.doc_id: r for r in scan_documents(spark, folder, catalog_id="CAT-A").collect()}
    assert set(rows) == {"PO-1", "po_2", "notes"}
    assert rows["PO-1"].content_type == "application/pdf" and rows["po_2"].content_type == "image/jpeg"
    assert rows["notes"].content_type is None and rows["PO-1"].size_bytes == 10
    assert len({r.upload_id for r in rows.values()}) == 3
