"""Raw sources: uploaded files in a landing folder, and catalog sheets.

Both read through Spark's ``binaryFile`` source, so every file is one row
and files are spread over tasks; per-file parsing (CSV, spreadsheet XML) is a
small Python helper inside ``mapInPandas``.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.operators.intake import document_name

#: Content types assumed from a file's extension when none is declared.
EXTENSION_TYPES = {"pdf": "application/pdf", "png": "image/png", "jpg": "image/jpeg", "jpeg": "image/jpeg"}

#: Header labels of the code and name columns in catalog sheets.
CODE_HEADERS = ["品號", "product_id", "code"]
NAME_HEADERS = ["品名", "name", "item"]


def scan_documents(spark: SparkSession, landing_dir: str, file_glob: str = "*",
                   catalog_id: str | None = None) -> DataFrame:
    """Uploaded files under ``landing_dir`` as upload rows (the ``po_files`` shape).

    ``doc_id`` is the file's base name up to its first dot, ``received_at``
    the file's modification time, the content type follows the extension,
    and ``upload_id`` is a stable hash of path and time.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        .option("pathGlobFilter", file_glob).load(landing_dir)
    )
    name, suffix = document_name(F.col("path"))
    types = F.create_map(*[x for k, v in EXTENSION_TYPES.items() for x in (F.lit(k), F.lit(v))])
    return files.select(
        F.abs(F.xxhash64("path", "modificationTime")).alias("upload_id"),
        name.alias("doc_id"),
        F.lit(catalog_id).cast("string").alias("catalog_id"),
        "path",
        types[F.lower(suffix)].alias("content_type"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("received_at"),
        "content",
    )


_SHEET = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _cell_ref_col(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _rich_text(node) -> str:
    """Text of a shared or inline string, without its reading aids."""
    return "".join(t.text or "" for t in node.findall("m:t", _SHEET) + node.findall("m:r/m:t", _SHEET))


def _first_tab(book: zipfile.ZipFile) -> str:
    """Name of the part that holds the workbook's first tab; parts may be stored in another order."""
    if "xl/workbook.xml" not in book.namelist():
        return min(n for n in book.namelist() if re.fullmatch(r"xl/worksheets/sheet\d+\.xml", n))
    tab = ElementTree.fromstring(book.read("xl/workbook.xml")).find("m:sheets/m:sheet", _SHEET).get(_RELATION)
    links = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    target = next(link.get("Target") for link in links if link.get("Id") == tab)
    return target[1:] if target.startswith("/") else f"xl/{target}"


def sheet_rows(data: bytes, kind: str) -> list[list[str | None]]:
    """Rows of a CSV file or of the first tab of an .xlsx workbook, as text; empty cells are null."""
    if kind == "csv":
        text = data.decode("utf-8-sig")
        return [[c if c != "" else None for c in row] for row in csv.reader(io.StringIO(text, newline=""))]
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_rich_text(si) for si in ElementTree.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _SHEET)]
        root = ElementTree.fromstring(z.read(_first_tab(z)))
    rows = []
    for row in root.iterfind("m:sheetData/m:row", _SHEET):
        values: dict[int, str | None] = {}
        at = -1
        for c in row.findall("m:c", _SHEET):
            at = _cell_ref_col(c.get("r")) if c.get("r") else at + 1
            v = c.find("m:v", _SHEET)
            if c.get("t") == "inlineStr":
                value = "".join(_rich_text(s) for s in c.findall("m:is", _SHEET))
            elif c.get("t") == "s" and v is not None:
                value = shared[int(v.text)]
            else:
                value = v.text if v is not None else None
            values[at] = value or None
        rows.append([values.get(i) for i in range(max(values, default=-1) + 1)])
    return rows


CATALOG_FILE = T.StructType([
    T.StructField("catalog_id", T.StringType()),
    T.StructField("catalog_pos", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("name", T.StringType()),
])


def read_catalogs(spark: SparkSession, folder: str, file_glob: str = "*") -> DataFrame:
    """Catalog sheets (.csv or .xlsx) in ``folder`` as catalog rows with their sheet order.

    The catalog id is the file's base name; the header row names the code and
    name columns; ``catalog_pos`` is the 0-based data row of the sheet.  Names
    are kept as text, numeric-looking ones included.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        .option("pathGlobFilter", file_glob).load(folder).select("path", "content")
    )

    def parse(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                base = path.rstrip("/").rsplit("/", 1)[-1]
                kind = "xlsx" if base.lower().endswith(".xlsx") else "csv"
                rows = sheet_rows(bytes(content), kind)
                if not rows:
                    continue
                header = [(h or "").strip().lower() for h in rows[0]]
                code_at = next((header.index(h.lower()) for h in CODE_HEADERS if h.lower() in header), None)
                name_at = next((header.index(h.lower()) for h in NAME_HEADERS if h.lower() in header), None)
                catalog_id = base.split(".", 1)[0]
                for pos, row in enumerate(rows[1:]):
                    code = row[code_at] if code_at is not None and code_at < len(row) else None
                    name = row[name_at] if name_at is not None and name_at < len(row) else None
                    out.append((catalog_id, pos, code, name))
            yield pd.DataFrame(out, columns=CATALOG_FILE.fieldNames())

    return files.mapInPandas(parse, CATALOG_FILE)

