"""Catalog sheets that customers send along with an order."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.sources.files import sheet_rows

#: Labels of the columns that a sheet needs: product code and name.
CODE_LABEL, NAME_LABEL = "品號", "品名"

SHEET = T.StructType([
    T.StructField("fault", T.StringType()),
    T.StructField("entries", T.ArrayType(T.ArrayType(T.StringType()))),
])


def _entries(name: str | None, content: bytes | None) -> dict:
    kind = (name or "").lower().rpartition(".")[2]
    if kind not in ("csv", "xlsx"):
        return {"fault": "file type", "entries": None}
    try:
        labels, *rows = sheet_rows(bytes(content or b""), kind) or [[]]
    except Exception as error:  # a damaged sheet is reported instead of failing the job
        return {"fault": f"unreadable: {type(error).__name__}", "entries": None}
    if CODE_LABEL not in labels or NAME_LABEL not in labels:
        return {"fault": "no code or name column", "entries": None}
    at = labels.index(CODE_LABEL), labels.index(NAME_LABEL)
    return {"fault": None, "entries": [[row[i] if i < len(row) else None for i in at] for row in rows]}


#: Sheets whose rows are held in Python at a time; an Arrow batch may bring thousands.
SHEETS_AT_ONCE = 32


@F.pandas_udf(SHEET)
def _entries_udf(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for names, contents in batches:
        for start in range(0, len(names), SHEETS_AT_ONCE):
            files = slice(start, start + SHEETS_AT_ONCE)
            yield pd.DataFrame([_entries(n, c) for n, c in zip(names.iloc[files], contents.iloc[files])], columns=SHEET.fieldNames())


def read_sheets(files: DataFrame) -> DataFrame:
    """``file_id, doc_id, name, sent_at, fault, entries`` of catalog files.

    ``entries`` holds the sheet's (code, name) rows in order.  It is null for a file that
    can't be used, and ``fault`` tells why.
    """
    return files.withColumn("_sheet", _entries_udf("name", "content")).select(
        "file_id", "doc_id", "name", "sent_at", "_sheet.fault", "_sheet.entries")


def use_sent_catalogs(docs: DataFrame, catalog_rows: DataFrame, sheets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(documents, catalog rows) in which a document's latest usable sheet is its catalog.

    Documents gain ``catalog_file``, the sheet's ``file_id`` or null.  Catalog ids get a
    prefix on both sides, so that a sheet never takes the name of a stored catalog.
    """
    latest = sheets.filter("fault IS NULL").groupBy("doc_id").agg(
        F.max_by("file_id", F.struct("sent_at", "file_id")).alias("catalog_file"))
    sheet_id = F.when(F.col("catalog_file").isNotNull(), F.concat(F.lit("sheet:"), "doc_id"))
    stored_id = F.concat(F.lit("stored:"), "catalog_id")
    catalogued = docs.join(latest, "doc_id", "left").withColumn("catalog_id", F.coalesce(sheet_id, stored_id))
    used = catalogued.filter("catalog_file IS NOT NULL").select("doc_id", F.col("catalog_file").alias("file_id"), "catalog_id")
    sent = sheets.join(used, ["doc_id", "file_id"]).select("catalog_id", F.posexplode("entries").alias("catalog_pos", "_entry")).select(
        "catalog_id", F.col("catalog_pos").cast("long").alias("catalog_pos"),
        F.get("_entry", F.lit(0)).alias("product_id"), F.get("_entry", F.lit(1)).alias("name"))
    return catalogued, catalog_rows.withColumn("catalog_id", stored_id).unionByName(sent)
