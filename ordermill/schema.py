"""Declared schemas of the landing tables and of the line stage."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

PO_FILES = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("doc_id", T.StringType()),
    T.StructField("catalog_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

TABLE_ROWS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("table_no", T.IntegerType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

KEY_VALUE = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])

DOC_HEADERS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fields", T.ArrayType(KEY_VALUE)),
])

PAGE_TABLE = T.StructType([
    T.StructField("html", T.StringType()),
    T.StructField("texts", T.ArrayType(T.StringType())),
])

PAGE_SCANS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("texts", T.ArrayType(T.StringType())),
    T.StructField("tables", T.ArrayType(PAGE_TABLE)),
    T.StructField("error", T.StringType()),
])

OCR_TEXTS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("text_pos", T.IntegerType()),
    T.StructField("raw", T.StringType()),
])

MODEL_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("doc_id", T.StringType()),
    T.StructField("line_pos", T.IntegerType()),
    T.StructField("task", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("prompt_hash", T.StringType()),
    T.StructField("reply", T.StringType()),
    T.StructField("replied_at", T.TimestampType()),
])

CATALOG_ROWS = T.StructType([
    T.StructField("catalog_id", T.StringType()),
    T.StructField("catalog_pos", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("name", T.StringType()),
])

NAME_SYNONYMS = T.StructType([
    T.StructField("alias", T.StringType()),
    T.StructField("canonical", T.StringType()),
    T.StructField("kind", T.StringType()),
])

WORD_BOXES = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("blocks", T.ArrayType(T.StructType([T.StructField("paragraphs", T.ArrayType(T.StructType([
        T.StructField("words", T.ArrayType(T.StructType([
            T.StructField("symbols", T.ArrayType(T.StringType())),
            T.StructField("vertices", T.ArrayType(T.StructType([
                T.StructField("x", T.IntegerType()), T.StructField("y", T.IntegerType())]))),
        ]))),
    ])))]))),
])

REVIEW_DECISIONS = T.StructType([
    T.StructField("decision_id", T.LongType()),
    T.StructField("catalog_id", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("decided_at", T.TimestampType()),
])

CATALOG_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("doc_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

TABLES = {
    "po_files": PO_FILES,
    "table_rows": TABLE_ROWS,
    "doc_headers": DOC_HEADERS,
    "page_scans": PAGE_SCANS,
    "ocr_texts": OCR_TEXTS,
    "model_replies": MODEL_REPLIES,
    "catalog_rows": CATALOG_ROWS,
    "name_synonyms": NAME_SYNONYMS,
    "order_files": PO_FILES,
    "review_decisions": REVIEW_DECISIONS,
    "word_boxes": WORD_BOXES,
    "catalog_files": CATALOG_FILES,
}

#: The seven line columns, in standard order.
LINE_COLUMNS = ["item_no", "item_code", "item_name", "quantity", "unit", "unit_price", "price"]
AMOUNT_COLUMNS = ["quantity", "unit_price", "price"]

ITEM = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("matched_name", T.StringType()),
    T.StructField("original_input", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("match_score", T.DoubleType()),
])


@dataclass(frozen=True)
class LineSchema:
    """Column templates of the seven line columns (Java regular expressions).

    A non-null value passes when it matches the template; null passes every
    template.  ``unit_max_len`` bounds the unit length instead of a pattern.
    """

    item_no: str = r"\A\p{Nd}{1,4}\z"
    item_code: str = r"\p{L}"
    item_name: str = r"[\x{4e00}-\x{9fff}]"
    amount: str = r"\A\p{Nd}*\.?\p{Nd}*\z"
    unit_max_len: int = 4


DEFAULT_LINE_SCHEMA = LineSchema()
