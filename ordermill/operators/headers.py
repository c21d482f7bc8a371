"""Header fields of orders: texts outside the first table, key-value fields, merges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.text import split_first, strip_ws

#: Header keys read as customer, order date and status, in priority order.
CUSTOMER_KEYS = ["請款對象", "客戶名稱", "收件者"]
DATE_KEYS = ["訂單日期", "下單日期"]
STATUS_KEYS = ["狀態", "訂單狀態"]
#: Status values meaning completed, and meaning pending ('處理中' counts as completed).
COMPLETED_STATUSES = ["已完成", "處理中", "已結清"]
PENDING_STATUSES = ["進行中", "待處理", "未結清"]


def texts_outside_table(pages: DataFrame) -> DataFrame:
    """Distinct non-null page texts not among the first table's texts, first-occurrence order."""
    first_table = F.coalesce(F.get(F.col("tables"), 0).getField("texts"), F.array().cast("array<string>"))
    outside = F.filter(F.array_except(F.col("texts"), first_table), lambda x: x.isNotNull())
    return pages.filter(F.col("texts").isNotNull()).select("doc_id", "page_no", outside.alias("outside"))


def header_fields(outside: DataFrame, separator: str = ":") -> DataFrame:
    """One row per outside text containing ``separator``: key and value around its first occurrence."""
    exploded = outside.select("doc_id", "page_no", F.posexplode("outside").alias("text_pos", "text"))
    key, value = split_first(F.col("text"), separator)
    return exploded.filter(F.col("text").contains(separator)).select(
        "doc_id", "page_no", F.col("text_pos").cast("int").alias("text_pos"), key.alias("key"), value.alias("value")
    )


def merge_fields(fields: DataFrame, order: list[str]) -> DataFrame:
    """One row per (doc_id, key): the value of the greatest ``order`` row, with its page."""
    return fields.groupBy("doc_id", "key").agg(
        F.max_by(F.struct("value", "page_no"), F.struct(*order)).alias("_w")
    ).select("doc_id", "key", F.col("_w.value").alias("value"), F.col("_w.page_no").alias("page_no"))


def header_updates(doc_headers: DataFrame) -> DataFrame:
    """doc_headers rows as updates ``(doc_id, page_no, field_pos, key, value)``."""
    return doc_headers.select(
        "doc_id", "page_no", F.posexplode("fields").alias("field_pos", "_f")
    ).select("doc_id", "page_no", F.col("field_pos").cast("int").alias("field_pos"),
             F.col("_f.key").alias("key"), F.col("_f.value").alias("value"))


def merged_headers(doc_headers: DataFrame) -> DataFrame:
    """Header fields after applying every page in order; later entries win, keys exact."""
    return merge_fields(header_updates(doc_headers), ["page_no", "field_pos"])


def _first_present(keys: list[str], wide: dict) -> Column:
    return F.coalesce(*[wide[k] for k in keys])


def parse_date(raw: Column) -> Column:
    """The date that a text begins with, as year-month-day or year/month/day; else null."""
    pattern = r"\A([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})(?:\s|\z)"
    y = F.regexp_extract(raw, pattern, 1)
    m = F.regexp_extract(raw, pattern, 3)
    d = F.regexp_extract(raw, pattern, 4)
    text = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when(raw.rlike(pattern), F.try_to_date(text, "yyyy-MM-dd"))


def order_meta(merged: DataFrame, docs: DataFrame | None = None) -> DataFrame:
    """Customer, raw and parsed order date, and status per document from merged fields.

    ``merged`` has ``doc_id, key, value, page_no``.  Keys are trimmed first; if
    several raw keys trim alike, the one from the greatest page wins.  With
    ``docs`` (a ``doc_id`` column) every listed document gets a row, null
    fields where it has none.
    """
    wanted = CUSTOMER_KEYS + DATE_KEYS + STATUS_KEYS
    trimmed = merged.select("doc_id", strip_ws("key").alias("key"), "value", "page_no").filter(F.col("key").isin(wanted))
    best = trimmed.groupBy("doc_id", "key").agg(F.max_by("value", F.struct("page_no", "value")).alias("value"))
    wide_rows = best.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("_m"))
    fields = {k: F.col("_m").getItem(k) for k in wanted}
    has = {k: F.map_contains_key(F.col("_m"), k) for k in wanted}

    def first_key(keys):
        expr = F.lit(None).cast("string")
        for k in reversed(keys):
            expr = F.when(has[k], fields[k]).otherwise(expr)
        return expr

    raw_date = first_key(DATE_KEYS)
    status_raw = strip_ws(first_key(STATUS_KEYS))
    status = (
        F.when(status_raw.isin(COMPLETED_STATUSES), "completed")
        .when(status_raw.isin(PENDING_STATUSES), "pending")
    )
    if docs is not None:
        wide_rows = docs.select("doc_id").distinct().join(wide_rows, "doc_id", "left")
    return wide_rows.select(
        "doc_id",
        strip_ws(first_key(CUSTOMER_KEYS)).alias("customer_name"),
        raw_date.alias("raw_date"),
        parse_date(raw_date).alias("order_date"),
        status.alias("status"),
    )


def header_arrays(merged: DataFrame) -> DataFrame:
    """Per document, its merged fields as ``array<struct<key, value>>`` sorted by key."""
    return merged.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("key", "value"))).alias("header")
    )
