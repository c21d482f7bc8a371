"""Jobs over page scans and stored header fields, ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordermill.operators import headers as H
from ordermill.session import work_dir
from ordermill.sinks.store import KeyedTable
from ordermill.sources import tables


def texts_outside_table(spark, base_dir):
    """Per page, the distinct texts outside its first table (where header fields live)."""
    return H.texts_outside_table(tables.page_scans(spark, base_dir))


def extract_header_fields(spark, base_dir):
    """Key-value header fields split from the texts outside the first table."""
    return H.header_fields(H.texts_outside_table(tables.page_scans(spark, base_dir)))


def merge_header_fields(spark, base_dir):
    """One value per document and key, later pages and texts winning."""
    fields = H.header_fields(H.texts_outside_table(tables.page_scans(spark, base_dir)))
    return H.merge_fields(fields, ["page_no", "text_pos"])


def header_store(spark, path: str) -> KeyedTable:
    """The durable header table: one row per (doc_id, key), newest update wins."""
    return KeyedTable(spark, path, keys=["doc_id", "key"], order=["page_no", "field_pos"])


def write_stage_with_meta(spark, base_dir):
    """Upsert every page's header fields into the header table, then apply them again.

    The second application changes nothing, as an upsert of the same updates must.
    """
    store = header_store(spark, work_dir(spark, "headers"))
    updates = H.header_updates(tables.doc_headers(spark, base_dir))
    store.merge(updates)
    store.merge(updates)
    return store.read().select("doc_id", "key", "value", "page_no")


def normalize_order_meta(spark, base_dir):
    """Customer, order date and status per document from its stored header fields."""
    headers = tables.doc_headers(spark, base_dir)
    return H.order_meta(H.merged_headers(headers), docs=headers)


def read_stage(spark, base_dir):
    """The rows stage with each document's merged header fields attached."""
    rows = tables.table_rows(spark, base_dir)
    headers = H.header_arrays(H.merged_headers(tables.doc_headers(spark, base_dir)))
    empty = F.array().cast("array<struct<key:string,value:string>>")
    return rows.join(headers, "doc_id", "left").select(
        "doc_id", "page_no", "table_no", "row_no", "cells", F.coalesce("header", empty).alias("header")
    )


def failed_recognitions(spark, base_dir):
    """Documents with recognition errors on some pages, for a re-run."""
    pages = tables.page_scans(spark, base_dir)
    per_page = pages.groupBy("doc_id", "page_no").agg(
        F.count_if(F.col("error").isNotNull()).alias("_n_err"),
        F.collect_set("error").alias("_errs"),
    )
    per_doc = per_page.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.array_sort(F.collect_list(F.when(F.col("_n_err") > 0, F.col("page_no")))).alias("failed_pages"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_errs")))).alias("errors"),
    )
    return per_doc.filter(F.size("failed_pages") > 0).select(
        "doc_id", "n_pages", "failed_pages",
        (F.size("failed_pages") == F.col("n_pages")).alias("all_failed"), "errors",
    )


# DuckDB statements of what the header and page queries return.
WRITE_STAGE_WITH_META_SQL = """
WITH u AS (
  SELECT doc_id, page_no, f.pos AS field_pos, f.kv.key AS key, f.kv.value AS value
  FROM doc_headers,
       LATERAL (SELECT unnest(fields) AS kv, generate_subscripts(fields, 1) AS pos) f)
SELECT doc_id, key, arg_max(struct_pack(v := value), (page_no, field_pos)).v AS value, arg_max(page_no, (page_no, field_pos)) AS page_no
FROM u GROUP BY doc_id, key
"""

FAILED_RECOGNITIONS_SQL = """
WITH p AS (
  SELECT doc_id, page_no, bool_or(error IS NOT NULL) AS failed FROM page_scans GROUP BY ALL)
SELECT p.doc_id, count(*) AS n_pages,
       list_sort(list(page_no) FILTER (WHERE failed)) AS failed_pages,
       bool_and(failed) AS all_failed,
       (SELECT list_sort(list(DISTINCT error)) FROM page_scans s WHERE s.doc_id = p.doc_id AND error IS NOT NULL) AS errors
FROM p GROUP BY p.doc_id HAVING bool_or(failed)
"""

_STRIP = r"regexp_replace({x}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"

TEXTS_OUTSIDE_TABLE_SQL = """
WITH t AS (
  SELECT row_number() OVER () AS rid, doc_id, page_no, texts, coalesce(tables[1].texts, []) AS first_texts
  FROM page_scans WHERE texts IS NOT NULL),
e AS (SELECT rid, unnest(texts) AS x, generate_subscripts(texts, 1) AS pos FROM t),
k AS (
  SELECT e.rid, e.x, min(e.pos) AS pos FROM e JOIN t USING (rid)
  WHERE e.x IS NOT NULL AND NOT list_contains(t.first_texts, e.x) GROUP BY e.rid, e.x)
SELECT t.doc_id, t.page_no, coalesce((SELECT list(x ORDER BY pos) FROM k WHERE k.rid = t.rid), []) AS outside
FROM t
"""

EXTRACT_HEADER_FIELDS_SQL = f"""
WITH o AS ({TEXTS_OUTSIDE_TABLE_SQL}),
e AS (SELECT doc_id, page_no, unnest(outside) AS text, generate_subscripts(outside, 1) - 1 AS text_pos FROM o)
SELECT doc_id, page_no, CAST(text_pos AS INTEGER) AS text_pos,
       {_STRIP.format(x="substr(text, 1, strpos(text, ':') - 1)")} AS key,
       {_STRIP.format(x="substr(text, strpos(text, ':') + 1)")} AS value
FROM e WHERE strpos(text, ':') > 0
"""

MERGE_HEADER_FIELDS_SQL = f"""
WITH f AS ({EXTRACT_HEADER_FIELDS_SQL})
SELECT doc_id, key, arg_max(struct_pack(v := value), (page_no, text_pos)).v AS value,
       arg_max(page_no, (page_no, text_pos)) AS page_no
FROM f GROUP BY doc_id, key
"""


def _first_present_sql(keys, strip):
    parts = []
    for k in keys:
        value = f"max(value) FILTER (WHERE key = '{k}')"
        parts.append(f"WHEN bool_or(key = '{k}') THEN {_STRIP.format(x=value) if strip else value}")
    return "CASE " + " ".join(parts) + " END"


NORMALIZE_ORDER_META_SQL = f"""
WITH m AS ({WRITE_STAGE_WITH_META_SQL}),
t AS (SELECT doc_id, {_STRIP.format(x="key")} AS key, value, page_no FROM m),
b AS (
  SELECT doc_id, key, arg_max(struct_pack(v := value), (page_no, value)).v AS value
  FROM t WHERE key IN ('請款對象', '客戶名稱', '收件者', '訂單日期', '下單日期', '狀態', '訂單狀態')
  GROUP BY doc_id, key),
w AS (
  SELECT doc_id,
         {_first_present_sql(["請款對象", "客戶名稱", "收件者"], True)} AS customer_name,
         {_first_present_sql(["訂單日期", "下單日期"], False)} AS raw_date,
         {_first_present_sql(["狀態", "訂單狀態"], True)} AS status_raw
  FROM b GROUP BY doc_id),
d AS (SELECT DISTINCT doc_id FROM doc_headers),
p AS (
  SELECT d.doc_id, w.customer_name, w.raw_date, w.status_raw,
         CASE WHEN regexp_matches(w.raw_date, '^[0-9]{{4}}-')
              THEN regexp_extract(w.raw_date, '^([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}})(\\s|$)', ['y', 'm', 'd'])
              ELSE regexp_extract(w.raw_date, '^([0-9]{{4}})/([0-9]{{1,2}})/([0-9]{{1,2}})(\\s|$)', ['y', 'm', 'd'])
         END AS ymd,
         regexp_matches(w.raw_date, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}(\\s|$)')
           OR regexp_matches(w.raw_date, '^[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}(\\s|$)') AS dated
  FROM d LEFT JOIN w USING (doc_id))
SELECT doc_id, customer_name, raw_date,
       CASE WHEN dated THEN CAST(try_strptime(ymd.y || '-' || ymd.m || '-' || ymd.d, '%Y-%m-%d') AS DATE) END AS order_date,
       CASE WHEN status_raw IN ('已完成', '處理中', '已結清') THEN 'completed'
            WHEN status_raw IN ('進行中', '待處理', '未結清') THEN 'pending' END AS status
FROM p
"""
