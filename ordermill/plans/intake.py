"""Jobs over the landing uploads, ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordermill.operators import intake as I
from ordermill.session import work_dir
from ordermill.sources import tables


def admit_documents(spark, base_dir):
    """For every upload: admitted or not by content type and path, with the reason."""
    return I.admission(tables.po_files(spark, base_dir)).select("upload_id", "doc_id", "admitted", "reject_reason")


def route_documents(spark, base_dir):
    """For every upload: the PDF branch, the image branch or unknown, from its path."""
    return I.with_mode(tables.po_files(spark, base_dir)).select("upload_id", "doc_id", "mode")


def document_name(spark, base_dir):
    """For every upload: the output base name and suffix of its landing path."""
    name, suffix = I.document_name(F.col("path"))
    return tables.po_files(spark, base_dir).select("upload_id", name.alias("doc_name"), suffix.alias("suffix"))


def dedupe_uploads(spark, base_dir):
    """Per document: the upload that counts, arrival span, copies and distinct contents."""
    return I.dedupe(tables.po_files(spark, base_dir))


def documents(spark, base_dir):
    """ingest_po_files rows, computed lazily (no tables written)."""
    return I.ingest(tables.po_files(spark, base_dir))


def write_ingest(uploads, out_dir: str):
    """Write the document table, the admitted documents and the quarantine under ``out_dir``."""
    docs = I.ingest(uploads)
    docs.write.mode("errorifexists").parquet(f"{out_dir}/documents")
    stored = uploads.sparkSession.read.parquet(f"{out_dir}/documents")
    stored.filter("admitted").write.mode("errorifexists").parquet(f"{out_dir}/admitted_documents")
    I.upload_rejections(uploads).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return stored


def ingest_po_files(spark, base_dir):
    """Admit and route the latest upload of every document; write documents and quarantine."""
    out = work_dir(spark, "ingest")
    return write_ingest(tables.po_files(spark, base_dir), out)


# DuckDB statements (tables as views) of what the intake queries return.
_NOT_BLANK = r"coalesce(regexp_matches(path, '[^\s\pZ]'), false)"
_TYPE_OK = "coalesce(content_type IN ('application/pdf', 'image/png', 'image/jpeg', 'image/jpg'), false)"
_MODE = ("CASE WHEN path LIKE '%pdf%' THEN 'pdf' WHEN path LIKE '%jpg%' OR path LIKE '%png%' "
         "OR path LIKE '%jpeg%' THEN 'img' ELSE 'unknown' END")

ADMIT_DOCUMENTS_SQL = f"""
SELECT upload_id, doc_id,
       {_NOT_BLANK} AND {_TYPE_OK} AS admitted,
       CASE WHEN NOT {_NOT_BLANK} THEN 'missing_path'
            WHEN NOT {_TYPE_OK} THEN 'bad_content_type' END AS reject_reason
FROM po_files
"""

ROUTE_DOCUMENTS_SQL = f"SELECT upload_id, doc_id, {_MODE} AS mode FROM po_files"

DOCUMENT_NAME_SQL = r"""
WITH b AS (
  SELECT upload_id,
         regexp_extract(regexp_replace(path, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '[^/]*$') AS base
  FROM po_files)
SELECT upload_id,
       CASE WHEN base IS NULL THEN NULL ELSE split_part(base, '.', 1) END AS doc_name,
       CASE WHEN base IS NULL THEN NULL WHEN strpos(base, '.') = 0 THEN ''
            ELSE regexp_extract(base, '[^.]*$') END AS suffix
FROM b
"""

DEDUPE_UPLOADS_SQL = """
SELECT doc_id,
       arg_max(upload_id, (received_at, upload_id)) AS latest_upload_id,
       min(received_at) AS first_received_at,
       max(received_at) AS last_received_at,
       count(*) AS n_uploads,
       count(DISTINCT content) AS n_contents,
       count(DISTINCT content) > 1 AS changed
FROM po_files GROUP BY doc_id
"""

INGEST_PO_FILES_SQL = f"""
WITH latest AS (
  SELECT doc_id, arg_max(upload_id, (received_at, upload_id)) AS upload_id, count(*) AS n_uploads
  FROM po_files GROUP BY doc_id),
u AS (SELECT p.*, l.n_uploads, {_MODE} AS mode FROM po_files p JOIN latest l USING (doc_id, upload_id))
SELECT doc_id, upload_id, catalog_id, mode, received_at,
       {_NOT_BLANK} AND {_TYPE_OK} AND mode <> 'unknown' AS admitted,
       CASE WHEN NOT {_NOT_BLANK} THEN 'missing_path' WHEN NOT {_TYPE_OK} THEN 'bad_content_type'
            WHEN mode = 'unknown' THEN 'unknown_type' END AS reject_reason,
       n_uploads
FROM u
"""
