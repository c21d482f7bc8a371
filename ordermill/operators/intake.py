"""Landing uploads: admission, routing by path, file names, latest upload per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.text import is_blank, strip_ws

#: Declared content types that are accepted, compared case-sensitively.
ALLOWED_CONTENT_TYPES = ["application/pdf", "image/png", "image/jpeg", "image/jpg"]


def route_mode(path: Column) -> Column:
    """'pdf' if the path contains 'pdf', else 'img' for 'jpg', 'png' or 'jpeg', else 'unknown'.

    Case-sensitive substring tests on the whole path, as the file switch does.
    """
    return (
        F.when(path.contains("pdf"), "pdf")
        .when(path.contains("jpg") | path.contains("png") | path.contains("jpeg"), "img")
        .otherwise("unknown")
    )


def _type_ok(content_type: Column) -> Column:
    return F.coalesce(content_type.isin(ALLOWED_CONTENT_TYPES), F.lit(False))


def admission(uploads: DataFrame) -> DataFrame:
    """Add ``admitted`` and ``reject_reason`` judged on content type and path only."""
    missing_path = is_blank(F.col("path"))
    reason = F.when(missing_path, "missing_path").when(~_type_ok(F.col("content_type")), "bad_content_type")
    return uploads.withColumn("reject_reason", reason).withColumn("admitted", F.col("reject_reason").isNull())


def with_mode(uploads: DataFrame) -> DataFrame:
    return uploads.withColumn("mode", route_mode(F.col("path")))


def document_name(path: Column) -> tuple[Column, Column]:
    """Output base name (up to the first dot) and suffix (after the last dot) of a path."""
    base = F.substring_index(strip_ws(path), "/", -1)
    name = F.substring_index(base, ".", 1)
    suffix = F.when(base.contains("."), F.substring_index(base, ".", -1)).otherwise(F.when(base.isNotNull(), F.lit("")))
    return name, suffix


def _latest_key() -> Column:
    return F.struct("received_at", "upload_id")


def latest_uploads(uploads: DataFrame) -> DataFrame:
    """One row per doc_id: its upload with the latest received_at (ties to the larger upload_id).

    ``max_by`` aggregates partially on the map side, so a document uploaded
    very many times never concentrates in one task.
    """
    cols = [c for c in uploads.columns if c != "doc_id"]
    latest = uploads.groupBy("doc_id").agg(
        F.max_by(F.struct(*cols), _latest_key()).alias("_u"),
        F.count(F.lit(1)).alias("n_uploads"),
    )
    return latest.select("doc_id", "_u.*", "n_uploads")


def ingest(uploads: DataFrame) -> DataFrame:
    """Latest upload per document, routed and admitted; reason is the first failing check."""
    latest = latest_uploads(uploads.select("upload_id", "doc_id", "catalog_id", "path", "content_type", "received_at"))
    mode = route_mode(F.col("path"))
    reason = (
        F.when(is_blank(F.col("path")), "missing_path")
        .when(~_type_ok(F.col("content_type")), "bad_content_type")
        .when(mode == "unknown", "unknown_type")
    )
    return latest.select(
        "doc_id", "upload_id", "catalog_id", mode.alias("mode"), "received_at",
        reason.isNull().alias("admitted"), reason.alias("reject_reason"), "n_uploads",
    )


def upload_rejections(uploads: DataFrame) -> DataFrame:
    """Every upload failing admission or routing, with the first failing reason."""
    mode = route_mode(F.col("path"))
    reason = (
        F.when(is_blank(F.col("path")), "missing_path")
        .when(~_type_ok(F.col("content_type")), "bad_content_type")
        .when(mode == "unknown", "unknown_type")
    )
    return uploads.select(
        "upload_id", "doc_id", "catalog_id", "path", "content_type", "received_at", reason.alias("reject_reason")
    ).filter(F.col("reject_reason").isNotNull())


def dedupe(uploads: DataFrame) -> DataFrame:
    """Per document: the upload that counts, arrival span, copies and distinct contents.

    Contents are compared by SHA-256 digest and length, so file bytes are
    hashed where they are read and never shuffled.
    """
    digest = F.struct(F.sha2(F.col("content"), 256), F.length("content"))
    return uploads.groupBy("doc_id").agg(
        F.max_by("upload_id", _latest_key()).alias("latest_upload_id"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("n_uploads"),
        F.count_distinct(digest).alias("n_contents"),
    ).withColumn("changed", F.col("n_contents") > 1)
