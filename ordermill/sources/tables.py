"""Readers of the landing tables, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill import schema as S


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read landing table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(S.TABLES[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def po_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "po_files")


def table_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "table_rows")


def doc_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "doc_headers")


def page_scans(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "page_scans")


def ocr_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ocr_texts")


def model_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_replies")


def catalog_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "catalog_rows")


def name_synonyms(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "name_synonyms")


def order_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_files")


def review_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "review_decisions")


def word_boxes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "word_boxes")


def catalog_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "catalog_files")
