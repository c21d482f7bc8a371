"""Jobs that clean extraction stages into typed order lines, ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.html import table_rows_udf
from ordermill.operators import header_names as HN
from ordermill.operators import headers as H
from ordermill.operators import model as MD
from ordermill.operators import repair as RP
from ordermill.operators import rows as R
from ordermill.operators import textlines as TL
from ordermill.operators.intake import ingest
from ordermill.schema import LINE_COLUMNS
from ordermill.session import materialize, work_dir
from ordermill.sources import tables


def classified_lines(rows: DataFrame) -> DataFrame:
    """Unfolded lines of a rows stage with their row class."""
    return R.classify_rows(R.unfold_rows(rows))


def repaired_lines(classified: DataFrame, docs: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    """Seven-cell lines realigned, filled and parsed, as the clean stage holds them."""
    seven = classified.filter(F.col("width") == 7).join(docs.select("doc_id", "catalog_id"), "doc_id", "left")
    realigned = RP.realign_rows(seven)
    eligible = F.col("row_class").isin("missing", "misaligned")
    filled = RP.fill_missing(realigned, catalog_rows, eligible=eligible)
    status = F.when(F.size("filled_columns") > 0, "filled").otherwise(F.col("repair_status"))
    return filled.select(
        "doc_id", "line_pos", "catalog_id", "row_class", *LINE_COLUMNS,
        "quantity_num", "unit_price_num", "price_num", "filled_columns", status.alias("repair_status"),
    )


def clean_lines(repaired: DataFrame) -> DataFrame:
    """Final typed lines: amounts default to 0.0, with flags telling what parsed."""
    return repaired.select(
        "doc_id", "line_pos", "row_class", "item_no", "item_code", "item_name",
        F.coalesce("quantity_num", F.lit(0.0)).alias("quantity"), "unit",
        F.coalesce("unit_price_num", F.lit(0.0)).alias("unit_price"),
        F.coalesce("price_num", F.lit(0.0)).alias("price"),
        F.col("quantity_num").isNotNull().alias("quantity_parsed"),
        F.col("price_num").isNotNull().alias("price_parsed"),
        "repair_status",
    )


def write_clean_stage(rows: DataFrame, docs: DataFrame, catalog_rows: DataFrame, out_dir: str) -> DataFrame:
    """Clean a rows stage: write clean lines, rejects (width != 7) and class counts.

    The classified lines feed all three outputs, so they are stored once first.
    """
    classified = materialize(classified_lines(rows), "classified_lines")
    classified.filter(F.col("width") != 7).select(
        "doc_id", "line_pos", "page_no", "table_no", "row_no", "width", *LINE_COLUMNS
    ).write.parquet(f"{out_dir}/rejects")
    clean = clean_lines(repaired_lines(classified, docs, catalog_rows))
    clean.repartitionByRange("doc_id", "line_pos").sortWithinPartitions("doc_id", "line_pos").write.parquet(f"{out_dir}/clean_lines")
    stored = rows.sparkSession.read.parquet(f"{out_dir}/clean_lines")
    classified.groupBy("row_class").count().write.parquet(f"{out_dir}/class_counts")
    return stored


def clean_table_lines(spark, base_dir):
    """Clean the stored rows stage into typed lines; also writes rejects and class counts."""
    docs = ingest(tables.po_files(spark, base_dir))
    return write_clean_stage(
        tables.table_rows(spark, base_dir), docs, tables.catalog_rows(spark, base_dir), work_dir(spark, "clean")
    )


def clean_lines_by_header_name(spark, base_dir):
    """Clean the stored rows stage with columns read by their header names; repeated headers are dropped."""
    docs = ingest(tables.po_files(spark, base_dir))
    rows = materialize(HN.order_by_names(tables.table_rows(spark, base_dir)), "named_rows")
    return write_clean_stage(rows, docs, tables.catalog_rows(spark, base_dir), work_dir(spark, "clean_by_name"))


def realign_rows(spark, base_dir):
    """Misaligned lines with their values moved back to their columns, and how it went."""
    classified = classified_lines(tables.table_rows(spark, base_dir))
    mis = classified.filter(F.col("row_class") == "misaligned")
    return RP.realign_rows(mis).select("doc_id", "line_pos", F.col("repair_status").alias("status"), *LINE_COLUMNS)


def fill_missing(spark, base_dir):
    """Missing and misaligned lines with the values that follow from the rest filled in."""
    classified = classified_lines(tables.table_rows(spark, base_dir))
    docs = ingest(tables.po_files(spark, base_dir)).select("doc_id", "catalog_id")
    todo = classified.filter(F.col("row_class").isin("missing", "misaligned")).join(docs, "doc_id", "left")
    filled = RP.fill_missing(RP.realign_rows(todo), tables.catalog_rows(spark, base_dir))
    return filled.select(
        "doc_id", "line_pos", "item_code", "item_name",
        F.col("quantity_num").alias("quantity"), F.col("unit_price_num").alias("unit_price"),
        F.col("price_num").alias("price"), "filled_columns",
    )


def write_stage(spark, base_dir):
    """Persist the typed clean-lines stage and return it as stored."""
    return clean_table_lines(spark, base_dir)


def map_header_aliases(spark, base_dir):
    """Per document, its header labels mapped to line columns by name."""
    rows = R.drop_empty_rows(tables.table_rows(spark, base_dir))
    header = rows.groupBy("doc_id").agg(F.min_by("cells", F.struct("page_no", "table_no", "row_no")).alias("header"))
    columns = HN.column_names("header")
    standard = F.array(*[F.lit(c) for c in LINE_COLUMNS])
    by_name = HN.names_every_column(columns)
    out = header.select("doc_id", "header", columns.alias("columns"))
    return out.select(
        "doc_id", "header", "columns", by_name.alias("by_name"),
        (by_name & (F.filter("columns", lambda c: c.isNotNull()) != standard)).alias("reordered"),
    )


def html_rows(pages: DataFrame) -> DataFrame:
    """Rows of every HTML table of every page scan, in the rows-stage shape."""
    tables_ = pages.select("doc_id", "page_no", F.posexplode("tables").alias("table_no", "_t"))
    parsed = tables_.select("doc_id", "page_no", "table_no", table_rows_udf("_t.html").alias("_rows"))
    return parsed.select(
        "doc_id", "page_no", F.col("table_no").cast("int").alias("table_no"),
        F.posexplode("_rows").alias("row_no", "cells"),
    ).withColumn("row_no", F.col("row_no").cast("int"))


def html_table_rows(spark, base_dir):
    """Parse page-scan tables and write them as a rows stage."""
    out = work_dir(spark, "html_rows")
    html_rows(tables.page_scans(spark, base_dir)).write.parquet(out)
    return spark.read.schema(tables.read_table(spark, base_dir, "table_rows").schema).parquet(out)


def collect_text(spark, base_dir):
    """Each photographed document's text units as one ordered list."""
    return TL.collect_text(tables.ocr_texts(spark, base_dir))


def structure_text_lines(spark, base_dir):
    """Structured lines of photographed orders; unparsed texts are written to rejects."""
    lines, rejects = TL.structure_text_lines(tables.ocr_texts(spark, base_dir))
    rejects.write.parquet(work_dir(spark, "text_rejects"))
    return lines


def clean_text_lines(spark, base_dir):
    """Typed, numbered lines of photographed orders."""
    lines, _ = TL.structure_text_lines(tables.ocr_texts(spark, base_dir))
    return TL.clean_text_lines(lines)


def parse_model_json(spark, base_dir):
    """The JSON objects found in every saved model reply, or a failure flag."""
    return MD.parse_model_json(tables.model_replies(spark, base_dir)).select("reply_id", "ok", "n_objects", "objects")


def pick_model_replies(spark, base_dir):
    """One usable reply per prompt among its retries."""
    return MD.pick_model_replies(MD.parse_model_json(tables.model_replies(spark, base_dir)))


def apply_model_repairs(spark, base_dir):
    """Seven line values per document line from the chosen repair replies."""
    return MD.row_repairs(MD.parse_model_json(tables.model_replies(spark, base_dir)))


def model_enrich(spark: SparkSession, base_dir: str, model_fn=None, model: str = "caller-model", reply_dir: str | None = None):
    """Repair prompts for bad rows, headers and photographed orders, with saved replies.

    Saved replies are those chosen among the stored replies for the same
    document, line and task.  Prompts without one are sent to ``model_fn``
    when given, else reported as pending.  Its replies are kept in ``reply_dir`` for later runs.
    """
    classified = classified_lines(tables.table_rows(spark, base_dir))
    bad = classified.filter(F.col("row_class").isin("misaligned", "missing"))
    headers = H.header_arrays(H.merged_headers(tables.doc_headers(spark, base_dir)))
    texts = TL.collect_text(tables.ocr_texts(spark, base_dir))
    prompts = MD.prompts(bad, headers, texts, model)
    parsed = MD.parse_model_json(tables.model_replies(spark, base_dir))
    picks = MD.pick_model_replies(parsed).filter(F.col("chosen_reply_id").isNotNull())
    chosen = picks.join(parsed.select(F.col("reply_id").alias("chosen_reply_id"), "reply"), "chosen_reply_id")
    keyed = prompts.join(
        chosen.select("doc_id", "line_pos", "task", "reply"),
        (prompts.doc_id == chosen.doc_id) & prompts.line_pos.eqNullSafe(chosen.line_pos) & (prompts.task == chosen.task),
        "left",
    ).select(prompts.prompt_hash, chosen.reply).dropDuplicates(["prompt_hash"]).filter(F.col("reply").isNotNull())
    return MD.enrich(prompts, keyed, model_fn, reply_dir).select(
        "prompt_hash", "doc_id", "line_pos", "task", "model", "prompt", "reply", "source"
    )


def unanswered_calls(calls: DataFrame, parsed: DataFrame) -> DataFrame:
    """``calls`` (``doc_id, line_pos, task``) without a reply that parses, and how many failed replies each has."""
    key = ["doc_id", "line_pos", "task"]
    replies = parsed.groupBy(*[F.col(c).alias(f"_{c}") for c in key]).agg(
        F.count("*").alias("_n"), F.bool_or("ok").alias("_ok"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    return calls.join(replies, same, "left").filter("_ok IS NOT TRUE").select(
        *key, F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_failed"))


def pending_model_calls(spark, base_dir):
    """Model calls that cleaning still needs: bad lines, header fields and photos without a usable reply."""
    bad = classified_lines(tables.table_rows(spark, base_dir)).filter(F.col("row_class").isin("misaligned", "missing")).select(
        "doc_id", "line_pos", F.when(F.col("row_class") == "missing", "fill").otherwise("realign").alias("task"))
    whole = [table(spark, base_dir).select("doc_id").distinct().select("doc_id", F.lit(None).cast("int").alias("line_pos"), F.lit(task).alias("task"))
             for table, task in ((tables.doc_headers, "header"), (tables.ocr_texts, "image"))]
    return unanswered_calls(bad.unionByName(whole[0]).unionByName(whole[1]), MD.parse_model_json(tables.model_replies(spark, base_dir)))


# DuckDB statements of what the text-collection query returns.
COLLECT_TEXT_SQL = """
SELECT doc_id, coalesce(list(raw ORDER BY text_pos, raw) FILTER (WHERE raw IS NOT NULL), []) AS texts,
       CAST(count(raw) AS INTEGER) AS n_texts
FROM ocr_texts GROUP BY doc_id
"""
