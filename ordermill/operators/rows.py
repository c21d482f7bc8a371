"""Recognised table rows to numbered order lines.

Rows arrive as ``(doc_id, page_no, table_no, row_no, cells)``.  A document can be
huge (a bulk order may hold a large share of all rows), so rows are joined and
ranked by ``(doc_id, page_no)`` only: a page is bounded in size.  What concerns a
whole document, such as its widest row or a page's first line number, is worked
out from one row per page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions import templates as TM
from ordermill.functions.text import extract_codes, is_blank, tokens
from ordermill.schema import DEFAULT_LINE_SCHEMA, LINE_COLUMNS, LineSchema

ROW_KEY = ["doc_id", "page_no", "table_no", "row_no"]


def drop_empty_rows(rows: DataFrame) -> DataFrame:
    """Drop rows whose cells are all null (an empty array counts as all null)."""
    return rows.filter(F.exists("cells", lambda x: x.isNotNull()))


def standardize_header(rows: DataFrame, keep_cells: bool = False) -> DataFrame:
    """Drop each document's first row and name the seven line columns by position.

    The first row is dropped only when the document's widest row has at least
    seven cells, and only one copy of it when it is repeated.  Later header rows
    stay as data.  ``width`` is the number of cells.
    """
    rows = drop_empty_rows(rows)
    # Facts are joined by page, like the window below, so a long document stays
    # spread over many tasks.  Only the pages' own facts are gathered by document.
    document = Window.partitionBy("doc_id")
    per_page = rows.groupBy("doc_id", "page_no").agg(F.max(F.size("cells")).alias("_width")).select(
        "doc_id", "page_no",
        F.min("page_no").over(document).alias("_first_page"),
        F.max("_width").over(document).alias("_max_width"),
    )
    # Rows sharing a position are ordered by their content, so the result
    # never depends on arrival order.
    in_page = Window.partitionBy("doc_id", "page_no").orderBy("table_no", "row_no", F.to_json("cells"))
    marked = (
        rows.join(per_page, ["doc_id", "page_no"])
        .withColumn("_page_rank", F.row_number().over(in_page))
    )
    is_header = (
        (F.col("_max_width") >= 7)
        & (F.col("page_no") == F.col("_first_page"))
        & (F.col("_page_rank") == 1)
    )
    kept = marked.filter(~is_header)
    return kept.select(
        *ROW_KEY,
        F.size("cells").alias("width"),
        *[F.get(F.col("cells"), i).alias(name) for i, name in enumerate(LINE_COLUMNS)],
        *(["cells"] if keep_cells else []),
    )


def with_width_flag(lines: DataFrame) -> DataFrame:
    return lines.withColumn("has_width", F.col("width") == 7)


def with_failed_columns(lines: DataFrame, ls: LineSchema = DEFAULT_LINE_SCHEMA) -> DataFrame:
    failed = TM.failed_columns(ls=ls)
    return lines.withColumn("failed_columns", failed).withColumn("n_failed", F.size("failed_columns"))


def row_flags(lines: DataFrame, ls: LineSchema = DEFAULT_LINE_SCHEMA) -> DataFrame:
    """Add has_width, is_valid, is_misaligned, has_missing and is_multi."""
    seven = F.col("width") == 7
    failed = TM.failed_columns(ls=ls)
    return lines.select(
        "*",
        seven.alias("has_width"),
        (seven & ~TM.any_null() & (F.size(failed) == 0)).alias("is_valid"),
        (seven & (F.size(failed) > 0)).alias("is_misaligned"),
        (F.exists("cells", lambda c: is_blank(c)) if "cells" in lines.columns
         else (TM.any_null() | TM.any_blank())).alias("has_missing"),
        (seven & TM.is_multi_value()).alias("is_multi"),
    )


def with_tokens(lines: DataFrame) -> DataFrame:
    return lines.select(
        *ROW_KEY,
        tokens("item_name").alias("name_tokens"),
        tokens("quantity").alias("quantity_tokens"),
        tokens("unit").alias("unit_tokens"),
        tokens("unit_price").alias("unit_price_tokens"),
        tokens("price").alias("price_tokens"),
    )


def with_codes(lines: DataFrame) -> DataFrame:
    codes = extract_codes("item_code")
    return lines.select(*ROW_KEY, codes.alias("codes"), F.size(codes).alias("n_codes"))


def _parts() -> list["F.Column"]:
    """Codes and tokens of the cells that merged rows are split by, in column order."""
    return [
        extract_codes("item_code"), tokens("item_name"), tokens("quantity"),
        tokens("unit"), tokens("unit_price"), tokens("price"),
    ]


def _with_split(lines: DataFrame) -> DataFrame:
    """Add ``_split``: how many lines a merged row unfolds to, null for any other row."""
    names = [f"_part{i}" for i in range(6)]
    parts = lines.select("*", *[p.alias(n) for p, n in zip(_parts(), names)], tokens("item_no").alias("_nos"))
    many = [F.size(c) > 1 for c in names if c != "_part1"] + [F.size("_nos") > 1]
    merged = (F.col("width") == 7) & F.greatest(*many)
    return parts.select(*lines.columns, F.when(merged, F.greatest(*[F.size(n) for n in names])).alias("_split"))


def _sub_lines() -> "F.Column":
    """Array of the sub-lines of a merged row (empty when nothing can be split).

    Reads ``_split`` and ``_parts``, the array of :func:`_parts`.
    """
    n = F.col("_split")
    positions = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))

    def sub_line(i):
        item_no = F.when(n > 1, F.concat(F.col("item_no"), F.lit("-"), i.cast("string"))).otherwise(F.col("item_no"))
        values = [F.coalesce(F.get(F.get("_parts", F.lit(k)), i - 1), F.lit("")) for k in range(6)]
        return F.struct(
            i.alias("sub_pos"),
            F.lit(7).alias("width"),
            item_no.alias("item_no"),
            *[v.alias(name) for v, name in zip(values, LINE_COLUMNS[1:])],
        )

    return F.transform(positions, sub_line)


def split_row(lines: DataFrame) -> DataFrame:
    """Split each merged seven-cell row into the order lines it holds."""
    merged = _with_split(lines).filter(F.col("_split").isNotNull()).withColumn("_parts", F.array(*_parts()))
    exploded = merged.select(*ROW_KEY, F.inline(_sub_lines()))
    return exploded.select(*ROW_KEY, "sub_pos", *LINE_COLUMNS)


def number_lines(lines: DataFrame, order_cols: tuple[str, ...], out: str = "line_pos") -> DataFrame:
    """0-based position of each line in its document, in (page_no, *order_cols) order.

    The rank inside a page comes from a window over (doc_id, page_no); the
    offset of each page from a running sum over per-page counts.  No
    window ever spans a whole document's lines.
    """
    in_page = Window.partitionBy("doc_id", "page_no").orderBy(*order_cols)
    ranked = lines.withColumn("_in_page", F.row_number().over(in_page) - 1)
    before = Window.partitionBy("doc_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = lines.groupBy("doc_id", "page_no").agg(F.count(F.lit(1)).alias("_n")).select(
        "doc_id", "page_no", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return (
        ranked.join(offsets, ["doc_id", "page_no"])
        .withColumn(out, (F.col("_offset") + F.col("_in_page")).cast("int"))
        .drop("_offset", "_in_page")
    )


def unfold_rows(rows: DataFrame) -> DataFrame:
    """Order lines of raw table rows: headers dropped, merged rows split, lines numbered.

    Equals splitting the merged rows among those of :func:`standardize_header`; other
    rows stay as one line with ``sub_pos`` 1 whatever their width.  Lines at the
    same position are numbered by their values.  Rows without a document or page are left out.

    Rows are read and exchanged once, by page.  How many lines a row unfolds to is
    known before it is split, so running sums over one row per page give each page
    its first line number.
    """
    cells = [F.get("cells", F.lit(i)).alias(name) for i, name in enumerate(LINE_COLUMNS)]
    placed = drop_empty_rows(rows).filter(F.col("doc_id").isNotNull() & F.col("page_no").isNotNull())
    named = placed.select(*ROW_KEY, "cells", F.size("cells").alias("width"), *cells)
    # Both uses below read the same columns, so that Spark runs this exchange once.
    by_page = _with_split(named).select(*ROW_KEY, "cells", "_split").repartition("doc_id", "page_no")

    n_lines = F.coalesce("_split", F.lit(1))
    position = ["table_no", "row_no", F.to_json("cells")]
    document = Window.partitionBy("doc_id")
    before = document.orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    pages = (
        by_page.groupBy("doc_id", "page_no").agg(
            F.max(F.size("cells")).alias("_width"), F.sum(n_lines).alias("_lines"),
            F.min_by(n_lines, F.struct(*position)).alias("_first_lines"))
        .withColumn("_header", (F.max("_width").over(document) >= 7) & (F.col("page_no") == F.min("page_no").over(document)))
        .withColumn("_lines", F.col("_lines") - F.when(F.col("_header"), F.col("_first_lines")).otherwise(0))
        .select("doc_id", "page_no", "_header", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_offset"))
    )

    page = Window.partitionBy("doc_id", "page_no")
    body = (
        by_page.join(pages, ["doc_id", "page_no"])
        .withColumn("_rank", F.row_number().over(page.orderBy(*position)))
        .filter(~(F.col("_header") & (F.col("_rank") == 1)))
        .select(*ROW_KEY, "_offset", "_split", F.size("cells").alias("width"), *cells)
        .withColumn("_parts", F.when(F.col("_split").isNotNull(), F.array(*_parts())))
    )
    whole = F.array(F.struct(F.lit(1).alias("sub_pos"), "width", *LINE_COLUMNS))
    unfolded = body.select(*ROW_KEY, "_offset", F.inline(F.when(F.col("_split").isNull(), whole).otherwise(_sub_lines())))
    in_page = page.orderBy("table_no", "row_no", "sub_pos", F.to_json(F.array(*LINE_COLUMNS)))
    return unfolded.select(
        "doc_id", (F.col("_offset") + F.row_number().over(in_page) - 1).cast("int").alias("line_pos"),
        "page_no", "table_no", "row_no", "sub_pos", "width", *LINE_COLUMNS,
    )


def row_class(ls: LineSchema = DEFAULT_LINE_SCHEMA, failed: "F.Column | None" = None) -> "F.Column":
    """First that holds: rejected (width != 7), valid, misaligned, missing, other."""
    failed = failed if failed is not None else TM.failed_columns(ls=ls)
    seven = F.col("width") == 7
    return (
        F.when(~seven, "rejected")
        .when(~TM.any_null() & (F.size(failed) == 0), "valid")
        .when(F.size(failed) > 0, "misaligned")
        .when(TM.any_null() | TM.any_blank(), "missing")
        .otherwise("other")
    )


def classify_rows(lines: DataFrame, ls: LineSchema = DEFAULT_LINE_SCHEMA) -> DataFrame:
    """Add ``row_class``; the templates are evaluated once per line."""
    with_failed = lines.withColumn("_failed", TM.failed_columns(ls=ls))
    return with_failed.withColumn("row_class", row_class(ls, F.col("_failed"))).drop("_failed")
