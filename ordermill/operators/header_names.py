"""Line columns found by the labels of a document's header row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.text import remove_ws
from ordermill.operators.rows import ROW_KEY, drop_empty_rows
from ordermill.schema import LINE_COLUMNS

#: Header labels (white space removed, Latin lower-cased) naming each line column.
HEADER_ALIASES = {
    "item_no": ["項次", "序號", "no"],
    "item_code": ["品號", "料號", "code"],
    "item_name": ["品名", "item"],
    "quantity": ["數量", "訂購量", "qty"],
    "unit": ["單位", "unit"],
    "unit_price": ["單價", "unitprice"],
    "price": ["小計", "金額", "amount"],
}


def column_names(cells) -> Column:
    """Per cell, the line column that it names, or null."""
    pairs = [F.lit(x) for name, labels in HEADER_ALIASES.items() for label in labels for x in (label, name)]
    names = F.create_map(*pairs)
    return F.transform(cells, lambda cell: names[F.lower(remove_ws(cell))])


def names_every_column(names) -> Column:
    """True when each of the seven line columns is named exactly once."""
    present = F.filter(names, lambda c: c.isNotNull())
    return (F.size(present) == len(LINE_COLUMNS)) & (F.size(F.array_distinct(present)) == len(LINE_COLUMNS))


def _is_header(cells) -> Column:
    return (F.size(cells) == len(LINE_COLUMNS)) & names_every_column(column_names(cells))


def _in_order(cells, names) -> Column:
    return F.array(*[F.get(F.col(cells), (F.array_position(names, F.lit(c)) - 1).cast("int")) for c in LINE_COLUMNS])


def order_by_names(rows: DataFrame) -> DataFrame:
    """Rows with their cells in standard order, and without repeated header rows.

    Where a document's first row is a header of seven cells that names every line
    column, its seven-cell rows are put in order by it; other documents keep their
    order.  Header rows after the first row are dropped, copies of it included.
    Rows are joined by page, so a long document stays spread over many tasks.
    """
    rows = drop_empty_rows(rows).select(*ROW_KEY, "cells")
    tops = rows.groupBy("doc_id", "page_no").agg(
        F.min(F.struct("table_no", "row_no", F.to_json("cells").alias("text"), "cells")).alias("_top"))
    first = F.min(F.struct("page_no", "_top")).over(Window.partitionBy("doc_id"))
    headed = tops.select("doc_id", "page_no", first.alias("_first")).select(
        "doc_id", "page_no", F.col("_first.page_no").alias("_first_page"), "_first._top.table_no", "_first._top.row_no", "_first._top.cells",
    ).filter(_is_header("cells")).withColumn("_names", column_names("cells"))
    header = headed.filter(F.col("page_no") == F.col("_first_page")).select(*ROW_KEY, _in_order("cells", F.col("_names")).alias("cells"))
    named = rows.filter(~_is_header("cells")).join(headed.select("doc_id", "page_no", "_names"), ["doc_id", "page_no"], "left")
    reorder = F.col("_names").isNotNull() & (F.size("cells") == len(LINE_COLUMNS))
    lines = named.select(*ROW_KEY, F.when(reorder, _in_order("cells", F.col("_names"))).otherwise(F.col("cells")).alias("cells"))
    return header.unionByName(lines)
