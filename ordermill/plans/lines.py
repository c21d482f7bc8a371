"""Jobs over the recognised-rows stage: one function per query, ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import amounts as A
from ordermill.operators import rows as R
from ordermill.schema import AMOUNT_COLUMNS
from ordermill.sources import tables

ROW_KEY = R.ROW_KEY


def _rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.table_rows(spark, base_dir)


def header_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the stored stage after dropping empty rows and each document's header row."""
    return R.standardize_header(_rows(spark, base_dir))


def lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """unfold_rows lines of the stored rows stage."""
    return R.unfold_rows(_rows(spark, base_dir))


def drop_empty_rows(spark, base_dir):
    """Stored rows with at least one non-null cell."""
    return R.drop_empty_rows(_rows(spark, base_dir))


def standardize_header(spark, base_dir):
    """Rows named by position after dropping each document's header row."""
    return header_rows(spark, base_dir)


def row_has_width(spark, base_dir):
    """Whether each row has the seven cells a line needs."""
    return header_rows(spark, base_dir).select(*ROW_KEY, "width", (F.col("width") == 7).alias("has_width"))


def row_is_valid(spark, base_dir):
    """Whether each row needs no repair."""
    return R.row_flags(header_rows(spark, base_dir)).select(*ROW_KEY, "is_valid")


def row_is_misaligned(spark, base_dir):
    """Whether a seven-cell row has a value failing its column template."""
    return R.row_flags(header_rows(spark, base_dir)).select(*ROW_KEY, "is_misaligned")


def row_has_missing(spark, base_dir):
    """A null or blank cell among the row's own cells, whatever its width."""
    rows = R.standardize_header(_rows(spark, base_dir), keep_cells=True)
    return R.row_flags(rows).select(*ROW_KEY, "has_missing")


def row_is_multi_value(spark, base_dir):
    """Whether a seven-cell row holds several merged order lines."""
    seven = header_rows(spark, base_dir).filter(F.col("width") == 7)
    return R.row_flags(seven).select(*ROW_KEY, "is_multi")


def validate_cells(spark, base_dir):
    """The failing columns of every seven-cell row."""
    seven = header_rows(spark, base_dir).filter(F.col("width") == 7)
    return R.with_failed_columns(seven).select(*ROW_KEY, "failed_columns", "n_failed")


def tokens(spark, base_dir):
    """White-space tokens of the name and amount cells of every row."""
    return R.with_tokens(header_rows(spark, base_dir))


def extract_codes(spark, base_dir):
    """Every product code written in each row's code cell."""
    return R.with_codes(header_rows(spark, base_dir))


def split_row(spark, base_dir):
    """The order lines each merged row holds."""
    return R.split_row(header_rows(spark, base_dir))


def unfold_rows(spark, base_dir):
    """Rows with merged rows replaced by their lines, numbered per document."""
    return lines(spark, base_dir)


def classify_rows(spark, base_dir):
    """The repair class of every line."""
    return R.classify_rows(lines(spark, base_dir)).select("doc_id", "line_pos", "row_class")


def normalize_amount_text(spark, base_dir):
    """Amount cells in plain arithmetic form."""
    return A.with_amount_texts(lines(spark, base_dir)).select(
        "doc_id", "line_pos", *[f"{c}_text" for c in AMOUNT_COLUMNS]
    )


def parse_amounts(spark, base_dir):
    """Numbers of the amount cells, null where no number can be read."""
    return A.with_parsed_amounts(lines(spark, base_dir)).select(
        "doc_id", "line_pos", *[f"{c}_num" for c in AMOUNT_COLUMNS]
    )


def coerce_cells(spark, base_dir):
    """Final amounts with unreadable ones as 0.0, and what parsed."""
    coerced = A.coerce_amounts(A.with_parsed_amounts(lines(spark, base_dir)))
    return coerced.select(
        "doc_id", "line_pos",
        F.col("quantity_value").alias("quantity"),
        F.col("unit_price_value").alias("unit_price"),
        F.col("price_value").alias("price"),
        "quantity_parsed", "price_parsed",
    )


def evaluate_expressions(spark, base_dir):
    """Every distinct amount text once, with its value and use count."""
    return A.amount_expressions(lines(spark, base_dir))


def check_line_arithmetic(spark, base_dir):
    """Lines whose subtotal disagrees with quantity times unit price."""
    return A.arithmetic_mismatches(A.with_parsed_amounts(lines(spark, base_dir)))


def order_totals(spark, base_dir):
    """Sum of every seven-cell line's subtotal per document (unparsed adds 0)."""
    rows = _rows(spark, base_dir).select("doc_id").distinct()
    seven = A.coerce_amounts(A.with_parsed_amounts(lines(spark, base_dir).filter(F.col("width") == 7)))
    sums = seven.groupBy("doc_id").agg(
        A.total("price_value").alias("_prices"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~F.col("price_parsed")).alias("n_unparsed"),
    )
    return rows.join(sums, "doc_id", "left").select(
        "doc_id",
        F.coalesce(F.col("_prices").cast("double"), F.lit(0.0)).alias("prices"),
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("n_unparsed", F.lit(0)).cast("bigint").alias("n_unparsed"),
    )


def extraction_quality_report(spark, base_dir):
    """Per document: rows, empty rows, merged rows, lines and each line class."""
    raw = _rows(spark, base_dir)
    per_raw = raw.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~F.exists("cells", lambda x: x.isNotNull())).alias("n_empty"),
    )
    multi = R.row_flags(header_rows(spark, base_dir)).groupBy("doc_id").agg(F.count_if("is_multi").alias("n_multi"))
    classes = R.classify_rows(lines(spark, base_dir)).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("row_class") == "rejected").alias("n_rejected"),
        F.count_if(F.col("row_class") == "valid").alias("n_valid"),
        F.count_if(F.col("row_class") == "misaligned").alias("n_misaligned"),
        F.count_if(F.col("row_class") == "missing").alias("n_missing"),
    )
    out = per_raw.join(multi, "doc_id", "left").join(classes, "doc_id", "left")
    counts = ["n_multi", "n_lines", "n_rejected", "n_valid", "n_misaligned", "n_missing"]
    return out.select(
        "doc_id", "n_rows", "n_empty",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


# DuckDB statements of what the row queries return.
DROP_EMPTY_ROWS_SQL = """
SELECT doc_id, page_no, table_no, row_no, cells FROM table_rows
WHERE len(list_filter(cells, lambda x: x IS NOT NULL)) > 0
"""

STANDARDIZE_HEADER_SQL = """
WITH r AS (
  SELECT * FROM table_rows WHERE len(list_filter(cells, lambda x: x IS NOT NULL)) > 0),
d AS (
  SELECT doc_id, max(len(cells)) AS max_width, min((page_no, table_no, row_no)) AS first_key FROM r GROUP BY doc_id),
n AS (
  SELECT r.*, d.max_width, d.first_key,
         row_number() OVER (PARTITION BY r.doc_id, page_no, table_no, row_no ORDER BY to_json(cells)) AS copy_no
  FROM r JOIN d USING (doc_id))
SELECT doc_id, page_no, table_no, row_no, CAST(len(cells) AS INTEGER) AS width,
       cells[1] AS item_no, cells[2] AS item_code, cells[3] AS item_name, cells[4] AS quantity,
       cells[5] AS unit, cells[6] AS unit_price, cells[7] AS price
FROM n
WHERE NOT (max_width >= 7 AND (page_no, table_no, row_no) = first_key AND copy_no = 1)
"""

ROW_HAS_WIDTH_SQL = f"""
SELECT doc_id, page_no, table_no, row_no, width, width = 7 AS has_width
FROM ({STANDARDIZE_HEADER_SQL})
"""

_TOKENS_SQL = r"regexp_extract_all(coalesce({c}, ''), '[^\s\pZ]+')"

UNFOLD_ROWS_SQL = f"""
WITH s AS ({STANDARDIZE_HEADER_SQL}),
p AS (
  SELECT *,
         regexp_extract_all(coalesce(item_code, ''), '[A-Z][0-9]{{6}}') AS codes,
         {_TOKENS_SQL.format(c="item_name")} AS names, {_TOKENS_SQL.format(c="quantity")} AS qtys,
         {_TOKENS_SQL.format(c="unit")} AS units, {_TOKENS_SQL.format(c="unit_price")} AS prices,
         {_TOKENS_SQL.format(c="price")} AS totals, {_TOKENS_SQL.format(c="item_no")} AS nos
  FROM s),
q AS (
  SELECT *, greatest(len(codes), len(names), len(qtys), len(units), len(prices), len(totals)) AS n,
         width = 7 AND (len(codes) > 1 OR len(nos) > 1 OR len(qtys) > 1 OR len(units) > 1
                        OR len(prices) > 1 OR len(totals) > 1) AS multi
  FROM p),
u AS (
  SELECT doc_id, page_no, table_no, row_no, 1 AS sub_pos, width,
         item_no, item_code, item_name, quantity, unit, unit_price, price
  FROM q WHERE NOT multi
  UNION ALL
  SELECT doc_id, page_no, table_no, row_no, CAST(i AS INTEGER) AS sub_pos, 7 AS width,
         CASE WHEN n > 1 THEN item_no || '-' || i ELSE item_no END,
         coalesce(codes[i], ''), coalesce(names[i], ''), coalesce(qtys[i], ''), coalesce(units[i], ''),
         coalesce(prices[i], ''), coalesce(totals[i], '')
  FROM q, range(1, n + 1) AS r(i) WHERE multi)
SELECT doc_id,
       CAST(row_number() OVER (PARTITION BY doc_id ORDER BY page_no, table_no, row_no, sub_pos,
            to_json([item_no, item_code, item_name, quantity, unit, unit_price, price])) - 1 AS INTEGER) AS line_pos,
       page_no, table_no, row_no, sub_pos, width, item_no, item_code, item_name, quantity, unit, unit_price, price
FROM u
"""

_AMOUNT_OK = r"(regexp_matches({c}, '^\p{{Nd}}*\.?\p{{Nd}}*$') AND regexp_matches({c}, '\p{{Nd}}'))"
_FAILS = {
    "item_no": r"NOT regexp_matches(item_no, '^\p{Nd}{1,4}$')",
    "item_code": r"NOT regexp_matches(item_code, '\pL')",
    "item_name": r"NOT regexp_matches(item_name, '[\x{4e00}-\x{9fff}]')",
    "quantity": "NOT " + _AMOUNT_OK.format(c="quantity"),
    "unit": "length(unit) > 4",
    "unit_price": "NOT " + _AMOUNT_OK.format(c="unit_price"),
    "price": "NOT " + _AMOUNT_OK.format(c="price"),
}
_FAILED_LIST = ("list_filter([" + ", ".join(
    f"CASE WHEN {c} IS NOT NULL AND {cond} THEN '{c}' END" for c, cond in _FAILS.items()
) + "], lambda x: x IS NOT NULL)")
_COLS = ["item_no", "item_code", "item_name", "quantity", "unit", "unit_price", "price"]
_ANY_NULL = " OR ".join(f"{c} IS NULL" for c in _COLS)
_ANY_BLANK = " OR ".join(rf"NOT coalesce(regexp_matches({c}, '[^\s\pZ]'), false)" for c in _COLS)

VALIDATE_CELLS_SQL = f"""
SELECT doc_id, page_no, table_no, row_no, {_FAILED_LIST} AS failed_columns,
       CAST(len({_FAILED_LIST}) AS INTEGER) AS n_failed
FROM ({STANDARDIZE_HEADER_SQL}) WHERE width = 7
"""

CLASSIFY_ROWS_SQL = f"""
SELECT doc_id, line_pos,
       CASE WHEN width <> 7 THEN 'rejected'
            WHEN NOT ({_ANY_NULL}) AND len({_FAILED_LIST}) = 0 THEN 'valid'
            WHEN len({_FAILED_LIST}) > 0 THEN 'misaligned'
            WHEN {_ANY_NULL} OR {_ANY_BLANK} THEN 'missing'
            ELSE 'other' END AS row_class
FROM ({UNFOLD_ROWS_SQL})
"""

_ROWS_SQL = f"({STANDARDIZE_HEADER_SQL})"
_KEY_SQL = "doc_id, page_no, table_no, row_no"

TOKENS_SQL = f"""
SELECT {_KEY_SQL}, {_TOKENS_SQL.format(c="item_name")} AS name_tokens,
       {_TOKENS_SQL.format(c="quantity")} AS quantity_tokens, {_TOKENS_SQL.format(c="unit")} AS unit_tokens,
       {_TOKENS_SQL.format(c="unit_price")} AS unit_price_tokens, {_TOKENS_SQL.format(c="price")} AS price_tokens
FROM {_ROWS_SQL}
"""

EXTRACT_CODES_SQL = f"""
SELECT {_KEY_SQL}, regexp_extract_all(coalesce(item_code, ''), '[A-Z][0-9]{{6}}') AS codes,
       CAST(len(regexp_extract_all(coalesce(item_code, ''), '[A-Z][0-9]{{6}}')) AS INTEGER) AS n_codes
FROM {_ROWS_SQL}
"""

_MULTI_SQL = ("(len(regexp_extract_all(coalesce(item_code, ''), '[A-Z][0-9]{6}')) > 1 OR "
              + " OR ".join(f"len({_TOKENS_SQL.format(c=c)}) > 1"
                            for c in ["item_no", "quantity", "unit", "unit_price", "price"]) + ")")

ROW_IS_MULTI_VALUE_SQL = f"SELECT {_KEY_SQL}, {_MULTI_SQL} AS is_multi FROM {_ROWS_SQL} WHERE width = 7"

ROW_IS_VALID_SQL = f"""
SELECT {_KEY_SQL}, width = 7 AND NOT ({_ANY_NULL}) AND len({_FAILED_LIST}) = 0 AS is_valid FROM {_ROWS_SQL}
"""

ROW_IS_MISALIGNED_SQL = f"SELECT {_KEY_SQL}, width = 7 AND len({_FAILED_LIST}) > 0 AS is_misaligned FROM {_ROWS_SQL}"

SPLIT_ROW_SQL = f"""
WITH q AS (
  SELECT *, greatest(len(codes), len(names), len(qtys), len(units), len(prices), len(totals)) AS n
  FROM (SELECT *, regexp_extract_all(coalesce(item_code, ''), '[A-Z][0-9]{{6}}') AS codes,
               {_TOKENS_SQL.format(c="item_name")} AS names, {_TOKENS_SQL.format(c="quantity")} AS qtys,
               {_TOKENS_SQL.format(c="unit")} AS units, {_TOKENS_SQL.format(c="unit_price")} AS prices,
               {_TOKENS_SQL.format(c="price")} AS totals
        FROM {_ROWS_SQL} WHERE width = 7 AND {_MULTI_SQL}))
SELECT doc_id, page_no, table_no, row_no, CAST(i AS INTEGER) AS sub_pos,
       CASE WHEN n > 1 THEN item_no || '-' || i ELSE item_no END AS item_no,
       coalesce(codes[i], '') AS item_code, coalesce(names[i], '') AS item_name, coalesce(qtys[i], '') AS quantity,
       coalesce(units[i], '') AS unit, coalesce(prices[i], '') AS unit_price, coalesce(totals[i], '') AS price
FROM q, range(1, n + 1) AS r(i)
"""

_NORM_AMOUNT = r"translate(regexp_replace(replace({c}, ',', ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '×xX＋－（）', '***+-()')"

NORMALIZE_AMOUNT_TEXT_SQL = f"""
SELECT doc_id, line_pos, {_NORM_AMOUNT.format(c="quantity")} AS quantity_text,
       {_NORM_AMOUNT.format(c="unit_price")} AS unit_price_text, {_NORM_AMOUNT.format(c="price")} AS price_text
FROM ({UNFOLD_ROWS_SQL})
"""

EXTRACTION_QUALITY_REPORT_SQL = f"""
WITH raw AS (
  SELECT doc_id, count(*) AS n_rows,
         count(*) FILTER (WHERE len(list_filter(cells, lambda x: x IS NOT NULL)) = 0) AS n_empty
  FROM table_rows GROUP BY doc_id),
multi AS (SELECT doc_id, count(*) FILTER (WHERE is_multi) AS n_multi FROM ({ROW_IS_MULTI_VALUE_SQL}) GROUP BY doc_id),
cls AS (
  SELECT doc_id, count(*) AS n_lines,
         count(*) FILTER (WHERE row_class = 'rejected') AS n_rejected,
         count(*) FILTER (WHERE row_class = 'valid') AS n_valid,
         count(*) FILTER (WHERE row_class = 'misaligned') AS n_misaligned,
         count(*) FILTER (WHERE row_class = 'missing') AS n_missing
  FROM ({CLASSIFY_ROWS_SQL}) GROUP BY doc_id)
SELECT raw.doc_id, n_rows, n_empty, coalesce(n_multi, 0) AS n_multi, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_rejected, 0) AS n_rejected, coalesce(n_valid, 0) AS n_valid,
       coalesce(n_misaligned, 0) AS n_misaligned, coalesce(n_missing, 0) AS n_missing
FROM raw LEFT JOIN multi USING (doc_id) LEFT JOIN cls USING (doc_id)
"""
