"""Column templates of the line schema and the row predicates built on them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.text import col_of, extract_codes, is_blank, tokens
from ordermill.schema import DEFAULT_LINE_SCHEMA, LINE_COLUMNS, LineSchema


def _amount_ok(c: Column, ls: LineSchema) -> Column:
    return c.rlike(ls.amount) & c.rlike(r"\p{Nd}")


def passes(column: str, value, ls: LineSchema = DEFAULT_LINE_SCHEMA) -> Column:
    """True when ``value`` is null or passes the template of ``column``."""
    v = col_of(value)
    if column == "item_no":
        ok = v.rlike(ls.item_no)
    elif column == "item_code":
        ok = v.rlike(ls.item_code)
    elif column == "item_name":
        ok = v.rlike(ls.item_name)
    elif column == "unit":
        ok = F.length(v) <= ls.unit_max_len
    else:
        ok = _amount_ok(v, ls)
    return v.isNull() | ok


def failed_columns(values: dict | None = None, ls: LineSchema = DEFAULT_LINE_SCHEMA) -> Column:
    """Names of the line columns whose non-null value fails its template, in order."""
    values = values or {c: F.col(c) for c in LINE_COLUMNS}
    flags = [F.when(~passes(c, values[c], ls), F.lit(c)) for c in LINE_COLUMNS]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def any_null(values: dict | None = None) -> Column:
    values = values or {c: F.col(c) for c in LINE_COLUMNS}
    return F.greatest(*[values[c].isNull() for c in LINE_COLUMNS])


def any_blank(values: dict | None = None) -> Column:
    values = values or {c: F.col(c) for c in LINE_COLUMNS}
    return F.greatest(*[is_blank(values[c]) for c in LINE_COLUMNS])


def is_multi_value(values: dict | None = None) -> Column:
    """Several order lines merged into one row: two codes, or two tokens in a non-name cell."""
    values = values or {c: F.col(c) for c in LINE_COLUMNS}
    many_codes = F.size(extract_codes(values["item_code"])) > 1
    many_tokens = [F.size(tokens(values[c])) > 1 for c in ("item_no", "quantity", "unit", "unit_price", "price")]
    return F.greatest(many_codes, *many_tokens)
