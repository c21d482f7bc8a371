"""Amount columns of order lines: normalized text, parsed numbers, final values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.amounts import is_missing_text, normalize_amount_text, parse_amount
from ordermill.schema import AMOUNT_COLUMNS


def total(amount: str) -> Column:
    """Sum of an amount column: exact for values below 10**22, which are added as decimals; greater ones are added as doubles."""
    exact = F.col(amount).try_cast("decimal(28,6)")
    rest = F.sum(F.when(exact.isNull(), F.col(amount)))
    return F.when(rest.isNull(), F.sum(exact).cast("double")).otherwise(rest + F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)))


def with_amount_texts(lines: DataFrame) -> DataFrame:
    return lines.select("*", *[normalize_amount_text(c).alias(f"{c}_text") for c in AMOUNT_COLUMNS])


def with_parsed_amounts(lines: DataFrame) -> DataFrame:
    """Add quantity_num, unit_price_num and price_num (null when not a number)."""
    return lines.select("*", *[parse_amount(c).alias(f"{c}_num") for c in AMOUNT_COLUMNS])


def coerce_amounts(lines: DataFrame) -> DataFrame:
    """Final amounts: parsed numbers with null becoming 0.0, plus parse flags.

    Expects the ``*_num`` columns of :func:`with_parsed_amounts`.
    """
    return lines.select(
        "*",
        F.coalesce("quantity_num", F.lit(0.0)).alias("quantity_value"),
        F.coalesce("unit_price_num", F.lit(0.0)).alias("unit_price_value"),
        F.coalesce("price_num", F.lit(0.0)).alias("price_value"),
        F.col("quantity_num").isNotNull().alias("quantity_parsed"),
        F.col("price_num").isNotNull().alias("price_parsed"),
    )


def amount_expressions(lines: DataFrame) -> DataFrame:
    """Distinct amount texts (other than digits only) over all lines, with value and use count.

    Cells are counted map-side per text before the shuffle, so evaluation runs
    once per distinct text however many lines carry it.
    """
    cells = lines.select(F.explode(F.array(*[normalize_amount_text(c) for c in AMOUNT_COLUMNS])).alias("text"))
    digits_only = F.col("text").rlike(r"\A\p{Nd}+\z")
    counted = (
        cells.filter(~is_missing_text(F.col("text")) & ~digits_only)
        .groupBy("text").agg(F.count(F.lit(1)).alias("n_lines"))
    )
    return counted.select("text", parse_amount(F.col("text"), normalized=True).alias("value"), "n_lines")


def arithmetic_mismatches(lines: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Lines whose subtotal differs from quantity × unit price by more than ``tolerance``."""
    expected = F.col("quantity_num") * F.col("unit_price_num")
    return (
        lines.filter(
            F.col("quantity_num").isNotNull() & F.col("unit_price_num").isNotNull() & F.col("price_num").isNotNull()
        )
        .filter(F.abs(expected - F.col("price_num")) > tolerance)
        .select(
            "doc_id", "line_pos", "quantity_num", "unit_price_num", "price_num",
            expected.alias("expected"), (F.col("price_num") - expected).alias("diff"),
        )
    )
