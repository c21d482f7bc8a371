"""Prices, proposed synonyms, review decisions, order files and model calls on rows made up for the tests."""

import datetime

from pyspark.sql import functions as F
from ordermill.operators.wordboxes import flatten_word_boxes
from ordermill.plans.clean import unanswered_calls
from ordermill.plans.products import apply_decisions, drifted_names, monthly_prices, split_decisions
from ordermill.schema import WORD_BOXES


def _rows(df, *cols):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=repr)


def _day(month, day):
    return datetime.datetime(2025, month, day, 12)


def test_prices_compare_with_the_last_month_that_has_one(spark):
    lines = spark.createDataFrame(
        [("A", "C1", "P1", _day(1, 3), "d1", 0, 10.0), ("A", "C1", "P1", _day(1, 3), "d1", 0, 10.0),
         ("A", "C1", "P1", _day(3, 1), "d2", 0, 10.0), ("A", "C1", "P1", _day(4, 1), "d3", 1, 12.0),
         ("A", "C1", "P1", _day(4, 1), "d3", 0, 11.0), (None, "C1", "P1", _day(4, 1), "d4", 0, 9.0)],
        "customer_name string, catalog_id string, product_id string, received_at timestamp, doc_id string, line_pos int, unit_price_num double")
    got = _rows(monthly_prices(lines), "customer_name", F.month("month"), "last_price", "least_price", "greatest_price", "n_orders", "previous_price", "changed")
    assert got == sorted([
        ("A", 1, 10.0, 10.0, 10.0, 1, None, False), ("A", 3, 10.0, 10.0, 10.0, 1, 10.0, False),
        ("A", 4, 12.0, 11.0, 12.0, 1, 10.0, True), (None, 4, 9.0, 9.0, 9.0, 1, None, False)], key=repr)


def test_only_names_never_written_exactly_drift(spark):
    matched = spark.createDataFrame(
        [("d1", "C1", "appel", "apple", 0.8), ("d2", "C1", "appel", "apple", 0.8), ("d2", "C1", "aple", "apple", 0.7),
         ("d1", "C1", "paer", "pear", 0.7), ("d1", "C1", "pear", "pear", 1.0), ("d1", "C1", "fgi", "fig", 0.6),
         ("d1", "C1", "lime!", "lime", 0.81), ("d1", "C1", "plmu", "plum", 0.7)],
        "doc_id string, catalog_id string, item_name string, matched_name string, match_score double")
    synonyms = spark.createDataFrame([("plmu", "plum")], "alias string, canonical string")
    assert _rows(drifted_names(matched, synonyms), "canonical", "alias", "n_lines", "n_docs", "name_lines", "rank") == [
        ("apple", "aple", 1, 1, 3, 1), ("apple", "appel", 2, 2, 3, 1), ("fig", "fgi", 1, 1, 1, 2)]


def test_latest_valid_decision_counts(spark):
    decisions = spark.createDataFrame(
        [(1, "C1", "x", "P1", _day(1, 1)), (2, "C1", "x", "P2", _day(1, 2)), (3, "C1", "x", "P9", _day(1, 3)),
         (4, "C1", "y", "P1", _day(1, 1)), (5, "C1", "y", None, _day(1, 1)), (6, "C1", "ok", None, _day(1, 1))],
        "decision_id long, catalog_id string, item_name string, product_id string, decided_at timestamp")
    catalog = spark.createDataFrame(
        [("C1", 0, "P1", "one"), ("C1", 2, "P2", "late"), ("C1", 1, "P2", "two")], "catalog_id string, catalog_pos long, product_id string, name string")
    valid, void = split_decisions(decisions, catalog)
    assert _rows(void, "decision_id") == [(3,)]
    lines = spark.createDataFrame(
        [("C1", "x", "review"), ("C1", "y", "review"), ("C1", "z", "review"), ("C1", "ok", "accepted")],
        "catalog_id string, item_name string, route string").withColumns({"product_id": F.lit("P0"), "matched_name": F.lit("zero")})
    assert _rows(apply_decisions(lines, valid), "item_name", "outcome", "product_id", "matched_name") == [
        ("ok", "accepted", "P0", "zero"), ("x", "corrected", "P2", "two"), ("y", "refused", None, None), ("z", "waiting", "P0", "zero")]


def test_calls_without_a_usable_reply_are_pending(spark):
    calls = spark.createDataFrame([("d", 1, "fill"), ("d", 2, "fill"), ("d", None, "header"), ("e", None, "header")], "doc_id string, line_pos int, task string")
    replies = spark.createDataFrame(
        [("d", 1, "fill", False), ("d", 1, "fill", False), ("d", 2, "fill", False), ("d", 2, "fill", True), ("d", None, "header", True), ("e", 0, "header", True)],
        "doc_id string, line_pos int, task string, ok boolean")
    assert _rows(unanswered_calls(calls, replies)) == [("d", 1, "fill", 2), ("e", None, "header", 0)]


def test_words_have_centres_with_missing_coordinates_as_zero(spark):
    words = [(["a", "b"], [(None, 3), (9, 3), (9, 8), (0, 8)]), (["c"], [])]
    boxes = spark.createDataFrame([("d", 0, [([(words,)],)])], WORD_BOXES)
    assert _rows(flatten_word_boxes(boxes), "word_no", "text", "center_x", "center_y") == [(0, "ab", 4, 5), (1, "c", None, None)]
