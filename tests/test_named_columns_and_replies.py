"""Header names, word-box lines and model replies on rows made up for the tests."""

import datetime
import random

from pyspark.sql import functions as F
from ordermill.operators.header_names import order_by_names
from ordermill.operators.wordboxes import join_words, text_lines
from ordermill.plans.clean import classified_lines
from ordermill.schema import LINE_COLUMNS, TABLE_ROWS, WORD_BOXES

HEADER = ["No", "品號", "品 名", "QTY", "單位", "Unit Price", "金額"]
LINES = [["1", "A000001", "蘋果", "2", "袋", "5", "10"], ["2", "A000002", "香蕉", "3", "包", "4", None]]


def _rows(df, *cols):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=repr)


def test_moving_a_column_with_its_label_changes_nothing(spark):
    rows = []
    for doc, order in (("a", range(7)), ("b", [2, 0, 6, 1, 5, 3, 4])):
        def moved(cells, order=order):
            return [cells[i] for i in order]

        rows += [(doc, 0, 0, 0, [None] * 7), (doc, 0, 0, 1, moved(HEADER)), (doc, 0, 0, 1, moved(HEADER)), (doc, 0, 0, 2, moved(LINES[0])),
                 (doc, 1, 0, 0, moved(HEADER)), (doc, 1, 0, 1, moved(LINES[1])), (doc, 1, 0, 2, ["sum", "10"])]
    got = classified_lines(order_by_names(spark.createDataFrame(rows, TABLE_ROWS)))
    lines = [_rows(got.filter(F.col("doc_id") == d), "line_pos", "width", *LINE_COLUMNS) for d in "ab"]
    assert lines[0] == lines[1] == [(0, 7, *LINES[0]), (1, 7, *LINES[1]), (2, 2, "sum", "10", *[None] * 5)]


def test_documents_without_a_header_keep_their_order(spark):
    rows = [("a", 0, 0, 0, LINES[0]), ("a", 0, 0, 1, LINES[1]), ("a", 1, 0, 0, HEADER), ("b", 0, 0, 0, ["only", "two"])]
    assert _rows(order_by_names(spark.createDataFrame(rows, TABLE_ROWS)), "doc_id", "cells") == [
        ("a", LINES[0]), ("a", LINES[1]), ("b", ["only", "two"])]


def test_words_join_into_lines_as_by_comparing_all_pairs():
    rng = random.Random(5)
    for _ in range(200):
        n = rng.randint(1, 12)
        tops = [rng.randint(0, 30) for _ in range(n)]
        bottoms = [t + rng.randint(0, 9) for t in tops]
        ys = [rng.randint(t, b) for t, b in zip(tops, bottoms)]
        linked = [{j for j in range(n) if tops[i] <= ys[j] <= bottoms[i] and tops[j] <= ys[i] <= bottoms[j]} for i in range(n)]
        groups = {}
        for i in range(n):
            seen, todo = set(), [i]
            while todo:
                k = todo.pop()
                if k not in seen:
                    seen.add(k)
                    todo += linked[k]
            groups[min(seen)] = seen
        want = sorted(groups.values(), key=lambda g: min(ys[i] for i in g))
        got = join_words([str(i) for i in range(n)], [0] * n, ys, tops, bottoms)
        assert [set(map(int, line["text"].split())) for line in got] == want


def test_lines_read_from_left_to_right_and_skip_unplaced_words(spark):
    def word(text, x, y):
        return list(text), [(x or None, y), (x + 4, y), (x + 4, y + 6), (x or None, y + 6)]

    page = ("d", 0, [([([word("two", 50, 12), word("low", 0, 40)],)],), ([([word("one", 3, 10), (["x"], []), ([], [(1, 1)] * 4)],)],), (None,)])
    got = text_lines(spark.createDataFrame([page, page, ("e", 0, None)], WORD_BOXES))
    assert _rows(got, "doc_id", "page_no", "line_no", "text", "n_words") == [("d", 0, 0, "one two", 2), ("d", 0, 1, "low", 1)]
