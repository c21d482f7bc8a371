import pytest
from ordermill.functions.amounts import evaluate_text, normalize_amount_text, parse_amount
from ordermill.operators.amounts import total

# (cell text, parsed number) pairs; None means not a number.
CASES = [
    ("1,200", 1200.0), ("12×1242", 14904.0), ("（2＋3）x4", 20.0), ("１２", 12.0), ("－5", -5.0),
    ("0x10", 0.0), ("12×1242瑰", None), ("12d", None), ("1/0", None), ("nan", None), ("NaN", None),
    ("", None), ("  ", None), ("1.5", 1.5), ("15*19", 285.0), ("約10", None), ("12斤", None),
    ("-" * 3000 + "7", 7.0), ("(" * 3000 + "7" + ")" * 3000, 7.0), ("９" * 400, None), ("9" * 400, None), ("2-3-4", -5.0), ("8/4/2", 1.0),
    ("2+3*-4", -10.0), ("(2+3", None), ("2+3)", None), ("2 3", None), ("()", None), ("+", None),
    ("52d", None), (" 7 ", 7.0), ("3/4", 0.75), ("2**3", None), (None, None),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_evaluate_after_normalizing(text, expected):
    norm = None if text is None else text.replace(",", "").strip().translate(str.maketrans("×xX＋－（）", "***+-()"))
    assert evaluate_text(norm) == expected


def test_column_parse_agrees_with_python(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = dict(df.select("t", parse_amount("t").alias("v")).collect())
    for text, expected in CASES:
        assert got[text] == expected, text


def test_normalize_keeps_full_width_digits(spark):
    df = spark.createDataFrame([("１,２ x3",), (None,)], "t string")
    out = [r[0] for r in df.select(normalize_amount_text("t")).collect()]
    assert out == ["１２ *3", None]


def test_total_counts_amounts_beyond_decimals(spark):
    rows = [("a", 0.1), ("a", 0.2), ("b", 1e33), ("b", 5.0), ("c", None)]
    out = spark.createDataFrame(rows, "doc_id string, price double").groupBy("doc_id").agg(total("price").alias("t")).collect()
    assert dict(out) == {"a": 0.3, "b": 1e33 + 5.0, "c": None}
