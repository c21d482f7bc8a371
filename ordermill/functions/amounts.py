"""Amount texts to numbers.

Plain numbers are parsed inside the JVM.  Only texts that are genuine arithmetic
(``12×1242``, ``（2＋3）x4``) or non-ASCII digits reach a vectorised Python
evaluator, which receives null for every other cell and evaluates each distinct
text of an Arrow batch once.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.functions.text import col_of, strip_ws

#: Operator spellings mapped to ASCII before parsing: times signs and full-width forms.
OPERATOR_FROM = "×xX＋－（）"
OPERATOR_TO = "***+-()"

_ASCII_NUMBER = r"\A(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z"


def normalize_amount_text(c) -> Column:
    """Remove thousands commas, strip white space, map operators to ASCII."""
    no_commas = F.regexp_replace(col_of(c), ",", "")
    return F.translate(strip_ws(no_commas), OPERATOR_FROM, OPERATOR_TO)


def is_missing_text(norm: Column) -> Column:
    return norm.isNull() | (norm == "") | (F.lower(norm) == "nan")


def needs_evaluation(norm: Column) -> Column:
    """Normalized text that is neither missing nor a plain ASCII number."""
    return ~is_missing_text(norm) & ~norm.rlike(_ASCII_NUMBER)


class _Parser:
    """Recursive-descent evaluator of + - * / and parentheses over decimal numbers."""

    _token = re.compile(r"\s*(?:([0-9]+(?:\.[0-9]*)?|\.[0-9]+)|([-+*/()]))", re.ASCII)

    def __init__(self, text: str):
        self.tokens = []
        pos = 0
        text = text.rstrip(" \t\f")
        while pos < len(text):
            m = self._token.match(text, pos)
            if not m or m.end() == pos:
                raise ValueError(text)
            number, op = m.groups()
            if number is not None:
                self.tokens.append(("n", float(number) if "." in number else int(number)))
            else:
                self.tokens.append(("o", op))
            pos = m.end()

    _rank = {"(": 0, "+": 1, "-": 1, "*": 2, "/": 2, "plus": 3, "minus": 3}

    @staticmethod
    def _apply(op: str, values: list) -> None:
        right = values.pop()
        if op in ("plus", "minus"):
            values.append(-right if op == "minus" else right)
            return
        left = values.pop()
        values.append(left + right if op == "+" else left - right if op == "-" else left * right if op == "*" else left / right)

    def parse(self):
        """Value of the expression, with stacks of its own, so that any depth of signs and parentheses works."""
        values, ops, wants_value = [], [], True
        for kind, tok in self.tokens:
            if kind == "n" or tok == "(":
                if not wants_value:
                    raise ValueError("missing operator")
                if kind == "n":
                    values.append(tok)
                    wants_value = False
                else:
                    ops.append(tok)
            elif wants_value:
                if tok not in "+-":
                    raise ValueError("missing value")
                ops.append("plus" if tok == "+" else "minus")
            else:
                while ops and ops[-1] != "(" and (tok == ")" or self._rank[ops[-1]] >= self._rank[tok]):
                    self._apply(ops.pop(), values)
                if tok != ")":
                    ops.append(tok)
                    wants_value = True
                elif not ops:
                    raise ValueError("missing (")
                else:
                    ops.pop()
        if wants_value or "(" in ops:
            raise ValueError("incomplete")
        while ops:
            self._apply(ops.pop(), values)
        return values[0]


def evaluate_text(text) -> float | None:
    """Value of a normalized amount text, or None when it is not a number or expression."""
    if text is None:
        return None
    s = str(text)
    if s == "" or s.lower() == "nan":
        return None
    try:
        if s.isdecimal():
            out = float("".join(str(unicodedata.decimal(ch)) for ch in s))
        else:
            out = float(_Parser(s).parse())
    except (ValueError, ZeroDivisionError, OverflowError, IndexError):
        return None
    if out != out or out in (float("inf"), float("-inf")):
        return None
    return out


@F.pandas_udf(T.DoubleType())
def _evaluate_udf(texts: pd.Series) -> pd.Series:
    cache: dict = {}
    out = []
    for t in texts:
        if t is None or (isinstance(t, float) and t != t):
            out.append(None)
            continue
        if t not in cache:
            cache[t] = evaluate_text(t)
        out.append(cache[t])
    return pd.Series(out, dtype="float64")


def parse_amount(c, normalized: bool = False) -> Column:
    """Number of an amount cell: plain numbers in the JVM, the rest by the evaluator."""
    norm = col_of(c) if normalized else normalize_amount_text(c)
    plain = F.when(~is_missing_text(norm) & norm.rlike(_ASCII_NUMBER), norm.try_cast("double"))
    plain = F.when(F.abs(plain) < float("inf"), plain)  # too long for a double
    evaluated = _evaluate_udf(F.when(needs_evaluation(norm), norm))
    return F.coalesce(plain, evaluated)


def is_numeric_text(c) -> Column:
    """True when the cell parses as an amount."""
    return parse_amount(c).isNotNull()
