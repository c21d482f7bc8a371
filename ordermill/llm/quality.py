"""Quality filtering by weak supervision.

Each rule looks at one property of a text and votes good, bad or abstains.  No rule
decides alone: expectation-maximisation finds, from how the votes of all documents
agree, how often each rule gives each vote on good and on bad texts.  A document is
kept by its posterior probability of being good.

Only the number of documents per pattern of votes reaches the driver: at most
3 ** (number of rules) counts, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm import textscan, weak_labels
from ordermill.llm.common import bound_batches, packed
from ordermill.session import materialize

SYMBOLS = b"#*$%&|<>"
#: Words of a window whose repetition within a text counts.
REPEAT_WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters", "n_marks", "n_echoes"]

#: Votes: (name, share, good at most, bad above); in between a rule abstains.
RULES = [
    ("symbols", "n_symbols / n_words", 0.05, 0.2),
    ("marks", "n_marks / n_words", 0.35, 0.8),
    ("echoes", "n_echoes / n_words", 0.05, 0.2),
    ("repetition", "n_repeat_words / n_words", 0.1, 0.3),
    ("lines", "n_dup_lines / n_lines", 0.1, 0.3),
    ("capitals", "n_upper / greatest(n_letters, 1)", 0.15, 0.4),
    ("word_length", "abs(word_chars / n_words - 5.5)", 2.5, 4.5),
    ("length", "20 / n_words", 0.4, 1.0),
]
GOOD, BAD, ABSTAIN = 0, 1, weak_labels.ABSTAIN


def _table(*ranges: bytes) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[np.frombuffer(b"".join(ranges), np.uint8)] = True
    return flags


UPPER, LOWER, DIGITS = (bytes(range(ord(a), ord(b) + 1)) for a, b in ("AZ", "az", "09"))
SPACES = b" \t\n\x0b\x0c\r"
#: Byte classes: symbols, capitals, ASCII letters, other visible ASCII, and the first byte of each visible character.
IS_SYMBOL, IS_UPPER, IS_LETTER = _table(SYMBOLS), _table(UPPER), _table(UPPER, LOWER)
IS_MARK = ~_table(UPPER, LOWER, DIGITS, SPACES, bytes(range(128, 256)))
IS_CHAR = ~_table(SPACES, bytes(range(0x80, 0xC0)))


def _count(texts: textscan.Texts) -> np.ndarray:
    """The ``COUNTS`` of each text, one column per text."""
    data, n = texts.data, len(texts)

    def per_text(table: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, np.int64)
        np.cumsum(table[data], out=sums[1:])
        return np.diff(sums[texts.offsets])

    found = textscan.words(texts)
    hashes, text_of = textscan.span_hashes(data, found.starts, found.ends), found.text_of
    echoes = (hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1])

    windows, of, at = textscan.windows(hashes, found, REPEAT_WINDOW)
    covered = np.zeros(len(hashes), bool)
    begin = at[textscan.repeated(windows, of)]
    for k in range(REPEAT_WINDOW):
        covered[begin + k] = True

    # Lines end at \\n and at the end of a text; only those with a word matter.
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(breaks + 1, texts.offsets[:-1])
    starts = starts[np.unique(np.searchsorted(starts, found.starts, "right") - 1)]
    ends = np.union1d(breaks, texts.offsets[1:])
    ends = ends[np.searchsorted(ends, starts, "right")]
    line_of = np.searchsorted(texts.offsets, starts, "right") - 1
    lines = np.bincount(line_of, minlength=n)
    _, line_kinds = textscan.distinct(textscan.span_hashes(data, starts, ends), line_of)

    return np.stack([
        found.counts, per_text(IS_CHAR), per_text(IS_SYMBOL), lines - np.bincount(line_kinds, minlength=n),
        np.bincount(text_of[covered], minlength=n), lines, per_text(IS_UPPER), per_text(IS_LETTER), per_text(IS_MARK),
        np.bincount(text_of[1:][echoes], minlength=n),
    ]).astype(np.int64)


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with a struct column ``_counts`` of ``COUNTS``; null texts count as empty."""
    bound_batches(docs.sparkSession)

    @F.pandas_udf(", ".join(f"{c} bigint" for c in COUNTS))
    def counts(column):
        import pandas as pd

        parts = [_count(texts) for _, _, texts in textscan.slices(pa.array(column, pa.string(), from_pandas=True))]
        return pd.DataFrame(np.concatenate(parts, axis=1).T if parts else np.empty((0, len(COUNTS)), np.int64), columns=COUNTS)

    return docs.withColumn("_counts", counts(F.col(text_col).cast("string")))


def votes(docs: DataFrame) -> Column:
    """One digit per rule, in the order of ``RULES``; a text without words gets only abstentions."""
    def vote(share: str, good: float, bad: float) -> Column:
        for name in COUNTS:
            share = share.replace(name, f"_counts.{name}")
        return F.expr(f"CASE WHEN _counts.n_words = 0 THEN {ABSTAIN} WHEN {share} <= {good} THEN {GOOD} WHEN {share} > {bad} THEN {BAD} ELSE {ABSTAIN} END")

    return F.concat(*(vote(*rule[1:]).cast("string") for rule in RULES))


def chances(patterns: dict[str, int]) -> np.ndarray:
    """Probability of a good text for each counted pattern of votes, in their order."""
    seen = weak_labels.as_votes(list(patterns), len(RULES))
    start = np.where((seen == BAD).any(axis=1), 0.1, 0.9)
    return weak_labels.posterior(seen, *weak_labels.estimate(seen, np.array(list(patterns.values()), float), start))


def judge_quality(docs: DataFrame, text_col: str = "text", least: float = 0.5, keep_text: bool = True) -> DataFrame:
    """All rows and columns of ``docs`` (``keep_text``: also the text), with ``_counts``, ``_votes``, ``_quality`` and ``_kept`` added.

    ``_quality`` is the posterior probability that the text is good.  ``_kept`` is false
    below ``least``, for texts of fewer than 20 words, and where more than 30 % of the
    words lie in repeated passages.  Null, empty and blank texts have no words and go.
    Repeated rows are judged alike; an empty table gives no rows.
    """
    counted = text_counts(docs, text_col).withColumn("_votes", votes(docs))
    judged = materialize(counted if keep_text else counted.drop(text_col), "quality-votes")
    patterns = {r["_votes"]: r["count"] for r in judged.groupBy("_votes").count().collect()}
    table = docs.sparkSession.createDataFrame(
        [(p, float(q)) for p, q in zip(patterns, chances(patterns), strict=True)], "_votes string, _quality double")
    short = F.expr("_counts.n_words < 20 OR 100 * _counts.n_repeat_words > 30 * _counts.n_words")
    return judged.join(F.broadcast(table), "_votes").withColumn("_base_failed", short).withColumn(
        "_kept", ~short & (F.col("_quality") >= least))


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with their own columns."""
    return judge_quality(packed(docs), f"row.`{text_col}`").filter("_kept").select("row.*")
