"""Personal data in texts: exact patterns, and further spans by weak supervision.

E-mail addresses, IP addresses, card numbers and international phone numbers have
exact patterns.  Everything else that might be personal (secrets, other long numbers,
names after a title) is a candidate.  Three kinds of labelers vote on candidates:
patterns of the span, word lists for what stands before it, and its punctuation.
Expectation-maximisation estimates from all candidates how reliable each labeler is;
its probabilities then train a logistic classifier of spans, which decides.

Offsets count code points and the end is exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm import weak_labels
from ordermill.llm.common import bound_batches, packed
from ordermill.session import materialize

BASE_KINDS = ["email", "ip", "card", "phone"]
#: Kinds that the classifier adds.
MORE_KINDS = ["secret", "number", "person"]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match can only begin where a run of digits does, so a long run is passed once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])++")
DIGITS = re.compile(r"[0-9]++")
#: Parts of a longer number that may be personal by themselves: groups as on cards and phones, and runs without a space.
PARTS = [re.compile(r"[0-9]{3}[ -][0-9]{3}[ -][0-9]{4}(?![0-9])"), re.compile(r"[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}(?![0-9])"),
         re.compile(r"[0-9]{4}(?:[ -][0-9]{4}){3}(?![0-9])"), re.compile(r"(?<!-)[0-9]++(?:-[0-9]++)*+")]
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SECRET = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+")
PERSON = re.compile(r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Señor|Señora)\b\.? ([A-ZÄÖÜÉÑ][^\W\d_]+(?: [A-ZÄÖÜÉÑ][^\W\d_]+)?)")

#: What stands before a span of each kind, in lower case.
BEFORE = {
    "secret": re.compile(r"token|secret|passw|pwd|api.?key|access.?key|bearer|credential"),
    "number": re.compile(r"card|iban|account|konto|compte|cuenta|ssn|passport|tel|phone|fax|mobil|call"),
    "person": re.compile(r"name|signed|contact|dear|sincerely"),
}


def luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost matches, found from each @ outwards, so that long words cost no second look."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            out.append((start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return out


def base_spans(text: str) -> tuple[dict[str, list[tuple[int, int]]], list[tuple[int, int]]]:
    """Spans of the exact kinds, and the other numbers that the card pattern meets."""
    found = {"email": _emails(text), "ip": [], "card": [], "phone": []}
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found["ip"].append(m.span())
    others = []
    for m in NUMBER.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if len(m[0]) < 40 else ""
        if 16 <= len(digits) <= 19 and luhn(digits):
            found["card"].append(m.span())
        elif len(m[0]) > 6:
            others.append(m.span())
    for m in PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            found["phone"].append(m.span())
    return found, others


def _personal(number: str) -> bool:
    """Whether a number has the digits of a card or the groups of a phone or social security number."""
    digits = re.sub("[^0-9]", "", number)
    return (13 <= len(digits) <= 19 and luhn(digits)) or bool(re.fullmatch(r"\d{3}-\d{2}-\d{4}|\d{3}[ -]\d{3}[ -]\d{4}", number))


def _outside(spans: Iterable[tuple[int, int]], taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans that overlap none of ``taken``; both are sorted."""
    out, t = [], 0
    for start, end in spans:
        while t < len(taken) and taken[t][1] <= start:
            t += 1
        if t == len(taken) or taken[t][0] >= end:
            out.append((start, end))
    return out


def _numbers(text: str, others: list[tuple[int, int]], taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Long numbers with their separators, without what is taken; a part that looks personal by itself stands alone."""
    free = set(_outside((m.span() for s, e in others for m in DIGITS.finditer(text, s, e)), taken))
    for first, last in others:
        stretches, joined = [], False
        for m in DIGITS.finditer(text, first, last):
            if m.span() in free:
                stretches.append((stretches.pop()[0] if joined else m.start(), m.end()))
            joined = m.span() in free
        for start, end in stretches:
            cuts, at = [start], start
            for m in DIGITS.finditer(text, start, end) if not _personal(text[start:end]) else ():
                part = next((p for r in PARTS if m.start() >= at and (p := r.match(text, m.start(), end)) and _personal(p[0])), None)
                if part:
                    cuts += part.span()
                    at = part.end()
            for s, e in pairwise([*cuts, end]):
                s, e = s + len(text[s:e]) - len(text[s:e].lstrip(" -")), s + len(text[s:e].rstrip(" -"))
                if e - s > 6:
                    yield s, e


def _votes(kind: str, text: str, start: int, end: int) -> tuple[str, str]:
    """A candidate's votes (0: personal, 1: not, 2: abstains) and its features (0 or 1 each)."""
    span, before, after = text[start:end], text[max(0, start - 30) : start].lower(), text[end : end + 1]
    n_digits = sum(map(str.isdigit, span))
    letters = any(map(str.isalpha, span))
    if kind == "secret":
        shaped = 0 if letters and 4 * n_digits >= len(span) and len(span) >= 32 else 1 if n_digits < 3 or not letters else 2
    elif kind == "number":
        shaped = 0 if _personal(span) else 1
    else:
        shaped = 0 if " " in span else 2
    listed = 0 if BEFORE[kind].search(before) else 2
    quoted = before[-1:] in ("'", '"') and after in ("'", '"') and after != ""
    assigned = before.rstrip(" '\"")[-1:] in ("=", ":") and before != ""
    joined = before[-1:] in ("/", ".", "_") or after in ("/", "_")
    pointed = 0 if quoted or assigned else 1 if joined else 2
    varied = 2 if kind == "person" else 0 if len(set(span)) >= 8 else 1 if len(set(span)) <= 3 else 2
    features = [*(kind == k for k in MORE_KINDS), shaped == 0, shaped == 1, len(span) >= 32, quoted, assigned, joined]
    return f"{shaped}{listed}{pointed}{varied}", "".join("01"[bool(f)] for f in features)


N_LABELERS, N_FEATURES = 4, len(MORE_KINDS) + 6


def find_spans(text: str | None) -> tuple[str, list[dict]]:
    """The exact kinds' spans as text, and the candidates outside them."""
    text = text or ""
    found, others = base_spans(text)
    taken = sorted(s for spans in found.values() for s in spans)
    secrets = _outside((m.span() for m in SECRET.finditer(text) if any(map(str.isdigit, m[0]))), taken)
    near = [("secret", *span) for span in secrets]
    near += [("number", *span) for span in _numbers(text, others, sorted(taken + secrets))]
    near += [("person", *m.span(1)) for m in PERSON.finditer(text)]
    near.sort(key=lambda c: (c[1], -c[2]))
    candidates, free, t = [], 0, 0
    for kind, start, end in near:
        while t < len(taken) and taken[t][1] <= start:
            t += 1
        if start >= free and (t == len(taken) or taken[t][0] >= end):
            votes, features = _votes(kind, text, start, end)
            candidates.append({"kind": kind, "start": start, "end": end, "votes": votes, "features": features})
            free = end
    return ",".join(f"{k}:{s}:{e}" for k in BASE_KINDS for s, e in found[k]), candidates


def span_classifier(patterns: pd.DataFrame, ridge: float = 1.0) -> dict[str, float]:
    """Probability of personal data by feature string, from counted ``votes, features`` patterns."""
    if patterns.empty:
        return {}
    seen = weak_labels.as_votes(list(patterns["votes"]), N_LABELERS)
    weight = patterns["count"].to_numpy(float)
    cast = np.maximum((seen != weak_labels.ABSTAIN).sum(axis=1), 1)
    start = 0.1 + 0.8 * (seen == 0).sum(axis=1) / cast
    target = weak_labels.posterior(seen, *weak_labels.estimate(seen, weight, start))
    x = np.array([[1, *map(int, f)] for f in patterns["features"]], float)
    theta = np.zeros(x.shape[1])
    for _ in range(50):  # Newton steps of a ridge-penalised logistic fit
        p = 1 / (1 + np.exp(-x @ theta))
        step = np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + ridge * np.eye(len(theta)), x.T @ (weight * (target - p)) - ridge * theta)
        theta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return dict(zip(patterns["features"], 1 / (1 + np.exp(-x @ theta)), strict=True))


def find_personal_data(docs: DataFrame, text_col: str = "text", least: float = 0.5, keep_text: bool = True) -> DataFrame:
    """All rows and columns of ``docs`` (``keep_text``: also the text), with ``_base`` and ``_spans`` added.

    Both are strings of ``kind:start:end`` joined by commas, by kind in the order of
    ``BASE_KINDS`` and ``MORE_KINDS``, then by start.  ``_base`` has the exact kinds;
    ``_spans`` has the candidates that the classifier gives ``least`` or more besides.
    Null and empty texts have no spans.  Repeated rows get the same spans.  The driver
    gets only the counts of vote and feature patterns, whose number is bounded.
    """
    bound_batches(docs.sparkSession)
    span = "struct<kind:string,start:int,end:int,votes:string,features:string>"

    @F.pandas_udf(f"base string, candidates array<{span}>")
    def find(column: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([find_spans(t) for t in column], columns=["base", "candidates"])

    found = docs.withColumn("_found", find(F.col(text_col).cast("string")))
    found = materialize(found if keep_text else found.drop(text_col), "personal-data")
    patterns = found.select(F.explode("_found.candidates").alias("c")).groupBy("c.votes", "c.features").count().toPandas()
    accepted = sorted(f for f, p in span_classifier(patterns).items() if p >= least)
    chosen = F.array(*map(F.lit, accepted)).cast("array<string>")
    more = F.filter("_found.candidates", lambda c: F.array_contains(chosen, c["features"]))

    def of_kind(kind: str) -> Column:
        return F.transform(F.filter(more, lambda c: c["kind"] == kind), lambda c: F.concat_ws(":", c["kind"], c["start"], c["end"]))

    base = F.col("_found.base")
    return found.withColumn("_base", base).withColumn(
        "_spans", F.concat_ws(",", F.when(base != "", base), *map(of_kind, MORE_KINDS))).drop("_found")


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with each span of personal data replaced by its kind, such as ``<email>``.

    Overlapping spans are replaced as one.  Texts without personal data stay as they are.
    """
    @F.pandas_udf("string")
    def replace(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans, strict=True):
            parts, at = [], 0
            for start, end, kind in sorted((int(s), int(e), k) for k, s, e in (x.split(":") for x in found.split(","))):
                if start >= at:
                    parts += [text[at:start], f"<{kind}>"]
                at = max(at, end)
            out.append("".join([*parts, text[at:]]))
        return pd.Series(out, dtype=object)

    found = find_personal_data(packed(docs), f"row.`{text_col}`")
    text = replace(F.col(f"row.`{text_col}`").cast("string"), "_spans")
    touched = found.filter("_spans <> ''").withColumn("_new", text).withColumn("row", F.col("row").withField(f"`{text_col}`", F.col("_new")))
    return found.filter("_spans = ''").select("row.*").unionByName(touched.select("row.*"))
