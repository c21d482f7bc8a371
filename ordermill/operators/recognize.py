"""Batch recognition of uploaded files with a caller-supplied recogniser.

The recogniser is any Python callable; Spark runs it in parallel tasks over
Arrow batches of uploads.  A failure is isolated: an exception for a file or
a page becomes an ``error`` value on that file's or page's row, never a failed
job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill import schema as S

PAGES = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("upload_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("texts", T.ArrayType(T.StringType())),
    T.StructField("tables", T.ArrayType(S.PAGE_TABLE)),
    T.StructField("error", T.StringType()),
])

TEXTS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("upload_id", T.LongType()),
    T.StructField("text_pos", T.IntegerType()),
    T.StructField("raw", T.StringType()),
    T.StructField("error", T.StringType()),
])

#: Leading bytes of the accepted file kinds.
SIGNATURES = {"pdf": [b"%PDF-"], "img": [b"\x89PNG\r\n\x1a\n", b"\xff\xd8\xff"]}


def signature_check(kind: str) -> Callable[[bytes], list]:
    """A recogniser that only checks the file signature; it finds no text.

    It stands in where no recognition engine is installed: unreadable files
    (empty, or not of the declared kind) fail, readable ones give one empty
    page.
    """
    def recognise(content: bytes):
        if not content:
            raise ValueError("empty file")
        if not any(content.startswith(sig) for sig in SIGNATURES[kind]):
            raise ValueError("file signature does not match " + kind)
        return [{"texts": [], "tables": []}] if kind == "pdf" else []
    return recognise


def recognize_pages(uploads: DataFrame, recogniser: Callable[[bytes], Iterable]) -> DataFrame:
    """Pages of every upload: ``recogniser(content)`` yields per page a dict
    with ``texts`` and ``tables`` (html, texts), or an exception instance for a
    failed page."""

    def run(batches):
        for pdf in batches:
            out = []
            for doc_id, upload_id, content in zip(pdf["doc_id"], pdf["upload_id"], pdf["content"]):
                pages = []
                try:
                    for page in recogniser(bytes(content) if content is not None else b""):
                        pages.append(page)
                except Exception as exc:  # one bad file must not fail the batch; its pages so far stay
                    pages.append(exc)
                for page_no, page in enumerate(pages):
                    if isinstance(page, Exception):
                        out.append((doc_id, upload_id, page_no, None, None, f"{type(page).__name__}: {page}"))
                    else:
                        tables = [{"html": t.get("html"), "texts": t.get("texts")} for t in page.get("tables") or []]
                        out.append((doc_id, upload_id, page_no, list(page.get("texts") or []), tables, None))
            yield pd.DataFrame(out, columns=PAGES.fieldNames())

    return uploads.select("doc_id", "upload_id", "content").mapInPandas(run, PAGES)


def recognize_text(uploads: DataFrame, recogniser: Callable[[bytes], Iterable[str]]) -> DataFrame:
    """Text units of every upload in recognition order; a failure gives one error row."""

    def run(batches):
        for pdf in batches:
            out = []
            for doc_id, upload_id, content in zip(pdf["doc_id"], pdf["upload_id"], pdf["content"]):
                try:
                    texts = list(recogniser(bytes(content) if content is not None else b""))
                except Exception as exc:  # one bad file must not fail the batch
                    out.append((doc_id, upload_id, None, None, f"{type(exc).__name__}: {exc}"))
                    continue
                out.extend((doc_id, upload_id, i, t, None) for i, t in enumerate(texts))
            yield pd.DataFrame(out, columns=TEXTS.fieldNames())

    return uploads.select("doc_id", "upload_id", "content").mapInPandas(run, TEXTS)


def admitted_uploads(uploads: DataFrame, mode: str) -> DataFrame:
    """The current upload of every admitted document of ``mode`` ('pdf' or 'img')."""
    from ordermill.operators.intake import ingest

    docs = ingest(uploads.drop("content")).filter(F.col("admitted") & (F.col("mode") == mode))
    return uploads.join(docs.select("doc_id", "upload_id"), ["doc_id", "upload_id"], "left_semi")
