"""Nested word boxes of a vision service: words with their centres, and the text lines they form."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINES = T.ArrayType(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType())]))


def flatten_word_boxes(boxes: DataFrame) -> DataFrame:
    """One row per word: its symbols joined, and the centre of its box.

    The centre is the floored midpoint of vertices 0 and 2 (opposite corners); the
    service leaves a coordinate of 0 out, so null counts as 0.  A word without these
    corners has no centre.
    """
    blocks = boxes.select("doc_id", "page_no", F.posexplode("blocks").alias("block_no", "b"))
    paras = blocks.select("doc_id", "page_no", "block_no", F.posexplode("b.paragraphs").alias("paragraph_no", "p"))
    words = paras.select("doc_id", "page_no", "block_no", "paragraph_no", F.posexplode("p.words").alias("word_no", "w"))
    corners = [F.get(F.col("w.vertices"), i) for i in (0, 2)]

    def centre(axis: str) -> F.Column:
        low, high = [F.when(c.isNotNull(), F.coalesce(c[axis], F.lit(0))) for c in corners]
        return F.floor((low + high) / 2).cast("int")

    return words.select(
        "doc_id", "page_no", "block_no", "paragraph_no", "word_no",
        F.array_join("w.symbols", "").alias("text"),
        centre("x").alias("center_x"),
        centre("y").alias("center_y"),
    )


def join_words(texts: list[str], xs: list[int], ys: list[int], tops: list[int], bottoms: list[int]) -> list[dict]:
    """Lines of one page from its words, top to bottom: ``text`` and ``n_words`` each.

    Two words are on one line when the centre height of each lies within the other's
    extent, or when other words link them so.
    """
    line = list(range(len(texts)))

    def find(i: int) -> int:
        while line[i] != i:
            line[i] = line[line[i]]
            i = line[i]
        return i

    by_height = sorted(range(len(texts)), key=lambda i: ys[i])
    for k, i in enumerate(by_height):
        for j in by_height[k + 1 :]:
            if ys[j] > bottoms[i]:
                break
            if tops[j] <= ys[i]:
                line[find(j)] = find(i)
    lines: dict[int, list[int]] = {}
    for i in by_height:
        lines.setdefault(find(i), []).append(i)
    return [{"text": " ".join(texts[i] for i in sorted(words, key=lambda i: (xs[i], ys[i], texts[i]))), "n_words": len(words)}
            for words in lines.values()]


@F.pandas_udf(LINES)
def _page_lines(texts: pd.Series, xs: pd.Series, ys: pd.Series, tops: pd.Series, bottoms: pd.Series) -> pd.Series:
    return pd.Series([join_words(*map(list, page)) for page in zip(texts, xs, ys, tops, bottoms, strict=True)], dtype=object)


def text_lines(boxes: DataFrame) -> DataFrame:
    """One row per text line of a page: ``doc_id, page_no, line_no, text, n_words``.

    Lines are numbered from the top and read from left to right.  A repeated page counts
    once.  Words without text or with fewer than three corners are left out, and a
    missing coordinate is 0.
    """
    none = F.array()
    paragraphs = F.flatten(F.transform("blocks", lambda b: F.coalesce(b["paragraphs"], none)))
    words = F.flatten(F.transform(paragraphs, lambda p: F.coalesce(p["words"], none)))

    def measured(word: F.Column) -> F.Column:
        ys = F.transform(word["vertices"], lambda v: F.coalesce(v["y"], F.lit(0)))

        def middle(axis: str) -> F.Column:
            ends = [F.coalesce(F.get(word["vertices"], i)[axis], F.lit(0)) for i in (0, 2)]
            return F.floor((ends[0] + ends[1]) / 2).cast("int")

        return F.struct(F.array_join(word["symbols"], "").alias("text"), middle("x").alias("x"), middle("y").alias("y"),
                        F.array_min(ys).alias("top"), F.array_max(ys).alias("bottom"))

    cornered = F.filter(words, lambda w: F.size(w["vertices"]) >= 3)
    pages = boxes.dropDuplicates(["doc_id", "page_no"]).select(
        "doc_id", "page_no", F.filter(F.transform(cornered, measured), lambda w: w["text"] != "").alias("w"))
    lines = _page_lines(*[F.col(f"w.{c}") for c in ("text", "x", "y", "top", "bottom")])
    return pages.filter(F.size("w") > 0).select("doc_id", "page_no", F.posexplode(lines).alias("line_no", "line")).select(
        "doc_id", "page_no", "line_no", "line.text", "line.n_words")
