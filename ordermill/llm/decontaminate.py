"""Benchmark passages in a corpus, found by spaced-seed hashing.

A seed is a fixed mask over twelve successive words of which only eight count, so a
passage is still met where some of its words were replaced.  All windows of the
benchmark are hashed under each mask and joined with the windows of every text.  Whole
items are also cut into one block more than words may be replaced, so one block is left
as it was and no such item is missed.  Each hit lines a text up with an item; the words
around it are then compared one by one.

The benchmark side of the join is sent to the workers in blocks of bounded size; a
larger benchmark takes more passes over the texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm import textscan
from ordermill.llm.common import bound_batches, packed

#: Word positions that count.  With one word in five replaced, some window of a 30-word passage still hits in 99 of 100 cases.
MASKS = [(0, 1, 2, 4, 7, 8, 10, 11), (0, 1, 3, 4, 5, 8, 9, 11), (0, 2, 3, 6, 7, 9, 10, 11), (0, 1, 2, 3, 4, 5, 6, 7)]
#: Items below this many words are too common to look for.
LEAST_WORDS = 5
#: An item counts if at most one word in so many is replaced.
REPLACED = 5
#: A part of an item counts with so many equal words, if at most a quarter of it differs.
LEAST_EQUAL = 12
#: Most bytes of benchmark text in one block.
BLOCK_BYTES = 8 << 20


def _hashes(texts: textscan.Texts) -> tuple[np.ndarray, textscan.Words]:
    found = textscan.words(texts)
    return textscan.span_hashes(textscan.lower_ascii(texts.data), found.starts, found.ends), found


def _seeds(hashes: np.ndarray, text_of: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of each window that lies within one text."""
    n = len(hashes) - mask[-1]
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.full(n, len(mask) * 64 + mask[-1], np.uint64)
    for k in mask:
        total = (total ^ hashes[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    at = np.flatnonzero(text_of[:n] == text_of[mask[-1] :])
    return total[at], at


class Benchmark:
    """A block of items, ready to be looked up."""

    def __init__(self, items: pd.DataFrame):
        self.items = items["item"].tolist()
        parts = [(texts, *_hashes(texts)) for _, _, texts in textscan.slices(pa.array(items["text"], pa.string(), from_pandas=True))]
        self.hashes = np.concatenate([h for _, h, _ in parts]) if parts else np.empty(0, np.uint64)
        sizes = np.concatenate([f.counts for _, _, f in parts]) if parts else np.empty(0, np.int64)
        self.first = np.concatenate(([0], np.cumsum(sizes)))
        self.item_of = np.repeat(np.arange(len(sizes)), sizes)
        edges = [self.first[k] + np.arange(n // REPLACED + 2) * n // (n // REPLACED + 1) for k, n in enumerate(sizes) if n >= LEAST_WORDS]
        starts = np.concatenate([e[:-1] for e in edges]) if edges else np.empty(0, np.int64)
        lengths = np.concatenate([np.diff(e) for e in edges]) if edges else np.empty(0, np.int64)
        self.masks = MASKS + [tuple(range(n)) for n in np.unique(lengths).tolist()]
        self.tables = []
        for k, mask in enumerate(self.masks):
            seeds, at = _seeds(self.hashes, self.item_of, mask)
            if k >= len(MASKS):  # only the blocks of this length
                block = np.isin(at, starts[lengths == len(mask)])
                seeds, at = seeds[block], at[block]
            order = np.argsort(seeds)
            maybe = np.zeros(1 << 20, bool)
            maybe[(seeds >> np.uint64(44)).astype(np.int64)] = True
            self.tables.append((seeds[order], at[order], maybe))

    def find(self, texts: textscan.Texts) -> list[list[dict]]:
        """Each text's best stretch per item."""
        hashes, found = _hashes(texts)
        text_of = found.text_of
        lines = []
        for mask, (seeds, places, maybe) in zip(self.masks, self.tables, strict=True):
            own, at = _seeds(hashes, text_of, mask)
            likely = np.flatnonzero(maybe[(own >> np.uint64(44)).astype(np.int64)])
            own, at = own[likely], at[likely]
            low, high = np.searchsorted(seeds, own, "left"), np.searchsorted(seeds, own, "right")
            times = high - low
            where = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            lines.append(np.stack([np.repeat(at, times), places[where]]))
        at, place = np.concatenate(lines, axis=1)
        likely = self._likely(hashes, found.first[text_of[at]], found.first[text_of[at] + 1], place, at - place)
        at, place = at[likely], place[likely]
        # All hits that line up a text and an item in the same way are one case.
        cases = np.unique(np.stack([text_of[at], self.item_of[place], at - place]), axis=1) if at.size else np.empty((3, 0), np.int64)
        out: list[dict] = [{} for _ in range(len(texts))]
        for text, item, shift in cases.T.tolist():
            best = self._compare(hashes, found.first[text], found.first[text + 1], item, shift)
            if best and best["n_equal"] > out[text].get(item, {"n_equal": 0})["n_equal"]:
                out[text][item] = best
        return [[stretches[i] for i in sorted(stretches)] for stretches in out]

    def _likely(self, hashes: np.ndarray, start: np.ndarray, end: np.ndarray, place: np.ndarray, shift: np.ndarray) -> np.ndarray:
        """The hits around which enough words are equal, in any order of equal and differing ones."""
        item = self.item_of[place]
        low, high = np.maximum(self.first[item], start - shift), np.minimum(self.first[item + 1], end - shift)
        size = self.first[item + 1] - self.first[item]
        need, n = np.minimum(LEAST_EQUAL, size - size // REPLACED), high - low
        total, out, begin = np.concatenate(([0], np.cumsum(n))), [], 0
        while begin < len(n):  # some million words at a time
            stop = max(begin + 1, int(np.searchsorted(total, total[begin] + (1 << 21), "right")) - 1)
            first = total[begin:stop] - total[begin]
            own = np.arange(total[stop] - total[begin]) + np.repeat(low[begin:stop] - first, n[begin:stop])
            equal = hashes[own + np.repeat(shift[begin:stop], n[begin:stop])] == self.hashes[own]
            out.append(begin + np.flatnonzero(np.add.reduceat(equal, first, dtype=np.int64) >= need[begin:stop]))
            begin = stop
        return np.concatenate(out) if out else np.empty(0, np.int64)

    def _compare(self, hashes: np.ndarray, start: int, end: int, item: int, shift: int) -> dict | None:
        low, high = max(self.first[item], start - shift), min(self.first[item + 1], end - shift)
        equal = hashes[low + shift : high + shift] == self.hashes[low:high]
        size = self.first[item + 1] - self.first[item]
        n_equal = int(equal.sum())
        if n_equal >= size - size // REPLACED:
            begin, stop = int(np.argmax(equal)), len(equal) - int(np.argmax(equal[::-1]))
        else:
            # The stretch with the greatest sum, where a differing word costs three equal ones.
            sums = np.concatenate(([0], np.cumsum(np.where(equal, 1, -3))))
            least = np.minimum.accumulate(sums)
            stop = int(np.argmax(sums - least))
            begin = int(np.flatnonzero(sums[: stop + 1] == least[stop])[-1])
            n_equal = int(equal[begin:stop].sum())
            if n_equal < LEAST_EQUAL:
                return None
        return {"item": self.items[item], "first_word": int(low + shift + begin - start), "n_words": stop - begin, "n_equal": n_equal}


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with an array ``_found`` added: ``item, first_word, n_words, n_equal``.

    An entry is the stretch of words in which the text agrees best with a benchmark item;
    A-Z count as lower case.  Null and empty texts or items agree with nothing, and equal
    items are all listed.  Items without an id have a null ``item``.  An empty benchmark
    leaves every array empty.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text).cast("string").alias("text")).filter("text IS NOT NULL")
    size = items.select(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // BLOCK_BYTES
    item_type = items.schema["item"].dataType.simpleString()
    entry = f"array<struct<item:{item_type},first_word:int,n_words:int,n_equal:int>>"

    def search(block: int):
        own = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block).toPandas().astype({"item": object})
        sent = spark.sparkContext.broadcast(own.where(own.notna(), None))  # about BLOCK_BYTES
        ready: list[Benchmark] = []

        @F.pandas_udf(entry)
        def find(column: pd.Series) -> pd.Series:
            if not ready:
                ready.append(Benchmark(sent.value))
            return pd.Series([f for _, _, texts in textscan.slices(pa.array(column, pa.string(), from_pandas=True)) for f in ready[0].find(texts)], dtype=object)

        return find(F.col(text_col).cast("string"))

    return docs.withColumn("_found", F.concat(*map(search, range(n_blocks))))


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per text and benchmark item found in it: ``id_col, item, first_word, n_words, n_equal``."""
    return find_benchmark(docs, benchmark).select(id_col, F.explode("_found").alias("f")).select(id_col, "f.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found."""
    return find_benchmark(packed(docs), benchmark, "row.text").filter(F.size("_found") == 0).select("row.*")
