"""Importance resampling: draw the documents that look most like a target corpus.

A text's features are its words and pairs of neighbouring words, hashed into buckets by
CRC-32.  How much more common a bucket is in the target than in the corpus is its gain; a
document's weight is the mean gain of its features.  Gumbel noise on top of the weights
makes the highest scores a sample without replacement.

The words of a batch are found by an Aho-Corasick automaton.  Its keys are the distinct
words between their delimiters, so nothing matches inside a word, and each carries its
number.  By that number the checksums and lengths of words are known, and the checksum of a
pair follows from those of its words: no pair is ever spelt out.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm import textscan
from ordermill.llm.common import bound_batches
from ordermill.session import materialize

#: Features fall into so many buckets, whatever the corpus.
BUCKETS = 10_000
#: Bytes of text that share an automaton.
SLICE_BYTES = 2 << 20

#: Digits, letters (A-Z in lower case) and all bytes of other characters make words; the rest parts them.
CLEAN = np.full(256, 32, np.uint8)
for _low, _high, _shift in ((48, 58, 0), (65, 91, 32), (97, 123, 0), (128, 256, 0)):
    CLEAN[_low:_high] = np.arange(_low, _high) + _shift


def _apply(table: np.ndarray, sums: np.ndarray) -> np.ndarray:
    out = table[0][sums & 255]
    for k in (1, 2, 3):
        out ^= table[k][(sums >> np.uint32(8 * k)) & 255]
    return out


def _zero_tables() -> list[np.ndarray]:
    """What 1, 2, 4, 8 ... further zero bytes do to a CRC-32, for each byte of it."""
    columns = np.uint32(1) << np.arange(32, dtype=np.uint32)
    for _ in range(8):
        columns = (columns >> np.uint32(1)) ^ ((columns & np.uint32(1)) * np.uint32(0xEDB88320))
    bits, tables = (np.arange(256)[:, None] >> np.arange(8)) & 1, []
    for _ in range(31):
        tables.append(np.stack([np.bitwise_xor.reduce(np.where(bits, columns[8 * b : 8 * b + 8], np.uint32(0)), axis=1) for b in range(4)]))
        columns = _apply(tables[-1], columns)
    return tables


ZEROS = _zero_tables()


def join_checksums(left: np.ndarray, right: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings in a row, from theirs and the second one's length in bytes."""
    out = left.copy()
    for k, table in enumerate(ZEROS):
        if not (lengths >> k).any():
            break
        rows = np.flatnonzero((lengths >> k) & 1)
        out[rows] = _apply(table, out[rows])
    return out ^ right


def features(texts: textscan.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The checksum of every feature, text after text, and the number of words of each text."""
    clean = np.insert(CLEAN[texts.data], texts.offsets[1:-1], 32)  # a word ends where its text does
    edges = texts.offsets + np.concatenate(([0], np.arange(len(texts) - 1), [max(len(texts) - 2, 0)]))
    solid = clean != 32
    counts = np.diff(np.searchsorted(np.flatnonzero(solid & ~np.concatenate(([False], solid[:-1]))), edges))
    line = clean.tobytes()
    known = sorted(set(line.split()))
    if not known:
        return np.empty(0, np.uint32), counts
    automaton = ahocorasick.Automaton()
    for k, word in enumerate(known):
        automaton.add_word(f" {word.decode('latin-1')} ", k)
    automaton.make_automaton()
    found = np.array([k for _, k in automaton.iter(f" {line.decode('latin-1')} ")])

    alone = np.array([zlib.crc32(w) for w in known], np.uint32)
    before = np.array([zlib.crc32(w + b" ") for w in known], np.uint32)
    lengths = np.array([len(w) for w in known])
    text_of = np.repeat(np.arange(len(counts)), counts)
    first = np.flatnonzero(text_of[1:] == text_of[:-1])
    second = found[first + 1]
    pairs = join_checksums(before[found[first]], alone[second], lengths[second])
    # A pair stands behind its first word.
    return np.insert(alone[found], first + 1, pairs), counts


def feature_buckets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, n_words, buckets`` per row, with the bucket of every feature as 16-bit numbers."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, texts in textscan.slices(batch.column(1), SLICE_BYTES):
                sums, counts = features(texts)
                ends = np.concatenate(([0], np.cumsum(np.maximum(2 * counts - 1, 0))))
                data = (sums % np.uint32(BUCKETS)).astype("<u2").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, end - begin), pa.array(counts),
                     pa.Array.from_buffers(pa.binary(), end - begin, [None, pa.py_buffer((2 * ends).astype(np.int32).tobytes()), pa.py_buffer(data)])],
                    names=["id", "n_words", "buckets"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string")).mapInArrow(scan, f"id {id_type}, n_words bigint, buckets binary")


def _numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All 16-bit numbers of a binary column, and where each row's begin."""
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1] // 2
    return np.frombuffer(data or b"", "<u2")[ends[0] : ends[-1]], ends - ends[0]


def count_buckets(found: DataFrame) -> np.ndarray:
    """How many features of all rows each bucket holds."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            total += np.bincount(_numbers(batch.column(0))[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    sums = found.select("buckets").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in sums.collect():  # BUCKETS rows
        out[row["bucket"]] = row["n"]
    return out


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
             id_col: str = "doc_id", text_col: str = "text", target_text: str = "text") -> DataFrame:
    """Weigh every document against the ``target`` texts and draw ``percent`` % of them.

    Returns ``id_col, n_features, weight, score, rank`` per row.  ``weight`` is the mean gain in
    thousandths of a natural logarithm, rounded down, ``score`` the weight with noise that
    depends on the seed and the id alone.  Drawn are the highest scores among documents
    with ``least_words`` words; ``rank`` counts from 1, ties go to the lesser id, and the rest have none.

    Null and empty texts have no features and weight 0.  Rows repeated with one id are ranked
    one by one; a null id counts as the word ``null`` and comes first in ties.  With an empty
    target all buckets are compared with a uniform one.  An empty table gives no rows.
    """
    bound_batches(docs.sparkSession)
    found = materialize(feature_buckets(docs, id_col, text_col), "resample-features")
    own, wanted = count_buckets(found), count_buckets(feature_buckets(target.withColumn("_id", F.lit(0)), "_id", target_text))
    total, total_wanted = int(own.sum()) + BUCKETS, int(wanted.sum()) + BUCKETS
    gains = docs.sparkSession.sparkContext.broadcast(np.array([  # BUCKETS numbers
        math.floor(1000 * math.log((t + 1) * total / ((s + 1) * total_wanted))) for s, t in zip(own.tolist(), wanted.tolist(), strict=True)]))
    id_type = found.schema["id"].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, ends = _numbers(batch.column(2))
            sums = np.concatenate(([0], np.cumsum(gains.value[numbers])))[ends]
            sizes = np.diff(ends).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes), pa.array(np.diff(sums) // np.maximum(sizes, 1))],
                                             names=["id", "n_words", "n_features", "weight"])

    code = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("null"))), 256)
    share = (F.conv(F.substring(code, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = materialize(found.mapInArrow(weigh, f"id {id_type}, n_words bigint, n_features bigint, weight bigint").withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))), "resample-scores")

    # Scores are whole numbers of a few thousand values, so counts by score tell how many come before each.
    eligible = F.col("n_words") >= least_words
    by_score = scored.filter(eligible).groupBy("score").agg(F.count("*").alias("n"))
    before = by_score.select("score", (F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")).alias("before"),
                             F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn")).filter("before < drawn")
    before = materialize(before, "resample-places")
    # The noise gives no score to more than one in 2,700 documents of equal weight, so none is too large to order.
    placed = scored.filter(eligible).join(before, "score").withColumn(
        "place", F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("id")))
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    ranked = placed.select(*columns, F.when(F.col("place") <= F.col("drawn"), F.col("place")).cast("bigint").alias("rank"))
    rest = scored.join(before.select("score", F.lit(True).alias("near")), "score", "left").filter(~eligible | F.col("near").isNull())
    return ranked.unionByName(rest.select(*columns, F.lit(None).cast("bigint").alias("rank")))
