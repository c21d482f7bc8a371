"""Importance resampling against a plain Python version, on texts made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from ordermill.llm import importance

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [zlib.crc32(f.encode()) % importance.BUCKETS for f in [*words, *map(" ".join, zip(words, words[1:], strict=False))]]


def plain(rows, target, percent=25, least_words=20):
    own, wanted = [buckets(t) for _, t in rows], [buckets(t) for t in target]
    s, t = (Counter(b for _, found in side for b in found) for side in (own, wanted))
    n, m = sum(s.values()) + importance.BUCKETS, sum(t.values()) + importance.BUCKETS
    out = []
    for (i, _), (words, found) in zip(rows, own, strict=True):
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * n / ((s[b] + 1) * m))) for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'null' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words])
    drawn = sorted((r for r in out if r[4] >= least_words), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    ranks = {id(r): k + 1 for k, r in enumerate(drawn[: percent * len(drawn) // 100])}
    return sorted(map(str, ((*r[:4], ranks.get(id(r))) for r in out)))


def test_weights_and_draw_equal_plain_ones(spark):
    rng = random.Random(3)
    parts = ["alpha ", "Beta", "g9", " ", "-", "é", "訂 ", "\x7f", "_x_", "word ", "."]
    rows = [(k, "".join(rng.choices(parts, k=rng.choice([0, 5, 80, 200])))) for k in range(400)]
    rows += [(400, None), (401, "y" * 70_000 + " z"), (None, "alpha word " * 15), rows[7], rows[8]]
    target = ["alpha word word", None, "g9 alpha"]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS buckets", "3 AS score").repartition(3)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance.resample(docs, wanted)
    assert sorted(str(tuple(r)) for r in got.collect()) == plain(rows, target)
    assert importance.resample(docs.limit(0), wanted).count() == 0
    assert sorted(str(tuple(r)) for r in importance.resample(docs, wanted.limit(0)).collect()) == plain(rows, [])
