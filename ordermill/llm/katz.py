"""A Katz backoff model of word pairs, learnt from and applied to a corpus.

The probability of a word after another is its Good-Turing discounted share of what
followed there in training.  What the discount frees goes to the words not seen there,
in proportion to their own probability, by a weight that makes every context's
probabilities add up to one.  Single words back off in the same way to one symbol that
stands for all unknown words.

Most word pairs of a corpus are rare, so a row for each would outweigh the texts.
Documents are therefore gathered in blocks.  A block asks once for each distinct word
and pair it holds: it sends their hashes, packed and sorted, to the partitions of the
count tables, which add up the blocks' training counts and answer in the same order.
Every pair is at most once in a block, so frequent ones don't pile up anywhere.  Only
the contexts in which a text backs off are joined as rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm import textscan
from ordermill.llm.common import bound_batches
from ordermill.session import materialize

#: Tokens of a block, at least; the block of a longer text is as long as that text.
BLOCK_TOKENS = 1_500_000
#: Counts up to this one are discounted by Good-Turing.
DISCOUNTED = 5
#: Added to each context's count, so that some probability is always left for unseen words.
LEFT_OVER = 0.5
#: Stands for the end of a text, and for the start as context of its first word.
END = np.uint64(0x5CA1AB1E0DDBA11)
WORDS, PAIRS, STATS = 0, 1, -1


def pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, grouped by significance."""
    return zstandard.compress(np.ascontiguousarray(values.reshape(-1, 1).view(np.uint8).T).tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def _blocks(docs: DataFrame) -> DataFrame:
    """``block, ids, held, sizes, words, tokens``: texts as numbers of the block's distinct words, frequent ones first."""
    id_type = docs.schema["id"].dataType.simpleString()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, number = [], 0, TaskContext.get().partitionId() << 32

        def block() -> pa.RecordBatch:
            ids, held, sizes = (pa.concat_arrays([p[k] for p in parts]) for k in range(3))
            words, tokens, counts = np.unique(np.concatenate([p[3] for p in parts]), return_inverse=True, return_counts=True)
            order = np.argsort(-counts, kind="stable")
            place = np.empty(len(order), np.uint32)
            place[order] = np.arange(len(order), dtype=np.uint32)
            one = lambda a: pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), a)
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), one(ids), one(held), one(sizes), pa.array([pack(words[order])]), pa.array([pack(place[tokens])])],
                names=["block", "ids", "held", "sizes", "words", "tokens"])

        for batch in batches:
            for begin, end, texts in textscan.slices(batch.column(2)):
                found = textscan.words(texts)
                hashes = textscan.span_hashes(textscan.lower_ascii(texts.data), found.starts, found.ends)
                parts.append((batch.column(0).slice(begin, end - begin), batch.column(1).slice(begin, end - begin),
                              pa.array(found.counts + 1), np.insert(hashes, found.first[1:], END)))
                size += len(parts[-1][3])
                if size >= BLOCK_TOKENS:
                    yield block()
                    parts, size, number = [], 0, number + 1
        if parts:
            yield block()

    return docs.select("id", "held", "text").mapInArrow(
        gather, f"block bigint, ids array<{id_type}>, held array<boolean>, sizes array<bigint>, words binary, tokens binary")


class Block:
    """A block's tokens and distinct pairs."""

    def __init__(self, row: dict):
        self.words, self.tokens = unpack(row["words"], np.uint64), unpack(row["tokens"], np.uint32)
        self.sizes = np.array(row["sizes"])
        self.held = np.repeat(np.array(row["held"], bool), self.sizes)
        end = np.flatnonzero(self.words == END)[0]
        self.before = np.concatenate(([end], self.tokens[:-1]))  # an end is also the context of the next text's first word
        keys = textscan.mix(self.words[self.before] * np.uint64(3) + textscan.mix(self.words[self.tokens]))
        self.pairs, self.first, self.pair_of = np.unique(keys, return_index=True, return_inverse=True)


def _ask(blocks: DataFrame, parts: int) -> DataFrame:
    """Each block's distinct words and pairs with their training counts, by partition of the count tables."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                b = Block(row)
                order = np.argsort(b.words)
                train = ~b.held
                for kind, keys, counts, held in (
                        (WORDS, b.words[order], *(np.bincount(b.tokens[x], minlength=len(b.words))[order] for x in (train, b.held))),
                        (PAIRS, b.pairs, np.bincount(b.pair_of[train], minlength=len(b.pairs)), np.zeros(len(b.pairs), int))):
                    part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                    edges = np.searchsorted(part, np.arange(parts + 1))
                    rows = [(kind, p, row["block"], pack_sorted(keys[a:z]), pack(counts[a:z].astype(np.uint32)), pack(held[a:z] > 0))
                            for p, (a, z) in enumerate(zip(edges[:-1], edges[1:], strict=True))]
                    yield pa.RecordBatch.from_pylist([dict(zip(ASKED.names, r, strict=True)) for r in rows], ASKED)

    return blocks.mapInArrow(ask, "kind int, part int, block bigint, keys binary, counts binary, held binary")


ASKED = pa.schema([("kind", pa.int32()), ("part", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary()), ("held", pa.binary())])
ANSWER = pa.schema([("block", pa.int64()), ("kind", pa.int32()), ("part", pa.int32()), ("counts", pa.binary()), ("flags", pa.binary())])


def _answer(asked: pa.Table) -> pa.Table:
    """Total counts for each block in the order asked, and the partition's numbers of counts as block ``STATS``.

    Flags: for words, whether a held-out text has it; for pairs, whether the block is the one to add it up.
    """
    rows = asked.to_pylist()
    keys = [unpack_sorted(r["keys"]) for r in rows]
    edges = np.cumsum([0, *map(len, keys)])
    _, first, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = np.bincount(which, np.concatenate([unpack(r["counts"], np.uint32) for r in rows]), len(first)).astype(np.uint32)
    kind, part = rows[0]["kind"], rows[0]["part"]
    if kind == WORDS:
        flags = (np.bincount(which, np.concatenate([unpack(r["held"], bool) for r in rows]), len(first)) > 0)[which]
    else:
        flags = np.zeros(len(which), bool)
        flags[first] = True
    stats = np.concatenate((np.bincount(totals[totals <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)[1:], [totals.sum(), (totals > 0).sum()]))
    out = [(r["block"], kind, part, pack(totals[which[a:z]]), pack(flags[a:z])) for r, a, z in zip(rows, edges[:-1], edges[1:], strict=True)]
    out.append((STATS, kind, part, stats.astype(np.int64).tobytes(), b""))
    return pa.Table.from_pylist([dict(zip(ANSWER.names, r, strict=True)) for r in out], ANSWER)


def discounts(numbers: np.ndarray) -> np.ndarray:
    """Share kept of a count 0, 1, 2 ... ``DISCOUNTED`` + 1 and more, from how many items have count 1, 2, ...

    Good-Turing by Katz's formula.  Where the numbers of counts are too irregular for it,
    half a count is taken off instead.
    """
    keep = np.ones(DISCOUNTED + 2)
    n = np.concatenate(([0], numbers.astype(float)))
    tail = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1
    for r in range(1, DISCOUNTED + 1):
        share = ((r + 1) * n[r + 1] / n[r] / r - tail) / (1 - tail) if n[r] and tail < 1 else 0
        keep[r] = share if 0 < share < 1 else 1 - 0.5 / r
    return keep


def katz_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", held_out: str | None = None) -> DataFrame:
    """Score whole texts: ``id_col, held_out, n_tokens, n_known, train_tokens, base_score, score`` per row.

    ``held_out`` is an SQL condition; rows that meet it are scored but not learnt from.
    By default these are the ids whose crc32, as text, leaves 1 when divided by 5.

    Tokens are words with A-Z in lower case and one end per text.  ``base_score`` is the
    log10 probability under additively smoothed word counts, ``score`` under the pair
    model.  Null and empty texts have just the end.  Rows without an id are learnt from.
    Repeated rows count as often as they occur.  An empty table gives no rows.
    """
    bound_batches(docs.sparkSession)
    held_out = held_out or f"crc32(CAST(CAST(`{id_col}` AS STRING) AS BINARY)) % 5 = 1"
    own = docs.select(F.col(id_col).alias("id"), F.coalesce(F.expr(held_out), F.lit(False)).alias("held"), F.col(text_col).cast("string").alias("text"))
    blocks = materialize(_blocks(own), "katz-blocks")
    tokens = blocks.select(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, x: a + x))).first()[0] or 0
    answers = materialize(_ask(blocks, 1 + tokens // BLOCK_TOKENS).groupBy("kind", "part").applyInArrow(
        _answer, "block bigint, kind int, part int, counts binary, flags binary"), "katz-counts")
    stats = {WORDS: np.zeros(DISCOUNTED + 3, np.int64), PAIRS: np.zeros(DISCOUNTED + 3, np.int64)}
    for row in answers.filter(F.col("block") == STATS).select("kind", "counts").toLocalIterator():  # a few numbers per partition
        stats[row["kind"]] += np.frombuffer(row["counts"], np.int64)
    total, distinct = (int(x) for x in stats[WORDS][-2:])
    keep_word, keep_pair = discounts(stats[WORDS][:-2]), discounts(stats[PAIRS][:-2])
    most = DISCOUNTED + 1
    # What single words leave to unknown ones is what they don't have themselves.
    seen = stats[WORDS][:DISCOUNTED]
    taken = total - float((np.arange(1, most) * seen * (1 - keep_word[1:most])).sum())
    unknown = (total + LEFT_OVER - taken) / (total + LEFT_OVER)

    def score(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        b = Block(row)
        answer = {WORDS: [], PAIRS: []}
        for r in sorted(right.to_pylist(), key=lambda r: r["part"]):
            answer[r["kind"]].append((unpack(r["counts"], np.uint32), unpack(r["flags"], bool)))
        (words, needed), (pairs, mine) = ([np.concatenate(x) for x in zip(*answer[k], strict=True)] for k in (WORDS, PAIRS))
        order = np.argsort(b.words)
        count, wanted = np.empty(len(words), np.int64), np.empty(len(words), bool)
        count[order], wanted[order] = words, needed
        chance = np.where(count > 0, keep_word[np.minimum(count, most)] * count / (total + LEFT_OVER), unknown)
        mass = keep_pair[np.minimum(pairs, most)] * pairs  # of a pair, of its context's count

        # Sums by text; a token whose pair is unseen backs off to its word.
        ends = np.cumsum(b.sizes)
        add = lambda x: np.add.reduceat(x, ends - b.sizes)
        base = np.log10((count + 0.5) / (total + 0.5 * (distinct + 1)))
        seen_pair = pairs[b.pair_of] > 0
        of = b.tokens, b.before
        with np.errstate(divide="ignore"):
            log = np.where(seen_pair, np.log10(mass[b.pair_of] / (count[of[1]] + LEFT_OVER)), np.log10(chance[of[0]]))
        rows = pa.table({
            "block": pa.array(np.full(len(ends), row["block"])), "at": pa.array(np.arange(len(ends))),
            "id": left.column("ids").combine_chunks().flatten(), "held": left.column("held").combine_chunks().flatten(),
            "n_tokens": pa.array(b.sizes), "n_known": pa.array(add((count[b.tokens] > 0).astype(np.int64))),
            "base": pa.array(add(base[b.tokens])), "log": pa.array(add(log)), "word": pa.nulls(len(ends), pa.int64()), "n": pa.nulls(len(ends), pa.float64())})

        # The contexts where texts back off, and this block's part of the weights of contexts.
        off = np.flatnonzero(~seen_pair & (count[b.before] > 0))
        text = np.searchsorted(ends, off, "right")
        where, times = np.unique(text * len(count) + b.before[off], return_counts=True)
        offs = pa.table({"block": pa.array(np.full(len(where), row["block"])), "at": pa.array(where // len(count)),
                         "word": pa.array(b.words[where % len(count)].view(np.int64)), "n": pa.array(times.astype(float))})
        context, word = b.before[b.first], b.tokens[b.first]
        own = mine & (pairs > 0) & wanted[context]
        sums = [np.bincount(context[own], x[own], len(count)).astype(float) for x in (mass, chance[word])]
        some = np.flatnonzero(sums[0])
        weights = pa.table({"word": pa.array(b.words[some].view(np.int64)), "n": pa.array(count[some].astype(float)),
                            "base": pa.array(sums[0][some]), "log": pa.array(sums[1][some])})
        return pa.concat_tables([rows, offs, weights], promote_options="default").select(rows.column_names)

    id_type = own.schema["id"].dataType.simpleString()
    found = materialize(blocks.groupBy("block").cogroup(answers.filter(F.col("block") != STATS).groupBy("block")).applyInArrow(
        score, f"block bigint, at bigint, id {id_type}, held boolean, n_tokens bigint, n_known bigint, base double, log double, word bigint, n double"), "katz-parts")
    texts, offs = found.filter("n_tokens IS NOT NULL"), found.filter("n_tokens IS NULL AND at IS NOT NULL")
    weights = found.filter("at IS NULL").groupBy("word").agg(
        ((1 - F.sum("base") / (F.max("n") + LEFT_OVER)) / (1 - F.sum("log"))).alias("weight"))
    lost = offs.select("block", "at", "word", "n").join(weights, "word").groupBy("block", "at").agg(
        F.sum(F.col("n") * F.log10("weight")).alias("backoff"))
    return texts.select("block", "at", "id", "held", "n_tokens", "n_known", "base", "log").join(lost, ["block", "at"], "left").select(
        F.col("id").alias(id_col), F.col("held").alias("held_out"), "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"),
        F.col("base").alias("base_score"), (F.col("log") + F.coalesce("backoff", F.lit(0.0))).alias("score"))
