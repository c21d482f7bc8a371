"""The trie of conversations: which beginnings they share, and what sharing them saves.

Every conversation is a path of turns from the root, and equal beginnings are one node.
A node is known by a digest of its turns; digests add up turn by turn, so a long
conversation is cut over many tasks.

Most beginnings belong to a single conversation.  A count-min sketch of all digests never
counts too few, so where it says one, the node has one member and is finished on the spot.
Only the others are shuffled and counted exactly.  A sketch has a size limit; with many more
turns than cells it proves less and more is shuffled, but the result is the same.

What lies below a node is added up without walking the trie: each node is credited to the
least of its conversations, every conversation sums up its own credits from the end, and a
node adds up the sums of its members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from ordermill.llm.katz import pack_sorted, unpack_sorted
from ordermill.session import materialize

#: Rows of the sketch, and the most cells of a row (a bit each where they are sent to workers).
SKETCH_ROWS, MOST_CELLS = 4, 1 << 26
#: Cells that are merged as one piece, and digests that a task counts at once.
PIECE, COUNTED = 1 << 20, 1 << 19
#: Ids of conversations are written out in blocks of so many numbers.
BLOCK = 1000


def _add_earlier(rows: DataFrame, totals: dict[str, Column], add, latest_first: bool = False) -> DataFrame:
    """Add to each row what the parts of its conversation before its own come to.

    ``totals`` are aggregates of a part; ``add`` makes the running one of them.  The
    columns are null where no part comes before, as in nearly all conversations.
    """
    order = F.desc("part") if latest_first else F.asc("part")
    before = Window.partitionBy("conv").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv", "part").agg(*(total.alias(name) for name, total in totals.items()))
    parts = parts.select("conv", "part", *(add(name).over(before).alias(name) for name in totals)).filter(F.col(next(iter(totals))).isNotNull())
    return rows.join(parts, ["conv", "part"], "left")


def number_turns(turns: DataFrame, order: list[str]) -> DataFrame:
    """Number each conversation's rows in ``order`` from 1: columns ``part, place`` are added to ``conv`` and the others.

    Nulls come first.  Rows are dealt out in order, so a conversation of any length is
    spread over as many parts as it needs.
    """
    ranged = materialize(turns.repartitionByRange("conv", *order).withColumn("part", F.spark_partition_id()), "trie-turns")
    own = F.row_number().over(Window.partitionBy("conv", "part").orderBy(*order))
    return _add_earlier(ranged, {"_n": F.count("*")}, F.sum).withColumn("place", F.coalesce("_n", F.lit(0)) + own).drop("_n")


def _cells(low: np.ndarray, high: np.ndarray, width: int) -> np.ndarray:
    """The cell of each digest in every row of the sketch."""
    low, high = low.view(np.uint64), high.view(np.uint64) | np.uint64(1)
    return np.stack([(low + np.uint64(k) * high) % np.uint64(width) + np.uint64(k * width) for k in range(SKETCH_ROWS)])


def crowded_cells(digests: DataFrame, width: int) -> np.ndarray:
    """Bits of the count-min sketch over ``low, high``: whether a cell counts more than one."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def sketch() -> pa.RecordBatch:
            cells, counts = np.unique(np.concatenate(held), return_counts=True)
            edges = np.searchsorted(cells, np.arange(0, SKETCH_ROWS * width + PIECE, PIECE, dtype=np.uint64))
            some = np.flatnonzero(np.diff(edges))
            return pa.RecordBatch.from_arrays(
                [pa.array(some), pa.array([pack_sorted(cells[edges[k] : edges[k + 1]]) for k in some], pa.binary()),
                 pa.array([np.packbits(counts[edges[k] : edges[k + 1]] > 1).tobytes() for k in some], pa.binary())], names=["piece", "cells", "twice"])

        for batch in batches:
            held.append(_cells(batch.column(0).to_numpy(), batch.column(1).to_numpy(), width).ravel())
            size += batch.num_rows
            if size >= COUNTED:
                yield sketch()
                held, size = [], 0
        if size:
            yield sketch()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, cells, twice in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                at = (unpack_sorted(cells) - np.uint64(piece * PIECE)).astype(np.int64)
                total = totals.setdefault(piece, np.zeros(PIECE, np.uint8))
                total[at] = np.minimum(total[at] + 1 + np.unpackbits(np.frombuffer(twice, np.uint8), count=len(at)), 2)
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int64()), pa.array([np.packbits(t > 1).tobytes() for t in totals.values()], pa.binary())], names=["piece", "bits"])

    bits = np.zeros(-(-SKETCH_ROWS * width // PIECE) * PIECE // 8, np.uint8)
    pieces = digests.select("low", "high").mapInArrow(count, "piece bigint, cells binary, twice binary").repartition("piece")
    for row in pieces.mapInArrow(merge, "piece bigint, bits binary").toLocalIterator():  # 32 MB at most
        bits[row["piece"] * PIECE // 8 : (row["piece"] + 1) * PIECE // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _digest_ids(ends: DataFrame) -> DataFrame:
    """``low, high, ends_sha256``: the ids of ``conv`` in ascending order, comma-joined, per digest.

    Ids are joined in blocks first, and the blocks of a digest pass through one after the other.
    """
    blocks = ends.groupBy("low", "high", (F.col("conv") - F.pmod("conv", F.lit(BLOCK))).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv")), ",").alias("ids"))  # BLOCK ids at most

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def entry(key: tuple, code) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"low": pa.array(key[:1], pa.int64()), "high": pa.array(key[1:], pa.int64()), "ends_sha256": [code.hexdigest()]})

        last, code = None, None
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            for key, own in groupby(rows, key=lambda r: r[:2]):
                if key != last:
                    if last:
                        yield entry(last, code)
                    last, code = key, hashlib.sha256(next(own)[2].encode())
                for row in own:
                    code.update(b"," + row[2].encode())
        if last:
            yield entry(last, code)

    return blocks.repartition("low", "high").sortWithinPartitions("low", "high", "block").select("low", "high", "ids").mapInArrow(
        digest, "low bigint, high bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per node: the distinct sequences of first turns, the empty one included.

    * ``conv_id, depth``: the least conversation that begins so, and the number of turns
    * ``parent_conv_id``: ``conv_id`` of the node one turn before, null at the root
    * ``n_convs, n_children``: conversations that begin so, and nodes one turn further
    * ``n_leaves``: nodes without children from here on, this one included
    * ``saved_tokens``: bytes of text that need not be processed again from here on, if each node is processed once
    * ``ends_sha256``: digest of the ids of the conversations that end here, ascending and comma-joined

    Conversation ids are whole numbers; rows without one belong to no conversation and are
    left out.  Turns are ordered by number, those without a number first; of turns with
    one number the order is fixed but arbitrary, and repeated rows are turns of their own.
    Null roles and texts count as empty.  ``conversations`` may name further ones in ``conv_col`` that
    have no turns.  Without any conversation there is no node.  Other columns are ignored.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    own = turns.select(F.col(conv_col).cast("bigint").alias("conv"), F.col(turn_col).alias("turn"), F.xxhash64(role, text).alias("a"),
                       F.xxhash64(text, role).alias("b"), F.octet_length(text).cast("bigint").alias("bytes")).filter("conv IS NOT NULL")
    placed = materialize(number_turns(own, ["turn", "a", "b"]).select(
        "conv", "part", "place", "bytes", F.xxhash64("place", "a").alias("a"), F.xxhash64("place", "b").alias("b")), "trie-places")

    # A digest is the exclusive or of its turns' codes, which hold their places.
    so_far = Window.partitionBy("conv", "part").orderBy("place")
    digests = _add_earlier(placed, {"_a": F.bit_xor("a"), "_b": F.bit_xor("b")}, F.bit_xor)
    for name, code, earlier in (("low", "a", "_a"), ("high", "b", "_b")):
        digests = digests.withColumn(name, F.bit_xor(code).over(so_far).bitwiseXOR(F.coalesce(earlier, F.lit(0))))
    digests = _add_earlier(digests, {"_later": F.count("*")}, F.sum, latest_first=True)
    digests = materialize(digests.select(
        "conv", "part", "place", "bytes", "low", "high", F.col("low").bitwiseXOR(F.col("a")).alias("low_up"), F.col("high").bitwiseXOR(F.col("b")).alias("high_up"),
        (F.lead("place").over(so_far).isNull() & F.col("_later").isNull()).alias("last")), "trie-digests")

    width = PIECE // SKETCH_ROWS
    while width < min(4 * digests.count(), MOST_CELLS):
        width *= 2
    crowded = spark.sparkContext.broadcast(crowded_cells(digests, width))

    @F.arrow_udf(BooleanType())
    def may_be_shared(low: pa.Array, high: pa.Array) -> pa.Array:
        cells = _cells(low.to_numpy(zero_copy_only=False), high.to_numpy(zero_copy_only=False), width).astype(np.int64)
        return pa.array(((crowded.value[cells >> 3] >> (7 - (cells & 7))) & 1).all(axis=0))

    top = F.col("place") == 1
    rows = materialize(digests.withColumn("shared", may_be_shared("low", "high")).withColumn(
        "shared_up", ~top & may_be_shared("low_up", "high_up")), "trie-screened")
    few, alone = rows.filter("shared"), rows.filter("NOT shared")

    # Credits of nodes go to the least member; a conversation that ends alone has one leaf.
    key = ["low", "high"]
    groups = materialize(few.groupBy(*key).agg(F.min("conv").alias("node"), F.count("*").alias("n"), F.count_if("last").alias("ends")).filter("n > 1"), "trie-groups")
    credited = few.join(groups, key, "left").withColumn("mine", F.coalesce(F.col("node") == F.col("conv"), F.lit(True)))
    leaf = F.when(F.col("node").isNull(), F.col("last")).otherwise(F.col("mine") & (F.col("ends") == F.col("n")))
    saved = F.when(F.col("mine") & F.col("node").isNotNull(), (F.col("n") - 1) * F.col("bytes")).otherwise(0)
    columns = ["conv", "part", "place", "last", *key, "low_up", "high_up", "shared_up", "shared"]
    credited = materialize(credited.select(*columns, leaf.cast("bigint").alias("leaves"), saved.cast("bigint").alias("saved")).unionByName(
        alone.filter("last").select(*columns, F.lit(1).cast("bigint").alias("leaves"), F.lit(0).cast("bigint").alias("saved"))), "trie-credits")
    from_here = Window.partitionBy("conv", "part").orderBy(F.desc("place"))
    below = _add_earlier(credited, {"_leaves": F.sum("leaves"), "_saved": F.sum("saved")}, F.sum, latest_first=True)
    for name in ("leaves", "saved"):
        below = below.withColumn(name, F.sum(name).over(from_here) + F.coalesce(f"_{name}", F.lit(0)))
    same = ["place", "low_up", "high_up", "shared_up"]
    nodes = materialize(below.filter("shared").groupBy(*key).agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.count_if("last").alias("ends"), F.sum("leaves").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"), *(F.first(c).alias(c) for c in same)), "trie-nodes")

    # Children are counted, and parents looked up, only where the parent may be shared.
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    nothing = F.sha2(F.lit(""), 256)
    tails = alone.select("conv", *same, one.alias("n_convs"), (~F.col("last")).cast("bigint").alias("n_children"), one.alias("n_leaves"), none.alias("saved_tokens"),
                         F.when(F.col("last"), F.sha2(F.col("conv").cast("string"), 256)).otherwise(nothing).alias("ends_sha256"))
    up = ["low_up", "high_up"]
    children = nodes.filter("shared_up").select(*up).unionByName(tails.filter("shared_up").select(*up)).groupBy(*up).agg(F.count("*").alias("n_children"))
    children = children.withColumnsRenamed(dict(zip(up, key, strict=True)))
    full = nodes.join(children, key, "left").join(_digest_ids(few.filter("last").select("conv", *key)), key, "left").select(
        "conv", *same, "n_convs", F.coalesce("n_children", none).alias("n_children"), "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256"))

    named = turns.select(F.col(conv_col).cast("bigint").alias("conv"))
    if conversations is not None:
        named = named.unionByName(conversations.select(F.col(conv_col).cast("bigint").alias("conv")))
    named = materialize(named.filter("conv IS NOT NULL").distinct(), "trie-conversations")
    least = named.agg(F.min("conv")).first()[0]
    all_nodes = full.unionByName(tails)
    parents = nodes.select(F.col("low").alias("low_up"), F.col("high").alias("high_up"), F.col("conv").alias("parent"))
    below_shared = all_nodes.filter("shared_up").join(parents, up)
    others = all_nodes.filter("NOT shared_up").withColumn("parent", F.when(top, F.lit(least).cast("bigint")).otherwise(F.col("conv")))
    result = ["n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    branches = below_shared.select("conv", "place", "parent", *result).unionByName(others.select("conv", "place", "parent", *result))

    # The root has no turn of its own, so it adds up what the first turns have.
    tops = all_nodes.filter(top).agg(F.count("*"), F.coalesce(F.sum("n_leaves"), one), F.coalesce(F.sum("saved_tokens"), none)).first()
    silent = _digest_ids(named.join(digests.select("conv"), "conv", "left_anti").select("conv", none.alias("low"), none.alias("high"))).first()
    root = named.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        "conv", none.alias("place"), F.lit(None).cast("bigint").alias("parent"), "n_convs",
        *(F.lit(value).cast("bigint").alias(name) for name, value in zip(result[1:4], tops, strict=True)),
        (F.lit(silent["ends_sha256"]) if silent else nothing).alias("ends_sha256"))
    return branches.unionByName(root).select(
        F.col("conv").alias("conv_id"), F.col("place").cast("bigint").alias("depth"), F.col("parent").alias("parent_conv_id"), *result)
