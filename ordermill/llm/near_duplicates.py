"""Near-duplicate documents by min-max hashing, with exact confirmation.

Each document is a set of word shingles.  One random permutation of the shingles
gives two signature values, the least and the greatest shingle under it, so half
the hash evaluations of plain min-hashing fill a signature.  Values are cut into
bands; documents that agree in a whole band share a slot.

Equal sets are one class from the start, so copies cost one row each.  Within a
slot, classes are compared with its most central class only (the one that shares
most slots with others, hence the one nearest to the group's common text), not
with each other.  Links are confirmed on the full shingle sets.  Further passes
compare what is not yet linked with a slot's main component with the central classes of its
other ones, until a pass finds no link.  So most of the work grows with the number of
documents, also in a group that holds a third of them.

What is then still apart in a common slot is compared by an exact filter: two similar
sets have one of their rarest shingles in common, early enough in both.  All pairs that
pass it are confirmed, so no link between documents of one slot is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm import textscan
from ordermill.llm.common import bound_batches, packed
from ordermill.operators.graph import connected_components
from ordermill.session import materialize

#: 24 bands of 4 values: two documents of similarity 0.85 share no slot once in 5e7 pairs, at 0.8 once in 3e5.
BANDS, BAND_VALUES = 24, 4


def _shingles(texts: textscan.Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    found = textscan.words(texts)
    hashes = textscan.span_hashes(textscan.lower_ascii(texts.data), found.starts, found.ends)
    shingles, text_of, _ = textscan.windows(hashes, found, width, whole_if_short=True)
    return textscan.distinct(shingles, text_of)


def _slots(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Band hashes of each set; ``first`` holds the start of each set, none of them empty."""
    rng = np.random.default_rng(20250101)
    out = np.zeros((len(first), BANDS), np.uint64)
    for k in range(BANDS * BAND_VALUES // 2):
        times, add = rng.integers(0, 1 << 63, 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        order = (shingles ^ add) * times
        order ^= order >> np.uint64(32)
        order *= times
        band = k * 2 // BAND_VALUES
        for value in (np.minimum.reduceat(order, first), np.maximum.reduceat(order, first)):
            out[:, band] = textscan.mix(out[:, band] + value + np.uint64(band + 1))
    return out


def signatures(docs: DataFrame, width: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_shingles, set_a, set_b, slots`` per row; the two set columns are equal for equal sets."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, texts in textscan.slices(batch.column(1)):
                shingles, text_of = _shingles(texts, width)
                edges = np.searchsorted(text_of, np.arange(len(texts) + 1))
                counts = np.diff(edges)
                full = np.flatnonzero(counts)
                sums = np.zeros((2, len(texts)), np.uint64)
                slots = np.empty((0, BANDS), np.uint64)
                if full.size:
                    sums[0, full] = np.add.reduceat(textscan.mix(shingles), edges[full])
                    sums[1, full] = np.add.reduceat(textscan.mix(shingles ^ np.uint64(0x5BD1E995)), edges[full])
                    slots = _slots(shingles, edges[full])
                ends = np.concatenate(([0], np.cumsum((counts > 0) * BANDS))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, end - begin), pa.array(counts.astype(np.int64)),
                     pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(slots.ravel().view(np.int64)))],
                    names=["id", "n_shingles", "set_a", "set_b", "slots"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        sign, f"id {id_type}, n_shingles bigint, set_a bigint, set_b bigint, slots array<bigint>")


def _confirm(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``src, dst`` pairs whose sets have at least ``percent`` % of their union in common."""
    id_type = pairs.schema["src"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, left in textscan.slices(batch.column(2)):
                both, rows, sizes = [], [], np.zeros(end - begin, np.int64)
                right = textscan.slices(batch.column(3).slice(begin, end - begin))
                for at, part in ((0, left), *((b, t) for b, _, t in right)):
                    shingles, text_of = _shingles(part, width)
                    both.append(shingles)
                    rows.append(text_of + at)
                    sizes += np.bincount(text_of + at, minlength=end - begin)
                hashes, rows = np.concatenate(both), np.concatenate(rows)
                order = textscan.grouped_order(hashes, rows)
                hashes, rows = hashes[order], rows[order]
                twice = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
                common = np.bincount(rows[1:][twice], minlength=end - begin)
                linked = np.flatnonzero((common > 0) & (100 * common >= percent * (sizes - common))) + begin
                yield batch.select([0, 1]).take(pa.array(linked))

    left = texts.withColumnsRenamed({"id": "src", "text": "_a"})
    right = texts.withColumnsRenamed({"id": "dst", "text": "_b"})
    return pairs.join(left, "src").join(right, "dst").select("src", "dst", "_a", "_b").mapInArrow(
        compare, f"src {id_type}, dst {id_type}").distinct()


def _rarest(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``id, label, n, place, few, shingle``: as many of each set's rarest shingles as similar sets can't all differ in.

    ``place`` counts from the rarest of the ``n`` shingles.  Of the smaller one of two similar
    sets fewer are needed, those with ``few``.  How rare a shingle is comes from counts by
    a part of its hash; any order works that is the same for all sets.
    """
    id_type = texts.schema["id"].dataType.simpleString()

    def bucket(shingles: np.ndarray) -> np.ndarray:
        return (textscan.mix(shingles) >> np.uint64(44)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, part in textscan.slices(batch.column(2)):
                yield pa.RecordBatch.from_arrays([*map(pa.array, np.unique(bucket(_shingles(part, width)[0]), return_counts=True))], names=["bucket", "n"])

    counts = texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()  # at most 2^20 rows
    table = np.zeros(1 << 20, np.int64)
    table[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    sent = texts.sparkSession.sparkContext.broadcast(table)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, _, part in textscan.slices(batch.column(2)):
                shingles, text_of = _shingles(part, width)
                order = np.lexsort((shingles, sent.value[bucket(shingles)], text_of))
                shingles, text_of = shingles[order], text_of[order]
                sizes = np.bincount(text_of, minlength=len(part))
                place, n = np.arange(len(shingles)) - (np.cumsum(sizes) - sizes)[text_of], sizes[text_of]
                early = np.flatnonzero(place <= n + (-percent * n) // 100)
                rows = pa.array(text_of[early] + begin)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(n[early]), pa.array(place[early]),
                     pa.array(place[early] <= (n + (-2 * percent * n) // (100 + percent))[early]), pa.array(shingles[early].view(np.int64))],
                    names=["id", "label", "n", "place", "few", "shingle"])

    return texts.mapInArrow(pick, f"id {id_type}, label {id_type}, n bigint, place bigint, few boolean, shingle bigint")


def _apart(members: DataFrame, labels: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """All ``src, dst`` pairs with different labels that can be similar, of the documents in slots with several labels."""
    labelled = members.join(labels, "node")
    several = labelled.groupBy("slot").agg(F.min("label").alias("a"), F.max("label").alias("b")).filter("a <> b")
    nodes = labelled.join(several, "slot", "left_semi").select(F.col("node").alias("id"), "label").distinct()
    own = materialize(texts.join(nodes, "id").select("id", "label", "text"), "minmax-apart")
    rare = materialize(_rarest(own, width, percent), "minmax-rarest")
    # Pairs within the most common label of a shingle are never made, so a large group is not paired with itself.
    shared = rare.groupBy("shingle").agg(F.min("label").alias("a"), F.max("label").alias("b"), F.mode("label").alias("main")).filter("a <> b")
    rare = materialize(rare.join(shared.select("shingle", "main"), "shingle"), "minmax-shared")
    smaller = rare.filter("few").select("shingle", F.col("id").alias("src"), F.col("label").alias("other"), F.col("n").alias("size"), F.col("place").alias("at"),
                                        (F.col("label") == F.col("main")).alias("of_main"))
    # No more can be in common than what follows the first common shingle in either set.
    near = f"(size < n OR size = n AND src < id) AND label <> other AND {100 + percent} * least(n - place, size - at) >= {percent} * (n + size)"
    pairs = smaller.filter("NOT of_main").join(rare, "shingle").filter(near).select("src", "id").unionByName(
        smaller.filter("of_main").join(rare.filter("label <> main"), "shingle").filter(near).select("src", "id"))
    return pairs.select(F.least("src", "id").alias("src"), F.greatest("src", "id").alias("dst")).distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets overlap: ``id_col, n_shingles, component_id, kept`` per row.

    Texts are compared by words, with A-Z in lower case.  ``width`` words make a
    shingle; a shorter text is one shingle.  Two documents are linked if
    ``100 * common >= percent * union`` shingles.  ``component_id`` is the least id
    that links reach, ``kept`` tells whether it is the row's own.

    Null or blank texts have no shingles and are linked with nothing.  Rows that
    share an id count as one document.  A row without an id is never the one kept if
    it has an equal or similar document with an id; else it is kept, with a null
    ``component_id``.  An empty table gives no rows; other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    signed = materialize(signatures(docs, width, id_col, text_col), "minmax-signatures")
    same = ["n_shingles", "set_a", "set_b"]
    classes = materialize(
        signed.filter("n_shingles > 0 AND id IS NOT NULL").groupBy(*same).agg(
            F.min("id").alias("node"), F.min_by("slots", "id").alias("slots")), "minmax-classes")
    slots = classes.select("node", F.explode("slots").alias("slot"))
    shared = slots.groupBy("slot").agg(F.count("*").alias("size")).filter("size > 1")
    members = slots.join(shared, "slot")
    central = members.groupBy("node").agg(F.sum("size").alias("score"))
    members = materialize(members.select("slot", "node").distinct().join(central, "node"), "minmax-members")
    # Stored, so that Spark knows the size of the ids and shuffles texts only if these are many.
    nodes = materialize(members.select("node").distinct(), "minmax-nodes")
    texts = materialize(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
        .join(nodes.withColumnRenamed("node", "id"), "id", "left_semi"), "minmax-texts")

    # Rows that share an id are one document, hence one component, without a link between them.
    labels, links, tried, pivots = nodes.withColumn("label", F.col("node")), None, None, 1
    while True:
        labelled = members.join(labels, "node")
        best = labelled.groupBy("slot", "label").agg(F.max(F.struct("score", (-F.xxhash64("node")).alias("tie"), "node")).alias("best"))
        by_slot = Window.partitionBy("slot").orderBy(F.desc("best"))
        ranked = best.withColumn("rank", F.row_number().over(by_slot)).withColumn("main", F.first("label").over(by_slot))
        # Stored, so that the join below can split a slot that very many classes share.
        central = materialize(ranked.filter(F.col("rank") <= pivots).select(
            "slot", "main", F.col("best.node").alias("pivot"), F.col("label").alias("other")), "minmax-pivots")
        pairs = labelled.join(central, "slot").filter("label <> main AND label <> other").select(
            F.least("node", "pivot").alias("src"), F.greatest("node", "pivot").alias("dst")).distinct()
        pairs = materialize(pairs if tried is None else pairs.join(tried, ["src", "dst"], "left_anti"), "minmax-pairs")
        found = materialize(_confirm(pairs, texts, width, percent), "minmax-links")
        tried = pairs if tried is None else tried.unionByName(pairs)
        if found.isEmpty():
            break
        links = found if links is None else links.unionByName(found)
        labels = materialize(connected_components(nodes, links, []), "minmax-labels")
        pivots = 3

    pairs = materialize(_apart(members, labels, texts, width, percent).join(tried, ["src", "dst"], "left_anti"), "minmax-pairs")
    found = materialize(_confirm(pairs, texts, width, percent), "minmax-links")
    if not found.isEmpty():
        labels = materialize(connected_components(nodes, found if links is None else links.unionByName(found), []), "minmax-labels")

    groups = classes.select(*same, "node").join(labels, "node", "left").select(
        *same, F.coalesce("label", "node").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return signed.select("id", *same).join(groups, same, "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each group of near duplicates, with all its columns.

    The one with the least id stays.  Repeated rows of one id and text stay once.  A
    row without an id can't be named as a duplicate, so it stays unless its exact text
    is repeated without an id.
    """
    judged = near_duplicates(docs, width, percent, id_col, text_col)
    gone = judged.filter(f"NOT kept AND `{id_col}` IS NOT NULL").select(id_col).distinct()
    own = packed(docs).select("row", F.col(f"row.`{id_col}`").alias("id"), F.xxhash64(f"row.`{text_col}`").alias("code"))
    return own.join(gone.withColumnRenamed(id_col, "id"), "id", "left_anti").dropDuplicates(["id", "code"]).select("row.*")
