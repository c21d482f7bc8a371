"""Jobs that match order lines to catalogs and report on the matches, ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.functions.dates import utc_month
from ordermill.functions.similarity import match_score as _round_score
from ordermill.functions.similarity import score as _score
from ordermill.functions.text import strip_ws
from ordermill.operators import amounts as A
from ordermill.operators import intake as I
from ordermill.operators import matching as M
from ordermill.plans import lines as L
from ordermill.session import materialize
from ordermill.sources import tables


def catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct catalog names with first position and code."""
    return M.distinct_catalog(tables.catalog_rows(spark, base_dir))


def line_catalogs(spark: SparkSession, base_dir: str) -> DataFrame:
    """catalog_id of each document's latest upload (non-null only)."""
    return (
        I.ingest(tables.po_files(spark, base_dir))
        .filter(F.col("catalog_id").isNotNull())
        .select("doc_id", "catalog_id", "received_at", "admitted")
    )


def catalog_lines(spark: SparkSession, base_dir: str, lines: DataFrame | None = None,
                  docs: DataFrame | None = None) -> DataFrame:
    """Seven-cell lines of documents with a catalog, with parsed and final amounts.

    ``docs`` (``doc_id, catalog_id``) defaults to each document's latest upload.
    """
    lines = lines if lines is not None else L.lines(spark, base_dir)
    seven = lines.filter(F.col("width") == 7)
    docs = docs if docs is not None else line_catalogs(spark, base_dir)
    docs = docs.filter(F.col("catalog_id").isNotNull()).select("doc_id", "catalog_id")
    return A.coerce_amounts(A.with_parsed_amounts(seven.join(docs, "doc_id")))


def matched_lines(spark: SparkSession, base_dir: str, lines: DataFrame | None = None,
                  docs: DataFrame | None = None) -> DataFrame:
    """fuzzy_match lines with every line column, amounts, match and route.

    The lines are stored once before matching, since the match reads them in
    several branches (distinct names, exact hits, bucket sizes, join back).
    """
    stored = materialize(catalog_lines(spark, base_dir, lines, docs), "catalog_lines")
    matched = M.match_lines(stored, catalog(spark, base_dir))
    return matched.withColumn("route", M.route())


def fuzzy_match(spark, base_dir):
    """Every line of a catalogued document matched to one best catalog name."""
    return matched_lines(spark, base_dir).select(
        "doc_id", "line_pos", "catalog_id", F.col("item_name").alias("original_input"),
        "matched_name", "product_id", "match_score", "needs_review",
    )


def route_items(spark, base_dir):
    """Every matched line routed to review or accepted."""
    return matched_lines(spark, base_dir).select(
        "doc_id", F.col("line_pos").alias("idx"), "route", "match_score", "needs_review"
    )


def items(matched: DataFrame) -> DataFrame:
    """explode_items rows of matched lines."""
    return matched.select(
        "doc_id", F.col("line_pos").alias("idx"), "route", "product_id", "matched_name",
        F.col("item_name").alias("original_input"), F.col("quantity_value").alias("quantity"), "match_score",
    )


def explode_items(spark, base_dir):
    """One item record per matched line, the input of the item sinks."""
    return items(matched_lines(spark, base_dir))


def summarize_orders(matched: DataFrame) -> DataFrame:
    """Per document: total, counts by route and flag, accepted products, least score."""
    return matched.groupBy("doc_id").agg(
        A.total("price_value").alias("prices"),
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(F.col("route") == "accepted").alias("n_accepted"),
        F.count_if(F.col("route") == "review").alias("n_review"),
        F.count_if("needs_review").alias("n_flagged"),
        F.count_if(F.col("match_score") == 1.0).alias("n_exact"),
        F.array_sort(F.collect_set(F.when(F.col("route") == "accepted", F.col("product_id")))).alias("products"),
        F.min("match_score").alias("min_score"),
    )


def match_catalog_items(spark, base_dir):
    """Per order: total, accepted catalog products and how many lines need review."""
    return summarize_orders(matched_lines(spark, base_dir))


def review_rate_by_catalog(spark, base_dir):
    """Per catalog: how many lines match poorly."""
    m = matched_lines(spark, base_dir)
    return m.groupBy("catalog_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("route") == "review").alias("n_review"),
        F.count_if("needs_review").alias("n_flagged"),
        F.count_if(F.col("match_score") == 1.0).alias("n_exact"),
        F.avg("match_score").alias("mean_score"),
    ).select(
        "catalog_id", "n_lines", "n_review", "n_flagged", "n_exact",
        (F.col("n_review") / F.col("n_lines")).alias("review_rate"), "mean_score",
    )


def review_name_report(spark, base_dir):
    """Per catalog: written names ranked by how many lines they send to review."""
    m = matched_lines(spark, base_dir).filter(F.col("route") == "review")
    per_name = m.groupBy("catalog_id", F.col("item_name").alias("original_input")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("doc_id").alias("n_docs"),
        F.first("matched_name", ignorenulls=True).alias("matched_name"),
        F.max("match_score").alias("match_score"),
    )
    w = Window.partitionBy("catalog_id").orderBy(F.desc("n_lines"), F.asc_nulls_last("original_input"))
    return per_name.withColumn("rank", F.row_number().over(w))


def product_demand(spark, base_dir):
    """Accepted quantity and orders per product and month."""
    m = matched_lines(spark, base_dir).filter((F.col("route") == "accepted") & F.col("product_id").isNotNull())
    months = line_catalogs(spark, base_dir).select("doc_id", utc_month("received_at").alias("month"))
    return m.join(months, "doc_id").groupBy("catalog_id", "product_id", "month").agg(
        F.sum("quantity_value").alias("quantity"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("doc_id").alias("n_orders"),
    )


def catalog_coverage(spark, base_dir):
    """Per catalog: share of its products ever ordered."""
    rows = tables.catalog_rows(spark, base_dir)
    products = rows.groupBy("catalog_id").agg(F.count_distinct("product_id").alias("n_products"))
    ordered = (
        matched_lines(spark, base_dir)
        .filter((F.col("route") == "accepted") & F.col("product_id").isNotNull())
        .select("catalog_id", "product_id").distinct()
        .join(rows.select("catalog_id", "product_id").distinct(), ["catalog_id", "product_id"])
        .groupBy("catalog_id").agg(F.count(F.lit(1)).alias("n_ordered"))
    )
    out = products.join(ordered, "catalog_id", "left").withColumn("n_ordered", F.coalesce("n_ordered", F.lit(0)))
    return out.select(
        "catalog_id", "n_products", F.col("n_ordered").cast("bigint").alias("n_ordered"),
        F.when(F.col("n_products") > 0, F.col("n_ordered") / F.col("n_products")).alias("coverage"),
    )


def approx_distinct_names(spark, base_dir):
    """Distinct written names per catalog by HyperLogLog++ (1% relative error target)."""
    m = catalog_lines(spark, base_dir)
    return m.groupBy("catalog_id").agg(
        F.approx_count_distinct("item_name", 0.01).alias("approx_names"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def approx_unit_price_quantiles(spark, base_dir):
    """Median and 90th percentile unit price per accepted product (t-digest-like sketch)."""
    m = matched_lines(spark, base_dir).filter(
        F.col("product_id").isNotNull() & (F.col("route") == "accepted")
        & F.col("unit_price_num").isNotNull() & (F.col("unit_price_num") > 0)
    )
    q = F.percentile_approx("unit_price_num", F.array(F.lit(0.5), F.lit(0.9)), 10000)
    return m.groupBy("catalog_id", "product_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "catalog_id", "product_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def distinct_catalog(spark, base_dir):
    """Each catalog's distinct names in first-seen order with the first code."""
    return catalog(spark, base_dir).select("catalog_id", "name", "first_pos", "product_id", "n_rows")


def scan_catalog(spark, base_dir):
    """Per catalog: rows, null names and codes, distinct and repeated names, last position."""
    rows = tables.catalog_rows(spark, base_dir)
    per_name = rows.filter(F.col("name").isNotNull()).groupBy("catalog_id", "name").agg(F.count(F.lit(1)).alias("_n"))
    names = per_name.groupBy("catalog_id").agg(
        F.count(F.lit(1)).alias("n_names"), F.count_if(F.col("_n") > 1).alias("n_repeated_names")
    )
    base = rows.groupBy("catalog_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("name").isNull()).alias("n_null_names"),
        F.count_if(F.col("product_id").isNull()).alias("n_null_codes"),
        F.max("catalog_pos").alias("max_pos"),
    )
    return base.join(names, "catalog_id", "left").select(
        "catalog_id", "n_rows", "n_null_names", "n_null_codes",
        F.coalesce("n_names", F.lit(0)).cast("bigint").alias("n_names"),
        F.coalesce("n_repeated_names", F.lit(0)).cast("bigint").alias("n_repeated_names"),
        "max_pos",
    )


def top_k_candidates(spark, base_dir, k: int = 3):
    """The best catalog names (three by default) for every distinct written name."""
    m = catalog_lines(spark, base_dir)
    inputs = m.select("catalog_id", F.col("item_name").alias("input"))
    found = M.search(inputs, M.candidates_of(catalog(spark, base_dir)), k=k)
    return found.select(
        "catalog_id", F.col("input").alias("original_input"), "rank", "matched_name", "product_id", "match_score"
    )


def match_all_catalogs(spark, base_dir):
    """Best product across all catalogs for every distinct written name."""
    lines = L.lines(spark, base_dir).filter((F.col("width") == 7) & F.col("item_name").isNotNull())
    counts = lines.groupBy(F.col("item_name").alias("input")).agg(F.count(F.lit(1)).alias("n_lines"))
    inputs = counts.select(F.lit("*").alias("catalog_id"), "input")
    best = M.best_matches(inputs, M.candidates_of(catalog(spark, base_dir), across_catalogs=True))
    return best.join(counts, "input").select(
        F.col("input").alias("original_input"), F.col("src_catalog").alias("catalog_id"),
        "matched_name", "product_id", "match_score", "n_lines",
    )


def normalized_lines(lines: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Lines with ``normalized_name``: the canonical of a trimmed alias, else the trimmed name."""
    aliases = (
        synonyms.filter(F.col("canonical").isNotNull())
        .select(strip_ws("alias").alias("_alias"), "canonical")
        .groupBy("_alias").agg(F.min("canonical").alias("_canonical"))
    )
    trimmed = lines.withColumn("_trimmed", strip_ws("item_name"))
    joined = trimmed.join(aliases, trimmed["_trimmed"] == aliases["_alias"], "left")
    return joined.withColumn("normalized_name", F.coalesce("_canonical", "_trimmed")).withColumn(
        "replaced", F.col("_canonical").isNotNull()
    ).drop("_trimmed", "_alias", "_canonical")


def normalize_names(spark, base_dir):
    """Written names replaced by their canonical spelling from the alias table."""
    lines = L.lines(spark, base_dir).filter(F.col("width") == 7)
    out = normalized_lines(lines, tables.name_synonyms(spark, base_dir))
    return out.select("doc_id", "line_pos", "item_name", "normalized_name", "replaced")


@F.pandas_udf(T.StructType([T.StructField("score", T.DoubleType()), T.StructField("match_score", T.DoubleType())]))
def _score_pairs_udf(a, b):
    import pandas as pd
    scores = [_score(x, y) for x, y in zip(a, b)]
    return pd.DataFrame({"score": scores, "match_score": [_round_score(s) for s in scores]})


def score_pairs(spark, base_dir):
    """Similarity of every alias to its canonical spelling."""
    syn = tables.name_synonyms(spark, base_dir).filter(F.col("canonical").isNotNull())
    scored = syn.select("alias", "canonical", _score_pairs_udf("alias", "canonical").alias("_s"))
    return scored.select("alias", "canonical", "_s.score", "_s.match_score")


def fuzzy_match_approx(spark, base_dir):
    """Top-1 match among candidates sharing a character gram with the input.

    Grams are bigrams and skip-bigrams, plus single characters for inputs of up
    to three characters.  Candidates are found by an equi-join on
    (catalog_id, gram) and scored as distinct pairs; a name sharing no gram is
    never considered, so a line may get a worse name or none.  Measured on the
    sf0.01 tables: 99.7% of lines scoring at least 0.6 exactly get the same name
    or an equal score, 97.7% of all lines.
    """
    m = catalog_lines(spark, base_dir)
    cat = catalog(spark, base_dir)
    inputs = m.select("catalog_id", F.col("item_name").alias("input")).filter(F.col("input").isNotNull()).distinct()

    def grams(text_col, with_chars):
        """Bigrams and skip-bigrams (characters i and i+2) of the text, white space as one space.

        With ``with_chars`` the single characters are keys as well.
        """
        s = F.regexp_replace(text_col, r"(?U)\s+", " ")
        n = F.length(s)
        bigrams = F.when(n >= 2, F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.substring(s, i, 2)))
        skips = F.when(n >= 3, F.transform(
            F.sequence(F.lit(1), n - 2), lambda i: F.concat(F.substring(s, i, 1), F.lit("\u0000"), F.substring(s, i + 2, 1))
        ))
        chars = F.when(with_chars, F.split(s, ""))
        empty = F.array().cast("array<string>")
        return F.array_distinct(F.concat(
            F.coalesce(bigrams, empty), F.coalesce(skips, empty), F.coalesce(chars, empty)
        ))

    in_grams = inputs.select(
        "catalog_id", "input", F.explode(grams(F.col("input"), F.length("input") <= 3)).alias("g")
    )
    cat_grams = cat.select(
        "catalog_id", "name", "first_pos", "product_id", F.explode(grams(F.col("name"), F.lit(True))).alias("g")
    )
    pairs = in_grams.join(cat_grams, ["catalog_id", "g"]).select(
        "catalog_id", "input", "name", "first_pos", "product_id"
    ).distinct()
    scored = pairs.withColumn("_s", _score_pairs_udf("input", "name"))
    best = scored.groupBy("catalog_id", "input").agg(
        F.min_by(F.struct("name", "product_id", "_s"), F.struct(-F.col("_s.score"), F.col("first_pos"))).alias("_b")
    )
    joined = m.join(
        best.select("catalog_id", F.col("input").alias("item_name"), "_b"), ["catalog_id", "item_name"], "left"
    )
    return joined.select(
        "doc_id", "line_pos", "catalog_id", F.col("item_name").alias("original_input"),
        F.col("_b.name").alias("matched_name"), F.col("_b.product_id").alias("product_id"),
        F.coalesce(F.col("_b._s.match_score"), F.lit(0.0)).alias("match_score"),
        F.coalesce(F.col("_b._s.score") < 80, F.lit(True)).alias("needs_review"),
    )


def order_review_status(spark, base_dir):
    """Per admitted document: empty, pending, partial or ok."""
    admitted = I.ingest(tables.po_files(spark, base_dir)).filter("admitted").select("doc_id")
    m = matched_lines(spark, base_dir).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("route") == "accepted").alias("n_accepted"),
        F.count_if(F.col("route") == "review").alias("n_review"),
    )
    out = admitted.join(m, "doc_id", "left").select(
        "doc_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_lines", "n_accepted", "n_review")]
    )
    return out.withColumn("review_status", review_status())


def review_status():
    """Column: empty, pending, partial or ok from line and accepted counts."""
    return (
        F.when(F.col("n_lines") == 0, "empty")
        .when(F.col("n_accepted") == 0, "pending")
        .when(F.col("n_accepted") < F.col("n_lines"), "partial")
        .otherwise("ok")
    )


def group_similar_names(spark, base_dir, link_at: float = 90.0):
    """Cluster poorly matched names of a catalog that score at least ``link_at`` together.

    Links join names that share rare characters or tokens, and are then scored;
    groups are the connected components of the links.  The names are stored
    first, since the joins read them several times.
    """
    from ordermill.operators.similar_names import group_names

    m = matched_lines(spark, base_dir).filter(F.col("needs_review") & F.col("item_name").isNotNull())
    nodes = materialize(
        m.groupBy("catalog_id", F.col("item_name").alias("node")).agg(F.count(F.lit(1)).alias("n_lines")), "poor_names")
    labels = group_names(nodes.withColumnRenamed("node", "name"), link_at)
    sizes = labels.groupBy("catalog_id", "label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, ["catalog_id", "label"]).join(nodes, ["catalog_id", "node"]).select(
        "catalog_id", F.col("node").alias("original_input"), F.col("label").alias("group_id"), "group_size", "n_lines"
    )


# DuckDB statements of what the catalog queries return.
DISTINCT_CATALOG_SQL = """
SELECT catalog_id, name, min(catalog_pos) AS first_pos,
       arg_min(struct_pack(p := product_id), catalog_pos).p AS product_id, count(*) AS n_rows
FROM catalog_rows WHERE name IS NOT NULL GROUP BY catalog_id, name
"""

SCAN_CATALOG_SQL = """
WITH names AS (
  SELECT catalog_id, count(*) AS n_names, count(*) FILTER (WHERE n > 1) AS n_repeated_names
  FROM (SELECT catalog_id, name, count(*) AS n FROM catalog_rows WHERE name IS NOT NULL GROUP BY ALL)
  GROUP BY catalog_id)
SELECT c.catalog_id, count(*) AS n_rows,
       count(*) FILTER (WHERE name IS NULL) AS n_null_names,
       count(*) FILTER (WHERE product_id IS NULL) AS n_null_codes,
       coalesce(any_value(n.n_names), 0) AS n_names,
       coalesce(any_value(n.n_repeated_names), 0) AS n_repeated_names,
       max(catalog_pos) AS max_pos
FROM catalog_rows c LEFT JOIN names n USING (catalog_id) GROUP BY c.catalog_id
"""


def code_conflicts(matched: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    """Matched lines whose written product code belongs to other catalog names.

    The written code (the whole cell, a capital letter and six digits) is
    looked up in the line's catalog; a line conflicts when the code is known
    there and none of the code's names is the matched name.  ``code_name`` is
    the name on the code's first catalog row and ``code_name_score`` how well
    the written name scores against it, so a reviewer sees at once whether the
    code or the name match is the better reading.
    """
    codes = catalog_rows.filter(F.col("product_id").isNotNull() & F.col("name").isNotNull()).groupBy(
        "catalog_id", F.col("product_id").alias("item_code")
    ).agg(
        F.min_by("name", "catalog_pos").alias("code_name"),
        F.collect_set("name").alias("_code_names"),
    )
    written = matched.filter(F.col("item_code").rlike(r"\A[A-Z][0-9]{6}\z"))
    joined = written.join(codes, ["catalog_id", "item_code"])
    conflicts = joined.filter(
        F.col("matched_name").isNull() | ~F.array_contains(F.col("_code_names"), F.col("matched_name"))
    )
    scored = conflicts.withColumn("_s", _score_pairs_udf(F.coalesce("item_name", F.lit("")), "code_name"))
    return scored.select(
        "doc_id", "line_pos", "catalog_id", "item_code", "code_name",
        F.col("item_name").alias("original_input"), "matched_name", "product_id", "match_score",
        F.col("_s.match_score").alias("code_name_score"),
    )


def code_match_conflicts(spark, base_dir):
    """Lines whose written code names a different catalog product than the name match chose."""
    return code_conflicts(matched_lines(spark, base_dir), tables.catalog_rows(spark, base_dir))


def fuzzy_match_with_synonyms(spark, base_dir):
    """fuzzy_match after replacing written names by their canonical spelling.

    Names are trimmed and looked up in the caller's alias table
    (``name_synonyms``) first, so variant characters and synonyms match their
    catalog spelling; ``original_input`` stays the written name, ``normalized_name``
    is what was matched.  Compare with ``fuzzy_match`` to see what the alias
    table gains.
    """
    lines = catalog_lines(spark, base_dir)
    normalized = normalized_lines(lines, tables.name_synonyms(spark, base_dir))
    stored = materialize(normalized, "normalized_lines")
    matched = M.match_lines(stored, catalog(spark, base_dir), match_on="normalized_name")
    return matched.select(
        "doc_id", "line_pos", "catalog_id", F.col("item_name").alias("original_input"), "normalized_name",
        "replaced", "matched_name", "product_id", "match_score", "needs_review",
    )

NORMALIZE_NAMES_SQL = """
WITH a AS (
  SELECT regexp_replace(alias, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g') AS alias, min(canonical) AS canonical
  FROM name_synonyms WHERE canonical IS NOT NULL GROUP BY 1),
l AS (SELECT *, regexp_replace(item_name, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g') AS trimmed
      FROM ({lines}) WHERE width = 7)
SELECT doc_id, line_pos, item_name, coalesce(a.canonical, trimmed) AS normalized_name,
       a.canonical IS NOT NULL AS replaced
FROM l LEFT JOIN a ON l.trimmed = a.alias
""".replace("{lines}", L.UNFOLD_ROWS_SQL)


def _lcs_sql(x: str, y: str) -> str:
    """DuckDB expression: LCS length of ``x`` (at most 62 characters) and ``y``, bit-parallel."""
    full = f"((1::BIGINT << length({x})) - 1)"
    mask = (f"coalesce(list_sum(list_transform(range(length({x})), lambda i: CASE WHEN substr({x}, i + 1, 1) = c "
            f"THEN (1::BIGINT << i) ELSE 0::BIGINT END)), 0::BIGINT)")
    return (f"(length({x}) - bit_count(list_reduce(list_transform(string_split({y}, ''), lambda c: {mask}), "
            f"lambda v, m: ((v + (v & m)) | (v - (v & m))) & {full}, {full})))")


def _windows_sql(short: str, long: str, w1: str, w2: str, where: str) -> str:
    """Comparison rows of ``short`` against every window of ``long``, cut windows included."""
    ls, ll = f"length({short})", f"length({long})"
    return f"""
  SELECT rid, {short} AS x, substr({long}, 1, j) AS y, {w1} AS w1, {w2} AS w2 FROM p2, range(1, {ls}) AS r(j) WHERE {where}
  UNION ALL
  SELECT rid, {short}, substr({long}, i, {ls}), {w1}, {w2} FROM p2, range(1, {ll} - {ls} + 2) AS r(i) WHERE {where}
  UNION ALL
  SELECT rid, {short}, substr({long}, i), {w1}, {w2} FROM p2, range({ll} - {ls} + 2, {ll} + 1) AS r(i) WHERE {where}"""


_TOKS = "list_filter(regexp_split_to_array({s}, '[\\s\\pZ]+'), lambda t: t <> '')"

SCORE_PAIRS_SQL = f"""
WITH base AS (
  SELECT row_number() OVER () AS rid, alias AS a, canonical AS b,
         {_TOKS.format(s="alias")} AS ta, {_TOKS.format(s="canonical")} AS tb
  FROM name_synonyms WHERE canonical IS NOT NULL),
q AS (
  SELECT *, length(a) AS la, length(b) AS lb,
         greatest(length(a), length(b)) / greatest(least(length(a), length(b)), 1) AS k,
         list_sort(list_distinct(ta)) AS da, list_sort(list_distinct(tb)) AS db
  FROM base),
p AS (
  SELECT *,
         CASE WHEN la <= lb THEN a ELSE b END AS s, CASE WHEN la <= lb THEN b ELSE a END AS l,
         CASE WHEN k <= 8 THEN 0.9 ELSE 0.6 END AS pw,
         array_to_string(list_sort(ta), ' ') AS tsa, array_to_string(list_sort(tb), ' ') AS tsb,
         array_to_string(list_filter(da, lambda t: list_contains(db, t)), ' ') AS i_s,
         array_to_string(list_filter(da, lambda t: NOT list_contains(db, t)), ' ') AS a_s,
         array_to_string(list_filter(db, lambda t: NOT list_contains(da, t)), ' ') AS b_s,
         array_to_string(da, ' ') AS sa, array_to_string(db, ' ') AS sb,
         len(ta) > 0 AND len(tb) > 0 AS has_tokens,
         len(list_filter(da, lambda t: list_contains(db, t))) > 0 AS shared
  FROM q),
p2 AS (
  SELECT *,
         CASE WHEN i_s <> '' AND a_s <> '' THEN i_s || ' ' || a_s WHEN i_s <> '' THEN i_s ELSE a_s END AS ia,
         CASE WHEN i_s <> '' AND b_s <> '' THEN i_s || ' ' || b_s WHEN i_s <> '' THEN i_s ELSE b_s END AS ib,
         CASE WHEN length(sa) <= length(sb) THEN sa ELSE sb END AS ss,
         CASE WHEN length(sa) <= length(sb) THEN sb ELSE sa END AS sl
  FROM p),
cmp AS (
  SELECT rid, a AS x, b AS y, 1.0 AS w1, 1.0 AS w2 FROM p2
  UNION ALL SELECT rid, tsa, tsb, 0.95, 1.0 FROM p2 WHERE k < 1.5
  UNION ALL SELECT rid, i_s, ia, 0.95, 1.0 FROM p2 WHERE k < 1.5 AND has_tokens
  UNION ALL SELECT rid, i_s, ib, 0.95, 1.0 FROM p2 WHERE k < 1.5 AND has_tokens
  UNION ALL SELECT rid, ia, ib, 0.95, 1.0 FROM p2 WHERE k < 1.5 AND has_tokens
  UNION ALL SELECT rid, '#', '#', 0.95, pw FROM p2 WHERE k >= 1.5 AND has_tokens AND shared
  UNION ALL {_windows_sql("s", "l", "pw", "1.0", "k >= 1.5")}
  UNION ALL {_windows_sql("ss", "sl", "0.95", "pw", "k >= 1.5 AND has_tokens AND NOT shared")}
  UNION ALL {_windows_sql("sl", "ss", "0.95", "pw", "k >= 1.5 AND has_tokens AND NOT shared AND length(sa) = length(sb)")}
),
scored AS (
  SELECT rid, max(CASE WHEN length(x) + length(y) = 0 THEN 0.0
                       ELSE 200.0 * {_lcs_sql("x", "y")} / (length(x) + length(y)) * w1 * w2 END) AS score
  FROM cmp GROUP BY rid)
SELECT a AS alias, b AS canonical,
       CASE WHEN la = 0 OR lb = 0 THEN 0.0 ELSE score END AS score,
       CAST(printf('%.2f', CASE WHEN la = 0 OR lb = 0 THEN 0.0 ELSE score END / 100) AS DOUBLE) AS match_score
FROM p2 JOIN scored USING (rid)
"""
