"""Jobs on products and review decisions over matched lines, ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import utc_month
from ordermill.operators import orders as O
from ordermill.plans import matching as PM
from ordermill.plans.orders import order_meta
from ordermill.session import materialize, work_dir
from ordermill.sinks import files as SF
from ordermill.sinks.store import KeyedTable
from ordermill.sources import tables


def monthly_prices(lines: DataFrame) -> DataFrame:
    """Unit prices per customer, product and month, with the last one of the month before.

    ``lines`` has ``customer_name, catalog_id, product_id, received_at, doc_id, line_pos,
    unit_price_num``.  Lines without a customer form one group.
    """
    product = ["customer_name", "catalog_id", "product_id"]
    price = F.col("unit_price_num")
    months = lines.groupBy(*product, utc_month("received_at").alias("month")).agg(
        F.max_by(price, F.struct("received_at", "doc_id", "line_pos")).alias("last_price"),
        F.min(price).alias("least_price"), F.max(price).alias("greatest_price"), F.count_distinct("doc_id").alias("n_orders"))
    before = F.lag("last_price").over(Window.partitionBy(*product).orderBy("month"))
    same = (F.col("least_price") == F.col("greatest_price")) & F.coalesce(F.col("previous_price") == F.col("least_price"), F.lit(True))
    return months.withColumn("previous_price", before).withColumn("changed", ~same)


def customer_product_prices(spark, base_dir):
    """Last, least and greatest accepted unit price per customer, product and month."""
    lines = PM.matched_lines(spark, base_dir).filter("route = 'accepted' AND product_id IS NOT NULL AND unit_price_num > 0")
    arrived = PM.line_catalogs(spark, base_dir).select("doc_id", "received_at")
    customers = order_meta(spark, base_dir).select("doc_id", "customer_name")
    return monthly_prices(lines.join(arrived, "doc_id").join(customers, "doc_id", "left"))


def drifted_names(matched: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Catalog names never written exactly, with the similar names (scores of 0.6 to 0.8) written instead.

    Pairs that ``synonyms`` has are left out.  ``rank`` orders a catalog's names by
    how many lines would gain from a synonym.
    """
    written = matched.select("catalog_id", F.col("item_name").alias("canonical")).distinct()
    pairs = (
        matched.filter(F.col("match_score").between(0.6, 0.8))
        .groupBy("catalog_id", F.col("matched_name").alias("canonical"), F.col("item_name").alias("alias"))
        .agg(F.max("match_score").alias("match_score"), F.count("*").alias("n_lines"), F.count_distinct("doc_id").alias("n_docs"))
        .join(written, ["catalog_id", "canonical"], "left_anti")
        .join(synonyms.select("alias", "canonical"), ["alias", "canonical"], "left_anti")
    )
    by_use = Window.partitionBy("catalog_id").orderBy(F.desc("name_lines"), "canonical")
    names = pairs.groupBy("catalog_id", "canonical").agg(F.sum("n_lines").alias("name_lines")).withColumn("rank", F.row_number().over(by_use))
    return pairs.join(names, ["catalog_id", "canonical"]).select(
        "catalog_id", "canonical", "alias", "match_score", "n_lines", "n_docs", "name_lines", "rank")


def catalog_drift(spark, base_dir):
    """Proposed synonym entries for catalog names that customers write differently."""
    matched = materialize(PM.matched_lines(spark, base_dir).select(
        "doc_id", "catalog_id", "item_name", "matched_name", "match_score"), "drift_lines")
    return drifted_names(matched, tables.name_synonyms(spark, base_dir))


def split_decisions(decisions: DataFrame, catalog_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decisions that count, void ones).  A decision for a code that its catalog lacks is void.

    The latest valid decision on a written name counts: ``catalog_id, item_name, _decided``
    with the product and its first name in the catalog, both null for a refusal.
    """
    codes = catalog_rows.filter("product_id IS NOT NULL").groupBy("catalog_id", "product_id").agg(
        F.min_by(F.struct("name"), "catalog_pos").alias("_first"))
    known = decisions.join(codes, ["catalog_id", "product_id"], "left")
    void = F.col("product_id").isNotNull() & F.col("_first").isNull()
    valid = known.filter(~void).groupBy("catalog_id", "item_name").agg(
        F.max_by(F.struct("product_id", F.col("_first.name").alias("name")), F.struct("decided_at", "decision_id")).alias("_decided"))
    return valid, known.filter(void).select(*decisions.columns)


def apply_decisions(matched: DataFrame, valid: DataFrame) -> DataFrame:
    """Matched lines with ``outcome`` and the product that was decided on."""
    in_review, decided = F.col("route") == "review", F.col("_decided")
    outcome = (
        F.when(~in_review, "accepted").when(decided.isNull(), "waiting")
        .when(decided["product_id"].isNull(), "refused").otherwise("corrected"))
    by_person = F.col("outcome").isin("refused", "corrected")
    return matched.join(valid, ["catalog_id", "item_name"], "left").withColumn("outcome", outcome).withColumns({
        "product_id": F.when(by_person, decided["product_id"]).otherwise(F.col("product_id")),
        "matched_name": F.when(by_person, decided["name"]).otherwise(F.col("matched_name")),
    }).drop("_decided")


def finish_reviewed_orders(spark, base_dir):
    """Every item with what people decided on it, and whether its order can be delivered.

    Writes orders without waiting items (refused ones left out), the queue of waiting
    items, and void decisions.
    """
    out = work_dir(spark, "reviewed_orders")
    valid, void = split_decisions(tables.review_decisions(spark, base_dir), tables.catalog_rows(spark, base_dir))
    void.write.parquet(f"{out}/void_decisions")
    lines = materialize(apply_decisions(PM.matched_lines(spark, base_dir), valid), "decided_lines")
    waiting = lines.filter("outcome = 'waiting'")
    SF.write_review_queue(PM.items(waiting), KeyedTable(spark, f"{out}/review_queue", keys=["doc_id", "idx"], order=[]))
    open_docs = waiting.select("doc_id").distinct()
    done = lines.join(open_docs, "doc_id", "left_anti").filter("outcome <> 'refused'")
    O.assemble(O.order_items(done), O.totals(done), order_meta(spark, base_dir)).write.parquet(f"{out}/finished_orders")
    flagged = lines.join(open_docs.withColumn("_open", F.lit(True)), "doc_id", "left")
    return flagged.select(
        "doc_id", F.col("line_pos").alias("idx"), "outcome", "product_id", "matched_name", F.col("item_name").alias("original_input"),
        F.col("quantity_value").alias("quantity"), "match_score", F.col("_open").isNull().alias("order_done"))
