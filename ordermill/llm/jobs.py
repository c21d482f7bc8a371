"""Jobs over the tables of a corpus folder, each with its production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import byte_pairs, chat_roles, decontaminate, importance, katz, licenses, near_duplicates, personal_data, pieces, quality, repeated_passages, warc
from ordermill.llm.common import read_table


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences each document names, and their sentences in order."""
    found = licenses.find_licenses(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.col("_licenses").alias("licenses"), F.col("_sentences").alias("sentences"))


def unique_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have, and where these were."""
    return repeated_passages.drop_repeated_passages(read_table(spark, base_dir, "documents"))


def repaired_chats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversations with legal turns, rendered turn by turn."""
    return chat_roles.repair_chats(read_table(spark, base_dir, "conversations"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the words that agree."""
    found = decontaminate.contaminated(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.withColumnRenamed("item", "item_id")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to a web archive and report every record as it reads back."""
    pages, folder = read_table(spark, base_dir, "pages"), warc.archive_folder(spark)
    records = warc.read_archive(warc.write_archive(pages, folder), folder, with_payload=False)
    id_type = pages.schema["page_id"].dataType
    return records.select(F.col("page").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast(id_type).alias("refers_to"), "url")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's counts, its probability of being good, and whether it is kept."""
    judged = quality.judge_quality(read_table(spark, base_dir, "documents").select("doc_id", "text"), keep_text=False)
    counts = [F.col(f"_counts.{c}") for c in quality.COUNTS[:5]]
    return judged.select("doc_id", *counts, F.col("_base_failed").alias("base_failed"), F.col("_kept").alias("kept"), F.col("_quality").alias("quality"))


def personal_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document has personal data, and how much of each exact kind."""
    found = personal_data.find_personal_data(read_table(spark, base_dir, "documents").select("doc_id", "text"), keep_text=False)
    counts = [F.regexp_count("_base", F.lit(f"{kind}:")).cast("bigint").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2("_base", 256).alias("base_sha256"), F.col("_spans").alias("spans"))


def encoded_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents as piece ids, with the three best segmentations."""
    return pieces.encode_texts(read_table(spark, base_dir, "documents"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, base_dir, "documents"), width=3, percent=85)


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is under a model of four fifths of them."""
    return katz.katz_scores(read_table(spark, base_dir, "documents"))


def byte_pair_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents encoded by a byte-level BPE tokenizer and decoded again, as digests of both."""
    encoded = byte_pairs.encode_texts(read_table(spark, base_dir, "documents"))
    return byte_pairs.decode_texts(encoded).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark, and the quarter that is drawn by it."""
    return importance.resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
