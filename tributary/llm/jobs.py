"""Jobs over a folder of tables: each applies one operator to a whole table and returns its report.

`documents` has doc_id, text, lang and source; `pages` has page_id, url and
html; `labels` has doc_id, quality and toxic (trusted: quality 1, toxic not 1);
`benchmark` has item_id and text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import byte_bpe, decontaminate, license_scan, line_rules, near_duplicates, perplexity, sharding, suffix_dedup, url_rules, warc, window_dedup
from tributary.llm.tables import read_documents
from tributary.session import scratch_path

#: Host, path and verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
RANKS = "byte_bpe_50k.tiktoken"


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, equal large payloads once, and list the records read back.

    The archives stay in the checkpoint folder, as the result is read from them.
    """
    pages = warc.mark_revisits(read_documents(spark, folder, "pages").select("page_id", "url", "html"), "page_id", "html")
    name = "urn:page:"
    records = pages.select(
        F.concat(F.lit(name), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"), F.col("url").alias("target_uri"),
        F.col("html").alias("payload"), "digest", "n_bytes", F.concat(F.lit(name), F.col("refers_to").cast("string")).alias("refers_to"))
    archives = scratch_path(spark, "warc")
    chunks = warc.read_chunks(warc.write_archives(records, archives), archives, with_bytes=False).where("is_last")
    full = F.col("record_type") == "response"

    def page(column: str):
        return F.expr(f"try_cast(substring({column}, {len(name) + 1}) as bigint)")

    return chunks.select(
        page("record_id").alias("page_id"), F.when(full, F.col("n_bytes")).otherwise(F.col("declared_bytes")).alias("payload_bytes"),
        F.when(full, F.col("digest")).otherwise(F.col("declared_digest")).alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"), (F.col("chunk_no") + 1).alias("n_chunks"))


def label_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.license_labels(read_documents(spark, folder))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL, the longest fitting rule deciding."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_documents(spark, folder, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(read_documents(spark, folder))


def cut_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without stretches of 50 bytes that an earlier one holds."""
    cut = suffix_dedup.remove_repeated_bytes(read_documents(spark, folder))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of the trusted ones, none of them toxic, and whether it is good enough."""
    trusted = read_documents(spark, folder, "labels").where("quality = 1 and coalesce(toxic, 0) != 1")
    return perplexity.classify_quality(read_documents(spark, folder), trusted)


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line statistics of every document, whether it passes the rules, and its text without boilerplate lines."""
    judged = line_rules.quality_rules(read_documents(spark, folder))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_boilerplate_words", "text")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold half of a benchmark item or more, with the item and what they hold of it."""
    return decontaminate.find_benchmark_items(read_documents(spark, folder), read_documents(spark, folder, "benchmark"))


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one holds."""
    cut = window_dedup.remove_repeated_passages(read_documents(spark, folder))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "n_spans")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document in a reproducible shuffle over 16 shards that differ by one row at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_documents(spark, folder).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    sharded = sharding.assign_shards(docs, ["doc_id", "size", "text_crc32"])
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def tokenizer_ranks(folder: str | None = None) -> bytes:
    """The rank file in `folder`, by default that which TOKENIZER_DIR names."""
    return byte_bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    return byte_bpe.token_digests(read_documents(spark, folder), tokenizer_ranks())
