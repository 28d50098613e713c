"""Prepare a table of documents for training a language model, in five stages.

Each stage takes all documents that the one before has kept, and its result is
stored before the next begins:

1. lines that recur all over their source are removed, and quality rules reject
   texts that repeat themselves, are too short, or have little left;
2. of each group of near-duplicates one document stays;
3. stretches of text that an earlier document holds are cut;
4. documents that hold benchmark items are dropped;
5. the texts are encoded as token ids, which decode to the same bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import byte_bpe, decontaminate, line_rules, near_duplicates, suffix_dedup
from tributary.llm.jobs import tokenizer_ranks
from tributary.llm.tables import read_documents, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules, without the lines that recur in their source."""
    passed = line_rules.quality_rules(docs, carry=("lang", "source")).where("kept")
    return passed.select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose shingles agree to 80 percent or more, that with the smallest id."""
    return docs.select(COLUMNS).join(near_duplicates.near_duplicates(docs, percent=80).where("not kept"), "doc_id", "left_anti")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without text that earlier ones hold; those with nothing left are dropped."""
    cut = suffix_dedup.remove_repeated_bytes(docs, carry=("lang", "source"), as_text=True)
    left = cut.where("n_removed = 0 or length(trim(kept)) > 0")
    return left.select("doc_id", F.col("kept").alias("text"), "lang", "source", F.length("kept").cast("long").alias("n_chars"))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    leaks = decontaminate.find_benchmark_items(docs, read_documents(spark, sf_dir, "benchmark"))
    return docs.select(COLUMNS).join(leaks, "doc_id", "left_anti")


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, and whether they decode to the same text."""
    ranks = tokenizer_ranks()
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs.select(COLUMNS), ranks), ranks)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select("doc_id", "lang", "source", "n_chars", F.size("token_ids").alias("n_tokens"), "token_ids", same.alias("round_trip"))


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_dedup),
    ("repeated text", cut_repeats),
    ("benchmark decontamination", decontamination),
    ("byte-level BPE", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
