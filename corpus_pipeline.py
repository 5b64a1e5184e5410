"""Cleaning a corpus and packing it into training sequences.

Each stage takes the documents that the one before kept. All but the last return
the columns of ``documents``, and further columns of any name stay. A verdict belongs to its own row: other rows with
the same id, or without one, are judged by themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.decontamination import without_leaks
from barforge.llm.near_duplicates import near_duplicate_rows
from barforge.llm.packing import pack
from barforge.llm.perplexity_rules import judge_quality
from barforge.llm.queries import tokenizer_file
from barforge.llm.secret_scan import mask_secrets
from barforge.llm.tables import read_table, row_key, stored, without_rows


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the rules on words, symbols and lines, and the perplexity bands of their language."""
    key = row_key("doc_id", "text", "lang")
    judged = judge_quality(docs.select(key.alias("doc_id"), "text", "lang"))
    return without_rows(docs, key, judged.where(~F.col("kept")).select("doc_id"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, once."""
    rows = near_duplicate_rows(docs)
    others = rows.where(F.col("row_key") != F.col("first_key")).select("row_key")
    return without_rows(docs, row_key("doc_id", "text"), others).dropDuplicates(["doc_id", "text"])


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def secret_masking(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets masked."""
    masked = mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret masking", secret_masking),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, storing each result for the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
