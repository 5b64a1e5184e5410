"""Corpus jobs over a folder of tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm import (decontamination, language_model, near_duplicates, packing, page_templates,
                          quality_classifier, repeated_passages, secret_scan, url_reputation)
from barforge.llm.tables import read_table

# Rules on hosts and paths that come before learned reputation.
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.find_secrets(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by rule or by the reputation of its host.

    The number in a URL's path names the document that the page shows; a page is
    bad where that document is labelled toxic or of low quality.
    """
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    shown = F.regexp_extract(url_reputation.url_path(F.col("url")), r"/(\d{1,18})(?:[/.]|$)", 1)
    bad = F.when((F.col("toxic") == 1) | (F.col("quality") == 0), 1).when(F.col("quality").isNotNull(), 0)
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max(bad).alias("bad"))
    outcomes = (pages.where(shown != "").select("url", shown.cast("long").alias("doc_id"))
                .join(labels, "doc_id").select("url", "bad"))
    return url_reputation.judge_urls(pages, outcomes, URL_RULES)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file())


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the share they hold."""
    return decontamination.benchmark_leaks(read_table(spark, tables_dir, "documents"),
                                           read_table(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_templates.extract_main_text(read_table(spark, tables_dir, "pages"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of good quality, learned from labelled documents."""
    return quality_classifier.score_quality(read_table(spark, tables_dir, "documents"),
                                            read_table(spark, tables_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def unrepeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that occur earlier: counts and a digest of the words left."""
    return repeated_passages.remove_repeated_passages(read_table(spark, tables_dir, "documents")).drop("kept_text")


def text_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probabilities of every document under a unigram and a log-bilinear model."""
    return language_model.score_texts(read_table(spark, tables_dir, "documents"))
