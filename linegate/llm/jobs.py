"""The corpus operators applied to a folder of tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegate.llm import (
    decontamination,
    domain_mixing,
    html_extraction,
    importance_resampling,
    license_scan,
    line_dedup,
    ngram_join,
    quality_classifier,
    quality_rules,
    secret_scan,
    spelling_variants,
    url_filter,
)
from linegate.sources.tables import read_table

# Hosts and paths whose pages are always, or never, crawled. The longest one that fits wins.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
# Share of the training tokens that each language should have.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.17, "es": 0.13}
SECRET_VOCABULARY = "byte_bpe_50k.tiktoken"


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countable facts and the keep-or-drop verdict of every document."""
    docs = read_table(spark, tables_dir, "documents")
    trusted = read_table(spark, tables_dir, "labels").where("quality = 1")
    ratios = quality_rules.fit_log_ratios(docs, trusted)
    return quality_rules.apply_quality_rules(docs, ratios)


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; a quarter of the labels is held out for testing."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.fit_quality_model(docs, labels)
    return quality_classifier.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", F.col("accepted").cast("int").alias("predicted")
    )


def filter_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return url_filter.filter_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_extraction.extract_main_text(read_table(spark, tables_dir, "pages"))


def scan_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and place of the secrets in every document.

    The vocabulary is read from the folder that the variable ``TOKENIZER_DIR`` names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], SECRET_VOCABULARY)
    return secret_scan.scan_secrets(read_table(spark, tables_dir, "documents"), vocabulary)


def find_benchmark_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that quotes a benchmark item, with the item and the number of edits."""
    docs = read_table(spark, tables_dir, "documents")
    return decontamination.find_quotes(docs, read_table(spark, tables_dir, "benchmark"))


def join_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near duplicates and its number of links."""
    return ngram_join.join_similar(read_table(spark, tables_dir, "documents"))


def drop_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the later copies of passages that repeat across the corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def labelled_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The language of the documents that people have labelled, as ``doc_id`` and ``domain``."""
    return docs.select("doc_id", F.col("lang").alias("domain")).join(labels.select("doc_id"), "doc_id", "left_semi")


def mix_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document should be seen so that the languages get their weights."""
    docs = read_table(spark, tables_dir, "documents")
    labelled = labelled_languages(docs, read_table(spark, tables_dir, "labels"))
    return domain_mixing.mix_to_weights(docs.select("doc_id", "text"), labelled, LANGUAGE_WEIGHTS).drop("text")


def scan_document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))


def group_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every long word of the documents with the frequent word that it may be a misspelling of."""
    return spelling_variants.group_variants(spelling_variants.count_words(read_table(spark, tables_dir, "documents")))


def draw_benchmark_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, with a rank for the twentieth that is drawn for its likeness to the benchmark."""
    docs = read_table(spark, tables_dir, "documents")
    return importance_resampling.resample(docs, read_table(spark, tables_dir, "benchmark"))
