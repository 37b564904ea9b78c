"""Corpus pipeline: from raw documents to a training mix, one written table per stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that the stage
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegate.llm import (
    decontamination,
    domain_mixing,
    jobs,
    line_dedup,
    ngram_join,
    quality_classifier,
)
from linegate.session import fresh_dir
from linegate.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.fit_quality_model(docs, labels)
    return quality_classifier.score_quality(docs, model).where("accepted").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without later copies of passages; documents that lose all text go."""
    rest = line_dedup.drop_repeated_lines(docs)
    return (
        rest.where("dropped_lines = 0 or text rlike '\\\\S'")
        .withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return ngram_join.keep_one_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that quote no benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document at least once, repeated where its language needs more tokens."""
    labelled = jobs.labelled_languages(docs, read_table(spark, tables_dir, "labels"))
    mixed = domain_mixing.mix_to_weights(docs, labelled, jobs.LANGUAGE_WEIGHTS, least=1.0)
    return domain_mixing.repeat_by_rate(mixed).select(*docs.columns, "rate", "repeat")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_languages),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        folder = fresh_dir(spark, f"corpus-stage-{number}")
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
