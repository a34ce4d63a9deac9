"""Turning raw documents into a training mix, stage by stage.

Every stage works on all that the one before kept.  Its result is written to
the shared folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from merchrank.llm import decontaminate, language, mixing, near_copies, secret_scan
from merchrank.session import stored
from merchrank.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose language can be told."""
    return language.keep_identified(docs, language.learn_from(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(tables, "benchmark")))


def without_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with secrets masked."""
    return secret_scan.redact(docs, secret_scan.learn_ratios(secret_scan.labelled_samples(docs)))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents in the wanted proportions of sources, a row per copy."""
    return mixing.mixture(docs)


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The training mix of the documents in ``tables``."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"corpus/{name.replace(' ', '-')}")
    return docs
