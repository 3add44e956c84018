"""Stages that clean a corpus; each works on all that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.contamination import find_passages, is_contaminated
from roadlens.llm.jobs import vocabulary
from roadlens.llm.languages import UNKNOWN, learn_languages, with_languages
from roadlens.llm.personal_data import learn_spans, redacted, with_personal_data
from roadlens.llm.pieces import encode_texts
from roadlens.llm.simhash import keep_one_of_each


def with_known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in which no language can be told: null texts and those
    without a letter.  A missing ``lang`` is filled in; if no document has one
    to learn from, it stays null and the documents stay all the same."""
    found = with_languages(docs.where(F.col("text").rlike(r"\p{L}")), learn_languages(docs))
    return found.withColumn("lang", F.coalesce("lang", F.nullif("main_language", F.lit(UNKNOWN)))).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs).select(docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return find_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet")).where(~is_contaminated()).select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind, and correct ``n_chars``."""
    found = with_personal_data(docs, learn_spans(docs))
    return found.withColumn("text", redacted()).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def as_piece_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode each document, beside its other columns."""
    return encode_texts(docs, vocabulary())
