"""The operators applied to whole tables of one folder.

Each job takes ``(spark, root)``, where ``root`` holds a Parquet file or folder
for each table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.clustering import centroid_clusters
from roadlens.llm.contamination import find_passages, is_contaminated, words_hit
from roadlens.llm.languages import learn_languages, with_languages
from roadlens.llm.personal_data import KINDS, learn_spans, named_spans, with_personal_data
from roadlens.llm.pieces import Vocabulary, count_pieces, encode_texts
from roadlens.llm.shingle_join import similar_sets
from roadlens.llm.simhash import near_duplicates
from roadlens.llm.token_counts import length_histogram
from roadlens.llm.toxicity import learn_lexicon, with_toxicity
from roadlens.llm.url_filter import Rule, judge_urls
from roadlens.llm.vector_search import top_matches
from roadlens.llm.whitening import whitened_vectors

#: Known good and bad parts of the web.
URL_RULES = [Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"), Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block")]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(folder: str | None = None) -> Vocabulary:
    """The byte-pair piece model in ``folder`` (default: the environment
    variable ``TOKENIZER_DIR``)."""
    return Vocabulary.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def _held_out(folds: int, fold: int) -> Column:
    """Documents that no model learns from, by a checksum of their id; those
    without an id are held out too."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(True))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document lies in passages shared with benchmark items,
    and with which items."""
    found = find_passages(_table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        words_hit().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items.cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "items",
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to keep each page, by its url alone."""
    return judge_urls(_table(spark, root, "pages").select("page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict", "template")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return top_matches(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document as piece ids, with a check that they decode to its text."""
    return encode_texts(_table(spark, root, "documents").select("doc_id", "text"), vocabulary()).drop("text")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for each document, learned from the labels of two
    thirds of the documents."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    labels = _table(spark, root, "labels").where(~_held_out(3, 1) & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").alias("label"))
    scored = with_toxicity(docs, learn_lexicon(docs, labels))
    return scored.select("doc_id", _held_out(3, 1).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), "toxic_terms")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts and spans."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = with_personal_data(docs, learn_spans(docs))
    count = lambda i: F.size(F.filter("base_spans", lambda s: s["order"] == i)).cast("long")
    return found.select("doc_id", *(count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)), F.sha2(named_spans("base_spans").cast("binary"), 256).alias("base_sha256"), named_spans("personal_spans").alias("spans"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    found = near_duplicates(_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def token_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens by length, and what each context limit keeps."""
    return length_histogram(count_pieces(_table(spark, root, "documents").select("text"), vocabulary()))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language of each document, learned from three quarters of them."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    labelled = with_languages(docs.select("doc_id", "text"), learn_languages(docs.where(~_held_out(4, 2))))
    return labelled.select("doc_id", _held_out(4, 2).alias("held_out"), F.col("main_language").alias("lang_pred"), F.col("language_share").alias("score"), "language_spans")


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's cluster, with a digest of the cluster's centroid."""
    found = centroid_clusters(_table(spark, root, "embeddings"))
    digits = F.array_join(F.transform("centroid", lambda x: x.cast("string")), ",")
    return found.withColumn("centroid_sha256", F.sha2(digits.cast("binary"), 256)).drop("centroid")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_sets(_table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The eight strongest whitened components of each vector."""
    return whitened_vectors(_table(spark, root, "embeddings"))
