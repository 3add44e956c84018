"""Clean a corpus and turn it into piece ids, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps,
with the columns of ``documents``; the last one adds their piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.llm import corpus
from roadlens.plans.common import materialize

STAGES = [
    ("language ID", corpus.with_known_language),
    ("SimHash near-dedup", corpus.without_near_duplicates),
    ("benchmark decontamination", corpus.without_benchmark_passages),
    ("PII", corpus.without_personal_data),
    ("SentencePiece encoding and decoding", corpus.as_piece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is
    written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.lower().replace(" ", "_"))
    return docs
