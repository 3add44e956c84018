"""Exact token counts of a corpus for every context limit at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.plans.common import materialize

#: Lengths that are summed together before the sums of single lengths.
SPAN = 1024


def length_histogram(lengths: DataFrame, length: str = "n_pieces") -> DataFrame:
    """Documents and tokens for each encoded length, and what any context
    limit of that length would keep.

    Columns: ``n_tokens``; ``docs``; ``docs_from`` and ``tokens_from``, the
    documents at least that long and their tokens; ``kept_tokens``, the corpus
    total if each document is cut to ``n_tokens``; and ``quantile``, the share
    of documents no longer than that.  For a limit between two lengths, take
    ``kept_tokens`` of the next shorter length and add ``docs_from`` of the next
    longer one for each further token.  An empty corpus has no rows; null
    lengths count as 0.

    Sums run from the longest length down: first over spans of lengths, then
    within each span, so that no task holds all lengths.
    """
    n = F.coalesce(F.col(length), F.lit(0)).cast("long")
    sizes = lengths.groupBy(n.alias("n_tokens")).agg(F.count("*").alias("docs"))
    sizes = materialize(sizes.withColumn("span", F.floor(F.col("n_tokens") / SPAN)), "length_histogram")
    tokens = F.col("n_tokens") * F.col("docs")
    spans = sizes.groupBy("span").agg(F.sum("docs").alias("span_docs"), F.sum(tokens).alias("span_tokens"))
    after = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy()
    later = spans.select(
        "span",
        F.coalesce(F.sum("span_docs").over(after), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("span_tokens").over(after), F.lit(0)).alias("later_tokens"),
        F.sum("span_docs").over(total).alias("all_docs"),
        F.sum("span_tokens").over(total).alias("all_tokens"),
    )
    down = Window.partitionBy("span").orderBy(F.desc("n_tokens"))
    docs_from = F.sum("docs").over(down) + F.col("later_docs")
    tokens_from = F.sum(tokens).over(down) + F.col("later_tokens")
    return (
        sizes.join(later, "span")
        .withColumn("docs_from", docs_from)
        .withColumn("tokens_from", tokens_from)
        .select(
            "n_tokens",
            "docs",
            "docs_from",
            "tokens_from",
            (F.col("all_tokens") - F.col("tokens_from") + F.col("n_tokens") * F.col("docs_from")).alias("kept_tokens"),
            ((F.col("all_docs") - F.col("docs_from") + F.col("docs")) / F.col("all_docs")).alias("quantile"),
        )
    )
