"""Whitened vectors: uncorrelated components of unit variance.

The covariance is summed over all vectors in whole numbers.  Its eigenvectors
are found in single precision and then corrected by matrix products in a higher
one (Ogita and Aishima's iteration).  That iteration cannot tell eigenvectors
apart whose eigenvalues nearly agree, so each such cluster is solved again
within the space that its vectors span.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.vector_search import fixed_point
from roadlens.plans.common import materialize

#: Added to every component in fixed point.
OFFSET = 100_000
#: Eigenvalues nearer than this part of their range are solved again by themselves.
CLOSE = 1e-4
#: Corrections at most; each one squares the error.
CORRECTIONS = 12


def _solve(matrix: np.ndarray, noise: float) -> np.ndarray:
    """Eigenvectors of a symmetric matrix whose entries are right up to ``noise``."""
    rest = matrix - np.trace(matrix) / len(matrix) * np.eye(len(matrix))
    scale = abs(rest).max()
    if scale <= noise:
        return np.eye(len(matrix), dtype=matrix.dtype)
    rest = rest / scale
    vectors = np.linalg.eigh(rest.astype(np.float32))[1].astype(matrix.dtype)
    for _ in range(CORRECTIONS):
        lack = np.eye(len(matrix)) - vectors.T @ vectors
        turned = vectors.T @ rest @ vectors
        values = np.diag(turned) / (1 - np.diag(lack))
        gaps = values[None, :] - values[:, None]
        apart = abs(gaps) > CLOSE
        factor = np.where(apart, (turned + values[None, :] * lack) / np.where(apart, gaps, 1), lack / 2)
        vectors = vectors + vectors @ factor
        if abs(factor).max() < 1e-16:
            break
    order = np.argsort(values)
    vectors, values = vectors[:, order], values[order]
    for group in np.split(np.arange(len(values)), np.flatnonzero(np.diff(values) > CLOSE) + 1):
        if 1 < len(group) < len(values):
            # Without their common part, the small differences between close values are solved as precisely.
            span = vectors[:, group]
            inner = span.T @ (rest @ span - values[group].mean() * span)
            vectors[:, group] = span @ _solve((inner + inner.T) / 2, noise / scale)
    return vectors


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric
    matrix, to double precision."""
    matrix = np.asarray(matrix, np.longdouble)
    vectors = _solve(matrix, 1e-18 * float(abs(matrix).max()))
    values = ((matrix @ vectors) * vectors).sum(0)
    order = np.argsort(-values)
    return values[order].astype(float), vectors[:, order].astype(float)


def _covariance(points: DataFrame, sums: list[int], n: int) -> np.ndarray:
    """Covariance of the ``v`` of all rows, with divisor ``n``.

    Vectors are centred at the nearest whole numbers, so that all products and
    their sums stay exact; what rounding left is taken off at the end.
    """
    size = len(sums)
    middle = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)

    def products(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size), object)
        for frame in frames:
            if len(frame):
                x = np.array(frame["v"].tolist(), np.int64) - middle
                total += (x.T @ x).astype(object)
        yield pd.DataFrame({"row": range(size), "products": [[str(p) for p in row] for row in total]})

    parts = points.select("v").mapInPandas(products, "row int, products array<string>")
    added = parts.groupBy("row").agg(*(F.sum(F.col("products")[j].cast("decimal(38,0)")) for j in range(size))).collect()
    rest = np.array([np.longdouble(s - n * int(m)) / n for s, m in zip(sums, middle)])
    exact = np.array([[np.longdouble(int(p)) / n for p in r[1:]] for r in sorted(added)])
    return exact - np.outer(rest, rest)


def whitened_vectors(df: DataFrame, components: int = 8, scale: int = 1024, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key``, ``component`` (from 1), ``n``, ``deviation``, ``whitened``,
    ``explained`` and ``identity_error`` for each vector and component.

    A component ``c`` counts as ``x = floor(scale * c) + 100000``.  Rows are
    left out whose vector is null or empty, holds null or non-finite components,
    or has another length than most.  ``deviation`` is the squared distance to
    the mean times the square of ``n``, or null if a long cannot hold it.
    ``explained`` is the component's share of all variance, ``identity_error``
    how far the covariance of the results is from the identity at most.
    Components without variance are left out, so equal vectors have no rows;
    rows that repeat count each time.
    """
    spark = df.sparkSession
    points = df.select(F.col(key).alias("key"), fixed_point(vector, scale).alias("v")).where(F.size("v") > 0)
    common = points.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    kind = df.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if common is None:
        return spark.createDataFrame([], schema)
    size, n = common
    points = materialize(points.where(F.size("v") == size).select("key", F.transform("v", lambda x: x + OFFSET).alias("v")), "fixed_point_vectors")
    sums = [int(s) for s in points.agg(*(F.sum(F.col("v")[i].cast("decimal(38,0)")) for i in range(size))).first()]
    covariance = _covariance(points, sums, n)
    values, vectors = refined_eigenvectors(covariance)
    used = [i for i in range(min(components, size)) if values[i] > values[0] * size * 1e-15]
    if not used:
        return spark.createDataFrame([], schema)
    turn = vectors[:, used] / np.sqrt(values[used])
    middle = np.array([s // n for s in sums], np.int64)
    rest = np.array([(s % n) / n for s in sums])
    left = np.array([s % n for s in sums], object)

    def project(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if not len(frame):
                continue
            x = np.array(frame["v"].tolist(), np.int64) - middle
            squares = ((x.astype(object) * n - left) ** 2).sum(1)
            yield pd.DataFrame({"key": frame["key"], "deviation": [str(s) for s in squares], "w": list((x - rest) @ turn)})

    done = points.mapInPandas(project, f"key {kind}, deviation string, w array<double>")
    done = materialize(done.withColumn("deviation", F.expr("try_cast(deviation AS long)")), "whitened_vectors")
    pairs = [(i, j) for i in range(len(used)) for j in range(i + 1)]
    found = done.agg(*(F.covar_pop(F.col("w")[i], F.col("w")[j]) for i, j in pairs)).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))
    share = F.lit([float(values[i] / np.trace(covariance)) for i in used])
    return done.select("key", "deviation", F.posexplode("w").alias("at", "whitened")).select(
        F.col("key").alias(key), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened", share[F.col("at")].alias("explained"), F.lit(error).alias("identity_error")
    )
