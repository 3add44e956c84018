"""Model scoring, fitting and evaluation as Spark aggregates.

Scoring with known coefficients is a column expression.  Least-squares fits
reduce the data to a Gram matrix in one aggregate (a few dozen sums, merged
partially per task), solved on the driver.  Evaluation metrics are one
aggregate each: a confusion matrix, or sums of errors.  Silhouettes use
per-cluster moments, never pairs of points.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.config import GIVEN_RISK_MODEL
from roadlens.functions.measures import fourth_power


def linear_expr(coefficients: Mapping[str, float], terms: Mapping[str, Column] | None = None) -> Column:
    """``intercept + sum(weight x term)``; ``terms`` maps names to columns
    (default: the column of the same name)."""
    expr = F.lit(float(coefficients.get("intercept", 0.0)))
    for name, w in coefficients.items():
        if name == "intercept":
            continue
        col = terms[name] if terms and name in terms else F.col(name)
        expr = expr + F.lit(float(w)) * col.cast("double")
    return expr


def risk_probability(
    velocity: str = "velocity",
    cos: str = "interval_cos",
    sin: str = "interval_sin",
    model: Mapping[str, float] = GIVEN_RISK_MODEL,
) -> Column:
    """Logistic accident probability ``1 / (1 + e^-z)``."""
    z = linear_expr(model, {"velocity": F.col(velocity), "cos": F.col(cos), "sin": F.col(sin)})
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def binary_prediction(probability: str = "probability", cutoff: float = 0.5) -> Column:
    return (F.col(probability) > F.lit(cutoff)).cast("int")


def classification_metrics(scored: DataFrame, label: str = "accident", prediction: str = "prediction") -> DataFrame:
    """One row: rows, support-weighted F1, and precision and recall for labels
    0 and 1 (0 when a denominator is 0), from one confusion-matrix
    aggregate."""
    y, p = F.col(label), F.col(prediction)

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    cm = scored.agg(
        n((y == 1) & (p == 1)).alias("tp1"),
        n((y == 0) & (p == 1)).alias("fp1"),
        n((y == 1) & (p == 0)).alias("fn1"),
        n((y == 0) & (p == 0)).alias("tp0"),
        F.count(F.lit(1)).alias("rows"),
    )

    def ratio(a, b):
        return F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0))

    def f1(pc, rc):
        return F.when(pc + rc > 0, F.lit(2.0) * pc * rc / (pc + rc)).otherwise(F.lit(0.0))

    sized = cm.withColumns(
        {
            "pred1": F.col("tp1") + F.col("fp1"),
            "pred0": F.col("tp0") + F.col("fn1"),
            "is1": F.col("tp1") + F.col("fn1"),
            "is0": F.col("tp0") + F.col("fp1"),
        }
    )
    scores = sized.withColumns(
        {
            "precision_0": ratio("tp0", "pred0"),
            "recall_0": ratio("tp0", "is0"),
            "precision_1": ratio("tp1", "pred1"),
            "recall_1": ratio("tp1", "is1"),
        }
    )
    weighted = F.when(
        F.col("rows") > 0,
        (f1(F.col("precision_0"), F.col("recall_0")) * F.col("is0") + f1(F.col("precision_1"), F.col("recall_1")) * F.col("is1"))
        / F.col("rows"),
    ).otherwise(F.lit(0.0))
    return scores.select(
        F.col("rows").cast("long"),
        weighted.alias("f1"),
        "precision_0",
        "recall_0",
        "precision_1",
        "recall_1",
    )


def regression_metrics(scored: DataFrame, label: str = "velocity", prediction: str = "predicted_velocity") -> DataFrame:
    """One row: rows, RMSE, MSE, MAE and R squared (null when all labels are
    equal).  The total sum of squares comes from ``var_pop``, which Spark
    merges stably across tasks."""
    err = F.col(label) - F.col(prediction)
    agg = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("sst"),
    )
    return agg.select(
        F.col("rows").cast("long"),
        F.sqrt("mse").alias("rmse"),
        "mse",
        "mae",
        F.when(F.col("sst") > 0, F.lit(1.0) - F.col("sse") / F.col("sst")).alias("r2"),
    )


class SingularFit(ValueError):
    """Raised when least-squares terms are linearly dependent."""


def least_squares(df: DataFrame, target: str, terms: Sequence[str], intercept: bool = True) -> tuple[dict[str, float], int]:
    """Ordinary least squares of ``target`` on ``terms``, no penalty.

    One aggregate computes ``X'X`` and ``X'y`` (Spark merges the sums per
    task); the driver solves the small system after scaling each column.
    Raises :class:`SingularFit` when the terms are linearly dependent.
    """
    names = (["intercept"] if intercept else []) + list(terms)
    cols = [F.lit(1.0) if nm == "intercept" else F.col(nm).cast("double") for nm in names]
    y = F.col(target).cast("double")
    sums = []
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            sums.append(F.sum(cols[i] * cols[j]).alias(f"g_{i}_{j}"))
        sums.append(F.sum(cols[i] * y).alias(f"b_{i}"))
    row = df.agg(F.count(F.lit(1)).alias("n"), *sums).first()
    n = int(row["n"])
    k = len(cols)
    if n == 0:
        raise SingularFit("no rows to fit")
    gram = np.zeros((k, k))
    rhs = np.zeros(k)
    for i in range(k):
        rhs[i] = row[f"b_{i}"]
        for j in range(i, k):
            gram[i, j] = gram[j, i] = row[f"g_{i}_{j}"]
    scale = np.sqrt(np.clip(np.diag(gram), 1e-300, None))
    scaled = gram / np.outer(scale, scale)
    eig = np.linalg.eigvalsh(scaled)
    if eig.min() <= 1e-10 * max(eig.max(), 1e-300):
        raise SingularFit(f"terms {names} are linearly dependent over {n} rows")
    beta = np.linalg.solve(scaled, rhs / scale) / scale
    return {nm: float(b) for nm, b in zip(names, beta)}, n


def simple_regression(df: DataFrame, target: str, term: str) -> tuple[float, float, int]:
    """Intercept and slope of ``target`` on one ``term`` by least squares,
    from Spark's ``regr_intercept``/``regr_slope``; raises
    :class:`SingularFit` when the term takes a single value."""
    row = df.agg(
        F.regr_intercept(target, term).alias("a"),
        F.regr_slope(target, term).alias("b"),
        F.regr_count(target, term).alias("n"),
        F.var_pop(term).alias("v"),
    ).first()
    if not row["n"]:
        raise SingularFit("no rows to fit")
    if row["b"] is None or not row["v"]:
        raise SingularFit(f"{term} takes a single value over {row['n']} rows; the slope is undefined")
    return float(row["a"]), float(row["b"]), int(row["n"])


def two_segment_root(
    threshold: float,
    primary: Mapping[str, float],
    secondary: Mapping[str, float],
    split_on: str = "travel_time",
) -> tuple[Column, Column]:
    """``(model, root)``: rows above the threshold use the primary model, the
    rest the secondary one; both predict the fourth root of velocity."""
    above = F.col(split_on) > F.lit(float(threshold))
    model = F.when(above, F.lit("primary")).otherwise(F.lit("secondary"))
    root = F.when(above, linear_expr(primary)).otherwise(linear_expr(secondary))
    return model, root


def predicted_velocity(root: Column) -> Column:
    return fourth_power(root)


def silhouette_by_group(
    df: DataFrame,
    group: Sequence[str] = ("scenario",),
    cluster: str = "cluster_num",
    x: str = "velocity",
    y: str = "travel_time",
) -> DataFrame:
    """Mean silhouette per group under squared Euclidean distance.

    For squared distances, the mean distance from point p to cluster B is
    ``|p|^2 - 2 p.S_B / n_B + Q_B / n_B`` with ``S_B`` the sum of B's points
    and ``Q_B`` the sum of their squared norms; the mean to the rest of its
    own cluster A is ``(n_A |p|^2 - 2 p.S_A + Q_A) / (n_A - 1)``.  So each
    point only needs its group's per-cluster moments: a small table (groups x
    clusters rows) broadcast to the points.  A point alone in
    its cluster scores 0; a group with one cluster gets null.
    """
    group = list(group)
    pts = df.select(*group, F.col(cluster).alias("_c"), F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    moments = pts.groupBy(*group, "_c").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("_x").alias("sx"),
        F.sum("_y").alias("sy"),
        F.sum(F.col("_x") * F.col("_x") + F.col("_y") * F.col("_y")).alias("q"),
    )
    found = moments.collect()
    clusters = sorted({r["_c"] for r in found} - {None})
    if not clusters:
        return pts.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"), F.lit(None).cast("double").alias("silhouette"))
    # One row per group with columns for each cluster, so that points meet their
    # group's clusters in short compiled expressions: the cluster's mean point
    # (doubled), its mean squared norm, and what its mean distance is multiplied by
    # when a point doesn't count itself (-1 for a lone point).
    n = F.col("n")
    figures = {"mx": 2 * F.col("sx") / n, "my": 2 * F.col("sy") / n, "mq": F.col("q") / n, "own": F.when(n > 1, n / F.nullif(n - 1, F.lit(0))).otherwise(-1.0)}
    per_group = df.sparkSession.createDataFrame(found, moments.schema).groupBy(*group).agg(
        F.count(F.lit(1)).alias("_k"),
        *[F.max(F.when(F.col("_c") == F.lit(c), v)).alias(f"_{name}{i}") for i, c in enumerate(clusters) for name, v in figures.items()],
    )
    x, y, numbered = F.col("_x"), F.col("_y"), list(enumerate(clusters))
    apart = {f"_d{i}": x * x + y * y - x * F.col(f"_mx{i}") - y * F.col(f"_my{i}") + F.col(f"_mq{i}") for i, _ in numbered}
    of_own = lambda name: F.coalesce(*[F.when(F.col("_c") == F.lit(c), F.col(f"{name}{i}")) for i, c in numbered])
    others = [F.when(F.col("_c") != F.lit(c), F.col(f"_d{i}")) for i, c in numbered]
    joined = pts.join(F.broadcast(per_group), group, "inner").withColumns(apart)
    sides = joined.select(*group, "_k", of_own("_own").alias("_own"), of_own("_d").alias("_a"), F.least(*others, F.lit(None).cast("double")).alias("_b"))
    most = sides.withColumn("_a", F.col("_a") * F.col("_own")).withColumn("_most", F.greatest("_a", "_b"))
    scored = most.withColumn("_s", F.when((F.col("_own") < 0) | (F.col("_most") <= 0), F.lit(0.0)).otherwise((F.col("_b") - F.col("_a")) / F.col("_most")))
    return scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.when(F.max("_k") > 1, F.avg("_s")).alias("silhouette"),
    )
