"""Traffic regimes: congested (0), normal (1) and fast (2) traffic.

Readings are clustered on unscaled ``(velocity, travel_time)``.  Raw cluster
labels are renumbered by ascending mean velocity so that label 0 is always
the congested regime.  Only the k centres and k means reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.config import DEFAULT_CENTRES, KMEANS_MAX_ITER, KMEANS_TOL, REGIMES

Centres = Sequence[tuple[float, float]]
#: The centres of each number of regimes.
Fits = Mapping[int, Centres]


def _sq_distance(centre: tuple[float, float], x: str, y: str) -> Column:
    dx = F.col(x) - F.lit(float(centre[0]))
    dy = F.col(y) - F.lit(float(centre[1]))
    return dx * dx + dy * dy


def nearest_centre(centres: Centres, x: str = "velocity", y: str = "travel_time") -> Column:
    """Index of the nearest centre by squared Euclidean distance; ties go to
    the earlier centre."""
    dists = [_sq_distance(c, x, y) for c in centres]
    best = F.lit(0)
    best_d = dists[0]
    for i, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best.cast("int")


def rank_by_mean_velocity(means: dict[int, float], k: int) -> dict[int, int]:
    """Renumber raw labels by ascending mean velocity; ties, and labels with
    no readings (ranked last), keep raw order."""
    order = sorted(range(k), key=lambda lab: (means.get(lab) is None, means.get(lab) or 0.0, lab))
    return {raw: rank for rank, raw in enumerate(order)}


def relabel(column: str, mapping: dict[int, int]) -> Column:
    expr = None
    for raw, new in mapping.items():
        expr = (F.when(F.col(column) == raw, F.lit(new)) if expr is None else expr.when(F.col(column) == raw, F.lit(new)))
    return expr.cast("int")


def assign_regimes(
    df: DataFrame,
    centres: Centres = DEFAULT_CENTRES,
    x: str = "velocity",
    y: str = "travel_time",
) -> DataFrame:
    """Add ``raw_label`` (nearest of ``centres``) and ``cluster_num`` (raw
    labels ranked by the mean velocity of their readings).  The ranking needs
    k means, one small aggregate; the same centres in another order give the
    same ``cluster_num``."""
    labelled = df.withColumn("raw_label", nearest_centre(centres, x, y))
    means = {r["raw_label"]: r["m"] for r in labelled.groupBy("raw_label").agg(F.avg(x).alias("m")).collect()}
    mapping = rank_by_mean_velocity(means, len(centres))
    return labelled.withColumn("cluster_num", relabel("raw_label", mapping))


def _lloyd_means(df: DataFrame, centres: Centres, x: str, y: str) -> dict[int, tuple[float, float, int]]:
    rows = (
        df.withColumn("_c", nearest_centre(centres, x, y))
        .groupBy("_c")
        .agg(F.avg(x).alias("mx"), F.avg(y).alias("my"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    return {r["_c"]: (r["mx"], r["my"], r["n"]) for r in rows}


def _farthest(df: DataFrame, centres: Centres, tol: float, x: str, y: str) -> tuple[float, float] | None:
    """The reading farthest from its nearest centre (of several the greatest),
    or None if no reading is more than ``tol`` from one."""
    apart = F.least(*[_sq_distance(c, x, y) for c in centres]) if len(centres) > 1 else _sq_distance(centres[0], x, y)
    far = df.select(apart.alias("_apart"), x, y).where(F.col("_apart") > F.lit(tol * tol))
    most = far.agg(F.max("_apart")).first()[0]
    if most is None:
        return None
    return tuple(far.where(F.col("_apart") == F.lit(most)).agg(F.max(F.struct(x, y))).first()[0])


def _refilled(df: DataFrame, centres: list, empty: list[int], tol: float, x: str, y: str) -> tuple[list, bool]:
    """``centres`` with each empty one moved to the reading farthest from all
    others, and whether any moved."""
    placed = {i: c for i, c in enumerate(centres) if i not in empty}
    for i in empty:
        found = _farthest(df, list(placed.values()), tol, x, y) if placed else None
        if found:
            placed[i] = found
    return [placed.get(i, c) for i, c in enumerate(centres)], any(i in placed for i in empty)


def fit_regimes(
    df: DataFrame,
    start: Centres = DEFAULT_CENTRES,
    max_iter: int = KMEANS_MAX_ITER,
    tol: float = KMEANS_TOL,
    x: str = "velocity",
    y: str = "travel_time",
) -> list[tuple[float, float]]:
    """Fit k-means on unscaled ``(x, y)`` and return centres ordered by
    ascending velocity (index = regime number).

    The rounds begin at ``start``, so the same readings give the same regimes
    whatever their partitioning.  Each round is one aggregate over k keys; they
    end after ``max_iter`` or when no centre moves by more than ``tol``.  A
    centre that has no readings moves to the reading farthest from the others, so
    no regime is empty where as many readings as centres are more than ``tol``
    apart; such rounds are not counted, up to ``max_iter`` of them.
    """
    points = df.select(x, y).where(F.col(x).isNotNull() & F.col(y).isNotNull())
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    centres = [(float(a), float(b)) for a, b in start]
    done = refills = 0
    try:
        while done < max_iter and refills < max_iter:
            means = _lloyd_means(points, centres, x, y)
            moved = [(means[i][0], means[i][1]) if i in means else c for i, c in enumerate(centres)]
            empty = [i for i in range(len(centres)) if i not in means]
            moved, refilled = _refilled(points, moved, empty, tol, x, y) if empty else (moved, False)
            settled = all(abs(a - b) <= tol for m, c in zip(moved, centres) for a, b in zip(m, c))
            centres = moved
            done, refills = done + (not refilled), refills + refilled
            if settled and not refilled:
                break
    finally:
        points.unpersist()
    return sorted(centres, key=lambda c: c[0])


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre, ties going to the earlier one, and its
    squared distance from there."""
    near, least = np.zeros(len(points), dtype=np.int64), np.full(len(points), np.inf)
    for i, (cx, cy) in enumerate(centres):
        apart = (points[:, 0] - cx) ** 2 + (points[:, 1] - cy) ** 2
        near[apart < least] = i
        least = np.minimum(apart, least)
    return near, least


def _split_widest(points: np.ndarray, weights: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """``centres`` and one more: the mean of the points on that side (slower or
    faster) of a centre that lie farthest from it in total."""
    near, apart = _nearest(points, centres)
    side = 2 * near + (points[:, 0] > centres[near, 0])
    widest = side == np.bincount(side, weights * apart).argmax()
    return np.vstack([centres, np.average(points[widest], axis=0, weights=weights[widest])])


def _settle(points: np.ndarray, weights: np.ndarray, centres: np.ndarray, max_iter: int) -> np.ndarray:
    """``centres`` after k-means rounds on weighted points."""
    for _ in range(max_iter):
        near, _ = _nearest(points, centres)
        size = np.bincount(near, weights, len(centres))[:, None]
        sums = np.stack([np.bincount(near, weights * p, len(centres)) for p in points.T], axis=1)
        moved = np.where(size > 0, sums / np.maximum(size, 1), centres)
        if np.allclose(moved, centres, rtol=0, atol=1e-9):
            break
        centres = moved
    return centres


def _added_up(df: DataFrame, x: str, y: str, fits: Fits, figures: Callable[[np.ndarray, np.ndarray, int], np.ndarray], width: int) -> dict[int, np.ndarray]:
    """For every number ``k`` of regimes in ``fits`` the sum over all points of
    ``figures(points, centres, k)``, which gives ``width`` sums for each regime.

    Each task adds up its own points, so only a few rows of it are shuffled."""
    names = [f"s{i}" for i in range(width)]
    centres = {k: np.array(c, dtype=float) for k, c in fits.items()}

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {k: np.zeros((k, width)) for k in centres}
        for batch in batches:
            points = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)
            for k, c in centres.items():
                sums[k] += figures(points, c, k)
        keys = [pa.array([v for k in sums for v in vs(k)], pa.int32()) for vs in (lambda k: [k] * k, range)]
        yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, np.concatenate(list(sums.values())).T)], names=["k", "c", *names])

    parts = df.select(F.col(x).cast("double"), F.col(y).cast("double")).mapInArrow(add_up, "k int, c int, " + ", ".join(f"{n} double" for n in names))
    out = {k: np.zeros((k, width)) for k in fits}
    for k, c, *sums in parts.groupBy("k", "c").agg(*map(F.sum, names)).collect():
        out[k][c] = sums
    return out


def regime_sums(df: DataFrame, fits: Fits, x: str = "velocity", y: str = "travel_time") -> dict[int, np.ndarray]:
    """For every fit a row per regime: its number of points, the sums of their
    ``x``, ``y`` and squared norms, and that of their squared distances from the
    centre.  One pass over the points serves all fits."""

    def figures(points: np.ndarray, centres: np.ndarray, k: int) -> np.ndarray:
        near, apart = _nearest(points, centres)
        return np.stack([np.bincount(near, w, k) for w in (None, *points.T, (points**2).sum(axis=1), apart)], axis=1)

    return _added_up(df, x, y, fits, figures, 5)


def mean_silhouettes(df: DataFrame, fits: Fits, sums: dict[int, np.ndarray], x: str = "velocity", y: str = "travel_time") -> dict[int, float]:
    """Mean silhouette of every fit under squared Euclidean distance, from its
    :func:`regime_sums`, in one pass for all fits.  A point alone in its regime
    scores 0."""

    def figures(points: np.ndarray, centres: np.ndarray, k: int) -> np.ndarray:
        near, _ = _nearest(points, centres)
        norm, own, other = (points**2).sum(axis=1), np.zeros(len(points)), np.full(len(points), np.inf)
        for c, (n, sx, sy, q, _) in enumerate(sums[k]):
            if n == 0:
                continue
            total, inside = n * norm - 2 * (points[:, 0] * sx + points[:, 1] * sy) + q, near == c
            own[inside] = total[inside] / max(n - 1, 1)
            other = np.where(inside, other, np.minimum(other, total / n))
        most = np.maximum(own, other)
        scored = (sums[k][near, 0] > 1) & (most > 0) & np.isfinite(most)
        return np.bincount(near, np.where(scored, (other - own) / np.where(scored, most, 1), 0), k)[:, None]

    return {k: float(s.sum() / sums[k][:, 0].sum()) for k, s in _added_up(df, x, y, fits, figures, 1).items()}


def fit_regime_counts(
    df: DataFrame, fewest: int, most: int, max_iter: int = 1000, tol: float = 3e-3, x: str = "velocity", y: str = "travel_time"
) -> dict[int, list[tuple[float, float]]]:
    """Centres of every number of regimes from ``fewest`` to ``most``, by
    ascending velocity; numbers above that of distinct speeds are left out
    (speeds within a ten-thousandth of each other may count as one).

    The many rounds run on readings summed up by speed in steps of a
    ten-thousandth: some ten thousand sums, however long the history.  There each
    fit starts from the one before and splits its widest regime, so more regimes
    don't fit worse.  A few rounds over all readings follow, each one pass for
    all fits, until no centre moves by more than ``tol``.
    """
    step = F.round(F.log(x) * 10_000).alias("step")
    sums = np.array(df.groupBy(step).agg(F.avg(x), F.avg(y), F.count(F.lit(1))).drop("step").toPandas(), dtype=float)
    points, weights = sums[:, :2], sums[:, 2]
    fits, centres = {}, np.empty((0, 2))
    for k in range(1, min(most, len(points)) + 1):
        centres = _split_widest(points, weights, centres) if k > 1 else np.average(points, axis=0, weights=weights)[None]
        centres = _settle(points, weights, centres, max_iter)
        if k >= fewest:
            fits[k] = [tuple(map(float, c)) for c in centres]
    moving = dict(fits)
    for _ in range(max_iter):
        if not moving:
            break
        found = regime_sums(df, moving, x, y)
        for k, old in list(moving.items()):
            fits[k] = moving[k] = [(sx / n, sy / n) if n else c for (n, sx, sy, *_), c in zip(found[k].tolist(), old)]
            if all(abs(a - b) <= tol for m, c in zip(fits[k], old) for a, b in zip(m, c)):
                del moving[k]
    return {k: sorted(c) for k, c in fits.items()}


def label_with_centres(df: DataFrame, centres: Centres, x: str = "velocity", y: str = "travel_time") -> DataFrame:
    """Label rows with fitted centres (already ordered by velocity) and carry
    each row's centre."""
    labelled = df.withColumn("cluster_num", nearest_centre(centres, x, y))
    cv = F.element_at(F.array(*[F.lit(float(c[0])) for c in centres]), F.col("cluster_num") + 1)
    ct = F.element_at(F.array(*[F.lit(float(c[1])) for c in centres]), F.col("cluster_num") + 1)
    return labelled.withColumn("centre_velocity", cv).withColumn("centre_time", ct)
