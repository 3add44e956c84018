"""Global ranks, order statistics and gapless row numbers without a
single-partition window.

A window without ``partitionBy`` (or one partitioned by a day) sends every
row of the group through one task.  These operators instead split the data
into ordered ranges at approximate quantiles (``Bucketizer``), number or
rank rows inside each range in parallel, and add each range's offset, taken
from a small table with one row per range.  Ranges are computed from the
values themselves, so a retried task lands every row in the same range.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: A value is common if one row in so many holds it.
COMMON_SHARE = 1000


def _ranges(spark_df: DataFrame, requested: int | None) -> int:
    if requested:
        return int(requested)
    conf = spark_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return max(1, int(conf))


def _splits(df: DataFrame, column: str, pieces: int, relative_error: float = 1e-3) -> list[float]:
    """Strictly increasing Bucketizer splits cutting ``column`` into about
    ``pieces`` ranges of equal row counts (only these numbers reach the
    driver)."""
    probs = [i / pieces for i in range(1, pieces)]
    cuts = df.approxQuantile(column, probs, relative_error) if probs else []
    inner = sorted({float(c) for c in cuts if c is not None and math.isfinite(c)})
    # Without a finite cut (no rows, or one range) any value serves: a Bucketizer needs one.
    return [-math.inf, *(inner or [0.0]), math.inf]


def tie_splits(df: DataFrame, tie: str, pieces: int | None = None) -> list[float]:
    """Quantile ranges of a tiebreak key for :func:`gapless_row_number`."""
    return _splits(df.select(tie).where(F.col(tie).isNotNull()), tie, _ranges(df, pieces))


def gapless_row_number(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    name: str = "id",
    pieces: int | None = None,
    splits: Sequence[float] | None = None,
) -> DataFrame:
    """Number rows 1, 2, 3 ... within each ``partition_by`` group in
    ``order_by`` order, without gaps, like ``row_number()`` but without
    putting a whole group in one task.

    The last ordering key (numeric, unique within a group, such as a row id)
    is cut into ranges at approximate quantiles.  A block is a group, its
    leading ordering keys and one such range; blocks are small even when one
    group or one leading key holds a large share of all rows.  Block sizes,
    prefix-summed per group over the small block table, give each block's
    offset, and ``row_number`` inside the block adds the rest.  Every step
    is a function of the data alone, so recomputing a lost task reproduces
    the same numbers.  Leading ordering keys should be coarse (a bucket
    time), so the block table stays far smaller than the rows and can be sent to
    every task.  Rows come out in ranges of group and leading keys.  ``splits``
    (from :func:`tie_splits`) may be passed in to reuse one set of ranges
    across several calls.
    """
    *lead, tie = order_by
    if splits is None:
        splits = tie_splits(df, tie, pieces)
    blocked = Bucketizer(splits=list(splits), inputCol="_tie_d", outputCol="_block", handleInvalid="keep").transform(
        df.withColumn("_tie_d", F.col(tie).cast("double"))
    )
    block_keys = [*partition_by, *lead, "_block"]
    sizes = blocked.groupBy(*block_keys).agg(F.count(F.lit(1)).alias("_n"))
    prior = Window.partitionBy(*partition_by).orderBy(*[F.col(k).asc_nulls_first() for k in [*lead, "_block"]]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_offset")
    offsets = sizes.select(*[F.col(k).alias(f"_of_{k}") for k in block_keys], offset)
    within = Window.partitionBy(*block_keys).orderBy(F.col(tie).asc_nulls_first())
    # Rows are shuffled once: the window takes the ranges as they are.
    numbered = blocked.repartitionByRange(*block_keys).withColumn("_row", F.row_number().over(within))
    joined = numbered.join(F.broadcast(offsets), [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in block_keys])
    return joined.withColumn(name, F.col("_offset") + F.col("_row")).drop("_block", "_offset", "_row", "_tie_d", *offsets.columns)


def value_ranks(
    df: DataFrame, value: str, ranges: int | None = None, relative_error: float = 1e-3, with_total: bool = False
) -> DataFrame | tuple[DataFrame, int]:
    """One row per distinct non-null ``value``: its row count ``rows`` and
    ``below``, the number of rows with a strictly smaller value.

    Distinct values are split into ranges at approximate quantiles; a window
    inside each range and one offset per range give exact counts.  Only the
    range bounds and per-range totals (a few numbers per range) reach the
    driver.  Ties collapse to one row before any
    shuffle, so a value held by a third of the rows costs nothing extra.
    """
    counts = df.where(F.col(value).isNotNull() & ~F.isnan(value)).groupBy(value).agg(F.count(F.lit(1)).alias("rows"))
    splits = _splits(counts, value, _ranges(df, ranges), relative_error)
    bucketed = Bucketizer(splits=splits, inputCol=value, outputCol="_range", handleInvalid="keep").transform(counts)
    inside = Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    within = bucketed.withColumn("_below_in_range", F.coalesce(F.sum("rows").over(inside), F.lit(0)))
    totals = {int(r["_range"]): int(r["n"]) for r in bucketed.groupBy("_range").agg(F.sum("rows").alias("n")).collect()}
    offsets, running = [], 0
    for k in range(len(splits) - 1):
        offsets.append(running)
        running += totals.get(k, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_range").cast("int") + 1)
    ranked = within.select(value, "rows", (offset + F.col("_below_in_range")).alias("below"))
    return (ranked, running) if with_total else ranked


def percent_rank(df: DataFrame, value: str, name: str = "percent_rank") -> DataFrame:
    """Each row's ``(rows with a strictly smaller value) / (n - 1)``, 0 when
    ``n = 1``; ties share the lowest rank.  Rows with a null value get null.

    Values held by at least one row in ``COMMON_SHARE`` are looked up in a
    broadcast list, so their rows are never gathered in one task; there can be
    at most ``COMMON_SHARE`` of them.  All other rows are joined by value.
    """
    ranks, total = value_ranks(df, value, with_total=True)
    denom = max(total - 1, 1)
    ranked = ranks.select(value, "rows", (F.col("below") / F.lit(float(denom))).alias(name))
    common = ranked.where(F.col("rows") * COMMON_SHARE >= total).drop("rows").collect()
    if not common:
        return df.join(ranked.drop("rows"), value, "left")
    looked_up = F.broadcast(df.sparkSession.createDataFrame(common, ranked.drop("rows").schema))
    others = df.join(looked_up, value, "left_anti").join(ranked.drop("rows"), value, "left")
    return df.join(looked_up, value).unionByName(others)


class NoQualifyingValue(ValueError):
    """Raised when no value reaches the requested percent rank."""


def order_statistic(df: DataFrame, value: str, r: int, n: int, accuracy: int = 10_000) -> tuple[float, float | None]:
    """The ``r``-th smallest non-null ``value`` (1-based) of ``n``, and the
    smallest value strictly above it (None when there is none).

    Distributed selection: a mergeable quantile sketch proposes values near the
    answer and exact counts place the answer at or between them.  Each round is
    two aggregates without a shuffle of rows and leaves a range smaller by a
    factor of about ``accuracy``; a value held by any number of rows is settled
    by its counts, so no rows reach the driver.
    """
    col = F.col(value)
    sub, below, size = df, 0, n
    while True:
        q = (r - below - 0.5) / size
        probs = F.array(*[F.lit(min(1.0, max(0.0, q + d / accuracy))) for d in (-3, 0, 3)])
        tried = sorted(set(sub.agg(F.percentile_approx(value, probs, F.lit(accuracy))).first()[0]))
        counts = [c for t in tried for c in (F.count(F.when(col < t, 1)), F.count(F.when(col <= t, 1)))]
        found = sub.agg(*[c.alias(f"c{i}") for i, c in enumerate(counts)]).first()
        low, high, skipped, upto = None, None, 0, size
        for i, t in enumerate(tried):
            less, most = found[2 * i], found[2 * i + 1]
            if below + less < r <= below + most:
                return t, df.where(col > F.lit(t)).agg(F.min(value)).first()[0]
            if r > below + most:
                low, skipped = t, most
            elif high is None:
                high, upto = t, less
        sub = sub if low is None else sub.where(col > F.lit(low))
        sub = sub if high is None else sub.where(col < F.lit(high))
        below, size = below + skipped, upto - skipped


def rank_threshold(df: DataFrame, value: str, p: float) -> tuple[float, int]:
    """Smallest ``value`` whose percent rank is at least ``p``, and the row
    count ``n``.  Exact: with ``r = ceil(p x (n - 1))`` in rational
    arithmetic, the threshold is the smallest value with at least ``r`` rows
    strictly below it, which is the smallest value above the ``r``-th
    smallest.  Raises :class:`NoQualifyingValue` when none qualifies."""
    clean = df.select(value).where(F.col(value).isNotNull() & ~F.isnan(value))
    stats = clean.agg(F.count(F.lit(1)).alias("n"), F.min(value).alias("lo")).first()
    n = int(stats["n"])
    if n == 0:
        raise NoQualifyingValue(f"no rows with a {value} to rank")
    target = Fraction(str(p))
    if n == 1:
        if target <= 0:
            return float(stats["lo"]), 1
        raise NoQualifyingValue(f"a single {value} has percent rank 0, below p = {p}")
    r = math.ceil(target * (n - 1))
    if r <= 0:
        return float(stats["lo"]), n
    if r > n - 1:
        raise NoQualifyingValue(f"no {value} reaches percent rank {p} over {n} rows")
    _, above = order_statistic(clean, value, r, n)
    if above is None:
        raise NoQualifyingValue(f"no {value} reaches percent rank {p} over {n} rows")
    return float(above), n


def approx_rank_threshold(df: DataFrame, value: str, p: float, rank_error: float) -> tuple[float, int]:
    """A ``value`` from the data whose share of strictly smaller rows is
    within ``rank_error`` of ``p``, from one mergeable quantile sketch per
    task (``percentile_approx`` with accuracy ``10 / rank_error``)."""
    accuracy = int(math.ceil(10.0 / rank_error))
    row = df.where(F.col(value).isNotNull() & ~F.isnan(value)).agg(
        F.percentile_approx(value, F.lit(p), F.lit(accuracy)).alias("t"), F.count(F.lit(1)).alias("n")
    ).first()
    if row["n"] == 0:
        raise NoQualifyingValue(f"no rows with a {value} to rank")
    return float(row["t"]), int(row["n"])


def group_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, shares: dict[str, tuple[int, int]], pieces: int | None = None
) -> DataFrame:
    """Per ``keys`` group: ``rows``, the ``mean`` of ``value``, and for each
    named share ``(a, b)`` the value in place ``ceil(a x rows / b)`` when
    sorted ascending (never interpolated).

    Equal values are counted before they are shuffled.  The values are then cut
    into ranges; the few totals per range tell which range holds a place, and
    only that range of a group is sorted.  So no task sorts a whole group.
    """
    null_safe = lambda left, right, names: [left[k].eqNullSafe(right[k]) for k in names]
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    splits = _splits(df, value, _ranges(df, pieces))
    cut = Bucketizer(splits=splits, inputCol=value, outputCol="_range", handleInvalid="keep").transform(counts)
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = cut.groupBy(*keys, "_range").agg(F.sum("_n").alias("_size"), F.sum(F.col("_n") * F.col(value)).alias("_sum"))
    totals = totals.select(
        *keys,
        "_range",
        "_size",
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_size").over(group).alias("rows"),
        (F.sum("_sum").over(group) / F.sum("_size").over(group)).alias("mean"),
    )
    place = {name: F.expr(f"(rows * {a} + {b - 1}) div {b}") for name, (a, b) in shares.items()}
    holds = {name: (p > F.col("_before")) & (p <= F.col("_before") + F.col("_size")) for name, p in place.items()}
    wanted = totals.where(reduce(or_, holds.values()))
    found = cut.join(wanted, null_safe(cut, wanted, [*keys, "_range"]))
    for k in [*keys, "_range"]:
        found = found.drop(wanted[k])
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_range").orderBy(value))
    return (
        found.withColumn("_upto", upto)
        .groupBy(*keys, "rows", "mean")
        .agg(*[F.min(F.when(holds[name] & (F.col("_upto") >= p), F.col(value))).alias(name) for name, p in place.items()])
    )


def group_auc(df: DataFrame, keys: Sequence[str], score: str, label: str, pieces: int | None = None) -> DataFrame:
    """Per ``keys`` group, ``auc``: the chance that a row with ``label`` 1 has a
    higher ``score`` than one with label 0, ties counting half; null without
    both kinds.

    Equal scores are counted before they are shuffled and then cut into ranges.
    Pairs within a range are counted there, those across ranges from the ranges'
    totals, so no task sorts a whole group.
    """
    ones, zeros = (F.count(F.when(F.col(label) == v, 1)) for v in (1, 0))
    counts = df.groupBy(*keys, score).agg(ones.alias("_ones"), zeros.alias("_zeros"))
    splits = _splits(df, score, _ranges(df, pieces))
    cut = Bucketizer(splits=splits, inputCol=score, outputCol="_range", handleInvalid="keep").transform(counts)
    lower = lambda window, order: F.coalesce(F.sum("_zeros").over(window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inside = lower(Window.partitionBy(*keys, "_range"), score)
    won = F.col("_ones") * (F.col("_lower") + F.col("_zeros") / 2)
    ranges = cut.withColumn("_lower", inside).groupBy(*keys, "_range").agg(
        F.sum(won).alias("_won"), F.sum("_ones").alias("_ones"), F.sum("_zeros").alias("_zeros")
    )
    pairs = F.sum("_ones").cast("double") * F.sum("_zeros")
    return (
        ranges.withColumn("_lower", lower(Window.partitionBy(*keys), "_range"))
        .groupBy(*keys)
        .agg((F.sum(F.col("_won") + F.col("_ones") * F.col("_lower")) / F.nullif(pairs, F.lit(0.0))).alias("auc"))
    )
