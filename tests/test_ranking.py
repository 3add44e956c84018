"""Distributed ranking operators against brute force on small rows built
here, including heavy ties and one group holding most rows."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from roadlens.operators import ranking


def _brute_threshold(values, p):
    ordered = sorted(values)
    n = len(ordered)
    r = math.ceil(Fraction(str(p)) * (n - 1))
    for v in sorted(set(ordered)):
        if sum(1 for x in ordered if x < v) >= r:
            return v
    return None


@pytest.mark.parametrize("p", [0.0, 0.2, 0.5, 0.97])
def test_threshold_matches_brute_force_with_ties(spark, p):
    rng = random.Random(5)
    values = [float(rng.choice([1, 2, 2, 3, 5, rng.random() * 10])) for _ in range(700)]
    df = spark.createDataFrame([(v,) for v in values], "t double")
    assert ranking.rank_threshold(df, "t", p)[0] == _brute_threshold(values, p)


def test_order_statistic_bracketing_rounds(spark):
    df = spark.range(120_000).selectExpr("cast(id % 991 as double) / 7 as t")
    values = sorted(((i % 991) / 7) for i in range(120_000))
    r = 24_000
    for r in (1, r, len(values) - 1, len(values)):
        x_r, above = ranking.order_statistic(df, "t", r, len(values), accuracy=100)
        assert x_r == values[r - 1]
        assert above == min((v for v in values if v > x_r), default=None)


def test_order_statistic_when_one_value_holds_most_rows(spark):
    df = spark.range(100_000).selectExpr("cast(if(id % 10 < 9, 5000, id % 997) as double) as t")
    values = sorted(5000.0 if i % 10 < 9 else float(i % 997) for i in range(100_000))
    for r in (9_000, 10_001, 99_999):
        assert ranking.order_statistic(df, "t", r, len(values), accuracy=100)[0] == values[r - 1]


def test_gapless_numbers_with_a_dominant_group(spark):
    rng = random.Random(3)
    rows = []
    for rid in rng.sample(range(1, 10_000_000), 3000):
        day = 1 if rng.random() < 0.8 else rng.choice([2, 3])
        bucket = 0 if (day == 1 and rng.random() < 0.7) else rng.randint(0, 95)
        rows.append((day, bucket, rid))
    df = spark.createDataFrame(rows, "day int, bucket int, rid long")
    out = ranking.gapless_row_number(df, ["day"], ["bucket", "rid"], "id", pieces=6).collect()
    got = {(r["day"], r["rid"]): r["id"] for r in out}
    for day in {r[0] for r in rows}:
        ordered = sorted((b, rid) for d, b, rid in rows if d == day)
        for i, (_, rid) in enumerate(ordered, start=1):
            assert got[(day, rid)] == i


def test_percent_rank_matches_brute_force(spark):
    rng = random.Random(9)
    values = [float(rng.choice([1, 1, 2, 4, 4, 4, 8])) for _ in range(400)]
    df = spark.createDataFrame(list(enumerate(values)), "k long, t double")
    got = {r["k"]: r["percent_rank"] for r in ranking.percent_rank(df, "t").collect()}
    n = len(values)
    for k, v in enumerate(values):
        assert got[k] == pytest.approx(sum(1 for x in values if x < v) / (n - 1))


def test_rows_of_a_very_common_value_are_not_gathered(spark):
    """Half of all rows hold one value; no partition of the result
    may hold much more than its share."""
    df = spark.range(0, 40_000, 1, 8).selectExpr("id as k", "cast(if(id % 2 = 0, 5, id) as double) as t")
    ranked = ranking.percent_rank(df, "t")
    sizes = [r[0] for r in ranked.groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert sum(sizes) == 40_000 and max(sizes) < 10_000
    assert ranked.where("t = 5").select("percent_rank").distinct().collect()[0][0] == pytest.approx(2 / 39_999)


def test_rows_are_shuffled_once_to_be_numbered(spark):
    df = spark.range(500).selectExpr("id % 3 AS day", "id % 7 AS bucket", "id AS rid")
    plan = ranking.gapless_row_number(df, ["day"], ["bucket", "rid"], "id", pieces=4)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1 and "SortMergeJoin" not in plan
