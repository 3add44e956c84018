"""Backtests of the risk model and the study of regime counts, against numpy."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from roadlens.operators.ranking import group_auc
from roadlens.operators.regimes import mean_silhouettes, regime_sums
from roadlens.plans import modeling, regime_study, reliability
from roadlens.sources.tables import SENSOR_READINGS


def _store(spark, folder, rows):
    """Write made-up ``(time, velocity, accident)`` readings of one segment."""
    name = lambda t: t.strftime("dt_%Y_%m_%d_%H_%M_%S")
    table = [(i, 7, name(t), t, t, "car", v, a, None) for i, (t, v, a) in enumerate(rows)]
    spark.createDataFrame(table, SENSOR_READINGS).write.parquet(os.path.join(folder, "sensor_readings.parquet"))
    return str(folder)


def test_auc_counts_pairs_and_ties(spark):
    rng = np.random.default_rng(5)
    rows = [(int(g), float(p), int(y)) for g, p, y in zip(rng.integers(0, 3, 400), rng.integers(0, 25, 400) / 25, rng.integers(0, 2, 400))]
    rows += [(9, 0.5, 1), (9, 0.7, 1)]
    got = {r["g"]: r["auc"] for r in group_auc(spark.createDataFrame(rows, "g int, p double, y int"), ["g"], "p", "y").collect()}
    assert got.pop(9) is None
    for g, auc in got.items():
        ones, zeros = ([p for k, p, y in rows if k == g and y == v] for v in (1, 0))
        assert auc == pytest.approx(np.mean([(a > b) + (a == b) / 2 for a in ones for b in zeros]))


def test_risk_backtest_finds_the_penalised_optimum(spark, sf001):
    out = {r["segment_id"]: r for r in reliability.accident_risk_backtest(spark, sf001).collect()}
    u = modeling.usable(spark, sf001, ["accident"]).where("accident in (0, 1) and bucket is not null").toPandas()
    x = u[["velocity", "interval_cos", "interval_sin"]].to_numpy()
    past = (u["bucket"] < "2024-06-24").to_numpy()
    scale = x[past].std(axis=0, ddof=1)
    z, y, w = np.column_stack([np.ones(len(x)), x / scale]), u["accident"].to_numpy(dtype=float), np.zeros(4)
    penalty = 0.01 * np.diag([0, 1, 1, 1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-z[past] @ w))
        hessian = (z[past] * (p * (1 - p))[:, None]).T @ z[past] / past.sum() + penalty
        w -= np.linalg.solve(hessian, z[past].T @ (p - y[past]) / past.sum() + penalty @ w)
    u["p"] = 1 / (1 + np.exp(-z @ w))
    for segment, rows in u[~past].groupby("segment_id"):
        loss = -np.log(np.where(rows["accident"] == 1, rows["p"], 1 - rows["p"])).mean()
        assert out[segment]["readings"] == len(rows) and out[segment]["accidents"] == rows["accident"].sum()
        assert out[segment]["expected_accidents"] == pytest.approx(rows["p"].sum(), rel=1e-5)
        assert out[segment]["log_loss"] == pytest.approx(loss, rel=1e-5)


def test_risk_backtest_needs_both_kinds(spark, tmp_path):
    rows = [(dt.datetime(2024, 6, d, 8), 50.0 + d, int(d > 23)) for d in range(1, 30)]
    with pytest.raises(ValueError, match="with and without accidents"):
        reliability.accident_risk_backtest(spark, _store(spark, tmp_path, rows))


def test_regime_counts_keep_their_laws(spark, sf0001):
    v = np.array([r[0] for r in modeling.usable(spark, sf0001).select("velocity").collect()])
    points, last = np.column_stack([v, 300 / v]), np.inf
    out = regime_study.regime_count_study(spark, sf0001).toPandas().sort_values(["k", "cluster_num"])
    assert sorted(out["k"].unique()) == list(range(2, 9))
    for k, fit in out.groupby("k"):
        centres = fit[["centre_velocity", "centre_time"]].to_numpy()
        apart = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
        near = apart.argmin(axis=1)
        assert list(fit["readings"]) == list(np.bincount(near, minlength=k)) and fit["readings"].min() > 0
        assert np.allclose([points[near == c].mean(axis=0) for c in range(k)], centres, rtol=1e-3)
        cost = fit["cost"].iloc[0]
        assert cost == pytest.approx(apart.min(axis=1).mean()) and cost <= last * (1 + 1e-3)
        last = cost


def test_regime_counts_stop_at_the_distinct_speeds(spark, tmp_path):
    rows = [(dt.datetime(2024, 6, 3, 8), v, 0) for v in (20.0, 20.0, 45.0, 70.0, 70.0)]
    got = regime_study.regime_count_study(spark, _store(spark, tmp_path, rows)).collect()
    assert [(r["k"], r["cluster_num"]) for r in got] == [(2, 0), (2, 1), (3, 0), (3, 1), (3, 2)]
    assert [r["readings"] for r in got if r["k"] == 3] == [2, 1, 2] and got[-1]["cost"] == pytest.approx(0)


def test_one_pass_adds_up_and_scores_all_fits(spark):
    v = np.random.default_rng(3).uniform(5, 90, 300).round(2)
    points = np.column_stack([v, 300 / v])
    fits = {2: [(20.0, 15.0), (60.0, 5.0)], 3: [(10.0, 30.0), (40.0, 7.5), (89.0, 3.4)]}
    df = spark.createDataFrame([tuple(map(float, p)) for p in points], "velocity double, travel_time double").repartition(7)
    sums = regime_sums(df, fits)
    scores = mean_silhouettes(df, fits, sums)
    apart = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    for k, centres in fits.items():
        far = ((points[:, None] - np.array(centres)[None]) ** 2).sum(axis=2)
        near = far.argmin(axis=1)
        for c in range(k):
            mine = near == c
            assert sums[k][c] == pytest.approx([mine.sum(), *points[mine].sum(axis=0), (points[mine] ** 2).sum(), far[mine, c].sum()])
        own = np.array([apart[i, near == c].sum() / ((near == c).sum() - 1) for i, c in enumerate(near)])
        other = np.array([min(apart[i, near == o].mean() for o in range(k) if o != c) for i, c in enumerate(near)])
        assert scores[k] == pytest.approx(((other - own) / np.maximum(own, other)).mean())
