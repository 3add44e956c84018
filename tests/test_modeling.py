"""Model jobs agree with reference SQL, brute force or MLlib."""

from __future__ import annotations

import math

import numpy as np
import pytest

from roadlens.plans import modeling as md
from tests.oracle import assert_same_rows, duck

CASES = [
    (md.feature_vectors, md.FEATURE_VECTORS_SQL),
    (md.history_feature_table, md.HISTORY_FEATURE_TABLE_SQL),
    (md.travel_time_percent_rank, md.TRAVEL_TIME_PERCENT_RANK_SQL),
    (md.travel_time_threshold, md.TRAVEL_TIME_THRESHOLD_SQL),
    (md.threshold_split, md.THRESHOLD_SPLIT_SQL),
    (md.regime_assignment, md.REGIME_ASSIGNMENT_SQL),
    (md.history_regime_profile, md.HISTORY_REGIME_PROFILE_SQL),
    (md.accident_risk_score, md.ACCIDENT_RISK_SCORE_SQL),
    (md.classification_metrics, md.CLASSIFICATION_METRICS_SQL),
    (md.velocity_predict, md.VELOCITY_PREDICT_SQL),
    (md.regression_metrics, md.REGRESSION_METRICS_SQL),
    (md.velocity_fit_secondary, md.VELOCITY_FIT_SECONDARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_matches_sql(spark, data_root, job, sql, which):
    root = f"{data_root}/{which}"
    assert_same_rows(job(spark, root), duck(root), sql, rel=1e-8)


def test_threshold_on_ties(spark):
    from roadlens.operators.ranking import rank_threshold

    df = spark.createDataFrame([(1.0,), (1.0,), (1.0,), (2.0,), (3.0,)], "travel_time double")
    assert rank_threshold(df, "travel_time", 0.2) == (2.0, 5)


def test_threshold_fails_clearly(spark):
    from roadlens.operators.ranking import NoQualifyingValue, rank_threshold

    one = spark.createDataFrame([(4.0,)], "travel_time double")
    with pytest.raises(NoQualifyingValue):
        rank_threshold(one, "travel_time", 0.2)
    same = spark.createDataFrame([(4.0,)] * 5, "travel_time double")
    with pytest.raises(NoQualifyingValue):
        rank_threshold(same, "travel_time", 0.2)


def test_approx_threshold_rank_error(spark, sf001):
    row = md.approx_travel_time_threshold(spark, sf001).first()
    ranks = md.travel_time_percent_rank(spark, sf001)
    n = ranks.count()
    below = ranks.where(ranks.travel_time < row["threshold"]).count()
    at = ranks.where(ranks.travel_time == row["threshold"]).count()
    assert at > 0
    lo, hi = below / n, (below + at - 1) / n
    assert lo <= 0.2 + 0.001 and hi >= 0.2 - 0.001


def test_split_is_keyed_and_near_weight(spark, sf001):
    a = {r["reading_id"]: r["split"] for r in md.keyed_train_test_split(spark, sf001).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r["reading_id"]: r["split"] for r in md.keyed_train_test_split(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    n = len(a)
    share = sum(v == "test" for v in a.values()) / n
    assert abs(share - 0.1) <= 4 * math.sqrt(0.09 / n)


def test_primary_fit_matches_numpy(spark, sf001):
    got = {r["term"]: r["coefficient"] for r in md.velocity_fit_primary(spark, sf001).collect()}
    df = md._velocity_inputs(spark, sf001)
    t, _ = md._threshold(df)
    rows = df.where(df.travel_time > t).select("root4_velocity", *md.PRIMARY_TERMS).toPandas()
    X = np.column_stack([np.ones(len(rows))] + [rows[c].astype(float) for c in md.PRIMARY_TERMS])
    beta, *_ = np.linalg.lstsq(X, rows["root4_velocity"].to_numpy(), rcond=None)
    for name, b in zip(["intercept", *md.PRIMARY_TERMS], beta):
        assert got[name] == pytest.approx(b, rel=1e-6, abs=1e-9)


def test_kmeans_laws(spark, sf001):
    out = md.kmeans_regimes(spark, sf001)
    u = md.usable(spark, sf001).select("reading_id", "velocity", "travel_time")
    pdf = out.join(u, "reading_id").toPandas()
    centres = pdf.groupby("cluster_num")[["centre_velocity", "centre_time"]].first().sort_index()
    assert list(centres.index) == [0, 1, 2]
    means = pdf.groupby("cluster_num")[["velocity", "travel_time"]].mean().sort_index()
    assert np.allclose(means.to_numpy(), centres.to_numpy(), rtol=1e-3)
    assert list(means["velocity"]) == sorted(means["velocity"])
    pts = pdf[["velocity", "travel_time"]].to_numpy()
    d = ((pts[:, None, :] - centres.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(pdf)), pdf["cluster_num"].to_numpy()]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-3) + 1e-9)


def test_regime_numbering_ignores_centre_order(spark, sf0001):
    a = md.regime_assignment(spark, sf0001).select("reading_id", "cluster_num")
    b = md.regime_assignment(spark, sf0001, centres=((66.0, 4.6), (28.0, 11.5), (50.0, 6.0))).select("reading_id", "cluster_num")
    assert sorted(a.collect()) == sorted(b.collect())


def test_risk_fit_and_metrics_table(spark, sf0001):
    fit = {r["term"]: r["coefficient"] for r in md.accident_risk_fit(spark, sf0001).collect()}
    assert set(fit) == {"intercept", "velocity", "cos", "sin"}
    table = md.model_metrics_table(spark, sf0001).collect()
    assert len(table) == 8
    got = {(r["model"], r["metric"]): r["value"] for r in table}
    cls = md.classification_metrics(spark, sf0001).first()
    assert got[("logistic_regression", "f1")] == pytest.approx(cls["f1"])


def test_metrics_table_agrees_with_each_metric_job(spark, sf0001):
    got = {(r["model"], r["metric"]): r["value"] for r in md.model_metrics_table(spark, sf0001).collect()}
    cls = md.classification_metrics(spark, sf0001).first()
    reg = md.regression_metrics(spark, sf0001).first()
    assert got[("logistic_regression", "precision_by_label")] == pytest.approx(cls["precision_0"])
    assert got[("logistic_regression", "recall_by_label")] == pytest.approx(cls["recall_0"])
    for k in ("rmse", "mse", "mae", "r2"):
        assert got[("linear_regression", k)] == pytest.approx(reg[k])


def test_risk_fit_recovers_planted_coefficients(spark):
    # Made-up readings whose accidents follow known odds; each row repeats in proportion to them.
    rows = []
    for velocity in range(0, 10, 2):
        for slot in range(0, 96, 12):
            c, s = math.cos(2 * math.pi * slot / 96), math.sin(2 * math.pi * slot / 96)
            hits = round(400 / (1 + math.exp(-(-1.0 + 0.3 * velocity + 0.8 * c - 0.5 * s))))
            rows += [(float(velocity), c, s, int(i < hits)) for i in range(400)]
    fit = md.fit_risk_model(spark.createDataFrame(rows, "velocity double, interval_cos double, interval_sin double, accident int"))
    want = {"intercept": -1.0, "velocity": 0.3, "cos": 0.8, "sin": -0.5}
    assert all(fit[k] == pytest.approx(v, abs=0.1) for k, v in want.items())


def test_silhouette_of_the_metrics_table_equals_brute_force(spark):
    from roadlens.operators.models import silhouette_by_group

    rng = np.random.default_rng(4)
    points, labels = rng.normal(size=(60, 2)) + np.repeat([[0, 0], [4, 0], [0, 4]], 20, axis=0), np.repeat([0, 1, 2], 20)
    apart = ((points[:, None] - points[None]) ** 2).sum(-1)
    scores = []
    for i, own in enumerate(labels):
        near = min(apart[i, labels == c].mean() for c in range(3) if c != own)
        within = apart[i, labels == own].sum() / 19
        scores.append((near - within) / max(near, within))
    rows = [("a", int(c), float(x), float(y)) for (x, y), c in zip(points, labels)]
    got = silhouette_by_group(spark.createDataFrame(rows, "scenario string, cluster_num int, velocity double, travel_time double")).first()
    assert got["silhouette"] == pytest.approx(np.mean(scores))
