"""Model jobs on the history: features, the train/test split, the
travel-time threshold, traffic regimes, accident risk and velocity models.

Usable readings are those seen once per ``reading_id`` with a velocity above
0; their travel time is ``300 / velocity``.  Fitting reduces the data to a
handful of numbers (centres, coefficients, a threshold) on the driver; all
row-level work stays in Spark expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.config import (
    APPROX_RANK_ERROR,
    DEFAULT_CENTRES,
    GIVEN_PRIMARY_MODEL,
    GIVEN_RISK_MODEL,
    GIVEN_SECONDARY_MODEL,
    LOGISTIC_MAX_ITER,
    LOGISTIC_REG_PARAM,
    PRIMARY_TERMS,
    SPLIT_SEED,
    TEST_WEIGHT,
    THRESHOLD_RANK,
)
from roadlens.functions.draws import keyed_uniform
from roadlens.functions.measures import root4
from roadlens.functions.text import clean_vehicle_type
from roadlens.functions.timecols import cyclic_cos, cyclic_sin, slot_of, weekday_flag
from roadlens.operators import profiles
from roadlens.operators.models import (
    binary_prediction,
    classification_metrics as confusion_metrics,
    least_squares,
    predicted_velocity,
    regression_metrics as error_metrics,
    risk_probability,
    silhouette_by_group,
    simple_regression,
    two_segment_root,
)
from roadlens.operators.ranking import approx_rank_threshold, percent_rank, rank_threshold
from roadlens.operators.readings import with_bucket_volume
from roadlens.operators.regimes import assign_regimes, fit_regimes, label_with_centres
from roadlens.plans.common import materialize, readings, work_dir

_USABLE_CTE = """
u AS (SELECT DISTINCT reading_id, segment_id, shard_name, vehicle_type, velocity, accident FROM sensor_readings WHERE velocity > 0),
ub AS (SELECT *, 300.0 / velocity AS travel_time,
              CASE WHEN regexp_full_match(shard_name, 'dt_[0-9]{4}_[0-9]{2}_[0-9]{2}_[0-9]{2}_[0-9]{2}_[0-9]{2}')
                   THEN try_strptime(shard_name, 'dt_%Y_%m_%d_%H_%M_%S') END AS bucket
       FROM u),
uf AS (SELECT *, (hour(bucket) * 4 + minute(bucket) // 15)::INT AS slot,
              cos(2 * pi() * (hour(bucket) * 4 + minute(bucket) // 15) / 96) AS c,
              sin(2 * pi() * (hour(bucket) * 4 + minute(bucket) // 15) / 96) AS s
       FROM ub)
"""

_REGIME_CTE = """
d AS (SELECT *, (velocity - 28) ^ 2 + (travel_time - 11.5) ^ 2 AS d0, (velocity - 50) ^ 2 + (travel_time - 6.0) ^ 2 AS d1,
             (velocity - 66) ^ 2 + (travel_time - 4.6) ^ 2 AS d2 FROM uf),
lab AS (SELECT *, CASE WHEN d0 <= d1 AND d0 <= d2 THEN 0 WHEN d1 <= d2 THEN 1 ELSE 2 END AS raw_label FROM d),
means AS (SELECT raw_label, avg(velocity) AS m FROM lab GROUP BY ALL),
ranks AS (SELECT raw_label, (row_number() OVER (ORDER BY m, raw_label) - 1)::INT AS cluster_num FROM means),
reg AS (SELECT lab.*, ranks.cluster_num FROM lab JOIN ranks USING (raw_label))
"""

_THRESHOLD_CTE = """
pr AS (SELECT travel_time, percent_rank() OVER (ORDER BY travel_time) AS p FROM uf),
thr AS (SELECT min(travel_time) AS t, (SELECT count(*) FROM uf) AS n FROM pr WHERE p >= 0.2)
"""


def usable(spark: SparkSession, root: str, extra=()) -> DataFrame:
    """Usable readings with bucket, slot and its cyclic encoding."""
    cols = list(dict.fromkeys(["segment_id", "shard_name", "velocity", *extra]))
    r = readings(spark, root, cols, F.col("velocity") > 0)
    return r.withColumns(
        {
            "travel_time": F.lit(300.0) / F.col("velocity"),
            "slot": slot_of("bucket"),
        }
    ).withColumns({"interval_cos": cyclic_cos("slot"), "interval_sin": cyclic_sin("slot")})


def model_features(df: DataFrame, volumes: DataFrame | None = None) -> DataFrame:
    """Add the velocity models' inputs: bucket volume among usable readings
    (``volumes``, if known already), weekday as 0/1, fourth roots."""
    return with_bucket_volume(df, ["segment_id", "bucket"], "count", volumes).withColumns(
        {
            "weekday": weekday_flag("bucket").cast("int"),
            "root4_travel_time": root4("travel_time"),
            "root4_velocity": root4("velocity"),
        }
    )


def feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each usable reading's model inputs packed in the layouts of the time
    encoding, the regime, accident-risk and secondary velocity models."""
    u = usable(spark, root)
    return u.select(
        "reading_id",
        F.array("interval_cos", "interval_sin").alias("time_vector"),
        F.array("velocity", "travel_time").alias("regime_features"),
        F.array("velocity", "interval_cos", "interval_sin").alias("risk_features"),
        F.array(root4("travel_time")).alias("secondary_features"),
    )


FEATURE_VECTORS_SQL = f"""
WITH {_USABLE_CTE}
SELECT reading_id, [c, s] AS time_vector, [velocity, travel_time] AS regime_features, [velocity, c, s] AS risk_features,
       [travel_time ^ 0.25] AS secondary_features
FROM uf
"""


def history_features(r: DataFrame) -> DataFrame:
    """The per-reading feature table from deduplicated readings with a
    ``bucket``: kept when the bucket parses and velocity is above 0."""
    kept = r.where(F.col("bucket").isNotNull() & (F.col("velocity") > 0))
    with_volume = with_bucket_volume(kept, ["segment_id", "bucket"], "count")
    slot = slot_of("bucket")
    return with_volume.select(
        "reading_id",
        "segment_id",
        "bucket",
        weekday_flag("bucket").alias("weekday"),
        "count",
        slot.alias("interval_index"),
        cyclic_cos(slot).alias("interval_cos"),
        cyclic_sin(slot).alias("interval_sin"),
        clean_vehicle_type("vehicle_type").alias("vehicle_type"),
        "velocity",
        (F.lit(300.0) / F.col("velocity")).alias("travel_time"),
        root4("velocity").alias("root4_velocity"),
        root4(F.lit(300.0) / F.col("velocity")).alias("root4_travel_time"),
        "accident",
    )


def build_history_features(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Write the feature table and the profiles derived from it (time-of-day
    summary, volume distribution, accident details) under ``out_root``, and
    return the feature table read back, so model fits start from files
    rather than a long lineage."""
    r = readings(spark, root, ["segment_id", "shard_name", "vehicle_type", "velocity", "accident"])
    features = history_features(r)
    path = f"{out_root.rstrip('/')}/features"
    features.write.mode("overwrite").parquet(path)
    table = spark.read.parquet(path)
    summary_input = table.where(F.col("vehicle_type").isNotNull()).withColumnRenamed("interval_index", "slot")
    profiles.time_of_day_summary(summary_input, ["segment_id", "slot", "vehicle_type"]).write.mode("overwrite").parquet(
        f"{out_root}/time_of_day_summary"
    )
    profiles.volume_distribution(
        r.where(F.col("bucket").isNotNull()), ["segment_id"]
    ).write.mode("overwrite").parquet(f"{out_root}/volume_distribution")
    r.where(F.col("accident") == 1).select(
        F.col("bucket").alias("datetime"), "segment_id", "velocity", clean_vehicle_type("vehicle_type").alias("vehicle_type")
    ).write.mode("overwrite").parquet(f"{out_root}/accident_details")
    return table


def history_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The per-reading history feature table, written with its derived
    profiles and read back."""
    return build_history_features(spark, root, work_dir(spark, "history_features"))


HISTORY_FEATURE_TABLE_SQL = f"""
WITH {_USABLE_CTE},
k AS (SELECT *, count(*) OVER (PARTITION BY segment_id, bucket) AS count FROM uf WHERE bucket IS NOT NULL)
SELECT reading_id, segment_id, bucket, isodow(bucket) <= 5 AS weekday, count, slot AS interval_index,
       c AS interval_cos, s AS interval_sin, lower(regexp_replace(vehicle_type, '^\\s+|\\s+$', '', 'g')) AS vehicle_type,
       velocity, travel_time, velocity ^ 0.25 AS root4_velocity, travel_time ^ 0.25 AS root4_travel_time, accident
FROM k
"""


def split_column(seed: int = SPLIT_SEED, test_weight: float = TEST_WEIGHT) -> F.Column:
    """``'test'`` with probability ``test_weight``, decided by the reading's
    id and the seed alone (not by partitioning or row order)."""
    u = keyed_uniform(seed, "split", F.col("reading_id"))
    return F.when(u < F.lit(test_weight), F.lit("test")).otherwise(F.lit("train"))


def keyed_train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Usable readings assigned 90/10 to train and test, repeatably."""
    return usable(spark, root).select("reading_id", split_column().alias("split"))


def travel_time_percent_rank(spark: SparkSession, root: str) -> DataFrame:
    """Each usable reading's travel-time percent rank over the whole
    history, ties sharing the lowest rank."""
    u = materialize(usable(spark, root).select("reading_id", "travel_time"), "travel_times")
    return percent_rank(u, "travel_time").select("reading_id", "travel_time", "percent_rank")


TRAVEL_TIME_PERCENT_RANK_SQL = f"""
WITH {_USABLE_CTE}
SELECT reading_id, travel_time, percent_rank() OVER (ORDER BY travel_time) AS percent_rank FROM uf
"""


def _threshold(u: DataFrame, p: float = THRESHOLD_RANK) -> tuple[float, int]:
    return rank_threshold(u.select("travel_time"), "travel_time", p)


def _one_row(spark: SparkSession, p: float, n: int, t: float) -> DataFrame:
    return spark.createDataFrame([(float(p), int(n), float(t))], "p double, rows bigint, threshold double")


def travel_time_threshold(spark: SparkSession, root: str, p: float = THRESHOLD_RANK) -> DataFrame:
    """The exact travel-time threshold at percent rank ``p``: one row with
    ``p``, the usable row count and the threshold."""
    t, n = _threshold(materialize(usable(spark, root).select("travel_time"), "travel_times"), p)
    return _one_row(spark, p, n, t)


TRAVEL_TIME_THRESHOLD_SQL = f"""
WITH {_USABLE_CTE}, {_THRESHOLD_CTE}
SELECT 0.2::DOUBLE AS p, n::BIGINT AS rows, t AS threshold FROM thr
"""


def approx_travel_time_threshold(
    spark: SparkSession, root: str, p: float = THRESHOLD_RANK, rank_error: float = APPROX_RANK_ERROR
) -> DataFrame:
    """The travel-time threshold at percent rank ``p`` within a bounded rank
    error, from mergeable quantile sketches in one pass."""
    t, n = approx_rank_threshold(usable(spark, root).select("travel_time"), "travel_time", p, rank_error)
    return _one_row(spark, p, n, t)


def threshold_split(spark: SparkSession, root: str) -> DataFrame:
    """Each usable reading routed to the primary (slower, above the
    threshold) or secondary velocity model."""
    u = materialize(usable(spark, root).select("reading_id", "travel_time"), "travel_times")
    t, _ = _threshold(u)
    return u.select(
        "reading_id",
        "travel_time",
        F.lit(t).alias("threshold"),
        F.when(F.col("travel_time") > F.lit(t), F.lit("primary")).otherwise(F.lit("secondary")).alias("model"),
    )


THRESHOLD_SPLIT_SQL = f"""
WITH {_USABLE_CTE}, {_THRESHOLD_CTE}
SELECT reading_id, travel_time, thr.t AS threshold, CASE WHEN travel_time > thr.t THEN 'primary' ELSE 'secondary' END AS model
FROM uf, thr
"""


def regime_assignment(spark: SparkSession, root: str, centres=DEFAULT_CENTRES) -> DataFrame:
    """Each usable reading assigned to the nearest given regime centre, with
    regimes numbered by ascending mean speed."""
    u = usable(spark, root)
    return assign_regimes(u, centres).select("reading_id", "velocity", "travel_time", "raw_label", "cluster_num")


REGIME_ASSIGNMENT_SQL = f"""
WITH {_USABLE_CTE}, {_REGIME_CTE}
SELECT reading_id, velocity, travel_time, raw_label::INT AS raw_label, cluster_num FROM reg
"""


def kmeans_regimes(spark: SparkSession, root: str) -> DataFrame:
    """Three traffic regimes learned by k-means on (velocity, travel time),
    numbered by ascending speed; the fitted centres are written beside the
    labels for scoring new rows."""
    u = materialize(usable(spark, root).select("reading_id", "velocity", "travel_time"), "regime_points")
    centres = fit_regimes(u)
    out = work_dir(spark, "regime_centres")
    spark.createDataFrame(
        [(i, c[0], c[1]) for i, c in enumerate(centres)], "cluster_num int, centre_velocity double, centre_time double"
    ).coalesce(1).write.mode("overwrite").parquet(out)
    return label_with_centres(u, centres).select("reading_id", "cluster_num", "centre_velocity", "centre_time")


def history_regime_profile(spark: SparkSession, root: str, centres=DEFAULT_CENTRES) -> DataFrame:
    """Per segment and slot: each regime's share of readings and its
    travel-time mean and deviation, the forecast's regime input."""
    labelled = assign_regimes(usable(spark, root), centres)
    out = profiles.regime_slot_shares(labelled, ["segment_id", "slot"], share_name="share")
    return out.select("segment_id", "slot", "cluster_num", "count", "sum_counts", "share", "mean_cluster_time", "stddev_cluster_time")


HISTORY_REGIME_PROFILE_SQL = f"""
WITH {_USABLE_CTE}, {_REGIME_CTE},
c AS (SELECT segment_id, slot, cluster_num, count(*) AS count, avg(travel_time) AS mean_cluster_time,
             stddev_samp(travel_time) AS stddev_cluster_time FROM reg GROUP BY ALL)
SELECT segment_id, slot, cluster_num, count, sum(count) OVER (PARTITION BY segment_id, slot)::BIGINT AS sum_counts,
       count / sum(count) OVER (PARTITION BY segment_id, slot) AS share, mean_cluster_time, stddev_cluster_time
FROM c
"""


def score_risk(df: DataFrame, model=GIVEN_RISK_MODEL) -> DataFrame:
    return df.withColumn("probability", risk_probability(model=model)).withColumn("prediction", binary_prediction())


def accident_risk_score(spark: SparkSession, root: str) -> DataFrame:
    """Each usable reading's accident probability under the given logistic
    coefficients, and its class at cut-off 0.5."""
    return score_risk(usable(spark, root)).select("reading_id", "velocity", "probability", "prediction")


_RISK = "1 / (1 + exp(-(-5 + 0.02 * velocity + 0.1 * c - 0.1 * s)))"

ACCIDENT_RISK_SCORE_SQL = f"""
WITH {_USABLE_CTE}
SELECT reading_id, velocity, {_RISK} AS probability, ({_RISK} > 0.5)::INT AS prediction FROM uf
"""


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Support-weighted F1 and per-label precision and recall of the given
    accident-risk model over usable readings with a 0/1 accident flag."""
    scored = score_risk(usable(spark, root, ["accident"]).where(F.col("accident").isin(0, 1)))
    return confusion_metrics(scored)


CLASSIFICATION_METRICS_SQL = f"""
WITH {_USABLE_CTE},
p AS (SELECT accident AS y, ({_RISK} > 0.5)::INT AS yhat FROM uf WHERE accident IN (0, 1)),
cm AS (SELECT count(*) AS rows,
              count(*) FILTER (WHERE y = 1 AND yhat = 1) AS tp1, count(*) FILTER (WHERE y = 0 AND yhat = 1) AS fp1,
              count(*) FILTER (WHERE y = 1 AND yhat = 0) AS fn1, count(*) FILTER (WHERE y = 0 AND yhat = 0) AS tp0 FROM p),
pr AS (SELECT rows, tp1 + fn1 AS n1, tp0 + fp1 AS n0,
              CASE WHEN tp0 + fn1 > 0 THEN tp0 / (tp0 + fn1) ELSE 0.0 END AS precision_0,
              CASE WHEN tp0 + fp1 > 0 THEN tp0 / (tp0 + fp1) ELSE 0.0 END AS recall_0,
              CASE WHEN tp1 + fp1 > 0 THEN tp1 / (tp1 + fp1) ELSE 0.0 END AS precision_1,
              CASE WHEN tp1 + fn1 > 0 THEN tp1 / (tp1 + fn1) ELSE 0.0 END AS recall_1 FROM cm)
SELECT rows,
       CASE WHEN rows > 0 THEN
         ((CASE WHEN precision_0 + recall_0 > 0 THEN 2 * precision_0 * recall_0 / (precision_0 + recall_0) ELSE 0 END) * n0
        + (CASE WHEN precision_1 + recall_1 > 0 THEN 2 * precision_1 * recall_1 / (precision_1 + recall_1) ELSE 0 END) * n1) / rows
       ELSE 0.0 END AS f1,
       precision_0, recall_0, precision_1, recall_1
FROM pr
"""


def predict_velocity(df: DataFrame, threshold: float, primary=GIVEN_PRIMARY_MODEL, secondary=GIVEN_SECONDARY_MODEL) -> DataFrame:
    """Add ``model`` and ``predicted_velocity`` from a two-segment model on
    rows carrying the model features and ``cluster_num``."""
    model, root_ = two_segment_root(threshold, primary, secondary)
    return df.withColumn("model", model).withColumn("predicted_velocity", predicted_velocity(root_))


def _velocity_inputs(spark: SparkSession, root: str, centres=DEFAULT_CENTRES) -> DataFrame:
    """Usable readings with regimes, accident flag and velocity-model
    features, written once: the threshold, fits, predictions and metrics
    all scan them."""
    base = materialize(usable(spark, root, ["accident"]), "usable")
    return materialize(model_features(assign_regimes(base, centres)), "velocity_inputs")


def velocity_predict(spark: SparkSession, root: str) -> DataFrame:
    """Each usable reading's velocity predicted by the given two-segment
    model, chosen by the exact travel-time threshold."""
    df = _velocity_inputs(spark, root)
    t, _ = _threshold(df)
    return predict_velocity(df, t).select("reading_id", "model", "velocity", "predicted_velocity")


_PREDICT_CTE = f"""
{_REGIME_CTE},
k AS (SELECT *, count(*) OVER (PARTITION BY segment_id, bucket) AS cnt, (isodow(bucket) <= 5)::INT AS wd,
             travel_time ^ 0.25 AS r FROM reg),
{_THRESHOLD_CTE},
pred AS (SELECT reading_id, velocity,
                CASE WHEN travel_time > thr.t THEN 'primary' ELSE 'secondary' END AS model,
                CASE WHEN travel_time > thr.t
                     THEN 4.8 - 1.4 * r + 0.02 * cluster_num - 0.001 * cnt + 0.01 * (c + s + wd)
                     ELSE 6.4 - 2.4 * r END ^ 4 AS predicted_velocity
         FROM k, thr)
"""

VELOCITY_PREDICT_SQL = f"WITH {_USABLE_CTE}, {_PREDICT_CTE} SELECT * FROM pred"


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """RMSE, MSE, MAE and R squared of the given two-segment model's
    predictions over all usable readings, in velocity units."""
    df = _velocity_inputs(spark, root)
    t, _ = _threshold(df)
    return error_metrics(predict_velocity(df, t))


REGRESSION_METRICS_SQL = f"""
WITH {_USABLE_CTE}, {_PREDICT_CTE}
SELECT count(*) AS rows, sqrt(avg((velocity - predicted_velocity) ^ 2)) AS rmse, avg((velocity - predicted_velocity) ^ 2) AS mse,
       avg(abs(velocity - predicted_velocity)) AS mae,
       CASE WHEN var_pop(velocity) > 0 THEN 1 - sum((velocity - predicted_velocity) ^ 2) / (var_pop(velocity) * count(*)) END AS r2
FROM pred
"""


def fit_primary(df: DataFrame, threshold: float) -> tuple[dict[str, float], int]:
    return least_squares(df.where(F.col("travel_time") > F.lit(threshold)), "root4_velocity", PRIMARY_TERMS)


def fit_secondary(df: DataFrame, threshold: float) -> tuple[dict[str, float], int]:
    a, b, n = simple_regression(df.where(F.col("travel_time") <= F.lit(threshold)), "root4_velocity", "root4_travel_time")
    return {"intercept": a, "root4_travel_time": b}, n


def velocity_fit_primary(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares coefficients of the primary velocity model, fitted on
    the readings slower than the travel-time threshold; one row per term."""
    df = _velocity_inputs(spark, root)
    t, _ = _threshold(df)
    coef, n = fit_primary(df, t)
    return spark.createDataFrame([(k, v, n) for k, v in coef.items()], "term string, coefficient double, rows bigint")


def velocity_fit_secondary(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares intercept and slope of the secondary velocity model on
    readings at or below the travel-time threshold."""
    df = _velocity_inputs(spark, root)
    t, _ = _threshold(df)
    coef, n = fit_secondary(df, t)
    return spark.createDataFrame(
        [(n, coef["intercept"], coef["root4_travel_time"])], "rows bigint, intercept double, slope double"
    )


VELOCITY_FIT_SECONDARY_SQL = f"""
WITH {_USABLE_CTE}, {_THRESHOLD_CTE}
SELECT count(*) AS rows, regr_intercept(velocity ^ 0.25, travel_time ^ 0.25) AS intercept,
       regr_slope(velocity ^ 0.25, travel_time ^ 0.25) AS slope
FROM uf, thr WHERE travel_time <= thr.t
"""


def fit_risk_model(train: DataFrame, max_iter: int = LOGISTIC_MAX_ITER, tol: float = 1e-6) -> dict[str, float]:
    """Logistic regression of ``accident`` on velocity and the cyclic slot
    encoding, with a light L2 penalty, by MLlib; returns the coefficients.
    Training ends after ``max_iter`` steps or when one improves the fit by less
    than ``tol``."""
    data = VectorAssembler(
        inputCols=["velocity", "interval_cos", "interval_sin"], outputCol="_features", handleInvalid="skip"
    ).transform(train.where(F.col("accident").isin(0, 1)).withColumn("_label", F.col("accident").cast("double")))
    model = LogisticRegression(
        featuresCol="_features", labelCol="_label", maxIter=max_iter, regParam=LOGISTIC_REG_PARAM, tol=tol
    ).fit(data)
    w = model.coefficients.toArray()
    return {"intercept": float(model.intercept), "velocity": float(w[0]), "cos": float(w[1]), "sin": float(w[2])}


def accident_risk_fit(spark: SparkSession, root: str) -> DataFrame:
    """Fit the accident-risk classifier on the training split; one row per
    coefficient with the number of training rows."""
    train = usable(spark, root, ["accident"]).withColumn("split", split_column()).where(F.col("split") == "train")
    train = train.where(F.col("interval_cos").isNotNull()).persist()
    try:
        coef = fit_risk_model(train)
        n = train.where(F.col("accident").isin(0, 1)).count()
    finally:
        train.unpersist()
    return spark.createDataFrame([(k, v, n) for k, v in coef.items()], "term string, coefficient double, rows bigint")


def metrics_rows(spark: SparkSession, silhouette, cls: DataFrame, reg: DataFrame) -> DataFrame:
    """The model-quality table: one ``(model, metric, value)`` row each."""
    c = cls.first()
    r = reg.first()
    rows = [
        ("kmeans", "silhouette", silhouette),
        ("logistic_regression", "f1", c["f1"]),
        ("logistic_regression", "precision_by_label", c["precision_0"]),
        ("logistic_regression", "recall_by_label", c["recall_0"]),
        ("linear_regression", "rmse", r["rmse"]),
        ("linear_regression", "mse", r["mse"]),
        ("linear_regression", "mae", r["mae"]),
        ("linear_regression", "r2", r["r2"]),
    ]
    return spark.createDataFrame([(m, k, None if v is None else float(v)) for m, k, v in rows], "model string, metric string, value double")


def model_metrics_table(spark: SparkSession, root: str) -> DataFrame:
    """One table of model quality for the given models: regime silhouette,
    accident-risk F1/precision/recall (label 0) and velocity errors, all
    from one written table of usable readings."""
    inputs = _velocity_inputs(spark, root)
    sil = silhouette_by_group(inputs.withColumn("_all", F.lit(1)), ["_all"]).first()["silhouette"]
    cls = confusion_metrics(score_risk(inputs.where(F.col("accident").isin(0, 1))))
    t, _ = _threshold(inputs)
    return metrics_rows(spark, sil, cls, error_metrics(predict_velocity(inputs, t)))


def labelled_history(spark: SparkSession, params: dict) -> DataFrame:
    """Usable readings of a fitted history with their regime and their part in
    fitting.  All of it follows from the speed, the bucket and the id, so it is
    worked out from the written readings whenever it is needed."""
    out = params["out_root"]
    u = spark.read.parquet(f"{out}/readings").where(F.col("velocity") > 0).withColumns(
        {"travel_time": F.lit(300.0) / F.col("velocity"), "slot": slot_of("bucket")}
    ).withColumns({"interval_cos": cyclic_cos("slot"), "interval_sin": cyclic_sin("slot")})
    return label_with_centres(u, params["centres"]).withColumn("split", split_column())


def fit_history_models(spark: SparkSession, root: str, out_root: str) -> dict:
    """Fit regimes, the accident-risk classifier and the two-segment velocity
    model on the history, write the profiles the forecast draws from and the
    model-quality table under ``out_root``, and return the fitted
    parameters.

    Readings are deduplicated once and written, and so are the volumes of their
    buckets.  Every fit and profile scans those files, so no pass shuffles
    readings and a lost executor re-reads files instead of recomputing.
    """
    out_root = out_root.rstrip("/")
    readings(spark, root, ["segment_id", "shard_name", "velocity", "accident"]).write.mode("overwrite").parquet(f"{out_root}/readings")
    once = spark.read.parquet(f"{out_root}/readings")
    once.groupBy("segment_id", "bucket").agg(F.count(F.lit(1)).alias("v"), profiles.count_if(F.col("velocity") > 0).alias("usable")).write.mode(
        "overwrite"
    ).parquet(f"{out_root}/bucket_volumes")
    centres = fit_regimes(once.where(F.col("velocity") > 0).select("velocity", (F.lit(300.0) / F.col("velocity")).alias("travel_time")))
    feats = labelled_history(spark, {"out_root": out_root, "centres": centres})
    volumes = spark.read.parquet(f"{out_root}/bucket_volumes")
    usable_volumes = volumes.select("segment_id", "bucket", F.col("usable").alias("count"))

    threshold, _ = rank_threshold(feats.select("travel_time"), "travel_time", THRESHOLD_RANK)
    train = feats.where(F.col("split") == "train")
    test = model_features(feats.where(F.col("split") == "test"), usable_volumes)
    inputs = model_features(train, usable_volumes)
    primary, _ = fit_primary(inputs, threshold)
    secondary, _ = fit_secondary(inputs, threshold)
    risk = fit_risk_model(train.where(F.col("interval_cos").isNotNull()))

    sil = silhouette_by_group(feats.withColumn("_all", F.lit(1)), ["_all"]).first()["silhouette"]
    scored = score_risk(test.where(F.col("accident").isin(0, 1)), risk)
    predicted = predict_velocity(test, threshold, primary, secondary)
    metrics = metrics_rows(spark, sil, confusion_metrics(scored), error_metrics(predicted))
    metrics.coalesce(1).write.mode("overwrite").parquet(f"{out_root}/model_metrics")

    buckets = volumes.where(F.col("bucket").isNotNull()).withColumn("slot", slot_of("bucket"))
    profiles.volume_profile(buckets, ["segment_id"]).write.mode("overwrite").parquet(f"{out_root}/volume_profile")
    profiles.regime_slot_shares(feats, ["segment_id", "slot"], share_name="share").write.mode("overwrite").parquet(
        f"{out_root}/regime_profile"
    )
    profiles.regime_slot_shares(feats, ["slot"], share_name="share").write.mode("overwrite").parquet(
        f"{out_root}/regime_profile_by_slot"
    )
    overall = profiles.regime_slot_shares(feats.withColumn("_all", F.lit(1)), ["_all"], share_name="share").collect()
    slow = profiles.log_time_stats(feats.where(F.col("cluster_num") == 0).withColumn("_all", F.lit(1)), ["_all"]).first()
    params = {
        "centres": centres,
        "threshold": threshold,
        "primary": primary,
        "secondary": secondary,
        "risk": risk,
        "slow_log_mean": slow["mean_log_time"] if slow else None,
        "slow_log_stddev": slow["stddev_log_time"] if slow else None,
        "overall_regimes": sorted(
            (r["cluster_num"], r["share"], r["mean_cluster_time"], r["stddev_cluster_time"]) for r in overall
        ),
        "out_root": out_root,
    }
    return params


def traffic_regime_modeling(spark: SparkSession, root: str) -> DataFrame:
    """Fit the regime, accident-risk and velocity models on the history,
    publish profiles, and return the model-quality table."""
    params = fit_history_models(spark, root, work_dir(spark, "history_models"))
    return spark.read.parquet(f"{params['out_root']}/model_metrics")
