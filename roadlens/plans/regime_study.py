"""How many traffic regimes the history supports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.regimes import fit_regime_counts, mean_silhouettes, regime_sums
from roadlens.plans.common import materialize, readings

#: Numbers of regimes that are compared.
FEWEST, MOST = 2, 8


def regime_count_study(spark: SparkSession, root: str) -> DataFrame:
    """Centres, sizes, mean squared distance (``cost``) and silhouette of two to
    eight traffic regimes, to choose their number by.

    After the fits, two passes over the readings serve all numbers of regimes:
    one sums up each regime, the other scores every reading against those sums.
    """
    speeds = materialize(readings(spark, root, ["velocity"], F.col("velocity") > 0).select("velocity"), "regime_speeds")
    points = speeds.withColumn("travel_time", F.lit(300.0) / F.col("velocity"))
    fits = fit_regime_counts(points, FEWEST, MOST)
    columns = "k int, cluster_num int, centre_velocity double, centre_time double, readings long, cost double, silhouette double"
    if not fits:
        return spark.createDataFrame([], columns)
    sums = regime_sums(points, fits)
    scores = mean_silhouettes(points, fits, sums)
    rows = [
        (k, c, *map(float, centre), int(sums[k][c, 0]), float(sums[k][:, 4].sum() / sums[k][:, 0].sum()), scores[k])
        for k, centres in fits.items()
        for c, centre in enumerate(centres)
    ]
    return spark.createDataFrame(rows, columns)
