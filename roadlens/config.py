"""Parameters and rule tables shared by the jobs.

Values that define published indicators (the speeding threshold, segment
length, the traffic-period and speed-band tables, the scenario rules) live
here so every job agrees on them.
"""

from __future__ import annotations

import math

# Time grid: 15-minute buckets, 96 slots per day, counted from midnight.
BUCKET_MINUTES = 15
SLOTS_PER_DAY = 96

# Road geometry: every monitored segment is 5 miles long.
SEGMENT_MILES = 5.0
# Minutes to cover a 5-mile segment at velocity v are 60 / v * 5 = 300 / v.
MINUTES_PER_SEGMENT_MPH = 60.0 * SEGMENT_MILES

# Speeding: a reading at or above this velocity (mph) is a speeder.
SPEEDER_MPH = 70.0
# Sanity ceiling for a plausible velocity reading (mph).
MAX_PLAUSIBLE_MPH = 200.0

# Accident rates are reported per million vehicle-miles.
VEHICLE_MILES_UNIT = 1_000_000.0

# Vehicle types a sensor can report.
VEHICLE_TYPES = ("car", "suv", "truck", "18_wheeler", "service_vans")

# Train/test split: test weight and seed shared by all supervised models.
TEST_WEIGHT = 0.1
SPLIT_SEED = 68

# Travel-time percent rank that separates the two velocity models.
THRESHOLD_RANK = 0.20
APPROX_RANK_ERROR = 0.001

# Regimes: k-means with k = 3, seed 1, at most 20 rounds, tolerance 1e-4.
REGIMES = 3
KMEANS_SEED = 1
KMEANS_MAX_ITER = 20
KMEANS_TOL = 1e-4

# Default regime centres in (velocity, travel_time), standing in for a fitted
# model: congested, normal and fast traffic.
DEFAULT_CENTRES = ((28.0, 11.5), (50.0, 6.0), (66.0, 4.6))

# Accident-risk classifier: logistic regression with 10 iterations and an L2
# penalty of 0.01.
LOGISTIC_MAX_ITER = 10
LOGISTIC_REG_PARAM = 0.01

# Fixed accident-risk coefficients used when no fitted model is given:
# intercept, then weights on velocity, cos(angle) and sin(angle).
GIVEN_RISK_MODEL = {"intercept": -5.0, "velocity": 0.02, "cos": 0.1, "sin": -0.1}

# Fixed two-segment velocity model used when no fitted one is given.  Both
# predict the fourth root of velocity from r = fourth root of travel time.
GIVEN_SECONDARY_MODEL = {"intercept": 6.4, "root4_travel_time": -2.4}
GIVEN_PRIMARY_MODEL = {
    "intercept": 4.8,
    "cluster_num": 0.02,
    "root4_travel_time": -1.4,
    "count": -0.001,
    "interval_cos": 0.01,
    "interval_sin": 0.01,
    "weekday": 0.01,
}
PRIMARY_TERMS = ("cluster_num", "root4_travel_time", "count", "interval_cos", "interval_sin", "weekday")

# Congested-regime travel-time calibration offset of the doubly logarithmic draw.
SLOW_CALIBRATION = 0.032

# Forecast horizon: the 31 days of July 2024, 96 slots a day.
FORECAST_START = "2024-07-01 00:00:00"
FORECAST_DAYS = 31
# History: the 30 days of June 2024.
HISTORY_START = "2024-06-01 00:00:00"
HISTORY_DAYS = 30
# Scenario whose rules change nothing, the baseline of comparisons.
BASELINE_SCENARIO = "no_solution"
# Seed of the keyed random draws of the forecast.
FORECAST_SEED = 2024

# Lane closures: three lanes per segment; a full closure still lets a quarter
# of one lane's traffic through.
LANES = 3
FULL_CLOSURE_LANES = 0.25

# Traffic periods by day type: (day_type, period, from, to, speed_factor,
# vehicles_per_minute).  Bounds are clock times, both inclusive.
TRAFFIC_PERIODS = (
    ("weekday", "late_night", "00:00", "05:00", 0.925, 18),
    ("weekday", "normal_early_morn", "05:01", "06:59", 1.00, 51),
    ("weekday", "rush_hour_am", "07:00", "09:30", 0.70, 89),
    ("weekday", "normal_midday", "09:31", "16:29", 0.975, 71),
    ("weekday", "rush_hour_pm", "16:30", "19:00", 0.65, 86),
    ("weekday", "normal_evening", "19:01", "21:59", 1.00, 55),
    ("weekday", "later_evening", "22:00", "23:59", 1.10, 27),
    ("weekend", "late_night", "00:00", "04:00", 1.20, 25),
    ("weekend", "quiet_morning", "04:01", "08:00", 0.90, 31),
    ("weekend", "brunch_hours", "08:01", "13:00", 0.85, 64),
    ("weekend", "afternoon", "13:01", "20:00", 1.00, 66),
    ("weekend", "evening", "20:01", "23:59", 1.05, 42),
)

# Speed bands: (band, lower bound exclusive, upper bound inclusive, accidents
# per 200,000 vehicles); None marks an open bound.
SPEED_BANDS = (
    (1, None, 30.0, 1.00),
    (2, 30.0, 45.0, 1.25),
    (3, 45.0, 55.0, 1.75),
    (4, 55.0, 65.0, 2.75),
    (5, 65.0, 75.0, 5.25),
    (6, 75.0, None, 15.00),
)
BAND_RATE_UNIT = 200_000.0

# Bucket capacity before speeds drop, for three lanes.
DEFAULT_CAPACITY = 750

TWO_PI = 2.0 * math.pi
