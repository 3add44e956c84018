"""Road-sensor traffic analytics on Spark.

The package turns per-vehicle sensor readings into bucketed indicators,
traffic-regime profiles, accident-risk and velocity models, and policy
scenario forecasts.  Every operator is a ``DataFrame -> DataFrame`` function
built from Spark SQL expressions, so Catalyst plans and distributes the work;
the ``plans`` package wires operators into jobs that read a folder of tables.
"""

__all__ = ["config", "functions", "operators", "plans", "sources", "streaming"]
