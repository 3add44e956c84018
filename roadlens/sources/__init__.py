"""Table sources and sinks: Parquet tables with declared schemas, the shard
catalog, stored forecasts, CSV and JSON Lines results, and JDBC databases."""

from roadlens.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
