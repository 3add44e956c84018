"""Jobs: each reads a folder of tables and returns one result DataFrame.

Every job has the signature ``job(spark, root) -> DataFrame`` where ``root``
holds ``<table>.parquet`` for each input table.  Where a job's result can be
stated in SQL, a reference query over the same tables sits beside it as a
module constant ending in ``_SQL``; the tests run it in DuckDB and compare.
"""
