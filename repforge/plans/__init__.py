"""Reporting jobs over the marketing tables.

Each job takes a ``SparkSession`` and the folder holding the Parquet tables
(``<data_dir>/<table>.parquet``) and returns a lazy ``DataFrame``.  Jobs that
write (loads, merges, streams) also return the target table read back.
Where a job's result can be stated in plain SQL, an equivalent DuckDB query
is kept next to it as a module constant ending in ``_SQL``.
"""
