"""Jobs that move tables between the warehouse and a database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from repforge.sinks.jdbc import write_jdbc
from repforge.sinks.tables import load_table, read_loaded
from repforge.sources.jdbc import read_jdbc
from repforge.sources.sql import register_tables, run_sql

# Accounts report: rows and distinct campaigns per project and ad account.
ACCOUNT_SUMMARY_SQL = """
SELECT project_id, account, COUNT(*) AS n_rows, COUNT(DISTINCT campaign_id) AS n_campaigns
FROM ad_stats GROUP BY project_id, account
"""


def account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct campaigns per project and ad account, run as SQL over the warehouse."""
    register_tables(spark, data_dir, ["ad_stats"])
    return run_sql(spark, ACCOUNT_SUMMARY_SQL)


def warehouse_sql_to_database(
    spark: SparkSession,
    data_dir: str,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    mode: str = "rewrite",
    batch_size: int = 10_000,
) -> DataFrame:
    """Run the account summary over the warehouse and write it to a database table.

    Returns the database table read back after the write.
    """
    result = account_summary(spark, data_dir)
    write_jdbc(result, url, table, mode=mode, properties=properties, batch_size=batch_size)
    return read_jdbc(spark, url, table, properties)


def database_to_warehouse_copy(
    spark: SparkSession,
    url: str,
    table: str,
    target: str,
    key: str = "lead_id",
    properties: Mapping[str, str] | None = None,
    mode: str = "truncate",
    num_partitions: int = 8,
) -> DataFrame:
    """Copy a whole database table into a warehouse table, read in parallel key ranges."""
    src = read_jdbc(spark, url, table, properties, partition_column=key, num_partitions=num_partitions)
    load_table(src, target, mode=mode)
    return read_loaded(spark, target, src)
