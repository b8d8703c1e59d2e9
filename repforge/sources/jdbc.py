"""Database tables read over JDBC, split into parallel key ranges."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
    lower_bound=None,
    upper_bound=None,
) -> DataFrame:
    """Read a whole database table, optionally in ``num_partitions`` parallel key ranges.

    With a numeric ``partition_column`` and no bounds, the bounds come from one
    ``min``/``max`` query that the database answers.  The ranges only split
    the read: rows below or above the bounds still land in the first or last
    range, so the content never depends on the split.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        q = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) bounds"
        b = spark.read.jdbc(url, q, properties=props).first()
        if b is None or b["lo"] is None:
            return spark.read.jdbc(url, table, properties=props)
        lower_bound, upper_bound = b["lo"], b["hi"]
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=int(lower_bound), upperBound=int(upper_bound) + 1,
        numPartitions=int(num_partitions), properties=props,
    )
