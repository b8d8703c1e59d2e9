"""Standard SQL over the tables registered in the Spark catalog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def register_tables(spark: SparkSession, data_dir: str, names) -> None:
    """Register ``<data_dir>/<name>.parquet`` as temporary views named ``name``."""
    for n in names:
        spark.read.parquet(f"{data_dir.rstrip('/')}/{n}.parquet").createOrReplaceTempView(n)


def run_sql(spark: SparkSession, text: str, args: Mapping[str, object] | None = None) -> DataFrame:
    """Run SQL text (with named ``:parameters``) and return the result lazily."""
    return spark.sql(text, args=dict(args) if args else None)
