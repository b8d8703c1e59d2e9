"""Database tables written over JDBC in bounded batches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Write ``df`` to a database table: ``append`` keeps it, ``rewrite`` drops and recreates it.

    Rows are sent in batches of ``batch_size`` per connection; at most
    ``num_partitions`` connections write at once.  A rewrite is not atomic for
    concurrent readers of the database.
    """
    if mode not in ("append", "rewrite"):
        raise ValueError("mode must be 'append' or 'rewrite'")
    if df.isEmpty():
        raise ValueError("refusing to write an empty table")
    out = df.coalesce(num_partitions) if num_partitions else df
    opts = {"batchsize": str(int(batch_size)), "truncate": "false"}
    opts.update(properties or {})
    spark_mode = "overwrite" if mode == "rewrite" else "append"
    out.write.mode(spark_mode).options(**opts).jdbc(url, table)
