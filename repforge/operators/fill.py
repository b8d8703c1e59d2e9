"""Forward fill: carry the last non-NULL value along an ordering.

A plain ``last(ignorenulls).over(partitionBy(key).orderBy(o))`` sends each key
to one task, which fails when one key holds a large share of the rows.  Here
the ordering is cut into fixed-size range buckets: each bucket is filled on
its own, every bucket's last value is carried into the buckets after it over
a table that is ``bucket_size`` times smaller, and the two are combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _q(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def fill_forward(
    df: DataFrame,
    value: str,
    order: str,
    keys: Sequence[str] = (),
    out: str | None = None,
    bucket_size: int = 65_536,
) -> DataFrame:
    """Add ``out``: ``value`` where non-NULL, else the nearest earlier non-NULL value.

    ``order`` must be an integral column; rows are ordered by it within
    ``keys``.  Rows that tie on ``keys`` and ``order`` must carry the same
    value (copies of one line).  Equal rows travel as one row with a count, so
    a large group of copies never reaches one task either.
    """
    out = out or f"{value}_filled"
    keys = [_q(k) for k in keys]
    bucket = F.floor(_q(order) / F.lit(bucket_size)).alias("_bucket")
    rows = df.groupBy(*[_q(c) for c in df.columns]).agg(F.count("*").cast("int").alias("_copies")).select("*", bucket)
    so_far = Window.partitionBy(*keys, "_bucket").orderBy(_q(order)).rowsBetween(Window.unboundedPreceding, 0)
    local = rows.withColumn("_local", F.last(_q(value), ignorenulls=True).over(so_far))

    # Last non-NULL value of each bucket, carried into the buckets after it.
    tails = rows.groupBy(*keys, "_bucket").agg(
        F.max_by(_q(value), F.when(_q(value).isNotNull(), _q(order))).alias("_tail"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    names = [c for c in tails.columns if c != "_tail"]
    carried = tails.select(*[_q(c) for c in names], F.last("_tail", ignorenulls=True).over(earlier).alias("_carry"))

    filled = _join_null_safe(local, carried, names, "left").withColumn(out, F.coalesce("_local", "_carry"))
    return filled.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).select(*[_q(c) for c in df.columns], _q(out))


def carry_latest(df: DataFrame, value: str, keys: Sequence[str], order: Sequence[str], bucket: Column, out: str) -> DataFrame:
    """Add ``out``: the value of the last row so far, its own included, whose ``value`` isn't null.

    Rows are ordered by the columns ``order`` within ``keys``, which aren't
    null.  ``bucket`` must not fall along that order; a day is a good bucket
    for times.  Each bucket is worked through on its own and its last value
    handed to the buckets after it, so a key with a large share of the rows
    spreads over as many tasks as it has buckets.
    """
    rows = df.withColumn("_bucket", bucket)
    by = [*keys, "_bucket"]
    so_far = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    latest = F.max(F.when(_q(value).isNotNull(), F.struct(*order, _q(value).alias("_value"))))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*by).agg(latest.alias("_last")).select(*by, F.last("_last._value", ignorenulls=True).over(earlier).alias("_carry"))
    local = rows.withColumn("_local", F.last(_q(value), ignorenulls=True).over(so_far))
    return local.join(carried, by).select(*[_q(c) for c in df.columns], F.coalesce("_local", "_carry").alias(out))


def _join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str) -> DataFrame:
    """Join on equal columns where NULL matches NULL; keeps the left copy of the keys."""
    r = right.select(*[_q(c).alias(f"_r_{c}") for c in cols], *[_q(c) for c in right.columns if c not in cols])
    cond = [left[f"`{c}`"].eqNullSafe(r[f"`_r_{c}`"]) for c in cols]
    j = left.join(r, cond, how)
    return j.drop(*[f"_r_{c}" for c in cols])
