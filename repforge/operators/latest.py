"""Latest version per key, computed as a partial aggregate (skew-safe).

``groupBy(key).agg(max(struct(order..., row...)))`` combines map-side, so a key
holding a large share of the rows is reduced inside each task before the
shuffle, unlike a ``row_number`` window that sends the whole key to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _q(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    count_as: str | None = None,
) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest.

    ``order`` is a list of column expressions compared left to right; put a
    unique column last to make ties impossible.  NULL keys form their own
    group.  ``count_as`` adds the number of input rows of each key.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[_q(c) for c in rest]))
    aggs = [best.alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    g = df.groupBy(*[_q(k) for k in keys]).agg(*aggs)
    cols = [_q(k) for k in keys] + [F.col("_best")[c].alias(c) for c in rest]
    if count_as:
        cols.append(_q(count_as))
    return g.select(*cols).select(*[_q(c) for c in df.columns], *([_q(count_as)] if count_as else []))


def upsert_latest(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Merge ``updates`` into ``target`` keeping, per key, the greatest ``order`` row.

    The merge is a union followed by ``latest_per_key``, so it is idempotent
    (merging the same rows again changes nothing) and independent of how the
    updates are split or ordered, as long as ``order`` breaks all ties.
    """
    u = updates.select(*[_q(c) for c in target.columns])
    merged = target.unionByName(u)
    return latest_per_key(merged, keys, [_q(o) for o in order])
