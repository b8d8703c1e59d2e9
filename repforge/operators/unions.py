"""Stacking tables: strict (same column set) and filling (union of columns)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _q(name: str):
    return F.col(f"`{name.replace('`', '``')}`")


def union_strict(*frames: DataFrame) -> DataFrame:
    """Stack tables that share exactly one column set, by name, keeping duplicates.

    Raises ``ValueError`` naming the differing columns when the sets differ
    (compared case-sensitively).
    """
    if not frames:
        raise ValueError("union_strict needs at least one table")
    base = frames[0].columns
    for i, f in enumerate(frames[1:], start=2):
        if set(f.columns) != set(base) or len(f.columns) != len(base):
            only_first = [c for c in base if c not in f.columns]
            only_other = [c for c in f.columns if c not in base]
            raise ValueError(
                f"union_strict: table {i} has a different column set; "
                f"missing {only_first}, unexpected {only_other}"
            )
    return reduce(lambda a, b: a.unionByName(b), frames)


def union_fill(*frames: DataFrame) -> DataFrame:
    """Stack tables by column name, filling columns a table lacks with NULL.

    Output columns are the first table's, then each later table's new ones in
    its own order.  A column whose types differ between tables becomes text,
    so that stacking never fails on incompatible types.
    """
    if not frames:
        raise ValueError("union_fill needs at least one table")
    order: list[str] = []
    types: dict[str, object] = {}
    conflict: set[str] = set()
    for f in frames:
        for fld in f.schema.fields:
            if fld.name not in types:
                order.append(fld.name)
                types[fld.name] = fld.dataType
            elif types[fld.name] != fld.dataType:
                conflict.add(fld.name)

    def align(f: DataFrame) -> DataFrame:
        have = {fld.name: fld.dataType for fld in f.schema.fields}
        cols = []
        for c in order:
            if c in have:
                col = _q(c).cast("string") if c in conflict else _q(c)
            else:
                col = F.lit(None).cast("string" if c in conflict else types[c])
            cols.append(col.alias(c))
        return f.select(*cols)

    return reduce(lambda a, b: a.unionByName(b), [align(f) for f in frames])
