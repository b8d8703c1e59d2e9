"""Look at the next row of a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repforge.llm.storage import stage

#: Rows that a range of ids holds on average.
RANGE_ROWS = 2048
#: Parts of about equal numbers of rows that ids are divided into first.
PARTS = 128


def _ranges(table: DataFrame, key: Column) -> Column:
    """Number of the range that a row is in, rising with its id; null for a null id.

    Ranges are equally wide within parts that hold equally many rows, so ids
    may lie in a few dense clusters or far apart.
    """
    found = table.agg(F.percentile_approx(key, [i / PARTS for i in range(PARTS + 1)], 20 * PARTS).alias("cuts"), F.count(key).alias("n")).first()
    cuts = sorted(set(found["cuts"] or [0]))
    in_part = found["n"] // (PARTS * RANGE_ROWS) + 1
    widths = [max(1.0, (high - low) / in_part) for low, high in zip(cuts, [*cuts[1:], cuts[-1] + 1])]
    constant = lambda values, kind: F.array(*[F.lit(v).cast(kind) for v in values])
    part = F.greatest(F.size(F.filter(constant(cuts, "long"), lambda cut: cut <= key)) - 1, F.lit(0))
    offset = (key.cast("double") - F.get(constant(cuts, "double"), part)) / F.get(constant(widths, "double"), part)
    number = part * in_part + F.greatest(F.least(F.floor(offset), F.lit(in_part - 1)), F.lit(0))
    return F.when(key.isNotNull(), number.cast("long"))


def with_next(table: DataFrame, id_col: str, columns: dict[str, str]) -> DataFrame:
    """Add values of the next row in descending order of a long id; after the last row comes the first.

    ``columns`` maps the new names to the columns to take them from.  Ids are
    cut into ranges of a few thousand rows, which are sorted side by side; the first row of
    every range is also copied to the range before it, where it ends the
    order.  So each row is shuffled once.  The next row of a single row is
    itself.  Rows with a null id form a range of their own and have no next
    row after their last.
    """
    key = F.col(f"`{id_col}`")
    highest = table.agg(F.max(key)).first()[0]
    ranged = table.withColumn("_range", _ranges(table, key))
    tops = ranged.where("_range is not null").groupBy("_range").agg(F.max(key).alias("_top"))
    order = Window.orderBy("_range")  # one row for each range
    follower = F.coalesce(F.lag("_top").over(order), F.lit(highest).cast("long"))
    copies = stage(tops.select(F.col("_range").alias("_to"), follower.alias("_id")), "range_ends")
    copied = table.join(copies, key == F.col("_id")).drop("_id").withColumnRenamed("_to", "_range")
    rows = ranged.withColumn("_copied", F.lit(0)).unionByName(copied.withColumn("_copied", F.lit(1)))
    down = Window.partitionBy("_range").orderBy("_copied", key.desc_nulls_last())
    led: dict[str, Column] = {name: F.lead(F.col(f"`{c}`")).over(down) for name, c in columns.items()}
    return rows.withColumns(led).where("_copied = 0").drop("_range", "_copied")
