"""Divide records among shards of nearly equal size through a fixed set of virtual slots.

A record's slot depends on its key alone and never changes.  A small table
says which shard owns each slot.  When data or shards are added, a new version
of that table moves as few slots as will even out the sizes; all other records
stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repforge.llm.storage import stage

SLOTS = 8192
#: Parts of a slot that are numbered apart from each other.
SLOT_PARTS = 32


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """Virtual slot of a record's key, from 0; null keys share one."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_totals(records: DataFrame, key: Column, size: Column, slots: int = SLOTS) -> DataFrame:
    """``virtual_slot, n_rows, bytes`` of every slot, those without records included."""
    found = records.select(slot_of(key, slots).alias("virtual_slot"), size.alias("size")).groupBy("virtual_slot").agg(
        F.count("*").alias("n_rows"), F.sum("size").alias("bytes"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(found, "virtual_slot", "left").fillna(0, ["n_rows", "bytes"])


def assign_slots(totals: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """Next version of the slot table: ``version, virtual_slot, shard, n_rows, bytes``.

    ``current`` is the version in force, if any.  Its shards keep their slots,
    the largest first, up to an equal share of the bytes.  The rest, new slots
    included, go one by one, the largest first, to the shard with the fewest
    bytes.  The table has one row for each slot, so a single task folds it.
    """
    if current is None:
        owned = totals.withColumns({"shard": F.lit(None).cast("int"), "version": F.lit(1)})
    else:
        owned = totals.join(current.select("virtual_slot", "shard", "version"), "virtual_slot", "left")
        owned = owned.withColumn("version", F.max("version").over(Window.partitionBy()) + 1)
    largest_first = [F.col("bytes").desc(), "virtual_slot"]
    running = F.sum("bytes").over(Window.partitionBy("shard").orderBy(*largest_first))
    share = F.sum("bytes").over(Window.partitionBy()) / shards
    stays = (running <= share) & (F.col("shard") < shards)
    kept = owned.withColumn("shard", F.when(stays, F.col("shard")))
    slots = kept.agg(F.collect_list(F.struct((-F.col("bytes")).alias("less"), "virtual_slot", "shard", "n_rows", "bytes", "version")).alias("all"))
    loads = f"transform(sequence(0, {shards - 1}), s -> aggregate(filter(all, x -> x.shard = s), 0L, (n, x) -> n + x.bytes))"
    lightest = "cast(array_position(acc.loads, array_min(acc.loads)) - 1 as int)"
    moved = F.expr(f"""
        aggregate(
            array_sort(filter(all, x -> x.shard is null)),
            named_struct('loads', {loads}, 'shards', cast(array() as array<int>)),
            (acc, x) -> named_struct(
                'loads', transform(acc.loads, (n, s) -> if(s = {lightest}, n + x.bytes, n)),
                'shards', concat(acc.shards, array({lightest}))),
            acc -> acc.shards)""")
    placed = slots.select(
        F.expr("filter(all, x -> x.shard is not null)").alias("kept"),
        F.arrays_zip(F.expr("array_sort(filter(all, x -> x.shard is null))").alias("slot"), moved.alias("to")).alias("moved"))
    every = F.concat("kept", F.expr("transform(moved, m -> named_struct('less', m.slot.less, 'virtual_slot', m.slot.virtual_slot,"
                                    " 'shard', m.to, 'n_rows', m.slot.n_rows, 'bytes', m.slot.bytes, 'version', m.slot.version))"))
    return placed.select(F.inline(every)).select("version", "virtual_slot", "shard", "n_rows", "bytes")


def place_records(records: DataFrame, slot_table: DataFrame, key_col: str, slots: int = SLOTS) -> DataFrame:
    """``records`` with their ``shard`` and their ``position`` in it, from 0 without gaps.

    ``slot_table`` is any version with all slots.  Positions are counted within
    parts of each slot, after the parts before them in the same shard, so a
    shard is never numbered in one task.  The rows are shuffled once, all
    columns with them, and can be written by shard as they are.  Columns that
    are already called ``shard`` or ``position`` are replaced.
    """
    key = F.col(f"`{key_col}`")
    part = slot_of(key, slots * SLOT_PARTS)  # divides every slot, as its number is a multiple
    owners = slot_table.select(F.col("virtual_slot").alias("_slot"), "shard")
    counts = records.groupBy(part.alias("_part")).agg(F.count("*").alias("_n")).join(owners, F.col("_part") % slots == F.col("_slot"))
    before = F.sum("_n").over(Window.partitionBy("shard").orderBy("_part")) - F.col("_n")
    starts = F.broadcast(counts.select("_part", "shard", before.alias("_before")))  # a row for each part at most
    in_part = F.row_number().over(Window.partitionBy("_of").orderBy(key)) - 1
    numbered = records.drop("shard", "position").withColumn("_of", part).withColumn("_row", in_part)
    placed = numbered.join(starts, F.col("_of") == F.col("_part"))
    return placed.withColumn("position", F.col("_before") + F.col("_row")).drop("_of", "_row", "_part", "_before")


def shard(records: DataFrame, shards: int, key_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS,
          current: DataFrame | None = None, store: str | None = None) -> DataFrame:
    """Put ``records`` into ``shards`` shards of nearly equal bytes: adds ``size``, ``shard`` and ``position``.

    The size of a record is that of its text in UTF-8 (null: none) and 8 bytes
    for its key.  Repeated rows get positions of their own, null keys share a
    slot, and columns with these three names are replaced.

    ``current`` is the slot table of an earlier run, if any: only as many slots
    move as the sizes or the number of shards ask for.  The next version is
    written to ``store``, a new folder, where the next run can read it.
    """
    sized = records.withColumn("size", F.coalesce(F.octet_length(F.col(f"`{text_col}`")), F.lit(0)).cast("long") + 8)
    slot_table = assign_slots(slot_totals(sized, F.col(f"`{key_col}`"), F.col("size"), slots), shards, current)
    if store:
        slot_table.write.parquet(store)
        slot_table = records.sparkSession.read.schema(slot_table.schema).parquet(store)
    else:
        slot_table = stage(slot_table, "slot_table")
    return place_records(sized, slot_table, key_col, slots)
