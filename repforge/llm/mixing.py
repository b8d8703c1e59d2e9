"""Mix sources of text to target weights by drawing fixed-length blocks of words.

Each source is one long row of words, cut into blocks of ``BLOCK_WORDS``.  A
source gets as many slots in the mix as its target needs.  Every slot draws its
output shard, so a source's counts in the shards are multinomial and still add
up to its target.  A pseudorandom permutation for each source maps slot numbers
to block numbers, so no block comes twice before all have come once, and blocks
are found by joining on their number.

All of it is plain column expressions.  Only ids and sizes are shuffled, never
texts, and a source with most of the documents is cut into buckets of
``BUCKET_ROWS`` rows that are numbered side by side.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repforge.llm.storage import stage

BLOCK_WORDS = 1024
BUCKET_ROWS = 2048
#: Slots that one row is expanded into at most.
CHUNK_SLOTS = 4096
#: Slots that a task draws on average.
TASK_SLOTS = 4 * CHUNK_SLOTS
#: Swaps that each number of a permutation may go through.
SWAPS = 40

WORD = r"[^\x20\x09-\x0D]+"


class Mix(NamedTuple):
    """A mix of sources.

    ``sources`` has ``source, source_size, weight, target``.  ``documents`` has
    ``source, size, taken`` and the id of every row.  ``spans`` lists what the
    mix holds: ``n_words`` words of a document from word ``first`` on (from 0), in
    output shard ``shard``; sorting a shard by ``draw`` and ``start`` gives its
    blocks in random order, with each block's spans in theirs.
    """

    sources: DataFrame
    documents: DataFrame
    spans: DataFrame


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: int) -> DataFrame:
    """``source, source_size, weight, target`` for the rows of ``sizes`` (``source, size``).

    Sources take the weights in turn, ordered by code point with null last.
    Together they get ``share`` times all sizes, in proportion to their weights,
    but none more than ``most`` times its own; what is left over goes to the others.

    If all sources took ``level`` for each unit of weight, those with the
    smallest limits for their weight would be full first.  Each candidate level
    fills the sources before a source and shares the rest; the highest is right.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * most
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    wanted = F.sum("source_size").over(Window.partitionBy()) * share
    levels = weighted.withColumn("level", (wanted - filled) / open_weight)
    level = F.max("level").over(Window.partitionBy())
    return levels.select("source", "source_size", "weight", F.least(limit.cast("double"), F.col("weight") * level).alias("target"))


def permuted(number: Column, n: Column, *key: Column) -> Column:
    """Place of ``number`` in a pseudorandom permutation of 0 to n - 1 that the key selects.

    Each step pairs all numbers up and swaps the pairs for which a coin, the
    same for both, shows heads.  So every step, and the whole, is a permutation.
    """
    def swapped(x: Column, step: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(*key, step), n) - x, n)
        heads = F.xxhash64(F.greatest(x, other), *key, step) % 2 == 0
        return F.when(heads, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SWAPS)), number, swapped)


def place_rows(rows: DataFrame) -> DataFrame:
    """Add ``start``: the words of the source before each row, in the order of ``key``."""
    buckets = rows.count() // BUCKET_ROWS + 1
    cut = rows.withColumn("bucket", F.pmod("key", F.lit(buckets)))
    earlier = lambda *by: Window.partitionBy("source", *by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda window: F.coalesce(F.sum("size").over(window), F.lit(0))
    starts = cut.groupBy("source", "bucket").agg(F.sum("size").alias("size")).select(
        F.col("source").alias("_source"), F.col("bucket").alias("_bucket"), before(earlier("bucket")).alias("_start"))
    placed = cut.withColumn("_inside", before(earlier("bucket", "key")))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket"))
    return placed.join(starts, same).withColumn("start", F.col("_start") + F.col("_inside")).select(*rows.columns, "start")


def draw_slots(sources: DataFrame, shards: int, most: int, block_words: int, seed: int) -> DataFrame:
    """``source, block, words, shard, draw`` for every slot of the mix.

    A source is passed through up to ``most`` times, each time by another
    permutation.  Its last block, which may be shorter, ends every pass, and
    the last slot takes only the words that the target still needs.
    """
    wanted = F.round("target").cast("long") - F.col("pass") * F.col("source_size")
    passes = sources.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(most - 1)))).withColumn(
        "wanted", F.least(wanted, "source_size")).where("wanted > 0")
    last = F.floor((F.col("wanted") - 1) / block_words)
    chunks = passes.withColumn("last", last).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.floor(F.col("last") / CHUNK_SLOTS))))
    start = F.col("chunk") * CHUNK_SLOTS
    # A set number of tasks, as the few rows here become very many.
    tasks = (sources.agg(F.sum("target")).first()[0] or 0) // (block_words * TASK_SLOTS) + 1
    slots = chunks.repartition(int(tasks), "source", "pass", "chunk").withColumn(
        "slot", F.explode(F.sequence(start, F.least(start + CHUNK_SLOTS - 1, "last"))))
    key = (F.lit(seed), F.col("source"), F.col("pass"))
    full = F.floor(F.col("source_size") / block_words)
    block = F.when(F.col("slot") < full, permuted(F.col("slot"), F.greatest(full, F.lit(1)), *key)).otherwise(F.col("slot"))
    draw = F.xxhash64(F.col("slot"), *key)
    words = F.least(F.lit(block_words), F.col("wanted") - F.col("slot") * block_words)
    return slots.select("source", block.alias("block"), words.alias("words"), F.pmod(draw, F.lit(shards)).cast("int").alias("shard"),
                        F.xxhash64(draw).alias("draw"))


def mix(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: int = 2, shards: int = 64,
        block_words: int = BLOCK_WORDS, seed: int = 11, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source") -> Mix:
    """Draw a mix of the documents' words in which every source comes near its target.

    A source gives its target rounded to whole words, and no document gives
    more than ``most`` times its words.  The same rows give the same mix,
    however they are stored.  Null texts have no words.  Rows with a null
    source form a source of their own, rows with a null id are like others,
    and repeated rows are documents of their own.  An empty table gives an
    empty mix.
    """
    text = F.col(f"`{text_col}`")
    rows = stage(docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{source_col}`").alias("source"), word_count(text).alias("size"),
                             F.xxhash64(F.col(f"`{id_col}`"), text).alias("key")), "document_sizes")
    sources = stage(source_targets(rows, weights, share, most), "source_targets")
    placed = stage(place_rows(rows), "placed_documents")
    ends = F.col("start") + F.col("size")
    blocks = F.sequence(F.floor(F.col("start") / block_words), F.floor((ends - 1) / block_words))
    pieces = placed.where("size > 0").withColumn("_block", F.explode(blocks))
    slots = draw_slots(sources, shards, most, block_words, seed).withColumnRenamed("source", "_source")
    found = pieces.join(slots, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("block")))
    first = F.greatest("start", F.col("block") * block_words)
    held = F.least(ends, F.col("block") * block_words + F.col("words")) - first
    spans = found.withColumns({"first": first - F.col("start"), "n_words": held}).where("n_words > 0").select(
        "source", "shard", "draw", "id", "key", "start", "first", "n_words")
    taken = spans.groupBy("key", "start").agg(F.sum("n_words").alias("taken"))
    documents = placed.join(taken, ["key", "start"], "left").select("id", "source", "size", F.coalesce("taken", F.lit(0)).alias("taken"))
    return Mix(sources, documents.withColumnRenamed("id", id_col), spans.drop("key").withColumnRenamed("id", id_col))
