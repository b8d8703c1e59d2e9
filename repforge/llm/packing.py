"""Pack token sequences of many lengths into as few training sequences as possible.

A length is a whole number up to the capacity, so a table of how many pieces
have each length is all that planning needs, whatever the number of pieces.
The plan follows the linear grouping scheme:

1. large lengths are sorted and cut into groups of equal cardinality, and each
   is rounded up to the largest of its group;
2. for these few sizes, configurations that fill a sequence best are chosen
   and repeated as often as the counts allow;
3. the actual lengths, which are shorter, take the places of the rounded ones;
4. small pieces go by best fit into the gaps, largest first.

Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repforge.llm.storage import stage

CAPACITY = 2048
#: Pieces up to this share of the capacity are small.
SMALL_SHARE = 1 / 8
SIZE_GROUPS = 1024
#: Parts in which the pieces of one length are numbered, so that no length is numbered in one task.
NUMBERING_PARTS = 256

Run = tuple[tuple[int, ...], int]
"""Lengths that share a sequence, and how many sequences are filled that way."""


def _rounded_groups(counts: Counter, groups: int) -> dict[int, list[list[int]]]:
    """``{rounded length: [[length, count], ...]}``, longest first, with about as many pieces in each group."""
    share = -(-counts.total() // groups)
    out: dict[int, list[list[int]]] = {}
    room, top = 0, 0
    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            if not room:
                room = share
                top = length if length not in out else top
                out.setdefault(top, [])
            take = min(n, room)
            out[top].append([length, take])
            n, room = n - take, room - take
    return out


def _best_configuration(sizes: list[int], left: dict[int, int], capacity: int) -> tuple[int, ...]:
    """The largest size left, with the sizes that fill the rest of a sequence best."""
    first = next(s for s in sizes if left[s])
    rest = capacity - first
    fills, steps = 1, []  # bit n of fills: the sizes seen so far can fill exactly n
    for size in sizes:
        most = min(left[size] - (size == first), rest // size)
        if most <= 0:
            continue
        steps.append((size, fills))
        for _ in range(most):
            fills |= (fills << size) & ((2 << rest) - 1)
        if fills >> rest & 1:
            break
    used, filled = [first], fills.bit_length() - 1
    for size, before in reversed(steps):
        while not before >> filled & 1:
            used.append(size)
            filled -= size
    return tuple(used)


def _take(lengths: list[list[int]], each: int, times: int) -> list[int]:
    """``each`` lengths for ``times`` sequences alike; one sequence may get different ones."""
    if times > 1:
        lengths[-1][1] -= each * times
        out = [lengths[-1][0]] * each
    else:
        out = []
        while len(out) < each:
            n = min(each - len(out), lengths[-1][1])
            out += [lengths[-1][0]] * n
            lengths[-1][1] -= n
            if not lengths[-1][1]:
                lengths.pop()
    if lengths and not lengths[-1][1]:
        lengths.pop()
    return out


def _large_runs(counts: Counter, capacity: int, groups: int) -> Iterator[Run]:
    """Sequences of large pieces: configurations of rounded sizes with the actual lengths put in."""
    actual = _rounded_groups(counts, groups)
    left = {size: sum(n for _, n in lengths) for size, lengths in actual.items()}
    sizes = sorted(left, reverse=True)
    while any(left.values()):
        configuration = _best_configuration(sizes, left, capacity)
        uses = Counter(configuration)
        times = min(left[s] // n for s, n in uses.items())
        for s, n in uses.items():
            left[s] -= n * times
        while times:  # in runs during which every size is filled with pieces of one length
            same = max(1, min([times, *(actual[s][-1][1] // n for s, n in uses.items())]))
            lengths = [length for s, n in uses.items() for length in _take(actual[s], n, same)]
            yield tuple(lengths), same
            times -= same


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY, groups: int = SIZE_GROUPS) -> list[Run]:
    """Fill sequences with the given number of pieces of each length (1 to ``capacity``)."""
    small = int(capacity * SMALL_SHARE)
    gaps: dict[int, list[Run]] = defaultdict(list)
    open_gaps: list[int] = []

    def put(lengths: tuple[int, ...], times: int, gap: int) -> None:
        if not gaps[gap]:
            insort(open_gaps, gap)
        gaps[gap].append((lengths, times))

    for lengths, times in _large_runs(Counter({k: n for k, n in counts.items() if k > small}), capacity, groups):
        put(lengths, times, capacity - sum(lengths))
    for length in sorted((k for k, n in counts.items() if k <= small and n), reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(open_gaps, length)
            if at == len(open_gaps):
                each = min(capacity // length, left)
                put((length,) * each, left // each, capacity - each * length)
                left %= each
                continue
            gap = open_gaps[at]
            lengths, times = gaps[gap].pop()
            if not gaps[gap]:
                open_gaps.pop(at)
            each = min(gap // length, left)
            used = min(times, left // each)
            put(lengths + (length,) * each, used, gap - each * length)
            if times > used:
                put(lengths, times - used, gap)
            left -= each * used
    return [run for runs in gaps.values() for run in runs]


def _places(spark, plan: list[Run]) -> DataFrame:
    """Where the pieces of each length go: the first and last of their numbers, and the first one's sequence and offset.

    The table has a few rows for each possible length, however many pieces there are.
    """
    rows, sequence, numbered = [], 0, Counter()
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            first = numbered[length]
            rows.append((length, first, first + times - 1, sequence, offset))
            numbered[length] += times
            offset += length
        sequence += times
    return spark.createDataFrame(rows, "_length long, _first long, _last long, _sequence long, _offset long")


def pack(pieces: DataFrame, order_by: tuple[str, ...] = ("doc_id", "piece"), capacity: int = CAPACITY) -> DataFrame:
    """Give every piece its place: adds ``sequence_id`` and ``offset`` to rows with a long ``length``.

    Each length must lie between 1 and ``capacity``; other rows raise an
    error.  Pieces of a sequence follow one another without gaps from offset
    0.  Nothing is dropped; repeated rows get places of their own.  Columns that
    are already called ``sequence_id`` or ``offset`` are replaced.
    """
    pieces = stage(pieces.withColumn("_part", F.pmod(F.xxhash64(*order_by), F.lit(NUMBERING_PARTS))), "pieces")
    parts = pieces.groupBy("length", "_part").agg(F.count("*").alias("n"))
    if parts.where(f"length is null or length not between 1 and {capacity}").head(1):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = F.sum("n").over(Window.partitionBy("length").orderBy("_part")) - F.col("n")
    in_part = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*order_by)) - 1
    numbered = pieces.withColumn("_row", in_part).join(parts.select("length", "_part", before.alias("_before")), ["length", "_part"])
    number = F.col("_before") + F.col("_row")
    places = F.broadcast(_places(pieces.sparkSession, plan_sequences(counts, capacity)))
    here = (F.col("length") == F.col("_length")) & number.between(F.col("_first"), F.col("_last"))
    return numbered.join(places, here).select(
        *[F.col(f"`{c}`") for c in pieces.columns if c not in ("_part", "sequence_id", "offset")],
        (F.col("_sequence") + number - F.col("_first")).alias("sequence_id"), F.col("_offset").alias("offset"))


def cut(ids: Column, capacity: int = CAPACITY) -> Column:
    """Packed token ids as an array of ``start, length, ids`` pieces that fit a sequence.

    Only ids beyond the capacity are cut: all pieces but the first are full.
    """
    total = F.octet_length(ids).cast("long") / 4
    first = ((total - 1) % capacity + 1).cast("long")
    numbers = F.sequence(F.lit(0).cast("long"), F.floor((total - 1) / capacity))

    def piece(i: Column) -> Column:
        start = F.when(i == 0, F.lit(0)).otherwise(first + (i - 1) * capacity)
        length = F.when(i == 0, first).otherwise(F.lit(capacity))
        data = F.substring(ids, (start * 4 + 1).cast("int"), (length * 4).cast("int"))
        return F.struct(start.cast("long").alias("start"), length.cast("long").alias("length"), data.alias("ids"))

    return F.transform(numbers, piece)
