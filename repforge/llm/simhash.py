"""Near-duplicate texts by SimHash fingerprints, found around the anchors of a covering code.

A fingerprint has 64 bits, one for each bit of the word shingles' hashes: set
where more than half of the hashes have it set.  Texts link when their
fingerprints differ in at most two bits.

To find the links without comparing all pairs, the code words of the perfect
[31, 26] Hamming code serve as anchors: every 31-bit value lies within one bit
(the covering radius) of exactly one of them.  Two fingerprints that differ in
two bits or fewer differ in at most one bit of their lower or of their upper
31 bits.  So if each fingerprint stays at the anchor that covers its half and
is copied to every anchor within radius plus threshold, 1 + 1 bits, the pair
meets at the home of either one.  That is 15.5 anchors per half on average,
whatever the size of the corpus, out of 2^27 in all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repforge.llm.graph import connected_components
from repforge.llm.storage import stage

HASH_SEED = 42
MAX_BITS = 2
HALF_BITS = 31
HALF_STARTS = (0, 32)
#: Hashes whose bits are counted at once; bounds the memory that a very long text needs.
BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer
    words than a shingle is one shingle; without words the fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())
    n = len(words) - k + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        part = hashes[at : at + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash fingerprint of a text column as a long."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def fingerprint_hex(fp: Column) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def _syndrome(value: Column) -> Column:
    """Position (1 to 31) of the bit in which a value differs from its anchor, or 0."""
    out = F.lit(0)
    for k in range(5):
        mask = sum(1 << (p - 1) for p in range(1, HALF_BITS + 1) if p >> k & 1)
        out = out + (F.bit_count(value.bitwiseAND(F.lit(mask))) % 2) * (1 << k)
    return out.cast("int")


def _anchors(fingerprints: DataFrame) -> DataFrame:
    """Each fingerprint under its home anchor and all others in reach: ``anchor, is_home``, and its columns."""
    halves = F.array(*[
        F.struct(F.lit(i).alias("half"),
                 F.shiftrightunsigned("fp", start).bitwiseAND(F.lit((1 << HALF_BITS) - 1)).alias("value"))
        for i, start in enumerate(HALF_STARTS)
    ])
    half = fingerprints.select("*", F.inline(halves)).withColumn("s", _syndrome(F.col("value")))
    bit = "shiftleft(1L, {} - 1)"
    others = F.expr(
        f"transform(filter(sequence(1, {HALF_BITS}), i -> i < (i ^ s)), "
        f"i -> value ^ {bit.format('i')} ^ {bit.format('(i ^ s)')})"
    )
    home = F.expr(f"if(s = 0, value, value ^ {bit.format('s')})")
    reached = half.select(*fingerprints.columns, "half", F.posexplode(F.concat(F.array(home), others)))
    key = F.col("col") + F.col("half").cast("long") * (1 << HALF_BITS)
    return reached.select(*fingerprints.columns, key.alias("anchor"), (F.col("pos") == 0).alias("is_home"))


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: the ids of different fingerprints that differ in at most ``max_bits`` bits.

    ``fingerprints`` has one row for each distinct ``fp`` (long) with an
    ``id``.  A fingerprint has at most 2,080 others within two bits, so links
    grow with the number of distinct fingerprints, not with its square, and
    exact copies add none.  Adaptive execution splits a crowded anchor.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    at = _anchors(fingerprints)
    homes = at.where("is_home").select("anchor", F.col("fp").alias("home_fp"), F.col("id").alias("a"))
    near = (F.bit_count(F.col("fp").bitwiseXOR(F.col("home_fp"))) <= max_bits) & (F.col("home_fp") < F.col("fp"))
    return at.join(homes, "anchor").where(near).select("a", F.col("id").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``id, fingerprint, component_id`` of every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over linked
    fingerprints, the row's own included.  Null and blank texts have
    fingerprint 0 and link like any other.  Rows with a null id get the
    component of their fingerprint, null if only such rows share it.  Repeated
    rows are returned as often as they come.
    """
    prints = stage(docs.select(F.col(f"`{id_col}`").alias("id"), fingerprint(F.col(f"`{text_col}`"), shingle_words).alias("fp")),
                   "fingerprints")
    distinct = stage(prints.groupBy("fp").agg(F.min("id").alias("id")), "distinct_fingerprints")
    groups = connected_components(fingerprint_links(distinct.where("id is not null"), max_bits))
    component = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "fp", F.coalesce("component", "id").alias("component_id"))
    return prints.join(component, "fp").select(
        F.col("id").alias(id_col), fingerprint_hex(F.col("fp")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without near-duplicates: of each group one row with the smallest id stays, columns unchanged.

    Rows are told apart by a number of their own, so a repeated row stays
    once and different texts under one id are judged each for itself.  A row
    with a null id stays only if its group has no other.
    """
    # Written once, as the numbers may differ when rows are read again.
    rows = stage(docs.withColumns({"_row": F.monotonically_increasing_id(), "_fp": fingerprint(F.col(f"`{text_col}`"), shingle_words)}),
                 "numbered_rows")
    order = F.struct(F.col(f"`{id_col}`").isNull().alias("no_id"), F.col(f"`{id_col}`").alias("id"), F.col("_row").alias("row"))
    distinct = rows.groupBy(F.col("_fp").alias("fp")).agg(F.min(order).alias("first"))
    distinct = stage(distinct.select("fp", "first", F.col("first.row").alias("id")), "distinct_fingerprints")
    groups = connected_components(fingerprint_links(distinct.select("fp", "id"), max_bits))
    kept = distinct.join(groups, distinct["id"] == groups["node"], "left").groupBy(F.coalesce("component", "id")).agg(
        F.min("first").alias("first")).select(F.col("first.row").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])
