"""Document fingerprints after the I-Match scheme, from terms that are neither common nor rare.

A corpus-wide lexicon keeps the terms within a band of inverse document
frequency.  It is divided at random into ``SUBSETS`` subsets, and each of these
has smaller subsets within it.  For every subset a document's terms in it are
sorted and hashed together.  A changed term changes only the hashes of the few
subsets that hold it, so documents that share most of their terms agree in many
hashes.  The small subsets are there for long texts, which have some term
changed in every large one.

Terms are told apart by ``TERM_BITS`` bits of their hash.  So the counts and
the lexicon have the same bounded size for every corpus.  Rare words that fall
on one number add up to about the same share of the documents everywhere.  That
share lies below the band while documents have fewer than about 3,100 different
rare words on average; with more, rare words enter the lexicon too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Every term of the lexicon is in one of so many subsets.
SUBSETS = 64
#: Each subset is hashed as a whole, and so are the fourth and the sixteenth of it whose further bits are 0.
FURTHER_BITS = (0, 2, 4)
HASHES = SUBSETS * len(FURTHER_BITS)
TERM_BITS = 20
#: Shares of the documents that a term of the lexicon is found in: an inverse document frequency of 2.3 to 5.8.
RAREST, COMMONEST = 0.003, 0.1

WORD_BORDERS = r"[^\p{L}\p{N}]+"


def terms_of(text: Column) -> Column:
    """Distinct words of a text as numbers below 2^``TERM_BITS``; none for null and blank texts."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), WORD_BORDERS), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(1 << TERM_BITS)).cast("int")))


def lexicon(docs: DataFrame, text_col: str = "text") -> list[int]:
    """The terms within the band, as the 64-bit words of a bit set over all term numbers.

    Every document counts a term once, and counts are summed in each task
    before they are shuffled.
    """
    counts = docs.select(F.explode(terms_of(F.col(f"`{text_col}`"))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    n_docs = docs.count()
    kept = counts.where(F.col("n").between(RAREST * n_docs, COMMONEST * n_docs))
    words = kept.groupBy(F.shiftright("term", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, term % 64)")).alias("bits"))
    found = {r["word"]: r["bits"] for r in words.collect()}
    return [found.get(word, 0) for word in range((1 << TERM_BITS) // 64)]


def signatures(terms: Column) -> Column:
    """``HASHES`` hashes of 16 bits from an ascending array of hashed terms; 0 for a subset without terms."""
    eight = F.sequence(F.lit(0), F.lit(7))
    # Terms are divided by three bits and then by three more, so each is looked at 16 times instead of 64.
    parts = F.transform(eight, lambda i: F.filter(terms, lambda t: t.bitwiseAND(F.lit(7)) == i))
    parts = F.flatten(F.transform(parts, lambda p: F.transform(eight, lambda i: F.filter(p, lambda t: F.shiftright(t, 3).bitwiseAND(F.lit(7)) == i))))
    zero = lambda bits: lambda t: t.bitwiseAND(F.lit(((1 << bits) - 1) * SUBSETS)) == 0
    within = lambda bits: F.transform(parts, lambda p: F.filter(p, zero(bits)))
    return F.transform(F.concat(*map(within, FURTHER_BITS)), lambda s: F.when(F.size(s) == 0, 0).otherwise(F.pmod(F.xxhash64(s), F.lit((1 << 16) - 1)) + 1).cast("int"))


def with_fingerprint(docs: DataFrame, words: list[int], text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column, an array of hashes, by the lexicon ``words``.

    Equal texts have equal fingerprints.  A text without terms of the lexicon
    is known by all of its terms; null and blank texts share one fingerprint.
    """
    bit_set = F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")  # becomes one constant
    known = F.filter("_all", lambda t: F.getbit(F.get(bit_set, F.shiftright(t, 6)), t % 64) == 1)
    terms = docs.withColumn("_all", terms_of(F.col(f"`{text_col}`"))).withColumn("_known", known)
    used = F.when(F.size("_known") > 0, F.col("_known")).otherwise(F.col("_all"))
    terms = terms.withColumn("_terms", F.sort_array(F.transform(used, lambda t: F.xxhash64(t))))
    return terms.withColumn(name, signatures(F.col("_terms"))).drop("_all", "_known", "_terms")


def likeness(a: Column, b: Column) -> Column:
    """Share of the hashes in which two fingerprints agree, from 0 to 1, over subsets with terms of either."""
    count = lambda fits: F.size(F.filter(F.zip_with(a, b, fits), lambda fit: fit))
    return F.when(a == b, 1.0).otherwise(count(lambda x, y: (x == y) & (x > 0)) / count(lambda x, y: (x > 0) | (y > 0)))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hex digits, four for each hash."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda s: F.lpad(F.hex(s), 4, "0")), ""))
