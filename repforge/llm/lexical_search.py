"""Ranked search for words over an index of bit-sliced Bloom signatures.

The index cuts the documents into blocks of similar length.  A block keeps one
bitmap over its documents for each bit of their Bloom signatures.  The bitmaps
of a term's bits, taken together, mark all documents that hold the term, and a
few others.  Terms that come 2, 4, 8 or 16 times are entered again for each of
these levels.

So weighted sums of bitmaps give every document an upper bound of its score.
A document is scored exactly, from its text, unless its bound shows that it
can't be among the best.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repforge.llm.storage import stage

BLOCK_ROWS = 256
BLOCK_BYTES = 1 << 20
#: Blocks in a row group of the index files.  Spark writes and reads row groups whole, and with rows as large as
#: these Parquet's own limit comes too late.
GROUP_BLOCKS = 8
#: Bits of a signature for each of its entries, and how many of them an entry sets.
BITS_PER_ENTRY = 8
PROBES = 3
#: A term is entered once for each of these counts that it reaches in a document.
LEVELS = (1, 2, 4, 8, 16)
#: Items whose terms are held in memory together.
ITEMS_AT_ONCE = 4096
#: Groups that the best documents of an item are first ranked in.
RANK_GROUPS = 64

LAST_ID = (1 << 63) - 1
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)

#: Digits, letters and all bytes beyond ASCII belong to terms, A-Z in lower case; every other byte becomes a space.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()

INDEX = "ids array<long>, lengths array<int>, slices binary, terms binary, found_in array<int>, texts array<binary>"


def terms_of(text: bytes) -> list[bytes]:
    """Terms of a UTF-8 text in their order, repeats included."""
    return text.translate(TERM_BYTES).split()


def _rows(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
    """For each term hash the ``PROBES`` rows of a signature of ``width`` rows that stand for it at a level."""
    keys = hashes.astype(np.uint64) + np.uint64(LEVELS[level] << 32)
    return ((keys[:, None] * _MULTIPLIERS >> np.uint64(32)) % np.uint64(width)).astype(np.int64)


def _hashes(terms) -> np.ndarray:
    return np.fromiter(map(crc32, terms), np.uint32)


def _block(ids: list[int], texts: list[bytes]) -> dict | None:
    """One row of the index; None if no text has terms."""
    counted = [(i, t, Counter(terms_of(t))) for i, t in zip(ids, texts)]
    counted = [(i, t, c) for i, t, c in counted if c]
    if not counted:
        return None
    hashes = _hashes(chain.from_iterable(c for *_, c in counted))
    counts = np.fromiter(chain.from_iterable(c.values() for *_, c in counted), np.int64)
    document = np.repeat(np.arange(len(counted)), [len(c) for *_, c in counted])
    reached = [counts >= least for least in LEVELS]
    width = BITS_PER_ENTRY * int(np.bincount(document, sum(reached)).max())
    bits = np.zeros((width, len(counted)), bool)
    for level, there in enumerate(reached):
        bits[_rows(hashes[there], level, width), document[there, None]] = True
    found_in = Counter(chain.from_iterable(c for *_, c in counted))
    return {"ids": [i for i, *_ in counted], "lengths": [c.total() for *_, c in counted], "slices": np.packbits(bits, axis=1).tobytes(),
            "terms": b" ".join(found_in), "found_in": list(found_in.values()), "texts": [t for _, t, _ in counted]}


def _index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int32()), "slices": pa.binary(), "terms": pa.binary(),
                        "found_in": pa.list_(pa.int32()), "texts": pa.list_(pa.binary())})
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        sizes = np.array([len(t.as_buffer()) for t in texts])
        order = np.argsort(sizes, kind="stable")
        # A new block begins with every full number of rows and of bytes.
        full = np.diff(np.arange(len(order)) // BLOCK_ROWS) + np.diff(np.cumsum(sizes[order]) // BLOCK_BYTES)
        for rows in np.split(order, np.flatnonzero(full) + 1):
            block = _block(ids.take(rows).to_pylist(), texts.take(rows).to_pylist())
            if block:
                yield pa.RecordBatch.from_pylist([block], schema)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index of all texts, written to the shared folder: one row for each block of documents.

    Texts that are null or have no terms are not in it.  Rows with a null id
    rank after all others.
    """
    rows = docs.select(F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(LAST_ID)), F.col(f"`{text_col}`").cast("binary").alias("text"))
    blocks = rows.where("text is not null").mapInArrow(_index_batches, INDEX)
    return stage(blocks, "word_index", **{"parquet.block.row.count.limit": GROUP_BLOCKS})


class Questions:
    """Weighted terms of some items, and their sums over any figures by term and document."""

    def __init__(self, items: Sequence[list[bytes]], found_in: dict[bytes, int], n_docs: int, n_terms: int):
        terms = sorted(found_in)
        self.number = {t: i for i, t in enumerate(terms)}
        self.hashes = _hashes(terms)
        self.weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found_in[t] + 1))) for t in terms], np.int64)
        self.items = [np.array(sorted({self.number[t] for t in item if t in self.number}), np.int64) for item in items]
        self.n_docs, self.n_terms = n_docs, n_terms

    def length_factors(self, lengths: np.ndarray) -> np.ndarray:
        """What a document's length does to its scores: 100 at the average, more for longer ones."""
        return 50 + 50 * lengths * self.n_docs // self.n_terms

    def sums(self, figures: np.ndarray) -> np.ndarray:
        """By item and document, the weighted sum of the figures of the item's terms."""
        return np.stack([self.weights[own] @ figures[own] for own in self.items])


def term_score(count, length_factor):
    """Score of a term of weight 1 by its count in a document, rounded down."""
    return 1_000_000_000 * count // (1000 * count + 20 * length_factor)


def score_bounds(questions: Questions, slices: bytes, lengths: np.ndarray) -> np.ndarray:
    """By item and document of a block, a number that the score doesn't exceed."""
    n = len(lengths)
    bitmaps = np.frombuffer(slices, np.uint8).reshape(-1, -(-n // 8))
    factors = questions.length_factors(lengths)
    bounds, below = np.zeros((len(questions.hashes), n)), 0
    for level in range(len(LEVELS)):
        # At the last level a count has no limit, and a term's score stays below a million.
        highest = term_score(LEVELS[level + 1] - 1, factors) if level + 1 < len(LEVELS) else 1_000_000
        rows = _rows(questions.hashes, level, len(bitmaps))
        present = reduce(np.bitwise_and, (bitmaps[rows[:, i]] for i in range(PROBES)))
        bounds += np.unpackbits(present, axis=1, count=n) * (highest - below).astype(float)
        below = highest
    return questions.sums(bounds)


def exact_scores(questions: Questions, texts: Sequence[bytes], lengths: np.ndarray) -> np.ndarray:
    """By item and text, its score."""
    counts = np.zeros((len(questions.hashes), len(texts)), np.int64)
    for at, text in enumerate(texts):
        found = Counter(filter(questions.number.__contains__, terms_of(text)))
        counts[[questions.number[t] for t in found], at] = list(found.values())
    return questions.sums(term_score(counts, questions.length_factors(lengths)))


def _search_blocks(questions: Questions, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best ``k`` documents of each item among the blocks of one task."""
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in questions.items]
    least = np.ones(len(best), np.int64)  # a lower score doesn't count any more
    for batch in batches:
        for row in range(batch.num_rows):
            ids, lengths = (batch.column(c)[row].values.to_numpy().astype(np.int64) for c in ("ids", "lengths"))
            bounds = score_bounds(questions, batch.column("slices")[row].as_py(), lengths)
            open_ = np.flatnonzero((bounds >= least[:, None]).any(axis=0))
            if not len(open_):
                continue
            scores = exact_scores(questions, batch.column("texts")[row].values.take(pa.array(open_)).to_pylist(), lengths[open_])
            for item in np.flatnonzero((scores >= least[:, None]).any(axis=1)):
                good = scores[item] >= least[item]
                s, i = np.append(best[item][0], scores[item][good]), np.append(best[item][1], ids[open_][good])
                first = np.lexsort((i, -s))[:k]
                best[item] = s[first], i[first]
                if len(first) == k:
                    least[item] = s[first[-1]]
    for item, (scores, ids) in enumerate(best):
        if len(ids):
            yield pa.RecordBatch.from_pydict({"item": np.full(len(ids), item, np.int32), "doc_id": ids, "score": scores})


def _documents_with(index: DataFrame, wanted: set[bytes]) -> dict[bytes, int]:
    """Number of documents that hold each of the wanted terms; terms in none are left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for terms, numbers in zip(batch.column("terms").to_pylist(), batch.column("found_in")):
                found.update({t: n for t, n in zip(terms.split(), numbers.values.to_numpy().tolist()) if t in wanted})
        yield pa.RecordBatch.from_pydict({"term": pa.array(list(found), pa.binary()), "n": pa.array(list(found.values()), pa.int64())})

    found = index.select("terms", "found_in").mapInArrow(count, "term binary, n long")
    return {bytes(r["term"]): r["n"] for r in found.groupBy("term").agg(F.sum("n").alias("n")).collect()}


def search(index: DataFrame, items: DataFrame, k: int = 50, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item, rank, doc_id, score``: the ``k`` documents with the highest scores above 0 for each item's text.

    A term counts by how few documents hold it and by how often the document
    does, allowing for the document's length; each term of an item counts once.
    Equal scores rank by the smaller id.  Repeated documents and items are
    ranked each for itself, as are items with null ids.  Items without known
    terms have no rows.

    Every document gets a bound for every item.  Items are taken in groups of
    about ``ITEMS_AT_ONCE``, so neither the driver nor a task holds all of
    them.
    """
    spark = index.sparkSession
    n_docs, n_terms = index.agg(F.sum(F.size("ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    items = items.select(F.col(f"`{item_col}`").alias("item"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    groups = items.count() // ITEMS_AT_ONCE + 1
    item_type = items.schema["item"].dataType
    result = T.StructType().add("item", item_type).add("rank", "integer").add("doc_id", "long").add("score", "long")
    found = [spark.createDataFrame([], result)]
    for group in range(groups if n_docs else 0):
        asked = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(groups)) == group).collect()
        terms = [terms_of(bytes(r["text"] or b"")) for r in asked]
        known = _documents_with(index, set(chain.from_iterable(terms)))
        if known:
            questions = Questions(terms, known, n_docs, n_terms)
            numbered = spark.createDataFrame([(n, r["item"]) for n, r in enumerate(asked)],
                                             T.StructType().add("number", "integer").add("item", item_type))
            found.append(_ranked(index, questions, k).join(F.broadcast(numbered), "number").select("item", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, found)


def _ranked(index: DataFrame, questions: Questions, k: int) -> DataFrame:
    """``number, rank, doc_id, score`` of the best documents for each item by its number."""
    blocks = index.select("ids", "lengths", "slices", "texts")
    best = blocks.mapInArrow(lambda batches: _search_blocks(questions, k, batches), "item int, doc_id long, score long")
    best_first = [F.col("score").desc(), "doc_id"]
    # Every task returns up to k rows, so they are ranked in groups before they meet.
    in_group = F.row_number().over(Window.partitionBy("item", F.pmod(F.xxhash64("doc_id"), F.lit(RANK_GROUPS))).orderBy(*best_first))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(*best_first))
    ranked = best.withColumn("rank", in_group).where(F.col("rank") <= k).withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias("number"), "rank", F.nullif("doc_id", F.lit(LAST_ID)).alias("doc_id"), "score")
