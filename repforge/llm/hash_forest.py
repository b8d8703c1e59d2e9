"""Nearest neighbours by largest inner product with a forest of hash prefixes.

Each tree gives a vector a long string of bits, one for each random plane, and
keeps the strings in a sorted array.  Vectors that share a prefix with a query
then lie next to each other.  A search starts at the longest prefixes in all
trees and shortens them together, bit by bit, until they hold enough vectors,
but at least as many different ones as are asked for; these are compared with
the query exactly.

The table is cut into parts of ``PART_ROWS`` rows with a forest each, and the
queries visit every part in blocks.  So tasks and memory have a fixed size and
a vector that comes very often spreads over all parts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES = 16
BITS = 32
PART_ROWS = 8192
BLOCK_QUERIES = 8192
SEED = 7

#: Prefixes are short enough when they hold this many entries for each vector of a part, counted over all trees.
#: The smallest that finds ``SAMPLE_RECALL`` of the neighbours within a sample is taken.
REACHES = (1 / 64, 1 / 32, 1 / 16, 1 / 8, 1 / 4, 1 / 2, 1.0, 1.5, 2.0, 3.0)
SAMPLE_RECALL = 0.95
SAMPLE_QUERIES = 100

RESULT = "query_id long, vec_id long, score double"


class PrefixForest:
    """Sorted hash strings of some vectors, and the vectors themselves."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        lengths = np.einsum("ij,ij->i", vectors, vectors)
        # One more dimension makes all vectors equally long, so the largest inner product has the smallest angle.
        rest = np.sqrt(np.maximum(lengths.max(initial=0.0) - lengths, 0.0))
        self.planes = np.random.default_rng(SEED).normal(size=(TREES, BITS, vectors.shape[1] + 1))
        strings = self._strings(np.column_stack([vectors, rest]))
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        """Hash strings by tree and vector, the first bit the highest."""
        bits = np.einsum("nd,tbd->tnb", vectors, self.planes, optimize=True) > 0
        return bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))

    def ranges(self, queries: np.ndarray, reach: float, least: int) -> tuple[np.ndarray, np.ndarray]:
        """For each tree and query, the part of the sorted array under the common prefix length.

        One tree at least holds ``least`` vectors there, or all of them.
        """
        strings = self._strings(np.column_stack([queries, np.zeros(len(queries))]))
        first, last = np.zeros_like(strings), np.zeros_like(strings)
        open_ = np.arange(len(queries))
        for dropped in range(BITS + 1):
            low = strings[:, open_] >> dropped << dropped
            first[:, open_] = [np.searchsorted(s, x) for s, x in zip(self.sorted, low)]
            last[:, open_] = [np.searchsorted(s, x) for s, x in zip(self.sorted, low + (1 << dropped))]
            held = last[:, open_] - first[:, open_]
            few = held.max(axis=0) < min(least, len(self.vectors))
            open_ = open_[few | (held.sum(axis=0) < reach * len(self.vectors))]
            if not len(open_):
                break
        return first, last

    def candidates(self, queries: np.ndarray, reach: float, least: int):
        """For each query in turn, which of the vectors were found."""
        first, last = self.ranges(queries, reach, least)
        for q in range(len(queries)):
            found = np.zeros(len(self.vectors), bool)
            for order, a, b in zip(self.order, first[:, q], last[:, q]):
                found[order[a:b]] = True
            yield found


def _search_part(rows: pd.DataFrame, queries: pd.DataFrame, k: int, reach: float) -> pd.DataFrame:
    """The ``k`` best rows of one part for each query of a block."""
    out = [(np.array([], int),) * 2 + (np.array([], float),)]
    if len(rows) and len(queries):
        ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["vector"]).astype(float)
        query_ids, wanted = queries["vec_id"].to_numpy(), np.stack(queries["vector"]).astype(float)
        # Copies of a vector are found together, so that a group of them doesn't end a search early.
        different, number = np.unique(vectors, axis=0, return_inverse=True)
        for q, near in enumerate(PrefixForest(different).candidates(wanted, reach, k + 1)):
            found = np.flatnonzero(near[number] & (ids != query_ids[q]))
            scores = vectors[found] @ wanted[q]
            if len(found) > k:  # all that tie with the k-th best stay in the race
                near = scores >= np.partition(scores, -k)[-k]
                found, scores = found[near], scores[near]
            best = np.lexsort((ids[found], -scores))[:k]
            out.append((np.full(len(best), query_ids[q]), ids[found[best]], scores[best]))
    return pd.DataFrame({c: np.concatenate(x) for c, x in zip(("query_id", "vec_id", "score"), zip(*out))})


def fit_reach(vectors: np.ndarray, k: int) -> float:
    """The smallest of ``REACHES`` that finds enough of the exact neighbours within a sample."""
    if len(vectors) <= k:
        return REACHES[-1]
    forest, queries = PrefixForest(vectors), vectors[:SAMPLE_QUERIES]
    scores = queries @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    exact = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    for reach in REACHES:
        recall = [found[e].mean() for e, found in zip(exact, forest.candidates(queries, reach, k + 1))]
        if np.mean(recall) >= SAMPLE_RECALL:
            return reach
    return REACHES[-1]


def _usable(vector: Column) -> Column:
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(table: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the largest inner product for each query row.

    All rows but those with the query's own id are candidates.  The score is
    the inner product in double precision; equal scores rank by the smaller
    id.  Vectors that are null or zero, or hold null or non-finite numbers,
    take no part, nor do rows without id; only vectors of equal length are
    compared.  How far prefixes are shortened is fitted on at most
    ``PART_ROWS`` rows; every row is in the index.
    """
    vector = F.col(f"`{vector_col}`")
    rows = table.where(_usable(vector) & F.col(f"`{id_col}`").isNotNull()).select(
        F.col(f"`{id_col}`").cast("long").alias("vec_id"), vector.cast("array<double>").alias("vector"),
        F.size(vector).alias("size"), is_query.alias("is_query"))
    total = rows.count()
    parts, blocks = -(-total // PART_ROWS) or 1, -(-rows.where("is_query").count() // BLOCK_QUERIES) or 1
    number = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n)).cast("int")
    sample = rows.where(number(parts, 1) == 0).select("size", "vector").limit(PART_ROWS).toPandas()
    usual = sample[sample["size"] == sample["size"].mode().max()]["vector"] if len(sample) else []
    reach = fit_reach(np.stack(usual), k) if len(usual) else REACHES[-1]

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = rows.select("size", number(parts, 1).alias("part"), every(blocks).alias("block"), "vec_id", "vector")
    queries = rows.where("is_query").select("size", every(parts).alias("part"), number(blocks, 2).alias("block"), "vec_id", "vector")
    cell = ["size", "part", "block"]
    found = index.groupBy(*cell).cogroup(queries.groupBy(*cell)).applyInPandas(
        lambda part, block: _search_part(part, block, k, reach), RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
