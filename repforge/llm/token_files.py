"""Token ids in compact files: Simple-8b words of 64 bits.

The top four bits of a word select how many ids it holds and how wide they
are; small ids share a word with many others.  An id too wide for any selector
is an escape: its word holds no value and the id stands in a list beside the
words.  Every ``BLOCK`` ids start a new word, and the positions of these words
are kept, so that blocks are coded side by side with vector operations and any
of them can be read alone.

A folder of token files is a Parquet table, so Spark commits, splits and finds
the files on any store.  Each row holds the ids of some whole documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repforge.llm.storage import stage
from repforge.llm.tokens import text_encoder

#: Ids in a word and bits for each, by selector; selector 0 is the escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK = 256
#: A row takes documents until it has so many ids.
ROW_IDS = 1 << 19

FILE_SCHEMA = ("part int, start long, doc_ids array<long>, lengths array<long>, "
               "words binary, escapes binary, block_words array<int>")


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``words, escapes, block_words`` of unsigned ids; ``block_words`` has the first word of each block."""
    n = -(-len(ids) // BLOCK) * BLOCK
    values = np.zeros(n, np.uint64)
    values[: len(ids)] = ids
    bits = np.frexp(values.astype(float))[1].astype(np.uint8).reshape(-1, BLOCK)
    selector = np.where(bits <= WIDTHS[-1], len(COUNTS) - 1, 0).astype(np.uint8)
    widest = bits.copy()  # of the next `count` ids, where the block has as many
    for count in range(2, COUNTS.max() + 1):
        widest = np.maximum(widest[:, :-1], bits[:, count - 1 :])
        if (code := np.flatnonzero(COUNTS == count)).size:
            fits = widest <= WIDTHS[code[0]]
            selector[:, : fits.shape[1]][fits] = code[0]
        if widest.min(initial=255) > WIDTHS[1:][COUNTS[1:] > count].max(initial=0):
            break
    counts = COUNTS[selector]
    starts = np.zeros(bits.shape, bool)
    rows, at = np.arange(len(bits)), np.zeros(len(bits), int)
    while len(rows):  # one more word of every block
        starts[rows, at] = True
        at = at + counts[rows, at]
        rows, at = rows[at < BLOCK], at[at < BLOCK]
    first, code = np.flatnonzero(starts), selector[starts]
    words = code.astype(np.uint64) << np.uint64(60)
    for j in range(COUNTS[code].max(initial=0)):
        more = (COUNTS[code] > j) & (code > 0)
        words[more] |= values[first[more] + j] << (j * WIDTHS[code[more]]).astype(np.uint64)
    per_block = starts.sum(axis=1)
    return words, values[first[code == 0]], np.cumsum(per_block) - per_block


def unpack_ids(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids of whole blocks, with the zeros that fill the last one."""
    code = (words >> np.uint64(60)).astype(int)
    counts, widths = COUNTS[code], WIDTHS[code].astype(np.uint64)
    first = np.cumsum(counts) - counts
    ids = np.zeros(counts.sum(), np.uint64)
    for j in range(counts.max(initial=0)):
        more = counts > j
        mask = (np.uint64(1) << widths[more]) - np.uint64(1)
        ids[first[more] + j] = (words[more] >> (np.uint64(j) * widths[more])) & mask
    ids[first[code == 0]] = escapes
    return ids


def _file_rows(batches: Iterator[pd.DataFrame], tokenizer_file: str, end_id: int) -> Iterator[pd.DataFrame]:
    """Encode the documents of one task and pack them, in the order in which they come."""
    encoder, end = text_encoder(tokenizer_file), end_id.to_bytes(4, "little")
    part, start, held = TaskContext.get().partitionId(), 0, 0
    doc_ids: list[int | None] = []
    lengths: list[int] = []
    data: list[bytes] = []

    def row() -> pd.DataFrame:
        words, escapes, block_words = pack_ids(np.frombuffer(b"".join(data), "<u4"))
        return pd.DataFrame({"part": [part], "start": [start], "doc_ids": [doc_ids], "lengths": [lengths],
                             "words": [words.astype("<u8").tobytes()], "escapes": [escapes.astype("<u8").tobytes()],
                             "block_words": [block_words]})

    for batch in batches:
        for doc_id, text in zip(batch["id"].tolist(), batch["text"]):
            data.append(encoder.encode(text) + end)
            doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
            lengths.append(len(data[-1]) // 4)
            held += lengths[-1]
            if held >= ROW_IDS:
                yield row()
                start, held = start + held, 0
                doc_ids, lengths, data = [], [], []
    if doc_ids:
        yield row()


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts and write their ids to the new folder ``path`` in ascending order of id.

    ``end_id`` follows the ids of every document; null and empty texts have it
    alone.  Null ids come first, repeated rows stay.  Texts are sorted before
    they are encoded: they take less room than ids in the one shuffle.
    """
    ordered = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInPandas(lambda batches: _file_rows(batches, tokenizer_file, end_id), FILE_SCHEMA).write.option(
        "compression", "none").parquet(path)


def _documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            ids = unpack_ids(np.frombuffer(row.words, "<u8"), np.frombuffer(row.escapes, "<u8")).astype("<u4")
            ends = np.cumsum(row.lengths)
            starts = ends - row.lengths
            yield pd.DataFrame({"part": row.part, "doc_id": pd.array(row.doc_ids, "Int64"), "start": row.start + starts,
                                "n_tokens": row.lengths, "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends)]})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in a folder of token files.

    ``start`` counts the ids of all documents before it; ``ids`` are packed as
    little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    totals = files.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")  # one row for each file
    parts = stage(totals.groupBy("part").agg(F.sum("n").alias("n")).select("part", before.alias("_before")), "file_starts")
    docs = files.mapInPandas(_documents, "part int, doc_id long, start long, n_tokens long, ids binary")
    return docs.join(parts, "part").select("doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids")
