"""From raw documents to packed training sequences, stage by stage.

Every stage works on what the one before kept, as written to the shared
folder, so a lost executor costs at most one stage's tasks.  Columns that
``documents`` has beside id and text pass through unchanged, whatever their
names.  An empty table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repforge.llm import line_dedup, queries, simhash
from repforge.llm.storage import stage


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects.

    Null and empty texts get the score of a text that fits good and bad ones
    alike.  Repeated rows are judged alike, and rows with a null id by their text.
    """
    model = queries.quality_model(spark, docs, data_dir)
    return docs.where(model.score(F.col("text")) >= queries.GOOD_FROM)


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that many documents share out of every text.

    All rows stay, also those whose text becomes empty; null texts come back
    empty.  Each repeated row counts as a document.
    """
    kept = line_dedup.drop_common_lines(docs, counts=False)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.

    Of repeated rows one stays, and one of all texts without words.  A row
    with a null id stays only if its group has no other.
    """
    return simhash.keep_one_of_each(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents and pack their tokens into training sequences.

    An empty text is its end token alone.
    """
    return queries.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_common_lines),
    ("near-duplicates", keep_one_near_duplicate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns what the last one returns."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
