"""The corpus operators applied to the tables of a data folder, each over all of its rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repforge.llm import (
    byte_bpe,
    centroids,
    hash_forest,
    imatch,
    lexical_search,
    line_dedup,
    mixing,
    neighbours,
    packing,
    page_text,
    quality,
    sharding,
    simhash,
    token_files,
    tokens,
    url_templates,
)
from repforge.llm.storage import stage
from repforge.session import new_location


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates of every document: ``doc_id, fingerprint, component_id``."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from every document because ten or more share them, and a digest of the kept text."""
    kept = line_dedup.drop_common_lines(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


GOOD_FROM = 0.3
"""Documents with at least this probability of being good are taken as good."""


def held_out(doc_id: Column) -> Column:
    """One in five documents, by the CRC-32 of its id, is kept out of every model."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """The quality classifier, fitted on the labelled documents that are not held out."""
    return quality.fit_quality(docs, _table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good text: ``doc_id, held_out, score, predicted``."""
    docs = _table(spark, data_dir, "documents")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality_model(spark, docs, data_dir).score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


SEQUENCE_TOKENS = 2048
PACKING_END_ID = 0


def _tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Place of every document, or of its pieces of 2,048 tokens, in as few training sequences as possible."""
    ids = tokens.encode(F.col("text"), _tokenizer("byte_bpe_50k.json"), PACKING_END_ID)
    encoded = docs.select("doc_id", ids.alias("ids"))
    pieces = encoded.select("doc_id", F.posexplode(packing.cut(F.col("ids"), SEQUENCE_TOKENS)).alias("piece", "p"))
    digests = pieces.select("doc_id", "piece", "p.start", "p.length", F.crc32("p.ids").alias("ids_crc32"))
    return packing.pack(digests, capacity=SEQUENCE_TOKENS)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``pack_documents`` over all documents."""
    return pack_documents(_table(spark, data_dir, "documents"))


FILES_END_ID = 1


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into token files, then list what the files hold for each document."""
    path = new_location(spark, "token_files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, _tokenizer("word_bpe_49k.json"), FILES_END_ID)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with a byte-level BPE and decode it again, with digests of both."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = _table(spark, data_dir, "documents").select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    decoded = encoded.withColumn("decoded", byte_bpe.decode(F.col("ids"), ranks))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


SHARDS = 24


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document and its place there, for 24 shards of nearly equal bytes."""
    placed = sharding.shard(_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS)
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", F.col("position").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


URL_RULES = {"org/": True, "example.org/es/": False, "example.org/en/1": False, "com/fr/": True, "com/de/": False}
"""Hosts with path prefixes, subdomains included, and whether their pages are allowed."""


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL of each page is allowed, by rule or by the share of good text under the template of its path."""
    model = quality_model(spark, _table(spark, data_dir, "documents"), data_dir)
    pages = _table(spark, data_dir, "pages").select("page_id", "url", page_text.page_text(F.col("html")).alias("text"))
    good = F.when(F.col("text").isNotNull(), model.score(F.col("text")) >= GOOD_FROM)
    labelled = stage(pages.select("page_id", "url", good.alias("good")), "page_labels")
    judged = url_templates.judge_urls(labelled, URL_RULES, label_col="good")
    return judged.select("page_id", "host", "path", "rule", "verdict", "template", "purity")


def edited_text(text: Column, other: Column) -> Column:
    """A text with its second half replaced by as many first characters of another text, or all it has."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(other, F.lit(1), half))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how like it those of its edited text and of the next document are.

    The edited text ends with the beginning of the next document in descending order of id.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = imatch.lexicon(docs)
    paired = neighbours.with_next(docs, "doc_id", {"next_text": "text"})
    edited = paired.withColumn("edited", edited_text(F.col("text"), F.coalesce("next_text", F.lit(""))))
    prints = imatch.with_fingerprint(edited, words, "text", "own")
    prints = imatch.with_fingerprint(prints, words, "edited", "of_edited")
    prints = stage(prints.select("doc_id", F.length("text").cast("long").alias("n_chars"),
                                 F.sha2("edited", 256).alias("edited_sha256"), "own", "of_edited"), "fingerprints")
    compared = neighbours.with_next(prints, "doc_id", {"of_next": "own"})
    return compared.select(
        "doc_id", "n_chars", "edited_sha256", imatch.as_text(F.col("own")).alias("fingerprint"),
        imatch.as_text(F.col("of_edited")).alias("edited_fingerprint"),
        imatch.likeness(F.col("own"), F.col("of_edited")).alias("near_edited"),
        F.coalesce(imatch.likeness(F.col("own"), F.col("of_next")), F.lit(0.0)).alias("near_next"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one: ``query_id, rank, vec_id, score``."""
    return hash_forest.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One of eight clusters for every embedding, with distances in whole numbers."""
    return centroids.cluster(_table(spark, data_dir, "embeddings")).drop("centroid")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document, beside its source's target."""
    mixed = mixing.mix(_table(spark, data_dir, "documents"))
    same = F.col("source").eqNullSafe(F.col("_source"))
    return mixed.documents.join(mixed.sources.withColumnRenamed("source", "_source"), same).select(
        "doc_id", "size", "source_size", "target", "taken")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with the words of each benchmark item: ``item_id, rank, doc_id, score``."""
    index = lexical_search.build_index(_table(spark, data_dir, "documents"))
    return lexical_search.search(index, _table(spark, data_dir, "benchmark")).withColumnRenamed("item", "item_id")
