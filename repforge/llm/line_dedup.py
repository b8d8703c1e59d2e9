"""Drop lines that many documents share, such as licence headers, menus and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repforge.llm.storage import stage

MIN_DOCUMENTS = 10
MIN_CODE_POINTS = 1

ASCII_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What makes two lines the same: A-Z in lower case, ASCII white space stripped at both ends."""
    return F.translate(F.btrim(line, F.lit(ASCII_SPACE)), UPPER, LOWER)


def _key_hash(key: Column) -> Column:
    """128 bits of a line's key; null for keys shorter than the minimum."""
    return F.when(F.length(key) >= MIN_CODE_POINTS, F.struct(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")))


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_documents: int = MIN_DOCUMENTS, counts: bool = True) -> DataFrame:
    """``docs`` without the lines found in ``min_documents`` documents or more.

    The text column keeps its other lines, joined by ``\\n`` in their order;
    ``n_lines`` and ``n_dropped`` count the lines before and those dropped, and
    replace columns with these names; without ``counts`` no column is added or
    replaced.
    Blank lines always stay.  A null text is one empty line and comes back as
    an empty text; a text that loses all its lines becomes empty too.
    Every row counts as a document and is returned, repeated rows included.

    Only positions and hashes of lines are shuffled to be counted and matched.
    Each document counts a line once before the shuffle and counts are summed
    in every task first, so a line that all documents share costs no more
    than another.
    """
    source = docs.withColumns({
        text_col: F.coalesce(F.col(f"`{text_col}`"), F.lit("")),
        "_doc": F.struct(F.col(f"`{id_col}`").alias("id"), F.xxhash64(F.col(f"`{text_col}`")).alias("text")),
    })
    lines = F.split(F.col(f"`{text_col}`"), "\n", -1)
    hashed = source.select("_doc", F.transform(F.transform(lines, line_key), _key_hash).alias("keys"))
    found = hashed.select(F.explode_outer(F.array_distinct("keys")).alias("key")).where("key is not null")
    # As a table of its own, Spark knows its size and can split a line that very many documents have.
    common = stage(found.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents), "common_lines")
    places = hashed.select("_doc", F.posexplode_outer("keys").alias("pos", "key")).where("key is not null")
    dropped = places.join(common, "key", "left_semi").groupBy("_doc").agg(F.collect_set("pos").alias("_dropped"))
    # The split lines stay a column of their own: both uses below must not split the text again.
    split = source.join(dropped, "_doc", "left").withColumn("_lines", lines)
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_dropped"))
    kept_text = F.array_join(F.transform(kept, lambda i: F.col("_lines")[i]), "\n")
    new = {text_col: F.when(F.col("_dropped").isNull(), F.col(f"`{text_col}`")).otherwise(kept_text)}
    if counts:
        new |= {"n_lines": F.size("_lines").cast("long"), "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long")}
    return split.withColumns(new).drop("_doc", "_lines", "_dropped")
