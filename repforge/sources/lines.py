"""Raw export lines: cleaning, separator detection and headerless splitting.

Downloaded report files are read as headerless, unquoted, all-text lines.
The rule is the same whether the lines come from text files on disk or from a
table of ``(file_id, line_no, line)``:

* line 1 loses a leading byte-order mark (U+FEFF); every line loses one
  trailing ``\\r``; lines empty after that are skipped;
* the separator is ``;`` for names ending in ``.csv`` (any case), else the most
  frequent of tab, ``;``, ``,`` and ``|`` in line 1 (ties in that order), and
  no separator (one field per line) if none occurs;
* quotes are plain characters and a header is just another row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Candidate separators in tie-break order.
SEPARATORS = ("\t", ";", ",", "|")

# MIME types of files that may be read as text.
TEXT_MIME_TYPES = ("text/csv", "text/plain", "text/tab-separated-values")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_line(line, line_no) -> Column:
    """Drop a leading U+FEFF on line 1 and one trailing carriage return."""
    s = _col(line)
    s = F.when(_col(line_no) == 1, F.regexp_replace(s, "^﻿", "")).otherwise(s)
    return F.regexp_replace(s, "\r\\z", "")


def _occurrences(s: Column, sep: str) -> Column:
    return F.length(s) - F.length(F.replace(s, F.lit(sep), F.lit("")))


def detect_separator(first_line, name) -> Column:
    """Separator of a file from its name and cleaned first line; NULL for none."""
    s = F.coalesce(_col(first_line), F.lit(""))
    counts = [_occurrences(s, sep) for sep in SEPARATORS]
    best = F.greatest(*counts)
    choice = None
    for sep, n in zip(SEPARATORS, counts):
        cond = (n == best) & (best > 0)
        choice = F.when(cond, F.lit(sep)) if choice is None else choice.when(cond, F.lit(sep))
    return F.when(F.lower(_col(name)).endswith(".csv"), F.lit(";")).otherwise(choice)


def split_fields(line, sep) -> Column:
    """Fields of a line split on a literal separator (kept empty fields); whole line if no separator."""
    s, p = _col(line), _col(sep)
    escaped = F.regexp_replace(p, r"([\\|^$.*+?()\[\]{}])", r"\\$1")
    return F.when(p.isNull(), F.array(s)).otherwise(F.split(s, escaped, -1))


def file_separators(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``file_id, sep`` for every listed file, from its name and first line.

    Reads only line 1 of each file (a filter the Parquet scan pushes down).
    """
    first = lines.where(F.col("line_no") == 1).select(
        "file_id", clean_line("line", "line_no").alias("_first")
    ).distinct()
    j = files.select("file_id", "name").join(first, "file_id", "left")
    return j.select("file_id", detect_separator("_first", "name").alias("sep"))


def split_file_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``file_id, line_no, fields, n_fields`` for every non-empty cleaned line of the files.

    The per-file separator table has one row per file; Spark broadcasts it when
    its measured size allows and otherwise falls back to a shuffle join.
    """
    seps = file_separators(files, lines)
    ln = lines.join(files.select("file_id"), "file_id", "left_semi").select(
        "file_id", "line_no", clean_line("line", "line_no").alias("_line")
    ).where(F.col("_line") != "")
    j = ln.join(seps, "file_id", "left")
    fields = split_fields(F.col("_line"), F.col("sep"))
    return j.select("file_id", "line_no", fields.alias("fields")).withColumn(
        "n_fields", F.size("fields").cast("int")
    )


def widen_fields(df: DataFrame, fields: str = "fields", keep=(), width: int | None = None, prefix: str = "V") -> DataFrame:
    """Spread an array column into ``V1..Vn``, ``n`` the largest field count; short rows pad with NULL."""
    if width is None:
        width = df.agg(F.max(F.size(fields))).first()[0] or 0
    return df.select(*keep, *[F.try_element_at(F.col(fields), F.lit(i)).alias(f"{prefix}{i}") for i in range(1, width + 1)])


def is_regex_match(name_col, pattern: str) -> Column:
    """Case-insensitive regex search anywhere in a name (globs are read as regexes)."""
    re.compile(pattern)
    return _col(name_col).rlike("(?iu)" + pattern)
