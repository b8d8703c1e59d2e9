"""Export folders: listings, file choice and delimited reads.

A listing is a DataFrame of file metadata.  It comes either from Spark's
``binaryFile`` source over a real folder (``list_folder``) or from a table
that records the export folder (``export_files``).  Choosing one file is a
``orderBy(...).limit(1)``, so only that file's metadata reaches the driver.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from repforge.functions.numbers import DECIMAL_PATTERN
from repforge.operators.fill import carry_latest
from repforge.operators.schema import cast_columns, unique_names
from repforge.session import fs_path, materialize, path_exists
from repforge.sinks.swaps import finish_swap, new_folder, swap_in
from repforge.sinks.tables import POLICIES, free_location
from repforge.sources.lines import TEXT_MIME_TYPES, detect_separator, is_regex_match, split_fields, widen_fields

log = logging.getLogger(__name__)



def _q(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


RULES = ("newest", "oldest", "first")


def list_folder(spark: SparkSession, root: str, pattern: str | None = None, recursive: bool = True) -> DataFrame:
    """Files under ``root``: ``path, name, modified_at, size_bytes``; optional name regex.

    File contents are never read: only the metadata columns of ``binaryFile``
    are selected.
    """
    df = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).load(root)
    df = df.select(
        "path",
        F.regexp_extract("path", r"([^/]*)$", 1).alias("name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
    )
    return df.where(is_regex_match("name", pattern)) if pattern else df


def filter_listing(listing: DataFrame, pattern: str, name_col: str = "name") -> DataFrame:
    """Rows of a listing whose name matches a case-insensitive regex anywhere."""
    return listing.where(is_regex_match(name_col, pattern))


def choose_file(
    listing: DataFrame,
    pattern: str | None = None,
    file_id=None,
    rule: str = "newest",
    id_col: str = "file_id",
    name_col: str = "name",
    time_col: str = "modified_at",
    path_col: str = "path",
    mime_col: str | None = "mime_type",
    allowed_mime: Sequence[str] = TEXT_MIME_TYPES,
) -> Row:
    """Pick one file: by id (wins over the pattern) or the newest/oldest/first match.

    Newest and oldest go by modification time, ties to the smaller path;
    first is the smallest path.  Fails when neither pattern nor id is given,
    when nothing matches, or when the file's MIME type is not text.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    if file_id is None and not pattern:
        raise ValueError("give a file pattern or a file id")
    if file_id is not None:
        cands = listing.where(F.col(id_col) == F.lit(file_id))
    else:
        cands = filter_listing(listing, pattern, name_col)
    order = {
        "newest": [F.col(time_col).desc(), F.col(path_col).asc()],
        "oldest": [F.col(time_col).asc(), F.col(path_col).asc()],
        "first": [F.col(path_col).asc()],
    }[rule if file_id is None else "first"]
    got = cands.orderBy(*order).limit(1).collect()
    if not got:
        raise FileNotFoundError(f"no file matches {pattern!r}" if file_id is None else f"no file with id {file_id}")
    row = got[0]
    if mime_col and mime_col in row.asDict() and row[mime_col] not in allowed_mime:
        raise ValueError(f"{row[path_col]} has MIME type {row[mime_col]!r}, not a text file")
    about = row.asDict()
    log.info("chosen file %s (id %s), created %s, modified %s, %s bytes, owner %s", row[name_col], about.get(id_col),
             about.get("created_at"), row[time_col], about.get("size_bytes"), about.get("owner"))
    return row


#: A whole number or decimal fraction between any two separators.
NUMBER_FIELD = r'(^|[\t;,|])[\s\u00a0"]*[+-]?[0-9]+([.,][0-9]+)?[\s\u00a0"]*([\t;,|]|\z)'


def _text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of text files, which end at line feeds only.

    ``_file, _start`` (of the split), ``_at`` (order within it), ``_line`` without
    its line feed, and path partitions.
    """
    raw = spark.read.option("lineSep", "\n").text([paths] if isinstance(paths, str) else list(paths))
    return raw.select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_at"), F.col("value").alias("_line"), *[c for c in raw.columns if c != "value"])


def _without_return(line: Column) -> Column:
    return F.regexp_replace(line, "\r\\z", "")


#: A record whose quotes all stand around whole fields.
_WELL_QUOTED = r'^(?:[^"]*+(?<![^\t;,|])"[^"]*+(?:""[^"]*+)*+"(?![^\t;,|\r]))*+[^"]*+\z'

#: A line that ends inside a field whose quotes began right after a separator.
_OPEN_FIELD = r'(?:^|[\t;,|])"[^"]*+(?:""[^"]*+)*+\z'


def _whole_records(lines: DataFrame) -> DataFrame:
    """Lines with those put together that a quoted line break divides.

    Whether a line begins inside quotes follows from the number of quotes
    before it.  They are counted in every split of a file first, so a file can be
    read by many tasks and a record may cross the border between two.  Files
    with other quotes than those around fields keep their lines as they are.
    """
    quotes = F.regexp_count("_line", F.lit('"'))
    counted = lines.groupBy("_file", "_start").agg(F.sum(quotes).alias("_quotes"), F.max(quotes % 2).alias("_odd"))
    counted = materialize(counted, "quote_counts")
    divided = counted.groupBy("_file").agg(F.sum("_quotes").alias("n"), F.max("_odd").alias("odd")).where("odd = 1 and n % 2 = 0").select("_file")
    if divided.isEmpty():
        return lines
    before = lambda c, *by: F.coalesce(F.sum(c).over(
        Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counted.join(divided, "_file", "left_semi").select("_file", "_start", before("_quotes", "_file", "_start").alias("_earlier"))
    inside = lines.join(starts, ["_file", "_start"]).withColumn("_before", F.col("_earlier") + before(quotes, "_file", "_start", "_at"))
    # Two stray quotes far apart would make one record of all between them, so such files are left out first.
    stray = (F.col("_before") % 2 == 0) & (quotes % 2 == 1) & ~F.col("_line").rlike(_OPEN_FIELD)
    inside = inside.join(materialize(inside.where(stray).select("_file").distinct(), "stray_quotes"), "_file", "left_anti")
    head = F.when(F.col("_before") % 2 == 0, F.struct("_start", "_at"))
    headed = carry_latest(inside.withColumn("_begins", head), "_begins", ["_file"], ["_start", "_at"], F.col("_start"), "_head")
    partitions = [c for c in lines.columns if not c.startswith("_")]
    parts = F.array_sort(F.collect_list(F.struct("_start", "_at", "_line")))
    records = headed.groupBy("_file", "_head", *partitions).agg(F.array_join(F.transform(parts, lambda p: p["_line"]), "\n").alias("_line")).select(
        "_file", "_head._start", "_head._at", "_line", *partitions)
    records = materialize(records, "quoted_records")
    other = records.where(~F.col("_line").rlike(_WELL_QUOTED)).select("_file").distinct()
    records = records.join(other, "_file", "left_anti")
    return lines.join(records.select("_file").distinct(), "_file", "left_anti").unionByName(records)


def _first_lines(lines: DataFrame) -> DataFrame:
    """``_file, _first_at, _first, _numbers``: each file's first line and whether later lines near it hold number fields."""
    head = lines.where("_start = 0 and _line <> ''").select("_file", "_at", "_line")
    first = head.groupBy("_file").agg(F.min("_at").alias("_first_at"), F.min_by("_line", "_at").alias("_first"))
    later = head.join(first.select("_file", "_first_at"), "_file").where("_at > _first_at").groupBy("_file").agg(
        F.bool_or(F.col("_line").rlike(NUMBER_FIELD)).alias("_numbers"))
    return first.join(later, "_file", "left").withColumn("_first", F.regexp_replace("_first", "^\ufeff", ""))


#: A separator outside of quotes, for lines whose quotes are balanced.
_OUTSIDE_QUOTES = r'(?=(?:[^"]*"[^"]*")*[^"]*\z)'


def _quoted_fields(line: Column, sep: Column) -> Column:
    """Fields of a line; a separator inside a quoted field doesn't split, and the quotes go."""
    balanced = F.regexp_count(line, F.lit('"')) % 2 == 0
    split = F.split(line, F.concat(F.lit("\\Q"), sep, F.lit("\\E"), F.when(balanced & line.contains('"'), _OUTSIDE_QUOTES).otherwise("")), -1)
    bare = lambda f: F.when(f.rlike('(?s)^".*"\\z'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)
    return F.when(sep.isNull(), F.array(line)).otherwise(F.transform(split, bare))


def _typed(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Columns of whole numbers, decimal numbers or ISO dates in their type; empty cells of these become null."""
    if not columns:
        return df
    kinds = {"bigint": r"^[+-]?[0-9]{1,18}\z", "double": DECIMAL_PATTERN, "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"}
    cell = {c: F.nullif(_q(c), F.lit("")) for c in columns}
    fits = lambda c, kind: cell[c].rlike(kinds[kind]) & cell[c].try_cast(kind).isNotNull()
    n = df.agg(*[F.count(cell[c]).alias(f"{i}") for i, c in enumerate(columns)],
               *[F.count_if(fits(c, k)).alias(f"{i}{k}") for i, c in enumerate(columns) for k in kinds]).first()
    found = {c: next((k for k in kinds if n[f"{i}"] and n[f"{i}{k}"] == n[f"{i}"]), None) for i, c in enumerate(columns)}
    return df.withColumns({c: cell[c].try_cast(kind) for c, kind in found.items() if kind})


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    sep: str | None = None,
    header: bool | None = None,
    infer_types: bool = True,
) -> DataFrame:
    """Read UTF-8 delimited text files, each by its own layout, into one table.

    A file's separator is the most frequent of tab, ``;``, ``,`` and ``|`` in
    its first line; that line is a header when none of its fields is a number
    while fields of later lines are, or when it is the only line.  Both can
    be fixed instead.  Columns are the names in the headers, and ``V<n>`` for
    fields without a name, so a row longer than its header loses nothing; they
    are ordered by their leftmost place, then by name.  Rows lacking a column
    have null there.  Types are detected over all rows.  Columns in folder
    names (``name=value``) come first.
    """
    lines = _whole_records(_text_lines(spark, paths)).withColumn("_line", _without_return(F.col("_line")))
    partitions = [c for c in lines.columns if not c.startswith("_")]
    files = _first_lines(lines)
    sep_col = F.lit(sep) if sep is not None else detect_separator("_first", F.lit(""))
    files = files.withColumn("_sep", sep_col)
    detected = ~F.col("_first").rlike(NUMBER_FIELD) & F.coalesce("_numbers", F.lit(True))
    has_header = F.lit(header) if header is not None else detected
    names = F.transform(_quoted_fields(F.col("_first"), F.col("_sep")), F.trim)
    named = lambda n, i: F.when((n == "") | (F.array_position("_raw", n) != i + 1), F.concat(n, F.lit("V"), i + 1)).otherwise(n)
    files = files.withColumn("_raw", F.when(has_header, names).otherwise(F.array().cast("array<string>"))).select(
        "_file", "_first_at", "_sep", F.transform("_raw", named).alias("_names"))
    files = materialize(files, "file_layouts")

    data = lines.where("_line <> ''").join(files, "_file").where((F.size("_names") == 0) | (F.col("_at") != F.col("_first_at")))
    line = F.when(F.col("_at") == F.col("_first_at"), F.regexp_replace("_line", "^\ufeff", "")).otherwise(F.col("_line"))
    data = data.withColumn("_fields", _quoted_fields(line, F.col("_sep")))
    more = F.greatest(F.size("_fields") - F.size("_names"), F.lit(0))
    unnamed = F.transform(F.slice(F.sequence(F.size("_names") + 1, F.size("_names") + more + 1), F.lit(1), more),
                          lambda i: F.concat(F.lit("V"), i))
    data = data.withColumn("_all", F.concat("_names", unnamed))
    places = data.select("_all").distinct().select(F.posexplode("_all").alias("pos", "name")).groupBy("name").agg(F.min("pos").alias("pos"))
    columns = [r["name"] for r in places.orderBy("pos", F.length("name"), "name").collect()]
    unique = unique_names([*partitions, *columns])[len(partitions):]
    cell = lambda name: F.get("_fields", F.nullif(F.array_position("_all", F.lit(name)), F.lit(0)).cast("int") - 1)
    table = data.select(*[_q(c) for c in partitions], *[cell(c).alias(u) for c, u in zip(columns, unique)])
    return _typed(table, unique) if infer_types else table


#: What the letters of a column-type string stand for; ``-`` and ``_`` leave a column out.
COLUMN_TYPES = {"c": "text", "l": "logic", "i": "int", "d": "double", "n": "num", "D": "date", "T": "timestamp"}


def apply_column_types(df: DataFrame, types: str = "c", keep: Sequence[str] = ()) -> DataFrame:
    """Cast or leave out the columns after ``keep`` by a string with one letter for each.

    A single letter holds for all.  Text stays exactly as it is; a value that
    doesn't fit its type becomes null.  An unknown letter or a wrong length
    raises an error before anything is read.
    """
    columns = [c for c in df.columns if c not in keep]
    letters = types * len(columns) if len(types) == 1 else types
    if len(letters) != len(columns) or set(letters) - {*COLUMN_TYPES, "-", "_"}:
        raise ValueError(f"column types {types!r} don't fit {len(columns)} columns")
    chosen = [(c, t) for c, t in zip(columns, letters) if t not in "-_"]
    groups = {group: [c for c, t in chosen if t == letter] for letter, group in COLUMN_TYPES.items() if letter not in "cT"}
    typed = cast_columns(df.select(*[_q(c) for c in keep], *[_q(c) for c, _ in chosen]), groups)
    return typed.withColumns({c: _q(c).try_cast("timestamp_ntz") for c, t in chosen if t == "T"})


def read_raw(spark: SparkSession, path: str, types: str | None = None, line_numbers: bool = False) -> DataFrame:
    """Read one export file from disk as headerless, unquoted text columns ``V1..Vn``.

    The rules are those of ``repforge.sources.lines``; short rows have nulls at
    the end and empty lines are skipped.  ``types`` may give one letter for
    each column, as in ``apply_column_types``.  ``line_numbers`` adds each row's
    line in the file, ``line_no``, in front.  Give it the ``path`` of the row
    that ``choose_file`` returns.
    """
    lines = _text_lines(spark, path).withColumn("_line", _without_return(F.col("_line")))
    first = lines.where("_start = 0").agg(F.min("_at").alias("at"), F.regexp_replace(F.min_by("_line", "_at"), "^\ufeff", "").alias("line")).first()
    keep = []
    if line_numbers:  # counted in every split of the file, after the lines of the splits before
        per_split = lines.groupBy("_start").agg(F.count("*").alias("_n"))
        earlier = per_split.select("_start", (F.sum("_n").over(Window.orderBy("_start")) - F.col("_n")).alias("_earlier"))
        in_split = F.row_number().over(Window.partitionBy("_start").orderBy("_at"))
        lines = lines.withColumn("_no", in_split).join(earlier, "_start").withColumn("line_no", (F.col("_earlier") + F.col("_no")).cast("int"))
        keep = ["line_no"]
    sep = F.lit(";") if path.lower().endswith(".csv") else detect_separator(F.lit(first["line"]).cast("string"), F.lit(""))
    line = F.when(F.col("_at") == first["at"], F.regexp_replace("_line", "^\ufeff", "")).otherwise(F.col("_line"))
    fields = lines.withColumn("_line", line).where("_line <> ''").select(*keep, split_fields(F.col("_line"), sep).alias("fields"))
    width = fields.agg(F.max(F.size("fields"))).first()[0] or 1
    table = widen_fields(fields, keep=keep, width=width)
    return apply_column_types(table, types, keep=keep) if types else table


def read_quoted(spark: SparkSession, paths: str | Sequence[str], sep: str = ";") -> DataFrame:
    """Read files whose text fields stand in quotes, all with one header, as text columns.

    Inside quotes everything belongs to the value, line breaks included, and a
    doubled quote stands for one.  An empty field without quotes is null.
    Files are read in splits of any size.
    """
    records = materialize(_whole_records(_text_lines(spark, paths)), "records")
    heads = materialize(records.groupBy("_file").agg(F.min(F.struct("_start", "_at", "_line")).alias("head")), "headers")
    headers = heads.select(_without_return(F.regexp_replace("head._line", "^\ufeff", "")).alias("line")).distinct().limit(2).collect()
    if len(headers) != 1:
        raise ValueError("the files have different headers" if headers else f"no records in {paths}")
    names = [name.strip('"') for name in headers[0]["line"].split(sep)]
    data = records.join(heads.select("_file", "head._start", "head._at"), ["_file", "_start", "_at"], "left_anti").where("_line <> ''")
    quoted = re.escape(sep)
    field = rf'{quoted}("[^"]*+(?:""[^"]*+)*+"|[^"{quoted}]*+)'
    fields = F.regexp_extract_all(F.concat(F.lit(sep), _without_return(F.col("_line"))), F.lit(field), F.lit(1))

    def value(i: int) -> Column:
        text = F.get("_fields", F.lit(i))
        inner = F.replace(F.substring(text, F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"'))
        return F.when(text.startswith('"'), inner).otherwise(F.nullif(text, F.lit("")))

    return data.withColumn("_fields", fields).select(*[value(i).alias(name) for i, name in enumerate(names)])


def fetch_file(spark: SparkSession, source: str, target: str, policy: str = "rename") -> str:
    """Copy a file byte for byte to ``target`` under a conflict policy; returns where the file to use lies.

    An existing target stays and the copy gets the time in its name
    (``rename``), is replaced (``overwrite``), stays and is used (``skip``), or
    raises an error (``error``).  The copy gets its name when it is complete.
    """
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}")
    finish_swap(spark, target)
    if path_exists(spark, target):
        if policy == "error":
            raise FileExistsError(f"{target} already exists")
        if policy == "skip":
            return target
        if policy == "rename":
            target = free_location(spark, target)
    (from_fs, old), (to_fs, new) = fs_path(spark, source), fs_path(spark, new_folder(target))
    jvm = spark.sparkContext._jvm
    jvm.org.apache.hadoop.fs.FileUtil.copy(from_fs, old, to_fs, new, False, spark.sparkContext._jsc.hadoopConfiguration())
    swap_in(spark, new.toString(), target)
    return target
