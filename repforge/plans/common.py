"""Shared pieces of the reporting jobs: table access and ad-report typing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repforge.functions.dates import parse_report_date
from repforge.functions.numbers import parse_int, parse_rounded_int

# Ad-report columns landed as integer text.
AD_COUNT_COLUMNS = ("impressions", "clicks", "conversions")

# Columns identifying one exported report line; rows equal in them are copies.
LINE_KEY = ("file_id", "line_no")

DAY_MICROS = 86_400_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def type_ad_rows(df: DataFrame) -> DataFrame:
    """Type landed ad-report text: dates, integer counts and rounded cost.

    ``report_date`` becomes a date (a ``Y-m-d`` or ``Y/m/d`` prefix, else NULL);
    impressions, clicks and conversions are read with ``parse_int``; cost with
    ``parse_rounded_int``.  Column names and order are kept.
    """
    typed = {"report_date": parse_report_date("report_date"), "cost": parse_rounded_int("cost")}
    typed.update({c: parse_int(c) for c in AD_COUNT_COLUMNS})
    return df.withColumns({k: v for k, v in typed.items() if k in df.columns})


def ad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``ad_stats`` table with typed columns."""
    return type_ad_rows(read_table(spark, data_dir, "ad_stats"))


def unique_lines(df: DataFrame) -> DataFrame:
    """One row per exported line: copies of a ``file_id, line_no`` counted once."""
    return df.dropDuplicates(list(LINE_KEY))


def unique_ad_rows(spark: SparkSession, data_dir: str, columns, lines: DataFrame | None = None) -> DataFrame:
    """Typed ad rows, one per exported line, with the line key and ``columns``.

    Copies of a line are identical as landed text, so a ``distinct`` over the
    needed columns keeps exactly one row per ``(file_id, line_no)``; it is a
    hash aggregate that combines map-side.  Typing runs after the shuffle, on
    fewer rows and in as many tasks as the shuffle has, whatever the input split.
    ``lines`` holds such rows already, with all columns, and saves all of this.
    """
    cols = list(dict.fromkeys([*LINE_KEY, *columns]))
    if lines is not None:
        return lines.select(*cols)
    return type_ad_rows(read_table(spark, data_dir, "ad_stats").select(*cols).distinct())


def is_answered(status) -> F.Column:
    """Call status ``answered``, trimmed and ignoring case."""
    s = F.col(status) if isinstance(status, str) else status
    return F.lower(F.trim(s)) == F.lit("answered")


# DuckDB expressions that state the same typing in SQL, for the equivalent SQL kept beside each job.
def duck_date(c: str) -> str:
    pat = "'^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})'"
    ok = f"(regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') OR regexp_matches({c}, '^[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}'))"
    parts = " || '-' || ".join(f"regexp_extract({c}, {pat}, {i})" for i in (1, 2, 3))
    return f"(CASE WHEN {ok} THEN CAST(try_strptime({parts}, '%Y-%m-%d') AS DATE) END)"


_DEC = r"'^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$'"


def _duck_int32(d: str) -> str:
    return f"(CASE WHEN {d} >= -2147483648 AND {d} < 2147483648 THEN CAST({d} AS INTEGER) END)"


def duck_int(c: str) -> str:
    s = f"trim(regexp_replace({c}, '[^\\x00-\\x7F]', '', 'g'), ' ')"
    d = f"(CASE WHEN regexp_matches({s}, {_DEC}) THEN trunc(CAST({s} AS DOUBLE)) END)"
    return _duck_int32(d)


def duck_rounded_int(c: str) -> str:
    s = f"regexp_replace(replace(regexp_replace({c}, '\\s+', '', 'g'), ',', '.'), '[^\\x00-\\x7F]', '', 'g')"
    d = f"(CASE WHEN regexp_matches({s}, {_DEC}) THEN round_even(CAST({s} AS DOUBLE), 0) END)"
    return _duck_int32(d)


# White space that trimming removes: ASCII, no-break and other Unicode spaces.
DUCK_SPACES = r"E' \t\n\x0b\f\r\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000'"


def duck_phone(c: str) -> str:
    return f"right(regexp_replace({c}, '[+\\s\\pZ()-]', '', 'g'), 10)"


TYPED_AD_STATS_SQL = f"""
SELECT file_id, line_no, project_id, account, campaign_id, campaign_name, ad_group,
       {duck_date('report_date')} AS report_date, device, utm_source, utm_medium,
       {duck_int('impressions')} AS impressions, {duck_int('clicks')} AS clicks,
       {duck_rounded_int('cost')} AS cost, {duck_int('conversions')} AS conversions, loaded_at
FROM ad_stats
"""

UNIQUE_AD_LINES_SQL = f"""
SELECT * FROM ({TYPED_AD_STATS_SQL}) t
QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY loaded_at) = 1
"""
