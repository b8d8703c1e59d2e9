"""Warehouse loading jobs for the landed ad-report rows.

Every job writes through ``repforge.sinks.tables`` (one Spark job per load,
truncate applied once) and returns the target table read back, which is what
a downstream reader sees after the load.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repforge.operators.latest import latest_per_key, upsert_latest
from repforge.plans.common import AD_COUNT_COLUMNS, ad_rows, read_table, type_ad_rows
from repforge.session import has_data, new_location
from repforge.sinks.swaps import finish_swap, replaced_copies
from repforge.sinks.tables import (
    DEFAULT_MAX_SIZE_MB,
    chunk_plan,
    ensure_not_empty,
    load_and_report,
    load_chunked,
    load_partitioned,
    load_report,
    load_table,
    read_loaded,
    replace_partitions,
    write_with_policy,
)

# Valid report days of the validation rule.
VALID_FROM = _dt.date(2023, 1, 1)
VALID_TO = _dt.date(2025, 1, 1)

# Merge key and version order of the latest-row table of ad lines.
LATEST_KEY = ("campaign_id", "ad_group", "report_date", "device", "utm_source", "utm_medium")
LATEST_ORDER = ("loaded_at", "file_id", "line_no")


def ad_export_warehouse_load(
    spark: SparkSession, data_dir: str, target: str | None = None, mode: str = "truncate"
) -> DataFrame:
    """Type the landed ad rows and load them into a table partitioned by report day.

    Repeated rows stay; NULL dates get their own partition; empty input
    fails before anything is written.  Returns the table after the load; the
    rows of every piece that this load wrote are reported beside it.
    """
    target = target or new_location(spark, "ad_stats_typed")
    typed = ad_rows(spark, data_dir)
    return load_and_report(typed, target, mode=mode, partition_by=["report_date"])[0]


def ad_load_chunk_plan(
    spark: SparkSession, data_dir: str, max_size: float = DEFAULT_MAX_SIZE_MB, max_load: float = 10
) -> DataFrame:
    """Size of the landed ad rows as text and the piece split it calls for."""
    return chunk_plan(read_table(spark, data_dir, "ad_stats"), max_size, max_load)


def ad_load_report(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the typed ad rows in size-bounded pieces and report rows per piece."""
    target = target or new_location(spark, "ad_stats_chunked")
    raw = read_table(spark, data_dir, "ad_stats")
    plan = chunk_plan(raw).first()
    typed = ad_rows(spark, data_dir)
    ensure_not_empty(typed)
    load_table(typed, target, mode="truncate", max_records_per_file=int(plan["rows_per_piece"]), check_empty=False)
    return load_report(spark, target, total_rows=int(plan["total_rows"]))


def restartable_day_load(spark: SparkSession, typed: DataFrame, target: str) -> DataFrame:
    """Truncate load by report day that can be stopped and re-run any number of times.

    The whole load is one Spark write: files become visible only at job
    commit and the truncate replaces the table in the same job, so the run
    that finishes leaves exactly one clean copy of the input, with nothing
    of the older table left.
    """
    return load_partitioned(typed, target, "report_date", "DAY", mode="truncate")


def partitioned_load_restart(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Run the restartable day-partitioned truncate load of the typed ad rows into ``target``."""
    return restartable_day_load(spark, ad_rows(spark, data_dir), target)


def project_table_with_policy(
    spark: SparkSession, data_dir: str, target: str, policy: str = "rename"
) -> DataFrame:
    """Write the projects table to ``target`` under a conflict policy; one report row."""
    return write_with_policy(read_table(spark, data_dir, "projects"), target, policy)


def validate_ad_rows(typed: DataFrame, raw: DataFrame | None = None) -> DataFrame:
    """Add ``reason``: the first failed check of a typed ad row, NULL when clean.

    Checks in order: ``bad_date`` (NULL or outside 2023-01-01..2025-01-01),
    ``bad_number`` (a count or cost that did not parse although its text was
    not blank), ``negative`` counts, ``clicks_over_impressions``.  ``raw``
    holds the landed text under the same names prefixed with ``_raw_``.
    """
    numbers = [*AD_COUNT_COLUMNS, "cost"]
    unparsed = None
    for c in numbers:
        bad = F.col(c).isNull() & F.col(f"_raw_{c}").isNotNull() & (F.trim(F.col(f"_raw_{c}")) != "")
        unparsed = bad if unparsed is None else (unparsed | bad)
    negative = (F.col("impressions") < 0) | (F.col("clicks") < 0) | (F.col("conversions") < 0)
    d = F.col("report_date")
    reason = (
        F.when(d.isNull() | (d < F.lit(VALID_FROM)) | (d > F.lit(VALID_TO)), F.lit("bad_date"))
        .when(unparsed, F.lit("bad_number"))
        .when(negative, F.lit("negative"))
        .when(F.col("clicks") > F.col("impressions"), F.lit("clicks_over_impressions"))
    )
    return typed.withColumn("reason", reason)


def ad_stats_validation_quarantine(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Split typed ad rows into a clean table and a quarantine carrying the reason.

    Both tables are written by one job in one pass over the input, as the
    two partitions of ``target``: ``<target>/outcome=clean`` holds the clean
    rows and ``<target>/outcome=quarantine`` the rows with a reason.  The
    result stacks them back, one row per input row.
    """
    target = target or new_location(spark, "ad_stats_checked")
    raw = read_table(spark, data_dir, "ad_stats")
    numbers = [*AD_COUNT_COLUMNS, "cost"]
    withraw = raw.select("*", *[F.col(c).alias(f"_raw_{c}") for c in numbers])
    checked = validate_ad_rows(type_ad_rows(withraw)).select(
        "file_id", "line_no", "report_date", "impressions", "clicks", "conversions", "cost", "reason"
    )
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    load_table(checked.withColumn("outcome", outcome), target, mode="truncate", partition_by=["outcome"],
               check_empty=False)
    return spark.read.schema(checked.schema).parquet(target).select(*checked.columns)


def clean_table(spark: SparkSession, target: str) -> DataFrame:
    """The clean rows written by ``ad_stats_validation_quarantine``."""
    return spark.read.parquet(f"{target}/outcome=clean")


def quarantine_table(spark: SparkSession, target: str) -> DataFrame:
    """The quarantined rows, with their reason, written by ``ad_stats_validation_quarantine``."""
    return spark.read.parquet(f"{target}/outcome=quarantine")


def _merge_days(
    spark: SparkSession, updates: DataFrame, target: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame]
) -> DataFrame:
    """Merge rows into a table partitioned by report day; only the days that ``updates`` name are read and written.

    ``merge`` takes the current rows of those days (None for a new table) and
    the updates.  Returns the table.
    """
    finish_swap(spark, target)
    if not has_data(spark, target):
        load_table(merge(None, updates), target, mode="truncate", partition_by=["report_date"], check_empty=False)
        return read_loaded(spark, target, updates)
    days = [r["report_date"] for r in updates.select("report_date").distinct().collect()]
    if days:
        touched = F.col("report_date").isin([d for d in days if d is not None])
        if None in days:
            touched = touched | F.col("report_date").isNull()
        current = read_loaded(spark, target, updates).where(touched)
        replace_partitions(merge(current, updates), target, "report_date")
    return read_loaded(spark, target, updates)


def merge_latest_ad_rows(spark: SparkSession, updates: DataFrame, target: str) -> DataFrame:
    """Upsert typed ad rows into the latest-version table at ``target``.

    Per merge key the row with the greatest ``(loaded_at, file_id, line_no)``
    wins, so merging the same rows again changes nothing and any split or
    order of the updates gives the same table.  The table is partitioned by
    report day and only the days that the updates name are read and written.
    """
    def merge(current: DataFrame | None, upd: DataFrame) -> DataFrame:
        if current is None:
            return latest_per_key(upd, LATEST_KEY, [F.col(o) for o in LATEST_ORDER])
        return upsert_latest(current, upd, LATEST_KEY, LATEST_ORDER)

    cols = [*LATEST_KEY, *[c for c in updates.columns if c not in LATEST_KEY]]
    return _merge_days(spark, updates.select(*cols), target, merge)


def merge_ad_lines(spark: SparkSession, landed: DataFrame, target: str) -> DataFrame:
    """Add landed ad rows to a table of typed exported lines; returns the table.

    Every exported line is in it once, however often and in whichever order its
    copies arrive.  Copies are equal, so they share a report day and meet in its
    partition; no other day is read or written.
    """
    def merge(current: DataFrame | None, new: DataFrame) -> DataFrame:
        return (new if current is None else current.unionByName(new)).distinct()

    return _merge_days(spark, type_ad_rows(landed), target, merge)


def ad_lines_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Keep the table of typed exported ad lines, one partition for each report day, that the spend reports can read."""
    target = target or new_location(spark, "ad_lines")
    return merge_ad_lines(spark, read_table(spark, data_dir, "ad_stats"), target)


def ad_stats_latest_upsert(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge all landed ad rows into an empty latest-version table and return it."""
    target = target or new_location(spark, "ad_stats_latest")
    return merge_latest_ad_rows(spark, ad_rows(spark, data_dir), target)


def report_periods(as_of: _dt.date) -> tuple[_dt.date, _dt.date]:
    """First and last day of the previous month and the month to date together."""
    return (as_of.replace(day=1) - _dt.timedelta(days=1)).replace(day=1), as_of


def refresh_periods(spark: SparkSession, export: DataFrame, target: str, as_of: _dt.date) -> DataFrame:
    """Replace the previous month and the month to date in a day-partitioned table; returns the table.

    Days of the two periods that ``export`` has no rows for become empty, all
    other days keep their files, and rows of ``export`` outside the periods are
    ignored.  Without any row inside, the refresh fails and changes nothing.
    """
    start, end = report_periods(as_of)
    days = [start + _dt.timedelta(days=n) for n in range((end - start).days + 1)]
    replace_partitions(export.where(F.col("report_date").between(start, end)), target, "report_date", clear=days)
    return read_loaded(spark, target, export)


def table_swap_cleanup(spark: SparkSession, data_dir: str, as_of: _dt.datetime = _dt.datetime(2025, 2, 1)) -> DataFrame:
    """Copies of replaced warehouse tables that still take up space, with their age and whether they may be removed."""
    return replaced_copies(read_table(spark, data_dir, "table_swaps"), read_table(spark, data_dir, "warehouse_files"), as_of)


TABLE_SWAP_CLEANUP_SQL = """
WITH latest AS (SELECT * FROM table_swaps
                QUALIFY row_number() OVER (PARTITION BY copy_path ORDER BY started_at DESC, swap_id DESC) = 1),
     held AS (SELECT copy_path, count(*) AS n_files, CAST(sum(size_bytes) AS BIGINT) AS bytes
              FROM latest JOIN warehouse_files ON starts_with(path, copy_path || '/') GROUP BY copy_path),
     tables AS (SELECT DISTINCT target_path FROM latest
                WHERE EXISTS (SELECT 1 FROM warehouse_files WHERE starts_with(path, target_path || '/')))
SELECT copy_path, target_path, started_at AS replaced_at,
       CAST(floor(epoch(TIMESTAMP '2025-02-01' - started_at) / 86400) AS INTEGER) AS age_days, n_files, bytes,
       closed_at IS NOT NULL AND target_path IN (SELECT target_path FROM tables) AS removable
FROM latest JOIN held USING (copy_path)
"""


_DATE_ARG = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
_INT_ARG = re.compile(r"[+-]?[0-9]+")


def parse_cli_args(tokens: Sequence[str]) -> dict[str, str]:
    """``key=value`` tokens to a dict: split at the first '=', first occurrence wins, bare tokens ignored."""
    out: dict[str, str] = {}
    for t in tokens:
        if "=" not in t:
            continue
        k, v = t.split("=", 1)
        out.setdefault(k, v)
    return out


def daily_run_entry(
    spark: SparkSession,
    data_dir: str,
    args: Sequence[str] = ("project=1001", "date=2024-06-15", "truncate=TRUE"),
    target: str | None = None,
) -> DataFrame:
    """Command-line daily load: one project's ad rows for the reporting periods of a date.

    Arguments: ``project`` (required id), ``date`` (required ``YYYY-MM-DD``
    as-of date), ``truncate`` (exactly ``TRUE`` truncates, anything else
    appends) and ``max_size`` (piece size in MB, default 9).  Rows are the
    project's typed ad rows dated in the previous month or the month to date.
    """
    a = parse_cli_args(args)
    project, date = a.get("project"), a.get("date")
    if project is None or not _INT_ARG.fullmatch(project):
        raise ValueError(f"project must be an integer id, got {project!r}")
    if date is None or not _DATE_ARG.fullmatch(date):
        raise ValueError(f"date must be YYYY-MM-DD, got {date!r}")
    as_of = _dt.date.fromisoformat(date)
    mode = "truncate" if a.get("truncate") == "TRUE" else "append"
    max_size = float(a.get("max_size", DEFAULT_MAX_SIZE_MB))
    target = target or new_location(spark, "daily_run")
    rows = ad_rows(spark, data_dir).where(
        (F.col("project_id") == F.lit(int(project))) & F.col("report_date").between(*report_periods(as_of))
    )
    return load_chunked(rows, target, mode=mode, max_size=max_size)[0]
