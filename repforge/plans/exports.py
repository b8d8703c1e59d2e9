"""Export-folder jobs: listing, newest-file ingest, raw splitting, header checks, sheets.

The export folder is described by two tables: ``export_files`` (the listing)
and ``export_lines`` (each text file's lines).  The same line rules apply to
real text files read with ``spark.read.text``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repforge.functions.numbers import parse_int, parse_rounded_int
from repforge.functions.text import normalize_label, strip_ws
from repforge.functions.translit import transliterate
from repforge.operators.calendar import spread_month_to_days
from repforge.plans.common import duck_int, duck_rounded_int, read_table
from repforge.session import materialize, new_location
from repforge.sinks.tables import load_table, read_loaded
from repforge.sources.files import apply_column_types, choose_file, fetch_file, filter_listing, read_raw
from repforge.sources.lines import (
    clean_line,
    detect_separator,
    split_fields,
    split_file_lines,
    widen_fields,
)

LISTING_COLUMNS = ("file_id", "name", "path", "mime_type", "size_bytes", "created_at", "modified_at", "owner")

# Expected header of each export kind, with its separator.
LEADS_HEADER = ("Дата", "Телефон", "Источник", "Сумма", "Комментарий")
SHEET_HEADER = ("Месяц", "Источник", "Канал", "Бюджет (руб.)", "Клики план")
EXPECTED_HEADERS = {"leads_export": (LEADS_HEADER, ";"), "sheet": (SHEET_HEADER, "\t")}

# Kinds of export files whose lines are kept as raw text.
RAW_KINDS = ("sheet", "leads_export", "log")


def list_export_files(spark: SparkSession, data_dir: str, pattern: str = "costs_") -> DataFrame:
    """Export files whose name matches a case-insensitive regex, with their metadata."""
    files = read_table(spark, data_dir, "export_files")
    return filter_listing(files, pattern).select(*LISTING_COLUMNS)


LIST_EXPORT_FILES_SQL = """
SELECT file_id, name, path, mime_type, size_bytes, created_at, modified_at, owner
FROM export_files WHERE regexp_matches(name, 'costs_', 'i')
"""


def newest_export_ingest(
    spark: SparkSession,
    data_dir: str,
    pattern: str | None = r"^leads_.*\.txt$",
    rule: str = "newest",
    file_id=None,
) -> DataFrame:
    """Lines of the newest (or oldest, or first) matching export as all-text columns.

    One row per non-empty cleaned line: ``line_no, V1..Vn``.  The chosen
    file's name, id, modification time and size are logged.
    """
    files = read_table(spark, data_dir, "export_files")
    chosen = choose_file(files, pattern=pattern, file_id=file_id, rule=rule)
    lines = read_table(spark, data_dir, "export_lines").where(F.col("file_id") == F.lit(chosen["file_id"]))
    cleaned = lines.select("line_no", clean_line("line", "line_no").alias("_line")).where(F.col("_line") != "")
    first = cleaned.where(F.col("line_no") == 1).select("_line").first()
    sep_row = spark.range(1).select(
        detect_separator(F.lit(first[0] if first else None).cast("string"), F.lit(chosen["name"])).alias("sep")
    ).first()
    sep = sep_row["sep"]
    fields = split_fields(F.col("_line"), F.lit(sep).cast("string"))
    split = cleaned.select("line_no", fields.alias("fields"))
    return widen_fields(split, keep=["line_no"])


def export_file_fetch(
    spark: SparkSession,
    files: DataFrame,
    folder: str,
    pattern: str | None = r"^leads_.*\.txt$",
    rule: str = "first",
    file_id=None,
    policy: str = "rename",
    stored_at: str = "path",
) -> DataFrame:
    """Copy the chosen export file into a data folder and read the copy: ``line_no, V1..Vn``.

    ``files`` is a listing as in ``choose_file``; its column ``stored_at`` says
    where each file lies.  The conflict policy is that of ``fetch_file``.
    """
    chosen = choose_file(files, pattern=pattern, file_id=file_id, rule=rule)
    place = fetch_file(spark, chosen[stored_at], f"{folder.rstrip('/')}/{chosen['name']}", policy)
    return read_raw(spark, place, line_numbers=True)


def raw_lines_split(spark: SparkSession, data_dir: str, kinds=RAW_KINDS) -> DataFrame:
    """Every non-empty raw line of sheet, lead and log exports split into its fields."""
    files = read_table(spark, data_dir, "export_files").where(F.col("kind").isin(*kinds))
    lines = read_table(spark, data_dir, "export_lines")
    return split_file_lines(files, lines)


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header of every lead and sheet export compared with its expected columns.

    ``missing`` lists expected names absent from the header (expected order),
    ``unexpected`` header fields not expected (header order, repeats kept).
    """
    files = read_table(spark, data_dir, "export_files").where(F.col("kind").isin(*EXPECTED_HEADERS))
    first = read_table(spark, data_dir, "export_lines").where(F.col("line_no") == 1).select(
        "file_id", clean_line("line", "line_no").alias("_header")
    ).dropDuplicates(["file_id"])
    j = files.select("file_id", "kind").join(first, "file_id", "left")
    expected = F.when(F.col("kind") == "leads_export", F.array(*[F.lit(x) for x in LEADS_HEADER])).otherwise(
        F.array(*[F.lit(x) for x in SHEET_HEADER])
    )
    sep = F.when(F.col("kind") == "leads_export", F.lit(";")).otherwise(F.lit("\t"))
    fields = F.when(F.col("_header").isNull(), F.array().cast("array<string>")).otherwise(
        split_fields(F.col("_header"), sep)
    )
    j = j.select("file_id", "kind", expected.alias("_exp"), fields.alias("_f"))
    missing = F.filter("_exp", lambda x: ~F.array_contains(F.col("_f"), x))
    unexpected = F.filter("_f", lambda x: ~F.array_contains(F.col("_exp"), x))
    out = j.select("file_id", "kind", missing.alias("missing"), unexpected.alias("unexpected"))
    return out.withColumn("ok", (F.size("missing") == 0) & (F.size("unexpected") == 0))


# Warehouse names of the budget-sheet columns (transliterated expected header).
SHEET_COLUMNS = ("Mesyats", "Istochnik", "Kanal", "Byudzhet_rub_", "Kliki_plan")


def sheet_plan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget-sheet exports as one headed all-text table with Latin column names.

    Each file's header (line 1) is transliterated; data lines take their
    values by that file's header position, so files with reordered, missing
    or extra columns all conform to the same five columns.
    """
    files = read_table(spark, data_dir, "export_files").where(F.col("kind") == "sheet").select("file_id")
    lines = read_table(spark, data_dir, "export_lines").join(files, "file_id", "left_semi")
    cleaned = lines.select("file_id", "line_no", clean_line("line", "line_no").alias("_line"))
    header = cleaned.where(F.col("line_no") == 1).dropDuplicates(["file_id"]).select(
        "file_id", F.transform(F.split("_line", "\t", -1), lambda h: transliterate(h)).alias("_names")
    )
    data = cleaned.where((F.col("line_no") > 1) & (F.col("_line") != "")).select(
        "file_id", "line_no", F.split("_line", "\t", -1).alias("_f")
    )
    j = data.join(header, "file_id", "left")
    cols = []
    for name in SHEET_COLUMNS:
        pos = F.array_position(F.coalesce(F.col("_names"), F.array().cast("array<string>")), F.lit(name))
        cols.append(F.when(pos > 0, F.try_element_at(F.col("_f"), pos.cast("int"))).alias(name))
    return j.select("file_id", "line_no", *cols)


def sheet_plan_import(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append all budget-sheet exports to one plan table and return the table."""
    target = target or new_location(spark, "sheet_plans")
    rows = sheet_plan_rows(spark, data_dir)
    rows.write.mode("append").parquet(target)
    return spark.read.schema(rows.schema).parquet(target).select(*rows.columns)


def sheet_typed_read(spark: SparkSession, data_dir: str, types: str = "c-cdi") -> DataFrame:
    """Budget-sheet rows with their columns typed, or left out, by one letter for each."""
    return apply_column_types(sheet_plan_rows(spark, data_dir), types, keep=["file_id", "line_no"])


def typed_sheet_plans(spark: SparkSession, data_dir: str, keep: Mapping[str, str] = {}) -> DataFrame:
    """Budget-sheet rows as figures: ``file_id, line_no, project_id, month, source, budget, clicks``.

    ``keep`` names further columns and the sheet columns that they hold unchanged.
    """
    files = read_table(spark, data_dir, "export_files").select(
        "file_id", F.nullif(F.regexp_extract("path", r"^/exports/p([0-9]+)/", 1), F.lit("")).cast("bigint").alias("project_id"))
    month = F.nullif(F.regexp_extract(strip_ws("Mesyats"), r"^[0-9]{4}-[0-9]{2}\z", 0), F.lit(""))
    return sheet_plan_rows(spark, data_dir).join(files, "file_id", "left").select(
        "file_id", "line_no", "project_id", F.concat(month, F.lit("-01")).try_cast("date").alias("month"),
        normalize_label("Istochnik").alias("source"), parse_rounded_int("Byudzhet_rub_").alias("budget"), parse_int("Kliki_plan").alias("clicks"),
        *[F.col(c).alias(name) for name, c in keep.items()])


def newest_sheet_files(spark: SparkSession, rows: DataFrame, data_dir: str) -> DataFrame:
    """``file_id, month`` of the sheet modified last among those with rows for a project and month."""
    files = read_table(spark, data_dir, "export_files").select("file_id", "path", "modified_at")
    newest = Window.partitionBy("project_id", "month").orderBy(F.desc("modified_at"), "path", "file_id")
    held = rows.select("project_id", "month", "file_id").distinct().join(files, "file_id")
    return held.withColumn("place", F.row_number().over(newest)).where("place = 1").select("file_id", "month")


def budget_sheet_daily_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the newest budget sheet of each project and month as daily plan rows, partitioned by day.

    Rows without a month are left out and equal rows of a sheet count once.
    The load replaces the whole table.
    """
    target = target or new_location(spark, "sheet_plan_days")
    figures = materialize(typed_sheet_plans(spark, data_dir, keep={"utm_source": "Istochnik", "utm_medium": "Kanal"}).where("month is not null"), "sheet_figures")
    newest = figures.join(newest_sheet_files(spark, figures, data_dir), ["file_id", "month"], "left_semi")
    daily = spread_month_to_days(newest, "month", ["project_id", "utm_source", "utm_medium"], ["budget", "clicks"])
    load_table(daily, target, mode="truncate", partition_by=["days"])
    return read_loaded(spark, target, daily)


BUDGET_SHEET_DAILY_SQL = r"""
WITH l AS (SELECT file_id, line_no, rtrim(CASE WHEN line_no = 1 THEN ltrim(line, chr(65279)) ELSE line END, chr(13)) AS line
           FROM export_lines SEMI JOIN (SELECT file_id FROM export_files WHERE kind = 'sheet') USING (file_id)),
     h AS (SELECT file_id, string_split(line, chr(9)) AS names FROM l WHERE line_no = 1),
     r AS (SELECT l.file_id, string_split(line, chr(9)) AS f, names FROM l JOIN h USING (file_id) WHERE line_no > 1 AND line <> ''),
     t AS (SELECT file_id, TRY_CAST(regexp_extract(trim(f[list_position(names, 'Месяц')]), '^[0-9]{4}-[0-9]{2}$') || '-01' AS DATE) AS month,
                  f[list_position(names, 'Источник')] AS utm_source, f[list_position(names, 'Канал')] AS utm_medium,
                  {budget} AS budget, {clicks} AS clicks FROM r),
     p AS (SELECT t.*, TRY_CAST(regexp_extract(path, '^/exports/p([0-9]+)/', 1) AS BIGINT) AS project_id,
                  dense_rank() OVER (PARTITION BY project_id, month ORDER BY modified_at DESC, path, file_id) AS place
           FROM t JOIN export_files USING (file_id) WHERE month IS NOT NULL),
     d AS (SELECT DISTINCT month, project_id, utm_source, utm_medium, budget, clicks, CAST(day(last_day(month)) AS INTEGER) AS n FROM p WHERE place = 1)
SELECT CAST(g.days AS DATE), project_id, utm_source, utm_medium, budget / n, clicks / n, n
FROM d, LATERAL (SELECT unnest(generate_series(d.month, last_day(d.month), INTERVAL 1 DAY)) AS days) g
""".replace("{budget}", duck_rounded_int("f[list_position(names, 'Бюджет (руб.)')]")).replace(
    "{clicks}", duck_int("f[list_position(names, 'Клики план')]"))


def sheet_plan_typed(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the typed budget-sheet rows to a table and compare them with the monthly plans.

    One row for each project, month and traffic source on either side.  Both
    sides are stacked and summed together, so nulls match nulls without a join.
    """
    target = target or new_location(spark, "sheet_plan_figures")
    rows = typed_sheet_plans(spark, data_dir)
    rows.write.parquet(target)
    sheets = spark.read.schema(rows.schema).parquet(target)
    plans = read_table(spark, data_dir, "monthly_plans").dropDuplicates(["plan_id"])
    none = F.lit(None)
    both = sheets.select("project_id", "month", "source", F.lit(1).alias("s"), F.col("budget").cast("bigint").alias("sb"),
                         F.col("clicks").cast("bigint").alias("sc"), none.cast("int").alias("p"), none.cast("double").alias("pb"),
                         none.cast("bigint").alias("pc")).unionByName(plans.select(
        "project_id", F.trunc("plan_month", "month").alias("month"), normalize_label("utm_source").alias("source"),
        none.cast("int").alias("s"), none.cast("bigint").alias("sb"), none.cast("bigint").alias("sc"),
        F.lit(1).alias("p"), F.col("budget").alias("pb"), F.col("plan_clicks").cast("bigint").alias("pc")))
    return both.groupBy("project_id", "month", "source").agg(
        F.count("s").alias("sheet_rows"), F.sum("sb").alias("sheet_budget"), F.sum("sc").alias("sheet_clicks"),
        F.count("p").alias("plan_rows"), F.sum("pb").alias("plan_budget"), F.sum("pc").alias("plan_clicks"),
    ).withColumn("budget_diff", F.col("sheet_budget") - F.col("plan_budget"))
