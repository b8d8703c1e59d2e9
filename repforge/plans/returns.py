"""Where money and calls come from: spend, leads, calls and revenue by traffic source, and gaps in the data."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repforge.functions.dates import parse_report_date
from repforge.functions.numbers import parse_rounded_int
from repforge.functions.text import normalize_label, normalize_phone, strip_ws
from repforge.operators.fill import carry_latest
from repforge.operators.schema import category_levels, relabel_levels
from repforge.plans.common import DAY_MICROS, DUCK_SPACES, duck_phone, is_answered, read_table, unique_ad_rows


def call_source_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each call to the traffic source of the caller's latest earlier lead in the same project.

    Leads and calls of one phone are put in one order by time and each call
    takes the last lead before it, so no pairs of leads and calls are made.
    A phone with very many contacts is worked through day by day.
    """
    none = F.lit(None)
    lead = F.struct("lead_id", F.col("created_at").alias("lead_at"), normalize_label("utm_source").alias("source"))
    leads = read_table(spark, data_dir, "leads").select(
        "project_id", normalize_phone("phone").alias("key"), F.col("created_at").alias("at"), lead.alias("lead"),
        F.lit(0).alias("is_call"), F.col("lead_id").alias("id")).where("key <> ''")
    calls = read_table(spark, data_dir, "calls").select(
        "project_id", F.nullif(normalize_phone("caller"), F.lit("")).alias("key"), F.col("started_at").alias("at"),
        none.cast(leads.schema["lead"].dataType).alias("lead"), F.lit(1).alias("is_call"), F.col("call_id").alias("id"))
    contacts = leads.unionByName(calls.where("key is not null"))
    found = carry_latest(contacts, "lead", ["project_id", "key"], ["at", "is_call", "id"], F.to_date("at"), "found")
    unknown = calls.where("key is null").withColumn("found", F.col("lead"))
    return found.where("is_call = 1").unionByName(unknown).select(
        F.col("id").alias("call_id"), "project_id", F.col("at").alias("started_at"), "found.lead_id", "found.lead_at", "found.source")


CALL_SOURCE_ATTRIBUTION_SQL = f"""
WITH l AS (SELECT *, {duck_phone('phone')} AS key, lower(trim(utm_source, {DUCK_SPACES})) AS source FROM leads),
     c AS (SELECT *, {duck_phone('caller')} AS key FROM calls)
SELECT c.call_id, any_value(c.project_id), any_value(c.started_at), (max(x).lead_id), (max(x).lead_at), (max(x).source)
FROM (SELECT c.*, CASE WHEN l.lead_id IS NOT NULL THEN {{'lead_at': l.created_at, 'lead_id': l.lead_id, 'source': l.source}} END AS x
      FROM c LEFT JOIN l ON c.project_id = l.project_id AND c.key = l.key AND c.key <> '' AND l.created_at <= c.started_at) c
GROUP BY c.call_id
"""


def call_attribution_window(spark: SparkSession, data_dir: str, windows: Sequence[int | None] = (7, 30, 90, None)) -> DataFrame:
    """Calls per project and traffic source if the caller's lead may be at most so many days old.

    One row per ``project_id, window_days, source``; null days mean no limit.
    Every call counts once under each window, without a source if its lead is
    too old or there is none.
    """
    answered = read_table(spark, data_dir, "calls").select("call_id", is_answered("call_status").alias("answered"))
    age = F.unix_micros(F.col("started_at").cast("timestamp")) - F.unix_micros(F.col("lead_at").cast("timestamp"))
    calls = call_source_attribution(spark, data_dir).join(answered, "call_id").select("project_id", "source", "answered", age.alias("age"))
    # Calls alike in all that counts are added up before they are copied to the windows.
    fits = [F.coalesce(F.col("age") <= days * DAY_MICROS, F.lit(False)) if days is not None else F.col("age").isNotNull() for days in windows]
    alike = calls.select("project_id", "source", "answered", F.array(*fits).alias("fits")).groupBy("project_id", "source", "fits").agg(
        F.count("*").alias("n"), F.count_if("answered").alias("answered"))
    days = F.array(*[F.lit(d).cast("int") for d in windows])
    each = alike.select("*", F.posexplode("fits").alias("i", "counted")).select(
        "project_id", F.get(days, F.col("i")).alias("window_days"), F.when(F.col("counted"), F.col("source")).alias("source"),
        "n", "answered", F.when(F.col("counted"), F.col("n")).otherwise(0).alias("with_lead"))
    return each.groupBy("project_id", "window_days", "source").agg(
        F.sum("n").alias("calls"), F.sum("with_lead").alias("lead_calls"), F.sum("answered").alias("answered_calls"))


CALL_ATTRIBUTION_WINDOW_SQL = f"""
WITH a(call_id, project_id, started_at, lead_id, lead_at, source) AS ({CALL_SOURCE_ATTRIBUTION_SQL}),
     w AS (SELECT unnest([7, 30, 90, NULL]) AS window_days),
     x AS (SELECT a.project_id, window_days, lead_id IS NOT NULL AND (window_days IS NULL OR a.started_at - lead_at <= to_days(window_days)) AS counted,
                  source, lower(trim(call_status)) = 'answered' AS answered
           FROM a JOIN calls USING (call_id), w)
SELECT project_id, window_days, CASE WHEN counted THEN source END AS s, count(*), count_if(counted), count_if(answered)
FROM x GROUP BY ALL
"""


def source_return_monthly(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Spend, leads, answered calls, revenue and return per project, month and traffic source.

    The four kinds of rows are stacked and summed in one pass, so a missing
    source is a group like any other.
    """
    figures = {"clicks": "bigint", "cost": "bigint", "leads": "int", "answered_calls": "int", "revenue": "bigint"}

    def part(df: DataFrame, day: str, source, **values) -> DataFrame:
        columns = [values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in figures.items()]
        return df.select("project_id", F.trunc(F.to_date(day), "month").alias("month"), source.alias("source"), *columns)

    ads = unique_ad_rows(spark, data_dir, ["project_id", "report_date", "utm_source", "clicks", "cost"], lines).where("report_date is not null")
    leads = read_table(spark, data_dir, "leads")
    answered = read_table(spark, data_dir, "calls").where(is_answered("call_status")).select("call_id")
    calls = call_source_attribution(spark, data_dir).join(answered, "call_id", "left_semi")
    every = part(ads, "report_date", normalize_label("utm_source"), clicks=F.col("clicks"), cost=F.col("cost"))
    every = every.unionByName(part(leads, "created_at", normalize_label("utm_source"), leads=F.lit(1), revenue=parse_rounded_int("amount")))
    every = every.unionByName(part(calls, "started_at", F.col("source"), answered_calls=F.lit(1)))
    sums = every.groupBy("project_id", "month", "source").agg(
        F.sum("clicks").alias("clicks"), F.sum("cost").alias("cost"), F.count("leads").alias("leads"),
        F.count("answered_calls").alias("answered_calls"), F.sum("revenue").alias("revenue"))
    return sums.withColumn("return_rate", (F.col("revenue") - F.col("cost")) / F.nullif(F.col("cost"), F.lit(0)))


def missing_report_days(
    spark: SparkSession, data_dir: str, start: dt.date = dt.date(2023, 1, 1), end: dt.date = dt.date(2024, 12, 31)
) -> DataFrame:
    """Longest runs of days on which an active project has no ad rows: ``project_id, gap_start, gap_end, n_days``."""
    first, last = F.greatest("started_on", F.lit(start)), F.least(F.coalesce("ended_on", F.lit(end)), F.lit(end))
    active = read_table(spark, data_dir, "projects").select("project_id", first.alias("first"), last.alias("last")).where("first <= last")
    covered = read_table(spark, data_dir, "ad_stats").select("project_id", parse_report_date("report_date").alias("day")).distinct()
    inside = covered.join(active, "project_id").where("day between first and last").select("project_id", "day")
    # The days just outside the active time close the first and the last gap.
    edges = active.select("project_id", F.explode(F.array(F.date_sub("first", 1), F.date_add("last", 1))).alias("day"))
    previous = F.lag("day").over(Window.partitionBy("project_id").orderBy("day"))
    gaps = inside.union(edges).withColumn("previous", previous).where(F.datediff("day", "previous") > 1)
    return gaps.select("project_id", F.date_add("previous", 1).alias("gap_start"), F.date_sub("day", 1).alias("gap_end"),
                       (F.datediff("day", "previous") - 1).cast("int").alias("n_days"))


def cost_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad spend per project that is readable only without its non-ASCII characters, and spend that lost its minus sign."""
    rows = read_table(spark, data_dir, "ad_stats").select("file_id", "line_no", "project_id", "cost").distinct()
    rows = rows.select("project_id", parse_rounded_int("cost").alias("on"), parse_rounded_int("cost", ascii_only=False).alias("off"),
                       F.col("cost").contains("\u2212").alias("minus"))
    minus = F.when(F.col("minus"), F.col("on"))
    return rows.groupBy("project_id").agg(
        F.count("*").alias("n_rows"), F.count("on").alias("read_on"), F.count("off").alias("read_off"), F.sum("on").alias("cost_on"),
        F.sum("off").alias("cost_off"), F.count(minus).alias("minus_rows"), F.sum(minus).alias("minus_cost"))


def campaign_name_key(name) -> F.Column:
    """A campaign name without outer white space, in lower case and with е for ё, however it is written."""
    return F.translate(F.replace(F.lower(strip_ws(name)), F.lit("\u0435\u0308"), F.lit("\u0435")), "\u0451", "\u0435")


def campaign_name_normalization(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Campaigns of each project whose names differ only in case, outer white space or ё, with spend from both sources."""
    none = F.lit(None)
    ads = unique_ad_rows(spark, data_dir, ["project_id", "campaign_name", "campaign_id", "cost"], lines).select(
        "project_id", "campaign_name", "campaign_id", F.col("cost").alias("ad_cost"), none.cast("int").alias("report_cost"))
    reports = read_table(spark, data_dir, "campaign_reports").select(
        "project_id", "campaign_name", none.cast("bigint").alias("campaign_id"), none.cast("int").alias("ad_cost"),
        parse_rounded_int("cost").alias("report_cost"))
    both = ads.unionByName(reports).withColumn("name_key", campaign_name_key("campaign_name"))
    return both.groupBy("project_id", "name_key").agg(
        F.sort_array(F.collect_set("campaign_name")).alias("names"), F.sort_array(F.collect_set("campaign_id")).alias("campaign_ids"),
        F.sum("ad_cost").alias("ad_cost"), F.sum("report_cost").alias("report_cost"))


def lead_status_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge spelling variants of the coded lead status: each level is relabelled by its trimmed lower-case text."""
    leads = read_table(spark, data_dir, "leads").select("lead_id", "status")
    levels = category_levels(leads, "status", null_level=False)
    renamed = relabel_levels(levels, levels.select("code", normalize_label("level").alias("label")))
    coded = levels.join(renamed, "code").select("level", F.col("code").alias("old_code"), "label", "label_code")
    return leads.join(coded, leads["status"] == coded["level"], "left").drop("level")
