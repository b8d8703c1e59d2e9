"""Ad-spend reports over the landed ``ad_stats`` rows.

Every report types the landed text first (``type_ad_rows``) and counts each
exported line once (``unique_lines``): a file loaded twice must not double
its figures.  Aggregations are plain ``groupBy`` with map-side partial
aggregation, so the large share of rows held by one project or campaign is
combined inside each task before the shuffle.

Given ``lines``, the table that ``loads.ad_lines_load`` keeps, a report reads
that instead of the landed text: typed, already free of copies and partitioned
by report day, so nothing is parsed or de-duplicated again and a report on few
days reads only those.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repforge.functions.dates import cutoff_date
from repforge.functions.numbers import parse_int
from repforge.functions.text import normalize_label
from repforge.operators.fill import fill_forward
from repforge.operators.schema import cast_columns as _cast_columns
from repforge.plans.common import (
    TYPED_AD_STATS_SQL,
    UNIQUE_AD_LINES_SQL,
    duck_date,
    is_answered,
    read_table,
    unique_ad_rows,
)

# Weekly reporting parameters of the agency report.
WEEK_CONTROL_DAY = "thursday"
WEEK_LAG = 2
WEEK_START = _dt.date(2023, 1, 1)
WEEK_END = _dt.date(2024, 12, 31)


def daily_cost_by_source(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Impressions, clicks and spend per report day, project and normalized source.

    The source is ``utm_source`` trimmed and lower-cased, so ``'Search'``,
    ``' search'`` and ``'SEARCH'`` are one source; NULL sources and NULL days
    form their own groups.
    """
    ads = unique_ad_rows(spark, data_dir, ["report_date", "project_id", "utm_source", "impressions", "clicks", "cost"], lines)
    return ads.groupBy(
        F.col("report_date").alias("report_day"),
        "project_id",
        normalize_label("utm_source").alias("source"),
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("cost").alias("cost"),
    )


DAILY_COST_BY_SOURCE_SQL = f"""
SELECT report_date AS report_day, project_id, lower(trim(utm_source)) AS source,
       count(*) AS n_rows, sum(impressions) AS impressions, sum(clicks) AS clicks, sum(cost) AS cost
FROM ({UNIQUE_AD_LINES_SQL}) u
GROUP BY ALL
"""


def weekly_report_rollup(
    spark: SparkSession,
    data_dir: str,
    control_day=WEEK_CONTROL_DAY,
    lag: int = WEEK_LAG,
    start=WEEK_START,
    end=WEEK_END,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Ad figures per project and weekly reporting cut-off.

    Each report day maps to the next cut-off weekday (control day minus lag)
    on or after it, days after the range's last cut-off to that last one; the
    report date is the cut-off plus the lag.  Undated rows and rows outside the
    range form one row per project with NULL cut-off.  The cut-off is a closed
    form, so no calendar table is joined.
    """
    ads = unique_ad_rows(spark, data_dir, ["project_id", "report_date", "impressions", "clicks", "cost"], lines)
    cut = cutoff_date(F.col("report_date"), control_day, lag, start, end)
    return ads.groupBy("project_id", cut.alias("cutoff_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("cost").alias("cost"),
    ).select(
        "project_id",
        "cutoff_date",
        F.date_add("cutoff_date", lag).alias("report_date"),
        "n_rows",
        "impressions",
        "clicks",
        "cost",
    )


def _duck_cutoff(day: str) -> str:
    # Tuesday cut-off (Thursday minus two days), range 2023-01-01 to 2024-12-31.
    # isodow: Monday = 1, so the weekday with Monday = 0 is isodow - 1; Tuesday is 1.
    last = "DATE '2024-12-31' - CAST(((isodow(DATE '2024-12-31') - 1 - 1 + 7) % 7) AS INTEGER)"
    nxt = f"{day} + CAST(((1 - (isodow({day}) - 1)) + 7) % 7 AS INTEGER)"
    return f"(CASE WHEN {day} BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' THEN least({nxt}, {last}) END)"


WEEKLY_REPORT_ROLLUP_SQL = f"""
SELECT project_id, cutoff_date, cutoff_date + 2 AS report_date,
       count(*) AS n_rows, sum(impressions) AS impressions, sum(clicks) AS clicks, sum(cost) AS cost
FROM (SELECT *, {_duck_cutoff('report_date')} AS cutoff_date FROM ({UNIQUE_AD_LINES_SQL}) u) x
GROUP BY project_id, cutoff_date
"""


def top_campaigns_by_cost(spark: SparkSession, data_dir: str, k: int = 10, lines: DataFrame | None = None) -> DataFrame:
    """Each project's ``k`` costliest campaigns over the whole period.

    Campaign cost is the sum of parsed cost over unique lines; campaigns with
    NULL cost are not ranked; ties go to the smaller campaign id.  The window
    runs over per-campaign totals, and Spark pushes the rank limit into it.
    """
    ads = unique_ad_rows(spark, data_dir, ["project_id", "campaign_id", "cost"], lines)
    per = ads.groupBy("project_id", "campaign_id").agg(
        F.sum("cost").alias("cost"), F.count(F.lit(1)).alias("n_rows")
    ).where(F.col("cost").isNotNull())
    w = Window.partitionBy("project_id").orderBy(F.col("cost").desc(), F.col("campaign_id").asc())
    ranked = per.withColumn("rank_no", F.row_number().over(w).cast("int")).where(F.col("rank_no") <= k)
    return ranked.select("project_id", "rank_no", "campaign_id", "cost", "n_rows")


TOP_CAMPAIGNS_BY_COST_SQL = f"""
SELECT project_id, rank_no, campaign_id, cost, n_rows FROM (
  SELECT project_id, campaign_id, cost, n_rows,
         CAST(row_number() OVER (PARTITION BY project_id ORDER BY cost DESC, campaign_id ASC) AS INTEGER) AS rank_no
  FROM (SELECT project_id, campaign_id, sum(cost) AS cost, count(*) AS n_rows
        FROM ({UNIQUE_AD_LINES_SQL}) u GROUP BY ALL) c
  WHERE cost IS NOT NULL) r
WHERE rank_no <= 10
"""


def late_rows_report(spark: SparkSession, data_dir: str, late_after_days: int = 2, lines: DataFrame | None = None) -> DataFrame:
    """Per project: lines, dated lines, lines loaded more than 2 days late, longest delay."""
    ads = unique_ad_rows(spark, data_dir, ["project_id", "report_date", "loaded_at"], lines)
    delay = F.datediff(F.to_date("loaded_at"), F.col("report_date"))
    return ads.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("report_date").alias("dated_rows"),
        F.count_if(delay > late_after_days).alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


LATE_ROWS_REPORT_SQL = f"""
SELECT project_id, count(*) AS n_rows, count(report_date) AS dated_rows,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - report_date > 2) AS late_rows,
       CAST(max(CAST(loaded_at AS DATE) - report_date) AS INTEGER) AS max_delay_days
FROM ({UNIQUE_AD_LINES_SQL}) u GROUP BY project_id
"""


def repeated_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: rows landed, distinct lines, and rows landed more than once.

    Counted in two partial aggregations (per line, then per file) so that one
    large file is never counted in a single task.
    """
    ads = read_table(spark, data_dir, "ad_stats")
    per_line = ads.groupBy("file_id", "line_no").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_line.groupBy("file_id").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("distinct_lines")
    )
    return per_file.select(
        "file_id", "n_rows", "distinct_lines", (F.col("n_rows") - F.col("distinct_lines")).alias("repeated_rows")
    )


REPEATED_LOAD_REPORT_SQL = """
SELECT file_id, count(*) AS n_rows, count(DISTINCT line_no) AS distinct_lines,
       count(*) - count(DISTINCT line_no) AS repeated_rows
FROM ad_stats GROUP BY file_id
"""


def fill_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry the last known report date down each export file, by line number.

    Empty text is a value and is carried like any other; only NULL is filled.
    """
    ads = read_table(spark, data_dir, "ad_stats").select("file_id", "line_no", "report_date")
    return fill_forward(ads, "report_date", "line_no", keys=["file_id"], out="report_date_filled")


FILL_REPORT_DATES_SQL = """
SELECT a.file_id, a.line_no, a.report_date, f.report_date_filled
FROM ad_stats a JOIN (
  SELECT file_id, line_no,
         last_value(report_date IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS report_date_filled
  FROM (SELECT DISTINCT ON (file_id, line_no) file_id, line_no, report_date FROM ad_stats) d
) f USING (file_id, line_no)
"""


def parse_ad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks and conversions read as integers, non-ASCII ignored."""
    ads = read_table(spark, data_dir, "ad_stats")
    return ads.select("file_id", "line_no", *[parse_int(c).alias(c) for c in ("impressions", "clicks", "conversions")])


PARSE_AD_COUNTS_SQL = f"""
SELECT file_id, line_no, impressions, clicks, conversions FROM ({TYPED_AD_STATS_SQL}) t
"""

# Cast groups of the bulk cast of landed ad rows.
AD_CAST_GROUPS = {
    "text": ["campaign_id"],
    "date": ["report_date"],
    "num": ["cost"],
    "int": ["impressions", "clicks", "conversions"],
}


def cast_ad_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-cast landed ad rows by type group (strict plain-number casts)."""
    return _cast_columns(read_table(spark, data_dir, "ad_stats"), AD_CAST_GROUPS)


_DEC = r"'^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$'"


def _duck_num(c: str) -> str:
    s = f"trim({c}, ' ')"
    return f"(CASE WHEN regexp_matches({s}, {_DEC}) THEN CAST({s} AS DOUBLE) END)"


def _duck_plain_int(c: str) -> str:
    d = f"trunc({_duck_num(c)})"
    return f"(CASE WHEN {d} >= -2147483648 AND {d} < 2147483648 THEN CAST({d} AS INTEGER) END)"


CAST_AD_COLUMNS_SQL = f"""
SELECT file_id, line_no, project_id, account, CAST(campaign_id AS VARCHAR) AS campaign_id, campaign_name,
       ad_group, {duck_date('report_date')} AS report_date, device, utm_source, utm_medium,
       {_duck_plain_int('impressions')} AS impressions, {_duck_plain_int('clicks')} AS clicks,
       {_duck_num('cost')} AS cost, {_duck_plain_int('conversions')} AS conversions, loaded_at
FROM ad_stats
"""


def _monthly_cost(ads: DataFrame) -> DataFrame:
    return ads.where(F.col("report_date").isNotNull()).groupBy(
        "project_id", F.trunc("report_date", "month").alias("month")
    ).agg(F.sum("cost").alias("cost"))


def cost_per_lead_monthly(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Monthly ad spend, lead count and cost per lead per project.

    Both sides are aggregated to project and month before the full outer
    join, so the join sees one row per project-month on each side.
    """
    ads = unique_ad_rows(spark, data_dir, ["project_id", "report_date", "cost"], lines)
    cost = _monthly_cost(ads)
    leads = read_table(spark, data_dir, "leads").groupBy(
        "project_id", F.trunc(F.to_date("created_at"), "month").alias("month")
    ).agg(F.count_distinct("lead_id").alias("leads"))
    j = cost.join(leads, ["project_id", "month"], "full")
    n = F.coalesce(F.col("leads"), F.lit(0))
    return j.select(
        "project_id",
        "month",
        "cost",
        n.alias("leads"),
        F.when(n > 0, F.col("cost") / n).alias("cpl"),
    )


COST_PER_LEAD_MONTHLY_SQL = f"""
WITH c AS (SELECT project_id, date_trunc('month', report_date)::DATE AS month, sum(cost) AS cost
           FROM ({UNIQUE_AD_LINES_SQL}) u WHERE report_date IS NOT NULL GROUP BY ALL),
     l AS (SELECT project_id, date_trunc('month', created_at)::DATE AS month, count(DISTINCT lead_id) AS leads
           FROM leads GROUP BY ALL)
SELECT project_id, month, c.cost, coalesce(l.leads, 0) AS leads,
       CASE WHEN coalesce(l.leads, 0) > 0 THEN c.cost / l.leads END AS cpl
FROM c FULL JOIN l USING (project_id, month)
"""


def month_to_date_pacing(spark: SparkSession, data_dir: str, as_of="2024-06-15", lines: DataFrame | None = None) -> DataFrame:
    """Spend last month and this month to date against this month's budget, as of a date."""
    d = _dt.date.fromisoformat(str(as_of))
    this_month = d.replace(day=1)
    prev_end = this_month - _dt.timedelta(days=1)
    prev_start = prev_end.replace(day=1)
    ads = unique_ad_rows(spark, data_dir, ["project_id", "report_date", "cost"], lines).where(F.col("report_date").between(prev_start, d))
    in_prev = F.col("report_date") <= F.lit(prev_end)
    cost = ads.groupBy("project_id").agg(
        F.sum(F.when(in_prev, F.col("cost"))).alias("prev_month_cost"),
        F.sum(F.when(~in_prev, F.col("cost"))).alias("mtd_cost"),
    )
    plans = read_table(spark, data_dir, "monthly_plans").where(
        F.trunc("plan_month", "month") == F.lit(this_month)
    ).dropDuplicates(["plan_id"])
    budget = plans.groupBy("project_id").agg(F.sum("budget").alias("month_budget"))
    j = cost.join(budget, "project_id", "full")
    share = F.when(F.col("month_budget") != 0, F.col("mtd_cost") / F.col("month_budget"))
    return j.select("project_id", "prev_month_cost", "mtd_cost", "month_budget", share.alias("mtd_share"))


MONTH_TO_DATE_PACING_SQL = f"""
WITH c AS (SELECT project_id,
                  sum(cost) FILTER (WHERE report_date BETWEEN DATE '2024-05-01' AND DATE '2024-05-31') AS prev_month_cost,
                  sum(cost) FILTER (WHERE report_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-15') AS mtd_cost
           FROM ({UNIQUE_AD_LINES_SQL}) u
           WHERE report_date BETWEEN DATE '2024-05-01' AND DATE '2024-06-15' GROUP BY project_id),
     b AS (SELECT project_id, sum(budget) AS month_budget
           FROM (SELECT DISTINCT ON (plan_id) * FROM monthly_plans
                 WHERE date_trunc('month', plan_month) = DATE '2024-06-01') p GROUP BY project_id)
SELECT project_id, prev_month_cost, mtd_cost, month_budget,
       CASE WHEN month_budget <> 0 THEN mtd_cost / month_budget END AS mtd_share
FROM c FULL JOIN b USING (project_id)
"""


def weekly_project_summary(
    spark: SparkSession,
    data_dir: str,
    control_day=WEEK_CONTROL_DAY,
    lag: int = WEEK_LAG,
    start=WEEK_START,
    end=WEEK_END,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Weekly agency report: spend, leads, answered calls and cost per lead.

    Ad lines, leads and calls are each placed by their day into reporting
    weeks and aggregated to project and cut-off on their own; the three small
    results are then stacked and summed, which needs no join at all.
    """
    def week(day):
        return cutoff_date(day, control_day, lag, start, end)

    ads = unique_ad_rows(spark, data_dir, ["project_id", "report_date", "cost"], lines).select(
        "project_id", week(F.col("report_date")).alias("cutoff_date"), F.col("cost").cast("bigint").alias("cost"),
        F.lit(0).cast("bigint").alias("lead"), F.lit(0).cast("bigint").alias("answered"),
    )
    leads = read_table(spark, data_dir, "leads").select(
        "project_id", week(F.to_date("created_at")).alias("cutoff_date"), F.lit(None).cast("bigint").alias("cost"),
        F.lit(1).cast("bigint").alias("lead"), F.lit(0).cast("bigint").alias("answered"),
    )
    calls = read_table(spark, data_dir, "calls").select(
        "project_id", week(F.to_date("started_at")).alias("cutoff_date"), F.lit(None).cast("bigint").alias("cost"),
        F.lit(0).cast("bigint").alias("lead"), F.coalesce(is_answered("call_status"), F.lit(False)).cast("bigint").alias("answered"),
    )
    facts = ads.unionByName(leads).unionByName(calls).where(F.col("cutoff_date").isNotNull())
    g = facts.groupBy("project_id", "cutoff_date").agg(
        F.sum("cost").alias("cost"), F.sum("lead").alias("leads"), F.sum("answered").alias("answered_calls")
    )
    return g.select(
        "project_id",
        "cutoff_date",
        F.date_add("cutoff_date", lag).alias("report_date"),
        "cost",
        "leads",
        "answered_calls",
        F.when(F.col("leads") > 0, F.col("cost") / F.col("leads")).alias("cpl"),
    )


WEEKLY_PROJECT_SUMMARY_SQL = f"""
WITH f AS (
  SELECT project_id, {_duck_cutoff('report_date')} AS cutoff_date, CAST(cost AS BIGINT) AS cost, 0 AS lead, 0 AS answered
  FROM ({UNIQUE_AD_LINES_SQL}) u
  UNION ALL
  SELECT project_id, {_duck_cutoff('CAST(created_at AS DATE)')}, NULL, 1, 0 FROM leads
  UNION ALL
  SELECT project_id, {_duck_cutoff('CAST(started_at AS DATE)')}, NULL, 0,
         CASE WHEN lower(trim(call_status)) = 'answered' THEN 1 ELSE 0 END FROM calls)
SELECT project_id, cutoff_date, cutoff_date + 2 AS report_date, sum(cost) AS cost,
       CAST(sum(lead) AS BIGINT) AS leads, CAST(sum(answered) AS BIGINT) AS answered_calls,
       CASE WHEN sum(lead) > 0 THEN sum(cost) / sum(lead) END AS cpl
FROM f WHERE cutoff_date IS NOT NULL GROUP BY project_id, cutoff_date
"""



def plan_vs_fact_daily(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Daily planned budget (from the monthly plan spread) against actual ad spend.

    Both sides are reduced to one row per project and day before the full
    outer join.
    """
    from repforge.plans.monthly import plan_daily_spread

    plan = plan_daily_spread(spark, data_dir).groupBy("project_id", F.col("days").alias("day")).agg(
        F.sum("budget_day").alias("plan_budget")
    )
    fact = unique_ad_rows(spark, data_dir, ["project_id", "report_date", "cost"], lines).where(F.col("report_date").isNotNull()).groupBy(
        "project_id", F.col("report_date").alias("day")
    ).agg(F.sum("cost").alias("fact_cost"))
    j = plan.join(fact, ["project_id", "day"], "full")
    pace = F.when(F.col("plan_budget") != 0, F.col("fact_cost") / F.col("plan_budget"))
    return j.select("project_id", "day", "plan_budget", "fact_cost", pace.alias("pace"))


def _plan_vs_fact_sql() -> str:
    from repforge.plans.monthly import PLAN_DAILY_SPREAD_SQL

    return f"""
WITH p AS (SELECT project_id, days AS day, sum(budget_day) AS plan_budget FROM ({PLAN_DAILY_SPREAD_SQL}) s GROUP BY ALL),
     f AS (SELECT project_id, report_date AS day, sum(cost) AS fact_cost FROM ({UNIQUE_AD_LINES_SQL}) u
           WHERE report_date IS NOT NULL GROUP BY ALL)
SELECT project_id, day, plan_budget, fact_cost,
       CASE WHEN plan_budget <> 0 THEN fact_cost / plan_budget END AS pace
FROM p FULL JOIN f USING (project_id, day)
"""


PLAN_VS_FACT_DAILY_SQL = _plan_vs_fact_sql()


def ad_device_mix(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Impressions, clicks and spend per project, month and normalized device, with shares.

    ``device`` is trimmed and lower-cased (NULL stays its own group); each
    share is the device's part of the project's monthly total, NULL when that
    total is NULL or 0.  Undated lines are left out.  The shares are a window
    over the per-device totals, which are a handful of rows per project-month.
    """
    ads = unique_ad_rows(spark, data_dir, ["project_id", "report_date", "device", "impressions", "clicks", "cost"], lines)
    per = ads.where(F.col("report_date").isNotNull()).groupBy(
        "project_id", F.trunc("report_date", "month").alias("month"), normalize_label("device").alias("device")
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("cost").alias("cost"),
    )
    w = Window.partitionBy("project_id", "month")

    def share(c):
        total = F.sum(c).over(w)
        return F.when(total != 0, F.col(c) / total)

    return per.select(
        "project_id", "month", "device", "n_rows", "impressions", "clicks", "cost",
        share("impressions").alias("impressions_share"), share("clicks").alias("clicks_share"),
        share("cost").alias("cost_share"),
    )


AD_DEVICE_MIX_SQL = f"""
WITH per AS (SELECT project_id, CAST(date_trunc('month', report_date) AS DATE) AS month, lower(trim(device)) AS device,
                    count(*) AS n_rows, sum(impressions) AS impressions, sum(clicks) AS clicks, sum(cost) AS cost
             FROM ({UNIQUE_AD_LINES_SQL}) u WHERE report_date IS NOT NULL GROUP BY ALL)
SELECT *,
  CASE WHEN sum(impressions) OVER w <> 0 THEN impressions / sum(impressions) OVER w END AS impressions_share,
  CASE WHEN sum(clicks) OVER w <> 0 THEN clicks / sum(clicks) OVER w END AS clicks_share,
  CASE WHEN sum(cost) OVER w <> 0 THEN cost / sum(cost) OVER w END AS cost_share
FROM per WINDOW w AS (PARTITION BY project_id, month)
"""


def spend_anomaly_days(spark: SparkSession, data_dir: str, days: int = 28, least_days: int = 7, factor: int = 3, lines: DataFrame | None = None) -> DataFrame:
    """Days on which a campaign spent over ``factor`` times, or under a ``factor``-th, of its usual day.

    The usual cost is the median of the days with spend among the ``days``
    calendar days before; with fewer than ``least_days`` of them, or a usual cost
    of 0 or less, a day isn't judged.  Spend is added up by day first, so even a
    campaign with most of the rows has one row for each day here.
    """
    rows = unique_ad_rows(spark, data_dir, ["project_id", "campaign_id", "report_date", "cost"], lines).where("report_date is not null and cost is not null")
    daily = rows.groupBy("project_id", "campaign_id", F.col("report_date").alias("day")).agg(F.sum("cost").alias("cost"))
    before = Window.partitionBy("project_id", "campaign_id").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    judged = daily.withColumns({"usual_cost": F.percentile("cost", F.lit(0.5)).over(before), "n_days": F.count("cost").over(before).cast("int")})
    kind = F.when(F.col("cost") > factor * F.col("usual_cost"), "jump").when(factor * F.col("cost") < F.col("usual_cost"), "drop")
    return judged.where((F.col("n_days") >= least_days) & (F.col("usual_cost") > 0)).withColumn("kind", kind).where("kind is not null")


SPEND_ANOMALY_DAYS_SQL = f"""
WITH d AS (SELECT project_id, campaign_id, report_date AS day, CAST(sum(cost) AS BIGINT) AS cost FROM ({UNIQUE_AD_LINES_SQL}) u
           WHERE report_date IS NOT NULL AND cost IS NOT NULL GROUP BY ALL),
     j AS (SELECT *, median(cost) OVER w AS usual_cost, CAST(count(*) OVER w AS INTEGER) AS n_days FROM d
           WINDOW w AS (PARTITION BY project_id, campaign_id ORDER BY day RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT *, CASE WHEN cost > usual_cost THEN 'jump' ELSE 'drop' END AS kind FROM j
WHERE n_days >= 7 AND usual_cost > 0 AND (cost > 3 * usual_cost OR 3 * cost < usual_cost)
"""
