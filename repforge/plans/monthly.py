"""Monthly budget plans: daily spreads, back joins and project tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repforge.operators.calendar import spread_back_join, spread_month_to_days, tag_project
from repforge.plans.common import read_table
from repforge.session import new_location
from repforge.sinks.tables import load_table

# Dimensions and measures of a monthly budget plan.
PLAN_DIMENSIONS = ("project_id", "utm_source", "utm_medium")
PLAN_MEASURES = ("budget", "plan_clicks", "plan_leads")
PLAN_SOURCE_COLUMNS = ("plan_id", "plan_month", "budget", "plan_clicks", "plan_leads", "note", "updated_at")


def plan_daily_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows of each monthly plan (identical projected rows collapse)."""
    plans = read_table(spark, data_dir, "monthly_plans")
    return spread_month_to_days(plans, "plan_month", PLAN_DIMENSIONS, PLAN_MEASURES, dedupe=True)


PLAN_DAILY_SPREAD_SQL = """
WITH p AS (SELECT DISTINCT CAST(date_trunc('month', plan_month) AS DATE) AS m, project_id, utm_source, utm_medium,
                  budget, plan_clicks, plan_leads FROM monthly_plans),
     d AS (SELECT *, CAST(day(last_day(m)) AS INTEGER) AS month_length FROM p)
SELECT CAST(g.days AS DATE) AS days, project_id, utm_source, utm_medium,
       budget / month_length AS budget_day, plan_clicks / month_length AS plan_clicks_day,
       plan_leads / month_length AS plan_leads_day, month_length
FROM d, LATERAL (SELECT unnest(generate_series(d.m, last_day(d.m), INTERVAL 1 DAY)) AS days) g
"""


def monthly_plan_daily_spread(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Spread monthly plans to days and load them into a table partitioned by day.

    The daily rows replace the table at ``target`` (by default a new one) and
    the loaded table is returned.
    """
    daily = plan_daily_spread(spark, data_dir)
    target = target or new_location(spark, "plan_days")
    load_table(daily, target, mode="truncate", partition_by=["days"])
    return spark.read.schema(daily.schema).parquet(target).select(*daily.columns)


def plan_spread_back_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily plan rows joined back to every plan row of the same dimensions and month."""
    plans = read_table(spark, data_dir, "monthly_plans")
    return spread_back_join(plans, "plan_month", PLAN_DIMENSIONS, PLAN_MEASURES, PLAN_SOURCE_COLUMNS)


PLAN_SPREAD_BACK_JOIN_SQL = f"""
SELECT s.*, p.plan_id, p.plan_month, p.budget, p.plan_clicks, p.plan_leads, p.note, p.updated_at
FROM ({PLAN_DAILY_SPREAD_SQL}) s JOIN monthly_plans p
  ON s.project_id IS NOT DISTINCT FROM p.project_id AND s.utm_source IS NOT DISTINCT FROM p.utm_source
 AND s.utm_medium IS NOT DISTINCT FROM p.utm_medium
 AND date_trunc('month', s.days) = date_trunc('month', p.plan_month)
"""


def tag_plans_with_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plan with its project's client and object and its month's first and last day."""
    plans = read_table(spark, data_dir, "monthly_plans").select("plan_id", "project_id", "plan_month")
    projects = read_table(spark, data_dir, "projects").groupBy("project_id").agg(
        # One row per project id even if the projects table repeats one, chosen deterministically.
        F.min(F.struct("client", "object")).alias("_p")
    ).select("project_id", "_p.client", "_p.object")
    tagged = tag_project(plans.join(projects, "project_id", "left"), "plan_month")
    return tagged.select("plan_id", "project_id", "plan_month", "client", "object", "period_start", "period_end")


TAG_PLANS_WITH_PROJECT_SQL = """
SELECT m.plan_id, m.project_id, m.plan_month, p.client, p.object,
       CAST(date_trunc('month', m.plan_month) AS DATE) AS period_start, last_day(m.plan_month) AS period_end
FROM monthly_plans m LEFT JOIN projects p USING (project_id)
"""
