"""The table of typed ad lines, and the spend reports that read it."""

import os

import duckdb
import pytest

from repforge.plans import ads, loads, returns
from repforge.plans.common import UNIQUE_AD_LINES_SQL, read_table
from tests.helpers import duck, spark_rows

REPORTS = [
    (ads.daily_cost_by_source, ads.DAILY_COST_BY_SOURCE_SQL),
    (ads.weekly_report_rollup, ads.WEEKLY_REPORT_ROLLUP_SQL),
    (ads.top_campaigns_by_cost, ads.TOP_CAMPAIGNS_BY_COST_SQL),
    (ads.late_rows_report, ads.LATE_ROWS_REPORT_SQL),
    (ads.cost_per_lead_monthly, ads.COST_PER_LEAD_MONTHLY_SQL),
    (ads.month_to_date_pacing, ads.MONTH_TO_DATE_PACING_SQL),
    (ads.weekly_project_summary, ads.WEEKLY_PROJECT_SUMMARY_SQL),
    (ads.plan_vs_fact_daily, ads.PLAN_VS_FACT_DAILY_SQL),
    (ads.ad_device_mix, ads.AD_DEVICE_MIX_SQL),
    (ads.spend_anomaly_days, ads.SPEND_ANOMALY_DAYS_SQL),
]


@pytest.fixture(scope="module")
def few_days(data_root, tmp_path_factory):
    """The tables of a data folder, with the ad rows of some days and of unknown ones."""
    source, folder = os.path.join(data_root, "sf0.01"), tmp_path_factory.mktemp("few_days")
    for name in os.listdir(source):
        if name != "ad_stats.parquet":
            os.symlink(os.path.join(source, name), folder / name)
    kept = "report_date IS NULL OR regexp_matches(report_date, '^2024[-/]0[56][-/]0')"
    duckdb.sql(f"COPY (SELECT * FROM '{source}/ad_stats.parquet' WHERE {kept}) TO '{folder}/ad_stats.parquet'")
    return str(folder)


@pytest.fixture(scope="module")
def lines(spark, few_days, tmp_path_factory):
    """Landed in two loads that share a third of the rows."""
    target, landed = str(tmp_path_factory.mktemp("lines") / "ad_lines"), read_table(spark, few_days, "ad_stats")
    loads.merge_ad_lines(spark, landed.where("line_no % 3 < 2"), target)
    return loads.merge_ad_lines(spark, landed.where("line_no % 3 > 0"), target)


def test_every_line_is_kept_once(lines, few_days):
    assert spark_rows(lines) == duck(few_days, UNIQUE_AD_LINES_SQL)


@pytest.mark.parametrize("report,sql", REPORTS, ids=[r.__name__ for r, _ in REPORTS])
def test_reports_read_typed_lines(spark, few_days, lines, report, sql):
    assert spark_rows(report(spark, few_days, lines=lines)) == duck(few_days, sql)


def test_returns_read_typed_lines(spark, few_days, lines):
    for report in (returns.source_return_monthly, returns.campaign_name_normalization):
        assert spark_rows(report(spark, few_days, lines=lines)) == spark_rows(report(spark, few_days))


def test_reports_on_few_days_prune_partitions(spark, few_days, lines):
    plan = ads.month_to_date_pacing(spark, few_days, lines=lines)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(report_date" in plan


def test_a_new_day_leaves_other_days_untouched(spark, few_days, scratch):
    landed, target = read_table(spark, few_days, "ad_stats"), f"{scratch}/ad_lines"
    files = lambda: {f for day, _, names in os.walk(target) for f in names if "report_date=2024-05" in day and f.endswith(".parquet")}
    loads.merge_ad_lines(spark, landed.where("report_date like '2024_05%'"), target)
    before = files()
    both = loads.merge_ad_lines(spark, landed.where("report_date like '2024_06_01%'"), target)
    assert before and files() == before
    assert both.where("report_date = '2024-06-01'").count() > 0
