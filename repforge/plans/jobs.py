"""Job-run monitoring and the command-line arguments of the loading jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repforge.operators.calendar import reporting_periods
from repforge.operators.records import nested_to_json, parse_key_values
from repforge.plans.common import read_table


def job_run_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous full month and month to date of each run's start day."""
    runs = read_table(spark, data_dir, "job_runs")
    return reporting_periods(runs, F.to_date("started_at"), keep=["run_id"])


JOB_RUN_PERIODS_SQL = """
SELECT run_id, 'previous_month' AS period, CAST(started_at AS DATE) AS as_of,
       CAST(date_trunc('month', started_at) - INTERVAL 1 MONTH AS DATE) AS period_start,
       CAST(date_trunc('month', started_at) - INTERVAL 1 DAY AS DATE) AS period_end FROM job_runs
UNION ALL
SELECT run_id, 'month_to_date', CAST(started_at AS DATE), CAST(date_trunc('month', started_at) AS DATE),
       CAST(started_at AS DATE) FROM job_runs
"""


def job_run_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's ``key=value`` arguments as typed columns, one per key."""
    runs = read_table(spark, data_dir, "job_runs")
    return parse_key_values(runs, "args", keep=["run_id"])


def job_runs_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job runs with the argument list serialised to JSON text."""
    return nested_to_json(read_table(spark, data_dir, "job_runs"))


def job_run_failures_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs started, failed, unfinished and of unknown status per day and job."""
    runs = read_table(spark, data_dir, "job_runs")
    return runs.groupBy(F.to_date("started_at").alias("day"), "job").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("finished_at").isNull()).alias("unfinished"),
        F.count_if(F.col("status").isNull()).alias("unknown"),
    )


JOB_RUN_FAILURES_DAILY_SQL = """
SELECT CAST(started_at AS DATE) AS day, job, count(*) AS runs,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE finished_at IS NULL) AS unfinished,
       count(*) FILTER (WHERE status IS NULL) AS unknown
FROM job_runs GROUP BY ALL
"""
