"""Call-tracking reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repforge.functions.text import normalize_phone
from repforge.plans.common import is_answered, read_table

# Base-2 logarithm of the cells in a distinct-caller sketch: a standard error of 0.8%, exact for small groups.
CALLER_SKETCH_LG = 14


def call_answer_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, answered calls, answer rate and mean answered duration per project and start day."""
    calls = read_table(spark, data_dir, "calls")
    ans = is_answered("call_status")
    g = calls.groupBy("project_id", F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(ans).alias("answered"),
        F.avg(F.when(ans, F.col("duration_sec"))).alias("avg_duration"),
    )
    return g.select("project_id", "day", "calls", "answered",
                    (F.col("answered") / F.col("calls")).alias("answer_rate"), "avg_duration")


CALL_ANSWER_RATE_DAILY_SQL = """
SELECT project_id, CAST(started_at AS DATE) AS day, count(*) AS calls,
       count(*) FILTER (WHERE lower(trim(call_status)) = 'answered') AS answered,
       (count(*) FILTER (WHERE lower(trim(call_status)) = 'answered')) / count(*) AS answer_rate,
       avg(duration_sec) FILTER (WHERE lower(trim(call_status)) = 'answered') AS avg_duration
FROM calls GROUP BY ALL
"""


def unique_callers_approx(spark: SparkSession, data_dir: str, lg_cells: int = CALLER_SKETCH_LG) -> DataFrame:
    """Estimated distinct caller phone keys per project and month (HyperLogLog sketch).

    The sketch merges map-side, so the estimate costs one small shuffle of
    sketches instead of a shuffle of every distinct phone.
    """
    calls = read_table(spark, data_dir, "calls")
    key = normalize_phone("caller", 10)
    keyed = calls.select("project_id", F.trunc(F.to_date("started_at"), "month").alias("month"), key.alias("k"))
    keyed = keyed.where(F.col("k").isNotNull() & (F.col("k") != ""))
    return keyed.groupBy("project_id", "month").agg(F.hll_sketch_estimate(F.hll_sketch_agg("k", lg_cells)).alias("callers_approx"))
