"""Loads, chunking, conflict policies and restartable loads, on rows built here."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from repforge.plans import loads


@pytest.fixture()
def people(spark):
    rows = [(i, f"name {i}", dt.date(2024, 1, 1 + i % 3) if i % 5 else None) for i in range(100)]
    return spark.createDataFrame(rows, "id long, name string, day date")


def test_daily_run_entry(spark, sf001, scratch):
    t = f"{scratch}/daily"
    out = loads.daily_run_entry(spark, sf001, ["project=1001", "date=2024-06-15", "truncate=TRUE", "bare"], target=t)
    rows = out.collect()
    assert rows and all(r.project_id == 1001 and dt.date(2024, 5, 1) <= r.report_date <= dt.date(2024, 6, 15) for r in rows)
    again = loads.daily_run_entry(spark, sf001, ["project=1001", "date=2024-06-15", "truncate=no"], target=t)
    assert again.count() == 2 * len(rows)
    small = loads.daily_run_entry(spark, sf001, ["project=1001", "date=2024-06-15", "truncate=TRUE", "max_size=0.01"],
                                  target=f"{scratch}/daily2")
    assert small.count() == len(rows)
    for bad in (["date=2024-06-15"], ["project=x", "date=2024-06-15"], ["project=1001", "date=15.06.2024"]):
        with pytest.raises(ValueError):
            loads.daily_run_entry(spark, sf001, bad, target=f"{scratch}/never")
    assert not os.path.exists(f"{scratch}/never")


def test_latest_upsert_idempotent(spark, sf0001, scratch):
    t = f"{scratch}/latest"
    # Two months, as the table has a partition for each day.
    typed = loads.ad_rows(spark, sf0001).where("report_date is null or report_date >= '2024-11-01'")
    once = sorted(map(tuple, loads.merge_latest_ad_rows(spark, typed, t).collect()), key=repr)
    twice = sorted(map(tuple, loads.merge_latest_ad_rows(spark, typed, t).collect()), key=repr)
    assert once == twice
    t2 = f"{scratch}/latest2"
    loads.merge_latest_ad_rows(spark, typed.where("line_no % 2 = 0"), t2)
    split = sorted(map(tuple, loads.merge_latest_ad_rows(spark, typed.where("line_no % 2 = 1"), t2).collect()), key=repr)
    assert split == once
    keys = typed.select(*loads.LATEST_KEY).distinct().count()
    assert len(once) == keys


def test_validation_quarantine(spark, sf0001, scratch):
    t = f"{scratch}/checked"
    out = loads.ad_stats_validation_quarantine(spark, sf0001, t)
    assert out.count() == spark.read.parquet(f"{sf0001}/ad_stats.parquet").count()
    clean = loads.clean_table(spark, t)
    quarantine = loads.quarantine_table(spark, t)
    assert clean.count() + quarantine.count() == out.count()
    assert clean.where(F.col("reason").isNotNull()).count() == 0
    bad = clean.where(F.col("report_date").isNull() | (F.col("clicks") > F.col("impressions")) | (F.col("clicks") < 0))
    assert bad.count() == 0
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"bad_date", "bad_number", "negative", "clicks_over_impressions"} and reasons

def test_cli_parses_tokens():
    from repforge.plans.loads import parse_cli_args

    assert parse_cli_args(["project=1001", "date=2024-06-15", "filter=a=b", "flag", "project=7", "x="]) == {
        "project": "1001", "date": "2024-06-15", "filter": "a=b", "x": ""}
