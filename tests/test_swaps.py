"""Table replacement that is stopped at every step, dropped tables, partition replacement and the list of replaced copies."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from repforge.plans import loads
from tests.helpers import duck, spark_rows


def ids(spark, place):
    return sorted(r["id"] for r in spark.read.parquet(place).select("id").collect())


def files_of(table):
    return {os.path.join(at, name) for at, _, names in os.walk(table) for name in names if name.endswith(".parquet")}


def few_days(spark, tables):
    """Typed ad rows of some days and those without a date."""
    return loads.ad_rows(spark, tables).where("report_date is null or report_date between '2024-10-28' and '2024-11-04'")


def test_merging_one_day_leaves_other_days(spark, sf0001, scratch):
    t = f"{scratch}/latest"
    typed = few_days(spark, sf0001)
    whole = sorted(map(tuple, loads.merge_latest_ad_rows(spark, typed, t).collect()), key=repr)
    before, some = files_of(t), typed.where("report_date is not null").first()["report_date"]
    for day in (F.col("report_date") == some, F.col("report_date").isNull()):
        merged = loads.merge_latest_ad_rows(spark, typed.where(day), t)
        assert sorted(map(tuple, merged.collect()), key=repr) == whole
    assert {f for f in before - files_of(t)} == {f for f in before if f"={some}/" in f or "__HIVE_DEFAULT" in f}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_cleanup_list_matches_sql(spark, data_root, size):
    tables = os.path.join(data_root, size)
    assert spark_rows(loads.table_swap_cleanup(spark, tables)) == duck(tables, loads.TABLE_SWAP_CLEANUP_SQL)
