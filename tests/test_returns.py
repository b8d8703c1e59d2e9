"""Attribution, gaps, audits and relabelling on small tables whose results are worked out by hand."""

import datetime as dt

import pytest
from repforge.plans import monthly, returns
from repforge.sources.files import apply_column_types, choose_file, list_folder, read_delimited, read_raw

T = lambda text: dt.datetime.fromisoformat(text)


def _save(df, folder, name):
    df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


@pytest.fixture()
def tables(spark, scratch):
    """Leads and calls of made-up phone numbers, ad rows and projects."""
    leads = [(1, 1001, T("2024-01-01T10:00"), "+7 (900) 000-00-01", " Search ", "100"), (2, 1001, T("2024-01-03T10:00"), "89000000001", None, "50,4"),
             (3, 1001, T("2024-01-03T10:00"), "9000000001", "Email", "x"), (4, 1002, T("2024-01-01T10:00"), "9000000001", "cpc", None),
             (5, 1001, T("2024-01-01T10:00"), None, "cpc", "1")]
    calls = [(10, 1001, T("2024-01-02T00:00"), "9000000001", "answered"), (11, 1001, T("2024-01-03T10:00"), "8 900 000 00 01", " ANSWERED "),
             (12, 1001, T("2023-12-31T00:00"), "9000000001", "missed"), (13, 1001, T("2024-02-01T00:00"), None, "answered")]
    _save(spark.createDataFrame(leads, "lead_id long, project_id long, created_at timestamp_ntz, phone string, utm_source string, amount string"), scratch, "leads")
    _save(spark.createDataFrame(calls, "call_id long, project_id long, started_at timestamp_ntz, caller string, call_status string"), scratch, "calls")
    ads = [(1, 1, 1001, "2024-01-05", "search", "10", "1 234,56"), (1, 1, 1001, "2024-01-05", "search", "10", "1 234,56"),
           (1, 2, 1001, "2024-01-07", "search", "1", "100 ₽"), (1, 3, 1001, None, "search", "1", "−5"), (1, 4, 1001, "2024/1/6", None, "x", "0")]
    _save(spark.createDataFrame(ads, "file_id long, line_no int, project_id long, report_date string, utm_source string, clicks string, cost string"), scratch, "ad_stats")
    projects = [(1001, dt.date(2024, 1, 3), dt.date(2024, 1, 9)), (1002, dt.date(2024, 12, 30), None), (1003, dt.date(2024, 5, 1), dt.date(2024, 4, 1))]
    _save(spark.createDataFrame(projects, "project_id long, started_on date, ended_on date"), scratch, "projects")
    return scratch


def test_calls_take_the_latest_earlier_lead(spark, tables):
    got = {r["call_id"]: (r["lead_id"], r["source"]) for r in returns.call_source_attribution(spark, tables).collect()}
    assert got == {10: (1, "search"), 11: (3, "email"), 12: (None, None), 13: (None, None)}


def test_money_by_source(spark, tables):
    got = {(r["project_id"], str(r["month"]), r["source"]): tuple(r)[3:] for r in returns.source_return_monthly(spark, tables).collect()}
    assert got == {
        (1001, "2024-01-01", "search"): (11, 1335, 1, 1, 100, (100 - 1335) / 1335),
        (1001, "2024-01-01", None): (None, 0, 1, 0, 50, None),
        (1001, "2024-01-01", "email"): (None, None, 1, 1, None, None),
        (1001, "2024-01-01", "cpc"): (None, None, 1, 0, 1, None),
        (1002, "2024-01-01", "cpc"): (None, None, 1, 0, None, None),
        (1001, "2024-02-01", None): (None, None, 0, 1, None, None),
    }


def test_missing_days(spark, tables):
    got = sorted((r["project_id"], str(r["gap_start"]), str(r["gap_end"]), r["n_days"]) for r in returns.missing_report_days(spark, tables).collect())
    assert got == [(1001, "2024-01-03", "2024-01-04", 2), (1001, "2024-01-08", "2024-01-09", 2), (1002, "2024-12-30", "2024-12-31", 2)]


def test_cost_audit(spark, tables):
    assert [tuple(r) for r in returns.cost_parse_audit(spark, tables).collect()] == [(1001, 4, 4, 2, 1340, 1235, 1, 5)]


def test_campaign_names_meet(spark):
    names = ["\tЁлка Акция ", "елка акция", "ёлка АКЦИЯ", "елка  акция"]
    keys = spark.createDataFrame([(n,) for n in names], "n string").select(returns.campaign_name_key("n").alias("k")).collect()
    assert [r["k"] for r in keys] == ["елка акция"] * 3 + ["елка  акция"]


def test_column_types(spark):
    df = spark.createDataFrame([(7, " x ", "1234,56", "12.9", "2024-01-02")], "id int, a string, b string, c string, d string")
    assert apply_column_types(df, "cdiD", keep=["id"]).first().asDict() == {"id": 7, "a": " x ", "b": None, "c": 12, "d": dt.date(2024, 1, 2)}
    assert apply_column_types(df, "c", keep=["id"]).columns == df.columns and apply_column_types(df, "-c-_", keep=["id"]).columns == ["id", "b"]
    for bad in ("cc", "cdiX"):
        with pytest.raises(ValueError):
            apply_column_types(df, bad, keep=["id"])


def test_files_of_different_layout_keep_every_field(spark, scratch):
    files = {"a.csv": "Дата;Сумма\n2024-01-05;12;лишнее;ещё\n2024-01-06;\"7;5\"\n", "b.txt": "﻿Клики\tДата\r\n5\t2024-02-01\r\n", "c.txt": "1|2\n3|4\n"}
    for name, text in files.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8", newline="") as out:
            out.write(text)
    got = read_delimited(spark, scratch)
    assert set(got.columns) == {"Дата", "Сумма", "Клики", "V1", "V2", "V3", "V4"} and got.count() == 5
    rows = {tuple(v for v in r if v is not None) for r in got.select("Дата", "Сумма", "Клики", "V1", "V2", "V3", "V4").collect()}
    assert rows == {(dt.date(2024, 1, 5), "12", "лишнее", "ещё"), (dt.date(2024, 1, 6), "7;5"), (dt.date(2024, 2, 1), 5), (1, 2), (3, 4)}
    chosen = choose_file(list_folder(spark, scratch), pattern="A\\.CSV", mime_col=None, id_col="path")
    assert [tuple(r) for r in read_raw(spark, chosen["path"]).collect()] == [
        ("Дата", "Сумма", None, None), ("2024-01-05", "12", "лишнее", "ещё"), ("2024-01-06", '"7', '5"', None)]


def test_spread_is_written_by_day(spark, sf0001, scratch):
    import os

    monthly.monthly_plan_daily_spread(spark, sf0001, target=f"{scratch}/days")
    assert all(name.startswith(("days=", "_", ".")) for name in os.listdir(f"{scratch}/days"))
