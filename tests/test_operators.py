"""Table operators on small rows built here, including odd rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from repforge.operators.apply import safe_map
from repforge.operators.calendar import (
    reporting_calendar,
    reporting_periods,
    spread_back_join,
    spread_month_to_days,
    tag_project,
)
from repforge.operators.fill import fill_forward
from repforge.operators.latest import latest_per_key, upsert_latest
from repforge.operators.unions import union_fill, union_strict


@pytest.fixture()
def spend(spark):
    rows = [("a", 290.0, 58, "x"), ("a", 290.0, 58, "x"), ("b", 29.0, None, "y"), (None, 58.0, 0, "z")]
    df = spark.createDataFrame(rows, "source string, cost double, clicks int, note string")
    return df.withColumn("month", F.lit(dt.date(2024, 2, 10)))


def test_spread_month_to_days(spend):
    daily = spread_month_to_days(spend, "month", ["source"], ["cost", "clicks"])
    assert daily.columns == ["days", "source", "cost_day", "clicks_day", "month_length"]
    got = daily.collect()
    assert len(got) == 87
    assert {r.month_length for r in got} == {29}
    per = {(r.source, r.cost_day, r.clicks_day) for r in got}
    assert per == {("a", 10.0, 2.0), ("b", 1.0, None), (None, 2.0, 0.0)}
    assert spread_month_to_days(spend, "month", ["source"], ["cost", "clicks"], dedupe=False).count() == 116
    back = spread_back_join(spend, "month", ["source"], ["cost", "clicks"], ["cost", "note"])
    assert back.columns == [*daily.columns, "cost", "note"]
    assert back.count() == 116


def test_spread_conserves_totals_without_dedupe(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", None]), float(rnd.randint(0, 1000)), dt.date(2024, rnd.randint(1, 12), 5))
            for _ in range(200)]
    df = spark.createDataFrame(rows, "s string, v double, m date")
    daily = spread_month_to_days(df, "m", ["s"], ["v"], dedupe=False)
    total = daily.agg(F.sum("v_day")).first()[0]
    assert abs(total - sum(r[1] for r in rows)) < 1e-6


def test_spread_has_no_join(spend):
    plan = spread_month_to_days(spend, "month", ["source"], ["cost"])._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Generate" in plan


def test_reporting_calendar(spark):
    cal = reporting_calendar(spark, "2023-01-01", "2023-01-12", "Thursday", 2).collect()
    exp = [dt.date(2023, 1, 3)] * 3 + [dt.date(2023, 1, 10)] * 9
    assert [r.cutoff_date for r in cal] == exp
    assert [r.report_date for r in cal] == [d + dt.timedelta(days=2) for d in exp]
    assert reporting_calendar(spark, "2022-09-01", "2023-06-01", "thursday", 2).count() == 274
    assert all(r.cutoff_date is None for r in reporting_calendar(spark, "2023-01-04", "2023-01-06").collect())
    monday = reporting_calendar(spark, "2023-01-01", "2023-01-31", "monday", 2).collect()
    assert {r.cutoff_date.weekday() for r in monday} == {5}
    with pytest.raises(ValueError):
        reporting_calendar(spark, "2023-02-01", "2023-01-01")


def test_calendar_equals_sort_and_fill(spark):
    """The closed form equals sorting dates newest first and carrying cut-offs forward."""
    for start, end, lag in [("2023-01-01", "2023-03-01", 2), ("2024-02-03", "2024-02-20", 5), ("2023-05-01", "2023-05-02", 0)]:
        got = [(r.date, r.cutoff_date) for r in reporting_calendar(spark, start, end, "thursday", lag).collect()]
        s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
        a = (3 - lag) % 7
        days = [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]
        cuts = [d for d in days if d.weekday() == a]
        exp = []
        for d in days:
            nxt = [c for c in cuts if c >= d]
            exp.append((d, nxt[0] if nxt else (cuts[-1] if cuts else None)))
        assert got == exp


def test_periods_and_tags(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 3, 15)), (2, dt.date(2024, 1, 1))], "id int, d date")
    got = {(r.id, r.period): (r.period_start, r.period_end) for r in reporting_periods(df, "d", keep=["id"]).collect()}
    assert got[(1, "previous_month")] == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    assert got[(1, "month_to_date")] == (dt.date(2024, 3, 1), dt.date(2024, 3, 15))
    assert got[(2, "previous_month")] == (dt.date(2023, 12, 1), dt.date(2023, 12, 31))
    assert got[(2, "month_to_date")] == (dt.date(2024, 1, 1), dt.date(2024, 1, 1))
    tags = {r.id: (r.period_start, r.period_end) for r in tag_project(df, "d").collect()}
    assert tags == {1: (dt.date(2024, 3, 1), dt.date(2024, 3, 31)), 2: (dt.date(2024, 1, 1), dt.date(2024, 1, 31))}


def test_fill_forward_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for f in (1, 2, 3):
        for ln in range(1, 400):
            v = rnd.choice([None, None, "", "x", "y"]) if rnd.random() < 0.7 else None
            rows.append((f, ln, v))
            if rnd.random() < 0.1:
                rows.append((f, ln, v))  # a copy of the line
    rows.append((None, 1, "k"))
    rows.append((None, 2, None))
    df = spark.createDataFrame(rows, "f long, ln int, v string")
    got = fill_forward(df, "v", "ln", keys=["f"], bucket_size=16).collect()
    last, exp = {}, {}
    for f, ln, v in sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0, r[1])):
        if v is not None:
            last[f] = v
        exp[(f, ln)] = v if v is not None else last.get(f)
    assert len(got) == len(rows)
    assert all(r.v_filled == exp[(r.f, r.ln)] for r in got)


def test_unions(spark):
    a = spark.createDataFrame([(1,)], "a int")
    b = spark.createDataFrame([("x", 2)], "a string, b int")
    u = union_fill(a, b)
    assert u.dtypes == [("a", "string"), ("b", "int")]
    assert sorted(tuple(r) for r in u.collect()) == [("1", None), ("x", 2)]
    with pytest.raises(ValueError):
        union_strict(a, b)
    c = spark.createDataFrame([(2,), (2,)], "a int")
    assert union_strict(a, c).count() == 3


RECORDS = [
    (1, '{"a":1,"b":{"z":1,"y":[1,2]}}'),
    (2, '{"a":null,"c":["x"]}'),
    (3, '{"b":true}'),
    (4, "{}"),
    (5, "[1]"),
    (6, "{bad"),
    (7, None),
]


def test_safe_map(spark):
    df = spark.createDataFrame([(1, "1"), (2, "x"), (3, None)], "id long, v string")
    out = {r.id: r for r in safe_map(df, lambda v: float(int(v)), "v", "id", "double").collect()}
    assert (out[1].success, out[1].result, out[1].error) == (True, 1.0, None)
    assert out[2].success is False and out[2].result is None and out[2].error
    assert out[3].success is False
    with pytest.raises(Exception):
        safe_map(df, lambda v: float(int(v)), "v", "id", "double", capture=False).collect()


def test_latest_per_key_and_upsert(spark):
    rows = [("k1", 1, "a"), ("k1", 3, "b"), ("k1", 2, "c"), (None, 1, "n1"), (None, 5, "n2"), ("k2", 1, "d")]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    got = {r.k: (r.v, r.n) for r in latest_per_key(df, ["k"], [F.col("t")], count_as="n").collect()}
    assert got == {"k1": ("b", 3), None: ("n2", 2), "k2": ("d", 1)}
    empty = spark.createDataFrame([], df.schema)
    once = upsert_latest(empty, df, ["k"], ["t"])
    twice = upsert_latest(once, df, ["k"], ["t"])
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    part = upsert_latest(upsert_latest(empty, df.where("t >= 2"), ["k"], ["t"]), df.where("t < 2"), ["k"], ["t"])
    assert sorted(map(tuple, part.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
