"""Column expressions: numbers, dates, phones, patterns, transliteration."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from repforge.functions import (
    count_matches,
    cutoff_date,
    epoch_day_key,
    first_match,
    normalize_phone,
    parse_int,
    parse_report_date,
    parse_rounded_int,
)
from repforge.functions.text import query_param, url_query

NBSP, MINUS = "\u00a0", "\u2212"

NUMBERS = [
    (f"1{NBSP}234", 1234, 1234),
    ("1 234", None, 1234),
    ("12.7", 12, 13),
    ("2,5", None, 2),
    ("3,5", None, 4),
    ("1,234", None, 1),
    ("1,234.5", None, None),
    ("100 ₽", 100, 100),
    (f"{MINUS}5", 5, 5),
    ("1e3", 1000, 1000),
    ("1f", None, None),
    ("3000000000", None, None),
    ("-", None, None),
    ("", None, None),
    (None, None, None),
    (" 42 ", 42, 42),
    ("-12.7", -12, -13),
    ("0x1A", None, None),
]


def test_number_parsers(spark):
    df = spark.createDataFrame([(r,) for r, _, _ in NUMBERS], "raw string")
    got = df.select("raw", parse_int("raw").alias("i"), parse_rounded_int("raw").alias("r")).collect()
    assert [(g.raw, g.i, g.r) for g in got] == NUMBERS


def test_report_date(spark):
    cases = [("2023-01-05", dt.date(2023, 1, 5)), ("2023/1/5", dt.date(2023, 1, 5)), ("2023", None),
             ("2023-01-05 00:00:00", dt.date(2023, 1, 5)), ("05.01.2023", None), ("", None), (None, None),
             ("2023-02-30", None), ("2023-01/05", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    assert [r[0] for r in df.select(parse_report_date("s")).collect()] == [e for _, e in cases]


def test_epoch_day_key(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 15),), (dt.date(2024, 1, 1),), (dt.date(1969, 12, 31),)], "d date")
    assert [r[0] for r in df.select(epoch_day_key("d")).collect()] == ["19797", "19723", "-1"]


PHONES = [
    ("+7 (912) 345-67-89", "9123456789", "6789"),
    ("8-912-345-67-89", "9123456789", "6789"),
    ("123-45", "12345", "2345"),
    ("912.345.6789", "2.345.6789", "6789"),
    (None, None, None),
]


def test_normalize_phone(spark):
    df = spark.createDataFrame([(p,) for p, _, _ in PHONES], "phone string")
    got = df.select(normalize_phone("phone", 10), normalize_phone("phone", 4)).collect()
    assert [(a, b) for a, b in got] == [(x, y) for _, x, y in PHONES]
    twice = df.select(normalize_phone(normalize_phone("phone", 10), 10)).collect()
    assert [r[0] for r in twice] == [x for _, x, _ in PHONES]
    for bad in (0, 11, 2.5, True):
        with pytest.raises(ValueError):
            normalize_phone("phone", bad)


def test_count_and_first_match(spark):
    df = spark.createDataFrame([("aaaa",), ("a.b",), (None,)], "t string")
    assert [r[0] for r in df.select(count_matches("t", "aa")).collect()] == [2, 0, 0]
    assert [r[0] for r in df.select(count_matches("t", ".")).collect()] == [4, 3, 0]
    df2 = spark.createDataFrame([("abc 12",), ("abc",), ("!",), (None,)], "t string")
    m = first_match("t", ["[0-9]+", "[a-z]+"])
    got = [(r.p, r.m) for r in df2.select(m["pattern_no"].alias("p"), m["match"].alias("m")).collect()]
    assert got == [(1, "12"), (2, "abc"), (None, None), (None, None)]


LABELS = [
    ("12 x/ Расход (руб.)", "Raskhod_rub_"),
    ("2024 Доля (%)", "_Dolya_perc"),
    ("Дата отчёта", "Data_otchëta"),
    ("Цена ед", "Tsena_yed"),
    ("объект", "obyekt"),
    ("Отсев", "Ot·sev"),
    ("БОРЩ", "BORSHCH"),
    ("a  b.c-d", "a_b_c_d"),
    ("чёщыфйшьъ:", "chëshchyfysh:"),
]


def test_cutoff_date(spark):
    days = [dt.date(2023, 1, d) for d in range(1, 13)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(cutoff_date(F.col("d"), "Thursday", 2, "2023-01-01", "2023-01-12")).collect()]
    assert got == [dt.date(2023, 1, 3)] * 3 + [dt.date(2023, 1, 10)] * 9
    none = df.select(cutoff_date(F.col("d"), "thursday", 2, "2023-01-04", "2023-01-06")).collect()
    assert all(r[0] is None for r in none)


def test_url_params(spark):
    urls = [
        ("https://x.example/p?utm_source=a%20b&utm_term=%D0%BE%D0%BA&utm_source=second#frag",),
        ("https://x.example/p?utm_medium=&yclid=1+2",),
        ("https://x.example/p",),
        (None,),
    ]
    df = spark.createDataFrame(urls, "u string")
    q = url_query("u")
    got = df.select(query_param(q, "utm_source"), query_param(q, "utm_term"), query_param(q, "utm_medium"),
                    query_param(q, "yclid")).collect()
    assert [tuple(r) for r in got] == [
        ("a b", "ок", None, None),
        (None, None, "", "1+2"),
        (None, None, None, None),
        (None, None, None, None),
    ]
