"""File readers on small files written by the test."""

import os
import random
import time

import pytest

from repforge.sources.files import choose_file, fetch_file, list_folder, read_delimited, read_quoted, read_raw


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_read_delimited_detects_separator_header_and_types(spark, scratch):
    _write(f"{scratch}/a/leads.csv", "Дата;Сумма;Комментарий\n2024-01-05;12.5;ok\n2024-01-06;7;позвонить\n")
    df = read_delimited(spark, f"{scratch}/a/leads.csv")
    assert df.columns == ["Дата", "Сумма", "Комментарий"]
    assert dict(df.dtypes)["Сумма"] == "double"
    assert sorted(r["Комментарий"] for r in df.collect()) == ["ok", "позвонить"]
    _write(f"{scratch}/b/plain.tsv", "1\t2\n3\t4\n")
    nohead = read_delimited(spark, f"{scratch}/b/plain.tsv")
    assert nohead.count() == 2 and len(nohead.columns) == 2
    given = read_delimited(spark, f"{scratch}/b/plain.tsv", sep="\t", header=True)
    assert given.columns == ["1", "2"] and given.count() == 1


def test_list_folder_and_choose(spark, scratch):
    root = f"{scratch}/exports"
    for i, name in enumerate(["costs_1.csv", "COSTS_2.CSV", "plan.tsv"]):
        _write(f"{root}/p/{name}", "x\n")
        t = time.time() - 1000 + i * 10
        os.utime(f"{root}/p/{name}", (t, t))
    listing = list_folder(spark, root, pattern="costs_")
    assert sorted(r.name for r in listing.collect()) == ["COSTS_2.CSV", "costs_1.csv"]
    newest = choose_file(listing, pattern="costs_", mime_col=None, id_col="path")
    oldest = choose_file(listing, pattern="costs_", rule="oldest", mime_col=None, id_col="path")
    assert (newest.name, oldest.name) == ("COSTS_2.CSV", "costs_1.csv")
    with pytest.raises(FileNotFoundError):
        choose_file(listing, pattern="nothing", mime_col=None, id_col="path")


@pytest.fixture()
def small_splits(spark):
    """Files are cut into splits of 100 bytes, so that most records meet a border."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100b")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_quoted_fields_come_back_whole_over_split_borders(spark, scratch, small_splits):
    rng = random.Random(4)
    parts = ["заказ", ";", '"', "\n", "\r", "\r\n", " ", "\\", "x" * 90, "\n\n", ","]
    values = ["", " a ", "\n", '"', None] + ["".join(rng.choices(parts, k=rng.randint(1, 8))) for _ in range(150)]
    quote = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    for name, own in (("a.txt", values[:60]), ("b.txt", values[60:])):
        _write(f"{scratch}/crm/{name}", "id;text;end\n" + "".join(f"{values.index(v)};{quote(v)};{quote(v)}\n" for v in own))
    got = {int(r["id"]): (r["text"], r["end"]) for r in read_quoted(spark, f"{scratch}/crm").collect()}
    assert got == {values.index(v): (v, v) for v in values}
    assert spark.read.text(f"{scratch}/crm").rdd.getNumPartitions() > 20
    _write(f"{scratch}/crm/c.txt", "id;other\n")
    with pytest.raises(ValueError):
        read_quoted(spark, f"{scratch}/crm")


def test_delimited_files_with_line_breaks_in_fields(spark, scratch, small_splits):
    long = "one\ntwo;\n" + "three " * 30
    _write(f"{scratch}/a.csv", f'id;note\n1;"{long}"\n2;plain\rtext\n3;"x"\n')
    assert {r["id"]: r["note"] for r in read_delimited(spark, f"{scratch}/a.csv").collect()} == {1: long, 2: "plain\rtext", 3: "x"}
    _write(f"{scratch}/b.csv", 'id;note\n1;a 5" pipe\n2;another 6" pipe\n3;"open\n4;end\n')  # quotes that aren't around fields
    assert read_delimited(spark, f"{scratch}/b.csv").count() == 4
    _write(f"{scratch}/c.csv", 'id;note\n1;a 5" pipe\n2;x\n3;y\n4;a 6" pipe\n')
    both = read_delimited(spark, [f"{scratch}/a.csv", f"{scratch}/c.csv"])
    assert sorted(r["note"] for r in both.collect()) == sorted([long, "plain\rtext", "x", 'a 5" pipe', "x", "y", 'a 6" pipe'])


def test_raw_lines_are_numbered_over_splits(spark, scratch, small_splits):
    lines = ["\ufeffa;b"] + [f"{i};x\ry" if i % 3 else "\r" for i in range(1, 100)]
    _write(f"{scratch}/raw.txt", "\n".join(lines) + "\n")
    got = [(r["line_no"], r["V1"], r["V2"]) for r in read_raw(spark, f"{scratch}/raw.txt", line_numbers=True).orderBy("line_no").collect()]
    assert got == [(1, "a", "b")] + [(i + 1, str(i), "x\ry") for i in range(1, 100) if i % 3]


def test_fetched_files_follow_the_policy(spark, scratch):
    _write(f"{scratch}/from/a.txt", "new\r\n")
    text = lambda path: open(path, newline="").read()
    place = f"{scratch}/data/a.txt"
    assert fetch_file(spark, f"{scratch}/from/a.txt", place, "error") == place and text(place) == "new\r\n"
    _write(place, "old")
    with pytest.raises(FileExistsError):
        fetch_file(spark, f"{scratch}/from/a.txt", place, "error")
    assert fetch_file(spark, f"{scratch}/from/a.txt", place, "skip") == place and text(place) == "old"
    copies = {fetch_file(spark, f"{scratch}/from/a.txt", place) for _ in range(2)}
    assert len(copies) == 2 and text(place) == "old" and {text(c) for c in copies} == {"new\r\n"}
    assert fetch_file(spark, f"{scratch}/from/a.txt", place, "overwrite") == place and text(place) == "new\r\n"
    with pytest.raises(ValueError):
        fetch_file(spark, f"{scratch}/from/a.txt", place, "other")
