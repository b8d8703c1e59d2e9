"""Persons, cohorts, deal paths and inquiries against brute force in Python and DuckDB SQL."""

import datetime as dt
import os
import re
from collections import defaultdict

import pytest

from repforge.operators.components import connected_groups
from repforge.plans import customers, returns
from tests.helpers import duck, rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("job, sql", [
    (returns.call_source_attribution, returns.CALL_SOURCE_ATTRIBUTION_SQL),
    (returns.call_attribution_window, returns.CALL_ATTRIBUTION_WINDOW_SQL),
    (customers.contact_inquiries, customers.CONTACT_INQUIRIES_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_sql(spark, tables, job, sql):
    assert spark_rows(job(spark, tables)) == duck(tables, sql)


def persons_by_hand(leads):
    """Person of every lead, by joining leads one shared key at a time."""
    parent = {r["lead_id"]: r["lead_id"] for r in leads}

    def top(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    seen = {}
    for r in leads:
        phone = re.sub(r"[+\s()\-]", "", r["phone"] or "")[-10:]
        keys = [phone] if re.fullmatch("[0-9]{10}", phone) else []
        for key in keys + re.findall(r"[a-z0-9._-]+@[a-z0-9.-]+", (r["comment"] or "").lower()):
            a, b = top(r["lead_id"]), top(seen.setdefault((r["project_id"], key), r["lead_id"]))
            parent[max(a, b)] = min(a, b)
    return {i: top(i) for i in parent}


@pytest.fixture(scope="module")
def leads(spark, tables):
    amount = customers.parse_rounded_int("amount").alias("money")
    found = spark.read.parquet(f"{tables}/leads.parquet").select("*", amount).collect()
    return found, persons_by_hand(found)


def test_persons(spark, tables, leads):
    found, person = leads
    n = defaultdict(int)
    for p in person.values():
        n[p] += 1
    assert max(n.values()) > 2
    got = customers.lead_person_resolution(spark, tables)
    assert spark_rows(got) == rows((r["lead_id"], r["project_id"], person[r["lead_id"]], n[person[r["lead_id"]]]) for r in found)


def test_cohorts(spark, tables, leads):
    found, person = leads
    first, out = {}, defaultdict(lambda: [set(), 0, None])
    month = lambda r: r["created_at"].year * 12 + r["created_at"].month - 1
    for r in found:
        p = person[r["lead_id"]]
        first[p] = min(first.get(p, 10**9), month(r))
    for r in found:
        p = person[r["lead_id"]]
        cell = out[r["project_id"], first[p], month(r) - first[p]]
        cell[0].add(p)
        cell[1] += 1
        if r["money"] is not None:
            cell[2] = (cell[2] or 0) + r["money"]
    want = []
    for (project, start, no), (people, n, money) in out.items():
        size = len(out[project, start, 0][0])
        want.append((project, dt.date(start // 12, start % 12 + 1, 1), no, len(people), n, money, size, len(people) / size))
    assert spark_rows(customers.customer_cohorts_monthly(spark, tables)) == rows(want)


def test_deal_paths(spark, tables, leads):
    found, person = leads
    own, out = defaultdict(list), defaultdict(list)
    for r in found:
        own[person[r["lead_id"]]].append(r)
    for sent in own.values():
        since = []
        for r in sorted(sent, key=lambda r: (r["created_at"], r["lead_id"])):
            since.append(r)
            if (r["money"] or 0) > 0:
                names = [s for s in ((x["utm_source"] or "").strip().lower() for x in since) if s]
                path = " > ".join(s for i, s in enumerate(names) if i == 0 or s != names[i - 1])
                out[r["project_id"], path].append((len(since), r["money"], (r["created_at"] - since[0]["created_at"]) / dt.timedelta(days=1)))
                since = []
    want = [(*k, len(v), sum(x[0] for x in v), sum(x[1] for x in v), sum(x[2] for x in v) / len(v)) for k, v in out.items()]
    assert spark_rows(customers.deal_source_paths(spark, tables)) == rows(want)


def test_long_chains_and_crowded_keys(spark):
    """A chain of 3,000 made-up leads, each sharing one address with the next, and 3,000 leads with one phone."""
    chain = [(i * 7919 % 3000, 1, None, f"a{i}@x.ru a{i + 1}@x.ru") for i in range(3000)]
    crowd = [(i, 2, "8 900 000 00 00", None) for i in range(5000, 8000)]
    apart = [(9000, 2, "900-00", "-@"), (9001, 1, "8 900 000 00 00", None), (9002, 2, None, None)]
    table = spark.createDataFrame(chain + crowd + apart, "lead_id long, project_id long, phone string, comment string")
    got = {r["lead_id"]: r["person_id"] for r in customers.lead_persons(table).collect()}
    assert {got[i] for i in range(3000)} == {0} and {got[i] for i in range(5000, 8000)} == {5000}
    assert [got[i] for i in (9000, 9001, 9002)] == [9000, 9001, 9002]
    assert connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0
