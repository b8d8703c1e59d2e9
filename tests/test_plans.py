"""Reporting jobs against equivalent DuckDB SQL and Python brute force."""

import json
import os
import re

import pytest

from repforge.plans import ads, calls, database, exports, jobs, leads, monthly
from tests.helpers import duck, spark_rows

WITH_SQL = [
    (ads.daily_cost_by_source, ads.DAILY_COST_BY_SOURCE_SQL),
    (ads.weekly_report_rollup, ads.WEEKLY_REPORT_ROLLUP_SQL),
    (ads.top_campaigns_by_cost, ads.TOP_CAMPAIGNS_BY_COST_SQL),
    (ads.late_rows_report, ads.LATE_ROWS_REPORT_SQL),
    (ads.repeated_load_report, ads.REPEATED_LOAD_REPORT_SQL),
    (ads.fill_report_dates, ads.FILL_REPORT_DATES_SQL),
    (ads.parse_ad_counts, ads.PARSE_AD_COUNTS_SQL),
    (ads.cast_ad_columns, ads.CAST_AD_COLUMNS_SQL),
    (ads.cost_per_lead_monthly, ads.COST_PER_LEAD_MONTHLY_SQL),
    (ads.month_to_date_pacing, ads.MONTH_TO_DATE_PACING_SQL),
    (ads.weekly_project_summary, ads.WEEKLY_PROJECT_SUMMARY_SQL),
    (ads.plan_vs_fact_daily, ads.PLAN_VS_FACT_DAILY_SQL),
    (ads.ad_device_mix, ads.AD_DEVICE_MIX_SQL),
    (ads.spend_anomaly_days, ads.SPEND_ANOMALY_DAYS_SQL),
    (database.account_summary, database.ACCOUNT_SUMMARY_SQL),
    (leads.lead_day_keys, leads.LEAD_DAY_KEYS_SQL),
    (leads.lead_amounts, leads.LEAD_AMOUNTS_SQL),
    (leads.comment_number_counts, leads.COMMENT_NUMBER_COUNTS_SQL),
    (leads.comment_first_match, leads.COMMENT_FIRST_MATCH_SQL),
    (leads.comment_match_summary, leads.COMMENT_MATCH_SUMMARY_SQL),
    (leads.leads_daily_by_source, leads.LEADS_DAILY_BY_SOURCE_SQL),
    (leads.lead_status_codes, leads.LEAD_STATUS_CODES_SQL),
    (leads.source_levels, leads.SOURCE_LEVELS_SQL),
    (leads.conformed_leads, leads.CONFORMED_LEADS_SQL),
    (leads.contact_events, leads.CONTACT_EVENTS_SQL),
    (leads.safe_amounts, leads.SAFE_AMOUNTS_SQL),
    (calls.call_answer_rate_daily, calls.CALL_ANSWER_RATE_DAILY_SQL),
    (jobs.job_run_periods, jobs.JOB_RUN_PERIODS_SQL),
    (jobs.job_run_failures_daily, jobs.JOB_RUN_FAILURES_DAILY_SQL),
    (monthly.plan_daily_spread, monthly.PLAN_DAILY_SPREAD_SQL),
    (monthly.plan_spread_back_join, monthly.PLAN_SPREAD_BACK_JOIN_SQL),
    (monthly.tag_plans_with_project, monthly.TAG_PLANS_WITH_PROJECT_SQL),
    (exports.list_export_files, exports.LIST_EXPORT_FILES_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("job,sql", WITH_SQL, ids=[j.__name__ for j, _ in WITH_SQL])
def test_job_matches_sql(spark, tables, job, sql):
    got = job(spark, tables)
    if job is leads.safe_amounts:
        got = got.drop("error")
    assert spark_rows(got) == duck(tables, sql)


def test_budget_sheets_by_day(spark, tables, scratch):
    got = exports.budget_sheet_daily_load(spark, tables, f"{scratch}/days")
    assert spark_rows(got) == duck(tables, exports.BUDGET_SHEET_DAILY_SQL)


def _pandas(spark, tables, name):
    return spark.read.parquet(f"{tables}/{name}.parquet").toPandas()


def _phone_key(p, n=10):
    if p is None:
        return None
    s = re.sub(r"[+\s()\-]", "", p)
    return s[-n:] if len(s) > n else s


def test_phone_keys_brute_force(spark, tables):
    df = _pandas(spark, tables, "leads")
    exp = sorted((int(r.lead_id), r.phone, _phone_key(r.phone)) for r in df.itertuples())
    got = sorted(tuple(r) for r in leads.lead_phone_keys(spark, tables).collect())
    assert got == exp


def test_lead_dedup_brute_force(spark, tables):
    df = _pandas(spark, tables, "leads")
    groups = {}
    for r in df.itertuples():
        k = _phone_key(r.phone)
        if not k:
            continue
        groups.setdefault((int(r.project_id), k), []).append((r.created_at, int(r.lead_id)))
    exp = sorted((p, k, len(v), min(v)[1], min(v)[0].to_pydatetime(), max(v)[0].to_pydatetime())
                 for (p, k), v in groups.items())
    got = sorted(tuple(r) for r in leads.lead_dedup_by_phone(spark, tables).collect())
    assert got == exp


def test_lead_call_match_brute_force(spark, tables):
    ld, cl = _pandas(spark, tables, "leads"), _pandas(spark, tables, "calls")
    per = {}
    for c in cl.itertuples():
        k = _phone_key(c.caller)
        if not k:
            continue
        e = per.setdefault((int(c.project_id), k), [0, 0, None])
        e[0] += 1
        e[1] += int(c.call_status is not None and c.call_status.strip().lower() == "answered")
        t = c.started_at.to_pydatetime()
        e[2] = t if e[2] is None or t < e[2] else e[2]
    exp = []
    for r in ld.itertuples():
        k = _phone_key(r.phone)
        n, a, f = per.get((int(r.project_id), k), [0, 0, None]) if k else (0, 0, None)
        exp.append((int(r.lead_id), int(r.project_id), k, n, a, f))
    got = [tuple(r) for r in leads.lead_call_phone_match(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(exp, key=repr)


def _query_params(url, names):
    from urllib.parse import unquote

    if url is None or "?" not in url:
        return tuple(None for _ in names)
    q = url.split("?", 1)[1].split("#", 1)[0]
    first = {}
    for tok in q.split("&"):
        k, _, v = tok.partition("=")
        first.setdefault(k, v)
    return tuple(unquote(first[n], errors="strict") if n in first else None for n in names)


def test_landing_params_brute_force(spark, tables):
    df = _pandas(spark, tables, "leads")
    exp = sorted((int(r.lead_id), *_query_params(r.landing_url, leads.TRACKING_PARAMS)) for r in df.itertuples())
    got = sorted(tuple(r) for r in leads.landing_url_params(spark, tables).collect())
    assert got == exp


def test_unique_callers_within_five_percent(spark, tables):
    df = _pandas(spark, tables, "calls")
    exact = {}
    for c in df.itertuples():
        k = _phone_key(c.caller)
        if k:
            exact.setdefault((int(c.project_id), c.started_at.date().replace(day=1)), set()).add(k)
    got = {(r.project_id, r.month): r.callers_approx for r in calls.unique_callers_approx(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())


def test_key_values_types(spark, sf001):
    out = jobs.job_run_arguments(spark, sf001)
    assert out.dtypes == [("run_id", "bigint"), ("date", "string"), ("filter", "string"), ("max_size", "double"),
                          ("project", "double"), ("title", "string"), ("truncate", "string")]
    runs = {int(r.run_id): list(r.args) for r in _pandas(spark, sf001, "job_runs").itertuples()}
    for r in out.collect():
        first = {}
        for t in runs[r.run_id]:
            if "=" in t:
                k, v = t.split("=", 1)
                first.setdefault(k, v)
        assert r.date == first.get("date") and r.filter == first.get("filter") and r.truncate == first.get("truncate")
        assert r.project == (float(first["project"]) if "project" in first else None)


def test_job_runs_json(spark, tables):
    df = _pandas(spark, tables, "job_runs")
    exp = {int(r.run_id): (json.dumps(list(r.args), ensure_ascii=False, separators=(",", ":"))
                           if r.args is not None else None) for r in df.itertuples()}
    got = {r.run_id: r.args for r in jobs.job_runs_as_json(spark, tables).collect()}
    assert got == exp


def _clean(line, line_no):
    if line_no == 1 and line.startswith("﻿"):
        line = line[1:]
    return line[:-1] if line.endswith("\r") else line


def _sep(name, first):
    if name.lower().endswith(".csv"):
        return ";"
    counts = [first.count(s) for s in ("\t", ";", ",", "|")]
    return ("\t", ";", ",", "|")[counts.index(max(counts))] if max(counts) > 0 else None


def test_raw_lines_brute_force(spark, tables):
    files = _pandas(spark, tables, "export_files")
    files = files[files.kind.isin(["sheet", "leads_export", "log"])]
    lines = _pandas(spark, tables, "export_lines")
    lines = lines[lines.file_id.isin(files.file_id)]
    firsts = {int(r.file_id): _clean(r.line, 1) for r in lines[lines.line_no == 1].itertuples()}
    names = {int(r.file_id): r.name for r in files.itertuples()}
    exp = []
    for r in lines.drop_duplicates(["file_id", "line_no"]).itertuples():
        s = _clean(r.line, r.line_no)
        if s == "":
            continue
        sep = _sep(names[int(r.file_id)], firsts.get(int(r.file_id), ""))
        f = s.split(sep) if sep else [s]
        exp.append((int(r.file_id), int(r.line_no), tuple(f), len(f)))
    got = [(r.file_id, r.line_no, tuple(r.fields), r.n_fields) for r in exports.raw_lines_split(spark, tables).collect()]
    assert sorted(set(got)) == sorted(exp)


def test_newest_export_ingest(spark, sf001):
    out = exports.newest_export_ingest(spark, sf001)
    files = _pandas(spark, sf001, "export_files")
    cand = files[files.name.str.contains(r"^leads_.*\.txt$", case=False, regex=True)]
    chosen = cand.sort_values(["modified_at", "path"], ascending=[False, True]).iloc[0]
    lines = _pandas(spark, sf001, "export_lines")
    mine = lines[lines.file_id == chosen.file_id]
    first = _clean(mine[mine.line_no == 1].line.iloc[0], 1)
    sep = _sep(chosen["name"], first)
    exp = []
    for r in mine.itertuples():
        s = _clean(r.line, r.line_no)
        if s:
            exp.append((int(r.line_no), s.split(sep)))
    width = max(len(f) for _, f in exp)
    assert out.columns == ["line_no"] + [f"V{i}" for i in range(1, width + 1)]
    exp_rows = sorted((ln, *f, *[None] * (width - len(f))) for ln, f in exp)
    assert sorted(tuple(r) for r in out.collect()) == exp_rows
    with pytest.raises(FileNotFoundError):
        exports.newest_export_ingest(spark, sf001, pattern="no-such-file")
    with pytest.raises(ValueError):
        exports.newest_export_ingest(spark, sf001, pattern=None)
    gz = files[files.mime_type == "application/gzip"].file_id.iloc[0]
    with pytest.raises(ValueError):
        exports.newest_export_ingest(spark, sf001, pattern=None, file_id=int(gz))


def test_header_check(spark, tables):
    out = {r.file_id: r for r in exports.export_header_check(spark, tables).collect()}
    files = _pandas(spark, tables, "export_files")
    files = files[files.kind.isin(["leads_export", "sheet"])]
    lines = _pandas(spark, tables, "export_lines")
    assert set(out) == set(int(x) for x in files.file_id)
    for f in files.itertuples():
        exp_cols, sep = exports.EXPECTED_HEADERS[f.kind]
        l1 = lines[(lines.file_id == f.file_id) & (lines.line_no == 1)].line
        fields = _clean(l1.iloc[0], 1).split(sep) if len(l1) else []
        r = out[int(f.file_id)]
        assert list(r.missing) == [c for c in exp_cols if c not in fields]
        assert list(r.unexpected) == [c for c in fields if c not in exp_cols]
        assert r.ok == (not r.missing and not r.unexpected)
