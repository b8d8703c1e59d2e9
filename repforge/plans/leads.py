"""Lead reports: phone keys, amounts, comment patterns, URL parameters, statuses."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repforge.functions.dates import epoch_day_key as _epoch_day_key
from repforge.functions.numbers import parse_rounded_int
from repforge.functions.text import (
    count_matches,
    first_match,
    normalize_label,
    normalize_phone,
    query_param,
    strip_ws,
    url_query,
)
from repforge.operators.apply import safe_map
from repforge.operators.schema import category_levels, compare_columns, conform_columns, encode_categories
from repforge.operators.unions import union_fill, union_strict
from repforge.plans.common import duck_rounded_int, is_answered, read_table
from repforge.sinks.tables import load_table, read_loaded
from repforge.sources.files import read_quoted

# Patterns searched in lead comments, in priority order: order number, e-mail, long number.
COMMENT_PATTERNS = ("заказ №[0-9]+", "[a-z0-9._-]+@[a-z0-9.-]+", "[0-9]{5,}")

# Tracking parameters read from landing-page URLs.
TRACKING_PARAMS = ("utm_source", "utm_medium", "utm_campaign", "utm_term", "yclid")

# Columns every lead table is conformed to before loading.
LEAD_COLUMNS = ("lead_id", "created_at", "phone", "amount", "manager", "status", "source_channel")


def leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "leads")


def lead_day_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lead keyed by its creation day as days since 1970-01-01 (text)."""
    return leads(spark, data_dir).select(
        "lead_id", F.to_date("created_at").alias("created_day"), _epoch_day_key("created_at").alias("day_key")
    )


LEAD_DAY_KEYS_SQL = """
SELECT lead_id, CAST(created_at AS DATE) AS created_day,
       CAST(CAST(created_at AS DATE) - DATE '1970-01-01' AS VARCHAR) AS day_key FROM leads
"""


def lead_phone_keys(spark: SparkSession, data_dir: str, digits: int = 10) -> DataFrame:
    """Phone key of each lead: punctuation removed, last ``digits`` characters."""
    return leads(spark, data_dir).select("lead_id", "phone", normalize_phone("phone", digits).alias("phone_key"))


def lead_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal amount text read as an integer rounded half to even."""
    return leads(spark, data_dir).select("lead_id", "amount", parse_rounded_int("amount").alias("amount_int"))


LEAD_AMOUNTS_SQL = f"SELECT lead_id, amount, {duck_rounded_int('amount')} AS amount_int FROM leads"


def comment_number_counts(spark: SparkSession, data_dir: str, pattern: str = "[0-9]+") -> DataFrame:
    """Number of non-overlapping matches of ``pattern`` in each lead comment."""
    return leads(spark, data_dir).select("lead_id", count_matches("comment", pattern).cast("int").alias("n_matches"))


COMMENT_NUMBER_COUNTS_SQL = """
SELECT lead_id, CAST(coalesce(len(regexp_extract_all(comment, '[0-9]+')), 0) AS INTEGER) AS n_matches FROM leads
"""


def comment_first_match(spark: SparkSession, data_dir: str, patterns=COMMENT_PATTERNS) -> DataFrame:
    """The first comment pattern, in priority order, that matches, and its leftmost match."""
    m = first_match("comment", patterns)
    return leads(spark, data_dir).select("lead_id", m["pattern_no"].alias("pattern_no"), m["match"].alias("match"))


def _duck_first_match() -> str:
    whens_no = " ".join(
        f"WHEN regexp_matches(comment, '{p}') THEN {i}" for i, p in enumerate(COMMENT_PATTERNS, start=1)
    )
    whens_m = " ".join(
        f"WHEN regexp_matches(comment, '{p}') THEN regexp_extract(comment, '{p}', 0)"
        for p in COMMENT_PATTERNS
    )
    return f"SELECT lead_id, CASE {whens_no} END AS pattern_no, CASE {whens_m} END AS match FROM leads"


COMMENT_FIRST_MATCH_SQL = _duck_first_match()


def comment_match_summary(spark: SparkSession, data_dir: str, patterns=COMMENT_PATTERNS) -> DataFrame:
    """Rows scanned and rows without a match for the comment extraction."""
    m = comment_first_match(spark, data_dir, patterns)
    return m.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("match").isNull()).alias("unmatched"))


COMMENT_MATCH_SUMMARY_SQL = f"""
SELECT count(*) AS n_rows, count(*) FILTER (WHERE match IS NULL) AS unmatched FROM ({COMMENT_FIRST_MATCH_SQL}) m
"""


def landing_url_params(spark: SparkSession, data_dir: str, names=TRACKING_PARAMS) -> DataFrame:
    """Tracking parameters of each lead's landing URL, percent-decoded, one column each."""
    q = url_query("landing_url")
    return leads(spark, data_dir).select("lead_id", *[query_param(q, n).alias(n) for n in names])


def lead_dedup_by_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat contacts: leads per project and phone key, with the first lead.

    The first lead is found with ``min(struct(created_at, lead_id))``, a
    partial aggregate, so a phone with very many leads is combined map-side.
    """
    key = normalize_phone("phone", 10)
    df = leads(spark, data_dir).select("project_id", key.alias("phone_key"), "lead_id", "created_at").where(
        F.col("phone_key").isNotNull() & (F.col("phone_key") != "")
    )
    g = df.groupBy("project_id", "phone_key").agg(
        F.count(F.lit(1)).alias("n_leads"),
        F.min(F.struct("created_at", "lead_id")).alias("_first"),
        F.max("created_at").alias("last_created_at"),
    )
    return g.select(
        "project_id", "phone_key", "n_leads",
        F.col("_first.lead_id").alias("first_lead_id"),
        F.col("_first.created_at").alias("first_created_at"),
        "last_created_at",
    )


def leads_daily_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads, deal amounts and leads with a phone per day, project and normalized source."""
    df = leads(spark, data_dir)
    has_phone = df["phone"].isNotNull() & (strip_ws("phone") != "")
    return df.groupBy(
        F.to_date("created_at").alias("day"), "project_id", normalize_label("utm_source").alias("source")
    ).agg(
        F.count(F.lit(1)).alias("n_leads"),
        F.sum(parse_rounded_int("amount")).alias("amount_total"),
        F.count_if(has_phone).alias("n_with_phone"),
    )


LEADS_DAILY_BY_SOURCE_SQL = f"""
SELECT CAST(created_at AS DATE) AS day, project_id, lower(trim(utm_source)) AS source, count(*) AS n_leads,
       sum({duck_rounded_int('amount')}) AS amount_total,
       count(*) FILTER (WHERE phone IS NOT NULL AND trim(phone) <> '') AS n_with_phone
FROM leads GROUP BY ALL
"""


def lead_status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead status encoded as a categorical code, levels inferred, NULL as last level."""
    enc = encode_categories(leads(spark, data_dir).select("lead_id", "status"), "status", null_level=True)
    return enc.select("lead_id", "status", "status_code")


LEAD_STATUS_CODES_SQL = """
WITH lv AS (SELECT status, CAST(row_number() OVER (ORDER BY status) AS INTEGER) AS code
            FROM (SELECT DISTINCT status FROM leads WHERE status IS NOT NULL) d)
SELECT l.lead_id, l.status,
       CASE WHEN l.status IS NULL THEN CAST((SELECT count(*) FROM lv) + 1 AS INTEGER) ELSE lv.code END AS status_code
FROM leads l LEFT JOIN lv ON l.status = lv.status
"""


def source_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category levels of the lead traffic source, exact text, NULL last."""
    return category_levels(leads(spark, data_dir), "utm_source", null_level=True).select("code", "level")


SOURCE_LEVELS_SQL = """
WITH lv AS (SELECT CAST(row_number() OVER (ORDER BY utm_source) AS INTEGER) AS code, utm_source AS level
            FROM (SELECT DISTINCT utm_source FROM leads WHERE utm_source IS NOT NULL) d)
SELECT code, level FROM lv
UNION ALL
SELECT CAST((SELECT count(*) FROM lv) + 1 AS INTEGER), NULL WHERE EXISTS (SELECT 1 FROM leads WHERE utm_source IS NULL)
"""


def conformed_leads(spark: SparkSession, data_dir: str, expected=LEAD_COLUMNS) -> DataFrame:
    """Leads carrying exactly the expected lead columns."""
    return conform_columns(leads(spark, data_dir), list(expected))


CONFORMED_LEADS_SQL = """
SELECT lead_id, created_at, phone, amount, status, CAST(NULL AS VARCHAR) AS manager,
       CAST(NULL AS VARCHAR) AS source_channel FROM leads
"""

_STRICT_NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def strict_amount(text):
    """Parse ``[-]digits[.digits]`` strictly as a float; anything else raises ValueError."""
    if text is None:
        raise ValueError("amount is missing")
    if not _STRICT_NUMBER.fullmatch(text):
        raise ValueError(f"not a plain number: {text!r}")
    return float(text)


def safe_amounts(spark: SparkSession, data_dir: str, capture: bool = True) -> DataFrame:
    """Strict amount parsing per lead, failures recorded next to the row."""
    return safe_map(leads(spark, data_dir), strict_amount, "amount", "lead_id", "double", capture=capture)


SAFE_AMOUNTS_SQL = """
SELECT lead_id AS id, amount AS input,
       coalesce(regexp_full_match(amount, '-?[0-9]+(\\.[0-9]+)?'), false) AS success,
       CASE WHEN regexp_full_match(amount, '-?[0-9]+(\\.[0-9]+)?') THEN CAST(amount AS DOUBLE) END AS result
FROM leads
"""


def lead_call_phone_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lead with the calls from the same phone key in the same project.

    Calls are first aggregated per project and phone key; each lead then
    joins one summary row, so no lead-call pairs are ever produced.
    """
    calls = read_table(spark, data_dir, "calls")
    ckey = normalize_phone("caller", 10)
    per_key = calls.where(ckey.isNotNull() & (ckey != "")).groupBy("project_id", ckey.alias("_key")).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(is_answered("call_status")).alias("answered_calls"),
        F.min("started_at").alias("first_call_at"),
    )
    ld = leads(spark, data_dir).select("lead_id", "project_id", normalize_phone("phone", 10).alias("phone_key"))
    j = ld.join(per_key, (ld["project_id"] == per_key["project_id"]) & (ld["phone_key"] == per_key["_key"]), "left")
    return j.select(
        ld["lead_id"], ld["project_id"], ld["phone_key"],
        F.coalesce(per_key["n_calls"], F.lit(0)).alias("n_calls"),
        F.coalesce(per_key["answered_calls"], F.lit(0)).alias("answered_calls"),
        per_key["first_call_at"],
    )


def lead_call_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column drift report between the leads and calls tables."""
    return compare_columns(leads(spark, data_dir), read_table(spark, data_dir, "calls"))


def leads_and_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads stacked with calls by column name, NULL where a table lacks a column."""
    return union_fill(leads(spark, data_dir), read_table(spark, data_dir, "calls"))


def contact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads and calls brought to one contact-event shape and stacked strictly."""
    ld = leads(spark, data_dir).select(
        F.lit("lead").alias("kind"), F.col("lead_id").alias("event_id"), "project_id",
        F.col("created_at").alias("event_at"), "phone",
    )
    cl = read_table(spark, data_dir, "calls").select(
        F.lit("call").alias("kind"), F.col("call_id").alias("event_id"), "project_id",
        F.col("started_at").alias("event_at"), F.col("caller").alias("phone"),
    )
    return union_strict(ld, cl)


CONTACT_EVENTS_SQL = """
SELECT 'lead' AS kind, lead_id AS event_id, project_id, created_at AS event_at, phone FROM leads
UNION ALL
SELECT 'call', call_id, project_id, started_at, caller FROM calls
"""


def crm_export_load(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load quoted CRM export files into a typed lead table, whose rows they replace."""
    text = read_quoted(spark, folder, sep=";")
    typed = text.select(
        F.col("lead_id").cast("bigint"), F.col("project_id").cast("bigint"), F.col("created_at").cast("timestamp_ntz"), "phone",
        "utm_source", "utm_medium", "note", parse_rounded_int("amount").alias("amount"), "status")
    load_table(typed, target, mode="truncate")
    return read_loaded(spark, target, typed)
