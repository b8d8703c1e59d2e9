"""People behind leads and calls: who sent several, when they came back, and what led to their deals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repforge.functions.numbers import parse_rounded_int
from repforge.functions.text import normalize_label, normalize_phone
from repforge.operators.components import connected_groups, shared_key_links
from repforge.operators.fill import carry_latest
from repforge.plans.common import DAY_MICROS, duck_phone, is_answered, read_table
from repforge.session import materialize

EMAIL = r"[a-z0-9._-]+@[a-z0-9.-]+"

#: Contacts of one phone belong together while pauses between them are no longer than this.
INQUIRY_DAYS = 7


def contact_keys(phone: str, comment: str) -> Column:
    """What a person can be known by: the phone key, if it is ten digits, and all e-mail addresses of a comment."""
    key = normalize_phone(phone)
    phones = F.when(key.rlike(r"^[0-9]{10}\z"), F.array(key)).otherwise(F.array().cast("array<string>"))
    emails = F.regexp_extract_all(F.lower(F.coalesce(comment, F.lit(""))), F.lit(EMAIL), F.lit(0))
    return F.array_distinct(F.concat(phones, emails))


def lead_persons(leads: DataFrame) -> DataFrame:
    """``lead_id, person_id``: leads of a project that share a phone or e-mail, also through other leads, are one person.

    The person goes by its smallest lead.  A lead without contact keys is a
    person of its own.
    """
    keyed = leads.select("lead_id", "project_id", F.explode(contact_keys("phone", "comment")).alias("key"))
    groups = connected_groups(shared_key_links(keyed, "lead_id", ["project_id", "key"]))
    return leads.select("lead_id").join(groups.withColumnRenamed("node", "lead_id"), "lead_id", "left").select(
        "lead_id", F.coalesce("root", "lead_id").alias("person_id"))


def lead_person_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind every lead, and how many leads that person has: ``lead_id, project_id, person_id, n_leads``."""
    leads = read_table(spark, data_dir, "leads").select("lead_id", "project_id", "phone", "comment")
    persons = materialize(lead_persons(leads), "lead_persons")
    sizes = persons.groupBy("person_id").agg(F.count("*").alias("n_leads"))
    return persons.join(leads.select("lead_id", "project_id"), "lead_id").join(sizes, "person_id").select(
        "lead_id", "project_id", "person_id", "n_leads")


def _person_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    leads = read_table(spark, data_dir, "leads")
    persons = materialize(lead_persons(leads), "lead_persons")
    return leads.select("lead_id", "project_id", "created_at", "utm_source", parse_rounded_int("amount").alias("amount")).join(persons, "lead_id")


def customer_cohorts_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """New customers by the month of their first lead, and how many came back how many months later.

    Leads are added up by person and month first, so a person with very many
    leads has few rows when the months are compared.
    """
    month = F.trunc(F.to_date("created_at"), "month")
    months = _person_leads(spark, data_dir).groupBy("project_id", "person_id", month.alias("month")).agg(
        F.count("*").alias("leads"), F.sum("amount").alias("revenue"))
    first = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("person_id")))
    number = F.months_between("month", "cohort_month").cast("int")
    counted = first.groupBy("project_id", "cohort_month", number.alias("month_no")).agg(
        F.count("*").alias("people"), F.sum("leads").alias("leads"), F.sum("revenue").alias("revenue"))
    size = F.max(F.when(F.col("month_no") == 0, F.col("people"))).over(Window.partitionBy("project_id", "cohort_month"))
    return counted.withColumn("cohort_size", size).withColumn("people_share", F.col("people") / F.col("cohort_size"))


def without_repeats(path: Column) -> Column:
    """An array with equal neighbours made one, nulls and empty texts left out first."""
    named = F.filter(path, lambda s: s != "")
    return F.filter(named, lambda s, i: (i == 0) | (s != F.get(named, i - 1)))


def deal_source_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of traffic sources that ended in a deal: ``project_id, path, deals, leads, revenue, avg_days``.

    Every lead is handed the next deal of its person.  Paths are built day by
    day before the days of a deal are put together.
    """
    leads = _person_leads(spark, data_dir).select(
        "project_id", "person_id", "lead_id", "created_at", normalize_label("utm_source").alias("source"),
        (-F.unix_micros(F.col("created_at").cast("timestamp"))).alias("_before"), (-F.col("lead_id")).alias("_id"),
        F.when(F.col("amount") > 0, F.struct("lead_id", "created_at", "amount")).alias("deal"))
    # In falling order of time, the last deal so far is the next one.
    led = carry_latest(leads, "deal", ["person_id"], ["_before", "_id"], F.floor(F.col("_before") / DAY_MICROS), "next").where("next is not null")
    in_order = lambda *columns: F.array_sort(F.collect_list(F.struct(*columns)))
    days = led.groupBy("project_id", "next", F.to_date("created_at").alias("day")).agg(
        in_order("created_at", "lead_id", "source").alias("steps"), F.count("*").alias("leads"), F.min("created_at").alias("first"))
    days = days.withColumn("steps", without_repeats(F.col("steps.source")))
    deals = days.groupBy("project_id", "next").agg(
        in_order("day", "steps").alias("steps"), F.sum("leads").alias("leads"), F.min("first").alias("first"))
    seconds = F.unix_micros(F.col("next.created_at").cast("timestamp")) - F.unix_micros(F.col("first").cast("timestamp"))
    path = F.array_join(without_repeats(F.flatten("steps.steps")), " > ")
    return deals.select("project_id", path.alias("path"), "leads", "next.amount", (seconds / DAY_MICROS).alias("days")).groupBy(
        "project_id", "path").agg(F.count("*").alias("deals"), F.sum("leads").alias("leads"), F.sum("amount").alias("revenue"),
                                  F.avg("days").alias("avg_days"))


def contact_inquiries(spark: SparkSession, data_dir: str, days: int = INQUIRY_DAYS) -> DataFrame:
    """Leads and calls of one phone in a project, put together while pauses last at most ``days`` days.

    Contacts of one day always belong together, so they become one row before
    pauses are looked for.  A contact without a phone stands alone.
    """
    def contacts(table: str, kind: str, event: str, at: str, phone: str, answered: Column) -> DataFrame:
        return read_table(spark, data_dir, table).select(
            "project_id", F.nullif(normalize_phone(phone), F.lit("")).alias("phone_key"), F.lit(kind).alias("kind"), F.col(event).alias("event_id"),
            F.col(at).alias("at"), answered.alias("answered"))

    both = contacts("leads", "lead", "lead_id", "created_at", "phone", F.lit(False)).unionByName(
        contacts("calls", "call", "call_id", "started_at", "caller", F.coalesce(is_answered("call_status"), F.lit(False))))
    alone = F.when(F.col("phone_key").isNull(), F.struct("kind", "event_id"))
    first = F.struct("at", (F.col("kind") == "call").alias("is_call"), "event_id", "kind")
    daily = both.groupBy("project_id", "phone_key", alone.alias("alone"), F.to_date("at").alias("day")).agg(
        F.min(first).alias("first"), F.max("at").alias("last"), F.count_if(F.col("kind") == "lead").alias("n_leads"),
        F.count_if(F.col("kind") == "call").alias("n_calls"), F.bool_or("answered").alias("answered"))
    by_day = Window.partitionBy("project_id", "phone_key", "alone").orderBy("day")
    pause = F.unix_micros(F.col("first.at").cast("timestamp")) - F.unix_micros(F.lag("last").over(by_day).cast("timestamp"))
    numbered = daily.withColumn("starts", (pause > days * DAY_MICROS).cast("int")).withColumn("number", F.coalesce(F.sum("starts").over(by_day), F.lit(0)))
    return numbered.groupBy("project_id", "phone_key", "alone", "number").agg(
        F.min("first").alias("first"), F.max("last").alias("ended_at"), F.sum("n_leads").alias("n_leads"), F.sum("n_calls").alias("n_calls"),
        F.bool_or("answered").alias("answered")).select(
        F.col("first.kind").alias("first_kind"), F.col("first.event_id").alias("first_event_id"), "project_id", "phone_key",
        F.col("first.at").alias("started_at"), "ended_at", "n_leads", "n_calls", "answered")


CONTACT_INQUIRIES_SQL = f"""
WITH e AS (SELECT 'lead' AS kind, lead_id AS id, project_id, created_at AS event_at, {duck_phone('phone')} AS key, false AS answered FROM leads
           UNION ALL SELECT 'call', call_id, project_id, started_at, {duck_phone('caller')}, coalesce(lower(trim(call_status)) = 'answered', false) FROM calls),
     k AS (SELECT *, nullif(key, '') AS phone_key, coalesce(nullif(key, ''), kind || ' ' || id) AS who FROM e),
     s AS (SELECT *, coalesce(event_at - lag(event_at) OVER w > INTERVAL 168 HOUR, false) AS starts FROM k
           WINDOW w AS (PARTITION BY project_id, who ORDER BY event_at, kind DESC, id)),
     n AS (SELECT *, count_if(starts) OVER (PARTITION BY project_id, who ORDER BY event_at, kind DESC, id ROWS UNBOUNDED PRECEDING) AS no FROM s)
SELECT first(kind ORDER BY event_at, kind DESC, id), first(id ORDER BY event_at, kind DESC, id), project_id, any_value(phone_key), min(event_at), max(event_at),
       count_if(kind = 'lead'), count_if(kind = 'call'), bool_or(answered)
FROM n GROUP BY project_id, who, no
"""
