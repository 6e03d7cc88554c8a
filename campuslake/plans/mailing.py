"""Mailing-service loads (webinar lists, first-lesson lists, daily statistics) and the daily email
performance report.

The service's XML responses land as files and are read record by record with
``sources.files.scan_xml_records``; these functions take the resulting rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.functions.text import digit_suffix, first_token
from campuslake.functions.times import date_token_to_date, ntz, parse_any
from campuslake.plans.leads import all_leads, keep_newest_or_unqualified, not_test, outcome_columns, rank_leads
from campuslake.sources.files import scan_xml_records
from campuslake.sources.tables import scan_table

WEBINAR_LISTS_SINCE = _dt.date(2021, 10, 1)
LIST_NAME_FIXES = {"webinar_mqa_291121": "webinar_mqa_301121"}  # one list was named with the wrong date
STAT_COUNTERS = ["sent", "bounced", "delivered", "opens", "uniqueopens", "clicks", "uniqueclicks", "clickers",
                 "complaints", "unsubscribes", "goals", "goalsvalue"]
STATS_SINCE = _dt.date(2021, 1, 1)


def webinar_lists_load(lists: DataFrame, since: _dt.date = WEBINAR_LISTS_SINCE) -> DataFrame:
    """Webinar mailing lists named with exactly six trailing digits, the misdated name fixed,
    with the list date read from the name (``ddMMyy``)."""
    name = F.col("name")
    for old, new in LIST_NAME_FIXES.items():
        name = F.replace(name, F.lit(old), F.lit(new))
    kept = lists.where(F.col("name").contains("webinar") & ~F.col("name").contains("old") & digit_suffix("name", 6))
    out = kept.select("id", name.alias("name"), "size", F.lit(1).cast("bigint").alias("cond"))
    out = out.withColumn("web_date", F.right("name", F.lit(6)))
    out = out.withColumn("date", date_token_to_date("web_date").cast("timestamp_ntz"))
    return out.where(F.col("date") >= ntz(since))


def first_lesson_lists_load(lists: DataFrame) -> DataFrame:
    """First-lesson list sizes summed by course code (text before the first '_') and list date."""
    token = F.right("name", F.lit(6))
    kept = lists.where(F.col("name").contains("first") & token.rlike("^[0-9]+$"))
    dated = kept.select(first_token(F.trim("name"), "_").alias("course"),
                        date_token_to_date(token).alias("d"), F.col("size").cast("bigint").alias("size"))
    return (dated.where(F.col("d").isNotNull()).groupBy("course", "d").agg(F.sum("size").alias("size"))
            .select("course", F.date_format("d", "yyyy-MM-dd").alias("web_date"), "size"))


def mailing_stats_load(records: DataFrame, since: _dt.date = STATS_SINCE, as_of: _dt.date | None = None) -> DataFrame:
    """One row per day of the 12 counters; the summary record without a date is dropped."""
    d = parse_any(F.col("date").cast("string"), ["yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss"])
    out = records.select(d.alias("date"), *[F.col(c).cast("string").alias(c) for c in STAT_COUNTERS])
    out = out.where(F.col("date") >= ntz(since))
    if as_of is not None:
        out = out.where(F.col("date") <= ntz(as_of))
    return out


def email_performance_report(stats: DataFrame, leads: DataFrame) -> DataFrame:
    """Daily mailing counters with that day's de-duplicated email leads, revenue and sales.

    Leads are ranked before the source filter. A day without leads still counts one row, as the
    dashboard's ``count(*)`` after a left join does; revenue and sales are then null.
    """
    used = leads.select("element_id", "date_created", "name", "contact_id", "course", "pipeline", "lead_source", "status_id", "sale")
    kept = keep_newest_or_unqualified(rank_leads(used, ["contact_id", "course"]))
    email = kept.where(not_test() & (F.col("lead_source") == "email")).select(
        F.to_date("date_created").alias("__day"), *outcome_columns("nonzero"))
    days = stats.select(F.to_date("date").alias("dt"), *[F.col(c).try_cast("bigint").alias(c) for c in STAT_COUNTERS])
    j = days.join(email, days["dt"] == email["__day"], "left")
    return (j.groupBy("dt", *STAT_COUNTERS)
            .agg(F.sum("revenue").alias("revenue"), F.sum("sales").cast("bigint").alias("sales"),
                 F.count(F.lit(1)).alias("leads"))
            .orderBy(F.col("dt").desc_nulls_last()))


RECORD_NUMBERS = ["record_no", "listid", "listsize", *STAT_COUNTERS]
RECORD_COLUMNS = ["record_no", "listid", "listname", "listsize", "date", *STAT_COUNTERS]


def scan_mailing_files(spark: SparkSession, path: str) -> DataFrame:
    """Lists and daily statistics of landed XML files in one typed table; elements that are missing or empty read as null."""
    text = ", ".join(f"{c} string" for c in RECORD_COLUMNS)
    rows = scan_xml_records(spark, path, "record", text)
    kinds = {"listname": "string", "date": "date"} | dict.fromkeys(RECORD_NUMBERS, "bigint")
    return rows.select(*(F.nullif(F.col(c), F.lit("")).try_cast(kinds[c]).alias(c) for c in RECORD_COLUMNS))


LIST_FIELDS = "listid bigint, listname string, listsize bigint"


def landed_lists(records: DataFrame) -> DataFrame:
    """``(id, name, size)`` of the mailing lists among landed XML records; the record with the total of all lists has no name."""
    found = records.select(F.from_xml("record", LIST_FIELDS).alias("r")).where(F.col("r.listname").isNotNull())
    return found.select(F.col("r.listid").alias("id"), F.col("r.listname").alias("name"), F.col("r.listsize").alias("size"))


def landed_stats(records: DataFrame) -> DataFrame:
    """Daily statistics among landed XML records; a day fetched again counts as last fetched."""
    fields = "date string, " + ", ".join(f"{c} string" for c in STAT_COUNTERS)
    found = records.select("record_no", F.from_xml("record", fields).alias("r")).where(F.col("r.date").isNotNull())
    return found.groupBy("r.date").agg(F.max_by("r", "record_no").alias("r")).select("r.*")


def webinar_lists_load_job(spark: SparkSession, root: str) -> DataFrame:
    return webinar_lists_load(landed_lists(scan_table(spark, root, "mailing_records")))


def first_lesson_lists_load_job(spark: SparkSession, root: str) -> DataFrame:
    return first_lesson_lists_load(landed_lists(scan_table(spark, root, "mailing_records")))


def mailing_stats_load_job(spark: SparkSession, root: str) -> DataFrame:
    return mailing_stats_load(landed_stats(scan_table(spark, root, "mailing_records")))


def email_performance_report_job(spark: SparkSession, root: str) -> DataFrame:
    return email_performance_report(mailing_stats_load_job(spark, root), all_leads(spark, root))
