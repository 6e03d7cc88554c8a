"""CRM load jobs: contacts, leads, tasks, the pipeline dimension and deal-level summaries.

Inputs are the raw CRM tables (``crm_contacts``, ``crm_deals``, ``crm_stages``, ``crm_tasks``),
times in UTC wall clock. Warehouse times are Pacific wall clock.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.functions.text import digits_only, full_name
from campuslake.functions.times import ntz, parse_any, to_zone
from campuslake.operators.joins import left_lookup
from campuslake.operators.reshape import fill_missing
from campuslake.sources.tables import scan_table

PACIFIC = "America/Los_Angeles"
LEADS_SINCE = _dt.datetime(2022, 7, 6, 13, 0, 0)  # Pacific wall clock: start of the replaced lead period
WON_STAGE, LOST_STAGE = 142, 143


def pipeline_names(stages: DataFrame) -> DataFrame:
    """One row per pipeline id with its label."""
    return stages.groupBy("PipelineId").agg(F.min("PipelineLabel").alias("PipelineLabel"))


def stage_names(stages: DataFrame) -> DataFrame:
    """One row per (pipeline, stage) pair with both labels."""
    return (stages.where(F.col("DealStage").isNotNull())
            .groupBy("PipelineId", "DealStage")
            .agg(F.min("PipelineLabel").alias("PipelineLabel"), F.min("StageLabel").alias("StageLabel")))


def _pacific_since_floor(since: _dt.datetime) -> F.Column:
    # UTC is ahead of Pacific, so local >= since implies utc >= since; a pushable superset filter.
    return ntz(since)


# ---------------------------------------------------------------------------------------------
# Leads

LEAD_COLUMNS = ["date_created", "date_closed", "element_id", "contact_id", "name", "responsible_user_id",
                "pipeline", "course", "lead_source", "lead_medium", "lead_campaign", "lead_content", "lead_term",
                "source_key", "status_id", "sale", "loss_reason", "contract_type", "course_month", "crm", "tags"]

COURSE_MONTH_FORMATS = ("yyyy-MM-dd", "MMMM yyyy")


def lead_rows(deals: DataFrame, contacts: DataFrame, stages: DataFrame, since: _dt.datetime | None = None) -> DataFrame:
    """Warehouse lead rows: one per deal and associated contact (``-1`` for a deal without contacts).

    With ``since`` (Pacific wall clock) only leads created from then on are returned.
    """
    d = deals
    if since is not None:
        d = d.where(F.col("createdate") >= _pacific_since_floor(since))
    per_contact = d.select(
        to_zone("createdate", PACIFIC).alias("date_created"),
        to_zone("closedate", PACIFIC).alias("date_closed"),
        F.col("DealId").alias("element_id"),
        F.explode_outer("contact_ids").alias("contact_id"),
        F.col("hubspot_owner_id").alias("responsible_user_id"),
        F.col("pipeline").alias("pipeline_id"),
        "course",
        F.col("utm_source_lead").alias("lead_source"),
        F.col("utm_medium_lead").alias("lead_medium"),
        F.col("utm_campaign_lead").alias("lead_campaign"),
        F.col("utm_content_lead").alias("lead_content"),
        F.col("utm_term_lead").alias("lead_term"),
        "source_key",
        F.col("dealstage").alias("status_id"),
        F.col("amount").try_cast("bigint").alias("sale"),
        F.col("closed_lost_reason").alias("loss_reason"),
        "contract_type",
        parse_any("course_month", COURSE_MONTH_FORMATS).alias("course_month"),
    )
    if since is not None:
        per_contact = per_contact.where(F.col("date_created") >= ntz(since))
    names = contacts.select("VId", full_name("firstname", "lastname").alias("contact_name"))
    with_name = left_lookup(per_contact, names, ["contact_id"], ["VId"], "element_id")
    with_pipe = left_lookup(with_name, pipeline_names(stages), ["pipeline_id"], ["PipelineId"], "element_id")
    out = with_pipe.select(
        "date_created", "date_closed", "element_id",
        F.coalesce("contact_id", F.lit(-1).cast("bigint")).alias("contact_id"),  # after the lookup, which spreads missing keys
        F.coalesce("contact_name", F.lit(" ")).alias("name"),
        "responsible_user_id", F.col("PipelineLabel").alias("pipeline"), "course", "lead_source", "lead_medium",
        "lead_campaign", "lead_content", "lead_term", "source_key", "status_id", "sale", "loss_reason",
        "contract_type", "course_month", F.lit("hs").alias("crm"), F.lit("-1").alias("tags"))
    return fill_missing(out, columns=[c for c in LEAD_COLUMNS if c not in ("date_created", "date_closed", "course_month")])


def leads_load(deals: DataFrame, contacts: DataFrame, stages: DataFrame,
               since: _dt.datetime = LEADS_SINCE) -> DataFrame:
    """Lead rows of the replaced period (created at or after ``since``, Pacific)."""
    return lead_rows(deals, contacts, stages, since)


def leads_load_job(spark: SparkSession, root: str) -> DataFrame:
    return leads_load(scan_table(spark, root, "crm_deals"), scan_table(spark, root, "crm_contacts"),
                      scan_table(spark, root, "crm_stages"))


def lead_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return lead_rows(scan_table(spark, root, "crm_deals"), scan_table(spark, root, "crm_contacts"),
                     scan_table(spark, root, "crm_stages"))


# ---------------------------------------------------------------------------------------------
# Contacts

CONTACT_COLUMNS = ["contact_id", "created_at", "updated_at", "responsible_user_id", "name", "phone", "primary_email",
                   "timezone", "region", "city", "contact_source", "contact_medium", "contact_campaign",
                   "contact_content", "contact_term", "x", "crm"]

COUNTRY_FIXES = {"США": "Unites States"}  # country spellings rewritten on load, kept as the warehouse has them


def contacts_load(contacts: DataFrame) -> DataFrame:
    """One warehouse row per CRM identity: an 'hs' row per contact and an 'amo' row per old-CRM id.

    Rows equal in (contact_id, primary_email, crm) collapse to the one from the smallest VId.
    Relies on ``VId`` being unique in the contact table.
    """
    attrs = [
        "VId",
        to_zone("createdate", PACIFIC).alias("created_at"),
        to_zone("lastmodifieddate", PACIFIC).alias("updated_at"),
        F.col("hubspot_owner_id").alias("responsible_user_id"),
        full_name("firstname", "lastname").alias("name"),
        "phone",
        F.col("email").alias("primary_email"),
        "timezone",
        F.replace(F.col("country"), F.lit("США"), F.lit(COUNTRY_FIXES["США"])).alias("region"),
        F.col("state").alias("city"),
        F.col("utm_source").alias("contact_source"),
        F.col("utm_medium").alias("contact_medium"),
        F.col("utm_campaign").alias("contact_campaign"),
        F.col("utm_content").alias("contact_content"),
        F.col("utm_term").alias("contact_term"),
    ]
    base = contacts.select("amo_id", *attrs)
    keep = [c for c in base.columns if c != "amo_id"]
    rest = [c for c in keep if c not in ("primary_email",)]
    # VId is unique, so every current-CRM row is alone in its key; only old-CRM ids, which merged
    # contacts share, need the de-duplicating aggregation and its shuffle.
    hs = base.select(F.col("VId").alias("contact_id"), "primary_email", F.lit("hs").alias("crm"), *rest)
    amo = (base.where(F.col("amo_id").isNotNull())
           .groupBy(F.col("amo_id").alias("contact_id"), "primary_email", F.lit("amo").alias("crm"))
           .agg(F.min_by(F.struct(*rest), F.col("VId")).alias("r"))
           .select("contact_id", "primary_email", "crm", *[F.col(f"r.{c}").alias(c) for c in rest]))
    first = hs.unionByName(amo)
    filled = fill_missing(first.drop("VId"), columns=["responsible_user_id", "phone", "primary_email", "timezone",
                                                       "region", "city", "contact_source", "contact_medium",
                                                       "contact_campaign", "contact_content", "contact_term"])
    return filled.select(
        "contact_id", "created_at", "updated_at", "responsible_user_id", "name",
        digits_only("phone").alias("phone"), "primary_email", "timezone", "region", "city", "contact_source",
        "contact_medium", "contact_campaign", "contact_content", "contact_term",
        F.lit(-1).cast("bigint").alias("x"), "crm")


def contacts_load_job(spark: SparkSession, root: str) -> DataFrame:
    return contacts_load(scan_table(spark, root, "crm_contacts"))


# ---------------------------------------------------------------------------------------------
# Pipeline dimension

def crm_stages_load(stages: DataFrame) -> DataFrame:
    """The pipeline and stage dimension tagged with the current CRM; typed nulls for stage-less pipelines."""
    return stages.select(F.lit("hs").alias("crm"), F.col("PipelineId").alias("pipeline_id"),
                         F.col("PipelineLabel").alias("pipeline_name"), F.col("DealStage").alias("stage_id"),
                         F.col("StageLabel").alias("stage_name"))


def crm_stages_load_job(spark: SparkSession, root: str) -> DataFrame:
    return crm_stages_load(scan_table(spark, root, "crm_stages"))


def deal_stage_labels(deals: DataFrame, stages: DataFrame) -> DataFrame:
    """Pipeline name by pipeline id; stage name only where pipeline and stage match together."""
    d = deals.select("DealId", "pipeline", "dealstage")
    with_pipe = left_lookup(d, pipeline_names(stages).withColumnRenamed("PipelineLabel", "pipeline_name"),
                            ["pipeline"], ["PipelineId"])
    st = stage_names(stages).select("PipelineId", "DealStage", F.col("StageLabel").alias("stage_name"))
    return left_lookup(with_pipe, st, ["pipeline", "dealstage"], ["PipelineId", "DealStage"])


def deal_stage_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return deal_stage_labels(scan_table(spark, root, "crm_deals"), scan_table(spark, root, "crm_stages"))


# ---------------------------------------------------------------------------------------------
# Tasks

def tasks_load(tasks: DataFrame, deals: DataFrame, stages: DataFrame,
               since: _dt.datetime | None = LEADS_SINCE) -> DataFrame:
    """Warehouse tasks: each engagement linked to its lowest deal id, with completion and due state.

    The result is distinct over its columns; the engagement id is not among them.
    """
    t = tasks
    if since is not None:
        t = t.where(F.col("CreatedAt") >= _pacific_since_floor(since))
    t = t.select(
        F.array_min("deal_ids").alias("element_id"),
        to_zone("CreatedAt", PACIFIC).alias("created_at"),
        to_zone("TimeStamp", PACIFIC).alias("complete_till_at"),
        to_zone("LastUpdated", PACIFIC).alias("updated_at"),
        F.col("Type").alias("task_type"), F.col("Body").alias("text"),
        F.col("hubspot_owner_id").alias("responsible_user_id"),
        F.coalesce(F.lower("Status").isin("completed", "sent"), F.lit(False)).alias("is_completed"),
    )
    if since is not None:
        t = t.where(F.col("created_at") >= ntz(since))
    dd = deals.select("DealId", F.col("dealname").alias("name"), "course", "pipeline", "dealstage")
    st = stage_names(stages).select("PipelineId", "DealStage", "PipelineLabel")
    deal_info = left_lookup(dd, st, ["pipeline", "dealstage"], ["PipelineId", "DealStage"]) \
        .select("DealId", "name", "course", F.col("PipelineLabel").alias("pipeline"))
    linked = left_lookup(t, deal_info, ["element_id"], ["DealId"])
    due_min, upd_min = F.minute("complete_till_at"), F.minute("updated_at")
    status = F.when(due_min.isNull() | upd_min.isNull(), F.lit(None).cast("string")) \
        .when(due_min >= upd_min, F.lit("active")).otherwise(F.lit("expired"))
    return linked.select(
        "element_id", "pipeline", "course", "name", "created_at", "complete_till_at", "updated_at", "task_type",
        "text", "responsible_user_id", "is_completed", status.alias("task_status"), F.lit("hs").alias("crm"),
    ).distinct()


def tasks_load_job(spark: SparkSession, root: str) -> DataFrame:
    return tasks_load(scan_table(spark, root, "crm_tasks"), scan_table(spark, root, "crm_deals"),
                      scan_table(spark, root, "crm_stages"))


# ---------------------------------------------------------------------------------------------
# Deal summaries

def monthly_deal_metrics(deals: DataFrame) -> DataFrame:
    """Several filtered measures per creation month from one aggregation over deals."""
    won = F.col("dealstage") == WON_STAGE
    lost = F.col("dealstage") == LOST_STAGE
    return (deals.groupBy(F.trunc("createdate", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("deals"),
                 F.count_if(won).alias("won"),
                 F.count_if(lost).alias("lost"),
                 F.count_if(~F.coalesce(won | lost, F.lit(False))).alias("open"),
                 F.count_if(F.size("contact_ids") == 0).alias("no_contact"),
                 F.avg("amount").alias("avg_amount"),
                 F.coalesce(F.sum(F.when(won, F.col("amount"))), F.lit(0.0)).alias("won_amount")))


def monthly_deal_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_deal_metrics(scan_table(spark, root, "crm_deals"))


def deal_close_time_quantiles(deals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days from creation to close of won deals, per course.

    ``percentile_approx`` keeps a mergeable sketch per group, so a large course costs one small state.
    """
    won = deals.where((F.col("dealstage") == WON_STAGE) & F.col("closedate").isNotNull()
                      & (F.col("closedate") >= F.col("createdate")))
    micros = F.timestamp_diff("MICROSECOND", F.col("createdate"), F.col("closedate"))
    course = F.coalesce(F.nullif(F.lower(F.trim("course")), F.lit("")), F.lit("unknown"))
    q = F.percentile_approx(micros / F.lit(86400e6), [0.5, 0.9], accuracy)
    return (won.groupBy(course.alias("course"))
            .agg(F.count(F.lit(1)).alias("n_won"), q.alias("q"))
            .select("course", "n_won", F.col("q")[0].alias("median_days"), F.col("q")[1].alias("p90_days")))


def deal_close_time_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return deal_close_time_quantiles(scan_table(spark, root, "crm_deals"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used by the tests to check the jobs above.

def _pt(c: str) -> str:
    return f"timezone('America/Los_Angeles', timezone('UTC', {c}))"


LEAD_ROWS_SQL = f"""
lead_rows AS (
  SELECT {_pt('d.createdate')} AS date_created, {_pt('d.closedate')} AS date_closed,
         d.DealId AS element_id, coalesce(d.cid, -1) AS contact_id,
         coalesce(ct.firstname, '') || ' ' || coalesce(ct.lastname, '') AS name,
         coalesce(d.hubspot_owner_id, -1) AS responsible_user_id,
         coalesce((SELECT min(s.PipelineLabel) FROM crm_stages s WHERE s.PipelineId = d.pipeline), '-1') AS pipeline,
         coalesce(d.course, '-1') AS course,
         coalesce(d.utm_source_lead, '-1') AS lead_source, coalesce(d.utm_medium_lead, '-1') AS lead_medium,
         coalesce(d.utm_campaign_lead, '-1') AS lead_campaign, coalesce(d.utm_content_lead, '-1') AS lead_content,
         coalesce(d.utm_term_lead, '-1') AS lead_term, coalesce(d.source_key, '-1') AS source_key,
         coalesce(d.dealstage, -1) AS status_id, coalesce(CAST(trunc(d.amount) AS BIGINT), -1) AS sale,
         coalesce(d.closed_lost_reason, '-1') AS loss_reason, coalesce(d.contract_type, '-1') AS contract_type,
         coalesce(try_strptime(d.course_month, '%Y-%m-%d'), try_strptime(d.course_month, '%B %Y')) AS course_month,
         'hs' AS crm, '-1' AS tags
  FROM (SELECT *, unnest(CASE WHEN len(contact_ids) = 0 THEN [NULL::BIGINT] ELSE contact_ids END) AS cid
        FROM crm_deals) d
  LEFT JOIN crm_contacts ct ON ct.VId = coalesce(d.cid, -1)
)"""

LEADS_LOAD_SQL = f"""
WITH {LEAD_ROWS_SQL}
SELECT * FROM lead_rows WHERE date_created >= TIMESTAMP '2022-07-06 13:00:00'
"""

CONTACTS_LOAD_SQL = f"""
WITH ids AS (
  SELECT 'hs' AS crm, VId AS contact_id, * FROM crm_contacts
  UNION ALL
  SELECT 'amo' AS crm, amo_id AS contact_id, * FROM crm_contacts WHERE amo_id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY contact_id, email, crm ORDER BY VId) AS r FROM ids
)
SELECT contact_id, {_pt('createdate')} AS created_at, {_pt('lastmodifieddate')} AS updated_at,
       coalesce(hubspot_owner_id, -1) AS responsible_user_id,
       coalesce(firstname, '') || ' ' || coalesce(lastname, '') AS name,
       regexp_replace(coalesce(phone, '-1'), '[^0-9]', '', 'g') AS phone,
       coalesce(email, '-1') AS primary_email, coalesce(timezone, '-1') AS timezone,
       coalesce(replace(country, 'США', 'Unites States'), '-1') AS region, coalesce(state, '-1') AS city,
       coalesce(utm_source, '-1') AS contact_source, coalesce(utm_medium, '-1') AS contact_medium,
       coalesce(utm_campaign, '-1') AS contact_campaign, coalesce(utm_content, '-1') AS contact_content,
       coalesce(utm_term, '-1') AS contact_term, CAST(-1 AS BIGINT) AS x, crm
FROM ranked WHERE r = 1
"""

CRM_STAGES_LOAD_SQL = """
SELECT 'hs' AS crm, PipelineId AS pipeline_id, PipelineLabel AS pipeline_name, DealStage AS stage_id,
       StageLabel AS stage_name
FROM crm_stages
"""

DEAL_STAGE_LABELS_SQL = """
SELECT d.DealId, d.pipeline, d.dealstage,
       (SELECT min(s.PipelineLabel) FROM crm_stages s WHERE s.PipelineId = d.pipeline) AS pipeline_name,
       (SELECT min(s.StageLabel) FROM crm_stages s WHERE s.PipelineId = d.pipeline AND s.DealStage = d.dealstage)
         AS stage_name
FROM crm_deals d
"""

TASKS_LOAD_SQL = f"""
WITH t AS (
  SELECT list_min(deal_ids) AS element_id, {_pt('CreatedAt')} AS created_at, {_pt('TimeStamp')} AS complete_till_at,
         {_pt('LastUpdated')} AS updated_at, Type AS task_type, Body AS text, hubspot_owner_id AS responsible_user_id,
         coalesce(lower(Status) IN ('completed', 'sent'), false) AS is_completed
  FROM crm_tasks
)
SELECT DISTINCT t.element_id,
       (SELECT min(s.PipelineLabel) FROM crm_stages s WHERE s.PipelineId = d.pipeline AND s.DealStage = d.dealstage)
         AS pipeline,
       d.course, d.dealname AS name, t.created_at, t.complete_till_at, t.updated_at, t.task_type, t.text,
       t.responsible_user_id, t.is_completed,
       CASE WHEN t.complete_till_at IS NULL OR t.updated_at IS NULL THEN NULL
            WHEN minute(t.complete_till_at) >= minute(t.updated_at) THEN 'active' ELSE 'expired' END AS task_status,
       'hs' AS crm
FROM t LEFT JOIN crm_deals d ON d.DealId = t.element_id
WHERE t.created_at >= TIMESTAMP '2022-07-06 13:00:00'
"""

MONTHLY_DEAL_METRICS_SQL = """
SELECT CAST(date_trunc('month', createdate) AS DATE) AS month, count(*) AS deals,
       count(*) FILTER (WHERE dealstage = 142) AS won, count(*) FILTER (WHERE dealstage = 143) AS lost,
       count(*) FILTER (WHERE dealstage IS NULL OR dealstage NOT IN (142, 143)) AS open,
       count(*) FILTER (WHERE len(contact_ids) = 0) AS no_contact, avg(amount) AS avg_amount,
       coalesce(sum(amount) FILTER (WHERE dealstage = 142), 0) AS won_amount
FROM crm_deals GROUP BY 1
"""
