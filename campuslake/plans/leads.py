"""Lead reports: de-duplication, labels, outcomes, paid-channel totals and the ad reports.

All of them start from the warehouse lead rows (``plans.crm.lead_rows``). De-duplication ranks
leads per contact and course with ``rank_within``, because all contactless leads share contact -1.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuslake.functions.times import minute_of_time, ntz
from campuslake.operators.ranking import rank_within
from campuslake.operators.reshape import date_spine
from campuslake.operators.rules import CAMPAIGN_DEFAULT, CAMPAIGN_RULES, CONTENT_DEFAULT, CONTENT_RULES, classify
from campuslake.plans.crm import CONTACTS_LOAD_SQL, LEAD_ROWS_SQL, LOST_STAGE, WON_STAGE, contacts_load, lead_rows
from campuslake.sources.tables import scan_table

QUALIFICATION = "Qualification pipeline"
REACTIVATION = "Reactivation"
PAID_SINCE = _dt.date(2021, 12, 1)
# Courses the paid-channel reports cover, spelled as the CRM stores them.
PAID_COURSES = ["Tech Sales", "Sales Engineer", "Sales Training", "Automation QA", "Systems Engineer",
                "Manual QA", "CareerUp QA", "JAS"]
# Words whose presence in a lower-cased lead name marks a non-sales lead.
EXCLUDED_NAME_WORDS = ["reactivation", "test", "автосделка"]
# Campaign tags left out of the social report (case-sensitive).
SOCIAL_EXCLUDED_CAMPAIGNS = ["webinar", "Insta", "ig_partner_promo"]
INTRO_SOURCE_KEY = "formSourceSalesNew2"
INTRO_START = _dt.date(2022, 6, 1)
TECH_SALES_PIPELINE = "Tech Sales (SC)"


def _newest_first() -> list[Column]:
    return [F.col("date_created").desc_nulls_last(), F.col("element_id").desc_nulls_last()]


def rank_leads(leads: DataFrame, keys: list[str], name: str = "rn") -> DataFrame:
    """Position of each lead among leads with equal ``keys``, newest first, ties by greater id.

    Groups are split by creation minute: a hot key is spread over its minutes, and its offset table
    has at most one row per minute of the data's time span, however many leads it holds. ``leads`` should have no columns that
    the caller leaves unused: then the leads are computed and shuffled once for both.
    """
    return rank_within(leads, keys, _newest_first(), minute_of_time("date_created"), True, name)


def keep_newest_or_unqualified(ranked: DataFrame) -> DataFrame:
    """Keep rank 1 and every lead outside the qualification pipeline (a null pipeline is not kept)."""
    return ranked.where((F.col("rn") == 1) | F.coalesce(F.col("pipeline") != QUALIFICATION, F.lit(False)))


def not_test(c: str = "name") -> Column:
    return ~F.coalesce(F.lower(c).contains("test"), F.lit(False))


def lead_dedup(leads: DataFrame) -> DataFrame:
    """Newest lead per contact and course plus older leads outside the qualification pipeline."""
    columns = ["element_id", "contact_id", "course", "pipeline", "date_created", "status_id", "sale"]
    return keep_newest_or_unqualified(rank_leads(leads.select(columns), ["contact_id", "course"])).select(*columns, "rn")


def lead_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    return lead_dedup(all_leads(spark, root))


def content_label(c: Column | str = "lead_content") -> Column:
    return classify(c, CONTENT_RULES, CONTENT_DEFAULT)


def campaign_label(c: Column | str = "lead_campaign") -> Column:
    return classify(c, CAMPAIGN_RULES, CAMPAIGN_DEFAULT)


def lead_content_labels(leads: DataFrame) -> DataFrame:
    return leads.select("element_id", "contact_id", content_label().alias("content_"), campaign_label().alias("campaign"))


def lead_content_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return lead_content_labels(all_leads(spark, root))


def _won() -> Column:
    return F.col("status_id") == WON_STAGE


def _lost() -> Column:
    return F.col("status_id") == LOST_STAGE


def outcome_columns(rule: str) -> list[Column]:
    """Revenue and flags under one of the report rule variants: 'nonzero', 'paid' or 'positive'."""
    sale = F.col("sale")
    if rule == "nonzero":
        cond = _won() & (sale != 0)
        return [F.when(cond, sale).otherwise(F.lit(0)).cast("bigint").alias("revenue"),
                F.when(cond, 1).otherwise(0).cast("int").alias("sales")]
    if rule == "paid":
        return [F.when(_won() & (sale > 0), sale).otherwise(F.lit(0)).cast("bigint").alias("payment_all"),
                F.when(_won() & (sale != 0), 1).otherwise(0).cast("int").alias("enrolled"),
                F.when(_lost() & (sale == 0), 1).otherwise(0).cast("int").alias("lost")]
    if rule == "positive":
        cond = _won() & (sale > 0)
        return [F.when(cond, sale).otherwise(F.lit(0)).cast("bigint").alias("revenue_pos"),
                F.when(cond, 1).otherwise(0).cast("int").alias("sales_pos")]
    raise ValueError(f"unknown outcome rule {rule!r}")


def lead_outcomes(leads: DataFrame) -> DataFrame:
    return leads.select("element_id", "contact_id", *outcome_columns("nonzero"), *outcome_columns("paid"),
                        *outcome_columns("positive"))


def lead_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    return lead_outcomes(all_leads(spark, root))


# ---------------------------------------------------------------------------------------------
# Paid channels

def paid_lead_totals(leads: DataFrame, contact_rows: DataFrame, source: str,
                     since: _dt.date = PAID_SINCE) -> DataFrame:
    """Daily de-duplicated lead outcomes per course for leads whose contact came from ``source``."""
    name_ok = None
    for w in EXCLUDED_NAME_WORDS:
        cond = ~F.lower("name").contains(w)
        name_ok = cond if name_ok is None else name_ok & cond
    # leads without a contact can't be attributed; left in, they would meet the join as one hot key
    lf = leads.where((F.col("date_created") >= ntz(since)) & (F.col("contact_id") != -1)
                     & F.col("course").isin(*PAID_COURSES) & F.coalesce(name_ok, F.lit(False))
                     & F.coalesce(F.col("pipeline") != REACTIVATION, F.lit(False)))
    cf = contact_rows.where(F.col("contact_source") == source).select(F.col("contact_id").alias("__cid"))
    attributed = lf.join(cf, lf["contact_id"] == cf["__cid"], "inner").select("element_id", "contact_id", "course", "pipeline", "date_created", "status_id", "sale")
    kept = keep_newest_or_unqualified(rank_leads(attributed, ["contact_id", "course"]))
    sale = F.col("sale")
    return (kept.groupBy(F.to_date("date_created").alias("dt"), F.col("course").alias("label"))
            .agg(F.count(F.lit(1)).alias("leads_amo"),
                 F.sum(F.when(_won() & (sale > 0), sale).otherwise(F.lit(0))).cast("bigint").alias("payment_all"),
                 F.count_if(_won() & (sale != 0)).alias("enrolled"),
                 F.count_if(_lost() & (sale == 0)).alias("lost"))
            .select("dt", "label", F.lit(source).alias("source"), "leads_amo", "payment_all", "enrolled", "lost"))


def paid_lead_totals_job(spark: SparkSession, root: str, source: str = "facebook") -> DataFrame:
    return paid_lead_totals(all_leads(spark, root, PAID_SINCE), contacts_load(scan_table(spark, root, "crm_contacts")), source)


def _ad_labels(campaigns: DataFrame, network: str) -> DataFrame:
    return campaigns.where(F.col("network") == network).select(
        F.col("campaign_name").alias("__cname"), F.col("course").alias("label"))


def social_ads_report(lead_totals: DataFrame, ads: DataFrame, campaigns: DataFrame,
                      since: _dt.date = PAID_SINCE) -> DataFrame:
    """Facebook lead totals per day and course with each campaign's spend that day attached."""
    keep = F.lit(True)
    for tag in SOCIAL_EXCLUDED_CAMPAIGNS:
        keep = keep & ~F.col("campaign_name").contains(tag)
    fb = ads.where((F.col("network") == "facebook") & (F.col("date") >= F.lit(since)) & keep)
    labels = _ad_labels(campaigns, "facebook")
    labelled = fb.join(labels, fb["campaign_name"] == labels["__cname"], "left").drop("__cname")
    totals = (labelled.groupBy(F.col("date").alias("dt"), "campaign_name", "label")
              .agg(F.sum("spend").alias("amount_spent"), F.sum("impressions").alias("impressions"),
                   F.sum("clicks").alias("clicks"), F.sum("leads").alias("leads")))
    joined = lead_totals.join(totals, ["dt", "label"], "left")
    w = Window.partitionBy("dt", "label").orderBy(F.col("campaign_name").asc_nulls_last())
    return joined.select("dt", "label", "source", "leads_amo", "payment_all", "enrolled", "lost", "campaign_name",
                         F.col("amount_spent").cast("decimal(28,6)").alias("amount_spent"), "impressions", "clicks",
                         "leads", F.row_number().over(w).alias("rn"))


def social_ads_report_job(spark: SparkSession, root: str) -> DataFrame:
    totals = paid_lead_totals_job(spark, root, "facebook")
    return social_ads_report(totals, scan_table(spark, root, "ad_daily"), scan_table(spark, root, "ad_campaigns"))


def search_ads_report(lead_totals: DataFrame, ads: DataFrame, campaigns: DataFrame,
                      since: _dt.date = PAID_SINCE) -> DataFrame:
    """Google spend per day, campaign and course with that day's lead totals of the course attached."""
    g = ads.where((F.col("network") == "google") & (F.col("date") >= F.lit(since)))
    labels = _ad_labels(campaigns, "google")
    labelled = g.join(labels, g["campaign_name"] == labels["__cname"], "left").drop("__cname")
    totals = (labelled.groupBy(F.col("date").alias("dt"), "campaign_name", "label")
              .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
                   (F.sum("cost_micros") / F.lit(1_000_000)).cast("double").alias("amount_spent")))
    lt = lead_totals.withColumnRenamed("dt", "__dt").withColumnRenamed("label", "__label")
    joined = totals.join(lt, (totals["dt"] == lt["__dt"]) & (totals["label"] == lt["__label"]), "left")
    w = Window.partitionBy("dt", "label").orderBy(F.col("campaign_name").asc_nulls_last())
    return joined.select("dt", "label", "campaign_name", "impressions", "clicks", "amount_spent", "source",
                         "leads_amo", "payment_all", "enrolled", "lost", F.row_number().over(w).alias("rn"))


def search_ads_report_job(spark: SparkSession, root: str) -> DataFrame:
    totals = paid_lead_totals_job(spark, root, "google")
    return search_ads_report(totals, scan_table(spark, root, "ad_daily"), scan_table(spark, root, "ad_campaigns"))


# ---------------------------------------------------------------------------------------------
# Email and webinar leads

def crm_leads_report(leads: DataFrame) -> DataFrame:
    """Email and webinar leads after de-duplication (ranked before the source filter)."""
    reported = F.lower("lead_source").isin("email", "webinar") & not_test()
    # every lead counts in the ranks, but only those that can be reported take their details through the shuffles,
    # in one column, as nine nullable ones cost the joins more CPU than the smaller shuffle saves
    details = ["date_closed", "name", "lead_source", "lead_medium", "lead_content", "lead_campaign", "lead_term", "status_id", "sale"]
    used = leads.select("element_id", "date_created", "contact_id", "course", "pipeline", F.when(reported, F.struct(*details)).alias("details"))
    ranked = rank_leads(rank_leads(used, ["contact_id", "pipeline"], "rn_p"), ["contact_id", "course"], "rn")
    kept = keep_newest_or_unqualified(ranked).where(F.col("details").isNotNull()).select("*", "details.*")
    content_ = content_label()
    return kept.select(
        F.col("element_id").alias("id"), F.to_date("date_created").alias("dt"),
        F.to_date("date_closed").alias("dt_closed"), "name", "contact_id", F.col("lead_source").alias("source"),
        F.col("lead_medium").alias("medium"), content_.alias("content_"), campaign_label().alias("campaign"),
        F.replace(F.col("lead_term"), F.lit("#applyForm"), F.lit("")).alias("term"), "pipeline",
        *outcome_columns("nonzero"), "rn", "rn_p",
        F.when(F.col("lead_source") == "webinar", F.lit("Вебинары")).otherwise(content_).alias("content"))


def crm_leads_report_job(spark: SparkSession, root: str) -> DataFrame:
    return crm_leads_report(all_leads(spark, root))


def email_lead_detail(leads: DataFrame) -> DataFrame:
    """Email-sourced leads, filtered first and then de-duplicated."""
    pre = leads.where(not_test() & (F.col("lead_source") == "email")).select(
        "element_id", "date_created", "date_closed", "name", "contact_id", "course", "pipeline", "lead_source", "status_id", "sale")
    kept = keep_newest_or_unqualified(rank_leads(pre, ["contact_id", "course"]))
    return kept.select(F.to_date("date_created").alias("dt"), F.to_date("date_closed").alias("dt_closed"),
                       F.col("element_id").alias("id"), "name", *outcome_columns("nonzero"),
                       F.col("lead_source").alias("source"))


def email_lead_detail_job(spark: SparkSession, root: str) -> DataFrame:
    return email_lead_detail(all_leads(spark, root))


def intro_course_daily_leads(leads: DataFrame, as_of: _dt.date, start: _dt.date = INTRO_START) -> DataFrame:
    """Gap-free daily lead and won-deal counts for the introductory course form, start to the day before as_of."""
    spark = leads.sparkSession
    spine = date_spine(spark, start, as_of - _dt.timedelta(days=1))
    rows = leads.where((F.col("source_key") == INTRO_SOURCE_KEY) & not_test()) \
        .withColumn("__day", F.to_date("date_created"))
    kept = keep_newest_or_unqualified(rank_leads(rows.select("contact_id", "course", "pipeline", "element_id", "date_created", "__day"), ["contact_id", "course"]))
    dedup = kept.groupBy(F.col("__day").alias("dt")).agg(F.count(F.lit(1)).alias("leads"))
    won = rows.where(_won() & F.col("pipeline").isin(QUALIFICATION, TECH_SALES_PIPELINE))
    won_counts = (won.groupBy(F.col("__day").alias("dt"))
                  .agg(F.count_distinct(F.when(F.col("pipeline") == QUALIFICATION, F.col("element_id"))).alias("leads_q"),
                       F.count_distinct(F.when(F.col("pipeline") == TECH_SALES_PIPELINE, F.col("element_id"))).alias("leads_e")))
    out = spine.join(dedup, "dt", "left").join(won_counts, "dt", "left")
    return out.select("dt", F.coalesce("leads", F.lit(0)).cast("bigint").alias("leads"),
                      F.coalesce("leads_q", F.lit(0)).cast("bigint").alias("leads_q"),
                      F.coalesce("leads_e", F.lit(0)).cast("bigint").alias("leads_e"),
                      F.row_number().over(Window.orderBy("dt")).alias("rn"))


INTRO_AS_OF = _dt.date(2023, 1, 1)


def intro_course_daily_leads_job(spark: SparkSession, root: str, as_of: _dt.date = INTRO_AS_OF) -> DataFrame:
    return intro_course_daily_leads(all_leads(spark, root, INTRO_START), as_of)


def all_leads(spark: SparkSession, root: str, since: _dt.date | None = None) -> DataFrame:
    """Lead rows, of ``since`` and later only where given: older leads never change a newer one's rank."""
    start = None if since is None else _dt.datetime.combine(since, _dt.time())
    return lead_rows(scan_table(spark, root, "crm_deals"), scan_table(spark, root, "crm_contacts"),
                     scan_table(spark, root, "crm_stages"), start)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used by the tests to check the reports above.

_RANK = "row_number() OVER (PARTITION BY contact_id, course ORDER BY date_created DESC, element_id DESC)"
_KEEP = "(rn = 1 OR coalesce(pipeline <> 'Qualification pipeline', false))"

LEAD_DEDUP_SQL = f"""
WITH {LEAD_ROWS_SQL}, r AS (SELECT *, {_RANK} AS rn FROM lead_rows)
SELECT element_id, contact_id, course, pipeline, date_created, status_id, sale, CAST(rn AS INTEGER) AS rn
FROM r WHERE {_KEEP}
"""

_CONTENT_CASE = """CASE WHEN lower(lead_content) LIKE '%digest%' THEN 'Дайджест (контентные)'
  WHEN lower(lead_content) LIKE 'sale%' THEN 'Sale (промо со скидками)'
  WHEN lower(lead_content) LIKE '%first_lesson%' THEN 'Первый урок'
  WHEN lower(lead_content) = '%oto_3_id1%' THEN 'Вебинары'
  WHEN lower(lead_content) LIKE '%anons_course%' THEN 'Анонс курса'
  WHEN lower(lead_content) LIKE '%reactivation%' THEN 'Реактиация'
  WHEN lower(lead_content) LIKE '%welcome%' THEN 'Welcome'
  WHEN lower(lead_content) LIKE '%refferals%' THEN 'Рефералка' ELSE 'Другое' END"""

_CAMPAIGN_CASE = """CASE WHEN lower(lead_campaign) LIKE '%manual%' THEN 'Manual QA'
  WHEN lower(lead_campaign) LIKE '%qaa%' THEN 'Automation QA'
  WHEN lower(lead_campaign) LIKE '%syseng%' THEN 'Systems Engineer'
  WHEN lower(lead_campaign) LIKE '%techsales%' THEN 'Tech Sales'
  WHEN lower(lead_campaign) LIKE '%salestraining%' THEN 'Sales Training'
  WHEN lower(lead_campaign) LIKE '%salesengineer%' THEN 'Sales Engineer'
  WHEN lower(lead_campaign) LIKE '%careerup%' THEN 'Career UP'
  WHEN lower(lead_campaign) LIKE '%jas%' THEN 'JAS'
  WHEN lower(lead_campaign) LIKE '%python%' THEN 'Python'
  WHEN lower(lead_campaign) LIKE '%usjob%' THEN 'US Job' ELSE 'ALL' END"""

LEAD_CONTENT_LABELS_SQL = f"""
WITH {LEAD_ROWS_SQL}
SELECT element_id, contact_id, {_CONTENT_CASE} AS content_, {_CAMPAIGN_CASE} AS campaign FROM lead_rows
"""

LEAD_OUTCOMES_SQL = f"""
WITH {LEAD_ROWS_SQL}
SELECT element_id, contact_id,
  CASE WHEN status_id = 142 AND sale <> 0 THEN sale ELSE 0 END AS revenue,
  CAST(CASE WHEN status_id = 142 AND sale <> 0 THEN 1 ELSE 0 END AS INTEGER) AS sales,
  CASE WHEN status_id = 142 AND sale > 0 THEN sale ELSE 0 END AS payment_all,
  CAST(CASE WHEN status_id = 142 AND sale <> 0 THEN 1 ELSE 0 END AS INTEGER) AS enrolled,
  CAST(CASE WHEN status_id = 143 AND sale = 0 THEN 1 ELSE 0 END AS INTEGER) AS lost,
  CASE WHEN status_id = 142 AND sale > 0 THEN sale ELSE 0 END AS revenue_pos,
  CAST(CASE WHEN status_id = 142 AND sale > 0 THEN 1 ELSE 0 END AS INTEGER) AS sales_pos
FROM lead_rows
"""


def _paid_totals_sql(source: str) -> str:
    return f"""
paid_contacts AS ({CONTACTS_LOAD_SQL.replace(chr(10), ' ')}),
paid_f AS (
  SELECT l.* FROM lead_rows l JOIN paid_contacts c ON c.contact_id = l.contact_id
  WHERE c.contact_source = '{source}' AND l.date_created >= TIMESTAMP '2021-12-01'
    AND l.course IN ('Tech Sales', 'Sales Engineer', 'Sales Training', 'Automation QA', 'Systems Engineer',
                     'Manual QA', 'CareerUp QA', 'JAS')
    AND lower(l.name) NOT LIKE '%reactivation%' AND lower(l.name) NOT LIKE '%test%'
    AND lower(l.name) NOT LIKE '%автосделка%' AND l.pipeline <> 'Reactivation'
),
paid_r AS (SELECT *, {_RANK} AS rn FROM paid_f),
paid_totals AS (
  SELECT CAST(date_created AS DATE) AS dt, course AS label, '{source}' AS source, count(*) AS leads_amo,
         CAST(sum(CASE WHEN status_id = 142 AND sale > 0 THEN sale ELSE 0 END) AS BIGINT) AS payment_all,
         count(*) FILTER (WHERE status_id = 142 AND sale <> 0) AS enrolled,
         count(*) FILTER (WHERE status_id = 143 AND sale = 0) AS lost
  FROM paid_r WHERE {_KEEP} GROUP BY 1, 2
)"""


PAID_LEAD_TOTALS_FACEBOOK_SQL = f"""
WITH {LEAD_ROWS_SQL}, {_paid_totals_sql('facebook')}
SELECT * FROM paid_totals
"""

SOCIAL_ADS_REPORT_SQL = f"""
WITH {LEAD_ROWS_SQL}, {_paid_totals_sql('facebook')},
ads AS (
  SELECT a.date AS dt, a.campaign_name, c.course AS label, sum(a.spend) AS amount_spent,
         sum(a.impressions) AS impressions, sum(a.clicks) AS clicks, sum(a.leads) AS leads
  FROM ad_daily a LEFT JOIN (SELECT * FROM ad_campaigns WHERE network = 'facebook') c
    ON c.campaign_name = a.campaign_name
  WHERE a.network = 'facebook' AND a.date >= DATE '2021-12-01' AND a.campaign_name NOT LIKE '%webinar%'
    AND a.campaign_name NOT LIKE '%Insta%' AND a.campaign_name NOT LIKE '%ig\\_partner\\_promo%' ESCAPE '\\'
  GROUP BY 1, 2, 3
)
SELECT l.dt, l.label, l.source, l.leads_amo, l.payment_all, l.enrolled, l.lost, a.campaign_name,
       CAST(a.amount_spent AS DECIMAL(28, 6)) AS amount_spent, CAST(a.impressions AS BIGINT) AS impressions,
       CAST(a.clicks AS BIGINT) AS clicks, CAST(a.leads AS BIGINT) AS leads,
       CAST(row_number() OVER (PARTITION BY l.dt, l.label ORDER BY a.campaign_name NULLS LAST) AS INTEGER) AS rn
FROM paid_totals l LEFT JOIN ads a ON a.dt = l.dt AND a.label = l.label
"""

SEARCH_ADS_REPORT_SQL = f"""
WITH {LEAD_ROWS_SQL}, {_paid_totals_sql('google')},
ads AS (
  SELECT a.date AS dt, a.campaign_name, c.course AS label, CAST(sum(a.impressions) AS BIGINT) AS impressions,
         CAST(sum(a.clicks) AS BIGINT) AS clicks, CAST(sum(a.cost_micros) AS DOUBLE) / 1000000 AS amount_spent
  FROM ad_daily a LEFT JOIN (SELECT * FROM ad_campaigns WHERE network = 'google') c
    ON c.campaign_name = a.campaign_name
  WHERE a.network = 'google' AND a.date >= DATE '2021-12-01'
  GROUP BY 1, 2, 3
)
SELECT a.dt, a.label, a.campaign_name, a.impressions, a.clicks, a.amount_spent, l.source, l.leads_amo,
       l.payment_all, l.enrolled, l.lost,
       CAST(row_number() OVER (PARTITION BY a.dt, a.label ORDER BY a.campaign_name NULLS LAST) AS INTEGER) AS rn
FROM ads a LEFT JOIN paid_totals l ON a.dt = l.dt AND a.label = l.label
"""

CRM_LEADS_REPORT_SQL = f"""
WITH {LEAD_ROWS_SQL},
r AS (SELECT *, {_RANK} AS rn,
        row_number() OVER (PARTITION BY contact_id, pipeline ORDER BY date_created DESC, element_id DESC) AS rn_p
      FROM lead_rows),
k AS (SELECT * FROM r WHERE {_KEEP} AND lower(lead_source) IN ('email', 'webinar') AND lower(name) NOT LIKE '%test%')
SELECT element_id AS id, CAST(date_created AS DATE) AS dt, CAST(date_closed AS DATE) AS dt_closed, name, contact_id,
       lead_source AS source, lead_medium AS medium, {_CONTENT_CASE} AS content_, {_CAMPAIGN_CASE} AS campaign,
       replace(lead_term, '#applyForm', '') AS term, pipeline,
       CASE WHEN status_id = 142 AND sale <> 0 THEN sale ELSE 0 END AS revenue,
       CAST(CASE WHEN status_id = 142 AND sale <> 0 THEN 1 ELSE 0 END AS INTEGER) AS sales,
       CAST(rn AS INTEGER) AS rn, CAST(rn_p AS INTEGER) AS rn_p,
       CASE WHEN lead_source = 'webinar' THEN 'Вебинары' ELSE {_CONTENT_CASE} END AS content
FROM k
"""

EMAIL_LEAD_DETAIL_SQL = f"""
WITH {LEAD_ROWS_SQL},
f AS (SELECT * FROM lead_rows WHERE lower(name) NOT LIKE '%test%' AND lead_source = 'email'),
r AS (SELECT *, {_RANK} AS rn FROM f)
SELECT CAST(date_created AS DATE) AS dt, CAST(date_closed AS DATE) AS dt_closed, element_id AS id, name,
       CASE WHEN status_id = 142 AND sale <> 0 THEN sale ELSE 0 END AS revenue,
       CAST(CASE WHEN status_id = 142 AND sale <> 0 THEN 1 ELSE 0 END AS INTEGER) AS sales, lead_source AS source
FROM r WHERE {_KEEP}
"""

INTRO_COURSE_DAILY_LEADS_SQL = f"""
WITH {LEAD_ROWS_SQL},
spine AS (SELECT CAST(d AS DATE) AS dt FROM range(DATE '2022-06-01', DATE '2023-01-01', INTERVAL 1 DAY) t(d)),
f AS (SELECT *, CAST(date_created AS DATE) AS day FROM lead_rows
      WHERE source_key = 'formSourceSalesNew2' AND lower(name) NOT LIKE '%test%'),
r AS (SELECT *, {_RANK} AS rn FROM f),
dd AS (SELECT day, count(*) AS n FROM r WHERE {_KEEP} GROUP BY 1),
w AS (SELECT day,
        count(DISTINCT element_id) FILTER (WHERE status_id = 142 AND pipeline = 'Qualification pipeline') AS q,
        count(DISTINCT element_id) FILTER (WHERE status_id = 142 AND pipeline = 'Tech Sales (SC)') AS e
      FROM f GROUP BY 1)
SELECT s.dt, coalesce(dd.n, 0) AS leads, coalesce(w.q, 0) AS leads_q, coalesce(w.e, 0) AS leads_e,
       CAST(row_number() OVER (ORDER BY s.dt) AS INTEGER) AS rn
FROM spine s LEFT JOIN dd ON dd.day = s.dt LEFT JOIN w ON w.day = s.dt
"""
