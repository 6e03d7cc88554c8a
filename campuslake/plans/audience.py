"""People behind deals over any period, and what the contacts that campaigns brought have paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.plans.crm import WON_STAGE
from campuslake.session import shared_dir
from campuslake.sources.sinks import Target
from campuslake.sources.tables import scan_table

SPEND = "decimal(28,6)"


def monthly_lead_summary(deals: DataFrame) -> DataFrame:
    """Per creation month and course the number of deals, and bitmaps of the contacts behind them.

    A bitmap holds the ids of one ``bucket`` of 32,768 neighbouring numbers in 4 KB, so contacts should be numbered densely.
    Bitmaps merge without loss: any set of months can be counted exactly from this table. Deals stand in rows without a bucket.
    """
    rows = deals.select(F.trunc("createdate", "month").alias("month"), F.nullif(F.lower(F.trim("course")), F.lit("")).alias("course"), "contact_ids")
    contacts = rows.select("month", "course", F.explode("contact_ids").alias("id")).where(F.col("id").isNotNull())
    bitmaps = (contacts.groupBy("month", "course", F.bitmap_bucket_number("id").alias("bucket"))
               .agg(F.lit(0).cast("bigint").alias("deals"), F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("contacts")))
    counts = rows.groupBy("month", "course").agg(F.count(F.lit(1)).alias("deals"))
    return counts.unionByName(bitmaps, allowMissingColumns=True)


def unique_leads_by_period(summary: DataFrame) -> DataFrame:
    """Deals and exactly distinct contacts per month, quarter, year and in all, by course and over all courses.

    ``summary`` as from :func:`monthly_lead_summary`; the deals aren't read again. A person counts once in each row.
    """
    period = lambda name, start: F.struct(F.lit(name).alias("period"), start.cast("date").alias("start"))
    periods = F.array(*(period(p, F.trunc("month", p)) for p in ("month", "quarter", "year")), period("all", F.lit(None)))
    spread = summary.select("*", F.explode(periods).alias("p")).select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("all_courses"))
    keys = ["period", "start", "all_courses", "course"]
    merged = (spread.groupBy("p.period", "p.start", "all_courses", F.when(~F.col("all_courses"), F.col("course")).alias("course"), "bucket")
              .agg(F.sum("deals").alias("deals"), F.bitmap_count(F.bitmap_or_agg("contacts")).alias("leads")))
    return merged.groupBy(*keys).agg(F.sum("deals").alias("deals"), F.sum("leads").alias("leads"))


def unique_leads_by_period_job(spark: SparkSession, root: str) -> DataFrame:
    summary = Target(spark, shared_dir(spark, "lead-summary"))
    summary.overwrite(monthly_lead_summary(scan_table(spark, root, "crm_deals")))
    return unique_leads_by_period(summary.rows())


def campaign_return(ads: DataFrame, contacts: DataFrame, deals: DataFrame) -> DataFrame:
    """Spend of each ad campaign beside the contacts it brought and what they paid since.

    Ad days that were loaded twice count once. A deal belongs to its first contact; deals are summed per contact before they meet
    the contacts, so the many without one are a single row. Days and contacts are reduced per campaign before they meet.
    """
    spend = F.when(F.col("network") == "google", (F.col("cost_micros") / F.lit(1_000_000)).cast(SPEND)).otherwise(F.col("spend"))
    cost = ads.distinct().groupBy("network", "campaign_name").agg(F.sum(spend).alias("spend"), F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    won = deals.where((F.col("dealstage") == WON_STAGE) & (F.col("amount") > 0)).groupBy(F.get("contact_ids", F.lit(0)).alias("VId")).agg(
        F.sum(F.col("amount").cast("decimal(12,2)")).alias("revenue"))
    brought = (contacts.where(F.col("utm_source").isin("facebook", "google")).select("VId", F.col("utm_source").alias("network"), F.col("utm_campaign").alias("campaign_name"))
               .join(won, "VId", "left").groupBy("network", "campaign_name")
               .agg(F.count(F.lit(1)).alias("contacts"), F.count("revenue").alias("customers"), F.sum("revenue").alias("revenue")))
    whole = lambda c, kind="bigint": F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c)
    both = cost.unionByName(brought, allowMissingColumns=True).groupBy("network", "campaign_name").agg(
        whole("spend", SPEND), whole("impressions"), whole("clicks"), whole("contacts"), whole("customers"), whole("revenue", "decimal(22,2)"))
    ratio = lambda a, b: F.when(F.col(b) != 0, F.col(a).cast("double") / F.col(b).cast("double"))
    return both.select("*", ratio("spend", "contacts").alias("cost_per_contact"), ratio("revenue", "spend").alias("revenue_per_spend"))


def campaign_return_job(spark: SparkSession, root: str) -> DataFrame:
    return campaign_return(*(scan_table(spark, root, t) for t in ("ad_daily", "crm_contacts", "crm_deals")))


UNIQUE_LEADS_BY_PERIOD_SQL = """
WITH d AS (SELECT DealId, createdate AS t, nullif(lower(trim(course)), '') AS course, contact_ids FROM crm_deals),
p AS (
  SELECT 'month' AS period, CAST(date_trunc('month', t) AS DATE) AS start, * FROM d UNION ALL
  SELECT 'quarter', CAST(date_trunc('quarter', t) AS DATE), * FROM d UNION ALL
  SELECT 'year', CAST(date_trunc('year', t) AS DATE), * FROM d UNION ALL
  SELECT 'all', NULL, * FROM d
), r AS (SELECT period, start, false AS all_courses, course, DealId, contact_ids FROM p UNION ALL SELECT period, start, true, NULL, DealId, contact_ids FROM p),
people AS (SELECT period, start, all_courses, course, count(DISTINCT id) AS leads FROM (SELECT *, unnest(contact_ids) AS id FROM r) GROUP BY ALL),
deals AS (SELECT period, start, all_courses, course, count(*) AS deals FROM r GROUP BY ALL)
SELECT d.period, d.start, d.all_courses, d.course, d.deals, coalesce(p.leads, 0) AS leads
FROM deals d LEFT JOIN people p ON p.period = d.period AND p.start IS NOT DISTINCT FROM d.start AND p.all_courses = d.all_courses AND p.course IS NOT DISTINCT FROM d.course
"""

CAMPAIGN_RETURN_SQL = """
WITH a AS (SELECT DISTINCT * FROM ad_daily),
cost AS (SELECT network, campaign_name, sum(CASE WHEN network = 'google' THEN cost_micros * 0.000001 ELSE spend END) AS spend, sum(impressions) AS impressions, sum(clicks) AS clicks
         FROM a GROUP BY ALL),
c AS (SELECT VId, utm_source AS network, utm_campaign AS campaign_name,
        (SELECT sum(CAST(round(d.amount, 2) AS DECIMAL(18,2))) FROM crm_deals d WHERE d.contact_ids[1] = VId AND d.dealstage = 142 AND d.amount > 0) AS paid
      FROM crm_contacts WHERE utm_source IN ('facebook', 'google')),
people AS (SELECT network, campaign_name, count(*) AS contacts, count(paid) AS customers, sum(paid) AS revenue FROM c GROUP BY ALL),
j AS (SELECT coalesce(x.network, y.network) AS network, coalesce(x.campaign_name, y.campaign_name) AS campaign_name, coalesce(spend, 0) AS spend, coalesce(impressions, 0) AS impressions,
        coalesce(clicks, 0) AS clicks, coalesce(contacts, 0) AS contacts, coalesce(customers, 0) AS customers, coalesce(revenue, 0) AS revenue
      FROM cost x FULL JOIN people y ON x.network = y.network AND x.campaign_name IS NOT DISTINCT FROM y.campaign_name)
SELECT *, spend / nullif(contacts, 0) AS cost_per_contact, CAST(revenue AS DOUBLE) / nullif(CAST(spend AS DOUBLE), 0) AS revenue_per_spend FROM j
"""
