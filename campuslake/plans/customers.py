"""Customers across the CRM, the old CRM and billing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.functions.times import from_epoch_ntz, minute_of_time
from campuslake.operators.ranking import rank_within
from campuslake.plans.crm import WON_STAGE
from campuslake.plans.identity import CONTACT_IDENTITY_CLUSTERS_SQL, contact_identity_clusters
from campuslake.sources.tables import scan_table

MONEY = "decimal(22,2)"


def _email() -> Column:
    return F.nullif(F.lower(F.trim("email")), F.lit(""))


def _sum(c: Column | str, name: str) -> Column:
    return F.coalesce(F.sum(c).cast(MONEY), F.lit(0).cast(MONEY)).alias(name)


def _won_amount() -> Column:
    """Amount of a won deal in cents, else null."""
    return F.when((F.col("dealstage") == WON_STAGE) & (F.col("amount") > 0), F.round("amount", 2).cast("decimal(12,2)"))


def revenue_reconciliation(deals: DataFrame, contacts: DataFrame, records: DataFrame) -> DataFrame:
    """Won CRM revenue beside paid and open invoices, per customer email; everything without an email is one row.

    Deals are summed per contact first, so the many without a contact meet the lookup as one row.
    """
    won = (deals.select(F.get("contact_ids", F.lit(0)).alias("VId"), _won_amount().alias("amount")).where(F.col("amount").isNotNull())
           .groupBy("VId").agg(F.count(F.lit(1)).alias("deals"), F.sum("amount").alias("crm_amount")))
    crm = won.join(contacts.select("VId", _email().alias("email")), "VId", "left").select("email", "deals", "crm_amount")
    paid = F.coalesce("is_paid", F.lit(False))
    billed = records.where(F.col("kind") == "invoice").select(
        _email().alias("email"), F.lit(1).alias("invoices"), F.when(paid, F.col("amount")).alias("paid_amount"), F.when(~paid, F.col("amount")).alias("open_amount"))
    out = crm.unionByName(billed, allowMissingColumns=True).groupBy("email").agg(
        F.coalesce(F.sum("deals"), F.lit(0)).alias("deals"), _sum("crm_amount", "crm_amount"), F.coalesce(F.sum("invoices"), F.lit(0)).alias("invoices"),
        _sum("paid_amount", "paid_amount"), _sum("open_amount", "open_amount"))
    return out.withColumn("difference", (F.col("crm_amount") - F.col("paid_amount")).cast("decimal(23,2)"))


def customer_overview(contacts: DataFrame, clusters: DataFrame, deals: DataFrame, records: DataFrame, notes: DataFrame) -> DataFrame:
    """One row per customer, a cluster of contacts that are the same person: deals, payments, old-CRM leads and their notes.

    ``clusters`` as from ``identity.contact_identity_clusters``. A deal with contacts of several customers counts for each.
    """
    people = contacts.join(clusters, "VId").select("VId", F.col("cluster_id").alias("customer_id"), "createdate", "amo_id", _email().alias("email"))
    base = people.groupBy("customer_id").agg(F.count(F.lit(1)).alias("contacts"), F.min("createdate").alias("first_seen"))
    ids = people.select("VId", "customer_id")
    sold = (deals.select("DealId", F.explode(F.array_distinct("contact_ids")).alias("VId"), (F.col("dealstage") == WON_STAGE).alias("won"), _won_amount().alias("amount"))
            .join(ids, "VId").select("customer_id", "DealId", "won", "amount").distinct()
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("deals"), F.count_if("won").alias("won_deals"), _sum("amount", "won_amount")))
    paid = (records.where((F.col("kind") == "invoice") & F.col("is_paid")).groupBy(_email().alias("email")).agg(F.sum("amount").alias("amount"))
            .join(people.select("email", "customer_id").distinct(), "email").groupBy("customer_id").agg(_sum("amount", "paid_amount")))
    leads = (records.where(F.col("kind") == "lead").select("lead_id", F.col("main_contact_id").alias("amo_id"))
             .join(people.select("amo_id", "customer_id").distinct(), "amo_id"))
    written = notes.select("entity_id", "id").distinct().groupBy(F.col("entity_id").alias("lead_id")).agg(F.count(F.lit(1)).alias("notes"))
    noted = leads.select("lead_id", "customer_id").distinct().join(written, "lead_id").groupBy("customer_id").agg(F.sum("notes").alias("notes"))
    out = base
    for part in (sold, paid, leads.groupBy("customer_id").agg(F.count(F.lit(1)).alias("old_leads")), noted):
        out = out.join(part, "customer_id", "left")
    sums = {"deals": "bigint", "won_deals": "bigint", "won_amount": MONEY, "paid_amount": MONEY, "old_leads": "bigint", "notes": "bigint"}
    return out.select("customer_id", "contacts", "first_seen", *[F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c) for c, t in sums.items()])


def customer_timeline(contacts: DataFrame, clusters: DataFrame, deals: DataFrame, tasks: DataFrame, notes: DataFrame, records: DataFrame) -> DataFrame:
    """Every customer's contacts, deals, sales, engagements, invoices, old-CRM leads and notes in order of time.

    ``clusters`` as from ``identity.contact_identity_clusters``. An event counts once for a customer however many links lead to it.
    Positions are found in hourly pieces, so a customer with very many events spreads over tasks.
    """
    people = contacts.join(clusters, "VId").select("VId", F.col("cluster_id").alias("customer_id"), "createdate", "amo_id", _email().alias("email"))
    event = lambda rows, kind, at, ref: rows.select("customer_id", F.col(at).alias("at"), F.lit(kind).alias("kind"), F.col(ref).alias("ref_id"))
    sold = (deals.select("DealId", "createdate", "closedate", "dealstage", F.explode("contact_ids").alias("VId"))
            .join(people.select("VId", "customer_id"), "VId").drop("VId").distinct())
    engaged = (tasks.select("EngagementId", "CreatedAt", F.explode("deal_ids").alias("DealId"))
               .join(sold.select("DealId", "customer_id"), "DealId").drop("DealId").distinct())
    billed = records.where(F.col("kind") == "invoice").select("record_id", "created_at", _email().alias("email")).join(people.select("email", "customer_id").distinct(), "email")
    led = (records.where(F.col("kind") == "lead").select("record_id", "created_at", "lead_id", F.col("main_contact_id").alias("amo_id"))
           .join(people.select("amo_id", "customer_id").distinct(), "amo_id"))
    written = notes.groupBy(F.col("entity_id").alias("lead_id"), "id").agg(from_epoch_ntz(F.min("created_at")).alias("written_at"))
    noted = led.select("lead_id", "customer_id").distinct().join(written, "lead_id")
    events = event(people, "contact", "createdate", "VId")
    for part in (event(sold, "deal", "createdate", "DealId"), event(sold.where((F.col("dealstage") == WON_STAGE) & F.col("closedate").isNotNull()), "won", "closedate", "DealId"),
                 event(engaged, "engagement", "CreatedAt", "EngagementId"), event(billed, "invoice", "created_at", "record_id"),
                 event(led, "old_lead", "created_at", "record_id"), event(noted, "note", "written_at", "id")):
        events = events.unionByName(part)
    order = [F.col("at").asc_nulls_last(), F.col("kind"), F.col("ref_id")]
    placed = rank_within(events, ["customer_id"], order, F.floor(minute_of_time("at") / 60), bucket_desc=False, name="position")
    return placed.select("customer_id", F.col("position").cast("bigint").alias("position"), "at", "kind", "ref_id")


def revenue_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_reconciliation(*(scan_table(spark, root, t) for t in ("crm_deals", "crm_contacts", "backoffice_records")))


def customer_overview_job(spark: SparkSession, root: str) -> DataFrame:
    contacts = scan_table(spark, root, "crm_contacts")
    return customer_overview(contacts, contact_identity_clusters(contacts),
                             *(scan_table(spark, root, t) for t in ("crm_deals", "backoffice_records", "crm_notes")))


def customer_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    contacts = scan_table(spark, root, "crm_contacts")
    return customer_timeline(contacts, contact_identity_clusters(contacts),
                             *(scan_table(spark, root, t) for t in ("crm_deals", "crm_tasks", "crm_notes", "backoffice_records")))


CUSTOMER_TIMELINE_SQL = f"""
WITH k AS ({CONTACT_IDENTITY_CLUSTERS_SQL}),
p AS (SELECT c.VId, k.cluster_id AS customer_id, c.createdate, c.amo_id, nullif(lower(trim(c.email)), '') AS email FROM crm_contacts c JOIN k USING (VId)),
d AS (SELECT DISTINCT p.customer_id, x.DealId, x.createdate, x.closedate, x.dealstage FROM (SELECT *, unnest(contact_ids) AS VId FROM crm_deals) x JOIN p USING (VId)),
l AS (SELECT DISTINCT p.customer_id, r.record_id, r.created_at, r.lead_id FROM backoffice_records r JOIN p ON r.main_contact_id = p.amo_id WHERE r.kind = 'lead'),
e AS (
  SELECT customer_id, createdate AS "at", 'contact' AS kind, VId AS ref_id FROM p
  UNION SELECT customer_id, createdate, 'deal', DealId FROM d
  UNION SELECT customer_id, closedate, 'won', DealId FROM d WHERE dealstage = 142 AND closedate IS NOT NULL
  UNION SELECT d.customer_id, t.CreatedAt, 'engagement', t.EngagementId FROM (SELECT *, unnest(deal_ids) AS DealId FROM crm_tasks) t JOIN d USING (DealId)
  UNION SELECT p.customer_id, r.created_at, 'invoice', r.record_id FROM backoffice_records r JOIN p ON nullif(lower(trim(r.email)), '') = p.email WHERE r.kind = 'invoice'
  UNION SELECT customer_id, created_at, 'old_lead', record_id FROM l
  UNION SELECT l.customer_id, make_timestamp(min(n.created_at) * 1000000), 'note', n.id FROM crm_notes n JOIN l ON n.entity_id = l.lead_id GROUP BY l.customer_id, n.id
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY "at", kind, ref_id) AS position, "at", kind, ref_id FROM e
"""

REVENUE_RECONCILIATION_SQL = """
WITH crm AS (
  SELECT nullif(lower(trim(c.email)), '') AS email, CAST(round(d.amount, 2) AS DECIMAL(22,2)) AS won, NULL AS billed, NULL AS is_paid
  FROM crm_deals d LEFT JOIN crm_contacts c ON c.VId = d.contact_ids[1] WHERE d.dealstage = 142 AND d.amount > 0),
a AS (SELECT * FROM crm UNION ALL
  SELECT nullif(lower(trim(email)), ''), NULL, coalesce(amount, 0), coalesce(is_paid, false) FROM backoffice_records WHERE kind = 'invoice')
SELECT email, count(won) AS deals, coalesce(sum(won), 0) AS crm_amount, count(billed) AS invoices,
  coalesce(sum(billed) FILTER (is_paid), 0) AS paid_amount, coalesce(sum(billed) FILTER (NOT is_paid), 0) AS open_amount,
  coalesce(sum(won), 0) - coalesce(sum(billed) FILTER (is_paid), 0) AS difference
FROM a GROUP BY email
"""
