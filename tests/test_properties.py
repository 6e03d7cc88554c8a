"""Properties: results do not depend on input order or partition count, report invariants hold."""

from pyspark.sql import functions as F

from campuslake.plans import crm, leads
from tests.conftest import bag


def _tables(spark, root, *names):
    return [spark.read.parquet(f"{root}/{n}.parquet") for n in names]


def _shuffled(df, n):
    return df.repartition(n).orderBy(F.xxhash64(*[F.col(c) for c in df.columns if c != "contact_ids"]))


def test_lead_dedup_ignores_order_and_partitions(spark, odd_root):
    deals, contacts, stages = _tables(spark, odd_root, "crm_deals", "crm_contacts", "crm_stages")
    base = bag(leads.lead_dedup(crm.lead_rows(deals, contacts, stages)).collect())
    for n in (1, 7):
        again = leads.lead_dedup(crm.lead_rows(_shuffled(deals, n), contacts.repartition(n), stages))
        assert bag(again.collect()) == base


def test_social_report_lead_totals_add_up_over_first_rows(spark, root):
    deals, contacts, stages, ads, campaigns = _tables(spark, root, "crm_deals", "crm_contacts", "crm_stages",
                                                      "ad_daily", "ad_campaigns")
    rows = crm.lead_rows(deals, contacts, stages)
    totals = leads.paid_lead_totals(rows, crm.contacts_load(contacts), "facebook")
    report = leads.social_ads_report(totals, ads, campaigns)
    cols = ["leads_amo", "payment_all", "enrolled", "lost"]
    first = report.where(F.col("rn") == 1).agg(*[F.sum(c).alias(c) for c in cols]).first()
    whole = totals.agg(*[F.sum(c).alias(c) for c in cols]).first()
    assert tuple(first) == tuple(whole)
    assert report.where(F.col("rn") == 1).count() == totals.count()


def test_rank_is_a_permutation_within_each_group(spark, odd_root):
    deals, contacts, stages = _tables(spark, odd_root, "crm_deals", "crm_contacts", "crm_stages")
    ranked = leads.rank_leads(crm.lead_rows(deals, contacts, stages), ["contact_id", "course"])
    stats = ranked.groupBy("contact_id", "course").agg(F.count(F.lit(1)).alias("n"), F.min("rn").alias("lo"),
                                                       F.max("rn").alias("hi"), F.count_distinct("rn").alias("d"))
    assert stats.where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n"))).count() == 0


def test_rank_within_matches_plain_window_on_a_hot_key(spark):
    from pyspark.sql import Window

    from campuslake.operators.ranking import rank_within

    # made-up leads: one contact holds most rows, many in the same minute and second
    rows = spark.range(6000).select(
        F.when(F.col("id") % 10 < 8, F.lit(-1)).otherwise(F.col("id") % 37).cast("bigint").alias("contact_id"),
        F.when(F.col("id") % 3 == 0, F.lit("QA")).otherwise(F.lit(None)).alias("course"),
        (F.lit("2022-03-01 10:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("id") % 90)).alias("date_created"),
        F.col("id").alias("element_id"))
    order = [F.col("date_created").desc_nulls_last(), F.col("element_id").desc_nulls_last()]
    fast = rank_within(rows, ["contact_id", "course"], order, F.date_trunc("minute", "date_created"), True)
    plain = rows.withColumn("rn", F.row_number().over(Window.partitionBy("contact_id", "course").orderBy(*order)))
    assert bag(fast.collect()) == bag(plain.collect())
