"""Physical plans: no Cartesian products, no Python evaluation, filters reach the Parquet scan."""

import pytest
from pyspark.sql import functions as F

from campuslake.operators.ranking import rank_within
from campuslake.plans import crm, identity, leads, mailing

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"]


def plan_text(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_lead_cutoff_pushed_to_scan(spark, root):
    plan = plan_text(crm.leads_load_job(spark, root))
    assert "PushedFilters: [IsNotNull(createdate), GreaterThanOrEqual(createdate," in plan


def test_task_cutoff_pushed_to_scan(spark, root):
    plan = plan_text(crm.tasks_load_job(spark, root))
    assert "GreaterThanOrEqual(CreatedAt," in plan


def test_identity_memberships_avoid_pairs(spark, root):
    plan = plan_text(identity.contact_identity_clusters_job(spark, root))
    assert not [f for f in FORBIDDEN if f in plan]


@pytest.mark.parametrize("job", [leads.lead_dedup_job, leads.paid_lead_totals_job, leads.crm_leads_report_job, leads.email_lead_detail_job, mailing.email_performance_report_job],
                         ids=lambda j: j.__name__)
def test_leads_are_computed_once_for_a_ranking(spark, root, job):
    report = job(spark, root)
    report.collect()
    final = plan_text(report).split("== Initial Plan ==")[0]
    assert final.count("crm_deals.parquet") == 1 and "ReusedExchange" in final


def test_leads_without_contact_stay_out_of_the_contact_join(spark, root):
    plan = plan_text(leads.paid_lead_totals_job(spark, root))
    assert "NOT (coalesce(contact_id" in plan and "= -1)" in plan


def test_ranking_joins_offsets_only_where_buckets_come_before(spark):
    events = spark.createDataFrame([(1, 5), (1, 25), (1, 26), (2, 7), (None, 8), (None, None)], "k long, at long")
    ranked = rank_within(events, ["k"], [F.col("at").asc_nulls_last()], F.floor(F.col("at") / 10), bucket_desc=False)
    assert sorted(map(tuple, ranked.collect()), key=str) == sorted([(1, 5, 1), (1, 25, 2), (1, 26, 3), (2, 7, 1), (None, 8, 1), (None, None, 2)], key=str)
    offsets = ranked.select("rn")._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftOuter" in offsets and "Filter isnotnull(__rank_off" in offsets


def test_only_email_and_webinar_leads_take_their_details_through_the_ranking(spark, root):
    plan = plan_text(leads.crm_leads_report_job(spark, root))
    ranked = [line for line in plan.splitlines() if "Project" in line and "END AS details" in line]
    assert ranked and all("IN (email,webinar)" in line for line in ranked)


def test_intro_course_cutoff_reaches_the_scan(spark, root):
    plan = plan_text(leads.intro_course_daily_leads_job(spark, root))
    assert plan.count("GreaterThanOrEqual(createdate,2022-06-01") == plan.count("crm_deals.parquet")
