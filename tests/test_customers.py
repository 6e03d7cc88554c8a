"""Customer, stage-flow and legacy-webinar queries: reference SQL where there is some, built rows elsewhere."""

import datetime as dt
from decimal import Decimal

import pytest

from campuslake.plans import customers, flow, funnel, reports, service
from campuslake.plans.leads import INTRO_START
from tests.conftest import assert_same_bag

CASES = [
    (customers.revenue_reconciliation_job, customers.REVENUE_RECONCILIATION_SQL),
    (flow.lead_response_times_job, flow.LEAD_RESPONSE_TIMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, duck, odd_root, odd_duck, job, sql):
    assert_same_bag(job(spark, root), duck, sql)
    assert_same_bag(job(spark, odd_root), odd_duck, sql)


def test_stage_flow_counts_shared_stages_per_pipeline(spark):
    t = lambda h: dt.datetime(2022, 1, 1) + dt.timedelta(hours=h)
    history = spark.createDataFrame(
        [(1, t(0), t(1), t(1), None), (2, t(0), t(4), None, None), (3, t(0), None, t(2), None), (4, t(0), t(9), None, None), (5, None, None, None, None)],
        "DealId long, hs_date_entered_7 timestamp_ntz, hs_date_exited_7 timestamp_ntz, hs_date_entered_142 timestamp_ntz, hs_date_exited_142 timestamp_ntz")
    deals = spark.createDataFrame([(1, 10, 142), (2, 10, 7), (3, 20, 142), (4, None, 7), (5, 10, 7)], "DealId long, pipeline long, dealstage long")
    stages = spark.createDataFrame([(10, "a", 7, "new"), (10, "a", 142, "won"), (20, "b", 142, "won"), (20, "b", 8, "idle"), (30, "c", None, None)],
                                   "PipelineId long, PipelineLabel string, DealStage long, StageLabel string")
    got = {(r.PipelineId, r.DealStage): tuple(r)[4:] for r in flow.stage_flow_report(history, deals, stages).collect()}
    assert got == {(10, 7): (2, 0, 1, 0.5, 2.5), (10, 142): (1, 1, 1, 1.0, None), (20, 142): (1, 1, 1, 1.0, None), (20, 8): (0, 0, 0, None, None)}


def test_customer_counts_each_deal_and_note_once(spark):
    day = dt.datetime(2022, 1, 1)
    contacts = spark.createDataFrame([(1, 7, day, "A@x "), (2, 7, day, "a@x"), (3, None, day, None)], "VId long, amo_id long, createdate timestamp_ntz, email string")
    clusters = spark.createDataFrame([(1, 1, 2), (2, 1, 2), (3, 3, 1)], "VId long, cluster_id long, cluster_size long")
    deals = spark.createDataFrame([(1, 142, 10.5, [1, 2, 2]), (2, 142, -1.0, [1, 3]), (3, 5, 9.0, [])], "DealId long, dealstage long, amount double, contact_ids array<long>")
    records = spark.createDataFrame(
        [("invoice", "a@X", Decimal("3.10"), True, None, None), ("invoice", " ", Decimal("5"), True, None, None), ("lead", None, None, None, 70, 7), ("lead", None, None, None, 71, None)],
        "kind string, email string, amount decimal(12,2), is_paid boolean, lead_id long, main_contact_id long")
    notes = spark.createDataFrame([(1, 70), (1, 70), (2, 70), (3, 71)], "id long, entity_id long")
    got = {tuple(r) for r in customers.customer_overview(contacts, clusters, deals, records, notes).collect()}
    assert got == {(1, 2, day, 2, 2, Decimal("10.50"), Decimal("3.10"), 1, 2), (3, 1, day, 1, 1, Decimal("0.00"), Decimal("0.00"), 0, 0)}


def test_legacy_deals_join_the_fields_of_their_contact(spark):
    late, fields = dt.datetime(2022, 1, 1), '[{"name": "Course label", "values": [{"value": "tech_01.02.22"}]}]'
    records = spark.createDataFrame(
        [("lead", 1, late, 9, 142, 50, fields), ("lead", 2, late, 9, 142, 50, fields), ("lead", 3, late, 8, 143, 50, fields), ("lead", 4, late, 9, 142, 50, "[]"),
         ("contact", 9, late, None, None, None, fields)],
        "kind string, record_id long, created_at timestamp_ntz, main_contact_id long, status_id long, sale long, custom_fields string")
    got = {tuple(r) for r in funnel.legacy_lead_totals(*funnel.landed_legacy(records)).select("lead_label", "web_date", "leads_amo", "contracts_all", "payment_all").collect()}
    assert got == {("WebTS", "010222", 1, 1, 50), (None, None, 1, 0, 0)}


def test_reports_over_landed_records(spark, root, duck):
    months = service.service_kpis_monthly_job(spark, root).collect()
    calls = dict(duck.execute("""SELECT strftime(created_at, '%Y-%m-01'), count(*) FILTER (type = 'INCOMING_CALL') FROM activity_records
                                 WHERE kind = 'phone_event' GROUP BY 1""").fetchall())
    assert months and all(m.all_students_total == calls.get(m.dt, 0) for m in months)
    days = reports.intro_course_daily_report_job(spark, root).collect()
    logins = duck.execute("""SELECT sum(students) FROM activity_records WHERE kind = 'login' AND course_name = 'Sales Training Introduction Course'
                             AND CAST(created_at AS DATE) BETWEEN ? AND '2022-12-31'""", [INTRO_START]).fetchall()[0][0]
    assert sum(d.loggedIn for d in days) == logins
    lessons = reports.first_lesson_sales_report_job(spark, root).collect()
    assert {"before", "after"} & {r.stage for r in lessons}
