"""Email and webinar leads among others, made up for the test."""

import datetime as dt

from campuslake.plans.leads import QUALIFICATION, crm_leads_report

DAY = dt.datetime(2022, 7, 1)
SCHEMA = ("element_id long, date_created timestamp_ntz, date_closed timestamp_ntz, name string, contact_id long, course string, pipeline string, lead_source string, "
          "lead_medium string, lead_content string, lead_campaign string, lead_term string, status_id long, sale long")


def lead(number, hour, contact, source, name="A", pipeline=QUALIFICATION, course="JAS"):
    created = None if hour is None else DAY + dt.timedelta(hours=hour)
    return number, created, None, name, contact, course, pipeline, source, "m", "digest", None, "x#applyForm", 142, 5


def test_leads_of_other_sources_and_test_leads_still_count_in_the_ranks(spark):
    leads = [lead(1, 1, 7, "email"), lead(2, 2, 7, "ads"),  # a newer lead of another source hides the first
             lead(3, 1, 8, "Email"), lead(4, 0, 8, "email", pipeline="Other"), lead(5, 2, 8, "email", "My TEST", "Other"),
             lead(6, 1, 9, "webinar", None), lead(7, None, 9, "email", pipeline=None), lead(8, 3, None, None), lead(9, None, None, "email"),
             lead(10, 1, 10, "email"), lead(10, 1, 10, "email", pipeline="Other")]
    got = {(r.id, r.pipeline, r.source, r.content, r.term, r.revenue, r.sales, r.rn, r.rn_p) for r in crm_leads_report(spark.createDataFrame(leads, SCHEMA)).collect()}
    digest = "Дайджест (контентные)"
    assert {g for g in got if g[0] != 10} == {(4, "Other", "email", digest, "x", 5, 1, 3, 2), (6, QUALIFICATION, "webinar", "Вебинары", "x", 5, 1, 1, 1)}
    assert {g[1] for g in got if g[0] == 10} >= {"Other"}
