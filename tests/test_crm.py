"""CRM load jobs checked against independently written SQL."""

import pytest

from campuslake.plans import crm, leads
from tests.conftest import assert_same_bag

CASES = [
    (crm.leads_load_job, crm.LEADS_LOAD_SQL),
    (crm.contacts_load_job, crm.CONTACTS_LOAD_SQL),
    (crm.crm_stages_load_job, crm.CRM_STAGES_LOAD_SQL),
    (crm.tasks_load_job, crm.TASKS_LOAD_SQL),
    (crm.deal_stage_labels_job, crm.DEAL_STAGE_LABELS_SQL),
    (crm.monthly_deal_metrics_job, crm.MONTHLY_DEAL_METRICS_SQL),
    (leads.lead_dedup_job, leads.LEAD_DEDUP_SQL),
    (leads.lead_content_labels_job, leads.LEAD_CONTENT_LABELS_SQL),
    (leads.lead_outcomes_job, leads.LEAD_OUTCOMES_SQL),
    (leads.paid_lead_totals_job, leads.PAID_LEAD_TOTALS_FACEBOOK_SQL),
    (leads.social_ads_report_job, leads.SOCIAL_ADS_REPORT_SQL),
    (leads.search_ads_report_job, leads.SEARCH_ADS_REPORT_SQL),
    (leads.crm_leads_report_job, leads.CRM_LEADS_REPORT_SQL),
    (leads.email_lead_detail_job, leads.EMAIL_LEAD_DETAIL_SQL),
    (leads.intro_course_daily_leads_job, leads.INTRO_COURSE_DAILY_LEADS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, duck, job, sql):
    assert_same_bag(job(spark, root), duck, sql)
