"""Run one job over a folder of tables and write its result.

    python -m campuslake <job> <tables folder> <output folder> [--master local[8]] [--now 1672531200]

Jobs are the runners of ``campuslake.plans`` that read ``<table>.parquet`` files under the folder. Loads change their slice of
the target in the output folder (see ``campuslake.sources.sinks``); reports overwrite it with Parquet files.
"""

from __future__ import annotations

import argparse
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from campuslake.plans import (ads, audience, crm, customers, flow, forms, funnel, history, identity, learning, leads, mailing, monitor, notes,
                              placement, propensity, refresh, reports, service, webinars)
from campuslake.session import build_session

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "deal_stage_labels": crm.deal_stage_labels_job,
    "monthly_deal_metrics": crm.monthly_deal_metrics_job,
    "deal_close_time_quantiles": crm.deal_close_time_quantiles_job,
    "contact_identity_clusters": identity.contact_identity_clusters_job,
    "lead_dedup": leads.lead_dedup_job,
    "lead_content_labels": leads.lead_content_labels_job,
    "lead_outcomes": leads.lead_outcomes_job,
    "paid_lead_totals": leads.paid_lead_totals_job,
    "social_ads_report": leads.social_ads_report_job,
    "search_ads_report": leads.search_ads_report_job,
    "crm_leads_report": leads.crm_leads_report_job,
    "email_lead_detail": leads.email_lead_detail_job,
    "intro_course_daily_leads": leads.intro_course_daily_leads_job,
    "lead_note_activity_monthly": notes.lead_note_activity_monthly_job,
    "note_params_fields": notes.note_params_fields_job,
    "approx_monthly_note_entities": notes.approx_monthly_note_entities_job,
    "form_sheet_check": forms.form_sheet_check_job,
    "form_signups_by_ad": forms.form_signups_by_ad_job,
    "duplicate_form_signups": forms.duplicate_form_signups_job,
    "approx_daily_form_emails": forms.approx_daily_form_emails_job,
    "webinar_sessions_load": webinars.webinar_sessions_load_job,
    "first_lesson_sessions": webinars.first_lesson_sessions_job,
    "webinar_session_tokens": webinars.webinar_session_tokens_job,
    "attendee_file_match": webinars.attendee_file_match_job,
    "webinar_attendees_load": webinars.webinar_attendees_load_job,
    "webinar_ad_spend": webinars.webinar_ad_spend_job,
    "webinar_ads_attendance": webinars.webinar_ads_attendance_job,
    "ad_daily_load": ads.ad_daily_load_job,
    "freshness_monitor": monitor.freshness_monitor,
    "student_milestone_flags": learning.student_milestone_flags_job,
    "student_outcomes_report": learning.student_outcomes_report_job,
    "cohort_funnel_report": learning.cohort_funnel_report_job,
    "lesson_progress_long": learning.lesson_progress_long_job,
    "lesson_progress_wide": learning.lesson_progress_wide_job,
    "latest_accepted_offer": learning.latest_accepted_offer_job,
    "distinct_offer_companies": learning.distinct_offer_companies_job,
    "latest_student_scores": learning.latest_student_scores_job,
    "student_data_check": learning.student_data_check_job,
    "deal_history_load": history.deal_history_load_job,
    "webinar_lists_load": mailing.webinar_lists_load_job,
    "first_lesson_lists_load": mailing.first_lesson_lists_load_job,
    "mailing_stats_load": mailing.mailing_stats_load_job,
    "email_performance_report": mailing.email_performance_report_job,
    "webinar_funnel_report": funnel.webinar_funnel_report_job,
    "legacy_webinar_leads": funnel.legacy_webinar_leads_job,
    "service_kpis_monthly": service.service_kpis_monthly_job,
    "first_lesson_sales_report": reports.first_lesson_sales_report_job,
    "intro_course_daily_report": reports.intro_course_daily_report_job,
    "revenue_reconciliation": customers.revenue_reconciliation_job,
    "customer_overview": customers.customer_overview_job,
    "stage_flow_report": flow.stage_flow_report_job,
    "lead_response_times": flow.lead_response_times_job,
    "customer_timeline": customers.customer_timeline_job,
    "unique_leads_by_period": audience.unique_leads_by_period_job,
    "campaign_return": audience.campaign_return_job,
    "placement_report": placement.placement_report_job,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="campuslake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*JOBS, *refresh.LOADS]))
    parser.add_argument("tables")
    parser.add_argument("output")
    parser.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    parser.add_argument("--now", type=int, default=None, help="time of a load in epoch seconds; a load repeated with the same time appends nothing twice")
    args = parser.parse_args(argv)
    spark = build_session(args.master) if args.master else build_session_from_submit()
    if args.job in refresh.LOADS:
        refresh.LOADS[args.job](spark, args.tables, args.output, int(time.time()) if args.now is None else args.now)
        return
    JOBS[args.job](spark, args.tables).write.mode("overwrite").parquet(args.output)


def build_session_from_submit() -> SparkSession:
    """Session for ``spark-submit``: the master and resources come from the submit command."""
    from campuslake.session import SESSION_CONF

    builder = SparkSession.builder.appName("campuslake")
    for k, v in SESSION_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
