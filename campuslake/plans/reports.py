"""Dashboard reports over inputs the school's learning platform and back office supply:
the introductory course's daily funnel and the sales around first lessons."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuslake.functions.times import before_after
from campuslake.operators.rules import LIST_COURSE_DEFAULT, LIST_COURSE_RULES, classify
from campuslake.plans.crm import WON_STAGE, contacts_load_job
from campuslake.plans.leads import EXCLUDED_NAME_WORDS, INTRO_AS_OF, QUALIFICATION, REACTIVATION, all_leads, intro_course_daily_leads
from campuslake.plans.mailing import first_lesson_lists_load_job
from campuslake.plans.webinars import first_lesson_sessions_job
from campuslake.sources.tables import scan_table

INTRO_COURSE_NAME = "Sales Training Introduction Course"
INTRO_COURSE_ID = 457
CALLBACK_BUTTON = "Get a callback"


def intro_course_daily_report(signups: DataFrame, requests: DataFrame, views: DataFrame, material_clicks: DataFrame,
                              leads: DataFrame, as_of: _dt.date, course_name: str = INTRO_COURSE_NAME,
                              course_id: int = INTRO_COURSE_ID) -> DataFrame:
    """Gap-free daily funnel: sign-ups, callback clicks, leads and won deals, video views and the newest
    material-click snapshot.

    ``signups`` (DAY, courseId, courseName, loggedIn), ``requests`` (recordedAt, courseId, buttonText),
    ``views`` (DAY, courseId, courseName, userViews), ``material_clicks`` (recordedAt, courseId,
    clickedStudentsCount, clicksCount), ``leads`` as from ``crm.lead_rows``.
    """
    lead_days = intro_course_daily_leads(leads, as_of).drop("rn")
    t1 = signups.where(F.col("courseName") == course_name).select(F.col("DAY").alias("dt"), "courseId", "courseName",
                                                                    "loggedIn")
    t2 = (requests.where(F.col("buttonText") == CALLBACK_BUTTON)
          .groupBy(F.to_date("recordedAt").alias("dt"), "courseId").agg(F.count(F.lit(1)).alias("click_button")))
    t6 = views.where(F.col("courseName") == course_name).select(F.col("DAY").alias("dt"), "courseId", "userViews")
    t7 = (material_clicks.where(F.col("courseId") == course_id).orderBy(F.col("recordedAt").desc_nulls_last()).limit(1)
          .select("courseId", "clickedStudentsCount", "clicksCount"))
    out = (lead_days.select("dt").join(t1, "dt", "left").join(t2, ["dt", "courseId"], "left")
           .join(lead_days, "dt", "left").join(t6, ["dt", "courseId"], "left").join(t7, "courseId", "left"))
    zero = F.lit(0)
    return out.select(
        "dt", "courseId", "courseName", F.coalesce("loggedIn", zero).alias("loggedIn"),
        F.coalesce("click_button", zero).alias("click_button"), F.coalesce("leads", zero).alias("leads"),
        F.coalesce("leads_q", zero).alias("leads_q"), F.coalesce("leads_e", zero).alias("leads_e"),
        F.coalesce("userViews", zero).alias("userViews"),
        F.coalesce("clickedStudentsCount", zero).alias("clicks_students"),
        F.coalesce("clicksCount", zero).alias("clicks_count"),
        F.row_number().over(Window.orderBy("dt", "courseId")).alias("rn"))


def first_lesson_sales_report(lessons: DataFrame, lesson_lists: DataFrame, leads: DataFrame, contact_rows: DataFrame,
                              interactions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Won sales of each first lesson's course and month, before or after the lesson, with list sizes
    and the paid back-office amounts of the buyer's email.

    ``lessons`` from ``webinars.first_lesson_sessions``; ``lesson_lists`` from
    ``mailing.first_lesson_lists_load``; ``contact_rows`` from ``crm.contacts_load``;
    ``interactions`` (id, email, amount, isCreatedInPublic); ``invoices`` (interactionId, paymentType, isPaid).
    """
    lists = lesson_lists.where(F.col("course") != "first").select(
        classify("course", LIST_COURSE_RULES, LIST_COURSE_DEFAULT, fold_case=False).alias("__label"),
        F.to_date("web_date").alias("__day"), "size")
    name_ok = F.lit(True)
    for w in EXCLUDED_NAME_WORDS:
        name_ok = name_ok & ~F.lower("name").contains(w)
    won = leads.where(name_ok & ~F.col("pipeline").isin(REACTIVATION, QUALIFICATION) & F.col("course_month").isNotNull()
                      & (F.col("status_id") == WON_STAGE) & (F.col("sale") > 0))
    emails = contact_rows.select(F.col("contact_id").alias("__cid"), F.col("primary_email").alias("email"))
    won = won.join(emails, won["contact_id"] == emails["__cid"], "left").select(
        "date_closed", F.col("name").alias("student_name"), "email", F.col("course").alias("__course"),
        F.col("course_month").alias("__month"), "sale")
    paid = invoices.where(F.col("isPaid") == 1)
    revenue = (interactions.join(paid, interactions["id"] == paid["interactionId"], "left")
               .where(F.col("isPaid") == 1)
               .groupBy("paymentType", F.col("email").alias("__email"),
                        F.coalesce("isCreatedInPublic", F.lit(0)).alias("public"))
               .agg(F.sum("amount").alias("bo_amount")))
    j = lessons.join(won, (lessons["label"] == won["__course"])
                     & (lessons["course_month"].cast("timestamp_ntz") == won["__month"]), "left")
    j = j.join(lists, (j["label"] == lists["__label"]) & (j["course_month"] == lists["__day"]), "left")
    j = j.join(revenue, j["email"] == revenue["__email"], "left")
    w = Window.partitionBy("label", "course_month").orderBy(
        "lesson_dt", F.col("date_closed").asc_nulls_last(), F.col("email").asc_nulls_last(),
        F.col("paymentType").asc_nulls_last(), F.col("size").asc_nulls_last())
    return j.select(
        "name", "label", "course_month", "lesson_dt", F.coalesce("paymentType", F.lit("unknown")).alias("payment_type"),
        "date_closed", "student_name", "email", F.coalesce("sale", F.lit(0)).alias("sale"), "bo_amount",
        F.coalesce("public", F.lit(0)).alias("public"), "size", "participants", "non_participating",
        before_after("date_closed", "lesson_dt").alias("stage"), F.row_number().over(w).alias("rn"))


def intro_course_daily_report_job(spark: SparkSession, root: str, as_of: _dt.date = INTRO_AS_OF) -> DataFrame:
    """The daily funnel from the landed activity records; groups of one day are added up."""
    records = scan_table(spark, root, "activity_records")
    daily = lambda kind, name: (records.where(F.col("kind") == kind)
                                .groupBy(F.to_date("created_at").alias("DAY"), F.col("course_id").alias("courseId"), F.col("course_name").alias("courseName"))
                                .agg(F.sum("students").alias(name)))
    requests = records.where(F.col("kind") == "request").select(
        F.col("created_at").alias("recordedAt"), F.col("course_id").alias("courseId"), F.col("button_text").alias("buttonText"))
    material = records.where(F.col("kind") == "material").select(
        F.col("created_at").alias("recordedAt"), F.col("course_id").alias("courseId"), F.col("students").alias("clickedStudentsCount"), F.col("clicks").alias("clicksCount"))
    return intro_course_daily_report(daily("login", "loggedIn"), requests, daily("video", "userViews"), material, all_leads(spark, root), as_of)


def first_lesson_sales_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Sales around first lessons, with the invoices among the landed back-office records."""
    billed = scan_table(spark, root, "backoffice_records").where(F.col("kind") == "invoice")
    interactions = billed.select(F.col("record_id").alias("id"), "email", "amount", F.col("is_public").cast("int").alias("isCreatedInPublic"))
    invoices = billed.select(F.col("record_id").alias("interactionId"), F.col("payment_type").alias("paymentType"), F.col("is_paid").cast("int").alias("isPaid"))
    return first_lesson_sales_report(first_lesson_sessions_job(spark, root), first_lesson_lists_load_job(spark, root), all_leads(spark, root),
                                     contacts_load_job(spark, root), interactions, invoices)
