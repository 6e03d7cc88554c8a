"""Webinar funnel per webinar ad: spend, form sign-ups, session attendance, legacy-CRM deals,
mailing-list size and back-office revenue, all keyed by the course label and the webinar's date token."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuslake.functions.json import variant_text
from campuslake.functions.text import last_chars_clean
from campuslake.functions.times import ntz
from campuslake.operators.rules import FIELD_LABEL_RULES, LIST_LABEL_DEFAULT, LIST_LABEL_RULES, classify
from campuslake.plans import forms, webinars
from campuslake.plans.crm import WON_STAGE
from campuslake.plans.mailing import webinar_lists_load_job
from campuslake.sources.tables import scan_table

LEGACY_SINCE = _dt.datetime(2021, 11, 1)
ATTRIBUTING_FIELDS = ["utm_campaign_lead", "Course label"]


def legacy_custom_fields(contacts: DataFrame) -> DataFrame:
    """One distinct row per legacy contact and custom field: id, field name, first value and its date token.

    ``custom_fields`` holds a JSON array of ``{name, values: [{value}]}``; a null or empty array gives no rows.
    """
    doc = F.try_parse_json("custom_fields")
    items = contacts.select(F.col("id").cast("string").alias("id"),
                            F.explode(F.try_variant_get(doc, "$", "array<variant>")).alias("f"))
    value = variant_text(F.col("f"), "$.values[0].value")
    return items.select("id", last_chars_clean(value, 6).alias("web_date"),
                        variant_text(F.col("f"), "$.name").alias("custom_fields"),
                        value.alias("custom_value")).distinct()


def legacy_lead_totals(leads: DataFrame, contacts: DataFrame, since: _dt.datetime = LEGACY_SINCE) -> DataFrame:
    """Legacy deals per webinar label and date token, attributed through the contact's custom fields.

    Deals of one contact with equal outcome values merge, as in the dashboard. ``leads`` has
    ``main_contact_id, status_id (text), sale, created_at, custom_fields_name``.
    """
    won = (F.col("status_id") == str(WON_STAGE)) & (F.col("sale") > 0)
    t = (leads.where((F.col("created_at") >= ntz(since))
                     & F.col("custom_fields_name").isin(*ATTRIBUTING_FIELDS))
         .select(F.col("main_contact_id").cast("string").alias("id"),
                 F.when(won, F.col("sale")).otherwise(F.lit(0)).alias("payment_all"),
                 F.when(won, 1).otherwise(0).alias("contracts_all")).distinct())
    fields = legacy_custom_fields(contacts)
    j = t.join(fields, "id", "left")
    return (j.groupBy(classify("custom_value", FIELD_LABEL_RULES, None, fold_case=False).alias("lead_label"), "web_date")
            .agg(F.count(F.lit(1)).alias("leads_amo"), F.sum("contracts_all").cast("bigint").alias("contracts_all"),
                 F.sum("payment_all").alias("payment_all")))


def webinar_funnel_report(spend: DataFrame, signups: DataFrame, tokens: DataFrame, legacy_leads: DataFrame,
                          legacy_contacts: DataFrame, lists: DataFrame, revenue: DataFrame) -> DataFrame:
    """Per webinar ad row of ``spend`` (``webinars.webinar_ad_spend``): sign-ups (``forms.form_signups_by_ad``),
    attendance (``webinars.webinar_session_tokens``), legacy deals, list size (``mailing.webinar_lists_load``)
    and back-office revenue (``web_date, lead_label, bo_revenue, bo_sales, pp_sales, pp_revenue``)."""
    su = signups.select(F.col("utm_term").alias("__term"), "tilda_count")
    f = spend.join(su, spend["ad_name"] == su["__term"], "left").drop("__term")
    f = f.withColumn("__token", F.trim("web_date").try_cast("bigint"))
    tk = tokens.select(F.col("label").alias("__tl"), F.col("token").alias("__tt"), "participants", "total")
    f = f.join(tk, (f["label"] == tk["__tl"]) & (f["__token"] == tk["__tt"]), "left").drop("__tl", "__tt")
    lf = legacy_lead_totals(legacy_leads, legacy_contacts).withColumnRenamed("web_date", "__lw")
    f = f.join(lf, (f["label"] == lf["lead_label"]) & (f["web_date"] == lf["__lw"]), "left").drop("lead_label", "__lw")
    es = lists.select("size", F.right("web_date", F.lit(6)).alias("__ew"),
                      classify("name", LIST_LABEL_RULES, LIST_LABEL_DEFAULT, fold_case=False).alias("__el"))
    f = f.join(es, (f["web_date"] == es["__ew"]) & (f["label"] == es["__el"]), "left").drop("__ew", "__el")
    bo = revenue.select(F.col("web_date").alias("__bw"), F.col("lead_label").alias("__bl"), "bo_revenue", "bo_sales",
                        "pp_sales", "pp_revenue")
    f = f.join(bo, (f["web_date"] == bo["__bw"]) & (f["label"] == bo["__bl"]), "left").drop("__bw", "__bl")
    cols = ["webinar_date", "web_date", "course", "label", "campaign_name", "ad_name", "amount_spent", "impressions",
            "clicks", "tilda_count", "participants", "total", "leads_amo", "contracts_all", "payment_all", "size",
            "bo_revenue", "bo_sales", "pp_sales", "pp_revenue"]
    w = Window.partitionBy("webinar_date", "label").orderBy(*[F.col(c).asc_nulls_last() for c in cols[2:]])
    return f.select(*cols, F.row_number().over(w).alias("rn")).orderBy(F.col("webinar_date").desc_nulls_last())


def landed_legacy(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Leads and contacts of the old CRM among landed records, as :func:`legacy_lead_totals` takes them; a lead has a row per custom field."""
    names = F.transform(F.try_variant_get(F.try_parse_json("custom_fields"), "$", "array<variant>"), lambda f: variant_text(f, "$.name"))
    leads = records.where(F.col("kind") == "lead").select(
        "main_contact_id", F.col("status_id").cast("string").alias("status_id"), "sale", "created_at", F.explode(names).alias("custom_fields_name"))
    return leads, records.where(F.col("kind") == "contact").select(F.col("record_id").alias("id"), "custom_fields")


def legacy_webinar_leads_job(spark: SparkSession, root: str) -> DataFrame:
    """Old-CRM deals per webinar label and date token, through the custom fields of their contacts."""
    totals = legacy_lead_totals(*landed_legacy(scan_table(spark, root, "backoffice_records")))
    return totals.select("lead_label", "web_date", "leads_amo", "contracts_all", "payment_all")


def webinar_funnel_report_job(spark: SparkSession, root: str) -> DataFrame:
    records = scan_table(spark, root, "backoffice_records")
    return webinar_funnel_report(webinars.webinar_ad_spend_job(spark, root), forms.form_signups_by_ad_job(spark, root),
                                 webinars.webinar_session_tokens_job(spark, root), *landed_legacy(records),
                                 webinar_lists_load_job(spark, root), records.where(F.col("kind") == "revenue"))
