"""Webinar funnel on built rows: every input attaches by label and date token."""

import datetime as dt
import decimal

from campuslake.plans.funnel import legacy_custom_fields, webinar_funnel_report


def test_custom_fields_explode_and_scalars(spark):
    # made-up legacy contacts
    contacts = spark.createDataFrame([
        (1, '[{"name": "utm_campaign", "values": [{"value": "webinar_manual_30.11.21"}]}, {"name": "x", "values": [{"value": {"a": 1}}]}]'),
        (2, "[]"), (3, None), (4, "not json"),
    ], "id long, custom_fields string")
    got = sorted((tuple(r) for r in legacy_custom_fields(contacts).collect()), key=repr)
    assert got == sorted([("1", None, "x", None), ("1", "301121", "utm_campaign", "webinar_manual_30.11.21")], key=repr)


def test_funnel_joins(spark):
    spend = spark.createDataFrame([(dt.date(2021, 11, 30), "301121", "Manual QA", "WebQA", "webinar_qa", "ad_30.11.21",
                                    decimal.Decimal("12.5"), 100, 5)],
                                  "webinar_date date, web_date string, course string, label string, campaign_name string, "
                                  "ad_name string, amount_spent decimal(28,6), impressions long, clicks long")
    signups = spark.createDataFrame([("ad_30.11.21", 4)], "utm_term string, tilda_count long")
    tokens = spark.createDataFrame([(9, "x", "WebQA", " 301121", 301121, 20, 25)],
                                   "date_id long, name string, label string, web_date string, token long, participants long, total long")
    # made-up legacy deals: two equal deals of one contact merge, one lost deal
    legacy = spark.createDataFrame([
        (1, "142", 500, dt.datetime(2021, 11, 20), "utm_campaign_lead"),
        (1, "142", 500, dt.datetime(2021, 11, 21), "utm_campaign_lead"),
        (1, "143", 0, dt.datetime(2021, 11, 22), "Course label"),
    ], "main_contact_id long, status_id string, sale long, created_at timestamp_ntz, custom_fields_name string")
    contacts = spark.createDataFrame([(1, '[{"name": "utm_campaign", "values": [{"value": "webinar_manual_30.11.21"}]}]')],
                                     "id long, custom_fields string")
    lists = spark.createDataFrame([("webinar_mqa_301121", "301121", "40")], "name string, web_date string, size string")
    revenue = spark.createDataFrame([("301121", "WebQA", 1000.0, 2, 1, 300.0)],
                                    "web_date string, lead_label string, bo_revenue double, bo_sales long, pp_sales long, pp_revenue double")
    r = webinar_funnel_report(spend, signups, tokens, legacy, contacts, lists, revenue).collect()
    assert len(r) == 1
    row = r[0]
    assert (row["tilda_count"], row["participants"], row["total"]) == (4, 20, 25)
    assert (row["leads_amo"], row["contracts_all"], row["payment_all"]) == (2, 1, 500)
    assert (row["size"], row["bo_revenue"], row["rn"]) == ("40", 1000.0, 1)
