"""Mailing-list loads, the email performance report and the deal-history renaming, on built rows."""

import datetime as dt

import pytest

from campuslake.plans import history, mailing


def test_webinar_lists(spark):
    # made-up mailing lists
    lists = spark.createDataFrame([
        ("1", "webinar_mqa_291121", "10"), ("2", "webinar_st_011221", "5"), ("3", "webinar_old_011221", "7"),
        ("4", "webinar_ts_1011221", "9"), ("5", "webinar_qa_010921", "3"), ("6", "first_mqa_011221", "4"),
    ], "id string, name string, size string")
    got = sorted((r["name"], r["web_date"], r["date"]) for r in mailing.webinar_lists_load(lists).collect())
    assert got == [("webinar_mqa_301121", "301121", dt.datetime(2021, 11, 30)),
                   ("webinar_st_011221", "011221", dt.datetime(2021, 12, 1))]


def test_first_lesson_lists(spark):
    lists = spark.createDataFrame([
        (" mqa_first_011221", "10"), ("mqa_first_011221", "5"), ("st_first_021221", "2"), ("first", "1"),
        ("st_first_320121", "4"),
    ], "name string, size string")
    got = sorted(tuple(r) for r in mailing.first_lesson_lists_load(lists).collect())
    assert got == [("mqa", "2021-12-01", 15), ("st", "2021-12-02", 2)]


def test_email_performance_counts_one_lead_on_empty_days(spark):
    counters = {c: "1" for c in mailing.STAT_COUNTERS}
    stats = spark.createDataFrame([{"date": dt.datetime(2022, 1, 1), **counters},
                                   {"date": dt.datetime(2022, 1, 2), **counters}])
    # made-up lead rows
    leads = spark.createDataFrame([
        (dt.datetime(2022, 1, 1, 10), 1, 5, "QA", "Main pipeline", "email", "Ann", 142, 100),
        (dt.datetime(2022, 1, 1, 9), 2, 6, "QA", "Main pipeline", "email", "Bob", 143, 0),
    ], "date_created timestamp_ntz, element_id long, contact_id long, course string, pipeline string, "
       "lead_source string, name string, status_id long, sale long")
    got = {r["dt"]: (r["revenue"], r["sales"], r["leads"]) for r in mailing.email_performance_report(stats, leads).collect()}
    assert got == {dt.date(2022, 1, 1): (100, 1, 2), dt.date(2022, 1, 2): (None, None, 1)}


def test_deal_history_names_and_rounding(spark):
    stages = spark.createDataFrame([
        ("hs", 1, "Main pipeline #1", 1001, "New Lead"), ("hs", 4, "Webinar pipeline", 4001, "Registered"),
        ("hs", 9, "Partners", 9001, "Signed Up"),
    ], "crm string, pipeline_id long, pipeline_name string, stage_id long, stage_name string")
    hist = spark.createDataFrame([(12.0, 2.5, 0.0, None, 3.5, "x", 1.0)],
                                 "DealId double, hs_time_in_1001 double, hs_time_in_4001 double, "
                                 "hs_time_in_9001 double, hs_time_in_5555 double, hs_lastmodifieddate string, "
                                 "hs_time_in_closedwon double")
    out = history.deal_history_load(hist, stages)
    assert out.columns == ["dealid", "hs_time_in_main_new_lead", "hs_time_in_webinar_registered",
                           "hs_time_in_Partnerssigned_up", "hs_time_in_5555"]
    assert tuple(out.first()) == (12.0, 2.0, -1.0, -1.0, 4.0)


def test_deal_history_rejects_collisions(spark):
    stages = spark.createDataFrame([("hs", 1, "Main pipeline #1", 1001, "New")],
                                   "crm string, pipeline_id long, pipeline_name string, stage_id long, stage_name string")
    hist = spark.createDataFrame([(1.0, 2.0)], "hs_time_in_1001 double, `hs_time_in_1001 ` double")
    with pytest.raises(ValueError):
        history.deal_history_load(hist, stages)
