"""Reports over platform and back-office inputs, on small rows built here."""

import datetime as dt

from campuslake.plans import crm, reports


def _leads(spark, root):
    return crm.lead_rows(*(spark.read.parquet(f"{root}/{t}.parquet") for t in ("crm_deals", "crm_contacts", "crm_stages")))


def test_intro_course_report_is_gap_free(spark, root):
    d1, d2 = dt.date(2022, 6, 1), dt.date(2022, 6, 2)
    # made-up learning-platform rows
    signups = spark.createDataFrame([(d1, 457, reports.INTRO_COURSE_NAME, 5)], "DAY date, courseId long, courseName string, loggedIn long")
    requests = spark.createDataFrame([(dt.datetime(2022, 6, 1, 9), 457, "Get a callback"),
                                      (dt.datetime(2022, 6, 1, 10), 457, "Other")],
                                     "recordedAt timestamp_ntz, courseId long, buttonText string")
    views = spark.createDataFrame([(d1, 457, reports.INTRO_COURSE_NAME, 3)], "DAY date, courseId long, courseName string, userViews long")
    clicks = spark.createDataFrame([(dt.datetime(2022, 6, 1), 457, 1, 2), (dt.datetime(2022, 6, 5), 457, 7, 9)],
                                   "recordedAt timestamp_ntz, courseId long, clickedStudentsCount long, clicksCount long")
    out = reports.intro_course_daily_report(signups, requests, views, clicks, _leads(spark, root), dt.date(2022, 6, 3))
    rows = {r["dt"]: r for r in out.collect()}
    assert set(rows) == {d1, d2}
    assert (rows[d1]["loggedIn"], rows[d1]["click_button"], rows[d1]["userViews"], rows[d1]["clicks_count"]) == (5, 1, 3, 9)
    assert rows[d2]["loggedIn"] == 0 and rows[d2]["courseId"] is None
    assert sorted(r["rn"] for r in rows.values()) == [1, 2]


def test_first_lesson_sales_before_and_after(spark, root):
    lessons = spark.createDataFrame([("Manual QA FL 01.06", "Manual QA", dt.date(2022, 6, 1), dt.datetime(2022, 6, 1, 19), 10, 2)],
                                    "name string, label string, course_month date, lesson_dt timestamp_ntz, "
                                    "participants long, non_participating long")
    lists = spark.createDataFrame([("mqa", "2022-06-01", 40), ("first", "2022-06-01", 1)], "course string, web_date string, size long")
    cols = ("date_created timestamp_ntz, date_closed timestamp_ntz, element_id long, contact_id long, name string, "
            "pipeline string, course string, status_id long, sale long, course_month timestamp_ntz")
    # made-up won leads: one closed before the lesson, one after
    leads = spark.createDataFrame([
        (None, dt.datetime(2022, 6, 1, 18, 59, 59), 1, 11, "Ann", "Main pipeline", "Manual QA", 142, 900, dt.datetime(2022, 6, 1)),
        (None, dt.datetime(2022, 6, 1, 19, 1), 2, 12, "Bob", "Main pipeline", "Manual QA", 142, 500, dt.datetime(2022, 6, 1)),
        (None, dt.datetime(2022, 6, 1, 19, 1), 3, 13, "Test Cy", "Main pipeline", "Manual QA", 142, 500, dt.datetime(2022, 6, 1)),
    ], cols)
    contacts = spark.createDataFrame([(11, "ann@x.test"), (12, "bob@x.test")], "contact_id long, primary_email string")
    interactions = spark.createDataFrame([(100, "ann@x.test", 300.0, None)], "id long, email string, amount double, isCreatedInPublic long")
    invoices = spark.createDataFrame([(100, "card", 1)], "interactionId long, paymentType string, isPaid long")
    out = reports.first_lesson_sales_report(lessons, lists, leads, contacts, interactions, invoices)
    got = sorted((r["student_name"], r["stage"], r["payment_type"], r["bo_amount"], r["size"]) for r in out.collect())
    assert got == [("Ann", "before", "card", 300.0, 40), ("Bob", "after", "unknown", None, 40)]
