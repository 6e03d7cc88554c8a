"""Monthly service measures on small rows built here."""

import datetime as dt

from campuslake.plans.service import service_kpis_monthly


def test_service_kpis(spark):
    def t(d):
        return dt.datetime(2022, 3, d, 10)

    # made-up service records
    jas_users = spark.createDataFrame([(1,), (2,)], "id long")
    user_courses = spark.createDataFrame([(1, 10), (2, 20)], "userId long, courseId long")
    courses = spark.createDataFrame([(10, 100), (20, 200)], "id long, learningArea long")
    labels = spark.createDataFrame([(100, "QA"), (200, "JAS")], "id long, labelName string")
    accounts = spark.createDataFrame([(7, 1), (8, 2)], "id long, jasUserId long")
    applies = spark.createDataFrame([
        (1, t(1), 7, 50, "QA eng", "Acme", "Glassdoor", 1),
        (2, t(2), 7, 50, "qa ENG", "ACME", "ZipRecruiter", 0),
        (3, t(3), 8, 51, None, "Beta", "indeed", 1),
        (3, t(3), 8, 51, None, "Beta", "indeed", 1),
    ], "id long, createdAt timestamp_ntz, jasAccountId long, operatorId long, jobName string, applyCompany string, "
       "jobboard string, isEasy long")
    operators = spark.createDataFrame([(50, "Ann"), (51, "Test")], "id long, name string")
    phone = spark.createDataFrame([
        (t(1), "INCOMING_CALL", "completed", 90), (t(1), "INCOMING_CALL", "busy", 10),
        (t(2), "incoming_sms", None, 0), (t(2), "INCOMING_CALL", "completed", 80),
    ], "createdAt timestamp_ntz, type string, status string, duration long")
    offers = spark.createDataFrame([(dt.date(2022, 3, 5), 1), (dt.date(2022, 3, 6), None)], "DATE date, isByJas long")
    work = spark.createDataFrame([(t(1), 1)] * 30 + [(t(1), 0)] * 30, "createdAt timestamp_ntz, isActive long")
    out = service_kpis_monthly(jas_users, user_courses, courses, labels, accounts, applies, operators, phone, offers,
                               work, ["test"]).collect()
    assert len(out) == 1
    r = out[0].asDict()
    assert r["dt"] == "2022-03-01" and r["students_jas"] == 1
    assert (r["jas_operators"], r["total_applie"]) == (1, 2)
    assert (r["duplicate_applies"], r["unique_company"]) == (1, 2)
    assert (r["all_students_total"], r["sms_incoming"], r["all_students_missed"]) == (3, 1, 1)
    assert (r["all_st_duration_over_80"], r["all_st_duration_below_80"], r["all_st_duration_over_300"]) == (1, 0, 0)
    assert (r["offers"], r["jas_offers_1"], r["jas_offers_0"]) == (2, 1, 0)
    assert (r["running_time"], r["working_time"]) == (1.0, 0.5)
    assert (r["grand_total"], r["easy"], r["company"]) == (3, 2, 1)
    assert (r["glassdoor_1"], r["glassdoor_2"], r["zip_1"], r["zip_3"], r["indeed_2"]) == (1, 1, 1, 1, 1)
    assert (r["price_easy"], r["price_company"]) == (0.3, 0.47)
