"""Form load rules on built rows: skipped sheets, quarantine, first row by sheet order, the mark."""

import datetime as dt

from campuslake.plans import forms

COLS = ("sheet_no int, row_no long, webinar_email string, sent string, utm_source string, utm_medium string, "
        "utm_campaign string, utm_term string")


def _rows(spark):
    # made-up sign-ups; sheet 3 never fills utm_term, so it is skipped
    return spark.createDataFrame([
        (1, 1, "a@x.test", "2022-01-02 10:00:00", "facebook", "cpc", "c1", "t1"),
        (1, 2, "a@x.test", "2022-01-01 10:00:00", "facebook", "cpc", "c1", "t2"),
        (2, 3, "A@x.test", "2022-01-03 10:00:00", "facebook", "cpc", "c1", ""),
        (2, 4, "b@x.test", "01/03/2022 10:00 AM", "facebook", "cpc", "c1", "t3"),
        (2, 5, "c@x.test", "2022-01-04 10:00:00", "Facebook", "cpc", "c1", "t4"),
        (3, 6, "d@x.test", "2022-01-05 10:00:00", "facebook", "cpc", "c1", None),
    ], COLS)


def test_first_rows_and_quarantine(spark):
    loaded, bad = forms.form_leads_load(_rows(spark))
    got = sorted((r["email"], r["utm_term"]) for r in loaded.collect())
    assert got == [("A@x.test", ""), ("a@x.test", "t1")]
    assert [r["row_no"] for r in bad.collect()] == [4]
    check = {r["sheet_no"]: (r["skipped"], r["missing"]) for r in forms.form_sheet_check(_rows(spark)).collect()}
    assert check[3] == (True, ["utm_term"]) and check[1] == (False, [])


def test_mark_drops_older_first_rows_without_promoting_later_ones(spark):
    target = spark.createDataFrame([("z@x.test", dt.datetime(2022, 1, 2, 12))], "email string, sent timestamp_ntz")
    loaded, _ = forms.form_leads_load(_rows(spark), target)
    assert sorted(r["email"] for r in loaded.collect()) == ["A@x.test"]
