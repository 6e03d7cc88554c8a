"""Readers and column helpers on small inputs built here."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from campuslake.functions.times import age_days, before_after, date_token_to_date, parse_any, shift_hms
from campuslake.operators.reshape import conform, date_spine, split_identities
from campuslake.sources.files import scan_sheets, scan_xml_records


def test_xml_records_parse_one_by_one(spark):
    folder = tempfile.mkdtemp(prefix="campuslake-xml-")
    # made-up mailing-service response: a summary record without a list id, then two lists, one lacking a size
    with open(os.path.join(folder, "lists.xml"), "w") as fh:
        fh.write("<Data><Summary><listsize>99</listsize></Summary>"
                 "<List><listid>1</listid><listname>webinar_mqa_011221</listname><listsize>10</listsize></List>"
                 "<List><listid>2</listid><listname>first_st_021221</listname></List></Data>")
    rows = scan_xml_records(spark, folder, "List", "listid string, listname string, listsize string").collect()
    assert sorted(tuple(r) for r in rows) == [("1", "webinar_mqa_011221", "10"), ("2", "first_st_021221", None)]


def test_sheets_as_json_lines(spark):
    folder = tempfile.mkdtemp(prefix="campuslake-sheets-")
    with open(os.path.join(folder, "s.json"), "w") as fh:
        fh.write('{"sheet_no": 1, "row_no": 1, "webinar_email": "a@x.test", "sent": ""}\n')
    df = scan_sheets(spark, folder, "sheet_no int, row_no long, webinar_email string, sent string")
    assert [tuple(r) for r in df.collect()] == [(1, 1, "a@x.test", "")]


def test_conform_modes(spark):
    df = spark.createDataFrame([("1", "x"), ("zz", "y")], "n string, t string")
    assert [r["n"] for r in conform(df, {"n": "bigint"}, "null").collect()] == [1, None]
    kept = conform(df, {"n": "bigint"}, "keep").collect()
    assert [(r["n"], r["n_raw"]) for r in kept] == [(1, None), (None, "zz")]
    with pytest.raises(Exception):
        conform(df, {"n": "bigint"}, "raise").collect()


def test_time_helpers(spark):
    row = spark.range(1).select(
        date_token_to_date(F.lit("311299")).alias("a"), date_token_to_date(F.lit("010170")).alias("b"),
        date_token_to_date(F.lit("320121")).alias("c"),
        parse_any(F.lit("05/09/2022 08:00 PM"), ["yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy hh:mm a"]).alias("d"),
        shift_hms(F.lit(dt.datetime(2022, 1, 1)).cast("timestamp_ntz"), F.lit("01:02:03")).alias("e"),
        shift_hms(F.lit(dt.datetime(2022, 1, 1)).cast("timestamp_ntz"), F.lit("-")).alias("f"),
        age_days(F.lit(dt.date(2022, 12, 30)), dt.date(2023, 1, 1)).alias("g"),
        before_after(F.lit(dt.datetime(2022, 1, 1, 10, 1, 0)).cast("timestamp_ntz"),
                     F.lit(dt.datetime(2022, 1, 1, 10, 0, 59)).cast("timestamp_ntz")).alias("h"),
    ).first()
    assert row["a"] == dt.date(1999, 12, 31) and row["b"] == dt.date(1970, 1, 1) and row["c"] is None
    assert row["d"] == dt.datetime(2022, 5, 9, 20, 0)
    assert row["e"] == dt.datetime(2022, 1, 1, 1, 2, 3) and row["f"] is None
    assert row["g"] == 2 and row["h"] == "after"


def test_spine_and_identities(spark):
    assert date_spine(spark, "2022-01-03", "2022-01-01").count() == 0
    assert [r["dt"] for r in date_spine(spark, "2022-01-01", "2022-01-02").collect()] == [dt.date(2022, 1, 1), dt.date(2022, 1, 2)]
    df = spark.createDataFrame([(1, 10, "a"), (2, None, "b")], "VId long, amo_id long, email string")
    got = sorted(tuple(r) for r in split_identities(df, {"hs": "VId", "amo": "amo_id"}, ["email"]).collect())
    assert got == [(1, "a", "hs"), (2, "b", "hs"), (10, "a", "amo")]
