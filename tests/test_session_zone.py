"""Results do not depend on the session time zone."""

import pytest


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_parsing_and_minutes_under_a_zone_with_a_clock_gap(spark):
    from campuslake.functions.times import minute_of_time, parse_any

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        rows = spark.createDataFrame([("2022-03-27 02:30:00",), ("2022-10-30 02:30:00",), ("no time",)], "t string")
        parsed = rows.select(parse_any("t", ["yyyy-MM-dd HH:mm:ss"]).alias("p"))
        got = parsed.selectExpr("cast(p as string) p").collect()
        minutes = [r[0] for r in parsed.select(minute_of_time("p")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r.p for r in got] == ["2022-03-27 02:30:00", "2022-10-30 02:30:00", None]
    assert minutes[1] - minutes[0] == 217 * 1440 and minutes[2] is None


def test_before_and_after_hold_when_clocks_change(spark):
    from campuslake.functions.times import before_after, ntz

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:  # half past two does not exist on that day there
        got = spark.range(1).select(before_after(ntz("2022-03-27 02:30:00"), ntz("2022-03-27 03:15:00")), before_after(ntz("2022-03-27 03:15:00"), ntz("2022-03-27 02:30:00")),
                                    before_after(ntz("2022-03-27 02:30:59"), ntz("2022-03-27 02:30:00")), before_after(ntz("2022-03-27 02:31:00"), ntz("2022-03-27 02:30:59"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(got) == ("before", "after", "before", "after")
