"""Targets of loads: slices, appends, merges, and what is left when a write stops half-way."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from campuslake.plans import crm, monitor, refresh
from campuslake.sources.sinks import Target


def listed(target):
    return sorted((tuple(r) for r in target.rows().collect()), key=str)


def stop_publishing(monkeypatch):
    """Writes finish, but the job dies before the version that lists them is in place."""
    def stop(*_):
        raise InterruptedError
    monkeypatch.setattr(Target, "_publish", stop)


def test_replacing_a_slice_keeps_other_rows_and_can_be_repeated(spark, tmp_path):
    target = Target(spark, f"{tmp_path}/contacts")
    assert target.rows() is None
    target.overwrite(spark.createDataFrame([(1, "a", -1), (2, "b", -1), (3, "c", 7), (5, "n", None)], "contact_id long, name string, x long"))
    new = spark.createDataFrame([(-1, 1, "a2"), (-1, 4, "d")], "x long, contact_id long, name string")
    for _ in range(2):
        target.replace(new, F.col("x") == -1)
        assert listed(target) == [(1, "a2", -1), (3, "c", 7), (4, "d", -1), (5, "n", None)]
    target.replace(new.limit(0), F.col("x") == -1)
    assert listed(target) == [(3, "c", 7), (5, "n", None)]


def test_parts_outside_the_slice_are_not_written_again(spark, tmp_path):
    target = Target(spark, f"{tmp_path}/t")
    day = lambda n: spark.createDataFrame([(n, i) for i in range(3)], "day int, id int")
    for n in (1, 2, 3):
        target.append(day(n), f"day {n}")
    before = target.version()
    after = target.replace(day(3), F.col("day") >= 3)
    assert after.parts[:2] == before.parts[:2] and after.parts[2] != before.parts[2] and len(after.parts) == 3
    assert tuple(target.changes(before, after).first()) == (9, 0, 0, 9)


def test_rows_outside_the_slice_or_with_other_columns_are_refused(spark, tmp_path):
    target = Target(spark, f"{tmp_path}/t")
    target.overwrite(spark.createDataFrame([(1, -1)], "id long, x long"))
    for bad in ("1L AS id, 5L AS x", "1L AS id, CAST(NULL AS BIGINT) AS x", "1L AS id, -1L AS y"):
        with pytest.raises(ValueError):
            target.replace(spark.sql(f"SELECT {bad}"), F.col("x") == -1)
    assert listed(target) == [(1, -1)]


def test_a_stopped_write_leaves_the_old_table(spark, tmp_path):
    target = Target(spark, f"{tmp_path}/t")
    row = lambda i, x: spark.createDataFrame([(i, x)], "id long, x long")
    target.overwrite(row(1, -1))
    for write in (lambda: target.replace(row(2, -1), F.col("x") == -1), lambda: target.append(row(2, 0), "a"), lambda: target.overwrite(row(2, 0)),
                  lambda: target.upsert(row(1, 5), ["id"], ["x"])):
        with pytest.MonkeyPatch.context() as patch:
            stop_publishing(patch)
            with pytest.raises(InterruptedError):
                write()
        assert listed(target) == [(1, -1)]
    target.append(row(2, 0), "a")  # the load that was stopped counts as not done
    assert listed(target) == [(1, -1), (2, 0)]


def test_two_jobs_cannot_publish_the_same_version(spark, tmp_path):
    target = Target(spark, f"{tmp_path}/t")
    rows = spark.range(1)
    old = target.version()
    target.overwrite(rows)
    with pytest.raises(RuntimeError):
        target._publish(old, [], rows.schema, [])
    assert target.rows().count() == 1


def test_repeated_loads_append_nothing(spark, tmp_path):
    target = Target(spark, f"{tmp_path}/t")
    rows = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "element_id long, text string")
    for load in ("monday", "monday", "tuesday", "monday"):
        target.append(rows, load)
    assert listed(target) == sorted([(1, "x"), (1, "x"), (2, None)] * 2, key=str)


def test_merging_keeps_the_newest_version(spark, tmp_path):
    target = Target(spark, f"{tmp_path}/notes")
    cols = "id long, updated_at long, v string"
    target.overwrite(spark.createDataFrame([(1, 10, "a"), (2, 10, "b")], cols))
    for _ in range(2):
        target.upsert(spark.createDataFrame([(1, 20, "a2"), (2, 5, "old"), (3, 1, "c")], cols), ["id"], ["updated_at"])
        assert listed(target) == [(1, 20, "a2"), (2, 10, "b"), (3, 1, "c")]


def test_changes_count_rows_as_a_bag(spark, tmp_path):
    target = Target(spark, f"{tmp_path}/t")
    empty = target.version()
    frame = lambda *rows: spark.createDataFrame(rows, "id long, v string")
    first = target.overwrite(frame((1, "a"), (1, "a"), (2, None), (3, "c")))
    second = target.overwrite(frame((1, "a"), (2, None), (3, "d"), (4, "e")))
    assert tuple(target.changes(empty, first).first()) == (0, 0, 4, 4)
    assert tuple(target.changes(first, second).first()) == (4, 2, 2, 4)


def test_loads_replace_their_period_and_slice(spark, root, tmp_path):
    tables = {t: spark.read.parquet(f"{root}/{t}.parquet") for t in ("crm_contacts", "crm_deals", "crm_stages", "crm_tasks", "crm_notes")}
    leads, contacts, stages = (Target(spark, f"{tmp_path}/{t}") for t in ("leads", "contacts", "stages"))
    every = crm.lead_rows(tables["crm_deals"], tables["crm_contacts"], tables["crm_stages"])
    leads.overwrite(every)
    contacts.overwrite(crm.contacts_load(tables["crm_contacts"]).limit(5).withColumn("x", F.lit(7).cast("bigint")))
    stages.overwrite(crm.crm_stages_load(tables["crm_stages"]).limit(2).withColumn("crm", F.lit("old")))
    for again in range(2):
        report = {r.table_name: (r.rows_before, r.removed, r.added, r.rows_after) for r in refresh.refresh_warehouse(tables, str(tmp_path), 1_672_531_200).collect()}
        assert set(report) == {"contacts", "leads", "tasks", "stages", "notes"}
        assert all(after == before - removed + added for before, removed, added, after in report.values())
        assert report["leads"][1:3] == (0, 0) and (not again or all(r[1:3] == (0, 0) for r in report.values()))
    assert contacts.rows().where("x = 7").count() == 5 and stages.rows().where("crm = 'old'").count() == 2
    tasks = Target(spark, f"{tmp_path}/tasks").rows()
    assert tasks.count() == tasks.distinct().count() > 0


def test_form_leads_append_and_keep_what_cannot_be_read(spark, tmp_path):
    columns = "sheet_no int, row_no long, webinar_email string, sent string, utm_source string, utm_medium string, utm_campaign string, utm_term string"
    row = lambda n, email, sent: (1, n, email, sent, "facebook", "m", "c", "t")
    sheets = lambda *rows: spark.createDataFrame(list(rows), columns)
    loaded, kept = Target(spark, f"{tmp_path}/forms"), Target(spark, f"{tmp_path}/forms-quarantine")
    first = [row(1, "a@example.org", "2022-01-01 10:00:00"), row(2, "b@example.org", "1/2/2022")]
    for _ in range(2):
        refresh.append_form_leads(sheets(*first), loaded, kept, "monday")
    refresh.append_form_leads(sheets(*first, row(3, "c@example.org", "2022-01-03 10:00:00")), loaded, kept, "tuesday")
    assert [r[0] for r in listed(loaded)] == ["a@example.org", "c@example.org"]
    assert [r.webinar_email for r in kept.rows().collect()] == ["b@example.org"]


def test_high_water_marks_come_from_what_was_kept_at_the_write(spark, tmp_path):
    target = Target(spark, f"{tmp_path}/t")
    assert target.high_water_mark("n") is None
    part = lambda *rows: spark.createDataFrame(rows, "n long, at timestamp_ntz, day date, name string")
    first, last = dt.datetime(2022, 3, 1, 9, 30, 0, 5), dt.datetime(2022, 3, 2)
    target.append(part((3, first, first.date(), "b"), (None, None, None, None)), "a")
    target.append(part((9, last, None, "a"), (5, None, None, "c")), "b")
    target.append(part(), "nothing")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Target, "rows", None)  # no part is read
        again = Target(spark, f"{tmp_path}/t")
        assert (again.high_water_mark("n"), again.high_water_mark("at"), again.high_water_mark("day")) == (9, last, first.date())
        assert again.high_water_mark("n", upper=10) == 9
        report = monitor.target_freshness({"t": (again, "at"), "days": (again, "day")}, dt.date(2022, 3, 3))
    assert [(r.table_name, r.mx_date, r.checkType) for r in report.collect()] == [("days", first.date(), "ALERT"), ("t", last.date(), "successful")]
    assert (target.high_water_mark("n", upper=9), target.high_water_mark("n", upper=3), target.high_water_mark("name")) == (5, None, "c")
    target.replace(part((4, None, None, "x")), F.col("n") > 3)
    assert target.high_water_mark("n") == 4
