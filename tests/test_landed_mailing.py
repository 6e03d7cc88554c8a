"""Mailing lists, daily counters and deal histories from the landed tables."""

import xml.etree.ElementTree as ET
from collections import defaultdict

import pytest

from campuslake.plans import history, mailing
from campuslake.sources.files import EXPORT_COLUMNS, scan_exports, unreadable_exports
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def records(duck):
    rows = duck.sql("select record_no, record from mailing_records order by record_no").fetchall()
    return [(n, {e.tag: e.text for e in ET.fromstring(x)}) for n, x in rows]


def test_daily_counters_keep_the_last_fetch(spark, records):
    last = {r["date"]: r for _, r in records if r.get("date")}
    got = {str(r["date"])[:10]: r for r in mailing.mailing_stats_load_job(spark, data_dir()).collect()}
    assert set(got) == {d for d in last if d >= "2021-01-01"}
    assert all(got[d][c] == last[d].get(c) for d in got for c in mailing.STAT_COUNTERS)


def test_list_sizes_add_up_by_course(spark, records):
    sizes = defaultdict(int)
    got = mailing.first_lesson_lists_load_job(spark, data_dir()).collect()
    for _, r in records:
        name = r.get("listname") or ""
        if "first" in name and name[-6:].isdigit():
            sizes[name.strip().split("_")[0], f"20{name[-2:]}-{name[-4:-2]}-{name[-6:-4]}"] += int(r.get("listsize") or 0)
    assert got and all((r["size"] or 0) == sizes[r.course, r.web_date] for r in got)


def test_webinar_lists_and_report_have_rows(spark):
    lists = mailing.webinar_lists_load_job(spark, data_dir()).collect()
    assert lists and all("webinar" in r["name"] and r["name"][-6:] == r.web_date for r in lists)
    days = mailing.email_performance_report_job(spark, data_dir()).collect()
    assert len(days) == len({r["dt"] for r in days}) > 0


def test_history_keeps_every_deal(spark, duck):
    out = history.deal_history_load_job(spark, data_dir())
    assert out.count() == duck.sql("select count(*) from deal_history").fetchall()[0][0]
    assert len(out.columns) == len(set(out.columns))


def test_exports_with_narrow_wide_and_reordered_files_lose_nothing(spark, tmp_path):
    files = {"a": (["email", "name"], [["a@example.org", "A"]]), "b": (EXPORT_COLUMNS[::-1], [[str(i) for i in range(9)]] * 2),
             "c": (EXPORT_COLUMNS + ["extra"], [["x", "", *"cdefghi", "more"]]), "d": (["what", "ever"], [["1", "2"]])}
    for name, (header, rows) in files.items():
        (tmp_path / f"file_name={name}").mkdir()
        (tmp_path / f"file_name={name}" / "e.csv").write_text("\n".join(",".join(r) for r in [header, *rows]) + "\n")
    got = {(r.file_name, r["name"], r.email, r.focus_pct) for r in scan_exports(spark, str(tmp_path)).collect()}
    assert got == {("a", "A", "a@example.org", None), ("b", "8", "7", "0"), ("c", "x", None, "i")}
    assert scan_exports(spark, str(tmp_path)).count() == 4
    assert [r.header for r in unreadable_exports(spark, str(tmp_path)).collect()] == ["what,ever"]


def test_exports_of_any_width_keep_their_columns(spark, tmp_path):
    for name, before in (("narrow", 0), ("wide", 100)):
        (tmp_path / f"file_name={name}").mkdir()
        header = [f'"extra\n{i}"' for i in range(before)] + ["email", "name"]
        (tmp_path / f"file_name={name}" / "e.csv").write_text(",".join(header) + "\n" + ",".join(["x"] * before + ["a@example.org", name]) + "\n")
    got = {(r.file_name, r["name"], r.email) for r in scan_exports(spark, str(tmp_path)).collect()}
    assert got == {(n, n, "a@example.org") for n in ("narrow", "wide")}


def test_exports_keep_odd_cells_and_skip_empty_files(spark, tmp_path):
    contents = {"empty": b"", "only": b"name,email\n", "odd": b'\xef\xbb\xbfemail,name\r\n\r\na@example.org,"B, ""C""\n\nD"\r\nshort\r\n,\xff\r\n'}
    for name, content in contents.items():
        (tmp_path / f"file_name={name}").mkdir()
        (tmp_path / f"file_name={name}" / "e.csv").write_bytes(content)
    got = {(r.file_name, r["name"], r.email) for r in scan_exports(spark, str(tmp_path)).collect()}
    assert got == {("odd", 'B, "C"\n\nD', "a@example.org"), ("odd", None, "short"), ("odd", "�", None)}
    assert unreadable_exports(spark, str(tmp_path)).count() == 0
