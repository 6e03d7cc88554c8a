"""Approximate queries checked against exact answers computed here by brute force."""

from collections import defaultdict

from campuslake.plans import crm, forms


def test_close_time_quantiles_within_rank_tolerance(spark, root, duck):
    got = {r["course"]: r for r in crm.deal_close_time_quantiles_job(spark, root).collect()}
    rows = duck.execute("""
        SELECT coalesce(nullif(lower(trim(course)), ''), 'unknown') AS course,
               (epoch_us(closedate) - epoch_us(createdate)) / 86400e6 AS days
        FROM crm_deals WHERE dealstage = 142 AND closedate IS NOT NULL AND closedate >= createdate""").fetchall()
    groups = defaultdict(list)
    for course, days in rows:
        groups[course].append(days)
    assert set(got) == set(groups)
    for course, values in groups.items():
        values.sort()
        n = len(values)
        r = got[course]
        assert r["n_won"] == n
        for q, v in ((0.5, r["median_days"]), (0.9, r["p90_days"])):
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert ranks, (course, v)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1, (course, q, v)


def test_daily_form_emails_close_to_exact(spark, root, duck):
    got = {r["dt"]: r for r in forms.approx_daily_form_emails_job(spark, root).collect()}
    exact = duck.execute("""
        SELECT CAST(try_strptime(sent, '%Y-%m-%d %H:%M:%S') AS DATE) AS dt, count(*),
               count(DISTINCT nullif(lower(trim(webinar_email)), ''))
        FROM form_rows WHERE try_strptime(sent, '%Y-%m-%d %H:%M:%S') IS NOT NULL GROUP BY 1""").fetchall()
    assert set(got) == {d for d, _, _ in exact}
    for d, n, e in exact:
        assert got[d]["signups"] == n
        assert got[d]["emails"] <= n
        assert abs(got[d]["emails"] - e) <= 0.05 * e
