"""Data freshness monitor: the newest date in each monitored table and whether it is older than a day."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.functions.times import from_epoch_ntz, ntz, parse_any
from campuslake.sources.sinks import Target
from campuslake.sources.tables import scan_table

MAX_AGE_DAYS = 1
MONITOR_AS_OF = _dt.date(2023, 1, 1)
TEXT_TIME = "yyyy-MM-dd HH:mm:ss"

# (table_name, source table, time expression, row guard or None); the guard takes as_of.
Check = tuple[str, str, Callable[[], Column], Callable[[_dt.date], Column] | None]

MONITORED: list[Check] = [
    ("crm_contacts", "crm_contacts", lambda: F.col("lastmodifieddate"), None),
    ("crm_deals", "crm_deals", lambda: F.col("createdate"), None),
    ("crm_tasks", "crm_tasks", lambda: F.col("CreatedAt"), None),
    ("crm_notes", "crm_notes", lambda: parse_any("date_create", [TEXT_TIME]),
     lambda as_of: parse_any("date_create", [TEXT_TIME]) <= ntz(as_of)),
    ("form_rows", "form_rows", lambda: parse_any("sent", [TEXT_TIME]), None),
    ("webinar_sessions", "webinar_sessions", lambda: from_epoch_ntz("timestamp"), None),
    ("ad_daily_facebook", "ad_daily", lambda: F.col("date"), lambda as_of: F.col("network") == "facebook"),
    ("ad_daily_google", "ad_daily", lambda: F.col("date"), lambda as_of: F.col("network") == "google"),
]


def freshness(latest: list[tuple[str, DataFrame, Column, Column | None]], as_of: _dt.date,
              max_age: int = MAX_AGE_DAYS) -> DataFrame:
    """One row per monitored name: newest date, the check date and 'successful' or 'ALERT', stalest first.

    Checks on the same DataFrame share one scan: each becomes a conditional, partially aggregated
    ``max`` of that scan, and the one-row results are stacked into one row per name.
    """
    groups: list[tuple[DataFrame, list[tuple[str, Column, Column | None]]]] = []
    for name, df, expr, guard in latest:
        for d, items in groups:
            if d is df:
                items.append((name, expr, guard))
                break
        else:
            groups.append((df, [(name, expr, guard)]))
    parts = []
    for df, items in groups:
        maxima = [F.to_date(F.max(expr if guard is None else F.when(guard, expr))).alias(f"__m{i}")
                  for i, (_, expr, guard) in enumerate(items)]
        stacked = F.explode(F.array(*[F.struct(F.lit(name).alias("table_name"), F.col(f"__m{i}").alias("mx_date"))
                                      for i, (name, _, _) in enumerate(items)]))
        parts.append(df.agg(*maxima).select(stacked.alias("s")).select("s.table_name", "s.mx_date"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    td = F.lit(as_of).cast("date")
    age = F.datediff(td, F.col("mx_date"))
    return (out.select("table_name", "mx_date", td.alias("td"),
                       F.when(age <= max_age, F.lit("successful")).otherwise(F.lit("ALERT")).alias("checkType"),
                       age.alias("__age"))
            .orderBy(F.col("__age").desc_nulls_last(), "table_name").drop("__age"))


def target_freshness(targets: dict[str, tuple[Target, str]], as_of: _dt.date, max_age: int = MAX_AGE_DAYS) -> DataFrame:
    """The same report for load targets, by name with the date or time column to look at; kept maxima answer it without a scan."""
    latest = []
    for name, (target, column) in targets.items():
        mark = target.high_water_mark(column)
        newest = target.spark.range(1).select(F.lit(None if mark is None else str(mark)[:10]).cast("date").alias("newest"))
        latest.append((name, newest, F.col("newest"), None))
    return freshness(latest, as_of, max_age)


def freshness_monitor(spark: SparkSession, root: str, as_of: _dt.date = MONITOR_AS_OF) -> DataFrame:
    cache: dict[str, DataFrame] = {}
    latest = []
    for name, table, expr, guard in MONITORED:
        df = cache.setdefault(table, scan_table(spark, root, table))
        latest.append((name, df, expr(), None if guard is None else guard(as_of)))
    return freshness(latest, as_of)


FRESHNESS_MONITOR_SQL = """
WITH m AS (
  SELECT 'crm_contacts' AS table_name, CAST(max(lastmodifieddate) AS DATE) AS mx_date FROM crm_contacts
  UNION ALL SELECT 'crm_deals', CAST(max(createdate) AS DATE) FROM crm_deals
  UNION ALL SELECT 'crm_tasks', CAST(max(CreatedAt) AS DATE) FROM crm_tasks
  UNION ALL SELECT 'crm_notes', CAST(max(try_strptime(date_create, '%Y-%m-%d %H:%M:%S')) AS DATE) FROM crm_notes
            WHERE try_strptime(date_create, '%Y-%m-%d %H:%M:%S') <= TIMESTAMP '2023-01-01 00:00:00'
  UNION ALL SELECT 'form_rows', CAST(max(try_strptime(sent, '%Y-%m-%d %H:%M:%S')) AS DATE) FROM form_rows
  UNION ALL SELECT 'webinar_sessions', CAST(max(to_timestamp(timestamp) AT TIME ZONE 'UTC') AS DATE) FROM webinar_sessions
  UNION ALL SELECT 'ad_daily_facebook', max(date) FROM ad_daily WHERE network = 'facebook'
  UNION ALL SELECT 'ad_daily_google', max(date) FROM ad_daily WHERE network = 'google'
)
SELECT table_name, mx_date, DATE '2023-01-01' AS td,
       CASE WHEN DATE '2023-01-01' - mx_date <= 1 THEN 'successful' ELSE 'ALERT' END AS checkType
FROM m ORDER BY DATE '2023-01-01' - mx_date DESC NULLS LAST, table_name
"""
