"""Web-form sign-ups stacked from many sheets: sheet checks, the facebook form load and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.functions.times import parse_any
from campuslake.operators.incremental import high_water_mark, newer_than
from campuslake.sources.files import scan_exports
from campuslake.sources.tables import scan_table

REQUIRED_COLUMNS = ["webinar_email", "sent", "utm_source", "utm_medium", "utm_campaign", "utm_term"]
SENT_FORMAT = "yyyy-MM-dd HH:mm:ss"
FORM_COLUMNS = ["email", "sent", "utm_source", "utm_medium", "utm_campaign", "utm_term"]


SHEET_COLUMNS = ["row_no", "webinar-email", "sent", "utm_source", "utm_medium", "utm_campaign", "utm_term"]


def scan_form_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Rows of sheets landed as CSV files under ``sheet_no=<number>`` folders, read by column name.

    Sheets order their columns as they like; one that lacks a column is skipped whole. Blank cells read as null.
    """
    rows = scan_exports(spark, path, SHEET_COLUMNS, "sheet_no", complete=True)
    return rows.select(F.col("sheet_no").cast("int").alias("sheet_no"), F.col("row_no").cast("bigint").alias("row_no"), F.col("webinar-email").alias("email"), *SHEET_COLUMNS[2:])


def form_sheet_check(rows: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Per sheet: row count, required columns null in every row, and whether the sheet is skipped."""
    counts = rows.groupBy("sheet_no").agg(F.count(F.lit(1)).alias("rows"),
                                          *[F.count(c).alias(f"__n_{c}") for c in required])
    missing = F.filter(F.array(*[F.when(F.col(f"__n_{c}") == 0, F.lit(c)) for c in required]),
                       lambda x: x.isNotNull())
    return counts.select("sheet_no", "rows", missing.alias("missing"), (F.size(missing) > 0).alias("skipped"))


def complete_sheets(rows: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Rows of sheets that have every required column (a one-row-per-sheet semi join)."""
    ok = form_sheet_check(rows, required).where(~F.col("skipped")).select("sheet_no")
    return rows.join(ok, "sheet_no", "left_semi")


def parse_sent(rows: DataFrame) -> DataFrame:
    return rows.withColumn("sent_ts", parse_any("sent", [SENT_FORMAT], blank_is_null=False))


def first_signups(rows: DataFrame, source: str = "facebook") -> tuple[DataFrame, DataFrame]:
    """First parsed sign-up per exact (email, campaign) by sheet order, and the quarantined rows.

    Returns ``(first_rows, quarantine)``; quarantine holds rows of kept sheets whose ``sent`` does not parse.
    """
    kept = parse_sent(complete_sheets(rows).where(F.col("utm_source") == source))
    quarantine = kept.where(F.col("sent_ts").isNull()).drop("sent_ts")
    good = kept.where(F.col("sent_ts").isNotNull())
    rest = ["sent_ts", "utm_source", "utm_medium", "utm_term"]
    firsts = (good.groupBy(F.col("webinar_email").alias("email"), "utm_campaign")
              .agg(F.min_by(F.struct(*rest), F.struct("sheet_no", "row_no")).alias("r"))
              .select("email", F.col("r.sent_ts").alias("sent"), F.col("r.utm_source").alias("utm_source"),
                      F.col("r.utm_medium").alias("utm_medium"), "utm_campaign",
                      F.col("r.utm_term").alias("utm_term")))
    return firsts, quarantine


def form_leads_load(rows: DataFrame, target: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows to append: first facebook sign-ups newer than the target's greatest ``sent``; plus quarantine."""
    return form_leads_after_mark(rows, None if target is None else high_water_mark(target, F.col("sent")))


def form_leads_after_mark(rows: DataFrame, mark) -> tuple[DataFrame, DataFrame]:
    """First facebook sign-ups sent after ``mark``, or all without one; plus quarantine."""
    firsts, quarantine = first_signups(rows)
    return newer_than(firsts, "sent", mark).select(*FORM_COLUMNS), quarantine


def form_leads_load_job(spark: SparkSession, root: str) -> DataFrame:
    return form_leads_load(scan_table(spark, root, "form_rows"))[0]


def form_sheet_check_job(spark: SparkSession, root: str) -> DataFrame:
    return form_sheet_check(scan_table(spark, root, "form_rows"))


def form_signups_by_ad(loaded: DataFrame) -> DataFrame:
    """Loaded sign-ups per exact ad term (null and '' are separate groups)."""
    return loaded.groupBy("utm_term").agg(F.count(F.lit(1)).alias("tilda_count"))


def form_signups_by_ad_job(spark: SparkSession, root: str) -> DataFrame:
    return form_signups_by_ad(form_leads_load_job(spark, root))


def duplicate_form_signups(rows: DataFrame) -> DataFrame:
    """Per month, (email, campaign) pairs with more than one sign-up and their rows."""
    p = parse_sent(rows).where(F.col("sent_ts").isNotNull() & (F.col("webinar_email") != ""))
    pairs = p.groupBy(F.trunc("sent_ts", "month").alias("month"), "webinar_email", "utm_campaign") \
        .agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("month").agg(F.count_if(F.col("n") > 1).alias("groups"),
                                      F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                                      .cast("bigint").alias("rows_in_groups"))


def duplicate_form_signups_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_form_signups(scan_table(spark, root, "form_rows"))


def approx_daily_form_emails(rows: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact sign-ups and approximately distinct normalised emails per day.

    Uses a DataSketches HLL sketch per day (``lg_k`` 14: about 0.8% standard error, exact for small days);
    sketches merge in the partial aggregation, so a busy day never gathers its emails in one task.
    """
    p = parse_sent(rows).where(F.col("sent_ts").isNotNull())
    email = F.nullif(F.lower(F.trim("webinar_email")), F.lit(""))
    agg = p.groupBy(F.to_date("sent_ts").alias("dt")).agg(F.count(F.lit(1)).alias("signups"),
                                                         F.hll_sketch_estimate(F.hll_sketch_agg(email, lg_k)).alias("emails"))
    return agg.select("dt", "signups", F.least("emails", "signups").alias("emails"))


def approx_daily_form_emails_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_form_emails(scan_table(spark, root, "form_rows"))


FORM_SHEET_CHECK_SQL = """
WITH c AS (
  SELECT sheet_no, count(*) AS rows, count(webinar_email) AS a, count(sent) AS b, count(utm_source) AS c,
         count(utm_medium) AS d, count(utm_campaign) AS e, count(utm_term) AS f
  FROM form_rows GROUP BY 1
), m AS (
  SELECT sheet_no, rows, list_filter([CASE WHEN a = 0 THEN 'webinar_email' END, CASE WHEN b = 0 THEN 'sent' END,
         CASE WHEN c = 0 THEN 'utm_source' END, CASE WHEN d = 0 THEN 'utm_medium' END,
         CASE WHEN e = 0 THEN 'utm_campaign' END, CASE WHEN f = 0 THEN 'utm_term' END], lambda x: x IS NOT NULL) AS missing
  FROM c
)
SELECT sheet_no, rows, missing, len(missing) > 0 AS skipped FROM m
"""

FORM_LEADS_LOAD_SQL = """
WITH ok AS (
  SELECT sheet_no FROM form_rows GROUP BY 1
  HAVING count(webinar_email) > 0 AND count(sent) > 0 AND count(utm_source) > 0 AND count(utm_medium) > 0
     AND count(utm_campaign) > 0 AND count(utm_term) > 0
), r AS (
  SELECT *, try_strptime(sent, '%Y-%m-%d %H:%M:%S') AS ts FROM form_rows
  WHERE sheet_no IN (SELECT sheet_no FROM ok) AND utm_source = 'facebook'
)
SELECT webinar_email AS email, ts AS sent, utm_source, utm_medium, utm_campaign, utm_term
FROM r WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY webinar_email, utm_campaign ORDER BY sheet_no, row_no) = 1
"""

FORM_SIGNUPS_BY_AD_SQL = f"""
SELECT utm_term, count(*) AS tilda_count FROM ({FORM_LEADS_LOAD_SQL}) GROUP BY 1
"""

DUPLICATE_FORM_SIGNUPS_SQL = """
WITH p AS (
  SELECT CAST(date_trunc('month', try_strptime(sent, '%Y-%m-%d %H:%M:%S')) AS DATE) AS month, webinar_email,
         utm_campaign, count(*) AS n
  FROM form_rows WHERE try_strptime(sent, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND webinar_email <> ''
  GROUP BY 1, 2, 3
)
SELECT month, count(*) FILTER (WHERE n > 1) AS groups, CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
       AS rows_in_groups
FROM p GROUP BY 1
"""
