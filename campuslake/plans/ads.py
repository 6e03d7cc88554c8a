"""Ad platform daily rows loaded into one spend table for both networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.sources.tables import scan_table

MICROS = 1_000_000


def ad_daily_load(ads: DataFrame) -> DataFrame:
    """Whole-row duplicates (days loaded twice) removed; spend in currency units for both networks."""
    spend = (F.when(F.col("network") == "facebook", F.col("spend").cast("double"))
             .when(F.col("network") == "google", F.col("cost_micros") / F.lit(MICROS)))
    return ads.distinct().select("network", "date", "campaign_name", "ad_name", spend.alias("spend"),
                                 "impressions", "clicks", "leads")


def ad_daily_load_job(spark: SparkSession, root: str) -> DataFrame:
    return ad_daily_load(scan_table(spark, root, "ad_daily"))


AD_DAILY_LOAD_SQL = """
SELECT network, date, campaign_name, ad_name,
       CASE WHEN network = 'facebook' THEN CAST(spend AS DOUBLE)
            WHEN network = 'google' THEN cost_micros / 1000000 END AS spend, impressions, clicks, leads
FROM (SELECT DISTINCT * FROM ad_daily)
"""
