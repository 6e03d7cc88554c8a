"""How deals move: through the pipeline's stages, and from creation to the first answer."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.operators.ranking import exact_median
from campuslake.plans.crm import WON_STAGE
from campuslake.sources.tables import scan_table


def _hours(begin: str, end: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(begin), F.col(end)) / F.lit(3.6e9)


def stage_flow_report(history: DataFrame, deals: DataFrame, stages: DataFrame) -> DataFrame:
    """Per pipeline stage: deals that entered it, are still in it or are won by now, and the median hours of those that left.

    A stage id that occurs in several pipelines counts in each for that pipeline's deals only. Stages
    without deals keep their row.
    """
    ids = [m[1] for c in history.columns if (m := re.fullmatch(r"hs_date_entered_(\d+)", c))]
    visits = F.array(*[F.struct(F.lit(int(i)).cast("bigint").alias("DealStage"), F.col(f"hs_date_entered_{i}").alias("entered_at"),
                                F.col(f"hs_date_exited_{i}").alias("left_at")) for i in ids])
    seen = history.select("DealId", F.inline(F.filter(visits, lambda v: v["entered_at"].isNotNull())))
    present = deals.where(F.col("pipeline").isNotNull()).select("DealId", F.col("pipeline").alias("PipelineId"), (F.col("dealstage") == WON_STAGE).alias("is_won"))
    moves = seen.join(present, "DealId").withColumn("hours", _hours("entered_at", "left_at"))
    keys = ["PipelineId", "DealStage"]
    counts = moves.groupBy(*keys).agg(F.count(F.lit(1)).alias("entered"), F.count_if(F.col("left_at").isNull()).alias("still_in"),
                                      F.count_if("is_won").alias("won"))
    known = stages.where(F.col("DealStage").isNotNull()).select("PipelineId", "PipelineLabel", "DealStage", "StageLabel").distinct()
    out = known.join(counts, keys, "left").join(exact_median(moves, keys, "hours", "median_hours"), keys, "left")
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return out.select("PipelineId", "PipelineLabel", "DealStage", "StageLabel", number("entered"), number("still_in"), number("won"),
                      (F.col("won") / F.col("entered")).alias("won_share"), "median_hours")


def lead_response_times(deals: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per creation month and owner: deals, those answered by an engagement, within a day, and the median hours to the first one."""
    touched = tasks.select(F.explode(F.array_distinct("deal_ids")).alias("DealId"), "CreatedAt")
    created = deals.select("DealId", "createdate")
    first = (touched.join(created, "DealId").where(F.col("CreatedAt") >= F.col("createdate"))
             .groupBy("DealId").agg(F.min("CreatedAt").alias("answered_at")))
    keys = ["month", "hubspot_owner_id"]
    timed = deals.select("DealId", "createdate", "hubspot_owner_id", F.trunc("createdate", "month").alias("month")).join(first, "DealId", "left") \
        .select(*keys, _hours("createdate", "answered_at").alias("hours"))
    counts = timed.groupBy(*keys).agg(F.count(F.lit(1)).alias("deals"), F.count("hours").alias("answered"), F.count_if(F.col("hours") <= 24).alias("within_day"))
    medians = exact_median(timed, keys, "hours", "median_hours").alias("m")
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"m.{k}")) for k in keys]
    return counts.alias("c").join(medians, same, "left").select("c.*", "median_hours")


def stage_flow_report_job(spark: SparkSession, root: str) -> DataFrame:
    return stage_flow_report(*(scan_table(spark, root, t) for t in ("deal_history", "crm_deals", "crm_stages")))


def lead_response_times_job(spark: SparkSession, root: str) -> DataFrame:
    return lead_response_times(scan_table(spark, root, "crm_deals"), scan_table(spark, root, "crm_tasks"))


LEAD_RESPONSE_TIMES_SQL = """
WITH d AS (
  SELECT CAST(date_trunc('month', createdate) AS DATE) AS month, hubspot_owner_id,
    (SELECT min(t.CreatedAt) FROM crm_tasks t WHERE list_contains(t.deal_ids, c.DealId) AND t.CreatedAt >= c.createdate) - createdate AS wait
  FROM crm_deals c)
SELECT month, hubspot_owner_id, count(*) AS deals, count(wait) AS answered, count(*) FILTER (wait <= INTERVAL 24 HOUR) AS within_day,
  median(epoch_us(wait) / 3.6e9) AS median_hours
FROM d GROUP BY ALL
"""
