"""Per-deal stage history: stage columns renamed after their pipeline and stage, durations rounded.

Column names depend on data (the stage rows), so the stage rows named in the schema are collected
first (a few rows of a fixed-size dimension) and the plan is one aliased ``select``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.plans.crm import crm_stages_load_job
from campuslake.sources.tables import scan_table

# Pipeline name -> column prefix in the warehouse; other pipeline names are used as they are.
PIPELINE_PREFIXES = {"Main pipeline #1": "main_", "Webinar pipeline": "webinar_", "Job Application Service": "jas_"}

# Columns of stages from an earlier CRM setup that the history table leaves out.
SKIPPED_COLUMNS = [
    "hs_date_entered_appointmentscheduled", "hs_date_entered_closedlost", "hs_date_entered_closedwon",
    "hs_date_entered_contractsent", "hs_date_entered_decisionmakerboughtin", "hs_date_entered_presentationscheduled",
    "hs_date_entered_qualifiedtobuy", "hs_date_exited_appointmentscheduled", "hs_date_exited_closedlost",
    "hs_date_exited_closedwon", "hs_date_exited_contractsent", "hs_date_exited_decisionmakerboughtin",
    "hs_date_exited_presentationscheduled", "hs_date_exited_qualifiedtobuy", "hs_lastmodifieddate",
    "hs_time_in_appointmentscheduled", "hs_time_in_closedlost", "hs_time_in_closedwon", "hs_time_in_contractsent",
    "hs_time_in_decisionmakerboughtin", "hs_time_in_presentationscheduled", "hs_time_in_qualifiedtobuy",
]


def stage_column_name(name: str, stages: dict[int, tuple[str, str]]) -> str:
    """Text before the first digit run + pipeline prefix + stage name (lower case, '_' for spaces).

    Names without digits are lower-cased; an unknown stage id leaves the name as it is.
    """
    if not re.search(r"\d", name):
        return name.lower()
    head, stage_id = re.match(r"^(\D*)(\d+)", name.strip()).groups()
    if int(stage_id) not in stages:
        return name
    pipeline, stage = stages[int(stage_id)]
    return head + PIPELINE_PREFIXES.get(pipeline, pipeline) + stage.replace(" ", "_").lower()


def deal_history_load(history: DataFrame, stage_dim: DataFrame) -> DataFrame:
    """Rename stage columns using the current CRM's stages, drop the skipped columns, round the
    ``time_in`` durations half to even (missing or zero become -1) and the deal id."""
    ids = sorted({int(m) for c in history.columns for m in re.findall(r"^\D*(\d+)", c.strip())})
    rows = (stage_dim.where((F.col("crm") == "hs") & F.col("stage_id").isin(ids))
            .groupBy("stage_id").agg(F.min_by(F.struct("pipeline_name", "stage_name"), F.col("pipeline_id")).alias("s"))
            .collect()) if ids else []
    stages = {r["stage_id"]: (r["s"]["pipeline_name"], r["s"]["stage_name"]) for r in rows}
    names = [(c, stage_column_name(c, stages)) for c in history.columns]
    kept = [(c, n) for c, n in names if n not in SKIPPED_COLUMNS]
    seen: dict[str, str] = {}
    for c, n in kept:
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {c!r} both become {n!r}")
        seen[n] = c
    cols = []
    for c, n in kept:
        v = F.col(f"`{c}`")
        if "time_in" in n:
            d = v.cast("double")
            v = F.when(d.isNull() | F.isnan(d) | (d == 0), F.lit(-1.0)).otherwise(F.bround(d, 0))
        elif n == "dealid":
            d = v.cast("double")
            v = F.when(F.isnan(d), F.lit(None)).otherwise(F.bround(d, 0))
        cols.append(v.alias(n))
    return history.select(*cols)


def deal_history_load_job(spark: SparkSession, root: str) -> DataFrame:
    return deal_history_load(scan_table(spark, root, "deal_history"), crm_stages_load_job(spark, root))
