"""Chance of a deal being won, learned from closed deals with a time-based holdout.

Labels: stage 142 is won and 143 lost in any pipeline; other deals are open. Features use only
what is known while a deal is open (no stage, close date or loss reason). The model is a Spark ML
logistic regression, so fitting is a distributed aggregation and scoring a per-row projection.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.functions.times import ntz
from campuslake.operators.models import stored_model
from campuslake.plans.crm import LOST_STAGE, WON_STAGE
from campuslake.sources.tables import scan_table

HOLDOUT_FROM = _dt.datetime(2022, 10, 1)
CATEGORIES = ["pipeline_c", "course_c", "source_c", "medium_c", "source_key_c", "contract_c", "owner_c",
              "campaign_c", "content_c"]
NUMBERS = ["amount_f", "amount_missing", "amount_nonpositive", "log_amount", "contacts_n", "month_f", "weekday_f",
           "name_test", "name_reactivation", "name_auto", "name_len", "course_month_ok"]


def _text(c: str) -> F.Column:
    return F.coalesce(F.nullif(F.lower(F.trim(F.col(c))), F.lit("")), F.lit("none"))


def deal_features(deals: DataFrame) -> DataFrame:
    amount = F.col("amount")
    name = F.lower(F.coalesce(F.col("dealname"), F.lit("")))
    stage = F.col("dealstage")
    label = F.when(stage == WON_STAGE, 1.0).when(stage == LOST_STAGE, 0.0)
    split = (F.when(label.isNull(), F.lit("open"))
             .when(F.col("createdate") < ntz(HOLDOUT_FROM), F.lit("train"))
             .otherwise(F.lit("holdout")))
    nan_safe = F.when(F.isnan(amount), None).otherwise(amount)
    return deals.select(
        "DealId", label.alias("label"), split.alias("split"),
        F.coalesce(F.col("pipeline").cast("string"), F.lit("none")).alias("pipeline_c"),
        _text("course").alias("course_c"), _text("utm_source_lead").alias("source_c"),
        _text("utm_medium_lead").alias("medium_c"), _text("source_key").alias("source_key_c"),
        _text("contract_type").alias("contract_c"),
        F.coalesce(F.col("hubspot_owner_id").cast("string"), F.lit("none")).alias("owner_c"),
        F.regexp_replace(_text("utm_campaign_lead"), "[0-9_]+$", "").alias("campaign_c"),
        F.regexp_replace(_text("utm_content_lead"), "[0-9_]+$", "").alias("content_c"),
        F.coalesce(nan_safe, F.lit(0.0)).alias("amount_f"),
        nan_safe.isNull().cast("double").alias("amount_missing"),
        F.coalesce(nan_safe <= 0, F.lit(False)).cast("double").alias("amount_nonpositive"),
        F.log1p(F.greatest(F.coalesce(nan_safe, F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
        F.coalesce(F.size("contact_ids"), F.lit(0)).cast("double").alias("contacts_n"),
        F.coalesce(F.month("createdate"), F.lit(0)).cast("double").alias("month_f"),
        F.coalesce(F.dayofweek("createdate"), F.lit(0)).cast("double").alias("weekday_f"),
        name.contains("test").cast("double").alias("name_test"),
        name.contains("reactivation").cast("double").alias("name_reactivation"),
        name.contains("автосделка").cast("double").alias("name_auto"),
        F.log1p(F.length(name).cast("double")).alias("name_len"),
        F.col("course_month").rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])-01$").cast("double").alias("course_month_ok"),
    ).fillna(0.0, subset=["course_month_ok"])


def _pipeline(features: int = 1 << 12) -> Pipeline:
    """Categories are hashed to places in the vector, so no list of their values is built, and new ones need no rule."""
    hashed = FeatureHasher(inputCols=CATEGORIES + NUMBERS, outputCol="features", numFeatures=features)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0,
                            maxIter=100, standardization=True)
    return Pipeline(stages=[hashed, lr])


def lead_win_propensity(deals: DataFrame) -> DataFrame:
    """``DealId, split, p_won`` for every deal; the model sees only training deals."""
    feats = deal_features(deals)
    model = stored_model(deals.sparkSession, _pipeline().fit(feats.where(F.col("split") == "train")))
    scored = model.transform(feats)
    p = F.coalesce(vector_to_array("probability")[1], F.lit(0.5))
    return scored.select("DealId", "split", F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)).alias("p_won"))


def lead_win_propensity_job(spark: SparkSession, root: str) -> DataFrame:
    return lead_win_propensity(scan_table(spark, root, "crm_deals"))


def propensity_quality(scores: DataFrame, deals: DataFrame) -> DataFrame:
    """Held-out quality: deals, won share, mean score and area under the ROC curve."""
    labels = deals.select("DealId", F.when(F.col("dealstage") == WON_STAGE, 1.0)
                          .when(F.col("dealstage") == LOST_STAGE, 0.0).alias("label"))
    h = scores.where(F.col("split") == "holdout").join(labels, "DealId")
    stats = h.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("won_share"), F.avg("p_won").alias("mean_score")).first()
    auc = None
    if stats["n"] and 0 < stats["won_share"] < 1:
        auc = BinaryClassificationEvaluator(rawPredictionCol="p_won", labelCol="label",
                                            metricName="areaUnderROC").evaluate(h)
    spark = scores.sparkSession
    return spark.createDataFrame([(stats["n"], stats["won_share"], stats["mean_score"], auc)],
                                 "holdout_deals bigint, won_share double, mean_score double, auc double")
