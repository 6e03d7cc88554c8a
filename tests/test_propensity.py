"""Win propensity: one score per deal in [0, 1], and held-out quality where the holdout is large."""

import os

from pyspark.sql import functions as F

from campuslake.plans import propensity, refresh
from campuslake.sources.sinks import Target


def _check(spark, root):
    deals = spark.read.parquet(f"{root}/crm_deals.parquet")
    scores = propensity.lead_win_propensity(deals).cache()
    assert scores.count() == deals.count() == scores.select("DealId").distinct().count()
    bad = scores.where(F.col("p_won").isNull() | (F.col("p_won") < 0) | (F.col("p_won") > 1)).count()
    assert bad == 0
    return propensity.propensity_quality(scores, deals).first()


def test_scores_on_odd_tables(spark, odd_root):
    _check(spark, odd_root)


def test_scores_are_written_with_their_quality(spark, root, tmp_path):
    refresh.LOADS["lead_win_propensity"](spark, root, f"{tmp_path}/scores", 0)
    scores, quality = Target(spark, f"{tmp_path}/scores").rows(), Target(spark, f"{tmp_path}/scores-quality").rows().first()
    assert scores.count() == spark.read.parquet(f"{root}/crm_deals.parquet").count()
    assert quality.holdout_deals == scores.where("split = 'holdout'").count() > 0 and 0 < quality.auc < 1


def test_holdout_quality_at_scale(spark):
    q = _check(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    assert q["holdout_deals"] >= 2000
    assert q["auc"] >= 0.56
    assert abs(q["mean_score"] - q["won_share"]) <= 0.05
