"""Fitted models in a form that tasks can carry."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from campuslake.session import shared_dir


def stored_model(spark: SparkSession, model: PipelineModel) -> PipelineModel:
    """``model`` saved once under ``spark.checkpoint.dir`` and read back, which leaves out its training summary.

    The summary refers to the session, and a session that has observed metrics, as writing a target does, can't be sent to tasks.
    """
    path = shared_dir(spark, "model")
    model.save(path)
    return PipelineModel.load(path)
