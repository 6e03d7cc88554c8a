"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(text, label)`` of at most ``rows`` labelled keys, picked by a hash of the key; labels other than 0 and 1 are left out."""
    picked = (labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("k")).agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("k"), "k").limit(rows))
    return (docs.select(F.col(key).alias("k"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .join(F.broadcast(picked), "k").select("text", "label"))
