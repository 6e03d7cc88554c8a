"""Cleaning and encoding a text corpus for training, stage by stage.

Each stage takes what the one before it kept and is written before the next begins, so a stage that fails
is repeated from finished files. All but the last return the columns of ``documents``; the last one returns
token ids in place of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campuslake.llm import bpe, decontamination, pii, queries, simhash, toxicity
from campuslake.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents scored as toxic."""
    labels = queries.table(spark, sf_dir, "labels")
    machine = toxicity.fit(docs, labels.where(~queries.held_out(labels["doc_id"])))
    return toxicity.score_toxicity(docs, machine, score="__score", evidence="__evidence").where("__score < 0.3").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints link up."""
    return simhash.keep_one(docs, words=4, distance=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents with passages of the benchmark."""
    return decontamination.drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of personal data in its place."""
    return pii.redact(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the texts that remain, packed as little-endian 32-bit integers."""
    return bpe.encode(docs, queries.tokenizer("byte_bpe_50k.json")).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
