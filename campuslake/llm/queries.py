"""Ready-made runs of the training-data operators over the tables of a folder.

Each takes the session and a folder with ``<table>.parquet`` and covers the whole ``documents`` table.
Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.llm import bpe, decontamination, html_text, infilling, merkle, pii, quality_model, quality_rules, sharding, simhash, token_counts, toxicity

WINDOW = 2048
BASE_KINDS = ("email", "ip", "card", "phone")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(key: Column) -> Column:
    """A quarter of the keys, by checksum, whose labels no model may learn from."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as counts and checksums."""
    path = tokenizer("byte_bpe_50k.json")
    ids = bpe.encode(table(spark, root, "documents").select("doc_id", "text"), path).drop("text")
    return bpe.decode(ids, path).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """24 shards of nearly equal bytes."""
    placed = sharding.shard(table(spark, root, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out quarter."""
    docs, labels = table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "labels")
    machine = toxicity.fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return toxicity.score_toxicity(docs, machine).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return quality_rules.ledger(quality_rules.measure(docs)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", (~quality_rules.passes("base")).alias("base_failed"),
        quality_rules.passes("v1").alias("kept"), "failures")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(table(spark, root, "documents"), words=4, distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document and whether it exceeds a context window."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer("word_bpe_49k.json")).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > WINDOW).alias("over_limit"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie inside benchmark passages, and the items they come from."""
    found = decontamination.contamination(table(spark, root, "documents"), table(spark, root, "benchmark"), carry=["doc_id"])
    items = F.array_join(F.transform("items", lambda i: i.cast("string")), ",")
    return found.select("doc_id", "n_words", F.col("n_hit").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(items.cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out quarter."""
    docs, labels = table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "labels")
    machine = quality_model.fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return quality_model.score_quality(docs, machine).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.find_personal_data(table(spark, root, "documents").select("doc_id", "text")).drop("text")
    base = F.filter("pii_spans", lambda s: s["kind"].isin(*BASE_KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("pii_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(k) for k in BASE_KINDS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("pii_spans")).alias("spans"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(table(spark, root, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in the Merkle manifest, checked against texts of which half have lost their line feeds."""
    docs = table(spark, root, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    now = merkle.leaf_digest(*(F.col(c) for c in fields[:-1]), changed)
    proofs = merkle.prove(merkle.build(docs.withColumn("leaf_now", now), fields, carry=["leaf_now"]))
    folded = proofs.withColumn("folded_root", merkle.fold(F.col("leaf_now"), F.col("path")))
    return folded.select("doc_id", "leaf", "subroot", "root", merkle.digest(F.flatten("path.siblings")).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def document_infilling(spark: SparkSession, root: str) -> DataFrame:
    """Fill-in-middle example of every document and the text restored from it, as checksums."""
    made = infilling.fill_in_middle(table(spark, root, "documents").select("doc_id", "text"))
    sha = lambda c: F.sha2(c.cast("binary"), 256)
    return made.select("doc_id", F.col("n_units").alias("n"), F.col("fim_form").alias("form"), "prefix_chars", "middle_chars", sha(F.col("fim_text")).alias("output_sha256"),
                       sha(infilling.restore(F.col("fim_text"), F.col("fim_form"))).alias("restored_sha256"))
