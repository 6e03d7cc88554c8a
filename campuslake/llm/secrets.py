"""Secrets in texts: a pattern proposes candidates, a random forest takes out the false ones.

The forest sees the candidate's length, how often neighbouring characters change kind, how much of it
common words cover, the source it lies in, the words before it and whether they name a key. It learns from labelled findings,
so hashes, ids and short passwords are told apart as far as the findings hold such cases.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslake.llm.spans import match_begins
from campuslake.operators.models import stored_model

KEY_NAME = r"(?i:password|passwd|passphrase|passwort|pwd|secret|token|credentials?|(?:api|access|account|auth|private|secret|signing|encryption)[ _-]?key)"
# what stands between a key name and its value; the lengths are bounded, as places to look back at must be
BETWEEN = r"[\"']?[\x20\t]{0,3}[:=]{1,2}>?[\x20\t]{0,3}[\"']?"
INTRODUCED = rf"(?:(?<=[:=]>?[\x20\t]{{0,3}}[\"']?)(?<={KEY_NAME}{BETWEEN})|(?<=(?i:bearer)[\x20\t][\"']?))"
# up to the closing quote, the next parameter of a link, or the blank, without punctuation before it
VALUE = r"(?![\"']|(?<=[:=])[=>])(?:(?<=[\"'])[^\s\"']++|(?<=[?&][A-Za-z_-]{1,20}=)[^\s\"'&#]++|(?<![\"'])\S*[^\s\"',;.)\]}>])"
# whatever a key name introduces, any run of key characters with letters and digits, and long numbers
RUN = r"(?<![A-Za-z0-9+/_-])(?:(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]++|(?=[+/_-]*+[0-9])[0-9+/_-]{12,}+)"
CANDIDATE = rf"(?<=[:=>\x20\t\"']){INTRODUCED}{VALUE}|{RUN}"
BEFORE = 40
DICTIONARY = ["the", "and", "for", "that", "with", "from", "this", "test", "example", "sample", "page", "file", "data", "version", "image",
              "der", "die", "und", "que", "les", "des", "para", "con", "por"]
NUMBERS = ["length", "changes", "digits", "capitals", "covered", "named"]
NAMES = ["path", "word_1", "word_2"]


def _share(found: Column, pattern: str) -> Column:
    return F.lit(1.0) - F.length(F.regexp_replace(found, pattern, "")) / F.length(found)


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source", dictionary: list[str] = DICTIONARY) -> DataFrame:
    """One row for each candidate: ``key``, ``begin`` and ``end`` in code points, ``secret`` and the forest's features."""
    rows = docs.select(F.col(key).alias(key), F.coalesce(F.col(text), F.lit("")).alias("__text"), F.coalesce(F.col(path), F.lit("")).alias("path"))
    found = F.regexp_extract_all("__text", F.lit(CANDIDATE), F.lit(0))
    each = (rows.withColumn("__found", found).where(F.size("__found") > 0)
            .withColumn("__m", F.explode(F.arrays_zip(F.col("__found").alias("secret"), match_begins(F.col("__text"), CANDIDATE, F.col("__found")).alias("begin"))))
            .select(key, "path", F.col("__m.secret").alias("secret"), F.col("__m.begin").alias("begin"),
                    F.substring("__text", F.greatest(F.col("__m.begin") - BEFORE, F.lit(0)) + 1, F.least(F.col("__m.begin"), F.lit(BEFORE))).alias("before")))
    words = F.regexp_extract_all(F.lower("before"), F.lit(r"\p{L}+"), F.lit(0))
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace("secret", "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    return each.select(
        key, "begin", (F.col("begin") + F.length("secret")).alias("end"), "secret", "before", "path",
        F.coalesce(F.get(F.reverse(words), F.lit(0)), F.lit("")).alias("word_1"), F.coalesce(F.get(F.reverse(words), F.lit(1)), F.lit("")).alias("word_2"),
        F.length("secret").cast("double").alias("length"), (F.length(kinds) / F.length("secret")).alias("changes"),
        _share(F.col("secret"), "[0-9]").alias("digits"), _share(F.col("secret"), "[A-Z]").alias("capitals"),
        _share(F.lower("secret"), "|".join(dictionary)).alias("covered"),
        F.col("before").rlike(f"{INTRODUCED}$").cast("double").alias("named"))


def train(findings: DataFrame, label: str = "label", rows: int = 20_000, trees: int = 40) -> PipelineModel | None:
    """Forest fitted on at most ``rows`` labelled candidates; None unless some are secrets and some false alarms."""
    sample = (findings.where(F.col(label).isin(0, 1)).orderBy(F.xxhash64("secret", "before"), "begin").limit(rows)
              .withColumn(label, F.col(label).cast("double")))
    if sample.select(label).distinct().count() < 2:
        return None
    forest = Pipeline(stages=[
        FeatureHasher(inputCols=NUMBERS + NAMES, outputCol="features", numFeatures=512),
        RandomForestClassifier(labelCol=label, numTrees=trees, maxDepth=6, seed=1, featureSubsetStrategy="0.3"),
    ])
    return stored_model(findings.sparkSession, forest.fit(sample))


def find_secrets(found: DataFrame, model: PipelineModel | None, least: float = 0.5) -> DataFrame:
    """The candidates that the forest takes for secrets, with their ``score``.

    Texts that are null or empty have no candidates; repeated rows give repeated findings. Without a model, as after training
    on nothing, nothing is confirmed and the result is empty.
    """
    kept = [c for c in found.columns if c not in NUMBERS + NAMES + ["before"]]
    if model is None:
        return found.select(*kept, F.lit(0.0).alias("score")).limit(0)
    scored = model.transform(found).withColumn("score", vector_to_array("probability")[1])
    return scored.where(F.col("score") >= least).select(*kept, "score")
