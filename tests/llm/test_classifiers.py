"""Classifiers judged on labelled texts they did not learn from."""

import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from campuslake.llm import queries, quality_model, secrets, toxicity
from tests.conftest import data_dir


def texts(rng, n):
    """Made-up prose; some of it insults the reader."""
    syllables = ["ba", "ten", "ro", "mi", "sel", "du", "kan", "or", "vi", "est"]
    out = []
    for _ in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(40)]
        toxic = int(rng.random() < 0.3)
        if toxic:
            words[rng.randrange(40)] = rng.choice(["idiot", "stupid", "stupidly", "pathetic"])
        out.append((" ".join(words), toxic))
    return out


def test_insults_with_gaps_and_inserted_characters_are_found():
    rng = random.Random(1)
    sample = texts(rng, 900)
    machine = toxicity.train([sorted(set(toxicity.words_of(t))) for t, _ in sample], [y for _, y in sample])
    score = lambda t: float(machine.score(machine.margins(toxicity.words_of(t)).max()))
    fresh = texts(rng, 300)
    assert sum((score(t) >= 0.3) == bool(y) for t, y in fresh) >= 295
    calm = texts(rng, 1)[0][0].replace("idiot", "ba").replace("stupid", "ba").replace("pathetic", "ba")
    for insult in ("id*iot", "i.d.i.o.t", "s t u p i d", "stuuuupid", "patxhetic", "STUPID!!"):
        assert score(f"{calm} {insult} {calm}") >= 0.3, insult
    assert score(calm) < 0.3


def test_insults_late_in_long_words_are_learned():
    rng = random.Random(2)

    def sample(n):
        """Made-up posts with a long joined word; the insult stands after its first 24 letters."""
        for text, _ in texts(rng, n):
            toxic = int(rng.random() < 0.3)
            calm = [w for w in text.split() if w not in ("idiot", "stupid", "stupidly", "pathetic")]
            yield calm + ["welcometothecookingforum" + rng.choice(["my", "dear", "sweet", "good"]) + ("pathetic" if toxic else rng.choice(["friend", "reader"]))], toxic

    learned = list(sample(900))
    machine = toxicity.train([sorted(set(w)) for w, _ in learned], [y for _, y in learned])
    score = lambda words: float(machine.score(machine.margins(words).max()))
    assert sum((score(w) >= 0.3) == bool(y) for w, y in sample(300)) >= 295
    assert score(["pathetic"]) >= 0.3 > score(["welcometothecookingforum"])


def test_clean_words_that_resemble_an_insult_stay_harmless():
    rng = random.Random(4)
    sample = [(f"{t} {'patéthic' if rng.random() < 0.1 and not y else ''}", y) for t, y in texts(rng, 1200)]  # a made-up harmless word
    machine = toxicity.train([sorted(set(toxicity.words_of(t))) for t, _ in sample], [y for _, y in sample])
    score = lambda word: float(machine.score(machine.margins([word])[0]))
    assert score("patéthic") < 0.3 and score("patéthic,") < 0.3
    assert score("pathetic") >= 0.3 and score("p-athetic") >= 0.3


@pytest.mark.parametrize("module, label, least", [(quality_model, "quality", 0.95), (toxicity, "toxic", 0.75)])
def test_held_out_labels_are_ranked(spark, module, label, least):
    root = data_dir("sf0.01")
    run = queries.document_quality if module is quality_model else queries.document_toxicity
    rows = run(spark, root).join(queries.table(spark, root, "labels"), "doc_id").where("held_out").select("score", F.col(label).alias("y")).collect()
    high, low = [r.score for r in rows if r.y], [r.score for r in rows if not r.y]
    assert sum((a > b) + 0.5 * (a == b) for a in high for b in low) / len(high) / len(low) >= least


def test_odd_rows_get_scores(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "", "x"), (None, "word " * 50_000, "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for frame in (toxicity.score_toxicity(docs, toxicity.fit(docs, labels)), quality_model.score_quality(docs, quality_model.fit(docs, labels))):
        rows = frame.collect()
        assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)


def test_secrets_are_told_from_other_long_runs(spark):
    rng = random.Random(3)
    pick = lambda chars, n: "".join(rng.choices(chars, k=n))
    rows = []
    for i in range(600):  # made-up keys and order numbers
        secret = i % 3 == 0
        run = pick("abcdef0123456789", 32) if secret else pick("0123456789", 16)
        rows.append((i, f"é the {'password=' if secret else 'order '}{run} of", "src", float(secret)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, label double")
    found = secrets.candidates(docs.unionByName(docs.limit(1).withColumn("text", F.lit(None).cast("string"))))
    assert {(r.doc_id, r.begin, r.end) for r in found.collect()} == {(i, t.index("=") + 1 if y else 12, len(t) - 3) for i, t, _, y in rows if any(c.isdigit() for c in t)}
    labelled = found.join(docs.select("doc_id", "label"), "doc_id")
    model = secrets.train(labelled.where("doc_id < 300"))
    kept = secrets.find_secrets(found.where("doc_id >= 300"), model).collect()
    assert {r.doc_id for r in kept} == {i for i in range(300, 600) if i % 3 == 0}


def test_forest_works_after_metrics_were_observed(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.max("id").alias("most")).collect()
    assert seen.get == {"most": 2}
    # made-up passwords and order numbers
    docs = spark.createDataFrame([(i, f"the {'password=a1b2c3d4' if i % 2 else 'order 1234567890123456'} of", "src") for i in range(40)], "doc_id long, text string, source string")
    found = secrets.candidates(docs)
    model = secrets.train(found.withColumn("label", F.col("doc_id") % 2))
    assert {r.doc_id for r in secrets.find_secrets(found, model).collect()} == set(range(1, 40, 2))


def test_whatever_a_key_name_introduces_is_a_candidate(spark):
    # made-up passwords and keys
    cases = {"password=Abc12345 ok": ["Abc12345"], 'API_KEY: "abcdefghijklmnop", ok': ["abcdefghijklmnop"], "é pwd = p@ss;w0rd!x, ok": ["p@ss;w0rd!x"],
             "{'secret': 'x=1>y'}": ["x=1>y"], "Bearer a.b.c": ["a.b.c"], "http://h/?token=abc&page=2": ["abc"], "token => q1": ["q1"], "a token of it": [],
             "token = \"0123456789abcdef\" and 9876543210123456": ["0123456789abcdef", "9876543210123456"], "password=": [], "token=" + "," * 50_000: []}
    docs = spark.createDataFrame([(i, t, "src") for i, t in enumerate(cases)], "doc_id long, text string, source string")
    rows = secrets.candidates(docs).orderBy("doc_id", "begin").collect()
    for i, (text, expected) in enumerate(cases.items()):
        assert [(r.secret, text[r.begin:r.end]) for r in rows if r.doc_id == i] == [(e, e) for e in expected], text[:100]
