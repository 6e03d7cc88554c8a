"""Each stage of the corpus pipeline on odd rows, and all of them in a row."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def prose(rng, n=60):
    return " ".join("".join(rng.choices("aeioustrnlm", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents: clean ones from 0, toxic ones from 400, a benchmark leak at 500, personal data at 501, copies at 502 and 503."""
    rng = random.Random(6)
    clean = [(i, prose(rng), "en", "web", None) for i in range(300)]
    toxic = [(400 + i, f"{prose(rng, 30)} {rng.choice(['idiot', 'stupid', 'pathetic'])} {prose(rng, 30)}", "en", "web", None) for i in range(60)]
    passage = prose(rng, 20)
    special = [(500, f"{prose(rng)} {passage} {prose(rng)}", None, None, None), (501, f"{prose(rng)} write to a.b@c.example.org", "en", "web", 5),
               (502, clean[7][1], "en", "copy", None), (503, clean[7][1].upper(), "en", "copy", None), (504, None, None, None, None), (505, "", None, None, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(clean + toxic + special, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(400 <= i < 460)) for i, *_ in clean + toxic], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_take_effect_and_keep_clean_documents(spark, tables):
    result = corpus_pipeline.run(spark, tables)
    kept = {r.doc_id for r in result.collect()}
    assert {i for i in range(300)} <= kept
    assert not kept & {*range(400, 460), 500, 502, 503}
    assert 501 in kept and len(kept & {504, 505}) == 1  # texts without words are copies of one another
    assert "token_ids" in result.columns and "text" not in result.columns


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_rows_and_empty_tables(spark, tables, name, stage):
    rows = [(None, "a b c", None, None, None), (1, None, None, None, None), (2, "", "en", "web", 0), (3, "one two three four five", "en", "web", 1)]
    docs = spark.createDataFrame(rows + [rows[3]], SCHEMA)
    out = stage(spark, docs, tables)
    last = name == corpus_pipeline.STAGES[-1][0]
    assert last or out.columns == COLUMNS
    ids = sorted((r.doc_id or 0 for r in out.collect()))
    assert ids == ([0, 1, 3] if name == "near_duplicates" else [0, 1, 2, 3, 3])
    assert stage(spark, docs.limit(0), tables).count() == 0
