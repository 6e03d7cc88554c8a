"""What the ready-made queries return, against plain versions over a small folder of odd documents."""

import hashlib
import random

import pytest
from tokenizers import Tokenizer

from campuslake.llm import queries
from tests.llm.test_decontamination import plain as plain_contamination
from tests.llm.test_native import PATTERNS, plain_measures, plain_spans
from tests.llm.test_simhash import plain_components, plain_fingerprint


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def items():
    rng = random.Random(2)
    return [(i, " ".join(rng.choices([f"q{k}" for k in range(200)], k=n))) for i, n in enumerate([14, 30, 3, 12])] + [(9, None)]


@pytest.fixture(scope="module")
def texts(items):
    rng = random.Random(1)
    # made up for the test: addresses and numbers of no one
    pieces = ["word", "Été", "a.b@c.example.org", "10.2.3.4", "4111 1111 1111 1111", "+1 (487) 555-7209", "$$", "\n", "😀", "\t", items[0][1], items[2][1]]
    made = [" ".join(rng.choices(pieces + [f"w{k}" for k in range(60)], k=rng.randint(0, 90))) for _ in range(150)]
    return made + made[:10] + [None, "", " \n", "same line\n" * 60]


@pytest.fixture(scope="module")
def root(spark, texts, items, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, t, "en", "web", None) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def rows(frame, *names):
    return {r.doc_id: tuple(r[n] for n in names) for r in frame.collect()}


def test_encoded_documents(spark, root, texts):
    library = Tokenizer.from_file(queries.tokenizer("byte_bpe_50k.json"))
    found = rows(queries.encoded_documents(spark, root), "n_tokens", "ids_sha256", "decoded_sha256")
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i] == (len(ids), sha(b"".join(n.to_bytes(4, "little") for n in ids)), sha(library.decode(ids, skip_special_tokens=False)))


def test_document_token_counts(spark, root, texts):
    library = Tokenizer.from_file(queries.tokenizer("word_bpe_49k.json"))
    found = rows(queries.document_token_counts(spark, root), "n_bytes", "n_tokens", "over_limit")
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert found[i] == (len((text or "").encode()), n, n > 2048)


def test_document_quality_rules(spark, root, texts):
    found = rows(queries.document_quality_rules(spark, root), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    for i, text in enumerate(texts):
        measures = plain_measures(text)
        failed = measures[0] < 20 or 100 * measures[4] > 30 * measures[0]
        assert found[i][:6] == (*measures, failed) and not (failed and found[i][6])
    assert {kept for *_, kept in found.values()} == {True, False}


def test_document_near_duplicates(spark, root, texts):
    prints = [plain_fingerprint(t) for t in texts]
    expected = {i: (f"{p & (1 << 64) - 1:016x}", c) for i, (p, c) in enumerate(zip(prints, plain_components(prints, 4)))}
    assert rows(queries.document_near_duplicates(spark, root), "fingerprint", "component_id") == expected


def test_document_contamination(spark, root, texts, items):
    found = rows(queries.document_contamination(spark, root), "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    for i, text in enumerate(texts):
        words, hit, held = plain_contamination(text, items)
        assert found[i] == (words, hit, len(held), sha(",".join(map(str, held))), hit > 0)


def test_document_personal_data(spark, root, texts):
    found = rows(queries.document_personal_data(spark, root), "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")
    for i, text in enumerate(texts):
        spans = plain_spans(text)
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert found[i][:5] == (*(sum(s[0] == k for s in spans) for k in PATTERNS), sha(listed))
        assert set(filter(None, listed.split(","))) <= set(found[i][5].split(","))


def test_sharded_documents(spark, root, texts):
    found = queries.sharded_documents(spark, root).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    assert {(r.law, r.grown_shard) for r in found} == {("bytes", None)}
    assert all(r["size"] == len((texts[r.doc_id] or "").encode()) + 8 and 0 <= r.shard < 24 for r in found)
