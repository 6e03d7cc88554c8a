"""Merkle manifests and proofs against a plain tree."""

import hashlib
import random
import zlib

import pytest

from campuslake.llm import merkle, queries

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return sha(*("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS))


def plain_tree(leaves):
    """Root and, for each leaf, the siblings from it upwards with its place among them."""
    paths, under = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [leaves[i:i + 3] for i in range(0, len(leaves), 3)]
        for i, members in enumerate(under):
            run, at = runs[i // 3], i % 3
            for m in members:
                paths[m].append((run[:at] + run[at + 1:], at))
        leaves = [sha(*run) for run in runs]
        under = [sum(under[i:i + 3], []) for i in range(0, len(under), 3)]
    return leaves[0], paths


def plain_proofs(rows):
    """Key to (leaf, subroot, root, path), for rows with different keys."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"])):
        groups.setdefault(row["source"], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([plain_leaf(r) for r in groups[s]]) for s in order}
    root, tops = plain_tree([trees[s][0] for s in order])
    return {r["doc_id"]: (plain_leaf(r), trees[s][0], root, path + top)
            for s, top in zip(order, tops) for r, path in zip(groups[s], trees[s][1])}


def documents(sizes, seed=1):
    rng = random.Random(seed)
    keys = iter(rng.sample(range(10 ** 6), sum(sizes.values())))
    texts = [None, "", "é\n😀", "a\n\nb\n", "plain"]
    rows = [dict(doc_id=next(keys), source=s, lang=rng.choice([None, "en"]), n_chars=rng.choice([None, 7]), text=rng.choice(texts)) for s, n in sizes.items() for _ in range(n)]
    rows[0]["doc_id"] = None
    rng.shuffle(rows)
    return rows


# one above a power of three, one more than a record holds, a single row, and no source
@pytest.mark.parametrize("sizes", [{"web": 28, "": 1, None: 5, "Zé": 3, "z": 2}, {"web": 730, "a": 1, "b": 4}, {"only": 1}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = documents(sizes)
    docs = spark.createDataFrame([tuple(r[f] for f in FIELDS) for r in rows], "doc_id long, source string, lang string, n_chars long, text string")
    found = merkle.prove(merkle.build(docs, FIELDS)).withColumn("folded", merkle.fold(merkle.F.col("leaf"), merkle.F.col("path"))).collect()
    expected = plain_proofs(rows)
    assert len(found) == len(rows)
    for r in found:
        assert (r.leaf, r.subroot, r.root, [(s.siblings, s["at"]) for s in r.path]) == expected[r.doc_id]
        assert r.folded == r.root


def test_document_query_tells_changed_texts(spark, tmp_path):
    rows = documents({"web": 40, "forum": 11}, seed=2)
    rows[3]["doc_id"] = 77
    spark.createDataFrame([tuple(r[f] for f in FIELDS) for r in rows], "doc_id long, source string, lang string, n_chars long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    expected, by_key = plain_proofs(rows), {r["doc_id"]: r for r in rows}
    found = queries.document_proofs(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} == set(by_key) and len(found) == len(rows)
    for r in found:
        leaf, subroot, root, path = expected[r.doc_id]
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf, subroot, root, sha(*(s for siblings, _ in path for s in siblings)))
        text = by_key[r.doc_id]["text"]
        changed = r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 2 == 0 and "\n" in (text or "")
        node = plain_leaf(by_key[r.doc_id] | {"text": text.replace("\n", "")}) if changed else leaf
        for siblings, at in path:
            node = sha(*siblings[:at], node, *siblings[at:])
        assert r.folded_root == node and r.verified == (not changed)


def test_odd_tables_have_proofs(spark):
    schema = "doc_id long, source string, text string, root string, at int"
    empty = spark.createDataFrame([], schema)
    assert merkle.prove(merkle.build(empty, ["doc_id", "text"])).count() == 0
    repeated = spark.createDataFrame([(1, "s", "x", "r", 0)] * 800 + [(None, None, None, None, None)] * 2, schema)
    found = merkle.prove(merkle.build(repeated, ["doc_id", "text"], carry=["root", "at"]))
    assert found.columns == ["doc_id", "at", "leaf", "subroot", "root", "path"]
    assert found.where(merkle.fold(merkle.F.col("leaf"), merkle.F.col("path")) == merkle.F.col("root")).count() == 802
