import random

import numpy as np
from xxhash import xxh64_intdigest

from campuslake.llm.simhash import fingerprint, keep_one, links, near_duplicates, spanning_links


def plain_fingerprint(text, n=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def plain_components(prints, distance):
    label = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if ((a ^ prints[j]) & (1 << 64) - 1).bit_count() <= distance:
                x, y = label[i], label[j]
                label = [min(x, y) if k in (x, y) else k for k in label]
    return label


def family(rng, n):
    """Fingerprints of which many are a few bits apart."""
    out = [rng.getrandbits(64) for _ in range(n // 4)]
    while len(out) < n:
        out.append(rng.choice(out) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))))
    return out


def test_fingerprint_equals_its_definition():
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "One two  Three", "É é\x85 à"] + [" ".join(rng.choices(["a", "B", "çé", "dog\n", "x"], k=rng.randint(1, 60))) for _ in range(60)]
    assert [fingerprint(t, 4) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_spanning_links_connect_what_all_pairs_connect():
    rng = random.Random(5)
    prints = family(rng, 500)
    pairs = spanning_links(np.array(prints, np.uint64), 4)
    label = list(range(len(prints)))
    for i, j in pairs.tolist():
        assert (prints[i] ^ prints[j]).bit_count() <= 4
        x, y = label[i], label[j]
        label = [min(x, y) if k in (x, y) else k for k in label]
    assert label == plain_components(prints, 4)
    assert len(pairs) < len(prints)


def test_components_by_index_equal_brute_force(spark):
    rng = random.Random(7)
    base = [" ".join(rng.choices([f"w{k}" for k in range(500)], k=80)) for _ in range(40)]
    texts = [None, "", "  ", "short one", "short one"] + base
    for _ in range(80):
        words = rng.choice(base).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: (r.fingerprint, r.component) for r in near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i][0] for i in range(len(texts))] == prints
    assert [got[i][1] for i in range(len(texts))] == plain_components(prints, 4)
    kept = keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in got.values()})


def test_nodes_dealt_out_in_chunks_lose_no_link(spark):
    rng = random.Random(9)
    prints = sorted({x - (1 << 64) if x >> 63 else x for x in family(rng, 400)})
    frame = spark.createDataFrame([(x,) for x in prints], "fingerprint long")
    found = links(frame, 4, chunk=5).collect()
    place = {x: i for i, x in enumerate(prints)}
    label = list(range(len(prints)))
    for a, b in found:
        x, y = label[place[a]], label[place[b]]
        label = [min(x, y) if k in (x, y) else k for k in label]
    assert label == plain_components(prints, 4)


def test_repeated_keyless_and_missing_rows(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (None, "f g"), (4, None)], schema)
    assert sorted((r.doc_id or 0, r.component or 0) for r in near_duplicates(docs).collect()) == [(0, 0), (0, 1), (1, 1), (1, 1), (4, 4)]
    assert sorted((r.doc_id or 0, r.text or "") for r in keep_one(docs).collect()) == [(0, "f g"), (1, "a b c d e"), (4, "")]
    assert near_duplicates(spark.createDataFrame([], schema)).count() == keep_one(spark.createDataFrame([], schema)).count() == 0
