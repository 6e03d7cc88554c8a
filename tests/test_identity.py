"""Identity clusters against a brute-force union-find over the same contacts."""

import re

from campuslake.plans.identity import contact_identity_clusters, contact_identity_clusters_job


def _union_find(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for v, _, _ in rows:
        parent[v] = v
    first = {}
    for v, email, amo in rows:
        keys = []
        if email is not None:
            e = re.sub(r"^\s+|\s+$", "", email).lower()
            if e:
                keys.append("e:" + e)
        if amo is not None:
            keys.append(f"a:{amo}")
        for k in keys:
            if k in first:
                a, b = find(first[k]), find(v)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first[k] = v
    comp = {v: find(v) for v in parent}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {v: (c, sizes[c]) for v, c in comp.items()}


def test_chains_join_clusters(spark):
    # made-up contacts: 1-2 share an email (case and blanks differ), 2-3 share an old-CRM id
    rows = [(1, " A@x.test", None), (2, "a@X.test  ", 77), (3, None, 77), (4, "", None), (5, None, None)]
    df = spark.createDataFrame(rows, "VId long, email string, amo_id long")
    got = {r["VId"]: (r["cluster_id"], r["cluster_size"]) for r in contact_identity_clusters(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1)}


def test_matches_union_find(spark, root, odd_root):
    for r in (root, odd_root):
        rows = [tuple(x) for x in spark.read.parquet(f"{r}/crm_contacts.parquet").select("VId", "email", "amo_id").collect()]
        expected = _union_find(rows)
        got = {x["VId"]: (x["cluster_id"], x["cluster_size"]) for x in contact_identity_clusters_job(spark, r).collect()}
        assert got == expected


def test_long_chain_joins_into_one_cluster(spark):
    # made-up chain of 24 contacts: neighbours share an email or an old-CRM id, alternately, ids shuffled
    n = 24
    order = [(i * 7) % n for i in range(n)]
    rows = [(vid + 1, f"e{pos // 2}@x.test", (pos + 1) // 2 + 10_000) for pos, vid in enumerate(order)]
    df = spark.createDataFrame(rows, "VId long, email string, amo_id long")
    got = {r["VId"]: (r["cluster_id"], r["cluster_size"]) for r in contact_identity_clusters(df).collect()}
    assert got == _union_find(rows)
    assert set(got.values()) == {(1, n)}
