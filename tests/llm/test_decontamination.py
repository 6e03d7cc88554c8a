import random
import re

from campuslake.llm.decontamination import contamination, drop_contaminated


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(text, items, n=10):
    w, hit, found = words(text), set(), set()
    for item, t in items:
        v = words(t)
        for window in {tuple(v[i:i + n]) for i in range(max(1, len(v) - n + 1))} if v else ():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(item)
    return len(w), len(hit), sorted(found, key=str)


def test_equals_a_search_for_every_window(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(30)] + ["Été", "x-y", "A", "b\x7fc"]
    make = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, make(rng.choice([1, 2, 3, 7, 10, 11, 25, 40]))) for i in range(25)] + [(100, None), (101, " .. "), (102, make(30))]
    items += [(103, items[-1][1]), items[3]]
    docs = []
    for i in range(120):
        parts = [make(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 3)):
            source = rng.choice(items)[1] or ""
            cut = source.split(" ")[rng.randint(0, 3):]
            parts += [" ".join(cut).upper() if rng.random() < 0.3 else " ".join(cut), make(rng.randint(0, 20))]
        docs.append((i, " ".join(parts), "clash"))
    docs += [(7, docs[7][1], "clash"), (None, items[12][1], "clash"), (500, None, "clash"), (501, "", "clash"), (502, make(20_000), "clash")]
    for chosen in (items, [x for x in items if len(words(x[1])) >= 7]):
        frame = spark.createDataFrame(docs, "doc_id long, text string, n_hit string")
        bench = spark.createDataFrame(chosen, "item_id long, text string")
        got = sorted((r.doc_id or -1, r.n_words, r.n_hit, r["items"]) for r in contamination(frame, bench, carry=["doc_id"]).collect())
        assert got == sorted((i or -1, *plain(t, chosen)) for i, t, _ in docs)
    clean = drop_contaminated(frame, bench)
    assert clean.columns == frame.columns
    assert sorted(r.doc_id or -1 for r in clean.collect()) == [i for i, _, n, _ in got if n == 0]


def test_empty_tables(spark):
    docs, bench = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert [tuple(r) for r in contamination(docs, bench.limit(0), carry=["doc_id"]).collect()] == [(1, 2, 0, [])]
    assert contamination(docs.limit(0), bench).count() == 0
