"""Fill-in-middle examples against a plain cut, and their exact return."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from campuslake.llm import infilling, queries


def plain(key, text):
    """Output, form, lines, code points of prefix and middle."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    drawn = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, _, h4 = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text):
        return text, "plain", len(lines), None, None
    low, high = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if h4 % 100 < 50:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(lines), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(lines), len(prefix), len(middle)


def texts():
    rng = random.Random(4)
    pieces = ["\n", "\n", "é", "😀", "word ", "<P", "<", ">", "<S", "M>", "\r\n", ":"]
    made = ["".join(rng.choices(pieces, k=rng.randint(0, 60))) for _ in range(800)]
    return made + [None, "", "\n", "no end", "<M>", "line\n" * 40_000, "x" * 100_000]


def test_examples_equal_a_plain_cut_and_return_the_text(spark, tmp_path):
    rows = list(enumerate(texts())) + [(None, "a\nb\nc"), (5, "a\nb"), (5, "a\nb")]
    docs = spark.createDataFrame([(k, t, 0) for k, t in rows], "doc_id long, text string, FIM_form int")
    made = infilling.fill_in_middle(docs)
    assert len(made.columns) == 7
    found = made.withColumn("restored", infilling.restore(F.col("fim_text"), F.col("fim_form"))).collect()
    key = lambda r: (str(r[0]), r[1] or "")
    assert len(found) == len(rows)
    for row, (k, text) in zip(sorted(found, key=key), sorted(rows, key=key)):
        assert (row.fim_text, row.fim_form, row.n_units, row.prefix_chars, row.middle_chars) == plain(k, text)
        assert row.restored == (text or "")
    assert {r.fim_form for r in found} == {"plain", "psm", "spm"}
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    listed = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output_sha256, r.restored_sha256) for r in queries.document_infilling(spark, str(tmp_path)).collect()]
    expected = []
    for k, text in rows:
        output, form, n, prefix, middle = plain(k, text)
        expected.append((k, n, form, prefix, middle, sha(output), sha(text or "")))
    assert sorted(listed, key=str) == sorted(expected, key=str)


def test_skip_list_reaches_every_boundary():
    rng = random.Random(5)
    for n in (0, 1, 15, 16, 17, 256, 257, 5000):
        widths = [rng.randint(1, 9) for _ in range(n)]
        places = infilling.SkipList(widths)
        total = 0
        for rank in range(n + 1):
            assert places.offset(rank) == total
            total += widths[rank] if rank < n else 0


def test_share_of_plain_texts_and_empty_table(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    layout = infilling.Layout(rate=30, suffix_first=100)
    forms = {r.fim_form: r["count"] for r in infilling.fill_in_middle(docs, layout).groupBy("fim_form").count().collect()}
    assert set(forms) == {"plain", "spm"} and 500 < forms["spm"] < 700
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0
