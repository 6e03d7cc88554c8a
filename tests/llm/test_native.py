"""Operators built from column expressions, against plain Python."""

import random
import re
import zlib
from collections import Counter

from campuslake.llm import pii, quality_rules
from campuslake.llm.sharding import shard

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m.group().split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                out.append((kind, m.start(), m.end()))
    return out


def test_personal_data_equals_plain_patterns(spark):
    rng = random.Random(6)
    # made up for the test: addresses and numbers of no one
    pieces = ["a.b@c.example.org", "x@y", "@", ".", "a@b.c_d@e.f", "10.2.3.4", "300.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (487) 555-7209",
              "+4", "é", "😀", " ", " ", "\n", "12", "-", "9" * 30, "a" * 40, "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "4222222222222", "+", "..", "1.1.1.1"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 14))) for _ in range(1500)] + [None, "", "7" * 50_000, "ab." * 20_000 + "@", "1 " * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.begin, s.end) for s in r.pii_spans] for r in pii.find_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        assert [s for s in got[i] if s[0] in PATTERNS] == plain_spans(text), text[:200]
    assert any(s[0] == "iban" for spans in got.values() for s in spans)
    clean = {r.doc_id: r.text for r in pii.redact(docs).collect()}
    for i, text in enumerate(texts):
        expected, at = "", 0
        for begin, end, kind in sorted((b, e, k) for k, b, e in got[i]):
            expected += text[at:begin] + f"<{kind}>" if begin >= at else ""
            at = max(at, end)
        assert clean[i] == (text if text is None else expected + text[at:])


def test_account_numbers_end_before_the_next_word(spark):
    # example numbers that banks print in their guides, of no one
    numbers = ["BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "PL61 1090 1014 0000 0712 1981 2874", "SE45 5000 0000 0583 9825 7466",
               "DE89 3704 0044 0532 0130 00", "FR14 2004 1010 0505 0001 3M02 606", "NO93 8601 1117 947", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]
    numbers += [n.replace(" ", "") for n in numbers]
    after = ["", " EUR 250", " 2500 EUR", " A", ", ok", " BE68 5390 0754 7034"]
    texts = [f"PAY {n}{a}" for n in numbers for a in after]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in pii.redact(docs, kinds=[k for k in pii.KINDS if k.name == "iban"]).collect()}
    assert [clean[i] for i in range(len(texts))] == [f"PAY <iban>{a if 'BE68' not in a else ' <iban>'}" for _ in numbers for a in after]


def plain_measures(text):
    space = " \t\n\x0b\x0c\r"
    split = lambda t: [w for w in re.split(f"[{space}]+", t) if w]
    words = split(text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often, lines = Counter(windows), [x for x in (text or "").split("\n") if split(x)]
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(inside)


def test_measurements_bits_and_ablations(spark):
    rng = random.Random(8)
    texts = [None, "", " \n\t", "a b c d e f g h", "a b c d e f g h a b c d e f g h", "x " * 5000, "é 😀|#\n" * 9]
    for _ in range(150):
        lines = [" ".join(rng.choices(["a", "b#", "çé", "D", "e\x0b", "$$"] if rng.random() < 0.5 else [f"w{i}" for i in range(90)], k=rng.randint(0, 25))) for _ in range(4)]
        texts.append("\n".join(rng.choices(lines, k=rng.randint(1, 9))))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    ledger = quality_rules.ledger(quality_rules.measure(docs)).cache()
    got = {r.doc_id: r for r in ledger.collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(text), text
        assert bool(r.failures & 1) == (r.n_words < 20)
    table = {r.rule: (r.failed, r.failed_only) for r in quality_rules.ablations(ledger, "v1").collect()}
    for bit, rule in enumerate(quality_rules.RULES):
        assert table[rule] == (sum(r.failures >> bit & 1 for r in got.values()), sum(r.failures == 1 << bit for r in got.values()))


def test_few_distinct_words_fail_at_every_length(spark):
    rng = random.Random(9)
    sizes = [1999, 2000, 2001, 3999, 4000, 9000]
    poor = [" ".join(rng.choices([f"w{i}" for i in range(300)], k=n)) for n in sizes]
    rich = [" ".join(rng.choices([f"w{i}" for i in range(600)], k=n)) for n in sizes]
    docs = spark.createDataFrame(list(enumerate(poor + rich)), "doc_id long, text string")
    bit = quality_rules.mask(["few_distinct_words"])
    got = {r.doc_id: bool(r.failures & bit) for r in quality_rules.ledger(quality_rules.measure(docs)).collect()}
    assert [got[i] for i in range(len(got))] == [True] * len(poor) + [False] * len(rich)


def test_shards_are_even_whole_and_gapless(spark):
    rng = random.Random(10)
    texts = ["copied text"] * 700 + [None, ""] + ["é" * rng.randint(0, 300) + str(i) for i in range(1300)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(5, "copied text"), (None, "no key")], "doc_id long, text string")
    rows = shard(docs, 24, ranges=48, sample=500).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in docs.collect())
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r["size"]
    assert set(sizes) == set(range(24)) and max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in rows)
    for s in range(24):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))
    assert shard(docs.limit(0), 24).count() == 0
