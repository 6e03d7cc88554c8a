"""Quality rules kept as a ledger: one bit a rule, set once, read by any number of policies.

:func:`measure` takes the measurements of a text, :func:`ledger` evaluates every rule on them and packs
the failures into one integer. A policy is a mask over those bits, so a new version of it, or the count
of texts that each rule alone would drop, needs no text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslake.llm.spans import let

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
STRETCH = 2000  # words among which distinct ones are counted, as their share falls with the length of a text

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_capitals"]


def _repeated_words(words: Column) -> Column:
    """Words inside a run of eight that the text has twice or more, first occurrence included."""
    n = F.size(words)
    runs = F.transform(F.sequence(F.lit(1), n - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(order: Column) -> Column:
            same = lambda x, k: F.coalesce(F.get(order, k)["h"] == x["h"], F.lit(False))
            twice = F.filter(order, lambda x, k: same(x, k + 1) | ((k > 0) & same(x, F.greatest(k - 1, F.lit(0)))))
            at = F.array_sort(F.transform(twice, lambda x: x["i"]))
            return F.aggregate(at, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
                               lambda done, i: F.struct((i + WINDOW).alias("end"), (done["n"] + i + WINDOW - F.greatest(i, done["end"])).alias("n")),
                               lambda done: done["n"])

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(placed, repeated))

    return F.when(n > WINDOW, let(runs, covered)).otherwise(0)


def _distinct_words(words: Column) -> Column:
    """Distinct words of a text, or the sum over its stretches of :data:`STRETCH` words; the last one ends with the text."""
    n = F.size(words)
    begins = F.sequence(F.lit(1), n, F.lit(STRETCH))
    each = lambda total, i: total + F.size(F.array_distinct(F.slice(words, F.least(i, n - (STRETCH - 1)), STRETCH)))
    return F.when(n > STRETCH, F.aggregate(begins, F.lit(0), each)).otherwise(F.size(F.array_distinct(words)))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns :data:`MEASURES` of every whole ``text``; null and blank texts have zeros."""
    whole = F.coalesce(F.col(text), F.lit(""))

    def of_words(words: Column) -> Column:
        lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        joined = F.array_join(words, "")
        return F.struct(
            F.size(words), F.length(joined), F.length(joined) - F.length(F.regexp_replace(joined, "[#*$%&|<>]+", "")),
            let(lines, lambda x: F.struct((F.size(x) - F.size(F.array_distinct(x))).alias("dup"), F.size(x).alias("all"))),
            _repeated_words(words), _distinct_words(words),
            F.length(joined) - F.length(F.regexp_replace(joined, "[A-Z]+", "")))

    found = let(F.array_remove(F.split(whole, SPACE), ""), of_words)
    parts = docs.drop(*MEASURES).withColumn("__m", found)
    names = [f.name for f in parts.schema["__m"].dataType.fields]
    n, chars, symbols, lines, repeat, distinct, capitals = (F.col("__m")[x] for x in names)
    values = [n, chars, symbols, lines["dup"], repeat, lines["all"], distinct, capitals]
    return parts.select("*", *(v.cast("long").alias(m) for m, v in zip(MEASURES, values))).drop("__m")


# name: the condition under which a text fails. The order gives the bits and only ever grows at its end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbol_heavy": "10 * n_symbols > n_words",
    "repeated_lines": "n_lines >= 4 and 100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "few_distinct_words": f"n_words >= 50 and 100 * n_distinct_words < 20 * if(n_words < {STRETCH}, n_words, {STRETCH} * ceil(n_words / {STRETCH}))",
    "capitals": "100 * n_capitals > 40 * word_chars",
}

POLICIES = {
    "base": ["few_words", "repeated_passages"],
    "v1": list(RULES),
}


def mask(rules: list[str]) -> int:
    return sum(1 << list(RULES).index(r) for r in rules)


def ledger(measured: DataFrame, failures: str = "failures") -> DataFrame:
    """``measured`` with a bigint that has one bit for each rule a text fails, in the order of :data:`RULES`."""
    bits = [F.when(F.expr(test), 1 << i).otherwise(0).cast("long") for i, test in enumerate(RULES.values())]
    total = bits[0]
    for b in bits[1:]:
        total = total.bitwiseOR(b)
    return measured.withColumn(failures, total)


def passes(policy: str, failures: str = "failures") -> Column:
    """Whether a text fails no rule of the policy."""
    return F.col(failures).bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(ledgers: DataFrame, policy: str, failures: str = "failures") -> DataFrame:
    """For each rule of a policy: texts that fail it, and those that the policy would keep without it."""
    own = mask(POLICIES[policy])
    patterns = ledgers.groupBy(F.col(failures).bitwiseAND(F.lit(own)).alias("bits")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).cast("long").alias("bit")) for r in POLICIES[policy])))
    return (patterns.select("bits", "count", rules.alias("r")).groupBy("r.rule")
            .agg(F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count"))), F.lit(0)).alias("failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("failed_only")))
