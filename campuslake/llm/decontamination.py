"""Benchmark decontamination: a prefix-filtered set join of benchmark windows with the corpus.

A window is ``window`` consecutive words of a benchmark item, or the whole item if it is shorter. A text
is contaminated where a window occurs in it word for word.

One pass over the texts keeps only passages made of word shingles that the benchmark has too; a bitmap of
fixed size tells them, whatever the benchmark's length. A passage shorter than the shortest window
cannot hold one and goes at once. The join then works on distinct passages: shingles are ordered by
how often the corpus has them, and since a window must be contained whole, its rarest shingle is the
only prefix token it needs. Meetings that leave no room for the window before or after the shingle are
dropped, and the rest are compared word by word. Passages go through the join by number; their words are fetched to compare.
"""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslake.llm.storage import add_columns, stored

SHINGLE = 3
BITS = 24
_FACTOR = 0x9E3779B97F4A7C15  # odd, so that no word's hash is lost
# digits, letters and every byte of a non-ASCII character make words; capitals are lowered
_WORD_BYTES = bytes(b if b > 127 or chr(b) in string.digits + string.ascii_lowercase else b + 32 if chr(b) in string.ascii_uppercase else 32
                    for b in range(256))


class WordHashes(dict):
    """64-bit hashes of words, kept up to a bounded number."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest

        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxh64_intdigest(word)
        return value


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


def shingle_slots(words: list[bytes], size: int, hashes: WordHashes) -> np.ndarray:
    """Slot in the bitmap of every run of ``size`` words."""
    own = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        total = total * np.uint64(_FACTOR) + own[i:i + len(total)]
    return total >> np.uint64(64 - BITS)


def passages(words: list[bytes], known: np.ndarray, size: int, least: int, hashes: WordHashes) -> list[dict]:
    """Longest runs of known shingles with at least ``least`` words: first word's place (from 0) and words."""
    if len(words) < least:
        return []
    hit = np.concatenate([[False], known[shingle_slots(words, size, hashes)], [False]])
    edges = np.flatnonzero(hit[1:] != hit[:-1])
    begin, end = edges[::2], edges[1::2] + size - 1
    long = end - begin >= least
    return [{"begin": i, "words": b" ".join(words[i:j]).decode()} for i, j in zip(begin[long].tolist(), end[long].tolist())]


def _shingles(words: Column, size: int) -> Column:
    return F.when(F.size(words) >= size, F.transform(F.sequence(F.lit(1), F.size(words) - (size - 1)),
                                                     lambda i: F.array_join(F.slice(words, i, size), " ")))


def benchmark_windows(benchmark: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """``(item, words, size)`` for every window."""
    items = add_columns(benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")), "text", "words array<string>",
                        lambda: lambda texts: {"words": [[w.decode() for w in split_words(t)] for t in texts]})
    n = F.size("words")
    at = F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), n - (window - 1))))
    return (items.where(n > 0).select("item", "words", at.alias("at"))
            .select("item", F.slice("words", F.col("at"), window).alias("words")).withColumn("size", F.size("words")))


def _bitmap(windows: DataFrame, size: int) -> bytes:
    """One bit for each slot that a shingle of the windows has; 2 MB for any benchmark."""
    slots = add_columns(windows.select(F.array_join("words", " ").alias("text")).distinct(), "text", "slots array<bigint>",
                        lambda: lambda texts: {"slots": [shingle_slots(t.encode().split(), size, WordHashes()).tolist() for t in texts]})
    slot = slots.select(F.explode("slots").alias("slot"))
    out = bytearray(1 << BITS - 3)
    for part, bits in slot.groupBy(F.shiftright("slot", 15).alias("part")).agg(F.bitmap_construct_agg(F.col("slot").bitwiseAND(F.lit(32767)))).collect():
        out[part << 12:(part + 1) << 12] = bits
    return bytes(out)


def contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", window: int = 10, carry: list[str] | None = None) -> DataFrame:
    """The columns ``carry`` of ``docs`` (default: all) with ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the words inside any occurrence of a benchmark window, ``items`` lists the ids of the
    items with such windows, in order of their strings. Null and blank texts have no words; items without words have no
    windows; items without an id count for ``n_hit`` but are not listed. Each row in gives one row out,
    repeated rows too. Columns of ``docs`` with the names of new ones are replaced.
    """
    carry = [c for c in (docs.columns if carry is None else carry) if c.lower() not in ("n_words", "n_hit", "items")]
    spark = docs.sparkSession
    windows = stored(benchmark_windows(benchmark, item, item_text, window), "benchmark-windows")
    kinds = [(r["kind"], r["least"]) for r in windows.groupBy(F.least("size", F.lit(SHINGLE)).alias("kind")).agg(F.min("size").alias("least")).collect()]
    maps = spark.sparkContext.broadcast({size: _bitmap(windows.where(F.least("size", F.lit(SHINGLE)) == size), size) for size, _ in kinds})

    def start():
        hashes = WordHashes()
        known = {size: np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little").view(bool) for size, bits in maps.value.items()}

        def work(texts):
            words = [split_words(t) for t in texts]
            return {"n_words": [len(w) for w in words],
                    "__passages": [[p for size, least in kinds for p in passages(w, known[size], size, least, hashes)] for w in words]}

        return work

    read = docs.select(*carry, F.col(text).alias("__text"))
    found = add_columns(read, "__text", "n_words bigint, __passages array<struct<begin: int, words: string>>", start).drop("__text")
    rows = stored(found.withColumn("__row", F.monotonically_increasing_id()), "passages")
    held = rows.select("__row", F.explode("__passages").alias("p")).select("__row", "p.begin", "p.words")
    distinct = stored(held.groupBy("words").count().withColumn("passage", F.monotonically_increasing_id()), "distinct-passages")
    hits = stored(_window_hits(distinct, windows, [k for k, _ in kinds]), "window-hits")
    by_row = (held.join(hits, "words").groupBy("__row")
              .agg(F.size(F.array_distinct(F.flatten(F.collect_list(F.transform("places", lambda p: p + F.col("begin")))))).cast("long").alias("n_hit"),
                   F.array_distinct(F.flatten(F.collect_list("found"))).alias("items")))
    in_order = F.transform(F.array_sort(F.transform("items", lambda i: F.struct(i.cast("string").alias("s"), i.alias("i")))), lambda x: x["i"])
    return (rows.drop("__passages").join(by_row, "__row", "left")
            .select(*carry, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce(in_order, F.array().cast(by_row.schema["items"].dataType)).alias("items")))


def _window_hits(passages_: DataFrame, windows: DataFrame, kinds: list[int]) -> DataFrame:
    """For each distinct passage with a window: places of the words inside windows and the items found."""
    texts = passages_.select("passage", "count", F.split("words", " ").alias("text"))
    met = passages_.sparkSession.createDataFrame([], "passage bigint, first int, window array<string>")
    for size in kinds:
        own = windows.where(F.least("size", F.lit(SHINGLE)) == size)
        held = texts.select("passage", "count", F.size("text").alias("length"), F.posexplode(_shingles(F.col("text"), size)).alias("at", "shingle"))
        rarity = held.groupBy("shingle").agg(F.sum("count").alias("seen"))
        tokens = own.select("words").distinct().select("words", F.posexplode(_shingles(F.col("words"), size)).alias("offset", "shingle"))
        prefix = (tokens.join(rarity, "shingle", "left")
                  .groupBy("words").agg(F.min(F.struct(F.coalesce("seen", F.lit(0)), "shingle", "offset")).alias("rarest"))
                  .select(F.col("words").alias("window"), "rarest.shingle", "rarest.offset"))
        first = (F.col("at") - F.col("offset")).alias("first")
        met = met.unionByName(held.join(prefix, "shingle").where((first >= 0) & (first + F.size("window") <= F.col("length"))).select("passage", first, "window"))
    same = F.slice("text", F.col("first") + 1, F.size("window")) == F.col("window")
    found = stored(met.join(texts, "passage").where(same).select("passage", "first", "window"), "windows-met")
    inside = F.sequence(F.col("first"), F.col("first") + F.size("window") - 1)
    places = found.groupBy("passage").agg(F.array_distinct(F.flatten(F.collect_set(inside))).alias("places"))
    items = (found.select("passage", "window").distinct().join(windows.select(F.col("words").alias("window"), "item").distinct(), "window")
             .groupBy("passage").agg(F.collect_set("item").alias("found")))
    return passages_.select("passage", "words").join(places, "passage").join(items, "passage").select("words", "places", "found")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                      item_text: str = "text", window: int = 10) -> DataFrame:
    """``docs`` without the rows that hold a benchmark window."""
    found = contamination(docs.select("*", F.struct("*").alias("__all")), benchmark, text, item, item_text, window, carry=["__all"])
    return found.where(F.col("n_hit") == 0).select("__all.*")
