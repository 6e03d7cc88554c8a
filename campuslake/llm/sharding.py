"""Shards of nearly equal bytes by sampled splitters, from column expressions alone.

Texts are ordered by a hash of the text and then of the key, so equal texts stand side by side. A sample
that favours large rows gives the splitters: quantiles of it cut the order into ranges of similar bytes.
Exact sizes of all ranges follow; a range that came out overfull, say around one text with very many
copies, is subdivided. Running sums over the ranges and within each give every row its place in the whole
order, and the shards are equal stretches of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslake.llm.storage import stored


def _range_of(place: Column, splitters: list[int], first: int = 0) -> Column:
    """Number of splitters at or below ``place``, by halving: few comparisons a row for any number."""
    if not splitters:
        return F.lit(first)
    half = len(splitters) // 2
    return (F.when(place < splitters[half], _range_of(place, splitters[:half], first))
            .otherwise(_range_of(place, splitters[half + 1:], first + half + 1)))


def shard(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", ranges: int = 192,
          sample: int = 20_000, overhead: int = 8) -> DataFrame:
    """``(key, size, text_crc32, shard, slot)`` for each row of ``docs``.

    ``size`` is the UTF-8 length of the text plus ``overhead``; shards differ by about one row's size. ``slot``
    counts the rows of a shard from 0 without gaps. ``sample`` is the expected number of sampled rows, ``ranges``
    the number of ranges before subdivision. Null and empty texts weigh ``overhead``; repeated rows are placed
    one by one; an empty table gives an empty result. Rows alike in key and text may swap places.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = stored(docs.select(F.col(key).alias("key"), (F.octet_length(whole) + overhead).cast("long").alias("size"), F.crc32(whole.cast("binary")).alias("text_crc32"),
                              F.xxhash64(whole).alias("place"), F.xxhash64(F.col(key), whole).alias("tie")), "shard-rows")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    # a row of average size enters with probability sample / count, others in proportion to their size
    chance = F.col("size") * (sample / max(total, 1))
    drawn = F.floor(chance + F.pmod(F.xxhash64("tie", F.lit("draw")), F.lit(1 << 20)) / (1 << 20)).cast("int")
    steps = [i / ranges for i in range(1, ranges)]
    quantiles = rows.where(drawn > 0).select("place", F.explode(F.sequence(F.lit(1), drawn))).agg(F.percentile_approx("place", steps, 10_000)).first()[0]
    ranged = rows.withColumn("range", _range_of(F.col("place"), sorted(set(quantiles or []))))

    full = max(total // ranges, 1)
    sizes = ranged.groupBy("range").agg(F.sum("size").alias("bytes")).select("range", F.ceil(F.col("bytes") / (2 * full)).cast("int").alias("parts"))
    # copies of one text have one place in the order; their keys tell them apart
    divided = ranged.join(F.broadcast(sizes), "range").withColumn("part", F.pmod(F.xxhash64("tie", F.lit("part")), F.col("parts")).cast("int"))
    divided = stored(divided.drop("parts"), "shard-ranges")
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (divided.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
               .select("range", "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before")))
    inside = Window.partitionBy("range", "part").orderBy("place", "tie").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("bytes_before") + F.sum("size").over(inside) - F.col("size") / 2
    placed = stored(divided.join(F.broadcast(offsets), ["range", "part"])
                    .select("key", "size", "text_crc32", (F.col("rows_before") + F.count("*").over(inside) - 1).alias("row"),
                            F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int").alias("shard")), "shard-places")
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return (placed.join(F.broadcast(firsts), "shard")
            .select(F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")))
