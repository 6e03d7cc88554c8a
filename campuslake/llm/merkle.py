"""Merkle manifest of a dataset: proves any row's place in the whole, and checks a row against the proof.

Rows are leaves, in key order within their group. Runs of ``FAN`` neighbours become the digest of their digests, level by
level, until one digest stands for the group; the groups' digests, in group order, lead to the root in the same way. The
manifest is a table of records that lead from a digest to what lies under it. A record covers up to ``LEVELS`` levels, so a
tree over billions of rows takes a few rounds, and no task holds more than ``FAN ** LEVELS`` leaves of a record at once.

Proofs are found from the root down. The digits of a row's rank say which child to take at each level; the children not
taken are what the proof needs. Rows under one record share the way to it, which is walked once for all of them. Each record
adds a segment to the path, and reversing the finished path makes it read from the row up to the root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslake.llm.storage import stored

FAN, LEVELS = 3, 6
BLOCK = FAN ** LEVELS
PATH = "array<struct<siblings: array<string>, at: int>>"


def digest(parts: Column) -> Column:
    """SHA-256, in lowercase hexadecimal, of the texts in array ``parts`` joined."""
    return F.sha2(F.array_join(parts, "").cast("binary"), 256)


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row's values: each has its length in bytes before it, and null is ``-``, so no two rows read alike."""
    texts = [c.cast("string") for c in columns]
    return digest(F.array(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def fold(leaf: Column, path: Column) -> Column:
    """Root that ``leaf`` leads to with the siblings of its ``path``."""
    def join(node: Column, step: Column) -> Column:
        siblings, at = step["siblings"], step["at"]
        return digest(F.concat(F.slice(siblings, 1, at), F.array(node), F.slice(siblings, at + 1, FAN)))

    return F.aggregate(path, leaf, join)


def _in_order(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``rows``, written once, with their rank ``at`` from 0 within ``group`` and the group's ``count``.

    All partitions sort together, so a group of any size spreads over many of them. A row's number within its partition
    and the group's rows in partitions before it make its rank.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("n", F.monotonically_increasing_id())
    placed = stored(ranged, name).withColumn("p", F.shiftright("n", 33))
    whole = Window.partitionBy("g")
    before = whole.orderBy("q").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(F.col(group).alias("g"), F.col("p").alias("q")).agg(F.min("n").alias("first"), F.count("*").alias("rows"))
              .select("g", "q", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("count")))
    return (placed.join(starts, (F.col("p") == F.col("q")) & F.col(group).eqNullSafe(F.col("g")))
            .withColumn("at", F.col("n") + F.col("shift")).drop("n", "p", "g", "q", "shift"))


def _levels(nodes: Column, count: Column) -> Column:
    """``nodes`` and the levels above them, as many as a group of ``count`` nodes needs, ``LEVELS`` at most."""
    def runs(below: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(below) - 1) / FAN).cast("int")), lambda i: digest(F.slice(below, i * FAN + 1, FAN)))

    needed = F.filter(F.array(*(F.lit(FAN ** k).cast("long") for k in range(LEVELS))), lambda n: n < count)
    return F.aggregate(needed, F.array(nodes), lambda levels, _: F.array_append(levels, runs(F.element_at(levels, -1))))


def _tree(nodes: DataFrame, name: str) -> list[DataFrame]:
    """Records over ``nodes`` (group, at, count, digest, row), lowest first; each of the last covers a whole group."""
    largest = nodes.agg(F.max("count")).first()[0] or 1
    rounds: list[DataFrame] = []
    while not rounds or largest > 1:
        records = (nodes.groupBy("group", F.floor(F.col("at") / BLOCK).cast("long").alias("at"))
                   .agg(F.sort_array(F.collect_list(F.struct("at", "digest", "row"))).alias("nodes"), F.max("count").alias("count"))
                   .withColumn("levels", _levels(F.col("nodes.digest"), F.col("count")))
                   .select("group", "at", F.element_at(F.element_at("levels", -1), 1).alias("digest"), "levels", "nodes.row", "count"))
        rounds.append(stored(records, f"{name}-{len(rounds)}"))
        nodes = rounds[-1].select("group", "at", F.ceil(F.col("count") / BLOCK).cast("long").alias("count"), "digest", F.lit(None).cast("int").alias("row"))
        largest = -(-largest // BLOCK)
    return rounds


def _descend(requests: DataFrame, tree: list[DataFrame]) -> DataFrame:
    """Follow ``requests`` (group, at, digest, path, further columns) to the nodes under them, with their ``row``."""
    further = [c for c in requests.columns if c not in ("group", "at", "digest", "path")]

    def segment(i: Column) -> Column:
        def step(depth: Column) -> Column:
            place = F.floor(i / F.pow(F.lit(float(FAN)), depth)).cast("int")
            digit, level = place % FAN, F.get("levels", depth)
            siblings = F.concat(F.slice(level, place - digit + 1, digit), F.slice(level, place + 2, FAN - 1 - digit))
            return F.struct(siblings.alias("siblings"), digit.alias("at"))

        depths = F.filter(F.array(*(F.lit(d) for d in reversed(range(LEVELS)))), lambda d: d < F.size("levels") - 1)
        return F.transform(depths, step)

    for records in reversed(tree):
        asked = requests.select(*(F.col(c).alias(f"r_{c}") for c in requests.columns))
        met = records.join(asked, F.col("group").eqNullSafe(F.col("r_group")) & (F.col("at") == F.col("r_at")) & (F.col("digest") == F.col("r_digest")))
        under = F.transform(F.get("levels", F.lit(0)), lambda node, i: F.struct(
            (F.col("at") * BLOCK + i).alias("at"), node.alias("digest"), F.concat("r_path", segment(i)).alias("path"), F.get("row", i).alias("row")))
        requests = met.select("group", *(F.col(f"r_{c}").alias(c) for c in further), F.inline(under))
        result, requests = requests, requests.drop("row")
    return result


@dataclass
class Manifest:
    """Records over the rows of each group and over the groups, lowest level first."""

    rows: list[DataFrame]
    groups: list[DataFrame]


def build(docs: DataFrame, columns: list[str], key: str = "doc_id", group: str = "source", carry: list[str] | None = None) -> Manifest:
    """Manifest over the values that ``columns`` have in each row of ``docs``; ``carry`` names columns to return with proofs.

    Null keys and the null group come first. Rows alike in key stand in the order of their digests; repeated rows are leaves of
    their own. A group of one row is that row's digest. An empty table gives a manifest without records.
    """
    carried = F.struct(*(F.col(f"`{c}`").alias(c) for c in [key, *(carry or [])]))
    leaves = docs.select(F.col(group).alias("group"), F.col(key).alias("key"), leaf_digest(*(F.col(f"`{c}`") for c in columns)).alias("digest"), carried.alias("row"))
    rows = _tree(_in_order(leaves, "group", ["key", "digest"], "manifest-leaves"), "manifest-rows")
    tops = rows[-1].select(F.lit(0).alias("group"), F.col("group").alias("key"), "digest", F.struct(F.col("group").alias("name")).alias("row"))
    return Manifest(rows, _tree(_in_order(tops, "group", ["key"], "manifest-tops"), "manifest-groups"))


def prove(manifest: Manifest) -> DataFrame:
    """For each row its key and carried columns, ``leaf``, ``subroot`` of its group, ``root`` and ``path``.

    The path lists, from the row up, the siblings at each level and the place among them. Carried columns of these names are
    left out.
    """
    start = manifest.groups[-1].select("group", "at", "digest", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))
    groups = _descend(start, manifest.groups).select(F.col("row.name").alias("group"), F.lit(0).cast("long").alias("at"), "digest", "path", "root", F.col("digest").alias("subroot"))
    names = [n for n in manifest.rows[0].schema["row"].dataType.elementType.names if n.lower() not in ("leaf", "subroot", "root", "path")]
    return _descend(groups, manifest.rows).select(*(F.col(f"row.`{n}`") for n in names), F.col("digest").alias("leaf"), "subroot", "root", F.reverse("path").alias("path"))
