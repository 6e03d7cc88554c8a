"""SimHash near-duplicates: fingerprints linked through a hierarchical index in Gray order.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the text's word shingles.
Texts are linked where their fingerprints differ in at most ``distance`` bits.

The index factors shared bit patterns from the top down. Bits are parted into ``distance + k`` blocks and the upper nodes
fix ``k`` of them at a time: of two fingerprints within ``distance`` bits at least ``k`` blocks agree, so they meet
under some node. ``k`` grows with the number of fingerprints, which keeps the nodes small. Below a node fingerprints stand in Gray order, which puts those that differ in few bits
side by side, and runs of them form groups. A group keeps the bits all its members share; a search adds
up the differences on those bits and skips the whole group once they exceed ``distance``.

Equal fingerprints enter the index once. A node with very many fingerprints is dealt out as pairs of
chunks, so no task holds a whole one, and a task reports only links that span what it found connected,
not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslake.llm.storage import add_columns, stored
from campuslake.operators.graph import edge_components

GROUP = 64


def fingerprint(text: str | None, words: int, seed: int = 42) -> int:
    """Fingerprint of a text, as a signed 64-bit integer; 0 without words.

    Words are parted by ASCII white space and A-Z lower-cased; a text of fewer than ``words`` words is one shingle.
    """
    from xxhash import xxh64_intdigest

    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = max(1, len(parts) - words + 1)
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts[:last].tolist(), ends[-last:].tolist())), "<u8", last)
    ones = np.zeros(64, np.int64)
    for part in range(0, last, 1 << 16):
        ones += np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", words: int = 4, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of every whole ``text`` as a bigint; null, empty and blank texts have 0."""
    return add_columns(docs, text, f"`{name}` bigint", lambda: lambda texts: {name: [fingerprint(t, words) for t in texts]})


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Place of each unsigned 64-bit value in the reflected Gray sequence."""
    x = x.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        x ^= x >> np.uint64(shift)
    return x


def spanning_links(prints: np.ndarray, distance: int) -> np.ndarray:
    """Pairs of places in ``prints`` that connect all fingerprints linked under one node.

    Grows one connected set after the other: each member searches the groups for fingerprints not yet
    reached, so a dense family costs one search a member and yields one link a member.
    """
    order = np.argsort(gray_rank(prints), kind="stable")
    x = prints[order]
    starts = np.arange(0, len(x), GROUP)
    ones, either = np.bitwise_and.reduceat(x, starts), np.bitwise_or.reduceat(x, starts)
    shared = ~(ones ^ either)  # bits on which a whole group agrees
    free, links = np.ones(len(x), bool), []
    for first in range(len(x)):
        if not free[first]:
            continue
        free[first], todo = False, [first]
        while todo:
            i = todo.pop()
            near = np.flatnonzero(np.bitwise_count((ones ^ x[i]) & shared) <= distance)
            at = (starts[near, None] + np.arange(GROUP)).ravel()
            at = at[at < len(x)]
            at = at[free[at]]
            at = at[np.bitwise_count(x[at] ^ x[i]) <= distance]
            free[at] = False
            todo += at.tolist()
            links += [(i, j) for j in at.tolist()]
    return order[np.array(links, np.int64).reshape(-1, 2)]


def _search(distance: int):
    """For rows sorted by node: the links under each node, nodes running on over batches included."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(node: np.ndarray, x: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
            sizes = np.diff(np.append(cuts, len(node)))
            two = cuts[sizes == 2]  # most nodes with company have two fingerprints
            two = two[np.bitwise_count(x[two] ^ x[two + 1]) <= distance]
            a, b = [x[two]], [x[two + 1]]
            for cut, size in zip(cuts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                own = x[cut:cut + size]
                links = spanning_links(own, distance)
                a.append(own[links[:, 0]])
                b.append(own[links[:, 1]])
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).view(np.int64)) for c in (a, b)], ["a", "b"])

        node, x = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            node = np.concatenate([node, batch.column("node").to_numpy()])
            x = np.concatenate([x, batch.column("fingerprint").to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(node, node[-1])) if len(node) else 0  # begin of the last node
            if whole:
                yield found(node[:whole], x[:whole])
                node, x = node[whole:], x[whole:]
        if len(node):
            yield found(node, x)

    return run


def block_masks(count: int, distance: int, company: int = 500) -> list[int]:
    """Masks of the blocks that upper nodes fix, so many that ``count`` random fingerprints come to ``company`` a node at most."""
    fixed = 2
    while count >> (64 * fixed // (distance + fixed)) > company and fixed < 6:
        fixed += 1
    blocks = np.array_split(np.arange(64), distance + fixed)
    return [sum(1 << int(b) for b in np.concatenate(chosen)) for chosen in combinations(blocks, fixed)]


def links(prints: DataFrame, distance: int, chunk: int = 4096, company: int = 500) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``distance`` bits of each other.

    ``chunk``: a node with more fingerprints is searched as pairs of chunks of about that size; ``company``: see :func:`block_masks`.
    """
    masks = block_masks(prints.count(), distance, company)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    x = F.col("fingerprint")
    nodes = stored(prints.select("fingerprint", F.posexplode(F.array(*(x.bitwiseAND(F.lit(m)) for m in signed))).alias("mask", "bits"))
                   .select("fingerprint", F.xxhash64("mask", "bits").alias("node")), "simhash-nodes")
    hot = (nodes.groupBy("node").count().where(F.col("count") > chunk)
           .select("node", F.ceil(F.col("count") / chunk).cast("int").alias("chunks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    dealt = (nodes.join(hot, "node", "left")
             .withColumn("other", F.explode(F.when(F.col("chunks").isNull(), F.array(F.lit(-1))).otherwise(F.sequence(F.lit(0), F.col("chunks") - 1))))
             .select("fingerprint", F.when(F.col("other") < 0, F.col("node"))
                     .otherwise(F.xxhash64("node", F.least(own, "other"), F.greatest(own, "other"))).alias("node")))
    return dealt.repartition("node").sortWithinPartitions("node").mapInArrow(_search(distance), "a bigint, b bigint").distinct()


def print_groups(prints: DataFrame, distance: int) -> DataFrame:
    """``(fingerprint, component)`` for the distinct fingerprints of ``prints``; component = least one linked."""
    distinct = stored(prints.select("fingerprint").distinct(), "simhash-distinct")
    parts = edge_components(stored(links(distinct, distance), "simhash-links"))
    return stored(distinct.join(parts, F.col("fingerprint") == F.col("node"), "left")
                  .select("fingerprint", F.coalesce("component", "fingerprint").alias("component")), "simhash-groups")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, distance: int = 4) -> DataFrame:
    """``(key, fingerprint, component)`` for each row; component = smallest ``key`` reachable over links.

    Null, empty and blank texts share fingerprint 0 and so one component. Repeated rows come out
    repeated, in one component. A component is null only where none of its rows has a key. No row is
    lost, and an empty table gives an empty result.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = stored(fingerprints(rows, words=words).select("key", "fingerprint"), "simhash-rows")
    groups = print_groups(rows, distance)
    least = rows.groupBy("fingerprint").agg(F.min("key").alias("key"))
    # written out, so that the join below has a shuffle on either side and a component of very many fingerprints is split over tasks
    names = stored(groups.join(least, "fingerprint").groupBy("component").agg(F.min("key").alias("name")), "simhash-components")
    named = stored(groups.join(names, "component").select("fingerprint", "name"), "simhash-names")
    return rows.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", F.col("name").alias("component"))


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one row of each component of near-duplicates: the one with the smallest key.

    A row without a key stays only where no row of its component has one. Of rows with the same key one stays.
    """
    rows = stored(fingerprints(docs, text, words, "__print").withColumn("__row", F.monotonically_increasing_id()), "simhash-texts")
    prints = rows.select(F.col("__print").alias("fingerprint"), "__row", F.struct(F.col(key).isNull(), F.col(key), "__row").alias("order"))
    groups = print_groups(prints, distance)
    first = prints.groupBy("fingerprint").agg(F.min("order").alias("order"))
    kept = groups.join(first, "fingerprint").groupBy("component").agg(F.min("order").alias("order"))
    dropped = prints.select("__row").join(kept.select(F.col("order.__row").alias("__row")), "__row", "left_anti")
    return rows.join(dropped, "__row", "left_anti").select(docs.columns)
