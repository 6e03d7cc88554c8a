"""Per-row picks from nested arrays, evaluated with higher-order functions (no explode, no shuffle)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def pick_latest(arr: Column | str, key: Callable[[Column], Column],
                keep: Callable[[Column], Column] | None = None) -> Column:
    """The element with the greatest ``key``, ties to the earliest position; null keys rank last.

    Null when no element is kept. Implemented as ``array_max`` over ``(key, -position, element)``.
    """
    a = F.col(arr) if isinstance(arr, str) else arr
    if keep is not None:
        a = F.filter(a, keep)
    ranked = F.transform(a, lambda x, i: F.struct(key(x).alias("k"), (-i).alias("p"), x.alias("v")))
    return F.array_max(ranked)["v"]


def distinct_count(arr: Column, with_null: bool) -> Column:
    """Number of distinct values of an array; a null counts as one value when ``with_null``."""
    d = F.array_distinct(arr)
    if not with_null:
        d = F.array_compact(d)
    return F.coalesce(F.size(d), F.lit(0)).cast("bigint")
