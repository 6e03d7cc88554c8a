"""Places of pattern matches, from column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def match_begins(text: Column, pattern: str, found: Column) -> Column:
    """Begin of each match in ``found``, in code points from 0.

    The lengths of the pieces between matches and of the matches before add up to it.
    """
    def walk(cuts: Column) -> Column:
        begin = lambda done, i: done["at"] + F.length(F.get(cuts, i))
        step = lambda done, i: F.struct((begin(done, i) + F.length(F.get(found, i))).alias("at"),
                                        F.array_append(done["begins"], begin(done, i)).alias("begins"))
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("begins"))
        return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), start, step, lambda done: done["begins"])

    return let(F.split(text, pattern, -1), walk)
