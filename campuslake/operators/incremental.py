"""High-water marks for incremental loads.

Only the single mark value reaches the driver; the filter that uses it is a literal, so it is
pushed to the source scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def high_water_mark(target: DataFrame, expr: Column, upper=None):
    """Greatest ``expr`` in ``target``, ignoring values at or above ``upper``; None when there is none."""
    t = target if upper is None else target.where(expr < F.lit(upper))
    row = t.agg(F.max(expr).alias("m")).first()
    return None if row is None else row["m"]


def newer_than(source: DataFrame, col: str, mark) -> DataFrame:
    """Rows strictly after ``mark``; everything when there is no mark."""
    return source if mark is None else source.where(F.col(col) > F.lit(mark))
