"""Reshaping: long and wide forms, identity splitting, fills, date spines."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fill_missing(df: DataFrame, number: int = -1, text: str = "-1", columns: list[str] | None = None) -> DataFrame:
    """Replace nulls by ``number`` in integral columns and by ``text`` in string columns."""
    cols = set(columns or df.columns)
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in cols and isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType)):
            c = F.coalesce(c, F.lit(number).cast(f.dataType))
        elif f.name in cols and isinstance(f.dataType, T.StringType):
            c = F.coalesce(c, F.lit(text))
        out.append(c.alias(f.name))
    return df.select(*out)


def unpivot_measures(df: DataFrame, ids: list[str], measures: list[str], name: str = "stage",
                     value: str = "example", value_type: str = "bigint") -> DataFrame:
    """Wide to long, one row per input row and measure; null values are kept."""
    cast = [F.col(m).cast(value_type).alias(m) for m in measures]
    return df.select(*ids, *cast).unpivot(ids, measures, name, value)


def append_null_row(df: DataFrame) -> DataFrame:
    """Add one row whose every column is a typed null."""
    spark = df.sparkSession
    nulls = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields])
    return df.unionByName(nulls)


def date_spine(spark: SparkSession, start: _dt.date | str, end: _dt.date | str, name: str = "dt") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; empty when ``start`` is later."""
    s, e = F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
    return (spark.range(1).select(F.when(s <= e, F.sequence(s, e, F.expr("interval 1 day")))
                                  .otherwise(F.array().cast("array<date>")).alias("d"))
            .select(F.explode("d").alias(name)))


def split_identities(df: DataFrame, ids: dict[str, str], keep: list[str], tag: str = "crm",
                     out: str = "contact_id") -> DataFrame:
    """One tagged row per non-null id column (``{tag value: id column}``), from one scan."""
    stacked = df.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(t).alias(tag), F.col(c).cast("bigint").alias(out)) for t, c in ids.items()])).alias("__id"))
    return stacked.select(F.col(f"__id.{out}").alias(out), *keep, F.col(f"__id.{tag}").alias(tag)).where(F.col(out).isNotNull())


def conform(df: DataFrame, schema: dict[str, str], on_error: str = "raise") -> DataFrame:
    """Cast columns in bulk to ``schema`` (name -> type); other columns pass through.

    ``on_error``: 'raise' (ANSI cast, a bad value fails the job), 'null' (a bad value becomes null)
    or 'keep' (a column has one type, so a bad value becomes null in the typed column and its
    original text is kept beside it in ``<name>_raw``).
    """
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name not in schema:
            out.append(c)
            continue
        target = schema[f.name]
        if on_error == "raise":
            out.append(c.cast(target).alias(f.name))
        elif on_error == "null":
            out.append(c.try_cast(target).alias(f.name))
        elif on_error == "keep":
            out.append(c.try_cast(target).alias(f.name))
            out.append(F.when(c.isNotNull() & c.try_cast(target).isNull(), c.cast("string")).alias(f"{f.name}_raw"))
        else:
            raise ValueError(f"unknown on_error {on_error!r}")
    return df.select(*out)
