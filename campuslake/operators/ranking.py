"""Ranking within groups when one group may hold a large share of all rows.

``Window.partitionBy(keys)`` sends a whole group to one task, so a hot key (all contactless leads,
one shared lead's notes) becomes one long task. ``rank_within`` splits every group into ordered
sub-buckets: it counts rows per (group, bucket) with a partially aggregated ``groupBy``, turns the
counts into offsets with a window over that small count table, and numbers rows inside each
(group, bucket). Row number = offset + position in bucket. The big side is shuffled once, on
(group, bucket), and both the window and the offset join use that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _zero(dtype: T.DataType) -> Column | None:
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                          T.DecimalType)):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.lit("1970-01-01").cast(dtype)
    return None


def rank_within(df: DataFrame, keys: list[str], order: list[Column], bucket: Column, bucket_desc: bool,
                name: str = "rn") -> DataFrame:
    """Add ``name`` = ``row_number()`` over ``keys`` in ``order``.

    ``bucket`` must be monotone in the first sort key (e.g. the hour of a timestamp that is sorted
    newest first, with ``bucket_desc=True``), so that all rows of a bucket sort after all rows of
    earlier buckets. Null buckets sort last, as nulls do in a descending order.

    Keys are made null-safe once (value with a default plus a null flag), and the rows are
    repartitioned once on (keys, bucket); the position window, the bucket counts and the join with
    the offsets all reuse that partitioning. The counts also look at a hash of every column: without it Spark
    would leave columns out for them and so compute and shuffle the input a second time.
    """
    b = "__rank_bucket"
    staged = df.withColumn(b, bucket)
    safe: list[str] = []
    for i, k in enumerate(keys):
        field = df.schema[k]
        if not field.nullable:
            safe.append(k)
            continue
        zero = _zero(field.dataType)
        if zero is None:
            raise TypeError(f"unsupported key type for {k}: {field.dataType}")
        staged = staged.withColumn(f"__rank_v{i}", F.coalesce(F.col(k), zero)) \
            .withColumn(f"__rank_n{i}", F.col(k).isNull())
        safe += [f"__rank_v{i}", f"__rank_n{i}"]
    border = [F.col(b).desc() if bucket_desc else F.col(b).asc()]
    part = safe + [b]
    if staged.schema[b].nullable:
        nb = "__rank_nb"
        staged = staged.withColumn(nb, F.col(b).isNull()).withColumn(b, F.coalesce(F.col(b), _zero(staged.schema[b].dataType)))
        part = safe + [nb, b]
        border = [F.col(nb).asc()] + border
    staged = staged.repartition(*part)
    counts = (staged.groupBy(*part).agg(F.count(F.lit(1)).alias("__rank_n"), F.max(F.xxhash64(*staged.columns)).alias("__rank_all"))
              .where(F.col("__rank_all").isNotNull()))
    before = Window.partitionBy(*safe).orderBy(*border).rowsBetween(Window.unboundedPreceding, -1)
    # the first bucket of a group, often its only one, needs no offset
    offsets = counts.select(*part, F.sum("__rank_n").over(before).alias("__rank_off")).where(F.col("__rank_off").isNotNull())
    local = staged.withColumn("__rank_pos", F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
    joined = local.join(offsets, on=part, how="left")
    return joined.select(*[F.col(c) for c in df.columns],
                         (F.coalesce("__rank_off", F.lit(0)) + F.col("__rank_pos")).cast("int").alias(name))


def rank_plain(df: DataFrame, keys: list[str], order: list[Column], name: str = "rn") -> DataFrame:
    """``row_number()`` with a plain window, for groups known to be small."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Uses ``max_by`` over a struct, so a hot key is reduced by partial aggregation before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    packed = F.max_by(F.struct(*[F.col(c) for c in rest]), ordering).alias("__row")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"__row.{c}").alias(c) for c in rest]).select(*df.columns)


def exact_median(df: DataFrame, keys: list[str], value: str, name: str = "median") -> DataFrame:
    """``keys`` and the exact median of the non-null numbers in ``value``: the mean of the two middle ones for an even count.

    Values are ranked in buckets of one unit, so no task holds the values of a whole group.
    """
    known = df.where(F.col(value).isNotNull()).select(*keys, value)
    ranked = rank_within(known, keys, [F.col(value)], F.floor(value), bucket_desc=False, name="__place")
    counts = known.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).alias("c")
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"c.{k}")) for k in keys]
    middle = F.col("__place").isin(F.expr("(__n + 1) div 2"), F.expr("__n div 2 + 1"))
    return (ranked.alias("r").join(counts, same).where(middle)
            .groupBy(*[F.col(f"r.{k}").alias(k) for k in keys]).agg(F.avg(f"r.{value}").alias(name)))
