"""Join helpers.

Lookups against dimensions are plain left joins; Spark sizes each side and broadcasts only a side
under ``spark.sql.autoBroadcastJoinThreshold`` (AQE re-checks with runtime sizes), else it uses a
sort-merge join. ``left_lookup`` joins on a composite key that carries a null flag: rows with a null
key can never match, so instead of hashing all of them into one shuffle partition they get a flag
no dimension row has and a hash of the row that spreads them over all partitions. The fact side is
read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_lookup(fact: DataFrame, dim: DataFrame, fact_keys: list[str], dim_keys: list[str],
                row_id: str | None = None) -> DataFrame:
    """``fact LEFT JOIN dim ON fact_keys = dim_keys``; output keeps fact columns then dim columns
    other than ``dim_keys``. Rows without a key are spread by ``row_id``, by default by all columns;
    naming it lets unused columns stay unread."""
    has_key = None
    for k in fact_keys:
        cond = F.col(k).isNotNull()
        has_key = cond if has_key is None else has_key & cond
    spread = F.xxhash64(*([row_id] if row_id else fact.columns))
    fk = F.struct(F.when(has_key, F.lit(0)).otherwise(F.lit(1)).alias("n"),
                  F.when(has_key, F.lit(0).cast("bigint")).otherwise(spread).alias("s"),
                  *[F.col(k).alias(f"k{i}") for i, k in enumerate(fact_keys)])
    dk = F.struct(F.lit(0).alias("n"), F.lit(0).cast("bigint").alias("s"),
                  *[F.col(k).cast(fact.schema[fk_name].dataType).alias(f"k{i}")
                    for i, (k, fk_name) in enumerate(zip(dim_keys, fact_keys))])
    left = fact.withColumn("__lk", fk)
    right = dim.withColumn("__rk", dk)
    extra = [f.name for f in dim.schema.fields if f.name not in dim_keys]
    joined = left.join(right, left["__lk"] == right["__rk"], "left")
    return joined.select(*[left[c] for c in fact.columns], *[right[c] for c in extra])
