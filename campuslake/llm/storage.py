"""Intermediate tables in the cluster's shared folder, and Arrow batches cut to a bounded size."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from campuslake.session import shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under ``spark.checkpoint.dir`` and read back.

    Later steps then start from finished files that every executor can read, so a lost executor
    costs its running tasks and nothing upstream.
    """
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(batches: Iterable[pa.RecordBatch], column: str, rows: int = 1000,
                  size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``rows`` rows whose ``column`` holds about ``size`` bytes, whole rows always."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        begin = total = 0
        for i, n in enumerate(sizes):
            if i > begin and (i - begin >= rows or total + n > size):
                yield batch.slice(begin, i - begin)
                begin, total = i, 0
            total += int(n)
        if begin < batch.num_rows:
            yield batch.slice(begin)


def add_columns(df: DataFrame, column: str, adds: str,
                start: Callable[[], Callable[[list], dict[str, object]]]) -> DataFrame:
    """``df`` with the columns of the DDL string ``adds``, computed from string or binary ``column``.

    ``start`` runs once per task and returns a function from a list of values (nulls included) to the
    new columns. A column of ``df`` that has the name of a new one is replaced.
    """
    new = StructType.fromDDL(adds)
    names = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in names]
    carried = [f.name for f in kept]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        work = start()
        types = {f.name: to_arrow_type(f.dataType) for f in new}
        for part in small_batches(batches, column):
            gc.disable()  # nothing here makes cycles, and collecting walks all tables of words
            out = work(part.column(column).to_pylist())
            gc.enable()
            arrays = [part.column(c) for c in carried] + [pa.array(out[n], t) for n, t in types.items()]
            yield pa.RecordBatch.from_arrays(arrays, carried + list(types))

    return df.mapInArrow(run, StructType(kept + new.fields))


