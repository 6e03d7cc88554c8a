"""Targets of the load jobs: tables whose every change is published in one step.

A target is a folder of parts, each the finished output of one write, and of numbered versions, each a small file that lists
the parts it is made of. A load writes its new part first and then renames one finished version file into place. Stopped at any point
before that, it leaves the old table, and parts that no version lists are never read. Parts are shared between versions, so
replacing a slice costs the slice and not the table, and a job may read the target it replaces.

Versions also keep the names of the loads that were appended, so a load that is repeated adds nothing, and the greatest value of
each number, date and time column in each part, seen while it was written, so a high-water mark needs no scan. One job at a time
may write to a target. Earlier versions stay readable until someone removes their files.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campuslake.operators.incremental import high_water_mark
from campuslake.operators.ranking import latest_per_key

# column types with kept maxima, and how to read one back from its text
MARKED = {"tinyint": int, "smallint": int, "int": int, "bigint": int, "date": dt.date.fromisoformat, "timestamp_ntz": dt.datetime.fromisoformat}


@dataclass(frozen=True)
class Version:
    """Number, parts, schema (as JSON text), names of appended loads and, by part and column, greatest values as text.

    Number 0 is a target that was never written.
    """

    number: int = 0
    parts: list[str] = field(default_factory=list)
    schema: str | None = None
    loads: list[str] = field(default_factory=list)
    marks: dict[str, dict[str, str | None]] = field(default_factory=dict)


class Target:
    """The table in folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._marks: dict[str, dict[str, str | None]] = {}
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def version(self) -> Version:
        """The newest published version."""
        folder = self._path(f"{self.path}/versions")
        names = [f.getPath().getName() for f in self._fs.listStatus(folder)] if self._fs.exists(folder) else []
        numbers = [int(n[:-5]) for n in names if n.endswith(".json")]
        if not numbers:
            return Version()
        stream = self._fs.open(self._path(f"{self.path}/versions/{max(numbers):09d}.json"))
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return Version(max(numbers), **json.loads(text))

    def rows(self, version: Version | None = None, parts: list[str] | None = None) -> DataFrame | None:
        """Rows of the newest or the given version, or of some of its parts; None for a target that was never written."""
        version = version or self.version()
        if version.schema is None:
            return None
        schema = StructType.fromJson(json.loads(version.schema))
        parts = version.parts if parts is None else parts
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.path}/parts/{p}" for p in parts))

    def _write(self, rows: DataFrame) -> str:
        part = uuid.uuid4().hex
        marked = [f.name for f in rows.schema if f.dataType.simpleString() in MARKED]
        seen = Observation()
        if marked:
            rows = rows.observe(seen, *(F.max(f"`{c}`").cast("string").alias(c) for c in marked))
        rows.write.parquet(f"{self.path}/parts/{part}")
        self._marks[part] = seen.get if marked else {}
        return part

    def high_water_mark(self, column: str, upper=None):
        """Greatest value of ``column``, of those below ``upper`` if given; None when there is none.

        It comes from the maxima kept with the parts. Only parts without one, or with one that isn't below ``upper``, are read.
        """
        version = self.version()
        if version.schema is None:
            return None
        read = MARKED.get(StructType.fromJson(json.loads(version.schema))[column].dataType.simpleString())
        found, unsure = [], []
        for part in version.parts:
            kept = version.marks.get(part, {})
            value = read(kept[column]) if read and kept.get(column) is not None else None
            if column not in kept or (value is not None and upper is not None and value >= upper):
                unsure.append(part)
            else:
                found.append(value)
        if unsure:
            found.append(high_water_mark(self.rows(version, unsure), F.col(f"`{column}`"), upper))
        return max((v for v in found if v is not None), default=None)

    def _publish(self, old: Version, parts: list[str], schema: StructType, loads: list[str]) -> Version:
        marks = {**old.marks, **self._marks}
        new = Version(old.number + 1, parts, schema.json(), loads, {p: marks[p] for p in parts if p in marks})
        text = json.dumps({"parts": new.parts, "schema": new.schema, "loads": new.loads, "marks": new.marks})
        draft, final = self._path(f"{self.path}/versions/{uuid.uuid4().hex}.draft"), self._path(f"{self.path}/versions/{new.number:09d}.json")
        stream = self._fs.create(draft)
        stream.write(bytearray(text.encode()))
        stream.close()
        if self._fs.exists(final) or not self._fs.rename(draft, final):
            raise RuntimeError(f"{self.path} was changed by another job; nothing was published")
        return new

    def overwrite(self, rows: DataFrame) -> Version:
        """Make ``rows`` the whole table."""
        old = self.version()
        return self._publish(old, [self._write(rows)], rows.schema, old.loads)

    def append(self, rows: DataFrame, load: str) -> Version:
        """Add ``rows`` under the name ``load``. When a load of this name is already in, nothing is computed or changed."""
        old = self.version()
        if load in old.loads:
            return old
        return self._publish(old, [*old.parts, self._write(self._like(old, rows))], self._schema(old, rows), [*old.loads, load])

    def replace(self, rows: DataFrame, where: Column) -> Version:
        """Replace the rows for which ``where`` holds by ``rows``, all others stay. Repeating it leaves the same table.

        A row of ``rows`` outside the slice raises and nothing is published. Parts wholly in or outside the slice aren't
        read beyond the columns of ``where``; only parts with both are written again, without the slice.
        """
        old = self.version()
        inside = F.coalesce(where, F.lit(False))
        new = self._write(self._like(old, rows))
        schema = self._schema(old, rows)
        if not self.rows(Version(schema=schema.json()), [new]).where(~inside).isEmpty():
            raise ValueError("rows outside the slice that they replace")
        parts = [new]
        if old.parts:
            name = F.regexp_extract("_metadata.file_path", r"/parts/([0-9a-f]{32})/", 1)
            found = (self.rows(old).select(name.alias("part"), inside.alias("inside"))
                     .groupBy("part").agg(F.bool_or("inside").alias("some"), F.bool_and("inside").alias("all")).collect())
            mixed = [r.part for r in found if r.some and not r.all]
            parts = [r.part for r in found if not r.some] + parts
            if mixed:
                parts.append(self._write(self.rows(old, mixed).where(~inside)))
        return self._publish(old, parts, schema, old.loads)

    def upsert(self, rows: DataFrame, keys: list[str], order: list[str]) -> Version:
        """Keep, of the table and ``rows``, the row with the greatest ``order`` for each key."""
        old = self.version()
        before = self.rows(old)
        merged = rows if before is None else before.unionByName(rows)
        return self._publish(old, [self._write(latest_per_key(merged, keys, order))], self._schema(old, rows), old.loads)

    def changes(self, before: Version, after: Version) -> DataFrame:
        """One row: ``rows_before``, ``removed``, ``added`` and ``rows_after``; rows equal in all columns cancel out, nulls are equal.

        Parts that both versions have are only counted.
        """
        schema = StructType.fromJson(json.loads(after.schema))
        left, right = [p for p in before.parts if p not in after.parts], [p for p in after.parts if p not in before.parts]
        readable = Version(schema=after.schema)
        signed = self.rows(readable, left).withColumn("__n", F.lit(-1)).unionByName(self.rows(readable, right).withColumn("__n", F.lit(1)))
        net = signed.groupBy(*(f"`{c}`" for c in schema.names)).agg(F.sum("__n").alias("__n"))
        moved = net.select(F.greatest(-F.col("__n"), F.lit(0)).alias("removed"), F.greatest("__n", F.lit(0)).alias("added"))
        counts = [self.rows(readable, v.parts).agg(F.count(F.lit(1)).alias(name)) for v, name in ((before, "rows_before"), (after, "rows_after"))]
        every = moved.unionByName(counts[0], allowMissingColumns=True).unionByName(counts[1], allowMissingColumns=True)
        return every.agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("rows_before", "removed", "added", "rows_after")))

    @staticmethod
    def _schema(old: Version, rows: DataFrame) -> StructType:
        return rows.schema if old.schema is None else StructType.fromJson(json.loads(old.schema))

    def _like(self, old: Version, rows: DataFrame) -> DataFrame:
        """``rows`` with the columns in the target's order; other columns than the target's raise."""
        names = self._schema(old, rows).names
        if sorted(names) != sorted(rows.columns):
            raise ValueError(f"columns {sorted(rows.columns)} where the target has {sorted(names)}")
        return rows.select(*(f"`{n}`" for n in names))
