"""Readers for payloads landed as files: JSON session arrays, per-session report folders,
CSV exports with differing header layouts, XML records and stacked sheets.

All of them are distributed scans under a declared schema; nothing is brought to the driver.
"""

from __future__ import annotations

import csv
import gc
import io
import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from campuslake.sources.tables import few_listing_tasks

PARTICIPANT = T.StructType([T.StructField("name", T.StringType()), T.StructField("email", T.StringType())])
REPORT = T.StructType([T.StructField("status", T.StringType()),
                       T.StructField("participants", T.ArrayType(PARTICIPANT))])
SESSION_SCHEMA = T.StructType([
    T.StructField("date_id", T.LongType()), T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("timestamp", T.LongType()),
    T.StructField("zone", T.StringType()), T.StructField("reports", T.ArrayType(REPORT)),
])
REPORT_FILE_SCHEMA = T.StructType([T.StructField("participants", T.ArrayType(PARTICIPANT)),
                                   T.StructField("date_id", T.LongType()), T.StructField("status", T.StringType())])
EXPORT_COLUMNS = ["name", "email", "registration_time", "session_time", "join_time", "exit_time",
                  "attendance_minutes", "attendance_pct", "focus_pct"]

CSV_OPTIONS = {"quote": "\"", "escape": "\"", "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def scan_json_records(spark: SparkSession, path: str, schema: T.StructType = SESSION_SCHEMA) -> DataFrame:
    """Rows of files each holding a (multi-line) JSON array of objects, read under ``schema``."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def scan_keyed_reports(spark: SparkSession, path: str, schema: T.StructType = REPORT_FILE_SCHEMA) -> DataFrame:
    """Participant report files under ``date_id=<id>/status=<status>/`` folders, keys taken from the folders."""
    with few_listing_tasks(spark):
        return spark.read.schema(schema).json(path)


def _by_header(columns: list[str], report: bool, complete: bool = False):
    """Map the cells of each file to ``columns`` by its first line, or list files whose first line names none of them.

    With ``complete`` only files whose first line names all of them are mapped.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        if not gc.get_freeze_count():
            gc.freeze()  # Spark ends each task with a full collection; for small files, going through all loaded modules costs more than parsing
        for batch in batches:
            for name, content in zip(batch.column("file"), batch.column("content")):
                text = io.StringIO(content.as_py().decode("utf-8-sig", "replace"), newline="")
                lines = (cells for cells in csv.reader(text) if cells)
                header = [cell.strip() for cell in next(lines, [])]
                places = {c: header.index(c) for c in columns if c in header}
                if report:
                    if header and not places:
                        yield pa.RecordBatch.from_arrays([pa.array([name.as_py()]), pa.array([",".join(header)])], ["path", "header"])
                elif places and (len(places) == len(columns) or not complete):
                    while part := list(itertools.islice(lines, 10_000)):
                        cells = [[row[places[c]] or None if places.get(c, len(row)) < len(row) else None for row in part] for c in columns]
                        arrays = [pa.array([name.as_py()] * len(part), pa.string()), *(pa.array(c, pa.string()) for c in cells)]
                        yield pa.RecordBatch.from_arrays(arrays, ["file", *columns])

    return run


def export_files(reader: DataFrameReader | DataStreamReader, path: str, file_column: str = "file_name") -> DataFrame:
    """Exports under ``path`` as rows, one per file: ``value``, the content, and ``file_column``, from the partition folder it sits in."""
    return reader.format("text").schema(f"value string, `{file_column}` string").option("wholetext", True).load(path)


def parse_exports(exports: DataFrame, columns: list[str] = EXPORT_COLUMNS, file_column: str = "file_name", complete: bool = False) -> DataFrame:
    """Lines of the CSV exports that :func:`export_files` gives, with ``columns`` in any order, more or fewer.

    Header and lines come from one read of each file, of any width; a task holds one file at a time, 2 GB at most. Columns a
    file lacks and blank cells are null; with ``complete``, files that lack a column are skipped whole. A file whose first line
    names none of the columns has no readable rows; :func:`unreadable_exports` lists such files.
    """
    text = ", ".join(f"`{c}` string" for c in columns)
    contents = exports.select(F.col(file_column).alias("file"), F.col("value").cast("binary").alias("content"))
    return contents.mapInArrow(_by_header(columns, False, complete), f"file string, {text}").withColumnRenamed("file", file_column)


def scan_exports(spark: SparkSession, path: str, columns: list[str] = EXPORT_COLUMNS,
                 file_column: str = "file_name", complete: bool = False) -> DataFrame:
    """CSV exports under ``path``, each file read by its own header; see :func:`parse_exports`."""
    with few_listing_tasks(spark):
        exports = export_files(spark.read, path, file_column)
    return parse_exports(exports, columns, file_column, complete)


def unreadable_exports(spark: SparkSession, path: str, columns: list[str] = EXPORT_COLUMNS, file_column: str = "file_name") -> DataFrame:
    """``(path, header)`` of export files whose first line names none of ``columns``."""
    contents = export_files(spark.read, path, file_column).select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("content"))
    return contents.mapInArrow(_by_header(columns, True), "path string, header string")


def scan_xml_records(spark: SparkSession, path: str, row_tag: str, schema: T.StructType | str | None = None) -> DataFrame:
    """One row per ``row_tag`` element, parsed record by record (a missing tag only nulls that field); blanks around texts stay."""
    reader = spark.read.format("xml").option("rowTag", row_tag).option("ignoreSurroundingSpaces", False)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def scan_sheets(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Stacked sheet rows landed as JSON lines carrying ``sheet_no`` and ``row_no``."""
    return spark.read.schema(schema).json(path)
