"""Zip archives of CSV exports, expanded on the executors.

An archive arrives as one row holding its path and bytes (a ``binaryFile``
listing of a landing folder, or a table of the same shape). Python is only
used where Spark has no reader: opening the zip and splitting each member's
CSV text into records. That runs inside ``mapInArrow`` on the executors, one
archive at a time, streaming each member and emitting Arrow batches of
bounded size, so no archive is ever held whole as rows in memory and nothing
passes through the driver. Each record leaves Python as a map from header
name to field text; everything after that (choosing columns by name, missing
tokens, casts, joins, staging) is ordinary Spark.

Members are read as UTF-8 CSV with a header row and standard quoting:
doubled quotes stand for a quote and quoted fields may hold commas and line
breaks. A record shorter than the header is padded with NULLs; fields beyond
the header fail the job; blank lines are skipped.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.session import ship_with_tasks

ship_with_tasks(__name__)

MEMBER_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("is_input", T.BooleanType()),
    T.StructField("bytes", T.LongType()),
])

RECORD_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("row_number", T.LongType()),
    T.StructField("record", T.MapType(T.StringType(), T.StringType())),
])

# Rows per Arrow batch handed back to Spark.
BATCH_ROWS = 4096


def is_input_member(name: str) -> bool:
    """A member the ingest reads: at the top level and named ``*.csv`` (lower case, exact)."""
    return "/" not in name and name.endswith(".csv")


def zip_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Zip files, given one by one or by folder: path, modification_time, length and content.

    A file is only opened if its content is used.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option("recursiveFileLookup", True)
    return files.load(list(paths)).select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content")


def _open_each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, zipfile.ZipFile]]:
    """Path and open zip of one archive after the other, reading its bytes where they are."""
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            with zipfile.ZipFile(pa.BufferReader(content.as_buffer())) as archive:
                yield path.as_py(), archive


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, archive in _open_each(batches):
        paths, members, flags, sizes = [], [], [], []
        for info in archive.infolist():
            if info.is_dir():
                continue
            paths.append(path)
            members.append(info.filename)
            flags.append(is_input_member(info.filename))
            sizes.append(info.file_size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array(members, pa.string()),
             pa.array(flags, pa.bool_()), pa.array(sizes, pa.int64())],
            names=["path", "member", "is_input", "bytes"],
        )


def members(archives: DataFrame) -> DataFrame:
    """One row per member of each archive: path, member name, is_input, uncompressed bytes.

    Reads only each zip's directory, not the member data.
    """
    return archives.select("path", "content").mapInArrow(_list_members, MEMBER_SCHEMA)


def _records_batch(rows: list[tuple[str, str, int, list]]) -> pa.RecordBatch:
    path, member, number, record = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(path, pa.string()), pa.array(member, pa.string()), pa.array(number, pa.int64()),
         pa.array(record, pa.map_(pa.string(), pa.string()))],
        names=["path", "member", "row_number", "record"],
    )


def _member_records(archive: zipfile.ZipFile, name: str) -> Iterator[tuple[int, list]]:
    """The header's names, without values, as number 0, then each numbered record."""
    with archive.open(name) as raw:
        text = io.TextIOWrapper(raw, encoding="utf-8-sig", newline="")
        csv.field_size_limit(sys.maxsize)  # a field may be as long as its archive
        reader = csv.reader(text, delimiter=",", quotechar='"', doublequote=True, strict=False)
        header = None
        number = 0
        for fields in reader:
            if not fields:
                continue
            if header is None:
                header = []
                for h in fields:
                    if h not in header:
                        header.append(h)
                width = len(fields)
                positions = {h: fields.index(h) for h in header}
                yield 0, [(h, None) for h in header]
                continue
            number += 1
            if len(fields) > width:
                raise ValueError(f"{name}, row {number}: {len(fields)} fields under a header of {width}")
            padded = fields + [None] * (width - len(fields)) if len(fields) < width else fields
            yield number, [(h, padded[i]) for h, i in positions.items()]
        if header is None:
            yield 0, []


def _expand(wanted: frozenset[str] | None, with_entries: bool):
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[tuple[str, str | None, int, list | None]] = []
        for path, archive in _open_each(batches):
            if with_entries:
                pending.append((path, None, 0, None))
            for info in archive.infolist():
                name = info.filename
                if info.is_dir() or not is_input_member(name):
                    continue
                if wanted is not None and name not in wanted:
                    continue
                for number, record in _member_records(archive, name):
                    if number or with_entries:
                        pending.append((path, name, number, record))
                    if len(pending) >= BATCH_ROWS:
                        yield _records_batch(pending)
                        pending = []
        if pending:
            yield _records_batch(pending)
    return expand


def records(archives: DataFrame, only: tuple[str, ...] | None = None, with_entries: bool = False) -> DataFrame:
    """Data records of the top-level ``.csv`` members of each archive.

    One row per record: path, member, row_number (1-based, header excluded)
    and the record as a map from header name to field text. ``only`` limits
    the members by exact name, e.g. ``("games.csv",)``. ``with_entries`` adds
    rows numbered 0: one for each member, whose record has the header's names
    without values, and one without member and record for the archive, so that
    those without data show as well.
    """
    wanted = frozenset(only) if only else None
    return archives.select("path", "content").mapInArrow(_expand(wanted, with_entries), RECORD_SCHEMA)


def columns_from_records(recs: DataFrame, names: tuple[str, ...], what: str) -> DataFrame:
    """path plus one text column per name, taken from each record by header name.

    A member whose header lacks one of ``names`` fails the job, naming the
    column and the archive.
    """
    present = F.lit(True)
    for n in names:
        present = present & F.map_contains_key("record", F.lit(n))
    missing_error = F.raise_error(F.concat(
        F.lit(f"{what} member lacks a required column ({', '.join(names)}) in "), F.col("path")
    ))
    cols = [F.when(present, F.col("record")[n]).otherwise(missing_error).alias(n) for n in names]
    return recs.select("path", *cols)
