"""Readers for the raw tables a job starts from.

Exports arrive either as one Parquet file per table in a folder or as headed
CSV files. Both are read lazily; Catalyst prunes the columns each job uses and
pushes its filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Takes the field after a row's last column.
SURPLUS = "_surplus_field"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet export ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_csv(spark: SparkSession, path: str | list[str], *, multi_line: bool = True,
             fail_fast: bool = False) -> DataFrame:
    """A headed UTF-8 CSV file (or files) with every column as text.

    Doubled quotes escape a quote and quoted fields may hold commas and line
    breaks. Nothing is inferred: the typed input schemas convert by column
    name, so a missing-value token never turns a numeric column into text and
    ids keep every digit. ``multi_line=False`` lets Spark split large files
    across tasks when no field holds a line break. A short row is padded with
    NULLs and one with more fields than the header fails the job, except for an
    empty field after a trailing comma; ``fail_fast=True`` rejects short rows too.
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST" if fail_fast else "PERMISSIVE")
        .option("encoding", "UTF-8")
        .option("nullValue", None)
        .option("emptyValue", "")
    )
    names = reader.csv(path).columns
    if fail_fast:
        return reader.csv(path)
    # with pruning, Spark's check of a header that is shorter than the schema breaks off
    rows = reader.option("columnPruning", False).schema(T.StructType([T.StructField(n, T.StringType()) for n in (*names, SURPLUS)])).csv(path)
    too_long = F.raise_error(F.concat(F.lit(f"a row has more fields than the header's {len(names)}, beginning with: "), F.col(SURPLUS)))
    return rows.where(F.when(F.col(SURPLUS).isNull(), True).otherwise(too_long.cast("boolean"))).drop(SURPLUS)
