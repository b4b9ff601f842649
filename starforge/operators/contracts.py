"""Declared warehouse tables and the checks a load runs before touching them.

A ``TableSpec`` is the contract of one target table: its name, its columns
with SQL types (``VARCHAR(n)`` included) and its primary key. Spark's file
tables cannot enforce a primary key, and a cast to ``VARCHAR(n)`` does not
check the length, so the checks here do it: each is a single distributed
aggregate over the rows about to be written.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VARCHAR = re.compile(r"^\s*(?:VARCHAR|CHAR)\s*\(\s*(\d+)\s*\)\s*$", re.IGNORECASE)
_SQL_TYPES: dict[str, T.DataType] = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "INTEGER": T.IntegerType(),
    "STRING": T.StringType(),
    "TEXT": T.StringType(),
    "DATE": T.DateType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "TIMESTAMP": T.TimestampType(),
}


@dataclass(frozen=True)
class TableSpec:
    """A target table: name, ordered (column, SQL type) pairs and primary key."""

    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    comment: str = field(default="", compare=False)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def ddl(self) -> str:
        """Column list for ``CREATE TABLE``; the key is recorded as a table property."""
        return ", ".join(f"`{c}` {t}" for c, t in self.columns)

    def length_limits(self) -> dict[str, int]:
        out = {}
        for c, t in self.columns:
            m = _VARCHAR.match(t)
            if m:
                out[c] = int(m.group(1))
        return out

    def spark_type(self, column: str) -> T.DataType:
        sql = dict(self.columns)[column]
        if _VARCHAR.match(sql):
            return T.StringType()
        return _SQL_TYPES[sql.strip().upper()]


class ContractViolation(ValueError):
    """Rows break a declared key, length or type; nothing was loaded."""


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns by name, cast to the declared types.

    Casts run in ANSI mode, so an overflowing number fails the job. Text over
    a ``VARCHAR(n)`` limit fails too, with the table and column in the message.
    """
    missing = [c for c in spec.column_names if c not in df.columns]
    if missing:
        raise ContractViolation(f"{spec.name}: rows lack column(s) {', '.join(missing)}")
    limits = spec.length_limits()
    cols: list[Column] = []
    for c in spec.column_names:
        value = df[c].cast(spec.spark_type(c))
        if c in limits:
            value = F.when(
                F.length(value) > limits[c],
                F.raise_error(F.lit(f"{spec.name}.{c} is longer than {limits[c]} characters")),
            ).otherwise(value)
        cols.append(value.alias(c))
    return df.select(*cols)


def key_report(df: DataFrame, key: tuple[str, ...] | list[str], *, touch_all: bool = False) -> DataFrame:
    """One row: duplicate_keys (distinct non-NULL keys held by more than one row),
    null_keys (rows with a NULL in any key column) and rows.

    Two aggregates: a count per key value (partial aggregation keeps a hot key
    to one row per map task) and a final count over those groups. With
    ``touch_all`` every column is read through a hash, so column pruning cannot
    skip the casts and checks that ``conform`` attached to non-key columns.
    """
    key = list(key)
    nulls = [F.col(k).isNull().cast("int") for k in key]
    any_null = F.greatest(*nulls) if len(nulls) > 1 else nulls[0]
    counted = F.hash(*[F.col(c) for c in df.columns]) if touch_all else F.lit(1)
    per_key = (
        df.select(*key, any_null.alias("_null"), counted.alias("_touch"))
        .groupBy(*key, "_null")
        .agg(F.count("_touch").alias("_n"))
    )
    return per_key.agg(
        F.coalesce(F.sum(F.when((F.col("_null") == 0) & (F.col("_n") > 1), 1)), F.lit(0)).cast("long").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col("_null") == 1, F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
    )


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row, and NULL if any row lacks a key.

    Returns (key, copies) for each offending value; a key held once is absent.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where((F.col("copies") > 1) | F.col(key).isNull())
