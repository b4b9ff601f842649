"""Loading tables: ensure, recreate, append, replace, merge and publish a star.

Targets are catalog tables stored as Parquet. A table's declared column
types (``VARCHAR(n)`` included) live in its definition, and its primary key
is recorded as the ``primary_key`` table property and checked here, because
file tables cannot enforce one.

Publishing never leaves a half-written target: rows are first written once
to a fresh folder (conformed to the declared types, so a bad value fails the
write), keys are checked on those files, and only then are the targets
pointed at the new files. A stop before that point leaves every target as it
was; rerunning the job rebuilds the same rows.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.contracts import ContractViolation, TableSpec, conform, key_report
from starforge.session import new_work_dir

log = logging.getLogger("starforge.sinks")


def qualified(database: str | None, name: str) -> str:
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def fresh_database(spark: SparkSession, prefix: str) -> str:
    """Create a new, empty database with a unique name under the checkpoint root."""
    folder = new_work_dir(spark, prefix)
    name = prefix + "_" + folder.rsplit("-", 1)[-1]
    ensure_database(spark, name, folder)
    return name


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def version_folder(spark: SparkSession, database: str, name: str) -> str:
    """A new folder for one version of a table's files, inside the database's own location.

    Published tables point at these folders, so their data lives with the
    database rather than in a scratch area.
    """
    location = spark.catalog.getDatabase(database).locationUri if database else None
    if not location:
        return new_work_dir(spark, name)
    return os.path.join(location.rstrip("/"), "_versions", os.path.basename(new_work_dir(spark, name)))


def _properties(spec: TableSpec) -> str:
    return f"TBLPROPERTIES ('primary_key' = '{','.join(spec.key)}')"


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table.replace("`", ""))


def ensure_table(spark: SparkSession, table: str, spec: TableSpec) -> bool:
    """Create ``table`` with the declared columns and key if it is absent.

    An existing table, its definition and its rows are left alone. Returns
    True when the table was created.
    """
    existed = table_exists(spark, table)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({spec.ddl()}) USING parquet {_properties(spec)}")
    return not existed


def recreate_table(spark: SparkSession, table: str, spec: TableSpec, location: str | None = None) -> None:
    """Drop ``table`` if present and create it again, typed, with the declared key.

    With ``location`` the new table reads the files already written there.
    """
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE {table} ({spec.ddl()}) USING parquet{where} {_properties(spec)}")


def append_by_name(spark: SparkSession, df: DataFrame, table: str, spec: TableSpec) -> None:
    """Insert rows into an existing table, matching columns by name.

    Fails, leaving the table unchanged, if a new row repeats a key already in
    the table or in the batch. ``insertInto`` is positional, so the rows are
    first put into the declared column order.
    """
    rows = conform(df, spec)
    keys = spark.table(table).select(*spec.key).unionByName(rows.select(*spec.key))
    report = key_report(keys, spec.key).first()
    if report["duplicate_keys"] or report["null_keys"]:
        raise ContractViolation(
            f"{table}: append would give {report['duplicate_keys']} repeated and "
            f"{report['null_keys']} NULL key value(s)"
        )
    rows.write.insertInto(table)


def replace_rows(spark: SparkSession, df: DataFrame, table: str, spec: TableSpec) -> None:
    """Replace every row of an existing table, keeping its definition and declared types.

    The rows must not be read from ``table`` itself; use ``merge_by_key`` for that.
    """
    conform(df, spec).write.insertInto(table, overwrite=True)


def stage(spark: SparkSession, df: DataFrame, spec: TableSpec, folder: str) -> DataFrame:
    """Write the conformed rows once to ``folder`` and return them read back.

    The write evaluates every declared-type check; the read-back cuts the
    lineage, so later steps never recompute the build.
    """
    conform(df, spec).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def check_staged(staged: Mapping[str, tuple[DataFrame, TableSpec]]) -> None:
    """Fail unless every staged table has unique, non-NULL keys."""
    problems = []
    for name, (df, spec) in staged.items():
        r = key_report(df, spec.key).first()
        if r["duplicate_keys"] or r["null_keys"]:
            problems.append(f"{name}: {r['duplicate_keys']} repeated and {r['null_keys']} NULL key value(s)")
    if problems:
        raise ContractViolation("; ".join(problems))


def row_count_report(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """(table_name, row_count) read back from each target table."""
    parts = [
        spark.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, t in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_star(spark: SparkSession, database: str, tables: Mapping[str, DataFrame],
                 specs: Mapping[str, TableSpec], *, mode: str) -> DataFrame:
    """Validate and load a whole star, then return its load report.

    ``mode="recreate"`` drops and recreates every target (full refresh);
    ``mode="replace"`` creates absent targets and replaces the rows of
    existing ones, keeping their definitions. Rows are staged and checked for
    every table before any target changes.
    """
    if mode not in ("recreate", "replace"):
        raise ValueError(f"unknown mode {mode!r}")
    ensure_database(spark, database)
    run_dir = version_folder(spark, database, "load")
    staged = {
        name: (stage(spark, tables[name], spec, os.path.join(run_dir, name)), spec)
        for name, spec in specs.items()
    }
    check_staged(staged)
    targets = {}
    for name, spec in specs.items():
        target = qualified(database, name)
        folder = os.path.join(run_dir, name)
        if mode == "recreate":
            recreate_table(spark, target, spec, folder)
        else:
            ensure_table(spark, target, spec)
            spark.sql(f"ALTER TABLE {target} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(target.replace("`", ""))
        targets[name] = target
    report = row_count_report(spark, targets)
    for row in report.collect():
        log.info("loaded %s.%s: %d rows", database, row["table_name"], row["row_count"])
    return report


def merge_by_key(spark: SparkSession, table: str, spec: TableSpec, changes: DataFrame,
                 deleted: str = "_deleted") -> None:
    """Merge keyed changes into ``table``: replace or insert changed rows, remove deleted keys.

    ``changes`` holds one row per key with the declared columns plus boolean
    column ``deleted``. The merged rows are written to a new folder and the
    table is pointed at it, so the table is never half-merged; merging the
    same changes twice gives the same table.
    """
    current = spark.table(table)
    keys = changes.select(*spec.key)
    kept = current.join(keys, list(spec.key), "left_anti")
    upserts = changes.where(~F.col(deleted)).select(*spec.column_names)
    merged = conform(kept.unionByName(upserts), spec)
    database = table.replace("`", "").split(".")[0] if "." in table else None
    folder = version_folder(spark, database, f"{table.replace('`', '').replace('.', '-')}-merge")
    merged.write.parquet(folder)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table.replace("`", ""))


def jdbc_write(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None, *,
               batch_size: int = 10_000, num_partitions: int | None = None, truncate: bool = True) -> None:
    """Replace the rows of an existing database table in batched inserts.

    ``truncate=True`` empties the table instead of dropping it, so the
    database keeps its own key and column types. ``num_partitions`` bounds
    the number of concurrent connections. Each task commits its own
    partition, so a failed run is repaired by running it again: the truncate
    clears any partial rows first.
    """
    writer = df if num_partitions is None else df.coalesce(num_partitions)
    (
        writer.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option("truncate", truncate)
        .options(**dict(properties or {}))
        .mode("overwrite")
        .save()
    )


def jdbc_read(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(
        **dict(properties or {})
    ).load()
