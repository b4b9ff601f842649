"""Session settings and shared working folders.

Jobs that cut lineage or stage intermediate tables write under the shared
folder the cluster names in ``spark.checkpoint.dir``. Only when a session has
none (a local run) is the warehouse folder used in its place.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "starforge", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs rely on (UTC, ANSI casts, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Set the context's checkpoint folder from the session setting if it has none."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return checkpoint_root(spark)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return os.path.join(root, "starforge", f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def temporary_work_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder for one run's intermediate tables, removed when the block ends."""
    folder = new_work_dir(spark, name)
    try:
        yield folder
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def ship_with_tasks(module_name: str) -> None:
    """Send a module's code along with the Python functions Spark runs on executors.

    Functions handed to ``mapInArrow`` or ``applyInPandas`` are pickled by
    reference by default, which needs the package installed on every
    executor. Registering their module by value makes each task carry the
    code it needs, so the library also runs where it was not installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
