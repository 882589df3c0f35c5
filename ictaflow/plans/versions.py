"""Versioned output tables: write a new version, then publish it.

A job writes each table it produces to ``<out>/<name>/v=<run_id>`` and, only
after every write of the run has committed, appends one manifest row per
table to ``<out>/_versions``. Readers resolve the latest published version of
a table through the manifest, so they switch to new data only once it is
complete, and nothing is ever deleted or overwritten in place.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_run_id() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def version_path(out: str, name: str, run_id: str) -> str:
    return f"{out}/{name}/v={run_id}"


def write_version(df: DataFrame, out: str, name: str, run_id: str,
                  partition_by: list[str] | None = None) -> str:
    path = version_path(out, name, run_id)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def publish(spark: SparkSession, out: str, names: list[str], run_id: str) -> None:
    """Make ``run_id`` the current version of ``names`` (one manifest file)."""
    rows = [(n, run_id) for n in names]
    (spark.createDataFrame(rows, "name string, run_id string")
     .withColumn("published_at", F.current_timestamp())
     .coalesce(1).write.mode("append").parquet(f"{out}/_versions"))


def current_run(spark: SparkSession, out: str, name: str) -> str | None:
    if not path_exists(spark, f"{out}/_versions"):
        return None
    row = (spark.read.parquet(f"{out}/_versions").where(F.col("name") == name)
           .orderBy(F.desc("published_at"), F.desc("run_id")).first())
    return None if row is None else row["run_id"]


def read_current(spark: SparkSession, out: str, name: str) -> DataFrame | None:
    run = current_run(spark, out, name)
    if run is None:
        return None
    return spark.read.parquet(version_path(out, name, run))
