"""Exactly-once bookkeeping for ``foreachBatch`` sinks.

Structured Streaming replays a micro-batch after a failure with the same
batch id. A sink here writes each batch's rows to a new folder and then
appends (batch_id, folder) to a commit log; a replayed batch whose id is
already committed is skipped, and a batch that died half-written left only
an uncommitted folder that readers never see. Nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ictaflow.plans.versions import path_exists

LOG = "batch_id bigint, folder string"


def committed(spark: SparkSession, out: str, name: str) -> DataFrame | None:
    log = f"{out}/_commits/{name}"
    if not path_exists(spark, log):
        return None
    return (spark.read.schema(LOG).parquet(log).groupBy("batch_id")
            .agg(F.min("folder").alias("folder")))


def is_committed(spark: SparkSession, out: str, name: str, batch_id: int) -> bool:
    c = committed(spark, out, name)
    return c is not None and c.where(F.col("batch_id") == batch_id).limit(1).count() > 0


def write_batch(df: DataFrame, out: str, name: str, batch_id: int) -> str:
    folder = f"{out}/{name}/batch={batch_id}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(folder)
    return folder


def commit(spark: SparkSession, out: str, name: str, batch_id: int, folder: str) -> None:
    row = F.lit(int(batch_id)).cast("bigint").alias("batch_id"), F.lit(folder).alias("folder")
    (spark.range(0, 1, numPartitions=1).select(*row)
     .write.mode("append").parquet(f"{out}/_commits/{name}"))


def read_committed(spark: SparkSession, out: str, name: str, schema=None) -> DataFrame | None:
    c = committed(spark, out, name)
    if c is None:
        return None
    folders = [r["folder"] for r in c.orderBy("batch_id").collect()]
    if not folders:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*folders)


def latest_committed(spark: SparkSession, out: str, name: str) -> DataFrame | None:
    c = committed(spark, out, name)
    if c is None:
        return None
    row = c.orderBy(F.desc("batch_id")).first()
    return None if row is None else spark.read.parquet(row["folder"])
