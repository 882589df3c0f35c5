"""Scans of stored tables with fixed schemas (no inference).

A *tables folder* holds one Parquet dataset per table name, as
``<folder>/<name>.parquet``. Catalog and chunk tables written by the jobs use
the same layout, so every job reads its inputs through :func:`read_table`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ictaflow.schemas import INPUT_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan because the
    schema is given up front and callers select/filter lazily.
    """
    schema = schema or INPUT_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_jdbc_chunks(spark: SparkSession, url: str, table: str,
                     lower_id: int, upper_id: int, num_partitions: int,
                     properties: dict | None = None) -> DataFrame:
    """Import a chunk table from an existing relational store, split on ``id``
    into ``num_partitions`` parallel range queries."""
    return spark.read.jdbc(
        url=url, table=table, column="id", lowerBound=lower_id,
        upperBound=upper_id, numPartitions=num_partitions,
        properties=properties or {})
