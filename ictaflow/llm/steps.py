"""Intermediate results of iterative jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ictaflow.session import fresh_dir


def saved(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written to the shared work folder and read back.

    This cuts the lineage like a checkpoint and also gives the optimizer their
    true size; size estimates of checkpointed joins multiply from step to step.
    """
    folder = fresh_dir(df.sparkSession, "step")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
