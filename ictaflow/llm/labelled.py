"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; others are left out). The
    sample is picked by a hash of the id, so reruns agree. It is small enough
    to broadcast, so texts are not moved.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(
        F.broadcast(chosen), "doc_id").select("text", F.col("label").cast("int").alias("label"))
