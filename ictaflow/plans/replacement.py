"""Replacement of legacy chunks by freshly ingested ones, patient by patient."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ictaflow.functions.joins import broadcast_if_small
from ictaflow.plans import chunk_jobs, ingest, versions
from ictaflow.plans.archive import Archive
from ictaflow.session import fresh_dir

REPLACED = ("id bigint, patient_id int, seizure_state int, data_type smallint, origin string, "
            "values array<double>")


def replace_legacy_chunks(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One chunk table from the legacy chunks and a fresh ingest.

    Payloads of the legacy store mix channels, so a patient with at least one
    freshly ingested chunk gets all its fresh chunks and keeps no legacy one.
    Every other patient keeps its valid legacy chunks, repeated ones included.
    Fresh chunks get the ids of :func:`chunk_jobs.assign_chunk_ids`.

    Both inputs are written below ``out`` first and taken up again after a
    stop; rejected legacy rows are in the quarantine of that import. The new
    table is published in one step, so readers never see a patient in part.
    Both inputs are already stored by patient, state and type, so the rewrite
    needs no shuffle.
    """
    out = out or fresh_dir(spark, "replacement")
    legacy = chunk_jobs.import_legacy_chunks(spark, folder, out=f"{out}/legacy")
    ingest.ingest(spark, folder, f"{out}/fresh")
    fresh = ingest.read_chunks(spark, f"{out}/fresh")
    first = chunk_jobs.first_chunk_ids(Archive(spark, folder)).select("recording_id", "num_channels", "first_id")
    number = F.col("first_id") + F.col("chunk_idx") * F.col("num_channels") + F.col("channel_idx")
    new = fresh.join(broadcast_if_small(first), "recording_id").select(
        number.alias("id"), "patient_id", "seizure_state", "data_type", F.lit("fresh").alias("origin"), "values")
    old = (legacy.join(broadcast_if_small(fresh.select("patient_id").distinct()), "patient_id", "left_anti")
           .select("id", "patient_id", "seizure_state", "data_type", F.lit("legacy").alias("origin"), "values"))
    run = versions.new_run_id()
    path = versions.write_version(new.unionByName(old), out, "chunks", run, partition_by=chunk_jobs.CHUNK_PARTITIONS)
    versions.publish(spark, out, ["chunks"], run)
    return spark.read.schema(REPLACED).parquet(path)
