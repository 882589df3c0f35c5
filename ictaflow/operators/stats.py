"""Chunk statistics.

Every report aggregates the chunk table first (map-side partial
aggregation, one row per group per task) and only then joins the small
patient/dataset tables, so no chunk row is ever shuffled or broadcast and a
patient holding a large share of the rows costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ictaflow.functions.joins import broadcast_if_small

GROUP_KEYS = ["patient_id", "data_type", "seizure_state"]


def chunk_counts(chunks: DataFrame) -> DataFrame:
    """(patient_id, data_type, seizure_state) -> n_chunks; nulls are groups."""
    return chunks.groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("n_chunks"))


def _patient_dataset(patients: DataFrame) -> DataFrame:
    return patients.select("patient_id", "dataset")


def chunk_summary(chunks: DataFrame, patients: DataFrame) -> DataFrame:
    """Counts per (dataset, patient_id, data_type, seizure_state) with the
    state's share within its (dataset, patient_id, data_type)."""
    counts = chunk_counts(chunks)
    g = counts.join(broadcast_if_small(_patient_dataset(patients)), "patient_id", "left")
    w = Window.partitionBy("dataset", "patient_id", "data_type")
    return (g.withColumn("share", F.col("n_chunks") / F.sum("n_chunks").over(w))
            .select("dataset", "patient_id", "data_type", "seizure_state", "n_chunks", "share"))


def summary_totals(chunks: DataFrame, patients: DataFrame) -> DataFrame:
    """Per dataset and overall (dataset null): patients with or without
    chunks, and chunks, repeats included."""
    per_patient = chunks.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"))
    pd_ = _patient_dataset(patients)
    per_ds = (pd_.join(per_patient, "patient_id", "left")
              .groupBy("dataset")
              .agg(F.countDistinct("patient_id").alias("n_patients"),
                   F.coalesce(F.sum("n"), F.lit(0)).alias("n_chunks")))
    # Overall row: one aggregate over chunk counts and patient ids together.
    both = (per_patient.select(F.lit(None).cast("int").alias("pid"), "n")
            .unionByName(pd_.select(F.col("patient_id").alias("pid"),
                                    F.lit(0).cast("bigint").alias("n"))))
    overall = both.agg(F.countDistinct("pid").alias("n_patients"),
                       F.coalesce(F.sum("n"), F.lit(0)).alias("n_chunks")).select(
        F.lit(None).cast("string").alias("dataset"), "n_patients", "n_chunks")
    return per_ds.select("dataset", "n_patients", "n_chunks").unionByName(overall)


def chunk_statistics(chunks: DataFrame, patients: DataFrame) -> DataFrame:
    """Group, dataset and overall levels in one table."""
    grp = chunk_summary(chunks, patients).select(
        F.lit("group").alias("level"), "dataset", "patient_id", "data_type",
        "seizure_state", "n_chunks", "share", F.lit(None).cast("bigint").alias("n_patients"))
    tot = summary_totals(chunks, patients)
    ds = tot.where(F.col("dataset").isNotNull()).select(
        F.lit("dataset").alias("level"), "dataset",
        F.lit(None).cast("int").alias("patient_id"),
        F.lit(None).cast("smallint").alias("data_type"),
        F.lit(None).cast("int").alias("seizure_state"),
        "n_chunks", F.lit(None).cast("double").alias("share"), "n_patients")
    al = tot.where(F.col("dataset").isNull()).select(
        F.lit("all").alias("level"), F.lit(None).cast("string").alias("dataset"),
        F.lit(None).cast("int").alias("patient_id"),
        F.lit(None).cast("smallint").alias("data_type"),
        F.lit(None).cast("int").alias("seizure_state"),
        "n_chunks", F.lit(None).cast("double").alias("share"), "n_patients")
    return grp.unionByName(ds).unionByName(al)


def class_balance(chunks: DataFrame) -> DataFrame:
    """Per patient: chunks in states 0, 1 and 2 and the pre-seizure ratio."""
    c = chunks.where(F.col("patient_id").isNotNull() & F.col("seizure_state").isin(0, 1, 2))
    st = F.col("seizure_state")
    return (c.groupBy("patient_id")
            .agg(F.count_if(st == 0).alias("n0"), F.count_if(st == 1).alias("n1"),
                 F.count_if(st == 2).alias("n2"))
            .withColumn("n_total", F.col("n0") + F.col("n1") + F.col("n2"))
            .withColumn("pre_ratio", F.when(F.col("n0") > 0, F.col("n2") / F.col("n0"))))


def seizure_counts(patients: DataFrame, seizures_with_ds: DataFrame) -> DataFrame:
    """Seizures per discovered patient, 0 when none; seizures of folders that
    are not patients are not counted."""
    s = seizures_with_ds.groupBy("dataset", "patient_id").agg(F.count(F.lit(1)).alias("n"))
    return (patients.select("dataset", "patient_id")
            .join(s, ["dataset", "patient_id"], "left")
            .select("dataset", "patient_id", F.coalesce("n", F.lit(0)).cast("bigint")
                    .alias("n_seizures")))


def approx_distinct_payloads(chunks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per patient: exact rows and a HyperLogLog++ estimate of distinct
    non-null payloads (relative standard deviation ``rsd``)."""
    c = chunks.where(F.col("patient_id").isNotNull())
    return (c.groupBy("patient_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct(F.col("data"), rsd).cast("double")
                 .alias("n_distinct_est"))
            .withColumn("dup_share_est", 1 - F.col("n_distinct_est") / F.col("n_rows")))
