"""Reports and selections over a chunk table (the legacy ``data_chunks``
export or a table written by ingest, which share the key columns
patient_id, seizure_state and data_type).

Each function takes (spark, folder, **parameters) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ictaflow.functions.joins import broadcast_if_small
from ictaflow.operators import payloads, selection, stats
from ictaflow.plans.archive import Archive
from ictaflow.session import ensure_checkpoint_dir
from ictaflow.plans.catalog_reports import busiest_patient


def chunk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Chunks per dataset, patient, type and state with the state's share."""
    a = Archive(spark, folder)
    return stats.chunk_summary(a.legacy, a.patients)


def summary_totals(spark: SparkSession, folder: str) -> DataFrame:
    """True chunk and patient totals per dataset and overall."""
    a = Archive(spark, folder)
    return stats.summary_totals(a.legacy, a.patients)


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient shares of the three states and the pre-seizure ratio."""
    return stats.class_balance(Archive(spark, folder).legacy)


def approx_distinct_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct payloads per patient and the implied duplicate share."""
    return stats.approx_distinct_payloads(Archive(spark, folder).legacy)


def selection_size(spark: SparkSession, folder: str, patient_id: int | None = None,
                   states=selection.DEFAULT_STATES, types=None,
                   page_size: int = selection.DEFAULT_PAGE_SIZE) -> DataFrame:
    """Rows a selection returns and the pages they fill."""
    sel = selection.select_chunks(Archive(spark, folder).legacy, patient_id, states, types)
    return selection.selection_size(sel, page_size)


def select_patient_chunks(spark: SparkSession, folder: str, patient_id: int | None = None,
                          states=selection.DEFAULT_STATES, types=None) -> DataFrame:
    """One patient's chunks by state and type (default: the patient with the
    most chunks)."""
    legacy = Archive(spark, folder).legacy
    pid = patient_id if patient_id is not None else busiest_patient(legacy)
    return (selection.select_chunks(legacy, pid, states, types)
            .select("id", "seizure_state", "data_type", "data"))


def select_cohort_chunks(spark: SparkSession, folder: str, states=selection.DEFAULT_STATES,
                         types=None) -> DataFrame:
    """Training pairs of payload and state over all patients."""
    return (selection.select_chunks(Archive(spark, folder).legacy, None, states, types)
            .select("id", "data", "seizure_state"))


def page_chunks(spark: SparkSession, folder: str, page_no: int = 0,
                page_size: int = selection.DEFAULT_PAGE_SIZE, states=selection.DEFAULT_STATES,
                types=None, patient_id: int | None = None) -> DataFrame:
    """Page ``page_no`` of a selection in id order."""
    sel = selection.select_chunks(Archive(spark, folder).legacy, patient_id, states, types)
    pg = selection.page_of(sel.select("id", "seizure_state", "data_type", "data"), page_no, page_size)
    return pg.select("ordinal", "id", "seizure_state", "data_type", "data")


def shuffle_pages(spark: SparkSession, folder: str, seed: int = 0,
                  page_size: int = selection.DEFAULT_PAGE_SIZE, states=selection.DEFAULT_STATES,
                  types=None) -> DataFrame:
    """Seeded permutation of the pages of a selection, rows kept in place."""
    sel = selection.select_chunks(Archive(spark, folder).legacy, None, states, types)
    return selection.shuffle_pages(selection.numbered(sel.select("id")), seed, page_size)


def training_batches(spark: SparkSession, folder: str, batch_size: int = selection.DEFAULT_BATCH_SIZE,
                     states=selection.DEFAULT_STATES, types=None) -> DataFrame:
    """Numbered batches of examples in id order; the last may be short."""
    sel = selection.select_chunks(Archive(spark, folder).legacy, None, states, types)
    num = selection.numbered(sel.select("id", "seizure_state", "data"))
    return selection.training_batches(num, batch_size)


def unpack_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payload bytes of every chunk as float64 arrays."""
    return payloads.unpack_payloads(Archive(spark, folder).legacy)


def pack_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Float64 arrays (unpacked from the chunk table) back to payload bytes."""
    return payloads.pack_payloads(payloads.unpack_payloads(Archive(spark, folder).legacy))


def bad_payload_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads whose length is not a multiple of 8 bytes."""
    return payloads.bad_payload_lengths(Archive(spark, folder).legacy)


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each payload as unsigned byte tokens 0-255."""
    return payloads.byte_tokens(Archive(spark, folder).legacy)


def legacy_payload_check(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every payload: ok, null_data, bad_length or non_finite."""
    return payloads.legacy_payload_check(Archive(spark, folder).legacy)


def legacy_duplicate_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of chunks equal in every column but id (nulls equal).

    Partial aggregation combines copies map-side; each output row holds the
    ids of one duplicate set, which the report has to list anyway.
    """
    c = Archive(spark, folder).legacy
    g = (duplicate_sets(c).groupBy("keep_id", "patient_id", "seizure_state", "data_type")
         .agg(F.count(F.lit(1)).alias("n_copies"),
              F.array_sort(F.collect_list("id")).alias("ids")))
    return g.select("keep_id", "patient_id", "seizure_state", "data_type", "n_copies",
                    F.slice("ids", 2, F.size("ids")).alias("dup_ids"))


def duplicate_sets(chunks: DataFrame) -> DataFrame:
    """(id, keep_id, keys) for every chunk that has an exact copy.

    Payloads are compared by their SHA-256, so no payload leaves the scan:
    grouping keeps one small row per set, however large the set is, and
    members are then matched to their set. Nulls equal nulls.
    """
    keys = ["patient_id", "seizure_state", "data_type"]
    h = chunks.select("id", *keys, F.sha2("data", 256).alias("_h"))
    ensure_checkpoint_dir(chunks.sparkSession)
    sets = (h.groupBy(*keys, "_h").agg(F.count(F.lit(1)).alias("_n"), F.min("id").alias("keep_id"))
            .where("_n >= 2").select("keep_id", *[F.col(k).alias(f"s_{k}") for k in [*keys, "_h"]]).checkpoint())
    s = broadcast_if_small(sets)
    same = [h[k].eqNullSafe(s[f"s_{k}"]) for k in [*keys, "_h"]]
    return h.join(s, same).select("id", "keep_id", *keys)


def legacy_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Long form of the duplicate report: one row per redundant copy with
    the id it duplicates; no row ever holds a whole set of copies."""
    d = duplicate_sets(Archive(spark, folder).legacy)
    return d.where(F.col("id") != F.col("keep_id")).select(
        "keep_id", F.col("id").alias("dup_id"), "patient_id", "seizure_state", "data_type")


def find_unexpected_patients(spark: SparkSession, folder: str, allow_list=None) -> DataFrame:
    """Distinct chunk patients not on the allow-list of ``pat_N`` names
    (default: the patient folders of the archive)."""
    a = Archive(spark, folder)
    if allow_list is None:
        allowed = a.patients.select("patient_id")
    else:
        names = [(str(n),) for n in allow_list]
        allowed = (spark.createDataFrame(names, "name string")
                   .select(F.regexp_extract("name", r"^pat_([0-9]+)$", 1).try_cast("int")
                           .alias("patient_id")))
    ids = a.legacy.where(F.col("patient_id").isNotNull()).select("patient_id").distinct()
    return ids.join(allowed.where(F.col("patient_id").isNotNull()), "patient_id", "left_anti")
