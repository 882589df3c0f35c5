"""Catalog operators: header validation, channels, dataset attachment and the
recordings table.

All of them work on small metadata tables (one row per file or per channel)
with column expressions; the only joins are key equi-joins that Spark can
broadcast or sort-merge as sizes dictate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ictaflow.functions.channels import INV_SURFACE_NAMES, channel_type
from ictaflow.schemas import RECORDING_COLUMNS

# Fields a header must carry, in the order their reasons are reported.
REQUIRED_FIELDS = ("start_ts", "num_samples", "sample_freq", "num_channels",
                   "adm_id", "rec_id", "duration_in_sec", "elec_names")


def validate_headers(headers: DataFrame) -> DataFrame:
    """Adds ``reasons`` (array, in a fixed order) and ``valid`` to parsed
    headers. ``conversion_factor`` and ``sample_bytes`` never reject."""
    checks = [F.when(F.col(f).isNull(), F.lit(f"missing_or_invalid_{f}"))
              for f in REQUIRED_FIELDS]
    checks.append(F.when(F.size("elec_names") < F.col("num_channels"),
                         F.lit("too_few_names")))
    reasons = F.filter(F.array(*checks), lambda r: r.isNotNull())
    return (headers.withColumn("reasons", reasons)
            .withColumn("valid", F.size("reasons") == 0))


def explode_channels(accepted: DataFrame) -> DataFrame:
    """One row per (recording_id, channel_idx) below num_channels with its
    electrode name; extra names are dropped, repeated names kept."""
    return accepted.select(
        "recording_id",
        F.posexplode(F.slice("elec_names", 1, F.col("num_channels")))
        .alias("channel_idx", "electrode")
    ).select("recording_id", F.col("channel_idx").cast("int"), "electrode")


def classify_channels(channels: DataFrame, recording_datasets: DataFrame,
                      inv_surface_names=INV_SURFACE_NAMES) -> DataFrame:
    """Adds dataset and data_type to explode_channels rows. Recordings of a
    dataset other than inv or surf get no rows."""
    return (channels.join(recording_datasets.select("recording_id", "dataset"),
                          "recording_id")
            .withColumn("data_type", channel_type(F.col("electrode"), F.col("dataset"),
                                                  inv_surface_names))
            .where(F.col("data_type").isNotNull())
            .select("recording_id", "channel_idx", "electrode", "dataset", "data_type"))


def channel_type_arrays(recordings: DataFrame,
                        inv_surface_names=INV_SURFACE_NAMES) -> DataFrame:
    """Per recording, the data types of its channels in channel order, as
    one array (no explode, no shuffle)."""
    names = F.slice("elec_names", 1, F.col("num_channels"))
    return recordings.withColumn(
        "channel_types",
        F.transform(names, lambda e: channel_type(e, F.col("dataset"), inv_surface_names)))


def attach_dataset(accepted: DataFrame, patients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Joins each recording (with ``dataset`` and ``patient_id`` from its path)
    to exactly one discovered patient. Returns (attached, orphans)."""
    key = ["dataset", "patient_id"]
    counts = patients.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    joined = accepted.join(counts, key, "left")
    attached = (joined.where(F.col("_n") == 1)
                .select("recording_id", "patient_id", "dataset"))
    orphans = (joined.where(F.col("_n").isNull() | (F.col("_n") != 1))
               .select("recording_id", "patient_id", "dataset",
                       F.when(F.col("_n").isNull(), F.lit("no_patient"))
                       .otherwise(F.lit("ambiguous_patient")).alias("reason")))
    return attached, orphans


def recordings_table(found: DataFrame, validated: DataFrame) -> DataFrame:
    """The recordings catalog: discovered headers (known root, exact ``.head``
    suffix, present in the header texts) whose parse is valid."""
    fields = validated.where(F.col("valid")).drop("recording_id", "valid", "reasons")
    return (found.join(fields, found["head_path"] == fields["path"])
            .select(*RECORDING_COLUMNS, "data_length"))
