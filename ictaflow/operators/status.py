"""Per-file ingest status from metadata alone, and the failure report.

Every stage that can fail is decided from the recordings catalog and the file
listing, before any signal byte is read, so a failing file never reaches the
decode stage and the status table costs one narrow pass over the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ictaflow.functions.channels import KNOWN_DATASETS

TARGET_FREQ = 256          # Hz after decimation
WINDOW_SECONDS = 1         # window length
FILTER_PAD = 27            # odd-reflection samples at each end of a file
MAX_FAILED_FILES = 5       # a patient with more failed files is flagged


def file_status(recordings: DataFrame, target_freq: int = TARGET_FREQ,
                window_s: int = WINDOW_SECONDS, allow_inexact: bool = False) -> DataFrame:
    """Adds frame counts, decimation factor, window count, the failing stage
    (``load``, ``downsample``, ``chunk`` or null) and its reason.

    A file fails at its first failing stage only. ``allow_inexact`` keeps
    floor division of the rate for rates that are not a multiple of the
    target (the legacy behaviour), instead of rejecting them.
    """
    fb = 2 * F.col("num_channels")
    n_frames = F.try_divide(F.col("data_length"), fb)
    q = (F.when(F.lit(allow_inexact), F.floor(F.col("sample_freq") / target_freq))
         .otherwise(F.when(F.col("sample_freq") % target_freq == 0,
                           F.col("sample_freq") / target_freq))).cast("int")
    df = (recordings
          .withColumn("frame_bytes", fb.cast("bigint"))
          .withColumn("n_frames", F.floor(n_frames).cast("bigint"))
          .withColumn("q", q))
    load_reason = (F.when(F.col("data_file").isNull() | F.col("data_length").isNull(),
                          F.lit("missing_data_file"))
                   .when(F.col("num_channels") < 1, F.lit("no_channels"))
                   .when(F.try_mod(F.col("data_length"), F.col("frame_bytes")) != 0,
                         F.lit("partial_frame")))
    ds_reason = (F.when(F.col("q").isNull() | (F.col("q") < 1),
                        F.lit("rate_not_multiple_of_target"))
                 .when(F.col("n_frames") <= FILTER_PAD, F.lit("too_short_to_filter")))
    chunk_reason = F.when(~F.col("dataset").isin(*KNOWN_DATASETS) | F.col("dataset").isNull(),
                          F.lit("unknown_dataset"))
    df = (df.withColumn("_l", load_reason).withColumn("_d", ds_reason)
          .withColumn("_c", chunk_reason)
          .withColumn("failed_stage",
                      F.when(F.col("_l").isNotNull(), F.lit("load"))
                      .when(F.col("_d").isNotNull(), F.lit("downsample"))
                      .when(F.col("_c").isNotNull(), F.lit("chunk")))
          .withColumn("reason", F.coalesce("_l", "_d", "_c"))
          .drop("_l", "_d", "_c"))
    per_window = target_freq * window_s
    n_out = F.ceil(F.col("n_frames") / F.col("q"))
    return (df.withColumn("n_out_frames", F.when(F.col("failed_stage").isNull(), n_out).cast("bigint"))
            .withColumn("n_windows",
                        F.when(F.col("failed_stage").isNull(),
                               F.floor(F.col("n_out_frames") / per_window)).cast("int")))


def ingest_failures(status: DataFrame, limit: int = MAX_FAILED_FILES) -> DataFrame:
    """Per patient with accepted recordings: files and failures per stage;
    ``over_limit`` when more than ``limit`` files failed, in any order."""
    st = F.col("failed_stage")
    return (status.groupBy("patient_id")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.count_if(st == "load").alias("load_failed"),
                 F.count_if(st == "downsample").alias("downsample_failed"),
                 F.count_if(st == "chunk").alias("chunk_failed"))
            .withColumn("n_failed", F.col("load_failed") + F.col("downsample_failed")
                        + F.col("chunk_failed"))
            .withColumn("over_limit", F.col("n_failed") > limit))
