"""Metadata reports over one tables folder.

Each function takes (spark, folder, **parameters) and returns a DataFrame
with the columns a user of the report expects. Parameters default to values
derived from the data (for example the busiest patient), never to fixed ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ictaflow.functions.paths import archive_root, dataset_of_root
from ictaflow.operators import catalog, folds, labels, status, timeline
from ictaflow.operators.stats import seizure_counts as _seizure_counts
from ictaflow.plans.archive import Archive
from ictaflow.sources import archive as archive_src
from ictaflow.sources import headers as header_src


def busiest_patient(df: DataFrame, col: str = "patient_id") -> int | None:
    """The non-null patient id with the most rows in ``df`` (ties: smallest)."""
    row = (df.where(F.col(col).isNotNull()).groupBy(col).count()
           .orderBy(F.desc("count"), F.asc(col)).first())
    return None if row is None else int(row[col])


def discover_patients(spark: SparkSession, folder: str) -> DataFrame:
    """One row per patient folder under a known root, with its dataset."""
    return Archive(spark, folder).patients


def unknown_root_folders(spark: SparkSession, folder: str) -> DataFrame:
    return archive_src.unknown_root_folders(Archive(spark, folder).tree)


def discover_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Every recording header with its data file of the same stem."""
    return Archive(spark, folder).found


def read_seizure_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Typed seizure rows of every list; rejects are in rejected_seizure_lines."""
    return Archive(spark, folder).seizures


def rejected_seizure_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines that fail to parse, with the first failing rule."""
    return Archive(spark, folder).rejected_lines


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per header text; invalid fields are null."""
    return Archive(spark, folder).headers.drop("path")


def validate_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Every header with valid and the ordered list of rejection reasons."""
    return Archive(spark, folder).validated.select("recording_id", "valid", "reasons")


def header_reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected headers per dataset and reason (a header counts under each)."""
    v = Archive(spark, folder).validated.where(~F.col("valid"))
    ds = F.coalesce(dataset_of_root(archive_root(F.col("path"))), F.lit("other"))
    return (v.select(ds.alias("dataset"), F.explode("reasons").alias("reason"))
            .groupBy("dataset", "reason").agg(F.count(F.lit(1)).alias("n_headers")))


def header_field_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Headers whose pat_id differs from the folder or that repeat a key."""
    return header_src.header_field_conflicts(Archive(spark, folder).head_texts)


def explode_channels(spark: SparkSession, folder: str) -> DataFrame:
    """One row per electrode position of each accepted header."""
    return catalog.explode_channels(Archive(spark, folder).accepted)


def classify_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Electrodes of the recordings catalog with dataset and data type."""
    return Archive(spark, folder).channels


def attach_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted headers joined to exactly one discovered patient."""
    a = Archive(spark, folder)
    acc = a.found.join(a.accepted.select(F.col("path").alias("head_path")), "head_path")
    attached, _ = catalog.attach_dataset(acc.select("recording_id", "patient_id", "dataset"),
                                         a.patients)
    return attached


def recording_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted headers with no (or more than one) matching patient row,
    including headers under unknown roots."""
    a = Archive(spark, folder)
    acc = a.accepted.select(
        "recording_id", F.col("path"),
        dataset_of_root(archive_root(F.col("path"))).alias("dataset"),
        F.regexp_extract("path", r"/pat_([0-9]+)/", 1).try_cast("int").alias("patient_id"))
    _, orphans = catalog.attach_dataset(acc.drop("path"), a.patients)
    return orphans


def recordings(spark: SparkSession, folder: str) -> DataFrame:
    """The recordings catalog (accepted headers with their data file)."""
    return Archive(spark, folder).recordings.drop("data_length")


def patient_seizures(spark: SparkSession, folder: str, patient_id: int | None = None) -> DataFrame:
    """One patient's seizures in onset order (default: the patient with the
    most seizure rows)."""
    a = Archive(spark, folder)
    pid = patient_id if patient_id is not None else busiest_patient(a.seizures)
    return (a.seizures.where(F.col("patient_id") == F.lit(pid))
            .orderBy("onset_ts", "offset_ts", "line_no")
            .select("line_no", "onset_ts", "offset_ts", "onset_sample", "offset_sample"))


def patient_recordings(spark: SparkSession, folder: str, patient_id: int | None = None) -> DataFrame:
    """One patient's accepted recordings in start order (default: the patient
    with the most recordings)."""
    a = Archive(spark, folder)
    pid = patient_id if patient_id is not None else busiest_patient(a.recordings)
    return (a.recordings.where(F.col("patient_id") == F.lit(pid))
            .orderBy("start_ts", "recording_id")
            .select("recording_id", "start_ts", "sample_freq", "num_channels",
                    "duration_in_sec", "rec_id", "data_file"))


def seizure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Seizures per discovered patient, including zero."""
    a = Archive(spark, folder)
    return _seizure_counts(a.patients, timeline.seizures_with_dataset(a.seizures))


def deliver_seizure_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Downloaded lists filed by FR number, matched to the ``pat_<n>02``
    folder, failing that ``pat_<n>03``, of the package's dataset."""
    a = Archive(spark, folder)
    dl_re = r"^/downloads/([^/]+)/FR_([0-9]+)/seizure_list$"
    dl = (a.tree.where(F.col("path").rlike(dl_re))
          .select(F.col("path").alias("source_path"),
                  F.regexp_extract("path", dl_re, 1).alias("package"),
                  F.regexp_extract("path", dl_re, 2).alias("fr_text"))
          .withColumn("fr_number", F.col("fr_text").try_cast("int"))
          .withColumn("root", F.when(F.col("package") == "inv_30", F.lit("inv"))
                      .when(F.col("package") == "surf30", F.lit("surf30"))))
    cand = dl.select("source_path", "root", "fr_text", F.posexplode(F.array(
        F.lit("02"), F.lit("03"))).alias("priority", "suffix"))
    cand = cand.withColumn("folder", F.concat(F.lit("/archive/"), F.col("root"), F.lit("/pat_"),
                                              F.col("fr_text"), F.col("suffix")))
    folders = a.tree.select(F.regexp_extract("path", r"^(/archive/[^/]+/pat_[0-9]+)/", 1)
                            .alias("folder")).where(F.col("folder") != "").distinct()
    matched = (cand.where(F.col("root").isNotNull()).join(folders, "folder")
               .groupBy("source_path")
               .agg(F.min_by("folder", "priority").alias("folder")))
    return (dl.join(matched, "source_path", "left")
            .select("source_path", "package", "fr_number",
                    F.regexp_extract("folder", r"pat_([0-9]+)$", 1).try_cast("int").alias("patient_id"),
                    F.when(F.col("folder").isNotNull(),
                           F.concat(F.col("folder"), F.lit("/seizure_list"))).alias("target")))


def file_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted recording: frames, decimation factor, windows and the
    first failing ingest stage with its reason."""
    return Archive(spark, folder).status.select(
        "recording_id", "patient_id", "data_file", "n_frames", "q", "n_windows",
        "failed_stage", "reason")


def ingest_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Failed files per stage and patient, flagging patients over the limit."""
    return status.ingest_failures(Archive(spark, folder).status)


def label_windows(spark: SparkSession, folder: str, horizon_s: int = labels.DEFAULT_HORIZON_S) -> DataFrame:
    """Every window of every ingestible recording with its seizure state."""
    a = Archive(spark, folder, horizon_s=horizon_s)
    return a.labelled_windows.select("recording_id", "chunk_idx", "patient_id", "start_ts",
                                     "end_ts", "seizure_state")


def window_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(window, channel) pairs per patient, data type and state, from metadata."""
    a = Archive(spark, folder)
    return labels.window_label_counts(a.labelled_windows, a.channels)


def pre_seizure_horizon_sweep(spark: SparkSession, folder: str, horizons=(600, 1800, 3600)) -> DataFrame:
    """Window labels per patient and state for several horizons."""
    a = Archive(spark, folder)
    return labels.horizon_sweep(a.windows, a.seizures, horizons)


def recording_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps and overlaps between consecutive files of a recording group."""
    return timeline.recording_gaps(Archive(spark, folder).recordings)


def patient_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded time, seizures and covered seizures per patient."""
    a = Archive(spark, folder)
    return timeline.patient_timeline(a.patients, a.recordings, a.seizures)


def uncovered_seizures(spark: SparkSession, folder: str) -> DataFrame:
    """Seizures no file of the patient covers, with the nearest-file gap."""
    a = Archive(spark, folder)
    return timeline.uncovered_seizures(a.seizures, a.recordings)


def overlapping_seizures(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of seizures of one patient whose intervals intersect."""
    return timeline.overlapping_seizures(Archive(spark, folder).seizures)


def locate_seizures(spark: SparkSession, folder: str) -> DataFrame:
    """Where each seizure begins in its patient's long recording, in samples."""
    a = Archive(spark, folder)
    return timeline.locate_seizures(a.seizures, a.recordings)


def training_folds(spark: SparkSession, folder: str, k: int = folds.DEFAULT_FOLDS,
                   horizon_s: int = labels.DEFAULT_HORIZON_S) -> DataFrame:
    """Recordings in ``k`` folds that share no seizure and no long recording."""
    a = Archive(spark, folder, horizon_s=horizon_s)
    return folds.training_folds(a.labelled_windows, a.seizures, a.recordings, k, horizon_s)


def merge_recording_sessions(spark: SparkSession, folder: str, gap_s: float = 0.0) -> DataFrame:
    """Continuous sessions of touching or overlapping files per patient."""
    return timeline.merge_recording_sessions(Archive(spark, folder).recordings, gap_s)


def montage_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive recordings of a patient whose electrode list changes."""
    return timeline.montage_changes(Archive(spark, folder).recordings)


def channel_type_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Electrode names per dataset with type and usage counts."""
    a = Archive(spark, folder)
    ch = a.channels.join(a.recordings.select("recording_id", "patient_id"), "recording_id")
    return (ch.groupBy("dataset", "electrode")
            .agg(F.min("data_type").alias("data_type"),
                 F.countDistinct("recording_id").alias("n_recordings"),
                 F.countDistinct("patient_id").alias("n_patients")))


def file_size_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Listed data file size against the size the header promises."""
    r = Archive(spark, folder).recordings.where(F.col("data_length").isNotNull())
    fb = 2 * F.col("num_channels")
    exp = F.col("num_samples") * F.col("num_channels") * F.col("sample_bytes")
    st = (F.when(F.col("actual_bytes") == F.col("expected_bytes"), F.lit("match"))
          .when(F.coalesce(F.try_mod(F.col("actual_bytes"), fb) != 0, F.lit(True)), F.lit("partial_frame"))
          .when(F.col("actual_bytes") < F.col("expected_bytes"), F.lit("short"))
          .otherwise(F.lit("long")))
    return (r.select("recording_id", "num_channels", exp.cast("bigint").alias("expected_bytes"),
                     F.col("data_length").alias("actual_bytes"))
            .select("recording_id", "expected_bytes", "actual_bytes",
                    F.try_divide(F.col("actual_bytes"), fb).cast("bigint").alias("frames_actual"),
                    st.alias("status")))


def dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Patients, recordings, rejected headers and lines, seizures and hours
    per dataset."""
    a = Archive(spark, folder)
    ds_of = dataset_of_root(archive_root(F.col("path")))
    pats = a.patients.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_patients"))
    recs = (a.recordings.groupBy("dataset")
            .agg(F.count(F.lit(1)).alias("n_recordings"),
                 (F.sum(F.try_divide(F.col("num_samples"), F.col("sample_freq"))) / 3600.0).alias("recorded_h")))
    heads = a.found.select("head_path", "dataset", "head_length")
    rej = (heads.join(a.validated.select(F.col("path").alias("head_path"), "valid"),
                      "head_path", "left")
           .where((F.col("head_length") == 0) | ~F.coalesce(F.col("valid"), F.lit(True)))
           .groupBy("dataset").agg(F.count(F.lit(1)).alias("n_rejected_headers")))
    pat_keys = a.patients.select("dataset", "patient_id")
    sz = (timeline.seizures_with_dataset(a.seizures).join(pat_keys, ["dataset", "patient_id"])
          .groupBy("dataset").agg(F.count(F.lit(1)).alias("n_seizures")))
    rl = (a.rejected_lines.select(ds_of.alias("dataset")).where(F.col("dataset").isNotNull())
          .groupBy("dataset").agg(F.count(F.lit(1)).alias("n_rejected_lines")))
    names = spark.createDataFrame([("inv",), ("surf",)], "dataset string")
    out = names
    for t in (pats, recs, rej, sz, rl):
        out = out.join(t, "dataset", "left")
    return out.select(
        "dataset",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
          ("n_patients", "n_recordings", "n_rejected_headers", "n_seizures", "n_rejected_lines")],
        F.coalesce("recorded_h", F.lit(0.0)).alias("recorded_h"))
