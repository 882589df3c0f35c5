"""Discovery of patients and recordings from the archive listing.

The listing (``tree_files``: path, length, modified) is the only input; file
contents are never opened here, so these scans read two or three narrow
columns and stay cheap at any archive size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ictaflow.functions.paths import (DATASET_ROOTS, HEADER_PATH_RE,
                                      archive_root, data_path_of_header,
                                      dataset_of_root, folder_patient_id,
                                      patient_folder, recording_id_of)


def _patient_folders(tree: DataFrame, roots: dict[str, str]) -> DataFrame:
    p = F.col("path")
    return (tree.select(patient_folder(p).alias("folder"),
                        archive_root(p).alias("root"),
                        folder_patient_id(p).alias("patient_id"))
            .where(F.col("folder").isNotNull() & F.col("patient_id").isNotNull())
            .withColumn("dataset", dataset_of_root(F.col("root"), roots)))


def discover_patients(tree: DataFrame, roots: dict[str, str] | None = None) -> DataFrame:
    """One row per (dataset, patient_id) with the ``/archive/<root>/pat_<N>``
    folder. Folders under unknown roots are left out (see
    :func:`unknown_root_folders`); paths outside /archive are ignored."""
    roots = roots or DATASET_ROOTS
    return (_patient_folders(tree, roots)
            .where(F.col("dataset").isNotNull())
            .groupBy("dataset", "patient_id")
            .agg(F.min("folder").alias("folder"))
            .select("dataset", "patient_id", "folder"))


def unknown_root_folders(tree: DataFrame, roots: dict[str, str] | None = None) -> DataFrame:
    """Patient folders under an archive root that names no dataset: errors."""
    roots = roots or DATASET_ROOTS
    return (_patient_folders(tree, roots)
            .where(F.col("dataset").isNull())
            .groupBy("root", "folder").agg(F.count(F.lit(1)).alias("n_files"))
            .select("root", "folder", F.lit("unknown_root").alias("error"), "n_files"))


def discover_recordings(tree: DataFrame, roots: dict[str, str] | None = None) -> DataFrame:
    """Every ``pat_N/adm_*/rec_*/<stem>.head`` under a known root, paired with
    the ``.data`` file of the same stem when the listing holds it.

    Columns: recording_id, patient_id, dataset, head_path, head_length,
    data_file, data_length.
    """
    roots = roots or DATASET_ROOTS
    p = F.col("path")
    heads = (tree.where(p.rlike(HEADER_PATH_RE))
             .withColumn("dataset", dataset_of_root(archive_root(p), roots))
             .where(F.col("dataset").isNotNull())
             .select(recording_id_of(p).alias("recording_id"),
                     folder_patient_id(p).alias("patient_id"),
                     "dataset",
                     p.alias("head_path"),
                     F.col("length").alias("head_length"),
                     data_path_of_header(p).alias("_data_path")))
    data = (tree.where(p.endswith(".data"))
            .select(p.alias("data_file"), F.col("length").alias("data_length")))
    return (heads.join(data, heads["_data_path"] == data["data_file"], "left")
            .select("recording_id", "patient_id", "dataset", "head_path",
                    "head_length", "data_file", "data_length"))
