"""The archive as a set of lazily built DataFrames.

``Archive(spark, folder)`` reads the raw tables of one tables folder and
exposes every derived metadata table (headers, recordings, seizures, file
status, windows, ...) as a property, built once per instance. Nothing is
computed until an action runs; properties only compose plans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ictaflow.operators import catalog, labels, status
from ictaflow.sources import archive, headers, seizure_lists
from ictaflow.session import ship_package
from ictaflow.sources.tables import read_table


class Archive:
    def __init__(self, spark: SparkSession, folder: str,
                 horizon_s: int = labels.DEFAULT_HORIZON_S, listing: DataFrame | None = None):
        """``listing`` replaces the stored ``tree_files`` table, for example
        by the part of the listing that has arrived so far; header texts,
        seizure lines and signal pieces are then limited to listed files."""
        self.spark = spark
        self.folder = folder
        self.horizon_s = horizon_s
        self._listing = listing
        if spark.sparkContext.master.startswith("local"):
            ship_package(spark)

    # ---- raw tables ------------------------------------------------------
    @cached_property
    def tree(self) -> DataFrame:
        if self._listing is not None:
            return self._listing.select("path", "length", "modified")
        return read_table(self.spark, self.folder, "tree_files")

    def _listed(self, df: DataFrame) -> DataFrame:
        if self._listing is None:
            return df
        return df.join(self.tree.select("path"), "path", "left_semi")

    @cached_property
    def head_texts(self) -> DataFrame:
        return self._listed(read_table(self.spark, self.folder, "head_texts"))

    @cached_property
    def lines(self) -> DataFrame:
        return self._listed(read_table(self.spark, self.folder, "seizure_lines"))

    @cached_property
    def blocks(self) -> DataFrame:
        return self._listed(read_table(self.spark, self.folder, "signal_blocks"))

    @cached_property
    def legacy(self) -> DataFrame:
        return read_table(self.spark, self.folder, "data_chunks")

    @cached_property
    def locations(self) -> DataFrame | None:
        """(data_file, location) where data files are read in place; None where
        their bytes are in ``blocks``."""
        return None

    # ---- catalog ----------------------------------------------------------
    @cached_property
    def patients(self) -> DataFrame:
        return archive.discover_patients(self.tree)

    @cached_property
    def found(self) -> DataFrame:
        return archive.discover_recordings(self.tree)

    @cached_property
    def headers(self) -> DataFrame:
        return headers.read_headers(self.head_texts)

    @cached_property
    def validated(self) -> DataFrame:
        return catalog.validate_headers(self.headers)

    @cached_property
    def accepted(self) -> DataFrame:
        return self.validated.where(F.col("valid"))

    @cached_property
    def recordings(self) -> DataFrame:
        """Accepted recordings with their data file and its listed length."""
        return catalog.recordings_table(self.found, self.validated)

    @cached_property
    def seizures(self) -> DataFrame:
        return seizure_lists.read_seizure_lists(self.lines)

    @cached_property
    def rejected_lines(self) -> DataFrame:
        return seizure_lists.rejected_seizure_lines(self.lines)

    @cached_property
    def channels(self) -> DataFrame:
        """classify_channels rows of the recordings catalog."""
        return catalog.classify_channels(catalog.explode_channels(self.recordings),
                                         self.recordings)

    # ---- ingest plan ------------------------------------------------------
    @cached_property
    def status(self) -> DataFrame:
        return status.file_status(self.recordings)

    @cached_property
    def windows(self) -> DataFrame:
        return labels.windows_from_status(self.status)

    @cached_property
    def labelled_windows(self) -> DataFrame:
        return labels.label_windows(self.windows, self.seizures, self.horizon_s)
