"""Real archive folders: load their files into the raw tables that every other
job reads, and write recordings and seizures back as such a folder."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ictaflow.functions.paths import DATASET_ROOTS, folder_patient_id, patient_folder
from ictaflow.plans import ingest
from ictaflow.plans.archive import Archive
from ictaflow.plans.catalog_jobs import roots_mapping
from ictaflow.plans.signal_jobs import raw_files
from ictaflow.session import fresh_dir, ship_package
from ictaflow.sources import files
from ictaflow.sources.tables import table_path


def file_kind(path) -> "F.Column":
    """header, data, seizure_list or other, by the exact file name."""
    return (F.when(path.endswith(".head"), "header").when(path.endswith(".data"), "data")
            .when(F.element_at(F.split(path, "/"), -1) == "seizure_list", "seizure_list").otherwise("other"))


def read_archive_texts(spark: SparkSession, root_folders: list[str], out: str) -> DataFrame:
    """List the files below ``root_folders`` and write their listing, headers and
    seizure lists as raw tables to ``out``; data files are only listed.

    A root ending in ``inv`` is dataset inv, in ``surf30`` dataset surf; any
    other root fails the job before it writes. The tables name files as if the
    roots lay at ``/archive/inv`` and ``/archive/surf30``, so every job runs on
    them. Roots of one dataset may not hold the same relative path.

    Returns the listing: dataset, path, its part below the root (relative), kind,
    location, length and modified.
    """
    datasets = [next(iter(roots_mapping([root]).values())) for root in root_folders]
    homes = {dataset: f"/archive/{root}/" for root, dataset in DATASET_ROOTS.items()}
    listings = [files.list_files(spark, root).select(
        F.lit(dataset).alias("dataset"), F.col("path").alias("relative"),
        F.concat(F.lit(homes[dataset]), "path").alias("path"),
        F.concat(F.lit(root.rstrip("/") + "/"), "path").alias("location"), "length", "modified")
        for root, dataset in zip(root_folders, datasets)]
    reduce(DataFrame.unionByName, listings).write.parquet(f"{out}/found_files")
    found = spark.read.parquet(f"{out}/found_files").withColumn("kind", file_kind(F.col("relative")))
    twice = found.groupBy("path").count().where("count > 1").select("path").head()
    if twice:
        raise ValueError(f"two roots of one dataset hold {twice['path']}")
    spread = found.repartition(spark.sparkContext.defaultParallelism, "path")
    texts = files.read_texts(spread.where((F.col("kind") == "header") & (F.col("length") > 0)))
    lists = files.read_texts(spread.where((F.col("kind") == "seizure_list") & (F.col("length") > 0)))
    lines = (lists.select("path", F.posexplode(F.split(F.regexp_replace("content", r"\n\z", ""), "\n")))
             .select("path", (F.col("pos") + 1).cast("int").alias("line_no"),
                     F.regexp_replace("col", r"\r\z", "").alias("line")))
    texts.write.parquet(table_path(out, "head_texts"))
    lines.write.parquet(table_path(out, "seizure_lines"))
    found.select("path", "length", "modified").write.parquet(table_path(out, "tree_files"))
    return found


def load_archive_folder(spark: SparkSession, root_folders: list[str], out: str | None = None) -> DataFrame:
    """Load the files below ``root_folders``, wherever they lie, into raw
    tables in ``out`` (default: a new folder below the work folder); see
    :func:`read_archive_texts` for the roots and names.

    Returns one row per file: dataset, path relative to its root, kind, length
    and the SHA-256 of its bytes (null for kind other).
    """
    ship_package(spark)
    out = out or fresh_dir(spark, "raw-tables")
    found = read_archive_texts(spark, root_folders, out)
    data = found.where(F.col("kind") == "data")
    size = data.agg(F.coalesce(F.sum("length"), F.lit(0))).head()[0]
    files.read_pieces(data, size).write.parquet(table_path(out, "signal_blocks"))
    spread = found.where(F.col("kind") != "other").repartition(spark.sparkContext.defaultParallelism, "path")
    return (found.join(files.file_digests(spread), "path", "left")
            .select("dataset", F.col("relative").alias("path"), "kind", "length", "sha256"))


class FolderArchive(Archive):
    """An archive whose data files stay where they are.

    ``folder`` receives the small tables of :func:`read_archive_texts`.
    """

    def __init__(self, spark: SparkSession, root_folders: list[str], folder: str, **options):
        super().__init__(spark, folder, **options)
        self._found = read_archive_texts(spark, root_folders, folder)

    @cached_property
    def locations(self) -> DataFrame:
        return self._found.where(F.col("kind") == "data").select(F.col("path").alias("data_file"), "location")


def ingest_archive_folder(spark: SparkSession, root_folders: list[str], out: str | None = None,
                          strict: bool = False) -> DataFrame:
    """Turn the archive files below ``root_folders`` into the labelled chunk table.

    Tasks read the byte ranges of their blocks from the data files where they
    lie; the signal is neither copied to a table nor shuffled. Rules, layout and
    reruns are those of :func:`ictaflow.plans.ingest.ingest`: chunks, the status
    and the failures of every file go to ``out`` (default: a new folder below the
    work folder). Returns the published chunks.
    """
    out = out or fresh_dir(spark, "ingest")
    archive = FolderArchive(spark, root_folders, fresh_dir(spark, "raw-tables"))
    ingest.ingest(spark, archive.folder, out, strict=strict, archive=archive)
    return ingest.read_chunks(spark, out)


def _header_text(recording: DataFrame) -> DataFrame:
    """(path, content) of a header that describes the frames as written."""
    seconds = F.coalesce(F.try_divide("n_frames", "sample_freq").cast("int"), F.lit(0))
    fields = {"start_ts": F.col("start_ts").cast("string"), "num_samples": F.col("n_frames"),
              "sample_freq": F.col("sample_freq"),
              "conversion_factor": F.col("conversion_factor").cast("decimal(38,18)"),
              "num_channels": F.col("num_channels"),
              "elec_names": F.concat(F.lit("["), F.array_join("elec_names", ","), F.lit("]")),
              "pat_id": folder_patient_id(F.col("data_file")), "adm_id": F.col("adm_id"),
              "rec_id": F.col("rec_id"), "duration_in_sec": seconds, "sample_bytes": F.lit(2)}
    lines = [F.concat(F.lit(f"{key}="), value.cast("string")) for key, value in fields.items()]
    return recording.select(F.regexp_replace("data_file", r"\.data$", ".head").alias("path"),
                            F.concat(F.concat_ws("\n", *lines), F.lit("\n")).alias("content"))


def export_archive_folder(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the decodable recordings and the seizures of the tables in
    ``folder`` as an archive folder below ``target`` (default: a new folder
    below the work folder), the form in which a new dataset is handed over.

    A recording with frames becomes a header and a data file, and a patient
    with seizures gets a ``seizure_list``, repeated seizures included. Returns
    one row per recording: its frames and its data file's length and SHA-256.
    """
    a = Archive(spark, folder)
    target = target or fresh_dir(spark, "archive")
    frames, _ = raw_files(a)
    frames = frames.where(F.col("n_frames") > 0).select("data_file", "recording_id", "n_frames")
    heads = _header_text(frames.join(a.accepted, "recording_id"))
    row = F.struct("line_no", F.concat_ws("\t", F.col("onset_ts").cast("string"), F.col("offset_ts").cast("string"),
                                          "onset_sample", "offset_sample").alias("line"))
    lists = (a.seizures.where(patient_folder(F.col("path")).isNotNull()).groupBy("path")
             .agg(F.sort_array(F.collect_list(row)).alias("rows"))
             .select("path", F.concat(F.array_join("rows.line", "\n"), F.lit("\n")).alias("content")))
    texts = heads.unionByName(lists).select("path", F.lit(0).cast("bigint").alias("byte_offset"),
                                            F.encode("content", "UTF-8").alias("payload"))
    signal = a.blocks.join(frames.select(F.col("data_file").alias("path")), "path", "left_semi")
    pieces = signal.unionByName(texts).withColumn("path", F.regexp_replace("path", "^/archive/", ""))
    written = files.write_files(pieces, target, fresh_dir(spark, "archive-report"))
    return (written.join(frames.withColumn("path", F.regexp_replace("data_file", "^/archive/", "")), "path")
            .select("recording_id", F.col("n_frames").alias("num_samples"), F.col("length").alias("data_length"),
                    F.col("sha256").alias("data_sha256")))
