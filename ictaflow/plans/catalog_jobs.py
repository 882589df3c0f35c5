"""Catalog writers: build, append seizures, merge re-exported headers and
relabel stored chunks after a seizure list changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ictaflow.functions.paths import DATASET_ROOTS
from ictaflow.operators import catalog, labels
from ictaflow.plans import ingest as ingest_job
from ictaflow.plans import versions
from ictaflow.plans.archive import Archive
from ictaflow.plans.catalog_reports import busiest_patient
from ictaflow.schemas import RECORDING_COLUMNS, SEIZURE_COLUMNS
from ictaflow.session import fresh_dir
from ictaflow.sources import archive as archive_src
from ictaflow.sources import headers as header_src
from ictaflow.sources import seizure_lists

#: What tells that an input has replaced a stored row: its key or its source file.
KEYS = {"datasets": ["name"], "patients": ["dataset", "patient_id"],
        "recordings": ["recording_id"], "seizures": ["path"],
        "rejected_headers": ["recording_id"], "rejected_lines": ["path"],
        "unknown_roots": ["folder"]}


def roots_mapping(root_folders=None) -> dict[str, str]:
    """Dataset of each root folder: a root ending in ``inv`` is dataset inv,
    in ``surf30`` dataset surf; any other root is an error."""
    if root_folders is None:
        return dict(DATASET_ROOTS)
    out = {}
    for r in root_folders:
        name = r.rstrip("/").split("/")[-1]
        if name.endswith("surf30"):
            out[name] = "surf"
        elif name.endswith("inv"):
            out[name] = "inv"
        else:
            raise ValueError(f"unknown dataset root: {r}")
    return out


def catalog_tables(a: Archive, roots: dict[str, str]) -> dict[str, DataFrame]:
    spark = a.spark
    patients = archive_src.discover_patients(a.tree, roots)
    found = archive_src.discover_recordings(a.tree, roots)
    recs = catalog.recordings_table(found, a.validated).select(*RECORDING_COLUMNS)
    rej = (found.join(a.validated.where(~F.col("valid")).select(F.col("path").alias("head_path"),
                                                               "reasons"), "head_path")
           .select("recording_id", "patient_id", "dataset", "head_path", "reasons"))
    empty = (found.where(F.col("head_length") == 0)
             .select("recording_id", "patient_id", "dataset", "head_path",
                     F.array(F.lit("empty_header")).alias("reasons")))
    names = spark.createDataFrame([(n,) for n in sorted(set(roots.values()))], "name string")
    return {
        "datasets": names,
        "patients": patients,
        "recordings": recs,
        "seizures": a.seizures.select(*SEIZURE_COLUMNS, F.lit(False).alias("appended")),
        "rejected_headers": rej.unionByName(empty),
        "rejected_lines": a.rejected_lines,
        "unknown_roots": archive_src.unknown_root_folders(a.tree, DATASET_ROOTS | roots),
    }


def build_catalog(spark: SparkSession, folder: str, root_folders=None, reset: bool = False,
                  out: str | None = None) -> DataFrame:
    """Write datasets, patients, recordings, seizures and rejects as one new
    catalog version and return the recordings table.

    Without ``reset`` the new version also keeps rows of the current version
    whose header or seizure list is not in this input, and seizures appended
    by hand, so running twice on the same input yields the same tables with no
    row twice, and a recording whose header is now rejected goes. With
    ``reset`` the version holds this input only.
    """
    out = out or fresh_dir(spark, "catalog")
    roots = roots_mapping(root_folders)
    a = Archive(spark, folder)
    run = versions.new_run_id()
    # parsed headers and seizure lines feed several tables; keep them for the run
    shared = [a.validated.cache(), a.seizures.cache()]
    tables = catalog_tables(a, roots)
    headers = archive_src.discover_recordings(a.tree, roots).select("recording_id")
    lists = a.lines.select("path").distinct()
    replaced = {"recordings": headers, "rejected_headers": headers, "seizures": lists, "rejected_lines": lists}
    for name, df in tables.items():
        if not reset:
            old = versions.read_current(spark, out, name)
            if old is not None:
                kept = old.join(replaced.get(name, df).select(*KEYS[name]), KEYS[name], "left_anti")
                if name == "seizures":
                    kept = kept.where(~F.col("appended")).unionByName(old.where("appended"))
                df = df.unionByName(kept)
        versions.write_version(df, out, name, run)
    versions.publish(spark, out, list(tables), run)
    for df in shared:
        df.unpersist()
    return versions.read_current(spark, out, "recordings")


def append_seizures(spark: SparkSession, folder: str, list_path: str | None = None,
                    patient_id: int | None = None) -> DataFrame:
    """The seizures table after appending the valid lines of one list to a
    patient, numbered after the patient's current maximum. Nothing is
    deduplicated; stored chunks are not relabelled. An unknown patient adds
    nothing and raises ``ValueError``.

    Defaults: the patient with the most seizures and that patient's own list.
    """
    a = Archive(spark, folder)
    stored = a.seizures
    pid = patient_id if patient_id is not None else busiest_patient(stored)
    if list_path is None:
        row = (stored.where(F.col("patient_id") == pid).groupBy("path").count()
               .orderBy(F.desc("count"), "path").first())
        list_path = row["path"]
    known = a.patients.where(F.col("patient_id") == F.lit(pid)).limit(1).count() > 0
    if not known:
        raise ValueError(f"patient {pid} is not in the catalog; nothing appended")
    new = seizure_lists.read_seizure_lists(a.lines.where(F.col("path") == F.lit(list_path)))
    current_max = (stored.where(F.col("patient_id") == F.lit(pid))
                   .agg(F.coalesce(F.max("seizure_seq"), F.lit(0))).first()[0])
    w = Window.partitionBy("path").orderBy("line_no")
    added = (new.withColumn("seizure_seq",
                            (F.lit(int(current_max)) + F.row_number().over(w)).cast("int"))
             .withColumn("patient_id", F.lit(pid).cast("int"))
             .select(*SEIZURE_COLUMNS))
    return stored.select(*SEIZURE_COLUMNS).unionByName(added).select(
        "patient_id", "seizure_seq", "onset_ts", "offset_ts", "onset_sample", "offset_sample")


def append_seizures_to_catalog(spark: SparkSession, folder: str, out: str, list_path: str,
                               patient_id: int) -> DataFrame:
    """Append one list's seizures to the stored catalog in ``out`` as a new
    version of its seizures table (stored chunks are not touched). Raises
    ``ValueError`` for a patient not in the stored patients table."""
    stored = versions.read_current(spark, out, "seizures")
    pats = versions.read_current(spark, out, "patients")
    if stored is None or pats is None:
        raise ValueError(f"no catalog in {out}; build it first")
    if pats.where(F.col("patient_id") == F.lit(int(patient_id))).limit(1).count() == 0:
        raise ValueError(f"patient {patient_id} is not in the catalog; nothing appended")
    a = Archive(spark, folder)
    new = seizure_lists.read_seizure_lists(a.lines.where(F.col("path") == F.lit(list_path)))
    current_max = (stored.where(F.col("patient_id") == F.lit(int(patient_id)))
                   .agg(F.coalesce(F.max("seizure_seq"), F.lit(0))).first()[0])
    w = Window.partitionBy("path").orderBy("line_no")
    added = (new.withColumn("seizure_seq",
                            (F.lit(int(current_max)) + F.row_number().over(w)).cast("int"))
             .withColumn("patient_id", F.lit(int(patient_id)).cast("int"))
             .select(*SEIZURE_COLUMNS, F.lit(True).alias("appended")))
    run = versions.new_run_id()
    versions.write_version(stored.unionByName(added), out, "seizures", run)
    versions.publish(spark, out, ["seizures"], run)
    return versions.read_current(spark, out, "seizures")


def merge_recordings_into_catalog(spark: SparkSession, folder: str, out: str,
                                  batch_listing: DataFrame) -> DataFrame:
    """Merge a batch of re-exported listing rows into the stored recordings
    table of ``out`` by recording_id: recordings whose header or data file is
    in the batch are recomputed from the stored listing plus the batch and
    replace the stored rows (a now-rejected header removes its recording);
    the merged table is published as a new version. Merging the same batch
    twice changes nothing."""
    stored = versions.read_current(spark, out, "recordings")
    if stored is None:
        raise ValueError(f"no catalog in {out}; build it first")
    a = Archive(spark, folder)
    listing = versions.read_current(spark, out, "listing")
    base = listing if listing is not None else a.tree
    merged_listing = (base.join(batch_listing.select("path"), "path", "left_anti")
                      .unionByName(batch_listing.select("path", "length", "modified")))
    affected = batch_listing.select(F.regexp_replace(F.regexp_replace("path", r"^/archive/", ""),
                                                     r"\.(head|data)$", "").alias("recording_id")).distinct()
    fresh = (_recordings_of(a, merged_listing).join(affected, "recording_id", "left_semi")
             .select(*stored.columns))
    merged = stored.join(affected, "recording_id", "left_anti").unionByName(fresh)
    run = versions.new_run_id()
    versions.write_version(merged, out, "recordings", run)
    versions.write_version(merged_listing, out, "listing", run)
    versions.publish(spark, out, ["recordings", "listing"], run)
    return versions.read_current(spark, out, "recordings")


def upsert_recordings(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    """Recordings catalog of the listing up to ``cutoff`` (default: the 90th
    percentile of modification times), merged with the later rows.

    The merge recomputes only recordings whose header or data file is in the
    batch (from the full listing), drops them from the stored catalog with an
    anti-join and adds the recomputed rows; a recording whose new header is
    rejected therefore disappears. Merging twice changes nothing.
    """
    a = Archive(spark, folder)
    tree = a.tree
    if cutoff is None:
        cutoff = tree.agg(F.percentile_approx("modified", 0.9)).first()[0]
    old_tree = tree.where(F.col("modified") <= F.lit(cutoff))
    batch = tree.where(F.col("modified") > F.lit(cutoff))
    stored = _recordings_of(a, old_tree)
    affected = batch.select(F.regexp_replace(F.regexp_replace("path", r"^/archive/", ""),
                                             r"\.(head|data)$", "").alias("recording_id")).distinct()
    fresh = _recordings_of(a, tree).join(affected, "recording_id", "left_semi")
    merged = stored.join(affected, "recording_id", "left_anti").unionByName(fresh)
    return merged.select("recording_id", "patient_id", "start_ts", "num_samples", "sample_freq",
                         "num_channels", "elec_names", "rec_id")


def _recordings_of(a: Archive, tree: DataFrame) -> DataFrame:
    found = archive_src.discover_recordings(tree)
    texts = a.head_texts.join(tree.select("path"), "path", "left_semi")
    validated = catalog.validate_headers(header_src.read_headers(texts))
    return catalog.recordings_table(found, validated)


def relabel_changes(a: Archive, patient_ids, cutoff: int, horizon_s: int) -> DataFrame:
    """Windows of the patients whose state differs between the seizure list
    before the change (lines below ``cutoff``) and the list now."""
    ids = [int(p) for p in patient_ids]
    win = a.windows.where(F.col("patient_id").isin(ids))
    old_lines = a.lines.where(F.col("line_no") < cutoff)
    old_sz = seizure_lists.read_seizure_lists(old_lines)
    old = labels.label_windows(win, old_sz, horizon_s).select(
        "recording_id", "chunk_idx", "patient_id", F.col("seizure_state").alias("old_state"))
    new = labels.label_windows(win, a.seizures, horizon_s).select(
        "recording_id", "chunk_idx", F.col("seizure_state").alias("new_state"))
    return (old.join(new, ["recording_id", "chunk_idx"])
            .where(F.col("old_state") != F.col("new_state")))


def relabel_patient_chunks(spark: SparkSession, folder: str, patient_ids=None,
                           cutoff: int | None = None,
                           horizon_s: int = labels.DEFAULT_HORIZON_S) -> DataFrame:
    """Windows whose state changes when a patient's list grows from its lines
    below ``cutoff`` to all lines. Defaults: the patient with the most
    seizures, and the line number of its last valid line (so the change is
    the arrival of the last seizure)."""
    a = Archive(spark, folder, horizon_s=horizon_s)
    if patient_ids is None:
        patient_ids = [busiest_patient(a.seizures)]
    if cutoff is None:
        cutoff = (a.seizures.where(F.col("patient_id").isin([int(p) for p in patient_ids]))
                  .agg(F.max("line_no")).first()[0]) or 0
    return relabel_changes(a, patient_ids, int(cutoff), horizon_s)


def relabel_published(spark: SparkSession, folder: str, out: str, patient_ids,
                      horizon_s: int = labels.DEFAULT_HORIZON_S) -> None:
    """Recompute the states of the patients' published chunks from the
    current seizure lists and publish each patient as a whole new version
    (payloads untouched; no stale state folders, since a version is written
    from scratch)."""
    a = Archive(spark, folder, horizon_s=horizon_s)
    ids = [int(p) for p in patient_ids]
    stored = ingest_job.read_chunks(spark, out).where(F.col("patient_id").isin(ids))
    lab = labels.label_windows(a.windows.where(F.col("patient_id").isin(ids)), a.seizures, horizon_s)
    rows = (stored.drop("seizure_state")
            .join(lab.select("recording_id", "chunk_idx", "seizure_state"),
                  ["recording_id", "chunk_idx"]))
    run = ingest_job.new_run_id()
    path = f"{out}/chunk_versions/run_id={run}"
    (rows.sortWithinPartitions("patient_id", "seizure_state", "data_type")
     .write.partitionBy("patient_id", "seizure_state", "data_type").parquet(path))
    fp = ingest_job.patient_fingerprints(a, horizon_s).where(F.col("patient_id").isin(ids))
    counts = rows.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n_chunks"))
    left_out = ingest_job.published(spark, out).select("patient_id", "excluded")    # stays to be retried
    (fp.join(counts, "patient_id", "left").join(left_out, "patient_id", "left")
     .select("patient_id", F.lit(run).alias("run_id"), "fingerprint",
             F.coalesce("n_chunks", F.lit(0)).cast("bigint").alias("n_chunks"),
             F.current_timestamp().alias("published_at"),
             F.coalesce("excluded", F.array().cast("array<string>")).alias("excluded"))
     .coalesce(1).write.mode("append").parquet(f"{out}/published"))

