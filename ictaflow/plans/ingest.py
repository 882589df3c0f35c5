"""The chunk ingest: every accepted recording -> labelled, typed one-second
chunks of 256 values per channel, written as partitioned Parquet.

Storage layout below the output folder::

    chunk_versions/run_id=R/patient_id=N/seizure_state=S/data_type=T/*.parquet
    published/              one row per (patient, run) made current
    file_status/run_id=R/   per-file ingest status of each run

A run writes its patients' chunks under a new ``run_id`` and, once that
write has committed, appends one ``published`` row per patient. Readers
(:func:`read_chunks`) take the latest published run of each patient, so a
patient is always either wholly present in its previous or its new version,
never partially. Nothing is deleted or overwritten: a rerun replaces a
patient by publishing a newer version; superseded versions stay on disk for
an operator to purge.

Resume: each published row carries a fingerprint of the patient's inputs
(recordings, listing sizes, seizure lines, horizon). A restarted run skips
patients whose latest published fingerprint is unchanged, so stopping the
job at any point and starting it again converges to one uninterrupted run.
A patient with excluded files is taken up again, since their missing pieces
may have arrived.
Patients are processed in ``waves`` (hash buckets of patient id); each wave
commits and publishes before the next starts, which bounds lost work.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ictaflow.functions.paths import list_patient_id
from ictaflow.operators import labels, status
from ictaflow.operators.catalog import channel_type_arrays
from ictaflow.plans.archive import Archive
from ictaflow.schemas import CHUNK_COLUMNS
from ictaflow.session import ensure_checkpoint_dir
from ictaflow.sources import signal


REMOVED = "removed"    # fingerprint of a patient whose chunks were removed on purpose
PUBLISHED = ("patient_id int, run_id string, fingerprint string, n_chunks bigint, published_at timestamp, "
             "excluded array<string>")


class OverLimitError(RuntimeError):
    """Strict mode: some patient has more failed files than allowed."""


def ingest_status(a: Archive, verify_pieces: bool = False) -> DataFrame:
    """Listing-based file status. With ``verify_pieces`` a file whose signal
    pieces do not cover exactly its listed length also fails to load; that
    check reads the whole payload column once more, so it is off by default
    (the decode refuses any block its pieces do not cover)."""
    st = a.status
    if not verify_pieces:
        return st.withColumn("n_windows", F.when(F.col("failed_stage").isNull(), F.col("n_windows")))
    ext = signal.piece_extents(a.blocks).withColumnRenamed("path", "data_file")
    j = st.join(ext, "data_file", "left")
    bad_pieces = (F.col("data_file").isNotNull() & (
        F.col("n_pieces").isNull() | ~signal.pieces_complete()
        | (F.col("piece_end") != F.col("data_length"))))
    first_load = F.col("failed_stage") == "load"
    j = (j.withColumn("reason", F.when(bad_pieces & ~F.coalesce(first_load, F.lit(False)),
                                        F.lit("incomplete_pieces")).otherwise(F.col("reason")))
         .withColumn("failed_stage", F.when(bad_pieces, F.lit("load"))
                     .otherwise(F.col("failed_stage"))))
    return (j.withColumn("n_windows", F.when(F.col("failed_stage").isNull(), F.col("n_windows")))
            .drop("n_pieces", "piece_bytes", "first_offset", "piece_end"))


def status_report(st: DataFrame) -> DataFrame:
    """The per-file status table: which stages passed, the failing stage and
    its reason."""
    fs = F.col("failed_stage")
    return st.select(
        "recording_id", "patient_id", "dataset", "data_file",
        (fs.isNull() | (fs != "load")).alias("loaded"),
        (fs.isNull() | ~fs.isin("load", "downsample")).alias("downsampled"),
        fs.isNull().alias("chunked"), "failed_stage", "reason",
        F.coalesce("n_windows", F.lit(0)).alias("n_windows"))


def chunk_rows(a: Archive, st: DataFrame, horizon_s: int = labels.DEFAULT_HORIZON_S) -> DataFrame:
    """The chunk rows of every file that passes all stages (not written)."""
    ok = st.where(F.col("failed_stage").isNull() & (F.col("n_windows") > 0))
    ok = (channel_type_arrays(ok)
          .withColumn("electrodes", F.slice("elec_names", 1, F.col("num_channels"))))
    windows = labels.windows_from_status(ok)
    lab = labels.label_windows(windows, a.seizures, horizon_s)
    states = (lab.withColumn("block_id", (F.col("chunk_idx") / signal.BLOCK_WINDOWS).cast("bigint"))
              .groupBy("recording_id", "block_id")
              .agg(F.sort_array(F.collect_list(F.struct("chunk_idx", "seizure_state")))
                   .alias("_s"))
              .select("recording_id", "block_id", F.col("_s.seizure_state").alias("states")))
    files = ok.select("data_file", "recording_id", "num_channels", "n_frames", "q", "n_windows",
                      "patient_id", "start_ts", "electrodes", "channel_types")
    if a.locations is not None:
        files = files.join(a.locations, "data_file")
    plan = signal.block_plan(files)
    plan = plan.with_rows(plan.rows.join(states, ["recording_id", "block_id"], "left"))
    c = signal.decode(a.blocks, plan, "chunks") if a.locations is None else signal.decode_in_place(plan, "chunks")
    start = F.timestamp_add("SECOND", F.col("chunk_idx"), F.col("rec_start_ts"))
    return c.select("recording_id", "chunk_idx", "channel_idx", "patient_id", "electrode",
                    "data_type", "seizure_state", start.alias("start_ts"),
                    F.timestamp_add("SECOND", F.lit(1), start).alias("end_ts"), "values")


def patient_fingerprints(a: Archive, horizon_s: int, recordings: DataFrame | None = None) -> DataFrame:
    """patient_id -> text fingerprint of every input that shapes its chunks.
    ``recordings`` may hold the archive's recordings where they are stored
    already, so that headers are not parsed again."""
    d = "decimal(38,0)"
    tree = a.tree.select(F.col("path").alias("data_file"), F.col("modified").alias("data_modified"))
    rec = ((a.recordings if recordings is None else recordings).join(tree, "data_file", "left")
           .select("patient_id", F.xxhash64("recording_id", "data_file", "data_length",
                                            "data_modified", "start_ts", "num_samples",
                                            "sample_freq", "num_channels",
                                            F.concat_ws(",", "elec_names"), "dataset").alias("h")))
    lines = a.lines.select(list_patient_id(F.col("path")).alias("patient_id"),
                           F.xxhash64("path", "line_no", "line").alias("h"))
    both = rec.unionByName(lines).where(F.col("patient_id").isNotNull())
    return (both.groupBy("patient_id")
            .agg(F.sum(F.col("h").cast(d)).alias("s"), F.count(F.lit(1)).alias("n"))
            .select("patient_id", F.concat_ws(":", F.col("s").cast("string"),
                                              F.col("n").cast("string"),
                                              F.lit(str(horizon_s))).alias("fingerprint")))


def incomplete_recordings(st: DataFrame, written: DataFrame) -> DataFrame:
    """Recordings whose written chunk count differs from the windows times
    channels their metadata promises: a block whose pieces did not cover it
    was refused by the decoder, so the file must not be published in part.
    ``written`` holds (patient_id, recording_id, n) read back from the output,
    one narrow column, never the values."""
    expected = (st.where(F.col("failed_stage").isNull() & (F.col("n_windows") > 0))
                .select("patient_id", "recording_id",
                        (F.col("n_windows") * F.col("num_channels")).cast("bigint").alias("want")))
    j = expected.join(written.select("recording_id", "n"), "recording_id", "left")
    return (j.where(F.col("n").isNull() | (F.col("n") != F.col("want")))
            .select("patient_id", "recording_id", F.lit("incomplete_pieces").alias("reason")))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def published(spark: SparkSession, out: str) -> DataFrame | None:
    """Latest published row per patient, or None before the first publish."""
    if not _exists(spark, f"{out}/published"):
        return None
    pub = spark.read.schema(PUBLISHED).parquet(f"{out}/published")
    latest = pub.groupBy("patient_id").agg(
        F.max_by(F.struct("run_id", "fingerprint", "n_chunks", "excluded"), "published_at").alias("p"))
    return latest.select("patient_id", "p.run_id", "p.fingerprint", "p.n_chunks", "p.excluded")


def read_chunks(spark: SparkSession, out: str) -> DataFrame:
    """The published chunk table: each patient's latest published version."""
    pub = published(spark, out)
    base = f"{out}/chunk_versions"
    if pub is None:
        return spark.createDataFrame([], _chunk_schema())
    current = pub.where(F.col("n_chunks") > 0).collect()
    if not current:
        return spark.createDataFrame([], _chunk_schema())
    paths = [f"{base}/run_id={r['run_id']}/patient_id={r['patient_id']}" for r in current]
    df = spark.read.option("basePath", base).schema(_stored_schema()).parquet(*paths)
    excluded = sorted({x for r in current for x in (r["excluded"] or [])})
    if excluded:
        df = df.where(~F.col("recording_id").isin(excluded))
    return df.select(*CHUNK_COLUMNS)


def _chunk_schema():
    from ictaflow.schemas import CHUNKS
    return CHUNKS


def _stored_schema():
    from pyspark.sql import types as T
    from ictaflow.schemas import CHUNKS
    fields = [f for f in CHUNKS.fields if f.name not in ("patient_id", "seizure_state", "data_type")]
    return T.StructType(fields + [T.StructField("run_id", T.StringType()),
                                  T.StructField("patient_id", T.IntegerType()),
                                  T.StructField("seizure_state", T.IntegerType()),
                                  T.StructField("data_type", T.ShortType())])


def new_run_id() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def ingest(spark: SparkSession, folder: str, out: str, strict: bool = False,
           horizon_s: int = labels.DEFAULT_HORIZON_S, waves: int = 1,
           max_waves: int | None = None, limit: int = status.MAX_FAILED_FILES,
           archive: Archive | None = None, verify_pieces: bool = False,
           root_folders=None, restore_removed: bool = False) -> dict:
    """Run (or resume) the chunk ingest of the archive tables in ``folder``
    into ``out``. Returns a summary dict.

    ``strict``: if any patient has more than ``limit`` failed files, write the
    status table and publish nothing. ``max_waves`` stops after that many
    waves (an interrupted run; the next call resumes). ``root_folders``
    limits the run to the patients of those dataset roots (for example
    ``["/archive/inv"]``), with all their recordings, also those under other
    roots: a patient is published as a whole. By default every known root is
    processed. Removed patients stay removed unless ``restore_removed``.

    The file status, the patients to do and the written counts are small but
    have long plans and several readers each. They are checkpointed, so each
    is worked out once and the queries over them stay short.
    """
    ensure_checkpoint_dir(spark)
    a = archive or Archive(spark, folder, horizon_s=horizon_s)
    run_id = new_run_id()
    st = ingest_status(a, verify_pieces)
    if root_folders is not None:
        from ictaflow.plans.catalog_jobs import roots_mapping
        chosen = st.where(F.col("dataset").isin(sorted(set(roots_mapping(root_folders).values()))))
        st = st.join(chosen.select("patient_id").distinct(), "patient_id", "left_semi")
    st = st.checkpoint()
    (status_report(st).write.mode("append").parquet(f"{out}/file_status/run_id={run_id}"))
    failures = status.ingest_failures(st, limit)
    failures.write.mode("append").parquet(f"{out}/ingest_failures/run_id={run_id}")
    over = [r["patient_id"] for r in failures.where("over_limit").select("patient_id").collect()]
    if strict and over:
        raise OverLimitError(f"patients over the failure limit: {sorted(over)}")
    fp = patient_fingerprints(a, horizon_s, st)
    if root_folders is not None:
        fp = fp.join(st.select("patient_id").distinct(), "patient_id", "left_semi")
    todo = (st.select("patient_id").unionByName(fp.select("patient_id"))
            .where(F.col("patient_id").isNotNull()).distinct().join(fp, "patient_id"))
    pub = published(spark, out)
    if pub is not None:
        old = pub.select("patient_id", F.col("fingerprint").alias("_old"), (F.size("excluded") > 0).alias("_partial"))
        removed = F.lit(not restore_removed) & (F.col("_old") == REMOVED)
        todo = (todo.join(old, "patient_id", "left")
                .where(F.col("_old").isNull() | (~removed & (F.col("_partial") | (F.col("_old") != F.col("fingerprint")))))
                .drop("_old", "_partial"))
    todo = todo.withColumn("wave", F.pmod(F.xxhash64("patient_id"), F.lit(waves))).checkpoint()
    done_waves = 0
    n_written = 0
    for wave in range(waves):
        if max_waves is not None and done_waves >= max_waves:
            break
        wave_patients = todo.where(F.col("wave") == wave).select("patient_id", "fingerprint")
        ids = [r["patient_id"] for r in wave_patients.select("patient_id").collect()]
        if not ids:
            continue
        chosen = wave_patients.select("patient_id")
        st_w = st.join(F.broadcast(chosen) if len(ids) <= 100_000 else chosen, "patient_id", "left_semi")
        rows = chunk_rows(a, st_w, horizon_s)
        path = f"{out}/chunk_versions/run_id={run_id}"
        # samples hardly repeat, so a dictionary of them only costs time
        (rows.sortWithinPartitions("patient_id", "seizure_state", "data_type")
         .write.mode("append").option("parquet.enable.dictionary#values.list.element", "false")
         .partitionBy("patient_id", "seizure_state", "data_type").parquet(path))
        written = (spark.read.schema(_stored_schema()).option("basePath", f"{out}/chunk_versions")
                   .parquet(path).where(F.col("patient_id").isin(ids))
                   .groupBy("patient_id", "recording_id").agg(F.count(F.lit(1)).alias("n")).checkpoint())
        excluded = incomplete_recordings(st_w, written)
        excluded.write.mode("append").parquet(f"{out}/excluded/run_id={run_id}")
        excluded = (spark.read.schema(excluded.schema).parquet(f"{out}/excluded/run_id={run_id}")
                    .join(F.broadcast(chosen) if len(ids) <= 100_000 else chosen, "patient_id", "left_semi"))
        counts = (written.join(excluded.select("recording_id"), "recording_id", "left_anti")
                  .groupBy("patient_id").agg(F.sum("n").alias("n_chunks")))
        bad = excluded.groupBy("patient_id").agg(F.collect_list("recording_id").alias("excluded"))
        manifest = (wave_patients.join(counts, "patient_id", "left").join(bad, "patient_id", "left")
                    .select("patient_id", F.lit(run_id).alias("run_id"), "fingerprint",
                            F.coalesce("n_chunks", F.lit(0)).cast("bigint").alias("n_chunks"),
                            F.current_timestamp().alias("published_at"),
                            F.coalesce("excluded", F.array().cast("array<string>")).alias("excluded")))
        manifest.coalesce(1).write.mode("append").parquet(f"{out}/published")
        n_written += len(ids)
        done_waves += 1
    return {"run_id": run_id, "patients_published": n_written, "over_limit": sorted(over),
            "complete": max_waves is None or done_waves >= waves}


def ingest_recordings(spark: SparkSession, folder: str, out: str | None = None,
                      strict: bool = False) -> DataFrame:
    """Ingest every accepted recording of the tables in ``folder`` into a new
    output folder (default: below the session's work folder) and return the
    published chunk table."""
    from ictaflow.session import fresh_dir
    out = out or fresh_dir(spark, "ingest")
    ingest(spark, folder, out, strict=strict)
    return read_chunks(spark, out)


def resume_ingest(spark: SparkSession, folder: str, out: str | None = None,
                  waves: int = 2) -> DataFrame:
    """An ingest stopped after its first wave, resumed, then rerun after it
    completed: the published table equals one uninterrupted run."""
    from ictaflow.session import fresh_dir
    out = out or fresh_dir(spark, "ingest-resume")
    ingest(spark, folder, out, waves=waves, max_waves=1)
    ingest(spark, folder, out, waves=waves)
    ingest(spark, folder, out, waves=waves)
    return read_chunks(spark, out)


def file_status_table(spark: SparkSession, out: str) -> DataFrame:
    """Per-file status rows of every run written to ``out``."""
    return spark.read.parquet(f"{out}/file_status")
