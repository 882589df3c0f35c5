"""Structured Streaming jobs: chunk counts, the recordings catalog and the
chunk ingest, kept current as rows arrive.

Sources are any streaming DataFrames with the raw tables' schemas (for
example a file source over a folder where new listing or chunk files land).
Progress lives in the checkpoint folder of each query; sinks are
``foreachBatch`` functions made idempotent per batch id
(:mod:`ictaflow.streaming.batches`), so a restarted query neither loses nor
repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ictaflow.functions.paths import DATA_PATH_RE, DATASET_ROOTS, archive_root, recording_id_of
from ictaflow.operators import catalog
from ictaflow.plans import ingest as ingest_job
from ictaflow.plans.archive import Archive
from ictaflow.plans.versions import path_exists
from ictaflow.schemas import TREE_FILES
from ictaflow.sources import archive as archive_src
from ictaflow.sources import headers as header_src
from ictaflow.streaming import batches

ARRIVALS = T.StructType([*TREE_FILES.fields, T.StructField("listed_at", T.TimestampType())])
STREAM_RECORDING_COLUMNS = ["recording_id", "patient_id", "dataset", "start_ts", "num_samples",
                            "sample_freq", "num_channels", "rec_id", "data_file"]


def _run(writer, checkpoint: str, available_now: bool):
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


# ---- chunk counts -----------------------------------------------------------

def chunk_counts(chunks: DataFrame) -> DataFrame:
    """Running counts per (patient_id, data_type, seizure_state); nulls are
    groups. Spark keeps the partial counts in its state store."""
    return chunks.groupBy("patient_id", "data_type", "seizure_state").agg(
        F.count(F.lit(1)).alias("n_chunks"))


def start_chunk_counts(spark: SparkSession, chunks_stream: DataFrame, out: str,
                       checkpoint: str, available_now: bool = True):
    """Maintain chunk counts; each batch's complete result is committed as
    one version under ``out``."""
    def sink(df: DataFrame, batch_id: int) -> None:
        if batches.is_committed(spark, out, "chunk_counts", batch_id):
            return
        folder = batches.write_batch(df.repartition(1), out, "chunk_counts", batch_id)
        batches.commit(spark, out, "chunk_counts", batch_id, folder)

    writer = chunk_counts(chunks_stream).writeStream.outputMode("complete").foreachBatch(sink)
    return _run(writer, checkpoint, available_now)


def current_chunk_counts(spark: SparkSession, out: str) -> DataFrame:
    return batches.latest_committed(spark, out, "chunk_counts")


# ---- catalog ----------------------------------------------------------------

def _affected_recordings(listing_batch: DataFrame) -> DataFrame:
    return (listing_batch.where(F.col("path").rlike(r"\.(head|data)$"))
            .select(F.regexp_replace(F.regexp_replace("path", r"^/archive/", ""),
                                     r"\.(head|data)$", "").alias("recording_id")).distinct())


def _catalog_for(spark: SparkSession, folder: str, seen: DataFrame, affected: DataFrame):
    a = Archive(spark, folder, listing=seen)
    found = archive_src.discover_recordings(a.tree).join(affected, "recording_id", "left_semi")
    texts = a.head_texts.join(found.select(F.col("head_path").alias("path")), "path", "left_semi")
    validated = catalog.validate_headers(header_src.read_headers(texts))
    recs = catalog.recordings_table(found, validated).select(*STREAM_RECORDING_COLUMNS)
    rejected = (found.join(validated.where(~F.col("valid"))
                           .select(F.col("path").alias("head_path"), "reasons"), "head_path")
                .select("recording_id", "patient_id", "dataset", "reasons"))
    return recs, rejected


def start_catalog_stream(spark: SparkSession, listing_stream: DataFrame, folder: str, out: str,
                         checkpoint: str, available_now: bool = True):
    """Keep the recordings catalog current as listing rows arrive.

    Each batch persists its listing rows, recomputes only the recordings
    whose header or data file arrived (from everything seen so far, so
    arrival order does not matter) and commits a new catalog version: the
    previous version minus those recordings plus their new rows. Rejected
    headers of the batch are written as they arrive.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        if batches.is_committed(spark, out, "catalog", batch_id):
            return
        if not batches.is_committed(spark, out, "listing", batch_id):
            lf = batches.write_batch(batch.select("path", "length", "modified"), out, "listing", batch_id)
            batches.commit(spark, out, "listing", batch_id, lf)
        seen = batches.read_committed(spark, out, "listing", TREE_FILES)
        this = (batches.committed(spark, out, "listing").where(F.col("batch_id") == batch_id)
                .first()["folder"])
        affected = _affected_recordings(spark.read.schema(TREE_FILES).parquet(this))
        recs, rejected = _catalog_for(spark, folder, seen, affected)
        prev = batches.latest_committed(spark, out, "catalog")
        merged = recs if prev is None else prev.join(affected, "recording_id", "left_anti").unionByName(recs)
        folder_out = batches.write_batch(merged, out, "catalog", batch_id)
        rej_out = batches.write_batch(rejected, out, "rejected_headers", batch_id)
        batches.commit(spark, out, "rejected_headers", batch_id, rej_out)
        batches.commit(spark, out, "catalog", batch_id, folder_out)

    writer = listing_stream.writeStream.foreachBatch(sink)
    return _run(writer, checkpoint, available_now)


def current_catalog(spark: SparkSession, out: str) -> DataFrame:
    return batches.latest_committed(spark, out, "catalog")


# ---- ingest -----------------------------------------------------------------

def start_ingest_stream(spark: SparkSession, listing_stream: DataFrame, folder: str, out: str,
                        checkpoint: str, available_now: bool = True):
    """Ingest recordings as their files arrive.

    Each batch persists its listing rows and runs the chunk ingest over the
    listing seen so far. The ingest's per-patient fingerprints include the
    patient's seizure lines, so a patient whose list arrives or changes is
    relabelled and republished as a whole, and patients untouched by the
    batch are skipped.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        if batches.is_committed(spark, out, "ingested", batch_id):
            return
        if not batches.is_committed(spark, out, "listing", batch_id):
            arrived = batch.select("path", "length", "modified", F.current_timestamp().alias("listed_at"))
            lf = batches.write_batch(arrived, out, "listing", batch_id)
            batches.commit(spark, out, "listing", batch_id, lf)
        seen = batches.read_committed(spark, out, "listing", TREE_FILES)
        a = Archive(spark, folder, listing=seen)
        ingest_job.ingest(spark, folder, f"{out}/chunks", archive=a)
        batches.commit(spark, out, "ingested", batch_id, f"{out}/chunks")

    writer = listing_stream.writeStream.foreachBatch(sink)
    return _run(writer, checkpoint, available_now)


def current_chunks(spark: SparkSession, out: str) -> DataFrame:
    return ingest_job.read_chunks(spark, f"{out}/chunks").select(
        "recording_id", "chunk_idx", "channel_idx", "patient_id", "data_type", "seizure_state",
        "start_ts", "values")


def ingest_latency(spark: SparkSession, out: str) -> DataFrame:
    """Seconds from the arrival of each data file's listing row to its first
    published chunks, for an ingest stream that writes to ``out``.

    One row per data file under a known root; times are null for a file
    without chunks. They come from what the stream has stored: the first
    listing batch with the file, and the first run that published its patient
    with the file whole. Later runs and restarts only add rows, so a recorded
    time never changes.
    """
    chunks, path = f"{out}/chunks", F.col("path")
    listing = batches.read_committed(spark, out, "listing", ARRIVALS)
    if listing is None:
        listing = spark.createDataFrame([], ARRIVALS)
    files = (listing.where(path.rlike(DATA_PATH_RE) & archive_root(path).isin(*DATASET_ROOTS))
             .groupBy(path.alias("data_file")).agg(F.min("listed_at").alias("listed_at"))
             .withColumn("recording_id", recording_id_of(F.col("data_file"))))
    counts = ingest_job.read_chunks(spark, chunks).groupBy("recording_id").agg(F.count("*").alias("n_chunks"))
    found = files.join(counts, "recording_id", "left").withColumn("n_chunks", F.coalesce("n_chunks", F.lit(0)))
    if path_exists(spark, f"{chunks}/published"):
        runs = spark.read.parquet(f"{chunks}/published").select("patient_id", "run_id", "published_at", "excluded")
        whole = ingest_job.file_status_table(spark, chunks).where("chunked AND n_windows > 0")
        shown = (whole.select("patient_id", "run_id", "recording_id").join(runs, ["patient_id", "run_id"])
                 .where(~F.array_contains("excluded", F.col("recording_id")))
                 .groupBy("recording_id").agg(F.min("published_at").alias("published_at")))
    else:
        shown = spark.createDataFrame([], "recording_id string, published_at timestamp")
    seconds = F.col("published_at").cast("double") - F.col("listed_at").cast("double")
    return (found.join(shown, "recording_id", "left")
            .withColumn("published_at", F.when(F.col("n_chunks") > 0, F.col("published_at")))
            .select("data_file", "n_chunks", "listed_at", "published_at", seconds.alias("latency_s")))
