"""Jobs that write or rewrite chunk tables: legacy import, statistics,
training batch export, patient removal, re-layout, cascade delete, id
assignment, migration checks and integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ictaflow.functions.joins import broadcast_if_small
from ictaflow.operators import payloads, selection, stats
from ictaflow.operators.ordinals import with_ordinal, with_running_total
from ictaflow.plans import ingest as ingest_job
from ictaflow.plans import versions
from ictaflow.plans.archive import Archive
from ictaflow.plans.catalog_reports import busiest_patient
from ictaflow.plans.catalog_reports import window_label_counts as _window_label_counts
from ictaflow.session import fresh_dir
from ictaflow.sources import signal

CHUNK_PARTITIONS = ["patient_id", "seizure_state", "data_type"]
ROWS_PER_FILE = 200_000       # about 100 MB of 64-value chunks per output file
LEAST_TASK_ROWS = 2_000       # fewer rows are not worth a write task of their own


def _n_write_tasks(df: DataFrame) -> int:
    """Tasks for a write in ranges of the layout columns. Its time goes into
    opening the files of many layout folders, so a small table is also dealt
    over the session's shuffle partitions; each further task splits at most one
    folder's file."""
    rows = df.count()
    tasks = min(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // LEAST_TASK_ROWS)
    return max(1, tasks, -(-rows // ROWS_PER_FILE))


LEGACY_COLUMNS = ["id", "patient_id", "seizure_state", "data_type", "data"]


# ---- legacy import --------------------------------------------------------

def legacy_reasons(chunks: DataFrame, archive_patients: DataFrame) -> DataFrame:
    """Adds ``reasons`` (array, empty when the row is valid)."""
    known = archive_patients.select("patient_id").distinct().withColumn("_known", F.lit(True))
    n = F.octet_length("data")
    c = chunks.join(broadcast_if_small(known), "patient_id", "left")
    checks = F.array(
        F.when(F.col("patient_id").isNull(), F.lit("null_patient_id")),
        F.when(F.col("patient_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_patient")),
        F.when(~F.coalesce(F.col("seizure_state").isin(0, 1, 2), F.lit(False)), F.lit("bad_seizure_state")),
        F.when(~F.coalesce(F.col("data_type").isin(0, 1, 2, 3), F.lit(False)), F.lit("bad_data_type")),
        F.when(F.col("data").isNull(), F.lit("null_data")),
        F.when(F.col("data").isNotNull() & ((n == 0) | (n % 8 != 0)), F.lit("bad_length")))
    return c.withColumn("reasons", F.filter(checks, lambda r: r.isNotNull())).drop("_known")


def import_legacy_chunks(spark: SparkSession, folder: str, out: str | None = None,
                         range_ids: int = 50_000_000) -> DataFrame:
    """Import the legacy chunk table into the partitioned layout.

    Valid rows (known patient, codes in range, payload a positive multiple of
    8 bytes) are written with their payload decoded to float64 values,
    partitioned by patient, state and type; every other row goes to a
    quarantine table with its reasons. The import runs in id ranges of
    ``range_ids`` ids, of which those without rows are passed over. Each
    attempt at a range writes to a folder of its own and is recorded once both
    tables are complete; readers take recorded folders only, and a restarted
    import skips recorded ranges, so a stop at any point neither loses nor
    repeats a row. Returns the imported valid rows.
    """
    out = out or fresh_dir(spark, "legacy-import")
    a = Archive(spark, folder)
    legacy = a.legacy
    number = F.expr(f"id DIV {range_ids} - IF(id % {range_ids} < 0, 1, 0)")
    done = imported_ranges(spark, out)
    held = legacy.where("id IS NOT NULL").select(number.alias("k")).distinct().collect()
    for k in sorted({r["k"] for r in held} - set(done)):
        attempt = f"attempt={k}-{versions.new_run_id()}"
        part = legacy.where(F.col("id").between(max(k * range_ids, -2 ** 63), min((k + 1) * range_ids, 2 ** 63) - 1))
        checked = legacy_reasons(part, a.patients).cache()
        valid = checked.where(F.size("reasons") == 0)
        (valid.repartitionByRange(_n_write_tasks(valid), *CHUNK_PARTITIONS, "id")
         .select("id", *CHUNK_PARTITIONS, payloads.unpack_values(F.col("data")).alias("values"))
         .write.partitionBy(*CHUNK_PARTITIONS).parquet(f"{out}/chunks/{attempt}"))
        (checked.where(F.size("reasons") > 0).select(*LEGACY_COLUMNS, "reasons")
         .write.parquet(f"{out}/quarantine/{attempt}"))
        checked.unpersist()
        record_range(spark, out, k, attempt)
    return imported_rows(spark, out, "chunks", IMPORTED)


IMPORTED = "id bigint, patient_id int, seizure_state int, data_type smallint, values array<double>"
QUARANTINED = ("id bigint, patient_id int, seizure_state int, data_type smallint, data binary, "
               "reasons array<string>")


def record_range(spark: SparkSession, out: str, range_no: int, attempt: str) -> None:
    """Make an attempt's folder the imported one of its id range."""
    (spark.createDataFrame([(int(range_no), attempt)], "range_no bigint, folder string")
     .write.mode("append").parquet(f"{out}/_ranges"))


def imported_ranges(spark: SparkSession, out: str) -> dict[int, str]:
    """Folder of each recorded id range; of two imports at once, one counts."""
    if not versions.path_exists(spark, f"{out}/_ranges"):
        return {}
    return dict(map(tuple, spark.read.parquet(f"{out}/_ranges").groupBy("range_no").agg(F.min("folder")).collect()))


def imported_rows(spark: SparkSession, out: str, table: str, schema: str) -> DataFrame:
    """The ``chunks`` or ``quarantine`` rows of all recorded ranges."""
    folders = [f"{out}/{table}/{attempt}" for attempt in imported_ranges(spark, out).values()]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{out}/{table}").parquet(*folders).drop("attempt")


def legacy_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy rows that fail import, with their reasons."""
    a = Archive(spark, folder)
    return legacy_reasons(a.legacy, a.patients).where(F.size("reasons") > 0).select(
        *LEGACY_COLUMNS, "reasons")


# ---- statistics and export -------------------------------------------------

def compute_chunk_statistics(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write and return group, dataset and overall chunk statistics."""
    out = out or fresh_dir(spark, "chunk-statistics")
    a = Archive(spark, folder)
    run = versions.new_run_id()
    versions.write_version(stats.chunk_statistics(a.legacy, a.patients).coalesce(1), out,
                           "chunk_statistics", run)
    versions.publish(spark, out, ["chunk_statistics"], run)
    return versions.read_current(spark, out, "chunk_statistics")


def export_training_batches(spark: SparkSession, folder: str, states=selection.DEFAULT_STATES,
                            types=None, batch_size: int = selection.DEFAULT_BATCH_SIZE,
                            seed: int | None = None, out: str | None = None,
                            batches_per_shard: int = 1024) -> DataFrame:
    """Write numbered training batches as Parquet shards of whole batches,
    the batch count and selection size, and (with a seed) the seeded batch
    order. Returns the batch rows."""
    out = out or fresh_dir(spark, "training-batches")
    sel = selection.select_chunks(Archive(spark, folder).legacy, None, states, types)
    num = selection.numbered(sel.select(*LEGACY_COLUMNS))
    rows = selection.batch_rows(num, batch_size).select(
        "batch_id", "position", "id", "patient_id", "seizure_state", "data_type", "label", "data")
    n_rows = num.count()
    n_batches = -(-n_rows // batch_size)
    n_shards = max(1, -(-n_batches // batches_per_shard))
    (rows.repartitionByRange(n_shards, "batch_id").sortWithinPartitions("batch_id", "position")
     .write.parquet(f"{out}/batches"))
    (spark.createDataFrame([(int(n_rows), int(n_batches), int(batch_size))],
                           "n_rows bigint, n_batches bigint, batch_size int")
     .write.parquet(f"{out}/summary"))
    if seed is not None:
        order = (spark.read.parquet(f"{out}/batches").select("batch_id").distinct()
                 .withColumn("_h", F.xxhash64(F.lit(int(seed)), F.col("batch_id"))))
        (with_ordinal(order, ["_h", "batch_id"], name="batch_rank").select("batch_id", "batch_rank")
         .write.parquet(f"{out}/batch_order"))
    return spark.read.parquet(f"{out}/batches")


# ---- maintenance -----------------------------------------------------------

def remove_patient_chunks(spark: SparkSession, folder: str, patient_ids=None) -> DataFrame:
    """The chunk table without the given patients' chunks (default: the
    patient with the most chunks); null patients stay. The predicate is on the
    partition column, so on a stored partitioned table it drops whole folders
    from the scan."""
    legacy = Archive(spark, folder).legacy
    if patient_ids is None:
        patient_ids = [busiest_patient(legacy)]
    ids = [int(p) for p in patient_ids]
    keep = F.col("patient_id").isNull() | ~F.col("patient_id").isin(ids) if ids else F.lit(True)
    return legacy.where(keep).select(*LEGACY_COLUMNS)


def remove_published_patients(spark: SparkSession, out: str, patient_ids) -> None:
    """Drop patients from a published chunk table: each gets a published row
    with no chunks, so readers stop listing its folders at once. Later ingests
    leave them out unless told to restore removed patients."""
    ids = [(int(p),) for p in patient_ids]
    (spark.createDataFrame(ids, "patient_id int")
     .select("patient_id", F.lit(ingest_job.new_run_id()).alias("run_id"),
             F.lit(ingest_job.REMOVED).alias("fingerprint"), F.lit(0).cast("bigint").alias("n_chunks"),
             F.current_timestamp().alias("published_at"),
             F.array().cast("array<string>").alias("excluded"))
     .coalesce(1).write.mode("append").parquet(f"{out}/published"))


LAYOUTS = {
    "type": ["data_type"],
    "state_type": ["seizure_state", "data_type"],
    "patient_state_type": ["patient_id", "seizure_state", "data_type"],
}


def relayout_chunks(spark: SparkSession, folder: str, layout: str = "patient_state_type",
                    out: str | None = None) -> DataFrame:
    """Rewrite the chunk table partitioned by the chosen columns, ids as
    bigint, every row kept. Rows are range-partitioned on (layout columns,
    id), so a partition value holding a third of the rows is still split
    across many tasks. Readers switch to the new location when it is
    published, after the write."""
    cols = LAYOUTS[layout]
    out = out or fresh_dir(spark, "relayout")
    legacy = Archive(spark, folder).legacy.select(F.col("id").cast("bigint").alias("id"),
                                                  "patient_id", "seizure_state", "data_type", "data")
    run = versions.new_run_id()
    n = _n_write_tasks(legacy)
    versions.write_version(legacy.repartitionByRange(n, *cols, "id").sortWithinPartitions(*cols, "id"),
                           out, "chunks", run, partition_by=cols)
    versions.publish(spark, out, ["chunks"], run)
    df = versions.read_current(spark, out, "chunks")
    return df.select("id", F.col("patient_id").cast("int"), F.col("seizure_state").cast("int"),
                     F.col("data_type").cast("smallint"), "data")


def cascade_delete(spark: SparkSession, folder: str, datasets=("surf",), patient_ids=None,
                   out: str | None = None) -> DataFrame:
    """Delete datasets (with their patients) and patients (with their chunks,
    recordings and seizures); write each table's new version children first
    and report row counts before and after. Default: dataset surf and the
    inv patient with the most chunks."""
    from ictaflow.plans.catalog_jobs import catalog_tables, roots_mapping
    out = out or fresh_dir(spark, "cascade")
    a = Archive(spark, folder)
    tables = catalog_tables(a, roots_mapping())
    pats = tables["patients"]
    if patient_ids is None:
        inv_ids = pats.where(F.col("dataset") == "inv").select("patient_id")
        patient_ids = [busiest_patient(a.legacy.join(inv_ids, "patient_id", "left_semi"))]
    ids = [int(p) for p in patient_ids if p is not None]
    ds = list(datasets)
    gone_pat = pats.where(F.col("dataset").isin(ds) | F.col("patient_id").isin(ids))
    gone_keys = gone_pat.select("dataset", "patient_id")
    gone_ids = gone_pat.select("patient_id").distinct()
    from ictaflow.operators.timeline import seizures_with_dataset
    before = {
        "chunks": a.legacy,
        "seizures": seizures_with_dataset(tables["seizures"]),
        "recordings": tables["recordings"],
        "patients": pats,
        "datasets": tables["datasets"],
    }
    after = {
        "chunks": a.legacy.join(gone_ids, "patient_id", "left_anti"),
        "seizures": before["seizures"].join(gone_keys, ["dataset", "patient_id"], "left_anti"),
        "recordings": tables["recordings"].join(gone_keys, ["dataset", "patient_id"], "left_anti"),
        "patients": pats.join(gone_keys, ["dataset", "patient_id"], "left_anti"),
        "datasets": tables["datasets"].where(~F.col("name").isin(ds)) if ds else tables["datasets"],
    }
    run = versions.new_run_id()
    counts = []
    for name in ("chunks", "seizures", "recordings", "patients", "datasets"):
        versions.write_version(after[name], out, name, run)
        n_after = spark.read.parquet(versions.version_path(out, name, run)).count()
        counts.append((name, before[name].count(), n_after))
    versions.publish(spark, out, list(after), run)
    return spark.createDataFrame(counts, "table_name string, n_before bigint, n_after bigint")


# ---- ids, migration and integrity -------------------------------------------

def first_chunk_ids(a: Archive) -> DataFrame:
    """``first_id``, ``n_windows`` and ``num_channels`` of every recording the
    ingest writes, from metadata and the extents of the signal pieces: a file with
    missing pieces is never published, so it takes no ids. Ids continue after the
    current maximum in (recording_id, chunk_idx, channel_idx) order, so only
    recordings are ordered."""
    whole = (signal.piece_extents(a.blocks).withColumnRenamed("path", "data_file")
             .where(signal.pieces_complete()).select("data_file", "piece_end"))
    st = ingest_job.ingest_status(a).join(whole, "data_file").where("piece_end >= data_length")
    ok = st.where(F.col("failed_stage").isNull() & (F.col("n_windows") > 0)).select(
        "recording_id", F.col("n_windows").cast("long"), F.col("num_channels").cast("long"))
    m = a.legacy.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    sized = ok.withColumn("n_chunks", F.col("n_windows") * F.col("num_channels"))
    return with_running_total(sized, ["recording_id"], "n_chunks", "before").select(
        "recording_id", "n_windows", "num_channels", (F.col("before") + 1 + F.lit(int(m))).alias("first_id"))


def assign_chunk_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids for newly ingested chunks continuing after the current maximum,
    in (recording_id, chunk_idx, channel_idx) order, without gaps."""
    span = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    keys = (first_chunk_ids(Archive(spark, folder)).withColumn("chunk_idx", span("n_windows"))
            .withColumn("channel_idx", span("num_channels")))
    return keys.select("recording_id", F.col("chunk_idx").cast("int"), F.col("channel_idx").cast("int"),
                       (F.col("first_id") + F.col("chunk_idx") * F.col("num_channels") + F.col("channel_idx")).alias("id"))


def compare_legacy_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy chunk counts against a fresh ingest's counts per patient, type
    and state (fresh counts from metadata alone)."""
    a = Archive(spark, folder)
    leg = (a.legacy.where(F.col("patient_id").isNotNull() & F.col("data_type").isNotNull()
                          & F.col("seizure_state").isNotNull())
           .groupBy("patient_id", "data_type", "seizure_state")
           .agg(F.count(F.lit(1)).alias("legacy_n")))
    fresh = _window_label_counts(spark, folder).withColumnRenamed("n_windows", "fresh_n")
    return (leg.join(fresh, ["patient_id", "data_type", "seizure_state"], "full")
            .select("patient_id", "data_type", "seizure_state",
                    F.coalesce("legacy_n", F.lit(0)).alias("legacy_n"),
                    F.coalesce("fresh_n", F.lit(0)).cast("bigint").alias("fresh_n"))
            .withColumn("diff", F.col("legacy_n") - F.col("fresh_n")))


def _check(table: str, name: str, violating: DataFrame, key: str) -> DataFrame:
    return violating.agg(F.count(F.lit(1)).alias("n_violations"),
                         F.min(key).cast("string").alias("example")).select(
        F.lit(table).alias("table_name"), F.lit(name).alias("check_name"), "n_violations", "example")


def check_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate keys, orphans, missing required values and listing faults,
    one row per (table, check), zero counts included. One aggregation covers
    all checks of single chunk rows, another the repeated ids."""
    from ictaflow.functions.paths import DATA_PATH_RE, HEADER_PATH_RE, archive_root
    a = Archive(spark, folder)
    c = a.legacy
    dup = c.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    known = a.patients.select("patient_id").distinct().withColumn("_known", F.lit(True))
    faults = {f"null_{k}": F.col(k).isNull() for k in ("patient_id", "seizure_state", "data_type", "data")}
    faults["orphan_patient"] = F.col("patient_id").isNotNull() & F.col("_known").isNull()
    found = c.join(broadcast_if_small(known), "patient_id", "left").agg(
        *[F.struct(F.lit("data_chunks").alias("table_name"), F.lit(name).alias("check_name"),
                   F.count_if(fault).alias("n_violations"),
                   F.min(F.when(fault, F.col("id"))).cast("string").alias("example")).alias(name)
          for name, fault in faults.items()])
    tree = a.tree
    heads = tree.where(F.col("path").rlike(HEADER_PATH_RE))
    datas = tree.where(F.col("path").rlike(DATA_PATH_RE))
    h_stem = heads.select(F.regexp_replace("path", r"\.head$", "").alias("stem"), "path", "length")
    d_stem = datas.select(F.regexp_replace("path", r"\.data$", "").alias("stem"), "path")
    root = archive_root(F.col("path"))
    checks = [
        _check("data_chunks", "duplicate_id", dup, "id"),
        found.select(F.inline(F.array(*faults))),
        _check("tree_files", "header_without_data", h_stem.join(d_stem.select("stem"), "stem", "left_anti"), "path"),
        _check("tree_files", "data_without_header", d_stem.join(h_stem.select("stem"), "stem", "left_anti"), "path"),
        _check("tree_files", "zero_byte_header", heads.where(F.col("length") == 0), "path"),
        _check("tree_files", "unknown_root",
               tree.where(root.isNotNull() & ~root.isin("inv", "surf30")), "path"),
    ]
    out = checks[0]
    for df in checks[1:]:
        out = out.unionByName(df)
    return out


def transform_examples(spark: SparkSession, folder: str, fn=None, schema: str | None = None) -> DataFrame:
    """Apply a caller's function to every example (data, seizure_state,
    data_type) of the chunk table, batch by batch with ``mapInPandas``.

    ``fn`` takes a pandas DataFrame of examples (columns id, data,
    seizure_state, data_type) and returns a DataFrame matching ``schema``.
    Default: decode each payload to its float64 values and report their
    count, mean and standard deviation, vectorised over the batch.
    """
    ex = Archive(spark, folder).legacy.select("id", "data", "seizure_state", "data_type")
    if fn is None:
        fn, schema = _summarise_examples, ("id bigint, seizure_state int, data_type smallint, "
                                           "n_values int, mean double, std double")
    return ex.mapInPandas(lambda it: (fn(pdf) for pdf in it), schema)


def _summarise_examples(pdf):
    import numpy as np
    import pandas as pd
    n, mean, std = [], [], []
    for b in pdf["data"]:
        if b is None or len(b) % 8:
            n.append(None), mean.append(None), std.append(None)
            continue
        v = np.frombuffer(b, dtype="<f8")
        n.append(len(v))
        mean.append(float(v.mean()) if len(v) else None)
        std.append(float(v.std()) if len(v) else None)
    return pd.DataFrame({"id": pdf["id"], "seizure_state": pdf["seizure_state"],
                         "data_type": pdf["data_type"], "n_values": pd.array(n, dtype="Int32"),
                         "mean": mean, "std": std})
