"""Signal jobs: decoding, filtering, windowing, per-channel statistics and
the chunk ingest.

The inspection queries (read_signal ... split_channels) size each file by its
pieces, as the raw bytes define it; ingest sizes files by the archive listing
and also requires the pieces to cover exactly the listed length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ictaflow.operators import catalog
from ictaflow.operators.status import FILTER_PAD, TARGET_FREQ
from ictaflow.plans.archive import Archive
from ictaflow.sources import signal



def raw_files(a: Archive) -> tuple[DataFrame, DataFrame]:
    """(files decodable as raw frames, load failures with reasons)."""
    return signal.raw_files(a.accepted, signal.piece_extents(a.blocks))


def filter_files(a: Archive, allow_inexact: bool = False) -> tuple[DataFrame, DataFrame]:
    """Raw files that can be decimated to 256 Hz, and downsample failures.

    A rate that is not a whole multiple of 256 Hz fails, unless
    ``allow_inexact`` keeps the legacy floor division (a 400 Hz file then
    keeps every sample and its "seconds" are 0.64 s long)."""
    ok, _ = raw_files(a)
    f = ok.drop("q", "n_windows").join(
        a.accepted.select("recording_id", "sample_freq", "start_ts", "elec_names"), "recording_id")
    exact = F.when(F.col("sample_freq") % TARGET_FREQ == 0,
                   (F.col("sample_freq") / TARGET_FREQ).cast("int"))
    q = F.floor(F.col("sample_freq") / TARGET_FREQ).cast("int") if allow_inexact else exact
    f = f.withColumn("q", q)
    reason = (F.when(F.col("q").isNull() | (F.col("q") < 1), F.lit("rate_not_multiple_of_target"))
              .when(F.col("n_frames") <= FILTER_PAD, F.lit("too_short_to_filter")))
    f = f.withColumn("reason", reason)
    good = (f.where(F.col("reason").isNull()).drop("reason")
            .withColumn("n_windows",
                        F.floor(F.ceil(F.col("n_frames") / F.col("q")) / signal.WINDOW_FRAMES)
                        .cast("int")))
    bad = f.where(F.col("reason").isNotNull()).select(
        "recording_id", "data_file", F.lit("downsample").alias("stage"), "reason")
    return good, bad


def read_signal(spark: SparkSession, folder: str, sample_type: str = "uint16") -> DataFrame:
    """One row per frame of every complete data file with a valid header:
    the 16-bit samples in channel order (unsigned by default, as the
    archive's files are written; ``sample_type='int16'`` reads signed)."""
    a = Archive(spark, folder)
    ok, _ = raw_files(a)
    return signal.decode(a.blocks, signal.block_plan(ok, filtered=False), "raw", sample_type)


def load_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Data files that cannot be decoded, with the reason."""
    _, bad = raw_files(Archive(spark, folder))
    return bad


def decimate_signal(spark: SparkSession, folder: str, allow_inexact: bool = False) -> DataFrame:
    """Low-passed and decimated frames at 256 Hz, channels as doubles."""
    a = Archive(spark, folder)
    good, _ = filter_files(a, allow_inexact)
    return signal.decode(a.blocks, signal.block_plan(good), "decimated")


def downsample_failures(spark: SparkSession, folder: str) -> DataFrame:
    _, bad = filter_files(Archive(spark, folder))
    return bad


def normalize_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Decimated frames scaled to unit Euclidean norm across all channels."""
    a = Archive(spark, folder)
    good, _ = filter_files(a)
    return signal.decode(a.blocks, signal.block_plan(good), "normalized")


def chunk_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Non-overlapping one-second windows of normalised frames."""
    a = Archive(spark, folder)
    good, _ = filter_files(a)
    w = signal.decode(a.blocks, signal.block_plan(good), "windows")
    return w.select("recording_id", "chunk_idx",
                    F.timestamp_add("SECOND", F.col("chunk_idx"), F.col("rec_start_ts")).alias("start_ts"),
                    F.timestamp_add("SECOND", F.col("chunk_idx") + 1, F.col("rec_start_ts")).alias("end_ts"),
                    "frames")


def split_channels(spark: SparkSession, folder: str) -> DataFrame:
    """One row per window and channel with that channel's 256 values."""
    a = Archive(spark, folder)
    good, _ = filter_files(a)
    plan = signal.block_plan(good)
    plan = plan.with_rows(
        plan.rows.withColumn("electrodes", F.slice("elec_names", 1, F.col("num_channels")))
        .withColumn("channel_types", F.array_repeat(F.lit(0).cast("smallint"), F.col("num_channels")))
        .withColumn("states", F.array_repeat(F.lit(0), F.lit(signal.BLOCK_WINDOWS)))
        .withColumn("patient_id", F.lit(0)))
    c = signal.decode(a.blocks, plan, "chunks")
    return c.select("recording_id", "chunk_idx", "channel_idx", "electrode",
                    F.timestamp_add("SECOND", F.col("chunk_idx"), F.col("rec_start_ts")).alias("start_ts"),
                    F.timestamp_add("SECOND", F.col("chunk_idx") + 1, F.col("rec_start_ts")).alias("end_ts"),
                    "values")


def channel_signal_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel of every decodable recording: frames, min, max, mean,
    population standard deviation, samples at 0 and at full scale.

    Each block reports exact integer partial sums per channel; Spark adds
    them per channel, so no sample row ever exists.
    """
    a = Archive(spark, folder)
    ok, _ = raw_files(a)
    parts = signal.decode(a.blocks, signal.block_plan(ok, filtered=False), "stats")
    d = "decimal(38,0)"
    agg = (parts.groupBy("recording_id", "channel_idx")
           .agg(F.sum("n").alias("n"), F.min("min_value").alias("min_value"),
                F.max("max_value").alias("max_value"),
                F.sum(F.col("sum_value").cast(d)).alias("s"), F.sum(F.col("sum_sq").cast(d)).alias("ss"),
                F.sum("n_zero").alias("n_zero"), F.sum("n_full").alias("n_full")))
    # exact numerator; a decimal quotient would keep only six places
    spread = (F.col("n").cast(d) * F.col("ss") - F.col("s") * F.col("s")).cast("double")
    var = spread / F.pow(F.col("n").cast("double"), F.lit(2.0))
    names = catalog.explode_channels(a.accepted)
    return (agg.where(F.col("n") > 0).join(names, ["recording_id", "channel_idx"], "left")
            .select("recording_id", "channel_idx", "electrode", "n", "min_value", "max_value",
                    (F.col("s").cast("double") / F.col("n")).alias("mean_value"),
                    F.sqrt(F.greatest(var, F.lit(0.0))).alias("std_value"),
                    "n_zero", "n_full"))


def flat_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Channels whose raw signal is constant over the whole recording."""
    s = channel_signal_stats(spark, folder)
    return (s.where(F.col("min_value") == F.col("max_value"))
            .select("recording_id", "channel_idx", "electrode", F.col("min_value").alias("value"),
                    (F.col("min_value") == 0).alias("all_zero")))


def approx_value_quantiles(spark: SparkSession, folder: str, probs=(0.01, 0.5, 0.99)) -> DataFrame:
    """1st, 50th and 99th percentiles of raw samples per dataset and type.

    Samples are 16-bit, so each block emits an exact histogram per channel;
    histograms are summed per (dataset, data_type, value) and the quantiles
    read from the cumulative counts. The result is exact; each group holds at
    most 65,536 values.
    """
    a = Archive(spark, folder)
    ok, _ = raw_files(a)
    hist = signal.decode(a.blocks, signal.block_plan(ok, filtered=False), "histogram")
    ch = a.channels.select("recording_id", "channel_idx", "dataset", "data_type")
    h = (hist.join(ch, ["recording_id", "channel_idx"])
         .groupBy("dataset", "data_type", "value").agg(F.sum("count").alias("count")))
    from pyspark.sql import Window
    w = Window.partitionBy("dataset", "data_type")
    cum = Window.partitionBy("dataset", "data_type").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    h = h.withColumn("n", F.sum("count").over(w)).withColumn("cum", F.sum("count").over(cum))
    aggs = [F.max("n").alias("n")]
    for p, name in zip(probs, ("q01", "q50", "q99")):
        rank = F.greatest(F.lit(1), F.ceil(F.col("n") * p))
        aggs.append(F.min(F.when(F.col("cum") >= rank, F.col("value"))).cast("double").alias(name))
    return h.groupBy("dataset", "data_type").agg(*aggs)


def _window_check(stored, recomputed):
    """Co-group function: one window's stored channel rows against that
    window recomputed from the raw signal. For each stored row: the largest
    absolute difference to its own recomputed channel and the recomputed
    channel it is closest to."""
    import numpy as np
    import pyarrow as pa

    if stored.num_rows == 0 or recomputed.num_rows == 0:
        return _CHECK_ARROW.empty_table()
    frames = np.array(recomputed.column("frames")[0].as_py(), dtype=np.float64)    # (256, C)
    ch = np.asarray(stored.column("channel_idx").to_numpy(), dtype=np.int64)
    vals = np.array(stored.column("values").to_pylist(), dtype=np.float64)         # (n, 256)
    if vals.ndim != 2 or vals.shape[1] != frames.shape[0]:
        vals = np.full((len(ch), frames.shape[0]), np.nan)
    diff = np.abs(vals[:, :, None] - frames[None, :, :]).max(axis=1)               # (n, C)
    own = diff[np.arange(len(ch)), np.clip(ch, 0, frames.shape[1] - 1)]
    filled = np.where(np.isnan(diff), np.inf, diff)
    best = filled.min(axis=1)
    # identical channels (a flat or shared signal) tie; the own channel wins ties
    closest = np.where(own <= best, ch, filled.argmin(axis=1))
    n = len(ch)
    rid = stored.column("recording_id")[0].as_py()
    cidx = int(stored.column("chunk_idx")[0].as_py())
    return pa.table({
        "recording_id": pa.array([rid] * n, pa.string()),
        "chunk_idx": pa.array([cidx] * n, pa.int32()),
        "channel_idx": pa.array(ch.astype(np.int32)),
        "max_abs_diff": pa.array(own, pa.float64()),
        "closest_channel": pa.array(closest.astype(np.int32)),
        "matches": pa.array((closest == ch) & (own <= _TOLERANCE))}, schema=_CHECK_ARROW)


_TOLERANCE = 1e-9


def _check_schemas():
    import pyarrow as pa
    from pyspark.sql import types as T
    spark_schema = T.StructType([
        T.StructField("recording_id", T.StringType()), T.StructField("chunk_idx", T.IntegerType()),
        T.StructField("channel_idx", T.IntegerType()), T.StructField("max_abs_diff", T.DoubleType()),
        T.StructField("closest_channel", T.IntegerType()), T.StructField("matches", T.BooleanType())])
    arrow_schema = pa.schema([("recording_id", pa.string()), ("chunk_idx", pa.int32()),
                              ("channel_idx", pa.int32()), ("max_abs_diff", pa.float64()),
                              ("closest_channel", pa.int32()), ("matches", pa.bool_())])
    return spark_schema, arrow_schema


_CHECK_SPARK, _CHECK_ARROW = _check_schemas()


def check_payloads_against_signal(spark: SparkSession, folder: str, stored: DataFrame) -> DataFrame:
    """Per stored chunk row: its largest difference to the same channel of
    the window recomputed from the raw signal, the recomputed channel it is
    closest to, and ``matches`` (closest is its own channel, within 1e-9).
    A row whose values came from another channel, as when a time-major
    buffer is cut per channel, shows up as not matching.

    Stored rows and recomputed windows are co-grouped by (recording,
    window): each group holds one window's channels, bounded by the channel
    count.
    """
    a = Archive(spark, folder)
    good, _ = filter_files(a)
    windows = signal.decode(a.blocks, signal.block_plan(good), "windows")
    s = stored.select("recording_id", "chunk_idx", "channel_idx", "values")
    g = s.groupBy("recording_id", "chunk_idx").cogroup(windows.groupBy("recording_id", "chunk_idx"))
    return g.applyInArrow(_window_check, _CHECK_SPARK)


def payload_to_signal_check(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the archive, then check every stored chunk against the raw
    signal it came from."""
    from ictaflow.plans.ingest import ingest_recordings
    return check_payloads_against_signal(spark, folder, ingest_recordings(spark, folder))
