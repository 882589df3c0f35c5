"""Window labelling: an interval join of one-second windows to the same
patient's seizures.

For window [s, e], horizon H and the patient's seizures:

1. state 1 (seizure) if some seizure has onset <= e and offset >= s;
2. else state 2 (pre-seizure) if some seizure has onset - H <= e <= onset;
3. else state 0.

Bounds are inclusive and the horizon is wall-clock time across files.

The join is a time-bucketed equi-join: each seizure is listed under every
(patient, bucket) its influence range [onset - H, max(onset, offset + W)]
touches, collected into one small array per key, and each window looks up
the single row of its (patient, bucket of e). A window therefore meets only
seizures near it in time, however many windows or seizures one patient has,
and no window is ever grouped or shuffled for the label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ictaflow.functions.joins import broadcast_if_small, epoch_us
from ictaflow.operators.status import WINDOW_SECONDS

DEFAULT_HORIZON_S = 3600


def windows_from_status(status: DataFrame, window_s: int = WINDOW_SECONDS) -> DataFrame:
    """Every window of every file that ingest would not fail, from metadata:
    recording_id, chunk_idx, patient_id, start_ts, end_ts (and dataset)."""
    ok = status.where(F.col("failed_stage").isNull() & (F.col("n_windows") > 0))
    return (ok.select("recording_id", "patient_id", "dataset", "start_ts",
                      F.explode(F.sequence(F.lit(0), F.col("n_windows") - 1)).alias("chunk_idx"))
            .select("recording_id", F.col("chunk_idx").cast("int"), "patient_id", "dataset",
                    F.timestamp_add("SECOND", F.col("chunk_idx") * window_s, F.col("start_ts"))
                    .alias("start_ts"),
                    F.timestamp_add("SECOND", (F.col("chunk_idx") + 1) * window_s,
                                    F.col("start_ts")).alias("end_ts")))


def seizures_by_bucket(seizures: DataFrame, horizon_s: int = DEFAULT_HORIZON_S,
                       bucket_s: int = 3600, window_s: int = WINDOW_SECONDS) -> DataFrame:
    """(patient_id, onset_ts, offset_ts, bucket): each seizure under every
    bucket of window ends that its influence range touches."""
    s = seizures.where(F.col("patient_id").isNotNull()
                       & F.col("onset_ts").isNotNull() & F.col("offset_ts").isNotNull())
    lo = epoch_us(F.timestamp_add("SECOND", F.lit(-horizon_s), F.col("onset_ts")))
    hi = epoch_us(F.greatest(F.col("onset_ts"),
                             F.timestamp_add("SECOND", F.lit(window_s), F.col("offset_ts"))))
    b = bucket_s * 1_000_000
    return s.select("patient_id", "onset_ts", "offset_ts",
                    F.explode(F.sequence(F.floor(lo / b), F.floor(hi / b))).alias("bucket"))


def end_bucket(bucket_s: int = 3600) -> Column:
    """The bucket of a window's end."""
    return F.floor(epoch_us(F.col("end_ts")) / (bucket_s * 1_000_000))


def seizure_buckets(seizures: DataFrame, horizon_s: int = DEFAULT_HORIZON_S,
                    bucket_s: int = 3600, window_s: int = WINDOW_SECONDS) -> DataFrame:
    """(patient_id, bucket) -> array of (onset, offset) of every seizure whose
    influence range touches the bucket of window ends."""
    return (seizures_by_bucket(seizures, horizon_s, bucket_s, window_s)
            .groupBy("patient_id", "bucket")
            .agg(F.collect_list(F.struct("onset_ts", "offset_ts")).alias("seizures")))


def label_windows(windows: DataFrame, seizures: DataFrame,
                  horizon_s: int = DEFAULT_HORIZON_S, bucket_s: int = 3600,
                  window_s: int = WINDOW_SECONDS) -> DataFrame:
    """Adds ``seizure_state`` to windows (recording_id, chunk_idx, patient_id,
    start_ts, end_ts, ...). Patients without seizures get state 0."""
    buckets = broadcast_if_small(seizure_buckets(seizures, horizon_s, bucket_s, window_s))
    w = windows.withColumn("bucket", end_bucket(bucket_s))
    joined = w.join(buckets, ["patient_id", "bucket"], "left")
    s, e = F.col("start_ts"), F.col("end_ts")
    in_seizure = F.exists("seizures", lambda z: (z["onset_ts"] <= e) & (z["offset_ts"] >= s))
    before = F.exists("seizures", lambda z: (z["onset_ts"] >= e)
                      & (F.timestamp_add("SECOND", F.lit(-horizon_s), z["onset_ts"]) <= e))
    state = (F.when(F.coalesce(in_seizure, F.lit(False)), F.lit(1))
             .when(F.coalesce(before, F.lit(False)), F.lit(2))
             .otherwise(F.lit(0)))
    return joined.withColumn("seizure_state", state).drop("bucket", "seizures")


def window_label_counts(labelled: DataFrame, channel_types: DataFrame) -> DataFrame:
    """(window, channel) pairs per (patient_id, data_type, seizure_state).

    Windows are first counted per (recording, state) and channels per
    (recording, type); the pair count is the product, so no window is ever
    crossed with its channels.
    """
    w = labelled.groupBy("recording_id", "patient_id", "seizure_state").agg(
        F.count(F.lit(1)).alias("n_w"))
    c = channel_types.groupBy("recording_id", "data_type").agg(F.count(F.lit(1)).alias("n_c"))
    return (w.join(c, "recording_id")
            .groupBy("patient_id", "data_type", "seizure_state")
            .agg(F.sum(F.col("n_w") * F.col("n_c")).alias("n_windows")))


def horizon_sweep(windows: DataFrame, seizures: DataFrame, horizons=(600, 1800, 3600)) -> DataFrame:
    """Window labels per patient for each horizon, counted per state."""
    out = None
    for h in horizons:
        lab = (label_windows(windows, seizures, horizon_s=h)
               .groupBy("patient_id", "seizure_state").agg(F.count(F.lit(1)).alias("n_windows"))
               .select(F.lit(int(h)).alias("horizon_s"), "patient_id", "seizure_state", "n_windows"))
        out = lab if out is None else out.unionByName(lab)
    return out


def windows_near_seizures(labelled: DataFrame, seizures: DataFrame,
                          horizon_s: int = DEFAULT_HORIZON_S) -> DataFrame:
    """Windows with each distinct seizure of their patient that they count for:
    ``touches`` it, or is a pre-seizure window within the horizon ``before`` it.

    Only windows of state 1 or 2 can count. They meet a seizure in the bucket of
    their end.
    """
    near = seizures_by_bucket(seizures.select("patient_id", "onset_ts", "offset_ts").distinct(), horizon_s)
    w = (labelled.where(F.col("seizure_state") > 0)
         .select("recording_id", "patient_id", "seizure_state", "start_ts", "end_ts", end_bucket().alias("bucket")))
    s, e, onset = F.col("start_ts"), F.col("end_ts"), F.col("onset_ts")
    before = ((F.col("seizure_state") == 2) & (onset >= e)
              & (F.timestamp_add("SECOND", F.lit(-horizon_s), onset) <= e))
    return (w.join(near, ["patient_id", "bucket"])
            .select("recording_id", "patient_id", "onset_ts", "offset_ts",
                    ((onset <= e) & (F.col("offset_ts") >= s)).alias("touches"), before.alias("before"))
            .where("touches OR before"))


def windows_per_seizure(labelled: DataFrame, seizures: DataFrame,
                        horizon_s: int = DEFAULT_HORIZON_S) -> DataFrame:
    """Seizure rows with ``n_seizure``, the windows that touch the seizure, and
    ``n_pre``, the pre-seizure windows within the horizon before its onset.
    Repeated seizure rows share these counts."""
    key = ["patient_id", "onset_ts", "offset_ts"]
    counts = (windows_near_seizures(labelled, seizures, horizon_s).groupBy(*key)
              .agg(F.count_if("touches").alias("n_seizure"), F.count_if("before").alias("n_pre")))
    return (seizures.join(counts, key, "left")
            .withColumns({n: F.coalesce(n, F.lit(0)).cast("bigint") for n in ("n_seizure", "n_pre")}))
