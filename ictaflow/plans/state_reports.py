"""Reports on how seizures show in the signal: the windows each seizure yields,
power spectra per state, and the raw signal around each seizure."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ictaflow.functions.joins import broadcast_if_small, epoch_us
from ictaflow.functions.paths import list_patient_id
from ictaflow.operators import labels
from ictaflow.plans.archive import Archive
from ictaflow.plans.ingest import ingest_recordings
from ictaflow.plans.signal_jobs import raw_files
from ictaflow.sources import signal

DAY_US = 86_400_000_000


def windows_per_seizure(spark: SparkSession, folder: str, horizon_s: int = labels.DEFAULT_HORIZON_S) -> DataFrame:
    """Seizure and pre-seizure windows that each seizure yields: how many
    seizures a prediction model can really learn from."""
    a = Archive(spark, folder, horizon_s=horizon_s)
    return (labels.windows_per_seizure(a.labelled_windows, a.seizures, horizon_s)
            .select("path", "line_no", "patient_id", "onset_ts", "n_seizure", "n_pre"))


def _power_sums(batches):
    """Per batch and (patient, type, state): chunks and their summed power."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column("values").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        power = np.abs(np.fft.rfft(values, axis=1) / values.shape[1]) ** 2
        keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)], axis=1)
        groups, member = np.unique(keys, axis=0, return_inverse=True)
        member = member.reshape(-1)
        yield pa.record_batch([
            pa.array(groups[:, 0], pa.int32()), pa.array(groups[:, 1], pa.int16()), pa.array(groups[:, 2], pa.int32()),
            pa.array(np.bincount(member), pa.int64()),
            pa.array([power[member == g].sum(axis=0) for g in range(len(groups))], pa.list_(pa.float64()))],
            names=["patient_id", "data_type", "seizure_state", "n", "power"])


def mean_spectra(chunks: DataFrame) -> DataFrame:
    """Mean power at 0 to 128 Hz of one-second chunks per patient, channel type
    and state, without a window function and with the mean left in."""
    keys = ["patient_id", "data_type", "seizure_state"]
    sums = chunks.select(*keys, "values").mapInArrow(
        _power_sums, "patient_id int, data_type smallint, seizure_state int, n bigint, power array<double>")
    return (sums.select(*keys, "n", F.posexplode("power").alias("hz", "power"))
            .groupBy(*keys, "hz").agg(F.sum("n").alias("n_chunks"), F.sum("power").alias("power"))
            .select(*keys, "hz", "n_chunks", (F.col("power") / F.col("n_chunks")).alias("mean_power")))


def spectrum_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the archive and compare the mean spectra of its states."""
    return mean_spectra(ingest_recordings(spark, folder))


def seizure_signal_clips(spark: SparkSession, folder: str, lead_s: int = 3600) -> DataFrame:
    """The raw frames from ``lead_s`` seconds before each seizure to its end,
    one row per seizure and frame, with the time from the onset.

    Seizures first meet recordings by patient and day; only blocks of frames
    that a clip reaches are decoded.
    """
    a = Archive(spark, folder)
    ok, _ = raw_files(a)
    files = (ok.join(a.accepted.select("recording_id", "sample_freq", "start_ts"), "recording_id")
             .where(F.col("sample_freq") > 0)
             .withColumn("patient_id", list_patient_id(F.col("data_file"))))
    start, onset = epoch_us(F.col("start_ts")), epoch_us(F.col("onset_ts"))
    length = F.floor(F.col("n_frames") * 1_000_000 / F.col("sample_freq"))

    def days(first, last):
        return F.explode(F.sequence(F.floor(first / DAY_US), F.floor(last / DAY_US)))

    spans = files.select("recording_id", "patient_id", "sample_freq", start.alias("start_us"),
                         (start + length).alias("end_us"), days(start, start + length).alias("day"))
    offset = epoch_us(F.col("offset_ts"))
    clips = (a.seizures.withColumns({"onset_us": onset, "from_us": onset - lead_s * 1_000_000, "to_us": offset})
             .where(F.col("from_us") <= F.col("to_us"))
             .withColumn("day", days(F.col("from_us"), F.col("to_us"))))
    # a pair that shares several days is kept on the first of them
    first_day = F.floor(F.greatest("start_us", "from_us") / DAY_US)
    pairs = (spans.join(clips, ["patient_id", "day"])
             .where((F.col("from_us") <= F.col("end_us")) & (F.col("to_us") >= F.col("start_us"))
                    & (F.col("day") == first_day))
             .select("recording_id", "path", "line_no", "patient_id", "sample_freq", "start_us", "onset_us",
                     "from_us", "to_us"))
    plan = signal.block_plan(ok.join(pairs.select("recording_id").distinct(), "recording_id"), filtered=False)
    reach = pairs.select(
        "recording_id",
        (F.floor((F.col("from_us") - F.col("start_us")) / 1e6 * F.col("sample_freq")) - 1).alias("lo"),
        (F.ceil((F.col("to_us") - F.col("start_us")) / 1e6 * F.col("sample_freq")) + 1).alias("hi"))
    b = plan.rows
    near = b.join(reach, (b["recording_id"] == reach["recording_id"]) & (b["core_lo"] <= reach["hi"])
                  & (b["core_hi"] >= reach["lo"]), "left_semi")
    frames = signal.decode(a.blocks, plan.with_rows(near), "raw")
    at = F.col("start_us") + F.expr("frame_idx * 1000000 div sample_freq")
    return (frames.join(broadcast_if_small(pairs), "recording_id")
            .where(at.between(F.col("from_us"), F.col("to_us")))
            .select("path", "line_no", "patient_id", "recording_id", "frame_idx",
                    (at - F.col("onset_us")).alias("from_onset_us"), "samples"))
