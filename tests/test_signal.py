"""Signal decoding, filtering and windowing against NumPy recomputation."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import archive_builder
from ictaflow.functions.decimation import (cheby1_sections, impulse_response, zero_phase,
                                           zero_phase_direct)
from ictaflow.plans import chunk_jobs, ingest, signal_jobs
from ictaflow.plans.archive import Archive
from ictaflow.plans.catalog_reports import window_label_counts
from ictaflow.sources import signal


@pytest.fixture(scope="module")
def built():
    folder = tempfile.mkdtemp(prefix="archive-", dir="/tmp")
    return folder, archive_builder.build(folder)


def test_filter_dc_gain_and_length():
    for q in (1, 2, 4, 8):
        sos = cheby1_sections(q)
        g = np.prod([(s[0] + s[1] + s[2]) / (1 + s[4] + s[5]) for s in sos])
        assert abs(g * g - 0.988553) < 1e-6
        assert len(impulse_response(q)) < 4096


def test_blocked_filter_matches_recursion():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 65536, size=(2500, 2)).astype(float)
    for q in (1, 2, 4):
        ref = np.stack([zero_phase_direct(x[:, c], q) for c in range(2)], axis=1)
        whole = zero_phase(x, q, True, True)
        assert np.abs(whole - ref).max() <= 1e-9 * np.abs(x).max()


def test_read_signal_matches_numpy(spark, built):
    folder, expected = built
    got = signal_jobs.read_signal(spark, folder).collect()
    by = {}
    for r in got:
        by.setdefault(r["recording_id"], {})[r["frame_idx"]] = r["samples"]
    # the partial-frame file g is a load failure; every other file decodes whole
    assert set(by) == {k for k in expected if not k.startswith("inv/pat_56/adm_1/rec_6")}
    for rid, frames in by.items():
        data = expected[rid][0]
        assert len(frames) == data.shape[0]
        arr = np.array([frames[i] for i in range(len(frames))])
        assert (arr == data.astype(int)).all()
    bad = {r["recording_id"]: r["reason"] for r in signal_jobs.load_failures(spark, folder).collect()}
    assert bad == {"inv/pat_56/adm_1/rec_6/g_0000": "partial_frame"}


def _decimated(spark, folder, block_windows):
    a = Archive(spark, folder)
    good, _ = signal_jobs.filter_files(a)
    plan = signal.block_plan(good, block_windows=block_windows)
    rows = signal.decode(a.blocks, plan, "decimated").collect()
    out = {}
    for r in rows:
        out.setdefault(r["recording_id"], {})[r["frame_idx"]] = r["values"]
    return {k: np.array([v[i] for i in range(len(v))]) for k, v in out.items()}


def test_decimation_independent_of_block_size(spark, built):
    folder, expected = built
    small = _decimated(spark, folder, 1)
    large = _decimated(spark, folder, 60)
    assert set(small) == set(large)
    for rid, y in small.items():
        data, fs, _ = expected[rid]
        q = fs // 256
        ref = np.stack([zero_phase_direct(data[:, c].astype(float), q)
                        for c in range(data.shape[1])], axis=1)[::q]
        scale = max(1.0, np.abs(data).max())
        assert y.shape == ref.shape
        assert np.abs(y - ref).max() <= 1e-9 * scale
        assert np.abs(large[rid] - ref).max() <= 1e-9 * scale


def test_rates_that_are_not_multiples_fail(spark, built):
    folder, _ = built
    bad = {r["recording_id"].rsplit("/", 1)[1]: r["reason"]
           for r in signal_jobs.downsample_failures(spark, folder).collect()}
    assert bad == {"e_0000": "rate_not_multiple_of_target"}


def test_frames_have_unit_norm_and_channels_never_mix(spark, built):
    folder, _ = built
    norm = signal_jobs.normalize_frames(spark, folder)
    n = norm.select("recording_id", "frame_idx",
                    F.aggregate("values", F.lit(0.0), lambda acc, v: acc + v * v).alias("ss"))
    vals = [r["ss"] for r in n.collect()]
    assert all(abs(v - 1) < 1e-12 or v == 0 for v in vals)
    frames = {}
    for r in norm.collect():
        frames.setdefault(r["recording_id"], {})[r["frame_idx"]] = r["values"]
    for r in signal_jobs.split_channels(spark, folder).collect():
        f = frames[r["recording_id"]]
        want = [f[r["chunk_idx"] * 256 + k][r["channel_idx"]] for k in range(256)]
        assert r["values"] == want


def test_ingest_matches_metadata_counts_and_resume(spark, built, work_dir):
    folder, _ = built
    out = tempfile.mkdtemp(prefix="ingest-", dir=work_dir)
    chunks = ingest.ingest_recordings(spark, folder, out=out)
    got = {(r[0], r[1], r[2]): r[3] for r in chunks.groupBy("patient_id", "data_type", "seizure_state")
           .count().collect()}
    want = {(r[0], r[1], r[2]): r[3] for r in window_label_counts(spark, folder).collect()}
    assert got == want and sum(got.values()) > 0
    assert chunks.select("recording_id", "chunk_idx", "channel_idx").distinct().count() == chunks.count()
    # rerun with nothing changed publishes nothing new and changes nothing
    before = sorted(map(tuple, chunks.select("recording_id", "chunk_idx", "channel_idx",
                                             "seizure_state").collect()))
    summary = ingest.ingest(spark, folder, out)
    assert summary["patients_published"] == 0
    after = sorted(map(tuple, ingest.read_chunks(spark, out).select(
        "recording_id", "chunk_idx", "channel_idx", "seizure_state").collect()))
    assert before == after
    resumed = ingest.resume_ingest(spark, folder, out=tempfile.mkdtemp(prefix="resume-", dir=work_dir))
    a = chunks.select("recording_id", "chunk_idx", "channel_idx", "seizure_state", "values")
    b = resumed.select("recording_id", "chunk_idx", "channel_idx", "seizure_state", "values")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_strict_mode_publishes_nothing_over_limit(spark, built, work_dir):
    folder, _ = built
    out = tempfile.mkdtemp(prefix="strict-", dir=work_dir)
    with pytest.raises(ingest.OverLimitError):
        ingest.ingest(spark, folder, out, strict=True, limit=1)
    assert ingest.read_chunks(spark, out).count() == 0


def test_channel_stats_match_numpy(spark, built):
    folder, expected = built
    for r in signal_jobs.channel_signal_stats(spark, folder).collect():
        x = expected[r["recording_id"]][0][:, r["channel_idx"]].astype(float)
        assert r["n"] == len(x) and r["min_value"] == x.min() and r["max_value"] == x.max()
        assert abs(r["mean_value"] - x.mean()) < 1e-6 and abs(r["std_value"] - x.std()) < 1e-6
        assert r["n_zero"] == (x == 0).sum()
    flat = {r["recording_id"].rsplit("/", 1)[1] for r in signal_jobs.flat_channels(spark, folder).collect()}
    assert flat == {"d_0000"}


def test_payload_check_flags_mixed_channels(spark, built, work_dir):
    folder, _ = built
    out = tempfile.mkdtemp(prefix="check-", dir=work_dir)
    stored = ingest.ingest_recordings(spark, folder, out=out)
    ok = signal_jobs.check_payloads_against_signal(spark, folder, stored)
    assert ok.count() == stored.count() and ok.where(~F.col("matches")).count() == 0
    # rows carrying the next channel's values, as a per-channel cut of an
    # interleaved buffer would produce
    first = stored.where(F.col("recording_id").startswith("inv/pat_12/adm_1/rec_0/"))
    nxt = first.select(F.col("recording_id").alias("r"), F.col("chunk_idx").alias("k"),
                       ((F.col("channel_idx") + 2) % 3).alias("channel_idx"), "values")
    mixed = (first.select("recording_id", "chunk_idx", "channel_idx")
             .join(nxt, (F.col("recording_id") == F.col("r")) & (F.col("chunk_idx") == F.col("k"))
                   & ((first["channel_idx"]) == nxt["channel_idx"]))
             .select("recording_id", "chunk_idx", first["channel_idx"], "values"))
    bad = signal_jobs.check_payloads_against_signal(spark, folder, mixed)
    assert bad.count() == mixed.count() > 0
    assert bad.where(F.col("matches")).count() == 0


def test_signed_samples_and_inexact_rates(spark, built):
    folder, expected = built
    signed = {(r["recording_id"], r["frame_idx"]): r["samples"] for r in
              signal_jobs.read_signal(spark, folder, sample_type="int16").collect()}
    rid = "surf30/pat_34/adm_1/rec_2/c_0000"
    data = expected[rid][0].view("<i2")
    assert signed[(rid, 5)] == data[5].tolist()
    inexact = {r["recording_id"] for r in
               signal_jobs.decimate_signal(spark, folder, allow_inexact=True)
               .select("recording_id").distinct().collect()}
    assert "inv/pat_12/adm_1/rec_4/e_0000" in inexact


def test_file_with_missing_piece_is_never_published_in_part(spark, built, work_dir):
    import os
    import shutil

    import pyarrow.parquet as pq
    folder, _ = built
    broken = tempfile.mkdtemp(prefix="archive-broken-", dir="/tmp")
    for f in os.listdir(folder):
        shutil.copy(os.path.join(folder, f), broken)
    t = pq.read_table(os.path.join(folder, "signal_blocks.parquet")).to_pylist()
    victim = "/archive/inv/pat_12/adm_1/rec_0/a_0000.data"
    # drop one middle piece of file a (an invented fault)
    t = [r for r in t if not (r["path"] == victim and r["byte_offset"] == 20000)]
    pq.write_table(pa.Table.from_pylist(t, schema=pq.read_schema(
        os.path.join(folder, "signal_blocks.parquet"))), os.path.join(broken, "signal_blocks.parquet"))
    out = tempfile.mkdtemp(prefix="ingest-broken-", dir=work_dir)
    chunks = ingest.ingest_recordings(spark, broken, out=out)
    rids = {r[0] for r in chunks.select("recording_id").distinct().collect()}
    assert "inv/pat_12/adm_1/rec_0/a_0000" not in rids
    assert "inv/pat_12/adm_1/rec_1/b_0000" in rids
    key = ["recording_id", "chunk_idx", "channel_idx"]
    ids = chunk_jobs.assign_chunk_ids(spark, broken).orderBy("id").collect()
    assert [tuple(r)[:3] for r in ids] == sorted(map(tuple, chunks.select(*key).collect()))
    assert [r["id"] - ids[0]["id"] for r in ids] == list(range(len(ids)))
    ex = spark.read.parquet(f"{out}/excluded")
    assert [r["recording_id"] for r in ex.collect()] == ["inv/pat_12/adm_1/rec_0/a_0000"]
    out2 = tempfile.mkdtemp(prefix="ingest-verify-", dir=work_dir)
    ingest.ingest(spark, broken, out2, verify_pieces=True)
    st = spark.read.parquet(f"{out2}/file_status")
    row = st.where(F.col("recording_id") == "inv/pat_12/adm_1/rec_0/a_0000").first()
    assert row["failed_stage"] == "load" and row["reason"] == "incomplete_pieces"


def test_silence_after_a_signal_is_normalised_like_the_recursion():
    rng = np.random.default_rng(2)
    x = rng.integers(0, 65536, size=(6000, 3)).astype(float)
    x[1500:] = 0
    for q in (1, 4):
        ref = np.stack([zero_phase_direct(x[:, c], q) for c in range(3)], axis=1)
        got = zero_phase(x, q, True, True)
        want = ref / np.linalg.norm(ref, axis=1, keepdims=True)
        assert np.abs(got / np.linalg.norm(got, axis=1, keepdims=True) - want).max() < 1e-9
    assert not zero_phase(np.zeros((600, 2)), 1, True, True).any()


def test_windows_hold_normalised_frames_and_times(spark, built):
    folder, expected = built
    frames = {}
    for r in signal_jobs.normalize_frames(spark, folder).collect():
        frames.setdefault(r["recording_id"], {})[r["frame_idx"]] = r["values"]
    rows = signal_jobs.chunk_windows(spark, folder).collect()
    assert len(rows) == sum(len(f) // 256 for f in frames.values())
    for r in rows:
        first, start = r["chunk_idx"], expected[r["recording_id"]][2]
        assert r["frames"] == [frames[r["recording_id"]][first * 256 + k] for k in range(256)]
        assert r["start_ts"] == start + dt.timedelta(seconds=first)
        assert r["end_ts"] == start + dt.timedelta(seconds=first + 1)


def test_short_files_share_decode_tasks(spark):
    """400 files of 3 frames, made up for the test: every file is decoded, in few tasks."""
    frames = [[k, 2 * k, 7, 9, k, 1] for k in range(400)]
    files = spark.createDataFrame([(f"/f/{k:03d}.data", f"r{k}", 2, 3, 1) for k in range(400)],
                                  "data_file string, recording_id string, num_channels int, n_frames bigint, q int")
    pieces = spark.createDataFrame([(f"/f/{k:03d}.data", 0, bytearray(np.array(v, "<u2").tobytes()))
                                    for k, v in enumerate(frames)], "path string, byte_offset bigint, payload binary")
    got = signal.decode(pieces, signal.block_plan(files, filtered=False), "stats")
    sums = {(r.recording_id, r.channel_idx): r.sum_value for r in got.collect()}
    assert sums == {(f"r{k}", c): sum(v[c::2]) for k, v in enumerate(frames) for c in (0, 1)}
    assert got.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
