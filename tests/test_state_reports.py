"""Spectra and clips against direct computation on the invented archive."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest

import archive_builder
from ictaflow.plans import ingest, state_reports
from ictaflow.plans.archive import Archive


@pytest.fixture(scope="module")
def built():
    folder = tempfile.mkdtemp(prefix="archive-", dir="/tmp")
    return folder, archive_builder.build(folder)


def test_mean_spectra(spark, built):
    groups = {}
    chunks = ingest.ingest_recordings(spark, built[0])
    for r in chunks.collect():
        power = np.abs(np.fft.fft(r["values"])[:129]) ** 2 / 256 ** 2
        groups.setdefault((r["patient_id"], r["data_type"], r["seizure_state"]), []).append(power)
    got = {(r["patient_id"], r["data_type"], r["seizure_state"], r["hz"]): r
           for r in state_reports.mean_spectra(chunks).collect()}
    assert len(got) == 129 * len(groups)
    for key, powers in groups.items():
        for hz, want in enumerate(np.mean(powers, axis=0)):
            row = got[(*key, hz)]
            assert row["n_chunks"] == len(powers)
            assert abs(row["mean_power"] - want) < 1e-12


@pytest.mark.parametrize("lead_s", [1, 3600])
def test_clips_hold_every_frame_in_reach(spark, built, lead_s):
    folder, expected = built
    want = {}
    second = dt.timedelta(seconds=1)
    for s in Archive(spark, folder).seizures.collect():
        for rid, (data, rate, start) in expected.items():
            if f"/pat_{s['patient_id']}/" not in rid:
                continue
            for i, samples in enumerate(data):
                t = start + dt.timedelta(microseconds=i * 1_000_000 // rate)
                if s["onset_ts"] - lead_s * second <= t <= s["offset_ts"]:
                    since = (t - s["onset_ts"]) // dt.timedelta(microseconds=1)
                    want[s["path"], s["line_no"], rid, i] = (s["patient_id"], since, samples.tolist())
    rows = state_reports.seizure_signal_clips(spark, folder, lead_s).collect()
    got = {(r["path"], r["line_no"], r["recording_id"], r["frame_idx"]):
           (r["patient_id"], r["from_onset_us"], r["samples"]) for r in rows}
    assert len(got) == len(rows) and want
    assert got == want
