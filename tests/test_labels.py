"""Window labelling cases: seconds from an arbitrary origin, horizon 3600."""

from __future__ import annotations

import datetime as dt

import pytest

from ictaflow.operators.labels import label_windows

T0 = dt.datetime(2008, 1, 1)


def ts(s):
    return T0 + dt.timedelta(seconds=s)


CASES = [
    ([(3540, 3610)], (0, 0), 2),
    ([(10, 20)], (0, 5), 2),
    ([(0, 10), (20, 30)], (5, 15), 1),
    ([(0, 10), (20, 30)], (0, 5), 1),
    ([(0, 10), (20, 30)], (25, 30), 1),
    ([(0, 10), (20, 30)], (15, 25), 1),
    ([(10, 20)], (9, 10), 1),
    ([(10, 20)], (20, 21), 1),
    ([(10, 20)], (21, 22), 0),
    ([(3601, 3610)], (0, 1), 2),
    ([(3602, 3610)], (0, 1), 0),
    ([], (0, 1), 0),
    ([(10, 20), (10, 20)], (12, 13), 1),
    ([(7300, 7400)], (3700, 3701), 2),
]


@pytest.mark.parametrize("seizures,window,state", CASES)
def test_label_case(spark, seizures, window, state):
    w = spark.createDataFrame([("r", 0, 1, ts(window[0]), ts(window[1]))],
                              "recording_id string, chunk_idx int, patient_id int, "
                              "start_ts timestamp_ntz, end_ts timestamp_ntz")
    rows = [(1, ts(a), ts(b)) for a, b in seizures] + [(2, ts(window[0]), ts(window[1]))]
    s = spark.createDataFrame(rows, "patient_id int, onset_ts timestamp_ntz, offset_ts timestamp_ntz")
    got = label_windows(w, s, bucket_s=600).collect()
    assert len(got) == 1 and got[0]["seizure_state"] == state


def test_bucket_width_does_not_change_labels(spark):
    w = spark.createDataFrame([("r", i, 1, ts(i * 7), ts(i * 7 + 1)) for i in range(2000)],
                              "recording_id string, chunk_idx int, patient_id int, "
                              "start_ts timestamp_ntz, end_ts timestamp_ntz")
    s = spark.createDataFrame([(1, ts(a), ts(a + d)) for a, d in
                               [(500, 30), (5000, 200), (9000, 5), (13990, 60), (20000, 1)]],
                              "patient_id int, onset_ts timestamp_ntz, offset_ts timestamp_ntz")
    a = {(r[0], r[1]) for r in label_windows(w, s, bucket_s=60)
         .select("chunk_idx", "seizure_state").collect()}
    b = {(r[0], r[1]) for r in label_windows(w, s, bucket_s=86400)
         .select("chunk_idx", "seizure_state").collect()}
    assert a == b and len(a) == 2000


def test_random_windows_match_direct_rule(spark):
    import random
    rng = random.Random(11)
    seizures = []
    for p in (1, 2, 3):
        for _ in range(rng.randint(0, 6)):
            a = rng.randint(0, 30000)
            seizures.append((p, a, a + rng.randint(-5, 400)))      # includes offset < onset
    windows = [(p, rng.randint(0, 36000)) for p in (1, 2, 3, 4) for _ in range(300)]
    H = 1800

    def direct(p, s):
        e = s + 1
        own = [(a, b) for q, a, b in seizures if q == p]
        if any(a <= e and b >= s for a, b in own):
            return 1
        if any(a >= e and a - H <= e for a, b in own):
            return 2
        return 0

    w = spark.createDataFrame([("r", i, p, ts(s), ts(s + 1)) for i, (p, s) in enumerate(windows)],
                              "recording_id string, chunk_idx int, patient_id int, "
                              "start_ts timestamp_ntz, end_ts timestamp_ntz")
    s = spark.createDataFrame([(p, ts(a), ts(b)) for p, a, b in seizures] or [(9, ts(0), ts(1))],
                              "patient_id int, onset_ts timestamp_ntz, offset_ts timestamp_ntz")
    got = {r["chunk_idx"]: r["seizure_state"] for r in
           label_windows(w, s, horizon_s=H, bucket_s=900).collect()}
    assert got == {i: direct(p, st) for i, (p, st) in enumerate(windows)}
