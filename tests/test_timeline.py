"""Sessions and montage changes across month boundaries against a direct
Python scan of each patient's files."""

from __future__ import annotations

import datetime as dt
import random

from ictaflow.operators import selection


def _recordings(spark):
    rng = random.Random(3)
    rows = []
    t0 = dt.datetime(2008, 1, 30, 22, 0, 0)
    for p in (1, 2):
        t = t0
        for i in range(60):
            t = t + dt.timedelta(seconds=rng.choice([0, 100, 3600, 86400 * 3, -50]))
            n = rng.choice([256 * 100, 256 * 3600])
            names = rng.choice([["A", "B"], ["A", "C"], ["A", "B"]])
            rows.append((f"r{p}_{i:03d}", p, t, n, 256, 2, names, 1))
    return rows, spark.createDataFrame(
        rows, "recording_id string, patient_id int, start_ts timestamp_ntz, num_samples bigint, "
              "sample_freq int, num_channels int, elec_names array<string>, rec_id bigint")


def test_rows_with_repeated_ids_get_own_ordinals(spark):
    rows = [(i // 2, f"x{i}") for i in range(9)] + [(4, "x8")]
    df = spark.createDataFrame(rows, "id long, data string").repartition(3)
    got = selection.numbered(df).orderBy("ordinal").collect()
    assert [r["ordinal"] for r in got] == list(range(10)) and sorted((r["id"], r["data"]) for r in got) == sorted(rows)
    assert [r["id"] for r in got] == sorted(r["id"] for r in got)
    pages = [r for k in range(5) for r in selection.page_of(df, k, 3).collect()]
    assert sorted((r["ordinal"], r["id"], r["data"]) for r in pages) == sorted((r["ordinal"], r["id"], r["data"]) for r in got)
