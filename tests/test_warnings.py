"""Folds and seizure warnings against direct rules on small made-up archives."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from ictaflow.operators.alarms import evaluate_warnings
from ictaflow.operators.folds import linked_groups
from ictaflow.plans import catalog_reports, warning_jobs

START = dt.datetime(2008, 1, 30)
HOUR = dt.timedelta(hours=1)


def direct_warnings(windows, onsets, level):
    """(windows, in warning, seizures, warned, false) of one patient by merging intervals."""
    merged = []
    for end in sorted(e for e, p in windows if p >= level):
        if merged and end <= merged[-1][1]:
            merged[-1][1] = end + HOUR
        else:
            merged.append([end, end + HOUR])

    def under(t):
        return any(a <= t <= b for a, b in merged)
    known = [o for o in set(onsets) if any(o - HOUR <= e <= o for e, _ in windows)]
    return (len(windows), sum(under(e) for e, _ in windows), len(known), sum(map(under, known)),
            sum(not any(a <= o <= b for o in onsets) for a, b in merged))


def test_warnings_equal_merged_intervals(spark):
    draw, windows, onsets = random.Random(8), [], []
    for patient in (1, 2, 3):
        t = START
        for _ in range(150):
            t += dt.timedelta(minutes=draw.choice([1, 1, 20, 60, 61, 3000]))
            windows += [(patient, t, draw.choice([0.0, 0.2, 0.5, 0.9]))] * draw.choice([1, 1, 2])
        onsets += [(patient, draw.choice(windows)[1] + dt.timedelta(minutes=draw.choice([0, 30, 60, 90]))) for _ in range(25 * (patient < 3))]
    onsets += onsets[:3] + [(9, START)]
    got = evaluate_warnings(spark.createDataFrame(windows, "patient_id int, end_ts timestamp_ntz, probability double"),
                            spark.createDataFrame(onsets, "patient_id int, onset_ts timestamp_ntz"), [0, 0.5, 0.95]).collect()
    assert {tuple(r) for r in got} == {
        (level, p, *direct_warnings([w[1:] for w in windows if w[0] == p], [o for q, o in onsets if q == p], level))
        for level in (0.0, 0.5, 0.95) for p in (1, 2, 3)}


def test_links_carry_over(spark):
    members = [(f"r{i:02d}", key) for i in range(40) for key in (f"k{i}", f"k{i + 1}")] + [("x", "own"), ("y", None)]
    found = dict(map(tuple, linked_groups(spark.createDataFrame(members[:-1], "item string, key string")).collect()))
    assert found == {f"r{i:02d}": "r00" for i in range(40)} | {"x": "x"}


def check_folds(rows, k):
    """Groups lie in one fold and no fold has more than one group's windows above another."""
    groups = {}
    for r in rows:
        g = groups.setdefault(r["group_id"], [r["fold"], 0, 0])
        assert g[0] == r["fold"] and 0 <= r["fold"] < k
        g[1] += r["n_pre"]
        g[2] += r["n_none"] + r["n_seizure"] + r["n_pre"]
    for kept, size in (([g for g in groups.values()], 1), ([g for g in groups.values() if g[1] == 0], 2)):
        sums = [sum(g[size] for g in kept if g[0] == fold) for fold in range(k)]
        assert max(sums) - min(sums) <= max((g[size] for g in kept), default=0)


@pytest.fixture(scope="module")
def evaluated(spark, sf0001):
    out = tempfile.mkdtemp(prefix="warnings-", dir="/tmp")
    return out, warning_jobs.evaluate_seizure_warnings(spark, sf0001, f"{out}/run").collect()


def test_folds_are_balanced(spark, sf001):
    rows = catalog_reports.training_folds(spark, sf001).collect()
    assert len(rows) == len({r["recording_id"] for r in rows}) > 0
    check_folds(rows, 5)
    assert sum(r["n_pre"] for r in rows) == catalog_reports.label_windows(spark, sf001).where("seizure_state = 2").count()


def test_every_window_is_scored_once(spark, evaluated, sf0001):
    out, rows = evaluated
    scores = spark.read.parquet(f"{out}/run/window_scores")
    assert scores.count() == scores.select("recording_id", "chunk_idx").distinct().count() == catalog_reports.label_windows(spark, sf0001).count()
    assert scores.where("probability BETWEEN 0 AND 1").count() == scores.count()
    assert spark.read.parquet(f"{out}/run/fold_metrics").count() > 0
    for r in rows:
        if r["threshold"] == 0:
            assert (r["n_warned"], r["n_in_warning"]) == (r["n_seizures"], r["n_windows"])
