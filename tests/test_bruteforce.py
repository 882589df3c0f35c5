"""Queries without expected-result SQL, checked against direct NumPy/Python
recomputation over the same rows."""

from __future__ import annotations

import tempfile

import duckdb
import numpy as np
import pytest

import archive_builder
from ictaflow.plans import chunk_jobs, chunk_reports, signal_jobs


def _legacy(folder):
    return duckdb.sql(f"SELECT id, patient_id, seizure_state, data_type, data "
                      f"FROM read_parquet('{folder}/data_chunks.parquet')").fetchall()


def test_unpack_and_tokens_match_python(spark, sf001):
    rows = {r[0]: r[4] for r in _legacy(sf001)}
    got = {r["id"]: r["values"] for r in chunk_reports.unpack_payloads(spark, sf001).collect()}
    for i, data in rows.items():
        if data is None or len(data) % 8:
            assert got[i] is None
        else:
            want = np.frombuffer(bytes(data), dtype="<f8")
            assert np.array_equal(np.array(got[i]), want, equal_nan=True)
    tokens = {r["id"]: r["tokens"] for r in chunk_reports.byte_tokens(spark, sf001).collect()}
    for i, data in rows.items():
        if data is not None:
            assert tokens[i] == list(bytes(data))
    packed = {r["id"]: r["data"] for r in chunk_reports.pack_payloads(spark, sf001).collect()}
    for i, data in rows.items():
        if data is not None and len(data) % 8 == 0:
            assert bytes(packed[i]) == bytes(data)


def test_distinct_payload_estimate_within_five_percent(spark, sf001):
    exact = {}
    for _, pid, _, _, data in _legacy(sf001):
        if pid is not None:
            exact.setdefault(pid, [0, set()])
            exact[pid][0] += 1
            if data is not None:
                exact[pid][1].add(bytes(data))
    got = {r["patient_id"]: r for r in chunk_reports.approx_distinct_payloads(spark, sf001).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[p]["n_distinct_est"] - len(s)) <= 0.05 * max(1, len(s))
                for p, (_, s) in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(got[p]["n_rows"] == n for p, (n, _) in exact.items())


def test_transform_examples_default_summary(spark, sf001):
    rows = {r[0]: r[4] for r in _legacy(sf001)}
    for r in chunk_jobs.transform_examples(spark, sf001).collect():
        data = rows[r["id"]]
        if data is None:
            assert r["n_values"] is None
            continue
        v = np.frombuffer(bytes(data), dtype="<f8")
        assert r["n_values"] == len(v)
        assert r["mean"] == pytest.approx(float(v.mean()), rel=1e-12, abs=1e-12)


def test_exact_quantiles_and_duplicate_ids(spark, sf001):
    folder = tempfile.mkdtemp(prefix="archive-", dir="/tmp")
    expected = archive_builder.build(folder)
    q = {(r["dataset"], r["data_type"]): r for r in
         signal_jobs.approx_value_quantiles(spark, folder).collect()}
    from ictaflow.plans.catalog_reports import classify_channels
    types = {(r["recording_id"], r["channel_idx"]): (r["dataset"], r["data_type"])
             for r in classify_channels(spark, folder).collect()}
    samples = {}
    for rid, (data, _, _) in expected.items():
        if rid.endswith("g_0000"):
            continue                      # partial frame: a load failure, no samples
        for c in range(data.shape[1]):
            if (rid, c) in types:
                samples.setdefault(types[(rid, c)], []).append(data[:, c].astype(float))
    assert set(q) == set(samples)
    for key, parts in samples.items():
        x = np.sort(np.concatenate(parts))
        n = len(x)
        assert q[key]["n"] == n
        for p, name in ((0.01, "q01"), (0.5, "q50"), (0.99, "q99")):
            rank = max(1, int(np.ceil(n * p)))
            assert q[key][name] == x[rank - 1]
    dup = chunk_reports.legacy_duplicate_ids(spark, sf001).collect()
    sets = {r["keep_id"]: r for r in chunk_reports.legacy_duplicate_chunks(spark, sf001).collect()}
    assert sorted(r["dup_id"] for r in dup) == sorted(i for s in sets.values() for i in s["dup_ids"])
