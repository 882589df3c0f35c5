"""Writer jobs: catalog versions, appends, relabelling, exports, removal
and cascade deletes."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import archive_builder
from ictaflow.plans import catalog_jobs, chunk_jobs, ingest


@pytest.fixture(scope="module")
def built():
    folder = tempfile.mkdtemp(prefix="archive-", dir="/tmp")
    archive_builder.build(folder)
    return folder


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_build_catalog_twice_is_idempotent(spark, sf001, work_dir):
    out = tempfile.mkdtemp(prefix="catalog-", dir=work_dir)
    first = _rows(catalog_jobs.build_catalog(spark, sf001, out=out))
    second = _rows(catalog_jobs.build_catalog(spark, sf001, out=out))
    reset = _rows(catalog_jobs.build_catalog(spark, sf001, out=out, reset=True))
    assert first == second == reset and len(first) == len(set(first)) > 0


def test_build_catalog_rejects_unknown_roots():
    with pytest.raises(ValueError):
        catalog_jobs.roots_mapping(["/archive/inv_old"])
    assert catalog_jobs.roots_mapping(["/archive/inv", "/archive/surf30/"]) == {
        "inv": "inv", "surf30": "surf"}


def test_append_to_unknown_patient_adds_nothing(spark, sf001):
    with pytest.raises(ValueError):
        catalog_jobs.append_seizures(spark, sf001, patient_id=123456789,
                                     list_path="/archive/inv/pat_999902/seizure_list")


def test_relabel_publishes_whole_patient(spark, built, work_dir):
    out = tempfile.mkdtemp(prefix="relabel-", dir=work_dir)
    before = ingest.ingest_recordings(spark, built, out=out)
    n = before.count()
    # a second tables folder whose list of patient 12 gained a seizure over
    # recording b's first seconds (invented for the test)
    changed = tempfile.mkdtemp(prefix="archive2-", dir="/tmp")
    for f in os.listdir(built):
        shutil.copy(os.path.join(built, f), changed)
    lines = pq.read_table(os.path.join(built, "seizure_lines.parquet")).to_pylist()
    lines.append({"path": "/archive/inv/pat_12/seizure_list", "line_no": 3,
                  "line": "2008-01-01 11:00:00 2008-01-01 11:00:01 0 0"})
    pq.write_table(pa.Table.from_pylist(lines, schema=pq.read_schema(
        os.path.join(built, "seizure_lines.parquet"))), os.path.join(changed, "seizure_lines.parquet"))
    catalog_jobs.relabel_published(spark, changed, out, [12])
    after = ingest.read_chunks(spark, out)
    assert after.count() == n
    b_states = {r["chunk_idx"]: r["seizure_state"] for r in
                after.where(F.col("recording_id").contains("/b_0000")).collect()}
    assert b_states[0] == 1 and b_states[1] == 1
    old = {r["chunk_idx"]: r["seizure_state"] for r in
           before.where(F.col("recording_id").contains("/b_0000")).collect()}
    assert old[0] != 1
    # values are untouched
    cols = ["recording_id", "chunk_idx", "channel_idx", "values"]
    assert after.select(*cols).exceptAll(before.select(*cols)).count() == 0


def test_remove_published_patients(spark, built, work_dir):
    out = tempfile.mkdtemp(prefix="remove-", dir=work_dir)
    chunks = ingest.ingest_recordings(spark, built, out=out)
    assert chunks.where("patient_id = 34").count() > 0
    chunk_jobs.remove_published_patients(spark, out, [34])
    chunk_jobs.remove_published_patients(spark, out, [34])
    left = ingest.read_chunks(spark, out)
    assert left.where("patient_id = 34").count() == 0
    assert left.count() == chunks.where("patient_id <> 34").count()


def test_export_writes_whole_batches_and_seeded_order(spark, sf001, work_dir):
    out = tempfile.mkdtemp(prefix="export-", dir=work_dir)
    rows = chunk_jobs.export_training_batches(spark, sf001, seed=7, out=out, batches_per_shard=5)
    files = rows.select("batch_id", F.input_file_name().alias("f")).distinct()
    assert files.groupBy("batch_id").count().where("count > 1").count() == 0
    n_batches = rows.select("batch_id").distinct().count()
    order = spark.read.parquet(f"{out}/batch_order")
    assert sorted(r[0] for r in order.select("batch_rank").collect()) == list(range(n_batches))
    summary = spark.read.parquet(f"{out}/summary").first()
    assert summary["n_rows"] == rows.count() and summary["n_batches"] == n_batches


def test_cascade_delete_counts(spark, sf001, work_dir):
    out = tempfile.mkdtemp(prefix="cascade-", dir=work_dir)
    res = {r["table_name"]: (r["n_before"], r["n_after"]) for r in
           chunk_jobs.cascade_delete(spark, sf001, out=out).collect()}
    assert res["datasets"] == (2, 1)
    for name, (b, a) in res.items():
        assert a <= b, name
    assert res["chunks"][1] < res["chunks"][0]


def test_append_and_merge_into_stored_catalog(spark, built, work_dir):
    out = tempfile.mkdtemp(prefix="catalog-", dir=work_dir)
    catalog_jobs.build_catalog(spark, built, out=out)
    before = catalog_jobs.versions.read_current(spark, out, "seizures").count()
    after = catalog_jobs.append_seizures_to_catalog(spark, built, out,
                                                    "/archive/inv/pat_12/seizure_list", 12)
    assert after.count() == before + 2
    assert sorted(r[0] for r in after.where("patient_id = 12").select("seizure_seq").collect()) == [1, 2, 3, 4]
    with pytest.raises(ValueError):
        catalog_jobs.append_seizures_to_catalog(spark, built, out, "/archive/inv/pat_12/seizure_list", 999)
    # a re-exported header (invented: the 'a' recording now has a bad rate word)
    recs = catalog_jobs.versions.read_current(spark, out, "recordings")
    n = recs.count()
    batch = spark.createDataFrame([("/archive/inv/pat_12/adm_1/rec_0/a_0000.data", 5, None)],
                                  "path string, length bigint, modified timestamp_ntz")
    merged = catalog_jobs.merge_recordings_into_catalog(spark, built, out, batch)
    a_row = merged.where(F.col("recording_id").endswith("/a_0000")).first()
    assert merged.count() == n and a_row["data_file"].endswith("a_0000.data")
    again = catalog_jobs.merge_recordings_into_catalog(spark, built, out, batch)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, merged.collect()))


def test_ingest_one_root_writes_failures(spark, built, work_dir):
    out = tempfile.mkdtemp(prefix="ingest-root-", dir=work_dir)
    summary = ingest.ingest(spark, built, out, root_folders=["/archive/surf30"])
    assert summary["patients_published"] >= 1
    chunks = ingest.read_chunks(spark, out)
    assert {r[0] for r in chunks.select("patient_id").distinct().collect()} == {34}
    fails = spark.read.parquet(f"{out}/ingest_failures")
    assert {r[0] for r in fails.select("patient_id").collect()} == {34}
