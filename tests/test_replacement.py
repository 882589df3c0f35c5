"""Legacy chunks give way to fresh ones, patient by patient. The archive is made up."""

from __future__ import annotations

import pathlib
import tempfile

import archive_builder
import pyarrow as pa
import pyarrow.parquet as pq

from ictaflow.plans import chunk_jobs, ingest, replacement


def rows(df):
    return sorted(map(repr, df.collect()))


def test_each_patient_has_one_origin(spark, work_dir):
    folder = tempfile.mkdtemp(prefix="archive-", dir="/tmp")
    archive_builder.build(folder)
    patients = [12, 56, 56, 34, None]  # only 56 has no recording that decodes
    pq.write_table(pa.table({"id": pa.array(range(1, 6), pa.int64()), "patient_id": pa.array(patients, pa.int32()),
                             "seizure_state": pa.array([0] * 5, pa.int32()), "data_type": pa.array([0] * 5, pa.int16()),
                             "data": pa.array([b"\x00" * 512] * 5, pa.binary())}), f"{folder}/data_chunks.parquet")
    out = tempfile.mkdtemp(prefix="replacement-", dir=work_dir)
    table = replacement.replace_legacy_chunks(spark, folder, out)
    columns = ["id", "patient_id", "seizure_state", "data_type", "values"]

    keys = ["recording_id", "chunk_idx", "channel_idx"]
    fresh = ingest.ingest_recordings(spark, folder).join(chunk_jobs.assign_chunk_ids(spark, folder), keys)
    assert rows(table.where("origin = 'fresh'").select(*columns)) == rows(fresh.select(*columns))

    replaced = [r[0] for r in fresh.select("patient_id").distinct().collect()]
    kept = [r for r in chunk_jobs.import_legacy_chunks(spark, folder).select(*columns).collect()
            if r.patient_id not in replaced]
    assert rows(table.where("origin = 'legacy'").select(*columns)) == sorted(map(repr, kept))
    assert len(kept) == 2
    assert table.select("id").distinct().count() == table.count() == fresh.count() + len(kept)
    assert rows(replacement.replace_legacy_chunks(spark, folder, out)) == rows(table)


def test_legacy_import_writes_in_parallel(spark, work_dir):
    folder = tempfile.mkdtemp(prefix="archive-", dir="/tmp")
    archive_builder.build(folder)
    chunks = pq.read_table(f"{folder}/data_chunks.parquet")
    n = 10_000
    row = next(r for r in chunks.to_pylist() if r["patient_id"] is not None and r["data"])
    # chunks made up for the test: one known patient, all states and types
    many = [row | {"id": i, "seizure_state": i % 3, "data_type": i % 4, "data": bytes(8)} for i in range(n)]
    pq.write_table(pa.Table.from_pylist(many, schema=chunks.schema), f"{folder}/data_chunks.parquet")
    out = tempfile.mkdtemp(prefix="import-", dir=work_dir)
    got = chunk_jobs.import_legacy_chunks(spark, folder, out)
    assert got.count() == got.select("id").distinct().count() == n
    tasks = {f.name.split("-")[1] for f in pathlib.Path(out, "chunks").rglob("part-*.parquet")}
    assert len(tasks) > 1
