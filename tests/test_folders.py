"""Archive folders: files written from tables and loaded again."""

from __future__ import annotations

import hashlib
import os
import shutil
import tempfile

import pytest

import archive_builder
from ictaflow.plans import folder_jobs, ingest, signal_jobs
from ictaflow.plans.archive import Archive


@pytest.fixture(scope="module")
def loaded(spark):
    """The invented archive, written as files, moved to other roots and loaded."""
    tables = tempfile.mkdtemp(prefix="archive-", dir="/tmp")
    target = tempfile.mkdtemp(prefix="export-", dir="/tmp")
    expected = archive_builder.build(tables)
    report = folder_jobs.export_archive_folder(spark, tables, target).collect()
    open(f"{target}/inv/.hidden", "w").close()
    out = f"{tables}/loaded"
    rows = folder_jobs.load_archive_folder(spark, [f"{target}/inv", f"file://{target}/surf30"], out).collect()
    return tables, target, expected, report, out, rows


def test_exported_files_hold_the_frames(loaded):
    _, target, expected, report, _, _ = loaded
    assert {r["recording_id"] for r in report} == {k for k in expected if not k.endswith("g_0000")}
    for r in report:
        raw = expected[r["recording_id"]][0].tobytes()
        with open(f"{target}/{r['recording_id']}.data", "rb") as f:
            assert f.read() == raw
        assert (r["data_length"], r["data_sha256"]) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert r["num_samples"] == len(expected[r["recording_id"]][0])


def test_loading_finds_every_file(loaded):
    _, target, _, _, _, rows = loaded
    got = {(r["dataset"], r["path"]): r for r in rows}
    assert len(got) == len(rows)
    roots = {"inv": "inv", "surf": "surf30"}
    want = {(d, os.path.relpath(os.path.join(top, name), f"{target}/{root}"))
            for d, root in roots.items() for top, _, names in os.walk(f"{target}/{root}") for name in names}
    assert set(got) == want
    assert (got["inv", ".hidden"]["kind"], got["inv", ".hidden"]["length"]) == ("other", 0)
    for (dataset, path), r in got.items():
        with open(f"{target}/{roots[dataset]}/{path}", "rb") as f:
            data = f.read()
        assert r["length"] == len(data)
        assert r["sha256"] == (None if r["kind"] == "other" else hashlib.sha256(data).hexdigest())


def test_loaded_tables_give_the_same_values(spark, loaded):
    tables, _, _, report, out, _ = loaded
    old, new = Archive(spark, tables), Archive(spark, out)
    written = {r["recording_id"] for r in report}

    def heads(a):
        rows = a.accepted.drop("path", "num_samples", "duration_in_sec").collect()
        return {r["recording_id"]: r for r in rows if r["recording_id"] in written}

    def seizures(a):
        return sorted(tuple(r) for r in a.seizures.drop("line_no").collect())

    def frames(folder):
        return sorted(tuple(r) for r in signal_jobs.read_signal(spark, folder).collect())

    assert heads(old) == heads(new) and len(heads(new)) == len(written)
    assert seizures(old) == seizures(new)
    assert frames(tables) == frames(out)


def test_unknown_root_loads_nothing(spark):
    out = tempfile.mkdtemp(prefix="none-", dir="/tmp")
    with pytest.raises(ValueError):
        folder_jobs.load_archive_folder(spark, ["/data/inv", "/data/other"], f"{out}/tables")
    assert os.listdir(out) == []


def test_ingest_in_place_equals_ingest_of_tables(spark, loaded):
    """Same chunks as from the loaded tables, without a shuffle of signal."""
    _, target, _, _, out, _ = loaded
    work = tempfile.mkdtemp(prefix="in-place-", dir="/tmp")

    def rows(df):
        return {(r["recording_id"], r["chunk_idx"], r["channel_idx"]): r for r in df.collect()}

    got = rows(folder_jobs.ingest_archive_folder(spark, [f"{target}/inv", f"file://{target}/surf30"], f"{work}/chunks"))
    want = rows(ingest.ingest_recordings(spark, out, f"{work}/expected"))
    assert got == want and got
    status = spark.read.parquet(f"{work}/chunks/file_status")
    assert status.where("failed_stage IS NOT NULL AND reason IS NULL").count() == 0

    archive = folder_jobs.FolderArchive(spark, [f"{target}/inv"], f"{work}/texts")
    plan = ingest.chunk_rows(archive, ingest.ingest_status(archive))._jdf.queryExecution().executedPlan().toString()
    assert "payload" not in plan


def test_shortened_file_is_not_published(spark, loaded):
    """A file cut off after it was listed leaves no partial chunks."""
    _, target, _, _, _, _ = loaded
    work = tempfile.mkdtemp(prefix="cut-", dir="/tmp")
    shutil.copytree(f"{target}/inv", f"{work}/inv")
    archive = folder_jobs.FolderArchive(spark, [f"{work}/inv"], f"{work}/texts")
    windows = archive.status.where("n_windows > 0").orderBy("recording_id").first()
    os.truncate(f"{work}/{windows['recording_id']}.data", windows["data_length"] // 2)
    ingest.ingest(spark, archive.folder, f"{work}/chunks", archive=archive)
    kept = {r[0] for r in ingest.read_chunks(spark, f"{work}/chunks").select("recording_id").distinct().collect()}
    assert windows["recording_id"] not in kept
