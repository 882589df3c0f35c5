"""Reruns over changed inputs: late pieces, stopped imports, rebuilt catalogs
and headers with zeros. All inputs are made up for the tests."""

from __future__ import annotations

import os
import shutil
import tempfile

import archive_builder
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ictaflow.plans import catalog_jobs, catalog_reports, chunk_jobs, ingest, signal_jobs, versions


@pytest.fixture(scope="module")
def built():
    folder = tempfile.mkdtemp(prefix="archive-", dir="/tmp")
    archive_builder.build(folder)
    return folder


def changed(built: str, name: str, edit) -> str:
    """A copy of the tables folder with one table edited."""
    folder = tempfile.mkdtemp(prefix="archive-", dir="/tmp")
    for f in os.listdir(built):
        shutil.copyfile(os.path.join(built, f), os.path.join(folder, f))
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(edit(pq.read_table(path)), path)
    return folder


def edit_header(built: str, stem: str, old: str, new: str) -> str:
    def edit(t: pa.Table) -> pa.Table:
        rows = t.to_pylist()
        for r in rows:
            if f"/{stem}_" in r["path"]:
                assert old in r["content"]
                r["content"] = r["content"].replace(old, new)
        return pa.Table.from_pylist(rows, schema=t.schema)
    return changed(built, "head_texts", edit)


def rows(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


def test_late_piece_is_ingested_on_rerun(spark, built, work_dir):
    out = tempfile.mkdtemp(prefix="late-", dir=work_dir)
    early = changed(built, "signal_blocks", lambda t: t.filter(pc.invert(pc.and_(
        pc.match_substring(t["path"], "/b_0000"), pc.equal(t["byte_offset"], 3000)))))
    ingest.ingest(spark, early, out)
    assert ingest.read_chunks(spark, out).where("recording_id LIKE '%/b_0000'").count() == 0
    assert ingest.ingest(spark, built, out)["patients_published"] == 1
    assert rows(ingest.read_chunks(spark, out)) == rows(ingest.ingest_recordings(spark, built))
    assert ingest.ingest(spark, built, out)["patients_published"] == 0


def test_patient_in_two_roots_is_complete_after_separate_runs(spark, built, work_dir):
    def move(t: pa.Table) -> pa.Table:
        return t.set_column(0, "path", pc.replace_substring(t["path"], "/surf30/pat_34/", "/surf30/pat_12/"))
    both = built
    for name in ("tree_files", "head_texts", "signal_blocks", "seizure_lines"):
        both = changed(both, name, move)
    out = tempfile.mkdtemp(prefix="roots-", dir=work_dir)
    for roots in (["/archive/inv"], ["/archive/surf30"], None):
        ingest.ingest(spark, both, out, root_folders=roots)
    assert rows(ingest.read_chunks(spark, out)) == rows(ingest.ingest_recordings(spark, both))


def test_removed_patient_returns_only_when_asked(spark, built, work_dir):
    out = tempfile.mkdtemp(prefix="removed-", dir=work_dir)
    ingest.ingest(spark, built, out)
    chunk_jobs.remove_published_patients(spark, out, [34])
    ingest.ingest(spark, built, out)
    assert ingest.read_chunks(spark, out).where("patient_id = 34").count() == 0
    ingest.ingest(spark, built, out, restore_removed=True)
    assert ingest.read_chunks(spark, out).where("patient_id = 34").count() > 0


def test_stopped_legacy_import_has_every_row_once(spark, sf0001, work_dir, monkeypatch):
    out = tempfile.mkdtemp(prefix="legacy-", dir=work_dir)

    def stop(*_):
        raise KeyboardInterrupt
    with monkeypatch.context() as m:
        m.setattr(chunk_jobs, "record_range", stop)
        with pytest.raises(KeyboardInterrupt):
            chunk_jobs.import_legacy_chunks(spark, sf0001, out)
    found = chunk_jobs.import_legacy_chunks(spark, sf0001, out)
    assert chunk_jobs.import_legacy_chunks(spark, sf0001, out).count() == found.count()
    bad = chunk_jobs.imported_rows(spark, out, "quarantine", chunk_jobs.QUARANTINED)
    assert rows(bad) == rows(chunk_jobs.legacy_quarantine(spark, sf0001))
    ids = [r.id for r in found.select("id").union(bad.select("id")).collect()]
    assert sorted(ids) == sorted(r.id for r in spark.read.parquet(f"{sf0001}/data_chunks.parquet").select("id").collect())


def test_rebuild_drops_rejected_and_keeps_appended(spark, built, work_dir):
    out = tempfile.mkdtemp(prefix="rebuild-", dir=work_dir)
    n = catalog_jobs.build_catalog(spark, built, out=out).count()
    added = catalog_jobs.append_seizures_to_catalog(spark, built, out, "/archive/inv/pat_12/seizure_list", 12).count()
    worse = edit_header(built, "a", "sample_freq=1024", "sample_freq=fast")
    left = catalog_jobs.build_catalog(spark, worse, out=out)
    assert left.count() == n - 1 and left.where("recording_id LIKE '%/a_0000'").count() == 0
    assert versions.read_current(spark, out, "seizures").count() == added
    catalog_jobs.build_catalog(spark, built, root_folders=["/archive/inv"], out=out)
    assert versions.read_current(spark, out, "recordings").count() == n
    assert versions.read_current(spark, out, "rejected_headers").count() == 0
    assert versions.read_current(spark, out, "unknown_roots").count() == 0


@pytest.mark.parametrize("old, new", [("num_channels=3", "num_channels=0"), ("sample_freq=1024", "sample_freq=0")])
def test_a_zero_in_one_header_leaves_other_recordings(spark, built, old, new):
    folder = edit_header(built, "a", old, new)
    others = lambda df: rows(df.where("recording_id NOT LIKE '%/a_0000'"))
    for report in (catalog_reports.file_status, catalog_reports.label_windows, catalog_reports.file_size_mismatch,
                   signal_jobs.read_signal):
        assert others(report(spark, folder)) == others(report(spark, built))
    for report in (catalog_reports.ingest_failures, catalog_reports.dataset_overview, catalog_reports.patient_timeline,
                   catalog_reports.recording_gaps, catalog_reports.merge_recording_sessions, signal_jobs.load_failures):
        report(spark, folder).collect()


def test_integrity_example_is_the_smallest_id(spark, built):
    rows_ = [{"id": i, "patient_id": 12, "seizure_state": 0, "data_type": 0, "data": None} for i in (1000, 355)]
    folder = changed(built, "data_chunks", lambda t: pa.Table.from_pylist(rows_, schema=t.schema))
    found = chunk_jobs.check_integrity(spark, folder).where("check_name = 'null_data'").first()
    assert (found.n_violations, found.example) == (2, "355")


def test_deviation_of_a_nearly_flat_channel(spark, built):
    def flat(t: pa.Table) -> pa.Table:
        keep = [r for r in t.to_pylist() if "/c_0000" in r["path"] and r["byte_offset"] == 0][:1]
        size = 2 * 2 * (256 * 3 + 17)
        return pa.Table.from_pylist([keep[0] | {"payload": b"\x01\x00" + bytes(size - 2)}], schema=t.schema)
    found = {r.channel_idx: r for r in signal_jobs.channel_signal_stats(spark, changed(built, "signal_blocks", flat)).collect()}
    n = 256 * 3 + 17
    assert found[0].std_value == pytest.approx((1 / n - 1 / n ** 2) ** 0.5, rel=1e-12) and found[1].std_value == 0


def test_legacy_import_passes_over_empty_id_ranges(spark, sf0001):
    def edit(t: pa.Table) -> pa.Table:
        """Ids far apart, made up for the test."""
        ids = t["id"].to_pylist()
        ids[:3] = [2 ** 62 + 5, 2 ** 63 - 1, -7]
        return t.set_column(t.schema.get_field_index("id"), "id", pa.array(ids, t.schema.field("id").type))
    folder = changed(sf0001, "data_chunks", edit)
    out = tempfile.mkdtemp(prefix="legacy-", dir="/tmp")
    chunk_jobs.import_legacy_chunks(spark, folder, out)
    parts = [chunk_jobs.imported_rows(spark, out, *kind) for kind in (("chunks", chunk_jobs.IMPORTED), ("quarantine", chunk_jobs.QUARANTINED))]
    found = [r.id for part in parts for r in part.select("id").collect()]
    assert sorted(found) == sorted(pq.read_table(os.path.join(folder, "data_chunks.parquet"))["id"].to_pylist())
