"""Each report against its expected-result SQL, on the sf0.01 tables and on the
small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from ictaflow.plans import (catalog_reports, catalog_sql, chunk_jobs, chunk_reports, chunk_sql,
                            catalog_jobs, state_reports)

CASES = [
    (catalog_reports.discover_patients, catalog_sql.DISCOVER_PATIENTS_SQL),
    (catalog_reports.discover_recordings, catalog_sql.DISCOVER_RECORDINGS_SQL),
    (catalog_reports.read_headers, catalog_sql.READ_HEADERS_SQL),
    (catalog_reports.validate_headers, catalog_sql.VALIDATE_HEADERS_SQL),
    (catalog_reports.header_reject_reasons, catalog_sql.HEADER_REJECT_REASONS_SQL),
    (catalog_reports.read_seizure_lists, catalog_sql.READ_SEIZURE_LISTS_SQL),
    (catalog_reports.rejected_seizure_lines, catalog_sql.REJECTED_SEIZURE_LINES_SQL),
    (catalog_reports.recordings, catalog_sql.RECORDINGS_SQL),
    (catalog_reports.explode_channels, catalog_sql.EXPLODE_CHANNELS_SQL),
    (catalog_reports.classify_channels, catalog_sql.CLASSIFY_CHANNELS_SQL),
    (catalog_reports.attach_dataset, catalog_sql.ATTACH_DATASET_SQL),
    (catalog_reports.seizure_counts, catalog_sql.SEIZURE_COUNTS_SQL),
    (catalog_reports.deliver_seizure_lists, catalog_sql.DELIVER_SEIZURE_LISTS_SQL),
    (catalog_reports.label_windows, catalog_sql.LABEL_WINDOWS_SQL),
    (catalog_reports.window_label_counts, catalog_sql.WINDOW_LABEL_COUNTS_SQL),
    (state_reports.windows_per_seizure, catalog_sql.WINDOWS_PER_SEIZURE_SQL),
    (catalog_reports.ingest_failures, catalog_sql.INGEST_FAILURES_SQL),
    (catalog_reports.recording_gaps, catalog_sql.RECORDING_GAPS_SQL),
    (catalog_reports.file_size_mismatch, catalog_sql.FILE_SIZE_MISMATCH_SQL),
    (catalog_reports.montage_changes, catalog_sql.MONTAGE_CHANGES_SQL),
    (catalog_reports.channel_type_inventory, catalog_sql.CHANNEL_TYPE_INVENTORY_SQL),
    (catalog_reports.patient_seizures, catalog_sql.PATIENT_SEIZURES_SQL),
    (catalog_reports.patient_recordings, catalog_sql.PATIENT_RECORDINGS_SQL),
    (catalog_reports.dataset_overview, catalog_sql.DATASET_OVERVIEW_SQL),
    (catalog_jobs.upsert_recordings, catalog_sql.UPSERT_RECORDINGS_SQL),
    (catalog_jobs.append_seizures, catalog_sql.APPEND_SEIZURES_SQL),
    (catalog_jobs.relabel_patient_chunks, catalog_sql.RELABEL_PATIENT_CHUNKS_SQL),
    (catalog_reports.pre_seizure_horizon_sweep, chunk_sql.PRE_SEIZURE_HORIZON_SWEEP_SQL),
    (catalog_reports.patient_timeline, chunk_sql.PATIENT_TIMELINE_SQL),
    (catalog_reports.uncovered_seizures, chunk_sql.UNCOVERED_SEIZURES_SQL),
    (catalog_reports.overlapping_seizures, chunk_sql.OVERLAPPING_SEIZURES_SQL),
    (catalog_reports.locate_seizures, chunk_sql.LOCATE_SEIZURES_SQL),
    (catalog_reports.merge_recording_sessions, chunk_sql.MERGE_RECORDING_SESSIONS_SQL),
    (chunk_reports.chunk_summary, chunk_sql.CHUNK_SUMMARY_SQL),
    (chunk_reports.summary_totals, chunk_sql.SUMMARY_TOTALS_SQL),
    (chunk_jobs.compute_chunk_statistics, chunk_sql.COMPUTE_CHUNK_STATISTICS_SQL),
    (chunk_reports.class_balance, chunk_sql.CLASS_BALANCE_SQL),
    (chunk_reports.selection_size, chunk_sql.SELECTION_SIZE_SQL),
    (chunk_reports.select_patient_chunks, chunk_sql.SELECT_PATIENT_CHUNKS_SQL),
    (chunk_reports.select_cohort_chunks, chunk_sql.SELECT_COHORT_CHUNKS_SQL),
    (chunk_reports.page_chunks, chunk_sql.PAGE_CHUNKS_SQL),
    (chunk_reports.training_batches, chunk_sql.TRAINING_BATCHES_SQL),
    (chunk_reports.legacy_duplicate_chunks, chunk_sql.LEGACY_DUPLICATE_CHUNKS_SQL),
    (chunk_reports.find_unexpected_patients, chunk_sql.FIND_UNEXPECTED_PATIENTS_SQL),
    (chunk_jobs.remove_patient_chunks, chunk_sql.REMOVE_PATIENT_CHUNKS_SQL),
    (chunk_jobs.relayout_chunks, chunk_sql.RELAYOUT_CHUNKS_SQL),
    (chunk_jobs.compare_legacy_counts, chunk_sql.COMPARE_LEGACY_COUNTS_SQL),
    (chunk_jobs.check_integrity, chunk_sql.CHECK_INTEGRITY_SQL),
    (chunk_jobs.assign_chunk_ids, chunk_sql.ASSIGN_CHUNK_IDS_SQL),
]


def _folders():
    root = os.environ.get("TEST_DATA_DIR", "")
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")) if root else "", "odd")
    if root and os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    elif root and os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("folder", _folders(), ids=lambda p: os.path.basename(p))
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, folder, fn, sql):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR is not set")
    assert_same(fn(spark, folder), folder, sql)
