"""Plan shape: filters reach the scan, partition folders are pruned, no
cartesian products, no unpartitioned windows over chunk rows."""

from __future__ import annotations

import tempfile

import archive_builder
from ictaflow.operators import selection
from ictaflow.plans import catalog_reports, chunk_reports, ingest


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_selection_pushes_filters_and_prunes_columns(spark, sf001):
    p = _plan(chunk_reports.select_patient_chunks(spark, sf001))
    assert "PushedFilters: [IsNotNull(patient_id), IsNotNull(seizure_state), In(seizure_state, [0,2])" in p
    summary = _plan(chunk_reports.chunk_summary(spark, sf001))
    assert "ReadSchema: struct<patient_id:int,seizure_state:int,data_type:smallint>" in summary


def test_partitioned_chunks_are_pruned_by_folder(spark, work_dir):
    folder = tempfile.mkdtemp(prefix="archive-", dir="/tmp")
    archive_builder.build(folder)
    out = tempfile.mkdtemp(prefix="ingest-", dir=work_dir)
    chunks = ingest.ingest_recordings(spark, folder, out=out)
    sel = selection.select_chunks(chunks, patient_id=12, states=[0], types=[0])
    p = _plan(sel)
    assert "PartitionFilters" in p and "seizure_state" in p.split("PartitionFilters")[1][:400]


def test_no_cartesian_products_or_global_windows(spark, sf001):
    for fn in (catalog_reports.label_windows, catalog_reports.window_label_counts,
               catalog_reports.patient_timeline, catalog_reports.overlapping_seizures,
               chunk_reports.training_batches, chunk_reports.shuffle_pages):
        p = _plan(fn(spark, sf001))
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p, fn.__name__
        assert "SinglePartition" not in p, fn.__name__


def test_labels_do_not_shuffle_windows(spark, sf001):
    p = _plan(catalog_reports.label_windows(spark, sf001))
    assert "BroadcastHashJoin" in p
