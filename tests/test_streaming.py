"""Streaming jobs over file sources built by the test from invented rows."""

from __future__ import annotations

import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from pyspark.sql import functions as F

import archive_builder
from ictaflow.plans import catalog_reports, ingest
from ictaflow.plans.archive import Archive
from ictaflow.schemas import LEGACY_CHUNKS, TREE_FILES
from ictaflow.streaming import jobs


def _chunk_file(path, rows):
    pq.write_table(pa.table({
        "id": pa.array([r[0] for r in rows], pa.int64()),
        "patient_id": pa.array([r[1] for r in rows], pa.int32()),
        "seizure_state": pa.array([r[2] for r in rows], pa.int32()),
        "data_type": pa.array([r[3] for r in rows], pa.int16()),
        "data": pa.array([b"\x00" * 8] * len(rows), pa.binary())}), path)


def test_chunk_counts_survive_restart(spark, work_dir):
    feed = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="counts-", dir=work_dir)
    ckpt = tempfile.mkdtemp(prefix="ckpt-", dir=work_dir)
    # invented chunk rows, including null keys
    _chunk_file(f"{feed}/a.parquet", [(1, 5, 0, 0), (2, 5, 0, 0), (3, None, 2, 1)])

    def run():
        src = spark.readStream.schema(LEGACY_CHUNKS).option("maxFilesPerTrigger", 1).parquet(feed)
        jobs.start_chunk_counts(spark, src, out, ckpt)

    run()
    _chunk_file(f"{feed}/b.parquet", [(4, 5, 0, 0), (5, None, 2, 1), (6, 7, None, 3)])
    run()
    run()
    got = {(r[0], r[1], r[2]): r[3] for r in jobs.current_chunk_counts(spark, out).collect()}
    assert got == {(5, 0, 0): 3, (None, 1, 2): 2, (7, 3, None): 1}


def test_catalog_stream_any_arrival_order(spark, work_dir):
    folder = tempfile.mkdtemp(prefix="archive-", dir="/tmp")
    archive_builder.build(folder)
    tree = pq.read_table(f"{folder}/tree_files.parquet").to_pylist()
    # data files arrive before their headers: reverse path order
    tree.sort(key=lambda r: r["path"], reverse=True)
    feed = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    for i in range(0, len(tree), 4):
        pq.write_table(pa.Table.from_pylist(tree[i:i + 4], schema=pa.schema(
            [("path", pa.string()), ("length", pa.int64()), ("modified", pa.timestamp("us"))])),
            f"{feed}/part-{i:04d}.parquet")
    out = tempfile.mkdtemp(prefix="catalog-", dir=work_dir)
    ckpt = tempfile.mkdtemp(prefix="ckpt-", dir=work_dir)
    src = spark.readStream.schema(TREE_FILES).option("maxFilesPerTrigger", 1).parquet(feed)
    jobs.start_catalog_stream(spark, src, folder, out, ckpt)
    got = jobs.current_catalog(spark, out)
    want = catalog_reports.recordings(spark, folder).select(*got.columns)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_ingest_latency_keeps_recorded_times(spark, work_dir):
    folder = tempfile.mkdtemp(prefix="archive-", dir="/tmp")
    archive_builder.build(folder)
    tree = pq.read_table(f"{folder}/tree_files.parquet")
    feed, out, ckpt = (tempfile.mkdtemp(prefix=p, dir=work_dir) for p in ("feed-", "latency-", "ckpt-"))

    def run():
        src = spark.readStream.schema(TREE_FILES).option("maxFilesPerTrigger", 1).parquet(feed)
        jobs.start_ingest_stream(spark, src, folder, out, ckpt)
        return {r.data_file: r for r in jobs.ingest_latency(spark, out).collect()}

    lists = pc.match_substring(tree["path"], "seizure_list")  # arrive last and relabel everything
    pq.write_table(tree.filter(pc.invert(lists)), f"{feed}/a.parquet")
    first = run()
    pq.write_table(tree.filter(lists), f"{feed}/b.parquet")
    assert run() == first
    assert set(first) == {p for p in tree["path"].to_pylist() if p.endswith(".data")}
    counts = dict(jobs.current_chunks(spark, out).groupBy("recording_id").count().collect())
    for path, r in first.items():
        assert r.n_chunks == counts.get(path[len("/archive/"):-len(".data")], 0)
        assert r.latency_s > 0 if r.n_chunks else r.published_at is r.latency_s is None


def test_ingest_parses_each_header_once(spark, work_dir):
    folder = tempfile.mkdtemp(prefix="archive-", dir="/tmp")
    archive_builder.build(folder)
    parsed = spark.sparkContext.accumulator(0)

    def noted(content):
        parsed.add(1)
        return content

    a = Archive(spark, folder)
    n = a.head_texts.count()
    a.head_texts = a.head_texts.withColumn("content", F.udf(noted, "string").asNondeterministic()("content"))
    out = tempfile.mkdtemp(prefix="ingest-", dir=work_dir)
    ingest.ingest(spark, folder, out, archive=a)
    assert ingest.read_chunks(spark, out).count() > 0
    assert 0 < parsed.value <= n
