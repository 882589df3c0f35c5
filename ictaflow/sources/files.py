"""Archive files on any file system, listed, read and written inside tasks.

Folders are listed level by level and file contents move as pieces of bounded
size, so no task holds a whole data file and the driver sees no file at all.
Folders are local paths or URIs that Arrow's file systems accept.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PIECE_BYTES = 65_536
RUN_BYTES = 64 << 20                 # bytes of one file that a task reads in a row
BATCH_PIECES = 64
MAX_READ_TASKS = 20_000
FOLDER_LEVELS = 3                    # patient, admission and recording folders


def open_location(location: str) -> tuple[fs.FileSystem, str]:
    """The file system of a local path or URI, and the path in it."""
    if "://" in location:
        return fs.FileSystem.from_uri(location)
    return fs.LocalFileSystem(), location.removeprefix("file:")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root``, empty and hidden ones included: ``path``
    relative to it, ``length`` and ``modified`` (UTC)."""
    schema = pa.schema([("path", pa.string()), ("length", pa.int64()), ("modified", pa.timestamp("us"))])

    def expand(recursive: bool):
        def run(batches):
            system, top = open_location(root)
            top = top.rstrip("/")
            for batch in batches:
                known = batch.filter(batch.column("length").is_valid())
                if known.num_rows:
                    yield known.cast(schema)
                for row in batch.filter(batch.column("length").is_null()).to_pylist():
                    found = [f for f in system.get_file_info(fs.FileSelector(f"{top}/{row['path']}", recursive))
                             if not (recursive and f.type == fs.FileType.Directory)]
                    times = [f.mtime and f.mtime.replace(tzinfo=None) for f in found]
                    yield pa.record_batch([
                        pa.array([f.path[len(top):].lstrip("/") for f in found], pa.string()),
                        pa.array([f.size if f.type == fs.FileType.File else None for f in found], pa.int64()),
                        pa.array(times, pa.timestamp("us"))], schema=schema)
        return run

    columns = "path string, length bigint, modified timestamp_ntz"
    rows = spark.createDataFrame([("", None, None)], columns)
    for level in range(FOLDER_LEVELS + 1):
        rows = (rows.mapInArrow(expand(level == FOLDER_LEVELS), columns)
                .repartition(spark.sparkContext.defaultParallelism, "path"))
    return rows


def read_texts(files: DataFrame) -> DataFrame:
    """(path, content) of every file of (path, location), as UTF-8; bytes that
    are not UTF-8 become replacement characters."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                system, name = open_location(row["location"])
                with system.open_input_stream(name) as f:
                    text = f.read().decode("utf-8", "replace")
                yield pa.record_batch({"path": [row["path"]], "content": [text]})

    return files.select("path", "location").mapInArrow(run, "path string, content string")


def read_pieces(files: DataFrame, total_bytes: int) -> DataFrame:
    """(path, byte_offset, payload) of every file of (path, location, length).
    ``total_bytes`` is the sum of all lengths; it sets the number of tasks."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                system, name = open_location(row["location"])
                with system.open_input_file(name) as f:
                    f.seek(row["start"])
                    offset, stop = row["start"], min(row["start"] + RUN_BYTES, row["length"])
                    while offset < stop:
                        offsets, payloads = [], []
                        while offset < stop and len(payloads) < BATCH_PIECES:
                            data = f.read(min(PIECE_BYTES, stop - offset))
                            if not data:
                                raise OSError(f"{row['location']} became shorter while it was read")
                            offsets.append(offset)
                            payloads.append(data)
                            offset += len(data)
                        yield pa.record_batch([pa.array([row["path"]] * len(offsets)), pa.array(offsets, pa.int64()),
                                               pa.array(payloads, pa.binary())],
                                              names=["path", "byte_offset", "payload"])

    starts = F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(RUN_BYTES).cast("bigint"))
    tasks = min(MAX_READ_TASKS, 1 + total_bytes // (4 * RUN_BYTES))
    runs = (files.where(F.col("length") > 0)
            .select("path", "location", "length", F.explode(starts).alias("start"))
            .repartition(max(tasks, files.sparkSession.sparkContext.defaultParallelism), "path", "start"))
    return runs.mapInArrow(run, "path string, byte_offset bigint, payload binary")


def file_digests(files: DataFrame) -> DataFrame:
    """(path, sha256) of every file of (path, location), read as a stream."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                system, name = open_location(row["location"])
                digest = hashlib.sha256()
                with system.open_input_stream(name) as f:
                    while data := f.read(1 << 20):
                        digest.update(data)
                yield pa.record_batch({"path": [row["path"]], "sha256": [digest.hexdigest()]})

    return files.select("path", "location").mapInArrow(run, "path string, sha256 string")


def write_files(pieces: DataFrame, target: str, report: str) -> DataFrame:
    """Write files below ``target`` from (path, byte_offset, payload), repeated
    pieces once, and return (path, length, sha256), stored in ``report``.

    A file appears under its name only when it is whole, so a repeated task
    replaces it by the same bytes. Pieces that leave a gap are an error.
    """
    def run(batches):
        system, top = open_location(target)
        current, part, out, digest, length = None, None, None, None, 0

        def finish():
            out.close()
            system.move(part, f"{top}/{current}")
            return pa.record_batch({"path": [current], "length": pa.array([length], pa.int64()),
                                    "sha256": [digest.hexdigest()]})

        for batch in batches:
            for path, offset, payload in zip(*(batch.column(i) for i in range(3))):
                path, offset = path.as_py(), offset.as_py()
                if path != current:
                    if current is not None:
                        yield finish()
                    current, digest, length = path, hashlib.sha256(), 0
                    system.create_dir(posixpath.dirname(f"{top}/{path}"), recursive=True)
                    part = f"{top}/{path}.{uuid.uuid4().hex}.part"
                    out = system.open_output_stream(part)
                if offset > length:
                    raise ValueError(f"{path}: no bytes from {length} to {offset}")
                if offset == length:
                    data = payload.as_py()
                    out.write(data)
                    digest.update(data)
                    length += len(data)
        if current is not None:
            yield finish()

    (pieces.select("path", "byte_offset", "payload").repartition("path").sortWithinPartitions("path", "byte_offset")
     .mapInArrow(run, "path string, length bigint, sha256 string").write.parquet(report))
    return pieces.sparkSession.read.parquet(report)
