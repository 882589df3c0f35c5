"""Raw signal: planning blocks of frames and decoding them on executors.

A ``.data`` file is headerless little-endian unsigned 16-bit samples,
time-major (frame after frame, channels interleaved). Its bytes arrive as a
table of pieces (path, byte_offset, payload) that do not align to frames and
may be listed twice.

Plan: every file is cut into blocks of ``block_out_frames`` output frames
(``q`` input frames each), and each block also reads ``overlap_frames(q)``
input frames on both sides for the filter. Each piece is sent to the 1-3
blocks its byte range touches (computed arithmetically, no range join), and
pieces and block parameters are co-grouped by (path, block_id). One task then
assembles one block's bytes, decodes, filters, decimates, normalises and cuts
it with NumPy, and emits Arrow record batches. The only shuffle of signal
bytes is that co-group; block memory is bounded by the block size whatever
the file size, and a busy patient or long file just yields more blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ictaflow.functions.decimation import overlap_frames, zero_phase
from ictaflow.functions.joins import MAX_BROADCAST_ROWS
from ictaflow.functions.paths import recording_id_of
from ictaflow.operators.ordinals import running_total
from ictaflow.sources.files import open_location

WINDOW_FRAMES = 256                  # output frames per one-second window
BLOCK_WINDOWS = 60                   # windows per block (one minute at 256 Hz)

TASK_BYTES = 32 << 20                # signal bytes of consecutive blocks that share a task
TASKS_PER_CORE = 3                   # smaller archives are dealt over this many tasks a core
MAX_TASKS = 20_000                   # larger archives put more bytes in a task

MODES = ("raw", "stats", "histogram", "decimated", "normalized", "windows", "chunks")


def piece_extents(blocks: DataFrame) -> DataFrame:
    """Per data file: number of distinct pieces, their total bytes, the first
    offset and the end of the last piece (duplicate pieces count once)."""
    distinct = (blocks.select("path", "byte_offset", F.octet_length("payload").alias("n"))
                .groupBy("path", "byte_offset").agg(F.max("n").alias("n")))
    return (distinct.groupBy("path")
            .agg(F.count(F.lit(1)).alias("n_pieces"), F.sum("n").alias("piece_bytes"),
                 F.min("byte_offset").alias("first_offset"),
                 F.max(F.col("byte_offset") + F.col("n")).alias("piece_end")))


def pieces_complete() -> "F.Column":
    """Pieces cover [0, end) exactly once."""
    return ((F.col("first_offset") == 0) & (F.col("piece_bytes") == F.col("piece_end")))


def overlap_expr(qs: list[int]) -> "F.Column":
    """Overlap frames per decimation factor, for the factors present."""
    expr = F.lit(0)
    for q in sorted(set(int(v) for v in qs if v is not None and v >= 1)):
        expr = F.when(F.col("q") == q, F.lit(overlap_frames(q))).otherwise(expr)
    return expr.cast("bigint")


class BlockPlan:
    """Block rows (one per (path, block_id)) with the file count, signal
    bytes and decimation factors that sized them."""

    def __init__(self, rows: DataFrame, n_files: int, n_bytes: int, factors: list[int],
                 geometry: DataFrame | None = None):
        self.rows = rows
        self.n_files = n_files
        self.n_bytes = n_bytes
        self.factors = factors
        # per-file geometry, taken before callers add columns to the rows
        self.geometry = geometry if geometry is not None else (
            rows.where(F.col("block_id") == 0)
            .select("path", "frame_bytes", "block_in", "overlap", "n_blocks", "byte_base"))

    def with_rows(self, rows: DataFrame) -> "BlockPlan":
        """The same plan with extra per-block columns (labels, names)."""
        return BlockPlan(rows, self.n_files, self.n_bytes, self.factors, self.geometry)

    def task_bytes(self, max_tasks: int = MAX_TASKS) -> int:
        """Signal bytes for one task: :data:`TASK_BYTES`, less where that would
        leave cores idle and more where it would take over ``max_tasks`` tasks."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        even = -(-self.n_bytes // (TASKS_PER_CORE * cores))
        return max(1, min(TASK_BYTES, even), -(-self.n_bytes // max_tasks))


def task_number(task_bytes: int) -> "F.Column":
    """The task of a block: by the signal bytes before it in file-path order."""
    before = F.col("byte_base") + F.col("block_id") * F.col("block_in") * F.col("frame_bytes")
    return F.floor(before / task_bytes).cast("int")


def block_plan(files: DataFrame, filtered: bool = True,
               block_windows: int = BLOCK_WINDOWS) -> BlockPlan:
    """One row per (path, block_id) of each file.

    ``files`` needs: data_file, recording_id, num_channels, n_frames and q
    (1 for a raw read); any other columns are carried to the block rows.
    Adds frame_bytes, block geometry (core and input frame ranges, byte
    range), first_chunk and byte_base, the signal bytes of all files before this
    one in path order (a patient's files are adjacent), so consecutive blocks of
    one patient can share a task, however short its files are. These sums, the
    file count and the decimation factors present come from one small
    aggregation over the per-file rows, which are checkpointed there.
    """
    f = (files.withColumn("frame_bytes", (2 * F.col("num_channels")).cast("bigint"))
         .withColumn("block_in", (F.lit(block_windows * WINDOW_FRAMES) * F.col("q")).cast("bigint"))
         .withColumn("n_blocks", F.ceil(F.col("n_frames") / F.col("block_in")).cast("bigint"))
         .withColumn("n_bytes", F.col("n_frames") * F.col("frame_bytes"))
         .where(F.col("n_blocks") > 0))
    f, n_files, n_bytes, qs = running_total(f, ["data_file"], "n_bytes", "byte_base",
                                            collect_set_of="q")
    f = f.withColumn("overlap", overlap_expr(qs) if filtered else F.lit(0).cast("bigint"))
    b = f.withColumn("block_id", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                      F.col("n_blocks") - 1)))
    core_lo = F.col("block_id") * F.col("block_in")
    core_hi = F.least(core_lo + F.col("block_in"), F.col("n_frames"))
    b = (b.withColumn("core_lo", core_lo).withColumn("core_hi", core_hi)
         .withColumn("in_lo", F.greatest(F.lit(0), F.col("core_lo") - F.col("overlap")))
         .withColumn("in_hi", F.least(F.col("n_frames"), F.col("core_hi") + F.col("overlap")))
         .withColumn("byte_lo", F.col("in_lo") * F.col("frame_bytes"))
         .withColumn("byte_hi", F.col("in_hi") * F.col("frame_bytes"))
         .withColumn("first_chunk", (F.col("block_id") * block_windows).cast("int")))
    return BlockPlan(b.withColumnRenamed("data_file", "path"), n_files, n_bytes, qs)


def assign_pieces(blocks: DataFrame, files: DataFrame, n_files: int,
                  task_bytes: int = TASK_BYTES) -> DataFrame:
    """(path, block_id, task_no, byte_offset, payload) for every block a
    piece touches.

    ``files`` is the per-file geometry (path, frame_bytes, block_in, overlap,
    n_blocks, byte_base); it has ``n_files`` rows (counted when the plan was
    made) and is broadcast when that count is within the broadcast bound.
    """
    geo = files.select("path", "frame_bytes", "block_in", "overlap", "n_blocks", "byte_base")
    p = blocks.join(F.broadcast(geo) if n_files <= MAX_BROADCAST_ROWS else geo, "path")
    bb = F.col("block_in") * F.col("frame_bytes")
    pb = F.col("overlap") * F.col("frame_bytes")
    end = F.col("byte_offset") + F.octet_length("payload")
    lo = F.greatest(F.lit(0).cast("bigint"), F.floor((F.col("byte_offset") - pb) / bb).cast("bigint"))
    hi = F.least(F.col("n_blocks") - 1, (F.ceil((end + pb) / bb) - 1).cast("bigint"))
    p = (p.where(lo <= hi)
         .withColumn("block_id", F.explode(F.sequence(lo, hi))))
    touches = ((F.col("byte_offset") < (F.col("block_id") + 1) * bb + pb)
               & (end > F.col("block_id") * bb - pb))
    return p.where(touches).select("path", "block_id", task_number(task_bytes).alias("task_no"),
                                   "byte_offset", "payload")


# ---- executor side ----------------------------------------------------------

def _assemble(pieces: pa.Table, byte_lo: int, byte_hi: int) -> np.ndarray | None:
    """Bytes [byte_lo, byte_hi) of a file from its pieces, or None when the
    pieces do not cover that range exactly once."""
    if pieces.num_rows == 0:
        return None
    offs = np.asarray(pieces.column("byte_offset").to_numpy(), dtype=np.int64)
    payload = pieces.column("payload").combine_chunks()
    _, first = np.unique(offs, return_index=True)
    buf = np.empty(byte_hi - byte_lo, dtype=np.uint8)
    covered = 0
    for i in first:
        data = payload[int(i)].as_py()
        s = int(offs[i])
        e = s + len(data)
        lo, hi = max(s, byte_lo), min(e, byte_hi)
        if lo < hi:
            buf[lo - byte_lo:hi - byte_lo] = np.frombuffer(data, dtype=np.uint8, count=hi - s)[lo - s:]
            covered += hi - lo
    return buf if covered == byte_hi - byte_lo else None


def _list_array(flat: np.ndarray, width: int, n: int, arrow_type) -> pa.Array:
    offsets = pa.array(np.arange(n + 1, dtype=np.int32) * width)
    return pa.ListArray.from_arrays(offsets, pa.array(flat, type=arrow_type))


def _normalize(y: np.ndarray) -> np.ndarray:
    norm = np.sqrt(np.einsum("ij,ij->i", y, y))
    out = np.zeros_like(y)
    nz = norm > 0
    out[nz] = y[nz] / norm[nz, None]
    return out


SAMPLE_TYPES = {"uint16": "<u2", "int16": "<i2"}


def decode_block(mode: str, sample_type: str = "uint16"):
    """The co-group function for one output mode (see :data:`MODES`): one
    block's parameter row and the pieces that cover it."""
    decode_bytes = block_decoder(mode, sample_type)

    def run(group: pa.Table) -> pa.Table:
        is_block = pc.equal(group.column("kind"), "block")
        block = group.filter(is_block)
        pieces = group.filter(pc.invert(is_block))
        if block.num_rows == 0:
            return pa.Table.from_batches([], schema=decode_schema(mode).arrow)
        b = {k: v[0] for k, v in block.to_pydict().items()}
        return decode_bytes(b, _assemble(pieces, int(b["byte_lo"]), int(b["byte_hi"])))

    return run


def block_decoder(mode: str, sample_type: str = "uint16"):
    """The function from a block's parameters and bytes to its output rows; a
    block without bytes gives none. Samples are little-endian ``uint16`` (the
    archive's format) or ``int16``."""
    dtype = SAMPLE_TYPES[sample_type]

    def run(b: dict, raw: np.ndarray | None) -> pa.Table:
        empty = pa.Table.from_batches([], schema=decode_schema(mode).arrow)
        if raw is None:
            return empty
        c = int(b["num_channels"])
        frames = raw.view(dtype).reshape(-1, c)
        in_lo, core_lo, core_hi = int(b["in_lo"]), int(b["core_lo"]), int(b["core_hi"])
        rid = b["recording_id"]
        if mode == "stats":
            part = frames[core_lo - in_lo:core_hi - in_lo].astype(np.int64)
            return pa.table({
                "recording_id": pa.array([rid] * c, pa.string()),
                "channel_idx": pa.array(np.arange(c, dtype=np.int32)),
                "n": pa.array(np.full(c, part.shape[0], dtype=np.int64)),
                "min_value": pa.array(part.min(axis=0).astype(np.int32)),
                "max_value": pa.array(part.max(axis=0).astype(np.int32)),
                "sum_value": pa.array(part.sum(axis=0)),
                "sum_sq": pa.array((part * part).sum(axis=0)),
                "n_zero": pa.array((part == 0).sum(axis=0).astype(np.int64)),
                "n_full": pa.array((part == np.iinfo(dtype).max).sum(axis=0).astype(np.int64))})
        if mode == "histogram":
            part = frames[core_lo - in_lo:core_hi - in_lo]
            ch, val, cnt = [], [], []
            for j in range(c):
                shift = -int(np.iinfo(dtype).min)
                counts = np.bincount(part[:, j].astype(np.int64) + shift, minlength=1)
                nz = np.nonzero(counts)[0]
                ch.append(np.full(len(nz), j, dtype=np.int32))
                val.append((nz - shift).astype(np.int32))
                cnt.append(counts[nz].astype(np.int64))
            n = sum(len(v) for v in val)
            return pa.table({
                "recording_id": pa.array([rid] * n, pa.string()),
                "channel_idx": pa.array(np.concatenate(ch) if ch else np.zeros(0, np.int32)),
                "value": pa.array(np.concatenate(val) if val else np.zeros(0, np.int32)),
                "count": pa.array(np.concatenate(cnt) if cnt else np.zeros(0, np.int64))})
        if mode == "raw":
            part = frames[core_lo - in_lo:core_hi - in_lo].astype(np.int32)
            n = part.shape[0]
            return pa.table({
                "recording_id": pa.array([rid] * n, pa.string()),
                "frame_idx": pa.array(np.arange(core_lo, core_hi, dtype=np.int64)),
                "samples": _list_array(part.reshape(-1), c, n, pa.int32())})
        q = int(b["q"])
        first = -(-core_lo // q) * q                    # first kept input frame
        keep = np.arange(first, core_hi, q)
        j0 = first // q
        y = zero_phase(frames.astype(np.float64), q, at_start=in_lo == 0,
                       at_end=int(b["in_hi"]) == int(b["n_frames"]))
        y = y[keep - in_lo]
        if mode != "decimated":
            y = _normalize(y)
        n = y.shape[0]
        if mode in ("decimated", "normalized"):
            return pa.table({
                "recording_id": pa.array([rid] * n, pa.string()),
                "frame_idx": pa.array(np.arange(j0, j0 + n, dtype=np.int64)),
                "values": _list_array(y.reshape(-1), c, n, pa.float64())})
        # windows of WINDOW_FRAMES frames; j0 is a multiple of WINDOW_FRAMES
        first_chunk = j0 // WINDOW_FRAMES
        n_win = min(n // WINDOW_FRAMES, int(b["n_windows"]) - first_chunk)
        if n_win <= 0:
            return empty
        w = y[:n_win * WINDOW_FRAMES].reshape(n_win, WINDOW_FRAMES, c)
        chunk_ids = np.arange(first_chunk, first_chunk + n_win, dtype=np.int32)
        if mode == "windows":
            inner = _list_array(w.reshape(-1), c, n_win * WINDOW_FRAMES, pa.float64())
            outer = pa.ListArray.from_arrays(
                pa.array(np.arange(n_win + 1, dtype=np.int32) * WINDOW_FRAMES), inner)
            return pa.table({"recording_id": pa.array([rid] * n_win, pa.string()),
                             "chunk_idx": pa.array(chunk_ids),
                             "rec_start_ts": pa.array([b["start_ts"]] * n_win, pa.timestamp("us")),
                             "frames": outer})
        per_channel = np.ascontiguousarray(w.transpose(0, 2, 1)).reshape(-1)
        r = n_win * c
        names = np.asarray(b["electrodes"][:c], dtype=object)
        types = np.asarray(b["channel_types"][:c], dtype=np.int16)
        states = np.asarray(b["states"], dtype=np.int32)[chunk_ids - int(b["first_chunk"])]
        return pa.table({
            "recording_id": pa.array([rid] * r, pa.string()),
            "chunk_idx": pa.array(np.repeat(chunk_ids, c)),
            "channel_idx": pa.array(np.tile(np.arange(c, dtype=np.int32), n_win)),
            "patient_id": pa.array(np.full(r, b["patient_id"], dtype=np.int32)),
            "electrode": pa.array(np.tile(names, n_win).tolist(), pa.string()),
            "data_type": pa.array(np.tile(types, n_win)),
            "seizure_state": pa.array(np.repeat(states, c)),
            "rec_start_ts": pa.array([b["start_ts"]] * r, pa.timestamp("us")),
            "values": _list_array(per_channel, WINDOW_FRAMES, r, pa.float64())})

    return run


class _Schema:
    def __init__(self, spark_schema: T.StructType, arrow_schema: pa.Schema):
        self.spark = spark_schema
        self.arrow = arrow_schema


def decode_schema(mode: str) -> _Schema:
    if mode == "stats":
        names = ["recording_id", "channel_idx", "n", "min_value", "max_value", "sum_value",
                 "sum_sq", "n_zero", "n_full"]
        st = [T.StringType(), T.IntegerType(), T.LongType(), T.IntegerType(), T.IntegerType(),
              T.LongType(), T.LongType(), T.LongType(), T.LongType()]
        at = [pa.string(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int64(),
              pa.int64(), pa.int64(), pa.int64()]
        return _Schema(T.StructType([T.StructField(n, t) for n, t in zip(names, st)]),
                       pa.schema(list(zip(names, at))))
    if mode == "histogram":
        return _Schema(
            T.StructType([T.StructField("recording_id", T.StringType()),
                          T.StructField("channel_idx", T.IntegerType()),
                          T.StructField("value", T.IntegerType()),
                          T.StructField("count", T.LongType())]),
            pa.schema([("recording_id", pa.string()), ("channel_idx", pa.int32()),
                       ("value", pa.int32()), ("count", pa.int64())]))
    if mode == "raw":
        return _Schema(
            T.StructType([T.StructField("recording_id", T.StringType()),
                          T.StructField("frame_idx", T.LongType()),
                          T.StructField("samples", T.ArrayType(T.IntegerType()))]),
            pa.schema([("recording_id", pa.string()), ("frame_idx", pa.int64()),
                       ("samples", pa.list_(pa.int32()))]))
    if mode in ("decimated", "normalized"):
        return _Schema(
            T.StructType([T.StructField("recording_id", T.StringType()),
                          T.StructField("frame_idx", T.LongType()),
                          T.StructField("values", T.ArrayType(T.DoubleType()))]),
            pa.schema([("recording_id", pa.string()), ("frame_idx", pa.int64()),
                       ("values", pa.list_(pa.float64()))]))
    if mode == "windows":
        return _Schema(
            T.StructType([T.StructField("recording_id", T.StringType()),
                          T.StructField("chunk_idx", T.IntegerType()),
                          T.StructField("rec_start_ts", T.TimestampNTZType()),
                          T.StructField("frames", T.ArrayType(T.ArrayType(T.DoubleType())))]),
            pa.schema([("recording_id", pa.string()), ("chunk_idx", pa.int32()),
                       ("rec_start_ts", pa.timestamp("us")), ("frames", pa.list_(pa.list_(pa.float64())))]))
    return _Schema(
        T.StructType([T.StructField("recording_id", T.StringType()),
                      T.StructField("chunk_idx", T.IntegerType()),
                      T.StructField("channel_idx", T.IntegerType()),
                      T.StructField("patient_id", T.IntegerType()),
                      T.StructField("electrode", T.StringType()),
                      T.StructField("data_type", T.ShortType()),
                      T.StructField("seizure_state", T.IntegerType()),
                      T.StructField("rec_start_ts", T.TimestampNTZType()),
                      T.StructField("values", T.ArrayType(T.DoubleType()))]),
        pa.schema([("recording_id", pa.string()), ("chunk_idx", pa.int32()),
                   ("channel_idx", pa.int32()), ("patient_id", pa.int32()),
                   ("electrode", pa.string()), ("data_type", pa.int16()),
                   ("seizure_state", pa.int32()), ("rec_start_ts", pa.timestamp("us")),
                   ("values", pa.list_(pa.float64()))]))


BLOCK_COLUMNS = ["path", "block_id", "recording_id", "num_channels", "n_frames", "q",
                 "core_lo", "core_hi", "in_lo", "in_hi", "byte_lo", "byte_hi",
                 "first_chunk", "n_windows"]
WINDOW_BLOCK_COLUMNS = BLOCK_COLUMNS + ["start_ts"]
INGEST_BLOCK_COLUMNS = BLOCK_COLUMNS + ["patient_id", "start_ts", "electrodes",
                                        "channel_types", "states"]


def decode(blocks_table: DataFrame, plan: BlockPlan, mode: str,
           sample_type: str = "uint16", max_tasks: int = MAX_TASKS) -> DataFrame:
    """Decode every block of ``plan`` (from :func:`block_plan`) in the given
    mode.

    Pieces (routed to their blocks) and block rows are unioned and partitioned
    by a task number: consecutive blocks in file-path order share
    a task number, so a task holds blocks of few patients and writes few
    partition folders. There are at most ``max_tasks`` tasks, however large the
    archive; a task decodes its blocks one at a time and sorts them on disk. Grouping by (task, file, block) then needs no further shuffle,
    and each group is one block's pieces plus its parameter row.
    """
    cols = {"chunks": INGEST_BLOCK_COLUMNS, "windows": WINDOW_BLOCK_COLUMNS}.get(mode, BLOCK_COLUMNS)
    rows = plan.rows
    task_bytes = plan.task_bytes(max_tasks)
    pieces = (assign_pieces(blocks_table, plan.geometry, plan.n_files, task_bytes)
              .withColumn("kind", F.lit("piece")))
    params = rows.select(*[c if c in rows.columns else F.lit(0).alias(c) for c in cols],
                         task_number(task_bytes).alias("task_no"), F.lit("block").alias("kind"))
    both = pieces.unionByName(params, allowMissingColumns=True)
    n_tasks = max(1, -(-plan.n_bytes // task_bytes))
    grouped = both.repartitionById(n_tasks, "task_no").groupBy("task_no", "path", "block_id")
    return grouped.applyInArrow(decode_block(mode, sample_type), decode_schema(mode).spark)


def decode_in_place(plan: BlockPlan, mode: str, sample_type: str = "uint16", max_tasks: int = MAX_TASKS) -> DataFrame:
    """Decode every block of ``plan`` from the files themselves.

    Block rows carry ``location``, where their file lies. A task opens each file
    and reads only the byte range of its blocks, so no signal is copied or
    shuffled; only the small block rows move. A file that has become shorter
    gives no rows for the blocks it no longer covers.
    """
    cols = {"chunks": INGEST_BLOCK_COLUMNS, "windows": WINDOW_BLOCK_COLUMNS}.get(mode, BLOCK_COLUMNS)
    schema = decode_schema(mode)

    def run(batches):
        decode_bytes, opened, file = block_decoder(mode, sample_type), None, None
        for batch in batches:
            for b in batch.to_pylist():
                if b["location"] != opened:
                    if file is not None:
                        file.close()
                    system, name = open_location(b["location"])
                    opened, file = b["location"], system.open_input_file(name)
                size = b["byte_hi"] - b["byte_lo"]
                data = file.read_at(size, b["byte_lo"])
                raw = np.frombuffer(data, np.uint8) if len(data) == size else None
                yield from decode_bytes(b, raw).cast(schema.arrow).to_batches()
        if file is not None:
            file.close()

    task_bytes = plan.task_bytes(max_tasks)
    rows = plan.rows.select(*cols, "location", task_number(task_bytes).alias("task_no"))
    return (rows.repartitionById(max(1, -(-plan.n_bytes // task_bytes)), "task_no")
            .sortWithinPartitions("path", "block_id").mapInArrow(run, schema.spark))


def raw_files(headers_valid: DataFrame, extents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Data files to decode as raw frames, sized by their pieces, and load
    failures: (files, failures). A file's recording comes from its path; its
    channel count from that recording's valid header."""
    ext = extents.withColumn("recording_id", recording_id_of(F.col("path")))
    j = ext.join(headers_valid.select("recording_id", "num_channels"), "recording_id")
    fb = 2 * F.col("num_channels")
    reason = (F.when(~pieces_complete(), F.lit("incomplete_pieces"))
              .when(F.col("num_channels") < 1, F.lit("no_channels"))
              .when(F.try_mod(F.col("piece_end"), fb) != 0, F.lit("partial_frame")))
    j = j.withColumn("reason", reason)
    ok = (j.where(F.col("reason").isNull())
          .select(F.col("path").alias("data_file"), "recording_id", "num_channels",
                  F.try_divide(F.col("piece_end"), fb).cast("bigint").alias("n_frames"),
                  F.lit(1).alias("q"), F.lit(0).alias("n_windows")))
    bad = j.where(F.col("reason").isNotNull()).select(
        "recording_id", F.col("path").alias("data_file"), F.lit("load").alias("stage"), "reason")
    return ok, bad
