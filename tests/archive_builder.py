"""A tiny invented archive written as the raw input tables.

All recordings, names and values here are made up for the tests. Signals
are integer formulas of (file, frame, channel) so that expected values can
be recomputed with NumPy.
"""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

PIECE = 1000          # piece size in bytes: deliberately not frame aligned


def signal(kind: str, n: int, c: int) -> np.ndarray:
    t = np.arange(n)[:, None]
    ch = np.arange(c)[None, :]
    if kind == "sines":
        x = 32768 + 3000 * np.sin(2 * np.pi * (5 + 7 * ch) * t / 1024.0 + ch)
    elif kind == "tone":
        x = 32768 + 2000 * np.sin(2 * np.pi * 200 * t / 512.0) + 0 * ch
    elif kind == "zeros":
        x = np.zeros((n, c))
    else:
        x = (t * 37 + ch * 1013) % 65536
    return np.clip(np.rint(x), 0, 65535).astype("<u2")


FILES = [
    # name, root, patient, sample_freq, channels, names, frames, kind, extra bytes
    ("a", "inv", 12, 1024, 3, "[GA1,FP,ECG]", 1024 * 5 + 300, "sines", 0),
    ("b", "inv", 12, 512, 3, "['GA1', 'FP', 'ECG']", 512 * 4, "tone", 0),
    ("c", "surf30", 34, 256, 2, "[T3,EKG]", 256 * 3 + 17, "ramp", 0),
    ("d", "surf30", 34, 256, 2, "[T3,EKG]", 256 * 2, "zeros", 0),
    ("e", "inv", 12, 400, 3, "[GA1,FP,ECG]", 400 * 2, "ramp", 0),
    ("f", "inv", 56, 256, 2, "[GA1,GA2]", 100, "ramp", 0),
    ("g", "inv", 56, 256, 2, "[GA1,GA2]", 600, "ramp", 1),
]


def build(folder: str) -> dict:
    os.makedirs(folder, exist_ok=True)
    tree, heads, blocks, expected = [], [], [], {}
    start = dt.datetime(2008, 1, 1, 10, 0, 0)
    for i, (name, root, pat, fs, c, names, n, kind, extra) in enumerate(FILES):
        base = f"/archive/{root}/pat_{pat}/adm_1/rec_{i}/{name}_0000"
        st = start + dt.timedelta(hours=i)
        text = (f"start_ts={st:%Y-%m-%d %H:%M:%S}.000\nnum_samples={n}\nsample_freq={fs}\n"
                f"conversion_factor=0.1\nnum_channels={c}\nelec_names={names}\npat_id={pat}\n"
                f"adm_id=1\nrec_id={i}\nduration_in_sec={n // fs}\nsample_bytes=2\n")
        data = signal(kind, n, c)
        raw = data.tobytes() + b"\x01" * extra
        expected[base[len("/archive/"):]] = (data, fs, st)
        tree.append((base + ".head", len(text), st))
        tree.append((base + ".data", len(raw), st))
        heads.append((base + ".head", text))
        for off in range(0, len(raw), PIECE):
            blocks.append((base + ".data", off, raw[off:off + PIECE]))
        blocks.append((base + ".data", 0, raw[:PIECE]))          # a piece listed twice
    # a header whose data file is missing
    miss = "/archive/inv/pat_56/adm_1/rec_9/m_0000.head"
    heads.append((miss, heads[0][1]))
    tree.append((miss, len(heads[0][1]), start))
    tree.append(("/archive/inv/pat_12/seizure_list", 10, start))
    tree.append(("/archive/surf30/pat_34/seizure_list", 10, start))
    lines = [("/archive/inv/pat_12/seizure_list", 1, "2008-01-01 10:00:02 2008-01-01 10:00:03 0 0"),
             ("/archive/inv/pat_12/seizure_list", 2, "2008-01-01 11:00:30 2008-01-01 11:00:31 0 0"),
             ("/archive/surf30/pat_34/seizure_list", 1, "2008-01-01 12:20:00 2008-01-01 12:21:00 0 0")]
    pq.write_table(pa.table({"path": [t[0] for t in tree], "length": [t[1] for t in tree],
                             "modified": [t[2] for t in tree]}), f"{folder}/tree_files.parquet")
    pq.write_table(pa.table({"path": [h[0] for h in heads], "content": [h[1] for h in heads]}),
                   f"{folder}/head_texts.parquet")
    pq.write_table(pa.table({"path": [b[0] for b in blocks],
                             "byte_offset": pa.array([b[1] for b in blocks], pa.int64()),
                             "payload": pa.array([b[2] for b in blocks], pa.binary())}),
                   f"{folder}/signal_blocks.parquet")
    pq.write_table(pa.table({"path": [x[0] for x in lines],
                             "line_no": pa.array([x[1] for x in lines], pa.int32()),
                             "line": [x[2] for x in lines]}), f"{folder}/seizure_lines.parquet")
    pq.write_table(pa.table({"id": pa.array([1], pa.int64()), "patient_id": pa.array([12], pa.int32()),
                             "seizure_state": pa.array([0], pa.int32()),
                             "data_type": pa.array([0], pa.int16()),
                             "data": pa.array([b"\x00" * 512], pa.binary())}),
                   f"{folder}/data_chunks.parquet")
    return expected
