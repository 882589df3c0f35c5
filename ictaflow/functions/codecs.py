"""Arrow-native codecs between byte payloads and numeric arrays.

Each function works on whole Arrow arrays: the binary column's data buffer is
viewed with ``numpy.frombuffer`` and re-wrapped as a list array (or the other
way round), so a batch of thousands of payloads costs a few vectorised numpy
calls and no per-row Python.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def _binary_parts(arr: pa.Array):
    """(valid mask, lengths, start offsets, data bytes) of a binary array."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    large = pa.types.is_large_binary(arr.type)
    off_dtype = np.int64 if large else np.int32
    n = len(arr)
    bufs = arr.buffers()
    offsets = np.frombuffer(bufs[1], dtype=off_dtype, count=n + 1 + arr.offset)[arr.offset:]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    valid = ~np.asarray(arr.is_null(), dtype=bool)
    lengths = np.diff(offsets)
    return valid, lengths, offsets, data


def _gather_bytes(keep: np.ndarray, lengths: np.ndarray, offsets: np.ndarray,
                  data: np.ndarray) -> np.ndarray:
    """Concatenated bytes of the kept rows, in row order."""
    if keep.all() and len(offsets):
        return data[offsets[0]:offsets[-1]]
    starts = offsets[:-1][keep]
    lens = lengths[keep]
    if lens.sum() == 0:
        return np.zeros(0, np.uint8)
    idx = np.repeat(starts - np.concatenate(([0], np.cumsum(lens)[:-1])), lens) + np.arange(lens.sum())
    return data[idx]


def decode_float64(arr: pa.Array) -> pa.Array:
    """binary -> list<double> of little-endian float64; null for null input or
    a length that is not a multiple of 8."""
    valid, lengths, offsets, data = _binary_parts(arr)
    keep = valid & (lengths % 8 == 0)
    raw = _gather_bytes(keep, lengths, offsets, data)
    values = np.frombuffer(raw.tobytes(), dtype="<f8")
    counts = np.where(keep, lengths // 8, 0)
    list_offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(list_offsets), pa.array(values, pa.float64()),
                                    mask=pa.array(~keep))


def decode_bytes(arr: pa.Array) -> pa.Array:
    """binary -> list<int> of the unsigned byte values; null for null input."""
    valid, lengths, offsets, data = _binary_parts(arr)
    raw = _gather_bytes(valid, lengths, offsets, data)
    counts = np.where(valid, lengths, 0)
    list_offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(list_offsets), pa.array(raw.astype(np.int32)),
                                    mask=pa.array(~valid))


def encode_float64(arr: pa.Array) -> pa.Array:
    """list<double> -> binary of little-endian float64 values, bit for bit;
    a null list gives null, an empty list empty bytes."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    valid = ~np.asarray(arr.is_null(), dtype=bool)
    offsets = np.asarray(arr.offsets, dtype=np.int64)
    flat = arr.values
    vals = np.frombuffer(flat.buffers()[1], dtype="<f8", count=len(flat) + flat.offset)[flat.offset:]
    counts = np.where(valid, np.diff(offsets), 0)
    keep_vals = np.repeat(valid, np.diff(offsets))
    data = vals[offsets[0]:offsets[-1]][keep_vals[:offsets[-1] - offsets[0]]] if len(offsets) else vals[:0]
    byte_offsets = np.concatenate(([0], np.cumsum(counts * 8))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(arr),
                                 [pa.array(valid, pa.bool_()).buffers()[1] if (~valid).any() else None,
                                  pa.py_buffer(byte_offsets.tobytes()),
                                  pa.py_buffer(np.ascontiguousarray(data, dtype="<f8").tobytes())],
                                 null_count=int((~valid).sum()))
