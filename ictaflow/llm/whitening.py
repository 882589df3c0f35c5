"""Whitening of embeddings by the leading components of their covariance.

Vectors are taken as whole numbers of 1/1024, so that all sums over the table
are exact whatever its size or order, and a large common offset costs no digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ictaflow.llm.columns import free_name
from ictaflow.llm.spectral import leading_components
from ictaflow.session import ensure_checkpoint_dir

STEPS = 1024      # whole numbers per unit
LARGEST = 2.0 ** 45  # entries beyond 3e10 count as that


@dataclass
class Whitening:
    """``n`` vectors with per-dimension ``sums`` of their whole numbers; columns of
    ``components`` are unit eigenvectors of the covariance, ``variances`` and
    ``explained`` their eigenvalues and shares of its trace. ``identity_error`` is
    the largest entry of the whitened covariance minus the identity."""
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as a matrix of whole numbers, held as doubles."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.clip(np.floor(STEPS * flat), -LARGEST, LARGEST).reshape(len(vectors), -1)


def products(x: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns, as Python integers."""
    if len(x) * np.abs(x).max(initial=0) ** 2 < 2 ** 53:  # then doubles are exact too
        return (x.T @ x).astype(np.int64).astype(object)
    whole = x.astype(np.int64).astype(object)
    return whole.T @ whole


def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of a task's vectors by length: products of dimensions ``i`` and ``j``,
    where dimension -1 is 1 for every vector."""
    found = {}
    for batch in batches:
        vectors, sizes = batch.column(0), batch.column(1).to_numpy()
        for size in np.unique(sizes):
            x = whole_numbers(vectors.filter(pa.array(sizes == size)))
            found[size] = found.get(size, 0) + products(np.column_stack([np.ones(len(x)), x]))
    for size, sums in found.items():
        i, j = np.triu_indices(size + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(i), size), pa.int32()), pa.array(i - 1, pa.int32()), pa.array(j - 1, pa.int32()),
             pa.array(map(Decimal, sums[i, j]), pa.decimal128(38, 0))], names=["size", "i", "j", "total"])


def deviations(x: np.ndarray, rest: np.ndarray, n: int) -> list[int]:
    """Exact sums of ``(n * x - rest) ** 2`` over each row, for ``rest`` from 0 to n - 1."""
    most = np.abs(x).max(initial=0)
    if most >= 2 ** 24 or most * x.shape[1] >= 2 ** 28 or n >= 2 ** 48:
        apart = n * x.astype(np.int64).astype(object) - rest
        return (apart * apart).sum(axis=1).tolist()
    # sums of doubles below 2 ** 53 are exact; only one number a row needs more digits
    high, low = (rest // 2 ** 24).astype(float), (rest % 2 ** 24).astype(float)
    parts = zip(*(v.astype(np.int64).tolist() for v in ((x * x).sum(axis=1), x @ high, x @ low)))
    own = int((rest * rest).sum())
    return [n * n * square - 2 * n * ((h << 24) + w) + own for square, h, w in parts]


def usable(vector: str) -> Column:
    """Vectors that are not null or empty and hold only finite numbers."""
    return F.expr(f"size({vector}) > 0 AND forall({vector}, x -> coalesce(abs(CAST(x AS DOUBLE)) < double('infinity'), false))")


def fit_whitening(df: DataFrame, vector: str = "embedding", count: int = 8) -> Whitening:
    """Fit on all usable vectors of the most frequent length (the longest on a tie).

    Tasks send exact sums; the driver gets one matrix of dimension by dimension.
    Components without variance are left out, so there may be fewer than ``count``.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.where(usable(vector)).select(F.col(vector).cast("array<double>").alias("v"), F.size(vector).alias("size"))
    sums = (rows.mapInArrow(partial_sums, "size int, i int, j int, total decimal(38,0)")
            .groupBy("size", "i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total")).checkpoint())
    chosen = sums.where("j = -1").orderBy(F.desc("total"), F.desc("size")).first()
    if chosen is None:
        return Whitening(0, np.zeros(0, object), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    size, n = chosen["size"], int(chosen["total"])
    total = np.zeros((size + 1, size + 1), object)
    for row in sums.where(F.col("size") == size).collect():
        total[row.i + 1, row.j + 1] = total[row.j + 1, row.i + 1] = int(row.total)
    offsets = total[0, 1:]
    # whole numbers up to the one division, so centring loses nothing
    covariance = ((n * total[1:, 1:] - np.outer(offsets, offsets)) / (n * n)).astype(float)
    variances, components = leading_components(covariance, count)
    real = variances > size * np.finfo(float).eps * max(variances[0], 0)
    variances, components = variances[real], components[:, real]
    scaled = components / np.sqrt(variances)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(variances))).max(initial=0.0)
    return Whitening(n, offsets, components, variances, variances / max(np.trace(covariance), np.finfo(float).tiny), float(error))


def whiten(df: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """Add ``deviation`` and ``whitened`` to the rows whose vectors fit the model.

    ``deviation`` (decimal) is the exact squared distance from the mean, times the
    squared number of vectors; ``whitened`` has one number per component. Rows with
    other vectors go; other columns stay, columns with those names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<deviation: decimal(38,0), whitened: array<double>>")
    def project(vectors: pa.Array) -> pa.Array:
        m, x = shared.value, whole_numbers(vectors)
        mean, rest = (m.sums // m.n).astype(float), m.sums % m.n
        apart = x - mean
        squares = pa.array(map(Decimal, deviations(apart, rest, m.n)), pa.decimal128(38, 0))
        white = (apart - (rest / m.n).astype(float)) @ (m.components / np.sqrt(m.variances))
        ends = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
        return pa.StructArray.from_arrays([squares, pa.ListArray.from_arrays(ends, white.ravel())], ["deviation", "whitened"])
    fitting, name = df.where(usable(vector)).where(F.size(vector) == len(model.sums)), free_name(df, "_white")
    found = fitting.withColumn(name, project(F.col(vector).cast("array<double>")))
    return found.withColumns({"deviation": F.col(f"{name}.deviation"), "whitened": F.col(f"{name}.whitened")}).drop(name)
