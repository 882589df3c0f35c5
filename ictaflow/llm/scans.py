"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def scan_before(df: DataFrame, group: list[str], part: Column, order: list[str],
                sums: dict[str, str], maxima: dict[str, str] | None = None) -> DataFrame:
    """Add, per row, sums and maxima over all earlier rows of its group.

    ``part`` cuts a group into consecutive pieces along ``order``, so the scan
    runs in two levels (inside each piece, then over one row per piece) and a
    group of any size is shared by many tasks. ``sums`` and ``maxima`` map new
    column names to value columns; a group's first row gets 0 and null.
    The input is read twice and must give the same rows both times.
    """
    maxima = maxima or {}
    keys = [*group, "_part"]
    rows = df.withColumn("_part", part)
    folds = {n: F.sum(v) for n, v in sums.items()} | {n: F.max(v) for n, v in maxima.items()}
    pieces = rows.groupBy(*keys).agg(*[f.alias(f"_p_{n}") for n, f in folds.items()])
    outer = (Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    inner = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = pieces.select(
        *keys, *[F.coalesce(F.sum(f"_p_{n}").over(outer), F.lit(0)).alias(f"_b_{n}") for n in sums],
        *[F.max(f"_p_{n}").over(outer).alias(f"_b_{n}") for n in maxima])
    inside = rows.select("*", *[F.coalesce(F.sum(v).over(inner), F.lit(0)).alias(f"_i_{n}") for n, v in sums.items()],
                         *[F.max(v).over(inner).alias(f"_i_{n}") for n, v in maxima.items()])
    return inside.join(before, keys).select(
        *df.columns, *[(F.col(f"_b_{n}") + F.col(f"_i_{n}")).alias(n) for n in sums],
        *[F.greatest(f"_b_{n}", f"_i_{n}").alias(n) for n in maxima])
