"""Dense 0-based ordinals and running totals in a total order, without a
global window.

A global ``row_number()`` moves every row into one task. Instead the rows
are range-partitioned and sorted on the order key, tagged with their range
partition and checkpointed to the shared checkpoint folder (so the
partitioning is fixed and re-execution after an executor loss sees the same
partitions), counted per partition (one small row per partition to the
driver), and numbered inside each partition from the running offset of the
partitions before it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ictaflow.session import ensure_checkpoint_dir


def with_ordinal(df: DataFrame, order_cols: list[str], name: str = "ordinal",
                 num_partitions: int | None = None) -> DataFrame:
    """``df`` plus a bigint column ``name``: the 0-based position of each row
    in the order of ``order_cols`` (which must be a total order)."""
    return with_running_total(df, order_cols, None, name, num_partitions)


def with_running_total(df: DataFrame, order_cols: list[str], weight: str | None,
                       name: str, num_partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name``: the sum of ``weight`` over all rows before each
    row in the order of ``order_cols`` (a count of them when ``weight`` is
    None)."""
    return running_total(df, order_cols, weight, name, num_partitions)[0]


def running_total(df: DataFrame, order_cols: list[str], weight: str | None, name: str,
                  num_partitions: int | None = None, collect_set_of: str | None = None):
    """As :func:`with_running_total`, also returning (rows, grand total,
    distinct values of ``collect_set_of``) from the same small per-partition
    aggregation, so callers need no further job for them."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The range-partition index is stored with each row before the
    # checkpoint, so numbering never depends on the id of the task that later
    # reads the rows (a union or other operator may renumber tasks).
    ordered = (df.repartitionByRange(n_parts, *order_cols)
               .sortWithinPartitions(*order_cols)
               .withColumn("_pid", F.spark_partition_id())
               .checkpoint(eager=True))
    w = F.lit(1) if weight is None else F.col(weight)
    extra = F.col(collect_set_of) if collect_set_of else F.lit(None)
    counts = (ordered.select(F.col("_pid").alias("pid"), w.cast("long").alias("_w"),
                             extra.alias("_x"))
              .groupBy("pid").agg(F.sum("_w").alias("total"), F.count(F.lit(1)).alias("rows"),
                                  F.collect_set("_x").alias("values")).collect())
    sizes = {r["pid"]: (r["total"] or 0) for r in counts}
    n_rows = sum(r["rows"] for r in counts)
    values = sorted({v for r in counts for v in r["values"]})
    offsets, run = {}, 0
    for pid in sorted(sizes):
        offsets[pid] = run
        run += sizes[pid]
    fields = [f for f in ordered.schema.fields if f.name != "_pid"]
    out_schema = T.StructType(fields + [T.StructField(name, T.LongType(), False)])

    def number(batches):
        seen = {}
        for b in batches:
            if b.num_rows == 0:
                continue
            pid_col = b.column(b.schema.get_field_index("_pid")).to_numpy(zero_copy_only=False)
            pid = int(pid_col[0])
            start = seen.get(pid, offsets[pid])
            if weight is None:
                w_np = np.ones(b.num_rows, dtype=np.int64)
            else:
                w_np = np.asarray(b.column(b.schema.get_field_index(weight))
                                  .fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            ends = np.cumsum(w_np)
            idx = pa.array(start + ends - w_np, type=pa.int64())
            seen[pid] = start + int(ends[-1])
            keep = [i for i, n in enumerate(b.schema.names) if n != "_pid"]
            yield pa.RecordBatch.from_arrays([b.column(i) for i in keep] + [idx],
                                             names=[b.schema.names[i] for i in keep] + [name])

    return ordered.mapInArrow(number, out_schema), n_rows, run, values
