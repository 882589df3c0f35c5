"""Selection of chunks for training: state/type filters, pages, seeded page
order and fixed-size batches.

List parameters follow one rule everywhere: ``None`` means no filter, an
empty list selects nothing, and a null value never matches a list. Filters
are plain predicates on partition columns, so on a chunk table written with
``partitionBy('patient_id', 'seizure_state', 'data_type')`` they prune whole
folders before any file is opened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ictaflow.operators.ordinals import running_total, with_ordinal

DEFAULT_STATES = (0, 2)
DEFAULT_PAGE_SIZE = 1000
DEFAULT_BATCH_SIZE = 32


def in_list(col: Column, values) -> Column:
    if values is None:
        return F.lit(True)
    values = list(values)
    if not values:
        return F.lit(False)
    return col.isNotNull() & col.isin(*values)


def select_chunks(chunks: DataFrame, patient_id: int | None = None,
                  states=DEFAULT_STATES, types=None) -> DataFrame:
    cond = in_list(F.col("seizure_state"), states) & in_list(F.col("data_type"), types)
    if patient_id is not None:
        cond = cond & (F.col("patient_id") == F.lit(patient_id))
    return chunks.where(cond)


def selection_size(selected: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One row: n_rows and n_pages = ceil(n_rows / page_size)."""
    return (selected.agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("n_pages", F.expr(f"CAST((n_rows + {page_size - 1}) DIV {page_size} AS BIGINT)")))


def ordinals(selected: DataFrame, order_col: str = "id") -> tuple[DataFrame, bool]:
    """(order_col, ordinal) of a selection, and whether some value repeats; then
    ``ordinal`` is the position of its first row. Only the key column is sorted,
    checkpointed and numbered, never the payloads."""
    keys = selected.groupBy(order_col).agg(F.count(F.lit(1)).alias("_n"))
    rows, n_keys, n_rows, _ = running_total(keys, [order_col], "_n", "ordinal")
    return rows.select(order_col, "ordinal"), n_rows > n_keys


def _placed(rows: DataFrame, order_col: str, repeats: bool) -> DataFrame:
    """Rows with the ordinal of their key's first row, moved on to their own;
    rows of one key are ordered by a hash of all columns."""
    if not repeats:
        return rows
    own = Window.partitionBy(order_col).orderBy(F.xxhash64(*rows.columns))
    return rows.withColumn("ordinal", F.col("ordinal") + F.row_number().over(own) - 1)


def numbered(selected: DataFrame, order_col: str = "id") -> DataFrame:
    """Selection with its 0-based ``ordinal`` in ``order_col`` order (the
    narrow ordinal table joined back on the key). Rows that repeat a key get
    ordinals of their own."""
    found, repeats = ordinals(selected, order_col)
    return _placed(selected.join(found, order_col), order_col, repeats)


def page(numbered_sel: DataFrame, k: int, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Rows at ordinals k*n .. k*n+n-1; a page past the end is empty."""
    lo = k * page_size
    return numbered_sel.where((F.col("ordinal") >= lo) & (F.col("ordinal") < lo + page_size))


def page_of(selected: DataFrame, k: int, page_size: int = DEFAULT_PAGE_SIZE,
            order_col: str = "id") -> DataFrame:
    """Page k of a selection reading only that page's rows: the narrow
    ordinals give the page's key range, which becomes a scan filter, and the
    page's (at most ``page_size`` + 1) keys are broadcast back."""
    lo = k * page_size
    found, repeats = ordinals(selected, order_col)
    # with repeated keys the page may begin inside the rows of the last key before it
    first = found.where(F.col("ordinal") <= lo).agg(F.max("ordinal")).first()[0]
    keys = found.where((F.col("ordinal") >= (lo if first is None else first)) & (F.col("ordinal") < lo + page_size))
    bounds = keys.agg(F.min(order_col).alias("a"), F.max(order_col).alias("b")).first()
    if bounds["a"] is None:
        return selected.where(F.lit(False)).withColumn("ordinal", F.lit(None).cast("bigint"))
    rows = selected.where(F.col(order_col).between(bounds["a"], bounds["b"]))
    return page(_placed(rows.join(F.broadcast(keys), order_col), order_col, repeats), k, page_size)


def page_order(numbered_sel: DataFrame, seed: int, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """page_id -> page_rank: a permutation of page ids ordered by a seeded
    hash of the page id (ties by page id), the same in every epoch and run."""
    pages = (numbered_sel.select((F.col("ordinal") / page_size).cast("bigint").alias("page_id"))
             .distinct()
             .withColumn("_h", F.xxhash64(F.lit(int(seed)), F.col("page_id"))))
    ranked = with_ordinal(pages, ["_h", "page_id"], name="page_rank")
    return ranked.select("page_id", "page_rank")


def shuffle_pages(numbered_sel: DataFrame, seed: int,
                  page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Every selected row with its page, position in the page and the page's
    seeded rank. Rows of one page stay together and in order."""
    rows = numbered_sel.select(
        "id", (F.col("ordinal") / page_size).cast("bigint").alias("page_id"),
        (F.col("ordinal") % page_size).cast("int").alias("position"))
    return rows.join(page_order(numbered_sel, seed, page_size), "page_id").select(
        "id", "page_id", "position", "page_rank")


def label_of_state(state: Column) -> Column:
    """Binary training label: 0 for no seizure, 1 for any other state."""
    return F.when(state == 0, F.lit(0)).otherwise(F.lit(1)).cast("int")


def batch_rows(numbered_sel: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """One row per selected chunk with its batch_id and position."""
    return (numbered_sel
            .withColumn("batch_id", (F.col("ordinal") / batch_size).cast("bigint"))
            .withColumn("position", (F.col("ordinal") % batch_size).cast("int"))
            .withColumn("label", label_of_state(F.col("seizure_state"))))


def training_batches(numbered_sel: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """One row per batch: ids, labels and payloads in ordinal order. A batch
    holds at most ``batch_size`` rows, so each group is bounded."""
    rows = batch_rows(numbered_sel, batch_size)
    g = (rows.groupBy("batch_id")
         .agg(F.sort_array(F.collect_list(F.struct("position", "id", "label", "data")))
              .alias("ex")))
    return g.select("batch_id", F.size("ex").cast("int").alias("n_rows"),
                    F.col("ex.id").alias("ids"), F.col("ex.label").alias("labels"),
                    F.col("ex.data").alias("data"))
