"""Near-duplicate documents by SimHash."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ictaflow.llm.hamming import close_pairs, components
from ictaflow.session import ensure_checkpoint_dir

SEED = 42
SLICE = 1 << 16  # hashes whose bits are unpacked at once


def simhash(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of the word shingles of ``text``.

    Words are runs without ASCII white space, A-Z lower-cased. A bit is set if
    more than half of the shingles' XXH64 values have it. A text shorter than
    a shingle counts as one shingle, a text without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), "<u8")
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), SLICE):
        part = hashes[i:i + SLICE]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (signed long) of every row."""
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle) for t in texts], dtype="int64")
    return docs.select("doc_id", of(F.col("text").cast("string")).alias("fingerprint"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` and
    ``component_id``, the smallest ``doc_id`` reachable over links. Equal
    fingerprints are reduced to one representative before pairs are searched.
    Rows without a ``doc_id`` are grouped but never name a group; a group of
    such rows only has a null ``component_id``. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    linked = components(close_pairs(groups, max_bits))
    named = groups.join(linked, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group, all columns
    unchanged. Rows without a ``doc_id`` stay; rows that repeat a ``doc_id`` are
    one document and stay or go together."""
    found = near_duplicates(docs, shingle, max_bits)
    extra = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
