"""Token counts of the documents in flat token files without an index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ictaflow.llm.scans import scan_before

BLOCKS = "path string, block long, inner array<long>, head long, last_end long, n_ends long, n_tokens long"


def scan_blocks(blocks: Iterator[pd.DataFrame], separator: int, width: int, block_tokens: int) -> Iterator[pd.DataFrame]:
    """Find the separators in each block of a file.

    ``inner`` has the sizes of documents that begin and end in the block,
    ``head`` the tokens before its first separator (null without one),
    ``last_end`` the place of its last separator in the file.
    """
    for batch in blocks:
        rows = []
        for path, block in zip(batch.path, batch.block):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                data = file.read_at(min(block_tokens * width, file.size() - block * block_tokens * width),
                                    block * block_tokens * width)
            tokens = np.frombuffer(data, f"<u{width}", len(data) // width)
            ends = np.flatnonzero(tokens == separator)
            found = len(ends) > 0
            rows.append((path, block, np.diff(ends) - 1, ends[0] if found else None,
                         block * block_tokens + ends[-1] if found else None, len(ends), len(tokens)))
        yield pd.DataFrame(rows, columns=["path", "block", "inner", "head", "last_end", "n_ends", "n_tokens"]).astype(
            {"head": "Int64", "last_end": "Int64"})


def token_counts(spark: SparkSession, folder: str, separator: int, width: int = 2, block_tokens: int = 1 << 20) -> DataFrame:
    """Count the tokens of every document in the flat token files of ``folder``.

    Files hold little-endian ids of ``width`` bytes; ``separator`` ends a
    document and is not counted. Files are read in blocks of ``block_tokens``
    by whatever task is free, through the file system that the path names. A
    prefix scan over the blocks of a file tells each block how many documents
    and where the last separator came before it, which completes documents
    that cross block borders.

    Returns ``path``, ``document`` (0-based in its file), ``n_tokens`` and
    ``closed``, false for tokens after a file's last separator. Empty documents
    count 0 tokens; empty files have no rows; a trailing part of an id is ignored.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where(F.col("length") >= width)
    last = F.floor((F.floor(F.col("length") / width) - 1) / block_tokens)
    blocks = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    scanned = blocks.repartition("path", "block").mapInPandas(
        lambda rows: scan_blocks(rows, separator, width, block_tokens), BLOCKS).checkpoint()
    placed = scan_before(scanned, ["path"], F.floor(F.col("block") / 4096), ["block"],
                         {"document": "n_ends"}, {"before": "last_end"})
    start = F.col("block") * block_tokens
    open_tokens = start - F.coalesce(F.col("before") + 1, F.lit(0))
    closed = placed.where("n_ends > 0").select("path", "document", F.posexplode(F.concat(
        F.array(open_tokens + F.col("head")), "inner")).alias("place", "n_tokens"))
    ends = scanned.groupBy("path").agg(F.sum("n_tokens").alias("all"), F.max("last_end").alias("end"), F.sum("n_ends").alias("document"))
    rest = ends.withColumn("n_tokens", F.col("all") - F.coalesce(F.col("end") + 1, F.lit(0))).where("n_tokens > 0")
    return (closed.select("path", (F.col("document") + F.col("place")).alias("document"), "n_tokens", F.lit(True).alias("closed"))
            .union(rest.select("path", "document", "n_tokens", F.lit(False))))
