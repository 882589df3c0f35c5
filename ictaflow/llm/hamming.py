"""Search for 64-bit fingerprints within a Hamming distance, and their groups."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_masks(radius: int, blocks: int) -> list[int]:
    """Masks of every choice of ``blocks - radius`` out of ``blocks`` bit blocks.

    Fingerprints that differ in at most ``radius`` bits differ in at most as
    many blocks, so they agree under at least one mask. Masks are signed, like
    Spark's longs.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def distance(a: Column | str, b: Column | str) -> Column:
    """Number of differing bits."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return F.bit_count(a.bitwiseXOR(b))


def close_pairs(prints: DataFrame, radius: int, blocks: int = 6) -> DataFrame:
    """Pairs of fingerprints at most ``radius`` bits apart.

    ``prints`` has one row per distinct ``fingerprint`` (long) and its ``node``.
    Each fingerprint enters one table per mask, keyed by its masked bits; rows
    that meet under a key are kept if their distance is small enough. Returns
    each pair once as ``a`` < ``b`` (nodes). Copies of a text share one
    fingerprint, so they never multiply pairs.
    """
    masks = F.array(*[F.lit(m).cast("long") for m in block_masks(radius, blocks)])
    keyed = (prints.where("node IS NOT NULL").select("node", "fingerprint", F.posexplode(masks).alias("mask", "bits"))
             .select("node", "fingerprint", "mask", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("key")))
    left = keyed.select("mask", "key", F.col("node").alias("a"), F.col("fingerprint").alias("_fa"))
    right = keyed.select("mask", "key", F.col("node").alias("b"), F.col("fingerprint").alias("_fb"))
    return (left.join(right, ["mask", "key"]).where((F.col("a") < F.col("b")) & (distance("_fa", "_fb") <= radius))
            .select("a", "b").distinct())


def components(pairs: DataFrame) -> DataFrame:
    """Smallest node that each node of ``pairs`` (a, b) can reach, as ``component``.

    Every round takes the smallest label next to a node and then that label's
    own label, so long chains shrink by halves. Labels only fall, so an
    unchanged total means that all have settled. Rounds are checkpointed.
    """
    pairs = pairs.checkpoint()
    both = pairs.select("a", "b").union(pairs.select("b", "a"))
    links = both.union(both.select("a", "a").distinct()).toDF("node", "other").checkpoint()
    labels, total = links.groupBy("node").agg(F.min("other").alias("component")).checkpoint(), None
    while True:
        now = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels
        total = now
        known = labels.select(F.col("node").alias("other"), F.col("component").alias("label"))
        lowest = links.join(known, "other").groupBy("node").agg(F.min("label").alias("other"))
        labels = lowest.join(known, "other").select("node", F.col("label").alias("component")).checkpoint()
