"""Document fingerprints from weighted term hashes, and a search among them."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ictaflow.llm.hamming import close_pairs, distance
from ictaflow.session import ensure_checkpoint_dir

BLANKS = " \t\n\x0b\f\r"
TWO_COUNTERS = (1 << 32) + 1  # lowest bit of each half of a long


def weighted_terms(text: Column) -> Column:
    """Hash and weight of each run of three words of ``text``.

    Runs at the end are shorter, so a single word still gives a term. A term
    weighs as much as its first word is long, up to 15 characters: common
    words are short and say little about a text.
    """
    words = F.split(F.btrim(F.lower(text), F.lit(BLANKS)), f"[{BLANKS}]+")
    # the outer transform binds the words, so that they are split once a text
    return F.transform(F.array(words), lambda w: F.transform(w, lambda x, i: F.struct(
        F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("hash"),
        F.least(F.length(x), F.lit(15)).cast("long").alias("weight"))))[0]


def fingerprint_terms(terms: DataFrame, keys: list[str]) -> DataFrame:
    """Fingerprint per key from rows of ``hash`` and ``weight``.

    Each term votes with its weight for the bits set in its hash and against
    the others; a bit of the fingerprint is set if its votes are above zero.
    One long counts the votes of two bits. Null hashes do not vote.
    """
    sums = [F.sum(F.shiftrightunsigned("hash", k).bitwiseAND(F.lit(TWO_COUNTERS)) * F.col("weight")).alias(f"_{k}")
            for k in range(32)]
    votes = terms.groupBy(*keys).agg(F.sum("weight").alias("_all"), *sums)
    bits = []
    for k in range(32):
        for half, count in ((0, F.col(f"_{k}").bitwiseAND(F.lit(0xFFFFFFFF))), (32, F.shiftrightunsigned(f"_{k}", 32))):
            place = 1 << (k + half)
            bits.append(F.when(count * 2 > F.col("_all"), F.lit(place - (1 << 64) if place >> 63 else place).cast("long"))
                        .otherwise(F.lit(0).cast("long")))
    return votes.select(*keys, reduce(lambda a, b: a.bitwiseOR(b), bits).alias("fingerprint"))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated cosine of the weighted terms of two texts, 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * F.lit(math.pi / 64)))


def fingerprint_texts(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Fingerprint of ``text`` per row of ``texts``, which ``keys`` identify.
    Null, empty and blank texts give 0; rows that repeat their keys vote together."""
    return fingerprint_terms(texts.select(*keys, F.inline_outer(weighted_terms(F.coalesce("text", F.lit("")))))
                             .select(*keys, "hash", "weight"), keys)


def neighbour_counts(prints: DataFrame, radius: int) -> DataFrame:
    """Per distinct ``fingerprint`` of ``prints`` the number of other distinct
    fingerprints at most ``radius`` bits away, as ``n_near``; 0 has no row."""
    known = prints.select("fingerprint", F.col("fingerprint").alias("node")).distinct()
    pairs = close_pairs(known, radius)
    ends = pairs.select(F.explode(F.array("a", "b")).alias("fingerprint"))
    return ends.groupBy("fingerprint").agg(F.count("*").alias("n_near"))


def predecessors(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_chars`` and the ``doc_id`` and ``n_chars`` of the document
    before it in ascending order; the last document comes before the first.
    Only ids and lengths are ordered, in ranges, with one row per range to link them."""
    ids = docs.groupBy("doc_id").agg(F.max(F.length("text")).alias("n_chars"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = ids.repartitionByRange(parts, "doc_id").withColumn("part", F.spark_partition_id()).checkpoint()
    own = F.struct("doc_id", "n_chars")
    ends = ids.groupBy("part").agg(F.max_by(own, "doc_id").alias("end"))
    line = Window.partitionBy(F.lit(0)).orderBy("part")
    whole = line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = ends.select("part", F.coalesce(F.lag("end").over(line), F.last("end").over(whole)).alias("end"))
    within = ids.withColumn("before", F.lag(own).over(Window.partitionBy("part").orderBy("doc_id")))
    return within.join(ends, "part").select("doc_id", "n_chars", F.coalesce("before", "end").alias("before"))


def edited_fingerprints(docs: DataFrame, radius: int = 3) -> DataFrame:
    """Fingerprint each text and an edited form of it, and compare the two.

    The edited text has its last quarter (rounded down, in code points)
    replaced by as many leading code points of the next document, or by all of
    it if it is shorter. ``near_edited`` and ``near_next`` compare the
    fingerprint with that of the edited text and of the next document;
    ``n_near`` counts the other distinct fingerprints within ``radius`` bits.
    Null texts count as empty. Rows without a ``doc_id`` have no place in the
    order and are left out; rows that repeat a ``doc_id`` are taken as one
    document with the smallest text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    order = predecessors(texts).checkpoint()
    heads = (texts.join(order, "doc_id").select(
        F.col("before.doc_id").alias("doc_id"), F.expr("left(text, CAST(before.n_chars DIV 4 AS INT))").alias("head"))
        .groupBy("doc_id").agg(F.min("head").alias("head")))
    both = texts.join(heads, "doc_id").select(
        "doc_id", "text", F.expr("concat(left(text, length(text) - CAST(length(text) DIV 4 AS INT)), head)").alias("edited"))
    about = both.groupBy("doc_id").agg(F.min(F.length("text")).cast("long").alias("n_chars"),
                                       F.min(F.sha2("edited", 256)).alias("edited_sha256"))
    kinds = both.select("doc_id", F.posexplode(F.array("text", "edited")).alias("kind", "text"))
    prints = fingerprint_texts(kinds, ["doc_id", "kind"]).groupBy("doc_id").agg(
        F.max(F.when(F.col("kind") == 0, F.col("fingerprint"))).alias("own"),
        F.max(F.when(F.col("kind") == 1, F.col("fingerprint"))).alias("edited"))
    found = about.join(prints, "doc_id").join(order.select("doc_id", "before"), "doc_id").checkpoint()
    following = found.select(F.col("before.doc_id").alias("doc_id"), F.col("own").alias("next"))
    counts = neighbour_counts(found.select(F.col("own").alias("fingerprint")), radius)
    digits = lambda c: F.lpad(F.lower(F.hex(c)), 16, "0")
    return (found.join(following, "doc_id").join(counts.withColumnRenamed("fingerprint", "own"), "own", "left").select(
        "doc_id", "n_chars", "edited_sha256", digits("own").alias("fingerprint"), digits("edited").alias("edited_fingerprint"),
        likeness("own", "edited").alias("near_edited"), likeness("own", "next").alias("near_next"),
        F.coalesce("n_near", F.lit(0)).alias("n_near")))
