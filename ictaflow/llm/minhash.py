"""Near-duplicate documents by MinHash with bands, checked on full shingle sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ictaflow.functions.joins import broadcast_if_small
from ictaflow.llm.byte_bpe import limit_batches
from ictaflow.llm.skew import look_up, spread_join
from ictaflow.llm.stars import star_components
from ictaflow.llm.steps import saved

BANDS, ROWS = 42, 6  # two sets of similarity 0.8 share no band with a chance of 3 in a million
HASHES = 256         # universal hash functions: 252 for the bands, all for the signature's bits
SLICE = 512          # shingles hashed at once
WORDS = 500_000      # word hashes that a task remembers

DRAW = np.random.default_rng(20)
#: x -> a * x + b (mod 2 ** 64), of which the upper half counts; x has 32 bits
FACTORS = DRAW.integers(0, 2 ** 64, (HASHES, 1), np.uint64) | np.uint64(1)
OFFSETS = DRAW.integers(0, 2 ** 64, (HASHES, 1), np.uint64)


class WordHashes(dict):
    """64-bit hashes of words, computed once each."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def shingle_set(text: str | None, size: int, words: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words of a text.

    Words are runs without ASCII white space, A-Z lower-cased. Fewer words make
    one shorter run, a text without words an empty set.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    runs = max(len(hashes) - size + 1, min(len(hashes), 1))
    total = np.zeros(runs, np.uint64)
    for k in range(min(size, len(hashes))):
        total = (total + hashes[k:k + runs]) * np.uint64(0xD6E8FEB86659FD93)
        total ^= total >> np.uint64(32)
    return np.unique(total)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash function over a set."""
    low, upper = np.full(HASHES, 2 ** 64 - 1, np.uint64), shingles >> np.uint64(32)
    for i in range(0, len(upper), SLICE):
        np.minimum(low, (FACTORS * upper[i:i + SLICE] + OFFSETS).min(axis=1), out=low)
    return low >> np.uint64(32)


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the set, ``bands`` (a hash of each band of the
    signature) and ``bits`` (one bit of each minimum, 64 to a long) of every row."""
    @F.arrow_udf("struct<n_shingles: long, digest: binary, bands: array<long>, bits: array<long>>")
    def of(texts: pa.Array) -> pa.Array:
        words, sizes, digests = WordHashes(), [], []
        minima = np.zeros((len(texts), HASHES), np.uint64)
        for row, text in enumerate(texts):
            found = shingle_set(text.as_py(), size, words)
            sizes.append(len(found))
            digests.append(xxhash.xxh3_128_digest(found))
            minima[row] = signature(found)
        bands = np.zeros((len(texts), BANDS), np.uint64)
        for row in range(ROWS):
            bands = (bands + minima[:, row:BANDS * ROWS:ROWS]) * np.uint64(0x9E3779B97F4A7C15)
            bands ^= bands >> np.uint64(32)
        bands += np.arange(BANDS, dtype=np.uint64)  # equal minima in two bands are no match
        bits = np.packbits((minima & np.uint64(1)).astype(bool), axis=1)
        return pa.StructArray.from_arrays([
            pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists(bands), lists(bits.view(np.uint64))],
            ["n_shingles", "digest", "bands", "bits"])
    return docs.select("doc_id", of(F.col("text").cast("string")).alias("s")).select("doc_id", "s.*")


def lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists of longs."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(ends, np.ascontiguousarray(rows).view(np.int64).ravel())


def differing(a: str, b: str) -> Column:
    """Number of differing bits of two signatures."""
    return sum(F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(HASHES // 64))


def most_differing(similarity: float) -> float:
    """Bits by which the signatures of sets of some similarity may differ.

    A bit agrees with a chance of (1 + s) / 2; more than 4.5 standard deviations
    below that have a chance of 3 in a million.
    """
    share = (1 + similarity) / 2
    return HASHES * (1 - share) + 4.5 * (HASHES * share * (1 - share)) ** 0.5


def shingle_sets(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """``node`` and its full ``set`` of shingles for the documents in ``nodes``."""
    @F.arrow_udf("array<long>")
    def of(texts: pa.Array) -> pa.Array:
        words = WordHashes()
        return pa.array([shingle_set(t.as_py(), size, words).view(np.int64) for t in texts], pa.list_(pa.int64()))
    wanted = broadcast_if_small(nodes.select(F.col("node").alias("doc_id")))
    found = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(wanted, "doc_id", "left_semi")
    return saved(found.select(F.col("doc_id").alias("node"), of("text").alias("set")))


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with the number of shingles ``shared`` by their full sets and in ``both`` together."""
    for end in ("a", "b"):
        pairs = look_up(pairs, sets.toDF(end, f"set_{end}"), end)
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.select("a", "b", shared.alias("shared"), (F.size("set_a") + F.size("set_b") - shared).alias("both"))


def common_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``node``, ``size`` of its set and ``common``, how many of its shingles another set has,
    for the sets that can have the similarity to another one. Where rows repeat a node with
    other texts, nothing is taken to be its own."""
    single = sets.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n = 1")
    alone = (sets.select("node", F.explode("set").alias("shingle")).groupBy("shingle")
             .agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("n")).where("n = 1").groupBy("node").agg(F.count(F.lit(1)).alias("own")).join(single, "node", "left_semi"))
    counts = sets.select("node", F.size("set").alias("size")).join(alone, "node", "left")
    counts = counts.select("node", "size", (F.col("size") - F.coalesce("own", F.lit(0))).cast("int").alias("common"))
    return saved(counts.where(100 * F.col("common") >= percent * F.col("size")).distinct())


def merged(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` and one ``place`` for all ``nodes`` that ``links`` connect; without a ``place``, each is its own."""
    if "place" not in nodes.columns:
        nodes = nodes.withColumn("place", F.col("node"))
    for end in ("a", "b"):
        links = links.join(nodes.select(F.col("node").alias(end), "place"), end).withColumn(end, F.col("place")).drop("place")
    lower = star_components(links).toDF("place", "lower")
    return saved(nodes.join(lower, "place", "left").select("node", F.coalesce("lower", "place").alias("place")))


def mixed_buckets(rows: DataFrame) -> DataFrame:
    """``band``, the ``main`` place and the size ``n`` of buckets with nodes of several places."""
    places = rows.groupBy("band", "place").agg(F.count(F.lit(1)).alias("n"))
    found = places.groupBy("band").agg(F.max_by("place", "n").alias("main"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("places"))
    return saved(found.where("places > 1").drop("places"))


def bucket_pairs(rows: DataFrame, apart: DataFrame, possible: Column) -> DataFrame:
    """The ``possible`` pairs of a node in ``rows`` and one in ``apart`` that lie in different places.

    Similar nodes share many buckets. Each pair is made once, in the lowest of the
    ``bands`` that both have.
    """
    met = spread_join(rows, apart, "band").where(F.expr("place <> place_b AND (place = main OR node < node_b)") & possible)
    return met.where("band = array_min(array_intersect(bands, bands_b))")


def grouped_nodes(nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``node`` and ``place``, the smallest node that it can reach, for all ``nodes`` (node,
    bands, bits) that can have a link.

    Nodes that agree in a band form a bucket, named after the one with the fewest
    shingles of its own, often the original of edited copies. First every node is
    checked on the full sets with two of its buckets' originals: the most similar
    one and the one with the fewest own shingles, its pivot. That joins large groups
    at the cost of two pairs for each node. Only nodes that then still lie in other
    groups than most of their bucket are compared with all of it, unless counts rule
    a link out: two sets share at most what each shares with the pivot, and
    besides that what each shares with any other set.
    """
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = saved(banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    members = saved(spread_join(banded, shared, "band"))
    sets = shingle_sets(docs, members.select("node").distinct(), size)
    nodes = saved(nodes.join(common_shingles(sets, percent), "node").select("node", "bits", "size", "common"))
    rows = saved(members.join(nodes, "node"))

    def possible(most: Column) -> Column:
        enough = 100 * most >= percent * (F.col("size") + F.col("size_b") - most)
        return enough & (differing("bits", "bits_b") <= most_differing(percent / 100))

    own = F.struct((F.col("size") - F.col("common")).alias("own"), F.xxhash64("node").alias("hash"), "node")
    other = [F.col(c).alias(f"{c}_b") for c in nodes.columns]
    drawn = rows.groupBy("band").agg(F.min_by(F.struct(*other, own.alias("own")), own).alias("drawn"), F.count(F.lit(1)).alias("n"))
    met = spread_join(rows, saved(drawn.select("band", "n", "drawn.*")), "band").where(possible(F.least("common", "common_b")))
    apart = F.when(F.col("node") != F.col("node_b"), F.struct(differing("bits", "bits_b").alias("bits"), F.col("node_b").alias("node")))
    chosen = saved(met.groupBy("node").agg(F.min("own").getField("node").alias("pivot"), F.min(apart).getField("node").alias("nearest")))
    pairs = chosen.select(F.col("node").alias("a"), F.explode(F.array_distinct(F.array("pivot", "nearest"))).alias("b")).where("a <> b")
    found = saved(compared(saved(pairs), sets))
    with_pivot = chosen.join(found.select(F.col("a").alias("node"), F.col("b").alias("pivot"), "shared"), ["node", "pivot"], "left")
    nodes = merged(nodes, found.where(100 * F.col("shared") >= percent * F.col("both")).select("a", "b"))
    nodes = saved(nodes.join(with_pivot.select("node", "pivot", "shared"), "node", "left"))

    rows = saved(rows.join(nodes, "node").withColumn("shared", F.coalesce("shared", "common")))
    mixed = mixed_buckets(rows)
    rows = saved(spread_join(rows, mixed, "band"))
    rows = saved(rows.join(rows.groupBy("node").agg(F.collect_set("band").alias("bands")), "node"))
    other = [F.col(c).alias(f"{c}_b") for c in ("node", "bits", "size", "common", "place", "pivot", "shared", "bands")]
    apart = saved(rows.where("place <> main").select("band", *other).join(mixed.select("band", "n"), "band"))
    beside = F.least(F.col("common") - F.col("shared"), F.col("common_b") - F.col("shared_b"))
    most = F.when(F.col("pivot") == F.col("pivot_b"), F.least("shared", "shared_b") + beside).otherwise(F.least("common", "common_b"))
    pairs = saved(bucket_pairs(rows, apart, possible(most)).select(F.col("node").alias("a"), F.col("node_b").alias("b")).distinct())
    links = saved(compared(pairs, sets).where(100 * F.col("shared") >= percent * F.col("both")).select("a", "b"))
    return merged(nodes, links)


def minhash_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by ``percent`` or more common shingles of ``size`` words.

    The share is that of the shingles of both sets together. Returns one row per
    input row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest ``doc_id`` reachable)
    and ``kept``, true for the document that names its group. Documents with equal
    sets are compared once, by the smallest ``doc_id`` of them.

    Texts without words have empty sets and are linked with nothing. Rows without
    a ``doc_id`` only join documents with an equal set, and are kept where there are
    none. Rows that repeat a ``doc_id`` are grouped by their own texts. Other columns
    are ignored.
    """
    limit_batches(docs.sparkSession)
    rows = saved(sketches(docs, size))
    equal = saved(rows.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("bits").alias("bits"), F.count(F.lit(1)).alias("n")))
    groups = grouped_nodes(equal.where("node IS NOT NULL").select("node", "bands", "bits"), docs, size, percent)
    found = saved(equal.select("digest", "node", "n").join(groups.select("node", "place").distinct(), "node", "left")
                  .select("digest", "n", F.coalesce("place", "node").alias("component_id")))
    grouped = spread_join(rows.where("n_shingles > 0").select("doc_id", "n_shingles", "digest"), found, "digest")
    result = grouped.select("doc_id", "n_shingles", "component_id").union(
        rows.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))
    return result.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
