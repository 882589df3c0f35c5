"""Mixing of document sources to target weights by a low-discrepancy schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ictaflow.llm.columns import free_name
from ictaflow.llm.scans import scan_before
from ictaflow.session import ensure_checkpoint_dir

GOLDEN = 0.6180339887498949  # multiples of the golden ratio spread evenly over 0 to 1
BINS = 4096  # equal ranges of 0 to 1 by which points find their source
SOURCE = ["named", "name"]  # a null source is an unnamed one


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, source and ``size`` in words of every document. Rows that
    repeat a ``doc_id`` are one document with the largest source and size."""
    words = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    return (docs.select("doc_id", F.struct(F.col("source").isNotNull().alias("named"),
                                           F.coalesce(F.col("source").cast("string"), F.lit("")).alias("name"),
                                           words.cast("long").alias("size")).alias("_d"))
            .groupBy("doc_id").agg(F.max("_d").alias("_d")).select("doc_id", "_d.*"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], total: float, most: float) -> DataFrame:
    """Words each source gives: ``total`` times all words, shared by weight, but
    at most ``most`` times a source's own size, the excess going to the others.

    ``weights`` repeat over the sources in code-point order, null last. The
    share per unit of weight is found without iterating: with sources in the
    order in which they reach their cap, it is the largest of what is left
    over the weights that are left. One row per source is ordered in one task.
    """
    sources = sizes.groupBy(*SOURCE).agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc("named"), "name")) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights))
    capped = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    everything = Window.partitionBy(F.lit(0))
    by_cap = everything.orderBy(F.col("cap") / F.col("weight"), *SOURCE)
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * F.lit(total) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    return (capped.withColumn("_level", left / weights_left).withColumn("_level", F.max("_level").over(everything))
            .select(*SOURCE, "source_size", F.least("cap", F.col("_level") * F.col("weight")).alias("target")))


def schedule(sources: DataFrame, most: float) -> DataFrame:
    """The order in which the mix takes blocks of words from the sources.

    ``sources`` has ``target``, ``block_words`` and ``n_blocks``. Slot t takes the
    source in whose range of cumulated slot shares the fraction of t times the
    golden ratio falls. A source's slots are ranked and go through its blocks
    in turn, again from the first when all are used, ``most`` times at most.
    Returns ``slot``, the source and ``block``.
    """
    wanted = sources.where("target > 0").withColumn("slots", F.col("target") / F.col("block_words"))
    slots = wanted.agg(F.sum("slots")).first()[0] or 0.0
    line = Window.partitionBy(F.lit(0)).orderBy(*SOURCE)
    before = F.coalesce(F.sum("slots").over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ranges = (wanted.withColumn("low", before / F.lit(slots or 1.0))
              .withColumn("high", F.coalesce(F.lead("low").over(line), F.lit(1.0)))
              .withColumn("bin", F.explode(F.sequence(F.floor(F.col("low") * BINS), F.least(
                  F.floor(F.col("high") * BINS), F.lit(BINS - 1).cast("long"))))))
    points = (sources.sparkSession.range(round(slots)).withColumnRenamed("id", "slot")
              .withColumn("point", (F.col("slot") * F.lit(GOLDEN)) % 1.0).withColumn("bin", F.floor(F.col("point") * BINS)))
    taken = points.join(ranges, "bin").where("low <= point AND point < high").select(
        "slot", *SOURCE, "n_blocks", F.lit(1).cast("long").alias("one"))
    ranked = scan_before(taken, SOURCE, F.floor(F.col("slot") / (1 << 20)), ["slot"], {"rank": "one"})
    return ranked.where(F.col("rank") < F.lit(float(most)) * F.col("n_blocks")).select(
        "slot", *SOURCE, (F.col("rank") % F.col("n_blocks")).alias("block"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), total: float = 1.5, most: float = 2.0,
                block_words: int = 128, seed: int = 7) -> DataFrame:
    """How much of every document a mix of all sources takes.

    A source's documents, shuffled by a seeded hash, are laid end to end and
    cut into blocks of ``block_words`` words (fewer in sources under 256 such
    blocks); ``schedule`` picks the blocks. Returns per ``doc_id``: ``size``,
    ``source_size``, the source's ``target``, ``taken`` (words in the mix,
    repeats counted) and ``copies`` (how often the block with its first word is
    taken: the copies in a mix of whole documents). Documents without words
    are never taken. The same input and seed give the same mix.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = word_counts(docs).checkpoint()
    length = F.greatest(F.lit(1).cast("long"), F.least(F.lit(block_words).cast("long"), F.floor(F.col("source_size") / 256)))
    sources = (source_targets(sizes, weights, total, most).withColumn("block_words", length)
               .withColumn("n_blocks", F.ceil(F.col("source_size") / F.col("block_words"))).checkpoint())
    visits = schedule(sources, most).groupBy(*SOURCE, "block").agg(F.count("*").alias("visits"))
    shuffled = sizes.where("size > 0").withColumn("order", F.xxhash64("doc_id", F.lit(seed)))
    placed = scan_before(shuffled, SOURCE, F.shiftrightunsigned("order", 52), ["order", "doc_id"], {"start": "size"})
    long_, end = F.col("block_words"), F.col("start") + F.col("size")
    pieces = (placed.join(sources, SOURCE)
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / long_), F.floor((end - 1) / long_))))
              .select("doc_id", *SOURCE, "block", (F.col("start") >= F.col("block") * long_).alias("opens"),
                      (F.least(end, (F.col("block") + 1) * long_) - F.greatest("start", F.col("block") * long_)).alias("words")))
    taken = pieces.join(visits, [*SOURCE, "block"]).groupBy("doc_id").agg(
        F.sum(F.col("words") * F.col("visits")).alias("taken"), F.max(F.when(F.col("opens"), F.col("visits"))).alias("copies"))
    none = F.lit(0).cast("long")
    return sizes.join(sources, SOURCE).join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", none).alias("taken"),
        F.coalesce("copies", none).alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as its ``copies`` in ``mix_sources``,
    with the columns of ``docs``. Rows without a ``doc_id`` are known by a hash of
    source and text, so equal ones count as rows that repeat a ``doc_id``."""
    unnamed = F.when(F.col("doc_id").isNull(), F.xxhash64("source", "text"))
    key, copies, copy = (free_name(docs, name) for name in ("_key", "_copies", "_copy"))
    keyed = docs.withColumn(key, F.struct("doc_id", unnamed.alias("hash")))
    taken = (mix_sources(keyed.select(F.col(key).alias("doc_id"), "source", "text"), **options).where("copies > 0")
             .select(F.col("doc_id").alias(key), F.col("copies").alias(copies)))
    return (keyed.join(taken, key).withColumn(copy, F.explode(F.sequence(F.lit(1).cast("long"), F.col(copies))))
            .select(*docs.columns))
