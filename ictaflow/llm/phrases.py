"""Phrases whose words occur together more often than apart.

Frequent phrases are mined from a sample of the documents first. One pass over
all documents then counts, exactly, every phrase found there and its negative
border: the phrases that are not in the sample's set although everything inside
them is. Border phrases that turn out frequent are failures of the sample. Longer
phrases that hold one were not counted, so another pass counts all of those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ictaflow.llm.byte_bpe import limit_batches
from ictaflow.llm.steps import saved

BREAK = b"."
#: A-Z become a-z by ``lower``; here every break becomes BREAK, a tab a blank.
CHARACTERS = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", BREAK * 9 + b" ")
TABLE_BITS = 26  # a table of known phrases takes 8 MB whatever their number
SHARES = 8  # phrases are written out and counted in so many shares, dealt by hash, to hold few texts at once
GROUPS = 2048  # groups in which the phrases of a language are added up
SAMPLE_GROUPS = 256


def extend(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases that are one word longer."""
    mixed = (hashes ^ words) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(31))


def hash_each(texts: list[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(t) for t in texts), np.uint64, len(texts))


class KnownPhrases:
    """A set of phrases as a bit table of fixed size.

    It may take a phrase for known that is not, which only makes more phrases
    counted; a table that is too full slows the work and changes no result.
    """

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @staticmethod
    def places(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        mask = np.uint64(size - 1)
        return hashes & mask, (hashes >> np.uint64(32)) & mask

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for place in self.places(hashes, 64 * len(self.bits)):
            found &= (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
        return found

    @classmethod
    def of(cls, phrases: DataFrame, table_bits: int) -> "KnownPhrases":
        """Set the bits of all ``phrases`` (lang, phrase) on executors; only the
        table's words, at most ``2 ** table_bits / 64``, come to the driver."""
        @F.arrow_udf("array<long>")
        def places(langs: pa.Array, texts: pa.Array) -> pa.Array:
            pairs = np.stack(cls.places(phrase_hashes(langs.to_pylist(), texts.to_pylist()), 1 << table_bits), axis=1)
            return pa.ListArray.from_arrays(np.arange(0, 2 * len(pairs) + 1, 2, dtype=np.int32), pairs.astype(np.int64).ravel())
        place = F.explode(places("lang", "phrase")).alias("place")
        words = (phrases.select(place).groupBy(F.shiftright("place", 6).alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, CAST(place & 63 AS INT))")).alias("bits")).toArrow())
        bits = np.zeros((1 << table_bits) // 64, np.uint64)
        bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
        return cls(bits)

    def __or__(self, other: "KnownPhrases") -> "KnownPhrases":
        return KnownPhrases(self.bits | other.bits)


def phrase_hashes(langs: list[str], phrases: list[str]) -> np.ndarray:
    """Hashes of whole phrases, as ``count_text`` makes them word by word."""
    hashes, words = hash_each(langs), [p.split(" ") for p in phrases]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    for k in range(int(sizes.max(initial=0))):
        hashes = np.where(sizes > k, extend(hashes, hash_each([w[k] if len(w) > k else "" for w in words])), hashes)
    return hashes


def count_text(lang: str, texts: list[str], known: KnownPhrases, failed: KnownPhrases | None,
               longest: int) -> Iterator[tuple[pa.Array, tuple[np.ndarray, np.ndarray]]]:
    """Phrases of some texts in one language, with their counts and hashes.

    Without ``failed``, a phrase counts if it is one word, or if the phrases without
    its first and without its last word are both known; the empty phrase stands
    for the number of words. With ``failed``, only phrases count that hold a failed
    one and did not count without.
    """
    data = BREAK.join([t.encode("utf-8", "surrogatepass") for t in texts]).lower().translate(CHARACTERS)
    words = pa.array(data.replace(BREAK, b" . ").split(), pa.binary()).dictionary_encode()
    names, codes = words.dictionary.cast(pa.string()), words.indices.to_numpy()
    real = codes != names.index(BREAK.decode()).as_py()
    each_hash = hash_each(names.to_pylist())
    if failed is None:
        counts = np.bincount(codes[real], minlength=len(names))
        place = np.flatnonzero(counts)
        yield names.take(pa.array(place)), (counts[place], each_hash[place])
        yield pa.array([""]), (np.array([real.sum()]), np.zeros(1, np.uint64))
    # the phrases of k words that begin at starts, their hashes, whether they were counted and whether they hold a failed one
    starts = np.flatnonzero(real)
    hashes = extend(hash_each([lang]), each_hash[codes[starts]])
    counted, holds = np.ones(len(starts), bool), np.zeros(len(starts), bool)
    for k in range(2, longest + 1):
        counted &= known.holds(hashes)
        if failed:
            holds |= failed.holds(hashes)
        # two phrases of k - 1 words that begin next to each other make one of k words
        both = np.diff(starts) == 1
        counted, holds = counted[:-1] & counted[1:], holds[:-1] | holds[1:]
        place = np.flatnonzero(both if failed else both & counted)
        starts, counted, holds = starts[:-1][place], counted[place], holds[place]
        hashes = extend(hashes[place], each_hash[codes[starts + k - 1]])
        chosen = holds & ~counted if failed else np.ones(len(starts), bool)
        share = hashes & np.uint64(SHARES - 1)
        for number in range(SHARES):
            place = np.flatnonzero(chosen & (share == number))
            of = starts[place]
            found = pc.binary_join_element_wise(*(names.take(pa.array(codes[of + i])) for i in range(k)), " ").dictionary_encode()
            numbers = found.indices.to_numpy()
            each = np.empty(len(found.dictionary), np.uint64)
            each[numbers] = hashes[place]
            yield found.dictionary, (np.bincount(numbers, minlength=len(each)), each)


def pack(lang: str, phrases: pa.Array, counts: np.ndarray, groups: np.ndarray) -> pa.RecordBatch:
    """One row for each group of phrases: the phrases, a line each, and their counts as 64-bit numbers."""
    order = np.argsort(groups, kind="stable")
    numbers, first = np.unique(groups[order], return_index=True)
    ends = np.append(first, len(order)).astype(np.int32)
    lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), phrases.take(pa.array(order))), "\n")
    amounts = pa.Array.from_buffers(pa.binary(), len(numbers), [None, pa.py_buffer(8 * ends), pa.py_buffer(counts[order].astype(np.int64))])
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(numbers), pa.string()), pa.array(numbers.astype(np.int64)), lines.cast(pa.binary()), amounts],
                                      names=["lang", "part", "phrases", "counts"])


def count_phrases(docs: DataFrame, known: KnownPhrases, failed: KnownPhrases | None, longest: int, least: int,
                  groups: int = GROUPS) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of the phrases that ``count_text`` counts and
    that occur ``least`` times or more.

    Most phrases are rare, and there are far more of them than words. So they do not
    move between tasks as rows of their own: each batch of texts gives one row for
    each of ``groups`` groups, and the counts of a group are added up in one place.
    """
    shared = docs.sparkSession.sparkContext.broadcast((known, failed))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                texts = batch.column("text").filter(pc.equal(langs.indices, code)).to_pylist()
                for phrases, (counts, hashes) in count_text(lang, texts, *shared.value, longest):
                    yield pack(lang, phrases, counts, hashes % np.uint64(groups))

    def add_up(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        phrases = pc.split_pattern(rows["phrases"].combine_chunks().cast(pa.string()), "\n").flatten()
        counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.int64)
        found = pa.table({"phrase": phrases, "n": counts}).group_by("phrase", use_threads=False).aggregate([("n", "sum")])
        found = found.filter(pc.greater_equal(found["n_sum"], least))
        return pa.table({"lang": pa.array([key[0].as_py()] * len(found), pa.string()), "phrase": found["phrase"], "n": found["n_sum"]})
    found = docs.mapInArrow(count, "lang string, part long, phrases binary, counts binary")
    return found.groupBy("lang", "part").applyInArrow(add_up, "lang string, phrase string, n long")


def unknown_phrases(found: DataFrame, known: KnownPhrases, longest: int) -> KnownPhrases:
    """The phrases in ``found`` that ``known`` lacks and that longer ones may hold."""
    shared = found.sparkSession.sparkContext.broadcast(known)

    @F.arrow_udf("boolean")
    def is_known(langs: pa.Array, phrases: pa.Array) -> pa.Array:
        return pa.array(shared.value.holds(phrase_hashes(langs.to_pylist(), phrases.to_pylist())))
    shorter = found.where((F.col("phrase") != "") & (F.size(F.split("phrase", " ")) < longest))
    return KnownPhrases.of(shorter.where(~is_known("lang", "phrase")), TABLE_BITS)


def mine_sample(docs: DataFrame, longest: int, least: int) -> KnownPhrases:
    """The phrases that occur ``least`` times or more, one word longer in each pass."""
    known = KnownPhrases(np.zeros((1 << TABLE_BITS) // 64, np.uint64))
    for k in range(1, longest):
        known |= unknown_phrases(count_phrases(docs, known, None, k, least, SAMPLE_GROUPS), known, longest)
    return known


def frequent_phrases(docs: DataFrame, longest: int = 4, least: int = 30, sample: int = 8) -> DataFrame:
    """``lang``, ``phrase`` and ``n``, its exact count over all ``docs``, of every phrase
    of up to ``longest`` words that occurs ``least`` times or more in a language.

    The empty phrase has the number of words of the language (if that is at least
    ``least``). One document in ``sample``, picked by a hash of its text, proposes
    phrases; the threshold there is half of its share, at least 2. The sample
    steers how much is counted in which pass, never the result. Null texts have no words,
    a null ``lang`` is ``und``; other columns are ignored.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    part = texts.where(F.pmod(F.xxhash64("text"), F.lit(sample)) == 0)
    known = mine_sample(part, longest, max(2, least // sample // 2))
    found = saved(count_phrases(texts, known, None, longest, least))
    failed = unknown_phrases(found, known, longest)
    # a frequent phrase that was not counted holds a frequent one that was, but is not known
    return found.union(saved(count_phrases(texts, known, failed, longest, least))) if failed.bits.any() else found


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, top: int | None = 2000) -> DataFrame:
    """Phrases of 2 to ``longest`` words by how firmly they hold together.

    ``a`` counts a phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all
    words of the language. ``score`` is ``2000000 * a / (l + r)`` rounded down, so a
    phrase whose parts occur nowhere else has a million. A phrase goes if a longer
    one that holds it has 80 % of its count. Returns the first ``top`` phrases of
    each language by score, count and bytes (all for None), ``rank`` from 1.
    See ``frequent_phrases`` for odd rows; an empty table gives no rows.
    """
    counts = frequent_phrases(docs, longest, least)
    words = counts.where("phrase <> ''").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    words = words.withColumn("size", F.size("words")).where("size > 1")

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")
    cut = words.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cut = cut.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"),
                     part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest"))
    known = counts.select("lang", "phrase", "n")
    cut = (cut.join(known.toDF("lang", "first", "l"), ["lang", "first"]).join(known.toDF("lang", "rest", "r"), ["lang", "rest"]))
    total = F.col("l").cast("decimal(20,0)") + F.col("r")
    score = F.expr("2000000 * CAST(a AS DECIMAL(20,0))")
    weakest = F.min(F.struct(((score - score % total) / total).cast("long").alias("score"), "cut", "l", "r"))
    scored = cut.groupBy("lang", "phrase", "a").agg(weakest.alias("weakest")).select("lang", "phrase", "a", "weakest.*")

    inside = words.where("size > 2").select("lang", "a", "words", "size", F.explode(F.expr("sequence(2, size - 1)")).alias("length"))
    inside = inside.select("lang", "a", "words", "length", F.explode(F.expr("sequence(1, size - length + 1)")).alias("start"))
    covered = inside.groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(covered, ["lang", "phrase"], "left").where(
        F.expr("longer IS NULL OR 100 * CAST(longer AS DECIMAL(20,0)) < 80 * CAST(a AS DECIMAL(20,0))"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order))
    ranked = ranked if top is None else ranked.where(F.col("rank") <= top)
    total = F.broadcast(counts.where("phrase = ''").select("lang", F.col("n")))
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
