"""Byte-level BPE encoding and decoding by a file of ranked pieces."""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How texts are cut into words before merging; merges never cross a cut.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS = regex.compile(PATTERN)
MEMO_WORDS = 500_000  # encoded words a Python worker remembers
SHORT = 64  # bytes of a word up to which a scan beats a heap


def load_ranks(lines: list[str]) -> dict[bytes, int]:
    """Pieces and their ranks from lines of base64 piece, blank and rank."""
    return {base64.b64decode(piece): int(rank) for piece, rank in (x.split() for x in lines if x.strip())}


def merge_short(word: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Fold merges over the bytes of a word: always the pair of lowest rank, leftmost first."""
    none, rank = len(ranks), ranks.get
    cuts = list(range(len(word) + 1))
    pairs = [rank(word[i:i + 2], none) for i in range(len(word) - 1)]
    while pairs and (best := min(pairs)) < none:
        i = pairs.index(best)
        del pairs[i], cuts[i + 1]
        if i:
            pairs[i - 1] = rank(word[cuts[i - 1]:cuts[i + 1]], none)
        if i < len(pairs):
            pairs[i] = rank(word[cuts[i]:cuts[i + 2]], none)
    return [word[a:b] for a, b in zip(cuts, cuts[1:])]


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The same result as ``merge_short`` in time n log n, for long words."""
    n = len(word)
    parts: list[bytes | None] = [word[i:i + 1] for i in range(n)]
    right, left = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, 2) for i in range(n - 1) if (r := ranks.get(word[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, size = heapq.heappop(heap)
        j = right[i]
        if parts[i] is None or j >= n or len(parts[i]) + len(parts[j]) != size:
            continue  # a part of the pair has merged since
        parts[i], parts[j] = parts[i] + parts[j], None
        right[i] = right[j]
        if right[i] < n:
            left[right[i]] = i
        for a in (left[i], i):
            if a >= 0 and right[a] < n and (r := ranks.get(pair := parts[a] + parts[right[a]])) is not None:
                heapq.heappush(heap, (r, a, len(pair)))
    return [p for p in parts if p is not None]


class Encoder:
    """Encodes texts and remembers the ids, as bytes of 32-bit integers, of words.

    A blank starts a new word unless white space follows it, so texts are first
    cut at blanks. Most parts are one word, or a word and a punctuation mark;
    only the others need the full pattern.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.after_blank: dict[str, bytes] = {}  # words that begin with a blank, without it
        self.others: dict[str, bytes] = {}

    def word(self, word: str) -> bytes:
        """Ids of one match of PATTERN."""
        memo, key = (self.after_blank, word[1:]) if word[0] == " " and len(word) > 1 else (self.others, word)
        if (ids := memo.get(key)) is None:
            data = word.encode()
            parts = [data] if data in self.ranks else (merge_short if len(data) <= SHORT else merge_long)(data, self.ranks)
            if len(memo) >= MEMO_WORDS:
                memo.clear()
            memo[key] = ids = array("i", map(self.ranks.__getitem__, parts)).tobytes()
        return ids

    def part(self, part: str) -> bytes:
        """Ids of a blank and what follows it up to the next one."""
        if not part or part[0].isspace():
            raise ValueError("white space after a blank")
        if part.isalpha():
            return self.word(" " + part)
        if part[-1] in ".,;:!?" and part[:-1].isalpha():
            return self.word(" " + part[:-1]) + self.word(part[-1])
        return b"".join(map(self.word, WORDS.findall(" " + part)))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        first, *rest = text.split(" ")
        known = self.after_blank.get
        try:
            found = [*map(self.word, WORDS.findall(first)), *[known(part) or self.part(part) for part in rest]]
        except ValueError:
            found = map(self.word, WORDS.findall(text))
        return np.frombuffer(b"".join(found), np.int32)


def limit_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of at most 4 MB from now on in this
    session: ids take several times the memory of their text."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def read_encoder(df: DataFrame, path: str):
    """Broadcast an encoder for the ranks at ``path``; a vocabulary has a fixed
    size. Each Python worker keeps its copy, and with it the words it has
    encoded, from task to task."""
    with open(path, encoding="ascii") as lines:
        return df.sparkSession.sparkContext.broadcast(Encoder(load_ranks(lines.readlines())))


def encode(df: DataFrame, path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of a text column, without special tokens. Null and
    empty texts give no ids. A column named like ``ids`` is replaced."""
    shared = read_encoder(df, path)
    limit_batches(df.sparkSession)

    @F.pandas_udf("array<int>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(shared.value.encode, na_action=None)
    # without the mark the optimizer may run the function again for each use of the ids
    return df.withColumn(ids, of.asNondeterministic()(F.coalesce(F.col(text).cast("string"), F.lit(""))))


def decode(df: DataFrame, path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that token ids stand for, their pieces joined. Null ids give
    no bytes; an id outside the vocabulary is an error."""
    shared = read_encoder(df, path)

    @F.pandas_udf("binary")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = {rank: piece for piece, rank in shared.value.ranks.items()}
        for batch in batches:
            yield batch.map(lambda x: b"" if x is None else b"".join(map(pieces.__getitem__, x.tolist())), na_action=None)
    return df.withColumn(decoded, of.asNondeterministic()(F.col(ids)))
