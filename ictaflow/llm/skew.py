"""Joins whose keys may hold any share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ictaflow.llm.columns import free_name
from ictaflow.llm.steps import saved

PARTS = 1000  # a key with more than one part in PARTS of all rows is shared out,
LEAST = 1000  # if it has more than LEAST rows


def spread_join(many: DataFrame, few: DataFrame, key: str, size: str = "n") -> DataFrame:
    """Inner join of ``many`` with ``few``, which has few rows per ``key`` and, in column
    ``size``, how many rows of ``many`` have that key. ``size`` is dropped.

    A row of ``few`` is copied once for every thousandth of all rows that its key
    holds, and the key's rows are dealt over the copies by a hash. At most PARTS
    keys are that frequent, so their list is broadcast. ``few`` is read several times.
    """
    total, most = few.agg(F.sum(size), F.max(size)).first()
    part = max((total or 0) / PARTS, LEAST)
    if (most or 0) <= part:
        return many.join(few.drop(size), key)
    copies, salt = free_name(many, "_copies"), free_name(many, "_salt")
    few = few.withColumn(copies, F.ceil(F.col(size) / part).cast("int"))
    hot = F.broadcast(few.where(F.col(copies) > 1).select(key, copies).distinct())
    dealt = many.join(hot, key, "left").withColumn(
        salt, F.pmod(F.xxhash64(*many.columns), F.coalesce(copies, F.lit(1))).cast("int")).drop(copies)
    copied = few.withColumn(salt, F.explode(F.sequence(F.lit(0), F.col(copies) - 1))).drop(copies, size)
    return dealt.join(copied, [key, salt]).drop(salt)


def look_up(many: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Inner join of ``many`` with ``facts``, whose rows have few rows per ``key``, however
    often ``many`` has it. ``many`` is read twice."""
    size = free_name(facts, "_size")
    wanted = saved(many.groupBy(key).agg(F.count(F.lit(1)).alias(size)).join(facts, key))
    return spread_join(many, wanted, key, size)
