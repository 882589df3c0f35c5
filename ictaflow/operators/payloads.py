"""Payload conversions of the chunk table: bytes <-> float64 arrays, byte
tokens and payload checks.

The conversions are Arrow-native scalar UDFs (whole Arrow arrays in and out,
see :mod:`ictaflow.functions.codecs`); everything around them is built-in
column expressions.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ictaflow.functions import codecs


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _unpack(data: pa.Array) -> pa.Array:
    return codecs.decode_float64(data)


@F.arrow_udf(T.BinaryType())
def _pack(values: pa.Array) -> pa.Array:
    return codecs.encode_float64(values)


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _tokens(data: pa.Array) -> pa.Array:
    return codecs.decode_bytes(data)


def unpack_values(data: Column) -> Column:
    """binary -> array<double>; null for null data or a bad length."""
    return _unpack(data)


def pack_values(values: Column) -> Column:
    """array<double> -> binary of little-endian float64, bit for bit."""
    return _pack(values)


def unpack_payloads(chunks: DataFrame) -> DataFrame:
    return chunks.select("id", unpack_values(F.col("data")).alias("values"))


def bad_payload_lengths(chunks: DataFrame) -> DataFrame:
    """Payloads whose length is not a multiple of 8 (reported, not decoded)."""
    return (chunks.where(F.col("data").isNotNull() & (F.octet_length("data") % 8 != 0))
            .select("id", F.octet_length("data").alias("n_bytes")))


def pack_payloads(unpacked: DataFrame) -> DataFrame:
    return unpacked.select("id", pack_values(F.col("values")).alias("data"))


def byte_tokens(chunks: DataFrame) -> DataFrame:
    return (chunks.where(F.col("data").isNotNull())
            .select("id", "seizure_state", "data_type", _tokens(F.col("data")).alias("tokens")))


def payload_status(data: Column) -> Column:
    """null_data, bad_length (not a positive multiple of 8), non_finite or ok."""
    n = F.octet_length(data)
    values = unpack_values(data)
    non_finite = F.exists(values, lambda v: F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
    return (F.when(data.isNull(), F.lit("null_data"))
            .when((n == 0) | (n % 8 != 0), F.lit("bad_length"))
            .when(non_finite, F.lit("non_finite"))
            .otherwise(F.lit("ok")))


def legacy_payload_check(chunks: DataFrame) -> DataFrame:
    st = payload_status(F.col("data"))
    return (chunks.select("id", F.octet_length("data").cast("int").alias("n_bytes"),
                          st.alias("status"))
            .select("id", "n_bytes",
                    F.when(F.col("status") == "ok", (F.col("n_bytes") / 8).cast("int"))
                    .alias("n_values"), "status"))
