"""Parsing of recording header texts (``key=value`` per line).

A header is parsed inside one row with array functions: the text is split
into lines, each line into a (position, key, value) struct, and each field is
the last value of its key. No shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ictaflow.functions.parsing import (parse_decimal, parse_digits,
                                        parse_name_list, parse_timestamp,
                                        strip_ws)
from ictaflow.functions.paths import LIST_PATIENT_RE, recording_id_of

_KV_RE = r"(?s)^([^=]*)=(.*)$"

# Integer header fields and their Spark types.
INTEGER_FIELDS = {
    "num_samples": "bigint",
    "sample_freq": "int",
    "num_channels": "int",
    "adm_id": "int",
    "rec_id": "bigint",
    "duration_in_sec": "int",
    "sample_bytes": "int",
}

DEFAULT_SAMPLE_BYTES = 2


def header_entries(content: Column) -> Column:
    """array<struct<pos, key, value>> of the lines holding ``=``, keys and
    values trimmed of white space (CR included)."""
    lines = F.split(content, "\n")
    entries = F.transform(lines, lambda line, i: F.struct(
        i.alias("pos"),
        line.contains("=").alias("has_eq"),
        strip_ws(F.regexp_extract(line, _KV_RE, 1)).alias("key"),
        strip_ws(F.regexp_extract(line, _KV_RE, 2)).alias("value")))
    return F.filter(entries, lambda e: e["has_eq"])


def _last_value(entries: Column, key: str) -> Column:
    vals = F.transform(F.filter(entries, lambda e: e["key"] == F.lit(key)),
                       lambda e: e["value"])
    return F.try_element_at(vals, F.lit(-1))


def read_headers(head_texts: DataFrame) -> DataFrame:
    """One typed row per header text; a value that fails its form is null.

    Blank lines, lines without ``=``, ``#`` keys, unknown keys and ``pat_id``
    are ignored; for a repeated key the last line wins; ``sample_bytes`` is 2
    when absent. Keeps ``path`` for joins with the listing.
    """
    kv = head_texts.select("path", header_entries(F.col("content")).alias("kv"))
    cols = [F.col("path"), recording_id_of(F.col("path")).alias("recording_id"),
            parse_timestamp(_last_value(F.col("kv"), "start_ts")).alias("start_ts")]
    for name in ("num_samples", "sample_freq"):
        cols.append(parse_digits(_last_value(F.col("kv"), name),
                                 INTEGER_FIELDS[name]).alias(name))
    cols.append(parse_decimal(_last_value(F.col("kv"), "conversion_factor"))
                .alias("conversion_factor"))
    cols.append(parse_digits(_last_value(F.col("kv"), "num_channels"), "int")
                .alias("num_channels"))
    cols.append(parse_name_list(_last_value(F.col("kv"), "elec_names"))
                .alias("elec_names"))
    for name in ("adm_id", "rec_id", "duration_in_sec"):
        cols.append(parse_digits(_last_value(F.col("kv"), name),
                                 INTEGER_FIELDS[name]).alias(name))
    sb = _last_value(F.col("kv"), "sample_bytes")
    cols.append(F.when(sb.isNull(), F.lit(DEFAULT_SAMPLE_BYTES))
                .otherwise(parse_digits(sb, "int")).alias("sample_bytes"))
    return kv.select(*cols)


def header_field_conflicts(head_texts: DataFrame) -> DataFrame:
    """Headers whose ``pat_id`` differs from the folder, or that repeat a key
    with differing values. One row per (recording_id, kind, key_name)."""
    kv = head_texts.select(
        "path", recording_id_of(F.col("path")).alias("recording_id"),
        F.filter(header_entries(F.col("content")),
                 lambda e: ~e["key"].startswith("#")).alias("kv"))
    folder_n = F.regexp_extract(F.col("path"), LIST_PATIENT_RE, 1)
    pat = _last_value(F.col("kv"), "pat_id")
    mismatch = (kv.select("recording_id", pat.alias("pat"),
                          F.when(F.col("path").rlike(LIST_PATIENT_RE), folder_n).alias("folder_n"))
                .where(F.col("pat").isNotNull() & F.col("folder_n").isNotNull()
                       & (F.col("pat") != F.col("folder_n")))
                .select("recording_id", F.lit("pat_id_mismatch").alias("kind"),
                        F.lit("pat_id").alias("key_name"),
                        F.array("pat", "folder_n").alias("seen_values")))
    keys = F.array_distinct(F.transform(F.col("kv"), lambda e: e["key"]))
    per_key = F.transform(keys, lambda k: F.struct(
        k.alias("key_name"),
        F.transform(F.filter(F.col("kv"), lambda e: e["key"] == k),
                    lambda e: e["value"]).alias("seen_values")))
    repeated = (kv.select("recording_id", F.explode(per_key).alias("k"))
                .where(F.size(F.array_distinct(F.col("k.seen_values"))) > 1)
                .select("recording_id", F.lit("repeated_key").alias("kind"),
                        F.col("k.key_name").alias("key_name"),
                        F.col("k.seen_values").alias("seen_values")))
    return mismatch.unionByName(repeated)
