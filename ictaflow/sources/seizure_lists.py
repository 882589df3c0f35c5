"""Parsing of seizure list lines into typed seizure rows and rejects.

A data line is ``onset offset onset_sample offset_sample`` with each timestamp
written as a date and a time token, separated by tabs or runs of spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ictaflow.functions.parsing import parse_signed, parse_timestamp, strip_ws
from ictaflow.functions.paths import list_patient_id

TOKENS_PER_LINE = 6


def _parsed_lines(lines: DataFrame) -> DataFrame:
    """Data lines (not blank, not comments) with their parsed fields and the
    first failing rule, or null when the line is valid."""
    t = strip_ws(F.col("line"))
    tok = F.col("tokens")

    def token(i: int):
        return F.try_element_at(tok, F.lit(i))

    parsed = (lines
              .withColumn("_text", t)
              .where((F.col("_text") != "") & ~F.col("_text").startswith("#"))
              .withColumn("tokens", F.split(F.col("_text"), r"\s+"))
              .withColumn("onset_ts", parse_timestamp(F.concat_ws(" ", token(1), token(2))))
              .withColumn("offset_ts", parse_timestamp(F.concat_ws(" ", token(3), token(4))))
              .withColumn("onset_sample", parse_signed(token(5), "bigint"))
              .withColumn("offset_sample", parse_signed(token(6), "bigint")))
    reason = (F.when(F.size(tok) != TOKENS_PER_LINE, F.lit("token_count"))
              .when(F.col("onset_ts").isNull() | F.col("offset_ts").isNull(),
                    F.lit("bad_timestamp"))
              .when(F.col("onset_sample").isNull() | F.col("offset_sample").isNull(),
                    F.lit("bad_sample")))
    return parsed.withColumn("reason", reason)


def read_seizure_lists(lines: DataFrame) -> DataFrame:
    """One seizure row per valid line; identical lines give separate rows.

    ``patient_id`` is N of the ``/pat_<N>/`` folder of the list; ``seizure_seq``
    numbers the valid lines of one file by line number, from 1. The window is
    partitioned by list file, whose size is bounded by one text file.
    """
    valid = _parsed_lines(lines).where(F.col("reason").isNull())
    seq = Window.partitionBy("path").orderBy("line_no")
    return valid.select(
        "path", "line_no", list_patient_id(F.col("path")).alias("patient_id"),
        F.row_number().over(seq).cast("int").alias("seizure_seq"),
        "onset_ts", "offset_ts", "onset_sample", "offset_sample")


def rejected_seizure_lines(lines: DataFrame) -> DataFrame:
    """Data lines that fail to parse, with their text unchanged and the first
    failing rule: token_count, bad_timestamp or bad_sample."""
    return (_parsed_lines(lines).where(F.col("reason").isNotNull())
            .select("path", "line_no", "line", "reason"))
