"""Fixed schemas of the raw inputs and of the tables the jobs write.

Nothing is inferred: every scan passes one of these schemas.
"""

from pyspark.sql import types as T

# ---- raw inputs -----------------------------------------------------------

TREE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modified", T.TimestampNTZType()),
])

HEAD_TEXTS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("content", T.StringType()),
])

SEIZURE_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SIGNAL_BLOCKS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("byte_offset", T.LongType()),
    T.StructField("payload", T.BinaryType()),
])

LEGACY_CHUNKS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("patient_id", T.IntegerType()),
    T.StructField("seizure_state", T.IntegerType()),
    T.StructField("data_type", T.ShortType()),
    T.StructField("data", T.BinaryType()),
])

INPUT_SCHEMAS = {
    "tree_files": TREE_FILES,
    "head_texts": HEAD_TEXTS,
    "seizure_lines": SEIZURE_LINES,
    "signal_blocks": SIGNAL_BLOCKS,
    "data_chunks": LEGACY_CHUNKS,
}

# ---- catalog --------------------------------------------------------------

HEADER_FIELDS = T.StructType([
    T.StructField("recording_id", T.StringType()),
    T.StructField("start_ts", T.TimestampNTZType()),
    T.StructField("num_samples", T.LongType()),
    T.StructField("sample_freq", T.IntegerType()),
    T.StructField("conversion_factor", T.DoubleType()),
    T.StructField("num_channels", T.IntegerType()),
    T.StructField("elec_names", T.ArrayType(T.StringType())),
    T.StructField("adm_id", T.IntegerType()),
    T.StructField("rec_id", T.LongType()),
    T.StructField("duration_in_sec", T.IntegerType()),
    T.StructField("sample_bytes", T.IntegerType()),
])

RECORDING_COLUMNS = [
    "recording_id", "patient_id", "dataset", "start_ts", "num_samples",
    "sample_freq", "conversion_factor", "num_channels", "elec_names", "adm_id",
    "rec_id", "duration_in_sec", "sample_bytes", "data_file",
]

SEIZURE_COLUMNS = [
    "path", "line_no", "patient_id", "seizure_seq", "onset_ts", "offset_ts",
    "onset_sample", "offset_sample",
]

# ---- chunks ---------------------------------------------------------------

CHUNK_COLUMNS = [
    "recording_id", "chunk_idx", "channel_idx", "patient_id", "electrode",
    "data_type", "seizure_state", "start_ts", "end_ts", "values",
]

CHUNKS = T.StructType([
    T.StructField("recording_id", T.StringType()),
    T.StructField("chunk_idx", T.IntegerType()),
    T.StructField("channel_idx", T.IntegerType()),
    T.StructField("patient_id", T.IntegerType()),
    T.StructField("electrode", T.StringType()),
    T.StructField("data_type", T.ShortType()),
    T.StructField("seizure_state", T.IntegerType()),
    T.StructField("start_ts", T.TimestampNTZType()),
    T.StructField("end_ts", T.TimestampNTZType()),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])

# seizure_state codes
NO_SEIZURE, SEIZURE, PRE_SEIZURE = 0, 1, 2
# data_type codes
INTRACRANIAL_EEG, ECG, EKG, SURFACE_EEG = 0, 1, 2, 3
