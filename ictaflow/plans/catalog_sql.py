"""Expected-result SQL (DuckDB dialect) for the metadata reports.

Each constant states, over the raw tables registered as views under their
names (tree_files, head_texts, seizure_lines, data_chunks), what the Spark
report of the same name returns; the test suite compares the two. Shared
steps are SQL fragments composed into ``WITH`` clauses.
"""

TRIM = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')"
TS_SHAPE = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$'"
DIGITS = "'^[0-9]+$'"

PATIENTS_CTE = r"""
patients AS (
  SELECT r.dataset, t.patient_id, min(t.folder) AS folder
  FROM (SELECT regexp_extract(path, '^(/archive/[^/]+/pat_[0-9]+)/', 1) AS folder,
               regexp_extract(path, '^/archive/([^/]+)/', 1) AS root,
               TRY_CAST(regexp_extract(path, '^/archive/[^/]+/pat_([0-9]+)/', 1) AS INTEGER) AS patient_id
        FROM tree_files WHERE regexp_matches(path, '^/archive/[^/]+/pat_[0-9]+/')) t
  JOIN (VALUES ('inv', 'inv'), ('surf30', 'surf')) r(root, dataset) ON t.root = r.root
  WHERE t.patient_id IS NOT NULL
  GROUP BY r.dataset, t.patient_id
)"""

FOUND_CTE = r"""
found AS (
  SELECT regexp_replace(regexp_replace(h.path, '^/archive/', ''), '\.(head|data)$', '') AS recording_id,
         TRY_CAST(regexp_extract(h.path, '^/archive/[^/]+/pat_([0-9]+)/', 1) AS INTEGER) AS patient_id,
         CASE regexp_extract(h.path, '^/archive/([^/]+)/', 1) WHEN 'inv' THEN 'inv' WHEN 'surf30' THEN 'surf' END AS dataset,
         h.path AS head_path, h.length AS head_length, d.path AS data_file, d.length AS data_length
  FROM tree_files h
  LEFT JOIN tree_files d ON d.path = regexp_replace(h.path, '\.head$', '.data')
  WHERE regexp_matches(h.path, '^/archive/(inv|surf30)/pat_[0-9]+/adm_[^/]+/rec_[^/]+/[^/]+\.head$')
)"""

_FIELD = "max(value) FILTER (WHERE key = '{0}') AS {0}_t"
_FIELDS = ",\n         ".join(_FIELD.format(k) for k in (
    "start_ts", "num_samples", "sample_freq", "conversion_factor", "num_channels",
    "elec_names", "adm_id", "rec_id", "duration_in_sec", "sample_bytes"))


def _int(name: str, sql_type: str) -> str:
    return (f"CASE WHEN regexp_matches({name}_t, {DIGITS}) "
            f"THEN TRY_CAST({name}_t AS {sql_type}) END AS {name}")


HEADERS_CTE = rf"""
lines AS (
  SELECT path, unnest(string_split(content, chr(10))) AS line,
         unnest(range(len(string_split(content, chr(10))))) AS pos
  FROM head_texts
),
kv AS (
  SELECT path, pos,
         {TRIM.format("regexp_extract(line, '^([^=]*)=', 1)")} AS key,
         {TRIM.format("substr(line, strpos(line, '=') + 1)")} AS value
  FROM lines WHERE strpos(line, '=') > 0
),
last_kv AS (SELECT path, key, arg_max(value, pos) AS value FROM kv GROUP BY path, key),
wide AS (
  SELECT path,
         {_FIELDS}
  FROM last_kv GROUP BY path
),
headers AS (
  SELECT h.path,
         regexp_replace(regexp_replace(h.path, '^/archive/', ''), '\.(head|data)$', '') AS recording_id,
         CASE WHEN regexp_matches(start_ts_t, {TS_SHAPE}) THEN TRY_CAST(start_ts_t AS TIMESTAMP) END AS start_ts,
         {_int("num_samples", "BIGINT")},
         {_int("sample_freq", "INTEGER")},
         CASE WHEN regexp_matches(conversion_factor_t, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
              THEN TRY_CAST(conversion_factor_t AS DOUBLE) END AS conversion_factor,
         {_int("num_channels", "INTEGER")},
         CASE WHEN elec_names_t IS NOT NULL THEN list_transform(
              string_split(regexp_replace(elec_names_t, '^\[|\]$', '', 'g'), ','),
              lambda x: replace({TRIM.format("x")}, '''', '')) END AS elec_names,
         {_int("adm_id", "INTEGER")},
         {_int("rec_id", "BIGINT")},
         {_int("duration_in_sec", "INTEGER")},
         CASE WHEN sample_bytes_t IS NULL THEN 2
              WHEN regexp_matches(sample_bytes_t, {DIGITS}) THEN TRY_CAST(sample_bytes_t AS INTEGER) END AS sample_bytes
  FROM head_texts h LEFT JOIN wide w ON w.path = h.path
),
validated AS (
  SELECT *, list_filter([
      CASE WHEN start_ts IS NULL THEN 'missing_or_invalid_start_ts' END,
      CASE WHEN num_samples IS NULL THEN 'missing_or_invalid_num_samples' END,
      CASE WHEN sample_freq IS NULL THEN 'missing_or_invalid_sample_freq' END,
      CASE WHEN num_channels IS NULL THEN 'missing_or_invalid_num_channels' END,
      CASE WHEN adm_id IS NULL THEN 'missing_or_invalid_adm_id' END,
      CASE WHEN rec_id IS NULL THEN 'missing_or_invalid_rec_id' END,
      CASE WHEN duration_in_sec IS NULL THEN 'missing_or_invalid_duration_in_sec' END,
      CASE WHEN elec_names IS NULL THEN 'missing_or_invalid_elec_names' END,
      CASE WHEN len(elec_names) < num_channels THEN 'too_few_names' END], lambda r: r IS NOT NULL) AS reasons
  FROM headers
)"""

RECORDINGS_CTE = """
recordings AS (
  SELECT f.recording_id, f.patient_id, f.dataset, v.start_ts, v.num_samples, v.sample_freq,
         v.conversion_factor, v.num_channels, v.elec_names, v.adm_id, v.rec_id,
         v.duration_in_sec, v.sample_bytes, f.data_file, f.data_length
  FROM found f JOIN validated v ON v.path = f.head_path
  WHERE len(v.reasons) = 0
)"""

SEIZURE_PARSE_CTE = rf"""
sl AS (
  SELECT path, line_no, line, {TRIM.format("line")} AS t FROM seizure_lines
),
parsed AS (
  SELECT path, line_no, line, tok,
         CASE WHEN regexp_matches(tok[1] || ' ' || tok[2], {TS_SHAPE}) THEN TRY_CAST(tok[1] || ' ' || tok[2] AS TIMESTAMP) END AS onset_ts,
         CASE WHEN regexp_matches(tok[3] || ' ' || tok[4], {TS_SHAPE}) THEN TRY_CAST(tok[3] || ' ' || tok[4] AS TIMESTAMP) END AS offset_ts,
         CASE WHEN regexp_matches(tok[5], '^[+-]?[0-9]+$') THEN TRY_CAST(tok[5] AS BIGINT) END AS onset_sample,
         CASE WHEN regexp_matches(tok[6], '^[+-]?[0-9]+$') THEN TRY_CAST(tok[6] AS BIGINT) END AS offset_sample
  FROM (SELECT *, regexp_split_to_array(t, '\s+') AS tok FROM sl
        WHERE t <> '' AND NOT starts_with(t, '#')) x
),
checked AS (
  SELECT *, CASE WHEN len(tok) <> 6 THEN 'token_count'
                 WHEN onset_ts IS NULL OR offset_ts IS NULL THEN 'bad_timestamp'
                 WHEN onset_sample IS NULL OR offset_sample IS NULL THEN 'bad_sample' END AS reason
  FROM parsed
),
seizures AS (
  SELECT path, line_no,
         TRY_CAST(regexp_extract(path, '/pat_([0-9]+)/', 1) AS INTEGER) AS patient_id,
         CAST(row_number() OVER (PARTITION BY path ORDER BY line_no) AS INTEGER) AS seizure_seq,
         onset_ts, offset_ts, onset_sample, offset_sample,
         CASE regexp_extract(path, '^/archive/([^/]+)/', 1) WHEN 'inv' THEN 'inv' WHEN 'surf30' THEN 'surf' END AS dataset
  FROM checked WHERE reason IS NULL
)"""

STATUS_CTE = """
status AS (
  SELECT *,
         CASE WHEN data_file IS NULL OR data_length IS NULL THEN 'load'
              WHEN data_length % (2 * num_channels) <> 0 THEN 'load'
              WHEN sample_freq % 256 <> 0 OR sample_freq < 256 THEN 'downsample'
              WHEN data_length // (2 * num_channels) <= 27 THEN 'downsample' END AS failed_stage,
         CASE WHEN sample_freq % 256 = 0 THEN sample_freq // 256 END AS q,
         data_length // (2 * num_channels) AS n_frames
  FROM recordings
),
windows AS (
  SELECT recording_id, CAST(i AS INTEGER) AS chunk_idx, patient_id, dataset,
         start_ts + to_seconds(i) AS start_ts, start_ts + to_seconds(i + 1) AS end_ts
  FROM (SELECT *, unnest(range(CAST((n_frames + q - 1) // q // 256 AS BIGINT))) AS i
        FROM status WHERE failed_stage IS NULL)
)"""

LABELS_CTE = """
labelled AS (
  SELECT w.*,
         CASE WHEN EXISTS (SELECT 1 FROM seizures s WHERE s.patient_id = w.patient_id
                           AND s.onset_ts <= w.end_ts AND s.offset_ts >= w.start_ts) THEN 1
              WHEN EXISTS (SELECT 1 FROM seizures s WHERE s.patient_id = w.patient_id
                           AND s.onset_ts >= w.end_ts AND s.onset_ts - INTERVAL 3600 SECOND <= w.end_ts) THEN 2
              ELSE 0 END AS seizure_state
  FROM windows w
),
channels AS (
  SELECT recording_id, dataset, CAST(i - 1 AS INTEGER) AS channel_idx, elec_names[i] AS electrode
  FROM (SELECT *, unnest(range(1, num_channels + 1)) AS i FROM recordings)
),
typed AS (
  SELECT *, CAST(CASE WHEN electrode = 'ECG' THEN 1 WHEN electrode = 'EKG' THEN 2
                      WHEN dataset = 'surf' THEN 3
                      WHEN electrode IN ('N','FP','AF','F','FT','FC','A','T','C','TP','CP','P','PO','O','I','EMG','EOG','PHO') THEN 3
                      ELSE 0 END AS SMALLINT) AS data_type
  FROM channels
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


DISCOVER_PATIENTS_SQL = _with(PATIENTS_CTE) + "SELECT dataset, patient_id, folder FROM patients"

DISCOVER_RECORDINGS_SQL = _with(FOUND_CTE) + "SELECT * FROM found"

READ_HEADERS_SQL = _with(HEADERS_CTE) + """
SELECT recording_id, start_ts, num_samples, sample_freq, conversion_factor, num_channels,
       elec_names, adm_id, rec_id, duration_in_sec, sample_bytes FROM headers"""

VALIDATE_HEADERS_SQL = _with(HEADERS_CTE) + """
SELECT recording_id, len(reasons) = 0 AS valid, reasons FROM validated"""

HEADER_REJECT_REASONS_SQL = _with(HEADERS_CTE) + """
SELECT coalesce(CASE regexp_extract(path, '^/archive/([^/]+)/', 1) WHEN 'inv' THEN 'inv'
                     WHEN 'surf30' THEN 'surf' END, 'other') AS dataset,
       reason, count(*) AS n_headers
FROM (SELECT path, unnest(reasons) AS reason FROM validated WHERE len(reasons) > 0)
GROUP BY ALL"""

READ_SEIZURE_LISTS_SQL = _with(SEIZURE_PARSE_CTE) + """
SELECT path, line_no, patient_id, seizure_seq, onset_ts, offset_ts, onset_sample, offset_sample
FROM seizures"""

REJECTED_SEIZURE_LINES_SQL = _with(SEIZURE_PARSE_CTE) + """
SELECT path, line_no, line, reason FROM checked WHERE reason IS NOT NULL"""

RECORDINGS_SQL = _with(FOUND_CTE, HEADERS_CTE, RECORDINGS_CTE) + """
SELECT * EXCLUDE (data_length) FROM recordings"""

EXPLODE_CHANNELS_SQL = _with(HEADERS_CTE) + """
SELECT recording_id, CAST(i - 1 AS INTEGER) AS channel_idx, elec_names[i] AS electrode
FROM (SELECT *, unnest(range(1, num_channels + 1)) AS i FROM validated WHERE len(reasons) = 0)"""

CLASSIFY_CHANNELS_SQL = _with(FOUND_CTE, HEADERS_CTE, RECORDINGS_CTE, SEIZURE_PARSE_CTE,
                              STATUS_CTE, LABELS_CTE) + """
SELECT recording_id, channel_idx, electrode, dataset, data_type FROM typed"""

ATTACH_DATASET_SQL = _with(PATIENTS_CTE, FOUND_CTE, HEADERS_CTE) + """
SELECT f.recording_id, f.patient_id, f.dataset
FROM found f JOIN validated v ON v.path = f.head_path AND len(v.reasons) = 0
JOIN patients p ON p.dataset = f.dataset AND p.patient_id = f.patient_id"""

SEIZURE_COUNTS_SQL = _with(PATIENTS_CTE, SEIZURE_PARSE_CTE) + """
SELECT p.dataset, p.patient_id, count(s.line_no) AS n_seizures
FROM patients p LEFT JOIN seizures s ON s.dataset = p.dataset AND s.patient_id = p.patient_id
GROUP BY ALL"""

DELIVER_SEIZURE_LISTS_SQL = r"""
WITH dl AS (
  SELECT path AS source_path, regexp_extract(path, '^/downloads/([^/]+)/FR_([0-9]+)/seizure_list$', 1) AS package,
         regexp_extract(path, '^/downloads/([^/]+)/FR_([0-9]+)/seizure_list$', 2) AS fr_text
  FROM tree_files WHERE regexp_matches(path, '^/downloads/([^/]+)/FR_([0-9]+)/seizure_list$')
),
folders AS (
  SELECT DISTINCT regexp_extract(path, '^(/archive/[^/]+/pat_[0-9]+)/', 1) AS folder
  FROM tree_files WHERE regexp_matches(path, '^/archive/[^/]+/pat_[0-9]+/')
),
cand AS (
  SELECT dl.*, CASE package WHEN 'inv_30' THEN 'inv' WHEN 'surf30' THEN 'surf30' END AS root FROM dl
),
m AS (
  SELECT c.source_path,
         coalesce((SELECT f.folder FROM folders f WHERE f.folder = '/archive/' || c.root || '/pat_' || c.fr_text || '02'),
                  (SELECT f.folder FROM folders f WHERE f.folder = '/archive/' || c.root || '/pat_' || c.fr_text || '03')) AS folder
  FROM cand c
)
SELECT dl.source_path, dl.package, TRY_CAST(dl.fr_text AS INTEGER) AS fr_number,
       TRY_CAST(regexp_extract(m.folder, 'pat_([0-9]+)$', 1) AS INTEGER) AS patient_id,
       CASE WHEN m.folder IS NOT NULL THEN m.folder || '/seizure_list' END AS target
FROM dl JOIN m USING (source_path)"""

LABEL_WINDOWS_SQL = _with(FOUND_CTE, HEADERS_CTE, RECORDINGS_CTE, SEIZURE_PARSE_CTE,
                          STATUS_CTE, LABELS_CTE) + """
SELECT recording_id, chunk_idx, patient_id, start_ts, end_ts, seizure_state FROM labelled"""

WINDOWS_PER_SEIZURE_SQL = _with(FOUND_CTE, HEADERS_CTE, RECORDINGS_CTE, SEIZURE_PARSE_CTE,
                                STATUS_CTE, LABELS_CTE) + """
SELECT s.path, s.line_no, s.patient_id, s.onset_ts,
       (SELECT count(*) FROM labelled w WHERE w.patient_id = s.patient_id
        AND s.onset_ts <= w.end_ts AND s.offset_ts >= w.start_ts) AS n_seizure,
       (SELECT count(*) FROM labelled w WHERE w.patient_id = s.patient_id AND w.seizure_state = 2
        AND s.onset_ts - INTERVAL 3600 SECOND <= w.end_ts AND s.onset_ts >= w.end_ts) AS n_pre
FROM seizures s"""

WINDOW_LABEL_COUNTS_SQL = _with(FOUND_CTE, HEADERS_CTE, RECORDINGS_CTE, SEIZURE_PARSE_CTE,
                                STATUS_CTE, LABELS_CTE) + """
SELECT l.patient_id, t.data_type, l.seizure_state, count(*) AS n_windows
FROM labelled l JOIN typed t ON t.recording_id = l.recording_id
GROUP BY ALL"""

INGEST_FAILURES_SQL = _with(FOUND_CTE, HEADERS_CTE, RECORDINGS_CTE, SEIZURE_PARSE_CTE,
                            STATUS_CTE) + """
SELECT patient_id, count(*) AS n_files,
       count(*) FILTER (WHERE failed_stage = 'load') AS load_failed,
       count(*) FILTER (WHERE failed_stage = 'downsample') AS downsample_failed,
       CAST(0 AS BIGINT) AS chunk_failed,
       count(failed_stage) AS n_failed,
       count(failed_stage) > 5 AS over_limit
FROM status GROUP BY patient_id"""

FILE_END = "(epoch_us(start_ts) + CAST(floor(num_samples * 1000000 / sample_freq) AS BIGINT))"

RECORDING_GAPS_SQL = _with(FOUND_CTE, HEADERS_CTE, RECORDINGS_CTE) + f"""
SELECT * FROM (
  SELECT patient_id, rec_id, recording_id,
         lag(recording_id) OVER w AS prev_recording_id,
         epoch_us(start_ts) - lag({FILE_END}) OVER w AS gap_us
  FROM recordings WINDOW w AS (PARTITION BY patient_id, rec_id ORDER BY start_ts, recording_id)
) WHERE prev_recording_id IS NOT NULL"""

FILE_SIZE_MISMATCH_SQL = _with(FOUND_CTE, HEADERS_CTE, RECORDINGS_CTE) + """
SELECT recording_id, CAST(num_samples * num_channels * sample_bytes AS BIGINT) AS expected_bytes,
       data_length AS actual_bytes, CAST(data_length // (2 * num_channels) AS BIGINT) AS frames_actual,
       CASE WHEN data_length = num_samples * num_channels * sample_bytes THEN 'match'
            WHEN data_length % (2 * num_channels) <> 0 THEN 'partial_frame'
            WHEN data_length < num_samples * num_channels * sample_bytes THEN 'short'
            ELSE 'long' END AS status
FROM recordings WHERE data_length IS NOT NULL"""

MONTAGE_CHANGES_SQL = _with(FOUND_CTE, HEADERS_CTE, RECORDINGS_CTE) + """
SELECT patient_id, recording_id, prev_recording_id,
       list_sort(list_distinct(list_filter(names, lambda x: NOT list_contains(prev_names, x)))) AS added,
       list_sort(list_distinct(list_filter(prev_names, lambda x: NOT list_contains(names, x)))) AS removed
FROM (SELECT patient_id, recording_id, names,
             lag(recording_id) OVER w AS prev_recording_id, lag(names) OVER w AS prev_names
      FROM (SELECT *, elec_names[1:num_channels] AS names FROM recordings)
      WINDOW w AS (PARTITION BY patient_id ORDER BY start_ts, recording_id))
WHERE prev_recording_id IS NOT NULL AND names <> prev_names"""

CHANNEL_TYPE_INVENTORY_SQL = _with(FOUND_CTE, HEADERS_CTE, RECORDINGS_CTE, SEIZURE_PARSE_CTE,
                                   STATUS_CTE, LABELS_CTE) + """
SELECT t.dataset, t.electrode, min(t.data_type) AS data_type,
       count(DISTINCT t.recording_id) AS n_recordings, count(DISTINCT r.patient_id) AS n_patients
FROM typed t JOIN recordings r ON r.recording_id = t.recording_id
GROUP BY ALL"""

PATIENT_SEIZURES_SQL = _with(SEIZURE_PARSE_CTE) + """
SELECT line_no, onset_ts, offset_ts, onset_sample, offset_sample FROM seizures
WHERE patient_id = (SELECT patient_id FROM seizures WHERE patient_id IS NOT NULL
                    GROUP BY patient_id ORDER BY count(*) DESC, patient_id LIMIT 1)"""

PATIENT_RECORDINGS_SQL = _with(FOUND_CTE, HEADERS_CTE, RECORDINGS_CTE) + """
SELECT recording_id, start_ts, sample_freq, num_channels, duration_in_sec, rec_id, data_file
FROM recordings
WHERE patient_id = (SELECT patient_id FROM recordings WHERE patient_id IS NOT NULL
                    GROUP BY patient_id ORDER BY count(*) DESC, patient_id LIMIT 1)"""

DATASET_OVERVIEW_SQL = _with(PATIENTS_CTE, FOUND_CTE, HEADERS_CTE, RECORDINGS_CTE,
                             SEIZURE_PARSE_CTE) + """
SELECT d.dataset,
  (SELECT count(*) FROM patients p WHERE p.dataset = d.dataset) AS n_patients,
  (SELECT count(*) FROM recordings r WHERE r.dataset = d.dataset) AS n_recordings,
  (SELECT count(*) FROM found f LEFT JOIN validated v ON v.path = f.head_path
    WHERE f.dataset = d.dataset AND (f.head_length = 0 OR len(v.reasons) > 0)) AS n_rejected_headers,
  (SELECT count(*) FROM seizures s JOIN patients p ON p.dataset = s.dataset AND p.patient_id = s.patient_id
    WHERE s.dataset = d.dataset) AS n_seizures,
  (SELECT count(*) FROM checked c WHERE c.reason IS NOT NULL
    AND CASE regexp_extract(c.path, '^/archive/([^/]+)/', 1) WHEN 'inv' THEN 'inv' WHEN 'surf30' THEN 'surf' END = d.dataset)
    AS n_rejected_lines,
  coalesce((SELECT sum(num_samples / sample_freq) / 3600.0 FROM recordings r WHERE r.dataset = d.dataset), 0.0) AS recorded_h
FROM (VALUES ('inv'), ('surf')) d(dataset)"""

UPSERT_RECORDINGS_SQL = _with(FOUND_CTE, HEADERS_CTE, RECORDINGS_CTE) + """
SELECT recording_id, patient_id, start_ts, num_samples, sample_freq, num_channels, elec_names, rec_id
FROM recordings"""

STREAM_CATALOG_FILES_SQL = _with(FOUND_CTE, HEADERS_CTE, RECORDINGS_CTE) + """
SELECT recording_id, patient_id, dataset, start_ts, num_samples, sample_freq, num_channels, rec_id,
       data_file
FROM recordings"""

BUSIEST_SEIZURE_PATIENT = """(SELECT patient_id FROM seizures WHERE patient_id IS NOT NULL
   GROUP BY patient_id ORDER BY count(*) DESC, patient_id LIMIT 1)"""

APPEND_SEIZURES_SQL = _with(SEIZURE_PARSE_CTE) + f""",
target AS (SELECT path FROM seizures WHERE patient_id = {BUSIEST_SEIZURE_PATIENT}
           GROUP BY path ORDER BY count(*) DESC, path LIMIT 1),
current_max AS (SELECT coalesce(max(seizure_seq), 0) AS m FROM seizures
                WHERE patient_id = {BUSIEST_SEIZURE_PATIENT})
SELECT patient_id, seizure_seq, onset_ts, offset_ts, onset_sample, offset_sample FROM seizures
UNION ALL
SELECT {BUSIEST_SEIZURE_PATIENT},
       CAST((SELECT m FROM current_max) + row_number() OVER (ORDER BY line_no) AS INTEGER),
       onset_ts, offset_ts, onset_sample, offset_sample
FROM seizures WHERE path = (SELECT path FROM target)"""

RELABEL_PATIENT_CHUNKS_SQL = _with(FOUND_CTE, HEADERS_CTE, RECORDINGS_CTE, SEIZURE_PARSE_CTE,
                                   STATUS_CTE) + f""",
p AS (SELECT {BUSIEST_SEIZURE_PATIENT} AS patient_id),
cutoff AS (SELECT max(line_no) AS n FROM seizures WHERE patient_id = (SELECT patient_id FROM p)),
w AS (SELECT * FROM windows WHERE patient_id = (SELECT patient_id FROM p)),
lab AS (
  SELECT w.recording_id, w.chunk_idx, w.patient_id,
    CASE WHEN EXISTS (SELECT 1 FROM seizures s WHERE s.patient_id = w.patient_id AND s.line_no < (SELECT n FROM cutoff)
                      AND s.onset_ts <= w.end_ts AND s.offset_ts >= w.start_ts) THEN 1
         WHEN EXISTS (SELECT 1 FROM seizures s WHERE s.patient_id = w.patient_id AND s.line_no < (SELECT n FROM cutoff)
                      AND s.onset_ts >= w.end_ts AND s.onset_ts - INTERVAL 3600 SECOND <= w.end_ts) THEN 2
         ELSE 0 END AS old_state,
    CASE WHEN EXISTS (SELECT 1 FROM seizures s WHERE s.patient_id = w.patient_id
                      AND s.onset_ts <= w.end_ts AND s.offset_ts >= w.start_ts) THEN 1
         WHEN EXISTS (SELECT 1 FROM seizures s WHERE s.patient_id = w.patient_id
                      AND s.onset_ts >= w.end_ts AND s.onset_ts - INTERVAL 3600 SECOND <= w.end_ts) THEN 2
         ELSE 0 END AS new_state
  FROM w
)
SELECT recording_id, chunk_idx, patient_id, old_state, new_state FROM lab WHERE old_state <> new_state"""
