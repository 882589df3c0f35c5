"""Expected-result SQL (DuckDB dialect) for the chunk-table and time-line reports.

Same conventions as :mod:`ictaflow.plans.catalog_sql`: the raw tables are
views under their names and each constant states the result of the Spark
report of the same name.
"""

from ictaflow.plans.catalog_sql import (FOUND_CTE, HEADERS_CTE, LABELS_CTE, PATIENTS_CTE,
                                        RECORDINGS_CTE, SEIZURE_PARSE_CTE, STATUS_CTE, _with)

CHUNK_SUMMARY_SQL = _with(PATIENTS_CTE) + """
SELECT dataset, patient_id, data_type, seizure_state, n_chunks,
       n_chunks / sum(n_chunks) OVER (PARTITION BY dataset, patient_id, data_type) AS share
FROM (SELECT p.dataset, c.patient_id, c.data_type, c.seizure_state, count(*) AS n_chunks
      FROM data_chunks c LEFT JOIN patients p ON p.patient_id = c.patient_id
      GROUP BY ALL)"""

SUMMARY_TOTALS_SQL = _with(PATIENTS_CTE) + """
SELECT p.dataset, count(DISTINCT p.patient_id) AS n_patients,
       coalesce(sum((SELECT count(*) FROM data_chunks c WHERE c.patient_id = p.patient_id)), 0) AS n_chunks
FROM patients p GROUP BY p.dataset
UNION ALL
SELECT NULL, (SELECT count(DISTINCT patient_id) FROM patients), (SELECT count(*) FROM data_chunks)"""

COMPUTE_CHUNK_STATISTICS_SQL = _with(PATIENTS_CTE) + """
SELECT 'group' AS level, dataset, patient_id, data_type, seizure_state, n_chunks,
       n_chunks / sum(n_chunks) OVER (PARTITION BY dataset, patient_id, data_type) AS share,
       CAST(NULL AS BIGINT) AS n_patients
FROM (SELECT p.dataset, c.patient_id, c.data_type, c.seizure_state, count(*) AS n_chunks
      FROM data_chunks c LEFT JOIN patients p ON p.patient_id = c.patient_id GROUP BY ALL)
UNION ALL
SELECT 'dataset', p.dataset, NULL, NULL, NULL,
       coalesce(sum((SELECT count(*) FROM data_chunks c WHERE c.patient_id = p.patient_id)), 0),
       NULL, count(DISTINCT p.patient_id)
FROM patients p GROUP BY p.dataset
UNION ALL
SELECT 'all', NULL, NULL, NULL, NULL, (SELECT count(*) FROM data_chunks), NULL,
       (SELECT count(DISTINCT patient_id) FROM patients)"""

CLASS_BALANCE_SQL = """
SELECT patient_id, count(*) FILTER (WHERE seizure_state = 0) AS n0,
       count(*) FILTER (WHERE seizure_state = 1) AS n1,
       count(*) FILTER (WHERE seizure_state = 2) AS n2, count(*) AS n_total,
       CASE WHEN count(*) FILTER (WHERE seizure_state = 0) > 0
            THEN count(*) FILTER (WHERE seizure_state = 2) / count(*) FILTER (WHERE seizure_state = 0) END AS pre_ratio
FROM data_chunks WHERE patient_id IS NOT NULL AND seizure_state IN (0, 1, 2)
GROUP BY patient_id"""

SELECTION_SIZE_SQL = """
SELECT count(*) AS n_rows, CAST((count(*) + 999) // 1000 AS BIGINT) AS n_pages
FROM data_chunks WHERE seizure_state IN (0, 2)"""

BUSIEST_CHUNK_PATIENT = """(SELECT patient_id FROM data_chunks WHERE patient_id IS NOT NULL
   GROUP BY patient_id ORDER BY count(*) DESC, patient_id LIMIT 1)"""

SELECT_PATIENT_CHUNKS_SQL = f"""
SELECT id, seizure_state, data_type, data FROM data_chunks
WHERE patient_id = {BUSIEST_CHUNK_PATIENT} AND seizure_state IN (0, 2)"""

SELECT_COHORT_CHUNKS_SQL = """
SELECT id, data, seizure_state FROM data_chunks WHERE seizure_state IN (0, 2)"""

PAGE_CHUNKS_SQL = """
SELECT * FROM (SELECT row_number() OVER (ORDER BY id) - 1 AS ordinal, id, seizure_state, data_type, data
               FROM data_chunks WHERE seizure_state IN (0, 2))
WHERE ordinal < 1000"""

TRAINING_BATCHES_SQL = """
SELECT batch_id, CAST(count(*) AS INTEGER) AS n_rows,
       list(id ORDER BY ordinal) AS ids,
       list(CAST(CASE WHEN seizure_state = 0 THEN 0 ELSE 1 END AS INTEGER) ORDER BY ordinal) AS labels,
       list(data ORDER BY ordinal) AS data
FROM (SELECT *, (row_number() OVER (ORDER BY id) - 1) AS ordinal,
             (row_number() OVER (ORDER BY id) - 1) // 32 AS batch_id
      FROM data_chunks WHERE seizure_state IN (0, 2))
GROUP BY batch_id"""

LEGACY_DUPLICATE_CHUNKS_SQL = """
SELECT min(id) AS keep_id, patient_id, seizure_state, data_type, count(*) AS n_copies,
       list_sort(list(id))[2:] AS dup_ids
FROM data_chunks GROUP BY patient_id, seizure_state, data_type, data HAVING count(*) >= 2"""

FIND_UNEXPECTED_PATIENTS_SQL = _with(PATIENTS_CTE) + """
SELECT DISTINCT patient_id FROM data_chunks
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients)"""

REMOVE_PATIENT_CHUNKS_SQL = f"""
SELECT id, patient_id, seizure_state, data_type, data FROM data_chunks
WHERE patient_id IS NULL OR patient_id <> {BUSIEST_CHUNK_PATIENT}"""

RELAYOUT_CHUNKS_SQL = """
SELECT CAST(id AS BIGINT) AS id, patient_id, seizure_state, data_type, data FROM data_chunks"""

COMPARE_LEGACY_COUNTS_SQL = _with(FOUND_CTE, HEADERS_CTE, RECORDINGS_CTE, SEIZURE_PARSE_CTE,
                                  STATUS_CTE, LABELS_CTE) + """,
fresh AS (
  SELECT l.patient_id, t.data_type, l.seizure_state, count(*) AS fresh_n
  FROM labelled l JOIN typed t ON t.recording_id = l.recording_id GROUP BY ALL
),
legacy AS (
  SELECT patient_id, data_type, seizure_state, count(*) AS legacy_n FROM data_chunks
  WHERE patient_id IS NOT NULL AND data_type IS NOT NULL AND seizure_state IS NOT NULL GROUP BY ALL
)
SELECT coalesce(l.patient_id, f.patient_id) AS patient_id, coalesce(l.data_type, f.data_type) AS data_type,
       coalesce(l.seizure_state, f.seizure_state) AS seizure_state,
       coalesce(l.legacy_n, 0) AS legacy_n, coalesce(f.fresh_n, 0) AS fresh_n,
       coalesce(l.legacy_n, 0) - coalesce(f.fresh_n, 0) AS diff
FROM legacy l FULL JOIN fresh f ON l.patient_id = f.patient_id AND l.data_type = f.data_type
  AND l.seizure_state = f.seizure_state"""

PRE_SEIZURE_HORIZON_SWEEP_SQL = _with(FOUND_CTE, HEADERS_CTE, RECORDINGS_CTE, SEIZURE_PARSE_CTE,
                                      STATUS_CTE) + """
SELECT h.horizon_s, w.patient_id,
       CASE WHEN EXISTS (SELECT 1 FROM seizures s WHERE s.patient_id = w.patient_id
                         AND s.onset_ts <= w.end_ts AND s.offset_ts >= w.start_ts) THEN 1
            WHEN EXISTS (SELECT 1 FROM seizures s WHERE s.patient_id = w.patient_id
                         AND s.onset_ts >= w.end_ts AND s.onset_ts - to_seconds(h.horizon_s) <= w.end_ts) THEN 2
            ELSE 0 END AS seizure_state,
       count(*) AS n_windows
FROM windows w, (VALUES (600), (1800), (3600)) h(horizon_s)
GROUP BY ALL"""

_FILES = """
files AS (
  SELECT patient_id, dataset, recording_id, epoch_us(start_ts) AS lo,
         epoch_us(start_ts) + CAST(floor(num_samples * 1000000 / sample_freq) AS BIGINT) AS hi,
         num_samples, sample_freq
  FROM recordings
),
sz AS (SELECT *, epoch_us(onset_ts) AS lo, epoch_us(offset_ts) AS hi FROM seizures)"""

PATIENT_TIMELINE_SQL = _with(PATIENTS_CTE, FOUND_CTE, HEADERS_CTE, RECORDINGS_CTE,
                             SEIZURE_PARSE_CTE, _FILES) + """
SELECT p.dataset, p.patient_id,
  (SELECT count(*) FROM files f WHERE f.dataset = p.dataset AND f.patient_id = p.patient_id) AS n_recordings,
  make_timestamp((SELECT min(lo) FROM files f WHERE f.dataset = p.dataset AND f.patient_id = p.patient_id)) AS first_start,
  make_timestamp((SELECT max(hi) FROM files f WHERE f.dataset = p.dataset AND f.patient_id = p.patient_id)) AS last_end,
  coalesce((SELECT sum(num_samples / sample_freq) FROM files f
            WHERE f.dataset = p.dataset AND f.patient_id = p.patient_id), 0.0) AS recorded_s,
  (SELECT count(*) FROM sz s WHERE s.dataset = p.dataset AND s.patient_id = p.patient_id) AS n_seizures,
  (SELECT count(*) FROM sz s WHERE s.dataset = p.dataset AND s.patient_id = p.patient_id
     AND EXISTS (SELECT 1 FROM files f WHERE f.patient_id = s.patient_id AND f.lo <= s.hi AND f.hi >= s.lo))
    AS n_seizures_covered
FROM patients p"""

UNCOVERED_SEIZURES_SQL = _with(FOUND_CTE, HEADERS_CTE, RECORDINGS_CTE, SEIZURE_PARSE_CTE,
                               _FILES) + """
SELECT s.path, s.line_no, s.patient_id, s.onset_ts, s.offset_ts,
       (SELECT min(CASE WHEN f.hi < s.lo THEN s.lo - f.hi ELSE f.lo - s.hi END) FROM files f
        WHERE f.patient_id = s.patient_id) / 1e6 AS nearest_gap_s
FROM sz s
WHERE NOT EXISTS (SELECT 1 FROM files f WHERE f.patient_id = s.patient_id AND f.lo <= s.hi AND f.hi >= s.lo)"""

OVERLAPPING_SEIZURES_SQL = _with(SEIZURE_PARSE_CTE) + """
SELECT a.patient_id, a.path AS path_a, a.line_no AS line_no_a, b.path AS path_b, b.line_no AS line_no_b,
       a.onset_ts = b.onset_ts AND a.offset_ts = b.offset_ts AS identical
FROM seizures a JOIN seizures b ON a.patient_id = b.patient_id
  AND a.onset_ts <= b.offset_ts AND a.offset_ts >= b.onset_ts
  AND (a.onset_ts, a.path, a.line_no) < (b.onset_ts, b.path, b.line_no)"""

LOCATE_SEIZURES_SQL = _with(FOUND_CTE, HEADERS_CTE, RECORDINGS_CTE, SEIZURE_PARSE_CTE) + """,
parts AS (SELECT * FROM recordings WHERE sample_freq > 0),
last AS (
  SELECT z.path, z.line_no, max((p.start_ts, p.recording_id, p.rec_id)) AS f
  FROM seizures z JOIN parts p ON p.patient_id = z.patient_id AND p.start_ts <= z.onset_ts GROUP BY ALL
)
SELECT z.path, z.line_no, z.patient_id, z.onset_ts, l.f[3] AS rec_id, l.f[2] AS recording_id,
       CAST(sum(least(p.num_samples, (epoch_us(z.onset_ts) - epoch_us(p.start_ts)) * p.sample_freq::HUGEINT // 1000000
                + CASE WHEN (epoch_us(z.onset_ts) - epoch_us(p.start_ts)) * p.sample_freq::HUGEINT % 1000000 > 0 THEN 1 ELSE 0 END))
            AS BIGINT) AS frames_before,
       coalesce(bool_or((epoch_us(z.onset_ts) - epoch_us(p.start_ts))::HUGEINT * p.sample_freq < p.num_samples::HUGEINT * 1000000), false) AS recorded
FROM seizures z LEFT JOIN last l ON l.path = z.path AND l.line_no = z.line_no
LEFT JOIN parts p ON p.patient_id = z.patient_id AND p.rec_id = l.f[3] AND p.start_ts <= z.onset_ts
GROUP BY ALL"""

MERGE_RECORDING_SESSIONS_SQL = _with(FOUND_CTE, HEADERS_CTE, RECORDINGS_CTE, SEIZURE_PARSE_CTE,
                                     _FILES) + """,
flagged AS (
  SELECT *, CASE WHEN max(hi) OVER (PARTITION BY patient_id ORDER BY lo, hi, recording_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
                   OR lo - max(hi) OVER (PARTITION BY patient_id ORDER BY lo, hi, recording_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0
                 THEN 1 ELSE 0 END AS new
  FROM files
),
numbered AS (
  SELECT *, CAST(sum(new) OVER (PARTITION BY patient_id ORDER BY lo, hi, recording_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session_no
  FROM flagged
)
SELECT patient_id, session_no, make_timestamp(min(lo)) AS session_start,
       make_timestamp(max(hi)) AS session_end, count(*) AS n_files
FROM numbered GROUP BY patient_id, session_no"""

CHECK_INTEGRITY_SQL = _with(PATIENTS_CTE) + r""",
heads AS (SELECT path, length, regexp_replace(path, '\.head$', '') AS stem FROM tree_files
          WHERE regexp_matches(path, '^/archive/([^/]+)/pat_([0-9]+)/adm_[^/]+/rec_[^/]+/[^/]+\.head$')),
datas AS (SELECT path, regexp_replace(path, '\.data$', '') AS stem FROM tree_files
          WHERE regexp_matches(path, '^/archive/([^/]+)/pat_([0-9]+)/adm_[^/]+/rec_[^/]+/[^/]+\.data$'))
SELECT 'data_chunks' AS table_name, 'duplicate_id' AS check_name, count(*) AS n_violations,
       CAST(min(id) AS VARCHAR) AS example
FROM (SELECT id FROM data_chunks GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'data_chunks', 'null_patient_id', count(*), CAST(min(id) AS VARCHAR)
FROM data_chunks WHERE patient_id IS NULL
UNION ALL SELECT 'data_chunks', 'orphan_patient', count(*), CAST(min(id) AS VARCHAR)
FROM data_chunks WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients)
UNION ALL SELECT 'data_chunks', 'null_seizure_state', count(*), CAST(min(id) AS VARCHAR)
FROM data_chunks WHERE seizure_state IS NULL
UNION ALL SELECT 'data_chunks', 'null_data_type', count(*), CAST(min(id) AS VARCHAR)
FROM data_chunks WHERE data_type IS NULL
UNION ALL SELECT 'data_chunks', 'null_data', count(*), CAST(min(id) AS VARCHAR)
FROM data_chunks WHERE data IS NULL
UNION ALL SELECT 'tree_files', 'header_without_data', count(*), min(path)
FROM heads WHERE stem NOT IN (SELECT stem FROM datas)
UNION ALL SELECT 'tree_files', 'data_without_header', count(*), min(path)
FROM datas WHERE stem NOT IN (SELECT stem FROM heads)
UNION ALL SELECT 'tree_files', 'zero_byte_header', count(*), min(path) FROM heads WHERE length = 0
UNION ALL SELECT 'tree_files', 'unknown_root', count(*), min(path) FROM tree_files
WHERE starts_with(path, '/archive/') AND regexp_extract(path, '^/archive/([^/]+)/', 1) NOT IN ('inv', 'surf30')"""

ASSIGN_CHUNK_IDS_SQL = _with(FOUND_CTE, HEADERS_CTE, RECORDINGS_CTE, SEIZURE_PARSE_CTE,
                             STATUS_CTE) + """
SELECT recording_id, chunk_idx, channel_idx,
       (SELECT coalesce(max(id), 0) FROM data_chunks)
         + row_number() OVER (ORDER BY recording_id, chunk_idx, channel_idx) AS id
FROM (SELECT w.recording_id, w.chunk_idx, CAST(c AS INTEGER) AS channel_idx
      FROM windows w JOIN recordings r ON r.recording_id = w.recording_id,
      LATERAL (SELECT unnest(range(r.num_channels)) AS c))"""
