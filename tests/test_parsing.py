"""Header and seizure-list parsing on small invented inputs."""

from __future__ import annotations

import datetime as dt

from ictaflow.operators.catalog import validate_headers
from ictaflow.sources.headers import header_field_conflicts, read_headers
from ictaflow.sources.seizure_lists import read_seizure_lists, rejected_seizure_lines

P = "/archive/inv/pat_12/adm_1/rec_1/a.head"

GOOD = ("start_ts=2008-11-03 20:34:03.000\nnum_samples=3686400\nsample_freq=1024\n"
        "conversion_factor=0.179000\nnum_channels=3\nelec_names=[GA1,GA2,ECG]\npat_id=12\n"
        "adm_id=1084102\nrec_id=108400102\nduration_in_sec=3600\nsample_bytes=2\n")


def _headers(spark, rows):
    df = spark.createDataFrame(rows, "path string, content string")
    return {r["recording_id"]: r for r in validate_headers(read_headers(df)).collect()}


def test_good_header_types(spark):
    r = _headers(spark, [(P, GOOD)])["inv/pat_12/adm_1/rec_1/a"]
    assert r["start_ts"] == dt.datetime(2008, 11, 3, 20, 34, 3)
    assert r["num_samples"] == 3686400 and r["sample_freq"] == 1024
    assert r["elec_names"] == ["GA1", "GA2", "ECG"]
    assert r["conversion_factor"] == 0.179 and r["sample_bytes"] == 2
    assert r["valid"] and r["reasons"] == []


def test_header_variants(spark):
    crlf = GOOD.replace("\n", "\r\n")
    quoted = GOOD.replace("[GA1,GA2,ECG]", "['GA1', 'GA2', 'ECG']")
    repeated = "sample_freq=500\n" + GOOD + "# note=ignored\n\nnot a pair\nextra_key=1\n"
    shuffled = "\n".join(reversed(GOOD.strip().split("\n")))
    trailing = GOOD.replace("\n", "  \n")
    rows = [(P.replace("a.head", f"{n}.head"), t) for n, t in
            [("crlf", crlf), ("quoted", quoted), ("repeated", repeated),
             ("shuffled", shuffled), ("trailing", trailing)]]
    got = _headers(spark, rows)
    for r in got.values():
        assert r["valid"], r
        assert r["elec_names"] == ["GA1", "GA2", "ECG"]
        assert r["sample_freq"] == 1024


def test_rejected_headers(spark):
    words = GOOD.replace("num_channels=3", "num_channels=three")
    mistyped = GOOD.replace("num_samples=3686400", "num_samples=three million").replace(
        "duration_in_sec=3600", "duration_in_sec=one hour")
    missing = "\n".join(l for l in GOOD.split("\n")
                        if not l.startswith(("num_channels", "duration_in_sec")))
    bad_date = GOOD.replace("2008-11-03", "2008-02-30")
    few = GOOD.replace("[GA1,GA2,ECG]", "[GA1,GA2]")
    no_factor = GOOD.replace("conversion_factor=0.179000", "conversion_factor=n/a").replace(
        "sample_bytes=2\n", "")
    rows = [(P.replace("a.head", f"{n}.head"), t) for n, t in
            [("words", words), ("mistyped", mistyped), ("missing", missing),
             ("bad_date", bad_date), ("few", few), ("no_factor", no_factor)]]
    g = {k.rsplit("/", 1)[1]: v for k, v in _headers(spark, rows).items()}
    assert g["words"]["reasons"] == ["missing_or_invalid_num_channels"]
    assert g["mistyped"]["reasons"] == ["missing_or_invalid_num_samples",
                                        "missing_or_invalid_duration_in_sec"]
    assert g["missing"]["reasons"] == ["missing_or_invalid_num_channels",
                                       "missing_or_invalid_duration_in_sec"]
    assert g["bad_date"]["reasons"] == ["missing_or_invalid_start_ts"]
    assert g["few"]["reasons"] == ["too_few_names"]
    assert g["no_factor"]["valid"] and g["no_factor"]["conversion_factor"] is None
    assert g["no_factor"]["sample_bytes"] == 2


def test_header_conflicts(spark):
    text = "sample_freq=500\n" + GOOD.replace("pat_id=12", "pat_id=13")
    df = spark.createDataFrame([(P, text)], "path string, content string")
    got = {(r["kind"], r["key_name"]): r["seen_values"] for r in header_field_conflicts(df).collect()}
    assert got[("pat_id_mismatch", "pat_id")] == ["13", "12"]
    assert got[("repeated_key", "sample_freq")] == ["500", "1024"]
    assert len(got) == 2


LIST = "/archive/inv/pat_7/seizure_list"


def _lines(spark, texts):
    rows = [(LIST, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "path string, line_no int, line string")


def test_seizure_list_with_comments_and_repeats(spark):
    texts = ["# comment", "", "2008-11-03 20:00:00.5\t2008-11-03 20:01:00\t1\t2",
             "  2008-11-04 01:00:00.123456  2008-11-04 01:02:00.000001 3 4  ",
             "2008-11-04 01:00:00.123456 2008-11-04 01:02:00.000001 3 4", "   ", "#x"]
    lines = _lines(spark, texts)
    s = read_seizure_lists(lines).orderBy("line_no").collect()
    assert [r["line_no"] for r in s] == [3, 4, 5]
    assert [r["seizure_seq"] for r in s] == [1, 2, 3]
    assert s[0]["onset_ts"] == dt.datetime(2008, 11, 3, 20, 0, 0, 500000)
    assert all(r["patient_id"] == 7 for r in s)
    assert rejected_seizure_lines(lines).count() == 0


def test_seizure_list_rejects(spark):
    texts = ["2008-11-03 20:00:00 2008-11-03 20:01:00",
             "2008-96-03 20:00:00 2008-11-03 20:01:00 1 2",
             "2008-11-03 20:00:00 2008-11-03 20:01:00 1 two",
             "2008-11-03 20:00:00 2008-11-03 20:01:00 1 2 extra",
             "2008-11-03 20:00:00 2008-11-03 20:01:00 1 2"]
    lines = _lines(spark, texts)
    rej = {r["line_no"]: r["reason"] for r in rejected_seizure_lines(lines).collect()}
    assert rej == {1: "token_count", 2: "bad_timestamp", 3: "bad_sample", 4: "token_count"}
    assert [r["line_no"] for r in read_seizure_lists(lines).collect()] == [5]
