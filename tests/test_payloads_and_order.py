"""Payload codecs, ordinals, pages, batches and the classifier."""

from __future__ import annotations

import math
import struct

from pyspark.sql import functions as F

from ictaflow.operators import payloads, selection
from ictaflow.operators.ordinals import with_ordinal
from ictaflow.plans import model_jobs


def test_pack_unpack_round_trip_bit_for_bit(spark):
    vals = [[1.5, -0.0, float("nan"), float("inf"), -float("inf"), 5e-324], [], None, [2.0]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id bigint, values array<double>")
    packed = payloads.pack_payloads(df)
    rows = {r["id"]: r["data"] for r in packed.collect()}
    assert rows[2] is None and bytes(rows[1]) == b""
    assert bytes(rows[0]) == struct.pack("<6d", *vals[0])
    back = {r["id"]: r["values"] for r in payloads.unpack_payloads(packed).collect()}
    got = back[0]
    assert struct.pack("<6d", *got) == struct.pack("<6d", *vals[0])
    assert back[1] == [] and back[2] is None and back[3] == [2.0]


def test_unpack_bad_lengths_and_tokens(spark):
    rows = [(1, b"\x00" * 8), (2, b"\x01\x02\x03"), (3, None), (4, b"")]
    df = spark.createDataFrame(rows, "id bigint, data binary").withColumn(
        "seizure_state", F.lit(0)).withColumn("data_type", F.lit(0).cast("smallint"))
    v = {r["id"]: r["values"] for r in payloads.unpack_payloads(df).collect()}
    assert v == {1: [0.0], 2: None, 3: None, 4: []}
    assert [r["id"] for r in payloads.bad_payload_lengths(df).collect()] == [2]
    t = {r["id"]: r["tokens"] for r in payloads.byte_tokens(df).collect()}
    assert t == {1: [0] * 8, 2: [1, 2, 3], 4: []}
    st = {r["id"]: r["status"] for r in payloads.legacy_payload_check(df).collect()}
    assert st == {1: "ok", 2: "bad_length", 3: "null_data", 4: "bad_length"}


def test_ordinals_are_dense_and_partition_independent(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("id"))
    a = {r["id"]: r["ordinal"] for r in with_ordinal(df, ["id"], num_partitions=3).collect()}
    b = {r["id"]: r["ordinal"] for r in with_ordinal(df.repartition(11), ["id"], num_partitions=7).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(5000))
    assert all(a[k] == i for i, k in enumerate(sorted(a)))


def test_pages_cover_selection_once_and_shuffle_is_seeded(spark):
    df = spark.range(0, 2345).select(F.col("id"), (F.col("id") % 3).cast("int").alias("seizure_state"))
    num = selection.numbered(df)
    seen = []
    for k in range(4):
        seen += [r["id"] for r in selection.page(num, k, 1000).collect()]
    assert sorted(seen) == list(range(2345))
    s1 = {r["id"]: (r["page_id"], r["position"], r["page_rank"]) for r in
          selection.shuffle_pages(num, seed=5, page_size=100).collect()}
    s2 = {r["id"]: (r["page_id"], r["position"], r["page_rank"]) for r in
          selection.shuffle_pages(selection.numbered(df.repartition(5)), seed=5, page_size=100).collect()}
    assert s1 == s2
    ranks = {}
    for pid, _, rank in s1.values():
        ranks.setdefault(pid, set()).add(rank)
    assert all(len(v) == 1 for v in ranks.values())
    assert sorted(r.pop() for r in ranks.values()) == list(range(24))


def test_batches_keep_short_last_batch(spark):
    df = spark.range(0, 70).select("id", F.lit(2).alias("seizure_state"),
                                    F.lit(b"x").cast("binary").alias("data"))
    b = {r["batch_id"]: r for r in selection.training_batches(selection.numbered(df), 32).collect()}
    assert [b[i]["n_rows"] for i in range(3)] == [32, 32, 6]
    assert b[2]["ids"] == list(range(64, 70)) and set(b[0]["labels"]) == {1}


def test_classifier_not_worse_than_majority(spark, sf001):
    res = {r["split"]: r for r in model_jobs.fit_state_classifier(spark, sf001).collect()}
    test = res["test"]
    out = model_jobs._ensure_model(spark, sf001, None, None, 0)
    s = model_jobs.scored_examples(spark, sf001, out).where("split = 'test'")
    n = s.count()
    majority = max(s.where("label = 1").count(), s.where("label = 0").count()) / n
    assert test["n_rows"] == n
    assert test["accuracy"] >= majority - 0.01
    assert 0 <= test["log_loss"] < math.inf
