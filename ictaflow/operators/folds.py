"""Cross-validation folds that no seizure and no long recording crosses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ictaflow.functions.joins import broadcast_if_small
from ictaflow.operators.labels import DEFAULT_HORIZON_S, windows_near_seizures
from ictaflow.operators.ordinals import with_ordinal
from ictaflow.session import fresh_dir

DEFAULT_FOLDS = 5


def linked_groups(members: DataFrame) -> DataFrame:
    """``item`` and ``group_id``, the smallest item that it is linked with, directly or
    through others. ``members`` has (item, key); items with an equal key are linked.

    Every round takes the smallest label among linked items and then that label's
    own label, so long chains shrink by halves. Rounds are written to the work
    folder, which also gives the planner their true size.
    """
    spark = members.sparkSession

    def saved(df: DataFrame) -> DataFrame:
        path = fresh_dir(spark, "groups")
        df.write.parquet(path)
        return spark.read.parquet(path)

    members = saved(members.distinct())
    labels = saved(members.select("item", F.col("item").alias("group_id")).distinct())
    while True:
        lows = members.join(labels, "item").groupBy("key").agg(F.min("group_id").alias("low"))
        near = members.join(broadcast_if_small(lows), "key").groupBy("item").agg(F.min("low").alias("low"))
        known = labels.select(F.col("item").alias("low"), "group_id")
        after = saved(near.join(known, "low").select("item", "group_id"))
        if after.join(labels, ["item", "group_id"], "left_anti").isEmpty():
            return after
        labels = after


def training_folds(labelled: DataFrame, seizures: DataFrame, recordings: DataFrame, k: int = DEFAULT_FOLDS,
                   horizon_s: int = DEFAULT_HORIZON_S) -> DataFrame:
    """One row per recording with windows: its group, fold and windows per state.

    Recordings form a group when they are parts of one long recording (patient_id,
    rec_id) or have windows that count for the same seizure. Groups are dealt to
    the folds in turn, those with most pre-seizure windows first, then those with
    most windows. So the folds' pre-seizure windows differ by at most those of one
    group, and so do the windows of the groups without any.
    """
    counts = labelled.groupBy("recording_id", "patient_id").agg(
        *[F.count_if(F.col("seizure_state") == state).alias(n) for state, n in enumerate(("n_none", "n_seizure", "n_pre"))])
    parts = (counts.select("recording_id").join(recordings.select("recording_id", "patient_id", "rec_id"), "recording_id")
             .select(F.col("recording_id").alias("item"), F.struct(
                 "patient_id", "rec_id", F.lit(None).cast("timestamp_ntz").alias("onset_ts"),
                 F.lit(None).cast("timestamp_ntz").alias("offset_ts")).alias("key")))
    shared = (windows_near_seizures(labelled, seizures, horizon_s)
              .select(F.col("recording_id").alias("item"), F.struct(
                  "patient_id", F.lit(None).cast("bigint").alias("rec_id"), "onset_ts", "offset_ts").alias("key")))
    keyed = parts.unionByName(shared).select("item", F.to_json("key").alias("key"))
    counts = counts.join(linked_groups(keyed).withColumnRenamed("item", "recording_id"), "recording_id")
    sizes = counts.groupBy("group_id").agg((-F.sum("n_pre")).alias("_pre"), (-F.sum(F.col("n_none") + F.col("n_seizure"))).alias("_rest"))
    turns = with_ordinal(sizes, ["_pre", "_rest", "group_id"], "turn")
    return (counts.join(turns.select("group_id", (F.col("turn") % k).cast("int").alias("fold")), "group_id")
            .select("recording_id", "patient_id", "group_id", "fold", "n_none", "n_seizure", "n_pre"))
