"""How well scored windows warn of seizures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ictaflow.functions.joins import epoch_us
from ictaflow.operators.labels import DEFAULT_HORIZON_S
from ictaflow.operators.timeline import latest_so_far


def evaluate_warnings(windows: DataFrame, seizures: DataFrame, thresholds: list[float],
                      horizon_s: int = DEFAULT_HORIZON_S) -> DataFrame:
    """Warnings per threshold and patient, from windows (patient_id, end_ts, probability).

    A window that reaches the threshold puts the time from its end to a horizon
    later under warning; warnings that touch or overlap are one. ``n_in_warning``
    counts windows that end under warning. ``n_seizures`` counts onsets with a
    window in the horizon before them, ``n_warned`` those under warning, ``n_false``
    the warnings without any onset.

    Whether a moment lies under warning only depends on the last such window
    before it, so ordered scans replace the merging of intervals.
    """
    horizon, moment = horizon_s * 1_000_000, ["patient_id", "t"]
    ends = (windows.groupBy("patient_id", epoch_us(F.col("end_ts")).alias("t"))
            .agg(F.count(F.lit(1)).alias("n"), F.max("probability").alias("probability")))
    onsets = seizures.select("patient_id", epoch_us(F.col("onset_ts")).alias("t")).distinct()
    events = ends.withColumn("end", F.col("t")).unionByName(onsets, allowMissingColumns=True)
    events = latest_so_far(events, ["patient_id"], "end", "seen").withColumn("is_onset", F.col("n").isNull())
    levels = F.explode(F.array(*[F.lit(float(x)) for x in thresholds])).alias("threshold")
    events = events.select(*moment, "n", "is_onset", "probability", (F.col("t") - F.col("seen") <= horizon).alias("covered"), levels)
    group = ["threshold", "patient_id"]
    events = events.withColumn("alarm", F.when(F.col("probability") >= F.col("threshold"), F.col("t")))
    events = latest_so_far(latest_so_far(events, group, "alarm", "last"), group, "alarm", "before", inclusive=False)
    begins = F.col("alarm").isNotNull() & (F.col("before").isNull() | (F.col("t") - F.col("before") > horizon))
    events = latest_so_far(events.withColumn("begin", F.when(begins, F.col("t"))), group, "begin", "warning")
    warned = F.coalesce(F.col("t") - F.col("last") <= horizon, F.lit(False))
    return (events.groupBy(*group).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_windows"),
        F.coalesce(F.sum(F.when(warned, F.col("n"))), F.lit(0)).alias("n_in_warning"),
        F.count_if(F.col("is_onset") & F.col("covered")).alias("n_seizures"),
        F.count_if(F.col("is_onset") & warned).alias("n_warned"),
        (F.count("begin") - F.count_distinct(F.when(F.col("is_onset") & warned, F.col("warning")))).alias("n_false"))
        .where("n_windows > 0"))
