"""Seizure warnings on recordings that the model has not seen."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ictaflow.operators import alarms, folds, labels
from ictaflow.operators.model import evaluate
from ictaflow.plans.archive import Archive
from ictaflow.plans.catalog_reports import training_folds
from ictaflow.plans.ingest import ingest_recordings
from ictaflow.session import fresh_dir

BANDS_HZ = (1, 4, 8, 13, 30, 60, 103)     # borders of the bands whose power describes a window
THRESHOLDS = (0.0, 0.25, 0.5, 0.75)


def band_powers(chunks: DataFrame) -> DataFrame:
    """Windows with ``features``: the mean over channels of the log power per band."""
    @F.arrow_udf("array<double>")
    def powers(values: pa.Array) -> pa.Array:
        x = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
        power = np.abs(np.fft.rfft(x, axis=1)) ** 2
        bands = np.stack([power[:, a:b].mean(axis=1) for a, b in zip(BANDS_HZ, BANDS_HZ[1:])], axis=1)
        ends = np.arange(len(x) + 1, dtype=np.int32) * bands.shape[1]
        return pa.ListArray.from_arrays(ends, np.log(bands + 1e-12).ravel())

    key = ["recording_id", "chunk_idx", "patient_id", "end_ts", "seizure_state"]
    rows = chunks.select(*key, powers("values").alias("p"))
    means = rows.groupBy(*key).agg(*[F.avg(F.col("p")[i]).alias(f"b{i}") for i in range(len(BANDS_HZ) - 1)])
    return means.select(*key, F.array(*[f"b{i}" for i in range(len(BANDS_HZ) - 1)]).alias("features"))


def score_fold(windows: DataFrame, fold: int, model_path: str) -> DataFrame:
    """The windows of ``fold`` with the ``probability`` of being pre-seizure by a model of
    the states 2 and 0 in the other folds, saved at ``model_path``.

    Without both states there, and if the model fits them worse than their share of
    pre-seizure windows does, every window gets that share (0 without any) and
    nothing is saved.
    """
    train = windows.where((F.col("fold") != fold) & F.col("seizure_state").isin(0, 2)).select("features", "label")
    share = train.agg(F.avg("label")).first()[0] or 0.0
    own = windows.where(F.col("fold") == fold)
    if 0 < share < 1:
        model = LogisticRegression(maxIter=50, regParam=0.01).fit(train)
        fitted = model.transform(train).select("label", vector_to_array("probability")[1].alias("probability"))
        loss = evaluate(fitted.withColumn("predicted", F.lit(0)), []).first()["log_loss"]
        if loss <= -(share * np.log(share) + (1 - share) * np.log(1 - share)):
            model.write().save(model_path)
            scored = model.transform(own).withColumn("p", vector_to_array("probability")[1])
            return scored.drop("rawPrediction", "probability", "prediction").withColumnRenamed("p", "probability")
    return own.withColumn("probability", F.lit(float(share)))


def evaluate_seizure_warnings(spark: SparkSession, folder: str, out: str | None = None, thresholds=THRESHOLDS,
                              k: int = folds.DEFAULT_FOLDS, horizon_s: int = labels.DEFAULT_HORIZON_S) -> DataFrame:
    """Test seizure warnings on recordings that the model was not trained on.

    Every recording is scored by a model of the other folds, which share no seizure
    and no long recording with it. Writes to ``out`` (default: a new folder below
    the work folder) each window's fold and probability (``window_scores``), log
    loss and accuracy of each fold on its windows of state 0 and 2 (``fold_metrics``)
    and the fitted models (``models``). Returns the warnings per threshold and patient.
    """
    out = out or fresh_dir(spark, "warnings")
    parts = training_folds(spark, folder, k, horizon_s).select("recording_id", "fold")
    windows = band_powers(ingest_recordings(spark, folder, f"{out}/ingest")).join(parts, "recording_id")
    windows.withColumn("label", (F.col("seizure_state") == 2).cast("double")).write.parquet(f"{out}/window_features")
    windows = spark.read.parquet(f"{out}/window_features").withColumn("features", array_to_vector("features"))
    for fold in range(k):
        (score_fold(windows, fold, f"{out}/models/fold={fold}").drop("features")
         .write.mode("append").parquet(f"{out}/window_scores"))
    scores = spark.read.parquet(f"{out}/window_scores")
    tested = scores.where(F.col("seizure_state").isin(0, 2)).withColumn("predicted", (F.col("probability") >= 0.5).cast("int"))
    evaluate(tested, ["fold"]).write.parquet(f"{out}/fold_metrics")
    return alarms.evaluate_warnings(scores, Archive(spark, folder).seizures, list(thresholds), horizon_s)
