"""Fitting, saving, scoring and evaluating the state classifier."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ictaflow.operators import model
from ictaflow.plans.archive import Archive
from ictaflow.plans.versions import path_exists
from ictaflow.session import fresh_dir


def train(spark: SparkSession, folder: str, out: str, types=None, seed: int = 0) -> dict:
    """Decode the examples once into ``out/examples`` (with their split),
    fit on the cached train rows, and save the model and the split
    assignment under ``out``. The optimiser's passes then read decoded
    values, not payloads, and a lost executor recomputes from that table."""
    rows = model.split_assignment(model.example_rows(Archive(spark, folder).legacy, types), seed)
    rows.write.parquet(f"{out}/examples")
    ex = spark.read.parquet(f"{out}/examples")
    ex.select("id", "patient_id", "split").write.parquet(f"{out}/split")
    train_rows = model.with_features(ex.where(F.col("split") == "train")).persist(
        StorageLevel.MEMORY_AND_DISK)
    m = model.fit(train_rows, seed=seed)
    train_rows.unpersist()
    m.write().save(f"{out}/model")
    return {"model": f"{out}/model", "split": f"{out}/split"}


def _ensure_model(spark, folder, out, types, seed):
    out = out or fresh_dir(spark, "state-classifier")
    if not path_exists(spark, f"{out}/model"):
        train(spark, folder, out, types, seed)
    return out


def scored_examples(spark: SparkSession, folder: str, out: str, types=None, seed: int = 0) -> DataFrame:
    """The decoded examples of ``out`` with their split and scores."""
    ex = model.with_features(spark.read.parquet(f"{out}/examples"))
    m = LogisticRegressionModel.load(f"{out}/model")
    return model.score(m, ex)


def fit_state_classifier(spark: SparkSession, folder: str, types=None, seed: int = 0,
                         out: str | None = None) -> DataFrame:
    """Fit the classifier and report n_rows, log loss and accuracy per split."""
    out = _ensure_model(spark, folder, out, types, seed)
    s = scored_examples(spark, folder, out, types, seed)
    return model.evaluate(s, ["split"]).select("split", "n_rows", "log_loss", "accuracy")


def score_chunks(spark: SparkSession, folder: str, types=None, seed: int = 0,
                 out: str | None = None) -> DataFrame:
    """Pre-seizure probability and prediction of every 512-byte chunk."""
    out = _ensure_model(spark, folder, out, types, seed)
    legacy = Archive(spark, folder).legacy.where(F.octet_length("data") == model.PAYLOAD_BYTES)
    feats = legacy.select("id", model.features(F.col("data")).alias("features"))
    m = LogisticRegressionModel.load(f"{out}/model")
    return model.score(m, feats).select("id", "probability", "predicted")


def classifier_by_patient(spark: SparkSession, folder: str, types=None, seed: int = 0,
                          out: str | None = None) -> DataFrame:
    """Accuracy and log loss per patient on the held-out split."""
    out = _ensure_model(spark, folder, out, types, seed)
    s = (scored_examples(spark, folder, out, types, seed)
         .where((F.col("split") == "test") & F.col("patient_id").isNotNull()))
    ev = model.evaluate(s, ["patient_id"])
    pre = s.groupBy("patient_id").agg(F.sum((F.col("seizure_state") == 2).cast("long")).alias("n_pre"))
    return (ev.join(pre, "patient_id", "left")
            .select("patient_id", "n_rows", "n_pre", "accuracy", "log_loss"))
