"""State classifier: no-seizure (0) against pre-seizure (2) chunks.

Features are the 64 float64 values of a 512-byte legacy payload (non-finite
values set to 0), label 1 for state 2. Rows are split into train and test by
a seeded hash of the id (80/20), so the split is stable across runs and
partitionings. The model is Spark ML logistic regression on standardised
features; training, scoring and evaluation are all distributed.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ictaflow.operators.payloads import unpack_values

PAYLOAD_BYTES = 512
TRAIN_PERCENT = 80
EPS = 1e-15


def features(data) -> "F.Column":
    """Feature vector of a payload: its float64 values, non-finite set to 0."""
    vals = F.transform(unpack_values(data),
                       lambda v: F.when(F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), F.lit(0.0))
                       .otherwise(v))
    return array_to_vector(vals)


def feature_values(data) -> "F.Column":
    """The payload's float64 values with non-finite values set to 0."""
    return F.transform(unpack_values(data),
                       lambda v: F.when(F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), F.lit(0.0))
                       .otherwise(v))


def example_rows(chunks: DataFrame, types=None) -> DataFrame:
    """Chunks usable as examples: their values (array) and label."""
    c = chunks.where(F.col("seizure_state").isin(0, 2) & (F.octet_length("data") == PAYLOAD_BYTES))
    if types is not None:
        c = c.where(F.col("data_type").isin([int(t) for t in types]))
    return c.select("id", "patient_id", "seizure_state", "data_type",
                    feature_values(F.col("data")).alias("values"),
                    (F.col("seizure_state") == 2).cast("double").alias("label"))


def with_features(rows: DataFrame) -> DataFrame:
    return rows.withColumn("features", array_to_vector("values")).drop("values")


def examples(chunks: DataFrame, types=None) -> DataFrame:
    """Chunks usable as examples, with features and label."""
    c = chunks.where(F.col("seizure_state").isin(0, 2) & (F.octet_length("data") == PAYLOAD_BYTES))
    if types is not None:
        c = c.where(F.col("data_type").isin([int(t) for t in types]))
    return c.select("id", "patient_id", "seizure_state", "data_type",
                    features(F.col("data")).alias("features"),
                    (F.col("seizure_state") == 2).cast("double").alias("label"))


def split_assignment(ex: DataFrame, seed: int = 0) -> DataFrame:
    h = F.pmod(F.xxhash64(F.lit(int(seed)), F.col("id")), F.lit(100))
    return ex.withColumn("split", F.when(h < TRAIN_PERCENT, F.lit("train")).otherwise(F.lit("test")))


REG_GRID = (100.0, 1.0, 0.1, 0.01)


def fit(train: DataFrame, max_iter: int = 25, seed: int = 0,
        parallelism: int = 4) -> LogisticRegressionModel:
    """Logistic regression with the L2 strength chosen on a seeded
    3-fold cross-validation of the training rows by accuracy. Strong penalties
    shrink the model towards the class prior, so a payload without signal
    still scores as well as predicting the majority class."""
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                            standardization=True)
    grid = ParamGridBuilder().addGrid(lr.regParam, list(REG_GRID)).build()
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction",
                                           metricName="accuracy")
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=ev, numFolds=3,
                        seed=seed, parallelism=parallelism)
    return cv.fit(train).bestModel


def score(model: LogisticRegressionModel, ex: DataFrame) -> DataFrame:
    """Adds probability of pre-seizure and the 0/1 prediction at 0.5."""
    p = model.transform(ex).withColumn("probability",
                                       vector_to_array(F.col("probability")).getItem(1))
    return (p.drop("rawPrediction", "prediction")
            .withColumn("predicted", (F.col("probability") >= 0.5).cast("int")))


def evaluate(scored: DataFrame, by: list[str]) -> DataFrame:
    """n_rows, log loss and accuracy per group of ``by``."""
    p = F.least(F.greatest(F.col("probability"), F.lit(EPS)), F.lit(1 - EPS))
    ll = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    return (scored.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(ll).alias("log_loss"),
                 F.avg((F.col("predicted") == F.col("label").cast("int")).cast("double"))
                 .alias("accuracy")))
