"""What fitted models say about themselves, kept as JSON beside the predictions a job returns."""

from __future__ import annotations

import json
import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import run_dir

log = logging.getLogger(__name__)


def keep_report(spark: SparkSession, job: str, report: dict) -> str:
    """Writes a report as one line of JSON into a new folder of the shared work folder; logs and returns its path."""
    path = run_dir(spark, f"report-{job}")
    spark.createDataFrame([(json.dumps(report),)], "value string").coalesce(1).write.text(path)
    log.info("report of %s: %s", job, path)
    return path


def accuracy(predictions: DataFrame, label: str) -> float:
    """Share of rows whose prediction is their label."""
    return predictions.agg(F.avg((F.col("prediction") == F.col(label)).cast("double"))).first()[0]


def holdout_accuracy(estimator, rows: DataFrame, label: str, key: str, seed: int, fraction: float = 0.3) -> float | None:
    """Accuracy on a hold-out after fitting on the rest; a seeded hash of ``key`` decides, so reruns agree.

    None if either part would be empty.
    """
    held = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1_000)) < int(fraction * 1_000)
    train, test = rows.where(~held), rows.where(held)
    if train.isEmpty() or test.isEmpty():
        return None
    return accuracy(estimator.fit(train).transform(test), label)


def area_under_roc(predictions: DataFrame, label: str) -> float:
    return BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction").evaluate(predictions)


def mixture_report(model) -> dict:
    """Weights, means and covariances of a Gaussian mixture's components."""
    parts = model.gaussiansDF.collect()
    return {"weights": list(model.weights), "means": [p["mean"].toArray().tolist() for p in parts], "covariances": [p["cov"].toArray().tolist() for p in parts]}


def softmax_report(model) -> dict:
    """Coefficients (a row for each class) and intercepts."""
    return {"coefficients": model.coefficientMatrix.toArray().tolist(), "intercepts": model.interceptVector.toArray().tolist()}


def clusters_report(model) -> dict:
    """Centres of a clustering and the sum of squared distances to them."""
    return {"centres": [centre.tolist() for centre in model.clusterCenters()], "cost": model.summary.trainingCost}
