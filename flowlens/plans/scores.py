"""Jobs over stored classifier scores and the capture directory listing."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import catalog, scores, thresholds, verdicts
from flowlens.plans.packets import clean_packets
from flowlens.plans.store import ArtifactStore
from flowlens.sources.tables import (
    read_app_selection,
    read_capture_files,
    read_model_classes,
    read_model_scores,
    read_packets,
)


def latest_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent score of each packet by each model."""
    return scores.latest_scores(read_model_scores(spark, folder))


def argmax_class(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted class of every stored probability vector."""
    return scores.predictions(read_model_scores(spark, folder))


def _both(spark: SparkSession, folder: str):
    return read_model_scores(spark, folder), read_model_classes(spark, folder)


def decode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """True and predicted app of every current score."""
    return scores.decode_labels(*_both(spark, folder))


def score_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cross-entropy of each model's current scores."""
    return scores.score_log_loss(*_both(spark, folder))


def score_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of each model's current scores."""
    return scores.score_accuracy(*_both(spark, folder))


def score_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of each model, zero cells included."""
    return scores.score_confusion_matrix(*_both(spark, folder))


def score_class_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and class precision."""
    return scores.score_class_precision(*_both(spark, folder))


def score_class_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and class recall."""
    return scores.score_class_recall(*_both(spark, folder))


def model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per true app, how often two stored models agree."""
    return scores.model_agreement(*_both(spark, folder))


def rescored_packets(spark: SparkSession, folder: str) -> DataFrame:
    """Packets scored more than once by a model."""
    return scores.rescored_packets(read_model_scores(spark, folder))


def capture_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Capture files and bytes per app."""
    return catalog.capture_catalog(read_capture_files(spark, folder))


def capture_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each capture file's header checked against the required fields."""
    return catalog.capture_header_check(read_capture_files(spark, folder))


def filename_labels(spark: SparkSession, folder: str) -> DataFrame:
    """App and action of each capture file."""
    return catalog.filename_labels(read_capture_files(spark, folder))


def capture_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct header layouts with their files."""
    return catalog.capture_layouts(read_capture_files(spark, folder))


def select_apps(spark: SparkSession, folder: str) -> DataFrame:
    """Capture files of selected apps."""
    return catalog.select_apps(read_capture_files(spark, folder), read_app_selection(spark, folder))


def union_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of all chosen capture files."""
    return catalog.union_captures(
        read_packets(spark, folder), read_capture_files(spark, folder), read_app_selection(spark, folder)
    )


def flow_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The app of each flow by the scores of its packets, and when it was settled."""
    return verdicts.flow_verdicts(clean_packets(spark, folder), *_both(spark, folder))


def score_class_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """The best threshold and the area under the ROC curve of each model and class.

    Precision and recall at every occurring threshold are written to the capture set's store.
    """
    store = ArtifactStore.for_folder(spark, folder)
    run = store.new_run("threshold-curves")
    curve = thresholds.threshold_curve(*_both(spark, folder))
    curve.write.parquet(run)
    store.publish("threshold-curves", run)
    return thresholds.class_thresholds(spark.read.schema(curve.schema).parquet(run))


def calibrate_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Correct the confidence of each model's later scores by how often its earlier ones were right.

    The function fitted for each model is saved below ``model_id=<id>`` in a new run of the store.
    """
    store = ArtifactStore.for_folder(spark, folder)
    run = store.new_run("calibration")
    placed = thresholds.confidences(*_both(spark, folder))
    placed.write.parquet(os.path.join(run, "confidences"))
    placed = spark.read.schema(placed.schema).parquet(os.path.join(run, "confidences"))
    later = placed.where("not earlier").select(*scores.SCORE_KEY, "confidence")
    result = later.withColumn("calibrated", F.lit(None).cast("double")).limit(0)
    # One fit for each stored model.
    for row in placed.groupBy("model_id").agg(F.count_if("earlier").alias("n")).orderBy("model_id").collect():
        own = later.where(F.col("model_id") == row["model_id"])
        if row["n"]:
            fitted = thresholds.fit_calibration(placed.where((F.col("model_id") == row["model_id"]) & F.col("earlier")))
            fitted.save(os.path.join(run, f"model_id={row['model_id']}"))
            own = fitted.transform(own)
        else:
            own = own.withColumn("calibrated", F.lit(None).cast("double"))
        result = result.union(own)
    store.publish("calibration", run)
    return result
