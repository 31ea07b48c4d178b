"""Stored classifier scores: current scores, predictions, decoded labels and quality metrics.

``model_scores`` holds one probability vector per scored packet and model; a packet may be
scored again later, and the latest score counts. ``model_classes`` maps each model's class
indexes to app names. Class dictionaries are small and are broadcast after a row-count check;
everything per score is a grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions import app_from_name, argmax_index
from flowlens.operators.common import broadcast_if_small

SCORE_KEY = ("model_id", "source_file", "frame_number")
LOG_LOSS_FLOOR = 1e-7


def latest_scores(model_scores: DataFrame) -> DataFrame:
    """The current score of each (model, packet): latest ``scored_at``, then highest ``score_id``."""
    latest = model_scores.groupBy(*SCORE_KEY).agg(
        F.max(F.struct("scored_at", "score_id", "probability")).alias("_s")
    )
    return latest.select(*SCORE_KEY, "_s.score_id", "_s.scored_at", "_s.probability")


def predictions(model_scores: DataFrame) -> DataFrame:
    """Per score row: the predicted class (first index of the highest probability) and its value."""
    return model_scores.select(
        "score_id",
        argmax_index("probability").alias("prediction"),
        F.when(F.size("probability") > 0, F.array_max("probability")).alias("top_probability"),
    )


def class_dictionary(model_classes: DataFrame) -> DataFrame:
    """One row per (model, class index) with its app."""
    return model_classes.select("model_id", "class_index", "app").distinct()


def scored_packets(model_scores: DataFrame, model_classes: DataFrame, known_only: bool = True) -> DataFrame:
    """Current non-null scores with true app, true class, prediction and predicted app.

    The true app is the capture file's app. With ``known_only`` scores whose true app is not a
    class of their model are dropped; otherwise they are kept with a null ``true_class``.
    """
    classes = broadcast_if_small(class_dictionary(model_classes))
    current = latest_scores(model_scores).where(F.col("probability").isNotNull())
    current = current.select(
        *SCORE_KEY,
        "probability",
        app_from_name("source_file").alias("true_app"),
        argmax_index("probability").alias("prediction"),
    )
    truth = classes.select("model_id", F.col("app").alias("true_app"), F.col("class_index").alias("true_class"))
    named = current.join(truth, ["model_id", "true_app"], "inner" if known_only else "left")
    predicted = classes.select(
        "model_id", F.col("class_index").alias("prediction"), F.col("app").alias("predicted_app")
    )
    return named.join(predicted, ["model_id", "prediction"], "left")


def decode_labels(model_scores: DataFrame, model_classes: DataFrame) -> DataFrame:
    """True and predicted app of every current score, by each model's own dictionary."""
    return scored_packets(model_scores, model_classes).select(
        *SCORE_KEY, "true_class", "prediction", "true_app", "predicted_app"
    )


def score_log_loss(model_scores: DataFrame, model_classes: DataFrame) -> DataFrame:
    """Per model: current scores and mean cross-entropy ``-ln(max(p[true], 1e-7))``."""
    scored = scored_packets(model_scores, model_classes)
    p = F.coalesce(F.try_element_at("probability", F.col("true_class") + 1), F.lit(0.0))
    return scored.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(-F.log(F.greatest(p, F.lit(LOG_LOSS_FLOOR)))).alias("log_loss"),
    )


def score_accuracy(model_scores: DataFrame, model_classes: DataFrame) -> DataFrame:
    """Per model: current scores, correct predictions and their share."""
    scored = scored_packets(model_scores, model_classes)
    correct = F.coalesce(F.col("prediction") == F.col("true_class"), F.lit(False))
    return scored.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(correct).alias("correct"),
        (F.count_if(correct) / F.count(F.lit(1))).alias("accuracy"),
    )


def _cells(scored: DataFrame) -> DataFrame:
    return scored.groupBy("model_id", "true_class", "prediction").agg(F.count(F.lit(1)).alias("cell_count"))


def _classes_seen(cells: DataFrame) -> DataFrame:
    """Per model, the classes occurring as truth or prediction (one row per model and class)."""
    seen = cells.select("model_id", F.explode(F.array("true_class", "prediction")).alias("class_index"))
    return seen.where(F.col("class_index").isNotNull()).distinct()


def confusion_cells(scored: DataFrame) -> DataFrame:
    """Counts per (model, true class, predicted class) over the classes seen, zero cells included.

    The grid has one row per ordered pair of a model's classes seen, so its size is bounded by
    the square of the class count, not by the number of scores.
    """
    cells = _cells(scored)
    seen = cells.groupBy("model_id").agg(
        F.array_sort(
            F.array_compact(F.array_union(F.collect_set("true_class"), F.collect_set("prediction")))
        ).alias("_c")
    )
    grid = seen.select("model_id", F.explode("_c").alias("true_class"), "_c").select(
        "model_id", "true_class", F.explode("_c").alias("prediction")
    )
    return grid.join(cells, ["model_id", "true_class", "prediction"], "left").select(
        "model_id",
        "true_class",
        F.col("prediction").alias("predicted_class"),
        F.coalesce("cell_count", F.lit(0)).cast("long").alias("cell_count"),
    )


def score_confusion_matrix(model_scores: DataFrame, model_classes: DataFrame) -> DataFrame:
    """Confusion counts per model with the app names of both classes."""
    cells = confusion_cells(scored_packets(model_scores, model_classes))
    classes = broadcast_if_small(class_dictionary(model_classes))
    t = classes.select("model_id", F.col("class_index").alias("true_class"), F.col("app").alias("true_app"))
    p = classes.select("model_id", F.col("class_index").alias("predicted_class"), F.col("app").alias("predicted_app"))
    return (
        cells.join(t, ["model_id", "true_class"], "left")
        .join(p, ["model_id", "predicted_class"], "left")
        .select("model_id", "true_class", "predicted_class", "true_app", "predicted_app", "cell_count")
    )


def _per_class(model_scores: DataFrame, model_classes: DataFrame) -> DataFrame:
    cells = _cells(scored_packets(model_scores, model_classes))
    seen = _classes_seen(cells)
    hit = F.col("true_class") == F.col("prediction")
    by_pred = cells.groupBy("model_id", F.col("prediction").alias("class_index")).agg(
        F.sum("cell_count").alias("predicted"),
        F.sum(F.when(hit, F.col("cell_count")).otherwise(0)).alias("_tp_p"),
    )
    by_true = cells.groupBy("model_id", F.col("true_class").alias("class_index")).agg(
        F.sum("cell_count").alias("support"),
        F.sum(F.when(hit, F.col("cell_count")).otherwise(0)).alias("_tp_t"),
    )
    classes = broadcast_if_small(class_dictionary(model_classes))
    return (
        seen.join(by_pred, ["model_id", "class_index"], "left")
        .join(by_true, ["model_id", "class_index"], "left")
        .join(classes, ["model_id", "class_index"], "left")
        .select(
            "model_id",
            "class_index",
            "app",
            F.coalesce("predicted", F.lit(0)).cast("long").alias("predicted"),
            F.coalesce("support", F.lit(0)).cast("long").alias("support"),
            F.coalesce("_tp_p", "_tp_t", F.lit(0)).cast("long").alias("true_positives"),
        )
    )


def score_class_precision(model_scores: DataFrame, model_classes: DataFrame) -> DataFrame:
    """Per model and class seen: predicted count, true positives and precision (0 if never predicted)."""
    per = _per_class(model_scores, model_classes)
    return per.select(
        "model_id",
        "class_index",
        "app",
        "predicted",
        "true_positives",
        F.coalesce(F.try_divide("true_positives", "predicted"), F.lit(0.0)).alias("precision"),
    )


def score_class_recall(model_scores: DataFrame, model_classes: DataFrame) -> DataFrame:
    """Per model and class seen: support, true positives and recall (0 if never true)."""
    per = _per_class(model_scores, model_classes)
    return per.select(
        "model_id",
        "class_index",
        "app",
        "support",
        "true_positives",
        F.coalesce(F.try_divide("true_positives", "support"), F.lit(0.0)).alias("recall"),
    )


def model_agreement(
    model_scores: DataFrame,
    model_classes: DataFrame,
    model_a: str | None = None,
    model_b: str | None = None,
) -> DataFrame:
    """Per true app: packets scored by both models, how often they name the same app, and how
    often both name the true app. The models must be named if more than two have scores; without two
    models there is nothing to compare and no row.
    """
    scored = scored_packets(model_scores, model_classes, known_only=False)
    if model_a is None or model_b is None:
        ids = [r["model_id"] for r in model_scores.select("model_id").distinct().orderBy("model_id").collect()]
        if len(ids) > 2:
            raise ValueError(f"name the two models to compare, out of {ids}")
        model_a, model_b = (*ids, None, None)[:2]
    key = ["source_file", "frame_number"]
    a = scored.where(F.col("model_id") == model_a).select(*key, "true_app", F.col("predicted_app").alias("_a"))
    b = scored.where(F.col("model_id") == model_b).select(*key, F.col("predicted_app").alias("_b"))
    both = a.join(b, key)
    agree = F.col("_a").isNotNull() & (F.col("_a") == F.col("_b"))
    right = agree & (F.col("_a") == F.col("true_app"))
    return both.groupBy("true_app").agg(
        F.count(F.lit(1)).alias("packets"),
        F.count_if(agree).alias("agree"),
        F.count_if(right).alias("both_right"),
    )


def rescored_packets(model_scores: DataFrame) -> DataFrame:
    """Packets scored more than once by a model: count of scores, first and last prediction, and
    whether the prediction changed (null counts as a value of its own)."""
    scored = model_scores.select(*SCORE_KEY, "scored_at", "score_id", argmax_index("probability").alias("p"))
    groups = scored.groupBy(*SCORE_KEY).agg(
        F.count(F.lit(1)).alias("scores"),
        F.min(F.struct("scored_at", "score_id", "p")).alias("_first"),
        F.max(F.struct("scored_at", "score_id", "p")).alias("_last"),
    )
    return groups.where(F.col("scores") >= 2).select(
        *SCORE_KEY,
        "scores",
        F.col("_first.p").alias("first_prediction"),
        F.col("_last.p").alias("last_prediction"),
        (~F.col("_first.p").eqNullSafe(F.col("_last.p"))).alias("changed"),
    )
