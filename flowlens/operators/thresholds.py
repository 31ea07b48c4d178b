"""How well stored probabilities single out each class, and how far a stated confidence can be trusted."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.common import broadcast_if_small
from flowlens.operators.running import running_sums
from flowlens.operators.scores import SCORE_KEY, class_dictionary, latest_scores, scored_packets

_CLASS = ("model_id", "class_index", "app")


def threshold_curve(model_scores: DataFrame, model_classes: DataFrame) -> DataFrame:
    """Precision, recall and F1 of every class at every value that occurs among its probabilities.

    A threshold names all scores whose value is at least it. Equal values are counted together first,
    so what is put in order are distinct values. ``positives`` and ``negatives`` are those at the value.
    """
    scored = scored_packets(model_scores, model_classes).select("model_id", "probability", "true_class")
    each = scored.join(broadcast_if_small(class_dictionary(model_classes)), "model_id")
    value = F.coalesce(F.try_element_at("probability", F.col("class_index") + 1), F.lit(0.0))
    is_class = F.col("true_class") == F.col("class_index")
    values = each.groupBy(*_CLASS, value.alias("threshold")).agg(
        F.count_if(is_class).alias("positives"), F.count_if(~is_class).alias("negatives")
    )
    ranked = running_sums(values, _CLASS, ["threshold"], ["positives", "negatives"])
    hits = F.col("positives_total") - F.col("positives_before")
    named = hits + F.col("negatives_total") - F.col("negatives_before")
    return ranked.withColumns(
        {
            "precision": hits / named,
            "recall": F.try_divide(hits, F.col("positives_total")),
            "f1": F.when(F.col("positives_total") > 0, 2 * hits / (named + F.col("positives_total"))),
        }
    )


def class_thresholds(curve: DataFrame) -> DataFrame:
    """Per model and class: the area under the ROC curve and the threshold with the best F1.

    The area is the share of pairs of a positive and a negative in which the positive has the higher
    value; equal values count half.
    """
    wins = F.col("positives") * (F.col("negatives_before") + F.col("negatives") / F.lit(2.0))
    best = F.struct("f1", "threshold", "precision", "recall")
    found = curve.groupBy(*_CLASS).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.sum(wins).alias("_wins"),
        F.max(F.when(F.col("f1").isNotNull(), best)).alias("_best"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return found.select(
        *_CLASS, "positives", "negatives", F.try_divide("_wins", pairs).alias("auc"), "_best.threshold", "_best.precision", "_best.recall", "_best.f1"
    )


def confidences(model_scores: DataFrame, model_classes: DataFrame, earlier_percent: int = 80) -> DataFrame:
    """Each current score's ``confidence`` and whether it is ``right``, and whether it belongs to its model's ``earlier`` scores."""
    scored = scored_packets(model_scores, model_classes).select(
        *SCORE_KEY,
        F.array_max("probability").alias("confidence"),
        F.coalesce(F.col("prediction") == F.col("true_class"), F.lit(False)).cast("double").alias("right"),
    )
    times = latest_scores(model_scores).select(*SCORE_KEY, "scored_at", "score_id", F.lit(1).alias("n"))
    placed = running_sums(scored.join(times, list(SCORE_KEY)), ["model_id"], ["scored_at", "score_id"], ["n"])
    earlier = F.col("n_before") < F.floor(F.col("n_total") * earlier_percent / 100)
    return placed.select(*SCORE_KEY, "confidence", "right", earlier.alias("earlier"))


def fit_calibration(rows: DataFrame) -> IsotonicRegressionModel:
    """The never falling function of confidence closest to ``right``, by least squares.

    Scores of equal confidence are counted together first.
    """
    points = rows.groupBy("confidence").agg(F.avg("right").alias("right"), F.count(F.lit(1)).cast("double").alias("weight"))
    return IsotonicRegression(
        featuresCol="confidence", labelCol="right", weightCol="weight", predictionCol="calibrated"
    ).fit(points)
