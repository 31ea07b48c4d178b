"""What limits any classifier on contexts: equal contexts of different apps, and traffic that drifts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.features import FeatureScaler, assemble_features
from flowlens.operators.sequence import DEFAULT_BUCKET_NS, context_windows


def ambiguous_contexts(clean: DataFrame, bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Per app: packets, distinct contexts, packets whose context another app has too, and those whose
    context some other app has in more packets.

    Contexts are compared by two independent 64-bit hashes of all their values, so that 16 bytes are
    shuffled in place of 98 numbers; among 10^12 contexts, two different ones agree in both with a
    chance of about 10^-15. Packets are counted per context and app before they are shuffled, so a
    context with a third of all packets is a few rows a task.
    """
    contexts = context_windows(assemble_features(clean), keep=("app",), bucket_ns=bucket_ns)
    values = F.flatten("context")
    hashed = contexts.select("app", F.xxhash64(values).alias("h1"), F.xxhash64(F.lit("second"), values).alias("h2"))
    counts = hashed.groupBy("h1", "h2", "app").agg(F.count(F.lit(1)).alias("packets"))
    # One entry for each app that has the context.
    apps = counts.groupBy("h1", "h2").agg(F.collect_list(F.struct("app", "packets")).alias("apps"))
    most = F.array_max(F.transform("apps", lambda a: a["packets"]))
    each = apps.select((F.size("apps") > 1).alias("shared"), most.alias("most"), F.inline("apps"))
    return each.groupBy("app").agg(
        F.sum("packets").alias("packets"),
        F.count(F.lit(1)).alias("contexts"),
        F.sum(F.when(F.col("shared"), F.col("packets")).otherwise(0)).alias("shared_packets"),
        # If an app has fewer packets than the most, those belong to another one.
        F.sum(F.when(F.col("packets") < F.col("most"), F.col("packets")).otherwise(0)).alias("outnumbered_packets"),
    )


def standardized_moments(clean: DataFrame, scaler: FeatureScaler) -> DataFrame:
    """Per app and feature: packets, and the mean and root mean square of the standardized values."""
    z = assemble_features(clean).select("app", scaler.transform(F.col("features")).alias("z"))
    features = range(len(scaler.features))
    per_app = z.groupBy("app").agg(
        F.count(F.lit(1)).alias("packets"),
        *(F.avg(F.col("z")[i]).alias(f"m{i}") for i in features),
        *(F.avg(F.col("z")[i] * F.col("z")[i]).alias(f"q{i}") for i in features),
    )
    entries = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(scaler.features[i]).alias("feature"),
            F.col(f"m{i}").alias("mean_z"),
            F.sqrt(f"q{i}").alias("rms_z"),
        )
        for i in features
    ]
    return per_app.select("app", "packets", F.inline(F.array(*entries)))


def context_drift(new: DataFrame, old: DataFrame, scaler: FeatureScaler) -> DataFrame:
    """How far each app's new packets lie from what the scaler was fitted on, feature by feature.

    ``mean_z`` and ``rms_z`` would be near 0 and 1 without drift; ``stored_mean_z`` is the mean of the
    same app's old packets, null where it has none. The scaler is applied as it is.
    """
    stored = standardized_moments(old, scaler).select("app", "position", F.col("mean_z").alias("stored_mean_z"))
    return standardized_moments(new, scaler).join(stored, ["app", "position"], "left").select(
        "app", "position", "feature", "packets", "mean_z", "rms_z", "stored_mean_z"
    )
