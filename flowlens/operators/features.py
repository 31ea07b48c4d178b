"""Packet features: zero-filling, the feature vector, the fitted scaler and the label dictionary.

The scaler (per-feature mean and population deviation) and the label dictionary (apps in
code-point order) are fitted transforms: fitting runs one aggregation over the packets and keeps
the small result (14 pairs of numbers, one name per class) on the driver, as MLlib models do.
Applying them is a per-row expression with no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.operators.common import BROADCAST_ROW_LIMIT
from flowlens.schema import FEATURES, LABEL_SCHEMA, PACKET_ID, SCALER_SCHEMA

PORTS = ("src_port", "dst_port")


def fill_missing(clean: DataFrame) -> DataFrame:
    """Null features and ports become 0; other columns are untouched."""
    return clean.fillna(0.0, subset=list(FEATURES)).fillna(0, subset=list(PORTS))


def feature_vector(columns=FEATURES) -> Column:
    """The features as one array, in the order that fixes a context's last axis."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def assemble_features(clean: DataFrame) -> DataFrame:
    """Per packet: identity, flow key, time, the 14-value feature vector and app."""
    filled = fill_missing(clean)
    return filled.select(
        *PACKET_ID,
        "ip_src",
        "src_port",
        "ip_dst",
        "dst_port",
        "protocol",
        "timestamp_ns",
        feature_vector().alias("features"),
        "app",
    )


def scaler_statistics(clean: DataFrame) -> DataFrame:
    """The scaler as a table: position, feature, mean and scale (population deviation, 1 if 0).

    One global aggregation over the zero-filled features (partial sums per task, one row out).
    """
    filled = fill_missing(clean)
    aggs = []
    for i, f in enumerate(FEATURES):
        aggs.append(F.avg(f).alias(f"m{i}"))
        aggs.append(F.stddev_pop(f).alias(f"s{i}"))
    stats = filled.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f).alias("feature"),
                F.col(f"m{i}").alias("mean"),
                F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("scale"),
            )
            for i, f in enumerate(FEATURES)
        ]
    )
    return stats.select(F.inline(entries))


@dataclass(frozen=True)
class FeatureScaler:
    """Fitted standardization: ``(x - mean) / scale`` per feature."""

    means: tuple[float, ...]
    scales: tuple[float, ...]
    features: tuple[str, ...] = FEATURES

    @classmethod
    def fit(cls, clean: DataFrame) -> FeatureScaler:
        return cls.from_frame(scaler_statistics(clean))

    @classmethod
    def from_frame(cls, table: DataFrame) -> FeatureScaler:
        rows = sorted(table.collect(), key=lambda r: r["position"])
        return cls(
            means=tuple(r["mean"] if r["mean"] is not None else 0.0 for r in rows),
            scales=tuple(r["scale"] if r["scale"] is not None else 1.0 for r in rows),
            features=tuple(r["feature"] for r in rows),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i, f, float(m), float(s)) for i, (f, m, s) in enumerate(zip(self.features, self.means, self.scales))]
        return spark.createDataFrame(rows, SCALER_SCHEMA)

    def transform(self, vector: Column) -> Column:
        """Standardize an array column of features."""
        return F.array(
            *[(vector.getItem(i) - F.lit(m)) / F.lit(s) for i, (m, s) in enumerate(zip(self.means, self.scales))]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_frame(spark).coalesce(1).write.mode("errorifexists").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureScaler:
        return cls.from_frame(spark.read.schema(SCALER_SCHEMA).parquet(path))


def label_table(clean: DataFrame) -> DataFrame:
    """The label dictionary as a table: each distinct app with its 0-based code-point rank.

    The window runs over the distinct apps only, one row per class.
    """
    apps = clean.select("app").distinct()
    return apps.select(
        (F.row_number().over(Window.orderBy("app")) - 1).cast("int").alias("label"), "app"
    )


def class_count(clean: DataFrame) -> DataFrame:
    """Number of distinct apps among the packets (exact; case and accents matter)."""
    return clean.agg(F.count_distinct("app").cast("long").alias("classes"))


@dataclass(frozen=True)
class LabelDictionary:
    """Fitted label encoding: ``apps[label]`` is the app of a label."""

    apps: tuple[str, ...]

    @classmethod
    def fit(cls, clean: DataFrame, max_classes: int = BROADCAST_ROW_LIMIT) -> LabelDictionary:
        apps = clean.select("app").distinct().limit(max_classes + 1).collect()
        if len(apps) > max_classes:
            raise ValueError(f"more than {max_classes} classes")
        return cls(apps=tuple(sorted(r["app"] for r in apps)))

    @classmethod
    def from_frame(cls, table: DataFrame) -> LabelDictionary:
        rows = sorted(table.collect(), key=lambda r: r["label"])
        return cls(apps=tuple(r["app"] for r in rows))

    @property
    def size(self) -> int:
        return len(self.apps)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(enumerate(self.apps)), LABEL_SCHEMA)

    def _map(self, keys, values) -> Column:
        pairs = []
        for k, v in zip(keys, values):
            pairs += [F.lit(k), F.lit(v)]
        return F.create_map(*pairs)

    def encode(self, app: Column) -> Column:
        """Label of an app; null for an app the dictionary lacks."""
        if not self.apps:
            return F.lit(None).cast("int")
        return F.try_element_at(self._map(self.apps, range(len(self.apps))), app).cast("int")

    def decode(self, label: Column) -> Column:
        """App of a label; null for a label out of range."""
        if not self.apps:
            return F.lit(None).cast("string")
        return F.try_element_at(self._map(range(len(self.apps)), self.apps), label)

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_frame(spark).coalesce(1).write.mode("errorifexists").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LabelDictionary:
        return cls.from_frame(spark.read.schema(LABEL_SCHEMA).parquet(path))


def standardize_features(clean: DataFrame, scaler: FeatureScaler) -> DataFrame:
    """Per packet: identity and the standardized feature vector."""
    assembled = assemble_features(clean)
    return assembled.select(*PACKET_ID, scaler.transform(F.col("features")).alias("features"))


def class_balance(clean: DataFrame) -> DataFrame:
    """Packets per app label and each label's share of all packets."""
    per_app = clean.groupBy("app").agg(F.count(F.lit(1)).alias("packets"))
    # Both windows run over the per-app counts, one row per class.
    everything = Window.partitionBy()
    return per_app.select(
        (F.row_number().over(Window.orderBy("app")) - 1).cast("int").alias("label"),
        "app",
        "packets",
        (F.col("packets") / F.sum("packets").over(everything)).alias("share"),
    )
