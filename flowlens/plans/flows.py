"""Jobs over the flows and bursts of a capture set's clean packets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators import activity, features, flows, patterns, sampling, separability, sequence
from flowlens.plans.packets import clean_packets
from flowlens.schema import FLOW_KEY, PACKET_ID


def order_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean packet's position in its flow's time order."""
    return flows.order_flows(clean_packets(spark, folder))


def packet_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Time since the flow's previous packet."""
    return flows.packet_gaps(clean_packets(spark, folder))


def segment_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts: maximal runs of a flow whose adjacent gaps are at most 30 ms."""
    return flows.segment_bursts(clean_packets(spark, folder))


def context_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean packet with the raw feature vectors of its burst neighbours."""
    assembled = features.assemble_features(clean_packets(spark, folder))
    return sequence.context_windows(assembled)


def flow_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Packet count and IP length statistics per flow."""
    return flows.flow_size_stats(clean_packets(spark, folder))


def flow_iat_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Inter-arrival statistics and duration per flow."""
    return flows.flow_iat_stats(clean_packets(spark, folder))


def flow_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """The per-flow feature record."""
    return flows.flow_statistics(clean_packets(spark, folder))


def burst_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per burst."""
    return flows.burst_summary(clean_packets(spark, folder))


def top_flows(spark: SparkSession, folder: str) -> DataFrame:
    """The ten flows with the most clean packets."""
    return flows.top_flows(clean_packets(spark, folder))


def frequent_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Flows carrying at least 1% of all clean packets."""
    return flows.frequent_flows(clean_packets(spark, folder))


def app_capture_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per app summary of its clean traffic."""
    return flows.app_capture_summary(clean_packets(spark, folder))


def flow_label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Flows whose packets come from more than one app."""
    return flows.flow_label_conflicts(clean_packets(spark, folder))


def approx_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per app approximate 50th, 90th and 99th percentile gaps."""
    return flows.approx_gap_quantiles(clean_packets(spark, folder))


def approx_distinct_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Per app approximate distinct flows and addresses."""
    return flows.approx_distinct_flows(clean_packets(spark, folder))


def flow_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train / test split by whole flows."""
    split = sampling.flow_holdout_split(clean_packets(spark, folder))
    return split.select(*PACKET_ID, *FLOW_KEY, "split")


def seeded_shuffle(spark: SparkSession, folder: str) -> DataFrame:
    """Clean packets in a seeded order independent of partitioning."""
    return sampling.seeded_shuffle(clean_packets(spark, folder).select(*PACKET_ID))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean packet's split, about 80 / 20, by seed and identity."""
    return sampling.train_test_split(clean_packets(spark, folder).select(*PACKET_ID))


def validation_subset(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded fifth of the training packets, marked for validation."""
    split = sampling.train_test_split(clean_packets(spark, folder).select(*PACKET_ID))
    train = split.where(split["split"] == "train").select(*PACKET_ID)
    return sampling.validation_flag(train)


def flow_bucket_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Packet rate of each flow per time bucket at several bucket widths."""
    return flows.flow_bucket_profile(clean_packets(spark, folder))


def connection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Both directions of each connection, with its opener and the time to the first answer."""
    return flows.connection_summary(clean_packets(spark, folder))


def ambiguous_contexts(spark: SparkSession, folder: str) -> DataFrame:
    """Per app, packets whose context other apps have too."""
    return separability.ambiguous_contexts(clean_packets(spark, folder))


def concurrent_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Per app, the most flows active at one instant and the time with any."""
    return activity.concurrent_flows(clean_packets(spark, folder))


def silent_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Flows that fell silent for more than a minute."""
    clean = clean_packets(spark, folder)
    return activity.silences(activity.flow_pauses(clean), clean)


def app_size_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Packet-size patterns that are frequent in each app's bursts."""
    return patterns.size_patterns(clean_packets(spark, folder))
