"""Per-frame views of the raw capture rows: protocol, ports, time, features and delivery checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions import (
    app_from_name,
    epoch_nanos,
    nanos_to_timestamp,
    numeric_value,
    transport_ports,
    transport_protocol,
)
from flowlens.operators.cleaning import (
    drop_loopback,
    drop_non_ip,
    latest_delivery,
    unwrap_inner_header,
)
from flowlens.schema import FEATURES, NESTED_IP_FIELDS, PACKET_ID

NANOS_PER_HOUR = 3600 * 1_000_000_000


def epoch_micros(df: DataFrame, name: str) -> Column:
    """Microseconds since 1970 of a timestamp column, with or without a time zone.

    A zone-less timestamp is read as UTC whatever the session time zone is.
    """
    if isinstance(df.schema[name].dataType, T.TimestampNTZType):
        return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{name}`)")
    return F.unix_micros(F.col(name))


def frames(raw: DataFrame, *columns: str) -> DataFrame:
    """One row per frame (its latest delivery) with the given raw columns."""
    return latest_delivery(raw.select(*PACKET_ID, *columns, "ingested_at")).select(*PACKET_ID, *columns)


def ip_frames(raw: DataFrame, *columns: str) -> DataFrame:
    """One row per frame delivered with an IP header (the latest such delivery), with the given raw columns."""
    return frames(drop_non_ip(raw), *columns)


def protocol_of_frames(raw: DataFrame) -> DataFrame:
    """Transport protocol of each IP frame, from which transport fields are present."""
    rows = ip_frames(raw, "tcp_len", "udp_length")
    return rows.select(*PACKET_ID, transport_protocol().alias("protocol"))


def ports_of_frames(raw: DataFrame) -> DataFrame:
    """Protocol and source / destination port of each IP frame."""
    rows = ip_frames(raw, "tcp_len", "udp_length", "tcp_srcport", "tcp_dstport", "udp_srcport", "udp_dstport")
    protocol = transport_protocol()
    src, dst = transport_ports(protocol)
    return rows.select(*PACKET_ID, protocol.alias("protocol"), src.alias("src_port"), dst.alias("dst_port"))


def times_of_frames(raw: DataFrame) -> DataFrame:
    """Capture time of every frame as UTC epoch nanoseconds (null when unparseable)."""
    return frames(raw, "frame_time").select(*PACKET_ID, epoch_nanos("frame_time").alias("timestamp_ns"))


def timestamps_of_frames(raw: DataFrame) -> DataFrame:
    """Capture times in nanoseconds and as timestamps rounded down to microseconds."""
    return times_of_frames(raw).withColumn("ts", nanos_to_timestamp("timestamp_ns"))


def inner_headers(raw: DataFrame) -> DataFrame:
    """IP fields of each IP frame with the inner header's values of tunnelled frames."""
    return unwrap_inner_header(ip_frames(raw, *NESTED_IP_FIELDS)).select(*PACKET_ID, *NESTED_IP_FIELDS)


def non_loopback_frames(raw: DataFrame) -> DataFrame:
    """IP frames whose inner addresses are not 127.0.0.1."""
    return drop_loopback(inner_headers(raw)).select(*PACKET_ID, "ip_src", "ip_dst")


def numeric_features(raw: DataFrame) -> DataFrame:
    """The 14 numeric fields of each non-loopback IP frame, as doubles (inner header values)."""
    wanted = list(dict.fromkeys([*NESTED_IP_FIELDS, *FEATURES]))
    rows = drop_loopback(unwrap_inner_header(ip_frames(raw, *wanted)))
    return rows.select(*PACKET_ID, *[numeric_value(f).alias(f) for f in FEATURES])


def ip_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that carry an IP header; repeated deliveries are all kept."""
    return drop_non_ip(raw).select(*PACKET_ID, "ip_src", "ip_dst", "ingested_at")


def duplicate_frames(raw: DataFrame) -> DataFrame:
    """Frames delivered more than once: copies, distinct versions, receive times, same content.

    ``same_content`` compares every column but ``ingested_at``; nulls are equal. Two independent 64-bit hashes
    stand for a row's content, so that the one shuffle moves them and not the rows.
    """
    content = [c for c in raw.columns if c not in PACKET_ID and c != "ingested_at"]
    # A hash passes over nulls, so their places are hashed as well.
    nulls = F.array(*[F.col(c).isNull() for c in content])
    hashes = [F.xxhash64(nulls, *content).alias("_h1"), F.xxhash64(F.lit("second"), nulls, *content).alias("_h2")]
    rows = raw.select(*PACKET_ID, "ingested_at", *hashes).repartition(*PACKET_ID)
    versions = rows.groupBy(*PACKET_ID, "ingested_at", "_h1", "_h2").agg(F.count(F.lit(1)).alias("_n"))
    per_frame = versions.groupBy(*PACKET_ID).agg(
        F.sum("_n").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
        ((F.min("_h1") == F.max("_h1")) & (F.min("_h2") == F.max("_h2"))).alias("same_content"),
    )
    return per_frame.where(F.col("copies") > 1)


def late_arrivals(raw: DataFrame, lateness_ns: int = NANOS_PER_HOUR) -> DataFrame:
    """Per app: rows, rows with a parseable time, rows received more than ``lateness_ns`` late,
    and the largest delay in seconds. Every delivered row counts."""
    captured = epoch_nanos("frame_time")
    received = epoch_micros(raw, "ingested_at") * F.lit(1000)
    delay = received - captured
    rows = raw.select(app_from_name("source_file").alias("app"), captured.alias("_t"), delay.alias("_delay"))
    return rows.groupBy("app").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_t").alias("timed_rows"),
        F.count_if(F.col("_delay") > lateness_ns).alias("late_rows"),
        (F.max("_delay") / F.lit(1e9)).alias("max_delay_seconds"),
    )


def out_of_order_frames(raw: DataFrame, bucket_frames: int = 65_536) -> DataFrame:
    """Frames whose capture time is earlier than that of the nearest preceding parsed frame of
    the same file (frames in frame-number order; frames whose time does not parse are skipped).

    A file can be very large, so frames are partitioned by ``(file, frame_number bucket)``. The
    predecessor of a bucket's first frame is the last frame of the nearest earlier non-empty
    bucket, found from one summary row per bucket.
    """
    timed = times_of_frames(raw).where(F.col("timestamp_ns").isNotNull())
    timed = timed.withColumn("_b", F.floor(F.col("frame_number") / F.lit(bucket_frames)).cast("long"))
    w = Window.partitionBy("source_file", "_b").orderBy("frame_number")
    local = timed.withColumns(
        {
            "_prev_frame": F.lag("frame_number").over(w),
            "_prev_ns": F.lag("timestamp_ns").over(w),
        }
    )
    last = timed.groupBy("source_file", "_b").agg(F.max(F.struct("frame_number", "timestamp_ns")).alias("_last"))
    by_bucket = Window.partitionBy("source_file").orderBy("_b")
    carried = last.select("source_file", "_b", F.lag("_last").over(by_bucket).alias("_carry"))
    joined = local.join(carried, ["source_file", "_b"])
    prev_frame = F.coalesce(F.col("_prev_frame"), F.col("_carry.frame_number"))
    prev_ns = F.when(F.col("_prev_frame").isNotNull(), F.col("_prev_ns")).otherwise(F.col("_carry.timestamp_ns"))
    result = joined.select(
        "source_file",
        "frame_number",
        prev_frame.alias("previous_frame"),
        "timestamp_ns",
        prev_ns.alias("previous_ns"),
    )
    return result.where(F.col("timestamp_ns") < F.col("previous_ns")).withColumn(
        "back_ns", F.col("previous_ns") - F.col("timestamp_ns")
    )
