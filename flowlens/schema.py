"""Column names, field lists and constants shared by every job.

Capture files are exports of a packet analyzer: one row per frame, one column per dissector
field. Field names are dotted in the files (``ip.src``) and spelled with underscores in tables
(``ip_src``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 25 capture fields a job needs, in the analyzer's usual column order.
REQUIRED_CAPTURE_FIELDS = (
    "frame.number", "frame.time", "frame.len", "frame.cap_len",
    "ip.hdr_len", "ip.dsfield.ecn", "ip.len", "ip.frag_offset", "ip.ttl",
    "ip.proto", "ip.src", "ip.dst",
    "tcp.hdr_len", "tcp.len", "tcp.srcport", "tcp.dstport", "tcp.flags.ns", "tcp.flags.fin",
    "tcp.window_size_value", "tcp.urgent_pointer", "tcp.option_kind", "tcp.option_len",
    "udp.srcport", "udp.dstport", "udp.length",
)


def column_name(field: str) -> str:
    """Table column name of a dotted capture field: ``ip.dsfield.ecn`` -> ``ip_dsfield_ecn``."""
    return field.replace(".", "_")


RAW_COLUMNS = tuple(column_name(f) for f in REQUIRED_CAPTURE_FIELDS)

# The 14 numeric features, in the order that fixes the last axis of a context.
FEATURES = (
    "frame_len", "frame_cap_len", "ip_hdr_len", "ip_dsfield_ecn", "ip_len", "ip_frag_offset",
    "ip_ttl", "tcp_hdr_len", "tcp_len", "tcp_flags_ns", "tcp_flags_fin",
    "tcp_window_size_value", "tcp_urgent_pointer", "udp_length",
)

# IP fields that hold one value per IP header ("outer,inner") in tunnelled frames.
NESTED_IP_FIELDS = (
    "ip_src", "ip_dst", "ip_hdr_len", "ip_len", "ip_ttl", "ip_dsfield_ecn", "ip_frag_offset",
)

# A packet's identity: capture files number their frames from 1.
PACKET_ID = ("source_file", "frame_number")

# A flow is directional: packets sharing source, destination and transport protocol.
FLOW_KEY = ("ip_src", "src_port", "ip_dst", "dst_port", "protocol")

LOOPBACK_ADDRESS = "127.0.0.1"

# Packets of one burst are at most this many microseconds apart.
BURST_GAP_US = 30_000

# Neighbours taken on each side of a packet for its context (7 slots in all).
CONTEXT_RADIUS = 3

RAW_PACKET_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("frame_number", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS if c != "frame_number"]
    + [T.StructField("ingested_at", T.TimestampType())]
)

CLEAN_PACKET_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("frame_number", T.LongType())]
    + [T.StructField(f, T.DoubleType()) for f in FEATURES]
    + [
        T.StructField("ip_src", T.StringType()),
        T.StructField("src_port", T.IntegerType()),
        T.StructField("ip_dst", T.StringType()),
        T.StructField("dst_port", T.IntegerType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("timestamp_ns", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("app", T.StringType()),
    ]
)

CLEAN_COLUMNS = tuple(f.name for f in CLEAN_PACKET_SCHEMA.fields)

CONTEXT_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("frame_number", T.LongType()),
        T.StructField("context", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("label", T.IntegerType()),
    ]
)

SCALER_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
    ]
)

LABEL_SCHEMA = T.StructType(
    [T.StructField("label", T.IntegerType()), T.StructField("app", T.StringType())]
)
