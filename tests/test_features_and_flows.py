"""Golden cases for flow statistics, scaling, labels and metrics."""

from __future__ import annotations

import bisect
import math
import os

import pytest
from pyspark.sql import functions as F
from flowlens.operators import features, flows
from flowlens.operators.features import FeatureScaler, LabelDictionary
from flowlens.schema import CLEAN_PACKET_SCHEMA, FEATURES


def _clean(spark, rows):
    """Clean packets from (flow id, ms, ip_len, app) tuples; other fields fixed."""
    base = 1_772_496_000 * 10**9
    out = []
    for i, (flow, ms, ip_len, app) in enumerate(rows):
        values = {f.name: None for f in CLEAN_PACKET_SCHEMA.fields}
        values.update(
            source_file=f"{app}_a_1.csv", frame_number=i + 1, frame_len=100.0, ip_len=ip_len,
            ip_src=f"10.0.0.{flow}", src_port=1000, ip_dst="10.0.1.1", dst_port=443,
            protocol="TCP", timestamp_ns=base + ms * 1_000_000, action="a", app=app,
        )
        out.append(tuple(values[f.name] for f in CLEAN_PACKET_SCHEMA.fields))
    return spark.createDataFrame(out, CLEAN_PACKET_SCHEMA)


def test_flow_statistics_golden(spark):
    rows = [(1, 0, 100.0, "a"), (1, 10, 200.0, "a"), (1, 40, 600.0, "a"),
            (2, 0, 100.0, "a"), (2, 10, 200.0, "a"), (3, 0, 100.0, "a")]
    got = {r["ip_src"]: r for r in flows.flow_statistics(_clean(spark, rows)).collect()}
    one, two, three = got["10.0.0.1"], got["10.0.0.2"], got["10.0.0.3"]
    assert (one["total_num_pkts"], one["total_num_bytes"]) == (3, 900.0)
    assert (one["min_pkt_size"], one["max_pkt_size"], one["mean_pkt_size"]) == (100.0, 600.0, 300.0)
    assert one["std_pkt_size"] == pytest.approx(264.575131)
    assert (one["min_iat"], one["max_iat"], one["mean_iat"]) == pytest.approx((0.01, 0.03, 0.02))
    assert one["std_iat"] == pytest.approx(0.014142, rel=1e-4) and one["dur"] == pytest.approx(0.04)
    assert two["std_pkt_size"] == pytest.approx(70.710678) and two["std_iat"] is None
    assert two["dur"] == pytest.approx(0.01)
    assert three["std_pkt_size"] is None and three["min_iat"] is None and three["dur"] == 0.0


def test_flow_size_stats_without_lengths(spark):
    rows = [(1, 0, None, "a"), (1, 5, None, "a")]
    r = flows.flow_size_stats(_clean(spark, rows)).first()
    assert (r["total_num_pkts"], r["total_num_bytes"], r["min_pkt_size"], r["std_pkt_size"]) == (2, 0.0, None, None)


def test_scaler_golden(spark):
    rows = [(1, 0, 1.0, "a"), (1, 1, 2.0, "a"), (1, 2, 3.0, "a")]
    clean = _clean(spark, rows).withColumn("udp_length", F.lit(5.0))
    clean = clean.withColumn("ip_ttl", F.when(F.col("frame_number") == 1, None).otherwise((F.col("frame_number") - 1) * 3.0))
    scaler = FeatureScaler.fit(clean)
    out = sorted(features.standardize_features(clean, scaler).collect(), key=lambda r: r["frame_number"])
    pos = {f: i for i, f in enumerate(FEATURES)}
    z = [-1.224745, 0.0, 1.224745]
    assert [r["features"][pos["ip_len"]] for r in out] == pytest.approx(z, abs=1e-6)
    assert [r["features"][pos["ip_ttl"]] for r in out] == pytest.approx(z, abs=1e-6)
    assert [r["features"][pos["udp_length"]] for r in out] == [0.0, 0.0, 0.0]
    assert [r["features"][pos["tcp_len"]] for r in out] == [0.0, 0.0, 0.0]


def test_labels_in_code_point_order(spark):
    rows = [(1, 0, 1.0, "maps"), (1, 1, 1.0, "maps"), (1, 2, 1.0, "Zoom"), (1, 3, 1.0, "chat"), (1, 4, 1.0, "météo")]
    clean = _clean(spark, rows)
    labels = LabelDictionary.fit(clean)
    assert labels.apps == ("Zoom", "chat", "maps", "météo")
    table = {r["app"]: r["label"] for r in features.label_table(clean).collect()}
    assert table == {"Zoom": 0, "chat": 1, "maps": 2, "météo": 3}
    encoded = clean.select(labels.encode(F.col("app")).alias("l")).collect()
    assert [r["l"] for r in encoded] == [2, 2, 0, 1, 3]
