"""Flow ordering, bursts and contexts: a golden case and a brute-force comparison."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowlens.operators.sequence import context_windows, flow_sequence
from tests.plans import plan_text

SCHEMA = (
    "source_file string, frame_number long, ip_src string, src_port int, ip_dst string, "
    "dst_port int, protocol string, timestamp_ns long, features array<double>"
)

# One flow of one feature: packet 3 follows a gap of exactly 30 ms, packet 8 one of 30.001 ms.
GOLDEN_TIMES_US = [0, 10000, 40000, 60000, 80000, 100000, 120000, 150001, 160000, 500000]
GOLDEN_CONTEXTS = [
    [10, 10, 10, 10, 20, 30, 40],
    [10, 10, 10, 20, 30, 40, 50],
    [10, 10, 20, 30, 40, 50, 60],
    [10, 20, 30, 40, 50, 60, 70],
    [20, 30, 40, 50, 60, 70, 70],
    [30, 40, 50, 60, 70, 70, 70],
    [40, 50, 60, 70, 70, 70, 70],
    [80, 80, 80, 80, 90, 90, 90],
    [80, 80, 80, 90, 90, 90, 90],
    [100, 100, 100, 100, 100, 100, 100],
]


def _golden_rows(with_reverse: bool):
    base = 1_772_496_000 * 10**9
    rows = [
        ("f.csv", i + 1, "10.0.0.1", 1000, "10.0.0.2", 443, "TCP", base + t * 1000, [float(10 * (i + 1))])
        for i, t in enumerate(GOLDEN_TIMES_US)
    ]
    if with_reverse:
        rows.append(("f.csv", 99, "10.0.0.2", 443, "10.0.0.1", 1000, "TCP", base + 45000 * 1000, [999.0]))
    return rows


@pytest.mark.parametrize("bucket_ns", [10 * 10**9, 100_000_000, 95_000_000])
@pytest.mark.parametrize("with_reverse", [False, True])
def test_golden_contexts(spark, bucket_ns, with_reverse):
    df = spark.createDataFrame(_golden_rows(with_reverse), SCHEMA)
    got = {
        r["frame_number"]: [v[0] for v in r["context"]]
        for r in context_windows(df, bucket_ns=bucket_ns).collect()
    }
    for i, expected in enumerate(GOLDEN_CONTEXTS):
        assert got[i + 1] == [float(x) for x in expected]
    seq = {r["frame_number"]: r for r in flow_sequence(df, bucket_ns=bucket_ns).collect()}
    assert [seq[i]["burst_index"] for i in range(1, 11)] == [1] * 7 + [2, 2, 3]
    assert [seq[i]["burst_packets"] for i in range(1, 11)] == [7] * 7 + [2, 2, 1]
    assert [seq[i]["flow_position"] for i in range(1, 11)] == list(range(1, 11))
    assert seq[3]["gap_ns"] == 30_000_000 and seq[8]["gap_ns"] == 30_001_000


def _brute_force(rows):
    """Positions, bursts and contexts computed directly in Python."""
    flows = {}
    for r in rows:
        flows.setdefault(r[2:7], []).append(r)
    out = {}
    for members in flows.values():
        members.sort(key=lambda r: (r[7], r[0], r[1]))
        bursts, current = [], []
        for k, r in enumerate(members):
            if k and (r[7] - members[k - 1][7]) // 1000 > 30000:
                bursts.append(current)
                current = []
            current.append(r)
        bursts.append(current)
        position = 0
        for b_index, burst in enumerate(bursts, start=1):
            n = len(burst)
            for i, r in enumerate(burst, start=1):
                position += 1
                ctx = [burst[min(max(i + k, 1), n) - 1][8] for k in range(-3, 4)]
                gap = r[7] - members[position - 2][7] if position > 1 else None
                out[(r[0], r[1])] = (position, len(members), gap, b_index, i, n, ctx)
    return out


@settings(max_examples=12, deadline=None)
@given(
    seed=st.integers(0, 10_000),
    packets=st.integers(1, 60),
    bucket_ms=st.sampled_from([91, 100, 250, 10_000]),
)
def test_matches_brute_force(spark, seed, packets, bucket_ms):
    rng = random.Random(seed)
    base = 1_772_496_000 * 10**9
    rows, t = [], base
    for i in range(packets):
        t += rng.choice([0, 1, 5_000_000, 29_999_999, 30_000_999, 30_001_000, 60_000_000, 3 * 10**9])
        flow = rng.choice([("10.0.0.1", 1, "10.0.0.2", 2, "TCP"), ("10.0.0.2", 2, "10.0.0.1", 1, "TCP")])
        rows.append((f"f{rng.randint(0, 2)}.csv", i, *flow, t, [float(i)]))
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    expected = _brute_force(rows)
    bucket_ns = bucket_ms * 1_000_000
    seq = flow_sequence(df, bucket_ns=bucket_ns).collect()
    ctx = {(r["source_file"], r["frame_number"]): r["context"] for r in context_windows(df, bucket_ns=bucket_ns).collect()}
    assert len(seq) == len(rows) == len(ctx)
    for r in seq:
        key = (r["source_file"], r["frame_number"])
        pos, n_flow, gap, b_index, b_pos, b_n, context = expected[key]
        assert (r["flow_position"], r["flow_packets"], r["gap_ns"]) == (pos, n_flow, gap)
        assert (r["burst_index"], r["burst_position"], r["burst_packets"]) == (b_index, b_pos, b_n)
        assert ctx[key] == context


def test_windows_partition_by_flow_and_bucket(spark):
    df = spark.createDataFrame(_golden_rows(False), SCHEMA)
    for result in (context_windows(df), flow_sequence(df)):
        plan = plan_text(result)
        assert "hashpartitioning(ip_src" in plan and "_bucket" in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert flow_sequence(df).where(F.col("flow_position") > 0).count() == 10


def test_packets_are_sorted_once(spark):
    """Whole packets are put in order once; the summaries of time buckets sort the times alone."""
    plan = plan_text(flow_sequence(spark.createDataFrame(_golden_rows(False), SCHEMA)))
    sorts = re.findall(r"\(\d+\) Sort.*\n(?:Input.*\n)?Arguments: (.*)", plan)
    assert len([s for s in sorts if "frame_number" in s or "_lp" in s]) == 1
