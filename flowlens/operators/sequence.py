"""Ordering packets within flows: positions, gaps, bursts and neighbour contexts.

A flow is directional, ``(ip_src, src_port, ip_dst, dst_port, protocol)`` with null ports read
as 0, ordered by ``timestamp_ns`` then ``(source_file, frame_number)``. One flow can hold a large
share of all packets, so no operator here partitions by the flow alone: packets are partitioned
by ``(flow, time bucket)`` and everything that spans buckets is carried by small per-bucket
summaries.

* ``flow_sequence`` numbers packets within their flow and splits flows into bursts. One
  packet-sized shuffle on ``(flow, bucket)`` and one of the times alone; per bucket one summary row
  (count, first and last time, break positions) whose running sums over the flow's buckets give
  global positions; the summaries join back on ``(flow, bucket)``.
* ``context_windows`` needs only a packet's three neighbours on each side within its burst, and
  such neighbours lie at most three burst gaps (about 90 ms) away. Packets within that distance
  of a bucket edge are copied into the neighbouring bucket as a halo, so one shuffle and one
  window pass give every context with no global step.

Rows per task are bounded by a flow's packet rate times ``bucket_ns``, not by flow size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flowlens.functions import floor_div, gap_breaks_burst
from flowlens.operators.common import with_flow_key
from flowlens.schema import BURST_GAP_US, CONTEXT_RADIUS, FLOW_KEY

# Packets of a flow are ordered by time, ties broken by packet identity.
FLOW_ORDER = ("timestamp_ns", "source_file", "frame_number")

# Width of the time buckets that split a flow into independently processed parts.
DEFAULT_BUCKET_NS = 10 * 1_000_000_000

_BUCKET = "_bucket"


def _bucketed(df: DataFrame, bucket_ns: int) -> DataFrame:
    return with_flow_key(df).withColumn(_BUCKET, floor_div(F.col("timestamp_ns"), bucket_ns))


def _breaks(gap: Column, gap_limit_us: int) -> Column:
    return gap_breaks_burst(gap, gap_limit_us)


def _with_breaks(keyed: DataFrame, in_bucket: WindowSpec, gap_limit_us: int) -> DataFrame:
    """Add each packet's place in its bucket (``_lp``), the gap before it and whether a burst breaks there."""
    placed = keyed.withColumns(
        {
            "_lp": F.row_number().over(in_bucket),
            "_gap_local": F.col("timestamp_ns") - F.lag("timestamp_ns").over(in_bucket),
        }
    )
    inner_break = F.col("_gap_local").isNotNull() & _breaks(F.col("_gap_local"), gap_limit_us)
    return placed.withColumn("_inner_break", inner_break)


def flow_sequence(
    packets: DataFrame,
    bucket_ns: int = DEFAULT_BUCKET_NS,
    gap_limit_us: int = BURST_GAP_US,
) -> DataFrame:
    """Each packet with its place in its flow and its burst.

    Adds ``flow_position`` (1-based), ``flow_packets``, ``gap_ns`` (time since the flow's
    previous packet, null for the first), ``burst_index`` (1-based within the flow),
    ``burst_position`` and ``burst_packets``. A burst breaks before a packet whose gap, in whole
    microseconds rounded down, exceeds ``gap_limit_us``. Null ports become 0.
    """
    keyed = _bucketed(packets, bucket_ns)
    in_bucket = Window.partitionBy(*FLOW_KEY, _BUCKET).orderBy(*FLOW_ORDER)
    upto_here = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    break_lp = F.when(F.col("_inner_break"), F.col("_lp"))

    local = _with_breaks(keyed, in_bucket, gap_limit_us).withColumn("_break_lp", break_lp)
    # The next break in the same order, so that packets are sorted once.
    keys, order = ", ".join((*FLOW_KEY, _BUCKET)), ", ".join(FLOW_ORDER)
    next_break = f"lead(_break_lp) IGNORE NULLS OVER (PARTITION BY {keys} ORDER BY {order})"
    local = local.withColumns(
        {
            "_cum_inner": F.sum(F.col("_inner_break").cast("long")).over(upto_here),
            "_last_break_lp": F.max("_break_lp").over(upto_here),
            "_next_break_lp": F.expr(next_break),
        }
    )

    # Packets of the same time never have a break between them, so the summaries need the times only.
    times = keyed.select(*FLOW_KEY, _BUCKET, "timestamp_ns")
    times = _with_breaks(times, Window.partitionBy(*FLOW_KEY, _BUCKET).orderBy("timestamp_ns"), gap_limit_us)
    # One summary row per (flow, bucket); running sums over a flow's buckets place each bucket.
    summary = times.groupBy(*FLOW_KEY, _BUCKET).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("timestamp_ns").alias("_first_ts"),
        F.max("timestamp_ns").alias("_last_ts"),
        F.sum(F.col("_inner_break").cast("long")).alias("_inner_breaks"),
        F.min(break_lp).alias("_first_inner_lp"),
        F.max(break_lp).alias("_last_inner_lp"),
    )
    by_bucket = Window.partitionBy(*FLOW_KEY).orderBy(_BUCKET)
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*FLOW_KEY).orderBy(F.col(_BUCKET).desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = by_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    summary = summary.withColumns(
        {
            "_pos_before": F.coalesce(F.sum("_n").over(before), F.lit(0)),
            "_flow_packets": F.sum("_n").over(whole),
            "_prev_last_ts": F.lag("_last_ts").over(by_bucket),
        }
    )
    summary = summary.withColumn(
        "_first_break", _breaks(F.col("_first_ts") - F.col("_prev_last_ts"), gap_limit_us)
    )
    first_break_pos = F.col("_pos_before") + F.when(F.col("_first_break"), F.lit(1)).otherwise(
        F.col("_first_inner_lp")
    )
    last_break_pos = F.col("_pos_before") + F.coalesce(
        F.col("_last_inner_lp"), F.when(F.col("_first_break"), F.lit(1))
    )
    summary = summary.withColumns(
        {
            "_breaks_before": F.coalesce(
                F.sum(F.col("_inner_breaks") + F.col("_first_break").cast("long")).over(before), F.lit(0)
            ),
            "_carry_start": F.max(last_break_pos).over(before),
            "_next_start": F.min(first_break_pos).over(later),
        }
    ).select(
        *FLOW_KEY,
        _BUCKET,
        "_pos_before",
        "_flow_packets",
        "_prev_last_ts",
        "_first_break",
        "_breaks_before",
        "_carry_start",
        "_next_start",
    )

    joined = local.join(summary, [*FLOW_KEY, _BUCKET])
    position = F.col("_pos_before") + F.col("_lp")
    first_in_bucket = F.col("_lp") == 1
    start = (
        F.when(F.col("_last_break_lp").isNotNull(), F.col("_pos_before") + F.col("_last_break_lp"))
        .when(F.col("_first_break"), F.col("_pos_before") + 1)
        .otherwise(F.col("_carry_start"))
    )
    end = F.when(
        F.col("_next_break_lp").isNotNull(), F.col("_pos_before") + F.col("_next_break_lp") - 1
    ).otherwise(F.coalesce(F.col("_next_start"), F.col("_flow_packets") + 1) - 1)
    result = joined.withColumns(
        {
            "flow_position": position.cast("long"),
            "flow_packets": F.col("_flow_packets").cast("long"),
            "gap_ns": F.when(first_in_bucket, F.col("timestamp_ns") - F.col("_prev_last_ts")).otherwise(
                F.col("_gap_local")
            ),
            "burst_index": (
                F.col("_breaks_before") + F.col("_first_break").cast("long") + F.col("_cum_inner")
            ).cast("long"),
            "_start": start,
            "_end": end,
        }
    )
    result = result.withColumns(
        {
            "burst_position": (F.col("flow_position") - F.col("_start") + 1).cast("long"),
            "burst_packets": (F.col("_end") - F.col("_start") + 1).cast("long"),
        }
    )
    return result.drop(*[c for c in result.columns if c.startswith("_")])


def context_windows(
    packets: DataFrame,
    value_col: str = "features",
    radius: int = CONTEXT_RADIUS,
    bucket_ns: int = DEFAULT_BUCKET_NS,
    gap_limit_us: int = BURST_GAP_US,
    keep: Sequence[str] = (),
    output_col: str = "context",
) -> DataFrame:
    """Each packet with the values of its ``radius`` burst neighbours on each side.

    For packet i of a burst of n packets, slot ``k + radius`` holds the value of packet
    ``min(max(i + k, 1), n)``: the burst's edge packet is repeated as padding, so a lone packet
    appears ``2 * radius + 1`` times. Returns ``source_file, frame_number``, the columns in
    ``keep`` and ``output_col``.
    """
    # The farthest in-burst neighbour is at most `radius` gaps of under (limit + 1) µs away.
    halo_ns = radius * (gap_limit_us + 1) * 1000
    if bucket_ns < halo_ns:
        raise ValueError(f"bucket_ns must be at least {halo_ns} for a radius of {radius}")
    keyed = _bucketed(packets, bucket_ns)
    offset = F.col("timestamp_ns") - F.col(_BUCKET) * F.lit(bucket_ns)
    b = F.col(_BUCKET)
    targets = F.array_compact(
        F.array(
            F.when(offset < halo_ns, b - 1),
            b,
            F.when(offset >= bucket_ns - halo_ns, b + 1),
        )
    )
    rows = keyed.select(
        *FLOW_KEY,
        *FLOW_ORDER,
        *keep,
        F.col(value_col).alias("_v"),
        b.alias("_home"),
        F.explode(targets).alias(_BUCKET),
    )
    w = Window.partitionBy(*FLOW_KEY, _BUCKET).orderBy(*FLOW_ORDER)
    ts = F.col("timestamp_ns")
    exprs = {}
    for k in range(1, radius + 1):
        exprs[f"_pts{k}"] = F.lag(ts, k).over(w)
        exprs[f"_nts{k}"] = F.lead(ts, k).over(w)
        exprs[f"_pv{k}"] = F.lag("_v", k).over(w)
        exprs[f"_nv{k}"] = F.lead("_v", k).over(w)
    windowed = rows.withColumns(exprs).where(F.col(_BUCKET) == F.col("_home"))

    def chain(times: list[Column]) -> Column:
        # Number of consecutive in-burst neighbours along `times` (self first), capped at radius.
        count = F.lit(0)
        linked = F.lit(True)
        for near, far in zip(times, times[1:]):
            linked = linked & far.isNotNull() & ~_breaks(F.abs(near - far), gap_limit_us)
            count = count + linked.cast("int")
        return count

    back = chain([ts] + [F.col(f"_pts{k}") for k in range(1, radius + 1)])
    ahead = chain([ts] + [F.col(f"_nts{k}") for k in range(1, radius + 1)])
    windowed = windowed.withColumns({"_back": back, "_ahead": ahead})

    def pick(prefix: str, reach: Column, k: int) -> Column:
        # Value of the neighbour min(k, reach) steps away (0 steps = the packet itself).
        expr = F.col("_v")
        for j in range(1, k + 1):
            expr = F.when(reach >= j, F.col(f"{prefix}{j}")).otherwise(expr)
        return expr

    slots = [pick("_pv", F.col("_back"), k) for k in range(radius, 0, -1)]
    slots += [F.col("_v")]
    slots += [pick("_nv", F.col("_ahead"), k) for k in range(1, radius + 1)]
    return windowed.select("source_file", "frame_number", *keep, F.array(*slots).alias(output_col))
