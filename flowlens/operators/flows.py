"""Flow-level views of the clean packets: order, gaps, bursts, statistics and summaries.

Per-flow aggregates are grouped aggregations, so Spark combines them map-side and a flow holding
a large share of the packets never reaches one task whole. Anything that needs packets in time
order goes through ``flow_sequence``, which partitions flows by time bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions import floor_div
from flowlens.operators.common import sorted_distinct, with_flow_key
from flowlens.operators.sequence import DEFAULT_BUCKET_NS, flow_sequence
from flowlens.schema import BURST_GAP_US, FLOW_KEY, PACKET_ID


def order_flows(clean: DataFrame, bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Each packet's 1-based position in its flow's time order, with the flow's packet count."""
    seq = flow_sequence(clean, bucket_ns=bucket_ns)
    return seq.select(*PACKET_ID, *FLOW_KEY, "flow_position", "flow_packets")


def packet_gaps(clean: DataFrame, bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Time since the flow's previous packet, in nanoseconds and seconds (null for the first)."""
    seq = flow_sequence(clean, bucket_ns=bucket_ns)
    return seq.select(*PACKET_ID, "gap_ns", (F.col("gap_ns") / F.lit(1e9)).alias("gap_seconds"))


def segment_bursts(
    clean: DataFrame, bucket_ns: int = DEFAULT_BUCKET_NS, gap_limit_us: int = BURST_GAP_US
) -> DataFrame:
    """Each packet's burst within its flow: index, position in the burst and burst size."""
    seq = flow_sequence(clean, bucket_ns=bucket_ns, gap_limit_us=gap_limit_us)
    return seq.select(*PACKET_ID, "burst_index", "burst_position", "burst_packets")


def flow_size_stats(clean: DataFrame) -> DataFrame:
    """Per flow: packet count and statistics of the IP length (sample deviation)."""
    keyed = with_flow_key(clean)
    return keyed.groupBy(*FLOW_KEY).agg(*_size_aggregates())


def _size_aggregates() -> list:
    size = F.col("ip_len")
    return [
        F.count(F.lit(1)).alias("total_num_pkts"),
        F.coalesce(F.sum(size), F.lit(0.0)).alias("total_num_bytes"),
        F.min(size).alias("min_pkt_size"),
        F.max(size).alias("max_pkt_size"),
        F.avg(size).alias("mean_pkt_size"),
        F.stddev_samp(size).alias("std_pkt_size"),
    ]


def _iat_aggregates() -> list:
    gap = F.col("gap_ns") / F.lit(1e9)
    return [
        F.min(gap).alias("min_iat"),
        F.max(gap).alias("max_iat"),
        F.avg(gap).alias("mean_iat"),
        F.stddev_samp(gap).alias("std_iat"),
        # Summed as integers and divided once: equals last minus first timestamp exactly.
        (F.coalesce(F.sum("gap_ns"), F.lit(0)) / F.lit(1e9)).alias("dur"),
    ]


def flow_iat_stats(clean: DataFrame, bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Per flow: statistics of the inter-arrival times in seconds and the duration."""
    seq = flow_sequence(clean, bucket_ns=bucket_ns)
    return seq.groupBy(*FLOW_KEY).agg(F.count(F.lit(1)).alias("packets"), *_iat_aggregates())


def flow_statistics(clean: DataFrame, bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """The per-flow feature record: size and inter-arrival statistics in one aggregation."""
    seq = flow_sequence(clean, bucket_ns=bucket_ns)
    return seq.groupBy(*FLOW_KEY).agg(*_size_aggregates(), *_iat_aggregates())


def burst_summary(
    clean: DataFrame, bucket_ns: int = DEFAULT_BUCKET_NS, gap_limit_us: int = BURST_GAP_US
) -> DataFrame:
    """One row per burst: flow, burst index, size, first and last time, duration and apps."""
    seq = flow_sequence(clean, bucket_ns=bucket_ns, gap_limit_us=gap_limit_us)
    return (
        seq.groupBy(*FLOW_KEY, "burst_index")
        .agg(
            F.count(F.lit(1)).alias("packets"),
            F.min("timestamp_ns").alias("start_ns"),
            F.max("timestamp_ns").alias("end_ns"),
            sorted_distinct("app").alias("apps"),
        )
        .select(
            *FLOW_KEY,
            "burst_index",
            "packets",
            "start_ns",
            "end_ns",
            (F.col("end_ns") - F.col("start_ns")).alias("duration_ns"),
            "apps",
        )
    )


def top_flows(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` flows with the most packets, with byte totals and apps (a top-k report)."""
    keyed = with_flow_key(clean)
    per_flow = keyed.groupBy(*FLOW_KEY).agg(
        F.count(F.lit(1)).alias("packets"),
        F.coalesce(F.sum("ip_len"), F.lit(0.0)).alias("bytes"),
        sorted_distinct("app").alias("apps"),
    )
    order = [F.col("packets").desc(), *[F.col(c).asc() for c in FLOW_KEY]]
    top = per_flow.orderBy(*order).limit(n)
    # `top` has at most n rows; numbering them in one task is bounded by n.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        *FLOW_KEY,
        "packets",
        "bytes",
        "apps",
    )


def frequent_flows(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Flows carrying at least ``share`` of all packets, with their packet counts.

    Counts are exact: a grouped count (combined map-side) filtered against the total, which a
    scalar subquery computes.
    """
    keyed = with_flow_key(clean)
    total = keyed.select(F.count(F.lit(1))).scalar()
    per_flow = keyed.groupBy(*FLOW_KEY).agg(F.count(F.lit(1)).alias("packets"))
    return per_flow.where(F.col("packets") >= F.lit(share) * total)


def app_capture_summary(clean: DataFrame) -> DataFrame:
    """Per app: files, packets, flows, bytes, time span and actions of its clean traffic.

    Distinct files and flows are counted exactly: each (app, file) and (app, flow) pair is
    first reduced to one row by a grouped aggregation, then counted per app.
    """
    keyed = with_flow_key(clean)
    base = keyed.groupBy("app").agg(
        F.count(F.lit(1)).alias("packets"),
        F.coalesce(F.sum("ip_len"), F.lit(0.0)).alias("bytes"),
        F.min("timestamp_ns").alias("first_ns"),
        F.max("timestamp_ns").alias("last_ns"),
        sorted_distinct("action").alias("actions"),
    )
    files = keyed.select("app", "source_file").distinct().groupBy("app").agg(F.count(F.lit(1)).alias("files"))
    flows = keyed.select("app", *FLOW_KEY).distinct().groupBy("app").agg(F.count(F.lit(1)).alias("flows"))
    return base.join(files, "app").join(flows, "app").select(
        "app", "files", "packets", "flows", "bytes", "first_ns", "last_ns", "actions"
    )


def flow_label_conflicts(clean: DataFrame) -> DataFrame:
    """Flows whose packets come from two or more apps, with their apps and file count."""
    keyed = with_flow_key(clean)
    per_flow = keyed.groupBy(*FLOW_KEY).agg(
        F.count(F.lit(1)).alias("packets"),
        sorted_distinct("app").alias("apps"),
        F.count_distinct("source_file").alias("files"),
    )
    return per_flow.where(F.size("apps") >= 2)


def approx_gap_quantiles(
    clean: DataFrame, bucket_ns: int = DEFAULT_BUCKET_NS, accuracy: int = 10_000
) -> DataFrame:
    """Per app: number of gaps and approximate 50th, 90th and 99th percentile gap (ns).

    Greenwald-Khanna summaries merged across tasks; each returned value is an actual gap whose
    rank is within ``1 / accuracy`` of the requested one.
    """
    seq = flow_sequence(clean, bucket_ns=bucket_ns).where(F.col("gap_ns").isNotNull())
    q = F.percentile_approx("gap_ns", [0.5, 0.9, 0.99], accuracy)
    return (
        seq.groupBy("app")
        .agg(F.count(F.lit(1)).alias("gaps"), q.alias("_q"))
        .select(
            "app",
            "gaps",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
    )


def approx_distinct_flows(clean: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per app: exact packets and HyperLogLog estimates of distinct flows and addresses.

    Sketches are built per task and merged; the address count unions the sketches of source
    and destination addresses, so no row is duplicated. ``lg_config_k`` 14 gives about 0.8%
    relative standard error.
    """
    keyed = with_flow_key(clean)
    flow_id = F.to_json(F.struct(*FLOW_KEY))
    per_app = keyed.groupBy("app").agg(
        F.count(F.lit(1)).alias("packets"),
        F.hll_sketch_agg(flow_id, lg_config_k).alias("_flows"),
        F.hll_sketch_agg("ip_src", lg_config_k).alias("_src"),
        F.hll_sketch_agg("ip_dst", lg_config_k).alias("_dst"),
    )
    return per_app.select(
        "app",
        "packets",
        F.hll_sketch_estimate("_flows").alias("flows"),
        F.hll_sketch_estimate(F.hll_union("_src", "_dst")).alias("addresses"),
    )


def flow_bucket_profile(clean: DataFrame, widths: tuple[int, ...] = (1, 10, 60, 600, 3600)) -> DataFrame:
    """Per flow and bucket width (whole seconds): buckets used, the fullest one and packet rates.

    Shows which width keeps the ordered jobs' tasks small. Packets are counted per second once; the
    wider buckets add those counts up.
    """
    second = floor_div(F.col("timestamp_ns"), 1_000_000_000).alias("_s")
    seconds = with_flow_key(clean).groupBy(*FLOW_KEY, second).agg(F.count(F.lit(1)).alias("n"))
    wide = seconds.withColumn("width_seconds", F.explode(F.array(*map(F.lit, widths))))
    bucket = F.floor(F.col("_s") / F.col("width_seconds")).alias("_b")
    buckets = wide.groupBy(*FLOW_KEY, "width_seconds", bucket).agg(F.sum("n").alias("n"))
    profile = buckets.groupBy(*FLOW_KEY, "width_seconds").agg(
        F.sum("n").alias("packets"), F.count(F.lit(1)).alias("buckets"), F.max("n").alias("max_packets")
    )
    return profile.withColumns(
        {
            "mean_rate": F.col("packets") / (F.col("buckets") * F.col("width_seconds")),
            "max_rate": F.col("max_packets") / F.col("width_seconds"),
        }
    )


def connection_summary(clean: DataFrame) -> DataFrame:
    """Both directions of each connection: who opened it, traffic each way, time to the first answer.

    The two endpoints in a fixed order name the connection, so one grouped aggregation that combines
    map-side sees both directions, however many packets a connection has.
    """
    source = F.struct("ip_src", "src_port")
    target = F.struct(F.col("ip_dst").alias("ip_src"), F.col("dst_port").alias("src_port"))
    rows = with_flow_key(clean).select(
        "protocol",
        F.least(source, target).alias("_low"),
        F.greatest(source, target).alias("_high"),
        (source <= target).alias("_up"),
        F.struct("timestamp_ns", "source_file", "frame_number", (source <= target).alias("up")).alias("_packet"),
        F.coalesce("ip_len", F.lit(0.0)).alias("_bytes"),
    )
    up, down = F.col("_up"), ~F.col("_up")
    both = rows.groupBy("protocol", "_low", "_high").agg(
        F.min("_packet").alias("_first"),
        *(F.count_if(side).alias(f"_n{i}") for i, side in enumerate((up, down))),
        *(F.sum(F.when(side, F.col("_bytes")).otherwise(0.0)).alias(f"_b{i}") for i, side in enumerate((up, down))),
        *(F.min(F.when(side, F.col("_packet.timestamp_ns"))).alias(f"_t{i}") for i, side in enumerate((up, down))),
    )
    opened_up = F.col("_first.up")
    pick = lambda a, b: F.when(opened_up, F.col(a)).otherwise(F.col(b))
    both = both.withColumns({"_client": pick("_low", "_high"), "_server": pick("_high", "_low")})
    return both.select(
        F.col("_client.ip_src").alias("client_ip"),
        F.col("_client.src_port").alias("client_port"),
        F.col("_server.ip_src").alias("server_ip"),
        F.col("_server.src_port").alias("server_port"),
        "protocol",
        pick("_n0", "_n1").alias("packets_out"),
        pick("_n1", "_n0").alias("packets_in"),
        pick("_b0", "_b1").alias("bytes_out"),
        pick("_b1", "_b0").alias("bytes_in"),
        F.col("_first.timestamp_ns").alias("start_ns"),
        (pick("_t1", "_t0") - F.col("_first.timestamp_ns")).alias("answer_ns"),
    )


def flow_endpoints(clean: DataFrame) -> DataFrame:
    """Each flow's ``client_ip`` and ``server_ip``: who opened its connection, and the other side."""
    opened = connection_summary(clean).select("client_ip", "client_port", "server_ip", "server_port", "protocol")
    # The client sends some packets and the server the others, so each connection stands for two flows.
    sides = F.array(
        F.struct(F.col("client_ip").alias("ip_src"), F.col("client_port").alias("src_port"),
                 F.col("server_ip").alias("ip_dst"), F.col("server_port").alias("dst_port")),
        F.struct(F.col("server_ip").alias("ip_src"), F.col("server_port").alias("src_port"),
                 F.col("client_ip").alias("ip_dst"), F.col("client_port").alias("dst_port")),
    )
    flows = opened.select("protocol", "client_ip", "server_ip", F.explode(F.array_distinct(sides)).alias("_f"))
    return flows.select("protocol", "client_ip", "server_ip", "_f.*")
