"""Reference SQL (DuckDB dialect) for the flow jobs, used to test them.

Statements run over the clean packet table of ``cleaning_sql`` and spell out the definitions
directly: whole-flow windows, and contexts as a clamped self-join on burst positions.
"""

from flowlens.operators.cleaning_sql import with_clean

FLOW = "ip_src, src_port, ip_dst, dst_port, protocol"
FEATURE_LIST = (
    "[coalesce(frame_len, 0), coalesce(frame_cap_len, 0), coalesce(ip_hdr_len, 0), "
    "coalesce(ip_dsfield_ecn, 0), coalesce(ip_len, 0), coalesce(ip_frag_offset, 0), "
    "coalesce(ip_ttl, 0), coalesce(tcp_hdr_len, 0), coalesce(tcp_len, 0), "
    "coalesce(tcp_flags_ns, 0), coalesce(tcp_flags_fin, 0), coalesce(tcp_window_size_value, 0), "
    "coalesce(tcp_urgent_pointer, 0), coalesce(udp_length, 0)]::DOUBLE[]"
)

# Clean packets with flow position, gap and burst numbering, as relation `seq`.
_SEQ = f"""
, keyed AS (
  SELECT * REPLACE (coalesce(src_port, 0) AS src_port, coalesce(dst_port, 0) AS dst_port) FROM clean
), seq0 AS (
  SELECT *,
    row_number() OVER w AS flow_position,
    count(*) OVER (PARTITION BY {FLOW}) AS flow_packets,
    timestamp_ns - lag(timestamp_ns) OVER w AS gap_ns
  FROM keyed
  WINDOW w AS (PARTITION BY {FLOW} ORDER BY timestamp_ns, source_file, frame_number)
), seq1 AS (
  SELECT *, sum(CASE WHEN gap_ns IS NULL OR gap_ns // 1000 > 30000 THEN 1 ELSE 0 END) OVER (
    PARTITION BY {FLOW} ORDER BY timestamp_ns, source_file, frame_number
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst_index
  FROM seq0
), seq AS (
  SELECT *,
    row_number() OVER (PARTITION BY {FLOW}, burst_index ORDER BY timestamp_ns, source_file, frame_number) AS burst_position,
    count(*) OVER (PARTITION BY {FLOW}, burst_index) AS burst_packets
  FROM seq1
)
"""


def with_sequence(select: str) -> str:
    """A statement over the sequenced clean packets, available as relation ``seq``."""
    return with_clean(_SEQ + select)


ORDER_FLOWS_SQL = with_sequence(
    f"SELECT source_file, frame_number, {FLOW}, flow_position, flow_packets FROM seq"
)

PACKET_GAPS_SQL = with_sequence(
    "SELECT source_file, frame_number, gap_ns, gap_ns / 1e9 AS gap_seconds FROM seq"
)

SEGMENT_BURSTS_SQL = with_sequence(
    "SELECT source_file, frame_number, burst_index, burst_position, burst_packets FROM seq"
)

CONTEXT_WINDOWS_SQL = with_sequence(
    f"""
SELECT s.source_file, s.frame_number, list(n.features ORDER BY r.k) AS context
FROM seq s
CROSS JOIN range(-3, 4) r(k)
JOIN (SELECT *, {FEATURE_LIST} AS features FROM seq) n
  ON n.ip_src = s.ip_src AND n.src_port = s.src_port AND n.ip_dst = s.ip_dst
 AND n.dst_port = s.dst_port AND n.protocol = s.protocol AND n.burst_index = s.burst_index
 AND n.burst_position = least(greatest(s.burst_position + r.k, 1), s.burst_packets)
GROUP BY s.source_file, s.frame_number
"""
)

_SIZE = """
  count(*) AS total_num_pkts,
  coalesce(sum(ip_len), 0)::DOUBLE AS total_num_bytes,
  min(ip_len) AS min_pkt_size, max(ip_len) AS max_pkt_size,
  avg(ip_len) AS mean_pkt_size, stddev_samp(ip_len) AS std_pkt_size
"""

_IAT = """
  min(gap_ns / 1e9) AS min_iat, max(gap_ns / 1e9) AS max_iat,
  avg(gap_ns / 1e9) AS mean_iat, stddev_samp(gap_ns / 1e9) AS std_iat,
  coalesce(sum(gap_ns), 0) / 1e9 AS dur
"""

FLOW_SIZE_STATS_SQL = with_sequence(f"SELECT {FLOW}, {_SIZE} FROM seq GROUP BY {FLOW}")

FLOW_IAT_STATS_SQL = with_sequence(
    f"SELECT {FLOW}, count(*) AS packets, {_IAT} FROM seq GROUP BY {FLOW}"
)

FLOW_STATISTICS_SQL = with_sequence(f"SELECT {FLOW}, {_SIZE}, {_IAT} FROM seq GROUP BY {FLOW}")

BURST_SUMMARY_SQL = with_sequence(
    f"""
SELECT {FLOW}, burst_index, count(*) AS packets, min(timestamp_ns) AS start_ns,
  max(timestamp_ns) AS end_ns, max(timestamp_ns) - min(timestamp_ns) AS duration_ns,
  list_sort(list(DISTINCT app)) AS apps
FROM seq GROUP BY {FLOW}, burst_index
"""
)

TOP_FLOWS_SQL = with_sequence(
    f"""
SELECT row_number() OVER (ORDER BY packets DESC, {FLOW})::INTEGER AS rank, * FROM (
  SELECT {FLOW}, count(*) AS packets, coalesce(sum(ip_len), 0)::DOUBLE AS bytes,
    list_sort(list(DISTINCT app)) AS apps
  FROM seq GROUP BY {FLOW}
) ORDER BY packets DESC, {FLOW} LIMIT 10
"""
)

FREQUENT_FLOWS_SQL = with_sequence(
    f"""
SELECT {FLOW}, count(*) AS packets FROM seq GROUP BY {FLOW}
HAVING count(*) >= 0.01 * (SELECT count(*) FROM seq)
"""
)

APP_CAPTURE_SUMMARY_SQL = with_sequence(
    f"""
SELECT app, count(DISTINCT source_file) AS files, count(*) AS packets,
  count(DISTINCT ({FLOW})) AS flows, coalesce(sum(ip_len), 0)::DOUBLE AS bytes,
  min(timestamp_ns) AS first_ns, max(timestamp_ns) AS last_ns,
  list_sort(list(DISTINCT action) FILTER (WHERE action IS NOT NULL)) AS actions
FROM seq GROUP BY app
"""
)

FLOW_LABEL_CONFLICTS_SQL = with_sequence(
    f"""
SELECT {FLOW}, count(*) AS packets, list_sort(list(DISTINCT app)) AS apps,
  count(DISTINCT source_file) AS files
FROM seq GROUP BY {FLOW} HAVING count(DISTINCT app) >= 2
"""
)

FLOW_BUCKET_PROFILE_SQL = with_clean(f"""
, buckets AS (
  SELECT ip_src, coalesce(src_port, 0) AS src_port, ip_dst, coalesce(dst_port, 0) AS dst_port, protocol,
    width_seconds, timestamp_ns // (width_seconds::BIGINT * 1000000000) AS b, count(*) AS n
  FROM clean, (SELECT unnest([1, 10, 60, 600, 3600])::INTEGER AS width_seconds) GROUP BY ALL
)
SELECT {FLOW}, width_seconds, sum(n)::BIGINT AS packets, count(*) AS buckets, max(n) AS max_packets,
  sum(n) / (count(*) * width_seconds) AS mean_rate, max(n) / width_seconds AS max_rate
FROM buckets GROUP BY {FLOW}, width_seconds
""")

CONNECTION_SUMMARY_SQL = with_clean("""
, ends AS (
  SELECT *, {'ip': ip_src, 'port': coalesce(src_port, 0)} AS s, {'ip': ip_dst, 'port': coalesce(dst_port, 0)} AS d FROM clean
), opened AS (
  SELECT *, first_value(s) OVER w AS client, first_value(d) OVER w AS server, first_value(timestamp_ns) OVER w AS start_ns
  FROM ends
  WINDOW w AS (PARTITION BY protocol, least(s, d), greatest(s, d) ORDER BY timestamp_ns, source_file, frame_number)
)
SELECT client.ip AS client_ip, client.port AS client_port, server.ip AS server_ip, server.port AS server_port, protocol,
  count(*) FILTER (WHERE s = client) AS packets_out, count(*) FILTER (WHERE s <> client) AS packets_in,
  coalesce(sum(ip_len) FILTER (WHERE s = client), 0) AS bytes_out,
  coalesce(sum(ip_len) FILTER (WHERE s <> client), 0) AS bytes_in,
  start_ns, min(timestamp_ns) FILTER (WHERE s <> client) - start_ns AS answer_ns
FROM opened GROUP BY protocol, client, server, start_ns
""")
