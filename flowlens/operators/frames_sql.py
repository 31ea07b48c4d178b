"""Reference SQL (DuckDB dialect) for the per-frame jobs and the file report, used to test them."""

from flowlens.operators.cleaning_sql import (
    APP_OF_NAME_SQL,
    CANDIDATE_PACKETS_SQL,
    CLEAN_PACKETS_SQL,
    EPOCH_NANOS_SQL,
    LATEST_DELIVERY_SQL,
    _FEATURES,
    _inner,
    _num,
    _port,
    time_parts,
)
from flowlens.schema import RAW_COLUMNS

_NESTED = ("ip_src", "ip_dst", "ip_hdr_len", "ip_len", "ip_ttl", "ip_dsfield_ecn", "ip_frag_offset")
_PROTOCOL = "CASE WHEN tcp_len IS NOT NULL THEN 'TCP' WHEN udp_length IS NOT NULL THEN 'UDP' ELSE 'Unknown' END"



def _latest(*columns: str, where: str = "ip_src IS NOT NULL") -> str:
    """One row per frame, the latest delivery; ties are broken by the columns that the job reads."""
    ties = "".join(f", {c} DESC NULLS LAST" for c in RAW_COLUMNS if c in columns)
    return f"""SELECT * FROM packets WHERE {where} QUALIFY row_number() OVER (
      PARTITION BY source_file, frame_number ORDER BY ingested_at DESC{ties}) = 1"""



def _unwrapped(*columns: str) -> str:
    """IP frames with inner-header values."""
    return f"SELECT * REPLACE ({', '.join(f'{_inner(c)} AS {c}' for c in _NESTED)}) FROM ({_latest(*_NESTED, *columns)})"


TRANSPORT_PROTOCOL_SQL = f"SELECT source_file, frame_number, {_PROTOCOL} AS protocol FROM ({_latest('tcp_len', 'udp_length')})"

_PORT_FIELDS = ("tcp_len", "udp_length", "tcp_srcport", "tcp_dstport", "udp_srcport", "udp_dstport")

TRANSPORT_PORTS_SQL = f"""
SELECT source_file, frame_number, protocol,
  CASE WHEN protocol = 'TCP' THEN {_port('tcp_srcport')} WHEN protocol = 'UDP' THEN {_port('udp_srcport')} END AS src_port,
  CASE WHEN protocol = 'TCP' THEN {_port('tcp_dstport')} WHEN protocol = 'UDP' THEN {_port('udp_dstport')} END AS dst_port
FROM (SELECT *, {_PROTOCOL} AS protocol FROM ({_latest(*_PORT_FIELDS)}))
"""

EPOCH_NANOS_SQL_QUERY = f"""
SELECT source_file, frame_number, {EPOCH_NANOS_SQL} AS timestamp_ns
FROM ({time_parts(f"({_latest('frame_time', where='true')})")})
"""

NANOS_TO_TIMESTAMP_SQL = f"""
SELECT source_file, frame_number, timestamp_ns, make_timestamp(timestamp_ns // 1000) AS ts
FROM ({EPOCH_NANOS_SQL_QUERY})
"""

UNWRAP_INNER_HEADER_SQL = f"SELECT source_file, frame_number, {', '.join(_NESTED)} FROM ({_unwrapped()})"

_NOT_LOOPBACK = "ip_src IS DISTINCT FROM '127.0.0.1' AND ip_dst IS DISTINCT FROM '127.0.0.1'"

DROP_LOOPBACK_SQL = f"SELECT source_file, frame_number, ip_src, ip_dst FROM ({_unwrapped()}) WHERE {_NOT_LOOPBACK}"

NUMERIC_FEATURES_SQL = f"""
SELECT source_file, frame_number, {', '.join(f'{_num(f)} AS {f}' for f in _FEATURES)}
FROM ({_unwrapped(*_FEATURES)}) WHERE {_NOT_LOOPBACK}
"""

DROP_NON_IP_SQL = "SELECT source_file, frame_number, ip_src, ip_dst, ingested_at FROM packets WHERE ip_src IS NOT NULL"

DEDUPE_RAW_PACKETS_SQL = f"SELECT * FROM ({LATEST_DELIVERY_SQL})"

DUPLICATE_FRAMES_SQL = """
WITH g AS (
  SELECT source_file, frame_number, count(*) AS copies, min(ingested_at) AS first_ingested,
    max(ingested_at) AS last_ingested
  FROM packets GROUP BY source_file, frame_number HAVING count(*) > 1
), v AS (
  SELECT source_file, frame_number, count(*) AS versions FROM (SELECT DISTINCT * FROM packets)
  GROUP BY source_file, frame_number
), c AS (
  SELECT source_file, frame_number, count(*) AS contents
  FROM (SELECT DISTINCT * EXCLUDE (ingested_at) FROM packets) GROUP BY source_file, frame_number
)
SELECT g.source_file, g.frame_number, copies, versions, first_ingested, last_ingested, contents = 1 AS same_content
FROM g JOIN v USING (source_file, frame_number) JOIN c USING (source_file, frame_number)
"""

LATE_ARRIVALS_SQL = f"""
SELECT app, count(*) AS rows, count(t) AS timed_rows,
  count(*) FILTER (WHERE epoch_us(ingested_at) * 1000 - t > 3600000000000) AS late_rows,
  max(epoch_us(ingested_at) * 1000 - t) / 1e9 AS max_delay_seconds
FROM (
  SELECT {APP_OF_NAME_SQL.format(n='source_file')} AS app, ingested_at, {EPOCH_NANOS_SQL} AS t
  FROM ({time_parts('packets')})
) GROUP BY app
"""

OUT_OF_ORDER_FRAMES_SQL = f"""
SELECT source_file, frame_number, previous_frame, timestamp_ns, previous_ns, previous_ns - timestamp_ns AS back_ns
FROM (
  SELECT *, lag(frame_number) OVER w AS previous_frame, lag(timestamp_ns) OVER w AS previous_ns
  FROM ({EPOCH_NANOS_SQL_QUERY}) WHERE timestamp_ns IS NOT NULL
  WINDOW w AS (PARTITION BY source_file ORDER BY frame_number)
) WHERE timestamp_ns < previous_ns
"""

FILE_QUALITY_REPORT_SQL = f"""
WITH raw AS (
  SELECT source_file, count(*) AS raw_rows FROM packets GROUP BY source_file
), frames AS (
  SELECT source_file, count(*) AS frames, count(*) FILTER (WHERE NOT ip) AS non_ip
  FROM (SELECT source_file, bool_or(ip_src IS NOT NULL) AS ip FROM packets GROUP BY source_file, frame_number)
  GROUP BY source_file
), loop AS (
  SELECT source_file, count(*) AS loopback FROM ({_unwrapped()}) WHERE NOT ({_NOT_LOOPBACK}) GROUP BY source_file
), bad AS (
  SELECT source_file, count(*) AS bad_rows FROM ({CANDIDATE_PACKETS_SQL})
  WHERE timestamp_ns IS NULL OR ip_dst IS NULL GROUP BY source_file
), kept AS (
  SELECT source_file, count(*) AS clean_rows FROM ({CLEAN_PACKETS_SQL}) GROUP BY source_file
)
SELECT file_name, {APP_OF_NAME_SQL.format(n='file_name')} AS app,
  coalesce(raw_rows, 0)::BIGINT AS raw_rows, coalesce(frames, 0)::BIGINT AS frames,
  coalesce(non_ip, 0)::BIGINT AS non_ip, coalesce(loopback, 0)::BIGINT AS loopback,
  coalesce(bad_rows, 0)::BIGINT AS bad_rows, coalesce(clean_rows, 0)::BIGINT AS clean_rows
FROM capture_files f
LEFT JOIN raw ON raw.source_file = f.file_name
LEFT JOIN frames ON frames.source_file = f.file_name
LEFT JOIN loop ON loop.source_file = f.file_name
LEFT JOIN bad ON bad.source_file = f.file_name
LEFT JOIN kept ON kept.source_file = f.file_name
"""
