"""Reference SQL (DuckDB dialect) for the cleaning jobs, used to test them.

Each statement reads the capture set's tables as views named after them (``packets``,
``app_selection``) and states the result as plainly as SQL allows, independently of the Spark
formulation.
"""

# One row per frame: the latest delivery; ties on ingested_at are broken by the row's values.
LATEST_DELIVERY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY source_file, frame_number
    ORDER BY ingested_at DESC, frame_time DESC NULLS LAST, frame_len DESC NULLS LAST,
      frame_cap_len DESC NULLS LAST, ip_hdr_len DESC NULLS LAST, ip_dsfield_ecn DESC NULLS LAST,
      ip_len DESC NULLS LAST, ip_frag_offset DESC NULLS LAST, ip_ttl DESC NULLS LAST,
      ip_proto DESC NULLS LAST, ip_src DESC NULLS LAST, ip_dst DESC NULLS LAST,
      tcp_hdr_len DESC NULLS LAST, tcp_len DESC NULLS LAST, tcp_srcport DESC NULLS LAST,
      tcp_dstport DESC NULLS LAST, tcp_flags_ns DESC NULLS LAST, tcp_flags_fin DESC NULLS LAST,
      tcp_window_size_value DESC NULLS LAST, tcp_urgent_pointer DESC NULLS LAST,
      tcp_option_kind DESC NULLS LAST, tcp_option_len DESC NULLS LAST, udp_srcport DESC NULLS LAST,
      udp_dstport DESC NULLS LAST, udp_length DESC NULLS LAST) AS rn
  FROM packets
) WHERE rn = 1
"""

# The latest delivery of each frame among those with an IP header.
LATEST_IP_DELIVERY_SQL = LATEST_DELIVERY_SQL.replace("FROM packets", "FROM packets WHERE ip_src IS NOT NULL")


def _num(c: str) -> str:
    t = f"trim({c})"
    return (
        f"CASE WHEN {t} = 'True' THEN 1.0::DOUBLE WHEN {t} = 'False' THEN 0.0::DOUBLE "
        f"WHEN regexp_matches({t}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


def _port(c: str) -> str:
    d = f"TRY_CAST({c} AS DOUBLE)"
    plain = f"translate(trim({c}), '0123456789.', '') = ''"
    return f"CASE WHEN {plain} AND {d} = floor({d}) AND {d} BETWEEN 0 AND 65535 THEN {d}::INTEGER END"


def _inner(c: str) -> str:
    return f"CASE WHEN contains({c}, ',') THEN split_part({c}, ',', 2) ELSE {c} END"


_FEATURES = (
    "frame_len", "frame_cap_len", "ip_hdr_len", "ip_dsfield_ecn", "ip_len", "ip_frag_offset",
    "ip_ttl", "tcp_hdr_len", "tcp_len", "tcp_flags_ns", "tcp_flags_fin",
    "tcp_window_size_value", "tcp_urgent_pointer", "udp_length",
)

APP_OF_NAME_SQL = (
    "CASE WHEN strpos({n}, '_') > 0 THEN split_part({n}, '_', 1) "
    "ELSE regexp_replace({n}, '\\.[^.]*$', '') END"
)
ACTION_OF_NAME_SQL = "CASE WHEN strpos({n}, '_') > 0 THEN split_part({n}, '_', 2) END"

# Epoch nanoseconds of frame_time, from its parts; null when it does not parse.
EPOCH_NANOS_SQL = """
CASE WHEN date_part IS NOT NULL AND hh < 24 AND mi < 60 AND ss < 60 THEN
  ((date_diff('day', DATE '1970-01-01', date_part)::BIGINT * 86400 + hh * 3600 + mi * 60 + ss)
    * 1000000000 + frac_ns)
END
"""

# Columns t (collapsed text), then date_part, hh, mi, ss, frac_ns for a relation with frame_time.
TIME_PARTS_SQL = """
SELECT *,
  CASE WHEN is_iso THEN TRY_CAST(substr(t, 1, 10) AS DATE)
       WHEN is_an THEN TRY_CAST(split_part(t, ' ', 3) || '-' ||
            lpad(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                 upper(substr(split_part(t, ' ', 1), 1, 1)) || lower(substr(split_part(t, ' ', 1), 2)))::VARCHAR, 2, '0')
            || '-' || lpad(replace(split_part(t, ' ', 2), ',', ''), 2, '0') AS DATE) END AS date_part,
  TRY_CAST(substr(clock, 1, 2) AS BIGINT) AS hh,
  TRY_CAST(substr(clock, 4, 2) AS BIGINT) AS mi,
  TRY_CAST(substr(clock, 7, 2) AS BIGINT) AS ss,
  CASE WHEN length(substr(clock, 10)) > 0 THEN rpad(substr(clock, 10, 9), 9, '0')::BIGINT ELSE 0 END AS frac_ns
FROM (
  SELECT *,
    CASE WHEN is_iso THEN regexp_extract(substr(t, 12), '^[0-9:.]+', 0)
         WHEN is_an THEN split_part(t, ' ', 4) END AS clock
  FROM (
    SELECT *,
      regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?$') AS is_iso,
      regexp_matches(t, '^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})? UTC$') AS is_an
    FROM (SELECT *, regexp_replace(trim(frame_time), ' +', ' ', 'g') AS t FROM {rel})
  )
)
"""


def time_parts(rel: str) -> str:
    return TIME_PARTS_SQL.replace("{rel}", rel)


# Candidate rows: selected apps, latest delivery, IP, unwrapped, not loopback, typed.
CANDIDATE_PACKETS_SQL = f"""
SELECT source_file, frame_number,
  {", ".join(f"{_num(f)} AS {f}" for f in _FEATURES)},
  ip_src,
  CASE WHEN protocol = 'TCP' THEN {_port('tcp_srcport')} WHEN protocol = 'UDP' THEN {_port('udp_srcport')} END AS src_port,
  ip_dst,
  CASE WHEN protocol = 'TCP' THEN {_port('tcp_dstport')} WHEN protocol = 'UDP' THEN {_port('udp_dstport')} END AS dst_port,
  protocol,
  {EPOCH_NANOS_SQL} AS timestamp_ns,
  action, app
FROM ({time_parts(f'''(
  SELECT * REPLACE ({", ".join(f"{_inner(c)} AS {c}" for c in ("ip_src", "ip_dst", "ip_hdr_len", "ip_len", "ip_ttl", "ip_dsfield_ecn", "ip_frag_offset"))}),
    CASE WHEN tcp_len IS NOT NULL THEN 'TCP' WHEN udp_length IS NOT NULL THEN 'UDP' ELSE 'Unknown' END AS protocol
  FROM (
    SELECT *, {APP_OF_NAME_SQL.format(n="source_file")} AS app, {ACTION_OF_NAME_SQL.format(n="source_file")} AS action
    FROM ({LATEST_IP_DELIVERY_SQL})
  )
  WHERE ip_src IS NOT NULL
    AND app IN (SELECT app FROM app_selection WHERE selected)
)''')})
WHERE ip_src IS DISTINCT FROM '127.0.0.1' AND ip_dst IS DISTINCT FROM '127.0.0.1'
"""

CLEAN_COLUMNS_SQL = (
    "source_file, frame_number, " + ", ".join(_FEATURES)
    + ", ip_src, src_port, ip_dst, dst_port, protocol, timestamp_ns, action, app"
)

# The clean packet table.
CLEAN_PACKETS_SQL = f"""
SELECT {CLEAN_COLUMNS_SQL} FROM ({CANDIDATE_PACKETS_SQL}) c
WHERE app NOT IN (
  SELECT app FROM ({CANDIDATE_PACKETS_SQL}) WHERE timestamp_ns IS NULL OR ip_dst IS NULL
)
"""


def with_clean(select: str) -> str:
    """A statement over the clean packet table, available as relation ``clean``."""
    return f"WITH clean AS ({CLEAN_PACKETS_SQL})\n{select}"


PREPARE_PACKETS_SQL = with_clean("SELECT * FROM clean")

APP_INTEGRITY_GATE_SQL = f"""
SELECT app, source_file,
  count(*) FILTER (WHERE timestamp_ns IS NULL)::BIGINT AS bad_time_rows,
  count(*) FILTER (WHERE ip_dst IS NULL)::BIGINT AS null_dst_rows
FROM ({CANDIDATE_PACKETS_SQL})
WHERE timestamp_ns IS NULL OR ip_dst IS NULL
GROUP BY app, source_file
"""
