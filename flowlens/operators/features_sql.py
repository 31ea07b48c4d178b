"""Reference SQL (DuckDB dialect) for features, labels, the scaler, contexts and splits."""

from flowlens.operators.cleaning_sql import _FEATURES, with_clean
from flowlens.operators.flows_sql import FEATURE_LIST, FLOW, with_sequence

_FILLED = ", ".join(f"coalesce({f}, 0)::DOUBLE AS {f}" for f in _FEATURES)

FILL_MISSING_SQL = with_clean(
    f"SELECT source_file, frame_number, {_FILLED}, coalesce(src_port, 0) AS src_port, "
    "coalesce(dst_port, 0) AS dst_port FROM clean"
)

ASSEMBLE_FEATURES_SQL = with_clean(
    f"""
SELECT source_file, frame_number, ip_src, coalesce(src_port, 0) AS src_port, ip_dst,
  coalesce(dst_port, 0) AS dst_port, protocol, timestamp_ns, {FEATURE_LIST} AS features, app
FROM clean
"""
)

CLASS_COUNT_SQL = with_clean("SELECT count(DISTINCT app)::BIGINT AS classes FROM clean")

ENCODE_LABELS_SQL = with_clean(
    "SELECT (row_number() OVER (ORDER BY app) - 1)::INTEGER AS label, app FROM (SELECT DISTINCT app FROM clean)"
)

CLASS_BALANCE_SQL = with_clean(
    """
SELECT (row_number() OVER (ORDER BY app) - 1)::INTEGER AS label, app, packets,
  packets / sum(packets) OVER () AS share
FROM (SELECT app, count(*) AS packets FROM clean GROUP BY app)
"""
)

# Mean and population deviation (1 where it is 0) of each zero-filled feature, one row.
_STATS = ", ".join(
    f"avg(coalesce({f}, 0)) AS m{i}, "
    f"CASE WHEN stddev_pop(coalesce({f}, 0)) = 0 THEN 1.0 ELSE stddev_pop(coalesce({f}, 0)) END AS s{i}"
    for i, f in enumerate(_FEATURES)
)

FIT_FEATURE_SCALER_SQL = with_clean(
    f"""
, s AS (SELECT {_STATS} FROM clean)
"""
    + " UNION ALL ".join(
        f"SELECT {i}::INTEGER AS position, '{f}' AS feature, m{i} AS mean, s{i} AS scale FROM s"
        for i, f in enumerate(_FEATURES)
    )
)

_STANDARDIZED_LIST = (
    "["
    + ", ".join(f"(coalesce({f}, 0) - s.m{i}) / s.s{i}" for i, f in enumerate(_FEATURES))
    + "]::DOUBLE[]"
)

STANDARDIZE_FEATURES_SQL = with_clean(
    f"""
, s AS (SELECT {_STATS} FROM clean)
SELECT source_file, frame_number, {_STANDARDIZED_LIST} AS features FROM clean, s
"""
)

BUILD_CONTEXT_DATASET_SQL = with_sequence(
    f"""
, s AS (SELECT {_STATS} FROM clean)
, labels AS (SELECT (row_number() OVER (ORDER BY app) - 1)::INTEGER AS label, app FROM (SELECT DISTINCT app FROM clean))
, n AS (SELECT seq.*, {_STANDARDIZED_LIST} AS features FROM seq, s)
SELECT c.source_file, c.frame_number, list(n.features ORDER BY r.k) AS context, any_value(l.label) AS label
FROM seq c
CROSS JOIN range(-3, 4) r(k)
JOIN n ON n.ip_src = c.ip_src AND n.src_port = c.src_port AND n.ip_dst = c.ip_dst
 AND n.dst_port = c.dst_port AND n.protocol = c.protocol AND n.burst_index = c.burst_index
 AND n.burst_position = least(greatest(c.burst_position + r.k, 1), c.burst_packets)
JOIN labels l ON l.app = c.app
GROUP BY c.source_file, c.frame_number
"""
)

EXPORT_PACKET_TABLE_SQL = with_clean(
    "SELECT source_file, frame_number, timestamp_ns, ip_src, src_port, ip_dst, dst_port, protocol, "
    "app, action, frame_len, ip_len FROM clean"
)


def _hash(tag: str, columns: str, seed: int = 42) -> str:
    return (
        f"(('0x' || substr(md5(concat_ws(':', '{tag}', '{seed}', {columns})), 1, 8))::BIGINT / 4294967296.0)"
    )


_ID = "source_file, frame_number::VARCHAR"

TRAIN_TEST_SPLIT_SQL = with_clean(
    f"SELECT source_file, frame_number, CASE WHEN {_hash('test', _ID)} < 0.2 THEN 'test' ELSE 'train' END AS split FROM clean"
)

VALIDATION_SUBSET_SQL = with_clean(
    f"SELECT source_file, frame_number, {_hash('validation', _ID)} < 0.2 AS in_validation FROM clean "
    f"WHERE {_hash('test', _ID)} >= 0.2"
)

FLOW_HOLDOUT_SPLIT_SQL = with_sequence(
    f"SELECT source_file, frame_number, {FLOW}, CASE WHEN "
    f"{_hash('flow', 'ip_src, src_port::VARCHAR, ip_dst, dst_port::VARCHAR, protocol')} < 0.2 "
    "THEN 'test' ELSE 'train' END AS split FROM seq"
)

SEEDED_SHUFFLE_SQL = with_clean(
    f"SELECT source_file, frame_number, row_number() OVER (ORDER BY {_hash('shuffle', _ID)}, source_file, frame_number) "
    "AS shuffle_position FROM clean"
)
