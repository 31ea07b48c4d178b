"""Reference SQL (DuckDB dialect) for the stored-score jobs and the capture catalog."""

from flowlens.operators.cleaning_sql import ACTION_OF_NAME_SQL, APP_OF_NAME_SQL

_APP = APP_OF_NAME_SQL.format(n="source_file")

LATEST_MODEL_SCORES_SQL = """
SELECT model_id, source_file, frame_number, score_id, scored_at, probability FROM (
  SELECT *, row_number() OVER (PARTITION BY model_id, source_file, frame_number
                               ORDER BY scored_at DESC, score_id DESC) AS rn
  FROM model_scores
) WHERE rn = 1
"""

_ARGMAX = "CASE WHEN len(probability) > 0 THEN (list_position(probability, list_max(probability)) - 1)::INTEGER END"

ARGMAX_CLASS_SQL = f"""
SELECT score_id, {_ARGMAX} AS prediction,
  CASE WHEN len(probability) > 0 THEN list_max(probability) END AS top_probability
FROM model_scores
"""

# Current non-null scores with true app, true class (null if unknown), prediction, predicted app.
_SCORED = f"""
WITH classes AS (SELECT DISTINCT model_id, class_index, app FROM model_classes),
cur AS (
  SELECT model_id, source_file, frame_number, probability, {_APP} AS true_app, {_ARGMAX} AS prediction
  FROM ({LATEST_MODEL_SCORES_SQL}) WHERE probability IS NOT NULL
),
all_scored AS (
  SELECT cur.*, t.class_index AS true_class, p.app AS predicted_app
  FROM cur
  LEFT JOIN classes t ON t.model_id = cur.model_id AND t.app = cur.true_app
  LEFT JOIN classes p ON p.model_id = cur.model_id AND p.class_index = cur.prediction
),
scored AS (SELECT * FROM all_scored WHERE true_class IS NOT NULL)
"""

DECODE_LABELS_SQL = _SCORED + """
SELECT model_id, source_file, frame_number, true_class, prediction, true_app, predicted_app FROM scored
"""

SCORE_LOG_LOSS_SQL = _SCORED + """
SELECT model_id, count(*) AS rows,
  avg(-ln(greatest(coalesce(probability[true_class + 1], 0), 1e-7))) AS log_loss
FROM scored GROUP BY model_id
"""

SCORE_ACCURACY_SQL = _SCORED + """
SELECT model_id, count(*) AS rows,
  count(*) FILTER (WHERE prediction = true_class) AS correct,
  count(*) FILTER (WHERE prediction = true_class) / count(*) AS accuracy
FROM scored GROUP BY model_id
"""

_SEEN = """
, cells AS (SELECT model_id, true_class, prediction, count(*) AS n FROM scored GROUP BY ALL)
, seen AS (
  SELECT DISTINCT model_id, c AS class_index FROM (
    SELECT model_id, true_class AS c FROM cells UNION ALL SELECT model_id, prediction FROM cells
  ) WHERE c IS NOT NULL
)
"""

SCORE_CONFUSION_MATRIX_SQL = _SCORED + _SEEN + """
SELECT a.model_id, a.class_index AS true_class, b.class_index AS predicted_class,
  t.app AS true_app, p.app AS predicted_app, coalesce(cells.n, 0)::BIGINT AS cell_count
FROM seen a JOIN seen b ON a.model_id = b.model_id
LEFT JOIN cells ON cells.model_id = a.model_id AND cells.true_class = a.class_index AND cells.prediction = b.class_index
LEFT JOIN classes t ON t.model_id = a.model_id AND t.class_index = a.class_index
LEFT JOIN classes p ON p.model_id = a.model_id AND p.class_index = b.class_index
"""

SCORE_CLASS_PRECISION_SQL = _SCORED + _SEEN + """
SELECT s.model_id, s.class_index, c.app,
  coalesce(sum(cells.n), 0)::BIGINT AS predicted,
  coalesce(sum(cells.n) FILTER (WHERE cells.true_class = s.class_index), 0)::BIGINT AS true_positives,
  coalesce(sum(cells.n) FILTER (WHERE cells.true_class = s.class_index) / sum(cells.n), 0.0) AS precision
FROM seen s
LEFT JOIN cells ON cells.model_id = s.model_id AND cells.prediction = s.class_index
LEFT JOIN classes c ON c.model_id = s.model_id AND c.class_index = s.class_index
GROUP BY s.model_id, s.class_index, c.app
"""

SCORE_CLASS_RECALL_SQL = _SCORED + _SEEN + """
SELECT s.model_id, s.class_index, c.app,
  coalesce(sum(cells.n), 0)::BIGINT AS support,
  coalesce(sum(cells.n) FILTER (WHERE cells.prediction = s.class_index), 0)::BIGINT AS true_positives,
  coalesce(sum(cells.n) FILTER (WHERE cells.prediction = s.class_index) / sum(cells.n), 0.0) AS recall
FROM seen s
LEFT JOIN cells ON cells.model_id = s.model_id AND cells.true_class = s.class_index
LEFT JOIN classes c ON c.model_id = s.model_id AND c.class_index = s.class_index
GROUP BY s.model_id, s.class_index, c.app
"""

MODEL_AGREEMENT_SQL = _SCORED + """
, ids AS (SELECT DISTINCT model_id FROM model_scores ORDER BY model_id LIMIT 2)
, a AS (SELECT * FROM all_scored WHERE model_id = (SELECT min(model_id) FROM ids))
, b AS (SELECT * FROM all_scored WHERE model_id = (SELECT max(model_id) FROM ids))
SELECT a.true_app, count(*) AS packets,
  count(*) FILTER (WHERE a.predicted_app IS NOT NULL AND a.predicted_app = b.predicted_app) AS agree,
  count(*) FILTER (WHERE a.predicted_app = b.predicted_app AND a.predicted_app = a.true_app) AS both_right
FROM a JOIN b USING (source_file, frame_number)
GROUP BY a.true_app
"""

RESCORED_PACKETS_SQL = f"""
SELECT model_id, source_file, frame_number, count(*) AS scores,
  arg_min(struct_pack(p := p), (scored_at, score_id)).p AS first_prediction,
  arg_max(struct_pack(p := p), (scored_at, score_id)).p AS last_prediction,
  arg_min(struct_pack(p := p), (scored_at, score_id)).p IS DISTINCT FROM arg_max(struct_pack(p := p), (scored_at, score_id)).p AS changed
FROM (SELECT *, {_ARGMAX} AS p FROM model_scores)
GROUP BY model_id, source_file, frame_number HAVING count(*) >= 2
"""

_FILE_APP = APP_OF_NAME_SQL.format(n="file_name")

CAPTURE_CATALOG_SQL = f"""
SELECT {_FILE_APP} AS app, count(*) AS files, sum(byte_size)::BIGINT AS total_bytes
FROM capture_files GROUP BY 1
"""

FILENAME_LABELS_SQL = f"""
SELECT file_name, {_FILE_APP} AS app, {ACTION_OF_NAME_SQL.format(n='file_name')} AS action FROM capture_files
"""

_REQUIRED = (
    "['frame.number', 'frame.time', 'frame.len', 'frame.cap_len', 'ip.hdr_len', 'ip.dsfield.ecn', "
    "'ip.len', 'ip.frag_offset', 'ip.ttl', 'ip.proto', 'ip.src', 'ip.dst', 'tcp.hdr_len', 'tcp.len', "
    "'tcp.srcport', 'tcp.dstport', 'tcp.flags.ns', 'tcp.flags.fin', 'tcp.window_size_value', "
    "'tcp.urgent_pointer', 'tcp.option_kind', 'tcp.option_len', 'udp.srcport', 'udp.dstport', 'udp.length']"
)

CAPTURE_HEADER_CHECK_SQL = f"""
SELECT file_name,
  list_filter({_REQUIRED}, lambda x: NOT list_contains(f, x)) AS missing_fields,
  list_filter(f, lambda x: NOT list_contains({_REQUIRED}, x)) AS extra_fields,
  list_filter(f, lambda x: list_contains({_REQUIRED}, x)) <> list_filter({_REQUIRED}, lambda x: list_contains(f, x)) AS reordered,
  len(list_filter({_REQUIRED}, lambda x: NOT list_contains(f, x))) = 0 AS usable
FROM (SELECT file_name, list_transform(string_split(header_line, ','), lambda x: trim(x)) AS f FROM capture_files)
"""

CAPTURE_LAYOUTS_SQL = """
SELECT f AS fields, count(*) AS files, list_sort(list(file_name)) AS file_names
FROM (SELECT file_name, list_transform(string_split(header_line, ','), lambda x: trim(x)) AS f FROM capture_files)
GROUP BY f
"""

SELECT_APPS_SQL = f"""
SELECT file_name, app FROM (SELECT file_name, {_FILE_APP} AS app FROM capture_files)
WHERE app IN (SELECT app FROM app_selection WHERE selected)
"""

UNION_CAPTURES_SQL = f"""
SELECT source_file, frame_number, frame_time, ip_src, ip_dst, ingested_at, {_APP} AS app,
  {ACTION_OF_NAME_SQL.format(n='source_file')} AS action
FROM packets WHERE source_file IN (SELECT file_name FROM ({SELECT_APPS_SQL}))
"""
