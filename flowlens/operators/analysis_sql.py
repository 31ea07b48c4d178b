"""Reference SQL (DuckDB dialect) for flow verdicts, ambiguous contexts, concurrency and thresholds.

Each statement spells its definition out directly: all prefixes of a flow's scores, all instants at
which a flow starts, all thresholds against all scores.
"""

from flowlens.operators.flows_sql import CONTEXT_WINDOWS_SQL, FLOW, with_sequence
from flowlens.operators.scores_sql import _SCORED, LATEST_MODEL_SCORES_SQL

FLOW_VERDICTS_SQL = with_sequence(
    f"""
, cur AS (
  SELECT s.model_id, s.probability, {FLOW}, row_number() OVER w AS k, count(*) OVER (PARTITION BY model_id, {FLOW}) AS n
  FROM ({LATEST_MODEL_SCORES_SQL}) s JOIN seq USING (source_file, frame_number)
  WHERE probability IS NOT NULL
  WINDOW w AS (PARTITION BY model_id, {FLOW} ORDER BY flow_position)
), sums AS (
  SELECT model_id, {FLOW}, k, n, i - 1 AS class,
    round(sum(probability[i]) OVER (PARTITION BY model_id, {FLOW}, i ORDER BY k), 6) AS s
  FROM (SELECT *, unnest(range(1, len(probability) + 1)) AS i FROM cur)
), verdicts AS (
  SELECT model_id, {FLOW}, k, n, first(class ORDER BY s DESC, class) AS verdict, max(s) AS s
  FROM sums GROUP BY model_id, {FLOW}, k, n
), last AS (SELECT * FROM verdicts WHERE k = n)
SELECT model_id, {FLOW}, l.n AS scored_packets, l.verdict::INTEGER AS predicted_class, c.app AS predicted_app, l.s / l.n AS confidence,
  1 + coalesce((SELECT max(v.k) FROM verdicts v WHERE (v.model_id, v.ip_src, v.src_port, v.ip_dst, v.dst_port, v.protocol)
    = (l.model_id, l.ip_src, l.src_port, l.ip_dst, l.dst_port, l.protocol) AND v.verdict <> l.verdict), 0) AS packets_needed
FROM last l LEFT JOIN (SELECT DISTINCT model_id, class_index, app FROM model_classes) c
  USING (model_id) WHERE c.class_index = l.verdict OR c.class_index IS NULL
"""
)

AMBIGUOUS_CONTEXTS_SQL = f"""
WITH contexts AS ({CONTEXT_WINDOWS_SQL}), apps AS ({with_sequence("SELECT source_file, frame_number, app FROM seq")}),
counts AS (SELECT context, app, count(*) AS n FROM contexts JOIN apps USING (source_file, frame_number) GROUP BY ALL),
others AS (
  SELECT a.context, a.app, a.n, max(b.n) AS other FROM counts a LEFT JOIN counts b ON a.context = b.context AND a.app <> b.app GROUP BY ALL
)
SELECT app, sum(n)::BIGINT AS packets, count(*) AS contexts, coalesce(sum(n) FILTER (WHERE other IS NOT NULL), 0)::BIGINT AS shared_packets,
  coalesce(sum(n) FILTER (WHERE other > n), 0)::BIGINT AS outnumbered_packets
FROM others GROUP BY app
"""

CONCURRENT_FLOWS_SQL = with_sequence(
    f"""
, spans AS (SELECT app, min(timestamp_ns) AS s, max(timestamp_ns) AS e FROM seq GROUP BY app, {FLOW}),
active AS (SELECT a.app, a.s AS t, count(*) AS n FROM (SELECT DISTINCT app, s FROM spans) a JOIN spans b ON a.app = b.app AND b.s <= a.s AND b.e >= a.s GROUP BY ALL),
reach AS (SELECT app, s, e, max(e) OVER (PARTITION BY app ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS r FROM spans),
busy AS (SELECT app, count(*) AS flows, sum(greatest(e - greatest(s, coalesce(r, s)), 0))::BIGINT AS active_ns FROM reach GROUP BY app)
SELECT app, flows, max(n) AS peak_flows, first(t ORDER BY n DESC, t) AS peak_start_ns, active_ns
FROM busy JOIN active USING (app) GROUP BY app, flows, active_ns
"""
)

CLASS_THRESHOLDS_SQL = _SCORED + """
, each AS (
  SELECT s.model_id, c.class_index, c.app, coalesce(s.probability[c.class_index + 1], 0) AS v, s.true_class = c.class_index AS pos
  FROM scored s JOIN classes c USING (model_id)
), points AS (SELECT model_id, class_index, app, v, count(*) FILTER (WHERE pos) AS p, count(*) FILTER (WHERE NOT pos) AS n FROM each GROUP BY ALL),
sides AS (SELECT model_id, class_index, sum(p) AS positives, sum(n) AS negatives FROM points GROUP BY ALL),
pairs AS (
  SELECT a.model_id, a.class_index, sum(a.p * b.n * CASE WHEN a.v > b.v THEN 1.0 WHEN a.v = b.v THEN 0.5 ELSE 0.0 END) AS wins
  FROM points a JOIN points b USING (model_id, class_index) WHERE a.p > 0 AND b.n > 0 GROUP BY ALL
), curve AS (
  SELECT a.model_id, a.class_index, a.app, a.v, sum(b.p) AS hits, sum(b.p + b.n) AS named
  FROM points a JOIN points b USING (model_id, class_index) WHERE b.v >= a.v GROUP BY ALL
), scores AS (
  SELECT *, hits / named AS prec, hits / nullif(positives, 0) AS rec, CASE WHEN positives > 0 THEN 2 * hits / (named + positives) END AS f
  FROM curve JOIN sides USING (model_id, class_index)
)
SELECT model_id, class_index, app, positives::BIGINT AS positives, negatives::BIGINT AS negatives, any_value(wins) / nullif(positives * negatives, 0) AS auc,
  first(v ORDER BY f DESC, v DESC) FILTER (WHERE f IS NOT NULL) AS threshold, first(prec ORDER BY f DESC, v DESC) FILTER (WHERE f IS NOT NULL) AS precision,
  first(rec ORDER BY f DESC, v DESC) FILTER (WHERE f IS NOT NULL) AS recall, max(f) AS f1
FROM scores LEFT JOIN pairs USING (model_id, class_index) GROUP BY model_id, class_index, app, positives, negatives
"""

SILENT_FLOWS_SQL = with_sequence(
    f"""
, pauses AS (
  SELECT {FLOW}, flow_position, timestamp_ns, lead(timestamp_ns) OVER (PARTITION BY {FLOW} ORDER BY flow_position) AS resumed_ns,
    (SELECT max(timestamp_ns) FROM seq) AS latest
  FROM seq
), silent AS (SELECT * FROM pauses WHERE coalesce(resumed_ns, latest) - timestamp_ns > 60000000000)
SELECT {FLOW}, row_number() OVER w AS silence_index, timestamp_ns AS silent_since_ns, resumed_ns,
  flow_position - coalesce(lag(flow_position) OVER w, 0) AS packets
FROM silent WINDOW w AS (PARTITION BY {FLOW} ORDER BY flow_position)
"""
)

APP_SIZE_PATTERNS_SQL = with_sequence(
    f"""
, bursts AS (
  SELECT row_number() OVER () AS burst, list(coalesce(ip_len, 0) ORDER BY burst_position) AS sizes, list(DISTINCT app) AS apps
  FROM seq GROUP BY {FLOW}, burst_index
), runs AS (
  SELECT DISTINCT burst, apps, sizes[i : i + k - 1] AS pattern
  FROM (SELECT *, unnest(range(1, len(sizes) - k + 2)) AS i FROM bursts CROSS JOIN range(1, 8) r(k))
), totals AS (SELECT app, count(*) AS total FROM (SELECT unnest(apps) AS app FROM bursts) GROUP BY app),
held AS (SELECT app, pattern, count(*) AS bursts FROM (SELECT unnest(apps) AS app, pattern FROM runs) GROUP BY ALL),
anywhere AS (SELECT pattern, count(*) AS n FROM runs GROUP BY pattern)
SELECT app, pattern, bursts, bursts / total AS share, (n - bursts) / nullif((SELECT count(*) FROM bursts) - total, 0) AS other_share
FROM held JOIN totals USING (app) JOIN anywhere USING (pattern) WHERE bursts * 100 >= total
"""
)
