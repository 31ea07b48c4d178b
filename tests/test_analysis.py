"""Verdicts, ambiguity, concurrency, thresholds and calibration against plain loops over made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flowlens.operators import patterns, separability, thresholds, verdicts
from flowlens.operators.analysis_sql import (
    AMBIGUOUS_CONTEXTS_SQL,
    APP_SIZE_PATTERNS_SQL,
    CLASS_THRESHOLDS_SQL,
    CONCURRENT_FLOWS_SQL,
    FLOW_VERDICTS_SQL,
    SILENT_FLOWS_SQL,
)
from flowlens.operators.running import running_sums
from flowlens.operators.scores import model_agreement
from flowlens.plans import flows, scores
from flowlens.schema import CLEAN_PACKET_SCHEMA
from tests.compare import assert_same, duckdb_result

MS = 1_000_000
SCORES = "score_id long, model_id string, source_file string, frame_number long, scored_at timestamp, probability array<double>"
CLASSES = "model_id string, class_index int, app string"


@pytest.mark.parametrize("job,sql", [
    (flows.ambiguous_contexts, AMBIGUOUS_CONTEXTS_SQL),
    (flows.concurrent_flows, CONCURRENT_FLOWS_SQL),
    (flows.silent_flows, SILENT_FLOWS_SQL),
    (flows.app_size_patterns, APP_SIZE_PATTERNS_SQL),
    (scores.flow_verdicts, FLOW_VERDICTS_SQL),
    (scores.score_class_thresholds, CLASS_THRESHOLDS_SQL),
], ids=lambda v: getattr(v, "__name__", "sql"))
def test_equals_reference_sql(spark, smallest, job, sql):
    assert_same(job(spark, smallest), duckdb_result(smallest, sql))


def packets(spark, rows):
    """Clean packets from (file, frame, source port, time, app, length) tuples."""
    names = CLEAN_PACKET_SCHEMA.fieldNames()
    full = []
    for file, frame, port, at, app, length in rows:
        row = dict.fromkeys(names) | {"source_file": file, "frame_number": frame, "timestamp_ns": at, "app": app, "ip_len": length,
                                      "ip_src": "10.0.0.1", "src_port": port, "ip_dst": "10.0.0.2", "dst_port": 443, "protocol": "TCP"}
        full.append(tuple(row[n] for n in names))
    return spark.createDataFrame(full, CLEAN_PACKET_SCHEMA)


def test_running_sums_carry_over_ranges(spark):
    rng = random.Random(1)
    rows = [("hot" if rng.random() < 0.8 else "b", i, rng.randint(0, 9)) for i in range(300)]
    found = running_sums(spark.createDataFrame(rows, "g string, at int, n int").repartition(5), ["g"], ["at"], ["n"])
    for r in found.collect():
        own = [(at, n) for g, at, n in rows if g == r.g]
        assert r.n_before == sum(n for at, n in own if at < r.at) and r.n_total == sum(n for _, n in own)


@pytest.mark.parametrize("bucket_ns", [5 * MS, 10_000 * MS])
def test_verdicts_equal_summing_every_prefix(spark, bucket_ns):
    """Coarse probabilities make many ties; some vectors are short, some null, one port is missing."""
    rng = random.Random(bucket_ns)
    rows = [("f", i, rng.choice([1, 1, 1, 2, None]), rng.randint(0, 60) * MS, "a", 1.0) for i in range(150)]
    probabilities = {i: rng.choice([[0.5, 0.5, 0.0], [0.0, 0.5, 0.5], [0.25, 0.5, 0.25], [1.0], None]) for i in range(150)}
    at = dt.datetime(2026, 3, 3)
    stored = [(i, "m", "f", i, at, p) for i, p in probabilities.items()] + [(999, "m", "gone", 1, at, [1.0])]
    classes = spark.createDataFrame([("m", 0, "a"), ("m", 1, "b")], CLASSES)
    found = verdicts.flow_verdicts(packets(spark, rows), spark.createDataFrame(stored, SCORES), classes, bucket_ns).collect()
    members = defaultdict(list)
    for _, frame, port, time, _, _ in sorted(rows, key=lambda r: (r[3], r[1])):
        if probabilities[frame] is not None:
            members[port or 0].append((probabilities[frame] + [0.0, 0.0])[:3])
    assert {r.src_port for r in found} == set(members)
    for r in found:
        winners, sums = [], [0.0] * 3
        for p in members[r.src_port]:
            sums = [a + b for a, b in zip(sums, p, strict=True)]
            winners.append(sums.index(max(sums)))
        last = winners[-1]
        wrong = [k for k, w in enumerate(winners, 1) if w != last]
        assert (r.scored_packets, r.predicted_class, r.packets_needed) == (len(winners), last, max(wrong, default=0) + 1)
        assert r.predicted_app == {0: "a", 1: "b"}.get(last) and abs(r.confidence - sums[last] / len(winners)) < 1e-9


def test_ambiguous_contexts_by_hand(spark):
    """Lone packets of equal length have equal contexts; names differ by case only."""
    second = 1000 * MS
    lengths = {"chat": [40, 40, 40, 50, 60], "Chat": [40, 50, 50], "mail": [70, 70]}
    rows = [(app, i, 10 * k + i, i * second, app, float(n)) for k, (app, own) in enumerate(lengths.items()) for i, n in enumerate(own)]
    found = {r.app: tuple(r)[1:] for r in separability.ambiguous_contexts(packets(spark, rows)).collect()}
    assert found == {"chat": (5, 3, 4, 1), "Chat": (3, 2, 3, 1), "mail": (2, 1, 0, 0)}


def test_no_agreement_without_two_models(spark):
    stored = spark.createDataFrame([(1, "m", "a_x.csv", 1, dt.datetime(2026, 3, 3), [1.0])], SCORES)
    classes = spark.createDataFrame([("m", 0, "a")], CLASSES)
    assert model_agreement(stored, classes).collect() == [] == model_agreement(stored.limit(0), classes).collect()


def test_thresholds_without_positives_or_negatives(spark):
    at = dt.datetime(2026, 3, 3)
    stored = spark.createDataFrame([(i, "m", "a_x.csv", i, at, p) for i, p in enumerate([[0.5, 0.5], [0.9], [0.5, 0.5]])], SCORES)
    classes = spark.createDataFrame([("m", 0, "a"), ("m", 1, "b"), ("other", 0, "a")], CLASSES)
    rows = {r.class_index: r for r in thresholds.class_thresholds(thresholds.threshold_curve(stored, classes)).collect()}
    assert tuple(rows[0])[2:] == ("a", 3, 0, None, 0.5, 1.0, 1.0, 1.0)
    assert tuple(rows[1])[2:] == ("b", 0, 3, None, None, None, None, None)


def test_calibration_is_the_closest_rising_function(spark):
    """The fit at each value is the least, over later ends, of the greatest mean over earlier starts."""
    rng = random.Random(9)
    rows = [(round(rng.random(), 1), float(rng.random() < 0.5)) for _ in range(80)]
    fitted = thresholds.fit_calibration(spark.createDataFrame(rows, "confidence double, right double"))
    values = sorted({c for c, _ in rows})
    count, hits = Counter(c for c, _ in rows), Counter(c for c, right in rows if right)
    mean = lambda i, j: sum(hits[v] for v in values[i : j + 1]) / sum(count[v] for v in values[i : j + 1])
    expected = {v: max(min(mean(i, j) for j in range(k, len(values))) for i in range(k + 1)) for k, v in enumerate(values)}
    points = spark.createDataFrame([(v,) for v in [*values, -1.0, 2.0, (values[0] + values[1]) / 2]], "confidence double")
    found = {r.confidence: r.calibrated for r in fitted.transform(points).collect()}
    for v in values:
        assert abs(found[v] - expected[v]) < 1e-9
    assert (found[-1.0], found[2.0]) == (found[values[0]], found[values[-1]])
    assert abs(found[(values[0] + values[1]) / 2] - (found[values[0]] + found[values[1]]) / 2) < 1e-9


def test_later_scores_are_calibrated(spark, smallest):
    found = scores.calibrate_model_scores(spark, smallest)
    assert found.columns == ["model_id", "source_file", "frame_number", "confidence", "calibrated"]
    counts = {r.model_id: r.n for r in found.groupBy("model_id").agg(F.count("*").alias("n")).collect()}
    totals = {r.model_id: r.rows for r in scores.score_accuracy(spark, smallest).collect()}
    assert counts == {m: n - n * 8 // 10 for m, n in totals.items()}
    assert found.where("calibrated is null or calibrated not between 0 and 1").count() == 0


@pytest.mark.parametrize("piece", [8, 1024])
def test_patterns_equal_counting_every_run(spark, piece):
    """Bursts of up to 40 packets, some longer than a piece, of two apps that share a flow."""
    rng = random.Random(7)
    rows, bursts, at = [], [], 0
    for _ in range(60):
        at += 1000 * MS
        burst = [(rng.choice("aab"), rng.choice([None, 40.0, 52.0])) for _ in range(rng.choice([1, 2, 3, 40]))]
        bursts.append(burst)
        for app, size in burst:
            at += MS
            rows.append(("f", len(rows), 1, at, app, size))
    runs = [{tuple(x or 0 for _, x in b[i : i + k]) for k in range(1, 8) for i in range(len(b) - k + 1)} for b in bursts]
    expected = {}
    for app in "ab":
        own = [any(a == app for a, _ in b) for b in bursts]
        for run in set().union(*runs):
            n = sum(o and run in r for o, r in zip(own, runs))
            if n * 4 >= sum(own):
                others = sum(run in r for o, r in zip(own, runs) if not o)
                expected[app, run] = (n, n / sum(own), others / (len(own) - sum(own)))
    found = patterns.size_patterns(packets(spark, rows), min_share=0.25, piece=piece).collect()
    assert {(r.app, tuple(r.pattern)): (r.bursts, r.share, r.other_share) for r in found} == expected
