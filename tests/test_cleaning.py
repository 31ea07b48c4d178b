"""Golden cases for turning raw capture rows into clean packets."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from flowlens.functions import action_from_name, app_from_name, epoch_nanos, numeric_value, port_number
from flowlens.operators import cleaning, frames
from tests.rows import raw_frame, raw_row, selection


def _values(spark, expr_fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_inner_header_takes_second_value(spark):
    rows = [
        raw_row("a_x.csv", 1, ip_ttl="64"),
        raw_row("a_x.csv", 2, ip_ttl="255,64"),
        raw_row("a_x.csv", 3, ip_ttl="255,64,32"),
    ]
    out = frames.inner_headers(raw_frame(spark, rows)).orderBy("frame_number").collect()
    assert [r["ip_ttl"] for r in out] == ["64", "64", "64"]


def test_non_ip_and_loopback_rules(spark):
    rows = [
        raw_row("a_x.csv", 1, ip_src=None, ip_dst=None),
        raw_row("a_x.csv", 2, ip_src="10.0.0.1,127.0.0.1"),
        raw_row("a_x.csv", 3, ip_src="127.0.0.1,10.0.0.1"),
        raw_row("a_x.csv", 4, ip_src="127.0.0.2", ip_dst="127.0.0.2"),
        raw_row("a_x.csv", 5, ip_src="", ip_dst="10.0.0.9"),
    ]
    clean = cleaning.prepare_packets(raw_frame(spark, rows), selection(spark, {"a": True}))
    got = {r["frame_number"]: r["ip_src"] for r in clean.collect()}
    assert got == {3: "10.0.0.1", 4: "127.0.0.2", 5: ""}


def test_protocol_and_ports(spark):
    rows = [
        raw_row("a_x.csv", 1, tcp_len="0", udp_length="8", udp_srcport="53", udp_dstport="53"),
        raw_row("a_x.csv", 2, tcp_len=None, udp_length=None, tcp_srcport="80"),
        raw_row("a_x.csv", 3, tcp_len=None, udp_length="20", udp_srcport="5353.0", udp_dstport="70000"),
    ]
    out = {r["frame_number"]: r for r in frames.ports_of_frames(raw_frame(spark, rows)).collect()}
    assert (out[1]["protocol"], out[1]["src_port"], out[1]["dst_port"]) == ("TCP", 40000, 443)
    assert (out[2]["protocol"], out[2]["src_port"], out[2]["dst_port"]) == ("Unknown", None, None)
    assert (out[3]["protocol"], out[3]["src_port"], out[3]["dst_port"]) == ("UDP", 5353, None)


def test_port_text(spark):
    got = _values(spark, port_number, ["443", "443.0", "443.5", "-1", "65535", "65536", "x", "", None])
    assert got == [443, 443, None, None, 65535, None, None, None, None]


def test_numeric_text(spark):
    got = _values(spark, numeric_value, ["12", " 7 ", "True", "False", "1e3", "", "n/a", "NaN", None, ".5"])
    assert got == [12.0, 7.0, 1.0, 0.0, 1000.0, None, None, None, None, 0.5]


def test_epoch_nanos_formats(spark):
    # Well-formed and deliberately broken capture times, made up for the test.
    texts = [
        "2019-03-31 13:04:02.312280123",
        "2026-03-03 00:00:00.002712787",
        "Mar  3, 2026 00:00:00.002712787 UTC",
        "Mar 3, 2026 00:00:00.002712 UTC",
        "2026-03-03 00:00:00.5",
        "2026-03-03 00:00:00",
        "2026-02-30 00:00:00",
        "2026-03-03 24:00:00",
        "junk",
        "",
        "n/a",
        None,
    ]
    got = _values(spark, epoch_nanos, texts)
    base = 1772496000 * 10**9
    assert got[:6] == [
        1554037442312280123,
        base + 2712787,
        base + 2712787,
        base + 2712000,
        base + 500_000_000,
        base,
    ]
    assert got[6:] == [None] * 6


def test_epoch_nanos_zones(spark):
    """Made-up times: with named zones either form may end in one or have none; without, only the plain forms count."""
    texts = ["Mar 3, 2026 08:00:00.5", "Mar 3, 2026 16:00:00.5 CST", "2026-03-03 08:00:00.5 UTC", "2026-03-03 08:00:00.5"]
    time = (1772496000 + 8 * 3600) * 10**9 + 500_000_000
    assert _values(spark, lambda c: epoch_nanos(c, {"CST": 8}), texts) == [time] * 4
    assert _values(spark, epoch_nanos, texts) == [None, None, None, time]
    others = ["2026-03-03T08:00:00Z", "2026-03-03T08:00:00", "2026-03-03 08:00:00 EST"]
    assert _values(spark, lambda c: epoch_nanos(c, {"CST": 8}), others) == _values(spark, epoch_nanos, others) == [None] * 3


def test_epoch_nanos_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        got = _values(spark, epoch_nanos, ["Mar 3, 2026 00:00:00 UTC", "2026-03-03 00:00:00"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [1772496000 * 10**9] * 2


def test_file_name_labels(spark):
    names = ["chat_send_1.csv", "chat_1.csv", "capture-misc.csv", "météo_a+b_x.csv", "noext"]
    apps = _values(spark, app_from_name, names)
    actions = _values(spark, action_from_name, names)
    assert apps == ["chat", "chat", "capture-misc", "météo", "noext"]
    assert actions == ["send", "1.csv", None, "a+b", None]


def test_bad_file_excludes_its_whole_app(spark):
    # Rows made up for the test; 'junk' is a deliberately unparseable capture time.
    rows = [
        raw_row("chat_a_1.csv", 1),
        raw_row("chat_b_2.csv", 1, frame_time="junk"),
        raw_row("maps_a_1.csv", 1),
        raw_row("maps_a_1.csv", 2, ip_src="127.0.0.1", frame_time="junk"),
    ]
    raw = raw_frame(spark, rows)
    sel = selection(spark, {"chat": True, "maps": True})
    clean = cleaning.prepare_packets(raw, sel)
    assert [(r["app"], r["frame_number"]) for r in clean.collect()] == [("maps", 1)]
    gate = cleaning.app_integrity_gate(cleaning.candidate_packets(raw, sel)).collect()
    assert [(r["app"], r["source_file"], r["bad_time_rows"], r["null_dst_rows"]) for r in gate] == [
        ("chat", "chat_b_2.csv", 1, 0)
    ]


def test_selection_is_exact(spark):
    rows = [raw_row("Zoom_a_1.csv", 1), raw_row("zoom_a_1.csv", 1), raw_row("other_a_1.csv", 1)]
    sel = selection(spark, {"zoom": True, "ZOOM": True, "other": False})
    clean = cleaning.prepare_packets(raw_frame(spark, rows), sel)
    assert [r["source_file"] for r in clean.collect()] == ["zoom_a_1.csv"]


def test_redelivery_counts_once_as_latest(spark):
    import datetime as dt

    first = raw_row("a_x.csv", 1, frame_len="100")
    later = raw_row("a_x.csv", 1, frame_len="200", ingested_at=first["ingested_at"] + dt.timedelta(hours=3))
    copy = dict(first)
    clean = cleaning.prepare_packets(raw_frame(spark, [first, later, copy]), selection(spark, {"a": True}))
    assert [(r["frame_number"], r["frame_len"]) for r in clean.collect()] == [(1, 200.0)]
    dups = frames.duplicate_frames(raw_frame(spark, [first, later, copy])).collect()
    assert [(r["copies"], r["versions"], r["same_content"]) for r in dups] == [(3, 2, False)]


def test_copies_that_differ_in_the_place_of_a_null(spark):
    """Rows made up for the test: the same value under two different fields is not the same content."""
    rows = [raw_row("a_x.csv", 1, ip_ttl=None, ip_len="64"), raw_row("a_x.csv", 1, ip_ttl="64", ip_len=None)]
    rows += [raw_row("a_x.csv", 2), raw_row("a_x.csv", 2)]
    found = {r.frame_number: (r.copies, r.versions, r.same_content) for r in frames.duplicate_frames(raw_frame(spark, rows)).collect()}
    assert found == {1: (2, 2, False), 2: (2, 1, True)}


def test_time_is_parsed_by_a_short_expression(spark):
    """A nested expression repeats its input at every mention, which once made hundreds of copies."""
    assert str(epoch_nanos(F.col("capture_time"), {"CST": 8})).count("capture_time") < 20
