"""The account of every capture file's raw rows."""

from __future__ import annotations

import re

from flowlens.operators.quality import file_quality_report
from tests.plans import plan_text
from tests.rows import raw_frame, raw_row, selection


def test_raw_rows_are_shuffled_once_and_a_bad_file_excludes_its_app(spark):
    """Two apps; one has a file with an unreadable time, made up for the test, so none of its files has clean rows."""
    rows = [raw_row(f"{name}_20260301_p0.csv", i) for name in ("one_a", "two_a", "two_b") for i in (1, 2)]
    rows += [raw_row("two_b_20260301_p0.csv", 3, frame_time="unreadable"), raw_row("one_a_20260301_p0.csv", 1, udp_length="9")]
    names = sorted({r["source_file"] for r in rows}) + ["one_c_20260301_p0.csv"]
    files = spark.createDataFrame([(n,) for n in names], "file_name string")
    report = file_quality_report(raw_frame(spark, rows), files, selection(spark, {"one": True, "two": True}))
    moved = r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\(source_file#\d+, frame_number#"
    shuffled = re.findall(moved, plan_text(report))
    assert len(shuffled) == 1 and "tcp_len" not in shuffled[0]
    found = {r["file_name"][:5]: (r["raw_rows"], r["frames"], r["bad_rows"], r["clean_rows"]) for r in report.collect()}
    assert found == {"one_a": (3, 2, 0, 2), "two_a": (2, 2, 0, 0), "two_b": (3, 3, 1, 0), "one_c": (0, 0, 0, 0)}
