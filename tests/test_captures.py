"""Reading capture CSV files by header name, across header layouts."""

from __future__ import annotations

import csv
import io
import os

import pytest

from flowlens.schema import column_name
from flowlens.functions import epoch_nanos
from flowlens.operators.cleaning import prepare_packets


def _write(path: str, fields: list[str], rows: list[dict]) -> None:
    with open(path, "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out)
        writer.writerow(fields)
        for r in rows:
            writer.writerow(["" if r.get(column_name(f)) is None else r[column_name(f)] for f in fields])


def test_times_in_a_named_zone(spark):
    times = spark.createDataFrame([("Mar  3, 2026 08:00:00.5 CST",), ("2026-03-03 00:00:00.5",), ("2026-03-03 00:00:00 PST",)], "t string")
    got = [r[0] for r in times.select(epoch_nanos("t", {"CST": 8})).collect()]
    assert got == [1772496000_500000000, 1772496000_500000000, None]
