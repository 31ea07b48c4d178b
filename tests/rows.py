"""Building small raw capture tables for tests."""

from __future__ import annotations

import datetime as dt

from flowlens.schema import RAW_PACKET_SCHEMA

BASE_INGEST = dt.datetime(2026, 3, 3, 0, 0, 0)


def raw_row(source_file: str, frame_number: int, **fields) -> dict:
    """A raw capture row of a plain TCP frame; keyword arguments override fields.

    The addresses, ports and times are made up for the tests.
    """
    row = {f.name: None for f in RAW_PACKET_SCHEMA.fields}
    row.update(
        source_file=source_file,
        frame_number=frame_number,
        frame_time="2026-03-03 00:00:00.000000000",
        frame_len="100",
        frame_cap_len="100",
        ip_hdr_len="20",
        ip_dsfield_ecn="0",
        ip_len="86",
        ip_frag_offset="0",
        ip_ttl="64",
        ip_proto="6",
        ip_src="10.0.0.1",
        ip_dst="10.0.0.2",
        tcp_hdr_len="20",
        tcp_len="46",
        tcp_srcport="40000",
        tcp_dstport="443",
        tcp_flags_ns="0",
        tcp_flags_fin="0",
        tcp_window_size_value="512",
        tcp_urgent_pointer="0",
        tcp_option_kind="1,1,8",
        tcp_option_len="10",
        ingested_at=BASE_INGEST + dt.timedelta(seconds=frame_number),
    )
    row.update(fields)
    return row


def raw_frame(spark, rows: list[dict]):
    ordered = [tuple(r[f.name] for f in RAW_PACKET_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(ordered, RAW_PACKET_SCHEMA)


def selection(spark, apps: dict[str, bool]):
    return spark.createDataFrame(list(apps.items()), "app string, selected boolean")
