"""From raw capture rows to the clean packet table.

Raw rows are the analyzer's text fields, one row per delivered frame; a frame may be delivered
more than once. The clean table has one typed row per frame that carries IP, is not loopback
traffic, and belongs to a selected app none of whose files has an unusable row.

Plan shape: one shuffle on the packet identity collapses re-deliveries. The per-app
gate is an aggregate over the same shuffled rows plus a broadcast anti-join whose size is
bounded by the app selection table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions import (
    action_from_name,
    app_from_name,
    epoch_nanos,
    inner_header_value,
    numeric_value,
    transport_ports,
    transport_protocol,
)
from flowlens.operators.common import broadcast_if_small
from flowlens.schema import (
    CLEAN_COLUMNS,
    FEATURES,
    LOOPBACK_ADDRESS,
    NESTED_IP_FIELDS,
    PACKET_ID,
    RAW_COLUMNS,
)

# Raw fields the clean table is derived from.
_PARSED_FROM = tuple(
    c for c in RAW_COLUMNS if c not in ("frame_number", "ip_proto", "tcp_option_kind", "tcp_option_len")
)


def with_file_labels(df: DataFrame, name_col: str = "source_file") -> DataFrame:
    """Add ``app`` and ``action`` derived from the capture file name."""
    return df.withColumns({"app": app_from_name(name_col), "action": action_from_name(name_col)})


def selected_apps(app_selection: DataFrame) -> DataFrame:
    """Apps whose selection flag is true (exact names: case and accents matter)."""
    return app_selection.where(F.col("selected")).select("app").distinct()


def keep_selected_apps(df: DataFrame, app_selection: DataFrame) -> DataFrame:
    """Rows whose ``app`` is selected; a broadcast semi-join on the small selection table."""
    chosen = broadcast_if_small(selected_apps(app_selection), bound=app_selection)
    return df.join(chosen, "app", "left_semi")


def drop_non_ip(raw: DataFrame) -> DataFrame:
    """Rows that carry an IP header (non-null ``ip_src``); empty text counts as present."""
    return raw.where(F.col("ip_src").isNotNull())


def unwrap_inner_header(df: DataFrame) -> DataFrame:
    """Replace each comma-listed IP field by its second (inner header) value, field by field."""
    return df.withColumns({c: inner_header_value(c) for c in NESTED_IP_FIELDS})


def drop_loopback(df: DataFrame) -> DataFrame:
    """Drop frames whose (inner) source or destination is exactly 127.0.0.1.

    Other 127.* addresses, identical source and destination, and a null destination are kept.
    """
    lo = F.lit(LOOPBACK_ADDRESS)
    return df.where(~F.col("ip_src").eqNullSafe(lo) & ~F.col("ip_dst").eqNullSafe(lo))


def _delivery_columns(df: DataFrame, order_col: str, key) -> list[str]:
    fields = [c for c in RAW_COLUMNS if c in df.columns and c not in key]
    return [order_col, *fields, *[c for c in df.columns if c not in key and c != order_col and c not in fields]]


def delivery_order(df: DataFrame, order_col: str = "ingested_at", key=PACKET_ID) -> Column:
    """What decides between deliveries of a frame, see ``latest_delivery``: the highest is kept."""
    return F.struct(*_delivery_columns(df, order_col, key))


def latest_delivery(df: DataFrame, order_col: str = "ingested_at", key=PACKET_ID) -> DataFrame:
    """One row per key: the row with the latest ``order_col``.

    Rows tied on ``order_col`` are broken by their capture fields, compared in the analyzer's
    column order, so every job picks the same copy of a frame.

    Nearly all frames are delivered once, so combining rows before the shuffle would only sort the whole
    table once more. Rows are sorted after it, by a hash first: two hashes compare faster than two file names.
    """
    columns = _delivery_columns(df, order_col, key)
    rows = df.select(*key, F.xxhash64(*key).alias("_h"), delivery_order(df, order_col, key).alias("_row")).repartition("_h", *key)
    latest = rows.groupBy("_h", *key).agg(F.max("_row").alias("_latest"))
    return latest.select(*key, *[F.col(f"_latest.{c}").alias(c) for c in columns])


def parse_packet_fields(df: DataFrame, zones: dict[str, int] | None = None) -> DataFrame:
    """Typed packet values from (unwrapped) raw text: features, protocol, ports and time (see ``epoch_nanos``)."""
    protocol = transport_protocol()
    src_port, dst_port = transport_ports(protocol)
    passthrough = [c for c in df.columns if c not in _PARSED_FROM and c not in PACKET_ID]
    return df.select(
        *PACKET_ID,
        *[numeric_value(f).alias(f) for f in FEATURES],
        "ip_src",
        src_port.alias("src_port"),
        "ip_dst",
        dst_port.alias("dst_port"),
        protocol.alias("protocol"),
        epoch_nanos("frame_time", zones).alias("timestamp_ns"),
        *passthrough,
    )


def selected_deliveries(raw: DataFrame, app_selection: DataFrame) -> DataFrame:
    """Raw IP rows of selected apps, labelled with app and action, as delivered (repeats kept).

    Deliveries without an IP header are no version of a packet, so they go before any is chosen.
    """
    rows = with_file_labels(drop_non_ip(raw).select(*PACKET_ID, *RAW_COLUMNS[1:], "ingested_at"))
    return keep_selected_apps(rows, app_selection)


def candidates_from_deliveries(latest: DataFrame, zones: dict[str, int] | None = None) -> DataFrame:
    """Typed candidate rows from deliveries that are already one per frame.

    No shuffle: non-IP and loopback frames are dropped and fields parsed row by row.
    """
    rows = drop_loopback(unwrap_inner_header(drop_non_ip(latest)))
    return parse_packet_fields(rows.drop("ip_proto", "tcp_option_kind", "tcp_option_len"), zones)


def candidate_packets(
    raw: DataFrame, app_selection: DataFrame, zones: dict[str, int] | None = None
) -> DataFrame:
    """Typed rows of selected apps that carry IP and are not loopback, one per frame.

    A frame delivered more than once counts once, as its latest delivery. Apps are not yet
    gated, so rows with an unparseable time or a null destination are still present.
    """
    return candidates_from_deliveries(latest_delivery(selected_deliveries(raw, app_selection)), zones)


def bad_row_flags(candidates: DataFrame) -> DataFrame:
    """Per candidate row: whether its time is unparseable and whether its destination is null."""
    return candidates.select(
        "app",
        "source_file",
        "frame_number",
        F.col("timestamp_ns").isNull().alias("bad_time"),
        F.col("ip_dst").isNull().alias("null_dst"),
    ).where(F.col("bad_time") | F.col("null_dst"))


def app_integrity_gate(candidates: DataFrame) -> DataFrame:
    """Files with unusable rows: one row per such file with its app and bad-row counts.

    Every app listed here is excluded whole from the clean packet table.
    """
    return (
        bad_row_flags(candidates)
        .groupBy("app", "source_file")
        .agg(
            F.count_if("bad_time").alias("bad_time_rows"),
            F.count_if("null_dst").alias("null_dst_rows"),
        )
    )


def gate_apps(candidates: DataFrame, app_selection: DataFrame) -> DataFrame:
    """Drop every app with at least one unusable row (a broadcast anti-join on app)."""
    bad_apps = bad_row_flags(candidates).select("app").distinct()
    return candidates.join(broadcast_if_small(bad_apps, bound=app_selection), "app", "left_anti")


def prepare_packets(raw: DataFrame, app_selection: DataFrame) -> DataFrame:
    """The clean packet table: one typed, labelled row per kept frame."""
    candidates = candidate_packets(raw, app_selection)
    return gate_apps(candidates, app_selection).select(*CLEAN_COLUMNS)


def deduplicated_raw_packets(raw: DataFrame) -> DataFrame:
    """Raw rows collapsed to one per frame, keeping the latest delivery; text left unchanged."""
    return latest_delivery(raw).select(*raw.columns)
