"""Column expressions: field parsing, file-name labels and array helpers."""

from flowlens.functions.fields import (
    argmax_index,
    epoch_nanos,
    floor_div,
    gap_breaks_burst,
    inner_header_value,
    nanos_to_timestamp,
    numeric_value,
    port_number,
    transport_ports,
    transport_protocol,
)
from flowlens.functions.names import action_from_name, app_from_name

__all__ = [
    "action_from_name",
    "app_from_name",
    "argmax_index",
    "floor_div",
    "gap_breaks_burst",
    "inner_header_value",
    "numeric_value",
    "port_number",
]
