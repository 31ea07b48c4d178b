"""Column expressions that turn analyzer text fields into typed packet values.

Every function returns a ``Column`` built from Spark's built-in functions, so the work stays in
generated JVM code and never passes through Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.schema import BURST_GAP_US

ColumnOrName = Column | str

# English month abbreviations as the analyzer prints them, January first.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# 'YYYY-MM-DD HH:MM:SS[.fraction]', up to the zone.
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?"
# The analyzer's own form without its zone, e.g. 'Mar 3, 2026 00:00:00.002712' (after collapsing spaces).
ANALYZER_TIME_PATTERN = r"^[A-Za-z]{3} \d{1,2}, \d{4} \d{2}:\d{2}:\d{2}(\.\d{1,9})?"

NANOS_PER_SECOND = 1_000_000_000


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def inner_header_value(c: ColumnOrName) -> Column:
    """The second value of a comma list (the inner IP header of a tunnelled frame).

    A value without a comma is kept as it is; a third value is ignored; null stays null.
    """
    c = _col(c)
    return F.when(c.contains(","), F.split_part(c, F.lit(","), F.lit(2))).otherwise(c)


def transport_protocol(tcp_len: ColumnOrName = "tcp_len", udp_length: ColumnOrName = "udp_length") -> Column:
    """'TCP' when the frame has a TCP length (0 counts), else 'UDP' with a UDP length, else 'Unknown'.

    The IP protocol number plays no part, so ICMP and tunnelled frames without transport fields
    are 'Unknown'.
    """
    return (
        F.when(_col(tcp_len).isNotNull(), F.lit("TCP"))
        .when(_col(udp_length).isNotNull(), F.lit("UDP"))
        .otherwise(F.lit("Unknown"))
    )


def port_number(c: ColumnOrName) -> Column:
    """A port from text: '443' and '443.0' give 443; anything not a whole number in 0..65535 is null."""
    text = F.trim(_col(c))
    d = text.try_cast("double")
    plain = F.length(F.translate(text, "0123456789.", "")) == 0
    ok = plain & d.isNotNull() & (d == F.floor(d)) & (d >= 0) & (d <= 65535)
    return F.when(ok, d.cast("int"))


def transport_ports(protocol: Column) -> tuple[Column, Column]:
    """Source and destination port taken from the transport protocol in use, else null.

    The other protocol's ports are never used, even when this protocol's are null.
    """
    src = (
        F.when(protocol == "TCP", port_number("tcp_srcport"))
        .when(protocol == "UDP", port_number("udp_srcport"))
    )
    dst = (
        F.when(protocol == "TCP", port_number("tcp_dstport"))
        .when(protocol == "UDP", port_number("udp_dstport"))
    )
    return src, dst


# Characters of plain decimal numbers; text of other characters is not a number here.
DECIMAL_CHARACTERS = "0123456789.eE+-"


def numeric_value(c: ColumnOrName) -> Column:
    """A numeric capture field as a double: decimal text as its value, 'True' 1, 'False' 0, else null.

    Only digits, sign, point and exponent are accepted, so 'NaN', 'Infinity' or hexadecimal
    text give null; the check is a character translation rather than a regular expression. Plain whole
    numbers, which most fields are, need no such check.
    """
    t = F.trim(_col(c))
    whole = t.try_cast("long")
    decimal = (F.length(t) > 0) & (F.length(F.translate(t, DECIMAL_CHARACTERS, "")) == 0)
    return (
        F.when(whole.cast("string") == t, whole.cast("double"))
        .when(t == "True", F.lit(1.0))
        .when(t == "False", F.lit(0.0))
        .when(decimal, t.try_cast("double"))
    )


def epoch_nanos(c: ColumnOrName, zones: dict[str, int] | None = None) -> Column:
    """Capture time text as exact UTC nanoseconds since 1970; null when it does not parse.

    Accepts ISO 'YYYY-MM-DD HH:MM:SS[.fraction]' (zone-less means UTC) and the analyzer's
    'Mon D, YYYY HH:MM:SS[.fraction] UTC' with runs of spaces. A fraction of 1 to 9 digits is
    right-padded to nanoseconds. The arithmetic is integral throughout, so no digit is lost,
    and the result does not depend on the session time zone. ``zones`` names further zones that may
    stand for UTC at the end, with their offsets in hours (``{"CST": 8}``); with it, either form may end
    in a zone or have none, which means UTC.
    """
    # Each step names the text as seldom as possible: a nested expression repeats it at every mention.
    s = F.regexp_replace(F.trim(_col(c)), " +", " ")
    zone = f"( ({'|'.join({'UTC': 0} | zones)}))?" if zones is not None else ""
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.initcap(F.substring(s, 1, 3)))
    day_and_clock = F.regexp_replace(s, r"^.{3} (\d+), \d+ (.{8}).*$", "$1 $2")
    analyzer_text = F.concat(F.regexp_extract(s, r", (\d{4}) ", 1), F.lit("-"), month.cast("string"), F.lit("-"), day_and_clock)
    clock = F.when(s.rlike(ISO_TIME_PATTERN + zone + "$"), F.substring(s, 1, 19)).when(
        s.rlike(ANALYZER_TIME_PATTERN + (zone or " UTC") + "$"), analyzer_text
    )
    total_seconds = F.unix_seconds(F.concat(clock, F.lit("+00:00")).try_cast("timestamp"))
    for name, hours in (zones or {}).items():
        total_seconds = total_seconds - F.when(s.endswith(f" {name}"), F.lit(hours * 3600)).otherwise(F.lit(0))
    fraction = F.rpad(F.regexp_extract(_col(c), r"\.(\d+)", 1), 9, "0").try_cast("long")
    return F.try_add(F.try_multiply(total_seconds, F.lit(NANOS_PER_SECOND)), fraction)


def floor_div(c: ColumnOrName, divisor: int) -> Column:
    """Exact integral floor division of a long column by a positive constant.

    Done in whole numbers: a long of 19 digits does not fit a double exactly.
    """
    c, divisor = _col(c).cast("long"), F.lit(divisor).cast("long")
    quotient = F.call_function("div", c, divisor)
    return F.when(c % divisor < 0, quotient - 1).otherwise(quotient)


def nanos_to_timestamp(c: ColumnOrName) -> Column:
    """Epoch nanoseconds as a timestamp, rounded down to whole microseconds."""
    return F.timestamp_micros(floor_div(c, 1000))


def gap_breaks_burst(gap_ns: ColumnOrName, limit_us: int = BURST_GAP_US) -> Column:
    """True when a gap, in whole microseconds rounded down, exceeds the burst limit.

    A null gap (no previous packet) also starts a new burst; exactly the limit does not.
    """
    g = _col(gap_ns)
    return F.coalesce(F.floor(g / F.lit(1000)) > F.lit(limit_us), F.lit(True))


def argmax_index(p: ColumnOrName) -> Column:
    """0-based index of the largest element of an array; the lowest index wins a tie.

    A null or empty array gives null.
    """
    p = _col(p)
    return F.when(F.size(p) > 0, (F.array_position(p, F.array_max(p)) - 1).cast("int"))
