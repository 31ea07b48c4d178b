"""Small helpers shared by operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.schema import FLOW_KEY

# Largest row count of a dimension that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, bound: DataFrame | None = None, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when a row count proves it small, else leave the choice to Spark.

    ``bound`` is a table known to have at least as many rows as ``df`` (for instance the app
    selection table for a set of apps); it defaults to ``df`` itself. Only ``max_rows + 1``
    rows are counted. Beyond the limit the join stays a shuffle join, which adaptive execution
    may still turn into a broadcast from measured sizes.
    """
    probe = df if bound is None else bound
    if probe.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def flow_key_columns(ports_as_zero: bool = True) -> list:
    """The flow key columns; null ports read as 0 so that port-less packets form one flow per pair."""
    cols = []
    for c in FLOW_KEY:
        if ports_as_zero and c.endswith("_port"):
            cols.append(F.coalesce(F.col(c), F.lit(0)).alias(c))
        else:
            cols.append(F.col(c))
    return cols


def with_flow_key(df: DataFrame) -> DataFrame:
    """Replace null ports by 0 so the flow key has no nulls."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in ("src_port", "dst_port")})


def sorted_distinct(c: str) -> F.Column:
    """Distinct non-null values of a column, in code-point order (an aggregate expression)."""
    return F.array_sort(F.collect_set(c))


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
