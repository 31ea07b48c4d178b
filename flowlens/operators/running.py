"""Running sums over any order, without one task per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.operators.common import broadcast_if_small
from flowlens.session import fresh_work_path


def running_sums(df: DataFrame, group: Sequence[str], order: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """Add ``<c>_before`` and ``<c>_total`` for each ``c`` of ``sums``: its sum over the group's earlier
    rows and over all its rows.

    ``group`` and ``order`` together must tell all rows apart, and ``group`` holds no nulls. Rows are dealt
    into ranges of that order, so that a group with a third of all rows spans many ranges. The ranges are
    written once, as a range's bounds come from a sample that a repeated task might draw differently.
    One row for each group and range then carries the sums from range to range.
    """
    path = fresh_work_path(df.sparkSession, "ranges")
    ranged = df.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id())
    ranged.write.parquet(path)
    rows = df.sparkSession.read.schema(ranged.schema).parquet(path)
    parts = rows.groupBy(*group, "_range").agg(*(F.sum(c).alias(f"_{c}") for c in sums))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    carried = parts.select(
        *group,
        "_range",
        *(F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in sums),
        *(F.sum(f"_{c}").over(whole).alias(f"{c}_total") for c in sums),
    )
    inside = Window.partitionBy(*group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumns({f"{c}_before": F.coalesce(F.sum(c).over(inside), F.lit(0)) for c in sums})
    joined = local.join(broadcast_if_small(carried), [*group, "_range"])
    placed = joined.withColumns({f"{c}_before": F.col(f"{c}_before") + F.col(f"_{c}") for c in sums})
    return placed.drop("_range", *(f"_{c}" for c in sums))
