"""Accounting for every capture file: where each of its raw rows went."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions import app_from_name, epoch_nanos, inner_header_value
from flowlens.operators.cleaning import selected_apps
from flowlens.operators.common import broadcast_if_small
from flowlens.schema import LOOPBACK_ADDRESS, PACKET_ID, RAW_COLUMNS


def file_quality_report(raw: DataFrame, capture_files: DataFrame, app_selection: DataFrame) -> DataFrame:
    """Per capture file: raw rows, distinct frames, non-IP frames, loopback frames, rows that
    make its app unusable, and rows kept in the clean packet table.

    One grouped aggregation per frame (latest delivery and copy count), flags per frame, one
    grouped aggregation per file, then a join to the file listing so files without rows report
    zeros. Raw rows are read and shuffled once.
    """
    lo = F.lit(LOOPBACK_ADDRESS)
    # The latest delivery of each frame with an IP header, ties broken by the capture fields in order. Deliveries that
    # agree up to the last field read here count alike, so later fields are not shuffled.
    fields = [c for c in RAW_COLUMNS[: RAW_COLUMNS.index("ip_dst") + 1] if c not in PACKET_ID]
    rows = raw.select(*PACKET_ID, "ingested_at", *fields).repartition(*PACKET_ID)
    per_frame = rows.groupBy(*PACKET_ID).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.when(F.col("ip_src").isNotNull(), F.struct("ingested_at", *fields))).alias("_r"),
    )
    src = inner_header_value(F.col("_r.ip_src"))
    dst = inner_header_value(F.col("_r.ip_dst"))
    has_ip = F.col("_r.ip_src").isNotNull()
    loop = has_ip & (src.eqNullSafe(lo) | dst.eqNullSafe(lo))
    kept = has_ip & ~loop
    bad = kept & (epoch_nanos(F.col("_r.frame_time")).isNull() | dst.isNull())
    flags = per_frame.select(
        "source_file",
        "copies",
        (~has_ip).alias("non_ip"),
        loop.alias("loopback"),
        kept.alias("kept"),
        bad.alias("bad"),
    )
    per_file = flags.groupBy("source_file").agg(
        F.sum("copies").alias("raw_rows"),
        F.count(F.lit(1)).alias("frames"),
        F.count_if("non_ip").alias("non_ip"),
        F.count_if("loopback").alias("loopback"),
        F.count_if("bad").alias("bad_rows"),
        F.count_if("kept").alias("clean_rows"),
    )
    # A file's rows all belong to one app, so selection and exclusion are settled per file, over one row each.
    chosen = broadcast_if_small(
        selected_apps(app_selection).select(F.col("app").alias("_app"), F.lit(True).alias("_selected")), bound=app_selection
    )
    per_file = per_file.withColumn("_app", app_from_name("source_file")).join(chosen, "_app", "left")
    per_file = per_file.withColumn("bad_rows", F.when(F.col("_selected"), F.col("bad_rows")).otherwise(0))
    usable = F.col("_selected") & (F.sum("bad_rows").over(Window.partitionBy("_app")) == 0)
    per_file = per_file.withColumn("clean_rows", F.when(usable, F.col("clean_rows")).otherwise(0))
    listing = capture_files.select("file_name", app_from_name("file_name").alias("app"))
    report = listing.join(per_file, listing["file_name"] == per_file["source_file"], "left")
    counts = ["raw_rows", "frames", "non_ip", "loopback", "bad_rows", "clean_rows"]
    return report.select(
        "file_name", "app", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )
