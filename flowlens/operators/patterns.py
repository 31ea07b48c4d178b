"""Which packet-size patterns are usual in an app's bursts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.operators.common import broadcast_if_small
from flowlens.operators.sequence import flow_sequence
from flowlens.schema import FLOW_KEY
from flowlens.session import fresh_work_path

LONGEST = 7
# Packets of a burst that are handled together; longer bursts are cut into overlapping pieces.
PIECE = 1024

BURST = (*FLOW_KEY, "burst_index")


def burst_pieces(clean: DataFrame, overlap: int, piece: int) -> DataFrame:
    """``sizes`` (as text, in order) and ``apps`` of each burst, one row for every ``piece`` of its packets.

    Each piece also holds the first ``overlap`` packets of the next one, so no short run is cut apart.
    """
    at = F.col("burst_position") - 1
    own = F.floor(at / piece)
    ahead = F.when((own > 0) & (at % piece < overlap), own - 1)
    packets = flow_sequence(clean).select(
        *BURST, "burst_position", "app", (F.col("burst_packets") > piece).alias("long"),
        F.coalesce("ip_len", F.lit(0.0)).cast("string").alias("size"),
        F.explode(F.array_compact(F.array(own, ahead))).alias("piece"),
    )
    placed = F.array_sort(F.collect_list(F.struct("burst_position", "size")))
    return packets.groupBy(*BURST, "long", "piece").agg(
        placed["size"].alias("sizes"), F.array_sort(F.collect_set("app")).alias("apps")
    )


def _runs(sizes: Column, longest: int) -> Column:
    """The different runs of 1 to ``longest`` neighbouring values, each as one text."""
    starts = lambda k: F.sequence(F.lit(1), F.size(sizes) - k + 1)
    of_length = lambda k: F.transform(starts(k), lambda i: F.concat_ws(",", F.slice(sizes, i, k)))
    runs = [F.when(F.size(sizes) >= k, of_length(k)).otherwise(F.array().cast("array<string>")) for k in range(1, longest + 1)]
    return F.array_distinct(F.concat(*runs))


def size_patterns(clean: DataFrame, min_share: float = 0.01, longest: int = LONGEST, piece: int = PIECE) -> DataFrame:
    """Per app: runs of up to ``longest`` packet sizes that at least ``min_share`` of its bursts hold.

    A burst counts once for each pattern and for every app with a packet in it; ``other_share`` is the
    pattern's share of the bursts that the app has no part in. A missing size counts as 0.

    Equal bursts are counted before they are taken apart, as most are short and alike. Only bursts longer
    than a piece need their runs compared across pieces.
    """
    spark = clean.sparkSession
    path = fresh_work_path(spark, "bursts")
    burst_pieces(clean, longest - 1, piece).write.parquet(path)
    pieces = spark.read.parquet(path)

    alike = pieces.where("not long").groupBy("sizes", "apps").agg(F.count(F.lit(1)).alias("n"))
    long = pieces.where("long")
    members = long.select(*BURST, F.explode("apps").alias("app")).groupBy(*BURST).agg(F.collect_set("app").alias("apps"))
    long_runs = long.select(*BURST, F.explode(_runs(F.col("sizes"), longest)).alias("run")).distinct()
    long_runs = long_runs.join(broadcast_if_small(members), list(BURST))
    held = alike.select("apps", "n", F.explode(_runs(F.col("sizes"), longest)).alias("run"))
    held = held.unionByName(long_runs.select("apps", F.lit(1).cast("long").alias("n"), "run"))

    # No app stands for all bursts.
    each = F.explode(F.concat("apps", F.array(F.lit(None).cast("string")))).alias("app")
    sizes = alike.select("apps", "n").unionByName(members.select("apps", F.lit(1).cast("long").alias("n")))
    totals = sizes.select(each, "n").groupBy("app").agg(F.sum("n").alias("total"))
    everything = totals.where("app is null").select("total").scalar()
    counts = held.select(each, "run", "n").groupBy("run", "app").agg(F.sum("n").alias("bursts"))
    anywhere = F.max(F.when(F.col("app").isNull(), F.col("bursts"))).over(Window.partitionBy("run"))
    counts = counts.withColumn("anywhere", anywhere).join(broadcast_if_small(totals.where("app is not null")), "app")
    usual = F.col("bursts") >= F.lit(Decimal(str(min_share))) * F.col("total")
    return counts.where(usual).select(
        "app",
        F.split("run", ",").cast("array<double>").alias("pattern"),
        "bursts",
        (F.col("bursts") / F.col("total")).alias("share"),
        ((F.col("anywhere") - F.col("bursts")) / F.nullif(everything - F.col("total"), F.lit(0))).alias("other_share"),
    )
