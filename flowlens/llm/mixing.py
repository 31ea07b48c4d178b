"""Mixing sources to target weights along a low-discrepancy schedule.

Each source's documents are shuffled by a hash and laid end to end; that stream of words is cut into
blocks of equal size. The mixture is a schedule of slots. Van der Corput points, taken in order, fall
into the sources' cumulative slot counts, so that every stretch of the schedule holds the sources in
their target proportions; a source's slots, ranked in that order, take its blocks one after the
other and start over when all are used. The last slot of a source ends at its target.

Defined cases: a null text has no words; a null source is a source of its own, the last one;
documents without words are taken 0 times; repeated rows are documents of their own, but the mixture
repeats rows with equal ids, or without one, alike; an empty table gives an empty result. Reruns agree,
as the shuffle is a hash of the id. Other columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.tables import WORD, stored
from flowlens.operators.common import broadcast_if_small

SLOTS = 1 << 16  # slots of the schedule; its table is this long plus one row per source at most
RUN = 10_000  # documents summed up by one task at a time


def source_targets(sizes: dict, weights: tuple[int, ...], share: float, most: float) -> dict:
    """Words to take per source: ``share`` of all words split by weight, none above ``most`` times its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets = {s: 0.0 for s in order}
    left, open_ = share * sum(sizes.values()), [s for s in order if sizes[s]]
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > most * sizes[s]]
        for s in full or open_:
            targets[s] = most * sizes[s] if full else unit * weight[s]
            left -= targets[s]
        open_ = [s for s in open_ if s not in full] if full else []
    return targets


def schedule(blocks: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Time, source and block of every slot, for each source's number of blocks and of slots."""
    total = int(slots.sum())
    bits = max(1, math.ceil(math.log2(max(2, total))))
    time = np.arange(1 << bits)
    point = np.zeros_like(time)
    for i in range(bits):  # van der Corput: the time's bits in reverse
        point |= ((time >> i) & 1) << (bits - 1 - i)
    time, point = time[point < total], point[point < total]
    source = np.searchsorted(np.cumsum(slots), point, "right")
    order = np.argsort(source, kind="stable")  # by source, then by time
    rank = np.empty_like(order)
    rank[order] = np.arange(total) - (np.cumsum(slots) - slots)[source[order]]
    return rank, source, rank % np.maximum(blocks[source], 1)


def mix_sources(
    df: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
) -> DataFrame:
    """``id, size, source_size, target, taken, first_slot, last_slot`` per document: how many words the mixture
    takes, and where in the schedule it first and last does."""
    spark = df.sparkSession
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    docs = df.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.alias("size"))
    docs = stored(docs.withColumn("h", F.xxhash64("id", F.lit(5))), "sizes")
    # One row per source goes to the driver, which splits the budget.
    totals = docs.groupBy("source").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n")).collect()
    words_of = {r.source: r.words for r in totals}
    targets = source_targets(words_of, weights, share, most)
    order = list(targets)
    size = np.array([words_of[s] for s in order], np.int64)
    target = np.array([round(targets[s]) for s in order], np.int64)
    block = max(1, math.ceil(target.sum() / SLOTS))
    blocks = -(-size // block)
    # Blocks of a source are equal: boundary k is at k * size / blocks, rounded down.
    slots = np.where(target > 0, np.ceil(target * blocks / np.maximum(size, 1)).astype(np.int64), 0)
    rank, of, number = schedule(blocks, slots)
    begin = number * size[of] // np.maximum(blocks[of], 1)
    before = rank // np.maximum(blocks[of], 1) * size[of] + begin
    until = np.minimum((number + 1) * size[of] // np.maximum(blocks[of], 1), begin + target[of] - before)
    names = "k int, words long, target double, blocks long, runs int"
    runs = {r.source: max(1, math.ceil(r.n / RUN)) for r in totals}
    sources = spark.createDataFrame(
        [(i, int(size[i]), float(targets[s]), int(blocks[i]), runs[s]) for i, s in enumerate(order)], names
    )
    keys = spark.createDataFrame([(i, s) for i, s in enumerate(order)], "k int, source " + docs.schema["source"].dataType.simpleString())
    plan = spark.createDataFrame(
        list(zip(of.tolist(), number.tolist(), until.tolist(), range(len(of)), strict=True)), "k int, block long, until long, slot long"
    )
    known = broadcast_if_small(keys.join(sources, "k"))
    docs = docs.join(known, docs.source.eqNullSafe(known.source)).drop("source")
    # Running sums over the shuffled stream: within runs of the hash order, on top of the runs before.
    docs = docs.withColumn("run", F.pmod(F.shiftright("h", 20), F.col("runs")))
    heads = docs.groupBy("k", "run").agg(F.sum("size").alias("s"))
    heads = heads.select("k", "run", (F.sum("s").over(Window.partitionBy("k").orderBy("run")) - F.col("s")).alias("head"))
    inside = Window.partitionBy("k", "run").orderBy("h", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    docs = docs.withColumn("end", F.sum("size").over(inside)).join(heads, ["k", "run"])
    docs = docs.withColumn("end", F.col("end") + F.col("head")).withColumn("begin", F.col("end") - F.col("size"))
    # Block b starts at b * words div blocks, so word w lies in block ((w + 1) * blocks - 1) div words.
    holds = lambda w: F.expr(f"(({w} + 1) * blocks - 1) div words")
    pieces = docs.where("size > 0").withColumn("block", F.explode(F.sequence(holds("begin"), holds("end - 1"))))
    first = F.greatest(F.col("begin"), F.expr("block * words div blocks"))
    last = F.least(F.col("end"), F.col("until"), F.expr("(block + 1) * words div blocks"))
    used = F.when(F.col("taken") > 0, F.col("slot"))
    taken = (
        pieces.join(F.broadcast(plan), ["k", "block"])
        .select("k", "begin", F.greatest(last - first, F.lit(0)).alias("taken"), "slot")
        .groupBy("k", "begin")
        .agg(F.sum("taken").alias("taken"), F.min(used).alias("first_slot"), F.max(used).alias("last_slot"))
    )
    key = F.when(F.col("size") > 0, F.col("begin")).otherwise(-1 - F.abs(F.col("h") % 1_000_003))
    out = docs.withColumn("begin", key).join(taken, ["k", "begin"], "left")
    return out.select(
        F.col("id").alias(id_col),
        "size",
        F.col("words").alias("source_size"),
        "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        "first_slot",
        "last_slot",
    )


def mix_documents(df: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mixture itself: each input row as often as most of its words are taken, with all its columns.

    Rows are dealt to partitions by their id and stand there in the order of the schedule, a row's copies
    apart from each other. A partition is thus a fair draw of the whole schedule, and every stretch of it
    holds the sources in about their target proportions.
    """
    copies = F.expr("round(try_divide(taken, size))").cast("int")
    mixed = mix_sources(df, id_col, **options).select(F.col(id_col).alias("_id"), copies.alias("_n"), "first_slot", "last_slot")
    times = mixed.where("_n > 0").groupBy("_id").agg(
        F.max("_n").alias("_n"), F.min("first_slot").alias("_first"), F.max("last_slot").alias("_last")
    )
    # A join by shuffle also where a broadcast would do, as input files may hold one source each.
    rows = df.join(times.hint("merge"), F.col(id_col).eqNullSafe(F.col("_id")))
    rows = rows.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
    slot = F.col("_first") + (F.col("_last") - F.col("_first")) * F.col("_copy") / F.greatest(F.col("_n") - 1, F.lit(1))
    placed = rows.withColumn("_slot", slot).sortWithinPartitions("_slot", F.xxhash64("_id"))
    return placed.select(*(df[c] for c in df.columns))
