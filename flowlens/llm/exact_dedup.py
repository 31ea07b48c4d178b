"""Exact duplicates of normalized texts, found with a two-pass Bloom filter.

The first pass counts on which bits of a filter the texts' hashes fall and keeps the bits that were
hit more than once; it shuffles two small rows, a bit and a count, for nearly every text. The second
pass looks every text up: one whose bits were not all hit again is unique and passes straight
through; only the others' digests are shuffled and grouped in full, so chance hits cost time but
never change the result.

Defined cases: a null text counts as empty; of equal texts the row with the smallest id stays; rows
that share an id and a text are one document; an empty table gives an empty result. Other columns
are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.tables import SPACE, stored

BITS_PER_TEXT = 16
MOST_BITS = 1 << 28  # the filter is sent to every executor: 32 MB at most
PART = 32_768  # bits of one bitmap


def _bit(seed: int, bits: int) -> Column:
    return F.pmod(F.xxhash64("text_sha256", F.lit(seed)), F.lit(bits))


def repeated_bits(digests: DataFrame, bits: int) -> DataFrame:
    """The filter ``part, bitmap`` of all bits that more than one text hits."""
    hits = digests.select(F.explode(F.array(_bit(0, bits), _bit(1, bits))).alias("bit")).groupBy("bit").agg(F.count(F.lit(1)).alias("n"))
    again = hits.where("n > 1").select((F.col("bit") % PART).alias("at"), F.expr(f"bit div {PART}").alias("part"))
    return again.groupBy("part").agg(F.bitmap_construct_agg("at").alias("bitmap"))


def mark_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, keep_id, group_size, kept, text_sha256`` for every row."""
    text = F.regexp_replace(F.coalesce(F.col(text_col).cast("string"), F.lit("")), SPACE, " ")
    digests = stored(df.select(F.col(id_col).alias("id"), F.sha2(text, 256).alias("text_sha256")), "digests")
    bits = min(MOST_BITS, 1 << math.ceil(math.log2(max(PART, BITS_PER_TEXT * digests.count()))))
    bitmaps = F.broadcast(stored(repeated_bits(digests, bits), "repeated-bits"))
    looked_up = digests
    for seed in (0, 1):
        looked_up = (
            looked_up.withColumn("bit", _bit(seed, bits))
            .withColumn("part", F.expr(f"bit div {PART}"))
            .join(bitmaps, "part", "left")
            .withColumn("byte", F.expr(f"cast(conv(hex(substring(bitmap, cast(bit % {PART} div 8 as int) + 1, 1)), 16, 10) as int)"))
            .withColumn(f"hit{seed}", F.coalesce(F.expr("bit_get(byte, cast(bit % 8 as int))"), F.lit(0)) == 1)
            .drop("bit", "part", "bitmap", "byte")
        )
    maybe = looked_up.where("hit0 and hit1").select("id", "text_sha256")
    groups = maybe.groupBy("text_sha256").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    grouped = maybe.join(groups, "text_sha256").select("id", "keep_id", "group_size", "text_sha256")
    unique = looked_up.where("not (hit0 and hit1)").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    return unique.union(grouped).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
