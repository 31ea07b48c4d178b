"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each of them.

A row's digest is a leaf. The leaves of a group (a language) ascend by id; every eight neighbours are
hashed into one node until one is left. The groups' last nodes, in the groups' order, are hashed in
the same way into the root. Whoever knows the root can check a row with the row's proof alone.

Only every third level is stored: each has a row for 512 of the one below. To extract proofs, each
aligned subtree of up to 512 stored nodes is taken by one task, which makes its missing levels anew,
emits the siblings on the way up and discards them. Proofs of a stored level are those of the next one
above with the subtree's siblings put before.

Defined cases: null is told from empty text; a null group or id comes first; rows of equal id are
ordered by their digest, and repeated rows are leaves of their own; an empty table has no root and no
proofs. Columns that are not named in ``columns`` are not part of the manifest.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.operators.common import broadcast_if_small

FAN_OUT = 8
STORED_EVERY = 3  # levels
SUBTREE = FAN_OUT**STORED_EVERY
STEPS = "array<struct<before:string,after:string>>"


def digest(*values: Column) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and the value, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def hash_nodes(*digests: Column) -> Column:
    return F.sha2(F.concat(*digests).cast("binary"), 256)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(steps, leaf, lambda node, step: hash_nodes(step["before"], node, step["after"]))


def subtree_levels(digests: list[str], peers: int) -> list[list[str]]:
    """The stored nodes of a subtree and the levels above them; ``peers`` nodes stand on the whole level."""
    levels = [digests]
    while len(levels) <= STORED_EVERY and peers > 1:
        below = levels[-1]
        runs = ("".join(below[i : i + FAN_OUT]) for i in range(0, len(below), FAN_OUT))
        levels.append([sha256(run.encode()).hexdigest() for run in runs])
        peers = -(-peers // FAN_OUT)
    return levels


def siblings(levels: list[list[str]], i: int) -> list[dict[str, str]]:
    """The other nodes of each run on the way from node ``i`` to the top of its subtree."""
    steps = []
    for level in levels[:-1]:
        run = i - i % FAN_OUT
        steps.append({"before": "".join(level[run:i]), "after": "".join(level[i + 1 : run + FAN_OUT])})
        i //= FAN_OUT
    return steps


def _tops(nodes: DataFrame) -> DataFrame:
    """The next stored level: ``tree, position, peers, digest`` of every subtree's top."""

    def top(key: tuple[pa.Scalar, ...], part: pa.Table) -> pa.Table:
        part = part.sort_by("position")
        peers = part["peers"][0].as_py()
        node = subtree_levels(part["digest"].to_pylist(), peers)[-1][0]
        return pa.table({"tree": [key[0].as_py()], "position": [key[1].as_py()], "peers": [-(-peers // SUBTREE)], "digest": [node]})

    parts = nodes.select("tree", "position", "peers", "digest").withColumn("subtree", F.floor(F.col("position") / SUBTREE))
    return parts.groupBy("tree", "subtree").applyInArrow(top, "tree long, position long, peers long, digest string")


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_levels(nodes: DataFrame, path: str) -> tuple[DataFrame, ...]:
    """Store ``nodes`` and the levels above them, until every tree has come down to one node."""
    levels = [_written(nodes, os.path.join(path, "level-0"))]
    while (levels[-1].agg(F.max("peers")).first()[0] or 1) > 1:
        levels.append(_written(_tops(levels[-1]), os.path.join(path, f"level-{len(levels)}")))
    return tuple(levels)


def _place_leaves(rows: DataFrame, path: str) -> DataFrame:
    """Number the rows of each group by id, and the groups: ``tree, position, peers``.

    Rows are sorted into ranges; positions follow from one count for each range and group. No group is
    one task's work, however large.
    """
    order = ["group", "id", "digest"]
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    leaves = _written(sorted_rows.withColumn("place", F.monotonically_increasing_id()), path)
    leaves = leaves.withColumn("range", F.shiftright("place", 33))
    parts = leaves.groupBy("group", "range").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    earlier = Window.partitionBy("group").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("group").alias("_group"),
        F.col("range").alias("_range"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("group")).alias("peers"),
        # One row for each range and group.
        (F.dense_rank().over(Window.orderBy("group")) - 1).cast("long").alias("tree"),
    )
    placed = leaves.join(broadcast_if_small(parts), (F.col("range") == F.col("_range")) & F.col("group").eqNullSafe(F.col("_group")))
    return placed.withColumn("position", F.col("place") + F.col("shift")).drop("place", "range", "shift", "_group", "_range")


@dataclass(frozen=True)
class Manifest:
    """A stored manifest: the levels of the groups' trees, lowest first, and of the tree over the groups."""

    rows: tuple[DataFrame, ...]
    groups: tuple[DataFrame, ...]

    @classmethod
    def write(
        cls, df: DataFrame, path: str, columns: Sequence[str], id_col: str, group_col: str, keep: Sequence[str] = ()
    ) -> Manifest:
        """Build the manifest of ``df`` over ``columns`` in a new folder ``path``.

        The columns in ``keep`` stay beside the leaves, outside the digests.
        """
        rows = df.select(
            F.col(group_col).alias("group"), F.col(id_col).alias("id"), digest(*map(F.col, columns)).alias("digest"), *keep
        )
        levels = _write_levels(_place_leaves(rows, os.path.join(path, "sorted")), os.path.join(path, "rows"))
        # One row for each group.
        peers = F.count(F.lit(1)).over(Window.partitionBy())
        trees = levels[-1].select(
            F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), peers.alias("peers"), "digest"
        )
        groups = _write_levels(trees, os.path.join(path, "groups"))
        # Written last: a folder without it holds no finished manifest.
        counts = df.sparkSession.createDataFrame([(len(levels), len(groups))], "rows int, groups int")
        counts.write.parquet(os.path.join(path, "levels"))
        return cls(levels, groups)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Manifest:
        """A manifest that was written before."""
        counts = spark.read.parquet(os.path.join(path, "levels")).first()
        return cls(*(tuple(spark.read.parquet(os.path.join(path, part, f"level-{i}")) for i in range(counts[part])) for part in ("rows", "groups")))

    @property
    def root(self) -> str | None:
        top = self.groups[-1].first()
        return top["digest"] if top else None

    def proofs(self) -> DataFrame:
        """``id``, the kept columns, ``leaf``, ``subroot`` and ``steps`` for every row.

        Each step holds the digests before and after the node in its run, from the leaf to the root.
        """
        top = self.groups[-1].select("tree", "position", F.lit("").alias("subroot"), F.array().cast(STEPS).alias("steps"))
        groups = _extend(self.groups, top)
        # The tree over the groups has the groups' trees as leaves.
        tops = groups.select(F.col("position").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("digest").alias("subroot"), "steps")
        inner = ("group", "tree", "position", "peers")
        return _extend(self.rows, tops).drop(*inner).withColumnRenamed("digest", "leaf")


def _extend(levels: Sequence[DataFrame], above: DataFrame) -> DataFrame:
    """Proofs of the lowest level's nodes, from those of the highest level's."""
    if len(levels) == 1:
        return levels[0].join(above, ["tree", "position"])
    for nodes in reversed(levels[:-1]):
        above = _below(nodes, above.select("tree", F.col("position").alias("subtree"), "subroot", "steps"))
    return above


def _below(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Proofs of a stored level's nodes, from the proofs of their subtrees' tops."""

    def extract(part: pa.Table, top: pa.Table) -> pa.Table:
        part = part.sort_by("position")
        levels = subtree_levels(part["digest"].to_pylist(), part["peers"][0].as_py())
        upper = top["steps"][0].as_py()
        steps = [siblings(levels, i) + upper for i in range(part.num_rows)]
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        subroots = pa.array([top["subroot"][0].as_py()] * part.num_rows, pa.string())
        return part.drop_columns(["subtree"]).append_column("subroot", subroots).append_column("steps", pa.array(steps, kind))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    parts = nodes.withColumn("subtree", F.floor(F.col("position") / SUBTREE))
    pairs = parts.groupBy("tree", "subtree").cogroup(above.groupBy("tree", "subtree"))
    return pairs.applyInArrow(extract, f"{fields}, subroot string, steps {STEPS}")
