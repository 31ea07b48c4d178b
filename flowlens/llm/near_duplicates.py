"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

Every distinct shingle set is posted under its signature's (coordinate, value) pairs. Two sets of
the wanted similarity agree on a known share of the coordinates, so each set need only be posted
under its rarest few (prefix merging): values that half the corpus shares are never merged. Posting
lists of families of copies are skipped through instead of merged in full: each member first meets
the list's most central members only, which links nearly all of a family. Candidates whose sketches
agree often enough are confirmed on their full shingle sets. Members that are then still outside a
list's main component are compared with the whole list, in blocks, so that no link is lost.

Defined cases: a null or blank text has no shingles and is linked with nothing; a text of fewer
words than a shingle is one shingle; rows with equal ids count as one document; a row without an id
stays and has no component. Other columns of the input are ignored.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.tables import connected_components, map_texts, stored
from flowlens.operators.common import broadcast_if_small

COORDINATES = 128  # sketch length, compared for every candidate pair
POSTED = 48  # leading coordinates that are posted
SHORT_LIST = 48  # posting lists up to this length are merged in full
HUBS = 8  # central members that everyone in a longer list meets first
BLOCK = 1 << 18  # shingles of a list's members that are compared at once, about


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles, A-Z in lower case."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    width = min(words, len(h))
    out = np.zeros(len(h) - width + 1, np.uint64)
    for i in range(width):
        out = (out ^ h[i : i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


@functools.lru_cache
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20)
    draw = rng.integers(0, 2**63, (2, COORDINATES), np.uint64)
    return draw[0] * np.uint64(2) + np.uint64(1), draw[1]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each coordinate's hash over the set, as 32 bits."""
    a, b = _permutations()
    low = np.full(COORDINATES, 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 2048):
        np.minimum(low, (shingles[i : i + 2048, None] * a + b).min(axis=0), out=low)
    return (low >> np.uint64(32)).astype(np.uint32)


def _fingerprints(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, posted, sketches = [], [], [], []
        for text in batch.column(1):
            s = shingle_set(text.as_py(), words)
            sig = signature(s)
            sizes.append(len(s))
            digests.append(xxhash.xxh3_128_digest(s.tobytes()))
            posted.append(sig[:POSTED].view(np.int32))
            sketches.append(sig.astype(np.uint8).tobytes())
        values = pa.array(np.concatenate(posted) if posted else np.empty(0, np.int32))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * POSTED), values)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists, pa.array(sketches, pa.binary())],
            ["id", "n_shingles", "digest", "posted", "sketch"],
        )


def _least_matches(n: int, similarity: float) -> int:
    """Coordinates of ``n`` that two sets of this similarity share, but for one pair in some 100,000."""
    return max(1, math.floor(n * similarity - 4.3 * math.sqrt(n * similarity * (1 - similarity))))


def _postings(sets: DataFrame, similarity: float) -> DataFrame:
    """``node, n_shingles, central, token, n``: each set under the rarest coordinates that it must share one of."""
    prefix = POSTED - _least_matches(POSTED, similarity) + 1
    tokens = sets.select("node", "n_shingles", F.posexplode("posted")).select(
        "node", "n_shingles", (F.shiftleft(F.col("pos").cast("long"), 32) + F.col("col")).alias("token")
    )
    shared = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # At most POSTED entries a node; those nobody shares are gone but use up the prefix.
    own = tokens.join(shared, "token").groupBy("node").agg(
        F.first("n_shingles").alias("n_shingles"), F.array_sort(F.collect_list(F.struct("n", "token"))).alias("own")
    )
    take = F.greatest(F.lit(0), F.size("own") - (POSTED - prefix))
    central = F.size(F.filter("own", lambda x: x["n"] > SHORT_LIST))
    return own.select("node", "n_shingles", central.alias("central"), F.explode(F.slice("own", F.lit(1), take)).alias("p")).select(
        "node", "n_shingles", "central", "p.token", "p.n"
    )


def _candidates(postings: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` that meet in a posting list."""
    members = postings.where(F.col("n") <= SHORT_LIST).groupBy("token").agg(F.collect_set("node").alias("m"))
    pairs = F.expr("flatten(transform(m, (x, i) -> transform(slice(m, i + 2, size(m)), y -> struct(x, y))))")
    full = members.where(F.size("m") > 1).select(F.explode(pairs).alias("p")).select("p.x", "p.y")
    long = postings.where(F.col("n") > SHORT_LIST)
    hubs = long.groupBy("token", F.pmod(F.xxhash64("node"), F.lit(HUBS)).alias("part")).agg(
        F.max_by("node", F.struct("central", F.xxhash64("node"))).alias("y")
    )
    hubs = hubs.groupBy("token").agg(F.collect_set("y").alias("hubs"))
    # The lists of a family mostly have the same hubs: a member meets each of them once.
    met = long.join(hubs, "token").groupBy("node").agg(F.array_distinct(F.flatten(F.collect_set("hubs"))).alias("hubs"))
    skipped = met.select(F.col("node").alias("x"), F.explode("hubs").alias("y")).where("x <> y")
    return full.union(skipped).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, COORDINATES) for i in (2, 3))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array((a == b).sum(axis=1))], ["a", "b", "matches"])


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, 256):
            part = batch.slice(i, 256)
            sets = [shingle_set(t.as_py(), words).tobytes() for t in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], ["node", "shingles"])


def _similar(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    percent = round(100 * similarity)
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(2), batch.column(3), strict=True):
            x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
            common = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * common >= percent * (len(x) + len(y) - common))
        yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    kind = pairs.schema["a"].dataType.simpleString()
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y")
    return map_texts(both, lambda it: _similar(it, similarity), f"a {kind}, b {kind}")


def _stray_cells(postings: DataFrame, found: DataFrame) -> DataFrame:
    """``token, i, j, node, component, stray``: who is compared in long lists that hold several components.

    In cell (i, j) the i-th block of members outside the list's main component, the strays, meets the
    j-th block of all its members.
    """
    found = found.toDF("node", "found")
    long = postings.where(F.col("n") > SHORT_LIST).join(found, "node", "left")
    long = long.select("token", "node", "n_shingles", F.coalesce("found", "node").alias("component"))
    parts = long.groupBy("token", "component").agg(F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("weight"))
    lists = parts.groupBy("token").agg(F.max(F.struct("members", "component", "weight")).alias("main"), F.sum("weight").alias("weight"))
    blocks = lists.where("weight > main.weight").select(
        "token",
        F.col("main.component").alias("main"),
        F.ceil((F.col("weight") - F.col("main.weight")) / BLOCK).alias("stray_blocks"),
        F.ceil(F.col("weight") / BLOCK).alias("blocks"),
    )
    members = long.join(blocks, "token").withColumn("at", F.xxhash64("node"))
    every = F.explode(F.sequence(F.lit(0), F.col("stray_blocks") - 1)).alias("i"), F.pmod("at", "blocks").alias("j")
    stray = F.pmod("at", "stray_blocks").alias("i"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j")
    return members.select("token", *every, "node", "component", F.lit(False).alias("stray")).union(
        members.where("component <> main").select("token", *stray, "node", "component", F.lit(True))
    )


def _stray_links(cell: pa.Table, similarity: float) -> pa.Table:
    """Links from the strays of a cell to members of other components, one for each two components."""
    percent = round(100 * similarity)
    node, stray = cell["node"].to_pylist(), cell["stray"].to_numpy()
    component = np.unique(cell["component"].to_pylist(), return_inverse=True)[1]
    sets = [np.frombuffer(x, np.uint64) for x in cell["shingles"].to_pylist()]
    size = np.array([len(x) for x in sets])
    ends = np.cumsum(size)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    own = np.zeros(len(codes), np.int32)
    a, b = [], []
    for x in np.flatnonzero(stray):
        mine = codes[ends[x] - size[x] : ends[x]]
        own[mine] = 1
        common = np.add.reduceat(own[codes], ends - size)
        own[mine] = 0
        linked = 100 * common >= percent * (size[x] + size - common)
        for y in np.flatnonzero(linked & ~stray):
            if component[y] != component[x]:
                a.append(node[x])
                b.append(node[y])
                component[component == component[y]] = component[x]
    kind = cell.schema.field("node").type
    return pa.table({"a": pa.array(a, kind), "b": pa.array(b, kind)})


def near_duplicates(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """``id, n_shingles, component_id, kept`` per row: which documents are linked by near-copies.

    Documents whose shingle sets have a Jaccard similarity of at least ``similarity`` are linked;
    a component is named by its smallest id, and that document is the one to keep.
    """
    spark: SparkSession = df.sparkSession
    source = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    prints = stored(
        map_texts(
            source,
            lambda it: _fingerprints(it, words),
            f"id {kind}, n_shingles long, digest binary, posted array<int>, sketch binary",
        ),
        "fingerprints",
    )
    # Equal sets are one node, named by their smallest id.
    nodes = stored(
        prints.where("n_shingles > 0 and id is not null")
        .groupBy("digest")
        .agg(F.min("id").alias("node"), F.min_by(F.struct("n_shingles", "posted", "sketch"), "id").alias("s"))
        .select("digest", "node", "s.*"),
        "shingle-sets",
    )
    sketch = nodes.select("node", "sketch")
    postings = stored(_postings(nodes, similarity), "postings")
    pairs = (
        _candidates(postings)
        .join(sketch.toDF("a", "x"), "a")
        .join(sketch.toDF("b", "y"), "b")
        .select("a", "b", "x", "y")
        .mapInArrow(_agreeing, f"a {kind}, b {kind}, matches long")
    )
    pairs = stored(pairs.where(F.col("matches") >= _least_matches(COORDINATES, similarity)), "candidates")
    listed = postings.where(F.col("n") > SHORT_LIST).select("node")
    ends = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).union(listed).distinct()
    wanted = source.join(broadcast_if_small(ends), "id", "left_semi")
    sets = stored(map_texts(wanted, lambda it: _sets(it, words), f"node {kind}, shingles binary"), "confirm-sets")
    # First each document's most similar candidate; then only what still leads to another component.
    each = pairs.union(pairs.select("b", "a", "matches")).groupBy("a").agg(F.max(F.struct("matches", "b")).alias("m"))
    first = each.select(F.least("a", "m.b").alias("a"), F.greatest("a", "m.b").alias("b")).distinct()
    found = connected_components(_confirmed(first, sets, similarity))
    rest = (
        pairs.join(first, ["a", "b"], "left_anti")
        .join(found.toDF("a", "ca"), "a", "left")
        .join(found.toDF("b", "cb"), "b", "left")
        .where("coalesce(ca, a) <> coalesce(cb, b)")
        .select("a", "b")
    )
    found = connected_components(found.union(_confirmed(rest, sets, similarity)).toDF("a", "b"))
    cells = _stray_cells(postings, found).join(sets, "node")
    strays = cells.groupBy("token", "i", "j").applyInArrow(lambda cell: _stray_links(cell, similarity), f"a {kind}, b {kind}")
    found = connected_components(found.union(strays).toDF("a", "b"))
    component = nodes.join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    result = prints.join(component, (prints.digest == component.digest) & (prints.n_shingles > 0), "left")
    chosen = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return result.select(
        F.col("id").alias(id_col), "n_shingles", chosen.alias("component_id"), F.coalesce(F.col("id") == chosen, F.lit(True)).alias("kept")
    )
