"""Aligning two tokenizers over the same texts, e.g. to distil one model into another.

Both encodings cover the same bytes. All tokens are sorted by their start, and the running maximum
of their ends tells where groups part: a token that starts at or after it begins a new group. Within
a group, every two tokens of different vocabularies that share a byte are linked. How often two ids
are linked in the whole corpus tells which id of one vocabulary usually stands for one of the other.

Defined cases: a null or empty text, and one that an encoding does not give back byte for byte, has
no tokens, no groups and no links; repeated rows are aligned and counted each; an empty table gives
an empty result. Other columns are ignored.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.tables import map_texts, stored
from flowlens.llm.token_counts import SPACE_MARK, PieceEncoder
from flowlens.llm.vocabularies import byte_encoder

# Pairs with at least this share of all links are sent to every task: there can be no more than its inverse.
FREQUENT = 1 / 50_000
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def coalesce(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of two token sequences over the same bytes, given by their tokens' lengths.

    Returns the group of every A token and of every B token, and the links as A and B indexes.
    """
    n = len(a_lengths)
    ends = np.concatenate([np.cumsum(a_lengths), np.cumsum(b_lengths)])
    starts = ends - np.concatenate([a_lengths, b_lengths])
    order = np.lexsort((np.arange(len(ends)), starts))
    sorted_starts, is_a = starts[order], order < n
    reach = np.maximum.accumulate(ends[order])
    group = np.empty(len(ends), np.int64)
    group[order] = np.concatenate([[0], np.cumsum(sorted_starts[1:] >= reach[:-1])])
    # At every place where a token starts, the latest token of each side covers the next byte.
    last = np.append(sorted_starts[1:] != sorted_starts[:-1], True)
    a = np.maximum.accumulate(np.where(is_a, order, -1))[last]
    b = np.maximum.accumulate(np.where(is_a, -1, order - n))[last]
    return group[:n], group[n:], a, b


class _Aligner:
    def __init__(self, a_vocabulary: str, b_model: bytes):
        self.a = byte_encoder(a_vocabulary)
        self.b = PieceEncoder(b_model)
        model = self.b.model
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.b_tokens = [
            bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace(SPACE_MARK, " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.size = max(len(self.a.tokens), len(pieces))
        # An id with what follows it: another token of its side, the other side, or the next group.
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(self.size)]

    def encode_b(self, texts: list[str]) -> Iterator[np.ndarray]:
        short = self.b.model.encode([t if len(t) <= self.b.chunk else "" for t in texts], num_threads=1)
        for ids, text in zip(short, texts, strict=True):
            yield np.array(ids, np.int64) if len(text) <= self.b.chunk else self.b.encode(text)

    def write_groups(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray) -> str:
        place = np.concatenate([2 * a_group, 2 * b_group + 1])
        order = np.argsort(place, kind="stable")
        place = place[order]
        follows = np.where(np.diff(place, append=place[-1] + 1) == 0, 0, 1 + place % 2)
        at = np.concatenate([a, b])[order] + self.size * follows
        return "".join([self.written[i] for i in at.tolist()])[:-1]

    def align(self, text: str, b: np.ndarray):
        """The four counts, the groups as text, and the linked id pairs with how often each occurs."""
        whole = " " + text
        a, expected = self.a.encode(whole), whole.encode()
        if (
            not text
            or b"".join([self.a.tokens[i] for i in a.tolist()]) != expected
            or b"".join([self.b_tokens[i] for i in b.tolist()]) != expected
        ):
            return (0, 0, 0, 0), "", np.empty(0, np.int64), np.empty(0, np.int64)
        a_group, b_group, left, right = coalesce(self.a.lengths[a], self.b.bytes[b])
        pairs, links = np.unique(a[left] << 32 | b[right], return_counts=True)
        return (len(a), len(b), int(a_group[-1]) + 1, len(left)), self.write_groups(a, b, a_group, b_group), pairs, links


@functools.lru_cache(maxsize=1)
def _aligner(a_vocabulary: str, b_model: bytes) -> _Aligner:
    return _Aligner(a_vocabulary, b_model)


def align_tokens(df: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_a, n_b, n_groups, n_links, groups, links`` of every text.

    ``a_file`` is a byte-level tokenizer file, ``b_file`` a sentencepiece model, which puts a space
    before the text; A gets the same space. ``groups`` reads ``a1,a2|b1;a3|b2,b3``, ids in text order.
    ``links`` holds each linked pair of ids, as A id times 2^32 plus B id, with its occurrences.
    """
    share = df.sparkSession.sparkContext.broadcast
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        a_vocabulary, b_model = share(a.read()), share(b.read())
    rows = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    pair_type = pa.struct([pa.field("pair", pa.int64()), pa.field("links", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(a_vocabulary.value, b_model.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 100):
                batch = whole.slice(at, 100)
                texts = batch.column(1).to_pylist()
                found = [aligner.align(t, b) for t, b in zip(texts, aligner.encode_b(texts), strict=True)]
                counts, groups, pairs, links = zip(*found, strict=True)
                ends = np.cumsum([0, *map(len, pairs)])
                values = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate(pairs)), pa.array(np.concatenate(links).astype(np.int64))], fields=list(pair_type)
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        *(pa.array(c, pa.int64()) for c in zip(*counts, strict=True)),
                        pa.array(groups, pa.string()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values),
                    ],
                    ["id", *COUNTS, "groups", "links"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, {', '.join(c + ' long' for c in COUNTS)}, groups string, links array<struct<pair:long,links:long>>"
    return map_texts(rows, run, schema).withColumnRenamed("id", id_col)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, total, best``: the corpus-wide links of each id pair, and whether its B id has no pair with more."""
    totals = stored(
        aligned.select(F.inline("links")).groupBy("pair").agg(F.sum("links").alias("total")), "token-pairs"
    ).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    # One row per id of vocabulary B.
    top = totals.groupBy("b").agg(F.max("total").alias("top"))
    return totals.join(F.broadcast(top), "b").select("pair", "total", (F.col("total") == F.col("top")).alias("best"))


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by how usual they are: ``n_best``, links of the best pair of their B id, and
    ``count_sum``, the corpus-wide counts of all links added up.

    A pair such as the full stop's occurs in nearly every text. The pairs with a notable share of all
    links, of which there can be few only, meet their counts by broadcast; the others are shuffled.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned-tokens")
    counts = stored(pair_counts(rows), "token-pair-counts")
    total = counts.agg(F.sum("total")).first()[0] or 0
    frequent = counts.where(F.col("total") >= total * FREQUENT)
    links = rows.select("_row", F.inline("links")).join(F.broadcast(frequent), "pair", "left")
    sums = [
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("total")).alias("count_sum"),
    ]
    usual = links.where("total is not null").groupBy("_row").agg(*sums)
    others = links.where("total is null").select("_row", "pair", "links").join(counts, "pair").groupBy("_row").agg(*sums)
    scored = usual.union(others).groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    none = {"n_best": 0, "count_sum": 0}
    return rows.drop("links").join(scored, "_row", "left").fillna(none, subset=list(none)).drop("_row")
