"""Chat conversations as training text with a loss mask over the tokens.

A turn is written ``<|im_start|>role<|im_sep|>text<|im_end|>``. A whole conversation is rendered, then
encoded once. Tokens and turns are both sorted by where they start, so a binary search finds the tokens
that share a byte with a trained turn. The markers are tokens of their own, so none spans a turn's edge.

Texts and roles cannot forge a marker: each ``<``, any backslashes and ``|`` in a row get one more
backslash, and reading takes it away again. So no text of a turn holds ``<|``.

Defined cases: a null role or text is an empty one; turns of equal number are ordered by role and
text; repeated rows are turns of their own; an empty table gives no conversation. Other columns are
ignored. A conversation becomes one row, so one task holds it whole; conversations are never joined.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.tables import map_texts
from flowlens.llm.vocabularies import ByteEncoder, byte_encoder

START, SEPARATOR, END = MARKS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
_MARKER = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(SEPARATOR) + "(.*?)" + re.escape(END), re.DOTALL)


def escape(text: str) -> str:
    return _MARKER.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def render(turns: Sequence[tuple[str, str]], trained_roles: Sequence[str], train_end: bool) -> tuple[str, np.ndarray]:
    """The conversation's text and, in bytes of it, where each trained span starts and ends."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{SEPARATOR}", escape(text)
        begin = at + len(head.encode())
        end = begin + len(body.encode())
        at = end + len(END)
        parts += head, body, END
        if role in trained_roles:
            spans.append((begin, at if train_end else end))
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def loss_mask(lengths: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens, given by their lengths in bytes, share a byte with one of the sorted ``spans``."""
    ends = np.cumsum(lengths)
    first = np.searchsorted(ends, spans[:, 0], side="right")
    after = np.maximum(np.searchsorted(ends - lengths, spans[:, 1], side="left"), first)
    steps = np.zeros(len(lengths) + 1, np.int64)
    np.add.at(steps, first, 1)
    np.add.at(steps, after, -1)
    return np.cumsum(steps[:-1]) > 0


def read_turns(text: str) -> list[dict[str, str]]:
    """The turns of a formatted conversation."""
    return [{"role": unescape(role), "text": unescape(body)} for role, body in _TURN.findall(text)]


def read_trained(encoder: ByteEncoder, ids: np.ndarray, mask: np.ndarray) -> list[str]:
    """The texts of a tokenized conversation that the mask marks, one for each unbroken run of it."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    marks = set(encoder.marks.values())
    runs = [ids[begin:end].tolist() for begin, end in edges.reshape(-1, 2)]
    return [unescape(b"".join(encoder.tokens[i] for i in run if i not in marks).decode()) for run in runs]


def format_conversations(
    df: DataFrame,
    tokenizer_file: str,
    id_col: str = "conv_id",
    trained_roles: Sequence[str] = ("assistant",),
    train_end: bool = False,
) -> DataFrame:
    """``id, text, input_ids, loss_mask`` of every conversation; ``df`` has a row per turn (``turn, role, text``).

    The mask is true on the tokens of turns by ``trained_roles``, with ``train_end`` also on the marker
    that ends them, for a model that is to learn when to stop.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = df.sparkSession.sparkContext.broadcast(f.read())
    turn = F.struct("turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    rows = df.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    rows = rows.select("id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(vocabulary.value, MARKS)
        for whole in batches:
            for at in range(0, whole.num_rows, 100):
                batch = whole.slice(at, 100)
                texts, tokens, masks = [], [], []
                for turns in batch.column(1).to_pylist():
                    text, spans = render([tuple(t.values()) for t in turns], trained_roles, train_end)
                    ids = encoder.encode(text)
                    texts.append(text)
                    tokens.append(ids.astype(np.int32))
                    masks.append(loss_mask(encoder.lengths[ids], spans))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(texts), pa.array(tokens, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))],
                    ["id", "text", "input_ids", "loss_mask"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    formatted = map_texts(rows, run, f"id {kind}, text string, input_ids array<int>, loss_mask array<boolean>")
    return formatted.withColumnRenamed("id", id_col)


def read_conversations(formatted: DataFrame, tokenizer_file: str, id_col: str = "conv_id") -> DataFrame:
    """``id, text, turns, trained``: formatted conversations read back, the turns from the text and the
    trained texts from the tokens under the loss mask."""
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = formatted.sparkSession.sparkContext.broadcast(f.read())
    turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(vocabulary.value, MARKS)
        for batch in batches:
            turns = [read_turns(t.as_py()) for t in batch.column(1)]
            trained = [
                read_trained(encoder, ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False))
                for ids, mask in zip(batch.column(2), batch.column(3), strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(turns, turn_type), pa.array(trained, pa.list_(pa.string()))],
                ["id", "text", "turns", "trained"],
            )

    rows = formatted.select(F.col(id_col).alias("id"), "text", "input_ids", "loss_mask")
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, text string, turns array<struct<role:string,text:string>>, trained array<string>"
    return map_texts(rows, run, schema).withColumnRenamed("id", id_col)
