"""Packing of tokenized examples into fixed-length training sequences.

A sequence has three limits at once: tokens, segments (pieces of examples) and loss-bearing tokens
(those the model is trained to predict; a prompt bears none). Each step puts the piece into the
open sequence whose demand vector has the largest dot product with the room that is left, so that a
prompt-heavy sequence draws response-heavy pieces and the limits fill together. Where no piece fits,
one is cut to fill the sequence.

Every task packs the rows that it has read, with a bounded pool of waiting pieces: nothing is
shuffled, and only a task's last sequence is left part-full.

Defined cases: a null or empty text is its end token alone; a null prompt is an empty one; repeated
rows are packed as often as they come; an empty table gives no sequence. Other columns are ignored.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.tables import map_texts
from flowlens.llm.vocabularies import LONG_TEXT, SPLIT, byte_vocabulary

POOL = 512  # pieces that wait for a place, per task


@functools.lru_cache(maxsize=2)
def encoder(vocabulary: str):
    """``text -> uint32 ids`` for a byte-level BPE given as the JSON text of its tokenizer file."""
    import tiktoken
    from tokenizers import Tokenizer

    ranks, special = byte_vocabulary(vocabulary)
    fast = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    names = set(special)

    def encode(text: str) -> np.ndarray:
        if len(text) > LONG_TEXT:
            return np.array(Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(fast.encode(text, allowed_special=names, disallowed_special=()), np.uint32)

    return encode


class _Sequences:
    """The waiting pieces of a task and the sequences made of them."""

    def __init__(self, limits: tuple[int, int, int], first_id: int):
        self.limits = np.array(limits, np.int64)
        self.next_id = first_id
        self.need = np.zeros((2 * POOL, 3), np.int64)
        self.pieces: list[tuple] = []  # (id, start, ids, prompt tokens in them, tokens of the example)
        self.out: list[tuple] = []

    def add(self, key, ids: np.ndarray, prompt: int) -> None:
        start = 0
        while start < len(ids):
            end = start + self._prefix(len(ids) - start, max(0, prompt - start), self.limits)
            self._wait((key, start, ids[start:end], min(end - start, max(0, prompt - start)), len(ids)))
            start = end
            if len(self.pieces) >= POOL:
                self.fill()

    def _wait(self, piece: tuple) -> None:
        self.need[len(self.pieces)] = len(piece[2]), 1, len(piece[2]) - piece[3]
        self.pieces.append(piece)

    def _take(self, i: int) -> tuple:
        piece, last = self.pieces[i], self.pieces.pop()
        if i < len(self.pieces):
            self.pieces[i] = last
            self.need[i] = self.need[len(self.pieces)]
        return piece

    @staticmethod
    def _prefix(tokens: int, prompt: int, room: np.ndarray) -> int:
        """How many leading tokens of a piece fit into ``room``; the first ``prompt`` bear no loss."""
        return int(min(tokens, room[0], prompt + room[2])) if room[1] else 0

    def fill(self) -> None:
        """Make one sequence of the waiting pieces."""
        room, offset = self.limits.copy(), 0
        while self.pieces and room[0] and room[1]:
            need = self.need[: len(self.pieces)]
            score = np.where((need <= room).all(axis=1), need @ (room / self.limits**2), -1.0)
            best = int(score.argmax())
            if score[best] < 0:
                best = int(need[:, 0].argmax())
            key, start, ids, prompt, total = self._take(best)
            n = self._prefix(len(ids), prompt, room)
            if n < len(ids):
                self._wait((key, start + n, ids[n:], max(0, prompt - n), total))
            if n == 0:
                break
            loss = n - min(n, prompt)
            self.out.append((key, start, n, ids[:n].astype("<u4").tobytes(), loss, total, self.next_id, offset))
            room -= (n, 1, loss)
            offset += n
        self.next_id += 1


def pack_examples(
    df: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    end_token: int = 1,
    max_tokens: int = 2048,
    max_segments: int = 512,
    max_loss_tokens: int = 2048,
) -> DataFrame:
    """One row per piece: ``id, start, length, ids, loss_tokens, doc_tokens, sequence_id, offset``.

    An example is its prompt (if any), its text and ``end_token``. ``ids`` holds the piece's tokens
    as little-endian 32-bit integers; ``offset`` is its place in the sequence.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(open(tokenizer_file, encoding="utf-8").read())
    prompt = F.col(prompt_col) if prompt_col else F.lit(None)
    rows = df.select(F.col(id_col), prompt.cast("string").alias("p"), F.col(text_col).cast("string").alias("t"))
    kind = rows.schema[0].dataType.simpleString()
    names = [id_col, "start", "length", "ids", "loss_tokens", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary.value)
        work = _Sequences((max_tokens, max_segments, max_loss_tokens), TaskContext.get().partitionId() << 40)
        key_type = None

        def result() -> pa.RecordBatch:
            columns, work.out = list(zip(*work.out, strict=True)), []
            keys, start, length, ids, *rest = columns
            longs = [pa.array(c, pa.int64()) for c in (start, length, *rest)]
            return pa.RecordBatch.from_arrays([pa.array(keys, key_type), *longs[:2], pa.array(ids, pa.binary()), *longs[2:]], names)

        for batch in batches:
            key_type = batch.schema.field(0).type
            for key, p, t in zip(*batch.columns, strict=True):
                before = encode(p.as_py() or "") if p.is_valid else np.empty(0, np.uint32)
                ids = np.concatenate([before, encode(t.as_py() or ""), np.array([end_token], np.uint32)])
                work.add(key.as_py(), ids, len(before))
                if len(work.out) >= 4096:
                    yield result()
        while work.pieces:
            work.fill()
        if work.out:
            yield result()

    schema = f"`{id_col}` {kind}, start long, length long, ids binary, loss_tokens long, doc_tokens long, sequence_id long, offset long"
    return map_texts(rows, pack, schema)
