"""Exact token counts of whole texts, huge ones encoded in overlapping chunks.

A byte-pair encoding is canonical exactly when each two neighbouring tokens are: so where two
overlapping chunks both hold the same two tokens at the same place, the left chunk's tokens up to
that boundary and the right chunk's from it on are the encoding of the joined text. Chunks are
spliced at such boundaries only; where an overlap has none, it is widened until one appears.

Defined cases: a null text counts as empty, with no tokens; repeated rows are counted each; an empty
table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.tables import map_texts

CHUNK = 20_000  # characters
OVERLAP = 200
SPACE_MARK = "▁"  # how the vocabulary spells a space


class PieceEncoder:
    """A sentencepiece BPE model with byte fallback, for texts of any length."""

    def __init__(self, model: bytes, chunk: int = CHUNK, overlap: int = OVERLAP):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = np.array(
            [1 if self.model.is_byte(i) else len(p.replace(SPACE_MARK, " ").encode()) for i, p in enumerate(pieces)]
        )

    def counts(self, texts: list[str]) -> list[int]:
        short = [t if len(t) <= self.chunk else "" for t in texts]
        found = [len(ids) for ids in self.model.encode(short, num_threads=1)]
        return [n if len(t) <= self.chunk else len(self.encode(t)) for n, t in zip(found, texts, strict=True)]

    def _chunk(self, text: str, begin: int, end: int, at: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and start offsets (in bytes of the text) of a chunk whose first byte is ``at``."""
        ids = np.array(self.model.encode(text[begin:end]), np.int64)
        # The library puts one space before whatever it encodes.
        return ids, np.cumsum(self.bytes[ids]) - self.bytes[ids] + at - 1

    def encode(self, text: str) -> np.ndarray:
        """The ids of the whole text, the same as from one call of the library."""
        text = text.replace(SPACE_MARK, " ")
        end = min(len(text), self.chunk)
        done: list[np.ndarray] = []
        ids, starts = self._chunk(text, 0, end, 0)
        at = len(text[:end].encode())
        while end < len(text):
            overlap = self.overlap
            while True:
                begin = max(0, end - overlap)
                stop = min(len(text), end + self.chunk)
                more, places = self._chunk(text, begin, stop, at - len(text[begin:end].encode()))
                if begin == 0:
                    done, ids, starts = [], more, places
                    break
                _, i, j = np.intersect1d(starts, places, return_indices=True)
                same = ids[i] == more[j]
                # Two tokens in a row, equal in both; a chunk's first token holds the added space.
                ok = same[1:] & same[:-1] & (np.diff(i) == 1) & (np.diff(j) == 1) & (j[:-1] > 0)
                if ok.any():
                    k = int(np.flatnonzero(ok)[-1]) + 1
                    done.append(ids[: i[k]])
                    ids, starts = more[j[k] :], places[j[k] :]
                    break
                overlap *= 4
                if begin <= end - self.chunk // 2 and done:
                    # No boundary in reach of the kept chunk: take back what was spliced before it.
                    ids = np.concatenate([*done, ids])
                    done, starts = [], np.cumsum(self.bytes[ids]) - self.bytes[ids] - 1
            at += len(text[end:stop].encode())
            end = stop
        return np.concatenate([*done, ids])


@functools.lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def count_tokens(
    df: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 4096
) -> DataFrame:
    """``id, n_bytes, n_tokens, over_limit`` of every text, without begin, end or other added tokens."""
    with open(model_file, "rb") as f:
        model = df.sparkSession.sparkContext.broadcast(f.read())
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = df.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in batches:
            counts: list[int] = []
            for i in range(0, batch.num_rows, 256):
                counts += encoder.counts(batch.column(2).slice(i, 256).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    kind = rows.schema["id"].dataType.simpleString()
    counted = map_texts(rows, count, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
