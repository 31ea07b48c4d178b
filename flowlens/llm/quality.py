"""A quality classifier trained without labels, from heuristics that vote.

Several simple heuristics each call a text good or bad, or abstain. How far each can be trusted is
not given: expectation-maximisation over all texts' vote patterns estimates every heuristic's
accuracy from how the heuristics agree. The resulting beliefs then label a sample of texts on which
a linear scorer over hashed character shapes is trained. The scorer judges every whole text, also
where the heuristics abstain or contradict each other.

Defined cases: a null or blank text scores 0; where all texts get the same votes the scorer returns
the share of good ones; repeated rows score equally; an empty table gives an empty result. Other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.tables import map_texts

FEATURES = 1 << 12
SAMPLE_DOCUMENTS = 8_000  # texts that the scorer is trained on, drawn by a hash of the text
GOOD, BAD, ABSTAIN = 1, 0, 2
PRIOR = 0.8  # first guess of the share of good texts, and of every heuristic's accuracy


def _classes() -> np.ndarray:
    """A class per byte: letters, capitals, digits, spaces, punctuation; other signs each their own."""
    kind = np.arange(256)
    kind[ord("a") : ord("z") + 1] = kind[128:] = 1
    kind[ord("A") : ord("Z") + 1] = 2
    kind[ord("0") : ord("9") + 1] = 3
    kind[[9, 11, 12, 13, 32]] = 4
    kind[[ord(c) for c in ",.;:!?'\"()-+/@"]] = 5
    return kind.astype(np.uint32)


CLASSES = _classes()


def measure(text: str | None) -> tuple[float, ...]:
    """Words; shares of distinct, repeated, soon repeated and sign-ended words; word length; signs; capitals."""
    words = (text or "").encode().split()
    if not words:
        return 0, *[0.0] * 8
    raw = CLASSES[np.frombuffer(b" ".join(words), np.uint8)]
    count = np.bincount(np.minimum(raw, 5), minlength=6)
    letters = max(1, count[1] + count[2])
    sign = raw > 5
    ended = np.count_nonzero(sign[:-1] & (raw[1:] == 4)) / len(words)
    doubled = np.count_nonzero((raw[1:] > 4) & (raw[1:] == raw[:-1])) / len(words)
    distinct, repeats = len(set(words)) / len(words), sum(map(eq, words, words[1:])) / len(words)
    soon = sum(map(eq, words, words[2:])) / len(words)
    signs = np.count_nonzero(sign) / letters
    return len(words), distinct, repeats, soon, ended, letters / len(words), signs, doubled, count[2] / letters


def votes(m: tuple[float, ...]) -> tuple[int, ...]:
    """One vote per heuristic."""
    words, distinct, repeats, soon, ended, length, signs, doubled, capitals = m

    def vote(bad: bool, good: bool) -> int:
        return BAD if bad else GOOD if good else ABSTAIN

    return (
        vote(words < 5, words >= 50),
        vote(distinct < 0.1 and words < 2000, distinct > 0.3),
        vote(repeats > 0.2, repeats < 0.05),
        vote(soon > 0.2, soon < 0.05),
        vote(ended > 0.3, ended < 0.05),
        vote(not 2 <= length <= 15, 3 <= length <= 10),
        vote(signs > 0.1, signs < 0.02),
        vote(doubled > 0.3, doubled < 0.1),
        vote(capitals > 0.4, capitals < 0.1),
    )


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Belief in a good text per vote pattern, and the vote distribution ``[class, heuristic, vote]``."""
    seen = np.stack([patterns == v for v in (BAD, GOOD, ABSTAIN)], axis=-1).astype(float)
    good = (patterns == GOOD).sum(axis=1) / np.maximum(1, (patterns != ABSTAIN).sum(axis=1))
    belief = np.where(good >= PRIOR, PRIOR + 0.19, 1 - PRIOR)
    table = np.empty((2, patterns.shape[1], 3))
    for _ in range(rounds):
        for c, weight in enumerate((1 - belief, belief)):
            total = np.einsum("p,phv->hv", weight * counts, seen) + 0.5
            table[c] = total / total.sum(axis=1, keepdims=True)
        share = np.clip((belief @ counts + 1) / (counts.sum() + 2), 1e-6, 1 - 1e-6)
        like = np.einsum("phv,chv->cp", seen, np.log(table)) + np.log([[1 - share], [share]])
        belief = 1 / (1 + np.exp(np.clip(like[0] - like[1], -50, 50)))
    return belief, table


def features(text: str | None, m: tuple[float, ...]) -> np.ndarray:
    """Hashed shares of character shapes (four classes in a row) and of the measures' ranges."""
    out = np.zeros(FEATURES, np.float32)
    c = CLASSES[np.frombuffer((text or "").encode(), np.uint8)]
    if len(c) > 3:
        shape = ((c[:-3] * 31 + c[1:-2]) * 31 + c[2:-1]) * 31 + c[3:]
        out += np.bincount((shape * np.uint32(2654435761)) >> np.uint32(20), minlength=FEATURES)
        out = np.sqrt(out / len(c))
    for i, x in enumerate(m[1:]):
        out[(i * 1009 + int(min(x, 20) * 20) * 7919) % FEATURES] += 1
    return out


def train_scorer(x: np.ndarray, belief: np.ndarray, steps: int = 300) -> np.ndarray:
    """Logistic regression on soft labels by accelerated gradient steps; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    rate = 4 / max(1e-9, float(np.mean((x * x).sum(axis=1))))
    w = ahead = np.zeros(x.shape[1], np.float32)
    for t in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        new = ahead - rate * (x.T @ (p - belief) / len(x) + 1e-5 * ahead)
        ahead, w = new + t / (t + 3) * (new - w), new
    return w


def _vote_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = ["".join(map(str, votes(measure(t.as_py())))) for t in batch.column(0)]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["votes"])


def score_quality(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """``id, score, votes, kept`` of every whole text; the score is the likelihood of good quality."""
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = rows.where("text is not null").select("text")
    cast = map_texts(texts, _vote_patterns, "votes string")
    # Vote patterns are few however many texts there are; the accuracies rest on all of them.
    patterns = cast.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()
    weights = np.zeros(FEATURES + 1, np.float32)
    if patterns:
        votes_seen = np.array([[int(v) for v in p.votes] for p in patterns])
        belief, _ = estimate_accuracies(votes_seen, np.array([p.n for p in patterns], float))
        belief_of = {p.votes: b for p, b in zip(patterns, belief.tolist(), strict=True)}
        share = min(1.0, SAMPLE_DOCUMENTS / sum(p.n for p in patterns))
        drawn = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * share)).distinct()

        def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(0).to_pylist()
                m = [measure(t) for t in texts]
                x = [features(t, k).astype(np.float16).tobytes() for t, k in zip(texts, m, strict=True)]
                y = [belief_of["".join(map(str, votes(k)))] for k in m]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()), pa.array(y, pa.float64())], ["x", "y"])

        sample = map_texts(drawn, featured, "x binary, y double").toPandas()
        if len(sample):
            x = np.frombuffer(b"".join(sample["x"]), np.float16).reshape(-1, FEATURES).astype(np.float32)
            weights = train_scorer(x, sample["y"].to_numpy(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = [], []
            for t in batch.column(1):
                text = t.as_py()
                m = measure(text)
                z = float(features(text, m) @ weights[:-1] + weights[-1])
                found.append("".join(map(str, votes(m))))
                scores.append(1 / (1 + np.exp(-np.clip(z, -30, 30))) if m[0] else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(found, pa.string())], ["id", "score", "votes"])

    kind = rows.schema["id"].dataType.simpleString()
    scored = map_texts(rows, score, f"id {kind}, score double, votes string")
    return scored.select(F.col("id").alias(id_col), "score", "votes", (F.col("score") >= least).alias("kept"))
