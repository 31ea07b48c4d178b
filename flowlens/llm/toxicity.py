"""Toxicity scores from a weighted lexicon, matched with Aho-Corasick after undoing disguises.

Texts are folded first: lower case, look-alike letters of other scripts to Latin ones, digits and
signs that stand for letters to those letters, punctuation to spaces. The lexicon holds beginnings
of words, weighted by how much more often they occur in toxic than in other labelled texts; at each
place the longest entry counts. Exception phrases are entries of weight 0, so they cover the harmful
word they contain. The weight found is set against the text's length by a fitted logistic curve.

Defined cases: null and blank texts score as texts without a match; without labelled texts of both
kinds every score is 0; repeated rows score equally; an empty table gives an empty result. Other
columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.tables import map_texts

SAMPLE_DOCUMENTS = 12_000  # labelled texts to learn from, drawn by a hash of the text
PREFIXES = range(3, 11)  # letters of a lexicon entry
LEAST_WEIGHT = 2.5  # log odds
EXCEPTIONS = ("clown fish", "clownfish", "trash can", "trash bin", "sore loser")

# Letters of other scripts, digits and signs, each over the Latin letter it is used for.
LOOKALIKES = dict(
    zip("аеорсухіјѕԁһԛԝвкмнтαεορυικντχ013457@$", "aeopcyxijsdhqwbkmhtaeopuikvtxoieastas", strict=True)
)
_FOLD = {ord(k): v for k, v in LOOKALIKES.items()} | {ord(c): " " for c in "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~\t\n\r\x0b\x0c«»“”„…–—"}


def fold(text: str | None) -> str:
    return " " + (text or "").lower().translate(_FOLD)


def terms(text: str | None) -> set[str]:
    """Every beginning of a word that could become a lexicon entry."""
    return {w[:n] for w in set(fold(text).split()) for n in PREFIXES if len(w) >= n}


@dataclass(frozen=True)
class Lexicon:
    weights: dict[str, float]
    curve: tuple[float, float, float] | None  # intercept, log weight found, log words
    exceptions: tuple[str, ...] = EXCEPTIONS

    def matcher(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for term, weight in {**self.weights, **{fold(e).strip(): 0.0 for e in self.exceptions}}.items():
            found.add_word(" " + term, weight)
        found.make_automaton()
        return found

    def probability(self, weight: np.ndarray, words: np.ndarray) -> np.ndarray:
        if self.curve is None:
            return np.zeros(len(weight))
        z = self.curve @ _features(weight, words)
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def _features(weight: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(weight)), np.log1p(weight), np.log1p(words)])


def _weigh(matcher, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Lexicon weight found and length in words of each text."""
    found = np.zeros((2, len(texts)))
    for i, text in enumerate(texts):
        folded = fold(text)
        found[:, i] = sum(w for _, w in matcher.iter_long(folded)) if len(matcher) else 0.0, folded.count(" ")
    return found[0], found[1]


def _curve(weight: np.ndarray, words: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps, lightly regularized."""
    x, b = _features(weight, words), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(b @ x, -50, 50)))
        b += np.linalg.solve((x * (p * (1 - p) + 1e-9)) @ x.T + 0.01 * np.eye(3), x @ (toxic - p) - 0.01 * b)
    return tuple(b.tolist())


def _term_counts(batches: Iterator[pa.RecordBatch], only: frozenset[str] | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, 200):
            counts: Counter[str] = Counter()
            for text in batch.column(0).slice(i, 200):
                found = terms(text.as_py())
                counts.update(found if only is None else found & only)
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["term", "n"])


def learn_lexicon(labelled: DataFrame, text_col: str = "text", toxic_col: str = "toxic") -> Lexicon:
    """Learn entries from one half of a bounded sample of labelled texts and the curve from the other."""
    rows = labelled.where(F.col(toxic_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(text_col).alias("text"), (F.col(toxic_col) == 1).alias("toxic")
    )
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, rows.count()))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    sample = rows.where(drawn < int(1_000_000 * share)).distinct().withColumn("half", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(2)))
    sample = sample.cache()
    sizes = {r.toxic: r.n for r in sample.where("half = 0").groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        sample.unpersist()
        return Lexicon({}, None)

    def counted(toxic: bool, only: frozenset[str] | None, least: int) -> dict[str, int]:
        texts = sample.where((F.col("half") == 0) & (F.col("toxic") == toxic)).select("text")
        parts = map_texts(texts, lambda it: _term_counts(it, only), "term string, n long")
        return dict(map(tuple, parts.groupBy("term").agg(F.sum("n").alias("n")).where(F.col("n") >= least).collect()))

    bad = counted(True, None, max(3, sizes[True] // 200))
    good = counted(False, frozenset(bad), 1)
    odds = {t: math.log((n + 0.5) / (sizes[True] + 1) * (sizes[False] + 1) / (good.get(t, 0) + 0.5)) for t, n in bad.items()}
    lexicon = Lexicon({t: w for t, w in odds.items() if w >= LEAST_WEIGHT}, None)
    known = _weights(sample.where("half = 1"), "toxic", "text", lexicon).toPandas()
    sample.unpersist()
    if known["key"].nunique() < 2:
        return lexicon
    return Lexicon(lexicon.weights, _curve(*(known[c].to_numpy(float) for c in ("weight", "words", "key"))))


def _weights(df: DataFrame, key_col: str, text_col: str, lexicon: Lexicon) -> DataFrame:
    rows = df.select(F.col(key_col).alias("key"), F.col(text_col).cast("string").alias("text"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = lexicon.matcher()
        for batch in batches:
            for i in range(0, batch.num_rows, 1024):
                part = batch.slice(i, 1024)
                weight, words = _weigh(matcher, part.column(1).to_pylist())
                columns = [part.column(0), *map(pa.array, (weight, words, lexicon.probability(weight, words)))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "weight", "words", "score"])

    kind = rows.schema["key"].dataType.simpleString()
    return map_texts(rows, weigh, f"key {kind}, weight double, words double, score double")


def score_toxicity(df: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score, weight`` of every whole text; the score is the likelihood of a toxic label."""
    return _weights(df, id_col, text_col, lexicon).select(F.col("key").alias(id_col), "score", "weight")


def drop_toxic(df: DataFrame, lexicon: Lexicon, text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """The rows, with all their columns, whose text scores below ``threshold``."""
    text = df.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = lexicon.matcher()
        for batch in batches:
            score = lexicon.probability(*_weigh(matcher, batch.column(text).to_pylist()))
            yield batch.filter(pa.array(score < threshold))

    return map_texts(df, keep, df.schema)
