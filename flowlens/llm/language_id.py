"""Language identification by cross-parsing against labelled text.

Per language, a suffix automaton of a bounded sample of labelled text recognizes every substring of
that sample. A text is parsed from left to right into the longest matches that an automaton offers. The
language that needs the fewest phrases wins, so the one whose text describes it most briefly. Naming a place
in a short sample takes fewer bits, so phrases count by the logarithm of their sample's size: a language
with little labelled text is not at a disadvantage.

Texts are parsed whole, in blocks that start a phrase of their own, all blocks of a batch in step.

Defined cases: a text that is null or has no letter is ``und`` with score 0, and so is every text
where no row is labelled; equally good languages go to the first by code point; repeated rows get
equal results; an empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.tables import map_texts

SYMBOLS = 64  # 0: anything but letters; then the sample's usual letters; the last 16 share the others
SHARED = 16
BLOCK = 1_024  # characters parsed in step with other blocks
LETTER = regex.compile(r"\p{L}")


def labelled_sample(
    df: DataFrame, text_col: str, lang_col: str, sample_chars: int = 60_000, excerpt_chars: int = 1_000
) -> dict[str, str]:
    """Up to ``sample_chars`` of text per language, in excerpts of at most ``excerpt_chars`` from different texts.

    A hash of the text draws the texts and the place of each excerpt, so repeated texts count once and
    openings that many texts share do not fill the sample.
    """
    rows = df.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("hash"), F.col(text_col).alias("text")
    )
    # Each task sends on only as many hashes of a language as are wanted.
    wanted = 4 * sample_chars // excerpt_chars
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    drawn = rows.select("lang", "hash").distinct().withColumn("place", place).where(F.col("place") <= wanted)
    start = 1 + F.pmod("hash", F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))).cast("int")
    excerpts = rows.join(F.broadcast(drawn), ["lang", "hash"]).select(
        "lang", "place", F.substring("text", start, F.lit(excerpt_chars)).alias("excerpt")
    )
    out: dict[str, str] = {}
    for lang, _, text in sorted(excerpts.groupBy("lang", "place").agg(F.min("excerpt")).collect()):
        if len(out.setdefault(lang, "")) < sample_chars:
            out[lang] += text + "\n"
    return {lang: text[:sample_chars] for lang, text in out.items()}


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """The next state for each state and symbol of the automaton of all substrings of ``codes``; state 1 is the start."""
    step: list[dict[int, int]] = [{}, {}]
    longest, link, last = [0, 0], [0, 0], 1
    for c in codes:
        new = len(step)
        step.append({})
        longest.append(longest[last] + 1)
        link.append(1)
        p = last
        while p and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p:
            q = step[p][c]
            if longest[q] == longest[p] + 1:
                link[new] = q
            else:
                clone = len(step)
                step.append(dict(step[q]))
                longest.append(longest[p] + 1)
                link.append(link[q])
                while p and step[p].get(c) == q:
                    step[p][c] = clone
                    p = link[p]
                link[q] = link[new] = clone
        last = new
    return step


class Steps:
    """An automaton's transitions, with the rows of all states laid into each other's gaps.

    A full table has ``SYMBOLS`` cells a state, of which two are used on average; this one takes about 1.5 MB
    for a sample of 60,000 characters.
    """

    def __init__(self, step: list[dict[int, int]]):
        # States with several symbols are laid out first, always onwards; single symbols then fill the gaps.
        taken = bytearray(SYMBOLS * len(step) + SYMBOLS)
        self.at = np.zeros(len(step), np.int32)
        at, gap = 0, SYMBOLS
        for state in sorted(range(1, len(step)), key=lambda s: -len(step[s])):
            symbols = list(step[state])
            if len(symbols) > 1:
                while any(taken[at + c] for c in symbols):
                    at += 1
                self.at[state] = at
            elif symbols:
                gap = taken.index(0, gap)
                self.at[state] = gap - symbols[0]
            for c in symbols:
                taken[self.at[state] + c] = 1
        cells = int(self.at.max()) + SYMBOLS
        self.owner, self.next = np.zeros(cells, np.int32), np.zeros(cells, np.int32)
        for state, following in enumerate(step):
            for c, to in following.items():
                self.owner[self.at[state] + c], self.next[self.at[state] + c] = state, to

    def __call__(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The state after each symbol, 0 where there is none."""
        cell = self.at[states] + symbols
        return np.where(self.owner[cell] == states, self.next[cell], 0)


class Parser:
    """The automata of all languages and the alphabet that they share."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        points = self._points("".join(samples.values()))
        letters, counts = np.unique(points[points > 0], return_counts=True)
        usual = letters[np.argsort(-counts, kind="stable")][: SYMBOLS - SHARED - 1]
        self.symbol = np.empty(0x110000, np.uint8)
        self.symbol[:] = SYMBOLS - SHARED + np.arange(0x110000) % SHARED
        self.symbol[usual] = np.arange(1, len(usual) + 1)
        self.symbol[0] = 0
        coded = [self.symbol[self._points(samples[x])].tolist() for x in self.languages]
        self.steps = [Steps(suffix_automaton(c)) for c in coded]
        bits = np.log2([len(c) + 1 for c in coded])
        self.weights = bits / bits.max()

    @staticmethod
    def _points(text: str) -> np.ndarray:
        """Lower-case code points, 0 for whatever is no letter (ASCII) or a space."""
        points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).copy()
        points[(points < 97) | ((points > 122) & (points < 170))] = 0
        return points

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases per text and language."""
        coded = [self.symbol[self._points(t)] for t in texts]
        blocks = [-(-len(c) // BLOCK) for c in coded]
        owner = np.repeat(np.arange(len(texts)), blocks)
        lengths = np.concatenate([np.minimum(BLOCK, len(c) - np.arange(0, len(c), BLOCK)) for c in coded])
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        flat = np.concatenate(coded)
        active = np.searchsorted(-lengths[order], -np.arange(lengths.max()), "left")
        out = np.zeros((len(texts), len(self.steps)), np.int64)
        states = [np.ones(len(order), np.int32) for _ in self.steps]
        found = np.zeros((len(self.steps), len(order)), np.int32)
        for i, n in enumerate(active.tolist()):
            c = flat[starts[:n] + i]
            for k, step in enumerate(self.steps):
                before = states[k][:n]
                state = step(before, c)
                # The symbol that ends a match starts the next; one the sample lacks is a phrase itself.
                new = np.flatnonzero((before == 1) | (state == 0))
                found[k, new] += 1
                state[new] = np.maximum(step(np.ones(len(new), np.int32), c[new]), 1)
                states[k][:n] = state
        for k in range(len(self.steps)):
            out[:, k] = np.bincount(owner[order], found[k], len(texts))
        return out


@functools.lru_cache(maxsize=2)
def _parser(samples: tuple[tuple[str, str], ...]) -> Parser:
    return Parser(dict(samples))


def predict_language(
    df: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """``id, lang_pred, score, phrases`` of every text; ``score`` is the winner's share of belief.

    ``labelled`` has the texts and languages to learn from; the prediction itself sees text only.
    """
    samples = tuple(sorted(labelled_sample(labelled, text_col, lang_col).items()))
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = _parser(samples) if samples else None
        for batch in batches:
            for i in range(0, batch.num_rows, 2048):
                part = batch.slice(i, 2048)
                texts = part.column(1).to_pylist()
                own = [k for k, t in enumerate(texts) if parser and t and LETTER.search(t)]
                langs, scores, counts = ["und"] * len(texts), [0.0] * len(texts), [0] * len(texts)
                if own:
                    found = parser.phrases([texts[k] for k in own])
                    cost = found * parser.weights
                    winner = cost.argmin(axis=1)
                    belief = 1 / np.exp2(np.maximum(cost.min(axis=1)[:, None] - cost, -500)).sum(axis=1)
                    least = found[np.arange(len(own)), winner]
                    for k, best, n, score in zip(own, winner, least.tolist(), belief.tolist(), strict=True):
                        langs[k], counts[k], scores[k] = parser.languages[best], n, score
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(counts, pa.int64())],
                    ["id", "lang_pred", "score", "phrases"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    found = map_texts(rows, predict, f"id {kind}, lang_pred string, score double, phrases long")
    return found.withColumnRenamed("id", id_col)
