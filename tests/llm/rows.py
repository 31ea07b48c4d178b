"""Small made-up documents for the corpus tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxic int, component_id long, size string"
WORDS = {
    "en": "the of and house river stone garden morning water letter people little window under never always".split(),
    "de": "der die und haus wasser stein garten morgen brief leute kleine fenster unter niemals immer schön".split(),
}


def sentence(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(rng.choice(WORDS[lang]) + (rng.choice(WORDS[lang]) if rng.random() < 0.3 else "") for _ in range(n))


def documents(spark, texts: list[str | None], **columns):
    """Rows with the given texts; other columns, some named like an operator's own, are filled in."""
    rows = []
    for i, text in enumerate(texts):
        own = {k: v[i] for k, v in columns.items()}
        row = {"doc_id": i, "lang": "en", "source": f"s{i % 3}", "n_chars": len(text or ""), "toxic": None, "component_id": -1, "size": None}
        row |= {"text": text} | own
        rows.append(tuple(row[c.split()[0]] for c in SCHEMA.split(", ")))
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[str | None]:
    """Null, empty, blank, one word, repeated, very long, and signs from several scripts."""
    rng = random.Random(3)
    return [None, "", " \t\n", "word", "word", "the same words again", "The  same\nwords again", sentence(rng, "en", 30_000),
            "x" * 50_000, "日本語のテキスト 👩‍👩‍👧 ½", "<|endoftext|> </s> ▁▁ \x00", "12 345 ---", "a b c d e f " * 40]
