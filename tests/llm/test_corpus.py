"""The corpus operators against brute force, round trips and held-out accuracy, on small built rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowlens.llm import near_duplicates as near
from flowlens.llm import queries
from flowlens.llm.exact_dedup import mark_duplicates
from flowlens.llm.exact_dedup_sql import EXACT_DUPLICATES_SQL
from flowlens.llm.language_id import Parser, labelled_sample, predict_language
from flowlens.llm.line_dedup import drop_boilerplate, page_host, page_sample, page_text
from flowlens.llm.mixing import mix_documents, mix_sources, schedule, source_targets
from flowlens.llm.near_duplicates import near_duplicates, shingle_set
from flowlens.llm.outliers import judge_quality, text_statistics
from flowlens.llm.packing import pack_examples
from flowlens.llm.quality import score_quality
from flowlens.llm.token_counts import PieceEncoder, count_tokens
from flowlens.llm.toxicity import drop_toxic, learn_lexicon, score_toxicity
from tests.compare import assert_same, duckdb_result
from tests.llm.rows import documents, odd_texts, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, odd_texts()).cache()


@pytest.fixture(scope="module")
def bpe():
    return queries.vocabulary_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def pieces():
    return queries.vocabulary_file("piece_bpe_32k.model")


def check_sequences(rows, texts, bpe, max_tokens, max_segments, max_loss, prompts=None):
    """Every token lies in one piece, and no sequence exceeds a limit or has a gap."""
    from tokenizers import Tokenizer

    encode = lambda t: Tokenizer.from_file(bpe).encode(t or "", add_special_tokens=False).ids
    found, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        found[r.doc_id][r.start] = np.frombuffer(bytes(r.ids), "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length, r.loss_tokens))
    for i, text in enumerate(texts):
        whole = (encode(prompts[i]) if prompts else []) + encode(text) + [1]
        assert sum((found[i][s] for s in sorted(found[i])), []) == whole
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _, _ in parts] == np.cumsum([0, *(n for _, n, _ in parts)])[:-1].tolist()
        assert sum(n for _, n, _ in parts) <= max_tokens and len(parts) <= max_segments
        assert sum(n for _, _, n in parts) <= max_loss
    return sequences


def test_packing_round_trip(odd, bpe):
    rows = pack_examples(odd.coalesce(1), bpe).collect()
    sequences = check_sequences(rows, odd_texts(), bpe, 2048, 512, 2048)
    assert len(sequences) == -(-sum(r.length for r in rows) // 2048)


def test_packing_keeps_three_limits(spark, bpe):
    rng = random.Random(1)
    texts, prompts = ([sentence(rng, "en", rng.randint(1, 60)) for _ in range(80)] for _ in range(2))
    docs = documents(spark, texts, size=prompts)
    rows = pack_examples(docs, bpe, prompt_col="size", max_tokens=128, max_segments=4, max_loss_tokens=70).collect()
    check_sequences(rows, texts, bpe, 128, 4, 70, prompts)


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="ab  \n▁é日👩<s>0e", min_size=1, max_size=600), st.integers(8, 90), st.integers(1, 7))
def test_spliced_chunks_equal_one_call(text, chunk, overlap):
    with open(queries.vocabulary_file("piece_bpe_32k.model"), "rb") as f:
        encoder = PieceEncoder(f.read(), chunk, overlap)
    assert encoder.encode(text).tolist() == encoder.model.encode(text)


def test_token_counts(odd, pieces):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=pieces)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(odd, pieces).collect()}
    for i, text in enumerate(odd_texts()):
        n = len(model.encode(text or ""))
        assert got[i] == (len((text or "").encode()), n, n > 4096)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    langs = [rng.choice(("en", "de")) for _ in range(200)]
    docs = documents(spark, [sentence(rng, x, 40) for x in langs], lang=langs)
    got = predict_language(docs.where("doc_id >= 100"), docs.where("doc_id < 100")).collect()
    assert all(r.lang_pred == langs[r.doc_id] and 0.5 < r.score <= 1 for r in got) and len(got) == 100


def test_phrases_equal_a_plain_parse():
    rng = random.Random(8)
    samples = {x: "".join(rng.choice(letters) for _ in range(300)) for x, letters in {"a": "ab", "b": "abc ", "c": "cde"}.items()}
    texts = ["abcab", "x", *("".join(rng.choice("abcdex ") for _ in range(rng.randint(1, 80))) for _ in range(50))]

    def phrases(text, sample):
        n = 0
        while text:
            length = 1
            while length < len(text) and text[: length + 1] in sample:
                length += 1
            text, n = text[length:], n + 1
        return n

    found = Parser(samples).phrases(texts)
    assert found.tolist() == [[phrases(t, samples[x]) for x in "abc"] for t in texts]


def test_language_of_one_repeated_text_is_learnt(spark):
    """One German text, repeated far more often than there are English texts, and an opening that all texts share."""
    rng = random.Random(9)
    opening = sentence(rng, "en", 200)
    texts = [opening + sentence(rng, "en", 300) for _ in range(100)] + [opening + sentence(rng, "de", 2000)] * 1000
    sample = labelled_sample(documents(spark, texts, lang=["en"] * 100 + ["de"] * 1000), "text", "lang")
    assert set(sample) == {"de", "en"} and len(sample["de"]) <= 1001
    assert opening[:200] not in sample["de"]


def test_languages_of_odd_texts(odd):
    got = {r.doc_id: r for r in predict_language(odd, odd).collect()}
    assert [i for i, r in sorted(got.items()) if r.lang_pred == "und"] == [0, 1, 2, 11]
    assert {r.lang_pred for r in predict_language(odd, odd.limit(0)).collect()} == {"und"}


def test_quality_finds_made_up_junk(spark):
    rng = random.Random(4)
    good = [sentence(rng, "en", 80) for _ in range(300)]
    junk = ["### ".join(sentence(rng, "en", 60).split()) for _ in range(20)] + ["spam " * 90 + str(i) for i in range(20)]
    got = {r.doc_id: r.kept for r in score_quality(documents(spark, good + junk + [None, ""])).collect()}
    assert all(got[i] for i in range(300)) and not any(got[i] for i in range(300, 342))


def test_targets_and_schedule():
    sizes = {"b": 100, "a": 1000, None: 500, "c": 0}
    targets = source_targets(sizes, (3, 1, 2), 1.5, 2.0)
    assert targets == {"a": pytest.approx(1200), "b": 200, "c": 0, None: 1000}
    rank, source, block = schedule(np.array([4, 8]), np.array([8, 24]))
    assert Counter(source.tolist()) == {0: 8, 1: 24} and all(1 <= sum(source[i : i + 8] == 0) <= 3 for i in range(0, 32, 8))
    assert Counter(block[source == 0].tolist()) == dict.fromkeys(range(4), 2) and sorted(rank[source == 1]) == list(range(24))


def test_mixture_meets_targets(spark):
    rng = random.Random(5)
    texts = [sentence(rng, "en", rng.randint(1, 300)) for _ in range(400)] + [None, "", "one"]
    source = [rng.choice(("a", "a", "a", "b", "c", None)) for _ in texts] + ["c"]
    texts.append(sentence(rng, "en", 50))  # has no id
    docs = documents(spark, texts, source=source, doc_id=[*range(len(texts) - 1), None])
    rows = mix_sources(docs).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mix_sources(docs.repartition(7)).collect()), key=str)
    taken, target = Counter(), {}
    for r in rows:
        i = -1 if r.doc_id is None else r.doc_id
        words = len(WORD.findall(texts[i] or ""))
        assert r.size == words and 0 <= r.taken <= 2 * words
        taken[source[i]] += r.taken
        target[source[i]] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    copies = mix_documents(docs)
    assert copies.columns == docs.columns and copies.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
    assert copies.where("doc_id is null").count() > 0


def test_mixture_follows_the_schedule(spark):
    """Input in order of source; every stretch of the mixture holds the sources in their proportions."""
    rng = random.Random(9)
    source = ["a"] * 900 + ["b"] * 900 + ["c"] * 900
    docs = documents(spark, [sentence(rng, "en", 40) for _ in source], source=source)
    mixed = [r.source for r in mix_documents(docs.coalesce(1)).select("source", F.spark_partition_id()).collect()]
    whole = Counter(mixed)
    assert whole["a"] > whole["c"] > whole["b"]
    for i in range(0, len(mixed) - 400, 400):
        part = Counter(mixed[i : i + 400])
        assert all(abs(part[s] / 400 - whole[s] / len(mixed)) < 0.08 for s in "abc")


def test_toxicity_of_held_out_texts(spark):
    # The insults and their disguises are made up for this test.
    rng = random.Random(6)
    toxic = [i % 5 == 0 for i in range(600)]
    texts = [sentence(rng, "en", 50) + (" you gronk blarghead " * 2 if t else "") for t in toxic]
    docs = documents(spark, texts, toxic=[int(t) for t in toxic])
    lexicon = learn_lexicon(docs.where("doc_id < 400"))
    got = {r.doc_id: r.score for r in score_toxicity(docs.where("doc_id >= 400"), lexicon).collect()}
    assert all((got[i] >= 0.7) == toxic[i] for i in range(400, 600))
    hidden = documents(spark, ["what a gr0nk and blаrghe4d, gronk!", "plain words of people", None, ""])
    assert [r.doc_id for r in drop_toxic(hidden, lexicon).orderBy("doc_id").collect()] == [1, 2, 3]
    assert {r.score for r in score_toxicity(hidden, learn_lexicon(docs.limit(0))).collect()} == {0.0}


def counted(text: str | None) -> tuple[int, ...]:
    words = WORD.findall(text or "")
    seen = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:], strict=False)) if seen[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    signs = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), signs, len(lines) - len(set(lines)), len(repeated)


@pytest.mark.parametrize("seed", range(2))
def test_text_statistics(spark, seed):
    rng = random.Random(seed)
    texts = ["".join(rng.choice("ab \n#") for _ in range(rng.randint(0, 60))) for _ in range(150)] + odd_texts()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = text_statistics(documents(spark, texts)).select("doc_id", *names).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == {i: counted(t) for i, t in enumerate(texts)}


def test_outliers(spark):
    rng = random.Random(8)
    texts = [sentence(rng, "en", rng.randint(60, 200)) for _ in range(300)] + ["%%% ".join(sentence(rng, "en", 90).split())] * 3
    got = {r.doc_id: (r.kept, r.base_failed) for r in judge_quality(documents(spark, [*texts, None, "few"])).collect()}
    assert all(got[i] == (True, False) for i in range(300))
    assert all(got[i] == (False, False) for i in range(300, 303)) and got[303] == got[304] == (False, True)


def test_junk_in_a_rare_language(spark):
    """The only text of its language is no standard for itself; good texts of another rare language stay."""
    rng = random.Random(10)
    good = [sentence(rng, "en", rng.randint(60, 200)) for _ in range(300)] + [sentence(rng, "de", rng.randint(60, 200)) for _ in range(5)]
    texts = [*good, "%%% ".join(sentence(rng, "en", 90).split())]
    lang = ["en"] * 300 + ["de"] * 5 + ["xx"]
    got = {r.doc_id: r.kept for r in judge_quality(documents(spark, texts, lang=lang)).collect()}
    assert [i for i, kept in got.items() if not kept] == [305]


def test_boilerplate_lines(spark):
    texts = [f"menu\n\nstory {i} of the day\n notice " for i in range(40)] + ["copied\npage"] * 30 + [None, ""]
    docs = documents(spark, texts, source=["a"] * 70 + [None, None])
    got = {r.doc_id: r for r in drop_boilerplate(docs, F.col("source")).collect()}
    assert got[0].text == texts[0] and all(got[i].text == f"\nstory {i} of the day" for i in range(1, 40))
    assert all(got[i].text == "copied\npage" for i in range(40, 70)) and got[70].text is None and got[71].text == ""


def test_boilerplate_spares_near_copies(spark):
    rng = random.Random(9)
    menu = sentence(rng, "en", 12)
    page = [sentence(rng, "en", 12) for _ in range(8)]
    texts = ["\n".join([menu] + [sentence(rng, "en", 12) for _ in range(5)]) for _ in range(60)]
    for i in range(30):  # one made-up edit in each copy
        words = page[i % 8].split()
        words[rng.randrange(12)] = f"edit{i}"
        texts.append("\n".join([menu, *page[: i % 8], " ".join(words), *page[i % 8 + 1 :]]))
    got = {r.doc_id: r.text for r in drop_boilerplate(documents(spark, texts, source=["a"] * 90), F.col("source")).collect()}
    assert got[0] == texts[0] and all(got[i] == texts[i].removeprefix(menu + "\n") for i in range(1, 90))


def test_repeated_passages(spark):
    rng = random.Random(10)
    passages = [sentence(rng, "en", n) for n in (50, 49, 50)]
    texts = [sentence(rng, "en", 40) + "\n" + sentence(rng, "en", 40) for _ in range(200)]
    for i, k in [(5, 0), (50, 0), (150, 0), (6, 1), (60, 1), (160, 1), (7, 2), (70, 2)]:
        texts[i] += "\n" + passages[k]
    got = {r.doc_id: r.text for r in drop_boilerplate(documents(spark, texts, source=[None] * 200), F.col("source")).collect()}
    assert {i for i in got if got[i] != texts[i]} == {50, 150}
    assert all(got[i] == texts[i].removesuffix("\n" + passages[0]) for i in (50, 150))


def test_page_samples_follow_the_words():
    rng = random.Random(11)
    words = sentence(rng, "de", 60).split()
    sample = page_sample(" ".join(words).encode())
    assert len(sample) == 56 and np.array_equal(sample, page_sample(("\n " + "\t\n".join(words) + " ").encode().upper()))
    edited = page_sample(" ".join([*words[:30], "edited", *words[31:]]).encode())
    assert len(np.intersect1d(sample, edited)) == 51
    assert [len(page_sample(t)) for t in (b"", b" \n", b"one", b"one two", b"x" * 3000, b"a b c d e f " * 40)] == [0, 0, 1, 1, 1, 6]


def test_page_text(spark):
    html = "<title>T &amp; t</title><script>var a='<p>';</script><p>one<br>two <b>bold</b></p><!-- x -->"
    row = spark.createDataFrame([(html, "https://u@Host.Example:8/x?y")], "h string, u string").select(page_text(F.col("h")), page_host(F.col("u"))).first()
    assert row[0].strip().split("\n") == ["T & t", "one", "two bold"] and row[1] == "host.example"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_exact_duplicates_match_sql(spark, tables_root, scale):
    folder = os.path.join(tables_root, scale)
    assert_same(queries.document_copies(spark, folder), duckdb_result(folder, EXACT_DUPLICATES_SQL))


@pytest.mark.parametrize("limits", [{}, {"SHORT_LIST": 3, "HUBS": 1, "BLOCK": 2000}])
def test_near_duplicates_match_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(near, name, value)
    rng = random.Random(9)
    texts = odd_texts()
    for family in range(6):
        base = sentence(rng, "en", 120).split()
        for _ in range(40 if family else 150):
            copy = [w if rng.random() > 0.06 * rng.random() else str(rng.random()) for w in base]
            texts.append(" ".join(copy))
    sets = [set(shingle_set(t, 2).tolist()) for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and 100 * common >= 80 * (len(a) + len(sets[j]) - common):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    got = {r.doc_id: r for r in near_duplicates(documents(spark, texts), words=2).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), root(i), root(i) == i) for i in range(len(texts))
    }


def test_empty_tables(spark, bpe, pieces):
    none = documents(spark, [])
    lexicon = learn_lexicon(none)
    results = [pack_examples(none, bpe), count_tokens(none, pieces), predict_language(none, none), score_quality(none), mix_sources(none),
               mix_documents(none), score_toxicity(none, lexicon), judge_quality(none), drop_boilerplate(none, F.col("source")),
               mark_duplicates(none), near_duplicates(none)]
    assert [r.count() for r in results] == [0] * len(results)


def test_id_fold(spark):
    rows = spark.range(50).select("id", queries.id_fold("id", 4).alias("f")).collect()
    assert all(r.f == zlib.crc32(str(r.id).encode()) % 4 for r in rows)
