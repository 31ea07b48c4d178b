"""Corpus jobs over a folder of tables: each takes the session and the folder and returns its result.

Vocabulary files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.alignment import align_tokens, score_links
from flowlens.llm.chat import format_conversations, read_conversations
from flowlens.llm.exact_dedup import mark_duplicates
from flowlens.llm.language_id import predict_language
from flowlens.llm.line_dedup import drop_boilerplate, page_host, page_text
from flowlens.llm.manifest import Manifest, digest, folded, hash_nodes
from flowlens.llm.mixing import mix_sources
from flowlens.llm.near_duplicates import near_duplicates
from flowlens.llm.outliers import judge_quality
from flowlens.llm.packing import pack_examples
from flowlens.llm.quality import score_quality
from flowlens.llm.tables import stored
from flowlens.llm.token_counts import count_tokens
from flowlens.llm.toxicity import learn_lexicon, score_toxicity
from flowlens.session import fresh_work_path

TOXIC_FROM = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_fold(id_col: str, folds: int) -> Column:
    """A row's fold for held-out checks: the CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, one row per piece with a checksum of its ids."""
    pieces = pack_examples(table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "loss_tokens"
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    return count_tokens(table(spark, folder, "documents"), vocabulary_file("piece_bpe_32k.model"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learnt from three quarters of the documents; the rest is held out."""
    docs = table(spark, folder, "documents")
    held_out = id_fold("doc_id", 4) == 2
    found = predict_language(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "phrases")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mixture of all sources takes at weights 3, 1, 2."""
    return mix_sources(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt from two thirds of the labelled documents; the rest is held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = id_fold("doc_id", 3) == 1
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    scores = score_toxicity(docs, learn_lexicon(docs.join(labels, "doc_id")))
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "weight")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether they are usual for its language and source."""
    return judge_quality(table(spark, folder, "documents"))


def page_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text of every web page without its site's boilerplate lines."""
    pages = table(spark, folder, "pages")
    pages = pages.select("page_id", page_host(F.col("url")).alias("host"), page_text(F.col("html")).alias("text"))
    # The text is needed for counting lines and for dropping them, but taken out of the HTML once.
    return drop_boilerplate(stored(pages, "page-text"), F.col("host"), "page_id")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text up to white space, and which of them stays."""
    return mark_duplicates(table(spark, folder, "documents"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by near-copies on pairs of words, and which of each group stays."""
    return near_duplicates(table(spark, folder, "documents"), words=2)


def weak_label_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality by a scorer trained on what heuristics agree on."""
    return score_quality(table(spark, folder, "documents"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document, and how usual its matches are."""
    aligned = align_tokens(
        table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model")
    )
    written = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    scored = score_links(aligned.withColumn("groups_sha256", written).drop("groups"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


RECORD = ("doc_id", "source", "lang", "n_chars", "text")


def audit_copies(docs: DataFrame, copied_text: str) -> DataFrame:
    """Check a copy of every document, whose text is in the column ``copied_text``, against the manifest.

    The manifest covers the documents themselves. ``verified`` tells whether the copy leads to its root.
    """
    copied = digest(*(F.col(copied_text if c == "text" else c) for c in RECORD))
    docs = docs.withColumn("copied_leaf", copied)
    path = fresh_work_path(docs.sparkSession, "manifest")
    manifest = Manifest.write(docs, path, RECORD, id_col="doc_id", group_col="lang", keep=["copied_leaf"])
    root = F.lit(manifest.root)
    siblings = F.transform("steps", lambda s: F.concat(s["before"], s["after"]))
    checked = manifest.proofs().select(
        F.col("id").alias("doc_id"),
        "leaf",
        "subroot",
        root.alias("root"),
        hash_nodes(F.array_join(siblings, "")).alias("proof_sha256"),
        folded(F.col("copied_leaf"), F.col("steps")).alias("folded_root"),
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for training and read them back: digests of all turns and of the trained texts."""
    file = vocabulary_file("byte_bpe_50k.json")
    read = read_conversations(format_conversations(turns, file), file)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.array_join("trained", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
