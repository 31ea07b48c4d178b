"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes what the one before it kept. Between stages the documents are written as Parquet
to the shared working folder, so that a lost executor costs part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.line_dedup import drop_boilerplate
from flowlens.llm.mixing import mix_documents
from flowlens.llm.near_duplicates import near_duplicates
from flowlens.llm.packing import pack_examples
from flowlens.llm.queries import table, vocabulary_file
from flowlens.llm.tables import stored
from flowlens.llm.toxicity import drop_toxic, learn_lexicon
from flowlens.operators.common import broadcast_if_small


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a lexicon learnt from the labelled ones finds toxic."""
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    return drop_toxic(docs, learn_lexicon(docs.select("doc_id", "text").join(labels, "doc_id")))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that a large share of a source's documents repeat."""
    cleaned = drop_boilerplate(docs, F.col("source")).drop("lines_dropped")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    gone = stored(near_duplicates(docs).where("not kept").select("doc_id"), "near-copies")
    return docs.join(broadcast_if_small(gone), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the mixture into training sequences."""
    return pack_examples(docs, vocabulary_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_boilerplate),
    ("near-duplicates", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; the result is the last one's."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
