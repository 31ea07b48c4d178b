"""The corpus pipeline stage by stage on small tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from flowlens.llm.queries import table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stages(spark, tables_root, scale):
    folder = os.path.join(tables_root, scale)
    docs = before = table(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, docs, folder).cache()
        assert after.dtypes == before.dtypes and 0 < after.count() <= docs.count()
        docs = after
    mixed = corpus_pipeline.mix(spark, docs, folder)
    assert mixed.dtypes == before.dtypes
    pieces = corpus_pipeline.pack(spark, mixed, folder)
    assert pieces.agg({"length": "max"}).first()[0] <= 2048
