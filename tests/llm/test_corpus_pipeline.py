"""The pipeline's stages on the smallest corpus folder."""

from __future__ import annotations

import os

import corpus_pipeline
from skyledger.llm.storage import read_corpus, saved


def test_every_stage_keeps_part_of_its_input(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_corpus(spark, folder, "documents")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, folder), name)
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert kept <= ids and len(kept) > len(ids) / 2
        assert name == "packing" or docs.columns == columns and docs.count() == len(kept)
        ids = kept
