"""The document pipeline as a chain, on a small folder of documents."""

from __future__ import annotations

import importlib
import os
import sys

from conftest import data_dir

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
corpus_pipeline = importlib.import_module("corpus_pipeline")


def test_each_stage_works_on_what_the_one_before_kept(spark, scratch_dir):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    columns, kept = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    sizes = [len(kept)]
    for step, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, data_dir("sf0.001")).write.parquet(f"{scratch_dir}/{step}")
        docs = spark.read.parquet(f"{scratch_dir}/{step}")
        found = {r.doc_id for r in docs.select("doc_id").collect()}
        assert found and found <= kept, name
        if name != "packing":
            assert docs.columns == columns
            sizes.append(len(found))
        kept = found
    assert sizes[-1] < sizes[0]
    assert len(found) == sizes[-1]  # every document that was left is packed
