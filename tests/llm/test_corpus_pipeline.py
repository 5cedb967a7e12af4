"""The stages fit together and their decisions take effect."""

import corpus_pipeline
from corpus_pipeline import STAGES, run
from rankframe.llm.storage import read_table, stored


def test_stages_on_the_sample_tables(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    before, columns = docs.count(), docs.columns
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf0001), "test-stage")
        if name != "packing":
            assert docs.columns == columns
            assert docs.count() == before if name == "lines" else 0 < docs.count() < before, name
            before = docs.count()
    assert {"doc_id", "sequence_id", "offset"} <= set(docs.columns)
    assert docs.select("doc_id").distinct().count() == before


def test_run_gives_the_last_stage(spark, sf0001, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", STAGES[3:])
    assert "sequence_id" in run(spark, sf0001).columns
