"""The corpus pipeline over a small table: each stage's decisions show in what the next one gets."""

from __future__ import annotations

import corpus_pipeline
from stylescout.llm import quality, simhash


def assert_order_of_training(mixed, packed):
    """Sequences hold the documents in the order of the mix, from the first file to the last."""
    place = mixed.select("doc_id", "_metadata.file_name", "_metadata.row_index").orderBy("file_name", "row_index").collect()
    pieces = packed.filter("start = 0").orderBy("sequence_id", "offset").collect()
    assert [r["doc_id"] for r in pieces] == [r["doc_id"] for r in place]


def test_stages_pass_documents_on(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    good = {r["doc_id"] for r in quality.judge(docs).filter("kept").collect()}
    seen = []
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = corpus_pipeline.materialize(stage(spark, docs, small_dir), "stage")
        seen.append((name, docs))
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
            assert docs.filter("n_chars <> length(text)").count() == 0
    by_name = dict(seen)
    assert {r["doc_id"] for r in by_name["quality rules"].collect()} == good
    assert {r["doc_id"] for r in by_name["line dedup"].collect()} == good
    groups = simhash.near_duplicates(by_name["near duplicates"])
    assert groups.filter("doc_id <> component_id").count() == 0
    mixed = by_name["source mix"]
    assert_order_of_training(mixed, by_name["packing"])
    assert by_name["packing"].filter("start = 0").count() == mixed.count()
    assert corpus_pipeline.run(spark, small_dir).count() == by_name["packing"].count()
