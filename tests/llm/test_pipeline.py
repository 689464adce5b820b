"""Test each pipeline stage on injected bad documents and edge-case rows."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.corpus import documents, make_edge_case_documents, prose
from tests.support import create_df
from watchlake.scratch import materialize


def write_benchmark(spark, output_dir) -> None:
    items = create_df(spark, "item_id bigint, text string", [(1, prose(999, 30))])
    items.write.parquet(str(output_dir / "benchmark.parquet"))


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean = [prose(100 + n, 150) for n in range(200)]
    low_quality = [
        " ".join(f"{word}###" for word in text.upper().split()) for text in clean[:20]
    ]
    duplicates = [clean[0], f"{clean[1]} Slightly longer."]
    contaminated = [f"{prose(998, 100)} {prose(999, 30)}"]
    synthetic_docs = documents(spark, clean + low_quality + duplicates + contaminated)
    synthetic_docs = synthetic_docs.withColumn("doc_id", synthetic_docs.doc_id + 100)
    docs = make_edge_case_documents(spark).unionByName(
        synthetic_docs, allowMissingColumns=True
    )
    write_benchmark(spark, tmp_path)

    columns = docs.columns
    remaining_ids = {row.doc_id for row in docs.collect()}
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        output_ids = {row.doc_id for row in docs.select("doc_id").collect()}
        remaining_ids, dropped_ids[name] = output_ids, remaining_ids - output_ids

    assert dropped_ids["quality_classifier"] == {3, 4, *range(300, 320)}
    assert dropped_ids["near_duplicates"] == {320, 321}
    assert dropped_ids["decontamination"] == {322}
    assert (
        len(dropped_ids["source_mixing"]) < len(remaining_ids)
        and not dropped_ids["sharding"]
    )
    assert {row.shard for row in docs.select("shard").collect()} == set(range(8))


def test_handles_empty_corpus(spark, tmp_path):
    docs = documents(spark, [])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    write_benchmark(spark, tmp_path)
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.count()) == ([*docs.columns, "shard", "slot"], 0)
