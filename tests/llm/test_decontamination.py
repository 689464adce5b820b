"""Test that contamination search matches a brute-force scan of every n-gram at every position."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    prose,
    run_reference_sql,
)
from tests.support import assert_same_rows, create_df
from watchlake.llm.decontamination import (
    ContaminationConfig,
    detect_contamination,
    decontaminate,
)
from watchlake.llm.expected import BENCHMARK_CONTAMINATION_SQL
from watchlake.llm.queries import benchmark_contamination
from watchlake.llm.tables import read_table
from watchlake.llm.words import TokenizedTexts
from watchlake.llm.wu_manber import PatternTable

BENCHMARK_SCHEMA = "item_id bigint, text string"
WORD_LISTS = st.lists(
    st.sampled_from(["a", "b", "a\0", "abcdefgh", "abcdefghi"]), max_size=90
)


@pytest.mark.parametrize("hashes_collide", [False, True])
@given(
    source=WORD_LISTS, texts=st.lists(WORD_LISTS, max_size=4), length=st.integers(1, 7)
)
def test_pattern_search_matches_brute_force(hashes_collide, source, texts, length):
    item_tokens, doc_tokens = (
        TokenizedTexts(pa.array(map(" ".join, word_lists), pa.string()))
        for word_lists in ([source], texts)
    )
    if hashes_collide:
        item_tokens.hashes[:] = doc_tokens.hashes[:] = 7
    starts = np.arange(len(source) - length + 1)
    ngrams = [source[start : start + length] for start in starts]
    match_starts, _ = PatternTable(item_tokens, starts, length).search(doc_tokens)
    assert sorted(set(match_starts)) == [
        doc_tokens.bounds[n] + offset
        for n, text in enumerate(texts)
        for offset in range(len(text))
        if text[offset : offset + length] in ngrams
    ]


@pytest.mark.parametrize("block_chars", [10**6, 150])
def test_detection_matches_reference_sql_across_block_sizes(spark, block_chars):
    rng, passage = random.Random(1), prose(1, 30)
    items = [
        (10, passage),
        (9, passage.upper()),
        (9, "x y, z"),
        (None, "no id"),
        (3, None),
        (4, "?!"),
    ]
    items += [(5, "É"), (6, "a " * 14)]
    fragments = [
        passage,
        passage[:120],
        passage[40:],
        "X-Y_z",
        "no\nID",
        "é",
        "É",
        "a " * 7,
        prose(2, 200),
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(4))) for _ in range(60)]
    docs = documents(spark, texts + EDGE_CASE_TEXTS)
    benchmark = create_df(spark, BENCHMARK_SCHEMA, items)
    actual = detect_contamination(
        docs, benchmark, ContaminationConfig(block_chars=block_chars)
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "size(item_ids)",
        "sha2(array_join(item_ids, ','), 256)",
        "contaminated",
    )
    assert_same_rows(
        actual,
        run_reference_sql(
            BENCHMARK_CONTAMINATION_SQL, documents=docs, benchmark=benchmark
        ),
    )


def test_flags_five_percent_overlap_and_reports_word_spans(spark):
    docs = documents(spark, [f"{prose(1, n)} {prose(2, 13)}" for n in (247, 248)])
    actual = detect_contamination(
        docs, create_df(spark, BENCHMARK_SCHEMA, [(7, prose(2, 13))])
    ).orderBy("doc_id")
    assert [
        (row.spans, row.item_ids, row.contaminated) for row in actual.collect()
    ] == [
        ([(247, 259)], ["7"], True),
        ([(248, 260)], ["7"], False),
    ]


def test_handles_edge_cases_and_empty_inputs(spark):
    docs = make_edge_case_documents(spark)
    benchmark = create_df(spark, BENCHMARK_SCHEMA, [(1, prose(3, 80))])
    assert_same_rows(decontaminate(docs, benchmark), docs.filter("NOT lang <=> 'fr'"))
    assert_same_rows(decontaminate(docs, create_df(spark, BENCHMARK_SCHEMA, [])), docs)
    assert detect_contamination(documents(spark, []), benchmark).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    sf_dir = f"{data_dir}/sf0.001"
    tables = {
        name: read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    }
    expected = run_reference_sql(BENCHMARK_CONTAMINATION_SQL, **tables)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_contamination(spark, sf_dir), expected)
