"""Test near-duplicate groups against all-pairs comparison, including edges star graphs miss."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    prose,
    run_reference_sql,
)
from tests.support import assert_same_rows, collect_normalized_rows
from watchlake.llm import near_duplicates
from watchlake.llm.expected import NEAR_DUPLICATE_GROUPS_SQL
from watchlake.llm.minhash import SimilarityConfig, compute_signature
from watchlake.llm.near_duplicates import (
    find_near_duplicate_groups,
    remove_near_duplicates,
)
from watchlake.llm.queries import near_duplicate_documents
from watchlake.llm.tables import read_table


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{n}" for n in range(start, end))


@pytest.mark.parametrize("size", [10, 100, 5000])
def test_signature_agreement_estimates_jaccard_even_with_sparse_bins(size):
    rng, agreement = np.random.default_rng(1), []
    for _ in range(100):
        union = rng.integers(2**64, size=size, dtype=np.uint64)
        left = np.sort(union[size // 10 :])
        right = np.sort(union[: -size // 10])
        agreement.append(
            np.mean(compute_signature(left, 320) == compute_signature(right, 320))
        )
    assert np.mean(agreement) == pytest.approx(0.8, abs=0.01)


def test_lsh_bands_are_sized_for_threshold():
    assert SimilarityConfig(percent=85).bins_per_band == 8
    with pytest.raises(ValueError, match="miss too many"):
        SimilarityConfig(percent=50, bands=2)


@pytest.mark.parametrize("block_shingles", [near_duplicates.BLOCK_SHINGLES, 300])
def test_query_matches_all_pairs_reference_on_synthetic_and_sample_data(
    spark, sample_dir, tmp_path, monkeypatch, block_shingles
):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block_shingles)
    rng = random.Random(1)
    transitive_chain = [
        make_numbered_words(start, start + 100) for start in range(0, 100, 7)
    ]
    at_threshold = [make_numbered_words(1000, 1022), make_numbered_words(1000, 1019)]
    below_threshold = [make_numbered_words(2000, 2102), make_numbered_words(2000, 2086)]
    boilerplate_pairs = [
        f"{make_numbered_words(3000, 3100)} {prose(n // 2, 12)} end{n}"
        for n in range(40)
    ]
    perturbed = [
        " ".join("x" if rng.random() < 0.03 else f"w{n}" for n in range(4000, 4100))
        for _ in range(200)
    ]
    texts = (
        transitive_chain
        + at_threshold
        + below_threshold
        + boilerplate_pairs
        + perturbed
        + EDGE_CASE_TEXTS * 2
    )
    texts += [row.text for row in read_table(spark, sample_dir, "documents").collect()]
    rng.shuffle(texts)
    docs = documents(spark, texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = run_reference_sql(NEAR_DUPLICATE_GROUPS_SQL, documents=docs)
    assert_same_rows(near_duplicate_documents(spark, str(tmp_path)), expected)


def test_large_groups_and_boilerplate_are_resolved_before_block_search(
    spark, monkeypatch
):
    searched_rows = []
    original_search = near_duplicates._links_of_strays
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 2000)
    monkeypatch.setattr(
        near_duplicates,
        "_links_of_strays",
        lambda star_edges, *args: searched_rows.extend(star_edges.collect())
        or original_search(star_edges, *args),
    )
    exact_copies = [prose(1, 100)] * 1000
    near_copies = [f"{prose(2, 100)} copy{n}" for n in range(1000)]
    boilerplate_texts = [f"{prose(3, 100)} {prose(10 + n, 20)}" for n in range(1000)]
    groups = find_near_duplicate_groups(
        documents(spark, exact_copies + near_copies + boilerplate_texts)
    )
    assert {row.doc_id for row in groups.filter("kept").collect()} == {
        0,
        1000,
        *range(2000, 3000),
    }
    assert all(row.stray_blocks == 1 for row in searched_rows)


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    deduplicated = remove_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_normalized_rows(deduplicated.select("doc_id")) == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
        (None,),
    ]
    assert remove_near_duplicates(documents(spark, [])).collect() == []
