"""Segment tree token counts match full-text tokenization, before and after any edit."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import documents, make_edge_case_documents, prose
from tests.support import create_df, sort_rows, collect_normalized_rows
from tests.support import settings as session_settings
from watchlake.llm import queries
from watchlake.llm.tables import read_table
from watchlake.llm.token_counts import (
    TokenCounter,
    apply_edit_table,
    apply_edits,
    count_tokens,
)

EDITS_SCHEMA = "doc_id bigint, start int, length int, replacement string"
TEXT_FRAGMENTS = ["the", "re", "ll", *"as'  \n\xa0\x1c7,.。語😀"]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module")
def whole_count():
    """Return a reference token counter using Hugging Face tokenizers and the same vocabulary."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def fine_counter():
    return TokenCounter(segment_chars=1)


@settings(max_examples=300)
@given(TEXTS, st.data())
def test_segment_tree_sums_stay_exact_after_random_edits(
    fine_counter, whole_count, text, data
):
    tree = fine_counter.tree(text)
    assert tree.tokens[1] == whole_count(text)
    for _ in range(3):
        bounds = sorted(data.draw(st.lists(st.integers(0, len(text)), max_size=6)))
        edits = [
            (start, end, data.draw(TEXTS))
            for start, end in zip(bounds[::2], bounds[1::2])
        ]
        expected = text
        for start, end, replacement in reversed(edits):
            expected = expected[:start] + replacement + expected[end:]
        text, _ = fine_counter.revise(text, tree, edits)
        assert (text, tree.chars[1], tree.tokens[1]) == (
            expected,
            len(expected),
            whole_count(expected),
        )
        for sums in tree:
            assert all(
                sums[n] == sums[2 * n] + sums[2 * n + 1]
                for n in range(1, len(sums) // 2)
            )


@pytest.mark.parametrize(
    "text", [prose(1, 20_000), "語語語。" * 20_000], ids=["spaced", "unspaced"]
)
def test_edit_retokenizes_only_nearby_text(counter, whole_count, text):
    tree = counter.tree(text)
    edited_text, encoded_chars = counter.revise(
        text, tree, [(40_000, 40_003, "new words")]
    )
    assert encoded_chars < 600 and tree.tokens[1] == whole_count(edited_text)


def test_huge_pre_tokens_and_special_tokens_are_counted_as_text(counter, whole_count):
    for text in (
        "a" + "\n" * 1_100_001 + " b",
        "ab" * 100_000,
        " " * 20_000,
        "<|endoftext|>",
    ):
        assert counter.tree(text).tokens[1] == counter.count(text) == whole_count(text)


def test_apply_edit_table_updates_persisted_trees(
    spark, counter, whole_count, tmp_path
):
    docs = documents(spark, ["We are here", None, "untouched", "abcdef", None])
    count_tokens(docs, counter).write.parquet(str(tmp_path / "state"))
    edits = [(0, 2, 2, "'"), (0, 2, 2, "'"), (0, 11, 0, "!"), (1, 0, 0, "from nothing")]
    edits += [
        (3, 1, 3, None),
        (3, 2, 1, "overlaps"),
        (3, 5, 9, "too far"),
        (3, None, 1, "nowhere"),
    ]
    edits += [(9, 0, 0, "unknown"), (None, 0, 0, "nobody's")]
    state = spark.read.parquet(str(tmp_path / "state"))
    actual = apply_edit_table(state, create_df(spark, EDITS_SCHEMA, edits), counter)
    expected = [
        ("We're here!", 2, 0),
        ("from nothing", 1, 0),
        ("untouched", 0, 0),
        ("aef", 1, 3),
    ]
    assert collect_normalized_rows(
        actual.select("doc_id", "n_tokens", "text", "n_applied", "n_rejected")
    ) == [
        (doc_id, whole_count(row[0]), *row)
        for doc_id, row in enumerate([*expected, (None, 0, 0)])
    ]


def test_apply_edits_handles_edge_cases_and_empty_input(spark, counter, whole_count):
    docs = make_edge_case_documents(spark)
    edits = F.expr(
        "array(named_struct('start', 0, 'length', 0, 'replacement', 'Title'))"
    )
    actual = apply_edits(count_tokens(docs, counter), edits, counter)
    assert collect_normalized_rows(
        actual.select("doc_id", "n_tokens_before", "n_tokens")
    ) == sort_rows(
        (row.doc_id, whole_count(row.text), whole_count(f"Title{row.text or ''}"))
        for row in docs.collect()
    )
    assert (
        apply_edits(
            count_tokens(documents(spark, []), counter), edits, counter
        ).collect()
        == []
    )


def test_query_counts_tokens_before_and_after_pseudonymisation(
    spark, sample_dir, whole_count
):
    with session_settings(
        spark, {queries.SECRET_CONF_KEY: "a key made up for the test"}
    ):
        actual = queries.document_token_counts(spark, sample_dir)
        pseudonymised = queries.pseudonymised_documents(spark, sample_dir)
    edited_texts = dict(pseudonymised.select("doc_id", "text").collect())
    assert collect_normalized_rows(
        actual.select("doc_id", "n_tokens", "n_tokens_edited")
    ) == sort_rows(
        (row.doc_id, whole_count(row.text), whole_count(edited_texts[row.doc_id]))
        for row in read_table(spark, sample_dir, "documents").collect()
    )
