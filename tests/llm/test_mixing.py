"""Test that raked probabilities meet the targets in expectation and samples approximate them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, make_edge_case_documents
from tests.support import assert_same_rows, create_df
from watchlake.llm.mixing import (
    Target,
    fit_mixture,
    mix_documents,
    profile_documents,
    rake,
    flag_sampled_rows,
    compute_tempered_targets,
)
from watchlake.llm.queries import source_mixture
from watchlake.llm.tables import deterministic_uniform

TARGETS = {
    "source": Target({"s0": 2, "s1": 1}, rest=1),
    "lang": Target({"en": 1, "fr": 1}),
    "topic": Target({"t0": 3}, rest=7),
}


@pytest.fixture(scope="module")
def profile(spark):
    return (
        spark.range(60_000)
        .selectExpr(
            "id",
            "'s' || IF(id % 5 < 3, 0, id % 7) AS source",
            "CASE WHEN id % 11 = 0 THEN NULL WHEN id % 15 < 9 THEN 'en' ELSE 'fr' END AS lang",
            "'t' || id % 4 AS topic",
            "10 + id % 90 AS n_tokens",
        )
        .withColumn("draw", deterministic_uniform("id"))
    )


def test_mixture_meets_all_three_marginal_targets(profile):
    flagged = flag_sampled_rows(
        profile, fit_mixture(profile, TARGETS, token_share=0.3)
    ).toPandas()
    token_budget = 0.3 * flagged.n_tokens.sum()
    # Source s1 is capped at its available tokens; the others split the remaining budget 2:1.
    capped_share = (
        flagged[(flagged.source == "s1") & flagged.lang.notna()].n_tokens.sum()
        / token_budget
    )
    assert capped_share < 0.25
    for dimension, label, share in (
        ("source", "s0", (1 - capped_share) * 2 / 3),
        ("lang", "fr", 0.5),
        ("topic", "t0", 0.3),
    ):
        stratum = flagged[flagged[dimension] == label]
        assert (stratum.n_tokens * stratum.probability).sum() == pytest.approx(
            share * token_budget, rel=1e-3
        )
        assert stratum[stratum.kept].n_tokens.sum() == pytest.approx(
            share * token_budget, rel=0.04
        )
    assert (
        flagged.probability.between(0, 1).all()
        and not flagged[flagged.lang.isna()].kept.any()
    )


def test_raking_preserves_corpus_odds_ratio():
    tokens = np.array([400.0, 100, 200, 300])
    uniform_weights = np.ones(2)
    labels = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    probabilities, error = rake(
        tokens, labels, [uniform_weights, uniform_weights], token_share=0.1
    )
    diagonal = 50 * 6**0.5 / (1 + 6**0.5)
    off_diagonal = 50 / (1 + 6**0.5)
    assert tokens * probabilities == pytest.approx(
        [diagonal, off_diagonal, off_diagonal, diagonal]
    )
    assert error < 1e-8


def test_first_dimension_takes_precedence_when_targets_conflict(spark):
    df = create_df(
        spark,
        "source string, lang string, n_tokens int",
        [("a", "x", 9), ("b", "y", 9)],
    )
    targets = {"source": Target({"a": 3, "b": 1}), "lang": Target({"x": 1, "y": 1})}
    with pytest.warns(UserWarning, match="can't all be met"):
        mixture = fit_mixture(df, targets, token_share=0.2)
    assert mixture.cells["probability"].to_pylist() == pytest.approx([0.3, 0.1])


def test_tempered_targets_pool_weights_beyond_label_limit(spark):
    rows = [("a", 100), ("b", 25), ("c", 16), (None, 9), ("d", None), ("e", -4)]
    profile = create_df(spark, "source string, n_tokens int", rows)
    targets = compute_tempered_targets(
        profile, ["source"], exponent=0.5, named_labels=2
    )
    assert targets == {"source": Target({"a": 10, "b": 5}, rest=7)}


def test_texts_with_same_keyword_get_same_topic(spark, counter):
    texts = ["Weather, weather and gardens", "my weather", "a b c", "", None]
    profile = profile_documents(documents(spark, texts), counter).orderBy("doc_id")
    tokens, topics = zip(*profile.select("n_tokens", "topic").collect())
    assert tokens == (5, 2, 3, 0, 0)
    assert topics[0] is not None and topics[1:] == (topics[0], None, None, None)


def test_topic_column_overrides_keyword_heuristic(spark, counter):
    docs = spark.range(4000).selectExpr(
        "id AS doc_id",
        "'the same keyword everywhere' AS text",
        "'web' AS source",
        "'en' AS lang",
        "array('law', 'art', 'art', 'art', NULL)[id % 5] AS subject",
    )
    targets = {"topic": Target({"law": 1, "art": 1})}
    sample = mix_documents(docs, counter, targets, token_share=0.3, topic="subject")
    assert sample.columns == docs.columns
    counts = dict(sample.groupBy("subject").count().collect())
    assert counts == pytest.approx({"law": 600, "art": 600}, rel=0.1)


def test_query_upweights_rare_languages_and_matches_stage_sample(
    spark, sample_dir, counter
):
    flagged = source_mixture(spark, sample_dir)
    lang_totals = flagged.groupBy("lang").agg(
        F.sum("n_tokens"), F.expr("sum(n_tokens * probability)")
    )
    corpus_tokens, sample_tokens = np.array(
        [row[1:] for row in lang_totals.collect()]
    ).T
    assert sample_tokens == pytest.approx(
        0.6 * corpus_tokens.sum() * corpus_tokens**0.7 / sum(corpus_tokens**0.7),
        rel=1e-3,
    )
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").repartition(7)
    assert_same_rows(
        mix_documents(docs, counter).select("doc_id"),
        flagged.where("kept").select("doc_id"),
    )


def test_handles_edge_cases_and_empty_input(spark, counter):
    docs = make_edge_case_documents(spark)
    assert_same_rows(
        mix_documents(docs, counter, token_share=1), docs.where("text != ''")
    )
    assert mix_documents(documents(spark, []), counter).collect() == []
