"""Test the ledger against SQL and manual counts, and ablations against leave-one-out policies."""

from __future__ import annotations

import random
import re
from dataclasses import replace

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    run_reference_sql,
)
from tests.support import assert_same_rows, create_df, collect_normalized_rows
from watchlake.llm.expected import QUALITY_RULE_LEDGER_SQL
from watchlake.llm.measures import METRICS, compute_metrics
from watchlake.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    compute_ablations,
    apply_policy,
    build_rule_mask,
    compare_policies,
    write_ledger,
)
from watchlake.llm.queries import quality_rule_ledger
from watchlake.llm.tables import read_table

LEDGER_SCHEMA = "failure_bits bigint, evaluated_bits bigint, n_words bigint"


def test_metrics_match_manual_counts(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        "a b c x a b c": (7, 7, 0, 0, 6),
        "a a a a": (4, 4, 0, 0, 4),
        "a a a": (3, 3, 0, 0, 0),
        "ab c d a bc d A bc d": (9, 12, 0, 0, 0),
        "<😀> &\n \n \n<😀> &\n<😀> &\r": (6, 12, 9, 1, 6),
        "no\xa0break\u2003here": (1, 13, 0, 0, 0),
    }
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    actual = compute_metrics(
        documents(spark, list(cases)).select("doc_id", "text"), metric_names
    )
    assert collect_normalized_rows(actual) == [
        (n, *counts) for n, counts in enumerate(cases.values())
    ]


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    fragments = ["a ", "b ", "Ü ", "\n", "\r\n", "\v", "# ", "!! ", "x y z\n", "12 "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)]
    texts += [row.text for row in read_table(spark, sample_dir, "documents").collect()]
    docs = documents(spark, [*texts, *EDGE_CASE_TEXTS, "again " * 100_000])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = run_reference_sql(QUALITY_RULE_LEDGER_SQL, documents=docs)
    assert_same_rows(quality_rule_ledger(spark, str(tmp_path)), expected)


def test_metrics_plan_has_no_shuffle_or_python_udf(spark, sample_dir):
    metrics_df = compute_metrics(read_table(spark, sample_dir, "documents"), METRICS)
    plan = metrics_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Arrow", plan)


def test_ablation_counts_documents_regained_by_removing_each_rule(spark):
    rng = random.Random(2)
    rows = [
        (build_rule_mask(rng.sample(list(RULES), n % 4)), build_rule_mask(RULES), 10)
        for n in range(400)
    ]
    ledger = create_df(spark, LEDGER_SCHEMA, rows)
    policies = [
        replace(
            CURRENT_POLICY,
            required=set(CURRENT_POLICY.required) - {rule},
            advisory=set(CURRENT_POLICY.advisory) - {rule},
        )
        for rule in (None, *RULES)
    ]
    baseline_count, *ablated_counts = ledger.selectExpr(
        *(f"count_if({policy.keeps()})" for policy in policies)
    ).first()
    actual = dict(
        compute_ablations(ledger).select("rule", "documents_regained").collect()
    )
    assert actual == {
        rule: count - baseline_count for rule, count in zip(RULES, ablated_counts)
    }
    changes = compare_policies(ledger, BASE_POLICY, CURRENT_POLICY).filter("kept_after")
    assert collect_normalized_rows(changes) == [
        (True, True, baseline_count, 10 * baseline_count)
    ]


def test_ablation_reports_co_occurring_rule_failures(spark):
    ledger = create_df(
        spark,
        LEDGER_SCHEMA,
        [(0b0111, build_rule_mask(RULES), 1), (0b1011, build_rule_mask(RULES), 1)],
    )
    actual = (
        compute_ablations(ledger)
        .filter("rule = 'too_few_words'")
        .select("always_with", "ever_with")
    )
    assert collect_normalized_rows(actual) == [(0b0010, 0b1110)]


def test_policy_returns_null_when_ledger_predates_its_rules(spark):
    ledger = create_df(spark, LEDGER_SCHEMA, [(0, 0b11, 60)])
    assert apply_policy(ledger, BASE_POLICY).first().kept is True
    assert apply_policy(ledger, CURRENT_POLICY).first().kept is None
    with pytest.raises(ValueError):
        build_rule_mask(["no_such_rule"])


def test_handles_edge_cases_and_empty_input(spark, tmp_path):
    ledger = apply_policy(
        write_ledger(make_edge_case_documents(spark), str(tmp_path / "odd"))
    )
    assert ledger.count() == 8
    assert collect_normalized_rows(
        ledger.filter("NOT kept").select("doc_id", "failure_bits")
    ) == [(3, 1), (4, 1)]
    assert (
        compute_ablations(
            write_ledger(documents(spark, []), str(tmp_path / "empty"))
        ).collect()
        == []
    )
