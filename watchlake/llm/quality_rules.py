"""Heuristic quality rules, evaluated once into a ledger of failure bits.

Only building the ledger reads texts. Policies and ablations are bit operations on it, so a new
policy version, or the question of what one rule costs, takes a scan of a few numbers per document.
Everything here is SQL.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from watchlake.llm.measures import compute_metrics, get_referenced_metrics
from watchlake.operators.frames import exprs
from watchlake.scratch import write_and_reload

# When each rule fails. A rule's place is its bit in stored ledgers, so new rules go at the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "letterless_words": "100 * n_letterless_words > 20 * n_words",
    "mostly_capitals": "100 * n_capitals > 40 * word_chars",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "many_exclamations": "100 * n_exclamations > 20 * n_words",
    "short_lines": "n_words < 4 * n_lines",
    "few_function_words": "100 * n_function_words < 5 * n_words",
}


def build_rule_mask(rules: Iterable[str]) -> int:
    """The bits of the named rules; an unknown name raises `ValueError`."""
    return sum({1 << list(RULES).index(rule) for rule in rules})


@dataclass(frozen=True)
class Policy:
    """Keep a document if it fails no `required` rule and at most `tolerated` `advisory` ones."""

    version: int
    required: Collection[str]
    advisory: Collection[str] = ()
    tolerated: int = 0

    def keeps(self, bits: str = "failure_bits") -> str:
        """The verdict as SQL; null on ledger rows that are older than one of the policy's rules."""
        required = build_rule_mask(self.required)
        advisory = build_rule_mask(self.advisory)
        passes = f"{bits} & {required} = 0 AND bit_count({bits} & {advisory}) <= {self.tolerated}"
        return f"IF(~evaluated_bits & {required | advisory} = 0, {passes}, NULL)"


BASE_POLICY = Policy(1, ("too_few_words", "repeated_windows"))
CURRENT_POLICY = Policy(
    2,
    required=(
        *BASE_POLICY.required,
        "odd_word_length",
        "many_symbols",
        "letterless_words",
        "mostly_capitals",
    ),
    advisory=(
        "duplicate_lines",
        "many_exclamations",
        "short_lines",
        "few_function_words",
    ),
    tolerated=1,
)


def write_ledger(docs: DataFrame, path: str) -> DataFrame:
    """Store and return `doc_id`, the measures, `failure_bits` and `evaluated_bits` of every row.

    A null or empty text measures 0 throughout and fails only `too_few_words`. Repeated rows and
    null ids get a row each. A value right at a limit passes.
    """
    bits = " | ".join(
        f"IF({fails}, {build_rule_mask([rule])}L, 0L)" for rule, fails in RULES.items()
    )
    ledger = compute_metrics(
        docs.select("doc_id", "text"), get_referenced_metrics(RULES.values())
    ).selectExpr(
        "*", f"{bits} AS failure_bits", f"{build_rule_mask(RULES)}L AS evaluated_bits"
    )
    return write_and_reload(ledger, path)


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """The ledger with `kept` and `policy_version`."""
    return ledger.selectExpr(
        "*", f"{policy.keeps()} AS kept", f"{policy.version} AS policy_version"
    )


def compute_ablations(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Per rule: who fails it, and what the policy would keep besides if it were dropped.

    `always_with` and `ever_with` are the bits of the other rules that all, and that any, of those
    documents fail; they are null if there are none. An empty ledger gives no rows.
    """
    rules = ", ".join(f"struct('{rule}', {build_rule_mask([rule])}L)" for rule in RULES)
    others = "(failure_bits & ~bit)"
    regained = f"{policy.keeps(others)} AND NOT {policy.keeps()}"
    return (
        _patterns(ledger)
        .selectExpr("*", f"inline(array({rules})) AS (rule, bit)")
        .selectExpr("*", "failure_bits & bit != 0 AS fails")
        .groupBy("rule")
        .agg(
            *exprs(
                "sum(IF(fails, documents, 0)) AS documents_failing",
                f"sum(IF({regained}, documents, 0)) AS documents_regained",
                f"sum(IF({regained}, words, 0)) AS words_regained",
                f"bit_and({others}) FILTER (WHERE fails) AS always_with",
                f"bit_or({others}) FILTER (WHERE fails) AS ever_with",
            )
        )
    )


def compare_policies(ledger: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Documents and words by their verdicts under two policies."""
    verdicts = exprs(f"{old.keeps()} AS kept_before", f"{new.keeps()} AS kept_after")
    totals = exprs("sum(documents) AS documents", "sum(words) AS words")
    return _patterns(ledger).groupBy(*verdicts).agg(*totals)


def _patterns(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("failure_bits", "evaluated_bits").agg(
        *exprs("count(*) AS documents", "sum(n_words) AS words")
    )
