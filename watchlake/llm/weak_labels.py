"""Weak supervision: soft quality labels from heuristic labeling functions of unknown accuracy.

Expectation-maximization (EM) estimates the accuracies from agreement between the functions, as in
Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the EM Algorithm"
(1979). Spark counts the texts per vote pattern. EM needs only those counts, of which there are at
most 3 ** n for n labeling functions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from watchlake.llm.measures import compute_metrics, get_referenced_metrics

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_LABELING_FUNCTIONS = 12

# Priors and their weight as a pseudo-count of texts. A labeling function accepts nearly all good
# texts but flags only some bad ones, because it targets a single kind of quality problem.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.4
_PRIOR_TEXTS = 10


@dataclass(frozen=True)
class LabelingFunction:
    """A heuristic that votes `BAD` if the SQL condition `bad_if` is true and `GOOD` otherwise.

    It abstains on texts with fewer than `least_words` words.
    """

    bad_if: str
    least_words: int


LABELING_FUNCTIONS = {
    "symbols": LabelingFunction("n_symbols > 0.1 * n_words", 5),
    "few_letters": LabelingFunction("n_non_letters > 0.12 * word_chars", 20),
    "letterless_words": LabelingFunction("n_letterless_words > 0.2 * n_words", 10),
    "capitals": LabelingFunction("n_capitals > 0.3 * word_chars", 5),
    "exclamations": LabelingFunction("n_exclamations > 0.2 * n_words", 5),
    "few_function_words": LabelingFunction("n_function_words < 0.08 * n_words", 20),
    "stutter": LabelingFunction("n_stutters > 0.2 * n_words", 10),
    "small_vocabulary": LabelingFunction("n_distinct_words < pow(n_words, 0.75)", 20),
    "repeated_pairs": LabelingFunction("n_distinct_pairs < 0.55 * n_words", 10),
}


def with_votes(
    df: DataFrame, labeling_functions: Mapping[str, LabelingFunction]
) -> DataFrame:
    """Replace the `text` column with `votes`, an array of one vote per labeling function."""
    if not 0 < len(labeling_functions) <= MAX_LABELING_FUNCTIONS:
        raise ValueError(f"There must be 1 to {MAX_LABELING_FUNCTIONS} labellers")
    vote_exprs = [
        f"IF(n_words < {lf.least_words}, {ABSTAIN}Y, IF({lf.bad_if}, {BAD}Y, {GOOD}Y))"
        for lf in labeling_functions.values()
    ]
    metrics = get_referenced_metrics(vote_exprs)
    votes_df = compute_metrics(df, metrics).selectExpr(
        "*", f"array({', '.join(vote_exprs)}) AS votes"
    )
    return votes_df.drop(*metrics)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts and each labeling function's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good per row of votes, ignoring abstentions."""
        log_odds = (
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD)
            @ np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
            + (votes == BAD)
            @ np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        )
        return logistic(log_odds)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_iter: int = 200
) -> LabelModel:
    """Fit a label model with EM, where `counts` is the number of texts for each row of `votes`.

    Texts with at least two `BAD` votes are initialized as bad, which prevents label switching.
    """
    p_good = ((votes == BAD).sum(axis=1) < min(2, votes.shape[1])).astype(float)
    for _ in range(max_iter):
        model = LabelModel(
            _smoothed_ratio(counts @ p_good, counts.sum(), _PRIOR_GOOD_SHARE),
            _estimate_accuracies(votes, counts * p_good, GOOD, _PRIOR_ON_GOOD),
            _estimate_accuracies(votes, counts * (1 - p_good), BAD, _PRIOR_ON_BAD),
        )
        prev_p_good = p_good
        p_good = model.posterior(votes)
        if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-9):
            break
    return model


def _estimate_accuracies(
    votes: np.ndarray, weights: np.ndarray, label: int, prior: float
) -> np.ndarray:
    return _smoothed_ratio(
        weights @ (votes == label), weights @ (votes != ABSTAIN), prior
    )


def _smoothed_ratio(numerator, denominator, prior: float):
    return (numerator + _PRIOR_TEXTS * prior) / (denominator + _PRIOR_TEXTS)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
