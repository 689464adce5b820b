"""Sample a corpus to meet target token shares by source, language and topic simultaneously.

Spark aggregates token counts per cell (a combination of the three labels). Iterative proportional
fitting (Deming and Stephan, 1940) then finds one factor per label. A cell's sampling probability is
the product of its factors, capped at 1. Targets list a finite set of labels and group the rest of
each dimension into one bucket, which bounds the size of the cell table for any corpus.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.llm.tables import packed, deterministic_uniform, unpack_rows
from watchlake.llm.token_counts import TokenCounter, token_count
from watchlake.llm.words import NON_ALPHANUMERIC, TokenizedTexts
from watchlake.llm.workers import make_text_udf
from watchlake.operators.frames import exprs
from watchlake.scratch import materialize, temporary_scratch

DIMENSIONS = ("source", "lang", "topic")
TOKEN_SHARE = 0.6
MAX_CELLS = 1_000_000

NUM_KEYWORD_TOPICS = 8
_KEYWORD_BYTES = 7
_MOST_SWEEPS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class Target:
    """Relative token weights for a dimension's labels. Unlisted and null labels share `rest`."""

    weights: Mapping[str, float]
    rest: float = 0.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in (*self.weights.values(), self.rest)
        ):
            raise ValueError("Weights must be finite and not negative")


@dataclass(frozen=True)
class Mixture:
    """Fitted cell probabilities. `miss` is the worst dimension's error as a share of the sample."""

    targets: Mapping[str, Target]
    cells: pa.Table
    miss: float


def profile_documents(
    docs: DataFrame, counter: TokenCounter, seed: int = 0
) -> DataFrame:
    """Add `n_tokens`, `draw` and, if missing, `topic` to a DataFrame with `doc_id` and `text`.

    The inferred topic is a fallback for unlabeled corpora. It hashes the text's keyword (its most
    frequent word of at least seven bytes, with ties broken by hash) into one of eight buckets. Null
    or empty text has no tokens, and text with no keyword gets a null topic.
    """
    fallback_topic = make_text_udf(docs.sparkSession, "string", _infer_keyword_topics)(
        "text"
    ).alias("topic")
    return docs.select(
        "*",
        token_count(docs.sparkSession, counter).alias("n_tokens"),
        *([] if "topic" in docs.columns else [fallback_topic]),
        deterministic_uniform(F.lit(seed), "doc_id", "text").alias("draw"),
    )


def compute_tempered_targets(
    profile: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    exponent: float = 0.7,
    named_labels: int = 250,
) -> dict[str, Target]:
    """Build targets that upweight rare labels by raising token counts to the power of `exponent`.

    The top `named_labels` labels per dimension get individual weights; the remaining weights are
    summed into `rest`.
    """
    targets = {}
    for dimension in dimensions:
        weights = profile.groupBy(F.col(dimension).cast("string").alias("label")).agg(
            *exprs(f"pow(sum(greatest(n_tokens, 0)), {exponent}) AS weight")
        )
        top_labels = (
            weights.dropna().orderBy(F.desc("weight"), "label").limit(named_labels)
        )
        top_weights = dict(top_labels.collect())
        other_labels = weights.filter(
            F.isnull("label") | ~F.col("label").isin(*top_weights)
        )
        rest_weight = other_labels.selectExpr(
            "sum(CAST(weight AS DECIMAL(38, 9)))"
        ).first()[0]
        targets[dimension] = Target(top_weights, float(rest_weight or 0))
    return targets


def fit_mixture(
    profile: DataFrame, targets: Mapping[str, Target], token_share: float = TOKEN_SHARE
) -> Mixture:
    """Fit probabilities that sample `token_share` of total `n_tokens` in the target proportions.

    Sampling is without replacement. A label with too few tokens for its share is kept in full, and
    the shortfall is distributed proportionally across the others. If targets conflict, the first
    dimension takes precedence and a warning is issued. Null and negative token counts count as 0.
    """
    if not 0 < token_share <= 1:
        raise ValueError("token_share must be above 0 and at most 1")
    if math.prod(len(target.weights) + 1 for target in targets.values()) > MAX_CELLS:
        raise ValueError(f"The targets span more than {MAX_CELLS} cells")
    keys = [f"{dimension}_index" for dimension in targets]
    totals = (
        _add_label_indices(profile, targets)
        .groupBy(*keys)
        .agg(*exprs("sum(greatest(n_tokens, 0)) n"))
    )
    cells = totals.toArrow().sort_by([(key, "ascending") for key in keys])
    probabilities, max_error = rake(
        cells["n"].to_numpy().astype(float),
        [cells[key].to_numpy() for key in keys],
        [
            np.array([target.rest, *target.weights.values()], float)
            for target in targets.values()
        ],
        token_share,
    )
    if max_error > 0.01:
        warnings.warn(
            f"The targets can't all be met; they are missed by {max_error:.1%}",
            stacklevel=2,
        )
    return Mixture(
        targets,
        cells.select(keys).append_column("probability", [probabilities]),
        max_error,
    )


def flag_sampled_rows(profile: DataFrame, mixture: Mixture) -> DataFrame:
    """Add each row's sampling `probability` and a `kept` flag, true when `draw` is below it.

    Duplicate rows have the same `draw`, so they are kept or dropped together. A cell that was empty
    when the mixture was fitted has probability 0.
    """
    cells = F.broadcast(profile.sparkSession.createDataFrame(mixture.cells))
    return (
        _add_label_indices(profile, mixture.targets)
        .join(cells, cells.columns[:-1], "left")
        .select(
            *profile.columns, F.coalesce("probability", F.lit(0.0)).alias("probability")
        )
        .selectExpr("*", "draw < probability AS kept")
    )


def mix_documents(
    docs: DataFrame,
    counter: TokenCounter,
    targets: Mapping[str, Target] | None = None,
    token_share: float = TOKEN_SHARE,
    seed: int = 0,
    topic: str | None = None,
) -> DataFrame:
    """Sample documents to match `targets`, preserving all columns.

    `targets` defaults to the output of `compute_tempered_targets`. `topic` names a column of topic
    labels; if omitted, the fallback topic from `profile_documents` is used.

    Null labels go in their dimension's `rest` bucket. Null or empty text is sampled at its cell's
    probability, so it is dropped if any of its labels has no tokens at all.

    Texts are read twice, tokenized once and never shuffled.
    """
    label_columns = [
        "source",
        "lang",
        *([F.col(topic).alias("topic")] if topic else []),
    ]
    profile = profile_documents(
        packed(docs, "doc_id", "text", *label_columns), counter, seed
    )
    with temporary_scratch():
        totals = profile.groupBy(*DIMENSIONS).agg(*exprs("sum(n_tokens) AS n_tokens"))
        totals = materialize(totals, "token_totals")
        mixture = fit_mixture(
            totals, targets or compute_tempered_targets(totals), token_share
        )
    return unpack_rows(flag_sampled_rows(profile, mixture).filter("kept"))


def rake(
    tokens: np.ndarray,
    labels: list[np.ndarray],
    weights: list[np.ndarray],
    token_share: float,
) -> tuple[np.ndarray, float]:
    """Return cell probabilities and the residual error, given labels and weights per dimension."""
    is_eligible = np.all(
        [weight[label] > 0 for label, weight in zip(labels, weights)], axis=0
    )
    available_tokens = tokens * is_eligible
    budget = min(token_share * tokens.sum(), available_tokens.sum())
    factors = token_share * is_eligible
    if not budget:
        return factors, 0.0
    marginals = [
        (
            label,
            _allocate_budget(
                weight, np.bincount(label, available_tokens, len(weight)), budget
            ),
        )
        for label, weight in zip(labels, weights)
    ]

    def compute_expected_tokens(
        label: np.ndarray, target_tokens: np.ndarray
    ) -> np.ndarray:
        return np.bincount(
            label, available_tokens * np.minimum(factors, 1), len(target_tokens)
        )

    for _ in range(_MOST_SWEEPS):
        for label, target_tokens in reversed(marginals):
            expected_tokens = compute_expected_tokens(label, target_tokens)
            ratios = np.divide(
                target_tokens,
                expected_tokens,
                out=np.ones(len(target_tokens)),
                where=expected_tokens > 0,
            )
            factors = (
                np.clip(factors * ratios[label], _TOLERANCE**2, 1 / _TOLERANCE)
                * is_eligible
            )
        max_error = max(
            np.abs(compute_expected_tokens(*marginal) - marginal[1]).sum()
            for marginal in marginals
        ) / (2 * budget)
        if max_error < _TOLERANCE:
            break
    return np.minimum(factors, 1), float(max_error)


def _allocate_budget(
    weights: np.ndarray, available_tokens: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate the budget by weight, most constrained label first, capped at available tokens."""
    allocations = np.zeros(len(weights))
    nonempty_labels = np.flatnonzero(available_tokens)
    order = nonempty_labels[
        np.argsort(available_tokens[nonempty_labels] / weights[nonempty_labels])
    ]
    for label, remaining_weight in zip(order, np.cumsum(weights[order][::-1])[::-1]):
        allocations[label] = min(
            available_tokens[label], budget * weights[label] / remaining_weight
        )
        budget -= allocations[label]
    return allocations


def _add_label_indices(profile: DataFrame, targets: Mapping[str, Target]) -> DataFrame:
    """Add `<dimension>_index`: the label's 1-based position in the target, or 0 for `rest`."""
    for dimension, target in targets.items():
        labels = F.lit(list(target.weights)).cast("array<string>")
        position = F.array_position(labels, F.col(dimension).cast("string"))
        profile = profile.withColumn(
            f"{dimension}_index", F.coalesce(position, F.lit(0))
        )
    return profile


def _infer_keyword_topics(texts: pa.Array) -> list[str | None]:
    words = TokenizedTexts(texts, NON_ALPHANUMERIC)
    is_candidate = words.ends - words.starts >= _KEYWORD_BYTES
    text_word_keys = words.owners[is_candidate] << 32 | (
        words.hashes[is_candidate] >> 32
    ).view(np.int64)
    unique_keys, counts = np.unique(text_word_keys, return_counts=True)
    keywords = np.zeros(len(texts), np.int64)
    np.maximum.at(keywords, unique_keys >> 32, counts << 32 | unique_keys & 0xFFFFFFFF)
    return [
        f"keywords-{keyword % NUM_KEYWORD_TOPICS}" if keyword else None
        for keyword in keywords.tolist()
    ]
