"""A weakly supervised quality classifier that needs no manual labels.

Labelling functions vote on every distinct text, and `weak_labels` turns the votes into posterior
labels. A logistic regression model is trained on hashed features of a bounded, labelled sample. It
then scores every document in one pass without a shuffle, even those on which all functions abstain.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlake.llm.tables import deterministic_uniform
from watchlake.llm.weak_labels import (
    LABELING_FUNCTIONS,
    LabelingFunction,
    LabelModel,
    fit_label_model,
    logistic,
    with_votes,
)
from watchlake.llm.words import TokenizedTexts, mix64, expand_counts
from watchlake.llm.workers import make_text_udf
from watchlake.scratch import materialize, temporary_scratch

# Maximum number of features per text regardless of length, which bounds the training set's size.
NUM_FEATURES = 2**12
MAX_TRAINING_TEXTS = 10_000
QUALITY_THRESHOLD = 0.5

# Features are divided by the word count plus this smoothing term, keeping short texts near the prior.
_DAMPING_WORDS = 10
_STEPS = 600
_BATCH_TEXTS = 64
_LEARNING_RATE = 4.0
_MOMENTUM = 0.9

# Byte classes for word shapes: lowercase, uppercase, digit, non-ASCII. Other bytes map to themselves.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
for _first, _last in (
    (ord("a"), ord("z")),
    (ord("A"), ord("Z")),
    (ord("0"), ord("9")),
    (128, 255),
):
    _BYTE_CLASSES[_first : _last + 1] = _first


@dataclass(frozen=True)
class QualityModel:
    """Estimated labelling function accuracies, and the linear classifier trained from them."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of being high quality, or 0 if it is null or has no words."""
        words = TokenizedTexts(texts, keep_case=True)
        weight_sums = np.bincount(
            words.owners, self.weights[_extract_features(words)].sum(axis=0), len(texts)
        )
        return logistic(self.bias + weight_sums / (words.counts + _DAMPING_WORDS)) * (
            words.counts > 0
        )


def train_quality_model(
    docs: DataFrame,
    labeling_functions: Mapping[str, LabelingFunction] = LABELING_FUNCTIONS,
    sample_texts: int = MAX_TRAINING_TEXTS,
) -> QualityModel:
    """Fit the label model on all texts, then train the classifier on at most `sample_texts` of them.

    Texts are deduplicated so that duplicates don't bias the model, and sampled by hash so that
    partitioning doesn't affect the sample. If there are no texts to train on, the model keeps every
    text that contains a word.
    """
    texts = docs.filter("text != ''").select(
        deterministic_uniform("text").alias("draw"), "text"
    )
    vote_counts = (
        with_votes(texts, labeling_functions)
        .distinct()
        .groupBy("votes")
        .count()
        .toArrow()
    )
    votes = _build_vote_matrix(vote_counts, len(labeling_functions))
    counts = vote_counts["count"].to_numpy()
    sort_order = np.lexsort(votes.T)
    label_model = fit_label_model(votes[sort_order], counts[sort_order])

    sample = _collect_training_sample(
        texts, labeling_functions, sample_texts, int(counts.sum())
    )
    targets = label_model.posterior(_build_vote_matrix(sample, len(labeling_functions)))
    bias = float(np.log(label_model.good_share / (1 - label_model.good_share)))
    model = QualityModel(label_model, _fit_weights(sample, targets, bias), bias)
    # Release the sample's memory, which Arrow would otherwise hold until the application exits.
    del sample
    pa.default_memory_pool().release_unused()
    return model


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id`, `quality_score` and `kept` for each row, including duplicates and null ids."""
    scored = docs.select(
        "doc_id", _score(docs.sparkSession, model).alias("quality_score")
    )
    return scored.selectExpr("*", f"quality_score >= {QUALITY_THRESHOLD} AS kept")


def filter_by_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that `score_documents` marks as `kept`, with all their columns."""
    return docs.filter(_score(docs.sparkSession, model) >= QUALITY_THRESHOLD)


def _score(spark: SparkSession, model: QualityModel) -> Column:
    return make_text_udf(spark, "double", model.scores)("text")


def _build_vote_matrix(table: pa.Table, num_labeling_functions: int) -> np.ndarray:
    return (
        table["votes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_labeling_functions)
    )


def _collect_training_sample(
    texts: DataFrame,
    labeling_functions: Mapping[str, LabelingFunction],
    sample_size: int,
    num_texts: int,
) -> pa.Table:
    """Collect votes and features for the texts with the lowest `draw`. Text stays on the executors."""
    features_udf = make_text_udf(
        texts.sparkSession,
        "struct<features: array<smallint>, shares: array<float>>",
        _build_feature_counts,
    )
    sampled = texts.filter(F.col("draw") < sample_size / max(num_texts, 1)).distinct()
    features_with_votes = with_votes(
        sampled.select("*", F.inline(F.array(features_udf("text")))), labeling_functions
    )
    with temporary_scratch():
        training_data = materialize(features_with_votes, "training")
        cutoff = (
            training_data.select("draw")
            .orderBy("draw")
            .limit(sample_size)
            .agg(F.max("draw"))
            .first()[0]
        )
        return training_data.filter(F.col("draw") <= cutoff).toArrow().sort_by("draw")


def _extract_features(words: TokenizedTexts) -> np.ndarray:
    """Return three hashed features per word: identity, shape and distance to its last occurrence."""
    text_bytes = np.frombuffer(words.data, np.uint8)
    shapes = np.minimum(words.ends - words.starts, 12).view(np.uint64) // 4 + 1
    for offsets in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        shapes = shapes << 8 | _BYTE_CLASSES[text_bytes[offsets]]

    # Pack the position into the low bits so each word sorts right after its previous occurrence.
    position_bits = len(words).bit_length()
    doc_word_hashes = (
        mix64(words.hashes + words.owners.view(np.uint64)) >> position_bits
    )
    sorted_keys = np.sort(
        doc_word_hashes << position_bits | np.arange(len(words), dtype=np.uint64)
    )
    positions = (sorted_keys & (2**position_bits - 1)).view(np.int64)
    distances = np.zeros(len(words))
    distances[positions[1:]] = np.diff(positions) * (
        np.diff(sorted_keys >> position_bits) == 0
    )
    recency = np.frexp(distances)[1].astype(np.uint64)

    hashes = np.stack([words.hashes, mix64(shapes), mix64(recency)])
    return (hashes & (NUM_FEATURES - 1)).view(np.int64)


def _build_feature_counts(texts: pa.Array) -> list[tuple]:
    words = TokenizedTexts(texts, keep_case=True)
    features = _extract_features(words)
    sparse_vectors = []
    for start, end in pairwise(words.bounds.tolist()):
        feature_ids, counts = np.unique(features[:, start:end], return_counts=True)
        frequencies = counts / (end - start + _DAMPING_WORDS)
        sparse_vectors.append(
            (feature_ids.astype(np.int16), frequencies.astype(np.float32))
        )
    return sparse_vectors


def _fit_weights(sample: pa.Table, targets: np.ndarray, bias: float) -> np.ndarray:
    """Fit weights by mini-batch gradient descent, minimising cross-entropy against soft targets."""
    feature_lists = sample["features"].combine_chunks()
    row_offsets = feature_lists.offsets.to_numpy()
    features = feature_lists.values.to_numpy()
    frequencies = sample["shares"].combine_chunks().values.to_numpy()
    weights = np.zeros(NUM_FEATURES)
    velocity = np.zeros(NUM_FEATURES)
    rng = np.random.default_rng(0)
    for _ in range(_STEPS if len(targets) else 0):
        batch = rng.integers(len(targets), size=_BATCH_TEXTS)
        rows, positions = expand_counts(row_offsets[batch + 1] - row_offsets[batch])
        indices = row_offsets[batch][rows] + positions
        batch_features = features[indices]
        batch_frequencies = frequencies[indices]
        logits = bias + np.bincount(
            rows, weights[batch_features] * batch_frequencies, _BATCH_TEXTS
        )
        errors = (logistic(logits) - targets[batch]) / _BATCH_TEXTS
        velocity = _MOMENTUM * velocity + np.bincount(
            batch_features, errors[rows] * batch_frequencies, NUM_FEATURES
        )
        weights -= _LEARNING_RATE * velocity
    return weights
