"""Detect benchmark n-gram overlap in documents and filter out contaminated documents.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased. Benchmark items are split into 13-word n-grams; a shorter, non-empty item is a single
n-gram. A document word is a hit if it falls within an occurrence of any benchmark n-gram.

The benchmark is broadcast in size-limited blocks, so matching never shuffles the documents. Each
additional block costs one more scan, whose few matches are joined back to the main result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from watchlake.llm.tables import packed, unpack_rows
from watchlake.llm.words import NON_ALPHANUMERIC, TokenizedTexts, expand_counts
from watchlake.llm.workers import make_text_udf
from watchlake.llm.wu_manber import PatternTable
from watchlake.operators.frames import exprs, union_all
from watchlake.operators.joins import skew_join
from watchlake.scratch import materialize

_MATCH_SCHEMA = """struct<n_words: bigint, spans: array<struct<first_word: int, last_word: int>>,
    item_ids: array<string>>"""


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for contamination detection.

    A document is contaminated if it has hits and they cover at least `hit_percent` of its words.

    `block_chars` limits the benchmark text per broadcast and doesn't affect which documents are
    flagged. A block's lookup tables use about 15 bytes per character in each Python worker.
    """

    window_words: int = 13
    hit_percent: int = 5
    block_chars: int = 16_000_000


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return `doc_id`, `n_words`, `spans`, `item_ids`, `n_hit` and `contaminated` per input row.

    `spans` holds the matched word ranges (zero-based), and `item_ids` the ids of items with a
    matching n-gram, as sorted strings. Null or empty text has no words in either table. Duplicate
    `item_id` values are listed once; an item with a null id produces hits but isn't listed. An
    empty benchmark produces no hits. Duplicate documents and null ids get no special handling.
    """
    return _flag_contaminated_rows(docs.select("doc_id", "text"), benchmark, config)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows not flagged by `detect_contamination`, preserving all columns."""
    return unpack_rows(
        _flag_contaminated_rows(packed(docs, "text"), benchmark, config).filter(
            "NOT contaminated"
        )
    )


def _flag_contaminated_rows(
    df: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    match_columns = (
        _build_match_column(df.sparkSession, _NgramIndex(items, config.window_words))
        for items in _iter_benchmark_blocks(benchmark, config.block_chars)
    )
    matches = df.select("*", next(match_columns))
    digest = F.sha2("text", 256).alias("digest")
    extra_matches = [
        materialize(
            df.select(digest, match_column).filter("size(spans) > 0").distinct(), "hits"
        )
        for match_column in match_columns
    ]
    if extra_matches:
        matches = _merge_matches(matches.select("*", digest), union_all(extra_matches))
    hit_positions = (
        "flatten(transform(spans, span -> sequence(span.first_word, span.last_word)))"
    )
    return (
        matches.drop("text")
        .selectExpr("*", f"bigint(size(array_distinct({hit_positions}))) AS n_hit")
        .selectExpr(
            "*",
            f"n_hit > 0 AND 100 * n_hit >= {config.hit_percent} * n_words AS contaminated",
        )
    )


def _merge_matches(matches: DataFrame, extra_matches: DataFrame) -> DataFrame:
    """Merge in matches from subsequent blocks, each of which has at most one row per text."""
    extra_by_digest = extra_matches.groupBy("digest").agg(
        *exprs(
            "flatten(collect_list(spans)) AS more_spans",
            "flatten(collect_list(item_ids)) AS more_item_ids",
        )
    )
    merged_columns = {
        name: F.expr(f"sort_array(array_union({name}, coalesce(more_{name}, array())))")
        for name in ("spans", "item_ids")
    }
    return (
        skew_join(matches, extra_by_digest, ["digest"], "left")
        .withColumns(merged_columns)
        .drop(*extra_by_digest.columns)
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[Row]]:
    """Yield at least one block of items. Only a single-item block can exceed `block_chars`."""
    items = benchmark.filter("text != ''").selectExpr(
        "string(item_id) AS item_id", "text"
    )
    block, size = [], 0
    for item in items.toLocalIterator():
        if block and size + len(item.text) > block_chars:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item.text)
    yield block


def _build_match_column(spark: SparkSession, index: _NgramIndex) -> Column:
    broadcast_index = spark.sparkContext.broadcast(index)
    match_udf = make_text_udf(
        spark, _MATCH_SCHEMA, lambda texts: broadcast_index.value.find(texts)
    )
    return F.inline(F.array(match_udf("text")))


class _NgramIndex:
    """Benchmark n-gram index, with separate tables per length so short items don't slow others."""

    def __init__(self, items: Sequence[Row], window_words: int):
        self._item_ids = [item.item_id for item in items]
        words = TokenizedTexts(
            pa.array([item.text for item in items], pa.string()), NON_ALPHANUMERIC
        )
        lengths = np.minimum(words.counts, window_words)
        self._patterns = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices, offsets = expand_counts(
                np.where(lengths == length, words.counts - length + 1, 0)
            )
            self._patterns.append(
                PatternTable(words, words.bounds[item_indices] + offsets, length)
            )

    def find(self, texts: pa.Array) -> list[tuple]:
        words = TokenizedTexts(texts, NON_ALPHANUMERIC)
        hit_mask = np.zeros(len(words), bool)
        items_by_text: dict[int, set[int]] = {}
        for table in self._patterns:
            match_starts, pattern_ids = table.search(words)
            hit_mask[match_starts[:, None] + np.arange(table.length)] = True
            text_indices, split_points = np.unique(
                words.owners[match_starts], return_index=True
            )
            for text_idx, text_pattern_ids in zip(
                text_indices.tolist(), np.split(pattern_ids, split_points[1:])
            ):
                items_by_text.setdefault(text_idx, set()).update(
                    table.holders(text_pattern_ids).tolist()
                )

        results = [(count, [], []) for count in words.counts.tolist()]
        for text_idx, item_indices in items_by_text.items():
            text_mask = hit_mask[words.bounds[text_idx] : words.bounds[text_idx + 1]]
            span_bounds = np.flatnonzero(
                np.diff(text_mask, prepend=False, append=False)
            )
            spans = list(
                zip(span_bounds[::2].tolist(), (span_bounds[1::2] - 1).tolist())
            )
            results[text_idx] = (
                len(text_mask),
                spans,
                sorted({self._item_ids[i] for i in item_indices} - {None}),
            )
        return results
