"""Exact token counts, updated incrementally after edits without re-encoding entire texts.

A byte-level BPE tokenizer first splits text into pre-tokens and never merges across them. Text can
therefore be segmented at guaranteed pre-token boundaries, and its token count is the sum of the
segment counts, stored in a segment tree. An edit re-encodes only overlapping or adjacent segments.
"""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlake.llm.segment_tree import SegmentTree
from watchlake.llm.workers import make_text_udf
from watchlake.operators.frames import exprs
from watchlake.operators.joins import skew_join

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
SEGMENT_CHARS = 256

# The byte-level BPE pre-tokenization pattern and the Unicode whitespace characters.
PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Pre-token boundaries that hold in any context: non-whitespace followed by whitespace, or a letter
# or digit followed by punctuation. The latter handles scripts written without spaces.
_SEGMENT_BOUNDARY_RE = re.compile(
    rf"[^{_WHITESPACE_CHARS}](?=[{_WHITESPACE_CHARS}])|[^\W_](?=[,.;:!?/、。，])"
)

# Detect whitespace pre-tokens long enough to overflow the stack in the encoder's regex engine.
_LONG_WHITESPACE_CHARS = 10_000
_LONG_WHITESPACE_RE = re.compile(
    rf"(?<![{_WHITESPACE_CHARS}])([{_WHITESPACE_CHARS}]{{{_LONG_WHITESPACE_CHARS},}})(?![^{_WHITESPACE_CHARS}])"
)

_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"
_REVISION_SCHEMA = f"struct<text: string, tree: {_TREE_SCHEMA}, n_applied: int, reencoded_chars: bigint>"

Edit = tuple[int, int, str]


class TokenCounter:
    """Count tokens using a BPE ranks file, by default the one in `$TOKENIZER_DIR`.

    The file is read on the driver and broadcast, so executors don't need access to it. Special
    tokens are encoded as ordinary text.
    """

    def __init__(
        self, vocabulary_path: str | None = None, segment_chars: int = SEGMENT_CHARS
    ):
        path = vocabulary_path or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY
        )
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        self._ranks = {b64decode(token): int(rank) for token, rank in lines}
        self._segment_chars = segment_chars

    @cached_property
    def _encoder(self) -> tiktoken.Encoding:
        return self._encoding(PRE_TOKENIZER_PATTERN)

    @cached_property
    def _unsplit_encoder(self) -> tiktoken.Encoding:
        return self._encoding(r"[\s\S]+")

    def _encoding(self, split_pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte_bpe",
            pat_str=split_pattern,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def count(self, text: str | None) -> int:
        parts = (
            _LONG_WHITESPACE_RE.split(text)
            if text and len(text) >= _LONG_WHITESPACE_CHARS
            else [text or ""]
        )
        whitespace_token_count = sum(
            len(self._unsplit_encoder.encode_ordinary(whitespace))
            for whitespace in parts[1::2]
        )
        return whitespace_token_count + sum(
            len(self._encoder.encode_ordinary(part)) for part in parts[::2]
        )

    def tree(self, text: str | None) -> SegmentTree:
        return SegmentTree.over(*self._measured(text or ""))

    def revise(
        self, text: str, tree: SegmentTree, edits: Sequence[Edit]
    ) -> tuple[str, int]:
        """Apply sorted, non-overlapping edits and update the tree in place.

        Return the edited text and the number of characters re-encoded.
        """
        reencoded_chars = 0
        for start, end, region_edits in reversed(
            _find_dirty_regions(tree, edits, len(text))
        ):
            region = _apply_region_edits(text, start, end, region_edits)
            first_leaf, last_leaf = (
                tree.locate(offset)[0] for offset in (start, max(start, end - 1))
            )
            tree.splice(first_leaf, last_leaf, *self._measured(region))
            reencoded_chars += len(region)
        return _apply_region_edits(text, 0, len(text), edits), reencoded_chars

    def _measured(self, text: str) -> tuple[list[int], list[int]]:
        segments = list(self._segments(text))
        return list(map(len, segments)), list(map(self.count, segments))

    def _segments(self, text: str) -> Iterator[str]:
        start = 0
        while start < len(text):
            boundary = _SEGMENT_BOUNDARY_RE.search(
                text, start + self._segment_chars - 1
            )
            end = boundary.end() if boundary else len(text)
            yield text[start:end]
            start = end


def token_count(spark: SparkSession, counter: TokenCounter) -> Column:
    """Count tokens in the `text` column without building a tree, for jobs that apply no edits."""
    broadcast_counter = spark.sparkContext.broadcast(counter)
    count_udf = make_text_udf(
        spark,
        "bigint",
        lambda texts: list(map(broadcast_counter.value.count, texts.to_pylist())),
    )
    return count_udf("text")


def count_tokens(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Return `doc_id`, `text`, `tree` and `n_tokens` for each input row.

    Persist this state to apply edits later. Null or empty text has 0 tokens. Duplicate rows and
    null IDs are counted like any other row.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)
    build_tree_udf = make_text_udf(
        docs.sparkSession,
        _TREE_SCHEMA,
        lambda texts: list(map(broadcast_counter.value.tree, texts.to_pylist())),
    )
    docs_with_trees = docs.select(
        "doc_id", "text", F.explode(F.array(build_tree_udf("text"))).alias("tree")
    )
    return docs_with_trees.selectExpr("*", "bigint(tree.tokens[1]) AS n_tokens")


def apply_edits(
    token_state: DataFrame, edits: Column, counter: TokenCounter
) -> DataFrame:
    """Update each row's state with `edits`, an array of `(start, length, replacement)` structs.

    Positions are zero-based code point offsets into the original text. Edits are processed in
    position order and rejected if they lack a position, are out of bounds or overlap an earlier
    edit. A null replacement deletes the span, and null text is treated as empty. The result has
    the state columns plus `n_tokens_before`, `n_applied`, `n_rejected` and `reencoded_chars`. Rows
    without edits send neither text nor tree to the Python workers.
    """
    broadcast_counter = token_state.sparkSession.sparkContext.broadcast(counter)

    def revise_batch(*columns: pa.Array) -> list[tuple | None]:
        rows = zip(*(column.to_pylist() for column in columns))
        return [
            _revision(broadcast_counter.value, *row) if row[-1] else None
            for row in rows
        ]

    revise_udf = make_text_udf(token_state.sparkSession, _REVISION_SCHEMA, revise_batch)
    udf_inputs = exprs(
        "IF(size(edits) > 0, text, NULL)", "IF(size(edits) > 0, tree, NULL)"
    )
    return (
        token_state.select(
            "doc_id", "text", "tree", F.explode(F.array(edits)).alias("edits")
        )
        .withColumn("new", revise_udf(*udf_inputs, "edits"))
        .selectExpr(
            "doc_id",
            "IF(new.n_applied > 0, new.text, text) AS text",
            "coalesce(new.tree, tree) AS tree",
            "bigint(coalesce(new.tree, tree).tokens[1]) AS n_tokens",
            "bigint(tree.tokens[1]) AS n_tokens_before",
            "coalesce(new.n_applied, 0) AS n_applied",
            "coalesce(size(edits) - new.n_applied, 0) AS n_rejected",
            "coalesce(new.reencoded_chars, 0) AS reencoded_chars",
        )
    )


def apply_edit_table(
    token_state: DataFrame, edits: DataFrame, counter: TokenCounter
) -> DataFrame:
    """Run `apply_edits` with a table of `doc_id`, `start`, `length` and `replacement`.

    Edits are deduplicated by document and start position, keeping the shortest and breaking ties
    by replacement, so at most one is collected per position. Edits for unknown documents are
    ignored.
    """
    edits_by_doc = (
        edits.groupBy("doc_id", "start")
        .agg(*exprs("min(struct(start, length, replacement)) AS edit"))
        .groupBy("doc_id")
        .agg(*exprs("collect_list(edit) AS delivered"))
    )
    joined = skew_join(
        token_state.select("doc_id", "text", "tree"), edits_by_doc, ["doc_id"], "left"
    )
    return apply_edits(joined, F.col("delivered"), counter)


def _revision(
    counter: TokenCounter, text: str | None, stored_tree: dict, raw_edits: list[dict]
) -> tuple:
    text = text or ""
    tree = SegmentTree(**stored_tree)
    candidate_edits = [
        (edit["start"], edit["start"] + edit["length"], edit["replacement"] or "")
        for edit in raw_edits
        if edit and None not in (edit["start"], edit["length"])
    ]
    valid_edits: list[Edit] = []
    for start, end, replacement in sorted(candidate_edits):
        if (valid_edits[-1][1] if valid_edits else 0) <= start <= end <= len(text):
            valid_edits.append((start, end, replacement))
    edited_text, reencoded_chars = counter.revise(text, tree, valid_edits)
    return edited_text, tree, len(valid_edits), reencoded_chars


def _find_dirty_regions(
    tree: SegmentTree, edits: Sequence[Edit], text_length: int
) -> list[tuple]:
    """Return the segment-aligned regions that need re-encoding, each with its edits.

    A region includes the character on either side of an edit, so its boundaries remain valid.
    """
    regions: list[tuple] = []
    for edit in edits:
        start = tree.locate(max(edit[0] - 1, 0))[1]
        last_leaf, last_leaf_start = tree.locate(min(edit[1], text_length - 1))
        region_edits = []
        if regions and start <= regions[-1][1]:
            start, _, region_edits = regions.pop()
        region_edits.append(edit)
        regions.append((start, last_leaf_start + tree.chars[last_leaf], region_edits))
    return regions


def _apply_region_edits(text: str, start: int, end: int, edits: Sequence[Edit]) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += text[start:edit_start], replacement
        start = edit_end
    return "".join([*parts, text[start:end]])
