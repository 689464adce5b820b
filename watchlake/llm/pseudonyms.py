"""Replace PII with keyed, format-preserving pseudonyms.

Card, bank account, phone and social security numbers, IP addresses and dates are replaced only if
they are valid; email addresses and credentials are matched by pattern. For a given key the mapping
is deterministic and one-to-one, so values stay linkable across documents and runs without a lookup
table or a shuffle. Anyone with the key can reverse it: this is not anonymisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from watchlake.llm.feistel import Permutation
from watchlake.llm.personal_data import find_replacements
from watchlake.llm.workers import make_text_udf

_SPANS_SCHEMA = (
    "array<struct<start: int, length: int, replacement: string, kind: string>>"
)


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Return `doc_id`, the pseudonymised `text` and the replaced `spans` for each input row.

    Each span has a `start` and `length` in code points, valid for both the original and new text,
    plus the `replacement` and its `kind`. Null and empty texts are unchanged and have no spans.
    Duplicate rows and rows with null ids are treated like any other row.
    """
    return _replace_pii(docs, Permutation(key))


def depseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse `pseudonymise` using the same key, returning the same columns."""
    return _replace_pii(docs, Permutation(key, reverse=True))


def build_pseudonym_edits(spark: SparkSession, key: bytes) -> Column:
    """Return only the `spans` for the `text` column, for jobs that apply the edits themselves."""
    cipher = Permutation(key)
    spans_udf = make_text_udf(
        spark,
        _SPANS_SCHEMA,
        lambda texts: [
            find_replacements(text or "", cipher) for text in texts.to_pylist()
        ],
    )
    return spans_udf("text")


def _replace_pii(docs: DataFrame, cipher: Permutation) -> DataFrame:
    replace_udf = make_text_udf(
        docs.sparkSession,
        f"struct<text: string, spans: {_SPANS_SCHEMA}>",
        lambda texts: [
            _rewrite_if_changed(text or "", cipher) for text in texts.to_pylist()
        ],
    )
    return docs.select("doc_id", "text", replace_udf("text").alias("new")).selectExpr(
        "doc_id", "coalesce(new.text, text) AS text", "new.spans"
    )


def _rewrite_if_changed(
    text: str, cipher: Permutation
) -> tuple[str | None, list[tuple]]:
    """Return the rewritten text, or None if it contains no PII, and the replaced spans.

    Most texts are unchanged, and returning None avoids serialising them back to the JVM.
    """
    spans = find_replacements(text, cipher)
    parts, last_end = [], 0
    for start, length, replacement, _ in spans:
        parts += text[last_end:start], replacement
        last_end = start + length
    return "".join([*parts, text[last_end:]]) if spans else None, spans
