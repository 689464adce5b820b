"""Document-level text metrics, as SQL expressions that need no shuffle or Python UDF.

Words are delimited by ASCII whitespace, and characters are counted as code points. Null text is
treated as empty, so all of its metrics are 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

_SPACE = r"\x20\x09-\x0D"
_CONCATENATED_WORDS = "array_join(words, '')"
_LINES = rf"filter(split(body, '\n'), line -> line RLIKE r'[^{_SPACE}]')"


def _let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` in `body`, evaluating it once even if a lambda reads it repeatedly."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _count_matching_words(pattern: str) -> str:
    return f"regexp_count(concat(' ', body), r'[{_SPACE}]{pattern}(?![^{_SPACE}])')"


def _map_ngrams(length: int, expr: str) -> str:
    """Map `expr` over word n-grams. It can reference the first `word` and its index `i`."""
    start_words = f"slice(words, 1, greatest(size(words) - {length - 1}, 0))"
    return f"transform({start_words}, (word, i) -> {expr})"


def _find_duplicate_items(items: str, key: str) -> str:
    """Select items with duplicate keys. `key` is a format template for their leading sort key."""
    current_key, prev_key, next_key = map(
        key.format, ("item", "get(sorted, j - 1)", "get(sorted, j + 1)")
    )
    duplicates = f"filter(sorted, (item, j) -> {current_key} = {prev_key} OR {current_key} = {next_key})"
    return _let("sorted", f"sort_array({items})", duplicates)


def _count_repeated_ngram_words() -> str:
    """Count words in repeated trigrams, narrowing candidates by hash before comparing text."""
    hashes = _map_ngrams(
        3, "shiftleft(xxhash64(word, words[i + 1], words[i + 2]), 32) | i"
    )
    candidate_starts = f"transform({_find_duplicate_items(hashes, 'shiftright({}, 32)')}, n -> int(n & 2147483647))"
    trigram = "concat_ws(' ', words[i], words[i + 1], words[i + 2])"
    candidates = f"transform({candidate_starts}, i -> named_struct('spelling', {trigram}, 'i', i))"
    repeated_positions = f"transform({_find_duplicate_items(candidates, '{}.spelling')}, w -> array(w.i, w.i + 1, w.i + 2))"
    return f"size(array_distinct(flatten({repeated_positions})))"


METRICS = {
    "n_words": "size(words)",
    "word_chars": f"length({_CONCATENATED_WORDS})",
    "n_symbols": "regexp_count(body, '[#*$%&|<>]')",
    # Non-blank lines, and how many of them duplicate an earlier line.
    "n_lines": f"size({_LINES})",
    "n_dup_lines": _let("lines", _LINES, "size(lines) - size(array_distinct(lines))"),
    # Words covered by a repeated trigram, including its first occurrence.
    "n_repeat_words": _count_repeated_ngram_words(),
    "n_distinct_words": "size(array_distinct(words))",
    "n_distinct_pairs": f"size(array_distinct({_map_ngrams(2, 'xxhash64(word, words[i + 1])')}))",
    # Words immediately followed by the same word.
    "n_stutters": "size(filter(words, (word, i) -> word = get(words, i + 1)))",
    "n_non_letters": rf"regexp_count(body, r'[^a-z{_SPACE}\p{{L}}\p{{M}}]')",
    "n_capitals": r"regexp_count(body, r'\p{Lu}')",
    "n_exclamations": "octet_length(body) - octet_length(replace(body, '!'))",
    "n_letterless_words": _count_matching_words(rf"[^{_SPACE}\p{{L}}]++"),
    # Words of up to three lowercase letters approximate articles and prepositions in most alphabets.
    "n_function_words": _count_matching_words(r"\p{Ll}{1,3}"),
}


def get_referenced_metrics(conditions: Iterable[str]) -> list[str]:
    """Return the names of the metrics referenced by the given SQL conditions."""
    identifiers = set(re.findall(r"\w+", " ".join(conditions)))
    return [name for name in METRICS if name in identifiers]


def compute_metrics(df: DataFrame, metric_names: Iterable[str]) -> DataFrame:
    """Replace the `text` column with the requested metrics, each computed once per row."""
    fields = ", ".join(f"'{name}', bigint({METRICS[name]})" for name in metric_names)
    words_expr = f"regexp_extract_all(body, r'[^{_SPACE}]+', 0)"
    metrics_expr = _let(
        "body",
        "coalesce(text, '')",
        _let("words", words_expr, f"named_struct({fields})"),
    )
    return df.selectExpr("*", f"inline(array({metrics_expr}))").drop("text")
