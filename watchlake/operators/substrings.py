"""Multi-pattern substring matching across many texts."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Each pattern is indexed by its prefix, using the longest of these lengths that fits.
_PREFIX_LENGTHS = (1, 2, 4, 8)


def find_substring_matches(patterns: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the `patterns` that occur in any row of `texts`. Each input has one string column.

    Comparing every pattern with every text is quadratic, so this uses three equi-joins:

    1. Join each text position to the pattern prefixes to get candidate match lengths. Patterns
       are deduplicated by prefix and length.
    2. Join back to the texts to extract the candidate substrings.
    3. Keep the patterns that equal a candidate.

    Step 1 shuffles a hash in place of each text. A collision only adds substrings of another real
    text, so the result is exact.
    """
    (pattern_col,), (text_col,) = patterns.columns, texts.columns
    lengths_sql = f"array{_PREFIX_LENGTHS}"
    prefix_length = (
        f"array_max(filter({lengths_sql}, width -> width <= length({pattern_col})))"
    )
    prefixes = patterns.selectExpr(
        f"left({pattern_col}, {prefix_length}) AS opening",
        f"length({pattern_col}) AS name_length",
    ).distinct()

    hashed_texts = texts.filter(f"{text_col} != ''").selectExpr(
        f"{text_col} AS text", f"xxhash64({text_col}) AS id"
    )
    ngrams = (
        hashed_texts.selectExpr("id", "text", "length(text) AS text_length")
        .selectExpr("*", "explode(sequence(1, text_length)) AS place")
        .selectExpr(
            "id",
            "place",
            "text_length - place + 1 AS room",
            f"substr(text, place, {_PREFIX_LENGTHS[-1]}) AS ahead",
        )
        .selectExpr("*", f"explode({lengths_sql}) AS width")
        .filter("width <= room")
        .selectExpr("id", "place", "room", "left(ahead, width) AS opening")
    )
    candidates = (
        ngrams.join(prefixes, "opening")
        .filter("name_length <= room")
        .join(hashed_texts, "id")
        .selectExpr(f"substr(text, place, name_length) AS {pattern_col}")
        .distinct()
    )
    return patterns.join(candidates, pattern_col, "left_semi")
