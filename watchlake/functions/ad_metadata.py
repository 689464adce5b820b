"""Extract the advertiser and ad duration from an impression's JSON metadata."""

from __future__ import annotations

from watchlake.functions import strict_json
from watchlake.functions.readings import is_number


def parse(metadata: str) -> str:
    """Parse the metadata for the functions below. Malformed JSON yields null fields."""
    return strict_json.parse(metadata, "advertiser STRING, ad_duration_sec VARIANT")


def advertiser(parsed: str) -> str:
    return strict_json.get_field(parsed, "advertiser")


def duration_seconds(parsed: str) -> str:
    """Return the ad duration if it is a JSON number or a numeric string, otherwise null."""
    value = strict_json.get_field(parsed, "ad_duration_sec")
    text = f"CAST({value} AS STRING)"
    is_numeric = f"schema_of_variant({value}) != 'STRING' OR {is_number(text)}"
    return f"IF({is_numeric}, try_cast({text} AS DECIMAL(10, 2)), NULL)"


def has_invalid_duration(parsed: str) -> str:
    """Check whether the duration is present but unparseable or out of range."""
    is_present = f"CAST({strict_json.get_field(parsed, 'ad_duration_sec')} AS STRING) IS NOT NULL"
    return f"({is_present} AND {duration_seconds(parsed)} IS NULL)"


def text_has_invalid_duration(metadata: str) -> str:
    """Apply `has_invalid_duration` to raw metadata, skipping JSON parsing for most rows.

    A row needs no parsing if every occurrence of the field name is followed by a small integer and
    there are no Unicode escapes that could encode the name differently.
    """
    unusual_value_pattern = r'"ad_duration_sec"(?!: ?\d{1,7}[,}])'
    needs_parsing = (
        rf"{metadata} RLIKE r'{unusual_value_pattern}' OR contains({metadata}, r'\u')"
    )
    is_invalid = (
        f"exists(array({parse(metadata)}), parsed -> {has_invalid_duration('parsed')})"
    )
    return f"IF({needs_parsing}, {is_invalid}, false)"
