"""JSON parsing that takes a text whole or not at all."""

from __future__ import annotations

_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'broken')"""


def parse(text: str, fields: str) -> str:
    """Parse one JSON object with the given fields (DDL), for `is_sound` and `field` to look at.

    The parser stops after the first value and would overlook junk behind it. So the text goes
    into an envelope whose last member is reached only if there is none. Junk that would pass for
    more members of that envelope breaks a second one, an array that must have one element.
    """
    envelope = f"""concat('{{"fields":', {text}, ',"complete":true}}')"""
    schema = f"fields STRUCT<{fields}>, complete BOOLEAN, broken STRING"
    is_one_value = f"json_array_length(concat('[', {text}, ']')) = 1"
    return f"from_json(IF({is_one_value}, {envelope}, NULL), '{schema}', {_OPTIONS})"


def is_valid(parsed: str) -> str:
    """True if the text was well-formed and its fields had the declared types; never null."""
    return f"({parsed}.complete IS TRUE AND {parsed}.broken IS NULL)"


def get_field(parsed: str, name: str) -> str:
    """A field of a sound text, else null."""
    return f"IF({is_valid(parsed)}, {parsed}.fields.{name}, NULL)"
