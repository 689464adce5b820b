"""Lenient parsers for dirty strings: durations, percentages, flags and monetary amounts.

A parser is an ordered list of cases. It exposes both the typed value and the name of the matching
case, so that a fallback zero from invalid input can be distinguished from a real zero.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from watchlake.functions.text import folded, is_blank, is_one_of, matches
from watchlake.functions.times import parse_timestamp

# Strings that parse as true.
TRUTHY_STRINGS = ("true", "1", "t", "yes", "y")

_UNSIGNED = r"(?:\d+(?:\.\d*)?|\.\d+)"
_NUMBER = rf" *[+-]?{_UNSIGNED} *"
_FRACTION_PATTERN = r" *\+?0*(?:\.0*[1-9]\d*|1(?:\.0*)?) *"


class ParseCase(NamedTuple):
    """A rule that yields `value` when `condition` holds; None means an intentional null."""

    outcome: str
    condition: str
    value: str | None


@dataclass(frozen=True)
class ValueParser:
    """Applies the first matching case. Out-of-range values become null with outcome 'overflow'."""

    sql_type: str
    cases: tuple[ParseCase, ...]

    @property
    def value(self) -> str:
        return self._first_match([self._typed(case) for case in self.cases])

    @property
    def column(self) -> Column:
        """The parsed value as a Column, e.g. `df.select(percentage("share").column)`."""
        return F.expr(self.value)

    @property
    def outcome(self) -> str:
        return self._first_match([self._named(case) for case in self.cases])

    def _typed(self, case: ParseCase) -> str:
        return f"try_cast({case.value or 'NULL'} AS {self.sql_type})"

    def _named(self, case: ParseCase) -> str:
        if case.value is None:
            return f"'{case.outcome}'"
        return f"IF({self._typed(case)} IS NULL, 'overflow', '{case.outcome}')"

    def _first_match(self, results: list[str]) -> str:
        branches = (f"WHEN {c.condition} THEN {r}" for c, r in zip(self.cases, results))
        return f"CASE {' '.join(branches)} END"


def is_number(text: str) -> str:
    """Check for ASCII digits with an optional decimal point, sign and surrounding spaces."""
    return matches(text, _NUMBER)


def parse_integer(text: str) -> str:
    """Parse a string as a 32-bit integer, returning null if it is invalid."""
    is_integer = matches(text, r" *[+-]?\d+ *")
    return f"IF({is_integer}, try_cast({text} AS INT), NULL)"


def duration(text: str) -> ValueParser:
    """Parse a duration such as '83 min', '1:23:00', '4:10' or '83' into minutes."""
    digits = _strip_non_numeric(text)
    has_minutes_unit = f"contains(lower({text}), 'min')"
    is_clock = matches(text, f"{_NUMBER}:{_NUMBER}(?::{_NUMBER})?")
    # Fast path: nearly all [H:]M:S values have short integer fields, so plain arithmetic suffices.
    is_simple_clock = matches(text, r"\d{1,9}:\d{1,9}(?::\d{1,9})?")
    hours, minutes, seconds = (
        f"try_cast(substring_index(substring_index('0:' || {text}, ':', {index}), ':', 1) AS LONG)"
        for index in (-3, -2, -1)
    )
    return ValueParser(
        "DECIMAL(10, 2)",
        (
            ParseCase("blank", is_blank(text), "0"),
            ParseCase("no_digits", f"{has_minutes_unit} AND {digits} = ''", None),
            ParseCase("minutes", f"{has_minutes_unit} AND {is_number(digits)}", digits),
            ParseCase(
                "clock",
                is_simple_clock,
                f"({hours} * 3600 + {minutes} * 60 + {seconds}) / 60.0",
            ),
            ParseCase(
                "clock", is_clock, f"{_clock_to_twentieths_of_second(text)} / 1200.0"
            ),
            ParseCase("number", matches(f"trim({text})", _UNSIGNED), text),
            ParseCase("fallback", "true", "0"),
        ),
    )


def percentage(text: str) -> ValueParser:
    """Parse a percentage such as '87%', '87' or '0.87', treating values in (0, 1] as fractions."""
    number = f"replace({text}, '%', '')"
    return ValueParser(
        "DECIMAL(5, 2)",
        (
            ParseCase("blank", is_blank(text), "0"),
            ParseCase(
                "percent",
                matches(number, rf"(?!{_FRACTION_PATTERN}\z){_NUMBER}"),
                number,
            ),
            # The exponent scales by 100 before the cast, so input of any length is rounded once.
            ParseCase("fraction", is_number(number), f"trim({number}) || 'E2'"),
            ParseCase("fallback", "true", "0"),
        ),
    )


def flag(text: str) -> ValueParser:
    """Parse a boolean: true for `TRUTHY_STRINGS` and false for everything else; never null."""
    return ValueParser(
        "BOOLEAN",
        (
            ParseCase("blank", is_blank(text), "false"),
            ParseCase("true", is_one_of(folded(text), TRUTHY_STRINGS), "true"),
            ParseCase("other", "true", "false"),
        ),
    )


def amount(text: str) -> ValueParser:
    """Parse a monetary amount, stripping currency symbols as well as commas and minus signs."""
    digits = _strip_non_numeric(text)
    return ValueParser(
        "DECIMAL(10, 2)",
        (
            ParseCase("blank", is_blank(text), "0"),
            ParseCase("number", is_number(digits), digits),
            ParseCase("fallback", "true", "0"),
        ),
    )


def _clock_to_twentieths_of_second(text: str) -> str:
    """Convert an [H:]M:S string to twentieths of a second.

    Fields are summed digit by digit, so they are exact at any width. An odd result represents a
    duration strictly between two tenths of a second. That is precise enough, because the rounding
    boundaries for minutes fall on whole tenths of a second.
    """

    def sum_by_digit_position(digits: str) -> str:
        signed_digit = (
            "IF(contains(field, '-'), -1, 1) * coalesce(try_cast(digit AS INT), 0)"
        )
        return f"""reverse(aggregate(split({text}, ':'), array(0), (sums, field) ->
            zip_with(sums, split({digits}, ''), (n, digit) -> 60 * coalesce(n, 0) + {signed_digit})))"""

    integer_sums = sum_by_digit_position(
        r"reverse(regexp_extract(field, r'^[ +-]*(\d*)'))"
    )
    fraction_sums = sum_by_digit_position(r"regexp_extract(field, r'\.(\d*)')")
    # Safe to clamp: a total this large overflows the result type whatever digits follow.
    limit = 10**12
    return f"""(20 * aggregate({integer_sums}, 0L, (t, n) -> greatest(-{limit}, least({limit}, 10 * t + n)))
        + aggregate({fraction_sums}, 0L, (t, n) -> 2 * (n + floor(t / 20)) + IF(t % 20 = 0, 0, 1)))"""


def _strip_non_numeric(text: str) -> str:
    return f"regexp_replace({text}, '[^0-9.]', '')"


SQL_FUNCTIONS = {
    "parse_duration": duration("raw_text").value,
    "parse_percentage": percentage("raw_text").value,
    "parse_click_flag": flag("raw_text").value,
    "parse_amount": amount("raw_text").value,
    "parse_time": parse_timestamp("raw_text"),
}


def register_sql_functions(spark: SparkSession, *names: str) -> None:
    """Register the named parsers (default: all) for SQL use: `SELECT parse_amount('$4.99')`."""
    for name in names or SQL_FUNCTIONS:
        body = SQL_FUNCTIONS[name]
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(raw_text STRING) RETURN {body}"
        )
