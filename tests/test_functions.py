"""Tests for parsing dirty text, timestamps and ad metadata, and for exact ratio rounding."""

from __future__ import annotations

import itertools
import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest

from tests.support import evaluate_expressions, create_df
from watchlake.functions import ad_metadata, readings, times
from watchlake.functions.numbers import percent, rounded_ratio
from watchlake.functions.text import split_distinct, literal

DURATIONS = {
    None: ("blank", "0"),
    "  ": ("blank", "0"),
    "120 min": ("minutes", "120"),
    " 14.7MIN ": ("minutes", "14.7"),
    "1:20 min": ("minutes", "120"),
    "min": ("no_digits", None),
    "1.2.3 min": ("fallback", "0"),
    "2:00:00": ("clock", "120"),
    "3:45": ("clock", "3.75"),
    "4 : 30": ("clock", "4.5"),
    "-1:30": ("clock", "-0.5"),
    "0:0.3": ("clock", "0.01"),
    "0:-0.3": ("clock", "-0.01"),
    "0:0.299999999999": ("clock", "0"),
    "0:0.2" + "9" * 60: ("clock", "0"),
    "0:-0.2" + "9" * 60: ("clock", "0"),
    "1:-59.7" + "0" * 60 + "1": ("clock", "0"),
    "0." + "0" * 49 + "1:0.2" + "9" * 47 + "4": ("clock", "0.01"),
    "1000000000000000:-60000000000000000": ("clock", "0"),
    "1" + "0" * 60 + ":-6" + "0" * 61 + ":90": ("clock", "1.5"),
    "1.5:.5:+30.": ("clock", "91"),
    "99999999:59.69": ("clock", "99999999.99"),
    "99999999:59.7": ("overflow", None),
    "3:": ("fallback", "0"),
    "1:2:3:4": ("fallback", "0"),
    "90": ("number", "90"),
    "90\n": ("fallback", "0"),
    "\t90": ("fallback", "0"),
    "٩٠": ("fallback", "0"),
    ".": ("fallback", "0"),
    "-5": ("fallback", "0"),
    "1h 30m": ("fallback", "0"),
    "99999999.994": ("number", "99999999.99"),
    "99999999.995": ("overflow", None),
    "9" * 60 + ":00": ("overflow", None),
}
PERCENTAGES = {
    None: ("blank", "0"),
    " ": ("blank", "0"),
    "%": ("fallback", "0"),
    " 37.5 % ": ("percent", "37.5"),
    "8%5": ("percent", "85"),
    "0": ("percent", "0"),
    "-0.5": ("percent", "-0.5"),
    "150%": ("percent", "150"),
    "0.85": ("fraction", "85"),
    " +.5 ": ("fraction", "50"),
    "1%": ("fraction", "100"),
    "01.": ("fraction", "100"),
    "1." + "0" * 50 + "1": ("percent", "1"),
    "0.00004" + "9" * 50: ("fraction", "0"),
    "89.995%": ("percent", "90"),
    "62,5": ("fallback", "0"),
    "NaN": ("fallback", "0"),
    "1e1": ("fallback", "0"),
    "999.995": ("overflow", None),
    "-1000": ("overflow", None),
}
AMOUNTS = {
    None: ("blank", "0"),
    "$14.99": ("number", "14.99"),
    "-5.00": ("number", "5"),
    "1,234.56": ("number", "1234.56"),
    "13,49": ("number", "1349"),
    "1.234,56": ("number", "1.23"),
    "4.995": ("number", "5"),
    "0" * 50 + "7": ("number", "7"),
    "S/. 18.50": ("fallback", "0"),
    "USD": ("fallback", "0"),
    "100000000": ("overflow", None),
}
TIMESTAMPS = {
    "2024-05-28 11:59:56": ("local", "2024-05-28 11:59:56"),
    "  2024-05-28T11:59:56.5 ": ("local", "2024-05-28 11:59:56.5"),
    " 2024-02-29 ": ("date", "2024-02-29 00:00:00"),
    "0001-01-01": ("date", "0001-01-01 00:00:00"),
    "1582-10-10": ("date", "1582-10-10 00:00:00"),
    "2024-05-28T00:00:00Z": ("zoned", "2024-05-28 00:00:00"),
    "2024-05-28 00:00:00.123456+15:59 ": ("zoned", "2024-05-27 08:01:00.123456"),
    "2024-05-28 23:00:00-06:00": ("zoned", "2024-05-29 05:00:00"),
    None: ("missing", None),
}
INVALID_TIMESTAMPS = [
    "",
    "2024",
    "2024-5-8",
    "2023-02-29",
    "0000-01-01",
    "2024-05-28T",
    "2024-05-28Z",
    "2024-05-28 11:59",
    "2024-05-28 24:00:00",
    "2024-05-28 23:60:00",
    "2024-05-28 23:59:60",
    "2024-05-28 11:59:56.",
    "2024-05-28 11:59:56.1234567",
    "2024-05-28 11:59:56+16:00",
    "2024-05-28 11:59:56 UTC",
    "2024-05-28\n",
    "\t2024-05-28",
    "now",
]


@pytest.mark.parametrize(
    "read, cases",
    [
        (readings.duration, DURATIONS),
        (readings.percentage, PERCENTAGES),
        (readings.amount, AMOUNTS),
    ],
)
def test_numeric_parsers_apply_first_matching_rule(spark, read, cases):
    actual = evaluate_expressions(
        spark, list(cases), read("text").outcome, read("text").value
    )
    expected = {
        text: (outcome, value and Decimal(value))
        for text, (outcome, value) in cases.items()
    }
    assert dict(zip(cases, actual)) == expected


def test_percentage_matches_exact_arithmetic_on_short_strings(spark):
    def reference_percentage(text: str) -> Decimal | None:
        try:
            number = Fraction(Decimal(text.replace("%", "")))
        except ArithmeticError:
            return Decimal(0)
        value = round_half_away_from_zero(number * 100 if 0 < number <= 1 else number)
        return value if abs(value) < 1000 else None

    texts = ["".join(chars) for chars in itertools.product("015.-+% ", repeat=4)]
    actual = evaluate_expressions(spark, texts, readings.percentage("text").value)
    assert actual == [(reference_percentage(text),) for text in texts]


def test_flags_are_never_null(spark):
    truthy = ["true", " TRUE ", "1", "t", "Yes", "Y"]
    falsy = [None, "", "0", "sí", "2", "true\t"]
    actual = evaluate_expressions(spark, truthy + falsy, readings.flag("text").value)
    assert actual == [(True,)] * len(truthy) + [(False,)] * len(falsy)


def test_parse_integer_accepts_only_32_bit_integers(spark):
    texts = [" +2020 ", "-2147483648", "2147483648", "2020.0", "\t1", ""]
    actual = evaluate_expressions(spark, texts, readings.parse_integer("text"))
    assert actual == [(2020,), (-(2**31),), (None,), (None,), (None,), (None,)]


def test_parsers_are_available_as_sql_functions(spark):
    readings.register_sql_functions(spark)
    row = spark.sql(
        """SELECT parse_duration('4:15'), parse_percentage('0.5'), parse_click_flag('y'),
                  parse_amount('$4.99'), string(parse_time('2024-01-01T10:00:00+02:00'))"""
    ).first()
    assert row == (
        Decimal("4.25"),
        Decimal(50),
        True,
        Decimal("4.99"),
        "2024-01-01 08:00:00",
    )


def test_parsers_are_available_as_column_expressions(spark):
    df = create_df(spark, "share string", [("0.5",)])
    assert df.select(readings.percentage("share").column).first() == (Decimal(50),)


def test_timestamps_are_parsed_strictly(spark):
    cases = TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS, ("unreadable", None))
    ts_expr = times.parse_timestamp("text")
    actual = evaluate_expressions(
        spark,
        list(cases),
        times.classify_timestamp_format("text", ts_expr),
        f"string({ts_expr})",
    )
    assert dict(zip(cases, actual)) == cases


def test_local_date_and_wall_clock_time_ignore_utc_offset(spark):
    actual = evaluate_expressions(
        spark,
        [" 1970-01-01T00:00:01.5+09:00 "],
        f"string({times.written_date('text')})",
        times.to_wall_clock_micros("text", times.parse_timestamp("text")),
    )
    assert actual == [("1970-01-01", 1_500_000)]


def test_malformed_metadata_yields_null_advertiser(spark):
    # Synthetic, deliberately malformed JSON.
    malformed = [
        '{"advertiser": "x"',
        '{"advertiser": "x"} junk',
        '{"advertiser": "x"}} junk',
        '{"advertiser": "x"}, "ad_duration_sec": 15',
        '{"advertiser": "x", "ad_duration_sec": "15s"},"x":1',
        '{"advertiser": "x"},"complete":true}',
        '{"advertiser": "x"}]',
        "{'advertiser': 'x'}",
        '{"advertiser": "x", "n": NaN}',
        '[{"advertiser": "x"}]',
        "",
        None,
    ]
    assert evaluate_ad_metadata(spark, malformed) == [(None, False)] * len(malformed)


def test_duplicate_json_keys_are_accepted_and_use_last_value(spark):
    cases = {
        '{"advertiser": "A", "advertiser": "B"}': ("B", False),
        '{"advertiser": "A", "advertiser": null}': (None, False),
        '{"advertiser": "C", "ad_duration_sec": {"a": 1, "a": 2}}': ("C", True),
        '{"ad_duration_sec": {"a": 1, "a": 2}, "ad_duration_sec": 15}': (None, False),
    }
    assert evaluate_ad_metadata(spark, list(cases)) == list(cases.values())


def evaluate_ad_metadata(spark, texts: list[str | None]) -> list[tuple]:
    advertiser = ad_metadata.advertiser(ad_metadata.parse("text"))
    return evaluate_expressions(
        spark, texts, advertiser, ad_metadata.text_has_invalid_duration("text")
    )


def test_ad_duration_accepts_only_numbers_or_numeric_strings(spark):
    valid = {"15": 15, "15.0": 15, '" 15"': 15, "1.5e1": 15}
    valid |= {"-0.005": Decimal("-0.01"), "null": None}
    invalid = ['"15s"', '"1.5e1"', '""', '"null"', "true", "[15]", "100000000", "1e400"]
    texts = [f'{{"ad_duration_sec": {value}}}' for value in [*valid, *invalid]]
    texts += [
        '{"ad_duration_sec": 1, "ad_duration_sec": "x"}',
        '{"ad_duration_\\u0073ec": "x"}',
    ]
    actual = evaluate_expressions(
        spark,
        texts,
        ad_metadata.duration_seconds(ad_metadata.parse("text")),
        ad_metadata.text_has_invalid_duration("text"),
    )
    assert actual == [(value, False) for value in valid.values()] + [(None, True)] * (
        len(invalid) + 2
    )


def test_split_distinct_trims_deduplicates_and_drops_empty_items(spark):
    actual = evaluate_expressions(
        spark, [" a ,b,,a, ,\tb", "", None], split_distinct("text")
    )
    assert actual == [(["a", "b", "\tb"],), ([],), (None,)]


def test_literal_escapes_quotes_and_backslashes(spark):
    assert evaluate_expressions(spark, [""], literal("it's \\n")) == [("it's \\n",)]


def test_ratios_are_rounded_once_and_half_away_from_zero(spark):
    rng = random.Random(1)
    pairs = [
        (rng.randrange(-999, 999), rng.choice([2, 3, 60, 200])) for _ in range(300)
    ]
    pairs += [(10**12 - 1, 2 * 10**12), (10**12, 2 * 10**12), (10**20 + 1800, 3600)]
    rows = [(Decimal(hundredths).scaleb(-2), divisor) for hundredths, divisor in pairs]
    result_df = create_df(spark, "a decimal(28,2), b bigint", rows).selectExpr(
        rounded_ratio("a", "b")
    )
    assert [row[0] for row in result_df.collect()] == [
        round_half_away_from_zero(Fraction(a) / b) for a, b in rows
    ]


def test_ratio_and_percent_handle_zero_denominator(spark):
    actual = evaluate_expressions(
        spark, [""], rounded_ratio("1", "length(text)"), percent("0", "0")
    )
    assert actual == [(None, 0)]


def round_half_away_from_zero(number: Fraction) -> Decimal:
    hundredths = math.floor(abs(number) * 100 + Fraction(1, 2))
    return Decimal(hundredths if number >= 0 else -hundredths).scaleb(-2)
