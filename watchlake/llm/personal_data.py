"""Detection, validation and format-preserving pseudonymisation for each type of PII.

A pseudonym has the same length and separators as the original value and passes the same validation.
Separators, date field order and the case of an address don't affect which pseudonym a value gets.
The exception is a date format that only some dates fit, like '3/5/1984', '31/12/1999' or 'March 5,
1984'. It is permuted among those dates, so it is consistent only with formats that fit the same set.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date
from ipaddress import IPv6Address
from itertools import batched, starmap
from string import ascii_lowercase, ascii_uppercase, digits

from watchlake.llm.feistel import Permutation

_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SOCIAL_SECURITY_PARTS = (
    [*range(1, 666), *range(667, 900)],
    range(1, 100),
    range(1, 10000),
)

# Full and abbreviated English month names.
_MONTHS = (
    """January February March April May June July August September October November
    December""".split()
)
_SHORT_MONTHS = [name[:3] for name in _MONTHS]

# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}

# Longer values are permuted in blocks of this many characters to keep the running time linear.
_BLOCK_CHARS = 256


def _permute_values(
    values: Sequence, domains: Sequence, cipher: Permutation, tweak: str
) -> list:
    """Permute values as one mixed-radix number; raise `ValueError` if one is outside its domain."""
    rank = 0
    for value, domain in zip(values, domains, strict=True):
        rank = rank * len(domain) + domain.index(value)
    rank = cipher(rank, math.prod(map(len, domains)), tweak)
    permuted = []
    for domain in reversed(domains):
        rank, index = divmod(rank, len(domain))
        permuted.append(domain[index])
    return permuted[::-1]


def _permute_chars(
    text: str, alphabets: Sequence[str], cipher: Permutation, tweak: str
) -> str:
    """Permute each character within its alphabet, leaving characters in no alphabet unchanged."""
    alphabet_by_char = {char: alphabet for alphabet in alphabets for char in alphabet}
    permuted = [
        char
        for block in batched(filter(alphabet_by_char.get, text), _BLOCK_CHARS)
        for char in _permute_values(
            block, [alphabet_by_char[old] for old in block], cipher, tweak
        )
    ]
    return _substitute_chars(text, permuted, "".join(alphabets))


def _substitute_chars(
    text: str, replacements: Iterable[str], alphabet: str = digits
) -> str:
    replacement_iter = iter(replacements)
    return "".join(
        next(replacement_iter) if char in alphabet else char for char in text
    )


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _match_case(text: str, pseudonym: str) -> str:
    return "".join(
        new.upper() if old.isupper() else new for old, new in zip(text, pseudonym)
    )


def _require(is_valid: bool) -> None:
    if not is_valid:
        raise ValueError("not a valid value")


def compute_luhn_check_digit(payload: str) -> str:
    """Return the Luhn check digit that completes a card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in payload[::-2])
    return str(-(sum(doubled) + sum(map(int, payload[-2::-2]))) % 10)


def compute_iban_check_digits(country: str, account: str) -> str:
    """Return the two mod-97 check digits of an IBAN."""
    number = "".join(
        str(int(char, 36)) for char in f"{account}{country}00" if char != " "
    )
    return f"{98 - int(number) % 97:02d}"


def _pseudonymise_card(text: str, cipher: Permutation) -> str:
    """Pseudonymise a card number, preserving the first digit, which identifies the network."""
    number = _extract_digits(text)
    _require(compute_luhn_check_digit(number[:-1]) == number[-1])
    payload = number[0] + _permute_chars(number[1:-1], [digits], cipher, "card")
    return _substitute_chars(text, payload + compute_luhn_check_digit(payload))


def _pseudonymise_iban(text: str, cipher: Permutation) -> str:
    country, account = text[:2], text[4:]
    _require(compute_iban_check_digits(country, account) == text[2:4])
    account = _permute_chars(account, [digits, ascii_uppercase], cipher, "iban")
    return country + compute_iban_check_digits(country, account) + account


def _pseudonymise_phone(text: str, cipher: Permutation) -> str:
    """Pseudonymise a phone number, preserving the first digit of its country code.

    Valid North American area codes remain valid. A number with an invalid area code is rejected,
    unless a leading +1 identifies it as a mistyped phone number.
    """
    number = _extract_digits(text)
    if text[0] == "+" and number[0] != "1":
        return _substitute_chars(
            text, number[0] + _permute_chars(number[1:], [digits], cipher, "phone")
        )
    first_digit_domain = "01" if text[0] == "+" and number[-10] in "01" else digits[2:]
    national_number = _permute_values(
        number[-10:], [first_digit_domain, *[digits] * 9], cipher, "phone"
    )
    return _substitute_chars(text, [*number[:-10], *national_number])


def _pseudonymise_ssn(text: str, cipher: Permutation) -> str:
    parts = [int(part) for part in text.split("-")]
    return "{:03d}-{:02d}-{:04d}".format(
        *_permute_values(parts, _SOCIAL_SECURITY_PARTS, cipher, "ssn")
    )


def _pseudonymise_ipv4(text: str, cipher: Permutation) -> str:
    octets = text.split(".")
    domains = [_OCTETS_BY_WIDTH[len(octet)] for octet in octets]
    return ".".join(
        map(str, _permute_values(list(map(int, octets)), domains, cipher, "ip"))
    )


def _pseudonymise_ipv6(text: str, cipher: Permutation) -> str:
    """Pseudonymise an IPv6 address, preserving its first group.

    Zeros are also preserved, since the same address can be written with or without them.
    """
    IPv6Address(text)
    permuted = _permute_chars(
        text[4:].lower(), [digits[1:], ascii_lowercase[:6]], cipher, "ipv6"
    )
    return _match_case(text, text[:4] + permuted)


def _pseudonymise_numeric_date(text: str, cipher: Permutation) -> str:
    """Pseudonymise a numeric date, preserving its format.

    Unless the year comes first, dates with dots or hyphens are parsed day first, and dates with
    slashes month first where possible. A date with slashes that can only be day first is permuted
    among such dates.
    """
    separator = text.lstrip(digits)[0]
    parts = text.split(separator)
    is_month_first = separator == "/" and int(parts[0]) <= 12
    field_order = "Ymd" if len(parts[0]) == 4 else "mdY" if is_month_first else "dmY"
    raw_fields = dict(zip(field_order, parts, strict=True))
    for candidate in _iter_permuted_dates(
        date(*(int(raw_fields[field]) for field in "Ymd")), cipher
    ):
        fields = {"Y": candidate.year, "m": candidate.month, "d": candidate.day}
        pseudonym = separator.join(
            str(fields[field]).zfill(len(raw_fields[field])) for field in field_order
        )
        if len(pseudonym) == len(text) and (
            candidate.day > 12 or (field_order, separator) != ("dmY", "/")
        ):
            return pseudonym


def _pseudonymise_textual_date(text: str, cipher: Permutation) -> str:
    """Pseudonymise a date with a month name, preserving the name's length and the day's width.

    Any ordinal suffix, such as 'st' or 'th', is updated to match the new day.
    """
    month_name = re.search("[A-Z][a-z]+", text)[0]
    day_digits, suffix = re.search(r"(\d+)([a-z]*)", text).groups()
    month_names = _SHORT_MONTHS if month_name in _SHORT_MONTHS else _MONTHS
    _require(suffix in ("", _get_ordinal_suffix(int(day_digits))))
    for candidate in _iter_permuted_dates(
        date(int(text[-4:]), month_names.index(month_name) + 1, int(day_digits)), cipher
    ):
        new_month_name = month_names[candidate.month - 1]
        new_day_digits = str(candidate.day).zfill(len(day_digits))
        if (len(new_month_name), len(new_day_digits)) == (
            len(month_name),
            len(day_digits),
        ):
            new_day = new_day_digits + (suffix and _get_ordinal_suffix(candidate.day))
            return f"{text[:-4].replace(month_name, new_month_name).replace(day_digits + suffix, new_day)}{candidate.year}"


def _get_ordinal_suffix(day: int) -> str:
    return "th" if 11 <= day <= 13 else {1: "st", 2: "nd", 3: "rd"}.get(day % 10, "th")


def _iter_permuted_dates(day: date, cipher: Permutation) -> Iterator[date]:
    """Yield dates indefinitely by repeatedly applying the permutation, for cycle walking."""
    while True:
        day = date.fromordinal(
            *_permute_values([day.toordinal()], [_DATE_ORDINALS], cipher, "date")
        )
        yield day


def _pseudonymise_email(text: str, cipher: Permutation) -> str:
    """Pseudonymise an email address, mapping hosts consistently and keeping the top-level domain."""
    mailbox, host = text.lower().split("@")
    domain, tld = host.rsplit(".", 1)
    new_domain = _permute_chars(domain, [digits, ascii_lowercase], cipher, "host")
    tweak = f"mailbox at {new_domain if cipher.reverse else domain}"
    pseudonym = f"{_permute_chars(mailbox, [digits, ascii_lowercase], cipher, tweak)}@{new_domain}.{tld}"
    return _match_case(text, pseudonym)


def _pseudonymise_secret(text: str, cipher: Permutation) -> str:
    """Pseudonymise a secret. The letters A-F map to each other, so hexadecimal stays valid."""
    letter_alphabets = [
        part
        for alphabet in (ascii_lowercase, ascii_uppercase)
        for part in (alphabet[:6], alphabet[6:])
    ]
    return _permute_chars(text, [digits, *letter_alphabets], cipher, "secret")


def _build_number_pattern(pattern: str) -> str:
    """Wrap a number pattern so that it doesn't match inside a longer word, decimal or code."""
    return rf"(?<!\w)(?<!\d[./-])({pattern})(?!\w|[./-]\d)"


def _build_grouped_iban_pattern(length: int, countries: str) -> str:
    """Build a pattern for IBANs of the given length, written in groups of four.

    In this format, only the country code determines where the IBAN ends and the next word begins.
    """
    groups = "".join(
        rf" [A-Z\d]{{{len(group)}}}" for group in batched(range(4, length), 4)
    )
    return rf"(?:{'|'.join(countries.split())})\d\d{groups}"


_GROUPED_IBAN = "|".join(starmap(_build_grouped_iban_pattern, _IBAN_COUNTRIES.items()))
_MONTH = rf"(?:{'|'.join(_MONTHS + _SHORT_MONTHS)})\.?"
_DAY = r"\d\d?(?:st|nd|rd|th)?"

# PII type -> (pattern whose only group captures the value, pseudonymiser), in order of precedence.
PII_TYPES: dict[str, tuple[str, Callable[[str, Permutation], str]]] = {
    "secret": (
        r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?(?:= ?["']?|: ?["'])"""
        r"""([^\s"']{6,})""",
        _pseudonymise_secret,
    ),
    "access_key": (
        r"\b(?:AKIA|ASIA|gh[opsu]_|sk-|xox[abp]-)([\w-]{16,})",
        _pseudonymise_secret,
    ),
    "email": (
        r"(?<![\w.%+-])([\w.%+-]++@(?:[A-Za-z\d-]++\.)+[A-Za-z]{2,})",
        _pseudonymise_email,
    ),
    "iban": (
        rf"\b(?=[A-Z]{{2}}\d)({_GROUPED_IBAN}"
        r"|[A-Z]{2}\d\d(?:[A-Z\d]{11,30}| [A-Z\d]{4}(?: \d{4}){1,6}(?: \d{1,3})?))\b",
        _pseudonymise_iban,
    ),
    "ipv6_address": (
        r"(?i)\b((?:[23][\da-f]|f[cde])[\da-f]{2}(?:::?[\da-f]{1,4}){2,7}+)(?!\w|\.\d)",
        _pseudonymise_ipv6,
    ),
    "written_date": (
        rf"\b(?=[A-S\d])((?:{_DAY}[ -]{_MONTH}|{_MONTH} {_DAY}),?[ -]\d{{4}})(?!\w|[./-]\d)",
        _pseudonymise_textual_date,
    ),
    "phone": (
        _build_number_pattern(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
            r"|\+1 ?\(?\d{3}\)? ?\d{3} ?\d{4}|\+[2-9](?:[ .-]?\d){7,14}"
        ),
        _pseudonymise_phone,
    ),
    "card": (
        _build_number_pattern(
            r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})"
        ),
        _pseudonymise_card,
    ),
    "social_security": (_build_number_pattern(r"\d{3}-\d\d-\d{4}"), _pseudonymise_ssn),
    "ip_address": (
        r"(?<!\w)(?<!\d\.)(\d{1,3}(?:\.\d{1,3}){3})(?!\w|\.\d)",
        _pseudonymise_ipv4,
    ),
    "date": (
        r"(?<!\w)(?<!\d[./-])(\d{4}[./-]\d\d[./-]\d\d|\d\d?[./-]\d\d?[./-]\d{4})(?![./-]?\d)",
        _pseudonymise_numeric_date,
    ),
}

_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, (pattern, _) in PII_TYPES.items()
}

# Every PII match contains one of these and none spans lines, so most lines can be skipped.
_PII_PREFILTER = re.compile(r"[0-9@=:_-]|A[KS]IA")


def find_replacements(
    text: str, cipher: Permutation
) -> list[tuple[int, int, str, str]]:
    """Return sorted, non-overlapping (start, length, pseudonym, kind) spans for valid PII values."""
    spans, end = [], 0
    while match := _PII_PREFILTER.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end()) % (len(text) + 1)
        spans += [
            (start + offset, *rest)
            for offset, *rest in sorted(
                _find_line_replacements(text[start:end], cipher)
            )
        ]
    return spans


def _find_line_replacements(
    line: str, cipher: Permutation
) -> Iterator[tuple[int, int, str, str]]:
    """Yield a line's replacement spans, masking each value so later PII types can't overlap it."""
    for kind, (_, pseudonymise_value) in PII_TYPES.items():
        parts, last_end, position = [], 0, 0
        while match := _PATTERNS[kind].search(line, position):
            start, end = match.span(1)
            try:
                pseudonym = pseudonymise_value(match[1], cipher)
            except ValueError:
                position = match.start() + 1
                continue
            yield start, end - start, pseudonym, kind
            parts += line[last_end:start], "\n" * (end - start)
            last_end = position = end
        line = "".join([*parts, line[last_end:]])
