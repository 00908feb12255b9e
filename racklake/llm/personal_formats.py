"""PII formats: how each type of value is matched, validated and encoded as integers.

A format encodes a value as an array of *symbols*, each less than its *radix*. Any array within
those radices decodes to a valid value with the same length and punctuation.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from racklake.llm.expressions import let, interleave_text

# The years 1900 to 2099 span exactly 17 * 4297 days.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = [17, 4297]
# The DD/MM values in a non-leap year whose day is too large to be parsed as a month.
_UNAMBIGUOUS_DAY_MONTHS = [
    f"{day:%d/%m}" for n in range(365) if (day := _FIRST_DAY + timedelta(n)).day > 12
]
# European country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE LT LU XK",
    21: "CH HR LI LV",
    22: "BG DE GB IE ME RS VA",
    23: "GI",
    24: "AD CZ ES MD RO SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL BY CY HU PL",
    29: "UA",
    31: "MT",
}
# Email local-part characters are substituted within their alphabet. Upper and lower case align by index.
_ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿß"
_ALPHABETS = (
    digits,
    ascii_lowercase,
    ascii_uppercase,
    _ACCENTED,
    _ACCENTED[:-1].upper() + "ẞ",
)


@dataclass(frozen=True)
class PiiFormat:
    """A PII type and its encoding. ``spelled`` takes the original value and new symbols to decode."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    symbols: Callable[[Column], Column]
    radices: Callable[[Column], Column]
    spelled: Callable[[Column, Column], Column]


def _extract_numbers(value: Column, pattern: str = "[0-9]") -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<long>")


def _replace_digits(value: Column, new_digits: Column) -> Column:
    return interleave_text(F.split(value, "[0-9]"), new_digits)


def _digit_format(
    kind: str,
    pattern: str,
    is_valid: Callable[[Column], Column],
    kept_ahead: Callable[[Column], Column],
    kept_behind: int = 0,
    mended: Callable[[Column, Column], Column] = lambda new, original: new,
) -> PiiFormat:
    """Build a format that replaces a number's middle digits; ``mended`` recomputes check digits."""

    def encode(value: Column) -> Column:
        all_digits = _extract_numbers(value)
        prefix_length = kept_ahead(value)
        return F.slice(
            all_digits,
            prefix_length + 1,
            F.size(all_digits) - prefix_length - kept_behind,
        )

    def get_radices(value: Column) -> Column:
        return F.array_repeat(F.lit(10), F.size(encode(value)))

    def decode(value: Column, new: Column) -> Column:
        prefix = F.slice(_extract_numbers(value), 1, kept_ahead(value))
        zero_suffix = F.array_repeat(F.lit(0), kept_behind)
        replaced = _replace_digits(value, F.concat(prefix, new, zero_suffix))
        return let(replaced, lambda bound: mended(bound, value))

    return PiiFormat(kind, pattern, is_valid, encode, get_radices, decode)


def _luhn_remainder(value: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = F.transform(F.reverse(_extract_numbers(value)), weight_digit)
    return F.aggregate(terms, F.lit(0).cast("long"), lambda acc, term: acc + term) % 10


def _with_same_luhn_remainder(new: Column, original: Column) -> Column:
    check_digit = F.pmod(_luhn_remainder(original) - _luhn_remainder(new), F.lit(10))
    return F.concat(F.left(new, F.length(new) - 1), check_digit.cast("string"))


# No card number starts with 20, so a preceding year is not mistaken for its first group.
CARD = _digit_format(
    "card",
    r"(?!20)[2-6]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}| \d{6} \d{5}|-\d{6}-\d{5})",
    is_valid=lambda value: _luhn_remainder(value) == 0,
    kept_ahead=lambda value: F.when(value.startswith("2"), 2).otherwise(1),
    kept_behind=1,
    mended=_with_same_luhn_remainder,
)

# A card number with one wrong digit fails the Luhn check but still leaks the other fifteen. It is
# detected only by its length and a major card network prefix. Its pseudonym also fails the check.
MISTYPED_CARD = _digit_format(
    "mistyped_card",
    r"(?:4\d|5[1-5])\d\d(?:\d{12}|(?: \d{4}){3}|(?:-\d{4}){3})",
    is_valid=lambda value: _luhn_remainder(value) != 0,
    kept_ahead=lambda value: F.lit(2),
    kept_behind=1,
    mended=_with_same_luhn_remainder,
)


def _iban_remainder(value: Column) -> Column:
    rotated = F.concat(F.substr(value, F.lit(5)), F.substring(value, 1, 4))
    chars = F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0)
    return F.aggregate(
        F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int")),
        F.lit(0),
        lambda acc, number: (acc * F.when(number < 10, 10).otherwise(100) + number)
        % 97,
    )


def _iban_pattern() -> str:
    """Build the IBAN regex. Spaced IBANs end at their country's length, even if a number follows."""
    country_patterns = []
    for length, countries in _IBAN_COUNTRIES.items():
        n_groups, remainder = divmod(length - 4, 4)
        last_group = f" [A-Z0-9]{{{remainder}}}" if remainder else ""
        codes = "|".join(countries.split())
        country_patterns.append(
            rf"(?:{codes})\d\d(?: [A-Z0-9]{{4}}){{{n_groups}}}{last_group}"
        )
    fallback_pattern = (
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)"
    )
    return rf"(?=[A-Z]{{2}}\d)(?:{'|'.join(country_patterns)}|{fallback_pattern})"


IBAN = _digit_format(
    "iban",
    _iban_pattern(),
    is_valid=lambda value: (_iban_remainder(value) == 1)
    & ~value.rlike("^..(00|01|99)"),
    kept_ahead=lambda value: F.lit(2),
    mended=lambda new, original: F.overlay(
        new,
        F.format_string("%02d", 98 - _iban_remainder(F.overlay(new, F.lit("00"), 3))),
        3,
    ),
)

# North American numbers keep their +1, so they get the same pseudonym with or without it. Other
# international numbers keep their first three digits, which cover any country code.
PHONE = _digit_format(
    "phone",
    r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}"
    r"|\+[1-9](?:(?:[ .-]?\d){7,14}|\d{0,2} ?\(\d{1,4}\)(?:[ .-]?\d){5,11})",
    is_valid=lambda value: ~value.startswith("+1")
    | (F.size(_extract_numbers(value)) >= 11),
    kept_ahead=lambda value: (
        F.when(value.startswith("+1"), 1).when(value.startswith("+"), 3).otherwise(0)
    ),
)


def _social_security_symbols(value: Column) -> Column:
    area, group, serial = (_extract_numbers(value, "[0-9]+")[i] for i in range(3))
    return F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)


SOCIAL_SECURITY = PiiFormat(
    "ssn",
    r"\d{3}-\d{2}-\d{4}",
    is_valid=lambda value: ~value.rlike("^(000|666|9)|-00-|-0000$"),
    symbols=_social_security_symbols,
    radices=lambda value: F.lit([898, 99, 9999]),
    spelled=lambda value, new: F.format_string(
        "%03d-%02d-%04d",
        new[0] + 1 + (new[0] >= 665).cast("int"),
        new[1] + 1,
        new[2] + 1,
    ),
)


def _lookup_by_octet_length(value: Column, choices: list[int]) -> Column:
    return F.transform(
        F.split(value, r"\."), lambda octet: F.lit(choices)[F.length(octet) - 1]
    )


def _octet_lower_bounds(value: Column) -> Column:
    return _lookup_by_octet_length(value, [0, 10, 100])


def _octet_symbols(value: Column) -> Column:
    return F.zip_with(
        _extract_numbers(value, "[0-9]+"),
        _octet_lower_bounds(value),
        lambda octet, low: octet - low,
    )


IP_ADDRESS = PiiFormat(
    "ip",
    r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
    is_valid=lambda value: (
        (F.array_max(_extract_numbers(value, "[0-9]+")) < 256)
        & (F.array_min(_octet_symbols(value)) >= 0)
    ),
    symbols=_octet_symbols,
    radices=lambda value: _lookup_by_octet_length(value, [10, 90, 156]),
    spelled=lambda value, new: F.array_join(
        F.zip_with(
            new,
            _octet_lower_bounds(value),
            lambda symbol, low: (symbol + low).cast("string"),
        ),
        ".",
    ),
)


def _date_format(pattern: str, to_iso: str, from_iso: str) -> PiiFormat:
    """Build a date format whose templates reorder three capture groups to and from ISO 8601."""
    high_radix, low_radix = _DAY_RADICES

    def to_day_offset(value: Column) -> Column:
        parsed_date = F.regexp_replace(value, pattern, to_iso).try_cast("date")
        return F.date_diff(parsed_date, F.lit(_FIRST_DAY))

    def decode(value: Column, new: Column) -> Column:
        new_date = F.date_add(
            F.lit(_FIRST_DAY), (new[0] * low_radix + new[1]).cast("int")
        )
        return F.regexp_replace(new_date.cast("string"), r"(\d+)-(\d+)-(\d+)", from_iso)

    return PiiFormat(
        "date",
        pattern,
        is_valid=lambda value: to_day_offset(value).between(
            0, high_radix * low_radix - 1
        ),
        symbols=lambda value: let(
            to_day_offset(value),
            lambda offset: F.array(F.floor(offset / low_radix), offset % low_radix),
        ),
        radices=lambda value: F.lit(_DAY_RADICES),
        spelled=decode,
    )


def _day_first_choices(value: Column) -> Column:
    """Return the DD/MM values and years that a date can map to. Leap days map only to leap days."""
    leap_choices = F.array(
        F.lit(["29/02"]), F.expr("cast(sequence(1904, 2096, 4) AS array<string>)")
    )
    day_months = F.split(F.lit(" ".join(_UNAMBIGUOUS_DAY_MONTHS)), " ")
    regular_choices = F.array(
        day_months, F.expr("cast(sequence(1900, 2099) AS array<string>)")
    )
    return F.when(value.startswith("29/02"), leap_choices).otherwise(regular_choices)


def _day_first_symbols(value: Column) -> Column:
    parts = F.array(F.substring(value, 1, 5), F.substring(value, 7, 4))
    choices_by_part = _day_first_choices(value)
    return F.zip_with(
        choices_by_part,
        parts,
        lambda choices, part: F.array_position(choices, part) - 1,
    )


# Dates with slashes are parsed as MM/DD where possible. The rest are permuted among themselves.
DAY_FIRST_DATE = PiiFormat(
    "date",
    r"\d\d/\d\d/\d{4}",
    is_valid=lambda value: F.array_min(_day_first_symbols(value)) >= 0,
    symbols=_day_first_symbols,
    radices=lambda value: F.transform(
        _day_first_choices(value), lambda choices: F.size(choices)
    ),
    spelled=lambda value, new: F.array_join(
        F.zip_with(_day_first_choices(value), new, lambda choices, i: choices[i]), "/"
    ),
)


def _character_format(
    kind: str,
    pattern: str,
    is_valid: Callable[[Column], Column],
    changing: str,
    alphabets: Sequence[str],
) -> PiiFormat:
    """Build a format that substitutes each character matching ``changing`` within its alphabet.

    A character that is in none of the alphabets has radix 1, so it is left unchanged.
    """

    def extract_chars(value: Column) -> Column:
        return F.regexp_extract_all(value, F.lit(changing), 0)

    def find_alphabet(char: Column) -> Column:
        matches = (
            F.when(F.lit(alphabet).contains(char), alphabet) for alphabet in alphabets
        )
        return F.coalesce(*matches, char)

    def encode(value: Column) -> Column:
        return F.transform(
            extract_chars(value), lambda char: F.instr(find_alphabet(char), char) - 1
        )

    def get_radices(value: Column) -> Column:
        return F.transform(
            extract_chars(value), lambda char: F.length(find_alphabet(char))
        )

    def decode(value: Column, new: Column) -> Column:
        new_chars = F.zip_with(
            extract_chars(value),
            new,
            lambda char, i: F.substr(find_alphabet(char), i + 1, F.lit(1)),
        )
        return interleave_text(F.split(value, changing), new_chars)

    return PiiFormat(kind, pattern, is_valid, encode, get_radices, decode)


EMAIL = _character_format(
    "email",
    r"[\p{L}\d._%+-]{1,64}+@[A-Za-z\d-]{1,63}(?:\.[A-Za-z\d-]{1,63}){1,8}",
    is_valid=lambda value: value.rlike(r"\.[A-Za-z]{2}[^.]*$"),
    changing=".(?=.*@)",
    alphabets=_ALPHABETS,
)

# Public addresses only; the first group is preserved. "::" stands for at least one of the eight groups.
_IPV6_GROUP = r"(?::\p{XDigit}{1,4})"
IPV6_ADDRESS = _character_format(
    "ip",
    rf"[23]\p{{XDigit}}{{3}}(?:{_IPV6_GROUP}{{7}}|{_IPV6_GROUP}{{1,5}}:{_IPV6_GROUP}{{1,5}})(?!\.\d)",
    is_valid=lambda value: F.size(F.split(value, ":")) <= 8,
    changing=r"(?<=.{4})\p{XDigit}",
    alphabets=(digits, "abcdef", "ABCDEF"),
)

# If two formats match at the same position, the one listed first takes precedence.
FORMATS = (
    EMAIL,
    IBAN,
    CARD,
    IP_ADDRESS,
    IPV6_ADDRESS,
    SOCIAL_SECURITY,
    _date_format(r"(\d{4})-(\d\d)-(\d\d)", "$1-$2-$3", "$1-$2-$3"),
    _date_format(r"(\d\d)\.(\d\d)\.(\d{4})", "$3-$2-$1", "$3.$2.$1"),
    _date_format(r"(\d\d)/(\d\d)/(\d{4})", "$3-$1-$2", "$2/$3/$1"),
    DAY_FIRST_DATE,
    PHONE,
)
# Use when a false positive, such as an altered order number, is less harmful than a leaked card number.
CAUTIOUS_FORMATS = (*FORMATS, MISTYPED_CARD)
