"""Helpers for parsing sources, sites and numbers from untrusted text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_RACK_SEPARATOR = "-rack-"
_NUMBERED_RACK = rf"(?s)\A(.*){_RACK_SEPARATOR}([0-9]{{1,9}})\z"
_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = (
    r"(?i)\A[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|inf|infinity)\z"
)
_NOT_A_NUMBER = r"(?i)\A[+-]?nan\z"

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def site_of(source: Column | str) -> Column:
    """Extract the site: the text before the first ``-rack-``, or the whole source if absent."""
    return F.substring_index(source, _RACK_SEPARATOR, 1)


def parse_rack_address(source: Column | str) -> tuple[Column, Column]:
    """Parse ``<site>-rack-<digits>`` into site and rack number; the number is null if no match."""
    site, rack_number = (
        F.regexp_extract(source, _NUMBERED_RACK, group) for group in (1, 2)
    )
    return site, rack_number.try_cast("bigint")


def strip_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with optional sign and whitespace padding as a bigint; null if invalid."""
    return F.regexp_extract(strip_space(text), _INTEGER, 0).try_cast("bigint")


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number, nan, inf or infinity (case-insensitive) as a double; null if invalid.

    A sign, an exponent and surrounding whitespace are allowed.
    """
    number = F.regexp_extract(strip_space(text), _DECIMAL, 0).try_cast("double")
    return F.coalesce(
        number, F.when(strip_space(text).rlike(_NOT_A_NUMBER), float("nan"))
    )


def zero_pad(number: Column | str, min_width: int) -> Column:
    """Format a number as a string, left-padded with zeros to at least ``min_width`` characters."""
    text = (F.col(number) if isinstance(number, str) else number).cast("string")
    return F.lpad(text, F.greatest(F.length(text), F.lit(min_width)), F.lit("0"))


def round_to_hundredth(value: Column) -> Column:
    """Round the exact binary value to two decimal places, ties to even: 2.675 becomes 2.67.

    ``round`` and ``bround`` use the shortest decimal representation and would return 2.68.
    """
    return F.translate(F.format_number(value, 2), ",", "").try_cast("double")
