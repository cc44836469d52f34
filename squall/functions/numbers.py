"""Lenient number parsing for text columns.

A number is an optional sign, digits and an optional fraction, with surrounding
spaces ignored; anything else is null. Parsing goes through a decimal, never a
float, so amounts stay exact and ``2.5`` rounds the same way in every engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a number: optional spaces, sign, digits, optional fraction.
# Patterns end in \z, so a trailing line break is not ignored.
NUMBER_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"

# Profiling patterns: an integer is a sign and digits; a float also allows a
# fraction alone and an exponent. Values are judged exactly as written.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
FLOAT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Decimal type numbers are parsed into: 29 integer digits and 9 fraction digits.
NUMBER_TYPE = "decimal(38,9)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str, must_fit: bool = False) -> Column:
    """The text as ``decimal(38,9)``, or null when it is not a number.

    A number too large for that type is null, or with ``must_fit`` an error.
    """
    c = _col(c)
    text = F.trim(c)
    return F.when(c.rlike(NUMBER_PATTERN), text.cast(NUMBER_TYPE) if must_fit else text.try_cast(NUMBER_TYPE))


def number_status(c: Column | str) -> Column:
    """``number``, ``not a number`` or ``too large`` for a text, as ``parse_number`` sees it."""
    number = parse_number(c)
    return (
        F.when(number.isNotNull(), F.lit("number"))
        .when(_col(c).rlike(NUMBER_PATTERN), F.lit("too large"))
        .when(_col(c).isNotNull(), F.lit("not a number"))
    )


def round_half_away(c: Column | str) -> Column:
    """Round a decimal to a whole number, halves away from zero."""
    return F.round(_col(c), 0)


def parse_whole_number(c: Column | str, to_type: str = "bigint") -> Column:
    """The number rounded half away from zero, as an integer type; null when
    the text is not a number or the value does not fit."""
    return round_half_away(parse_number(c)).try_cast(to_type)


def is_integer_text(c: Column | str) -> Column:
    """True when the text, as written, is a sign and digits."""
    return _col(c).rlike(INTEGER_PATTERN)


def is_float_text(c: Column | str) -> Column:
    """True when the text, as written, is a decimal number with an optional exponent."""
    return _col(c).rlike(FLOAT_PATTERN)
