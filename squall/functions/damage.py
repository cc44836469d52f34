"""Money tokens such as ``1.50K``, ``2.30M`` or ``7.00B`` turned into dollars.

Rules, first match wins:

1. A null token is 0 dollars (or null with ``missing_as_zero=False``).
2. When the upper-cased, untrimmed token ends in K, M or B, every occurrence of
   that letter is removed and the rest, parsed as a number, is multiplied by a
   thousand, a million or a billion. A rest that is not a number gives null.
3. Otherwise the token is parsed as a plain number; a token that is not a
   number gives 0.

With ``whole_units=True`` the parsed number is rounded half away from zero
before the multiplier, as a bare integer parse would do (``0.50M`` becomes a
million).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from squall.functions.numbers import _col, number_status, parse_number, round_half_away

# Unit letters of a damage token and the dollars each stands for.
UNIT_MULTIPLIERS = {"K": 1_000, "M": 1_000_000, "B": 1_000_000_000}

USD_TYPE = "decimal(38,2)"


def _last_letter(token: Column) -> Column:
    return F.substring(F.upper(token), -1, 1)


def damage_unit(token: Column | str) -> Column:
    """K, M or B when the upper-cased untrimmed token ends in it, else null."""
    last = _last_letter(_col(token))
    return F.when(last.isin(list(UNIT_MULTIPLIERS)), last)


def _number_text(token: Column) -> Column:
    """A token without any of its unit letters, or the whole token when it has no unit."""
    last = _last_letter(token)
    return F.when(last.isin(list(UNIT_MULTIPLIERS)), F.replace(F.upper(token), last, F.lit(""))).otherwise(token)


def _multiplier(token: Column) -> Column:
    last = _last_letter(token)
    multiplier = F.when(last == "K", F.lit(UNIT_MULTIPLIERS["K"]))
    multiplier = multiplier.when(last == "M", F.lit(UNIT_MULTIPLIERS["M"]))
    return multiplier.when(last == "B", F.lit(UNIT_MULTIPLIERS["B"])).cast("decimal(10,0)")


def damage_amount(token: Column | str, must_fit: bool = True) -> Column:
    """The number of a token: the rest after removing every occurrence of its
    unit letter, or the whole token when it has no unit; null when missing or
    not a number. An amount too large to hold fails the job, since money is never
    dropped silently; with ``must_fit=False``, for profiles, it is null."""
    return parse_number(_number_text(_col(token)), must_fit=must_fit)


def damage_status(token: Column | str) -> Column:
    """Whether :func:`damage_usd` can read a token: ``number``, ``not a number`` or
    ``too large``, which also holds for amounts whose dollars are; null when missing."""
    token = _col(token)
    status = number_status(_number_text(token))
    dollars = F.try_multiply(damage_amount(token, must_fit=False), F.coalesce(_multiplier(token), F.lit(1)))
    too_large = (status == "number") & dollars.try_cast(USD_TYPE).isNull()
    return F.when(too_large, F.lit("too large")).otherwise(status)


def damage_usd(
    token: Column | str, missing_as_zero: bool = True, whole_units: bool = False
) -> Column:
    """Dollars of a damage token as ``decimal(38,2)``, by the module's rules."""
    token = _col(token)
    last = _last_letter(token)
    amount = damage_amount(token)
    if whole_units:
        amount = round_half_away(amount)
    scaled = (amount * _multiplier(token)).cast(USD_TYPE)
    zero = F.lit(0).cast(USD_TYPE)
    missing = zero if missing_as_zero else F.lit(None).cast(USD_TYPE)
    return (
        F.when(token.isNull(), missing)
        .when(last.isin(list(UNIT_MULTIPLIERS)), scaled)
        .otherwise(F.coalesce(amount.cast(USD_TYPE), zero))
    )


def damage_token_class(token: Column | str) -> Column:
    """Class of a raw token for the token mix, by its own amount and unit.

    null, 0.00K, other_zero (any other amount of 0), K, M, B or other: a token without
    a readable amount, or another number without a unit."""
    token = _col(token)
    amount = damage_amount(token, must_fit=False)
    unit = damage_unit(token)
    return (
        F.when(token.isNull(), F.lit("null"))
        .when(token == "0.00K", F.lit("0.00K"))
        .when(amount == 0, F.lit("other_zero"))
        .when(unit.isNotNull() & amount.isNotNull(), unit)
        .otherwise(F.lit("other"))
    )
