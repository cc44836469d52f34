"""Column expressions that parse and derive storm-event values.

Each function takes and returns a :class:`pyspark.sql.Column` built only from
Spark's own functions, so every expression stays inside whole-stage codegen.
"""

from squall.functions.numbers import (
    number_status,
    parse_number,
    parse_whole_number,
    round_half_away,
    is_integer_text,
    is_float_text,
)
from squall.functions.damage import damage_unit, damage_amount, damage_status, damage_usd, damage_token_class
from squall.functions.datetimes import parse_storm_timestamp, month_name, utc_offset_hours, to_utc

__all__ = [
    "number_status",
    "parse_number",
    "parse_whole_number",
    "round_half_away",
    "is_integer_text",
    "is_float_text",
    "damage_unit",
    "damage_amount",
    "damage_status",
    "damage_usd",
    "damage_token_class",
    "parse_storm_timestamp",
    "month_name",
    "utc_offset_hours",
    "to_utc",
]
