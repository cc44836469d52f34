"""Storm-event date-times and time-zone labels.

Begin and end times are written ``DD-MON-YY HH:MM:SS`` in local wall-clock time,
for example ``20-FEB-22 21:18:00``. They are built with
``try_make_timestamp_ntz`` from their parts, so the session time zone and its
daylight-saving gaps never shift a value, and impossible dates become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from squall.functions.numbers import _col

STORM_TIMESTAMP_PATTERN = r"^([0-9]{2})-([A-Za-z]{3})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"

# Month abbreviations of the date-time text and full month names, January first.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def _month_number(abbrev: Column) -> Column:
    """1 to 12 for a month abbreviation in any case, null otherwise."""
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.upper(abbrev)).cast("int")
    return F.when(pos > 0, pos)


def parse_storm_timestamp(c: Column | str) -> Column:
    """``DD-MON-YY HH:MM:SS`` (month in any case, year 20YY) as timestamp_ntz;
    null for other forms and impossible dates or times.

    One full-match test fixes the layout, so the parts are taken by position.
    """
    c = _col(c)

    def part(start: int, length: int = 2) -> Column:
        return F.substring(c, start, length).try_cast("int")

    sec = part(17)
    ts = F.try_make_timestamp_ntz(
        F.lit(2000) + part(8), _month_number(F.substring(c, 4, 3)), part(1), part(11), part(14), sec
    )
    return F.when(c.rlike(STORM_TIMESTAMP_PATTERN) & (sec < 60), ts)


def month_name(ts: Column | str) -> Column:
    """Full English month name of a timestamp, such as ``February``."""
    ts = _col(ts)
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.when(ts.isNotNull(), F.element_at(names, F.month(ts)))


def utc_offset_hours(label: Column | str) -> Column:
    """Signed whole hours at the end of a zone label: ``CST-6`` is -6,
    ``GST10`` is 10; null when the label has no trailing number."""
    digits = F.regexp_extract(_col(label), r"([+-]?[0-9]+)\z", 1)
    return F.when(digits != "", digits.try_cast("int"))


def to_utc(ts: Column | str, offset_hours: Column) -> Column:
    """Local wall-clock time minus its zone offset, as timestamp_ntz."""
    return F.timestamp_add("HOUR", -offset_hours, _col(ts))
