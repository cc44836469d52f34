"""Parsers checked on generated tokens against a plain-Python statement of the rules."""

import calendar
import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from squall.functions import damage_usd, parse_number, parse_storm_timestamp, parse_whole_number

NUMBER = re.compile(r" *[+-]?[0-9]+(\.[0-9]+)? *")
MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def number(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    value = Decimal(text.strip())
    if abs(value) >= Decimal(10) ** 29:
        return None
    return value.quantize(Decimal("0.000000001"), rounding=ROUND_HALF_UP)


def dollars(token):
    if token is None:
        return Decimal(0)
    upper = token.upper()
    unit = upper[-1:] if upper[-1:] in ("K", "M", "B") else None
    if unit:
        amount = number(upper.replace(unit, ""))
        if amount is None:
            return None
        factor = {"K": 10**3, "M": 10**6, "B": 10**9}[unit]
        return (amount * factor).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    amount = number(token)
    return Decimal(0) if amount is None else amount.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def stamp(text):
    m = re.fullmatch(r"([0-9]{2})-([A-Za-z]{3})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})", text or "")
    if not m or m.group(2).upper() not in MONTHS:
        return None
    day, mon, yy, hh, mi, ss = m.groups()
    year, month = 2000 + int(yy), MONTHS.index(mon.upper()) + 1
    if not (1 <= int(day) <= calendar.monthrange(year, month)[1]) or int(hh) > 23 or int(mi) > 59 or int(ss) > 59:
        return None
    try:
        return dt.datetime(year, month, int(day), int(hh), int(mi), int(ss))
    except ValueError:
        return None


digits = st.text("0123456789", min_size=1, max_size=6)
numbers = st.builds(lambda s, a, b, sp1, sp2: f"{sp1}{s}{a}{b}{sp2}", st.sampled_from(["", "-", "+"]), digits,
                    st.sampled_from(["", ".", ".5", ".25", ".125", ".0000000001"]),
                    st.sampled_from(["", " "]), st.sampled_from(["", " "]))
tokens = st.one_of(
    st.none(),
    st.builds(lambda n, u: n + u, numbers, st.sampled_from(["", "K", "k", "M", "m", "B", "KK", "H", " K", "K "])),
    st.text("0123456789.,KMBkx -", max_size=8),
)
stamps = st.one_of(
    st.builds(lambda d, m, y, h, mi, s: f"{d:02d}-{m}-{y:02d} {h:02d}:{mi:02d}:{s:02d}",
              st.integers(0, 32), st.sampled_from(MONTHS + ["feb", "Feb", "XYZ"]), st.integers(0, 99),
              st.integers(0, 25), st.integers(0, 61), st.integers(0, 61)),
    st.text("0123456789-: AJFEBN", max_size=20),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(tokens, min_size=200, max_size=200), st.lists(stamps, min_size=200, max_size=200))
def test_parsers_follow_the_rules(spark, token_list, stamp_list):
    df = spark.createDataFrame(list(zip(token_list, stamp_list)), "t string, s string")
    rows = df.select(
        "t", "s", damage_usd("t").alias("usd"), parse_number("t").alias("num"),
        parse_whole_number("t").alias("whole"), parse_storm_timestamp("s").alias("ts"),
    ).collect()
    for r in rows:
        assert r["usd"] == dollars(r["t"]), r["t"]
        assert r["num"] == number(r["t"]), r["t"]
        n = number(r["t"])
        assert r["whole"] == (None if n is None else int(n.quantize(Decimal(1), rounding=ROUND_HALF_UP))), r["t"]
        assert r["ts"] == stamp(r["s"]), r["s"]
