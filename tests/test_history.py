"""Event versions, yearly drift, trends, map cells and rule marks on rows made up for the tests,
with results written by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from squall import schemas
from squall.operators import history, profile, quality, reports
from squall.plans.layers import silver_of


def _raw(spark, rows):
    data = [tuple(r.get(c) for c in schemas.RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in schemas.RAW_COLUMNS))


def _event(event_id, year, stamp, **values):
    return {"EVENT_ID": event_id, "source_file": f"details_d{year}_c{stamp}.csv", **values}


def test_only_changes_open_a_version(spark):
    raw = _raw(spark, [
        _event("1", 2024, "20240101", STATE="OHIO"),
        _event("1", 2024, "20240101", STATE="OHIO"),  # a copy
        _event("1", 2024, "20240201", STATE="OHIO"),  # unchanged
        _event("1", 2024, "20240301", STATE=None),
        _event("1", 2024, "20240401", STATE="OHIO"),
        _event("2", 2024, "20240101", STATE="IOWA"),  # left out later
        _event(None, 2024, "20240101", STATE="IOWA"),
    ])
    found = history.event_history(silver_of(raw)).select(
        "event_id", "version", "state", "valid_from", "valid_to", "is_current").collect()
    assert sorted(map(tuple, found)) == [
        ("1", 1, "OHIO", "20240101", "20240301", False),
        ("1", 2, None, "20240301", "20240401", False),
        ("1", 3, "OHIO", "20240401", None, True),
        ("2", 1, "IOWA", "20240101", None, True),
    ]


def test_drift_compares_with_the_year_present_before(spark):
    raw = _raw(spark, [
        _event("1", 2020, "20200101", STATE="OHIO"), _event("2", 2020, "20200101", STATE="IOWA"),
        _event("3", 2022, "20220101", STATE="ohio"), _event("4", 2022, "20220101", STATE=""),
        _event("5", 2023, "20230101", STATE="OHIO"),
    ])
    drift = history.source_drift(raw, ["STATE", "WFO"])
    assert sorted(map(tuple, drift.collect()), key=str) == [
        (2020, "STATE", 2, 0.0, 2, 2, None), (2020, "WFO", 2, 1.0, 0, 0, None),
        (2022, "STATE", 2, 0.5, 1, 1, 2), (2022, "WFO", 2, 1.0, 0, 0, 0),
        (2023, "STATE", 1, 0.0, 1, 0, 1), (2023, "WFO", 1, 1.0, 0, 0, 0),
    ]
    assert history.source_drift(raw.limit(0), ["STATE"]).count() == 0


def test_template_flag_at_and_below_the_limit(spark):
    texts = ["three"] * 3 + ["two"] * 2 + [None] * 4 + ["Three"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    flagged = profile.flag_template_texts(rows, "text", "repeated", min_repeats=3)
    counts = {(r["text"], r["repeated"]): r["count"] for r in flagged.groupBy("text", "repeated").count().collect()}
    assert counts == {("three", True): 3, ("two", False): 2, (None, False): 4, ("Three", False): 1}


def test_trend_fills_months_of_all_states(spark):
    gold = spark.createDataFrame(
        [("OHIO", dt.datetime(2023, 1, 31), Decimal(5)), ("OHIO", dt.datetime(2024, 1, 1), None),
         ("OHIO", dt.datetime(2024, 1, 2), Decimal(2)), ("IOWA", dt.datetime(2023, 3, 1), Decimal(1)), ("UTAH", None, None)],
        "state string, begin_datetime timestamp_ntz, financial_impact_usd decimal(18,2)")
    rows = {(r["state"], r["month_start"]): tuple(r)[2:] for r in reports.monthly_trend_by_state(gold).collect()}
    assert len(rows) == 2 * 13
    assert rows["OHIO", dt.date(2023, 1, 1)] == (1, Decimal(5), None, None)
    assert rows["OHIO", dt.date(2023, 12, 1)] == (0, Decimal(0), None, 1)
    assert rows["OHIO", dt.date(2024, 1, 1)] == (2, Decimal(2), 1, 2)
    assert rows["IOWA", dt.date(2024, 1, 1)] == (0, Decimal(0), 0, 1)


def test_map_cells_below_zero_and_without_a_point(spark):
    silver = spark.createDataFrame(
        [(Decimal("35.5"), Decimal("-97.52"), 1, None, None, Decimal(3)), (Decimal("35.0"), Decimal("-98"), 1, 1, Decimal(2), None),
         (Decimal("91"), Decimal("0"), None, None, None, None), (None, Decimal("5"), 0, 0, Decimal(1), Decimal(1))],
        "begin_lat decimal(9,6), begin_lon decimal(9,6), injuries_direct long, injuries_indirect long, "
        "damage_property_usd decimal(38,2), damage_crops_usd decimal(38,2)",
    ).withColumns({"deaths_direct": F.lit(0), "deaths_indirect": F.lit(None).cast("long")})
    assert set(map(tuple, reports.event_map_grid(silver).collect())) == {
        (Decimal(35), Decimal(-98), 2, 3, 0, Decimal(5)), (None, None, 2, 0, 0, Decimal(2))}
    halves = {tuple(r)[:3] for r in reports.event_map_grid(silver, 0.5).collect()}
    assert halves == {(Decimal("35.5"), Decimal(-98), 1), (Decimal(35), Decimal(-98), 1), (None, None, 2)}


def test_rows_carry_every_rule_they_break(spark):
    events = spark.createDataFrame([("1", 7), ("1", 13), (None, 7), ("2", None)], "event_id string, month int")
    parents = spark.createDataFrame([("1",), ("1",), (None,)], "event_id string")
    rules = [
        quality.Rule(1, "gold", "event_id", "not_null"),
        quality.Rule(2, "gold", "event_id", "unique"),
        quality.Rule(3, "gold", "month", "accepted_values", ("7", "8")),
        quality.Rule(4, "gold", "event_id", "relationships", None, "silver", "event_id"),
        quality.Rule(5, "silver", "event_id", "not_null"),
    ]
    marked = quality.flag_broken_rules(events, "gold", {"silver": parents}, rules)
    assert sorted(map(tuple, marked.collect()), key=str) == [
        ("1", 13, [2, 3]), ("1", 7, [2]), ("2", None, [4]), (None, 7, [1])]
    assert marked.where("failed_rules is null").count() == 0
    assert quality.flag_broken_rules(events, "gold", {}, []).where(F.size("failed_rules") == 0).count() == 4
