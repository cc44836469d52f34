"""Reports on a few made-up gold rows, with results worked out by hand."""

from datetime import datetime
from decimal import Decimal

import pytest

from squall import schemas
from squall.operators import reports

# event_id, state, year, month, event_type, impact, risk, is_flood
EVENTS = [
    ("1", "OHIO", 2022, 1, "Hail", 100, 100, False),
    ("2", "OHIO", 2024, 1, "Hail", 200, 1200, False),
    ("3", "OHIO", 2024, 2, "Flood", None, None, True),
    ("4", "IOWA", 2024, None, None, 50, 50, None),
    ("5", "IOWA", 2024, 6, "Flood", 0, 1200, True),
    ("6", "IOWA", 2025, 6, "Hail", 300, 300, False),
    ("7", "OHIO", None, 7, "Wind", 10, 10, False),
]


@pytest.fixture
def gold(spark):
    rows = []
    for event_id, state, year, month, kind, impact, risk, is_flood in EVENTS:
        row = {
            "event_id": event_id, "state": state, "year": year, "month": month, "event_type": kind, "is_flood": is_flood,
            "financial_impact_usd": None if impact is None else Decimal(impact),
            "severity_risk_score": None if risk is None else Decimal(risk),
            "begin_datetime": month and datetime(year or 2023, month, 15),
        }
        rows.append(tuple(row.get(c) for c in schemas.GOLD_COLUMNS))
    return spark.createDataFrame(rows, schemas.GOLD_SCHEMA)


def _rows(df):
    rows = [tuple(row) for row in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_yearly_growth_skips_missing_years(gold):
    assert _rows(reports.yearly_growth(gold)) == {(2022, 1, None, None), (2024, 4, 1, 300.0), (2025, 1, 4, -75.0)}


def test_period_comparisons(gold):
    assert _rows(reports.period_comparison_by_state(gold)) == {("OHIO", 2, 0, -2, -100.0), ("IOWA", 2, 1, -1, -50.0)}
    assert _rows(reports.period_comparison_by_type(gold)) == {("Hail", 200, 300, 100, 50.0), ("Flood", 0, 0, 0, None)}


def test_drilldown_keeps_missing_values_apart_from_subtotals(gold):
    found = _rows(reports.drilldown(gold.where("state = 'IOWA'")))
    assert found == {
        (0, "IOWA", None, None, 1, 50), (0, "IOWA", "Flood", 6, 1, 0), (0, "IOWA", "Hail", 6, 1, 300),
        (1, "IOWA", None, None, 1, 50), (1, "IOWA", "Flood", None, 1, 0), (1, "IOWA", "Hail", None, 1, 300),
        (2, "IOWA", None, None, 3, 350), (3, None, None, None, 3, 350),
    }


def test_region_rollup(spark, gold):
    regions = spark.createDataFrame([("OHIO", "Midwest"), ("IOWA", None)], "state string, state_region string")
    assert _rows(reports.region_rollup(gold.join(regions, "state"))) == {
        (0, "Midwest", "OHIO", 4, 1310), (0, None, "IOWA", 3, 1550),
        (1, "Midwest", None, 4, 1310), (1, None, None, 3, 1550), (2, None, None, 7, 2860),
    }


def test_top_risk_events_count_repeated_rows_once(gold):
    found = reports.top_risk_events(gold.unionByName(gold), n=3).orderBy("rank").collect()
    assert [(row["rank"], row["event_id"]) for row in found] == [(1, "2"), (2, "5"), (3, "6")]
    assert reports.top_risk_events(gold.where("severity_risk_score IS NULL")).count() == 0


@pytest.mark.parametrize("slicers,ids", [
    ({}, "1234567"),
    ({"years": [2024, 2025]}, "23456"),
    ({"years": [2024], "states": ["IOWA"]}, "45"),
    ({"begin_from": "2024-01-15 00:00:00", "begin_to": "2024-06-15 00:00:00"}, "235"),
    ({"flags": ["is_tornado", "is_flood"]}, "35"),
    ({"states": []}, ""),
])
def test_slice_events(gold, slicers, ids):
    assert sorted(row.event_id for row in reports.slice_events(gold, **slicers).collect()) == list(ids)
