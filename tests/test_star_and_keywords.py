"""The star schema and the keywords of event types, on small made-up events with results written by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from squall import schemas
from squall.operators.narratives import narrative_keywords
from squall.plans.star import build_star_schema
from squall.sources.tables import current_slots

STATES = [("TEXAS", "TX", "South"), ("OHIO", "OH", "Midwest"), ("GULF", None, None)]


def _silver(spark, rows):
    schema = schemas.SILVER_SCHEMA
    filled = {"damage_property_usd": Decimal(0), "damage_crops_usd": Decimal(0)}
    return spark.createDataFrame([tuple((filled | row).get(c) for c in schema.names) for row in rows], schema)


def _lookups(spark, states=STATES):
    return [
        spark.createDataFrame(states, "state string, state_abbr string, state_region string"),
        spark.createDataFrame([("Hail", "Convective"), ("HAIL", "Other")], "event_type string, category string"),
    ]


def test_star_schema(spark, scratch):
    rows = [
        {"event_id": "1", "state": " Texas ", "event_type": "hail ", "begin_date_time": datetime(2024, 12, 30, 23)},
        {"event_id": "2", "state": "IOWA", "event_type": "Hail", "begin_date_time": datetime(2025, 1, 2)},
        {"event_id": "3", "state": "gulf", "event_type": "Hail"},
        {"event_id": "4", "state": "OHIO", "event_type": "Sharknado"},
        {"event_id": "5", "state": None, "event_type": None},
    ]
    tables = build_star_schema(_silver(spark, rows), *_lookups(spark), f"{scratch}/star")
    found = {name: {tuple(row) for row in table.collect()} for name, table in tables.items()}
    assert {row[:4] for row in found["events"]} == {
        ("1", "TEXAS", "HAIL", date(2024, 12, 30)), ("2", "IOWA", "Hail", date(2025, 1, 2)), ("4", "OHIO", "Sharknado", None),
    }
    assert found["states"] == {*STATES, ("IOWA", None, None)}
    assert found["event_types"] == {("Hail", "Convective"), ("HAIL", "Other"), ("Sharknado", None)}
    assert found["dates"] == {
        (date(2024, 12, 30), 2024, 4, 12), (date(2024, 12, 31), 2024, 4, 12), (date(2025, 1, 1), 2025, 1, 1),
        (date(2025, 1, 2), 2025, 1, 1),
    }


def test_repeated_lookup_name_stops_the_star_schema(spark, scratch):
    silver = _silver(spark, [{"event_id": "1", "state": "OHIO"}])
    build_star_schema(silver, *_lookups(spark), f"{scratch}/star")
    before = {name: current_slots(spark, f"{scratch}/star/{name}") for name in ("events", "states")}
    with pytest.raises(ValueError, match="OHIO"):
        build_star_schema(silver, *_lookups(spark, STATES + STATES[1:2]), f"{scratch}/star")
    assert before == {name: current_slots(spark, f"{scratch}/star/{name}") for name in ("events", "states")}


def test_star_schema_of_no_events(spark, scratch):
    tables = build_star_schema(_silver(spark, []), *_lookups(spark), f"{scratch}/star")
    assert {name: table.count() for name, table in tables.items()} == {"events": 0, "states": 3, "event_types": 2, "dates": 0}


def test_keywords(spark):
    texts = [
        ("Hail", "Hail, HAIL and wind"), ("Hail", "hail fell; Zürich's roofs"), ("Wind", "wind and wind"), ("Wind", "1234"),
        (None, "hail"), ("Wind", None),
    ]
    events = spark.createDataFrame(texts, "event_type string, event_narrative string")
    found = {kind: [] for kind in ("Hail", "Wind")}
    for row in narrative_keywords(events, k=4).orderBy("event_type", "rank").collect():
        found[row.event_type].append(tuple(row)[1:])
    assert found == {
        "Hail": [(1, "hail", 1.0, 0.0), (2, "fell", 0.5, 0.0), (3, "roofs", 0.5, 0.0), (4, "s", 0.5, 0.0)],
        "Wind": [(1, "and", 0.5, 0.5), (2, "wind", 0.5, 0.5)],
    }
    only = narrative_keywords(events.where("event_type = 'Wind'")).orderBy("rank").collect()
    assert [tuple(row)[1:] for row in only] == [(1, "and", 0.5, 0.0), (2, "wind", 0.5, 0.0)]
