"""Storm systems against a comparison of every event with every other, on made-up events."""

import math
import os
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from squall import schemas
from squall.operators.systems import _looks, storm_systems
from squall.queries import layers, oversight
from tests import compare


def _silver(spark, rows):
    schema = schemas.SILVER_SCHEMA
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def _km(p, q):
    a, b = math.radians(p[0]), math.radians(q[0])
    turn = math.radians(p[1] - q[1])
    h = math.sin((a - b) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(turn / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def _begin(row):
    """Begin time in UTC of zones like CST-6; None without an offset or a time."""
    zone, at = row["cz_timezone"] or "", row["begin_date_time"]
    digits = zone.lstrip("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return at - timedelta(hours=int(digits)) if at and digits else None


def _expected(rows, km=50, hours=1):
    """The systems found by comparing all pairs of events."""
    rows = [dict.fromkeys(schemas.SILVER_SCHEMA.names) | row for row in rows]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    points = []
    for row in rows:
        lat, lon = row["begin_lat"], row["begin_lon"]
        valid = lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180
        points.append((float(lat), float(lon)) if valid and _begin(row) else None)
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            linked = a["episode_id"] and a["episode_id"] == b["episode_id"]
            if not linked and points[i] and points[j]:
                linked = abs(_begin(a) - _begin(b)) <= timedelta(hours=hours) and _km(points[i], points[j]) <= km
            if linked:
                group[top(i)] = top(j)
    systems = {}
    for i, row in enumerate(rows):
        systems.setdefault(top(i), []).append(row)
    found = set()
    for members in systems.values():
        times = [_begin(r) for r in members if _begin(r)]
        found.add((
            min(r["event_id"] for r in members), len(members),
            len({r["episode_id"] for r in members} - {None}), len({r["state"] for r in members} - {None}),
            min(times, default=None), max(times, default=None),
            sum((r["deaths_direct"] or 0) + (r["deaths_indirect"] or 0) for r in members),
            sum((r["damage_property_usd"] or 0) + (r["damage_crops_usd"] or 0) for r in members),
        ))
    return found


def _event(n, lat, lon, minute, episode=None, zone="CST-6", **more):
    at = None if minute is None else datetime(2024, 5, 1) + timedelta(minutes=minute)
    point = [None if x is None else Decimal(str(x)) for x in (lat, lon)]
    return {"event_id": str(n), "begin_lat": point[0], "begin_lon": point[1], "begin_date_time": at,
            "episode_id": episode, "cz_timezone": zone, **more}


def test_links_by_place_time_and_episode(spark):
    rows = [
        _event(1, 35, -97, 0, "a", state="OHIO", deaths_direct=1),
        _event(2, 35.4, -97, 60, state="IOWA", damage_crops_usd=Decimal(5)),  # 44 km and an hour from 1
        _event(3, 35.4, -97, 121),  # an hour and a minute from 2
        _event(4, 0, 0, 5000, "a", state="OHIO"),  # far away, but of the same episode as 1
        _event(5, 35, -97, 0, zone="CST"),  # no time in UTC
        _event(6, None, None, 0, ""), _event(7, None, None, 0, ""),  # empty episodes link nothing
        _event(8, 91, 0, 0), _event(9, 91, 0, 0),  # no valid point
        _event(10, 10, 180, 0), _event(11, 10, -180, 30), _event(12, 10.1, -179.8, 59),  # across the date line
        _event(13, 89.8, 0, 0), _event(14, 89.8, 180, 0), _event(15, 90, 77, 0),  # around the pole
    ]
    found = storm_systems(_silver(spark, rows)).collect()
    assert sorted((row.system_id, row.event_count) for row in found) == [
        ("1", 3), ("10", 3), ("13", 3), ("3", 1), ("5", 1), ("6", 1), ("7", 1), ("8", 1), ("9", 1),
    ]
    assert {tuple(row) for row in found} == _expected(rows)


@pytest.mark.parametrize("middle", [(35, -97), (-71, 179.5), (89.5, 0)])
def test_same_systems_as_comparing_all_pairs(spark, middle):
    draw = random.Random(str(middle))
    rows = []
    for n in range(250):
        lat = min(round(middle[0] + draw.uniform(-2, 2), 2), 90)
        spread = 3 if middle[0] < 80 else 180
        lon = (middle[1] + draw.uniform(-spread, spread) + 180) % 360 - 180
        rows.append(_event(n, lat, round(lon, 2), draw.randrange(1500), draw.choice([None, None, None, str(n % 50)]),
                           draw.choice(["CST-6", "EST-5"]), deaths_indirect=1, state=draw.choice(["OHIO", None])))
    found = {tuple(row) for row in storm_systems(_silver(spark, rows)).collect()}
    assert 20 < len(found) < 240
    assert found == _expected(rows)


def test_no_events(spark):
    assert storm_systems(_silver(spark, [])).count() == 0


def test_every_event_is_in_one_system(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    events = [row.asDict() for row in layers.dedup_events(spark, folder).collect()]
    found = compare.rows_of_spark(oversight.storm_systems(spark, folder))
    assert set(found) == {tuple(compare._norm(v) for v in row) for row in _expected(events)}
    assert sum(row[1] for row in found) == len(events)


def test_a_place_looks_into_few_tiles(spark):
    places = spark.range(2000).selectExpr(
        "id AS cell", "id AS slot", "25 + id * 0.0123 AS lat", "-120 + id * 0.0271 AS lon", "0L AS last"
    )
    assert _looks(places, 0.9).count() < 8 * 2000
