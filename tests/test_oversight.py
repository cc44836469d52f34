"""Oversight jobs and the event store, on small made-up events with results written by hand."""

from datetime import datetime
from decimal import Decimal

from squall import schemas
from squall.operators import oversight


def _silver(spark, rows):
    """Silver rows, made up, from dicts of the columns that matter."""
    schema = schemas.with_source_file(schemas.SILVER_SCHEMA)
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def test_suspect_damage(spark):
    def event(n, usd, state="OHIO", kind="Hail"):
        return {"event_id": str(n), "damage_property_usd": Decimal(usd), "state": state, "event_type": kind, "source_file": "f"}

    rows = [event(1, 1000), event(2, 2000), event(3, 4000), event(4, 3_000_000), event(5, 0), event(6, 2_999_999, "IOWA")]
    rows += [event(7, 500, None, None), event(8, 500_000, None, None), event(9, 100, None, None)]
    found = oversight.suspect_damage(_silver(spark, rows)).collect()
    # Hail: 1000, 2000, 4000, 2999999 and 3000000 have the median 4000. No type: 100, 500, 500000.
    assert [(r.event_id, r.typical_usd, round(r.state_share, 6)) for r in found] == [("8", 500.0, round(500_000 / 500_600, 6))]
    found = oversight.suspect_damage(_silver(spark, rows[:5] + [event(10, 2500)])).collect()
    assert [(r.event_id, r.typical_usd) for r in found] == [("4", 2500.0)]


def test_office_peak_load(spark):
    def event(n, wfo, begin, end, zone="CST-6"):
        times = [datetime(2024, 5, day, hour) for day, hour in (begin, end)]
        return {"event_id": str(n), "wfo": wfo, "cz_timezone": zone, "begin_date_time": times[0], "end_date_time": times[1]}

    rows = [
        event(1, "FWD", (1, 6), (1, 12)), event(2, "FWD", (1, 12), (1, 18)), event(3, "FWD", (1, 15), (1, 15)),
        event(4, "FWD", (20, 0), (21, 0)), event(5, "FWD", (9, 9), (9, 8)), event(6, "FWD", (9, 9), (9, 10), "CST"),
        event(7, None, (2, 0), (2, 0), "GST10"),
    ]
    found = {r.wfo: tuple(r)[1:] for r in oversight.office_peak_load(_silver(spark, rows)).collect()}
    assert found == {
        "FWD": (4, 2, datetime(2024, 5, 1, 18), 36 * 3600),
        None: (1, 1, datetime(2024, 5, 1, 14), 0),
    }


def test_restatement_report(spark):
    columns = "event_id string, state string, year int, financial_impact_usd decimal(18,2), injuries_total long, deaths_total long"
    before = [("1", "OHIO", 2024, 5, 0, 0), ("2", "OHIO", 2024, None, 1, 0), ("3", "OHIO", 2024, 7, 0, 0), ("4", "IOWA", None, 1, 0, 0)]
    after = [("1", "OHIO", 2024, 6, 0, 0), ("2", "OHIO", 2024, None, 1, 0), ("3", "IOWA", None, 7, 0, 0), ("4", "IOWA", None, 1, 0, 0),
             ("5", "UTAH", 2025, 9, 0, 0)]
    tables = [
        spark.createDataFrame([(*row[:3], None if row[3] is None else Decimal(row[3]), *row[4:]) for row in rows], columns)
        for rows in (before, after)
    ]
    found = {tuple(row)[:2]: tuple(row)[2:] for row in oversight.restatement_report(*tables).collect()}
    assert found == {
        ("OHIO", 2024): (3, 2, 0, 1, 1, 12, 6),
        ("IOWA", None): (1, 2, 1, 0, 0, 1, 8),
        ("UTAH", 2025): (0, 1, 1, 0, 0, 0, 9),
    }
