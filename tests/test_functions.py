"""Edge cases of the column parsers and gold measures, on rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from squall.functions import damage_usd, parse_storm_timestamp, utc_offset_hours, to_utc
from squall.operators.clean import cast_coordinate, flag_test_events
from squall.operators.mart import to_gold
from squall.plans.layers import build_silver
from squall import schemas

DAMAGE_CASES = [
    (None, Decimal("0"), Decimal("0")),
    ("0", Decimal("0"), Decimal("0")),
    ("0.00", Decimal("0"), Decimal("0")),
    ("0K", Decimal("0"), Decimal("0")),
    ("0.00K", Decimal("0"), Decimal("0")),
    ("0.00M", Decimal("0"), Decimal("0")),
    ("1.00K", Decimal("1000"), Decimal("1000")),
    ("1k", Decimal("1000"), Decimal("1000")),
    ("1KK", Decimal("1000"), Decimal("1000")),
    ("0.01K", Decimal("10"), Decimal("0")),
    ("2.50K", Decimal("2500"), Decimal("3000")),
    ("0.50M", Decimal("500000"), Decimal("1000000")),
    ("7.00B", Decimal("7000000000"), Decimal("7000000000")),
    ("250", Decimal("250"), Decimal("250")),
    ("250.4", Decimal("250.4"), Decimal("250")),
    (" 1.5K", Decimal("1500"), Decimal("2000")),
    ("K", None, None),
    ("xM", None, None),
    ("1,000K", None, None),
    ("", Decimal("0"), Decimal("0")),
    ("abc", Decimal("0"), Decimal("0")),
    ("5H", Decimal("0"), Decimal("0")),
    ("1.00K ", Decimal("0"), Decimal("0")),
]


def test_damage_tokens(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in DAMAGE_CASES], "t string")
    rows = df.select("t", damage_usd("t").alias("exact"), damage_usd("t", whole_units=True).alias("whole")).collect()
    got = {r["t"]: (r["exact"], r["whole"]) for r in rows}
    for token, exact, whole in DAMAGE_CASES:
        assert got[token] == (exact, whole), token


def test_missing_damage_can_stay_null(spark):
    df = spark.createDataFrame([(None,), ("1K",)], "t string")
    got = [r[0] for r in df.select(damage_usd("t", missing_as_zero=False)).collect()]
    assert got == [None, Decimal("1000.00")]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("20-FEB-22 21:18:00", dt.datetime(2022, 2, 20, 21, 18)),
        ("20-feb-22 21:18:00", dt.datetime(2022, 2, 20, 21, 18)),
        ("13-MAR-22 02:30:00", dt.datetime(2022, 3, 13, 2, 30)),
        ("31-FEB-22 00:00:00", None),
        ("20-FEB-22 24:00:00", None),
        ("20-FEB-22 23:59:60", None),
        ("2022-02-20 21:18:00", None),
        ("2-FEB-22 21:18:00", None),
        ("", None),
        (None, None),
    ],
)
def test_storm_timestamps(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_storm_timestamp("t")).first()[0] == expected


def test_timestamps_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        df = spark.createDataFrame([("13-MAR-22 02:30:00",)], "t string")
        assert df.select(parse_storm_timestamp("t")).first()[0] == dt.datetime(2022, 3, 13, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_timezone_offsets(spark):
    df = spark.createDataFrame([("CST-6",), ("GST10",), ("CST",), (None,)], "z string")
    rows = df.select(utc_offset_hours("z").alias("o"),
                     to_utc(F.lit(dt.datetime(2022, 2, 20, 21, 18)).cast("timestamp_ntz"),
                            utc_offset_hours("z")).alias("u")).collect()
    assert [r["o"] for r in rows] == [-6, 10, None, None]
    assert rows[0]["u"] == dt.datetime(2022, 2, 21, 3, 18)
    assert rows[2]["u"] is None


def test_coordinates_and_test_ids(spark):
    df = spark.createDataFrame([("-97.5", "999902"), ("N/A", "1999000"), (None, None)], "lon string, id string")
    rows = df.select(cast_coordinate("lon").alias("c"), cast_coordinate("lon", True).alias("w"),
                     flag_test_events("id").alias("t")).collect()
    assert rows[0]["c"] == Decimal("-97.500000") and rows[0]["w"] == Decimal("-98")
    assert rows[1]["c"] is None
    assert [r["t"] for r in rows] == [True, False, None]


def _raw(spark, rows):
    # Event rows made up for the test; unspecified columns are null.
    cols = schemas.RAW_COLUMNS
    data = []
    for r in rows:
        base = {c: None for c in cols}
        base.update({"EVENT_ID": "1", "STATE": "TEXAS", "YEAR": "2022", "EVENT_TYPE": "Hail",
                     "BEGIN_DATE_TIME": "20-FEB-22 21:18:00", "source_file": "x_d2022_c20240101.csv"})
        base.update(r)
        data.append(tuple(base[c] for c in cols))
    return spark.createDataFrame(data, schemas.RAW_SCHEMA)


def test_gold_measures(spark):
    raw = _raw(spark, [
        {"DAMAGE_PROPERTY": "1.00M", "DAMAGE_CROPS": "2.00K", "INJURIES_DIRECT": "2", "INJURIES_INDIRECT": None,
         "DEATHS_DIRECT": "1", "DEATHS_INDIRECT": "1"},
        {"EVENT_ID": "2", "DAMAGE_PROPERTY": "xK", "DEATHS_DIRECT": "1"},
        {"EVENT_ID": "3", "DEATHS_DIRECT": "3000"},
        {"EVENT_ID": "4", "STATE": "Texas"},
        {"EVENT_ID": "5", "STATE": "GUAM"},
        {"EVENT_ID": "6", "STATE": "LAKE ERIE", "EVENT_TYPE": "Tornado"},
    ])
    gold = {r["event_id"]: r for r in to_gold(build_silver(raw)).collect()}
    assert set(gold) == {"1", "2", "3"}
    assert gold["1"]["financial_impact_usd"] == Decimal("1002000.00")
    assert gold["1"]["severity_risk_score"] == Decimal("3202000.00")
    assert gold["1"]["month"] == 2 and gold["1"]["month_name"] == "February"
    assert gold["2"]["deaths_total"] == 1
    assert gold["2"]["financial_impact_usd"] is None and gold["2"]["severity_risk_score"] is None
    assert gold["3"]["severity_risk_score"] == Decimal("3000000000.00")
    everything = {r["event_id"]: r for r in to_gold(build_silver(raw), scope="all").collect()}
    assert everything["6"]["state_type"] == "MARINE" and everything["5"]["state_type"] == "STATE"
    assert everything["6"]["is_tornado"] is True


def test_gold_overflow_fails_the_job(spark):
    raw = _raw(spark, [{"DAMAGE_PROPERTY": "10000000B"}])
    with pytest.raises(Exception, match="decimal"):
        to_gold(build_silver(raw)).collect()


def test_silver_keeps_every_row(spark):
    raw = _raw(spark, [{}, {}, {"EVENT_ID": None}, {"YEAR": "two"}])
    silver = build_silver(raw)
    assert silver.count() == 4
    assert silver.columns == schemas.SILVER_COLUMNS


def test_dataframe_operators_by_name(spark):
    from squall.operators import clean, mart

    raw = _raw(spark, [{"DAMAGE_PROPERTY": "2.50K", "INJURIES_DIRECT": "2.5", "BEGIN_LAT": "35.1234567",
                        "source_file": "StormEvents_details-ftp_v1.0_d2022_c20240716.csv"}])
    df = clean.cast_coordinates(clean.cast_counts(clean.parse_timestamps(clean.normalize_damage(raw))))
    row = df.first()
    assert row["DAMAGE_PROPERTY"] == Decimal("2500.00")
    assert row["INJURIES_DIRECT"] == 3
    assert row["BEGIN_LAT"] == Decimal("35.123457")
    assert row["BEGIN_DATE_TIME"] == dt.datetime(2022, 2, 20, 21, 18)
    meta = clean.ingest_metadata(raw).first()
    assert (meta["source_year"], meta["source_stamp"]) == (2022, "20240716")
    silver = build_silver(raw)
    extra = mart.casualty_totals(mart.calendar_parts(mart.flag_event_families(silver))).first()
    got = (extra["month"], extra["month_name"], extra["is_tornado"], extra["injuries_total"])
    assert got == (2, "February", False, 3)


def test_union_prune_and_type_contract(spark):
    from squall.operators import clean, mart

    a = _raw(spark, [{"EVENT_ID": "1", "source_file": "x_d2022_c20240716.csv"}])
    b = _raw(spark, [{"EVENT_ID": "1", "source_file": "x_d2023_c20250120.csv"}, {"EVENT_ID": "2"}])
    both = clean.union_years(a, b)
    assert both.count() == 3
    kept = clean.drop_junk_columns(both)
    assert kept.columns == schemas.KEPT_COLUMNS and kept.count() == 3
    gold = to_gold(build_silver(both)).withColumn("month", F.col("month").cast("bigint"))
    typed = mart.apply_type_contract(gold)
    assert typed.schema.simpleString() == schemas.GOLD_SCHEMA.simpleString()
    zones = spark.createDataFrame([("LAKE ERIE",), ("GUAM",), (None,)], "state string")
    assert [r[0] for r in zones.select(mart.classify_state_type("state")).collect()] == ["MARINE", "STATE", "STATE"]
