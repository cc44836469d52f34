"""Hand-written results for small made-up inputs at the edges of the rules."""

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from squall.functions import damage_usd, parse_whole_number
from squall.operators import quality, reports
from squall.session import configure


@pytest.fixture(autouse=True)
def settings(spark):
    configure(spark)


def test_matrix_by_year_fills_empty_cells(spark):
    rows = [("OHIO", 2024, "Hail"), ("OHIO", 2024, "Hail"), ("OHIO", 2025, "Flood"), ("IOWA", 2024, None), ("IOWA", None, "Hail")]
    gold = spark.createDataFrame(rows, "state string, year int, event_type string")
    by_year = {tuple(r)[:3]: tuple(r)[3:] for r in reports.state_type_matrix_by_year(gold).collect()}
    assert by_year == {
        (2024, "OHIO", "Hail"): (2, 1.0),
        (2024, "OHIO", "Flood"): (0, 0.0),
        (2025, "OHIO", "Hail"): (0, 0.0),
        (2025, "OHIO", "Flood"): (1, 1.0),
        (2024, "IOWA", "Hail"): (0, None),
        (2024, "IOWA", "Flood"): (0, None),
        (2025, "IOWA", "Hail"): (0, None),
        (2025, "IOWA", "Flood"): (0, None),
    }
    matrix = {tuple(r)[:2]: tuple(r)[2:] for r in reports.state_type_matrix(gold).collect()}
    assert matrix == {
        ("OHIO", "Hail"): (2, 2 / 3),
        ("OHIO", "Flood"): (1, 1 / 3),
        ("IOWA", "Hail"): (1, 1.0),
        ("IOWA", "Flood"): (0, 0.0),
    }


def test_episode_damage_counts_rows_with_one_unreadable_side(spark):
    rows = [("e", 10, None), ("e", 1, 3), ("f", None, None)]
    silver = spark.createDataFrame(rows, "episode_id string, damage_property_usd int, damage_crops_usd int")
    empty = {c: F.lit(None).cast("string") for c in ("state", "event_type", "begin_date_time", "end_date_time")}
    empty |= {f"{k}_{d}": F.lit(0) for k in ("injuries", "deaths") for d in ("direct", "indirect")}
    got = {r["episode_id"]: r["damage_usd"] for r in reports.episode_summary(silver.withColumns(empty)).collect()}
    assert got == {"e": 14, "f": None}


def test_large_amounts_are_kept_or_fail(spark):
    tokens = [("9999999999999999999", 9999999999999999999), ("1000000000000K", 10**15), ("20000000000000000000B", 2 * 10**28)]
    df = spark.createDataFrame([(t,) for t, _ in tokens], "t string")
    assert [int(r[0]) for r in df.select(damage_usd("t")).collect()] == [n for _, n in tokens]
    count = spark.createDataFrame([("1000000000000000001",), ("9" * 19,)], "t string")
    assert [r[0] for r in count.select(parse_whole_number("t")).collect()] == [1000000000000000001, None]
    with pytest.raises(ArithmeticException):
        spark.createDataFrame([("9" * 40,)], "t string").select(damage_usd("t")).collect()


def test_rules_that_cant_be_evaluated_are_errors(spark):
    tables = {"m": spark.createDataFrame([(1,)], "a int")}
    for rule in (
        quality.Rule(1, "m", "a", "odd"),
        quality.Rule(2, "other", "a", "unique"),
        quality.Rule(3, "m", "b", "unique"),
        quality.Rule(4, "m", "a", "relationships", ref_model="other", ref_column="a"),
    ):
        with pytest.raises(ValueError, match=f"rule {rule.rule_id}"):
            quality.quality_report(tables, [rule])
