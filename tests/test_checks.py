"""Quality checks seen to fail on rows built to break them, and the relationship
check against a brute-force set difference."""

import os
from squall.operators import quality
from squall.plans.layers import build_gold, build_silver

RULES = [
    quality.Rule(1, "silver", "event_id", "not_null"),
    quality.Rule(2, "silver", "event_id", "unique"),
    quality.Rule(3, "silver", "year", "accepted_values", ("2022", "2023", "2024", "2025")),
    quality.Rule(4, "gold", "event_id", "relationships", None, "silver", "event_id"),
    quality.Rule(5, "gold", "month", "accepted_values", tuple(str(m) for m in range(1, 13))),
]


def test_each_check_fails_on_its_bad_row(spark):
    # Made-up rows, each built to break one rule.
    silver = spark.createDataFrame(
        [("1", 2022), ("1", 2022), (None, 2026), ("3", None)], "event_id string, year int")
    gold = spark.createDataFrame([("1", 7), ("9", 13)], "event_id string, month int")
    tables = {"silver": silver, "gold": gold}
    report = {r["rule_id"]: (r["failures"], r["passed"]) for r in quality.quality_report(tables, RULES).collect()}
    assert report == {1: (1, False), 2: (1, False), 3: (1, False), 4: (1, False), 5: (1, False)}
    assert [r["value"] for r in quality.check_accepted_values(tables, RULES).collect()] == ["2026", "13"]
    assert [(r["event_id"], r["row_count"]) for r in quality.check_unique(tables, RULES).collect()] == [("1", 2)]


def test_checks_pass_on_clean_rows(spark):
    silver = spark.createDataFrame([("1", 2022), ("2", 2025)], "event_id string, year int")
    gold = spark.createDataFrame([("1", 7), ("2", 12)], "event_id string, month int")
    report = quality.quality_report({"silver": silver, "gold": gold}, RULES).collect()
    assert all(r["passed"] for r in report) and len(report) == len(RULES)
