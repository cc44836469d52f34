"""The combined results (all dashboard answers, a year's profile) agree with
the single-purpose jobs they gather."""

import os

from pyspark.sql import functions as F

from squall.queries import profile, reports


def test_dashboard_answers_match_their_reports(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    answers = reports.dashboard_questions(spark, d)
    assert sorted(r[0] for r in answers.select("question").distinct().collect()) == list(range(1, 11))
    risk = {(r["state"], r["total_risk_score"]) for r in reports.risk_by_state(spark, d).collect()}
    q9 = {(r["item"], r["value"]) for r in answers.where(F.col("question") == 9).collect()}
    assert q9 == risk
    by_type = {(r["event_type"], r["event_count"]) for r in reports.events_by_type(spark, d).collect()}
    q2 = {(r["item"], int(r["value"])) for r in answers.where(F.col("question") == 2).collect()}
    assert q2 == by_type


def test_year_profile_matches_single_profiles(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    out = profile.profile_raw_year(spark, d, year=2024)
    raw = spark.read.parquet(os.path.join(d, "storm_details.parquet"))
    year_rows = raw.where(F.col("source_file").contains("_d2024_"))
    shape = {r["item"]: r["value"] for r in out.where(F.col("section") == "shape").collect()}
    assert shape == {"row_count": str(year_rows.count()), "column_count": str(len(raw.columns))}
    nulls = {r["column_name"]: int(r["value"]) for r in out.where(F.col("section") == "nulls").collect()}
    assert nulls["EVENT_ID"] == 0
    assert nulls["CATEGORY"] == year_rows.where(F.col("CATEGORY").isNull()).count()
    months = out.where(F.col("section") == "begin_month").agg(F.sum(F.col("value").cast("bigint"))).first()[0]
    invalid = int(out.where((F.col("section") == "dates") & (F.col("column_name") == "BEGIN_DATE_TIME")
                            & (F.col("item") == "invalid_count")).first()["value"])
    assert months + invalid == year_rows.count()
