"""Invariants between layers and reports on the odd-rows copy of the tables."""

import os

from pyspark.sql import functions as F

from squall.operators import reports
from squall.plans.layers import build_gold, build_silver


def _layers(spark, data_root):
    folder = "odd" if os.path.isdir(os.path.join(data_root, "odd")) else "sf0.001"
    raw = spark.read.parquet(os.path.join(data_root, folder, "storm_details.parquet"))
    silver = build_silver(raw)
    return raw, silver, build_gold(silver)


def test_layers_keep_rows_and_ids(spark, data_root):
    raw, silver, gold = _layers(spark, data_root)
    assert silver.count() == raw.count()
    assert gold.join(silver, "event_id", "left_anti").count() == 0
    assert build_gold(silver, scope="all").count() == silver.count()


def test_unlimited_reports_add_up_to_gold(spark, data_root):
    _, _, gold = _layers(spark, data_root)
    totals = gold.agg(F.count(F.lit(1)).alias("n"), F.sum("severity_risk_score").alias("risk"),
                      F.sum("financial_impact_usd").alias("impact")).first()
    by_state = reports.events_by_state(gold, n=10_000).agg(F.sum("event_count")).first()[0]
    risk = reports.risk_by_state(gold, n=10_000).agg(F.sum("total_risk_score")).first()[0]
    impact = reports.impact_by_type(gold).agg(F.sum("financial_impact_usd")).first()[0]
    months = reports.monthly_activity(gold).agg(F.sum("event_count")).first()[0]
    no_month = gold.where(F.col("month").isNull()).count()
    grand = reports.drilldown(gold).where("level = 3").first()
    assert by_state == totals["n"] and grand["event_count"] == totals["n"]
    assert risk == totals["risk"] and impact == totals["impact"] == grand["financial_impact_usd"]
    assert months + no_month == totals["n"]
    matrix = reports.state_type_matrix(gold).agg(F.sum("event_count")).first()[0]
    assert matrix == gold.where(F.col("event_type").isNotNull()).count()
