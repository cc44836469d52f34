"""Plan shape: layer builds never shuffle, reports aggregate partially before
the shuffle, filters reach the scan, and no Python function runs per row."""

import contextlib
import io
import os

from squall.operators import reports
from squall.plans.layers import build_gold, build_silver


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _raw(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "storm_details.parquet"))


def test_layer_builds_do_not_shuffle(spark, data_root):
    gold = build_gold(build_silver(_raw(spark, data_root)))
    plan = _plan(gold)
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_state_filter_reaches_the_scan(spark, data_root):
    plan = _plan(reports.risk_by_state(build_gold(build_silver(_raw(spark, data_root)))))
    assert "PushedFilters: [In(STATE" in plan
    assert "partial_sum" in plan
    assert "TakeOrderedAndProject" in plan


def test_key_aggregates_combine_before_the_shuffle(spark):
    from pyspark.sql import functions as F

    from squall.operators import clean, quality

    # Made-up versions: one id repeated many times, as a landed-twice file would.
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("event_id"),
        F.lit("f_d2024_c20250401.csv").alias("source_file"),
        F.lit("20250401").alias("source_stamp"),
        F.col("id").alias("v"),
    )
    dedup_plan = _plan(clean.dedup_events(df))
    assert "partial_max" in dedup_plan
    assert dedup_plan.index("partial_max") > dedup_plan.index("Exchange")
    rules = [quality.Rule(1, "m", "event_id", "unique")]
    unique_plan = _plan(quality.check_unique({"m": df}, rules))
    assert "partial_count" in unique_plan
    assert clean.dedup_events(df).count() == 2501
