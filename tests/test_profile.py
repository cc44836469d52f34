"""Profiling operators that have no reference SQL, checked against exact answers."""

import os

import pytest
from pyspark.sql import functions as F

from squall.functions import damage_status, damage_token_class
from squall.operators import profile
from squall.plans.layers import build_silver


def test_approx_distinct_within_five_percent_and_exact_when_small(spark, data_root):
    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_root, folder, "storm_details.parquet")
        if not os.path.exists(path):
            continue
        raw = spark.read.parquet(path)
        approx = {r[0]: r[1] for r in profile.approx_distinct_counts(raw).collect()}
        exact = {r[0]: r[1] for r in profile.distinct_counts(raw).collect()}
        assert set(approx) == set(exact) == set(raw.columns)
        for col, n in exact.items():
            if n <= 100:
                assert approx[col] == n, col
            else:
                assert abs(approx[col] - n) / n <= 0.05, col


def test_approx_distinct_on_a_wide_range(spark):
    df = spark.range(0, 200_000).select((F.col("id") % 150_000).cast("string").alias("v"),
                                         (F.col("id") % 7).cast("string").alias("w"))
    got = {r[0]: r[1] for r in profile.approx_distinct_counts(df).collect()}
    assert got["w"] == 7
    assert abs(got["v"] - 150_000) / 150_000 <= 0.05


def test_template_texts_counts_exact_repeats(spark):
    # Narratives are made up for the test.
    rows = [("Storm moved east.",)] * 12 + [("storm moved east.",)] * 12 + [("Once.",), (None,)] + \
        [("Two\\nlines ",)] * 10
    df = spark.createDataFrame(rows, "EVENT_NARRATIVE string")
    found = profile.template_texts(df, "EVENT_NARRATIVE", 10).collect()
    got = sorted((r["narrative"], r["repeat_count"]) for r in found)
    assert got == [("Storm moved east.", 12), ("Two\\nlines ", 10), ("storm moved east.", 12)]


def test_duplicate_key_count_and_value_counts(spark):
    # Made-up ids, some repeated.
    df = spark.createDataFrame([("1",), ("1",), ("1",), ("2",), ("3",), ("3",)], "EVENT_ID string")
    row = profile.duplicate_key_count(df, "EVENT_ID").first()
    assert (row["duplicate_rows"], row["distinct_ids"], row["ids_repeated"]) == (3, 3, 2)


def test_damage_token_classes_by_hand(spark):
    classes = {
        None: "null", "0.00K": "0.00K", "0": "other_zero", "0.00": "other_zero", "0K": "other_zero",
        "0.00k": "other_zero", "0.00M": "other_zero", "1.50K": "K", "2k": "K", "2.30M": "M", "7.00B": "B", "1KK": "K",
        "0.000001K": "K", "0.001": "other", "12": "other", "abc": "other", "5H": "other", "xM": "other", "K": "other",
        "": "other", "1,000K": "other", "9" * 31: "other",
    }
    tokens = spark.createDataFrame([(token,) for token in classes], "DAMAGE_CROPS string")
    found = {row.token_class: row.token_count for row in profile.token_distribution(tokens, ["DAMAGE_CROPS"]).collect()}
    assert found == {name: list(classes.values()).count(name) for name in classes.values()}
    one_by_one = tokens.select("DAMAGE_CROPS", damage_token_class("DAMAGE_CROPS")).collect()
    assert dict(map(tuple, one_by_one)) == classes


def test_amounts_too_large_are_reported_and_still_stop_the_build(spark, data_root):
    # Made-up amounts: 31 digits, one whose dollars are too large, one that just fits.
    amounts = ["9" * 31, "9" * 29 + "B", "9" * 22 + "B", "abc", "5K", None]
    storm = spark.read.parquet(os.path.join(data_root, "sf0.001", "storm_details.parquet")).limit(1)
    raw = storm.drop("DAMAGE_CROPS").crossJoin(spark.createDataFrame([(a,) for a in amounts], "DAMAGE_CROPS string"))
    found = profile.cast_validity(raw).where("column_name = 'DAMAGE_CROPS'").first()
    assert (found.parsed, found.failed, found.missing) == (2, 3, 1)
    failures = profile.cast_failures(raw).where("column_name = 'DAMAGE_CROPS'").collect()
    assert sorted(row.raw_value for row in failures) == sorted([amounts[0], amounts[1], "abc"])
    assert raw.select(damage_status("DAMAGE_CROPS")).distinct().count() == 4
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE|out of range"):
        build_silver(raw.where(F.length("DAMAGE_CROPS") == 31)).collect()


def test_approx_distinct_is_exact_for_empty_text_and_few_values(spark):
    values = spark.createDataFrame([("",), (None,), ("a",), ("",)], "v string")
    assert profile.approx_distinct_counts(values).collect() == [("v", 2.0)]
