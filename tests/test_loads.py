"""Loads are repeatable: an incremental load equals a full rebuild, reruns
change nothing, merges are idempotent and a restarted stream neither loses
nor repeats a file."""

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from squall import schemas
from squall.operators import clean
from squall.plans.layers import build_gold, build_silver
from squall.sources import tables


def _inputs(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    storm = spark.read.parquet(f"{d}/storm_details.parquet")
    landing = spark.read.parquet(f"{d}/landing_files.parquet")
    rules = spark.read.parquet(f"{d}/quality_rules.parquet")
    return storm, landing, rules


def _staged(spark, files):
    """Staged CSV files made up for the test: {path: [(event id, state), ...]}."""
    rows = []
    for path, events in files.items():
        lines = [",".join(schemas.SOURCE_COLUMNS)]
        for event_id, state in events:
            known = {"EVENT_ID": event_id, "STATE": state, "YEAR": "2031", "EVENT_TYPE": "Hail"}
            lines.append(",".join(known.get(c, "") for c in schemas.SOURCE_COLUMNS))
        rows.append((path, dt.datetime(2031, 1, 1), bytearray("\n".join(lines).encode())))
    return spark.createDataFrame(rows, "file_path string, modified_at timestamp, content binary")


def test_a_rebuilt_layer_replaces_the_last_one(spark, scratch):
    path = f"{scratch}/layer"
    first = tables.materialize_layer(spark.range(5).withColumn("part", F.col("id") % 2), path, ["part"])
    # The next build reads the table it replaces.
    second = tables.materialize_layer(first.where("id > 1"), path, ["part"])
    assert (first.count(), second.count()) == (5, 3)
    # A stop half-way through a build leaves the second one current.
    tables.write_table(spark.range(1).withColumn("part", F.lit(0)), f"{path}/slot=0", ["part"])
    assert tables.current_slots(spark, path) == {0: 1}
    assert tables.materialize_layer(second.where("id > 9"), path, ["part"]).count() == 0
    assert sorted(name for name in os.listdir(path) if name.startswith("slot")) == ["slot=0", "slot=1"]


def test_dedup_keeps_newest_stamp(spark):
    # Versions of made-up events.
    rows = [("1", "a_d2024_c20250401.csv", "20250401", "old"), ("1", "a_d2024_c20251218.csv", "20251218", "new"),
            ("1", "a_d2024_c20251218.csv", "20251218", "new"), ("2", "b.csv", None, "only"), (None, "c", "1", "x")]
    df = spark.createDataFrame(rows, "event_id string, source_file string, source_stamp string, v string")
    got = sorted((r["event_id"], r["v"]) for r in clean.dedup_events(df).collect())
    assert got == [("1", "new"), ("2", "only")]
