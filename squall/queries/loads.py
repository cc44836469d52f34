"""Landing and load jobs: staged files into raw, full and incremental
rebuilds, and the upsert of revised events. Loads start from the given tables, so each
run keeps its own in a fresh folder under the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from squall import schemas
from squall.plans import loads
from squall.queries import inputs
from squall.queries.layers import LATEST_GOLD_SQL
from squall.session import run_dir, table_dir
from squall.sources import staged
from squall.sources.tables import materialize_layer


def land_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every staged CSV file into the raw table, partitioned by source year."""
    landed = staged.land_staged_files(inputs.table(spark, data_dir, "landing_files"))
    cols = schemas.SOURCE_COLUMNS + ["source_file", "source_year", "source_stamp"]
    return materialize_layer(landed, table_dir(spark, "landed_files", data_dir), ["source_year"]).select(*cols)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records loaded and rejected per staged file, and in total."""
    return staged.load_reconciliation(inputs.table(spark, data_dir, "landing_files"))


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged files with size, checksum and modification time."""
    return staged.file_inventory(inputs.table(spark, data_dir, "landing_files"))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly full build: raw, silver, gold and the stored check report."""
    return loads.full_refresh(
        inputs.raw(spark, data_dir),
        inputs.table(spark, data_dir, "landing_files"),
        inputs.table(spark, data_dir, "quality_rules"),
        run_dir(spark, "full_refresh"),
    )


def incremental_year_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layers built from the landed rows, then only the new staged files loaded."""
    return loads.incremental_year_load(
        inputs.raw(spark, data_dir),
        inputs.table(spark, data_dir, "landing_files"),
        run_dir(spark, "incremental_year_load"),
    )


def merge_revised_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current events after merging the staged files' rows, newest version per id."""
    return loads.merge_revised_events(
        inputs.raw(spark, data_dir),
        inputs.table(spark, data_dir, "landing_files"),
        run_dir(spark, "merge_revised_events"),
    )


def withdraw_file(
    spark: SparkSession, data_dir: str, file: str = "StormEvents_details-ftp_v1.0_d2025_c20251218.csv"
) -> DataFrame:
    """Gold after a faulty source file is taken back out: its events fall back to earlier versions."""
    store = loads.EventStore(spark, run_dir(spark, "withdraw_file"))
    store.create(inputs.raw(spark, data_dir))
    store.replace_file(file)
    return store.gold()


WITHDRAW_FILE_SQL = LATEST_GOLD_SQL.replace(
    "FROM storm_details WHERE",
    "FROM storm_details WHERE source_file <> 'StormEvents_details-ftp_v1.0_d2025_c20251218.csv' AND",
)
