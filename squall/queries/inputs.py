"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from squall.plans.layers import build_gold, build_silver
from squall.session import configure


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The input table ``name`` of ``data_dir``, after applying the required session settings."""
    configure(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed raw rows (``storm_details``)."""
    return table(spark, data_dir, "storm_details")


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of the landed raw rows."""
    return build_silver(raw(spark, data_dir))


def gold(spark: SparkSession, data_dir: str, scope: str = "states") -> DataFrame:
    """Gold rows of the landed raw rows."""
    return build_gold(silver(spark, data_dir), scope=scope)
