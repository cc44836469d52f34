"""Silver and gold layer builds.

``build_silver`` types every raw row; ``build_gold`` keeps the 50 states and
adds the reporting measures. Both are projections and filters only, so Spark
runs a whole build in the scan's tasks with no shuffle, and stores the result
as Parquet that reports read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from squall import schemas
from squall.operators.clean import clean_events, file_stamp
from squall.operators.mart import to_gold


def build_silver(raw: DataFrame, whole_units: bool = False, carry: list[str] | None = None) -> DataFrame:
    """The 25-column silver rows of raw rows, one per raw row, repeated rows kept.

    ``whole_units=True`` rounds parsed damage numbers and coordinates to whole
    units before use, as a bare integer parse would.
    """
    return clean_events(raw, whole_units=whole_units, carry=carry)


def build_gold(silver: DataFrame, scope: str = "states", carry: list[str] | None = None) -> DataFrame:
    """The 22-column gold rows of silver rows.

    ``scope='states'`` keeps the 50 states; ``scope='all'`` keeps every row
    and classes it as STATE or MARINE.
    """
    return to_gold(silver, scope=scope, carry=carry)


def silver_of(raw: DataFrame) -> DataFrame:
    """Silver rows that keep their file provenance (``source_file``,
    ``source_stamp``), for version-aware work such as deduplication."""
    cols = raw.columns
    carry = ["source_file"]
    if "source_stamp" in cols:
        carry.append("source_stamp")
    silver = build_silver(raw, carry=carry)
    if "source_stamp" not in cols:
        silver = silver.withColumn("source_stamp", file_stamp("source_file"))
    return silver.select(*schemas.SILVER_COLUMNS, "source_file", "source_stamp")
