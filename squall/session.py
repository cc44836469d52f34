"""Session settings the jobs rely on, and the shared folder they store tables in."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# SQL settings every job applies to the session it is given: a UTC session
# clock, ANSI arithmetic (overflow is an error, not a null) and adaptive
# execution, which coalesces small shuffle partitions, splits skewed join
# partitions and turns joins with a small measured side into broadcasts.
REQUIRED_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required SQL settings to ``spark`` and return it."""
    for key, value in REQUIRED_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for stored tables and checkpoints.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``). Only a session with a local master,
    whose executors all run on this machine, gets a fresh temporary folder
    when none is named; on a cluster a missing setting is an error.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="squall-"))
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir or call SparkContext.setCheckpointDir"
        )
    return value.rstrip("/")


def table_dir(spark: SparkSession, name: str, source: str) -> str:
    """The lasting folder, under the shared folder, of the table ``name`` built from ``source``."""
    return f"{shared_dir(spark)}/squall/tables/{name}-{hashlib.md5(source.encode()).hexdigest()[:12]}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of the job ``name``."""
    return f"{shared_dir(spark)}/squall/{name}-{uuid.uuid4().hex[:12]}"
