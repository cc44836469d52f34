"""Staged files processed as a stream, through the silver and gold rules.

The stream reads a folder that receives landing rows (one staged file per
row: path, modification time, CSV bytes) as Parquet files. Spark's file
source records in its checkpoint which files each micro-batch took, and a
micro-batch writes its silver and gold rows to folders named after its batch
id. A batch that is replayed after a restart therefore overwrites its own
output instead of adding to it, and every staged file lands exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall import schemas
from squall.plans.layers import build_gold, build_silver
from squall.sources.staged import land_staged_files
from squall.sources.tables import read_table, table_exists, write_table


# Columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def process_arrivals(batch: DataFrame, batch_id: int, root: str) -> None:
    """Land one micro-batch of staged files and append its silver and gold rows."""
    landed = land_staged_files(batch)
    silver = build_silver(landed, carry=["source_file", "source_year"])
    silver_path = f"{root}/silver/batch_id={batch_id}"
    write_table(silver, silver_path)
    stored = read_table(batch.sparkSession, silver_path)
    write_table(build_gold(stored, carry=["source_year"]), f"{root}/gold/batch_id={batch_id}")


def arrival_stream(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    checkpoint: str,
    files_per_batch: int = 1,
    after_batch: Callable[[int], None] | None = None,
    source: str = "landing",
) -> DataFrame:
    """Process every staged file in ``landing_dir`` not yet processed, then stop.

    With ``source="landing"`` the folder receives landing rows as Parquet
    files; with ``source="stage"`` it receives the CSV files themselves,
    read with Spark's ``binaryFile`` source. Files are taken in modification
    order, ``files_per_batch`` at a time.
    ``after_batch`` is called with each batch id once the batch's tables are
    written (for progress reporting); an error it raises stops the stream
    before the batch is committed, and the next run with the same
    ``checkpoint`` replays that batch. Returns the stored gold rows of all
    processed files.
    """
    if source == "landing":
        stream = (
            spark.readStream.schema(schemas.LANDING_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir)
        )
    elif source == "stage":
        stream = (
            spark.readStream.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .option("pathGlobFilter", "*.csv")
            .option("maxFilesPerTrigger", files_per_batch)
            .load(landing_dir)
            .select(F.col("path").alias("file_path"), F.col("modificationTime").alias("modified_at"), "content")
        )
    else:
        raise ValueError(f"source must be 'landing' or 'stage', not {source!r}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_arrivals(batch, batch_id, root)
        if after_batch is not None:
            after_batch(batch_id)

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stored_stream_gold(spark, root)


def stored_stream_gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows appended by the stream so far, in the typed 22-column schema."""
    path = f"{root}/gold"
    if not table_exists(spark, path):
        return spark.createDataFrame([], schemas.GOLD_SCHEMA)
    return read_table(spark, path).select(*schemas.GOLD_COLUMNS)
