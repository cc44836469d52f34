"""Reading, storing and numbering helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squall.session import configure, run_dir

# Arrow batches sent to Python are cut at this size, so a batch of very long
# texts takes no more memory than a batch of short ones.
ARROW_BATCH_BYTES = 4 << 20

# Words are runs of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

# A group is numbered in this many chunks, each small enough for one task.
CHUNKS = 1024


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the corpus operators rely on and return ``spark``."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))
    return spark


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The input table ``name`` of the folder ``data_dir``."""
    return prepare(spark).read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder on the shared storage and read it back.

    What follows restarts from the files when an executor is lost, and several
    readers share one computation.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str = "text") -> Column:
    """The text column with null read as empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def running_total(rows: DataFrame, group: str, value: str, order: list[str]) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the earlier rows of the row's group.

    Rows of a group are ordered by a hash of the ``order`` columns. The group
    is cut into ``CHUNKS`` ranges of that hash; each range is summed in its own
    task and starts at the total of the ranges before it, so a group that holds
    a third of all rows is still numbered by many tasks. ``group`` must not be
    null. Rows equal in every ``order`` column are numbered in any order.
    ``rows`` is read twice, so store it first if it is costly.
    """
    place = F.xxhash64(*order)
    rows = rows.withColumn("place", place).withColumn("chunk", F.pmod("place", F.lit(CHUNKS)))
    earlier = Window.partitionBy(group).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(group, "chunk")
        .agg(F.sum(value).alias("chunk_total"))
        .withColumn("chunk_start", F.coalesce(F.sum("chunk_total").over(earlier), F.lit(0)))
        .drop("chunk_total")
    )
    inside = (
        Window.partitionBy(group, "chunk")
        .orderBy("place", *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        rows.join(starts, [group, "chunk"])
        .withColumn("before", F.col("chunk_start") + F.sum(value).over(inside) - F.col(value))
        .drop("place", "chunk", "chunk_start")
    )
