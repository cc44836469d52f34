"""Stored layer tables: Parquet folders written and read back by path."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

# The log of a table that is rebuilt: which slot of a bucket each rebuild made current.
LOG_SCHEMA = T.StructType([
    T.StructField("bucket", T.IntegerType()), T.StructField("slot", T.IntegerType()), T.StructField("entry", T.LongType()),
])


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
    replace_partitions: bool = False,
) -> None:
    """Store ``df`` as Parquet at ``path``.

    An overwrite replaces the whole table, unless ``replace_partitions`` is
    set: then only the partitions present in ``df`` are replaced and every
    other partition is left as it is.
    """
    writer = df.write.mode(mode)
    if replace_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table; a schema fixes partition-column types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def store(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the stored table, which cuts the
    lineage: later work reads the files, not the plan that made them."""
    write_table(df, path, partition_by)
    return read_table(df.sparkSession, path, df.schema)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable table."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def materialize_layer(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Rebuild the table at ``path`` from ``df`` and return it.

    The table has two slots. A rebuild writes the one that isn't current and then makes
    it so by an entry in the table's log, written last. Readers therefore see the old rows
    or the new ones, never half a table; a stopped rebuild changes nothing; and no more than
    two copies are kept. ``df`` may read the table itself. One rebuild runs at a time, and
    whoever reads the table across two rebuilds has to open it again.

    ``check`` is given the new rows as stored, before readers see them. If it raises an
    error, the table stays as it was.
    """
    spark = df.sparkSession
    log = _log(spark, path)
    slots = _turn_over(log, [0])
    stored = store(df, f"{path}/slot={slots[0]}", partition_by)
    if check is not None:
        check(stored)
    _make_current(spark, path, log, slots)
    return stored


def _log(spark: SparkSession, path: str) -> dict[int, tuple[int, int]]:
    """The newest (entry, slot) of each bucket in the log of the table at ``path``."""
    try:
        log = read_table(spark, f"{path}/_log", LOG_SCHEMA)
    except AnalysisException:  # no log yet
        return {}
    newest = log.groupBy("bucket").agg(F.max(F.struct("entry", "slot")).alias("newest"))
    return {bucket: tuple(entry_and_slot) for bucket, entry_and_slot in newest.collect()}


def current_slots(spark: SparkSession, path: str) -> dict[int, int]:
    """The current slot of each bucket of the table at ``path``; a layer has the one bucket 0."""
    return {bucket: slot for bucket, (_, slot) in _log(spark, path).items()}


def _turn_over(log: dict[int, tuple[int, int]], buckets: list[int]) -> dict[int, int]:
    """For each of ``buckets`` the slot that isn't current."""
    return {bucket: 1 - log[bucket][1] if bucket in log else 0 for bucket in buckets}


def _make_current(spark: SparkSession, path: str, log: dict[int, tuple[int, int]], slots: dict[int, int]) -> None:
    entry = max((entry for entry, _ in log.values()), default=-1) + 1
    rows = spark.createDataFrame([(bucket, slot, entry) for bucket, slot in slots.items()], LOG_SCHEMA)
    write_table(rows.coalesce(1), f"{path}/_log", mode="append")


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket, from 0, that rows with this key lie in."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _slot_of(bucket: str, slots: dict[int, int]) -> Column:
    """The slot that ``slots`` gives a row's bucket, -1 for buckets that it doesn't list."""
    listed = [F.lit(slots.get(i, -1)) for i in range(max(slots, default=0) + 1)]
    return F.coalesce(F.get(F.array(*listed), F.col(bucket)), F.lit(-1))


def write_buckets(df: DataFrame, path: str, touched: list[int]) -> None:
    """Replace the ``touched`` buckets of the table at ``path`` by the rows of ``df``.

    ``df`` has a column ``bucket``. Other buckets stay as they are. Like a layer, every
    bucket has two slots, so ``df`` may read the table itself. Each touched bucket also gets
    a row that isn't ``present``, so that one which loses all its rows is replaced too.
    """
    log = _log(df.sparkSession, path)
    slots = _turn_over(log, touched)
    marks = df.sparkSession.createDataFrame([(bucket, False) for bucket in touched], "bucket int, present boolean")
    rows = df.withColumn("present", F.lit(True)).unionByName(marks, allowMissingColumns=True)
    rows = rows.repartition("bucket").withColumn("slot", _slot_of("bucket", slots))
    write_table(rows, f"{path}/rows", ["bucket", "slot"], replace_partitions=True)
    _make_current(df.sparkSession, path, log, slots)


def read_buckets(spark: SparkSession, path: str, schema: T.StructType, only: list[int] | None = None) -> DataFrame:
    """The current rows of the table at ``path``, or of some of its buckets. Other files aren't read."""
    slots = {b: slot for b, slot in current_slots(spark, path).items() if only is None or b in only}
    if not slots:
        return spark.createDataFrame([], schema)
    added = {"present": T.BooleanType(), "bucket": T.IntegerType(), "slot": T.IntegerType()}
    placed = T.StructType([*schema.fields, *[T.StructField(name, kind) for name, kind in added.items()]])
    rows = read_table(spark, f"{path}/rows", placed).where("present")
    return rows.where(F.col("slot") == _slot_of("bucket", slots)).select(*schema.names)
