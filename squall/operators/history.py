"""What changes between the files of a source: event versions and yearly drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squall import schemas
from squall.operators.clean import file_year


def event_history(silver: DataFrame) -> DataFrame:
    """Every version of each event with the file stamps between which it was valid.

    ``silver`` carries ``source_file`` and ``source_stamp``. A file opens a new
    version only when it changes a silver column; an event that a later file
    leaves out stays valid. Rows without an event id are left out.

    Copies inside a file are combined before the shuffle, so an event's group
    holds at most one row per file.
    """
    columns = schemas.SILVER_COLUMNS
    content = F.struct(*[c for c in columns if c != "event_id"])
    files = (
        silver.where(F.col("event_id").isNotNull())
        .groupBy("event_id", "source_stamp", "source_file")
        .agg(F.max(content).alias("content"))
    )
    in_order = Window.partitionBy("event_id").orderBy("source_stamp", "source_file")
    versions = files.withColumn("before", F.lag("content").over(in_order)).where(
        ~F.col("content").eqNullSafe(F.col("before"))
    )
    return versions.select(
        *["event_id" if c == "event_id" else F.col(f"content.{c}").alias(c) for c in columns],
        F.row_number().over(in_order).alias("version"),
        F.col("source_stamp").alias("valid_from"),
        F.lead("source_stamp").over(in_order).alias("valid_to"),
        F.lead(F.lit(True)).over(in_order).isNull().alias("is_current"),
    )


def source_drift(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per data year and column: missing share, distinct values, and how many came and went.

    The data year is the one in the file name; rows of files without one are
    left out. Values compare as written and empty text counts as missing. Each
    distinct value is shuffled once with the list of years that hold it, so a
    value in a third of all rows costs no more than a rare one.
    """
    columns = columns or schemas.SOURCE_COLUMNS
    rows = raw.select(file_year("source_file").alias("source_year"), *columns).where("source_year is not null")

    def filled(c: str):
        return F.col(c).isNotNull() & (F.col(c) != "")

    totals = rows.groupBy("source_year").agg(
        F.count(F.lit(1)).alias("row_count"), F.array(*[F.count_if(filled(c)) for c in columns]).alias("filled")
    )
    by_year = Window.orderBy("source_year")  # one row per year
    totals = totals.select(
        "*", F.lag("source_year").over(by_year).alias("year_before"), F.lead("source_year").over(by_year).alias("year_after")
    )
    years = totals.select("source_year", "year_after")

    cells = F.array(*[F.struct(F.lit(i).alias("position"), F.col(c).alias("value")) for i, c in enumerate(columns)])
    values = (
        rows.select("source_year", F.inline(cells))
        .where("value != ''")
        .groupBy("position", "value")
        .agg(F.collect_set("source_year").alias("years"))
        .select("position", "years", F.explode("years").alias("source_year"))
        .join(years, "source_year")
    )
    is_new = (F.col("source_year") == F.array_min("years")).cast("long")
    is_gone = (~F.array_contains("years", F.col("year_after"))).cast("long")
    changes = F.array(
        F.struct(F.col("source_year").alias("year"), F.lit(1).cast("long").alias("found"), is_new.alias("new"),
                 F.lit(0).cast("long").alias("gone")),
        F.struct(F.col("year_after").alias("year"), F.lit(0).cast("long").alias("found"),
                 F.lit(0).cast("long").alias("new"), is_gone.alias("gone")),
    )
    changed = (
        values.select("position", F.inline(changes))
        .where("year is not null")
        .groupBy(F.col("year").alias("source_year"), "position")
        .agg(*[F.sum(c).alias(c) for c in ("found", "new", "gone")])
    )
    names = F.array(*[F.lit(c) for c in columns])
    report = totals.select(
        "source_year", "row_count", "year_before", F.posexplode("filled").alias("position", "filled")
    ).join(changed, ["source_year", "position"], "left")
    return report.select(
        "source_year",
        F.get(names, F.col("position")).alias("column_name"),
        "row_count",
        ((F.col("row_count") - F.col("filled")) / F.col("row_count")).alias("missing_share"),
        F.coalesce("found", F.lit(0)).cast("long").alias("distinct_count"),
        F.coalesce("new", F.lit(0)).cast("long").alias("new_values"),
        F.when(F.col("year_before").isNotNull(), F.coalesce("gone", F.lit(0)).cast("long")).alias("gone_values"),
    )
