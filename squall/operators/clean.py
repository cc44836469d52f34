"""Raw-to-silver operators: provenance, column pruning, typing and flags.

All of them are narrow projections or filters, so a silver build never
shuffles and runs in the scan's own tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squall import schemas
from squall.functions import damage_usd, parse_number, parse_storm_timestamp, parse_whole_number
from squall.functions.numbers import round_half_away

FILE_YEAR_PATTERN = r"_d([0-9]+)"
FILE_STAMP_PATTERN = r"_c([0-9]{8})"


def file_year(name: Column | str) -> Column:
    """Data year of a details file name, the integer after ``_d``."""
    name = F.col(name) if isinstance(name, str) else name
    digits = F.regexp_extract(name, FILE_YEAR_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def file_stamp(name: Column | str) -> Column:
    """Creation stamp of a details file name, the 8 digits after ``_c``."""
    name = F.col(name) if isinstance(name, str) else name
    digits = F.regexp_extract(name, FILE_STAMP_PATTERN, 1)
    return F.when(digits != "", digits)


def with_provenance(df: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Add ``source_year`` and ``source_stamp`` parsed from the file name."""
    return df.withColumn("source_year", file_year(file_col)).withColumn(
        "source_stamp", file_stamp(file_col)
    )


def bronze_year_view(raw: DataFrame, year: int, file_col: str = "source_file") -> DataFrame:
    """Raw rows of one data year, chosen by the file name, unchanged.

    The ``YEAR`` column is not consulted, so a row whose ``YEAR`` says
    otherwise still belongs to its file's year. The test is a plain substring
    match that Parquet can evaluate while scanning.
    """
    return raw.where(F.col(file_col).contains(f"_d{int(year)}_"))


def union_years(*frames: DataFrame) -> DataFrame:
    """``UNION ALL`` of yearly frames by column name; duplicates are kept."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def drop_junk_columns(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keep the listed columns (the 24 silver uses by default) and every row."""
    return df.select(*(keep or schemas.KEPT_COLUMNS))


def flag_test_events(id_col: Column | str, prefix: str = schemas.TEST_ID_PREFIX) -> Column:
    """True when the id starts with the test prefix; null for a null id."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return c.startswith(prefix)


def cast_coordinate(c: Column | str, whole_units: bool = False) -> Column:
    """A latitude or longitude as ``decimal(9,6)``; null when not a number."""
    num = parse_number(c)
    if whole_units:
        num = round_half_away(num)
    return num.try_cast("decimal(9,6)")


# Built silver expressions, per Spark application and option set. Building
# them takes a few thousand calls into the JVM; the expressions are immutable,
# so one application reuses them for every silver build.
_SILVER_EXPRESSIONS: dict[tuple[str, bool, bool], list[Column]] = {}


def silver_columns(
    whole_units: bool = False, missing_damage_as_zero: bool = True, spark: SparkSession | None = None
) -> list[Column]:
    """The 25 typed silver columns as expressions over the raw columns.

    With ``spark`` given, the expressions are built once per application.
    """
    if spark is None:
        return _build_silver_columns(whole_units, missing_damage_as_zero)
    key = (spark.sparkContext.applicationId, whole_units, missing_damage_as_zero)
    if key not in _SILVER_EXPRESSIONS:
        _SILVER_EXPRESSIONS[key] = _build_silver_columns(whole_units, missing_damage_as_zero)
    return list(_SILVER_EXPRESSIONS[key])


def _build_silver_columns(whole_units: bool, missing_damage_as_zero: bool) -> list[Column]:
    c = F.col
    return [
        c("EVENT_ID").alias("event_id"),
        c("EPISODE_ID").alias("episode_id"),
        c("STATE").alias("state"),
        parse_whole_number("YEAR", "int").alias("year"),
        c("EVENT_TYPE").alias("event_type"),
        c("CZ_FIPS").alias("cz_fips"),
        c("CZ_NAME").alias("cz_name"),
        c("WFO").alias("wfo"),
        parse_storm_timestamp("BEGIN_DATE_TIME").alias("begin_date_time"),
        parse_storm_timestamp("END_DATE_TIME").alias("end_date_time"),
        c("CZ_TIMEZONE").alias("cz_timezone"),
        parse_whole_number("INJURIES_DIRECT").alias("injuries_direct"),
        parse_whole_number("INJURIES_INDIRECT").alias("injuries_indirect"),
        parse_whole_number("DEATHS_DIRECT").alias("deaths_direct"),
        parse_whole_number("DEATHS_INDIRECT").alias("deaths_indirect"),
        damage_usd("DAMAGE_PROPERTY", missing_damage_as_zero, whole_units).alias("damage_property_usd"),
        damage_usd("DAMAGE_CROPS", missing_damage_as_zero, whole_units).alias("damage_crops_usd"),
        c("SOURCE").alias("source"),
        cast_coordinate("BEGIN_LAT", whole_units).alias("begin_lat"),
        cast_coordinate("BEGIN_LON", whole_units).alias("begin_lon"),
        cast_coordinate("END_LAT", whole_units).alias("end_lat"),
        cast_coordinate("END_LON", whole_units).alias("end_lon"),
        c("EPISODE_NARRATIVE").alias("episode_narrative"),
        c("EVENT_NARRATIVE").alias("event_narrative"),
        flag_test_events("EVENT_ID").alias("is_test_event"),
    ]


def clean_events(
    raw: DataFrame,
    whole_units: bool = False,
    missing_damage_as_zero: bool = True,
    carry: list[str] | None = None,
) -> DataFrame:
    """Type raw rows into silver rows, one output row per input row.

    ``carry`` names extra raw columns (such as ``source_file``) to keep after
    the 25 silver columns.
    """
    extra = [F.col(x) for x in (carry or [])]
    return raw.select(*silver_columns(whole_units, missing_damage_as_zero, raw.sparkSession), *extra)


def dedup_events(
    df: DataFrame,
    key: str = "event_id",
    newest_by: tuple[str, ...] = ("source_stamp", "source_file"),
) -> DataFrame:
    """One row per non-null key: the newest file version wins.

    The newest version has the greatest ``source_stamp``, then the greatest
    ``source_file``; rows still tied come from one file, where a key has one
    version, and the remaining columns settle the choice deterministically.

    It is a ``max`` over a struct that leads with the ordering columns, so
    Spark combines the versions of a key inside each map task before the
    shuffle. A key with very many repeated rows (a file landed twice, say)
    therefore reaches the reducer as one row per map task, never as one huge
    group.
    """
    rest = [c for c in df.columns if c != key and c not in newest_by]
    packed = F.struct(*[F.col(c) for c in (*newest_by, *rest)])
    best = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(packed).alias("_newest"))
    )
    return best.select(*[F.col(key) if c == key else F.col(f"_newest.{c}").alias(c) for c in df.columns])


def exclude_test_events(df: DataFrame, flag: str = "is_test_event") -> DataFrame:
    """Rows whose test flag is false; flagged and unflagged-null rows are left out."""
    return df.where(F.col(flag) == F.lit(False))


def ingest_metadata(raw: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Provenance of landed rows: ``source_year`` and ``source_stamp`` from the file name."""
    return with_provenance(raw, file_col)


def normalize_damage(
    df: DataFrame, cols: list[str] | None = None, missing_as_zero: bool = True, whole_units: bool = False
) -> DataFrame:
    """Replace damage-token columns by their dollar amounts (``decimal(38,2)``)."""
    cols = cols or schemas.DAMAGE_COLUMNS
    return df.withColumns({c: damage_usd(c, missing_as_zero, whole_units) for c in cols})


def parse_timestamps(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace ``DD-MON-YY HH:MM:SS`` columns by wall-clock ``timestamp_ntz`` values."""
    cols = cols or schemas.DATETIME_COLUMNS
    return df.withColumns({c: parse_storm_timestamp(c) for c in cols})


def cast_counts(df: DataFrame, cols: list[str] | None = None, to_type: str = "bigint") -> DataFrame:
    """Replace count columns by whole numbers (rounded half away from zero); bad input is null."""
    cols = cols or schemas.COUNT_COLUMNS
    return df.withColumns({c: parse_whole_number(c, to_type) for c in cols})


def cast_coordinates(df: DataFrame, cols: list[str] | None = None, whole_units: bool = False) -> DataFrame:
    """Replace latitude and longitude columns by ``decimal(9,6)`` values."""
    cols = cols or schemas.COORDINATE_COLUMNS
    return df.withColumns({c: cast_coordinate(c, whole_units) for c in cols})
