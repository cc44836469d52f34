"""Layer jobs: bronze views, the silver and gold builds, deduplicated layers,
side tables and lookups.

Layer builds store their table under the session's shared folder and return
the stored table, partitioned by ``source_year`` so that a later load can
rewrite single years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall import schemas
from squall.operators import clean, history, mart, profile
from squall.operators import reports as report_ops
from squall.plans.layers import build_gold as gold_rows
from squall.plans.layers import build_silver as silver_rows
from squall.plans.layers import silver_of
from squall.plans.star import build_star_schema as star_schema
from squall.queries import inputs
from squall.queries.reference_sql import (
    GOLD_ALL_CTE, SILVER_CTE, STATE_FILTER_CONDITION, WITH_GOLD, gold_select, silver_select, sql_list,
)
from squall.session import table_dir
from squall.sources.tables import materialize_layer

def _store_layer(df: DataFrame, data_dir: str, name: str, columns: list[str]) -> DataFrame:
    stored = materialize_layer(df, table_dir(df.sparkSession, name, data_dir), partition_by=["source_year"])
    return stored.select(*columns)


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and type every raw row into the 25-column silver table, stored in full."""
    raw = inputs.raw(spark, data_dir)
    silver = silver_rows(raw, carry=["source_file"])
    silver = silver.withColumn("source_year", clean.file_year("source_file")).drop("source_file")
    return _store_layer(silver, data_dir, "silver_storm_events", schemas.SILVER_COLUMNS)


def build_silver_whole_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver with damage numbers and coordinates rounded to whole units before use."""
    raw = inputs.raw(spark, data_dir)
    return silver_rows(raw, whole_units=True)


def _gold_job(spark: SparkSession, data_dir: str, scope: str, name: str) -> DataFrame:
    raw = inputs.raw(spark, data_dir)
    silver = silver_rows(raw, carry=["source_file"])
    gold = gold_rows(silver, scope=scope, carry=["source_file"])
    gold = gold.withColumn("source_year", clean.file_year("source_file")).drop("source_file")
    return _store_layer(gold, data_dir, name, schemas.GOLD_COLUMNS)


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22-column reporting fact table of the 50 states, stored in full."""
    return _gold_job(spark, data_dir, "states", "gold_storm_events")


def build_gold_all_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold of every silver row, classed STATE or MARINE, stored in full."""
    return _gold_job(spark, data_dir, "all", "gold_storm_events_all_areas")


def bronze_year_view(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Raw rows of one data year, chosen by file name, unchanged."""
    return clean.bronze_year_view(inputs.raw(spark, data_dir), year)


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver reduced to the newest file version of each event id."""
    return clean.dedup_events(silver_of(inputs.raw(spark, data_dir)))


def latest_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold built from the deduplicated silver: each event once, in its newest version."""
    return gold_rows(clean.dedup_events(silver_of(inputs.raw(spark, data_dir))))


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of the star schema, written with its lookups of states, event types and dates."""
    silver = clean.dedup_events(silver_of(inputs.raw(spark, data_dir)))
    lookups = [inputs.table(spark, data_dir, name) for name in ("dim_state", "dim_event_type")]
    return star_schema(silver, *lookups, table_dir(spark, "star_schema", data_dir))["events"]


def exclude_test_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold without the rows flagged as test or placeholder events."""
    return clean.exclude_test_events(inputs.gold(spark, data_dir))


def slice_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold filtered by the dashboard's default slicers."""
    return report_ops.slice_events(
        inputs.gold(spark, data_dir),
        years=[2024, 2025],
        states=["TEXAS", "OKLAHOMA"],
        begin_from="2024-04-01 00:00:00",
        begin_to="2025-09-30 23:59:59",
        flags=["is_tornado", "is_flood"],
    )


def tornado_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tornado side table."""
    return mart.tornado_detail(inputs.raw(spark, data_dir))


def flood_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flood side table."""
    return mart.flood_detail(inputs.raw(spark, data_dir))


def wind_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Magnitude side table."""
    return mart.wind_detail(inputs.raw(spark, data_dir))


def damage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damage tokens split into amount, unit and zero and missing flags."""
    return mart.damage_components(inputs.raw(spark, data_dir))


def normalize_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone offsets and UTC begin and end times of every silver row."""
    return mart.normalize_timezone(inputs.silver(spark, data_dir))


def enrich_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows with state abbreviation and census region."""
    dim = inputs.table(spark, data_dir, "dim_state")
    return mart.enrich_state(inputs.gold(spark, data_dir), dim).select(
        "event_id", "state", "state_abbr", "state_region"
    )


def enrich_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows with their event category."""
    dim = inputs.table(spark, data_dir, "dim_event_type")
    return mart.enrich_event_type(inputs.gold(spark, data_dir), dim).select("event_id", "event_type", "category")


def dropped_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place values the 50-state filter removes, with silver row counts."""
    silver = inputs.silver(spark, data_dir)
    dropped = silver.where(~F.coalesce(F.col("state").isin(schemas.US_STATES), F.lit(False)))
    return dropped.groupBy("state").agg(F.count(F.lit(1)).alias("row_count")).select(
        "state", "row_count", F.coalesce(F.col("state").isin(schemas.MARINE_ZONES), F.lit(False)).alias("is_marine")
    )


def event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each event with its period of validity, stored as a table."""
    versions = history.event_history(silver_of(inputs.raw(spark, data_dir)))
    return materialize_layer(versions, table_dir(spark, "event_history", data_dir))


def flag_template_narratives(spark: SparkSession, data_dir: str, min_repeats: int = 10) -> DataFrame:
    """Silver rows, marked where the event narrative is repeated boilerplate."""
    silver = inputs.silver(spark, data_dir)
    return profile.flag_template_texts(silver, "event_narrative", "is_template_narrative", min_repeats)


# Reference SQL of the layer jobs, over the input tables as DuckDB views.
BUILD_SILVER_SQL = f"WITH {SILVER_CTE}\nSELECT * FROM silver"
BUILD_SILVER_WHOLE_UNITS_SQL = f"SELECT {silver_select(whole_units=True)} FROM storm_details"
BUILD_GOLD_SQL = WITH_GOLD + "SELECT * FROM gold"
BUILD_GOLD_ALL_AREAS_SQL = f"WITH {SILVER_CTE},\n{GOLD_ALL_CTE}\nSELECT * FROM gold_all"
BRONZE_YEAR_VIEW_SQL = "SELECT * FROM storm_details WHERE contains(source_file, '_d2024_')"

_WITH_STAMP = ", source_file, NULLIF(regexp_extract(source_file, '_c([0-9]{8})', 1), '') AS source_stamp"
DEDUP_EVENTS_SQL = f"""
WITH silver_v AS (
  SELECT {silver_select(extra=_WITH_STAMP)}
  FROM storm_details WHERE EVENT_ID IS NOT NULL)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY source_stamp DESC NULLS LAST,
                                source_file DESC NULLS LAST) AS rn
  FROM silver_v) WHERE rn = 1
"""
LATEST_GOLD_SQL = f"""
WITH silver_v AS (
  SELECT {silver_select(extra=_WITH_STAMP)}
  FROM storm_details WHERE EVENT_ID IS NOT NULL),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY source_stamp DESC NULLS LAST,
                                  source_file DESC NULLS LAST) AS rn
    FROM silver_v) WHERE rn = 1)
SELECT {gold_select()} FROM latest WHERE {STATE_FILTER_CONDITION}
"""
BUILD_STAR_SCHEMA_SQL = f"""
WITH newest AS ({DEDUP_EVENTS_SQL}),
named AS (
  SELECT * REPLACE (
    COALESCE((SELECT max(state) FROM dim_state d WHERE d.state = n.state),
             (SELECT min(state) FROM dim_state d WHERE upper(trim(d.state)) = upper(trim(n.state))), state) AS state,
    COALESCE((SELECT max(event_type) FROM dim_event_type d WHERE d.event_type = n.event_type),
             (SELECT min(event_type) FROM dim_event_type d WHERE upper(trim(d.event_type)) = upper(trim(n.event_type))),
             event_type) AS event_type)
  FROM newest n),
gold AS (SELECT {gold_select()} FROM named WHERE {STATE_FILTER_CONDITION})
SELECT *, CAST(begin_datetime AS DATE) AS begin_date FROM gold"""
EXCLUDE_TEST_EVENTS_SQL = WITH_GOLD + "SELECT * FROM gold WHERE is_test_event = false"
SLICE_EVENTS_SQL = WITH_GOLD + """SELECT * FROM gold
WHERE year IN (2024, 2025) AND state IN ('TEXAS', 'OKLAHOMA')
  AND begin_datetime BETWEEN TIMESTAMP '2024-04-01 00:00:00' AND TIMESTAMP '2025-09-30 23:59:59'
  AND (COALESCE(is_tornado, false) OR COALESCE(is_flood, false))"""
TORNADO_DETAIL_SQL = f"""SELECT EVENT_ID AS event_id, source_file, TOR_F_SCALE AS tor_f_scale,
  TRY_CAST((CASE WHEN regexp_full_match(TOR_LENGTH, ' *[+-]?[0-9]+(\\.[0-9]+)? *')
       THEN TRY_CAST(trim(TOR_LENGTH) AS DECIMAL(38,9)) END) AS DECIMAL(10,2)) AS tor_length_miles,
  TRY_CAST(ROUND(CASE WHEN regexp_full_match(TOR_WIDTH, ' *[+-]?[0-9]+(\\.[0-9]+)? *')
       THEN TRY_CAST(trim(TOR_WIDTH) AS DECIMAL(38,9)) END, 0) AS BIGINT) AS tor_width_yards,
  TOR_OTHER_WFO AS tor_other_wfo, TOR_OTHER_CZ_STATE AS tor_other_cz_state,
  TOR_OTHER_CZ_FIPS AS tor_other_cz_fips, TOR_OTHER_CZ_NAME AS tor_other_cz_name
FROM storm_details WHERE EVENT_TYPE = 'Tornado'"""
FLOOD_DETAIL_SQL = f"""SELECT EVENT_ID AS event_id, source_file, EVENT_TYPE AS event_type, FLOOD_CAUSE AS flood_cause
FROM storm_details WHERE EVENT_TYPE IN ({sql_list(schemas.FLOOD_TYPES)})"""
WIND_DETAIL_SQL = """SELECT EVENT_ID AS event_id, source_file, EVENT_TYPE AS event_type,
  TRY_CAST((CASE WHEN regexp_full_match(MAGNITUDE, ' *[+-]?[0-9]+(\\.[0-9]+)? *')
       THEN TRY_CAST(trim(MAGNITUDE) AS DECIMAL(38,9)) END) AS DECIMAL(10,2)) AS magnitude,
  MAGNITUDE_TYPE AS magnitude_type
FROM storm_details WHERE MAGNITUDE IS NOT NULL"""
NORMALIZE_TIMEZONE_SQL = f"""WITH {SILVER_CTE},
z AS (SELECT event_id, cz_timezone, begin_date_time, end_date_time,
        TRY_CAST(NULLIF(regexp_extract(cz_timezone, '([+-]?[0-9]+)$', 1), '') AS INTEGER) AS off FROM silver)
SELECT event_id, cz_timezone, off AS utc_offset_hours,
  begin_date_time - off * INTERVAL 1 HOUR AS begin_utc, end_date_time - off * INTERVAL 1 HOUR AS end_utc FROM z"""
ENRICH_STATE_SQL = WITH_GOLD + """SELECT g.event_id, g.state, d.state_abbr, d.state_region
FROM gold g LEFT JOIN dim_state d ON g.state = d.state"""
ENRICH_EVENT_TYPE_SQL = WITH_GOLD + """SELECT g.event_id, g.event_type, d.category
FROM gold g LEFT JOIN dim_event_type d ON g.event_type = d.event_type"""
DROPPED_PLACES_SQL = f"""WITH {SILVER_CTE}
SELECT state, count(*) AS row_count, COALESCE(state IN ({sql_list(schemas.MARINE_ZONES)}), false) AS is_marine
FROM silver WHERE NOT COALESCE({STATE_FILTER_CONDITION}, false) GROUP BY state"""
_CONTENT = "row(" + ", ".join(c for c in schemas.SILVER_COLUMNS if c != "event_id") + ")"
_IN_ORDER = "OVER (PARTITION BY event_id ORDER BY source_stamp NULLS FIRST, source_file NULLS FIRST)"
EVENT_HISTORY_SQL = f"""
WITH files AS (
  SELECT DISTINCT {silver_select(extra=_WITH_STAMP)}
  FROM storm_details WHERE EVENT_ID IS NOT NULL),
changes AS (
  SELECT *, row_number() {_IN_ORDER} AS file_no, {_CONTENT} IS DISTINCT FROM lag({_CONTENT}) {_IN_ORDER} AS changed
  FROM files)
SELECT * EXCLUDE (source_file, source_stamp, file_no, changed),
  CAST(row_number() {_IN_ORDER} AS INTEGER) AS version, source_stamp AS valid_from,
  lead(source_stamp) {_IN_ORDER} AS valid_to, lead(1) {_IN_ORDER} IS NULL AS is_current
FROM changes WHERE file_no = 1 OR changed
"""
FLAG_TEMPLATE_NARRATIVES_SQL = f"""WITH {SILVER_CTE}
SELECT *, event_narrative IS NOT NULL AND count(*) OVER (PARTITION BY event_narrative) >= 10 AS is_template_narrative
FROM silver"""
