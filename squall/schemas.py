"""Column lists, value lists and layer schemas of the storm-event tables.

Every operator takes column names as parameters; the values here are the
storm-event defaults.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

# The 51 columns of a yearly storm-event details file, in the order the raw
# table stores them.
SOURCE_COLUMNS = [
    "EVENT_ID", "EPISODE_ID", "STATE", "STATE_FIPS", "YEAR", "MONTH_NAME",
    "EVENT_TYPE", "CZ_TYPE", "CZ_FIPS", "CZ_NAME", "WFO", "BEGIN_YEARMONTH",
    "BEGIN_DAY", "BEGIN_TIME", "END_YEARMONTH", "END_DAY", "END_TIME",
    "BEGIN_DATE_TIME", "CZ_TIMEZONE", "END_DATE_TIME", "INJURIES_DIRECT",
    "INJURIES_INDIRECT", "DEATHS_DIRECT", "DEATHS_INDIRECT", "DAMAGE_PROPERTY",
    "DAMAGE_CROPS", "SOURCE", "MAGNITUDE", "MAGNITUDE_TYPE", "FLOOD_CAUSE",
    "CATEGORY", "TOR_F_SCALE", "TOR_LENGTH", "TOR_WIDTH", "TOR_OTHER_WFO",
    "TOR_OTHER_CZ_STATE", "TOR_OTHER_CZ_FIPS", "TOR_OTHER_CZ_NAME",
    "BEGIN_RANGE", "BEGIN_AZIMUTH", "BEGIN_LOCATION", "END_RANGE",
    "END_AZIMUTH", "END_LOCATION", "BEGIN_LAT", "BEGIN_LON", "END_LAT",
    "END_LON", "EPISODE_NARRATIVE", "EVENT_NARRATIVE", "DATA_SOURCE",
]

# The landed raw table: the source columns plus the landed file name.
RAW_COLUMNS = SOURCE_COLUMNS + ["source_file"]

# The 24 source columns silver keeps; the other 27 are junk, redundant or sparse.
KEPT_COLUMNS = [
    "EVENT_ID", "EPISODE_ID", "STATE", "YEAR", "EVENT_TYPE", "CZ_FIPS",
    "CZ_NAME", "WFO", "BEGIN_DATE_TIME", "END_DATE_TIME", "CZ_TIMEZONE",
    "INJURIES_DIRECT", "INJURIES_INDIRECT", "DEATHS_DIRECT", "DEATHS_INDIRECT",
    "DAMAGE_PROPERTY", "DAMAGE_CROPS", "SOURCE", "BEGIN_LAT", "BEGIN_LON",
    "END_LAT", "END_LON", "EPISODE_NARRATIVE", "EVENT_NARRATIVE",
]

COUNT_COLUMNS = ["INJURIES_DIRECT", "INJURIES_INDIRECT", "DEATHS_DIRECT", "DEATHS_INDIRECT"]
DAMAGE_COLUMNS = ["DAMAGE_PROPERTY", "DAMAGE_CROPS"]
COORDINATE_COLUMNS = ["BEGIN_LAT", "BEGIN_LON", "END_LAT", "END_LON"]
DATETIME_COLUMNS = ["BEGIN_DATE_TIME", "END_DATE_TIME"]

# Raw columns that silver converts to a type, in report order.
TYPED_COLUMNS = (
    ["YEAR"] + DATETIME_COLUMNS + COUNT_COLUMNS + DAMAGE_COLUMNS + COORDINATE_COLUMNS
)

# The 50 US states, upper case, as the gold table keeps them.
US_STATES = [
    "ALABAMA", "ALASKA", "ARIZONA", "ARKANSAS", "CALIFORNIA", "COLORADO",
    "CONNECTICUT", "DELAWARE", "FLORIDA", "GEORGIA", "HAWAII", "IDAHO",
    "ILLINOIS", "INDIANA", "IOWA", "KANSAS", "KENTUCKY", "LOUISIANA", "MAINE",
    "MARYLAND", "MASSACHUSETTS", "MICHIGAN", "MINNESOTA", "MISSISSIPPI",
    "MISSOURI", "MONTANA", "NEBRASKA", "NEVADA", "NEW HAMPSHIRE", "NEW JERSEY",
    "NEW MEXICO", "NEW YORK", "NORTH CAROLINA", "NORTH DAKOTA", "OHIO",
    "OKLAHOMA", "OREGON", "PENNSYLVANIA", "RHODE ISLAND", "SOUTH CAROLINA",
    "SOUTH DAKOTA", "TENNESSEE", "TEXAS", "UTAH", "VERMONT", "VIRGINIA",
    "WASHINGTON", "WEST VIRGINIA", "WISCONSIN", "WYOMING",
]

# The 13 marine and offshore zones that appear in the STATE column.
MARINE_ZONES = [
    "GULF OF MEXICO", "LAKE ERIE", "ATLANTIC NORTH", "ATLANTIC SOUTH",
    "E PACIFIC", "GUAM WATERS", "GULF OF ALASKA", "LAKE MICHIGAN",
    "LAKE ONTARIO", "LAKE HURON", "LAKE ST CLAIR", "LAKE SUPERIOR",
    "ST LAWRENCE R",
]

# Event types that count as tornado and as flood events.
TORNADO_TYPES = ["Tornado"]
FLOOD_TYPES = ["Flood", "Flash Flood", "Coastal Flood", "Lakeshore Flood", "Storm Surge/Tide"]

# Event ids starting with this prefix are test or placeholder rows.
TEST_ID_PREFIX = "999"

# Money weights of the severity risk score, in dollars.
INJURY_USD = 100_000
DEATH_USD = 1_000_000

# Years the data-quality checks accept by default.
ACCEPTED_YEARS = [2022, 2023, 2024, 2025]


_SIMPLE_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
    "boolean": T.BooleanType(), "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(),
    "binary": T.BinaryType(),
}


def _struct(spec: str) -> T.StructType:
    """A StructType from ``name type, ...`` text, without needing a Spark session."""
    fields = []
    for name, typ, precision, scale in re.findall(r"(\w+) (\w+)(?:\((\d+),(\d+)\))?", spec):
        dtype = T.DecimalType(int(precision), int(scale)) if typ == "decimal" else _SIMPLE_TYPES[typ]
        fields.append(T.StructField(name, dtype))
    return T.StructType(fields)


RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])


def with_source_file(columns: list[str] | T.StructType) -> T.StructType:
    """A schema, or text columns, and the name of the file that rows come from."""
    fields = columns.fields if isinstance(columns, T.StructType) else [T.StructField(c, T.StringType()) for c in columns]
    return T.StructType([*fields, T.StructField("source_file", T.StringType())])


LANDED_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [T.StructField("source_year", T.IntegerType()), T.StructField("source_stamp", T.StringType())]
)

SILVER_SCHEMA = _struct(
    "event_id string, episode_id string, state string, year int, event_type string, "
    "cz_fips string, cz_name string, wfo string, begin_date_time timestamp_ntz, "
    "end_date_time timestamp_ntz, cz_timezone string, injuries_direct bigint, "
    "injuries_indirect bigint, deaths_direct bigint, deaths_indirect bigint, "
    "damage_property_usd decimal(38,2), damage_crops_usd decimal(38,2), source string, "
    "begin_lat decimal(9,6), begin_lon decimal(9,6), end_lat decimal(9,6), "
    "end_lon decimal(9,6), episode_narrative string, event_narrative string, "
    "is_test_event boolean"
)
SILVER_COLUMNS = SILVER_SCHEMA.fieldNames()
NARRATIVE_COLUMNS = ["episode_narrative", "event_narrative"]

GOLD_SCHEMA = _struct(
    "event_id string, state string, state_type string, year int, month int, "
    "month_name string, event_type string, cz_name string, cz_fips string, wfo string, "
    "begin_datetime timestamp_ntz, end_datetime timestamp_ntz, injuries_total bigint, "
    "deaths_total bigint, damage_property_usd decimal(18,2), damage_crops_usd decimal(18,2), "
    "financial_impact_usd decimal(18,2), event_count bigint, "
    "severity_risk_score decimal(18,2), is_tornado boolean, is_flood boolean, "
    "is_test_event boolean"
)
GOLD_COLUMNS = GOLD_SCHEMA.fieldNames()

LANDING_SCHEMA = _struct("file_path string, modified_at timestamp, content binary")

# The column that every staged file must have.
ID_COLUMN = "EVENT_ID"

# Table names of the two checked layers, as the declared quality rules name them.
SILVER_MODEL = "silver_storm_events"
GOLD_MODEL = "gold_storm_events"
