"""Silver-to-gold operators: the place filter, measures, flags, the typed gold
schema, lookups and side tables.

The gold build is a filter and a projection over silver, so it runs in the
same tasks as the scan with no exchange. The 50-state filter is an ``IN``
list, which Catalyst turns into a hash-set test and pushes into the Parquet
reader when gold is built from a stored silver table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squall import schemas
from squall.functions import damage_amount, damage_unit, month_name, parse_number, parse_whole_number
from squall.functions import to_utc, utc_offset_hours

GOLD_MONEY_TYPE = "decimal(18,2)"


def keep_us_states(df: DataFrame, state_col: str = "state", states: list[str] | None = None) -> DataFrame:
    """Rows whose place is exactly one of the 50 upper-case state names."""
    return df.where(F.col(state_col).isin(states or schemas.US_STATES))


def classify_state_type(state: Column | str, marine_zones: list[str] | None = None) -> Column:
    """``MARINE`` for the marine zones, ``STATE`` for every other value, null included."""
    state = F.col(state) if isinstance(state, str) else state
    zones = marine_zones or schemas.MARINE_ZONES
    return F.when(state.isin(zones) & state.isNotNull(), F.lit("MARINE")).otherwise(F.lit("STATE"))


def checked_money(c: Column, name: str) -> Column:
    """Cast to ``decimal(18,2)``; a value that does not fit fails the job."""
    limit = F.lit(10**16).cast("decimal(38,2)")
    message = f"{name} does not fit decimal(18,2)"
    return F.when(c.isNull() | (F.abs(c) < limit), c.cast(GOLD_MONEY_TYPE)).otherwise(
        F.raise_error(F.lit(message)).cast(GOLD_MONEY_TYPE)
    )


def casualty_total(direct: str, indirect: str) -> Column:
    """Direct plus indirect count, a null count counting 0."""
    return F.coalesce(F.col(direct), F.lit(0).cast("bigint")) + F.coalesce(
        F.col(indirect), F.lit(0).cast("bigint")
    )


def financial_impact(prop: Column, crop: Column) -> Column:
    """Property plus crop damage; null when either is null."""
    return prop + crop


def risk_score(
    prop: Column,
    crop: Column,
    injuries: Column,
    deaths: Column,
    injury_usd: int = schemas.INJURY_USD,
    death_usd: int = schemas.DEATH_USD,
) -> Column:
    """Damage plus weighted injuries and deaths; null damage makes it null.

    Counts are widened to decimals before weighting, so large counts cannot
    overflow an integer.
    """

    def weight(n: Column, usd: int) -> Column:
        return n.cast("decimal(20,0)") * F.lit(usd).cast("decimal(12,0)")

    return prop + crop + weight(injuries, injury_usd) + weight(deaths, death_usd)


def is_tornado(event_type: Column | str = "event_type") -> Column:
    c = F.col(event_type) if isinstance(event_type, str) else event_type
    return c.isin(schemas.TORNADO_TYPES)


def is_flood(event_type: Column | str = "event_type") -> Column:
    c = F.col(event_type) if isinstance(event_type, str) else event_type
    return c.isin(schemas.FLOOD_TYPES)


# Built gold expressions (state filter and projection) per Spark application
# and scope; the expressions are immutable and reused by every gold build.
_GOLD_EXPRESSIONS: dict[tuple[str, str], tuple[Column | None, list[Column]]] = {}


def _gold_expressions(spark: SparkSession, scope: str) -> tuple[Column | None, list[Column]]:
    key = (spark.sparkContext.applicationId, scope)
    if key in _GOLD_EXPRESSIONS:
        return _GOLD_EXPRESSIONS[key]
    keep = F.col("state").isin(schemas.US_STATES) if scope == "states" else None
    state_type = F.lit("STATE") if scope == "states" else classify_state_type("state")
    c = F.col
    inj = casualty_total("injuries_direct", "injuries_indirect")
    deaths = casualty_total("deaths_direct", "deaths_indirect")
    prop, crop = c("damage_property_usd"), c("damage_crops_usd")
    columns = [
        c("event_id"),
        c("state"),
        state_type.alias("state_type"),
        c("year").cast("int").alias("year"),
        F.month("begin_date_time").alias("month"),
        month_name("begin_date_time").alias("month_name"),
        c("event_type"),
        c("cz_name"),
        c("cz_fips"),
        c("wfo"),
        c("begin_date_time").alias("begin_datetime"),
        c("end_date_time").alias("end_datetime"),
        inj.alias("injuries_total"),
        deaths.alias("deaths_total"),
        checked_money(prop, "damage_property_usd").alias("damage_property_usd"),
        checked_money(crop, "damage_crops_usd").alias("damage_crops_usd"),
        checked_money(financial_impact(prop, crop), "financial_impact_usd").alias("financial_impact_usd"),
        F.lit(1).cast("bigint").alias("event_count"),
        checked_money(risk_score(prop, crop, inj, deaths), "severity_risk_score").alias("severity_risk_score"),
        is_tornado().alias("is_tornado"),
        is_flood().alias("is_flood"),
        c("is_test_event"),
    ]
    _GOLD_EXPRESSIONS[key] = (keep, columns)
    return keep, columns


def to_gold(silver: DataFrame, scope: str = "states", carry: list[str] | None = None) -> DataFrame:
    """The 22-column gold rows of silver rows, in the typed gold schema.

    ``scope='states'`` keeps the 50 states and sets ``state_type`` to
    ``STATE``; ``scope='all'`` keeps every row and classes it as ``STATE`` or
    ``MARINE``. ``carry`` names extra silver columns kept at the end.
    """
    if scope not in ("states", "all"):
        raise ValueError(f"scope must be 'states' or 'all', not {scope!r}")
    keep, columns = _gold_expressions(silver.sparkSession, scope)
    df = silver.where(keep) if keep is not None else silver
    return df.select(*columns, *[F.col(x) for x in (carry or [])])


def apply_type_contract(df: DataFrame, schema=schemas.GOLD_SCHEMA) -> DataFrame:
    """Select the schema's columns in order and cast each strictly to its type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def enrich_state(gold: DataFrame, dim_state: DataFrame, key: str = "state") -> DataFrame:
    """Add ``state_abbr`` and ``state_region`` from the place lookup.

    A left join on a lookup keyed by place: no gold row is added or lost. The
    planner broadcasts the lookup when its measured size is under the
    broadcast threshold and falls back to a shuffle join otherwise.
    """
    dim = dim_state.select(F.col(key).alias("_dim_state"), "state_abbr", "state_region")
    return gold.join(dim, F.col(key) == F.col("_dim_state"), "left").drop("_dim_state")


def enrich_event_type(gold: DataFrame, dim_event_type: DataFrame, key: str = "event_type") -> DataFrame:
    """Add the event ``category`` from the event-type lookup, exact match on the type."""
    dim = dim_event_type.select(F.col(key).alias("_dim_type"), "category")
    return gold.join(dim, F.col(key) == F.col("_dim_type"), "left").drop("_dim_type")


def tornado_detail(raw: DataFrame) -> DataFrame:
    """Tornado rows with rating, path length in miles, width in yards and where the path went."""
    c = F.col
    return raw.where(c("EVENT_TYPE").isin(schemas.TORNADO_TYPES)).select(
        c("EVENT_ID").alias("event_id"),
        c("source_file"),
        c("TOR_F_SCALE").alias("tor_f_scale"),
        parse_number("TOR_LENGTH").try_cast("decimal(10,2)").alias("tor_length_miles"),
        parse_whole_number("TOR_WIDTH").alias("tor_width_yards"),
        c("TOR_OTHER_WFO").alias("tor_other_wfo"),
        c("TOR_OTHER_CZ_STATE").alias("tor_other_cz_state"),
        c("TOR_OTHER_CZ_FIPS").alias("tor_other_cz_fips"),
        c("TOR_OTHER_CZ_NAME").alias("tor_other_cz_name"),
    )


def flood_detail(raw: DataFrame) -> DataFrame:
    """Flood-family rows with their flood cause."""
    c = F.col
    return raw.where(c("EVENT_TYPE").isin(schemas.FLOOD_TYPES)).select(
        c("EVENT_ID").alias("event_id"),
        c("source_file"),
        c("EVENT_TYPE").alias("event_type"),
        c("FLOOD_CAUSE").alias("flood_cause"),
    )


def wind_detail(raw: DataFrame) -> DataFrame:
    """Rows that carry a magnitude: wind speed in knots or hail size in inches."""
    c = F.col
    return raw.where(c("MAGNITUDE").isNotNull()).select(
        c("EVENT_ID").alias("event_id"),
        c("source_file"),
        c("EVENT_TYPE").alias("event_type"),
        parse_number("MAGNITUDE").try_cast("decimal(10,2)").alias("magnitude"),
        c("MAGNITUDE_TYPE").alias("magnitude_type"),
    )


def damage_components(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per raw row and damage column: token, amount, unit and the zero
    and missing flags, so that missing damage stays distinct from zero."""
    columns = columns or schemas.DAMAGE_COLUMNS
    long = raw.select(
        F.col("EVENT_ID").alias("event_id"),
        F.col("source_file"),
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("token")) for c in columns])
        ),
    )
    amount = damage_amount("token").cast("decimal(38,9)")
    return long.select(
        "event_id",
        "source_file",
        "column_name",
        "token",
        amount.alias("amount"),
        damage_unit("token").alias("unit"),
        (amount == 0).alias("is_zero"),
        F.col("token").isNull().alias("is_missing"),
    )


def normalize_timezone(silver: DataFrame) -> DataFrame:
    """Hour offset of each zone label and the begin and end times in UTC."""
    offset = utc_offset_hours("cz_timezone")
    return silver.select(
        "event_id",
        "cz_timezone",
        offset.alias("utc_offset_hours"),
        to_utc("begin_date_time", offset).alias("begin_utc"),
        to_utc("end_date_time", offset).alias("end_utc"),
    )


def flag_event_families(df: DataFrame, type_col: str = "event_type") -> DataFrame:
    """Add ``is_tornado`` and ``is_flood``; a null type gives null flags."""
    return df.withColumns({"is_tornado": is_tornado(type_col), "is_flood": is_flood(type_col)})


def calendar_parts(df: DataFrame, ts: str = "begin_date_time") -> DataFrame:
    """Add ``month`` and its full English ``month_name`` from a timestamp."""
    return df.withColumns({"month": F.month(ts), "month_name": month_name(ts)})


def casualty_totals(df: DataFrame) -> DataFrame:
    """Add ``injuries_total`` and ``deaths_total``, direct plus indirect, null counting 0."""
    return df.withColumns({
        "injuries_total": casualty_total("injuries_direct", "injuries_indirect"),
        "deaths_total": casualty_total("deaths_direct", "deaths_indirect"),
    })
