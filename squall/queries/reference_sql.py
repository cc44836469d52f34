"""DuckDB SQL that states what the silver and gold layers contain.

These statements are an independent second implementation of the layer
rules, used to check the Spark jobs: each job's reference SQL starts from the
input tables registered as views under their own names and ends in the
job's result. Fragments here build the shared ``silver`` and ``gold`` CTEs.
"""

from __future__ import annotations

from squall import schemas

NUMBER_RE = r"' *[+-]?[0-9]+(\.[0-9]+)? *'"
TS_RE = r"'([0-9]{2})-([A-Za-z]{3})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})'"


def sql_list(values) -> str:
    """A SQL list of string literals."""
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def num(expr: str) -> str:
    """Text as DECIMAL(38,9) when it is a number, else NULL."""
    return f"(CASE WHEN regexp_full_match({expr}, {NUMBER_RE}) THEN TRY_CAST(trim({expr}) AS DECIMAL(38,9)) END)"


def whole(expr: str, typ: str = "BIGINT") -> str:
    """Text rounded half away from zero to an integer type."""
    return f"TRY_CAST(ROUND({num(expr)}, 0) AS {typ})"


def ts(expr: str) -> str:
    """DD-MON-YY HH:MM:SS text as a wall-clock TIMESTAMP, NULL when invalid."""

    def g(i: int) -> str:
        return f"regexp_extract({expr}, {TS_RE}, {i})"

    month = f"list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper({g(2)}))"
    text = f"printf('20%s-%02d-%s %s:%s:%s', {g(3)}, {month}, {g(1)}, {g(4)}, {g(5)}, {g(6)})"
    return (
        f"(CASE WHEN regexp_full_match({expr}, {TS_RE}) AND {month} IS NOT NULL "
        f"THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END)"
    )


def unit(expr: str) -> str:
    return f"(CASE WHEN right(upper({expr}), 1) IN ('K','M','B') THEN right(upper({expr}), 1) END)"


def amount(expr: str) -> str:
    """The number of a damage token without its unit letter."""
    rest = f"replace(upper({expr}), right(upper({expr}), 1), '')"
    return f"(CASE WHEN {unit(expr)} IS NOT NULL THEN {num(rest)} ELSE {num(expr)} END)"


def damage(expr: str, whole_units: bool = False) -> str:
    """Dollars of a damage token as DECIMAL(38,2)."""
    a = amount(expr)
    if whole_units:
        a = f"ROUND({a}, 0)"
    mult = (
        f"CAST(CASE {unit(expr)} WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 WHEN 'B' THEN 1000000000 END "
        f"AS DECIMAL(10,0))"
    )
    return (
        f"(CASE WHEN {expr} IS NULL THEN CAST(0 AS DECIMAL(38,2)) "
        f"WHEN {unit(expr)} IS NOT NULL THEN CAST({a} * {mult} AS DECIMAL(38,2)) "
        f"ELSE COALESCE(CAST({a} AS DECIMAL(38,2)), CAST(0 AS DECIMAL(38,2))) END)"
    )


def coord(expr: str, whole_units: bool = False) -> str:
    a = num(expr)
    if whole_units:
        a = f"ROUND({a}, 0)"
    return f"TRY_CAST({a} AS DECIMAL(9,6))"


def silver_select(whole_units: bool = False, extra: str = "") -> str:
    """SELECT list of the 25 silver columns over raw columns."""
    return f"""
    EVENT_ID AS event_id, EPISODE_ID AS episode_id, STATE AS state,
    {whole('YEAR', 'INTEGER')} AS year, EVENT_TYPE AS event_type,
    CZ_FIPS AS cz_fips, CZ_NAME AS cz_name, WFO AS wfo,
    {ts('BEGIN_DATE_TIME')} AS begin_date_time, {ts('END_DATE_TIME')} AS end_date_time,
    CZ_TIMEZONE AS cz_timezone,
    {whole('INJURIES_DIRECT')} AS injuries_direct, {whole('INJURIES_INDIRECT')} AS injuries_indirect,
    {whole('DEATHS_DIRECT')} AS deaths_direct, {whole('DEATHS_INDIRECT')} AS deaths_indirect,
    {damage('DAMAGE_PROPERTY', whole_units)} AS damage_property_usd,
    {damage('DAMAGE_CROPS', whole_units)} AS damage_crops_usd,
    SOURCE AS source,
    {coord('BEGIN_LAT', whole_units)} AS begin_lat, {coord('BEGIN_LON', whole_units)} AS begin_lon,
    {coord('END_LAT', whole_units)} AS end_lat, {coord('END_LON', whole_units)} AS end_lon,
    EPISODE_NARRATIVE AS episode_narrative, EVENT_NARRATIVE AS event_narrative,
    starts_with(EVENT_ID, '999') AS is_test_event{extra}"""


MONTH_NAME_EXPR = (
    "['January','February','March','April','May','June','July','August','September',"
    "'October','November','December'][month(begin_date_time)]"
)


def gold_select(scope: str = "states", extra: str = "") -> str:
    """SELECT list of the 22 gold columns over silver columns."""
    if scope == "states":
        state_type = "'STATE'"
    else:
        state_type = f"CASE WHEN state IN ({sql_list(schemas.MARINE_ZONES)}) THEN 'MARINE' ELSE 'STATE' END"
    inj = "(COALESCE(injuries_direct, 0) + COALESCE(injuries_indirect, 0))"
    dea = "(COALESCE(deaths_direct, 0) + COALESCE(deaths_indirect, 0))"
    risk = (
        f"(damage_property_usd + damage_crops_usd + CAST({inj} AS DECIMAL(20,0)) * CAST(100000 AS DECIMAL(12,0))"
        f" + CAST({dea} AS DECIMAL(20,0)) * CAST(1000000 AS DECIMAL(12,0)))"
    )
    return f"""
    event_id, state, {state_type} AS state_type, year,
    CAST(month(begin_date_time) AS INTEGER) AS month, {MONTH_NAME_EXPR} AS month_name,
    event_type, cz_name, cz_fips, wfo,
    begin_date_time AS begin_datetime, end_date_time AS end_datetime,
    CAST({inj} AS BIGINT) AS injuries_total, CAST({dea} AS BIGINT) AS deaths_total,
    CAST(damage_property_usd AS DECIMAL(18,2)) AS damage_property_usd,
    CAST(damage_crops_usd AS DECIMAL(18,2)) AS damage_crops_usd,
    CAST(damage_property_usd + damage_crops_usd AS DECIMAL(18,2)) AS financial_impact_usd,
    CAST(1 AS BIGINT) AS event_count,
    CAST({risk} AS DECIMAL(18,2)) AS severity_risk_score,
    event_type = 'Tornado' AS is_tornado,
    event_type IN ({sql_list(schemas.FLOOD_TYPES)}) AS is_flood,
    is_test_event{extra}"""


STATE_FILTER_CONDITION = f"state IN ({sql_list(schemas.US_STATES)})"

SILVER_CTE = f"silver AS (SELECT {silver_select()} FROM storm_details)"
GOLD_CTE = f"gold AS (SELECT {gold_select()} FROM silver WHERE {STATE_FILTER_CONDITION})"
GOLD_ALL_CTE = f"gold_all AS (SELECT {gold_select('all')} FROM silver)"

# The silver and gold tables of storm_details, as the CTEs the reports start from.
WITH_GOLD = f"WITH {SILVER_CTE},\n{GOLD_CTE}\n"
