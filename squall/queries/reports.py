"""Dashboard jobs: the ten questions and the reports built around them.

Each job reads the raw rows, derives gold with the layer rules (a scan,
filter and projection) and aggregates it; on a cluster, point the operators
in :mod:`squall.operators.reports` at the stored gold table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.operators import clean, mart
from squall.operators import reports as ops
from squall.plans.layers import build_gold, silver_of
from squall.queries import inputs
from squall.queries.layers import LATEST_GOLD_SQL
from squall.queries.reference_sql import SILVER_CTE, WITH_GOLD
from squall.session import table_dir
from squall.sources.tables import materialize_layer


def events_by_state(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Which states have the most storm events?"""
    return ops.events_by_state(inputs.gold(spark, data_dir), n)


def events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which storm events occur most often?"""
    return ops.events_by_type(inputs.gold(spark, data_dir))


def property_damage_by_state(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Which states have the highest property damage?"""
    return ops.property_damage_by_state(inputs.gold(spark, data_dir), n)


def crop_damage_by_state(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Which states have the highest crop damage?"""
    return ops.crop_damage_by_state(inputs.gold(spark, data_dir), n)


def impact_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which event types cause the greatest financial impact?"""
    return ops.impact_by_type(inputs.gold(spark, data_dir))


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which months have more severe-weather activity?"""
    return ops.monthly_activity(inputs.gold(spark, data_dir))


def monthly_activity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-by-year counts for the seasonality heat map."""
    return ops.monthly_activity(inputs.gold(spark, data_dir), by_year=True).select(
        "year", "month", "month_name", "event_count"
    )


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How does storm activity change from year to year?"""
    return ops.yearly_growth(inputs.gold(spark, data_dir))


def state_type_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Are some storm types more common in certain states?"""
    return ops.state_type_matrix(inputs.gold(spark, data_dir))


def risk_by_state(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Which states have the highest overall weather-related risk? The flagship report."""
    return ops.risk_by_state(inputs.gold(spark, data_dir), n)


def period_comparison_by_state(spark: SparkSession, data_dir: str, base_year: int = 2024,
                               current_year: int = 2025) -> DataFrame:
    """Event counts per state in two years side by side."""
    return ops.period_comparison_by_state(inputs.gold(spark, data_dir), base_year, current_year)


def period_comparison_by_type(spark: SparkSession, data_dir: str, base_year: int = 2024,
                              current_year: int = 2025) -> DataFrame:
    """Financial impact per event type in two years side by side."""
    return ops.period_comparison_by_type(inputs.gold(spark, data_dir), base_year, current_year)


def state_risk_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised risk and risk level per state."""
    return ops.state_risk_levels(inputs.gold(spark, data_dir))


def state_damage_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised property damage and damage tier per state."""
    return ops.state_damage_tiers(inputs.gold(spark, data_dir))


def drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """State, event type and month subtotals with a grand total."""
    return ops.drilldown(inputs.gold(spark, data_dir))


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and risk rolled up from state to census region to nation."""
    dim = inputs.table(spark, data_dir, "dim_state")
    return ops.region_rollup(mart.enrich_state(inputs.gold(spark, data_dir), dim))


def category_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, impact and distinct types per event category."""
    dim = inputs.table(spark, data_dir, "dim_event_type")
    return ops.category_impact(mart.enrich_event_type(inputs.gold(spark, data_dir), dim))


def latest_risk_by_state(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The flagship ranking with each event counted once, in its newest version."""
    latest = build_gold(clean.dedup_events(silver_of(inputs.raw(spark, data_dir))))
    return ops.risk_by_state(latest, n)


def flag_slice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tornado and flood events and their cost per year."""
    return ops.flag_slice_summary(inputs.gold(spark, data_dir))


def top_risk_events(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The single events with the highest risk scores.

    The ranking makes two passes over gold (the score threshold, then the
    rows above it), so gold is stored once and both passes read it.
    """
    gold = materialize_layer(inputs.gold(spark, data_dir), table_dir(spark, "top_risk_gold", data_dir))
    return ops.top_risk_events(gold, n)


def casualty_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which event types injure and kill the most people?"""
    return ops.casualty_by_type(inputs.gold(spark, data_dir))


def state_type_matrix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the regional storm mix shifts between years: the state by type matrix of each file year."""
    return ops.state_type_matrix_by_year(inputs.gold(spark, data_dir))


def episode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-event storms reported as one: events, places, types, span, damage and casualties per episode."""
    return ops.episode_summary(inputs.silver(spark, data_dir))


def monthly_trend_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend lines per state: every month beside a year earlier and the running twelve months."""
    return ops.monthly_trend_by_state(inputs.gold(spark, data_dir))


def event_map_grid(spark: SparkSession, data_dir: str, cell_degrees: float = 1) -> DataFrame:
    """Where events cluster: events, casualties and damage per map cell."""
    return ops.event_map_grid(inputs.silver(spark, data_dir), cell_degrees)


def dashboard_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ten dashboard answers in one result, one row per answer line.

    Columns: ``question`` (1 to 10), ``label`` (what the row describes),
    ``item`` (the state, type, month, year or pair it is about) and the
    numbers ``value`` and ``extra`` (a second number where a question has
    one, such as the previous year's count). Gold is built and stored once,
    and the ten answers read only the stored columns they need; each answer
    is a small grouped result, so the union stays small.
    """
    gold = materialize_layer(inputs.gold(spark, data_dir), table_dir(spark, "dashboard_gold", data_dir))

    def part(q: int, label: str, df: DataFrame, item, value, extra=None) -> DataFrame:
        return df.select(
            F.lit(q).alias("question"),
            F.lit(label).alias("label"),
            item.cast("string").alias("item"),
            value.cast("decimal(38,2)").alias("value"),
            (extra if extra is not None else F.lit(None)).cast("double").alias("extra"),
        )

    c = F.col
    mat = ops.state_type_matrix(gold).where(c("event_count") > 0)
    parts = [
        part(1, "events by state", ops.events_by_state(gold), c("state"), c("event_count"), c("rank")),
        part(2, "events by type", ops.events_by_type(gold), c("event_type"), c("event_count"), c("rank")),
        part(3, "property damage by state", ops.property_damage_by_state(gold), c("state"),
             c("total_property_damage_usd"), c("rank")),
        part(4, "crop damage by state", ops.crop_damage_by_state(gold), c("state"),
             c("total_crop_damage_usd"), c("rank")),
        part(5, "impact by type", ops.impact_by_type(gold), c("event_type"), c("financial_impact_usd"), c("rank")),
        part(5, "property damage by type", ops.impact_by_type(gold), c("event_type"), c("property_usd"), c("rank")),
        part(5, "crop damage by type", ops.impact_by_type(gold), c("event_type"), c("crops_usd"), c("rank")),
        part(6, "events by month", ops.monthly_activity(gold), c("month_name"), c("event_count"), c("month")),
        part(7, "events by year", ops.yearly_growth(gold), c("year"), c("event_count"), c("pct_change")),
        part(8, "events by state and type", mat, F.concat_ws(" / ", "state", "event_type"), c("event_count"),
             c("share_of_state")),
        part(9, "risk by state", ops.risk_by_state(gold), c("state"), c("total_risk_score"), c("rank")),
        part(10, "events by state, 2024 and 2025", ops.period_comparison_by_state(gold), c("state"),
             c("current_events"), c("base_events")),
        part(10, "change from 2024 to 2025 by state", ops.period_comparison_by_state(gold), c("state"),
             c("difference"), c("pct_change")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL of the report jobs, over the input tables as DuckDB views.
def _top(measure: str, key: str, n: int | None, select: str) -> str:
    rank = f"row_number() OVER (ORDER BY {measure} DESC NULLS LAST, {key} ASC NULLS LAST)"
    limit = f" WHERE rank <= {n}" if n else ""
    return f"SELECT * FROM (SELECT CAST({rank} AS INTEGER) AS rank, {select}) t{limit}"


EVENTS_BY_STATE_SQL = WITH_GOLD + _top(
    "event_count", "state", 10,
    "state, event_count FROM (SELECT state, count(*) AS event_count FROM gold GROUP BY state)")
EVENTS_BY_TYPE_SQL = WITH_GOLD + _top(
    "event_count", "event_type", None,
    "event_type, event_count FROM (SELECT event_type, count(*) AS event_count FROM gold GROUP BY event_type)")
PROPERTY_DAMAGE_BY_STATE_SQL = WITH_GOLD + _top(
    "total_property_damage_usd", "state", 10,
    "state, total_property_damage_usd FROM (SELECT state, sum(damage_property_usd) AS total_property_damage_usd "
    "FROM gold GROUP BY state)")
CROP_DAMAGE_BY_STATE_SQL = WITH_GOLD + _top(
    "total_crop_damage_usd", "state", 10,
    "state, total_crop_damage_usd FROM (SELECT state, sum(damage_crops_usd) AS total_crop_damage_usd "
    "FROM gold GROUP BY state)")
RISK_BY_STATE_SQL = WITH_GOLD + _top(
    "total_risk_score", "state", 10,
    "state, total_risk_score, event_count FROM (SELECT state, sum(severity_risk_score) AS total_risk_score, "
    "count(*) AS event_count FROM gold GROUP BY state)")
IMPACT_BY_TYPE_SQL = WITH_GOLD + _top(
    "financial_impact_usd", "event_type", None,
    "event_type, property_usd, crops_usd, financial_impact_usd FROM (SELECT event_type, "
    "sum(damage_property_usd) AS property_usd, sum(damage_crops_usd) AS crops_usd, "
    "sum(financial_impact_usd) AS financial_impact_usd FROM gold GROUP BY event_type)")
MONTHLY_ACTIVITY_SQL = WITH_GOLD + """SELECT month, any_value(month_name) AS month_name, count(*) AS event_count
FROM gold WHERE month IS NOT NULL GROUP BY month"""
MONTHLY_ACTIVITY_BY_YEAR_SQL = WITH_GOLD + """SELECT year, month, any_value(month_name) AS month_name,
  count(*) AS event_count FROM gold WHERE month IS NOT NULL AND year IS NOT NULL GROUP BY year, month"""
YEARLY_GROWTH_SQL = WITH_GOLD + """SELECT year, event_count, prev_event_count,
  (event_count - prev_event_count)::DOUBLE / prev_event_count * 100 AS pct_change
FROM (SELECT year, event_count, lag(event_count) OVER (ORDER BY year) AS prev_event_count
      FROM (SELECT year, count(*) AS event_count FROM gold WHERE year IS NOT NULL GROUP BY year))"""
STATE_TYPE_MATRIX_SQL = WITH_GOLD + """, s AS (SELECT DISTINCT state FROM gold),
t AS (SELECT DISTINCT event_type FROM gold WHERE event_type IS NOT NULL),
c AS (SELECT state, event_type, count(*) AS n FROM gold WHERE event_type IS NOT NULL GROUP BY ALL),
m AS (SELECT s.state, t.event_type, COALESCE(c.n, 0) AS event_count
      FROM s CROSS JOIN t LEFT JOIN c ON c.state IS NOT DISTINCT FROM s.state AND c.event_type = t.event_type)
SELECT state, event_type, event_count,
  event_count::DOUBLE / NULLIF(sum(event_count) OVER (PARTITION BY state), 0) AS share_of_state FROM m"""
PERIOD_COMPARISON_BY_STATE_SQL = WITH_GOLD + """SELECT state, base_events, current_events,
  current_events - base_events AS difference,
  CASE WHEN base_events <> 0 THEN (current_events - base_events)::DOUBLE / base_events * 100 END AS pct_change
FROM (SELECT state, count(*) FILTER (WHERE year = 2024) AS base_events,
             count(*) FILTER (WHERE year = 2025) AS current_events
      FROM gold WHERE year IN (2024, 2025) GROUP BY state)"""
PERIOD_COMPARISON_BY_TYPE_SQL = WITH_GOLD + """SELECT event_type, base_impact_usd, current_impact_usd,
  current_impact_usd - base_impact_usd AS difference,
  CASE WHEN base_impact_usd <> 0 THEN (current_impact_usd - base_impact_usd)::DOUBLE / base_impact_usd::DOUBLE * 100
  END AS pct_change
FROM (SELECT event_type,
        COALESCE(sum(financial_impact_usd) FILTER (WHERE year = 2024), 0) AS base_impact_usd,
        COALESCE(sum(financial_impact_usd) FILTER (WHERE year = 2025), 0) AS current_impact_usd
      FROM gold WHERE year IN (2024, 2025) AND event_type IS NOT NULL GROUP BY event_type)"""


def _tiers(measure: str, total: str, ratio: str, level: str) -> str:
    return WITH_GOLD + f"""SELECT state, {total}, {ratio},
  CASE WHEN {ratio} IS NULL THEN NULL WHEN {ratio} < 1.0/3 THEN 'LOW' WHEN {ratio} < 2.0/3 THEN 'MEDIUM'
       ELSE 'HIGH' END AS {level}
FROM (SELECT state, {total},
        CASE WHEN max({total}) OVER () <> 0 THEN {total}::DOUBLE / (max({total}) OVER ())::DOUBLE END AS {ratio}
      FROM (SELECT state, COALESCE(sum({measure}), 0) AS {total} FROM gold GROUP BY state))"""


STATE_RISK_LEVELS_SQL = _tiers("severity_risk_score", "total_risk_score", "normalized_risk", "risk_level")
STATE_DAMAGE_TIERS_SQL = _tiers("damage_property_usd", "total_property_damage_usd", "normalized_damage",
                                "damage_tier")
DRILLDOWN_SQL = WITH_GOLD + """SELECT
  CAST(grouping(state) + grouping(event_type) + grouping(month) AS INTEGER) AS level,
  state, event_type, month, count(*) AS event_count, sum(financial_impact_usd) AS financial_impact_usd
FROM gold GROUP BY ROLLUP (state, event_type, month)"""
REGION_ROLLUP_SQL = WITH_GOLD + """SELECT CAST(grouping(d.state_region) + grouping(g.state) AS INTEGER) AS level,
  d.state_region, g.state, count(*) AS event_count, sum(g.severity_risk_score) AS total_risk_score
FROM gold g LEFT JOIN dim_state d ON g.state = d.state GROUP BY ROLLUP (d.state_region, g.state)"""
CATEGORY_IMPACT_SQL = WITH_GOLD + """SELECT d.category, count(*) AS event_count,
  sum(g.financial_impact_usd) AS financial_impact_usd, count(DISTINCT g.event_type) AS type_count
FROM gold g LEFT JOIN dim_event_type d ON g.event_type = d.event_type GROUP BY d.category"""
LATEST_RISK_BY_STATE_SQL = (
    "WITH latest_gold AS (" + LATEST_GOLD_SQL + ")\n" + _top(
        "total_risk_score", "state", 10,
        "state, total_risk_score, event_count FROM (SELECT state, sum(severity_risk_score) AS total_risk_score, "
        "count(*) AS event_count FROM latest_gold GROUP BY state)")
)
FLAG_SLICE_SUMMARY_SQL = WITH_GOLD + """SELECT year, count(*) AS all_events,
  count(*) FILTER (WHERE is_tornado) AS tornado_events,
  COALESCE(sum(financial_impact_usd) FILTER (WHERE is_tornado), 0) AS tornado_impact_usd,
  count(*) FILTER (WHERE is_flood) AS flood_events,
  COALESCE(sum(financial_impact_usd) FILTER (WHERE is_flood), 0) AS flood_impact_usd
FROM gold WHERE year IS NOT NULL GROUP BY year"""
TOP_RISK_EVENTS_SQL = WITH_GOLD + """SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY severity_risk_score DESC, event_id ASC, begin_datetime ASC NULLS FIRST,
         state, event_type, cz_name, cz_fips, wfo, end_datetime, damage_property_usd) AS INTEGER) AS rank,
    event_id, state, event_type, begin_datetime, financial_impact_usd, deaths_total, injuries_total,
    severity_risk_score
  FROM (SELECT DISTINCT * FROM gold WHERE severity_risk_score IS NOT NULL)) WHERE rank <= 10"""
CASUALTY_BY_TYPE_SQL = WITH_GOLD + """SELECT CAST(row_number() OVER (ORDER BY deaths_total DESC NULLS LAST,
    injuries_total DESC NULLS LAST, event_type ASC NULLS LAST) AS INTEGER) AS rank,
  event_type, event_count, injuries_total, deaths_total
FROM (SELECT event_type, count(*) AS event_count, sum(injuries_total) AS injuries_total,
        sum(deaths_total) AS deaths_total FROM gold GROUP BY event_type)"""
EPISODE_SUMMARY_SQL = f"""WITH {SILVER_CTE}
SELECT episode_id, count(*) AS event_count,
  list_sort(list(DISTINCT state) FILTER (WHERE state IS NOT NULL)) AS states,
  list_sort(list(DISTINCT event_type) FILTER (WHERE event_type IS NOT NULL)) AS event_types,
  min(begin_date_time) AS first_begin, max(end_date_time) AS last_end,
  COALESCE(sum(damage_property_usd) + sum(damage_crops_usd), sum(damage_property_usd), sum(damage_crops_usd)) AS damage_usd,
  sum(COALESCE(injuries_direct, 0) + COALESCE(injuries_indirect, 0)) AS injuries_total,
  sum(COALESCE(deaths_direct, 0) + COALESCE(deaths_indirect, 0)) AS deaths_total
FROM silver WHERE episode_id IS NOT NULL GROUP BY episode_id"""
MONTHLY_TREND_BY_STATE_SQL = WITH_GOLD + """, found AS (
  SELECT state, CAST(date_trunc('month', begin_datetime) AS DATE) AS month_start, count(*) AS n,
    sum(financial_impact_usd) AS cost FROM gold WHERE begin_datetime IS NOT NULL GROUP BY ALL),
months AS (SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE)
             AS month_start FROM found),
filled AS (
  SELECT s.state, m.month_start, COALESCE(f.n, 0) AS event_count, COALESCE(f.cost, 0) AS financial_impact_usd
  FROM (SELECT DISTINCT state FROM found) s CROSS JOIN months m LEFT JOIN found f USING (state, month_start))
SELECT a.*,
  (SELECT sum(b.event_count) FROM filled b WHERE b.state = a.state
     AND b.month_start = a.month_start - INTERVAL 12 MONTH) AS events_year_before,
  CASE WHEN a.month_start >= (SELECT min(month_start) FROM months) + INTERVAL 11 MONTH THEN
    (SELECT sum(b.event_count) FROM filled b WHERE b.state = a.state AND b.month_start <= a.month_start
       AND b.month_start > a.month_start - INTERVAL 12 MONTH) END AS events_12_months
FROM filled a"""
EVENT_MAP_GRID_SQL = f"""WITH {SILVER_CTE},
points AS (SELECT *, COALESCE(begin_lat BETWEEN -90 AND 90 AND begin_lon BETWEEN -180 AND 180, false) AS ok FROM silver)
SELECT CASE WHEN ok THEN floor(begin_lat) END AS cell_lat, CASE WHEN ok THEN floor(begin_lon) END AS cell_lon,
  count(*) AS event_count,
  sum(COALESCE(injuries_direct, 0) + COALESCE(injuries_indirect, 0)) AS injuries_total,
  sum(COALESCE(deaths_direct, 0) + COALESCE(deaths_indirect, 0)) AS deaths_total,
  sum(COALESCE(damage_property_usd, 0) + COALESCE(damage_crops_usd, 0)) AS damage_usd
FROM points GROUP BY 1, 2"""
