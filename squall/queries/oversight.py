"""Jobs for the people who answer for the data: suspicious amounts, offices at their
busiest, and figures that the next load will change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from squall import schemas
from squall.operators import clean
from squall.operators import oversight as ops
from squall.operators import narratives, systems
from squall.plans.layers import build_gold, silver_of
from squall.queries import inputs
from squall.queries.layers import DEDUP_EVENTS_SQL, flag_template_narratives
from squall.sources.staged import land_staged_files


def suspect_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damage amounts that may be off by a unit, and how far they move their state's total."""
    return ops.suspect_damage(clean.dedup_events(silver_of(inputs.raw(spark, data_dir))))


def office_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forecast office's largest number of events under way at once, to plan its staffing."""
    return ops.office_peak_load(clean.dedup_events(silver_of(inputs.raw(spark, data_dir))))


def storm_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each storm cost across counties, states and offices, with events joined into storm systems."""
    silver = silver_of(inputs.raw(spark, data_dir)).drop(*schemas.NARRATIVE_COLUMNS)
    return systems.storm_systems(clean.dedup_events(silver))


def narrative_keywords(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The words that set each event type's narratives apart, repeated boilerplate left out."""
    return narratives.narrative_keywords(flag_template_narratives(spark, data_dir).where("NOT is_template_narrative"), k)


def restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published figures that change once the staged files are loaded, by state and year."""
    silver = silver_of(inputs.raw(spark, data_dir))
    staged = silver_of(land_staged_files(inputs.table(spark, data_dir, "landing_files")))
    before, after = silver, silver.unionByName(staged)
    return ops.restatement_report(*[build_gold(clean.dedup_events(rows)) for rows in (before, after)])


SUSPECT_DAMAGE_SQL = f"""WITH newest AS ({DEDUP_EVENTS_SQL}),
amounts AS (
  SELECT event_id, source_file, state, event_type, 'damage_property_usd' AS column_name,
    damage_property_usd AS amount_usd FROM newest
  UNION ALL SELECT event_id, source_file, state, event_type, 'damage_crops_usd', damage_crops_usd FROM newest),
typical AS (SELECT column_name, event_type, median(amount_usd::DOUBLE) AS typical_usd
            FROM amounts WHERE amount_usd > 0 GROUP BY ALL),
states AS (SELECT column_name, state, sum(amount_usd) AS state_usd FROM amounts GROUP BY ALL)
SELECT a.event_id, a.column_name, a.source_file, a.state, a.event_type, a.amount_usd, t.typical_usd,
  a.amount_usd::DOUBLE / NULLIF(s.state_usd, 0)::DOUBLE AS state_share
FROM amounts a
JOIN typical t ON a.column_name = t.column_name AND a.event_type IS NOT DISTINCT FROM t.event_type
JOIN states s ON a.column_name = s.column_name AND a.state IS NOT DISTINCT FROM s.state
WHERE a.amount_usd >= 1000 * t.typical_usd"""
OFFICE_PEAK_LOAD_SQL = f"""WITH newest AS ({DEDUP_EVENTS_SQL}),
zoned AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(cz_timezone, '([+-]?[0-9]+)$', 1), '') AS INTEGER) AS off FROM newest),
times AS (SELECT wfo, begin_date_time - off * INTERVAL 1 HOUR AS b, end_date_time - off * INTERVAL 1 HOUR AS e FROM zoned
          WHERE end_date_time >= begin_date_time AND off IS NOT NULL),
loads AS (SELECT x.wfo, x.b AS instant, count(*) AS n FROM (SELECT DISTINCT wfo, b FROM times) x
          JOIN times y ON x.wfo IS NOT DISTINCT FROM y.wfo AND y.b <= x.b AND y.e >= x.b GROUP BY ALL),
reach AS (SELECT *, max(e) OVER (PARTITION BY wfo ORDER BY b, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
          FROM times),
busy AS (SELECT wfo, count(*) AS event_count,
           sum(greatest(epoch(e) - epoch(greatest(b, coalesce(covered, b))), 0))::BIGINT AS busy_seconds
         FROM reach GROUP BY wfo),
peaks AS (SELECT wfo, max(n) AS peak_events, arg_min(instant, (-n, instant)) AS peak_begin_utc FROM loads GROUP BY wfo)
SELECT busy.wfo, event_count, peak_events, peak_begin_utc, busy_seconds
FROM busy JOIN peaks ON busy.wfo IS NOT DISTINCT FROM peaks.wfo"""
NARRATIVE_KEYWORDS_SQL = """WITH texts AS (
  SELECT row_number() OVER () AS id, EVENT_TYPE AS event_type, EVENT_NARRATIVE AS text FROM storm_details
  WHERE EVENT_TYPE IS NOT NULL AND EVENT_NARRATIVE IN
    (SELECT EVENT_NARRATIVE FROM storm_details GROUP BY 1 HAVING count(*) < 10)),
types AS (SELECT event_type, count(*) AS n, (SELECT count(*) FROM texts) - count(*) AS others FROM texts GROUP BY 1),
words AS (SELECT DISTINCT id, event_type, lower(unnest(regexp_extract_all(text, '\\p{L}+'))) AS word FROM texts),
counts AS (SELECT event_type, word, count(*) AS c FROM words GROUP BY ALL),
totals AS (SELECT word, sum(c)::BIGINT AS total FROM counts GROUP BY 1),
ranked AS (
  SELECT event_type, word, c / n AS type_share, COALESCE((total - c) / NULLIF(others, 0), 0) AS other_share,
    row_number() OVER (PARTITION BY event_type ORDER BY
      CASE WHEN others = 0 THEN c ELSE c::HUGEINT * others - (total - c)::HUGEINT * n END DESC, word) AS rank
  FROM counts JOIN totals USING (word) JOIN types USING (event_type))
SELECT event_type, CAST(rank AS INTEGER) AS rank, word, type_share, other_share FROM ranked WHERE rank <= 20"""
