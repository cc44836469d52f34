"""Data-quality jobs: the declared checks of silver and gold, their failing
rows and the place filter's drop list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall import schemas
from squall.operators import clean, quality
from squall.plans.layers import build_gold, build_silver, silver_of
from squall.queries import inputs
from squall.queries.layers import LATEST_GOLD_SQL
from squall.queries.reference_sql import SILVER_CTE, WITH_GOLD
from squall.session import table_dir
from squall.sources.staged import land_staged_files
from squall.sources.tables import materialize_layer


def _layers(spark: SparkSession, data_dir: str, stored: bool = False) -> dict[str, DataFrame]:
    silver = build_silver(inputs.raw(spark, data_dir))
    if stored:
        silver = materialize_layer(silver, table_dir(spark, "checked_silver", data_dir))
        gold = materialize_layer(build_gold(silver), table_dir(spark, "checked_gold", data_dir))
    else:
        gold = build_gold(silver)
    return {schemas.SILVER_MODEL: silver, schemas.GOLD_MODEL: gold}


def _rules(spark: SparkSession, data_dir: str) -> list[quality.Rule]:
    return quality.load_rules(inputs.table(spark, data_dir, "quality_rules"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All declared tests on silver and gold, one row per rule, stored as a table.

    Silver and gold are stored first, so the report's passes read Parquet
    instead of re-parsing the raw text for every check.
    """
    tables = _layers(spark, data_dir, stored=True)
    report = quality.quality_report(tables, _rules(spark, data_dir))
    return materialize_layer(report, table_dir(spark, "quality_report", data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offending rows of every not-null test."""
    return quality.check_not_null(_layers(spark, data_dir), _rules(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids seen more than once in silver and in gold, whatever other rules are declared."""
    layers = _layers(spark, data_dir)
    rules = [quality.Rule(i, model, "event_id", "unique") for i, model in enumerate(layers)]
    return quality.check_unique(layers, rules).select(
        "model", "event_id", "row_count"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside each declared accepted set, with counts."""
    return quality.check_accepted_values(_layers(spark, data_dir), _rules(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold events of newly staged files whose id is missing from the built silver."""
    landed = land_staged_files(inputs.table(spark, data_dir, "landing_files"))
    child = build_gold(build_silver(landed))
    parent = build_silver(inputs.raw(spark, data_dir))
    return quality.check_relationships(child, parent).select("event_id", "year", "state")


def publish_checked_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest gold rows, tested before reports see them.

    Rows that break no rule are stored as the published table, all others as
    the quarantine table with the ids of the rules they break. Returns both.
    """
    raw, root = inputs.raw(spark, data_dir), table_dir(spark, "publish_checked_gold", data_dir)
    latest = materialize_layer(build_gold(clean.dedup_events(silver_of(raw))), f"{root}/latest")
    tables = {schemas.SILVER_MODEL: build_silver(raw), schemas.GOLD_MODEL: latest}
    checked = quality.flag_broken_rules(latest, schemas.GOLD_MODEL, tables, _rules(spark, data_dir))
    passes = F.size("failed_rules") == 0
    published = materialize_layer(checked.where(passes).drop("failed_rules"), f"{root}/published")
    quarantine = materialize_layer(checked.where(~passes), f"{root}/quarantine")
    return published.withColumn("failed_rules", F.array().cast("array<bigint>")).unionByName(quarantine)


# Reference SQL of the check jobs, over the input tables as DuckDB views.
def _cells(model: str, table: str, columns: list[str]) -> str:
    values = ", ".join(f"('{c}', CAST({c} AS VARCHAR), {c} IS NULL)" for c in columns)
    return (f"SELECT '{model}' AS model, event_id, c.column_name, c.value, c.is_null FROM {table}, "
            f"LATERAL (VALUES {values}) c(column_name, value, is_null)")


_CELLS = (WITH_GOLD.rstrip() + ",\ncells AS (" + _cells(schemas.SILVER_MODEL, "silver", schemas.SILVER_COLUMNS)
          + "\nUNION ALL\n" + _cells(schemas.GOLD_MODEL, "gold", schemas.GOLD_COLUMNS) + ")\n")

CHECK_NOT_NULL_SQL = _CELLS + """SELECT r.rule_id, r.model, r.column_name, c.event_id
FROM quality_rules r JOIN cells c ON r.model = c.model AND r.column_name = c.column_name
WHERE r.test = 'not_null' AND c.is_null"""
CHECK_UNIQUE_SQL = _CELLS + """SELECT model, event_id, count(*) AS row_count FROM cells
WHERE column_name = 'event_id' AND event_id IS NOT NULL GROUP BY model, event_id HAVING count(*) > 1"""
CHECK_ACCEPTED_VALUES_SQL = _CELLS + """SELECT r.rule_id, r.model, r.column_name, c.value, count(*) AS row_count
FROM quality_rules r JOIN cells c ON r.model = c.model AND r.column_name = c.column_name
WHERE r.test = 'accepted_values' AND c.value IS NOT NULL AND NOT list_contains(r.accepted_values, c.value)
GROUP BY ALL"""
QUALITY_REPORT_SQL = _CELLS + """, fails AS (
  SELECT r.rule_id, CASE r.test
    WHEN 'not_null' THEN (SELECT count(*) FROM cells c WHERE c.model = r.model AND c.column_name = r.column_name
                          AND c.is_null)
    WHEN 'unique' THEN (SELECT count(*) FROM (SELECT c.value FROM cells c WHERE c.model = r.model
                          AND c.column_name = r.column_name AND c.value IS NOT NULL GROUP BY c.value
                          HAVING count(*) > 1))
    WHEN 'accepted_values' THEN (SELECT count(DISTINCT c.value) FROM cells c WHERE c.model = r.model
                          AND c.column_name = r.column_name AND c.value IS NOT NULL
                          AND NOT list_contains(r.accepted_values, c.value))
    WHEN 'relationships' THEN (SELECT count(*) FROM cells c WHERE c.model = r.model
                          AND c.column_name = r.column_name AND c.value IS NOT NULL
                          AND c.value NOT IN (SELECT p.value FROM cells p WHERE p.model = r.ref_model
                                              AND p.column_name = r.ref_column AND p.value IS NOT NULL))
    END AS failures
  FROM quality_rules r)
SELECT r.rule_id, r.model, r.column_name, r.test, f.failures, f.failures = 0 AS passed
FROM quality_rules r JOIN fails f USING (rule_id)"""
PUBLISH_CHECKED_GOLD_SQL = (
    f"WITH latest AS ({LATEST_GOLD_SQL}),\n{SILVER_CTE},\nparents AS ("
    + _cells(schemas.SILVER_MODEL, "silver", schemas.SILVER_COLUMNS) + "),\ncells AS ("
    + _cells(schemas.GOLD_MODEL, "latest", schemas.GOLD_COLUMNS) + """),
counted AS (SELECT *, count(*) OVER (PARTITION BY column_name, value) AS copies FROM cells),
broken AS (
  SELECT r.rule_id, c.event_id FROM quality_rules r JOIN counted c USING (model, column_name)
  WHERE CASE r.test WHEN 'not_null' THEN c.is_null
    WHEN 'accepted_values' THEN NOT c.is_null AND NOT list_contains(r.accepted_values, c.value)
    WHEN 'unique' THEN NOT c.is_null AND c.copies > 1
    WHEN 'relationships' THEN NOT c.is_null AND NOT EXISTS (
      SELECT 1 FROM parents p WHERE p.model = r.ref_model AND p.column_name = r.ref_column AND p.value = c.value) END),
listed AS (SELECT event_id, list(rule_id ORDER BY rule_id) AS failed_rules FROM broken GROUP BY event_id)
SELECT latest.*, COALESCE(failed_rules, []) AS failed_rules FROM latest LEFT JOIN listed USING (event_id)"""
)
