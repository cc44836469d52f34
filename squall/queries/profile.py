"""Profiling jobs over the landed raw table: what a yearly file looks like
before it is typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall import schemas
from squall.operators import history
from squall.operators import profile as ops
from squall.plans.layers import build_gold, build_silver
from squall.queries import inputs
from squall.session import table_dir
from squall.sources.tables import materialize_layer
from squall.queries.reference_sql import (
    GOLD_ALL_CTE, MONTH_NAME_EXPR, WITH_GOLD, amount, num, sql_list, ts, unit, whole,
)


def profile_raw_year(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """One year's raw file profiled end to end, as (section, column_name, item, value) rows.

    Sections: shape, type, nulls, duplicates, distinct, event_type, damage
    tokens, dates and begin months. Each section is one aggregate over the
    year's rows; the result is small.
    """
    raw = inputs.raw(spark, data_dir)
    year_rows = raw.where(F.col("source_file").contains(f"_d{int(year)}_"))
    cols = schemas.RAW_COLUMNS

    def part(section: str, df: DataFrame, column, item, value) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"),
            (column if column is not None else F.lit(None)).cast("string").alias("column_name"),
            (item if item is not None else F.lit(None)).cast("string").alias("item"),
            value.cast("string").alias("value"),
        )

    shape = ops.table_shape(year_rows)
    dates = ops.date_profile(year_rows, schemas.DATETIME_COLUMNS).select(
        "column_name",
        F.inline(F.array(*[
            F.struct(F.lit(item).alias("item"), F.col(item).cast("string").alias("value"))
            for item in ("earliest", "latest", "invalid_count")
        ])),
    )
    dup = ops.duplicate_key_count(year_rows, "EVENT_ID")
    parts = [
        part("shape", shape, None, F.lit("row_count"), F.col("row_count")),
        part("shape", shape, None, F.lit("column_count"), F.col("column_count")),
        part("type", ops.infer_column_types(year_rows, cols), F.col("column_name"), None, F.col("inferred_type")),
        part("nulls", ops.null_counts(year_rows, cols), F.col("column_name"), None, F.col("null_count")),
        part("duplicates", dup, F.lit("EVENT_ID"), F.lit("duplicate_rows"), F.col("duplicate_rows")),
        part("distinct", ops.distinct_counts(year_rows, cols), F.col("column_name"), None, F.col("distinct_count")),
        part("event_type", ops.ranked_counts(year_rows, "EVENT_TYPE", "event_type"), F.lit("EVENT_TYPE"),
             F.col("event_type"), F.col("row_count")),
        part("damage_tokens", ops.top_values(year_rows, schemas.DAMAGE_COLUMNS, 20), F.col("column_name"),
             F.col("token"), F.col("token_count")),
        part("dates", dates, F.col("column_name"), F.col("item"), F.col("value")),
        part("begin_month", ops.begin_month_profile(year_rows), F.lit("BEGIN_DATE_TIME"), F.col("month_name"),
             F.col("row_count")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first raw rows by event id and file, as a first look."""
    return ops.preview_rows(inputs.raw(spark, data_dir), ["EVENT_ID", "source_file"], n)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the raw table."""
    return ops.table_shape(inputs.raw(spark, data_dir))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrowest fitting type of every raw column."""
    return ops.infer_column_types(inputs.raw(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in every raw column."""
    return ops.null_counts(inputs.raw(spark, data_dir))


def duplicate_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus rows per event id."""
    return ops.duplicate_key_count(inputs.raw(spark, data_dir), "EVENT_ID")


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values of every raw column."""
    return ops.distinct_counts(inputs.raw(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values of every raw column."""
    return ops.approx_distinct_counts(inputs.raw(spark, data_dir))


def event_type_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event types ranked by frequency."""
    return ops.ranked_counts(inputs.raw(spark, data_dir), "EVENT_TYPE", "event_type").select(
        "event_type", "row_count", "rank"
    )


def rows_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per YEAR value as written."""
    return ops.value_counts(inputs.raw(spark, data_dir), "YEAR").select(
        F.col("YEAR").alias("year"), "row_count"
    ).orderBy("year")


def top_damage_tokens(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Most frequent raw damage tokens for property and crops."""
    return ops.top_values(inputs.raw(spark, data_dir), schemas.DAMAGE_COLUMNS, k)


def date_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range and invalid count of the begin and end times."""
    return ops.date_profile(inputs.raw(spark, data_dir), schemas.DATETIME_COLUMNS)


def junk_column_report(spark: SparkSession, data_dir: str, sparse_at: float = 0.4) -> DataFrame:
    """Constant, sparse or keep verdict for every raw column."""
    return ops.junk_column_report(inputs.raw(spark, data_dir), sparse_at)


def redundant_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether STATE and STATE_FIPS map one to one."""
    return ops.redundant_column_check(inputs.raw(spark, data_dir), "STATE", "STATE_FIPS")


def damage_token_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damage-token classes with count and share, per damage column."""
    return ops.token_distribution(inputs.raw(spark, data_dir), schemas.DAMAGE_COLUMNS)


def template_narratives(spark: SparkSession, data_dir: str, min_repeats: int = 10) -> DataFrame:
    """Event narratives repeated as boilerplate."""
    return ops.template_texts(inputs.raw(spark, data_dir), "EVENT_NARRATIVE", min_repeats)


def cast_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed, failed and missing values of every column silver types."""
    return ops.cast_validity(inputs.raw(spark, data_dir))


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw value that fails its silver conversion."""
    return ops.cast_failures(inputs.raw(spark, data_dir))


def year_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose YEAR disagrees with their begin time."""
    return ops.year_consistency(inputs.raw(spark, data_dir))


def begin_month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per calendar month of the begin time."""
    return ops.begin_month_profile(inputs.raw(spark, data_dir))


def layer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation figures of silver, gold and all-areas gold.

    Silver is stored once; both gold variants are derived from the stored
    table, so the raw text is parsed a single time.
    """
    silver = materialize_layer(build_silver(inputs.raw(spark, data_dir)), table_dir(spark, "summary_silver", data_dir))
    layers = [
        ("silver", silver.withColumn("financial_impact_usd", F.lit(None).cast("decimal(18,2)"))
         .withColumn("severity_risk_score", F.lit(None).cast("decimal(18,2)"))),
        ("gold", build_gold(silver)),
        ("gold_all", build_gold(silver, scope="all")),
    ]
    out = None
    for name, df in layers:
        marine = F.col("state").isin(schemas.MARINE_ZONES)
        row = df.agg(
            F.lit(name).alias("layer"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("event_id").alias("distinct_event_ids"),
            F.count_if(F.col("event_id").isNull()).cast("bigint").alias("null_event_ids"),
            F.count_if(F.col("is_test_event")).cast("bigint").alias("test_rows"),
            F.count_if(~F.coalesce(marine, F.lit(False))).cast("bigint").alias("state_rows"),
            F.count_if(F.coalesce(marine, F.lit(False))).cast("bigint").alias("marine_rows"),
            F.min("year").alias("min_year"),
            F.max("year").alias("max_year"),
            F.max("financial_impact_usd").alias("max_financial_impact_usd"),
            F.max("severity_risk_score").alias("max_severity_risk_score"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def source_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed in each raw column from one data year to the next."""
    return history.source_drift(inputs.raw(spark, data_dir))


# Reference SQL of the profiling jobs, over the input tables as DuckDB views.
def _q(name: str) -> str:
    return '"' + name + '"'


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _pairs_sql(columns: list[str]) -> str:
    return _union([f"SELECT '{c}' AS column_name, {_q(c)} AS value FROM storm_details" for c in columns])


COLUMNS = schemas.RAW_COLUMNS
INT_RE = "'[+-]?[0-9]+'"
FLOAT_RE = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"

PREVIEW_ROWS_SQL = """SELECT * FROM (SELECT *, CAST(row_number() OVER (ORDER BY EVENT_ID, source_file) AS INTEGER)
  AS rank FROM storm_details) WHERE rank <= 5"""
TABLE_SHAPE_SQL = f"SELECT count(*) AS row_count, CAST({len(COLUMNS)} AS INTEGER) AS column_count FROM storm_details"
INFER_COLUMN_TYPES_SQL = _union([
    f"""SELECT '{c}' AS column_name, CASE WHEN count({_q(c)}) = 0 THEN 'string'
      WHEN bool_and(regexp_full_match({_q(c)}, {INT_RE})) THEN 'integer'
      WHEN bool_and(regexp_full_match({_q(c)}, {FLOAT_RE})) THEN 'float' ELSE 'string' END AS inferred_type
    FROM storm_details""" for c in COLUMNS])
NULL_COUNTS_SQL = _union([
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_q(c)} IS NULL) AS null_count FROM storm_details"
    for c in COLUMNS])
DUPLICATE_KEY_COUNT_SQL = """SELECT count(*) - count(DISTINCT EVENT_ID) AS duplicate_rows,
  count(DISTINCT EVENT_ID) AS distinct_ids,
  (SELECT count(*) FROM (SELECT EVENT_ID FROM storm_details WHERE EVENT_ID IS NOT NULL
                          GROUP BY EVENT_ID HAVING count(*) > 1)) AS ids_repeated
FROM storm_details"""
DISTINCT_COUNTS_SQL = _union([
    f"SELECT '{c}' AS column_name, count(DISTINCT {_q(c)}) AS distinct_count FROM storm_details"
    for c in COLUMNS])
EVENT_TYPE_FREQUENCIES_SQL = """SELECT event_type, row_count,
  CAST(row_number() OVER (ORDER BY row_count DESC, event_type) AS INTEGER) AS rank
FROM (SELECT EVENT_TYPE AS event_type, count(*) AS row_count FROM storm_details
      WHERE EVENT_TYPE IS NOT NULL GROUP BY 1)"""
ROWS_PER_YEAR_SQL = """SELECT YEAR AS year, count(*) AS row_count FROM storm_details
WHERE YEAR IS NOT NULL GROUP BY 1"""
TOP_DAMAGE_TOKENS_SQL = f"""SELECT column_name, rank, token, token_count FROM (
  SELECT column_name, value AS token, count(*) AS token_count,
    CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS INTEGER) AS rank
  FROM ({_pairs_sql(schemas.DAMAGE_COLUMNS)}) WHERE value IS NOT NULL GROUP BY column_name, value)
WHERE rank <= 20"""
DATE_PROFILE_SQL = _union([
    f"""SELECT '{c}' AS column_name, min({ts(c)}) AS earliest, max({ts(c)}) AS latest,
      count(*) FILTER (WHERE {ts(c)} IS NULL) AS invalid_count FROM storm_details"""
    for c in schemas.DATETIME_COLUMNS])
JUNK_COLUMN_REPORT_SQL = "SELECT column_name, empty_share, distinct_count, " \
    "CASE WHEN distinct_count <= 1 THEN 'constant' WHEN empty_share >= 0.4 THEN 'sparse' ELSE 'keep' END " \
    "AS verdict FROM (" + _union([
        f"""SELECT '{c}' AS column_name,
          (count(*) FILTER (WHERE {_q(c)} IS NULL OR {_q(c)} = ''))::DOUBLE / count(*) AS empty_share,
          count(DISTINCT NULLIF({_q(c)}, '')) AS distinct_count FROM storm_details"""
        for c in COLUMNS]) + ")"
REDUNDANT_COLUMN_CHECK_SQL = """SELECT *, distinct_a = distinct_b AND distinct_b = distinct_pairs AS one_to_one FROM (
  SELECT count(DISTINCT STATE) AS distinct_a, count(DISTINCT STATE_FIPS) AS distinct_b,
    count(DISTINCT (STATE, STATE_FIPS)) AS distinct_pairs
  FROM storm_details WHERE STATE IS NOT NULL AND STATE_FIPS IS NOT NULL)"""


def _damage_class_sql(v: str) -> str:
    return (f"CASE WHEN {v} IS NULL THEN 'null' WHEN {v} = '0.00K' THEN '0.00K' "
            f"WHEN {amount(v)} = 0 THEN 'other_zero' "
            f"WHEN {unit(v)} IS NOT NULL AND {amount(v)} IS NOT NULL THEN {unit(v)} ELSE 'other' END")


DAMAGE_TOKEN_DISTRIBUTION_SQL = f"""SELECT column_name, token_class, count(*) AS token_count,
  count(*)::DOUBLE / (SELECT count(*) FROM storm_details) AS share
FROM (SELECT column_name, {_damage_class_sql('value')} AS token_class
      FROM ({_pairs_sql(schemas.DAMAGE_COLUMNS)})) GROUP BY ALL"""
TEMPLATE_NARRATIVES_SQL = """SELECT EVENT_NARRATIVE AS narrative, count(*) AS repeat_count FROM storm_details
WHERE EVENT_NARRATIVE IS NOT NULL GROUP BY 1 HAVING count(*) >= 10"""


def _failed_sql(c: str) -> str:
    if c == "YEAR":
        parsed = whole(c, "INTEGER")
    elif c in schemas.DATETIME_COLUMNS:
        parsed = ts(c)
    elif c in schemas.COUNT_COLUMNS:
        parsed = whole(c)
    elif c in schemas.DAMAGE_COLUMNS:
        parsed = amount(c)
    else:
        parsed = f"TRY_CAST({num(c)} AS DECIMAL(9,6))"
    return f"({_q(c)} IS NOT NULL AND {parsed} IS NULL)"


CAST_VALIDITY_SQL = _union([
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_q(c)} IS NOT NULL AND NOT {_failed_sql(c)}) AS parsed,
      count(*) FILTER (WHERE {_failed_sql(c)}) AS failed, count(*) FILTER (WHERE {_q(c)} IS NULL) AS missing
    FROM storm_details""" for c in schemas.TYPED_COLUMNS])
CAST_FAILURES_SQL = _union([
    f"""SELECT EVENT_ID AS event_id, source_file, '{c}' AS column_name, {_q(c)} AS raw_value
    FROM storm_details WHERE {_failed_sql(c)}""" for c in schemas.TYPED_COLUMNS])
YEAR_CONSISTENCY_SQL = f"""SELECT * FROM (SELECT EVENT_ID AS event_id, source_file, {whole('YEAR', 'INTEGER')} AS year,
  CAST(year({ts('BEGIN_DATE_TIME')}) AS INTEGER) AS begin_year FROM storm_details) WHERE year <> begin_year"""
BEGIN_MONTH_PROFILE_SQL = f"""SELECT CAST(month(begin_date_time) AS INTEGER) AS month,
  any_value({MONTH_NAME_EXPR}) AS month_name, count(*) AS row_count
FROM (SELECT {ts('BEGIN_DATE_TIME')} AS begin_date_time FROM storm_details)
WHERE begin_date_time IS NOT NULL GROUP BY 1"""


def _layer_sql(name: str, table: str, money: bool) -> str:
    impact = "max(financial_impact_usd)" if money else "CAST(NULL AS DECIMAL(18,2))"
    risk = "max(severity_risk_score)" if money else "CAST(NULL AS DECIMAL(18,2))"
    marine = f"COALESCE(state IN ({sql_list(schemas.MARINE_ZONES)}), false)"
    return f"""SELECT '{name}' AS layer, count(*) AS row_count, count(DISTINCT event_id) AS distinct_event_ids,
  count(*) FILTER (WHERE event_id IS NULL) AS null_event_ids, count(*) FILTER (WHERE is_test_event) AS test_rows,
  count(*) FILTER (WHERE NOT {marine}) AS state_rows, count(*) FILTER (WHERE {marine}) AS marine_rows,
  min(year) AS min_year, max(year) AS max_year, {impact} AS max_financial_impact_usd,
  {risk} AS max_severity_risk_score FROM {table}"""


LAYER_SUMMARY_SQL = (
    WITH_GOLD.rstrip() + f",\n{GOLD_ALL_CTE}\n"
    + _union([_layer_sql("silver", "silver", False), _layer_sql("gold", "gold", True),
              _layer_sql("gold_all", "gold_all", True)])
)
_DRIFT_CELLS = ", ".join(f"('{c}', {c})" for c in schemas.SOURCE_COLUMNS)
SOURCE_DRIFT_REPORT_SQL = f"""WITH cells AS (
  SELECT CAST(regexp_extract(source_file, '_d([0-9]+)', 1) AS INTEGER) AS source_year, c.column_name, c.value
  FROM storm_details, LATERAL (VALUES {_DRIFT_CELLS}) c(column_name, value)),
years AS (SELECT source_year, lag(source_year) OVER (ORDER BY source_year) AS year_before
          FROM (SELECT DISTINCT source_year FROM cells)),
found AS (SELECT DISTINCT * FROM cells WHERE value <> ''),
firsts AS (SELECT column_name, value, min(source_year) AS source_year FROM found GROUP BY ALL),
n_new AS (SELECT source_year, column_name, count(*) AS n FROM firsts GROUP BY ALL),
n_gone AS (SELECT y.source_year, f.column_name, count(*) AS n FROM found f JOIN years y ON f.source_year = y.year_before
           LEFT JOIN found g ON g.source_year = y.source_year AND g.column_name = f.column_name AND g.value = f.value
           WHERE g.value IS NULL GROUP BY ALL),
totals AS (SELECT source_year, column_name, count(*) AS row_count,
             count(*) FILTER (WHERE value IS NULL OR value = '')::DOUBLE / count(*) AS missing_share,
             count(DISTINCT value) FILTER (WHERE value <> '') AS distinct_count FROM cells GROUP BY ALL)
SELECT t.*, COALESCE(n_new.n, 0) AS new_values,
  CASE WHEN y.year_before IS NOT NULL THEN COALESCE(n_gone.n, 0) END AS gone_values
FROM totals t JOIN years y USING (source_year) LEFT JOIN n_new USING (source_year, column_name)
LEFT JOIN n_gone USING (source_year, column_name)"""
