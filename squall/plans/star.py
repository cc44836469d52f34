"""The star schema: one fact row per event and small lookups for reports to share.

Four tables lie under a root folder: ``events``, ``states``, ``event_types`` and ``dates``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.plans.layers import build_gold
from squall.sources.tables import materialize_layer

FACT_COLUMNS = [
    "event_id", "state", "event_type", "begin_date", "year", "injuries_total", "deaths_total", "damage_property_usd",
    "damage_crops_usd", "financial_impact_usd", "event_count", "severity_risk_score",
]


def standardise(df: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """Replace values that differ from one of ``names`` only by case or surrounding spaces by that name.

    A value that is a name stays. If several names differ from it only so, the first in
    order is taken. Other values stay as written.
    """
    def key(c: str):
        return F.upper(F.trim(c))

    name = names.columns[0]
    known = names.where(F.col(name).isNotNull()).groupBy(key(name).alias("_key")).agg(F.collect_set(name).alias("_names"))
    found = F.when(~F.array_contains("_names", F.col(column)), F.array_min("_names"))
    joined = df.join(known, key(column) == F.col("_key"), "left")
    return joined.withColumn(column, F.coalesce(found, column)).select(*df.columns)


def _with_missing(lookup: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """The lookup and a row for each key of ``events`` that it lacks, other fields null."""
    used = events.select(key).where(F.col(key).isNotNull()).distinct()
    return lookup.unionByName(used.join(lookup, key, "left_anti"), allowMissingColumns=True)


def _calendar(events: DataFrame) -> DataFrame:
    """Every day from the first to the last begin date, without gaps."""
    ends = events.agg(F.min("begin_date").alias("first"), F.max("begin_date").alias("last")).where("first IS NOT NULL")
    days = ends.select(F.explode(F.sequence("first", "last")).alias("begin_date"))
    return days.select(
        "begin_date", F.year("begin_date").alias("year"), F.quarter("begin_date").alias("quarter"),
        F.month("begin_date").alias("month"),
    )


def require_keys(events: DataFrame, lookup: DataFrame, key: str) -> None:
    """Raise an error if a key of ``events`` doesn't have exactly one row in ``lookup``."""
    used = events.select(key).where(F.col(key).isNotNull()).distinct()
    rows = lookup.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    found = used.join(rows, key, "left").select(key, F.coalesce("rows", F.lit(0)).alias("rows"))
    broken = found.where("rows <> 1").limit(5).collect()
    if broken:
        raise ValueError(f"{key} without exactly one row in its lookup: {[tuple(row) for row in broken]}")


def build_star_schema(silver: DataFrame, states: DataFrame, event_types: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write the star schema of events under ``root`` and return its stored tables by name.

    ``silver`` has one row per event id; ``states`` and ``event_types`` are the lookups. Names
    are standardised before gold's place filter, so a misspelled state isn't lost.

    The events are stored once. The lookups are completed from them, checked and published
    before the events are, so readers never find an event without its lookup rows. A key
    without exactly one row in its lookup fails the job and leaves the published events as they were.
    """
    named = standardise(silver, "state", states.select("state"))
    named = standardise(named, "event_type", event_types.select("event_type"))
    gold = build_gold(named).withColumn("begin_date", F.to_date("begin_datetime"))
    tables = {}

    def publish(name: str, lookup: DataFrame, key: str, events: DataFrame) -> None:
        tables[name] = materialize_layer(lookup, f"{root}/{name}", check=lambda rows: require_keys(events, rows, key))

    def publish_lookups(events: DataFrame) -> None:
        publish("states", _with_missing(states, events, "state"), "state", events)
        publish("event_types", _with_missing(event_types, events, "event_type"), "event_type", events)
        publish("dates", _calendar(events), "begin_date", events)

    tables["events"] = materialize_layer(gold.select(*FACT_COLUMNS), f"{root}/events", check=publish_lookups)
    return tables
