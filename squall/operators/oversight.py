"""Reviews of events for the people who answer for them: amounts that look mistyped,
offices at their busiest, and published figures that are about to change.

All take events with one row per id (``clean.dedup_events``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squall.functions import to_utc, utc_offset_hours

DAMAGE_USD = ["damage_property_usd", "damage_crops_usd"]

# The step from K to M, and from M to B.
UNIT_STEP = 1000

# Instants are summed in spans of this many seconds before the spans are put in order.
SPAN_SECONDS = 30 * 24 * 3600


def _join_groups(rows: DataFrame, groups: DataFrame, *names: str) -> DataFrame:
    """``rows`` with the figures of their group; a null in ``names`` equals null."""
    groups = groups.withColumnsRenamed({name: f"_{name}" for name in names})
    matches = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in names]
    return rows.join(groups, matches).drop(*[f"_{name}" for name in names])


def suspect_damage(silver: DataFrame) -> DataFrame:
    """Damage amounts at least a unit's step above the typical one of their event type.

    ``typical_usd`` is the median of the amounts above 0 of the same type and column;
    ``state_share`` tells how much of its state's total hangs on the amount.
    """
    amounts = silver.select(
        "event_id", "source_file", "state", "event_type",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("amount_usd")) for c in DAMAGE_USD])),
    ).where("amount_usd IS NOT NULL")
    typical = amounts.where("amount_usd > 0").groupBy("column_name", "event_type").agg(
        F.median(F.col("amount_usd").cast("double")).alias("typical_usd")
    )
    states = amounts.groupBy("column_name", "state").agg(F.sum("amount_usd").cast("double").alias("state_usd"))
    judged = _join_groups(amounts, typical, "column_name", "event_type")
    suspects = judged.where(F.col("amount_usd").cast("double") >= UNIT_STEP * F.col("typical_usd"))
    return _join_groups(suspects, states, "column_name", "state").select(
        "event_id", "column_name", "source_file", "state", "event_type", "amount_usd", "typical_usd",
        F.try_divide(F.col("amount_usd").cast("double"), "state_usd").alias("state_share"),
    )


def office_peak_load(silver: DataFrame) -> DataFrame:
    """How many events each office had under way at once at most, since when, and its busy time.

    An event is under way from its begin to its end, both included. Events are added up
    per instant and then per span of time, so an office with very many events is still
    spread over many tasks.
    """
    offset = utc_offset_hours("cz_timezone")
    times = silver.select(
        "wfo",
        F.unix_seconds(to_utc("begin_date_time", offset).cast("timestamp")).alias("begin"),
        F.unix_seconds(to_utc("end_date_time", offset).cast("timestamp")).alias("end"),
    ).where("end >= begin")
    ends = F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("begins"), F.lit(0).alias("ends")),
        F.struct(F.col("end").alias("at"), F.lit(0).alias("begins"), F.lit(1).alias("ends")),
    )
    instants = times.select("wfo", F.inline(ends)).groupBy("wfo", "at").agg(
        F.sum("begins").alias("begins"), F.sum("ends").alias("ends")
    )
    instants = instants.withColumn("span", F.floor(F.col("at") / SPAN_SECONDS))
    change = F.sum(F.col("begins") - F.col("ends"))
    earlier = Window.partitionBy("wfo").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = instants.groupBy("wfo", "span").agg(change.alias("change"))
    spans = spans.select("wfo", "span", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    inside = Window.partitionBy("wfo", "span").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("carried") + F.coalesce(change.over(inside), F.lit(0))
    levels = _join_groups(instants, spans, "wfo", "span").withColumn("before", before)
    # The office is busy from every instant at which it was idle until the next at which it is idle again.
    from_idle = F.when(F.col("before") == 0, F.col("at")).otherwise(0)
    to_idle = F.when(F.col("before") + F.col("begins") == F.col("ends"), F.col("at")).otherwise(0)
    peak = F.max(F.struct((F.col("before") + F.col("begins")).alias("events"), (-F.col("at")).alias("minus_at")))
    found = levels.groupBy("wfo").agg(
        F.sum("begins").alias("event_count"), peak.alias("peak"), F.sum(to_idle - from_idle).alias("busy_seconds")
    )
    return found.select(
        "wfo", "event_count", F.col("peak.events").alias("peak_events"),
        F.timestamp_seconds(-F.col("peak.minus_at")).cast("timestamp_ntz").alias("peak_begin_utc"), "busy_seconds",
    )


def restatement_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """How each state's and year's published figures change from gold ``before`` to gold ``after``."""
    compared = ["financial_impact_usd", "injuries_total", "deaths_total"]
    packed = F.struct("state", "year", *compared)
    events = before.select("event_id", packed.alias("b")).join(
        after.select("event_id", packed.alias("a")), "event_id", "full"
    )
    stays = (
        F.col("a").isNotNull() & F.col("b").isNotNull()
        & F.col("a.state").eqNullSafe(F.col("b.state")) & F.col("a.year").eqNullSafe(F.col("b.year"))
    )
    same = F.lit(True)
    for name in compared:
        same = same & F.col(f"a.{name}").eqNullSafe(F.col(f"b.{name}"))

    def side(name: str, gone_or_new: str) -> Column:
        counts = {"events_before": name == "b", "events_after": name == "a", "events_added": False, "events_removed": False}
        flags = {c: F.lit(int(is_set)) for c, is_set in counts.items()}
        flags[gone_or_new] = (~stays).cast("int")
        flags["events_revised"] = (stays & ~same).cast("int") if name == "b" else F.lit(0)
        impact = F.coalesce(F.col(f"{name}.financial_impact_usd"), F.lit(0)).cast("decimal(18,2)")
        nothing = F.lit(0).cast("decimal(18,2)")
        impacts = {"impact_before_usd": impact if name == "b" else nothing, "impact_after_usd": impact if name == "a" else nothing}
        fields = {"state": F.col(f"{name}.state"), "year": F.col(f"{name}.year"), **flags, **impacts}
        return F.when(F.col(name).isNotNull(), F.struct(*[value.alias(c) for c, value in fields.items()]))

    sides = F.array_compact(F.array(side("b", "events_removed"), side("a", "events_added")))
    counts = [f"events_{what}" for what in ("before", "after", "added", "removed", "revised")]
    return events.select(F.inline(sides)).groupBy("state", "year").agg(
        *[F.sum(c).alias(c) for c in counts],
        *[F.sum(c).alias(c) for c in ("impact_before_usd", "impact_after_usd")],
    )
