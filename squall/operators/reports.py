"""Reporting aggregations over gold: the dashboard questions and their helpers.

Every report is a grouped aggregate, which Spark runs as a partial aggregate
in each scan task followed by a final aggregate after the shuffle, so only one
row per group and task crosses the network. Ranks and shares are computed on
the grouped result, whose size is bounded by the number of states, event types
or months, never by the number of events.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squall.functions import month_name

SUM_TYPE = "decimal(28,2)"


def ranked(grouped: DataFrame, order: list[Column], n: int | None = None) -> DataFrame:
    """Add ``rank`` 1, 2, ... in ``order`` (which must break every tie) and keep
    the first ``n`` rows when ``n`` is given.

    A top-n first takes the n rows with a distributed top-k, so the window that
    numbers them sees only n rows.
    """
    if n is not None:
        grouped = grouped.orderBy(*order).limit(int(n))
    return grouped.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _money_sum(c: str) -> Column:
    return F.sum(c).cast(SUM_TYPE)


def events_by_state(gold: DataFrame, n: int = 10) -> DataFrame:
    """Top states by gold row count."""
    g = gold.groupBy("state").agg(F.count(F.lit(1)).alias("event_count"))
    out = ranked(g, [F.col("event_count").desc_nulls_last(), F.col("state").asc_nulls_last()], n)
    return out.select("rank", "state", "event_count")


def events_by_type(gold: DataFrame) -> DataFrame:
    """Every event type by gold row count; a null type is its own row."""
    g = gold.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))
    out = ranked(g, [F.col("event_count").desc_nulls_last(), F.col("event_type").asc_nulls_last()])
    return out.select("rank", "event_type", "event_count")


def _state_money_top(gold: DataFrame, measure: str, out_col: str, n: int) -> DataFrame:
    g = gold.groupBy("state").agg(_money_sum(measure).alias(out_col))
    out = ranked(g, [F.col(out_col).desc_nulls_last(), F.col("state").asc_nulls_last()], n)
    return out.select("rank", "state", out_col)


def property_damage_by_state(gold: DataFrame, n: int = 10) -> DataFrame:
    """Top states by summed property damage in dollars."""
    return _state_money_top(gold, "damage_property_usd", "total_property_damage_usd", n)


def crop_damage_by_state(gold: DataFrame, n: int = 10) -> DataFrame:
    """Top states by summed crop damage in dollars."""
    return _state_money_top(gold, "damage_crops_usd", "total_crop_damage_usd", n)


def risk_by_state(gold: DataFrame, n: int = 10) -> DataFrame:
    """Top states by summed severity risk score, with their event counts."""
    g = gold.groupBy("state").agg(
        _money_sum("severity_risk_score").alias("total_risk_score"),
        F.count(F.lit(1)).alias("event_count"),
    )
    out = ranked(g, [F.col("total_risk_score").desc_nulls_last(), F.col("state").asc_nulls_last()], n)
    return out.select("rank", "state", "total_risk_score", "event_count")


def impact_by_type(gold: DataFrame) -> DataFrame:
    """Summed financial impact per event type with its property and crop split."""
    g = gold.groupBy("event_type").agg(
        _money_sum("damage_property_usd").alias("property_usd"),
        _money_sum("damage_crops_usd").alias("crops_usd"),
        _money_sum("financial_impact_usd").alias("financial_impact_usd"),
    )
    out = ranked(g, [F.col("financial_impact_usd").desc_nulls_last(), F.col("event_type").asc_nulls_last()])
    return out.select("rank", "event_type", "property_usd", "crops_usd", "financial_impact_usd")


def monthly_activity(gold: DataFrame, by_year: bool = False) -> DataFrame:
    """Gold rows per calendar month, or per year and month with ``by_year``."""
    keys = ["year", "month"] if by_year else ["month"]
    df = gold.where(F.col("month").isNotNull())
    if by_year:
        df = df.where(F.col("year").isNotNull())
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("event_count"))
    return g.select(*keys, month_name(F.make_date(F.lit(2000), F.col("month"), F.lit(1))).alias("month_name"),
                    "event_count")


def yearly_growth(gold: DataFrame) -> DataFrame:
    """Gold rows per year and the percentage change from the next lower year present."""
    g = gold.where(F.col("year").isNotNull()).groupBy("year").agg(F.count(F.lit(1)).alias("event_count"))
    prev = F.lag("event_count").over(Window.orderBy("year"))
    return g.select("year", "event_count", prev.alias("prev_event_count")).select(
        "year",
        "event_count",
        "prev_event_count",
        ((F.col("event_count") - F.col("prev_event_count")).cast("double")
         / F.col("prev_event_count").cast("double") * 100).alias("pct_change"),
    )


def _type_matrix(gold: DataFrame, slices: list[str]) -> DataFrame:
    """Gold rows of every state, value of ``slices`` and event type, 0 for empty cells.

    Gold is counted once; the values that occur anywhere come from these few
    counts, so the grid needs neither a second pass nor a join.
    """
    axes = [*slices, "event_type"]
    counts = gold.groupBy("state", *axes).agg(F.count(F.lit(1)).alias("n"))
    for c in axes:
        counts = counts.withColumn(f"all_{c}", F.array_sort(F.collect_set(c).over(Window.partitionBy())))
    cell = F.struct(*axes)
    filled = F.when(F.concat(*[F.col(c).cast("string") for c in axes]).isNotNull(), F.struct(cell.alias("cell"), "n"))
    grid = counts.groupBy("state").agg(
        F.map_from_entries(F.collect_list(filled)).alias("counts"), *[F.first(f"all_{c}").alias(f"all_{c}") for c in axes]
    )
    for c in axes:
        grid = grid.withColumn(c, F.explode(f"all_{c}"))
    grid = grid.withColumn("event_count", F.coalesce(F.element_at("counts", cell), F.lit(0)).cast("bigint"))
    typed_rows = F.sum("event_count").over(Window.partitionBy("state", *slices))
    share = F.try_divide(F.col("event_count").cast("double"), typed_rows.cast("double"))
    return grid.select(*slices, "state", "event_type", "event_count", share.alias("share_of_state"))


def state_type_matrix(gold: DataFrame) -> DataFrame:
    """Every (state, event type) pair with its gold rows, 0 for empty cells,
    and the pair's share of the state's typed rows."""
    return _type_matrix(gold, [])


def state_type_matrix_by_year(gold: DataFrame) -> DataFrame:
    """The state by event-type matrix for each file year; shares are of the
    state's typed rows in that year, null when it has none."""
    return _type_matrix(gold, ["year"])


def period_comparison_by_state(gold: DataFrame, base_year: int = 2024, current_year: int = 2025) -> DataFrame:
    """Gold rows per state in two years side by side, with the difference and percentage change."""
    df = gold.where(F.col("year").isin(base_year, current_year))
    g = df.groupBy("state").agg(
        F.count_if(F.col("year") == base_year).cast("bigint").alias("base_events"),
        F.count_if(F.col("year") == current_year).cast("bigint").alias("current_events"),
    )
    diff = F.col("current_events") - F.col("base_events")
    return g.select(
        "state",
        "base_events",
        "current_events",
        diff.alias("difference"),
        F.when(F.col("base_events") != 0, diff.cast("double") / F.col("base_events").cast("double") * 100)
        .alias("pct_change"),
    )


def period_comparison_by_type(gold: DataFrame, base_year: int = 2024, current_year: int = 2025) -> DataFrame:
    """Financial impact per event type in two years side by side."""
    df = gold.where(F.col("year").isin(base_year, current_year) & F.col("event_type").isNotNull())
    zero = F.lit(0).cast(SUM_TYPE)

    def year_sum(y: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("year") == y, F.col("financial_impact_usd"))).cast(SUM_TYPE), zero)

    g = df.groupBy("event_type").agg(
        year_sum(base_year).alias("base_impact_usd"), year_sum(current_year).alias("current_impact_usd")
    )
    diff = (F.col("current_impact_usd") - F.col("base_impact_usd")).cast("decimal(29,2)")
    return g.select(
        "event_type",
        "base_impact_usd",
        "current_impact_usd",
        diff.alias("difference"),
        F.when(F.col("base_impact_usd") != 0,
               diff.cast("double") / F.col("base_impact_usd").cast("double") * 100).alias("pct_change"),
    )


def state_tiers(
    gold: DataFrame, measure: str, total_col: str, ratio_col: str, level_col: str,
    cuts: tuple[float, float] = (1 / 3, 2 / 3),
) -> DataFrame:
    """Each state's summed ``measure`` (0 when none), its ratio to the largest
    state total and a LOW / MEDIUM / HIGH level from ``cuts``."""
    g = gold.groupBy("state").agg(
        F.coalesce(_money_sum(measure), F.lit(0).cast(SUM_TYPE)).alias(total_col)
    )
    largest = F.max(total_col).over(Window.partitionBy(F.lit(0)))
    ratio = F.when(largest != 0, F.col(total_col).cast("double") / largest.cast("double"))
    out = g.select("state", total_col, ratio.alias(ratio_col))
    level = (
        F.when(F.col(ratio_col).isNull(), F.lit(None).cast("string"))
        .when(F.col(ratio_col) < cuts[0], "LOW")
        .when(F.col(ratio_col) < cuts[1], "MEDIUM")
        .otherwise("HIGH")
    )
    return out.withColumn(level_col, level)


def state_risk_levels(gold: DataFrame) -> DataFrame:
    """Risk level per state for the dashboard gauge."""
    return state_tiers(gold, "severity_risk_score", "total_risk_score", "normalized_risk", "risk_level")


def state_damage_tiers(gold: DataFrame) -> DataFrame:
    """Property-damage tier per state for the map."""
    return state_tiers(gold, "damage_property_usd", "total_property_damage_usd", "normalized_damage",
                       "damage_tier")


def drilldown(gold: DataFrame, dims: tuple[str, ...] = ("state", "event_type", "month")) -> DataFrame:
    """Subtotals from the finest level up to a grand total, with ``level``
    counting the rolled-up columns (0 is the finest)."""
    level = sum((F.grouping(d) for d in dims[1:]), F.grouping(dims[0]))
    return gold.rollup(*dims).agg(
        level.cast("int").alias("level"),
        F.count(F.lit(1)).alias("event_count"),
        _money_sum("financial_impact_usd").alias("financial_impact_usd"),
    ).select("level", *dims, "event_count", "financial_impact_usd")


def region_rollup(enriched: DataFrame) -> DataFrame:
    """Events and risk from (region, state) to region to nation."""
    level = F.grouping("state_region") + F.grouping("state")
    return enriched.rollup("state_region", "state").agg(
        level.cast("int").alias("level"),
        F.count(F.lit(1)).alias("event_count"),
        _money_sum("severity_risk_score").alias("total_risk_score"),
    ).select("level", "state_region", "state", "event_count", "total_risk_score")


def category_impact(enriched: DataFrame) -> DataFrame:
    """Events, impact and distinct types per event category."""
    return enriched.groupBy("category").agg(
        F.count(F.lit(1)).alias("event_count"),
        _money_sum("financial_impact_usd").alias("financial_impact_usd"),
        F.count_distinct("event_type").alias("type_count"),
    )


def flag_slice_summary(gold: DataFrame) -> DataFrame:
    """Per year: all events, and tornado and flood events with their cost."""
    zero = F.lit(0).cast(SUM_TYPE)

    def flagged_sum(flag: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("financial_impact_usd"))).cast(SUM_TYPE), zero)

    return gold.where(F.col("year").isNotNull()).groupBy("year").agg(
        F.count(F.lit(1)).alias("all_events"),
        F.count_if(F.col("is_tornado")).cast("bigint").alias("tornado_events"),
        flagged_sum("is_tornado").alias("tornado_impact_usd"),
        F.count_if(F.col("is_flood")).cast("bigint").alias("flood_events"),
        flagged_sum("is_flood").alias("flood_impact_usd"),
    )


def top_risk_events(gold: DataFrame, n: int = 10) -> DataFrame:
    """The n distinct gold rows with the highest risk scores, for drill-through.

    Identical repeated rows count once. Every answer row has a score at least
    the n-th largest distinct score (there is a distinct row for each distinct
    score), so that threshold is found first from the score column alone, a
    narrow shuffle of distinct scores, and only rows at or above it are
    deduplicated and ranked.
    """
    scored = gold.where(F.col("severity_risk_score").isNotNull())
    top_scores = (
        scored.select("severity_risk_score").distinct()
        .orderBy(F.col("severity_risk_score").desc()).limit(int(n))
    )
    threshold = top_scores.agg(F.min("severity_risk_score")).first()[0]
    if threshold is None:
        return ranked(scored, [F.col("event_id")], n).select(*_TOP_RISK_COLUMNS)
    order = [
        F.col("severity_risk_score").desc(),
        F.col("event_id").asc_nulls_last(),
        F.col("begin_datetime").asc_nulls_first(),
    ]
    tiebreak = [F.col(c).asc_nulls_first() for c in gold.columns
                if c not in ("severity_risk_score", "event_id", "begin_datetime")]
    candidates = scored.where(F.col("severity_risk_score") >= F.lit(threshold)).dropDuplicates()
    return ranked(candidates, order + tiebreak, n).select(*_TOP_RISK_COLUMNS)


_TOP_RISK_COLUMNS = ["rank", "event_id", "state", "event_type", "begin_datetime", "financial_impact_usd",
                     "deaths_total", "injuries_total", "severity_risk_score"]


def slice_events(
    gold: DataFrame,
    years: list[int] | None = None,
    states: list[str] | None = None,
    begin_from: str | None = None,
    begin_to: str | None = None,
    flags: list[str] | None = None,
) -> DataFrame:
    """Gold rows that pass every given slicer; a null value fails its slicer.

    ``flags`` names boolean columns of which at least one must be true.
    """
    cond = F.lit(True)
    if years is not None:
        cond = cond & F.col("year").isin(list(years))
    if states is not None:
        cond = cond & F.col("state").isin(list(states))
    if begin_from is not None:
        cond = cond & (F.col("begin_datetime") >= F.lit(begin_from).cast("timestamp_ntz"))
    if begin_to is not None:
        cond = cond & (F.col("begin_datetime") <= F.lit(begin_to).cast("timestamp_ntz"))
    if flags:
        any_flag = F.lit(False)
        for f in flags:
            any_flag = any_flag | F.coalesce(F.col(f), F.lit(False))
        cond = cond & any_flag
    return gold.where(F.coalesce(cond, F.lit(False)))


def casualty_by_type(gold: DataFrame) -> DataFrame:
    """Injuries and deaths per event type, deadliest first (deaths, then
    injuries, then type name); a null type is its own row."""
    g = gold.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.sum("injuries_total").cast("bigint").alias("injuries_total"),
        F.sum("deaths_total").cast("bigint").alias("deaths_total"),
    )
    order = [F.col("deaths_total").desc_nulls_last(), F.col("injuries_total").desc_nulls_last(),
             F.col("event_type").asc_nulls_last()]
    return ranked(g, order).select("rank", "event_type", "event_count", "injuries_total", "deaths_total")


def episode_summary(silver: DataFrame) -> DataFrame:
    """One row per episode: its events, the places and types it touched,
    its time span, damage and casualties.

    The place and type sets are bounded by their vocabularies, and every
    aggregate is combined inside each scan task before the shuffle, so even
    an episode with a very large share of the rows reaches the reducer as one
    partial row per task.
    """
    zero = F.lit(0).cast("bigint")

    def total(a: str, b: str) -> Column:
        return F.sum(F.coalesce(F.col(a), zero) + F.coalesce(F.col(b), zero)).cast("bigint")

    return silver.where(F.col("episode_id").isNotNull()).groupBy("episode_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.array_sort(F.collect_set("state")).alias("states"),
        F.array_sort(F.collect_set("event_type")).alias("event_types"),
        F.min("begin_date_time").alias("first_begin"),
        F.max("end_date_time").alias("last_end"),
        F.coalesce(
            F.sum("damage_property_usd") + F.sum("damage_crops_usd"),  # a row may lack one of them
            F.sum("damage_property_usd"),
            F.sum("damage_crops_usd"),
        ).cast("decimal(38,2)").alias("damage_usd"),
        total("injuries_direct", "injuries_indirect").alias("injuries_total"),
        total("deaths_direct", "deaths_indirect").alias("deaths_total"),
    )


def monthly_trend_by_state(gold: DataFrame) -> DataFrame:
    """Events and cost of each state in every month, beside a year earlier and the running twelve months.

    The months run without gaps from the first to the last of any state. Rows
    without a begin time are left out. All windows run on the monthly totals,
    whose number is bounded by states times months.
    """
    begin = F.col("begin_datetime")
    monthly = (
        gold.where(begin.isNotNull())
        .groupBy("state", F.trunc(begin.cast("date"), "month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("event_count"), F.sum("financial_impact_usd").alias("financial_impact_usd"))
    )
    everything = Window.partitionBy(F.lit(1))
    months = (
        monthly.withColumns({"_first": F.min("month_start").over(everything), "_last": F.max("month_start").over(everything)})
        .groupBy("state", "_first", "_last")
        .agg(F.map_from_entries(F.collect_list(
            F.struct("month_start", F.struct("event_count", "financial_impact_usd")))).alias("_found"))
        .select("state", "_found", F.explode(F.expr("sequence(_first, _last, interval 1 month)")).alias("month_start"))
        .withColumn("_month", F.try_element_at("_found", F.col("month_start")))
        .select(
            "state",
            "month_start",
            F.coalesce("_month.event_count", F.lit(0)).cast("bigint").alias("event_count"),
            F.coalesce("_month.financial_impact_usd", F.lit(0)).cast("decimal(28,2)").alias("financial_impact_usd"),
        )
    )
    in_order = Window.partitionBy("state").orderBy("month_start")
    year = in_order.rowsBetween(-11, 0)
    return months.select(
        "*",
        F.lag("event_count", 12).over(in_order).alias("events_year_before"),
        F.when(F.count(F.lit(1)).over(year) == 12, F.sum("event_count").over(year)).alias("events_12_months"),
    )


def event_map_grid(silver: DataFrame, cell_degrees: float = 1) -> DataFrame:
    """Events, casualties and damage per map cell of ``cell_degrees``, named by its south-west corner.

    Rows without a valid begin point share one row whose cell is null. A row
    with only one known damage amount counts that one.
    """
    size = F.lit(Decimal(str(cell_degrees)))
    has_point = F.col("begin_lat").between(-90, 90) & F.col("begin_lon").between(-180, 180)

    def corner(c: str) -> Column:
        return F.when(has_point, F.col(c) - F.pmod(F.col(c), size)).cast("decimal(9,6)")

    def total(*columns: str) -> Column:
        parts = [F.coalesce(F.sum(c), F.lit(0)) for c in columns]
        return parts[0] + parts[1]

    return silver.groupBy(corner("begin_lat").alias("cell_lat"), corner("begin_lon").alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("event_count"),
        total("injuries_direct", "injuries_indirect").cast("bigint").alias("injuries_total"),
        total("deaths_direct", "deaths_indirect").cast("bigint").alias("deaths_total"),
        total("damage_property_usd", "damage_crops_usd").cast("decimal(38,2)").alias("damage_usd"),
    )
