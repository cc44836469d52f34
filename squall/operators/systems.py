"""Storm systems: events joined into one storm when they are close in place and time.

Events aren't compared with each other. The map is cut into cells, and time into slots, so
small that everything inside one cell and slot is close. A system is then a connected part
of a graph of numbered cells: the cells of an episode are linked to its first one, and
neighbouring cells are linked when a place in one is close enough to a place in the other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.functions import to_utc, utc_offset_hours
from squall.operators.components import connected_components
from squall.operators.mart import casualty_total
from squall.session import run_dir
from squall.sources.tables import store

EARTH_RADIUS_KM = 6371


def _bands(km: float) -> float:
    """Height in degrees of the cells: the diagonal of a square cell stays just below ``km``."""
    return math.degrees(km / EARTH_RADIUS_KM) / math.sqrt(2) * 0.999


def _columns_of(band: Column, height: float) -> Column:
    """Number of cells around the globe in a band; none is wider than high where the band is widest."""
    widest = F.radians(F.when(band >= 0, band).otherwise(-band - 1) * height)
    return F.greatest(F.ceil(360 * F.cos(widest) / height), F.lit(1))


def _cell(band: Column, column: Column, slot: Column, height: float) -> Column:
    """The number of a cell, which no other cell of this height has."""
    half, columns = math.ceil(90 / height), math.ceil(360 / height) + 1
    return (slot * (2 * half + 1) + band + half) * columns + column


def _cell_at(lat: Column, lon: Column, slot: Column, height: float) -> Column:
    band = F.floor(lat / height)
    around = _columns_of(band, height)
    return _cell(band, F.pmod(F.floor((lon + 180) / 360 * around), around), slot, height)


def _look_up(rows: DataFrame, table: DataFrame, key: str, spread: Column) -> DataFrame:
    """Left join on ``key``. Rows without a key are dealt out by ``spread``, not to a single task."""
    name = f"{key}_found"
    own = F.coalesce(F.col(key), spread.cast(rows.schema[key].dataType))
    return rows.join(table.withColumnRenamed(key, name), (own == F.col(name)) & F.col(key).isNotNull(), "left").drop(name)


def _distance_km(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Great-circle distance of two points in degrees."""
    a, b = F.radians(lat), F.radians(other_lat)
    half_chord = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(
        F.sin((F.radians(other_lon) - F.radians(lon)) / 2), 2
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half_chord, F.lit(1.0))))


def _looks(places: DataFrame, tile: float) -> DataFrame:
    """Each place once for every tile within its reach, in its own slot or the next."""
    reach = tile / 2
    low, high = F.greatest(F.col("lat") - reach, F.lit(-90.0)), F.least(F.col("lat") + reach, F.lit(90.0))
    # How far east and west the reach extends; around a pole it takes in every column.
    width = F.when(
        F.abs("lat") + reach < 90, F.degrees(F.asin(math.sin(math.radians(reach)) / F.cos(F.radians("lat"))))
    ).otherwise(180.0)
    around = _columns_of(F.col("near_band"), tile)
    first = F.floor((F.col("lon") - width + 180) / 360 * around)
    last = F.least(F.floor((F.col("lon") + width + 180) / 360 * around), first + around - 1)
    return (
        places.withColumn("near_band", F.explode(F.sequence(F.floor(low / tile), F.floor(high / tile))))
        .withColumn("near_column", F.explode(F.sequence(first, last)))
        .withColumn("near_slot", F.explode(F.sequence(F.floor(F.col("slot") / 2), F.floor((F.col("slot") + 1) / 2))))
        .select(
            F.col("cell").alias("a"), F.col("slot").alias("a_slot"), F.col("lat").alias("a_lat"),
            F.col("lon").alias("a_lon"), F.col("last").alias("a_last"),
            _cell(F.col("near_band"), F.pmod(F.col("near_column"), around), F.col("near_slot"), tile).alias("tile"),
        )
    )


def _near_cells(places: DataFrame, km: float, seconds: int) -> DataFrame:
    """Pairs (a, b) of cells that hold two places at most ``km`` and ``seconds`` apart.

    Places meet in tiles of twice the reach and two slots, so each has to look into few of
    them. ``places`` has one row per point and slot, so events repeated at a point cost nothing here.
    """
    tile = 2 * math.degrees(km / EARTH_RADIUS_KM) * 1.001
    homes = places.withColumn("tile", _cell_at(F.col("lat"), F.col("lon"), F.floor(F.col("slot") / 2), tile))
    later = (F.col("slot") > F.col("a_slot")) & (F.col("first") - F.col("a_last") <= seconds)
    beside = (F.col("slot") == F.col("a_slot")) & (F.col("cell") > F.col("a"))
    close = _distance_km("a_lat", "a_lon", "lat", "lon") <= km
    return _looks(places, tile).join(homes, "tile").where((later | beside) & close).select("a", F.col("cell").alias("b")).distinct()


def storm_systems(silver: DataFrame, km: float = 50, hours: float = 1) -> DataFrame:
    """What each storm cost: one row per system of linked events, single events included.

    ``silver`` has one row per event id. Events are linked when they share an episode, or when
    they begin at most ``km`` and ``hours`` apart; a system is everything linked directly or
    through others. An event without a valid begin point, or a begin time in UTC, is linked by its episode only.
    """
    seconds, height = int(hours * 3600), _bands(km)
    begin = to_utc("begin_date_time", utc_offset_hours("cz_timezone"))
    lat, lon = F.col("begin_lat").cast("double"), F.col("begin_lon").cast("double")
    has_point = lat.between(-90, 90) & lon.between(-180, 180)
    nothing = F.lit(0).cast("decimal(38,2)")
    events = (
        silver.select(
            "event_id", "episode_id", "state", begin.alias("begin_utc"),
            F.when(has_point, lat).alias("lat"), F.when(has_point, lon).alias("lon"),
            casualty_total("deaths_direct", "deaths_indirect").alias("deaths"),
            (F.coalesce("damage_property_usd", nothing) + F.coalesce("damage_crops_usd", nothing)).alias("damage"),
        )
        .withColumn("at", F.unix_seconds(F.col("begin_utc").cast("timestamp")))
        .withColumn("slot", F.floor(F.col("at") / seconds))
        .withColumn("cell", _cell_at(F.col("lat"), F.col("lon"), F.col("slot"), height))
        .withColumn("episode", F.when(F.col("episode_id") != "", F.col("episode_id")))
    )
    events = store(events, run_dir(silver.sparkSession, "storm_events"))
    places = events.where("cell IS NOT NULL").groupBy("cell", "slot", "lat", "lon").agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    shared = events.where("cell IS NOT NULL AND episode IS NOT NULL").select("episode", "cell").distinct()
    anchors = shared.groupBy("episode").agg(F.min("cell").alias("anchor"))
    links = shared.join(anchors, "episode").select(F.col("cell").alias("a"), F.col("anchor").alias("b"))
    roots = connected_components(links.unionByName(_near_cells(places, km, seconds)))
    # Events of one episode, or of one cell without any, are added up before they are joined to their system.
    alone = F.col("episode").isNull()
    parts = events.groupBy(
        "episode", F.when(alone, F.col("cell")).alias("cell"),
        F.when(alone & F.col("cell").isNull(), F.col("event_id")).alias("single"), "episode_id", "state",
    ).agg(
        F.min("event_id").alias("event_id"), F.count(F.lit(1)).alias("events"),
        F.min("begin_utc").alias("first"), F.max("begin_utc").alias("last"),
        F.sum("deaths").alias("deaths"), F.sum("damage").alias("damage"),
    )
    spread = F.xxhash64("event_id")
    parts = _look_up(parts, anchors, "episode", spread).withColumn("node", F.coalesce("anchor", "cell"))
    parts = _look_up(parts, roots, "node", spread).withColumn("root", F.coalesce("root", "node"))
    systems = parts.groupBy("root", F.when(F.col("root").isNull(), F.col("episode")).alias("episode"), "single")
    return systems.agg(
        F.min("event_id").alias("system_id"),
        F.sum("events").alias("event_count"),
        F.count_distinct("episode_id").alias("episode_count"),
        F.count_distinct("state").alias("state_count"),
        F.min("first").alias("first_begin_utc"),
        F.max("last").alias("last_begin_utc"),
        F.sum("deaths").alias("deaths_total"),
        F.sum("damage").cast("decimal(38,2)").alias("damage_usd"),
    ).drop("root", "episode", "single")
