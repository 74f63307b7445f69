"""Traffic near points of interest."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.schema import VEHICLE_KEY

EARTH_RADIUS_KM = 6371.0
_DEGREES = r"^-?[0-9]+(\.[0-9]+)?\z"


class Place(NamedTuple):
    """A point of interest, in degrees."""

    name: str
    latitude: float
    longitude: float


PLACES = (Place("south", 41.5, -83.5), Place("north", 44.5, -86.5))
RADIUS_KM = 30.0


def degrees(text: Column, largest: float) -> Column:
    """Decimal text as degrees; NULL if it is anything else or beyond ``largest`` on either side."""
    value = F.when(text.rlike(_DEGREES), text.try_cast("double"))
    return F.when(F.abs(value) <= largest, value)


def distance_km(latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column) -> Column:
    """Great-circle distance on a sphere, by the haversine formula."""
    north = F.radians(to_latitude - latitude) / 2
    east = F.radians(to_longitude - longitude) / 2
    h = F.pow(F.sin(north), 2) + F.cos(F.radians(latitude)) * F.cos(F.radians(to_latitude)) * F.pow(F.sin(east), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def near_places(telemetry: DataFrame, places: Sequence[Place] = PLACES, radius_km: float = RADIUS_KM) -> DataFrame:
    """Per place and vehicle that came within the radius: first and last time there, and the smallest distance."""
    known = F.array(*[F.struct(F.lit(p.name).alias("point"), F.lit(p.latitude).alias("lat"), F.lit(p.longitude).alias("lon")) for p in places])
    located = telemetry.select(
        VEHICLE_KEY, "timestamp", degrees(F.col("latitude"), 90).alias("_lat"), degrees(F.col("longitude"), 180).alias("_lon")
    )
    pairs = located.select("*", F.inline(known))
    away = pairs.withColumn("km", distance_km(F.col("_lat"), F.col("_lon"), F.col("lat"), F.col("lon")))
    return away.where(F.col("km") <= radius_km).groupBy("point", VEHICLE_KEY).agg(
        F.min("timestamp").alias("first_near"), F.max("timestamp").alias("last_near"), F.min("km").alias("nearest_km")
    )


def add_visits(before: DataFrame, added: DataFrame) -> DataFrame:
    """Two results of :func:`near_places` as one."""
    return before.unionByName(added).groupBy("point", VEHICLE_KEY).agg(
        F.min("first_near").alias("first_near"), F.max("last_near").alias("last_near"), F.min("nearest_km").alias("nearest_km")
    )
