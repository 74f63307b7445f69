"""What known vehicles are doing: traffic per window, and trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.schema import FIELDS, PAIR_KEYS, VEHICLE_KEY, WINDOW_LENGTH

# Longest pause between two readings of one trip, in seconds.
TRIP_PAUSE_SECONDS = 1800


def active_traffic(
    telemetry: DataFrame, keys: Sequence[str] = PAIR_KEYS, length: str = WINDOW_LENGTH
) -> DataFrame:
    """Vehicles heard from per arrival window and (route, type), and their mean speed.

    A vehicle counts once per window and pair, with the speed of its latest
    message there. Messages are reduced to that one before they are exchanged,
    so a vehicle that reports constantly is no burden to a single task.
    """
    window = F.window("arrival_ts", length).alias("w")
    latest = telemetry.groupBy(window, *keys, VEHICLE_KEY).agg(F.max(F.struct("seq", "speed")).alias("last"))
    active = latest.groupBy("w", *keys).agg(
        F.count(F.lit(1)).alias("active_vehicles"), F.avg("last.speed").alias("avg_speed")
    )
    return active.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, "active_vehicles", "avg_speed"
    )


def vehicle_trips(telemetry: DataFrame, pause_seconds: int = TRIP_PAUSE_SECONDS) -> DataFrame:
    """Each vehicle's readings in trips: a pause longer than ``pause_seconds`` of event time ends one.

    Readings equal in all fields are one. Two readings in the same time slot of
    the length of a pause always belong to one trip, so readings are first
    summed up per vehicle and slot, and only slots are put in order. However
    often a vehicle reports, it has few slots.
    """
    readings = telemetry.select(*FIELDS).distinct()
    slots = readings.groupBy(VEHICLE_KEY, F.floor(F.unix_micros("timestamp") / (pause_seconds * 1_000_000)).alias("slot")).agg(
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.collect_set("routeId").alias("slot_routes"),
        F.max("speed").alias("top"),
    )
    in_order = Window.partitionBy(VEHICLE_KEY).orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    numbered = slots.withColumn("starts", (pause > pause_seconds * 1_000_000).cast("int")).withColumn(
        "trip", F.coalesce(F.sum("starts").over(in_order), F.lit(0))
    )
    return numbered.groupBy(VEHICLE_KEY, "trip").agg(
        F.min("first").alias("trip_start"),
        F.max("last").alias("trip_end"),
        F.sum("n").alias("readings"),
        F.size(F.array_distinct(F.flatten(F.collect_list("slot_routes")))).cast("long").alias("routes"),
        F.max("top").alias("max_speed"),
    ).drop("trip")
