"""Watching the traffic near points of interest on a stream.

Three checkpointed queries: messages are landed as in the traffic job, each
vehicle's first record is kept (``vehicles``), and each micro-batch's visits are
added to the snapshot ``visits``. The result can be read while they run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.operators import landing, places
from fleetpulse.schema import PAIR_KEYS, VEHICLE_KEY
from fleetpulse.streaming import batches, traffic

_COLUMNS = ("point", VEHICLE_KEY, *PAIR_KEYS, "first_near", "last_near", "nearest_km")


def start_visits(
    spark: SparkSession,
    out_dir: str,
    trigger: dict | None = None,
    points: Sequence[places.Place] = places.PLACES,
    radius_km: float = places.RADIUS_KM,
) -> StreamingQuery:
    """Keep ``out_dir/visits`` current with the messages landed in ``out_dir/messages``."""

    def add(valid: DataFrame, batch: int) -> None:
        visits = places.near_places(valid, points, radius_km)
        before = batches.read_snapshot(valid.sparkSession, f"{out_dir}/visits", before=batch)
        batches.replace(visits if before is None else places.add_visits(before, visits), f"{out_dir}/visits", batch)

    return (
        spark.readStream.schema(landing.landed_schema())
        .parquet(f"{out_dir}/messages")
        .where("usable")
        .writeStream.foreachBatch(add)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/visits")
        .trigger(**(trigger or traffic.DEFAULT_TRIGGER))
        .start()
    )


def start_places_job(
    raw: DataFrame,
    out_dir: str,
    trigger: dict | None = None,
    points: Sequence[places.Place] = places.PLACES,
    radius_km: float = places.RADIUS_KM,
) -> list[StreamingQuery]:
    """Start the three queries on a raw message stream.

    Use an ``out_dir`` of its own: the traffic job keeps first records under the same name.
    """
    landed = traffic.start_landing(raw, out_dir, trigger)
    landed.awaitTermination() if trigger and trigger.get("availableNow") else landed.processAllAvailable()
    firsts = traffic.start_new_vehicles(raw.sparkSession, out_dir, lambda found, batch: None, "vehicles", trigger)
    return [landed, firsts, start_visits(raw.sparkSession, out_dir, trigger, points, radius_km)]


def visits(spark: SparkSession, out_dir: str) -> DataFrame:
    """Vehicles that came near a point so far, with the route and type of their first record."""
    firsts = traffic.first_records(spark, out_dir).select(VEHICLE_KEY, *PAIR_KEYS)
    found = batches.read_snapshot(spark, f"{out_dir}/visits")
    if found is None:  # no vehicle came near
        found = spark.createDataFrame([], "point string, vehicleId string, first_near timestamp, last_near timestamp, nearest_km double")
    return found.join(firsts, VEHICLE_KEY).select(*_COLUMNS)
