"""Queries over the second topic, ``vehicle_ms_messages``, whose devices send epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import counts, telemetry, vehicles
from fleetpulse.sources import tables


def ms_telemetry_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message as typed telemetry; time must be a JSON integer of epoch milliseconds."""
    return telemetry.ms_telemetry_parse(tables.ms_messages(spark, data_dir))


def ms_unique_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first valid record to arrive for each vehicle of the second topic."""
    return vehicles.unique_vehicles(telemetry.valid_telemetry(ms_telemetry_parse(spark, data_dir)))


def ms_total_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen vehicles of the second topic per route and type."""
    return counts.total_traffic(ms_unique_vehicles(spark, data_dir))


def ms_window_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """New vehicles of the second topic in 30-second event-time windows; late rows are kept."""
    return counts.window_traffic(ms_unique_vehicles(spark, data_dir), time_col="timestamp")


def event_time_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of the second topic with its event time."""
    return telemetry.event_time_watermark(tables.ms_messages(spark, data_dir))
