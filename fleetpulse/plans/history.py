"""Queries over the typed history backfill, ``vehicle_history``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import counts, quality, telemetry, vehicles
from fleetpulse.sources import tables


def history_unique_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's first history row (smallest seq); exact copies give one row."""
    return vehicles.unique_vehicles(tables.history(spark, data_dir))


def history_total_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen history vehicles per route and type; nulls form their own group."""
    return counts.total_traffic(history_unique_vehicles(spark, data_dir))


def history_running_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count per route and type over the history, one row per new vehicle."""
    return counts.running_traffic(history_unique_vehicles(spark, data_dir))


def history_window_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """New history vehicles per route and type in 30-second arrival windows."""
    return counts.window_traffic(history_unique_vehicles(spark, data_dir))


def telemetry_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history row as a wire payload."""
    return telemetry.telemetry_encode(tables.history(spark, data_dir))


def wire_round_trip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows that change when encoded and parsed back, with the changed fields."""
    return quality.wire_round_trip_check(tables.history(spark, data_dir))
