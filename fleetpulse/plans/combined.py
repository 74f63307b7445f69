"""Queries over the history backfill followed by the live topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import congestion, counts, vehicles
from fleetpulse.plans import live
from fleetpulse.sources import tables


def combined_first_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's first record over history rows and valid live rows."""
    return vehicles.first_records_by_key([tables.history(spark, data_dir), live.valid_messages(spark, data_dir)])


def combined_total_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per route and type over history and live, each vehicle once under its first record."""
    return counts.total_traffic(combined_first_records(spark, data_dir))


def combined_window_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """New vehicles per route and type in 30-second arrival windows over history and live."""
    return counts.window_traffic(combined_first_records(spark, data_dir))


def live_new_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live first sightings of vehicles absent from the history, per route and type."""
    known = tables.history(spark, data_dir).select("vehicleId").distinct()
    new = live.first_sightings(spark, data_dir).join(known, "vehicleId", "left_anti")
    return counts.total_traffic(new)


def route_congestion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a route's live traffic moved at less than half of its usual speed in the history."""
    return congestion.slow_periods(tables.history(spark, data_dir), live.valid_messages(spark, data_dir))
