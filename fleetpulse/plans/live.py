"""Queries over the main topic, ``vehicle_messages``, read as a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions import reports
from fleetpulse.operators import activity, counts, late, quality, telemetry, vehicles
from fleetpulse.session import materialize
from fleetpulse.sources import tables, topic


def parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.telemetry_parse(tables.messages(spark, data_dir))


def valid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.valid_telemetry(parsed_messages(spark, data_dir))


def first_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicles.unique_vehicles(valid_messages(spark, data_dir))


def telemetry_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main topic as raw messages with arrival order and time."""
    return topic.telemetry_source(spark, tables.table_path(data_dir, tables.MESSAGES))


def telemetry_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message as typed telemetry, with an error code for unusable ones."""
    return parsed_messages(spark, data_dir)


def telemetry_parse_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed telemetry that fails the job on the first unusable message."""
    return telemetry.telemetry_parse_strict(tables.messages(spark, data_dir))


def key_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records keyed by vehicle."""
    return telemetry.key_by_vehicle(valid_messages(spark, data_dir))


def unique_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first valid record of each vehicle."""
    return first_sightings(spark, data_dir)


def first_seen_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages tagged with whether each is its vehicle's first arrival."""
    return vehicles.first_seen_flag(valid_messages(spark, data_dir))


def first_record_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every valid message, its vehicle's first record with the message's own seq."""
    return vehicles.first_record_carry(valid_messages(spark, data_dir))


def route_type_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each first-seen vehicle as its (route, type) pair with a count of one."""
    return counts.route_type_pairs(first_sightings(spark, data_dir))


def total_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen vehicles per route and type."""
    return counts.total_traffic(first_sightings(spark, data_dir))


def running_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running count of each route and type, one row per new vehicle."""
    return counts.running_traffic(first_sightings(spark, data_dir))


def window_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """New vehicles per route and type in 30-second arrival windows."""
    return counts.window_traffic(first_sightings(spark, data_dir))


def window_traffic_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """New vehicles per route and type in one-hour arrival windows."""
    return counts.window_traffic(first_sightings(spark, data_dir), length="1 hour")


def window_traffic_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """New vehicles per route and type in 30-second windows of their first record's event time."""
    return counts.window_traffic(first_sightings(spark, data_dir), time_col="timestamp")


def total_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report line of every running-total update."""
    running = counts.running_traffic(first_sightings(spark, data_dir))
    return reports.total_traffic_report(running).select("seq", "line")


def window_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report line of every window count, next to its window start."""
    windows = counts.window_traffic(first_sightings(spark, data_dir))
    return reports.window_traffic_report(windows).select("window_start", "routeId", "vehicleType", "line")


def window_batch_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records tagged with the 30-second arrival window that holds them."""
    return telemetry.window_batch_parse(tables.messages(spark, data_dir))


def reassigned_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles that later reported another route or type than their first message."""
    return vehicles.reassigned_vehicles(valid_messages(spark, data_dir))


def window_total_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and type: does the sum of window counts equal the total?"""
    firsts = materialize(first_sightings(spark, data_dir).select("routeId", "vehicleType", "arrival_ts"))
    return counts.window_total_reconcile(counts.total_traffic(firsts), counts.window_traffic(firsts))


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose payload repeats an earlier message byte for byte."""
    return quality.redelivered_messages(tables.messages(spark, data_dir))


def parse_error_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable messages with their error code and payload."""
    return quality.parse_error_quarantine(tables.messages(spark, data_dir))


def parse_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per parse outcome."""
    return quality.parse_error_counts(parsed_messages(spark, data_dir))


def approx_unique_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct vehicles with a valid message."""
    return quality.approx_unique_vehicles(valid_messages(spark, data_dir))


def event_time_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages per bucket of arrival time minus event time."""
    return quality.event_time_lag(valid_messages(spark, data_dir))


def vehicle_type_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen vehicles per raw vehicle-type spelling, under its normalised form."""
    return quality.vehicle_type_spellings(first_sightings(spark, data_dir))


def active_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles active per route, type and 30-second arrival window, and their mean speed."""
    return activity.active_traffic(valid_messages(spark, data_dir))


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's trips: readings separated by pauses of more than 30 minutes."""
    return activity.vehicle_trips(valid_messages(spark, data_dir))


def route_type_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per route and exact type beside those of the normalised spelling."""
    return quality.route_type_spellings(total_traffic(spark, data_dir))


def window_traffic_late_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles whose event time fell behind the watermark, and whether event-time windows drop them."""
    return late.late_vehicles(late.with_watermark(first_sightings(spark, data_dir)))


def payload_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields that payloads carry, with their JSON types, to notice devices whose schema drifts."""
    return quality.payload_fields(tables.messages(spark, data_dir))
