"""Each batch query against its DuckDB reference SQL on the smallest stored tables and the odd rows."""

import os

import pytest
from compare import difference

from fleetpulse.plans import combined, expected_sql, history, jobs, live, second_topic

CASES = {
    "telemetry_source": (live.telemetry_source, expected_sql.TELEMETRY_SOURCE),
    "telemetry_parse": (live.telemetry_parse, expected_sql.TELEMETRY_PARSE),
    "unique_vehicles": (live.unique_vehicles, expected_sql.UNIQUE_VEHICLES),
    "first_seen_flag": (live.first_seen_flag, expected_sql.FIRST_SEEN_FLAG),
    "first_record_carry": (live.first_record_carry, expected_sql.FIRST_RECORD_CARRY),
    "route_type_pairs": (live.route_type_pairs, expected_sql.ROUTE_TYPE_PAIRS),
    "total_traffic": (live.total_traffic, expected_sql.TOTAL_TRAFFIC),
    "running_traffic": (live.running_traffic, expected_sql.RUNNING_TRAFFIC),
    "window_traffic": (live.window_traffic, expected_sql.WINDOW_TRAFFIC),
    "window_traffic_hourly": (live.window_traffic_hourly, expected_sql.WINDOW_TRAFFIC_HOURLY),
    "window_traffic_event_time": (live.window_traffic_event_time, expected_sql.WINDOW_TRAFFIC_EVENT_TIME),
    "total_traffic_report": (live.total_traffic_report, expected_sql.TOTAL_TRAFFIC_REPORT),
    "window_traffic_report": (live.window_traffic_report, expected_sql.WINDOW_TRAFFIC_REPORT),
    "window_batch_parse": (live.window_batch_parse, expected_sql.WINDOW_BATCH_PARSE),
    "reassigned_vehicles": (live.reassigned_vehicles, expected_sql.REASSIGNED_VEHICLES),
    "window_total_reconcile": (live.window_total_reconcile, expected_sql.WINDOW_TOTAL_RECONCILE),
    "redelivered_messages": (live.redelivered_messages, expected_sql.REDELIVERED_MESSAGES),
    "parse_error_quarantine": (live.parse_error_quarantine, expected_sql.PARSE_ERROR_QUARANTINE),
    "parse_error_counts": (live.parse_error_counts, expected_sql.PARSE_ERROR_COUNTS),
    "event_time_lag": (live.event_time_lag, expected_sql.EVENT_TIME_LAG),
    "vehicle_type_spellings": (live.vehicle_type_spellings, expected_sql.VEHICLE_TYPE_SPELLINGS),
    "history_unique_vehicles": (history.history_unique_vehicles, expected_sql.HISTORY_UNIQUE_VEHICLES),
    "history_total_traffic": (history.history_total_traffic, expected_sql.HISTORY_TOTAL_TRAFFIC),
    "history_running_traffic": (history.history_running_traffic, expected_sql.HISTORY_RUNNING_TRAFFIC),
    "history_window_traffic": (history.history_window_traffic, expected_sql.HISTORY_WINDOW_TRAFFIC),
    "telemetry_encode": (history.telemetry_encode, expected_sql.TELEMETRY_ENCODE),
    "wire_round_trip_check": (history.wire_round_trip_check, expected_sql.WIRE_ROUND_TRIP_CHECK),
    "telemetry_publish": (jobs.telemetry_publish, expected_sql.TELEMETRY_ENCODE),
    "telemetry_publish_job": (jobs.telemetry_publish_job, expected_sql.TELEMETRY_ENCODE),
    "ms_telemetry_parse": (second_topic.ms_telemetry_parse, expected_sql.MS_TELEMETRY_PARSE),
    "ms_unique_vehicles": (second_topic.ms_unique_vehicles, expected_sql.MS_UNIQUE_VEHICLES),
    "ms_total_traffic": (second_topic.ms_total_traffic, expected_sql.MS_TOTAL_TRAFFIC),
    "ms_window_traffic": (second_topic.ms_window_traffic, expected_sql.MS_WINDOW_TRAFFIC),
    "event_time_watermark": (second_topic.event_time_watermark, expected_sql.EVENT_TIME_WATERMARK),
    "combined_total_traffic": (combined.combined_total_traffic, expected_sql.COMBINED_TOTAL_TRAFFIC),
    "combined_window_traffic": (combined.combined_window_traffic, expected_sql.COMBINED_WINDOW_TRAFFIC),
    "live_new_vehicles": (combined.live_new_vehicles, expected_sql.LIVE_NEW_VEHICLES),
    "vehicle_traffic_backfill": (jobs.vehicle_traffic_backfill, expected_sql.VEHICLE_TRAFFIC_BACKFILL),
    "telemetry_ingest_job": (jobs.telemetry_ingest_job, expected_sql.TELEMETRY_INGEST_JOB),
    "history_replay_total_traffic": (jobs.history_replay_total_traffic, expected_sql.HISTORY_REPLAY_TOTAL_TRAFFIC),
    "vehicle_register_upsert": (jobs.vehicle_register_upsert, expected_sql.COMBINED_FIRST_RECORDS),
    "total_traffic_upsert": (jobs.total_traffic_upsert, expected_sql.COMBINED_TOTAL_TRAFFIC),
    "fleet_status_upsert": (jobs.fleet_status_upsert, expected_sql.FLEET_STATUS),
    "payload_schema_report": (live.payload_schema_report, expected_sql.PAYLOAD_FIELDS),
    "vehicle_assignment_history": (jobs.vehicle_assignment_history, expected_sql.ASSIGNMENT_PERIODS),
    "route_congestion_job": (combined.route_congestion_job, expected_sql.SLOW_PERIODS),
    "window_traffic_late_report": (live.window_traffic_late_report, expected_sql.WINDOW_TRAFFIC_LATE),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    query, sql = CASES[name]
    assert difference(query(spark, data_dir), data_dir, sql) is None


def test_approximate_distinct_is_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    estimate = live.approx_unique_vehicles(spark, data_dir).first().vehicles
    exact = live.unique_vehicles(spark, data_dir).count()
    assert abs(estimate - exact) <= 0.05 * exact


def test_strict_parse_fails_on_the_stored_topic(spark, data_root):
    with pytest.raises(Exception, match="unusable telemetry message"):
        live.telemetry_parse_strict(spark, os.path.join(data_root, "sf0.001")).collect()


def test_publish_reads_back_every_history_row(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    published = jobs.telemetry_publish(spark, data_dir)
    from fleetpulse.sources import tables

    assert published.count() == tables.history(spark, data_dir).count()
    assert published.where("value IS NULL").count() == 0


def test_round_trip_lists_only_rows_with_nulls(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    from fleetpulse.sources import tables

    hist = tables.history(spark, data_dir)
    with_null = hist.where(
        " OR ".join(f"{c} IS NULL" for c in ["vehicleId", "vehicleType", "routeId", "latitude", "longitude", "timestamp", "speed", "fuelLevel"])
    ).count()
    assert history.wire_round_trip_check(spark, data_dir).count() == with_null
