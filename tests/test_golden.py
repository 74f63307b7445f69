"""The golden stream of eight messages, run through every batch operator."""

from datetime import datetime

import pytest
from builders import golden_raw
from pyspark.sql import functions as F

from fleetpulse.functions import reports
from fleetpulse.operators import counts, telemetry, vehicles


def valid(spark):
    return telemetry.valid_telemetry(telemetry.telemetry_parse(golden_raw(spark)))


@pytest.mark.parametrize("limit", [0, 1, 1000])
def test_first_seen_flag(spark, limit):
    # 0: no broadcast; 1: more first sightings than the limit; 1000: broadcast.
    flagged = vehicles.first_seen_flag(valid(spark), broadcast_limit=limit)
    flags = {r.seq: r.is_first for r in flagged.collect()}
    assert flags == {0: True, 1: True, 2: False, 3: True, 4: True, 5: False, 6: False, 7: True}


def test_unique_vehicles_keep_first_arrival(spark):
    firsts = vehicles.unique_vehicles(valid(spark))
    assert sorted(r.seq for r in firsts.collect()) == [0, 1, 3, 4, 7]


def test_first_record_carry_keeps_own_seq(spark):
    carried = {r.seq: (r.vehicleId, r.routeId) for r in vehicles.first_record_carry(valid(spark)).collect()}
    assert carried[2] == ("A", "Route-37")
    assert len(carried) == 8


def test_totals_and_running_counts(spark):
    firsts = vehicles.unique_vehicles(valid(spark))
    totals = {(r.routeId, r.vehicleType): r.vehicle_count for r in counts.total_traffic(firsts).collect()}
    assert totals == {("Route-37", "Bus"): 3, ("Route-43", "Large Truck"): 1, ("Route-82", "Taxi"): 1}
    running = {r.seq: r.vehicle_count for r in counts.running_traffic(firsts).collect()}
    assert running == {0: 1, 1: 2, 3: 1, 4: 3, 7: 1}


def test_windows_are_half_open_and_count_new_vehicles_only(spark):
    firsts = vehicles.unique_vehicles(valid(spark))
    windows = counts.window_traffic(firsts).select(
        F.unix_timestamp("window_start").alias("s"),
        F.unix_timestamp("window_end").alias("e"),
        "routeId",
        "vehicleType",
        "vehicle_count",
    )
    start = int((datetime(2024, 2, 1) - datetime(1970, 1, 1)).total_seconds())
    got = sorted((r.s - start, r.routeId, r.vehicleType, r.vehicle_count) for r in windows.collect())
    assert got == [(0, "Route-37", "Bus", 2), (0, "Route-82", "Taxi", 1), (30, "Route-37", "Bus", 1), (90, "Route-43", "Large Truck", 1)]
    assert all(r.e - r.s == 30 for r in windows.collect())


def test_report_lines(spark):
    line = spark.range(1).select(
        reports.total_line(F.lit("Route-37"), F.lit("Bus"), F.lit(2)).alias("t"),
        reports.window_line(F.lit("Route-37"), F.lit("Bus"), F.lit(2)).alias("w"),
    ).first()
    assert line.t == "Total Count for Key::: routeId='Route-37', vehicleType='Bus' Count:: 2"
    assert line.w == "Total Count  per Window for Key::: routeId='Route-37', vehicleType='Bus' Count:: 2"


def test_reassigned_vehicle(spark):
    rows = vehicles.reassigned_vehicles(valid(spark)).collect()
    assert [(r.vehicleId, r.routeId, r.vehicleType, r.other_messages) for r in rows] == [("A", "Route-37", "Bus", 1)]


def test_window_batch_parse_tags_every_valid_message(spark):
    tagged = telemetry.window_batch_parse(golden_raw(spark))
    starts = {r.seq: int(r.window_start.timestamp()) % 3600 for r in tagged.collect()}
    assert len(starts) == 8
    assert starts[3] == starts[0] and starts[4] != starts[3]
