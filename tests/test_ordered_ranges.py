"""Running counts, watermarks and stored readings against plain loops, on readings made up for the test."""

import random
from datetime import timedelta

from builders import BASE, telemetry_frame
from pyspark.sql import functions as F

from fleetpulse.operators import counts, late, status
from fleetpulse.operators.ranges import with_range
from fleetpulse.schema import TELEMETRY_SCHEMA


def test_ranges_are_even_when_most_vehicles_come_early(spark):
    seqs = [*range(900), *(10**9 + 10**7 * i for i in range(100))]
    ranged = with_range(spark.createDataFrame([(s,) for s in seqs], "seq long"), "seq", 10)
    sizes = [r["count"] for r in ranged.groupBy("_bucket").count().collect()]
    assert len(sizes) == 10 and max(sizes) <= 110


def test_running_counts_go_on_from_a_start_without_gaps(spark):
    rng = random.Random(1)
    rows = [(f"v{i}", rng.choice(["R1", None]), "Bus", i * i, i) for i in range(300)]
    start = spark.createDataFrame([("R1", "Bus", 10)], "routeId string, vehicleType string, vehicle_count long")
    found = {r.seq: r.vehicle_count for r in counts.running_traffic(telemetry_frame(spark, rows), start=start, buckets=7).collect()}
    reached = {"R1": 10, None: 0}
    for _, route, _, seq, _ in rows:
        reached[route] += 1
        assert found[seq] == reached[route]


def readings(spark, rows):
    """Typed telemetry from (vehicle, seq, event time in seconds or None)."""
    data = [
        (v, "Bus", "R1", "1", "2", None if t is None else BASE + timedelta(seconds=t), float(s), None, s, BASE + timedelta(seconds=s))
        for v, s, t in rows
    ]
    return spark.createDataFrame(data, TELEMETRY_SCHEMA)


def test_late_vehicles_equal_a_plain_loop(spark):
    rng = random.Random(2)
    rows = [(f"v{i}", i, rng.choice([None, i * 5 - rng.choice([0, 0, 61, 90, 400])])) for i in range(400)]
    expected, highest = {}, None
    for vehicle, _, t in rows:
        mark = None if highest is None else highest - 60
        if t is not None and mark is not None and t < mark:
            expected[vehicle] = (mark, t // 30 * 30 + 30 <= mark)
        highest = t if highest is None else highest if t is None else max(highest, t)
    for ranges in (1, 16):
        found = late.late_vehicles(late.with_watermark(readings(spark, rows), ranges=ranges))
        marks = found.select("vehicleId", ((F.unix_micros("watermark") / 1e6) - BASE.timestamp()).alias("mark"), "dropped")
        assert {r.vehicleId: (round(r.mark), r.dropped) for r in marks.collect()} == expected
    assert any(dropped for _, dropped in expected.values()) and not all(dropped for _, dropped in expected.values())


def test_stored_readings_do_not_depend_on_the_order_of_merges(spark, scratch):
    rng = random.Random(3)
    rows = [(f"v{rng.randrange(20)}", i, rng.choice([None, rng.randrange(40)])) for i in range(200)]
    newest = {}
    for vehicle, seq, t in rows:
        newest[vehicle] = max(newest.get(vehicle, (-1, -1)), (-1 if t is None else t, seq))
    parts = [rows[i::4] for i in range(4)]
    for number, order in enumerate(([0, 1, 2, 3], [3, 1, 1, 0, 2, 3])):
        path = f"{scratch}/status-{number}"
        for part in order:
            status.merge_readings(readings(spark, parts[part]), path, buckets=5)
        assert {r.vehicleId: r.seq for r in status.read_status(spark, path).collect()} == {v: seq for v, (_, seq) in newest.items()}
    before = {r.f for r in spark.read.parquet(path).select(F.input_file_name().alias("f")).collect()}
    status.merge_readings(readings(spark, [("v1", 500, 99)]), path, buckets=5)
    after = {r.f for r in spark.read.parquet(path).select(F.input_file_name().alias("f")).collect()}
    assert len(after - before) == 1  # only the vehicle's bucket was written
