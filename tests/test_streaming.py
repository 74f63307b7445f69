"""Streaming operators on small folders of message files built by the tests."""

import glob
import os
import time
from datetime import timedelta

import pytest
from builders import BASE, GOLDEN, payload
from pyspark.sql import functions as F

from fleetpulse.operators import landing
from fleetpulse.schema import PARTITION_COLUMNS, PARTITION_ORDER, PARTITION_RAW_SCHEMA, RAW_SCHEMA
from fleetpulse.sources import topic
from fleetpulse.streaming import batches, jobs, traffic


def write_batch(spark, feed, number, rows, reverse=False):
    data = [(value, seq, BASE + timedelta(seconds=t)) for value, seq, t in rows]
    if reverse:
        data = data[::-1]
    scratch = f"{feed}/_tmp{number}"
    spark.createDataFrame(data, RAW_SCHEMA).coalesce(1).write.parquet(scratch)
    (part,) = glob.glob(f"{scratch}/part-*.parquet")
    target = f"{feed}/batch-{number:03d}.parquet"
    os.replace(part, target)
    stamp = time.time() - 1000 + number
    os.utime(target, (stamp, stamp))


def golden_batch(batch):
    return [(payload(vehicleId=v, routeId=r, vehicleType=t), seq, secs) for b, seq, v, r, t, secs in GOLDEN if b == batch]


def stream(spark, feed):
    return topic.telemetry_source(spark, feed, streaming=True, maxFilesPerTrigger="1")


def run(spark, scratch, feed):
    traffic.start_traffic_job(stream(spark, feed), scratch, traffic.AVAILABLE_NOW)


@pytest.fixture()
def feed(scratch):
    os.makedirs(f"{scratch}/feed")
    return f"{scratch}/feed"


def totals(spark, scratch):
    return {(r.routeId, r.vehicleType): r.vehicle_count for r in traffic.totals(spark, scratch).collect()}


def text_lines(spark, path):
    return sorted(r.value for r in spark.read.text(path).collect())


def test_traffic_job_counts_each_vehicle_once_across_a_restart(spark, scratch, feed):
    write_batch(spark, feed, 0, golden_batch(0), reverse=True)
    run(spark, scratch, feed)
    for b in (1, 2, 3):
        write_batch(spark, feed, b, golden_batch(b))
    run(spark, scratch, feed)
    assert sorted(r.seq for r in traffic.first_records(spark, scratch).collect()) == [0, 1, 3, 4, 7]
    assert totals(spark, scratch) == {("Route-37", "Bus"): 3, ("Route-43", "Large Truck"): 1, ("Route-82", "Taxi"): 1}
    counted = {r.seq: r.vehicle_count for r in traffic.counted_vehicles(spark, scratch).collect()}
    assert counted == {0: 1, 1: 2, 3: 1, 4: 3, 7: 1}
    assert sum(r.window_count for r in traffic.traffic_job_result(spark, scratch).collect()) == 5
    # Each running count has one line in the text files, also after the restart.
    assert text_lines(spark, f"{scratch}/total_lines") == sorted(r.line for r in traffic.total_report(spark, scratch).collect())
    flags = {r.seq: r.is_first for r in traffic.flagged_messages(spark, scratch).collect()}
    assert flags == {0: True, 1: True, 2: False, 3: True, 4: True, 5: False, 6: False, 7: True}
    carried = {r.seq: (r.vehicleId, r.routeId, r.vehicleType) for r in traffic.carried_messages(spark, scratch).collect()}
    assert carried[2] == ("A", "Route-37", "Bus") and carried[5] == ("B", "Route-37", "Bus") and len(carried) == 8

    # A late batch: F is new, A was seen before.
    write_batch(spark, feed, 4, [(payload(vehicleId="F"), 8, 5), (payload(vehicleId="A"), 9, 200)])
    run(spark, scratch, feed)
    assert totals(spark, scratch)[("Route-37", "Bus")] == 4


def test_far_dates_and_unusable_messages_do_not_stop_the_job(spark, scratch, feed):
    far = payload(vehicleId="far", timestamp="9999-12-31 10:00:00")
    old = payload(vehicleId="old", timestamp="0001-01-02 10:00:00")
    write_batch(spark, feed, 0, [(far, 0, 0), ("{bad", 1, 1), (old, 2, 2), (None, 3, 3)])
    run(spark, scratch, feed)
    assert traffic.first_records(spark, scratch).count() == 2
    aside = landing.read_quarantine(spark, f"{scratch}/messages").collect()
    assert sorted((r.seq, r.error, r.value) for r in aside) == [(1, "bad_json", "{bad"), (3, "bad_json", None)]


def test_a_repeated_micro_batch_changes_nothing_and_folders_stay_few(spark, scratch):
    def rows(*seqs):
        return spark.createDataFrame([(s,) for s in seqs], "seq long")

    for batch in range(8):
        for _ in range(2):  # every micro-batch runs twice, as after a stop
            batches.append(rows(batch, 100 + batch), f"{scratch}/log", batch, cycle=3)
            before = batches.read_snapshot(spark, f"{scratch}/total", before=batch)
            reached = 0 if before is None else before.first().n
            batches.replace(spark.createDataFrame([(reached + 2,)], "n long"), f"{scratch}/total", batch)
    log = batches.read_log(spark, f"{scratch}/log", cycle=3)
    assert sorted(r.seq for r in log.collect()) == [*range(8), *range(100, 108)]
    assert {r.batch for r in batches.read_log(spark, f"{scratch}/log", before=5, cycle=3).collect()} == set(range(5))
    assert batches.read_snapshot(spark, f"{scratch}/total").first().n == 16
    folders = [*glob.glob(f"{scratch}/log/*/*=*"), *glob.glob(f"{scratch}/total/*=*")]
    assert len(folders) == 3 + 2 + 2  # slots, whole cycles, sides


def test_order_on_several_partitions_is_time_then_partition_then_offset(spark, scratch, feed):
    """Offsets repeat across partitions, and messages share their arrival time."""
    rows = [  # partition, seq, seconds, vehicle
        (1, 5, 10, "A"), (0, 5, 10, "B"), (0, 9, 10, "A"), (2, 1, 3, "B"), (2, 5, 11, "C"), (1, 6, 11, "C"),
    ]
    frame = spark.createDataFrame(
        [(p, payload(vehicleId=v, speed=float(p)), s, BASE + timedelta(seconds=t)) for p, s, t, v in rows], PARTITION_RAW_SCHEMA
    )
    for part in (frame.where(F.col("arrival_ts") < BASE + timedelta(seconds=11)), frame):
        part.exceptAll(spark.read.schema(PARTITION_RAW_SCHEMA).parquet(feed)).write.mode("append").parquet(feed)
        raw = topic.telemetry_source(spark, feed, streaming=True, partitioned=True)
        traffic.start_traffic_job(raw, scratch, traffic.AVAILABLE_NOW, position=PARTITION_COLUMNS, order_by=PARTITION_ORDER)
    found = {r.vehicleId: (r.partition, r.seq, r.vehicle_count) for r in traffic.counted_vehicles(spark, scratch).collect()}
    assert found == {"B": (2, 1, 1), "A": (0, 9, 2), "C": (1, 6, 3)}


def test_windows_are_released_once_and_late_messages_follow(spark, scratch, feed):
    def release():
        raw = stream(spark, feed)
        jobs.wait([jobs.start_window_release(raw, scratch, traffic.AVAILABLE_NOW, delay="0 seconds")])
        return sorted(r.seq for r in jobs.released_records(spark, scratch).collect())

    write_batch(spark, feed, 0, [(payload(), 0, 1), (payload(), 1, 31)])
    assert release() == [0]  # the second window is still open
    write_batch(spark, feed, 1, [(payload(), 2, 2), (payload(), 3, 40), ("{bad", 4, 60)])
    assert release() == [0, 1, 2, 3]  # an unusable message closes a window, too
    assert [r.seq for r in batches.read_log(spark, f"{scratch}/late").collect()] == [2]
    assert release() == [0, 1, 2, 3]
