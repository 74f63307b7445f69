"""Trips, active traffic and publishing, on readings made up for the test."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators.activity import active_traffic, vehicle_trips
from fleetpulse.operators.quality import route_type_spellings
from fleetpulse.plans.jobs import run_publish_job
from fleetpulse.sources import tables, topic
from fleetpulse.schema import TELEMETRY_SCHEMA

START = datetime(2024, 3, 4, 0, 0)


def readings(spark, rows):
    """Rows of (vehicle, minutes, speed, route, seq)."""
    return spark.createDataFrame(
        [(v, "Bus", r, "1", "2", START + timedelta(minutes=m), s, 9.0, q, START + timedelta(minutes=m)) for v, m, s, r, q in rows],
        TELEMETRY_SCHEMA,
    )


def test_a_trip_goes_on_over_a_pause_of_exactly_thirty_minutes(spark):
    rows = [("A", 29, 5.0, "x", 1), ("A", 59, 7.0, "y", 2), ("A", 59, 7.0, "y", 9), ("A", 89.5, 3.0, "x", 3), ("B", 0, 1.0, "x", 4)]
    trips = {(r.vehicleId, r.trip_start): r for r in vehicle_trips(readings(spark, rows)).collect()}
    first = trips["A", START + timedelta(minutes=29)]
    assert (first.readings, first.routes, first.max_speed) == (2, 2, 7.0)
    assert first.trip_end == START + timedelta(minutes=59)
    assert trips["A", START + timedelta(minutes=89.5)].readings == 1
    assert len(trips) == 3


def test_an_active_vehicle_counts_once_with_its_latest_speed(spark):
    rows = [("A", 0, 10.0, "x", 1), ("A", 0.2, 30.0, "x", 2), ("B", 0.1, 50.0, "x", 3), ("A", 0.5, 1.0, "x", 4)]
    found = active_traffic(readings(spark, rows)).orderBy("window_start").collect()
    assert [(r.active_vehicles, r.avg_speed) for r in found] == [(2, 40.0), (1, 1.0)]


def test_spellings_that_differ_in_blanks_and_case_are_counted_together(spark):
    totals = spark.createDataFrame(
        [("x", "Bus", 2), ("x", " bus\u200b", 3), ("x", "BUS\u00a0", 1), ("x", "Bus/Coach", 4), ("y", "Bus", 5)],
        "routeId string, vehicleType string, vehicle_count long",
    )
    found = {(r.routeId, r.vehicleType): (r.normal_count, r.spellings) for r in route_type_spellings(totals).collect()}
    assert found["x", "Bus"] == found["x", " bus\u200b"] == (6, 3)
    assert found["x", "Bus/Coach"] == (4, 1) and found["y", "Bus"] == (5, 1)


@pytest.fixture()
def stored(spark, scratch):
    """A table of several files, stored against its order."""
    rows = readings(spark, [("A", i, 1.0, "x", i) for i in range(60)])
    rows.repartition(3).sortWithinPartitions(F.desc("seq")).write.parquet(f"{scratch}/history")
    return spark.read.parquet(f"{scratch}/history")


def test_publishing_is_whole_in_order_and_resumes(spark, scratch, stored):
    published = run_publish_job(spark, stored, f"{scratch}/out")
    by_file = published.withColumn("file", F.input_file_name()).groupBy("file").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"))
    spans = sorted((r.lo, r.hi) for r in by_file.collect())
    assert sorted(r.seq for r in published.collect()) == list(range(60))
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
    assert run_publish_job(spark, stored, f"{scratch}/out").count() == 60


def test_a_stop_after_a_written_part_publishes_nothing_again(spark, scratch, stored):
    """The first part is there, as after a stop right behind its write; its files must stay as they are."""
    run_publish_job(spark, stored, f"{scratch}/out")
    before = {r.f for r in topic.telemetry_source(spark, f"{scratch}/out/topic").select(F.input_file_name().alias("f")).collect()}
    run_publish_job(spark, stored, f"{scratch}/out")
    after = {r.f for r in topic.telemetry_source(spark, f"{scratch}/out/topic").select(F.input_file_name().alias("f")).collect()}
    assert after == before


def test_a_stop_before_a_part_is_on_the_topic_shows_none_of_it(spark, scratch, stored, monkeypatch):
    moved, move = [], tables.move

    def stop_at_the_second(spark, source, target):
        if moved:
            raise KeyboardInterrupt
        moved.append(target)
        move(spark, source, target)

    monkeypatch.setattr(tables, "move", stop_at_the_second)
    with pytest.raises(KeyboardInterrupt):
        run_publish_job(spark, stored, f"{scratch}/out")
    monkeypatch.undo()
    seen = {(r.seq, r.f) for r in topic.telemetry_source(spark, f"{scratch}/out/topic").select("seq", F.input_file_name().alias("f")).collect()}
    assert 0 < len(seen) < 60
    published = run_publish_job(spark, stored, f"{scratch}/out").select("seq", F.input_file_name().alias("f")).collect()
    assert sorted(r.seq for r in published) == list(range(60))
    assert seen <= {(r.seq, r.f) for r in published}


def test_a_table_is_not_moved_onto_another(spark, scratch):
    for name in ("a", "b"):
        spark.range(1).write.parquet(f"{scratch}/{name}")
    with pytest.raises(OSError):
        tables.move(spark, f"{scratch}/a", f"{scratch}/b")
    assert spark.read.parquet(f"{scratch}/a").count() == spark.read.parquet(f"{scratch}/b").count() == 1
