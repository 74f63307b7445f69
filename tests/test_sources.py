"""Topic sources and the keyed projection, against brute-force expectations."""

import os
from datetime import datetime

from fleetpulse.plans import live
from fleetpulse.schema import FIELDS
from fleetpulse.sources.topic import kafka_messages, telemetry_source


def test_kafka_records_map_to_raw_messages(spark):
    # Records shaped like the Kafka source's output; made up for the test.
    records = spark.createDataFrame(
        [(None, bytearray(b'{"a":1}'), "vehicles", 0, 41, datetime(2024, 3, 4, 0, 0, 1), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    row = kafka_messages(records).first()
    assert (row.value, row.seq, row.arrival_ts) == ('{"a":1}', 41, datetime(2024, 3, 4, 0, 0, 1))


def test_folder_source_keeps_every_message_unchanged(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    raw = telemetry_source(spark, os.path.join(data_dir, "vehicle_messages.parquet"))
    stored = spark.read.parquet(os.path.join(data_dir, "vehicle_messages.parquet"))
    assert raw.columns == ["value", "seq", "arrival_ts"]
    assert raw.exceptAll(stored.select("value", "seq", "arrival_ts")).count() == 0
    assert raw.count() == stored.count()


def test_key_by_vehicle_matches_the_valid_records(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    keyed = live.key_by_vehicle(spark, data_dir)
    assert keyed.schema["record"].dataType.fieldNames() == list(FIELDS)
    flat = keyed.select("key", "record.*", "seq")
    valid = live.valid_messages(spark, data_dir)
    expected = valid.select(valid["vehicleId"].alias("key"), *FIELDS, "seq")
    assert flat.exceptAll(expected).count() == 0 and expected.exceptAll(flat).count() == 0
