from datetime import datetime

import pytest
from builders import VALID, payload, raw_frame
from pyspark.sql import functions as F

from fleetpulse.operators.telemetry import (
    event_time_watermark,
    ms_telemetry_parse,
    telemetry_encode,
    telemetry_parse,
    telemetry_parse_strict,
    valid_telemetry,
)


# Payloads in these tests are made up for the test; some are deliberately malformed.


def parse_one(spark, value):
    return telemetry_parse(raw_frame(spark, [(value, 1, 0)])).first()


def test_valid_message_reads_local_time_as_india_standard_time(spark):
    row = parse_one(spark, payload())
    assert row.error is None
    assert row.vehicleId == "A" and row.routeId == "Route-37" and row.speed == 80.0
    assert row.timestamp == datetime(2016, 10, 23, 4, 30)


@pytest.mark.parametrize(
    "changes, field, expected",
    [
        ({"extra": 1}, "routeId", "Route-37"),
        ({"routeId": 37}, "routeId", "37"),
        ({"routeId": None}, "routeId", "null"),
        ({"routeId": {"a": 1}}, "routeId", ""),
        ({"routeId": [1]}, "routeId", ""),
        ({"routeId": True}, "routeId", "true"),
        ({"vehicleType": " Bus\u200b"}, "vehicleType", " Bus\u200b"),
        ({"speed": "80"}, "speed", 80.0),
        ({"speed": True}, "speed", 1.0),
        ({"speed": False}, "speed", 0.0),
        ({"speed": None}, "speed", 0.0),
        ({"speed": "fast"}, "speed", 0.0),
        ({"fuelLevel": {"x": 1}}, "fuelLevel", 0.0),
    ],
)
def test_field_conversions(spark, changes, field, expected):
    row = parse_one(spark, payload(**changes))
    assert row.error is None
    assert getattr(row, field) == expected


@pytest.mark.parametrize(
    "value, error",
    [
        (None, "bad_json"),
        ("", "bad_json"),
        ("[]", "bad_json"),
        ("{bad", "bad_json"),
        ('"text"', "bad_json"),
        (payload()[:-5], "bad_json"),
        (payload().replace('"speed": 80.0', '"speed": 80.0, "speed": 81.0'), "bad_json"),
        (payload(fuelLevel=...), "missing_field"),
        (payload(timestamp=1465471124373), "bad_timestamp"),
        (payload(timestamp="2016-13-01 10:00:00"), "bad_timestamp"),
        (payload(timestamp="2016-1-2 3:4:5"), "bad_timestamp"),
        (payload(timestamp="2016-10-23 10:00:00.123"), "bad_timestamp"),
        (payload(timestamp="2016-02-30 10:00:00"), "bad_timestamp"),
        (payload(timestamp="2016-10-23T10:00:00+05:30"), "bad_timestamp"),
        (payload(timestamp=None), "bad_timestamp"),
    ],
)
def test_error_codes_and_null_fields(spark, value, error):
    row = parse_one(spark, value)
    assert row.error == error
    assert all(getattr(row, f) is None for f in VALID)


def test_error_order_bad_json_before_missing_field(spark):
    # Missing fields and a repeated key: the repeated key wins.
    value = '{"vehicleId": "A", "vehicleId": "B"}'
    assert parse_one(spark, value).error == "bad_json"


def test_epoch_millisecond_feed(spark):
    raw = raw_frame(
        spark,
        [(payload(timestamp=1465471124373), 1, 0), (payload(), 2, 1), (payload(timestamp=1.5), 3, 2)],
    )
    rows = {r.seq: r for r in ms_telemetry_parse(raw).collect()}
    assert rows[1].error is None and rows[1].timestamp == datetime(2016, 6, 9, 11, 18, 44, 373000)
    assert rows[2].error == "bad_timestamp"
    assert rows[3].error == "bad_timestamp"


def test_event_time_reads_millis_and_text_and_keeps_every_row(spark):
    raw = raw_frame(
        spark,
        [(payload(timestamp=1465471124373), 1, 0), (payload(), 2, 1), ("{bad", 3, 2), (None, 4, 3)],
    )
    rows = {r.seq: r.event_ts for r in event_time_watermark(raw).collect()}
    assert rows == {
        1: datetime(2016, 6, 9, 11, 18, 44, 373000),
        2: datetime(2016, 10, 23, 4, 30),
        3: None,
        4: None,
    }


def test_encode_then_parse_round_trips_in_another_session_zone(spark):
    raw = raw_frame(spark, [(payload(vehicleId="x\"y\\z\u00e9"), 1, 0), (payload(speed=12.5), 2, 1)])
    typed = valid_telemetry(telemetry_parse(raw))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        back = valid_telemetry(telemetry_parse(telemetry_encode(typed)))
        assert sorted(back.collect()) == sorted(typed.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_encode_writes_nulls_and_drops_fractions(spark):
    from builders import telemetry_frame

    typed = telemetry_frame(spark, [("A", None, "Bus", 1, 0)]).withColumn(
        "timestamp", F.lit(datetime(2016, 10, 23, 4, 30, 0, 999999))
    )
    value = telemetry_encode(typed).first().value
    assert value.startswith('{"vehicleId":"A","vehicleType":"Bus","routeId":null,')
    assert '"timestamp":"2016-10-23 10:00:00"' in value


def test_strict_parse_fails_on_bad_message_and_passes_clean_input(spark):
    clean = raw_frame(spark, [(payload(), 1, 0), (payload(vehicleId="B"), 2, 1)])
    assert telemetry_parse_strict(clean).count() == 2
    dirty = raw_frame(spark, [(payload(), 1, 0), ("{bad", 2, 1)])
    with pytest.raises(Exception, match="bad_json"):
        telemetry_parse_strict(dirty).collect()


def test_other_zone_and_region_ids(spark):
    from fleetpulse.operators.telemetry import telemetry_encode

    raw = raw_frame(spark, [(payload(), 1, 0)])
    utc = telemetry_parse(raw, zone="+00:00").first()
    region = telemetry_parse(raw, zone="Asia/Kolkata").first()
    assert utc.timestamp == datetime(2016, 10, 23, 10, 0)
    assert region.timestamp == datetime(2016, 10, 23, 4, 30)
    encoded = telemetry_encode(valid_telemetry(telemetry_parse(raw)), zone="+00:00").first().value
    assert '"timestamp":"2016-10-23 04:30:00"' in encoded


def test_on_error_fail_is_the_strict_parse(spark):
    with pytest.raises(Exception, match="bad_json"):
        telemetry_parse(raw_frame(spark, [("{bad", 1, 0)]), on_error="fail").collect()


@pytest.mark.parametrize("tail", ["xyz", "}", "]", payload(), "," + payload(), " 1"])
def test_text_after_the_object_makes_a_message_unusable(spark, tail):
    assert parse_one(spark, payload() + tail).error == "bad_json"


def test_white_space_after_the_object_is_allowed(spark):
    assert parse_one(spark, payload() + " \n").error is None


@pytest.mark.parametrize("number", ["241.0", "33.50", "1e2", "-0", "123456789012345678901234567890123456789012345"])
def test_a_number_in_a_text_field_keeps_its_text(spark, number):
    row = parse_one(spark, payload(routeId=7).replace('"routeId": 7', f'"routeId": {number}'))
    assert row.error is None and row.routeId == number


def test_the_smallest_long_is_no_time(spark):
    value = payload(timestamp=-(2**63))
    assert ms_telemetry_parse(raw_frame(spark, [(value, 1, 0)])).first().error == "bad_timestamp"
    assert event_time_watermark(raw_frame(spark, [(value, 1, 0)])).first().event_ts is None


def test_strict_parsing_names_the_first_unusable_message_even_for_a_few_rows(spark):
    rows = [(payload(), 1, 0), ("{bad", 5, 0), ("[]", 3, 0)]
    with pytest.raises(Exception, match="bad_json at seq 3"):
        telemetry_parse_strict(raw_frame(spark, rows)).limit(1).collect()
