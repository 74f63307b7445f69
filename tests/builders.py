"""Small inputs built by the tests themselves."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from fleetpulse.schema import RAW_SCHEMA, TELEMETRY_SCHEMA

BASE = datetime(2024, 2, 1, tzinfo=timezone.utc)

# A valid wire message; its local time 10:00 India Standard Time is 04:30 UTC.
VALID = {
    "vehicleId": "A",
    "vehicleType": "Bus",
    "routeId": "Route-37",
    "latitude": "33.5",
    "longitude": "-95.5",
    "timestamp": "2016-10-23 10:00:00",
    "speed": 80.0,
    "fuelLevel": 28.0,
}


def payload(**changes) -> str:
    record = {**VALID, **changes}
    return json.dumps({k: v for k, v in record.items() if v is not ...})


def raw_frame(spark, rows):
    """Raw messages from (value, seq, seconds after BASE) triples."""
    data = [(value, seq, BASE + timedelta(seconds=t)) for value, seq, t in rows]
    return spark.createDataFrame(data, RAW_SCHEMA)


# The golden stream: (batch, seq, vehicleId, routeId, vehicleType, seconds after BASE).
GOLDEN = [
    (0, 0, "A", "Route-37", "Bus", 0),
    (0, 1, "B", "Route-37", "Bus", 10),
    (0, 2, "A", "Route-43", "Taxi", 20),
    (0, 3, "C", "Route-82", "Taxi", 29.999),
    (1, 4, "D", "Route-37", "Bus", 30),
    (1, 5, "B", "Route-37", "Bus", 45),
    (2, 6, "C", "Route-82", "Taxi", 70),
    (3, 7, "E", "Route-43", "Large Truck", 95),
]


def golden_raw(spark, batches=None):
    rows = [
        (payload(vehicleId=v, routeId=r, vehicleType=t), seq, secs)
        for b, seq, v, r, t, secs in GOLDEN
        if batches is None or b in batches
    ]
    return raw_frame(spark, rows)


def telemetry_frame(spark, rows):
    """Typed telemetry from (vehicleId, routeId, vehicleType, seq, seconds) tuples."""
    data = [
        (v, t, r, "33.5", "-95.5", BASE, 80.0, 28.0, seq, BASE + timedelta(seconds=secs))
        for v, r, t, seq, secs in rows
    ]
    return spark.createDataFrame(data, TELEMETRY_SCHEMA)
