"""Register upserts: the broadcast lookup and the shuffle lookup agree with a brute-force answer."""

import pytest
from builders import telemetry_frame

from fleetpulse.operators import register

# Rows of one batch: repeats, a vehicle seen before, a null id and out-of-order seqs.
BATCH = [
    ("A", "Route-37", "Bus", 12, 0),
    ("A", "Route-43", "Taxi", 11, 1),
    ("B", "Route-37", "Bus", 14, 2),
    ("B", "Route-37", "Bus", 14, 2),
    ("K", "Route-82", "Taxi", 10, 3),
    (None, "Route-82", "Taxi", 13, 4),
    ("C", "Route-43", "Large Truck", 16, 5),
    ("C", "Route-82", "Bus", 15, 6),
]
KNOWN = [("K", "Route-82", "Taxi", 1, 0), ("Z", "Route-37", "Bus", 2, 0), (None, "Route-37", "Bus", 3, 0)]


def brute_force_new_records():
    firsts = {}
    for row in sorted(BATCH, key=lambda r: r[3]):
        firsts.setdefault(row[0], row)
    known = {row[0] for row in KNOWN if row[0] is not None}
    return sorted(
        ((v, r, t, seq) for v, (_, r, t, seq, _) in firsts.items() if v is None or v not in known),
        key=lambda x: x[3],
    )


@pytest.mark.parametrize("limit", [0, 1, register.BROADCAST_LOOKUP_KEYS])
def test_new_first_records_match_brute_force(spark, limit):
    known = telemetry_frame(spark, KNOWN)
    rows = telemetry_frame(spark, BATCH)
    got = register.new_first_records(known, rows, broadcast_limit=limit)
    result = sorted(
        ((r.vehicleId, r.routeId, r.vehicleType, r.seq) for r in got.collect()),
        key=lambda x: x[3],
    )
    assert result == brute_force_new_records()


def test_small_batches_scan_the_register_without_a_shuffle(spark):
    known = telemetry_frame(spark, KNOWN)
    rows = telemetry_frame(spark, BATCH)
    got = register.new_first_records(known, rows)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan and "Exchange hashpartitioning" not in plan
