"""Mended messages against plain Python, and merged assignments and visits on readings made up for the test."""

import json
import os
import random
import re
from datetime import datetime, timedelta, timezone

import pytest
from builders import BASE, payload, raw_frame

from fleetpulse.functions import wire
from fleetpulse.operators import assignments, places
from fleetpulse.plans import jobs
from fleetpulse.schema import TELEMETRY_SCHEMA
from fleetpulse.sources import tables

TIME = re.compile(r"(\d{4})-(\d\d?)-(\d\d?)[ T](\d\d?):(\d\d?):(\d\d?)(?:\.\d+)?(?:(Z)|([+-])(\d\d):(\d\d))?", re.ASCII)
FIELDS = ("vehicleId", "vehicleType", "routeId", "latitude", "longitude", "timestamp", "speed", "fuelLevel")


class Number(str):
    """A JSON number as written."""


def plain_time(value):
    if isinstance(value, Number):
        return datetime(1970, 1, 1) + timedelta(milliseconds=int(value)) if re.fullmatch(r"-?\d+", value) else None
    found = TIME.fullmatch(value) if isinstance(value, str) else None
    if not found:
        return None
    *parts, zulu, sign, hours, minutes = found.groups()
    ahead = timedelta() if zulu else timedelta(hours=5, minutes=30)
    if sign:
        ahead = timedelta(hours=int(hours), minutes=int(minutes)) * (-1 if sign == "-" else 1)
    try:
        return datetime(*map(int, parts)) - ahead
    except ValueError:
        return None


def plain_record(value):
    """Vehicle, route and event time of a payload that can be mended, else None."""
    try:
        record = json.loads(value or "", parse_int=Number, parse_float=Number)
    except ValueError:
        return None
    if not isinstance(record, dict) or any(name not in record for name in FIELDS):
        return None
    at = plain_time(record["timestamp"])
    texts = [
        v if isinstance(v, str) else "null" if v is None else str(v).lower() if isinstance(v, bool) else ""
        for v in (record["vehicleId"], record["routeId"])
    ]
    return at and (*texts, at)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_redrive_equals_plain_python(spark, data_root, scratch, folder):
    data_dir = os.path.join(data_root, folder)
    mended = jobs.quarantine_redrive_job(spark, data_dir, scratch)
    got = {r.seq: (r.vehicleId, r.routeId, r.timestamp) for r in mended.collect()}
    errors = {r.seq for r in jobs.landing.read_quarantine(spark, f"{scratch}/messages").select("seq").collect()}
    rows = tables.messages(spark, data_dir).select("seq", "value").collect()
    want = {r.seq: record for r in rows if r.seq in errors and (record := plain_record(r.value))}
    assert want and got == want
    before = jobs.all_telemetry(spark, scratch).count()
    assert jobs.run_redrive(spark, scratch).count() == len(want)
    assert jobs.all_telemetry(spark, scratch).count() == before


TIMES = {
    "2024-3-4 5:6:7": "2024-03-03 23:36:07",
    "2024-03-04T05:06:07.999Z": "2024-03-04 05:06:07",
    "2024-03-04T05:06:07-02:30": "2024-03-04 07:36:07",
    "2024-02-30 05:06:07": None,
    "2024-03-04 05:06:60": None,
    "2024-03-04 24:00:00": None,
    "2024-03-04 05:06:07\n": None,
    "2024-03-04  05:06:07": None,
    "24-03-04 05:06:07": None,
}


def test_other_forms_of_time_stamps(spark):
    frame = spark.createDataFrame([(t,) for t in TIMES], "t string")
    got = {r.t: r.at for r in frame.select("t", wire.other_text_timestamp(frame.t).alias("at")).collect()}
    assert got == {t: at and datetime.fromisoformat(at) for t, at in TIMES.items()}


def test_repeated_fields_take_their_last_value_also_as_number_text(spark, scratch):
    twice = payload()[:-1] + ', "routeId": 1.50, "routeId": 2.50, "speed": 7}'
    jobs.run_ingest(raw_frame(spark, [(twice, 1, 0), (payload(), 2, 0), (payload(speed=...), 3, 0)]), scratch)
    assert [(r.seq, r.routeId, r.speed, r.error) for r in jobs.run_redrive(spark, scratch).collect()] == [(1, "2.50", 7.0, "bad_json")]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_assignments_do_not_depend_on_the_order_of_batches(spark, scratch):
    dice = random.Random(5)
    rows = [(dice.choice("AB"), dice.choice("xy"), dice.randrange(0, 200_000, 5_000), seq) for seq in range(120)]

    def frame(part):
        stamps = [(v, "Bus", r, "1", "2", BASE + timedelta(seconds=t), 1.0, 1.0, seq, BASE) for v, r, t, seq in part]
        return spark.createDataFrame(stamps, TELEMETRY_SCHEMA)

    want = []
    for vehicle in "AB":
        first = {}
        for v, route, t, _ in rows:
            if v == vehicle:
                first.setdefault(t, route)
        dated = sorted(first.items())
        starts = [(t, r) for i, (t, r) in enumerate(dated) if not i or dated[i - 1][1] != r]
        want += [(vehicle, r, t, n) for (t, r), n in zip(starts, [*[t for t, _ in starts[1:]], None], strict=True)]
    for name, order in {"forth": (0, 1, 2), "back": (2, 1, 0, 2)}.items():
        for part in order:
            assignments.merge_assignments(frame(rows[part::3]), f"{scratch}/{name}")
        begin = BASE.astimezone(timezone.utc).replace(tzinfo=None)
        found = [
            (r.vehicleId, r.routeId, (r.valid_from - begin).total_seconds(), r.valid_to and (r.valid_to - begin).total_seconds())
            for r in assignments.read_periods(spark, f"{scratch}/{name}").collect()
        ]
        assert sorted(found, key=repr) == sorted([(v, r, float(t), n and float(n)) for v, r, t, n in want], key=repr)


def test_only_real_positions_within_the_radius_count(spark):
    positions = [("A", "41.5", "-83.5"), ("B", "41.5", "-83.1"), ("C", "41.5 ", "-83.5"), ("D", "4.15e1", "-83.5"), ("E", None, "-83.5"), ("F", "41.76", "-83.5")]
    rows = [(v, "Bus", "x", lat, lon, BASE, 1.0, 1.0, i, BASE) for i, (v, lat, lon) in enumerate(positions)]
    near = places.near_places(spark.createDataFrame(rows, TELEMETRY_SCHEMA)).collect()
    assert {(r.point, r.vehicleId, round(r.nearest_km, 2)) for r in near} == {("south", "A", 0.0), ("south", "F", 28.91)}
