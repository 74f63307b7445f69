"""Message-quality operators: error summaries, quarantine, redeliveries, round trips, estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import wire
from fleetpulse.operators.vehicles import hot_splits, join_per_vehicle
from fleetpulse.session import materialize
from fleetpulse.schema import FIELDS


def parse_error_quarantine(raw: DataFrame, timestamp_rule: str = "text") -> DataFrame:
    """Every unusable message with its error code and untouched payload: seq, arrival_ts, value, error.

    The payload rides along through the parse, so setting rows aside needs no
    join or shuffle. Rows are emitted through a generator for the same reason
    as :func:`fleetpulse.operators.telemetry.valid_telemetry`: a filter would be
    pushed below the parse and parse every payload twice.
    """
    parsed = wire.parse_payloads(raw, timestamp_rule, keep=("seq", "arrival_ts", "value"))
    row = F.struct("seq", "arrival_ts", "value", "error")
    return parsed.select(F.inline(F.when(F.col("error").isNotNull(), F.array(row))))


def parse_error_counts(parsed: DataFrame) -> DataFrame:
    """Messages per parse outcome: ``error`` is the code or ``'ok'``; outcomes with no rows are absent."""
    outcome = F.coalesce(F.col("error"), F.lit("ok")).alias("error")
    return parsed.groupBy(outcome).agg(F.count(F.lit(1)).alias("messages"))


def redelivered_messages(raw: DataFrame) -> DataFrame:
    """Messages whose payload repeats, byte for byte, an earlier message: seq and first_seq.

    Payloads are compared by their length and SHA-256 digest, so the
    exchanges carry 40 bytes per message instead of the payload text (which
    can be several KB). Groups are aggregated with map-side partial
    aggregation (min seq, count); only repeated payloads are kept, computed
    once, and joined back, with a payload repeated very often split over
    several tasks.
    """
    keys = ["_digest", "_bytes"]
    keyed = raw.where(F.col("value").isNotNull()).select(
        "seq", F.unhex(F.sha2(F.col("value"), 256)).alias("_digest"), F.octet_length("value").alias("_bytes")
    )
    repeated = materialize(
        keyed.groupBy(*keys)
        .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1)
    )
    splits = hot_splits(repeated, keys)
    joined = join_per_vehicle(keyed, repeated.select(*keys, "first_seq"), splits, keys, "seq")
    return joined.where(F.col("seq") > F.col("first_seq")).select("seq", "first_seq")


def wire_round_trip_check(telemetry: DataFrame) -> DataFrame:
    """Records that do not survive encoding and parsing back: seq and the names of changed fields.

    Each row is encoded as the wire payload and parsed again in one
    projection. Time is compared cut to the whole second. A null field
    always counts as changed, since the wire cannot carry it.
    """
    originals = telemetry.select(*[F.col(c).alias(f"_orig_{c}") for c in FIELDS], "seq")
    both = originals.select(
        "*", wire.encode_payload(*[F.col(f"_orig_{c}").alias(c) for c in FIELDS]).alias("value")
    )
    back = wire.parse_payloads(both, keep=tuple(f"_orig_{c}" for c in FIELDS) + ("seq",))
    changes = []
    for c in FIELDS:
        original = F.col(f"_orig_{c}")
        if c == "timestamp":
            original = wire.truncate_to_second(original)
        changed = F.col(f"_orig_{c}").isNull() | ~original.eqNullSafe(F.col(c))
        changes.append(F.when(changed, F.lit(c)))
    listed = back.select("seq", F.array_compact(F.array(*changes)).alias("changed"))
    # Emitted through a generator, not a filter, so the parse runs once (see valid_telemetry).
    row = F.struct("seq", "changed")
    return listed.select(F.inline(F.when(F.size("changed") > 0, F.array(row))))


def approx_unique_vehicles(telemetry: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct vehicles, from a HyperLogLog++ sketch of bounded size.

    Repeats cannot raise the estimate: a sketch register only keeps maxima.
    With ``rsd=0.01`` the relative standard error is 1%.
    """
    return telemetry.agg(F.approx_count_distinct("vehicleId", rsd).cast("double").alias("vehicles"))



# Lag buckets (arrival time minus event time), upper bounds in seconds.
LAG_BUCKETS = (("under_10s", 10), ("under_1m", 60), ("under_10m", 600), ("under_1h", 3600), ("under_6h", 21600))


def event_time_lag(telemetry: DataFrame) -> DataFrame:
    """How late event time runs behind arrival: messages per lag bucket.

    The lag is ``arrival_ts - timestamp``. Buckets are ``ahead`` (event time
    after arrival), ``under_10s`` ... ``under_6h`` and ``over_6h``; empty
    buckets give no row. Read it to choose the watermark delay of event-time
    windows: vehicles in buckets beyond the delay would be dropped as late.
    """
    lag = F.unix_micros("arrival_ts") - F.unix_micros("timestamp")
    bucket = F.when(lag < 0, F.lit("ahead"))
    for name, seconds in LAG_BUCKETS:
        bucket = bucket.when(lag < F.lit(seconds * 1_000_000), F.lit(name))
    bucket = bucket.otherwise(F.lit("over_6h"))
    return telemetry.groupBy(bucket.alias("lag_bucket")).agg(F.count(F.lit(1)).alias("messages"))


# Characters that do not show: zero-width space, non-joiner and joiner, word joiner and byte-order mark.
_INVISIBLE = r"[\x{200B}\x{200C}\x{200D}\x{2060}\x{FEFF}]"
# White space of all kinds, the no-break space included.
_SPACES = r"\p{IsWhite_Space}+"


def normalized_text(text):
    """Text with invisible characters removed, white space collapsed and trimmed, and lower case."""
    visible = F.regexp_replace(text, _INVISIBLE, "")
    return F.lower(F.trim(F.regexp_replace(visible, _SPACES, " ")))


def vehicle_type_spellings(vehicles: DataFrame) -> DataFrame:
    """First-seen vehicles per vehicle-type spelling, grouped under a normalised form.

    The counts compare types as exact text, so ``Bus``, ``bus `` and ``Bus``
    with a zero-width space are separate keys. This lists, for each
    normalised type (case folded, invisible characters removed, white space
    collapsed), the raw spellings and how many vehicles were first seen with
    each.
    """
    return vehicles.groupBy(
        normalized_text(F.col("vehicleType")).alias("normalized_type"), "vehicleType"
    ).agg(F.count(F.lit(1)).alias("vehicle_count"))


def route_type_spellings(totals: DataFrame) -> DataFrame:
    """Each count of ``totals`` beside the count of its route's types that are spelled alike but for case and blanks."""
    alike = Window.partitionBy("routeId", "normal_type")
    return totals.select(
        "routeId", "vehicleType", "vehicle_count", normalized_text(F.col("vehicleType")).alias("normal_type")
    ).select(
        "*", F.sum("vehicle_count").over(alike).alias("normal_count"), F.count(F.lit(1)).over(alike).alias("spellings")
    )


def payload_fields(raw: DataFrame) -> DataFrame:
    """Top-level fields that payloads carry, by JSON type: ``messages`` with them, and the first and last ``seq``.

    ``field`` is the exact name and ``json_type`` the type as sent (``string``,
    ``number``, ``boolean``, ``null``, ``object`` or ``array``). Messages whose payload
    is no JSON object, or repeats a field, are left out. Each payload is parsed once,
    and tasks count fields before anything is exchanged.
    """
    guarded = raw.select("seq", "value", wire.guarded_variant(F.col("value")).alias("_g"))
    payloads = guarded.select("seq", wire.guarded_payload(F.col("_g"), F.col("value")).alias("_v"))
    fields = payloads.select("seq", F.explode(F.try_variant_get("_v", "$", "map<string,variant>")).alias("field", "_node"))
    kind = F.regexp_extract(F.schema_of_variant("_node"), "^[A-Z]+", 0)
    named = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
    json_type = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in named.items() for x in pair]), kind), F.lit("number"))
    return fields.groupBy("field", json_type.alias("json_type")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )
