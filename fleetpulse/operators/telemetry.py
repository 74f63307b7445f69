"""Typed telemetry from raw messages, and wire payloads from typed telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import wire
from fleetpulse.schema import FIELDS, ORDER_COLUMNS, TELEMETRY_COLUMNS, VEHICLE_KEY, WINDOW_LENGTH, WIRE_UTC_OFFSET


def telemetry_parse(
    raw: DataFrame, timestamp_rule: str = "text", zone: str = WIRE_UTC_OFFSET, on_error: str = "keep"
) -> DataFrame:
    """Typed telemetry with an ``error`` code for every raw message.

    One row per message, in the order of the input: the eight fields, ``seq``,
    ``arrival_ts`` and ``error`` (``bad_json``, ``missing_field``,
    ``bad_timestamp`` or NULL). Unusable messages keep their row with all
    eight fields NULL, so the caller decides whether to set them aside. Works
    on batch and streaming input alike; it is one projection with no shuffle.

    ``zone`` is the time zone of text time stamps (default UTC+05:30).
    ``on_error="fail"`` stops the job at the first unusable message instead,
    as :func:`telemetry_parse_strict`.
    """
    if on_error == "fail":
        return telemetry_parse_strict(raw, timestamp_rule, zone)
    if on_error != "keep":
        raise ValueError(f"on_error must be 'keep' or 'fail', not {on_error!r}")
    return wire.parse_payloads(raw, timestamp_rule, keep=ORDER_COLUMNS, zone=zone).select(
        *TELEMETRY_COLUMNS, "error"
    )


def ms_telemetry_parse(raw: DataFrame) -> DataFrame:
    """Parse the feed whose ``timestamp`` is a JSON integer of epoch milliseconds."""
    return telemetry_parse(raw, timestamp_rule="epoch_millis")


def valid_telemetry(parsed: DataFrame) -> DataFrame:
    """The usable rows of a parsed table, without the ``error`` column.

    Written as a flat map (each message yields its record or nothing) rather
    than a filter: Catalyst pushes filters down through projections by
    inlining them, which would parse every payload a second time below the
    parse itself. A generator is not crossed, so each payload is parsed once.
    """
    record = F.struct(*[F.col(c) for c in TELEMETRY_COLUMNS])
    return parsed.select(F.inline(F.when(F.col("error").isNull(), F.array(record))))


def telemetry_parse_strict(raw: DataFrame, timestamp_rule: str = "text", zone: str = WIRE_UTC_OFFSET) -> DataFrame:
    """Parse and stop the job at the first unusable message instead of setting it aside.

    The result has no ``error`` column. Any message with an error makes the
    query fail with ``raise_error`` naming its code and ``seq``; because the
    failure happens inside the job, a write of this result commits nothing.

    A stored table is checked as a whole before any row is returned, and the
    unusable message with the smallest ``seq`` is named, also when only a few
    rows are asked for. A stream fails at the message it meets.
    """
    parsed = telemetry_parse(raw, timestamp_rule, zone)
    if not raw.isStreaming:
        errors = parsed.where(F.col("error").isNotNull())
        first = errors.agg(F.min(F.struct("seq", "error"))).scalar()
        named = F.concat(
            F.lit("unusable telemetry message: "), first["error"], F.lit(" at seq "), first["seq"].cast("string")
        )
        clean = F.when(first.isNull(), F.lit(True)).otherwise(F.raise_error(named).cast("boolean"))
        return parsed.where(clean).select(*TELEMETRY_COLUMNS)
    failure = F.raise_error(
        F.concat(F.lit("unusable telemetry message: "), F.col("error"), F.lit(" at seq "), F.col("seq").cast("string"))
    )
    usable = F.when(F.col("error").isNull(), F.lit(True)).otherwise(failure.cast("boolean"))
    return parsed.where(usable).select(*TELEMETRY_COLUMNS)


def telemetry_encode(telemetry: DataFrame, zone: str = WIRE_UTC_OFFSET) -> DataFrame:
    """Wire payloads for typed telemetry: ``value``, ``seq``, ``arrival_ts``.

    ``value`` is one JSON object with the eight fields in wire order, time as
    India Standard Time text cut to the second, and nulls written as JSON null.
    """
    return telemetry.select(wire.encode_payload(*[F.col(n) for n in FIELDS], zone=zone).alias("value"), *ORDER_COLUMNS)


def event_time_watermark(raw: DataFrame, delay: str | None = "0 seconds", zone: str = WIRE_UTC_OFFSET) -> DataFrame:
    """Raw messages with ``event_ts`` read from the payload's epoch-millisecond time stamp.

    ``timestamp`` may also be wire-format text. On a stream, ``event_ts`` is
    declared the event time with a watermark of ``delay``; the watermark only
    informs stateful operators downstream and drops no row by itself. Pass
    ``delay=None`` to add the column without a watermark.
    """
    out = raw.select("seq", "arrival_ts", wire.event_time(F.col("value"), zone).alias("event_ts"))
    if delay is not None and out.isStreaming:
        out = out.withWatermark("event_ts", delay)
    return out


def window_batch_parse(raw: DataFrame, time_col: str = "arrival_ts", length: str = WINDOW_LENGTH) -> DataFrame:
    """Valid typed records, each tagged with the tumbling window of ``time_col`` that holds it.

    Batch form: one projection. Repeats and later sightings are all kept;
    unusable messages are left out. The streaming form, which holds rows back
    until their window closes, is ``fleetpulse.streaming.jobs.window_batch_release``.
    """
    typed = valid_telemetry(telemetry_parse(raw))
    window = F.window(F.col(time_col), length)
    return typed.select(
        window.start.alias("window_start"), window.end.alias("window_end"), *TELEMETRY_COLUMNS
    )


def key_by_vehicle(telemetry: DataFrame, key: str = VEHICLE_KEY) -> DataFrame:
    """Each record keyed by ``key`` (its vehicle): ``key``, ``record`` (the eight fields) and ``seq``.

    A projection: no repartition is forced here, the next per-vehicle
    operator's exchange places the rows.
    """
    return telemetry.select(
        F.col(key).alias("key"), F.struct(*[F.col(n) for n in FIELDS]).alias("record"), "seq"
    )
