"""Column expressions for the JSON wire format of telemetry messages.

A payload is one JSON object with the eight telemetry fields. Parsing goes
through Spark's Variant type: ``try_parse_json`` reads the payload once into a
binary tree (rejecting malformed text and repeated keys), and each field is
then looked up and converted with built-in expressions. Everything stays in
the JVM and inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.schema import (
    BAD_JSON,
    BAD_TIMESTAMP,
    FIELDS,
    MISSING_FIELD,
    NUMBER_FIELDS,
    TEXT_FIELDS,
    WIRE_TIME_FORMAT,
    WIRE_UTC_OFFSET,
)

# A well-formed JSON document whose first token opens an object.
_OBJECT_START = r"^[ \t\r\n]*\{"
# Wire time stamps: exactly four-digit year and two-digit other parts.
_WIRE_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Time stamps of devices with other firmware, in parts: date, time, and maybe a fraction and an offset.
_OTHER_TIME_SHAPE = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(?:\.[0-9]+)?"
    r"(Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])?\z"
)
# Finds each number outside of strings, with what stands before it.
_NUMBERS = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Largest magnitude of epoch milliseconds that fits a Spark timestamp.
_MAX_EPOCH_MILLIS = 9_223_372_036_854_775


def guarded_variant(value: Column) -> Column:
    """The payload in an array with a hash of itself behind it, parsed as a Variant.

    The parser ignores whatever follows the first JSON value. Behind the
    payload stands its hash, so text after the payload's first value shows: the
    hash is then missing or not the second element.
    """
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), F.xxhash64(value).cast("string"), F.lit("]")))


def guarded_payload(guarded: Column, value: Column) -> Column:
    """The payload inside :func:`guarded_variant`, or NULL unless it is exactly one JSON value."""
    alone = (F.try_variant_get(guarded, "$[1]", "bigint") == F.xxhash64(value)) & F.try_variant_get(
        guarded, "$[2]", "variant"
    ).isNull()
    return F.when(alone, F.try_variant_get(guarded, "$[0]", "variant"))


def payload_variant(value: Column) -> Column:
    """The payload parsed as a Variant, or NULL when it is not valid JSON."""
    return guarded_payload(guarded_variant(value), value)


def is_json_object(value: Column, variant: Column) -> Column:
    """True when the payload parsed and its top-level value is an object."""
    return variant.isNotNull() & value.rlike(_OBJECT_START)


def field(variant: Column, name: str) -> Column:
    """A top-level field as a Variant; NULL when absent, a Variant null for JSON null."""
    return F.try_variant_get(variant, f"$.{name}", "variant")


def number_value(node: Column) -> Column:
    """A numeric field: numbers and numeric text as their value, booleans as 1.0 or 0.0, else 0.0."""
    return F.coalesce(F.try_variant_get(node, "$", "double"), F.lit(0.0))


def _zone_pattern(zone: str) -> str:
    """Pattern letters for a zone written after the local time: an offset or a region id."""
    return "XXX" if zone[:1] in "+-Z" else "VV"


def wire_text_timestamp(text: Column, zone: str = WIRE_UTC_OFFSET) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` local time in ``zone`` to an instant; NULL unless exact.

    ``zone`` is an offset such as ``+05:30`` (India Standard Time, the
    default) or a region id such as ``Asia/Kolkata``.
    """
    return F.when(
        text.rlike(_WIRE_TIME_SHAPE),
        F.try_to_timestamp(
            F.concat(text, F.lit(" " + zone)),
            F.lit(WIRE_TIME_FORMAT + " " + _zone_pattern(zone)),
        ),
    )


def other_text_timestamp(text: Column, offset: str = WIRE_UTC_OFFSET) -> Column:
    """Parse text such as ``2024-3-4 5:06:07``, ``2024-03-04T05:06:07.5Z`` or with ``+02:00`` to an instant.

    Fractions of a second are dropped. Text without an offset is local time at
    ``offset``. NULL unless the text names a real date and time.
    """
    *parts, seconds = [F.regexp_extract(text, _OTHER_TIME_SHAPE, n).try_cast("int") for n in range(1, 7)]
    own = F.regexp_extract(text, _OTHER_TIME_SHAPE, 7)
    zone = F.when(own == "Z", F.lit("+00:00")).when(own == "", F.lit(offset)).otherwise(own)
    minutes = F.substring(zone, 2, 2).try_cast("int") * 60 + F.substring(zone, 5, 2).try_cast("int")
    ahead = F.when(zone.startswith("-"), -minutes).otherwise(minutes)
    local = F.when(seconds < 60, F.try_make_timestamp(*parts, seconds, F.lit("UTC")))
    return F.timestamp_micros(F.unix_micros(local) - ahead * F.lit(60_000_000).cast("long"))


def text_timestamp_value(node: Column, zone: str = WIRE_UTC_OFFSET) -> Column:
    """A timestamp field that must be wire-format text."""
    return _text_timestamp_from(node, F.schema_of_variant(node), zone)


def epoch_millis_value(node: Column) -> Column:
    """A timestamp field that must be a JSON integer of epoch milliseconds."""
    return _epoch_millis_from(node, F.schema_of_variant(node))


def parse_payloads(
    raw: DataFrame,
    timestamp_rule: str = "text",
    keep: tuple[str, ...] = ("seq", "arrival_ts"),
    zone: str = WIRE_UTC_OFFSET,
) -> DataFrame:
    """The eight typed fields and an ``error`` column for the ``value`` column of ``raw``.

    ``timestamp_rule`` is ``"text"`` for the wire format of the main topic
    (India Standard Time text) or ``"epoch_millis"`` for the feed of newer
    devices (a JSON integer), or ``"any"`` for both and the text forms of
    :func:`other_text_timestamp`. Errors are tested in the order ``bad_json``,
    ``missing_field``, ``bad_timestamp``; a row with an error has all eight
    fields NULL. Columns named in ``keep`` pass through. ``zone`` is the time
    zone of text time stamps.

    The work is staged in successive projections: the payload is parsed once,
    each field is looked up once, and its JSON type is read once. Catalyst
    keeps the stages apart because each expensive value is used several
    times, so every row is parsed a single time.
    """
    if timestamp_rule == "text":
        def read_time(node: Column, kind: Column) -> Column:
            return _text_timestamp_from(node, kind, zone)
    elif timestamp_rule == "epoch_millis":
        read_time = _epoch_millis_from
    elif timestamp_rule == "any":
        def read_time(node: Column, kind: Column) -> Column:
            text = F.when(kind == "STRING", F.try_variant_get(node, "$", "string"))
            return F.coalesce(_epoch_millis_from(node, kind), other_text_timestamp(text))
    else:
        raise ValueError(f"unknown timestamp rule: {timestamp_rule!r}")
    keep = list(keep)
    guarded = raw.select(guarded_variant(F.col("value")).alias("_g"), "value", *[c for c in keep if c != "value"])
    parsed = guarded.select(
        guarded_payload(F.col("_g"), F.col("value")).alias("_v"),
        F.col("value").rlike(_OBJECT_START).alias("_obj"),
        F.col("value").alias("_json"),
        *keep,
    )
    nodes = parsed.select(
        "_json",
        (F.col("_v").isNotNull() & F.col("_obj")).alias("_is_obj"),
        *[field(F.col("_v"), name).alias(f"_n_{name}") for name in FIELDS],
        *keep,
    )
    typed_nodes = nodes.select(
        "_json",
        "_is_obj",
        *[f"_n_{name}" for name in FIELDS],
        *[F.schema_of_variant(F.col(f"_n_{name}")).alias(f"_k_{name}") for name in TEXT_FIELDS + ("timestamp",)],
        *keep,
    )
    any_missing = F.lit(False)
    for name in FIELDS:
        any_missing = any_missing | F.col(f"_n_{name}").isNull()
    values = typed_nodes.select(
        F.when(~F.col("_is_obj"), F.lit(BAD_JSON)).when(any_missing, F.lit(MISSING_FIELD)).alias("_early_error"),
        *[_text_from(name, F.col(f"_n_{name}"), F.col(f"_k_{name}")).alias(f"_t_{name}") for name in TEXT_FIELDS],
        read_time(F.col("_n_timestamp"), F.col("_k_timestamp")).alias("_t_timestamp"),
        *[number_value(F.col(f"_n_{name}")).alias(f"_t_{name}") for name in NUMBER_FIELDS],
        *keep,
    )
    checked = values.select(
        F.coalesce(
            F.col("_early_error"), F.when(F.col("_t_timestamp").isNull(), F.lit(BAD_TIMESTAMP))
        ).alias("error"),
        *[f"_t_{name}" for name in FIELDS],
        *keep,
    )
    ok = F.col("error").isNull()
    return checked.select(*[F.when(ok, F.col(f"_t_{name}")).alias(name) for name in FIELDS], *keep, "error")


def _text_from(name: str, node: Column, kind: Column) -> Column:
    """A text field of the telemetry record.

    A JSON string gives its exact text, a JSON null the text ``'null'`` and an
    object or array the empty string. A number or boolean gives its JSON text,
    taken from the payload, because a Variant keeps a number's value only. There
    numbers are put in quotes first, so that ``33.50`` and ``1e2`` stay as they are.
    """
    return (
        F.when(kind == "STRING", F.try_variant_get(node, "$", "string"))
        .when(kind == "VOID", F.lit("null"))
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(""))
        .otherwise(
            F.try_variant_get(F.try_parse_json(F.regexp_replace(F.col("_json"), _NUMBERS, '$1"$2"')), f"$.{name}", "string")
        )
    )


def _text_timestamp_from(node: Column, kind: Column, zone: str = WIRE_UTC_OFFSET) -> Column:
    return F.when(kind == "STRING", wire_text_timestamp(F.try_variant_get(node, "$", "string"), zone))


def _epoch_millis_from(node: Column, kind: Column) -> Column:
    millis = F.try_variant_get(node, "$", "bigint")
    return F.when(
        kind.isin(*_INTEGER_TYPES) & millis.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS),
        F.timestamp_millis(millis),
    )


def event_time(value: Column, zone: str = WIRE_UTC_OFFSET) -> Column:
    """Event time of a payload whose ``timestamp`` is epoch milliseconds or wire text.

    NULL for a payload that is not a JSON object without repeated keys, or
    whose ``timestamp`` is missing or of any other form.
    """
    variant = payload_variant(value)
    node = field(variant, "timestamp")
    return F.when(
        is_json_object(value, variant),
        F.coalesce(epoch_millis_value(node), text_timestamp_value(node, zone)),
    )


def encode_payload(*fields: Column, zone: str = WIRE_UTC_OFFSET) -> Column:
    """JSON payload text for the eight telemetry fields, in wire order.

    Time is written as ``yyyy-MM-dd HH:mm:ss`` local time in ``zone`` (India
    Standard Time by default) with any fraction of a second dropped, and null
    fields as JSON null.
    """
    record = F.struct(*fields) if fields else F.struct(*[F.col(name) for name in FIELDS])
    return F.to_json(
        record,
        {
            "timestampFormat": WIRE_TIME_FORMAT,
            "timeZone": zone,
            "ignoreNullFields": "false",
        },
    )


def truncate_to_second(ts: Column) -> Column:
    """A timestamp with its fraction of a second dropped (rounded down), in any session time zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(1_000_000)))
