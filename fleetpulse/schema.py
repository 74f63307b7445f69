"""Column names, schemas and constants shared by every operator."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight fields of a telemetry reading, in wire order.
FIELDS = (
    "vehicleId",
    "vehicleType",
    "routeId",
    "latitude",
    "longitude",
    "timestamp",
    "speed",
    "fuelLevel",
)
TEXT_FIELDS = ("vehicleId", "vehicleType", "routeId", "latitude", "longitude")
NUMBER_FIELDS = ("speed", "fuelLevel")

# Arrival order and arrival time of a message on the topic.
ORDER_COLUMNS = ("seq", "arrival_ts")

# A topic with several partitions: seq is the offset inside the partition, and
# arrival order over the whole topic needs all three columns, in this order.
PARTITION_COLUMNS = ("partition", "seq", "arrival_ts")
PARTITION_ORDER = ("arrival_ts", "partition", "seq")

# The typed telemetry table: eight fields plus arrival order and time.
TELEMETRY_COLUMNS = FIELDS + ORDER_COLUMNS

# Vehicles are counted per route and vehicle type.
PAIR_KEYS = ("routeId", "vehicleType")

VEHICLE_KEY = "vehicleId"

# Error codes of the payload parser, in the order they are tested.
BAD_JSON = "bad_json"
MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"
ERROR_CODES = (BAD_JSON, MISSING_FIELD, BAD_TIMESTAMP)

# Wire time stamps are local time in India Standard Time, a fixed UTC+05:30.
WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
WIRE_UTC_OFFSET = "+05:30"

# Default length of the tumbling traffic windows.
WINDOW_LENGTH = "30 seconds"

RAW_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)

PARTITION_RAW_SCHEMA = T.StructType([T.StructField("partition", T.LongType()), *RAW_SCHEMA.fields])

RECORD_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in TEXT_FIELDS]
    + [T.StructField("timestamp", T.TimestampType())]
    + [T.StructField(name, T.DoubleType()) for name in NUMBER_FIELDS]
)

TELEMETRY_SCHEMA = T.StructType(
    RECORD_SCHEMA.fields
    + [T.StructField("seq", T.LongType()), T.StructField("arrival_ts", T.TimestampType())]
)

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("routeId", T.StringType()),
        T.StructField("vehicleType", T.StringType()),
        T.StructField("vehicle_count", T.LongType()),
    ]
)
