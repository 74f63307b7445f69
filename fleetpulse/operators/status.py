"""A stored table of each vehicle's newest reading, kept current by merging batches.

Newest means the largest event time, and among equal ones the largest ``seq``. So
batches may be merged in any order and any number of times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators import merging
from fleetpulse.schema import TELEMETRY_COLUMNS, TELEMETRY_SCHEMA, VEHICLE_KEY

# Buckets of a new table: enough for each to fit one task's memory.
BUCKETS = 64


def newest_readings(telemetry: DataFrame) -> DataFrame:
    """The newest reading of each vehicle; a reading without event time is older than any other.

    Tasks reduce a vehicle's readings before they are exchanged.
    """
    order = ["timestamp", "seq"]
    reading = F.struct(*order, *[c for c in TELEMETRY_COLUMNS if c not in order])
    newest = telemetry.groupBy(F.col(VEHICLE_KEY).alias("_vehicle")).agg(F.max(reading).alias("_newest"))
    return newest.select(*[F.col(f"_newest.{c}").alias(c) for c in TELEMETRY_COLUMNS])


def merge_readings(telemetry: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Merge readings into the table at ``path``, which is made if it does not exist.

    ``buckets`` must stay the same over the life of a table.
    """
    merging.merge(telemetry, path, TELEMETRY_SCHEMA, newest_readings, F.pmod(F.xxhash64(VEHICLE_KEY), F.lit(buckets)))


def read_status(spark: SparkSession, path: str) -> DataFrame:
    """The newest reading of every vehicle in the table at ``path``."""
    return merging.read_merged(spark, path, TELEMETRY_SCHEMA)
