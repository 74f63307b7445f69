"""A stored history of which route and type each vehicle had when, kept current by merging batches.

The table keeps one reading per vehicle and event time, in buckets of one day, and
marks those that begin a run of equal route and type within the day. A late
message thus rewrites its own day only, wherever it falls. Periods are put
together from the marked readings, of which a vehicle has few, however often it
reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.operators import merging
from fleetpulse.schema import PAIR_KEYS, TELEMETRY_SCHEMA, VEHICLE_KEY

_KEPT = (VEHICLE_KEY, "timestamp", "seq", *PAIR_KEYS)
ASSIGNMENT_SCHEMA = T.StructType([*[TELEMETRY_SCHEMA[c] for c in _KEPT], T.StructField("starts", T.BooleanType())])
_DAY_MICROS = 86_400_000_000
# Tasks that write one day.
_DAY_FILES = 16


def _day() -> Column:
    return F.floor(F.unix_micros("timestamp") / _DAY_MICROS)


def _differs_from_last(order) -> Column:
    """Whether a reading has another route or type than the one before it, or is the first."""
    pair = F.struct(*PAIR_KEYS)
    return F.coalesce(pair != F.lag(pair).over(order), F.lit(True))


def dated_readings(telemetry: DataFrame) -> DataFrame:
    """One reading per vehicle and event time, the one with the smallest ``seq``; ``starts`` marks runs within a day.

    Readings without event time, route or type are left out.
    """
    known = telemetry.dropna(subset=["timestamp", *PAIR_KEYS])
    first = known.groupBy(VEHICLE_KEY, "timestamp").agg(F.min(F.struct("seq", *PAIR_KEYS)).alias("_first"))
    readings = first.select(VEHICLE_KEY, "timestamp", "_first.*")
    in_day = Window.partitionBy(VEHICLE_KEY, _day()).orderBy("timestamp")
    return readings.withColumn("starts", _differs_from_last(in_day))


def merge_assignments(telemetry: DataFrame, path: str) -> None:
    """Merge readings into the history at ``path``; batches may come in any order and more than once."""
    spread = F.pmod(F.xxhash64("timestamp"), F.lit(_DAY_FILES))
    merging.merge(telemetry, path, ASSIGNMENT_SCHEMA, dated_readings, _day(), spread)


def read_periods(spark: SparkSession, path: str) -> DataFrame:
    """Each vehicle's periods of one route and type: from ``valid_from`` up to ``valid_to``, null for the last."""
    marked = merging.read_merged(spark, path, ASSIGNMENT_SCHEMA).where("starts")
    in_order = Window.partitionBy(VEHICLE_KEY).orderBy("timestamp")
    begun = marked.withColumn("_begins", _differs_from_last(in_order)).where("_begins")
    return begun.select(
        VEHICLE_KEY, *PAIR_KEYS, F.col("timestamp").alias("valid_from"), F.lead("timestamp").over(in_order).alias("valid_to")
    )
